"""Chat windows against the conversations they were made of. All turns here are made up."""

import hashlib
import random

import pytest

from streamtables.llm.chat import CONTROL, SEGMENT, START, chat_windows, conversation_digests, escape, unescape, window_turns

SCHEMA = "conv_id long, turn long, role string, text string, segment string, window int"
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Conversations of one to 700 turns, with control strings, null values, repeated rows, gaps and negative numbers."""
    draw = random.Random(4)
    say = lambda: "".join(draw.choice(["hello ", "é", "水\n", *CONTROL, "<\\s>", "\\", "<", " some longer words "]) for _ in range(draw.randint(0, 30)))
    rows = []
    for conv in range(40):
        for turn in range(700 if conv == 7 else draw.randint(1, 12)):
            rows.append((conv, turn, "system" if turn == 0 and conv % 3 else ("user", "assistant")[turn % 2], say()))
    rows += [(50, 0, "system", "s" * 9000), *((50, k, "assistant", "x" * 300) for k in range(1, 30)), (51, 3, "assistant", "y" * 90_000)]
    rows += [(None, 0, "user", "no id"), (60, None, "user", None), (60, 0, None, "a"), (61, -5, "user", "before"), (61, 2, "assistant", "after"), (62, 5000, "assistant", "far"), (62, 9000, "assistant", "out")]
    rows += [(70, 1, "assistant", f"same turn {k}") for k in range(600)]
    return [*rows, rows[3], rows[3], rows[-1]]


def test_escaped_texts_hold_no_control_string():
    draw = random.Random(2)
    for _ in range(2000):
        text = "".join(draw.choice([*CONTROL, "\\", "<", "[", "|im_end|>", "/s>", "<\\/s>", "INST]", "<SYS>>"]) for _ in range(6))
        assert unescape(escape(text)) == text
        assert not any(c in escape(text) for c in CONTROL)
    assert escape("nothing <b>special</b> \\ [1]") == "nothing <b>special</b> \\ [1]"


def test_digests_of_formatted_conversations(spark, rows):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    windows = chat_windows(table, budget=300, history=60).checkpoint()
    want = {}
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
        loss = "".join(r[3] for r in own if r[2] == "assistant")
        want[conv] = (len(own), sha("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)), len(loss), sha(loss))
    chars = {}
    for w in windows.collect():
        chars[w.conv_id] = chars.get(w.conv_id, 0) + len(w.text)
    want = {conv: (*w, chars[conv]) for conv, w in want.items()}
    for stored in (windows, windows.repartition(5)):
        assert {r.conv_id: tuple(r)[1:] for r in conversation_digests(stored).collect()} == want


def test_windows_fit_and_open_with_system_turn_and_history(spark):
    rows = [(1, 0, "system", "Be kind."), *((1, k, ("assistant", "user")[k % 2], f"turn {k} " * 5) for k in range(1, 2 * SEGMENT))]
    tokens = lambda turn: len(turn[1]) // 4 + 4
    windows = chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=200, history=40).orderBy("segment", "window").collect()
    seen = 0
    for w in windows:
        turns = window_turns(w.text)
        assert sum(map(tokens, turns)) <= 200 and w.text.count(START) == len(turns)
        assert turns[0] == ("system", "Be kind.")
        own = turns[w.repeated :]
        assert own == [r[2:] for r in rows[seen : seen + len(own)]]
        assert not seen or turns[1 : w.repeated] == [r[2:] for r in rows[seen - w.repeated + 1 : seen]]
        assert not seen or w.repeated > 1
        assert [w.text[x.begin : x.end] for x in w.loss] == [text for role, text in own if role == "assistant"]
        seen += len(own)
    assert seen == len(rows)


def test_empty_table(spark):
    assert conversation_digests(chat_windows(spark.createDataFrame([], SCHEMA))).count() == 0
