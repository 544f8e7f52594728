"""Format conversations for training, in windows that fit a token budget.

A window takes turns until the next doesn't fit. It opens with the system turn and
a few turns before its own, so that a reply is never learnt without what it answers;
the loss spans leave out all that is repeated. Conversations are shuffled in segments
of turn numbers, so one that holds much of a table is formatted by many tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: What opens a turn, parts its role from its text, and ends it.
START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that common chat templates and tokenizers act on. None may stand in a text as it is.
CONTROL = (START, SEPARATOR, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: Control strings up to where a backslash breaks them, also if they are already broken by some.
_BROKEN = re.compile("|".join(rf"{re.escape(c[0])}\\*(?={re.escape(c[1:])})" for c in CONTROL))

#: Turn numbers per segment, and how many of its last ones the next segment also gets, as history.
SEGMENT = 256
OVERLAP = 8
#: A conversation's windows are held until its end is seen, up to so many characters.
HELD_CHARS = 1 << 20

#: What a row of the shuffled turns is, in this order.
_SPLIT, _SYSTEM, _HISTORY, _TURN = range(4)


def escape(text: str) -> str:
    """Break control strings by a backslash after their first character, and give broken ones one more."""
    return _BROKEN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _BROKEN.sub(lambda m: m[0][:1] + m[0][2:], text)


class _Segment:
    """Turns of one segment that wait for their window."""

    def __init__(self, key: tuple, budget: int, history: int) -> None:
        self.key, self.budget, self.history = key, budget, history
        self.turns, self.tokens = [], []
        #: The first turn that no window has as its own, and the system turn's place among them, if it is still there.
        self.begin, self.system, self.system_at = 0, None, -1
        self.windows, self.waiting, self.split = 0, 0, key[1] != 0

    def add(self, kind: int, role: str, text: str, tokens: int) -> None:
        if kind == _SPLIT:
            self.split = True
            return
        if role == "system" and not self.system and kind != _HISTORY and self.key[1] == 0 or kind == _SYSTEM:
            self.system, self.system_at = (role, text, tokens), len(self.turns) if kind == _TURN else -1
        if kind != _SYSTEM:
            self.turns.append((role, text))
            self.tokens.append(tokens)
            self.begin += kind == _HISTORY
            self.waiting += tokens

    def windows_ready(self, last: bool) -> Iterator[tuple]:
        """Windows that later turns can't change: number, text, loss spans, how many turns are repeated, and whether the conversation is complete."""
        total = np.r_[0, np.cumsum(self.tokens, dtype=np.int64)]
        while self.begin < len(self.turns):
            again = int(np.searchsorted(total, total[self.begin] - self.history))
            lead = []
            if self.system and self.system_at < again and self.system[2] <= self.budget // 2:
                lead = [self.system[:2]]
            room = self.budget - (total[self.begin] - total[again]) - (self.system[2] if lead else 0)
            end = max(self.begin + 1, int(np.searchsorted(total, total[self.begin] + room, side="right")) - 1)
            if end >= len(self.turns) and not last:
                break
            yield self.windows, *_format(lead + self.turns[again : self.begin], self.turns[self.begin : end]), last and end >= len(self.turns) and not self.split
            self.begin, self.windows = end, self.windows + 1
        keep = int(np.searchsorted(total, total[self.begin] - self.history))
        self.turns, self.tokens = self.turns[keep:], self.tokens[keep:]
        self.begin, self.system_at, self.waiting = self.begin - keep, self.system_at - keep, 0


def _format(repeated: list[tuple[str, str]], own: list[tuple[str, str]]) -> tuple[str, list[dict], int]:
    """Text of a window, the spans of the assistant's own texts in it, and how many turns are repeated."""
    text, size, loss = [], 0, []
    for k, (role, said) in enumerate(repeated + own):
        text += [START, role, SEPARATOR, said, END]
        begin = size + len(START) + len(role) + len(SEPARATOR)
        size = begin + len(said) + len(END)
        if role == "assistant" and k >= len(repeated):
            loss.append({"begin": begin, "end": begin + len(said)})
    return "".join(text), loss, len(repeated)


def _map_rows(frame: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], types: str) -> DataFrame:
    """The rows that `work` makes of each partition's rows, passed on in batches of about a million characters."""
    schema = to_arrow_schema(StructType.fromDDL(types))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, t.type) for x, t in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

        some, size = [], 0
        for row in work(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)):
            some.append(row)
            size += 100 + sum(len(x) for x in row if isinstance(x, str))
            if size > HELD_CHARS:
                yield passed(some)
                some, size = [], 0
        if some:
            yield passed(some)

    return frame.mapInArrow(run, types)


def estimated_tokens(text: Column) -> Column:
    """A token for every four bytes, and four for what marks a turn."""
    return (F.octet_length(text) / 4).cast("int") + 4


def chat_windows(conversations: DataFrame, budget: int = 2048, history: int = 256, tokens: Column | None = None) -> DataFrame:
    """Formatted windows of conversations (conv_id, turn, role, text): conv_id, segment, window, text, loss, repeated and complete.

    Turns go by number, null first; equal numbers by role and text. Null roles and
    texts count as empty, and repeated rows are turns of their own. `loss` lists the
    begin and end, in characters, of each assistant text that no other window lists.
    The first `repeated` turns of a window are repeated: the system turn (the first
    one with that role) and up to `history` tokens before its own turns. `complete`
    marks the last window of a conversation that lies in one segment.

    A window exceeds `budget` only by a single turn that doesn't fit; a system turn of
    more than half the budget isn't repeated. `tokens` counts those of a turn, by
    default from its length.
    """
    text = F.coalesce("text", F.lit(""))
    turns = conversations.select(
        "conv_id", F.coalesce(F.floor(F.col("turn") / SEGMENT), F.lit(0)).cast("long").alias("segment"), F.lit(_TURN).alias("kind"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.coalesce(estimated_tokens(text) if tokens is None else tokens, F.lit(0)).cast("int").alias("tokens"))
    # Only conversations with turns outside the first segment need anything from other segments.
    later = turns.where("segment <> 0").select("conv_id", "segment").distinct().checkpoint()
    split = later.select("conv_id").distinct().select("conv_id", F.lit(0).alias("segment"), F.lit(_SPLIT).alias("kind"), F.lit(None).alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), F.lit(0).alias("tokens"))
    other = later.select(F.col("conv_id").alias("_conv"), F.col("segment").alias("_segment"))
    system = (turns.where("role = 'system' AND segment = 0").join(other, F.col("conv_id").eqNullSafe(F.col("_conv")))
              .groupBy("conv_id", "_segment").agg(F.min(F.struct("turn", "role", "text", "tokens")).alias("first"))
              .select("conv_id", "_segment", F.lit(_SYSTEM), "first.*"))
    overlap = turns.where(F.pmod("turn", F.lit(SEGMENT)) >= SEGMENT - OVERLAP).withColumn("segment", F.col("segment") + 1).withColumn("kind", F.lit(_HISTORY))
    order = ["conv_id", "segment", "kind", "turn", "role", "text"]
    dealt = turns.union(split).union(system).union(overlap).repartition("conv_id", "segment").sortWithinPartitions(*order)
    id_type = conversations.schema["conv_id"].dataType.simpleString()

    def windows(rows: Iterator[tuple]) -> Iterator[tuple]:
        now = None
        for conv, segment, kind, _, role, said, size in rows:
            if now is None or now.key != (conv, segment):
                if now is not None:
                    yield from ((*now.key, *w) for w in now.windows_ready(last=True))
                now = _Segment((conv, segment), budget, history)
            now.add(kind, escape(role), escape(said), size)
            if now.waiting > 16 * budget:
                yield from ((*now.key, *w) for w in now.windows_ready(last=False))
        if now is not None:
            yield from ((*now.key, *w) for w in now.windows_ready(last=True))

    return _map_rows(dealt, windows, f"conv_id {id_type}, segment long, window int, text string, loss array<struct<begin:int,end:int>>, repeated int, complete boolean")


def window_turns(text: str, repeated: int = 0) -> list[tuple[str, str]]:
    """Role and text of the turns of a window, without those repeated."""
    return [tuple(unescape(x) for x in turn.removesuffix(END).split(SEPARATOR)) for turn in text.split(START)[1 + repeated :]]


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, what its formatted windows say: conv_id, n_turns, turns_sha256 (role and text of each turn, each followed by a newline), loss_chars, loss_sha256 (all text to learn) and formatted_chars.

    Conversations whose windows lie side by side are read where they are. Only the
    longer ones are shuffled, and read window by window: a digest takes its text in
    order, so one task reads each, in bounded memory.
    """
    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        held, size = [], 0
        for conv, segment, window, text, loss, repeated, complete in rows:
            if held and (held[-1][:3] != (conv, segment, window - 1) or size > HELD_CHARS):
                yield from held
                held, size = [], 0
            turns = window_turns(text, repeated)
            learnt = "".join(unescape(text[x["begin"] : x["end"]]) for x in loss)
            held.append((conv, segment, window, len(turns), "".join(f"{role}\n{said}\n" for role, said in turns), learnt, len(learnt), len(text), None, None))
            size += len(text)
            if complete and held[0][2] == 0:
                yield conv, segment, 0, *digests(held)
                held, size = [], 0
        yield from held

    def digests(parts: Iterator[tuple]) -> tuple:
        """Sums and digests over the windows of one conversation, in order."""
        turns, learnt, sums = hashlib.sha256(), hashlib.sha256(), np.zeros(3, np.int64)
        for _, _, _, n, said, loss, loss_chars, chars, *_ in parts:
            turns.update(said.encode())
            learnt.update(loss.encode())
            sums += (n, loss_chars, chars)
        return int(sums[0]), None, None, int(sums[1]), int(sums[2]), turns.hexdigest(), learnt.hexdigest()

    def finish(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, parts in groupby(rows, lambda row: row[0]):
            first = next(parts)
            yield first[:3] + digests(chain([first], parts)) if first[8] is None else first

    types = f"conv_id {windows.schema['conv_id'].dataType.simpleString()}, segment long, window int, n_turns long, turns string, learnt string, loss_chars long, formatted_chars long, turns_sha256 string, loss_sha256 string"
    parts = _map_rows(windows.select("conv_id", "segment", "window", "text", "loss", "repeated", "complete"), read, types)
    found = _map_rows(parts.repartition("conv_id").sortWithinPartitions("conv_id", "segment", "window"), finish, types)
    return found.select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
