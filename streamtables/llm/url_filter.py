"""Allow or block web addresses by rules and, where none fits, by which of two language models they resemble."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.buffers import pieces
from streamtables.llm.language_model import Level, add_level, found, trie_cells
from streamtables.llm.repeats import columns

#: Longest context in bytes, and weight of the shorter context's estimate.
ORDER = 5
PRIOR = 4.0
#: Counts after up to SHORT bytes go to every executor; longer contexts meet by their last SHORT + 1 bytes.
SHORT = 2
#: Addresses of about so many bytes make a chunk.
CHUNK_BYTES = 4 << 20
#: One labelled address in so many isn't counted but calibrates the threshold, over score bins.
CALIBRATE = 5
BINS = 2000

#: Site rules of the page collection: verdict, then host and start of the path.
PAGE_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of an address; both empty where it is null or has no ://."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule for the host or a parent domain whose path the address starts with, and its verdict; else null."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: len(r[1])):
        site, slash, start = text.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def set_apart(host: Column, path: Column) -> Column:
    """Whether a labelled address calibrates the threshold instead of being learnt from."""
    return F.pmod(F.xxhash64(host, path), F.lit(CALIBRATE)) == 0


def chances(cell: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Chance of each cell's byte after its context: counts smoothed with the chance after the context one byte shorter."""
    chance = np.full(len(cell), 1 / 256)
    for order, level in enumerate(levels):
        mine = cell & ((1 << 8 * (order + 1)) - 1)
        context, known = found(level.context, mine >> 8)
        if known.any():
            at, here = found(level.cell, mine)
            chance = (np.where(here, level.n[at], 0) + PRIOR * chance) / (np.where(known, level.total[context], 0) + PRIOR)
    return chance


def _learnt(levels: list[Level], orders: int, cell: np.ndarray, n: np.ndarray) -> list[Level]:
    """levels, with more up to so many orders from the cells that occur."""
    cell, n = cell[n > 0], n[n > 0]
    while len(levels) <= orders:
        levels = add_level(levels, cell, n)
    return levels


def _chunk_cells(urls: pa.Table) -> pa.Table:
    """Each context and byte of a chunk's addresses once: how often either side's examples have it, and how many addresses to score."""
    names = ("allowed", "blocked", "asked")
    cells, sums = [np.zeros(0, np.int64)], [np.zeros((3, 0))]

    def add_up(cell: np.ndarray, n: np.ndarray) -> None:
        own, at = np.unique(cell, return_inverse=True)
        cells.append(own)
        sums.append(np.stack([np.bincount(at, row, len(own)) for row in n]))

    for batch in urls.combine_chunks().to_batches():
        for part, data, bounds in pieces(batch):
            add_up(trie_cells(data, bounds, ORDER), np.stack([np.repeat(part.column(name).to_numpy(), np.diff(bounds)) for name in names]))
    add_up(np.concatenate(cells), np.concatenate(sums, axis=1))
    chunk = np.full(len(cells[-1]), urls["chunk"][0].as_py())
    return pa.Table.from_batches([columns({"chunk": chunk, "cell": cells[-1], **dict(zip(names, sums[-1].astype(np.int64), strict=True))})])


def _ratios(short: tuple[list[Level], list[Level]], cells: pa.Table) -> pa.Table:
    """How much likelier the accepting model finds each cell; contexts with the same ending are all here."""
    cell = cells["cell"].to_numpy()
    allow, block = (np.log(chances(cell, _learnt(levels, ORDER, cell, cells[name].to_numpy()))) for levels, name in zip(short, ("allowed", "blocked"), strict=True))
    return pa.Table.from_batches([columns({"cell": cell, "ratio": allow - block})])


def _scores(urls: pa.Table, ratios: pa.Table) -> pa.Table:
    """Mean ratio over the bytes of each of a chunk's addresses."""
    order = np.argsort(ratios["cell"].to_numpy())
    cell, ratio = ratios["cell"].to_numpy()[order], ratios["ratio"].to_numpy()[order]
    out = []
    for batch in urls.combine_chunks().to_batches():
        for part, data, bounds in pieces(batch):
            each = ratio[np.searchsorted(cell, trie_cells(data, bounds, ORDER))]
            out.append(columns({**{name: part.column(name) for name in ("host", "path", "label", "n")}, "score": np.add.reduceat(each, bounds[:-1]) / np.diff(bounds)}))
    return pa.Table.from_batches(out) if out else pa.table({name: pa.array([], kind) for name, kind in (("host", "string"), ("path", "string"), ("label", "int32"), ("n", "int64"), ("score", "float64"))})


def score_urls(urls: DataFrame) -> DataFrame:
    """Scores of the addresses that no rule decides or that calibrate: host, path, label, n and score.

    urls: distinct host and path, label (1 allowed, 0 blocked, null open) and n, the rows that have it.
    The counts are a distributed table that grows with the examples. Each chunk of
    addresses asks once for a context and byte, so common ones are no hot keys.
    """
    size = urls.agg(F.coalesce(F.sum(F.octet_length("host") + F.octet_length("path") + 1), F.lit(0))).first()[0]
    chunks = max(urls.sparkSession.sparkContext.defaultParallelism, size // CHUNK_BYTES + 1)
    learnt = F.col("label").isNotNull() & ~set_apart(F.col("host"), F.col("path"))
    dealt = urls.select(
        "host", "path", "label", "n", F.concat("host", "path").alias("text"), F.pmod(F.xxhash64("path", "host"), F.lit(chunks)).alias("chunk"), (~learnt).cast("long").alias("asked"),
        *(F.when(learnt & (F.col("label") == side), F.col("n")).otherwise(0).alias(name) for side, name in ((1, "allowed"), (0, "blocked"))))
    cells = dealt.groupBy("chunk").applyInArrow(_chunk_cells, "chunk long, cell long, allowed long, blocked long, asked long").checkpoint()

    sums = [F.sum(name).alias(name) for name in ("allowed", "blocked")]
    ending = lambda places, skip: F.shiftright("cell", 8 * skip).bitwiseAND(F.lit((1 << 8 * places) - 1))
    few = cells.where("allowed + blocked > 0").groupBy(ending(SHORT + 1, 0).alias("cell")).agg(*sums).toArrow()
    short = tuple(_learnt([], SHORT, few["cell"].to_numpy(), few[name].to_numpy()) for name in ("allowed", "blocked"))
    ratios = (cells.groupBy("cell").agg(*sums).groupBy(F.pmod(F.xxhash64(ending(SHORT + 1, 1)), F.lit(chunks)).alias("bucket"))
              .applyInArrow(lambda table: _ratios(short, table), "cell long, ratio double"))
    told = cells.where("asked > 0").select("chunk", "cell").join(ratios, "cell")
    return (dealt.where("asked > 0").groupBy("chunk").cogroup(told.groupBy("chunk"))
            .applyInArrow(_scores, "host string, path string, label int, n long, score double"))


def best_threshold(scored: DataFrame) -> float:
    """The score that best parts allowed from blocked examples; 0 if there are none of either."""
    bins = (scored.where(F.col("label").isNotNull())
            .groupBy("label", F.floor(F.greatest(F.lit(-10.0), F.least(F.lit(9.99), "score")) * (BINS / 20)).alias("bin")).agg(F.sum("n").alias("n")).toArrow())
    held = np.zeros((2, BINS))
    np.add.at(held, (bins["label"].to_numpy(), bins["bin"].to_numpy() + BINS // 2), bins["n"].to_numpy())
    # Share of blocked ones at or above each edge, and of allowed ones below it.
    wrong = held[0][::-1].cumsum()[::-1] / max(1, held[0].sum()) + np.r_[0, held[1].cumsum()[:-1]] / max(1, held[1].sum())
    best = np.flatnonzero(wrong == wrong.min())
    return float((best[len(best) // 2] - BINS // 2) * 20 / BINS) if held.sum(1).all() else 0.0


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...], url_column: str = "url") -> DataFrame:
    """pages with host, path, rule and verdict, and score where no rule decides; columns of these names are replaced.

    Addresses that a rule allows or blocks train two smoothed Markov models of
    variable order, one each. The others are allowed if the difference of their
    log-likelihoods, divided by length, reaches a threshold: the one that best
    parts labelled addresses kept out of the counts. If rules give no examples of
    either side, the threshold is 0. Rows that repeat are judged alike and each
    counted; null and empty addresses, and those without ://, have an empty host and
    path and are judged as such. No page gives no row. Addresses may be of any length.
    """
    host, path = host_and_path(F.col(url_column))
    judged = pages.drop("score").withColumns({"host": host, "path": path})
    rule, said = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = judged.withColumns({"rule": rule, "_said": said})
    urls = judged.groupBy("host", "path").agg((F.first("_said") == "allow").cast("int").alias("label"), F.count("*").alias("n"))
    scored = score_urls(urls).checkpoint()
    threshold = best_threshold(scored)
    verdict = F.coalesce("_said", F.when(F.col("score") >= threshold, "allow").otherwise("block"))
    return judged.join(scored.where("label is null").select("host", "path", "score"), ["host", "path"], "left").withColumn("verdict", verdict).drop("_said")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages to keep by their address."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict", "score")
