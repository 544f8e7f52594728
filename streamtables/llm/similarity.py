"""Group documents whose sets of word shingles are nearly the same."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.buffers import flat, mix, pieces, ranges, words
from streamtables.llm.components import connected_components
from streamtables.llm.repeats import columns, rolling, whole_buckets

#: Prefixes are longer than needed to share one token by so many less one, so that similar sets share at least so many.
SHARED = 4
#: A shingle is frequent if more than FREQUENT_LEAST documents, and more than one in FREQUENT_SHARE, have it.
FREQUENT_LEAST = 500
FREQUENT_SHARE = 20_000
#: Up to so many rows are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 200_000
#: Members of a large cluster are compared in blocks of about so many.
BLOCK = 2000


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text numbers in order, and hashes in order within each. A-Z count as a-z."""
    upper = (data >= 65) & (data <= 90)
    _, _, hashes, first = words(np.where(upper, data + np.uint8(32), data), bounds)
    count = np.diff(first)
    text = np.repeat(np.arange(len(count)), count)
    short = (count > 0) & (count < size)
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    if len(hashes) >= size:
        whole = np.flatnonzero(text[size - 1 :] == text[: len(text) - size + 1])
        parts.append((text[whole], rolling(hashes, size)[whole]))
    for n in range(1, size):
        if (some := np.flatnonzero(short & (count == n))).size:
            parts.append((some, rolling(hashes, n)[first[some]] + np.uint64(n)))
    text, shingle = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.r_[True, (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])][: len(text)]
    return text[new], shingle[new]


def _digests(texts: int, text: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Size and a digest of each text's set."""
    size = np.bincount(text, minlength=texts)
    total = np.r_[np.uint64(0), np.cumsum(mix(shingle * np.uint64(0xC2B2AE3D27D4EB4F)))][np.r_[0, np.cumsum(size)]]
    return size, mix(np.diff(total) + size.astype(np.uint64)).view(np.int64)


def _index(part_texts: int, text: np.ndarray, shingle: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """Index entries of each text's set: text, key and weight.

    Sets are ordered by class, rare shingles first, then by hash. If two are similar,
    the SHARED first shingles that they have in common lie in the prefixes taken here.
    So they share SHARED - 1 rare ones, which are keys of their own and weigh 1, or
    nearly all that they have in common is frequent. Then pairs of frequent ones are
    keys, which weigh as much as SHARED - 1: each with the next and the one after.
    What only one of two similar sets has can't part all shingles that both have by
    two or more, if the prefix is longer by half of what they may differ in. So keys
    grow with a set's size, not with its square.
    """
    often = np.isin(shingle, frequent)
    order = np.lexsort((shingle, often, text))
    text, shingle, often = text[order], shingle[order], often[order]
    size = np.bincount(text, minlength=part_texts)
    place = np.arange(len(text)) - (np.cumsum(size) - size)[text]
    prefix = size - -(-percent * size // 100) + SHARED
    rare = ~often & (place < prefix[text])
    out = [(text[rare], shingle[rare], np.ones(rare.sum(), np.int32))]
    paired = often & (place < (prefix + (100 - percent) * size // (2 * percent))[text])
    text, shingle = text[paired], shingle[paired]
    for step in (1, 2):
        one = np.flatnonzero(text[step:] == text[:-step])
        out.append((text[one], mix(shingle[one] * np.uint64(0x9FB21C651E98DF25) + shingle[one + step]), np.full(len(one), SHARED - 1, np.int32)))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _new_links(members: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """Links between similar members that no other link joins yet."""
    node, component = members.column("node").to_numpy(), members.column("component").to_numpy().copy()
    data, bounds = flat(members.column("set"))
    size = np.diff(bounds) // 8
    owner = np.repeat(np.arange(len(node)), size)
    shingle = np.unique(np.frombuffer(data.tobytes(), np.uint64), return_inverse=True)[1]
    holders = owner[np.argsort(shingle, kind="stable")]
    count = np.bincount(shingle)
    begin = np.cumsum(count) - count
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for i, own in enumerate(np.split(shingle, np.cumsum(size)[:-1])):
        both = np.bincount(holders[ranges(begin[own], count[own])], minlength=len(node))
        near = np.flatnonzero((100 * both >= percent * (size + size[i] - both)) & (component != component[i]))
        joins, first = np.unique(component[near], return_index=True)
        found.append((np.full(len(first), node[i]), node[near[first]]))
        component[np.isin(component, joins)] = component[i]
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    return columns({"a": a, "b": b})


def similar_documents(documents: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, n_shingles, component_id (the smallest id reachable by links, its own included) and row, a hash of id and text.

    Two documents link when their sets of shingles overlap by `percent` of their
    union, which must be above 75. Words lie between ASCII white space; a text of fewer words is one shingle.
    Null and empty texts have no shingles and link with nothing; rows that repeat
    link with each other. Equal sets are one node of the graph from the start, known
    by a 64-bit digest, so that copies cost a row each.

    Candidates come from an index of prefixes. First each member of an index group is
    compared with the member that shares most with others, as an original does with
    its altered copies. Where that leaves a group in several components, the members
    outside its main one are compared with all others. Groups of frequent shingles
    overlap much, so these are first united to clusters, whose members are compared
    block by block, each pair of blocks on its own.
    """
    if not 75 < percent <= 100:
        raise ValueError("percent must be above 75 and at most 100: less similar sets may share too little to be found by their prefixes")
    id_type = documents.schema[id_column].dataType.simpleString()
    docs = documents.select(F.xxhash64(F.col(id_column).cast("string"), text_column).alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for part, data, bounds in pieces(batch):
                text, shingle = shingle_sets(data, bounds, shingle_words)
                yield part, text, shingle, *_digests(len(part), text, shingle)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, _, size, digest in sets(batches):
            yield columns({"row": part.column("row"), "id": part.column("id"), "n": size, "node": digest})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *(x[2] for x in sets(iter([batch])))]), return_counts=True)
            yield columns({"key": shingle[n > 1].view(np.int64), "n": n[n > 1]})

    limit = max(FREQUENT_LEAST, documents.count() // FREQUENT_SHARE)
    counted = docs.select("text", "row").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") > limit)
    frequent = np.sort(np.array([r.key for r in counted.select("key").collect()], np.int64).view(np.uint64))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, text, shingle, size, digest in sets(batches):
            _, first = np.unique(digest, return_index=True)
            own = np.isin(text, first)
            text, key, weight = _index(len(part), text[own], shingle[own], frequent, percent)
            yield columns({"bucket": key.view(np.int64), "node": digest[text], "n": size[text].astype(np.int32), "weight": weight})

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keys with the same members become one group."""
        for table in whole_buckets(batches):
            key, node = table.column("bucket").to_numpy(), table.column("node").to_numpy()
            new = np.r_[True, (key[1:] != key[:-1]) | (node[1:] != node[:-1])]
            key, node, size, weight = key[new], node[new], table.column("n").to_numpy()[new].astype(np.int64), table.column("weight").to_numpy()[new]
            # Who has no other member of about its size can't be similar to any.
            order = np.lexsort((size, key))
            near = (key[order][1:] == key[order][:-1]) & (100 * size[order][:-1] >= percent * size[order][1:])
            kept = np.sort(order[np.r_[False, near][: len(key)] | np.r_[near, False][: len(key)]])
            key, node, size, weight = key[kept], node[kept], size[kept], weight[kept]
            begin = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            members = np.diff(np.r_[begin, len(key)])
            name = np.repeat(mix(np.add.reduceat(mix(node.view(np.uint64)), begin) + weight[begin].astype(np.uint64)).view(np.int64), members)
            many = np.repeat(members, members) > 1
            yield columns({"group": name[many], "node": node[many], "n": size[many].astype(np.int32), "weight": weight[many], "often": weight[many] > 1})

    def across_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches):
            bucket = table.column("bucket").to_numpy()
            for part in np.split(np.arange(len(bucket)), np.flatnonzero(np.diff(bucket)) + 1):
                yield _new_links(table.slice(part[0], len(part)), percent)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare the sets of each bucket with its first one."""
        for table in whole_buckets(batches):
            bucket, node = table.column("bucket").to_numpy(), table.column("node").to_numpy()
            data, bounds = flat(table.column("set"))
            shingle = np.frombuffer(data.tobytes(), np.uint64)
            size = np.diff(bounds) // 8
            ends = np.r_[0, np.cumsum(size)]
            first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]][: len(bucket)])
            for begin, end in zip(first, np.r_[first[1:], len(bucket)], strict=True):
                known = np.isin(shingle[ends[begin] : ends[end]], shingle[ends[begin] : ends[begin + 1]])
                both = np.diff(np.r_[0, np.cumsum(known)][ends[begin : end + 1] - ends[begin]])
                hit = begin + np.flatnonzero(100 * both >= percent * (size[begin:end] + size[begin] - both))[1:]
                yield columns({"a": np.full(len(hit), node[begin]), "b": node[hit]})

    def packed(size: np.ndarray, shingle: np.ndarray) -> pa.Array:
        offsets = pa.py_buffer((np.r_[0, np.cumsum(size)] * 8).astype(np.int32))
        return pa.Array.from_buffers(pa.binary(), len(size), [None, offsets, pa.py_buffer(shingle)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, shingle, size, digest in sets(batches):
            yield columns({"node": digest, "set": packed(size, shingle)})

    def pack_for(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, shingle, size, digest in sets(batches):
            yield columns({"node": digest, "set": packed(size, shingle), "to": part.column("to")})

    known = docs.mapInArrow(describe, f"row long, id {id_type}, n long, node long").checkpoint()

    # One row stands for all that have the same set.
    named = known.where("n > 0").groupBy("node").agg(F.min("row").alias("row"))

    def sets_of(nodes: DataFrame) -> DataFrame:
        """Whole sets of the given nodes, and of no others."""
        rows = named.join(nodes, "node").select("row").checkpoint()
        few = rows.count() <= BROADCAST_ROWS
        found = docs.select("row", "text").join(F.broadcast(rows) if few else rows, "row").mapInArrow(pack, "node long, set binary").dropDuplicates(["node"])
        return found.checkpoint()

    def verified(pairs: DataFrame) -> DataFrame:
        """Pairs whose whole sets are similar.

        The sets of all b travel once, to a bucket that begins with the set of their a.
        """
        pairs = pairs.checkpoint()
        blocks = pairs.groupBy("a").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        bucket = F.xxhash64("a", "block")
        asked = pairs.join(blocks, "a").withColumn("block", F.pmod(F.xxhash64("b"), F.col("blocks"))).select(F.col("b").alias("node"), bucket.alias("bucket"), F.lit(1).alias("place"))
        heads = blocks.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(F.col("a").alias("node"), bucket.alias("bucket"), F.lit(0).alias("place"))
        wanted = asked.union(heads).join(named, "node").groupBy("row", "node").agg(F.collect_list(F.struct("bucket", "place")).alias("to")).checkpoint()
        few = wanted.count() <= BROADCAST_ROWS
        sets = docs.select("row", "text").join(F.broadcast(wanted) if few else wanted, "row").select("row", "text", "to").mapInArrow(pack_for, "node long, set binary, to array<struct<bucket:long,place:int>>")
        dealt = sets.select(F.explode("to").alias("to"), "node", "set").select("to.bucket", "to.place", "node", "set")
        # Rows that repeat have their set here more than once; links are distinct later.
        return dealt.repartition("bucket").sortWithinPartitions("bucket", "place", "node").select("bucket", "node", "set").mapInArrow(linked, "a long, b long").where("a <> b").checkpoint()

    grouped = (docs.select("row", "text").mapInArrow(index, "bucket long, node long, n int, weight int")
               .repartition("bucket").sortWithinPartitions("bucket", "node").mapInArrow(groups, "group long, node long, n int, weight int, often boolean")
               .groupBy("group", "node", "n", "often").agg(F.sum("weight").alias("weight")).checkpoint())
    close = F.col("n_a") * 100 >= F.col("n_b") * percent, F.col("n_b") * 100 >= F.col("n_a") * percent

    # Similar sets share SHARED - 1 keys or more, so a node with fewer has no partner.
    shared = grouped.join(grouped.groupBy("group").count(), "group").groupBy("node").agg(F.sum(F.col("weight") * F.col("count")).alias("shared"), F.sum("weight").alias("keys"))
    grouped = grouped.join(shared.where(F.col("keys") >= SHARED - 1), "node").drop("keys").checkpoint()
    first = grouped.groupBy("group").agg(F.max(F.struct("shared", "node", "n")).alias("first"))
    grouped = grouped.drop("shared")
    stars = grouped.join(first, "group").select(F.col("first.node").alias("a"), F.col("node").alias("b"), F.col("first.n").alias("n_a"), F.col("n").alias("n_b"), "weight").where("a <> b").where(close[0] & close[1])
    links = verified(stars.groupBy("a", "b").agg(F.sum("weight").alias("weight")).where(F.col("weight") >= SHARED - 1).select("a", "b"))
    parts = connected_components(links)

    placed = grouped.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    main = placed.groupBy("group").agg(F.mode("component", True).alias("main"), F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("group", "main")
    placed = placed.join(main, "group").checkpoint()
    # Components, not their many members, tie the groups of frequent shingles together.
    frequent_groups = placed.where("often").select("group", "component").distinct()
    rings = frequent_groups.join(frequent_groups.groupBy("group").agg(F.min("component").alias("b")), "group").select(F.col("component").alias("a"), "b")
    united = connected_components(rings).select(F.col("node").alias("component"), F.col("component").alias("cluster"))
    clusters = placed.where("often").select("node", "component").distinct().join(united, "component").checkpoint()
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    spread = clusters.join(blocks, "cluster").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    spread = spread.select(F.xxhash64("cluster", F.least(own, "other"), F.greatest(own, "other")).alias("bucket"), "node", "component")
    joined = spread.join(sets_of(clusters.select("node")), "node").select("bucket", "node", "component", "set")
    links = links.union(joined.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(across_blocks, "a long, b long").checkpoint())

    placed = placed.where("NOT often")
    outside = placed.where("component <> main").select("group", F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("component").alias("in_a"), "weight")
    others = placed.select("group", F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("component").alias("in_b"), "main")
    across = (outside.join(others, "group").where("in_a <> in_b AND (in_b = main OR a < b)").where(close[0] & close[1])
              .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("weight").alias("weight")).where(F.col("weight") >= SHARED - 1).select("a", "b"))
    parts = connected_components(links.union(verified(across)))

    nodes = known.where("n > 0").groupBy("node").agg(F.min("id").alias("id")).join(parts, "node", "left").select("node", F.coalesce("component", "node").alias("component"), "id")
    smallest = nodes.join(nodes.groupBy("component").agg(F.min("id").alias("component_id")), "component").select("node", "component_id")
    own = F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id"))
    return known.join(smallest, "node", "left").select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), own.alias("component_id"), "row")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingles overlap by 85% of their union."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=4, percent=85).drop("row")
