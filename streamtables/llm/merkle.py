"""A Merkle manifest of a dataset: one digest that vouches for every row, and for each row the proof.

Rows of a group (a language, a source, ...) are the leaves of a tree, and the
groups' own roots are the leaves of the tree above them. At each level, runs of
`fanout` neighbours become one parent: the first node of each run is joined with its
siblings, which compute its index from their own, and emits the parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Where a node stands: its tree, and its number there from 0 on.
_PLACE = ["tree", "at"]


def row_digest(*fields: str | Column) -> Column:
    """SHA-256 (lower-case hex) of a row's fields, each as `-` if null, else as its size in bytes, `:` and its text."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with their number within `tree`, `at`, by the given order.

    Sorted by range, so that one tree may fill many partitions; only the number of
    rows per partition and tree is added up.
    """
    found = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).checkpoint().withColumn("_id", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_id", 33))
    parts = found.groupBy("tree", "_part").agg(F.min("_id").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return found.join(parts, ["tree", "_part"]).withColumn("at", F.col("_id") + F.col("_shift")).drop("_id", "_part", "_shift")


def _levels(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels of the trees over nodes (tree, at, digest), lowest first, and the root of each tree with its level.

    Levels above the first have tree, at, digest and run, the digests below a node.
    """
    size = (nodes.agg(F.max("at")).first()[0] or 0) + 1
    levels, tops = [nodes], []
    while True:
        nodes = levels[-1].select(*_PLACE, "digest")
        if size == 1:
            tops.append(nodes.select("tree", "digest", F.lit(len(tops)).alias("level")))
            return levels, reduce(DataFrame.union, tops)
        slot = F.col("at") % fanout
        siblings = nodes.where(slot > 0).select("tree", (F.col("at") - slot).alias("at"), F.struct(slot.alias("slot"), "digest").alias("_sibling"))
        runs = nodes.where(slot == 0).join(siblings, _PLACE, "left").groupBy(*_PLACE, "digest").agg(F.array_sort(F.collect_list("_sibling")).alias("_siblings"))
        run = F.concat(F.array("digest"), F.transform("_siblings", lambda x: x["digest"]))
        alone = (F.col("at") == 0) & (F.size("_siblings") == 0)
        above = runs.select("tree", (F.col("at") / fanout).cast("long").alias("at"), alone.alias("alone"), run.alias("run")).checkpoint()
        tops.append(above.where("alone").select("tree", F.col("run")[0].alias("digest"), F.lit(len(tops)).alias("level")))
        levels.append(above.where("NOT alone").select(*_PLACE, F.sha2(F.array_join("run", ""), 256).alias("digest"), "run"))
        size = -(-size // fanout)


def _with_paths(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The lowest level's nodes with all that `tops` tells of their tree; `path` is extended by the siblings on the way up."""
    told = [c for c in tops.columns if c not in ("tree", "level", "path")]
    above = None
    for level in reversed(range(len(levels))):
        nodes = levels[level]
        found = nodes.where("at = 0").join(tops.where(F.col("level") == level).drop("level"), "tree")
        if above is not None:
            parents = above.select("tree", F.col("at").alias("_up"), F.col("run").alias("_run"), F.col("path").alias("_path"), *told)
            slot = (F.col("at") % fanout).cast("int")
            step = F.struct(F.array_join(F.slice("_run", F.lit(1), slot), "").alias("left"), F.array_join(F.slice("_run", slot + 2, F.lit(fanout)), "").alias("right"))
            joined = nodes.withColumn("_up", (F.col("at") / fanout).cast("long")).join(parents, ["tree", "_up"])
            found = found.unionByName(joined.withColumn("path", F.concat(F.array(step), "_path")).drop("_up", "_run", "_path"))
        # Each level is written, so that plans stay short however high the trees are.
        above = found.checkpoint() if level else found
    return above


def merkle_manifest(rows: DataFrame, digest: Column, group: str, order: str, fanout: int = 8, beside: dict[str, Column] | None = None) -> DataFrame:
    """One row per input row: `order`'s value as id, leaf, subroot (of its group's tree), root (of all) and path.

    `path` lists, from leaf to root, the digests that stand left and right of one's own
    in the text that the parent is the digest of; `folded` and `proof_text` use it.
    `beside` names further columns to keep. Groups go by UTF-8 order, null first, and
    rows within one by `order`, null first, then by digest; repeated rows are leaves
    of their own. A single node is its tree's root; otherwise also a run of one has a
    parent. An empty table has no rows and no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = {"id": F.col(order), "digest": digest, **(beside or {})}
    leaves = numbered(rows.select(tree.alias("tree"), *(c.alias(name) for name, c in kept.items())).checkpoint(), "id", "digest").checkpoint()
    levels, tops = _levels(leaves, fanout)
    groups = numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", F.col("level").alias("height")), "name").checkpoint()
    above, root = _levels(groups, fanout)
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    groups = _with_paths(above, root.select("tree", "level", nothing.alias("path"), F.col("digest").alias("root")), fanout)
    tops = groups.select(F.col("name").alias("tree"), F.col("height").alias("level"), "path", F.col("digest").alias("subroot"), "root").checkpoint()
    return _with_paths(levels, tops, fanout).select("id", F.col("digest").alias("leaf"), "subroot", "root", "path", *(beside or {}))


def folded(leaf: str | Column, path: str = "path") -> Column:
    """The root that follows from a leaf and its siblings: equal to the manifest's only if the row is unchanged."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_text(path: str = "path") -> Column:
    """All siblings from leaf to root, left to right, as one text."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")
