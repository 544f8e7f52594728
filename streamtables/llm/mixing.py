"""Mix the sources of a corpus to target weights, with a limit on how often a source repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words: runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: A source's documents fall into so many seeded buckets; a fraction of a repetition takes the lowest ones.
BUCKETS = 4096


def source_targets(sources: DataFrame, total: Column | float, max_epochs: float) -> DataFrame:
    """Water-filling: add `target` to sources (source, weight, source_size).

    The total is shared by weight. Sources whose share is above max_epochs times
    their size are clamped there, and the excess goes to the others by weight,
    until none is above. Which sources are clamped follows from their order by
    size over weight: source k is, if its share of what the smaller ones leave
    is above its limit.
    """
    limit = max_epochs * F.col("source_size")
    filled = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_first())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    after = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    ranked = sources.withColumn("_level", level).withColumn("_open", F.col("_level") * F.col("weight") <= limit)
    # Once one source stays below its limit, all later ones do, at the same level.
    shared = F.first(F.when(F.col("_open"), F.col("_level")), ignorenulls=True).over(filled.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ranked.withColumn("target", F.least(limit, F.coalesce(shared * F.col("weight"), limit))).drop("_level", "_open")


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, max_epochs: float = 2.0, seed: int = 17,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Documents with how much of each the mix takes.

    Sources in code point order, null last, get the weights in turn. They share
    `share` times all words; no source gets more than `max_epochs` times its own.
    A source's documents are taken as many whole times as fit its target; the rest
    is a seeded choice of documents, made by the hash of id and text. The documents
    of the one bucket that the target cuts are each taken in part.

    Adds, or replaces, size (words; null text: 0), source_size, target and taken (words, repeats
    counted). A source without words has target 0. Rows that repeat are taken alike.
    """
    documents = documents.drop("size", "source_size", "target", "taken")
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_column).cast("string"), F.xxhash64(text_column)), F.lit(BUCKETS))
    sized = documents.withColumns({"size": F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long"), "_draw": draw})
    parts = documents.select(F.col(source_column).alias("source"), F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"), draw.alias("_draw"))
    parts = parts.groupBy("source", "_draw").agg(F.sum("size").alias("size"))
    sources = parts.groupBy("source").agg(F.sum("size").alias("source_size"), F.collect_list(F.struct("_draw", "size")).alias("_parts"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    every = F.sum("source_size").over(Window.partitionBy())
    targets = source_targets(sources.withColumns({"weight": weight, "_all": every * F.lit(share)}), F.col("_all"), max_epochs)
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    # Walk the buckets in order until the words left over from whole repetitions run out.
    cut = F.aggregate(
        F.array_sort("_parts"), F.struct(F.lit(-1).cast("long").alias("at"), F.lit(0.0).alias("part"), (F.col("target") - F.col("_rounds") * F.col("source_size")).alias("left")),
        lambda done, x: F.when(done.left <= 0, done).otherwise(F.struct(x["_draw"].alias("at"), F.least(F.lit(1.0), F.coalesce(F.try_divide(done.left, x["size"]), F.lit(1.0))).alias("part"), (done.left - x["size"]).alias("left"))))
    plan = targets.withColumn("_rounds", rounds).withColumn("_cut", cut).select(F.col("source").alias("_source"), "source_size", "target", "_rounds", "_cut")
    extra = F.when(F.col("_draw") < F.col("_cut.at"), F.col("size")).when(F.col("_draw") == F.col("_cut.at"), F.round(F.col("size") * F.col("_cut.part"))).otherwise(F.lit(0))
    return (sized.join(plan, sized[source_column].eqNullSafe(plan["_source"]), "left")
            .withColumn("taken", (F.col("_rounds") * F.col("size") + extra).cast("long"))
            .drop("_source", "_draw", "_rounds", "_cut"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, at weights 5, 2 and 1 in turn."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(documents).select("doc_id", "size", "source_size", "target", "taken")
