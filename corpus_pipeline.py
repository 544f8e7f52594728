"""From raw documents to a training mix: filter, deduplicate, decontaminate and weigh, stage by stage.

Each stage takes what the one before kept. All but the last return documents with
the columns they came with.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables.llm.decontamination import find_benchmark_items
from streamtables.llm.exact_dedup import exact_groups
from streamtables.llm.mixing import mix_sources
from streamtables.llm.similarity import similar_documents
from streamtables.llm.toxicity import fit_toxicity, score_toxicity

#: Documents that score so high are rejected as toxic.
TOXIC = 0.7


def _with_row(docs: DataFrame) -> DataFrame:
    """Add the hash of id and text by which the operators name a row."""
    return docs.withColumn("_row", F.xxhash64(F.col("doc_id").cast("string"), "text"))


def _only(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents named by a column `row`, once each."""
    found = _with_row(docs).join(rows.select(F.col("row").alias("_row")), "_row", "left_semi")
    return found.withColumn("_copy", F.row_number().over(Window.partitionBy("_row").orderBy("_row"))).where("_copy = 1").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, fitted on the labelled ones, doesn't find toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(score_toxicity(F.col("text"), model) < TOXIC)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal text, white space aside."""
    return _only(docs, exact_groups(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones; those without an id are groups of their own."""
    groups = similar_documents(docs)
    group = F.struct("component_id", F.when(F.col("component_id").isNull(), F.col("row")))
    return _only(docs, groups.groupBy(group).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _with_row(docs).join(leaks.select(F.col("row").alias("_row")), "_row", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix of sources takes, with how many words of each."""
    return mix_sources(docs).where("taken > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each result is written to the shared checkpoint folder and read again."""
    folder = f"{spark.conf.get('spark.checkpoint.dir', None) or spark.sparkContext.getCheckpointDir()}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
