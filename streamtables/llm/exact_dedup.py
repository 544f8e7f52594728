"""Find documents with the same text, white space aside, by lists of chunk identifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A chunk ends at the first of these letters after at least CHUNK characters, or, where
#: none follows soon, after twice as many. The rule looks at nothing but the text itself.
CHUNK = 1024
CHUNK_PATTERN = rf"(?s).{{{CHUNK}}}.{{0,{CHUNK - 1}}}?[etaEÉñ.]|.{{1,{2 * CHUNK}}}"

#: Copies of one text are dealt to so many parts, so that no task gets them all.
PARTS = 256


def chunks_of(text: Column) -> Column:
    """White space taken out, then cut where the content says."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\f\r", ""), F.lit(CHUNK_PATTERN), F.lit(0))


def chunk_name(chunk: Column) -> Column:
    return F.unhex(F.sha2(chunk, 256))


def clashing_chunks(texts: DataFrame) -> list[bytes]:
    """Names that different chunks share: each distinct chunk of a column `text` is shuffled once to its name and compared."""
    chunk = texts.select(F.explode(chunks_of(F.col("text"))).alias("chunk")).select(chunk_name(F.col("chunk")).alias("name"), "chunk").distinct()
    return [bytes(r.name) for r in chunk.groupBy("name").count().where("count > 1").select("name").collect()]


def exact_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: which group of equal texts it is in, and which row of the group stays.

    Texts are equal when they are the same without ASCII white space; null counts
    as empty. Each text is cut where its content says. Chunks are named by digest,
    and each name is verified to stand for one chunk. A document's recipe, the
    ordered list of its names, is all that is compared after that, so long texts
    aren't moved again. The row with the most code points before normalising stays,
    then the smallest id (null last), and of rows that repeat both, one.

    Columns: id, keep_id, group_size, kept, text_sha256 (of the normalised text), and
    row, a hash of id and text.
    """
    clashes = clashing_chunks(documents.select(F.col(text_column).alias("text")))
    # A chunk whose name isn't its own goes by its bytes; with this digest that is not known to happen.
    name = (lambda c: F.when(chunk_name(c).isin(clashes), c.cast("binary")).otherwise(chunk_name(c))) if clashes else chunk_name
    recipes = (documents.select(F.xxhash64(F.col(id_column).cast("string"), text_column).alias("hash"), F.col(id_column).alias("id"), F.coalesce(F.length(text_column), F.lit(0)).alias("length"), chunks_of(F.col(text_column)).alias("chunks"))
               .select("hash", "id", "length", F.sha2(F.array_join("chunks", ""), 256).alias("text_sha256"), F.transform("chunks", name).alias("recipe"))
               .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    best = F.min(F.struct((-F.col("length")).alias("shorter"), F.col("id").isNull().alias("no_id"), "id", "row"))
    # A group goes to the parts that hold its rows, instead of all rows to the group.
    recipes = recipes.withColumn("part", F.pmod("row", F.lit(PARTS)).cast("int"))
    groups = recipes.groupBy("recipe").agg(F.count("*").alias("group_size"), best.alias("best"), F.collect_set("part").alias("parts"))
    return recipes.join(groups.select("recipe", "group_size", "best", F.explode("parts").alias("part")), ["recipe", "part"]).select(F.col("id").alias(id_column), F.col("best.id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256", F.col("hash").alias("row"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with equal text, and the document of each that stays."""
    return exact_groups(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("row")
