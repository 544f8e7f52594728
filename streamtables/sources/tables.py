"""Reading the stored input tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Where table ``name`` is stored under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root``."""
    return spark.read.parquet(table_path(root, name))


#: File streams take late files, too, however old they are dated.
ANY_AGE = "36500d"


def stream_path(spark: SparkSession, path: str) -> str:
    """``path`` as a file stream source accepts it, whether it is a folder or one file.

    A stream's path must be a folder or a pattern, so a single file is written as
    a pattern that only it matches.
    """
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.getFileStatus(location).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int = 1000) -> DataFrame:
    """Read table ``name`` under ``root`` as a stream of its Parquet files.

    The table may be one file, a folder of part files, or a partitioned folder.
    New files that arrive later in a folder become new micro-batches, oldest
    first; a backlog is taken at most ``max_files_per_trigger`` files per batch.
    """
    path = table_path(root, name)
    reader = (spark.readStream.schema(read_table(spark, root, name).schema)
              .option("maxFileAge", ANY_AGE)
              .option("maxFilesPerTrigger", str(max_files_per_trigger)))
    return reader.parquet(stream_path(spark, path))


def rows_with_schema(spark: SparkSession, rows, schema) -> DataFrame:
    """A table from literal rows and a schema (a ``StructType`` or DDL string)."""
    return spark.createDataFrame(rows, schema)


def conform(df: DataFrame, schema) -> DataFrame:
    """Existing rows reshaped to ``schema``: columns matched by name, reordered and cast.

    Unlike rebuilding a DataFrame from its RDD, this stays a projection that
    Catalyst can optimize.
    """
    if isinstance(schema, str):
        schema = df.sparkSession.createDataFrame([], schema).schema
    return df.to(schema)
