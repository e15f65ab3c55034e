"""File stream sources with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                        max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Stream the Parquet files of a folder (or one file) as they appear, with a fixed schema.

    A backlog is taken at most `max_files_per_trigger` files per micro-batch, so batch size
    stays bounded however much has accumulated. A single file is streamed by watching its
    folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def body_digest() -> F.Column:
    """Stand-in for the body when telling identical copies apart: null-aware SHA-256."""
    return F.concat_ws(":", F.col("body").isNull().cast("string"), F.sha2(F.coalesce("body", F.lit("")), 256))


VIEWS_SCHEMA = T.StructType([
    T.StructField("view_id", T.LongType()), T.StructField("listing_id", T.LongType()),
    T.StructField("viewed_at", T.TimestampType()), T.StructField("device", T.StringType()),
    T.StructField("session_id", T.StringType()),
])
