"""Batch readers.

Tables live as Parquet under one folder, `<folder>/<name>.parquet` (a file or a folder of
part files). Stored responses are read with the fixed schema of `casaflux.schemas`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from casaflux.schemas import RESPONSES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One business table by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stored search responses, one row per page request, with the fixed response schema.

    `fmt` is "parquet" (typed storage) or "json" (one response object per line).
    """
    reader = spark.read.schema(RESPONSES)
    df = reader.json(path) if fmt == "json" else reader.parquet(path)
    return df.select(*RESPONSES.fieldNames())


def with_stored_order(df: DataFrame, column: str = "line_no") -> DataFrame:
    """Number the rows of a file scan 0, 1, 2, ... in stored order: by file, then by position.

    A scan reads each file split in order, so a row's place is the number of rows in earlier
    splits plus its place within its own split. One small row per split (file, start, first
    row id, count) reaches the driver, as with Spark's own zipWithIndex; the per-split offsets
    go back as a small table joined on the split, never as literals in the plan.
    """
    spark = df.sparkSession
    meta = df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_mid"))
    splits = (meta.groupBy("_file", "_block")
              .agg(F.min("_mid").alias("first"), F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for row in sorted(splits, key=lambda r: (r["_file"], r["_block"])):
        offsets.append((row["_file"], row["_block"], total - row["first"]))
        total += row["n"]
    shifts = spark.createDataFrame(offsets, "_file string, _block long, _shift long")
    numbered = meta.join(shifts, ["_file", "_block"]).withColumn(column, (F.col("_shift") + F.col("_mid")).cast("long"))
    return numbered.drop("_file", "_block", "_mid", "_shift")


def read_region_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """A plain-text region list, one region per line, numbered in file order.

    Lines are split at line feeds only, so a carriage return before it stays in the text; blank
    lines and repeats are kept. Files in other encodings are decoded from bytes.
    """
    if encoding.upper().replace("-", "") == "UTF8":
        raw = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "region")
        return with_stored_order(raw)
    # Other encodings: decode each (small) file whole, then number lines by file and position.
    lines = F.split(F.decode("content", encoding), "\n")
    lines = F.when(F.try_element_at(lines, F.lit(-1)) == "", F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)
    raw = (spark.read.format("binaryFile").load(path)
           .select("path", F.posexplode(lines).alias("pos", "region")))
    counts = raw.groupBy("path").count().collect()
    shift, total = [], 0
    for row in sorted(counts, key=lambda r: r["path"]):
        shift.extend([F.lit(row["path"]), F.lit(total)])
        total += row["count"]
    if not shift:
        return raw.select("region", F.lit(None).cast("long").alias("line_no"))
    return raw.select("region", (F.create_map(*shift)[F.col("path")] + F.col("pos")).cast("long").alias("line_no"))
