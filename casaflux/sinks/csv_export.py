"""The flat CSV export: UTF-8, Excel dialect, header of column titles, one folder per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from casaflux.functions.vocab import EXPORT_COLUMNS, EXPORT_HEADER

CSV_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
    "emptyValue": "", "nullValue": "", "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
"""Quote only when needed and double embedded quotes. Rows end in a line feed: with a longer
separator the writer would also put it in place of line feeds inside texts."""


def write_listings_csv(rows: DataFrame, path: str, run_column: str = "run_id") -> None:
    """Write export rows under `path`, one `run_id=<stamp>` folder per run.

    Only the folders of the runs in `rows` are written, whole; each part file starts with the header row.
    """
    titled = rows.select(run_column, *[F.col(c).alias(t) for c, t in zip(EXPORT_COLUMNS, EXPORT_HEADER)])
    (titled.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(run_column)
     .options(**CSV_OPTIONS).csv(path))


def read_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back into the 27 text columns (plus the run folder's stamp)."""
    schema = T.StructType([T.StructField(t, T.StringType()) for t in EXPORT_HEADER]
                          + [T.StructField("run_id", T.StringType())])
    raw = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
    renamed = raw.select(F.col("run_id").cast("string").alias("run_id"),
                         *[F.col(f"`{t}`").alias(c) for c, t in zip(EXPORT_COLUMNS, EXPORT_HEADER)])
    return renamed.na.fill("", EXPORT_COLUMNS)
