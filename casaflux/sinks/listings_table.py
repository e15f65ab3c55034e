"""The typed listings table: Parquet partitioned by crawl run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from casaflux.schemas import LISTING_FIELDS, LISTINGS_TABLE_COLUMNS

LISTINGS_TABLE_SCHEMA = T.StructType(
    [T.StructField("run_id", T.StringType()), T.StructField("region", T.StringType()),
     T.StructField("items_offset", T.IntegerType()), T.StructField("fetched_at", T.TimestampType()),
     T.StructField("tab_pos", T.IntegerType()), T.StructField("section_pos", T.IntegerType()),
     T.StructField("item_pos", T.IntegerType())]
    + [T.StructField(name, kind) for name, kind in LISTING_FIELDS])


def write_listings_table(listings: DataFrame, path: str) -> None:
    """Write listing rows partitioned by run_id; each run written replaces only its own partition."""
    (listings.select(*LISTINGS_TABLE_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path))


def read_listings_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the listings table back with its fixed schema and column order."""
    return spark.read.schema(LISTINGS_TABLE_SCHEMA).parquet(path).select(*LISTINGS_TABLE_COLUMNS)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _fingerprint(df: DataFrame, prefix: str) -> DataFrame:
    """Row count and an order-free checksum of all columns, per run."""
    digest = F.xxhash64(*[F.col(c) for c in df.columns if c != "run_id"]).cast("decimal(38,0)")
    return df.groupBy("run_id").agg(F.count(F.lit(1)).alias(prefix + "_rows"), F.sum(digest).alias(prefix + "_sum"))


MANIFEST = "_manifest"
MANIFEST_SCHEMA = "in_rows long, in_sum decimal(38,0), t_rows long, t_sum decimal(38,0), run_id string"


def _first_files(spark: SparkSession, table_path: str, runs: list[str]) -> dict[str, str]:
    """One data file of each run; its name changes whenever the run is written again."""
    if not runs or not _exists(spark, table_path):
        return {}
    table = spark.read.schema(LISTINGS_TABLE_SCHEMA).parquet(table_path).where(F.col("run_id").isin(runs))
    return {r[0]: r[1] for r in table.groupBy("run_id").agg(F.min("_metadata.file_path")).collect()}


def flatten_new_runs(spark: SparkSession, responses: DataFrame, table_path: str, flatten) -> list[str]:
    """Bring the run-partitioned listings table at `table_path` up to date with `responses`.

    A run counts as complete when its manifest (written after its data) records the same input
    fingerprint as the responses now hold, and the table's rows for it still match the
    fingerprint recorded at write time. Every other run present in the responses is flattened
    again and its partition replaced whole; complete runs are not touched. A run that no longer
    gives any rows is recorded as empty, which hides its old rows from `read_updated_table`.
    Only small per-run rows reach the driver. Returns the runs that were written.
    """
    inputs = {r["run_id"]: (r["in_rows"], r["in_sum"]) for r in _fingerprint(responses, "in").collect()}
    manifest, table = {}, {}
    if _exists(spark, f"{table_path}/{MANIFEST}"):
        manifest = {r["run_id"]: r for r in
                    spark.read.schema(MANIFEST_SCHEMA).parquet(f"{table_path}/{MANIFEST}").collect()}
    if _exists(spark, table_path):
        for r in _fingerprint(read_listings_table(spark, table_path), "t").collect():
            table[r["run_id"]] = (r["t_rows"], r["t_sum"])

    def is_complete(run: str) -> bool:
        m = manifest.get(run)
        return (m is not None and (m["in_rows"], m["in_sum"]) == inputs[run]
                and (m["t_rows"] == 0 or table.get(run) == (m["t_rows"], m["t_sum"])))

    todo = [run for run in sorted(inputs) if not is_complete(run)]
    if todo:
        before = _first_files(spark, table_path, todo)
        write_listings_table(flatten(responses.filter(F.col("run_id").isin(todo))), table_path)
        after = _first_files(spark, table_path, todo)
        filled = [run for run in after if after[run] != before.get(run)]
        written = _fingerprint(read_listings_table(spark, table_path).filter(F.col("run_id").isin(filled)), "t")
        fps = spark.createDataFrame([(run, *inputs[run]) for run in todo],
                                    "run_id string, in_rows long, in_sum decimal(38,0)")
        entry = fps.join(written, "run_id", "left").select(
            "in_rows", "in_sum", F.coalesce("t_rows", F.lit(0)).alias("t_rows"), "t_sum", "run_id")
        (entry.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id")
         .parquet(f"{table_path}/{MANIFEST}"))
    return todo


def read_updated_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The listings table that `flatten_new_runs` keeps, without runs recorded as empty."""
    table = read_listings_table(spark, table_path)
    if not _exists(spark, f"{table_path}/{MANIFEST}"):
        return table
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{table_path}/{MANIFEST}")
    return table.join(manifest.where("t_rows = 0").select("run_id"), "run_id", "left_anti").select(*table.columns)
