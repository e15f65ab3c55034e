"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from casaflux.storage import shared_folder

ROWS_AT_ONCE = 500


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """The corpus: one row per document with doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(f"{tables}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the cluster's shared folder and read it back.

    Later steps then read a table that survives the loss of an executor, instead of running
    the steps behind it again.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, schema: str, start: Callable[[], Callable[[dict[str, list]], dict]]) -> DataFrame:
    """Run a Python function over batches of rows, given and returned as lists by column name.

    `start` runs once per task and returns that function, so a model or tokenizer loads once.
    The function gets at most `ROWS_AT_ONCE` rows, so that few texts are held as Python objects.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                out = function(batch.slice(at, ROWS_AT_ONCE).to_pydict())
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def sample_of_each(df: DataFrame, key: str, most: int) -> DataFrame:
    """At most `most` rows of each `key`, those with the smallest hashes of `doc_id`.

    Keys are few and may hold any share of all rows. Rows are counted first, and a bound on
    the hash lets about four times the wanted number through, so the ranking stays small.
    """
    counts = df.groupBy(F.col(key).alias("_of")).agg(F.count(F.lit(1)).alias("_n"))
    place = F.xxhash64("doc_id") / F.lit(2.0 ** 64) + 0.5
    near = df.join(F.broadcast(counts), F.col(key) == F.col("_of")).where(place * F.col("_n") <= 4 * most + 100)
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.xxhash64("doc_id"), "doc_id"))
    return near.withColumn("_rank", rank).where(F.col("_rank") <= most).drop("_of", "_n", "_rank")


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and all other characters as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
