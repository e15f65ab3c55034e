"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables) and returns a DataFrame. Its result is written as
Parquet and read again as the next stage's documents. All stages but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from casaflux.llm import mixing, near_duplicates, packing, personal_data, quality
from casaflux.llm.common import documents, stored
from casaflux.llm.tokens import vocabulary_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that the learnt quality rules reject."""
    return quality.good_documents(docs).select(*COLUMNS)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each class of near copies: the one with the smallest doc_id.

    Rows without a doc_id can't be compared and stay.
    """
    classes = near_duplicates.near_duplicates(docs)
    copies = classes.where("doc_id != class_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(*COLUMNS)
    named, unnamed = kept.where("doc_id IS NOT NULL"), kept.where("doc_id IS NULL")
    return named.dropDuplicates(["doc_id"]).unionByName(unnamed)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put a placeholder wherever a text holds personal data."""
    return personal_data.mask(docs, personal_data.fit(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for, or not at all."""
    mixed = mixing.mix(docs).where("copies > 0")
    return mixed.withColumn("_turn", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2048.

    The workers still hold memory from the stages before, so they remember fewer words.
    """
    return packing.pack_documents(docs, vocabulary_path(), remembered=150_000)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_class),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; return the packed pieces."""
    docs = documents(spark, tables)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
