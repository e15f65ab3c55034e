"""The training-data jobs over a folder of tables. Each takes (spark, tables) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from casaflux.llm import (chunks, contamination, language, licences, mixing, near_duplicates, packing, personal_data, quality,
                          records, toxicity)
from casaflux.llm.common import documents
from casaflux.llm.tokens import vocabulary_path
from casaflux.storage import shared_folder


def token_records(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token records and read back each one's place, length and checksum."""
    folder = shared_folder(spark, "token-records")
    records.write_records(documents(spark, tables), folder, vocabulary_path())
    return records.read_records(spark, folder)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens: one row per piece of a document."""
    return packing.pack_documents(documents(spark, tables), vocabulary_path())


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every document by learnt rule votes."""
    return quality.judge(documents(spark, tables))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Mix all sources to weights 3, 1, 2 over 150% of all words: what each document contributes."""
    mixed = mixing.mix(documents(spark, tables))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def edit_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint every document and an edited copy, and tell how alike they are."""
    return chunks.compare_with_edits(documents(spark, tables))


def licence_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Find the licence notices in every document."""
    return licences.scan_licences(documents(spark, tables))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document for toxicity, learnt from the labels outside the held-out fifth."""
    docs, labels = documents(spark, tables), spark.read.parquet(f"{tables}/labels.parquet")
    aside = toxicity.held_out(F.col("doc_id"), 5, 0)
    scored = toxicity.score(docs, toxicity.fit(docs, labels.where(~aside)))
    return scored.select("doc_id", aside.alias("held_out"), "score", "predicted")


def language_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Name every document's language, learnt from the documents outside the held-out quarter."""
    docs = documents(spark, tables)
    aside = toxicity.held_out(F.col("doc_id"), 4, 2)
    named = language.identify(docs, language.fit(docs.where(~aside)))
    return named.select("doc_id", aside.alias("held_out"), "lang_pred", "score")


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Put every document into its class of near copies."""
    return near_duplicates.near_duplicates(documents(spark, tables))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Find the personal data in every document."""
    docs = documents(spark, tables)
    return personal_data.find_spans(docs, personal_data.fit(docs))


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Find the passages of benchmark items in every document."""
    return contamination.find_passages(documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))
