"""The hash tree against one built in memory."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from casaflux.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string"


def hashed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars, _ = row
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def plain_top(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [hashed(*nodes[i: i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, "es": 9}, {None: 3, "": 1, "en": 130, "ñ": 65, "z": 2}])
def test_roots_and_paths(spark, sizes):
    rows = [(i * 7 % 1000, f"text {i}" if i % 5 else None, lang, None, i, "x") for lang, n in sizes.items() for i in range(n)]
    sealed = manifest.manifest(spark.createDataFrame(rows, SCHEMA), "text").withColumn("again", manifest.root_from(F.col("leaf"), F.col("path")))
    by_lang = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in sizes}
    order = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    root = plain_top([plain_top([plain_leaf(r) for r in by_lang[lang]]) for lang in order])
    found = sealed.withColumn("other", manifest.root_from(F.sha2("leaf", 256), F.col("path"))).collect()
    assert {row.leaf for row in found} == {plain_leaf(r) for r in rows} and len(found) == len(rows)
    assert all(row.root == root == row.again != row.other for row in found)


def test_odd_rows(spark):
    rows = [(None, None, None, None, None, None), (1, "a", "en", "s", 1, "x"), (1, "a", "en", "s", 1, "x"), (1, "b", "en", "s", 1, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = manifest.manifest(docs)
    assert found.count() == 4 and found.select("root").distinct().count() == 1
    assert manifest.manifest(docs.limit(0)).count() == 0
