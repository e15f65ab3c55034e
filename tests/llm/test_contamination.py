"""Benchmark passages against a plain search of every window in every text. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from casaflux.llm import contamination

WORD = re.compile(r"[0-9a-z\u0080-\U0010ffff]+")


def plain_words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))


def plain_search(text: str | None, items: list[tuple], window: int) -> tuple:
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        item = plain_words(item)
        size = min(window, len(item))
        cut = {tuple(item[i: i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i: i + size]) in cut:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    ids = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), ids, bool(hit)


def test_matches_a_plain_search(spark):
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice(["Sol", "luna", "día", "niño", "x1", "Éa"]) + rng.choice(["", ",", "s"]) for _ in range(n))
    items = [(i, prose(n)) for i, n in enumerate([12, 30, 10, 11, 4, 6, 2, 25])]
    items += [(20, items[1][1]), (21, None), (22, ""), (None, "luna! ¿día"), (23, "rare"), (24, "uno dos tres uno dos tres uno dos tres uno dos tres")]
    texts = [None, "", "?!", "a", "a rare word", prose(2000), "uno dos tres " * 9]
    texts += [prose(rng.randrange(40)) + " " + items[i % 8][1][rng.randrange(20):] + " " + prose(30) for i in range(60)]
    rows = [*enumerate(texts), (5, texts[5]), (None, texts[8]), (None, "clean")]
    docs = spark.createDataFrame([(i, text, "other") for i, text in rows], "doc_id long, text string, window string")
    for window in (10, 3):
        found = contamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"), window).collect()
        named = [(item_id, item) for item_id, item in items if item_id is not None]
        assert Counter(map(tuple, found)) == Counter((i, *plain_search(text, named, window)) for i, text in rows)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(row.n_words, row.contaminated) for row in contamination.find_passages(docs, items).collect()] == [(2, False)]
    assert contamination.find_passages(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
