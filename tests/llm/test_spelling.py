"""Spelling variants against a comparison of every word with every other. The words are made up."""

from __future__ import annotations

import random
from collections import Counter

from casaflux.llm import spelling
from casaflux.llm.common import stored


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_matches_all_pairs(spark):
    rng = random.Random(8)
    counts = Counter()
    for _ in range(60):
        word = "".join(rng.choices("aeiñstÉ", k=rng.randrange(5, 12)))
        counts[word] += rng.choice([5, 30, 1000])
        for _ in range(6):
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "ss", "e"]) + word[at + rng.randrange(2):]
            counts[word] += rng.choice([4, 5, 6, 25, 150])
    words = spark.createDataFrame([(w, 0) for w, n in counts.items() for _ in range(n)] + [(None, 0)], "word string, n int")
    known = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    near = {w: [v for v in known if one_edit(w, v)] for w in known}
    form = {}
    for word, n in known.items():
        best = min(near[word], key=lambda v: (-known[v], v), default=None)
        if best and known[best] >= 5 * n:
            form[word] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    assert any(form.get(form.get(w)) for w in known)
    want = {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    found = list(map(tuple, spelling.variants(words).collect()))
    assert set(found) == want and len(found) == len(want)
    assert spelling.variants(words.limit(0)).count() == 0


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "El NIÑO, d'été 2x\nÉL", 0), (2, None, 0), (3, "", 0)], "doc_id long, text string, word int")
    assert [row.word for row in spelling.words(docs).collect()] == ["el", "niÑo", "d", "été", "x", "Él"]


def test_no_table_of_words_passes_through_the_driver(spark):
    """A stored vocabulary looks small by its files, yet has many signatures for each word."""
    words = spark.createDataFrame([("maison",), ("maisons",)] * 5 + [("maisons",)] * 20, "word string")
    vocabulary = stored(words.groupBy("word").count(), "vocabulary")
    for result in (spelling.near_pairs(vocabulary), spelling.variants(words)):
        assert result.count() > 0
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
