"""Spelling variants: words of a corpus that are one edit apart, and the form each one leads to.

One inserted, deleted or replaced letter changes a word's letters, taken as a set of numbered
letters, in at most two places. The letters are dealt into parts; whichever two parts an edit
touches, the others stay equal. So each word gets one signature for every way to leave parts out,
and near words share at least one. As an edit also leaves one half of the word as it was, a
signature names that half too. Words that share a signature are then compared letter by letter.

Joins here are sort-merge joins by hint. Spark judges a stored table by its compressed files, which
are small for a vocabulary, and would send it, or all signatures made from it, through the driver.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F

from casaflux.llm.common import lower_ascii, stored

RUN = r"[A-Za-zÀ-ÿ]+"
PARTS = 4


def words(docs: DataFrame) -> DataFrame:
    """One row (doc_id, word) for each run of Latin letters in the texts, with A-Z in lower case."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("word"))
    return runs.select("doc_id", lower_ascii(F.col("word")).alias("word"))


def letter_parts(word: Column) -> Column:
    """For each part of the alphabet, a number for the word's letters that belong to it."""
    letters = F.array_sort(F.split(word, ""))

    def part(number: int) -> Column:
        return F.xxhash64(F.array_join(F.filter(letters, lambda letter: F.ascii(letter) % PARTS == number), ""))

    return F.array(*map(part, range(PARTS)))


def signatures(half: Column, length: Column, changed: int) -> list[Column]:
    """Keys that words share if at most `changed` parts and one half of the word differ.

    `half` is the size of the half that stays, `length` that of the shorter word.
    """
    kept = [[p for p in range(PARTS) if p not in left_out] for left_out in combinations(range(PARTS), changed)]
    ends = [F.substr("word", F.lit(1), half), F.substr("word", F.char_length("word") - half + 1, half)]
    return [F.xxhash64(F.lit(f"{changed} {side} {parts}"), length, end, *(F.col("parts")[p] for p in parts))
            for side, end in enumerate(ends) for parts in kept]


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """All pairs (a, b) of words that differ by one inserted, deleted or replaced letter, once each."""
    rows = vocabulary.select("word", letter_parts(F.col("word")).alias("parts"), F.char_length("word").alias("length"))
    half = F.floor(F.col("length") / 2)
    same = signatures(half, F.col("length"), 2)
    shorter = signatures(half, F.col("length"), 1)
    longer = signatures(F.floor((F.col("length") - 1) / 2), F.col("length") - 1, 1)
    one = rows.select(F.col("word").alias("a"), F.explode(F.array(*same, *shorter)).alias("key"))
    other = rows.select(F.col("word").alias("b"), F.explode(F.array(*same, *longer)).alias("key"))
    ordered = (F.char_length("a") < F.char_length("b")) | (F.col("a") < F.col("b"))
    return one.join(other.hint("merge"), "key").where(ordered & (F.levenshtein("a", "b", 1) == 1)).select("a", "b").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """Rows (word, root): the end of the chain that starts at each word and follows (word, form).

    Each round doubles the length of the chains followed, until none goes on.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        moved = roots.where("moved").limit(1).count()
        roots = roots.drop("moved")
        if not moved:
            return roots


def variants(words: DataFrame, least: int = 5, length: int = 6, times: int = 5) -> DataFrame:
    """The spelling that each frequent word is a variant of.

    `words` has one row `word` per occurrence. Words of fewer than `length` letters or `least`
    occurrences are left out. Two words are near if they differ by one inserted, deleted or replaced
    letter. A word's form is its most frequent near word, the first in character order among equals,
    if that occurs at least `times` times as often. Returns word, form (null if none), root (the end
    of the chain of forms, the word itself if it has none), n, n_near (near words) and form_n. Null
    words are ignored, as are other columns; an empty table gives an empty result.
    """
    counts = words.where(F.char_length("word") >= length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(counts.where(F.col("n") >= least), "vocabulary")
    pairs = stored(near_pairs(vocabulary), "near-words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    known = both.join(vocabulary.select(F.col("word").alias("b"), F.col("n").alias("b_n")).hint("merge"), "b")
    best = known.groupBy(F.col("a").alias("word")).agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("rank"), "b")).alias("best"))
    frequent = -F.col("best.rank") >= times * F.col("n")
    judged = stored(vocabulary.join(best.hint("merge"), "word", "left").select(
        "word", F.when(frequent, F.col("best.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.rank")).alias("form_n")), "forms")
    roots = last_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
