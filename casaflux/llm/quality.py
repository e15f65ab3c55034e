"""Weak supervision of text quality: rules vote or abstain, and their error rates are learnt.

Everything runs as Spark expressions. The only values that reach the driver are the counts of
the distinct vote patterns, at most 3 to the power of the number of rules.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from casaflux.llm.common import stored

BLANKS = " \t\n\x0b\f\r"
SPLIT = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 3


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text.

    Windows are sorted by a 64-bit hash, so equal ones are neighbours. Their places in order
    then tell how many new words each one covers.
    """
    def covered(windows: Column) -> Column:
        again = F.filter(windows, lambda w, i: (w["h"] == F.get(windows, i - 1)["h"]) | (w["h"] == F.get(windows, i + 1)["h"]))
        return bound(F.array_sort(F.transform(again, lambda w: w["i"])), lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(x - F.get(at, i - 1), F.lit(WINDOW)))),
            F.lit(0), lambda total, new: total + new))

    def hashed(text: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(text) - WINDOW),
            lambda i: F.struct(F.xxhash64(*(text[i + k] for k in range(WINDOW))).alias("h"), i.alias("i")))

    return F.when(F.size(words) > WINDOW, bound(F.sort_array(hashed(words)), covered)).otherwise(0)


def features(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns to keep, and the counts over each whole text that the rules vote on.

    A null text has no words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    empty = F.array().cast("array<string>")
    length = lambda without: F.length(text) - F.length(F.translate(text, without, ""))
    base = docs.select(
        *keep,
        F.length(F.translate(text, BLANKS, "")).alias("word_chars"),
        length(SYMBOLS).alias("n_symbols"),
        length("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
        length("!|").alias("n_marks"),
        F.when(F.length(trimmed) > 0, F.split(trimmed, SPLIT)).otherwise(empty).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(BLANKS))) > 0).alias("lines"))
    return base.select(
        *keep, F.size("words").alias("n_words"), "word_chars", "n_symbols", "n_capitals", "n_marks",
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"), F.size("lines").alias("n_lines"),
        F.size(F.array_distinct("words")).alias("n_distinct"),
        bound(F.col("words"), repeated_words).alias("n_repeat_words"))


def rules() -> dict[str, Column]:
    """Each rule's vote: 1 for good text, -1 for bad text, 0 where it has nothing to say.

    Rules that look for a defect abstain when they find none, as that says little. One rule
    votes for text that looks like prose.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    ratio = lambda name: F.col(name) / words
    capitals = F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1))
    against = lambda condition: F.when(condition, -1).otherwise(0)
    prose = (ratio("n_symbols") < 0.05) & (ratio("n_marks") < 0.05) & (capitals < 0.2)
    return {
        "prose": F.when(prose, 1).otherwise(0),
        "word_length": against(~ratio("word_chars").between(2, 14)),
        "symbols": against(ratio("n_symbols") > 0.2),
        "marks": against(ratio("n_marks") > 0.2),
        "capitals": against(capitals > 0.4),
        "repeated_lines": against((F.col("n_dup_lines") > 0.3 * F.col("n_lines")) & (F.col("n_dup_lines") > 2)),
        "repeated_words": against(ratio("n_repeat_words") > 0.35),
        "variety": against(F.col("n_distinct") < 1.5 * F.sqrt(words)),
    }


def learn_accuracies(patterns: list[tuple[tuple[int, ...], int]], expected: float = 0.9,
                     rounds: int = 200) -> list[float]:
    """How often each rule's vote is right, by expectation-maximisation.

    `patterns` are distinct combinations of votes with their counts. Quality is unknown: in
    turn, the accuracies give each pattern's chance of good text, and those chances give the
    accuracies. Votes that no other rule contradicts would fit any accuracy, so an expected
    one of 0.9 counts as much as all votes of a rule do.
    """
    accuracies = [expected] * (len(patterns[0][0]) if patterns else 0)
    for _ in range(rounds):
        weights = vote_weights(accuracies)
        good = [1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, votes)))) for votes, _ in patterns]
        before, accuracies = accuracies, []
        for j in range(len(before)):
            voted = [(g if votes[j] > 0 else 1 - g, n) for g, (votes, n) in zip(good, patterns) if votes[j]]
            total = sum(n for _, n in voted)
            right = sum(chance * n for chance, n in voted)
            accuracies.append((expected * total + right) / (2 * total) if total else expected)
        if max((abs(a - b) for a, b in zip(before, accuracies)), default=0) < 1e-7:
            break
    return accuracies


def vote_weights(accuracies: list[float]) -> list[float]:
    """What a vote adds to the log-odds of its verdict. No rule counts as surer than 999 in 1000."""
    return [math.log(a / (1 - a)) for a in (min(max(a, 0.001), 0.999) for a in accuracies)]


def with_votes(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns to keep, the counts to report, base_failed and each rule's vote.

    Texts under 50 words or with over half of their words in repeated windows fail at once.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words").cast("long") > 50 * F.col("n_words").cast("long"))
    return features(docs, *keep).select(
        *keep, *(F.col(c).cast("long").alias(c) for c in counts), failed.alias("base_failed"),
        *(vote.alias(name) for name, vote in rules().items()))


def with_verdict(voted: DataFrame, threshold: float) -> DataFrame:
    """Learn the rules' accuracies from all rows, and replace the votes by `quality` and `kept`."""
    names = list(rules())
    patterns = [(tuple(row[n] for n in names), row["count"]) for row in voted.groupBy(*names).count().collect()]
    odds = F.lit(0.0)
    for name, weight in zip(names, vote_weights(learn_accuracies(patterns))):
        odds = odds + F.col(name) * F.lit(weight)
    scored = voted.withColumn("quality", 1 / (1 + F.exp(-odds)))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)).drop(*names)


def judge(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Each document's counts, quality probability and verdict.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    quality and kept. Null and empty texts fail. Texts that don't fail at once are kept if
    their probability of being good reaches the threshold. Repeated rows are judged alike;
    other columns are ignored; an empty table gives an empty result.
    """
    return with_verdict(stored(with_votes(docs, "doc_id"), "votes"), threshold)


def good_documents(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that `judge` keeps, with their own columns.

    Votes are stored beside the texts that don't fail at once, so each text is counted once.
    """
    row = docs.select(F.struct("*").alias("document"), "text")
    voted = stored(with_votes(row, "document"), "votes")
    return with_verdict(voted, threshold).where("kept").select("document.*")
