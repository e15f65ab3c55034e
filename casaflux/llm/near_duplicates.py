"""Near-duplicate texts by order min-hash, with candidates verified by banded alignment."""

from __future__ import annotations

from bisect import bisect_left
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from casaflux.llm.common import map_batches, stored
from casaflux.operators.identity import connected_components

SHINGLE = 5
SAMPLES, MINIMA = 16, 3
#: 64-bit numbers that hold a text's parities.
PARITIES = 8
#: Odd multipliers, one for each sample, and those that mix words, occurrences and order.
SCATTER = np.random.default_rng(9).integers(1, 2 ** 63, SAMPLES, dtype=np.uint64) | np.uint64(1)
MIX = np.random.default_rng(10).integers(1, 2 ** 63, SHINGLE + 1, dtype=np.uint64) | np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the text's five-word shingles in order, told apart by occurrence.

    The second occurrence of a shingle has another hash than the first, and so on, so all
    values differ. A text of fewer words is one shingle; one without words has none.
    """
    words = np.array([crc32(word) for word in (text or "").encode("utf-8", "replace").split()], np.uint64)
    if len(words) == 0:
        return words
    width = min(SHINGLE, len(words))
    rolled = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        rolled = rolled * MIX[k] + words[k: k + len(rolled)] + np.uint64(1)
    rolled ^= rolled >> np.uint64(29)
    order = np.argsort(rolled, kind="stable")
    same = np.flatnonzero(rolled[order][1:] == rolled[order][:-1]) + 1
    if len(same):
        first = np.arange(len(order))
        first[same] = 0
        occurrence = np.empty(len(order), np.uint64)
        occurrence[order] = np.arange(len(order)) - np.maximum.accumulate(first)
        rolled = rolled + occurrence * MIX[-1]
    return rolled


def sketch(values: np.ndarray) -> list[int]:
    """Order min-hash: each sample takes the shingles with the smallest hashes, in text order.

    Two texts share a sample only if the same shingles are smallest and follow each other
    alike, which edits and moved passages both make unlikely. The list ends with pairs of
    neighbouring samples, which tell texts apart that share a long passage with many others.
    """
    if len(values) == 0:
        return []
    hashed = values[:, None] * SCATTER
    hashed ^= hashed >> np.uint64(32)
    hashed *= MIX[0]
    take = min(MINIMA, len(values))
    places = np.argpartition(hashed, take - 1, axis=0)[:take]
    places.sort(axis=0)
    keys = np.arange(SAMPLES, dtype=np.uint64)
    for row in values[places]:
        keys = (keys ^ (keys >> np.uint64(31))) * MIX[1] + row
    pairs = (keys ^ (keys >> np.uint64(30))) * MIX[2] + np.roll(keys, 1)
    return np.concatenate([keys, pairs]).view(np.int64).tolist()


def alignment(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shared shingles in the best alignment, over all distinct ones of both texts.

    Only places whose distance from the diagonal allows the similarity `least` can match. As
    no shingle repeats within a text, the best alignment is the longest rising run of places.
    """
    if min(len(a), len(b)) < least * max(len(a), len(b), 1):
        return 0.0
    common, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if len(common) < least * (len(a) + len(b) - len(common)):
        return 0.0
    band = (1 - least) * (len(a) + len(b))
    order = np.argsort(in_a)
    near = in_b[order][np.abs(in_a[order] - in_b[order]) <= band]
    ends: list[int] = []
    for place in near.tolist():
        if not ends or place > ends[-1]:
            ends.append(place)
        else:
            ends[bisect_left(ends, place)] = place
    return len(ends) / (len(a) + len(b) - len(ends))


def parities(values: np.ndarray) -> list[int]:
    """For each of 512 slots, whether an odd number of shingles falls there, as eight 64-bit numbers.

    Each slot that differs between two texts takes at least one shingle that only one of them has.
    """
    slots = np.bincount((values * SCATTER[0] >> np.uint64(55)).astype(np.int64), minlength=64 * PARITIES) & 1
    return np.packbits(slots.astype(np.uint8)).view(np.int64).tolist()


def sketched(docs: DataFrame) -> DataFrame:
    """Each document's doc_id, its text's digest, number of shingles, sketch as `keys`, and parities."""
    rows = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"), "text")

    def sketch_all(batch: dict[str, list]) -> dict:
        found = [shingles(text) for text in batch["text"]]
        return batch | {"size": [len(values) for values in found], "keys": [sketch(values) for values in found],
                        "parities": [parities(values) for values in found]}

    return stored(map_batches(rows, "doc_id long, digest string, size long, keys array<long>, parities array<long>",
                              lambda: sketch_all), "sketches")


def sharing(reps: DataFrame) -> DataFrame:
    """Rows (key, rep, size, parities, reach) of the keys that several texts have.

    `reach` counts the texts met over all of a text's keys. Of many edited copies, the original
    has the highest: it lacks none of the passages that the copies still share.
    """
    rows = reps.select("rep", F.explode("keys").alias("key")).distinct()
    common = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = stored(rows.join(common, "key"), "shared-keys")
    reach = rows.groupBy("rep").agg(F.sum("n").alias("reach"))
    return stored(rows.select("key", "rep").join(reps.select("rep", "size", "parities").join(reach, "rep"), "rep"), "shared")


def may_be_alike(least: float) -> Column:
    """Whether texts `x` and `y` can share `least` of their shingles. Never false for texts that do."""
    differ = sum((F.bit_count(F.col("x.parities")[i].bitwiseXOR(F.col("y.parities")[i])) for i in range(PARITIES)), F.lit(0))
    both = F.col("x.size") + F.col("y.size")
    return ((F.least("x.size", "y.size") >= least * F.greatest("x.size", "y.size") - 1e-6)
            & (differ <= (1 - least) / (1 + least) * both + 1e-6))


def pairs_with_centres(shared: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of each key's text of the farthest reach with the key's other texts."""
    row = F.struct("reach", "rep", "size", "parities")
    centres = shared.groupBy("key").agg(F.max(row).alias("y")).select("key", "y.*")
    return (shared.alias("x").join(centres.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.rep") != F.col("y.rep"))
                                   & may_be_alike(least))
            .select(F.least("x.rep", "y.rep").alias("a"), F.greatest("x.rep", "y.rep").alias("b")).distinct())


def rare_shingles(docs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Each text's rarest shingles that other texts have too, with their `place` from rare to common.

    `texts` has rep and size. Two texts that share `least` of their shingles share one among the
    first `size - least * size + 1` places of both, however common the rest of them is.
    """
    found = docs.join(texts.select(F.col("rep").alias("doc_id"), "size"), "doc_id").select("doc_id", "size", "text")
    cut = map_batches(found, "rep long, size long, shingles array<long>", lambda: lambda batch: {
        "rep": batch["doc_id"], "size": batch["size"], "shingles": [shingles(text).view(np.int64) for text in batch["text"]]})
    rows = stored(cut, "left-over").select("rep", "size", F.explode("shingles").alias("shingle"))
    common = stored(rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "common-shingles")
    by_text = Window.partitionBy("rep")
    # Shingles of one text only come first, so the others start after them.
    alone = F.col("size") - F.count(F.lit(1)).over(by_text)
    placed = rows.join(common, "shingle").withColumn("place", alone + F.row_number().over(by_text.orderBy("n", "shingle")))
    return stored(placed.where(F.col("place") <= F.col("size") - F.ceil(least * F.col("size") - 1e-6) + 1).drop("n"), "rare-shingles")


def pairs_between_classes(docs: DataFrame, shared: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of texts that share a key but no class yet, and can still be alike.

    Many texts may share a key because they hold one common passage. So texts are not paired by
    key but by their rarest shingles, which the passage's are not.
    """
    rows = shared.join(classes, "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    split = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    texts = stored(rows.join(split.select("key"), "key").select("rep", "size", "parities", "component").distinct(), "between")
    rare = rare_shingles(docs, texts, least).join(texts.drop("size"), "rep")
    enough = least / (1 + least) * (F.col("x.size") + F.col("y.size")) - 1e-6
    first = F.col("x.place") <= F.col("x.size") - F.ceil(2 * least / (1 + least) * F.col("x.size") - 1e-6) + 1
    # Of the shingles that two texts share, the rarest leaves room for all others behind it.
    room = 1 + F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place")) >= enough
    return (rare.alias("x").where(first).join(rare.alias("y"), (F.col("x.shingle") == F.col("y.shingle"))
                                              & (F.struct("x.size", "x.rep") < F.struct("y.size", "y.rep"))
                                              & (F.col("x.component") != F.col("y.component")) & room & may_be_alike(least))
            .select(F.least("x.rep", "y.rep").alias("a"), F.greatest("x.rep", "y.rep").alias("b")).distinct())


def verified(docs: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """The pairs whose texts align to at least `least`, as (a, b, similarity)."""
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    one = pairs.join(texts, F.col("b") == F.col("id")).select("a", "b", F.col("text").alias("text_b"))
    both = one.join(texts, F.col("a") == F.col("id")).select("a", "b", F.col("text").alias("text_a"), "text_b")

    def start():
        last: list = [None, None]

        def compare(batch: dict[str, list]) -> dict:
            found = []
            for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"]):
                if last[0] != a:
                    last[:] = a, shingles(text_a)
                found.append(alignment(last[1], shingles(text_b), least))
            return {"a": batch["a"], "b": batch["b"], "similarity": found}

        return compare

    return map_batches(both, "a long, b long, similarity double", start).where(F.col("similarity") >= least)


def groups(links: DataFrame) -> DataFrame:
    """Rows (rep, group) that put both texts of each link into the group named after the first."""
    return links.select(F.explode(F.array("a", "b")).alias("rep"), F.col("a").alias("group")).distinct()


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Each document's class of near copies: doc_id, class_id, n_links and class_size.

    Texts are alike if they share at least `least` of their five-word shingles in the same
    order. Classes follow such links from text to text; class_id is the smallest doc_id in the
    class, n_links the number of links found between the document's text and other texts, and
    class_size the documents in the class. Texts that share a sketch key are compared with one
    central text first, then with all those that are still in other classes. Equal texts are always in one class, and null
    counts as empty. Rows with a null doc_id are left out; repeated rows appear once for each.
    Other columns are ignored.
    """
    docs = docs.where("doc_id IS NOT NULL")
    rows = sketched(docs)
    reps = stored(rows.groupBy("digest").agg(F.min("doc_id").alias("rep"), *(F.first(c).alias(c) for c in ("size", "keys", "parities"))), "texts")
    members = stored(rows.select("doc_id", "digest").join(reps.select("digest", "rep"), "digest").select("doc_id", "rep"), "copies")
    shared = sharing(reps)
    central = stored(verified(docs, stored(pairs_with_centres(shared, least), "candidates"), least), "links")
    classes = connected_components(groups(central), "rep", "group")
    others = stored(verified(docs, stored(pairs_between_classes(docs, shared, classes, least), "candidates"), least), "links")
    links = central.unionByName(others)
    joined = classes.select("rep", F.col("component").alias("group")).unionByName(groups(others)).distinct()
    classes = connected_components(joined, "rep", "group")
    degree = links.select(F.explode(F.array("a", "b")).alias("rep")).groupBy("rep").agg(F.count(F.lit(1)).alias("n_links"))
    labelled = (members.join(classes.join(degree, "rep"), "rep", "left")
                .select("doc_id", F.coalesce("component", "rep").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
    sizes = labelled.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    return labelled.join(sizes, "class_id").select("doc_id", "class_id", "n_links", "class_size")
