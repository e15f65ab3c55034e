"""Benchmark passages in documents, found by a prefix-filtered join of word shingles.

Everything runs as DataFrame expressions. A benchmark item is cut into windows of ten words. A
document holds a window only if it holds all of the window's five-word shingles, so one of them
is enough to look for: the rarest one in the corpus. Its place tells where the window would have
to stand, and the window's other shingles then settle whether it does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from casaflux.llm.common import lower_ascii, stored

NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
SHINGLE = 5
NAMES = ["doc", "digest"]


def words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case; none for null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), NOT_IN_WORDS), "")


def shingles(words: Column, width: int) -> Column:
    """All (at, hash) of `width` neighbouring words."""
    places = F.sequence(F.lit(0), F.size(words) - width)
    hashed = F.transform(places, lambda i: F.struct(i.alias("at"), F.xxhash64(*(F.get(words, i + k) for k in range(width))).alias("hash")))
    return F.when(F.size(words) >= width, hashed).otherwise(F.array().cast("array<struct<at:int,hash:bigint>>"))


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """Distinct windows of all items: window (a number), words, and the sorted items that have it."""
    found = items.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("all")).where("size(all) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    cut = found.select("item", F.explode(F.transform(starts, lambda i: F.slice("all", i, window))).alias("words"))
    distinct = cut.groupBy("words").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return stored(distinct.withColumn("window", F.monotonically_increasing_id()), "item-windows")


def window_shingles(windows: DataFrame) -> DataFrame:
    """Rows (window, size, width, at, hash): the shingles of each window. Short windows are one shingle."""
    cut = F.lit(None)
    for width in range(SHINGLE, 0, -1):
        fits = F.size("words") >= SHINGLE if width == SHINGLE else F.size("words") == width
        cut = F.when(fits, shingles(F.col("words"), width)).otherwise(cut)
    rows = windows.select("window", F.size("words").alias("size"), F.least(F.size("words"), F.lit(SHINGLE)).alias("width"), F.inline(cut))
    return stored(rows, "window-shingles")


def scan(docs: DataFrame, parts: DataFrame) -> DataFrame:
    """One row per document with at = -1, and one for each place of a shingle that a window has.

    Texts are read once and stay where they are. The shingles of the windows are few and reach
    the tasks as a broadcast if their stored size allows it, else both sides are shuffled.
    """
    widths = sorted(row.width for row in parts.select("width").distinct().collect())
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(0)).alias("doc"), F.xxhash64("text").alias("digest"), words(F.col("text")).alias("words"))
    itself = F.array(F.struct(F.lit(-1).alias("at"), F.col("digest").alias("hash")))
    cut = F.concat(itself, *(shingles(F.col("words"), width) for width in widths))
    places = rows.withColumn("n_words", F.size("words")).select("doc_id", *NAMES, "n_words", F.inline(cut))
    wanted = parts.select(F.col("hash").alias("wanted")).distinct()
    found = places.join(wanted, (F.col("hash") == F.col("wanted")) & (F.col("at") >= 0), "left")
    return stored(found.where("at < 0 OR wanted IS NOT NULL").drop("wanted"), "shingle-places")


def held_windows(places: DataFrame, parts: DataFrame) -> DataFrame:
    """Rows (doc, digest, window, start, size) of all windows that stand in a document."""
    common = places.groupBy("hash").agg(F.count(F.lit(1)).alias("n"))
    ranked = (parts.join(common, "hash", "left").groupBy("window", "size")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "hash")).alias("rarest")))
    rarest = stored(ranked.where("rarest.n > 0").select("window", "size", F.col("rarest.at").alias("offset"), F.col("rarest.hash").alias("hash")), "rarest")
    candidates = (places.join(rarest, "hash").withColumn("start", F.col("at") - F.col("offset"))
                  .where("start >= 0 AND start + size <= n_words").select(*NAMES, "window", "start", "size"))
    # These shingles cover all words of a window, so they are the ones that have to be in place.
    covering = parts.where("at % width = 0 OR at = size - width").select("window", F.col("at").alias("offset"), "hash")
    needed = covering.withColumn("needed", F.count(F.lit(1)).over(Window.partitionBy("window")))
    expected = candidates.join(needed, "window").withColumn("at", F.col("start") + F.col("offset"))
    return (expected.join(places.select(*NAMES, "at", "hash"), [*NAMES, "at", "hash"])
            .groupBy(*NAMES, "window", "start", "size", "needed").agg(F.count(F.lit(1)).alias("found"))
            .where("found = needed").drop("found", "needed"))


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """What each document shares with benchmark items, in passages of at least `window` words.

    `docs` has doc_id and text, `items` has item_id and text. Returns doc_id, n_words, n_hit (words
    inside any item window), n_items (items with a window in the text), items_sha256 (of their ids,
    sorted as strings and joined by commas) and contaminated (whether n_hit is above 0). An item of
    fewer than `window` words counts where all of it stands; one without words never counts. Null and
    empty texts have no words. Repeated rows each give a row, a null doc_id too; other columns are
    ignored; an empty table of items leaves all documents clean.
    """
    windows = item_windows(items, window)
    parts = window_shingles(windows)
    scanned = scan(docs, parts)
    held = held_windows(scanned.where("at >= 0").drop("doc_id").distinct(), parts).join(windows.select("window", "items"), "window")
    before = Window.partitionBy(*NAMES).orderBy("start", "size", "window").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    fresh = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))))
    hits = (held.withColumn("fresh", fresh).groupBy(*NAMES)
            .agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    shared = scanned.where("at < 0").join(hits, NAMES, "left")
    found = F.coalesce("items", F.array().cast("array<string>"))
    return shared.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(found).cast("long").alias("n_items"), F.sha2(F.array_join(found, ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"))
