"""Merkle manifest: one digest that vouches for a whole dataset, and a path to it from each row.

Rows are the leaves of one tree per language, whose roots are the leaves of the tree above. On each
level eight neighbours hash into a parent. A node finds its neighbours by joining the level with
itself on their computed numbers; the first node of each eight then emits the parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from casaflux.llm.common import stored

WIDTH = 8
NO_PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """Hexadecimal SHA-256 of the texts in a row."""
    return F.sha2(F.concat(*parts), 256)


def leaf(text: Column) -> Column:
    """A document's digest, with `text` as its text. Lengths keep neighbouring values apart."""
    values = [F.col(name).cast("string") for name in ("doc_id", "source", "lang", "n_chars")]
    return digest(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in [*values, text]))


def numbered(leaves: DataFrame, *order: str) -> DataFrame:
    """Add `at`, the row's number in its `tree` by the given order, and `n`, the tree's rows.

    Rows are sorted over all tasks, so that a tree may hold any share of them.
    """
    keys = ["tree", *order, "digest"]
    placed = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id())
    rows = stored(placed.withColumn("task", F.shiftright("place", 33)), "sorted-leaves")
    tasks = rows.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("here"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("here").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = tasks.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("here").over(tree).alias("n"))
    return rows.join(starts, ["tree", "task"]).withColumn("at", F.col("place") + F.col("shift")).drop("place", "task", "shift")


def with_siblings(nodes: DataFrame) -> DataFrame:
    """Add the digests of the other nodes with the same parent: those before as `left`, those after as `right`."""
    slot = F.col("at") % WIDTH
    shift = F.explode(F.sequence(F.lit(1), F.lit(WIDTH - 1)))
    sent = (nodes.select("tree", "at", "digest", shift.alias("shift"))
            .select("tree", (F.col("at") - slot + (slot + F.col("shift")) % WIDTH).alias("to"), F.struct("at", "digest").alias("sibling")))
    siblings = sent.groupBy("tree", F.col("to").alias("at")).agg(F.array_sort(F.collect_list("sibling")).alias("siblings"))

    def side(chosen) -> Column:
        return F.coalesce(F.array_join(F.transform(F.filter("siblings", chosen), lambda s: s["digest"]), ""), F.lit(""))

    return (nodes.join(siblings, ["tree", "at"], "left").withColumn("left", side(lambda s: s["at"] < F.col("at")))
            .withColumn("right", side(lambda s: s["at"] > F.col("at"))).drop("siblings"))


def grow(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The top of each tree (tree, top), and the leaves with their `path` to it.

    `leaves` has tree, at, n, digest and any other columns. A path lists the siblings to the left and
    right, level by level. Paths are handed down from parents to children, so that each level stores
    only what its own nodes need.
    """
    size = leaves.agg(F.max("n")).first()[0] or 0
    levels = [stored(with_siblings(leaves), "tree-level")]
    tops = levels[0].where("n = 1").select("tree", "digest")
    while size > 1:
        size = -(-size // WIDTH)
        nodes = levels[-1].where(f"n > 1 AND at % {WIDTH} = 0").select(
            "tree", F.expr(f"at div {WIDTH}").alias("at"), F.ceil(F.col("n") / WIDTH).alias("n"), digest("digest", "right").alias("digest"))
        tops = tops.unionByName(nodes.where("n = 1").select("tree", "digest"))
        if size > 1:
            levels.append(stored(with_siblings(nodes.where("n > 1")), "tree-level"))
    nothing, above = F.array().cast(NO_PATH), None
    for level in reversed(levels):
        own = F.when(F.col("n") > 1, F.array(F.struct("left", "right"))).otherwise(nothing)
        rows = level.withColumn("path", own).drop("left", "right")
        if above is not None:
            rows = (rows.withColumn("parent", F.expr(f"at div {WIDTH}")).join(above, ["tree", "parent"], "left")
                    .withColumn("path", F.concat("path", F.coalesce("onward", nothing))).drop("parent", "onward"))
        if level is not levels[0]:
            above = stored(rows.select("tree", F.col("at").alias("parent"), F.col("path").alias("onward")), "tree-paths")
    return tops.withColumnRenamed("digest", "top"), rows


def root_from(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to: the manifest's root if both are unchanged."""
    return F.aggregate(path, leaf, lambda node, s: digest(s["left"], node, s["right"]))


def manifest(docs: DataFrame, *keep: str) -> DataFrame:
    """Each document's place in the dataset's hash tree: doc_id, leaf, subroot, root and path.

    A document's leaf covers doc_id, source, lang, n_chars and text. Leaves of one language ascend by
    doc_id and lead to a subroot; the subroots, by language, lead to the root. `path` holds the digests
    needed on the way, for `root_from`. Null values, languages and doc_ids count as values of their own
    and come first; repeated rows are leaves of their own; an empty table has no rows. `keep` names more
    columns to return, other than those above; all others are ignored.
    """
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree")
    leaves = numbered(stored(docs.select(tree, "doc_id", leaf(F.col("text")).alias("digest"), *keep), "leaves"), "doc_id")
    tops, rows = grow(leaves)
    roots, ends = grow(numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("member"), F.col("top").alias("digest")), "member"))
    shared = ends.join(roots, "tree").select(
        F.col("member").alias("tree"), F.col("digest").alias("subroot"), F.col("top").alias("root"), F.col("path").alias("end"))
    return (rows.join(stored(shared, "subroots"), "tree")
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.concat("path", "end").alias("path"), *keep))


def proof(path: Column) -> Column:
    """One digest over all digests of a path, in their order."""
    return F.sha2(F.array_join(F.flatten(F.transform(path, lambda s: F.array(s["left"], s["right"]))), ""), 256)
