"""Text lookup in stored web pages, with native regular expressions only."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F


def html_first_text(pages: DataFrame, container: str = "article", tag: str = "h1") -> DataFrame:
    """First `tag` element lying inside a `container` element, its text without inner tags.

    Comments, scripts and styles are removed. The page is then split before every container tag and every opening
    `tag`; a running depth over the pieces finds the first opening `tag` inside a container, and
    its content runs to the next closing `tag`, across any containers in between. Tag names
    match in any case; character references are left as written.
    """
    c, t = re.escape(container), re.escape(tag)
    name_end = r"(?=[\s/>])"
    opens, closes, heads = f"<{c}{name_end}", f"</{c}{name_end}", f"<{t}{name_end}"
    hidden = r"(?is)<!--.*?(?:-->|$)|<(script|style)(?=[\s/>]).*?(?:</\1\s*>|$)"
    visible = F.regexp_replace(F.coalesce("html", F.lit("")), hidden, "")
    pieces = F.split(visible, f"(?i)(?={opens}|{closes}|{heads})")

    def begins(piece: Column, pattern: str) -> Column:
        return F.regexp_like(piece, F.lit(f"(?i)^{pattern}"))

    def step(seen: Column, piece: Column) -> Column:
        depth = seen["depth"] + F.when(begins(piece, opens), 1).when(begins(piece, closes), -1).otherwise(0)
        position = seen["position"] + 1
        is_first = seen["first"].isNull() & (seen["depth"] > 0) & begins(piece, heads)
        return F.struct(F.greatest(depth, F.lit(0)).alias("depth"), position.alias("position"),
                        F.when(is_first, position).otherwise(seen["first"]).alias("first"))

    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("position"), F.lit(None).cast("int").alias("first"))
    first = F.aggregate(pieces, start, step)["first"]
    rest = F.array_join(F.slice(pieces, first, F.size(pieces)), "")
    element = rf"(?is)^<{t}{name_end}[^>]*>(.*?)</{t}\s*>"
    found = F.coalesce(F.regexp_like("rest", F.lit(element)), F.lit(False))
    inner = F.regexp_replace(F.regexp_extract("rest", element, 1), r"(?s)<[^>]*>", "")
    text = F.regexp_replace(inner, r"(?U)^\s+|\s+$", "")
    return (pages.select("page_id", rest.alias("rest"))
            .select("page_id", F.when(found, text).alias("text"), found.alias("found")))
