"""Checks on stored responses: status classes, repeats, body validity and the paging flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from casaflux.functions.vocab import LISTED_ERROR_CODES
from casaflux.schemas import BODY, RESPONSE_KEY
from casaflux.storage import checkpoint_root


def is_failure(status: Column) -> Column:
    """A request failed when it has no status or a status of 400 or above."""
    return status.isNull() | (status >= 400)


def outcome(status: Column) -> Column:
    """'ok' for 200, 'failed' for a failure, 'empty' for any other status (such as 204)."""
    return (F.when(status == 200, "ok").when(is_failure(status), "failed").otherwise("empty"))


def classify_status(responses: DataFrame) -> DataFrame:
    """Label each response ok, empty or failed and flag statuses on the handled-error list."""
    status = F.col("status")
    return responses.select(
        *RESPONSE_KEY, "fetched_at", "status",
        outcome(status).alias("outcome"),
        F.coalesce(status.isin(LISTED_ERROR_CODES), F.lit(False)).alias("listed_error"),
    )


def latest_first(key: list[str]) -> Window:
    """Order of the stored responses of one page key: latest fetch, greater status, greater body."""
    return Window.partitionBy(*key).orderBy(
        F.col("fetched_at").desc(), F.col("status").desc_nulls_last(), F.col("body").desc_nulls_last())


FEW_PAGES = 500_000
"""Page keys that may be sent to every task, about 50 MB."""


def repeated_pages(responses: DataFrame) -> DataFrame:
    """The page keys that were stored more than once, as `copies`. Reads no bodies."""
    checkpoint_root(responses.sparkSession)
    found = responses.groupBy(*RESPONSE_KEY).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").checkpoint()
    return F.broadcast(found) if found.count() <= FEW_PAGES else found


def dedupe_responses(responses: DataFrame) -> DataFrame:
    """One row per page request key: the latest fetch, ties to the greater status, then body.

    Few pages are stored more than once. Only their bodies are shuffled and sorted; all others
    stay in the task that reads them. `copies` counts the stored rows of the key.
    """
    marked = responses.select(*RESPONSE_KEY, "fetched_at", "status", "body").join(repeated_pages(responses), RESPONSE_KEY, "left")
    once = marked.where("copies IS NULL").withColumn("copies", F.lit(1).cast("long"))
    ranked = marked.where("copies IS NOT NULL").withColumn("_rn", F.row_number().over(latest_first(RESPONSE_KEY)))
    return once.unionByName(ranked.where("_rn = 1").drop("_rn"))


def is_blank(body: Column) -> Column:
    return body.isNull() | (F.regexp_replace(body, r"(?U)\s", "") == "")


def is_json_value(body: Column) -> Column:
    """Body is one complete JSON value of any kind.

    The JSON parser stops at the end of the first value, so the body is read as an array's only
    element, and again as the first of two: text that closes the array itself fails one of them.
    """
    def elements(after: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), body, F.lit(after)))

    return F.coalesce((elements("]") == 1) & (elements(",0]") == 2), F.lit(False))


def is_json_object(body: Column) -> Column:
    """Body is one complete JSON object (nothing after its closing brace)."""
    return F.json_object_keys(body).isNotNull() & is_json_value(body)


def parse_document(body: Column, schema: T.StructType = BODY) -> Column:
    """The body as a typed search document, or null unless it is one complete JSON object.

    The JSON parser stops at the end of the first value. The body is therefore read as the first
    of two array elements; text after its closing brace leaves the second one missing or
    displaced. Binding the parsed array to a lambda variable keeps it to one parse.
    """
    pair = T.ArrayType(T.StructType([*schema.fields, T.StructField("_end", T.IntegerType())]))
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit(',{"_end":1}]')), pair)

    def first_if_whole(both: Column) -> Column:
        return F.when((F.size(both) == 2) & (F.get(both, F.lit(1))["_end"] == 1), F.get(both, F.lit(0)))

    return F.get(F.transform(F.array(parsed), first_if_whole), F.lit(0))


def is_search_document(doc: Column) -> Column:
    """A usable search document: one JSON object holding an explore_tabs array."""
    return doc["explore_tabs"].isNotNull()


def _size0(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def document_counts(doc: Column) -> tuple[Column, Column, Column]:
    """Tabs, sections and listing items of a document; null tabs and sections count as elements."""
    tabs = doc["explore_tabs"]
    n_tabs = F.size(tabs)
    n_sections = F.aggregate(tabs, F.lit(0), lambda acc, t: acc + _size0(t["sections"]))

    def items_of_tab(t: Column) -> Column:
        return F.when(t["sections"].isNull(), F.lit(0)).otherwise(
            F.aggregate(t["sections"], F.lit(0), lambda acc, s: acc + _size0(s["listings"])))

    n_items = F.aggregate(tabs, F.lit(0), lambda acc, t: acc + items_of_tab(t))
    return n_tabs, n_sections, n_items


def parse_response_bodies(responses: DataFrame) -> DataFrame:
    """For every 200 response: is the body a usable search document, and how big is it."""
    ok = responses.filter(F.col("status") == 200)
    parsed = ok.select(*RESPONSE_KEY, "fetched_at", "body", parse_document(F.col("body")).alias("doc"))
    valid = is_search_document(F.col("doc"))
    n_tabs, n_sections, n_items = document_counts(F.col("doc"))
    return parsed.select(
        *RESPONSE_KEY, "fetched_at", valid.alias("valid"),
        F.when(valid, n_tabs).alias("n_tabs"),
        F.when(valid, F.coalesce(n_sections, F.lit(0))).alias("n_sections"),
        F.when(valid, F.coalesce(n_items, F.lit(0))).alias("n_items"),
    )


def has_next_page(doc: Column) -> Column:
    """The paging flag: the last tab carrying the key decides, null is false, no key is true."""
    carrying = F.filter(doc["explore_tabs"],
                        lambda t: F.map_contains_key(t["pagination_metadata"], "has_next_page"))
    value = F.try_element_at(carrying, F.lit(-1))["pagination_metadata"]["has_next_page"]
    truthy = value.isNotNull() & ~value.isin("false", "0", "")
    return F.when(F.size(carrying) == 0, F.lit(True)).otherwise(F.coalesce(truthy, F.lit(False)))


def page_has_next(pages: DataFrame) -> DataFrame:
    """Paging flag of every valid 200 page; `pages` holds one row per page key."""
    parsed = (pages.filter(F.col("status") == 200)
              .select(*RESPONSE_KEY, "body", parse_document(F.col("body")).alias("doc")))
    return (parsed.filter(is_search_document(F.col("doc")))
            .select(*RESPONSE_KEY, has_next_page(F.col("doc")).alias("has_next_page")))


QUARANTINE_REASONS = ["no_status", "failed", "empty", "blank_body", "not_json", "no_tabs", "repeat"]


def quarantine_reason(status: Column, body: Column, doc: Column, kept: Column) -> Column:
    """First failed check of a stored response, or null when it passes them all."""
    return (F.when(status.isNull(), "no_status")
            .when(status >= 400, "failed")
            .when(status != 200, "empty")
            .when(is_blank(body), "blank_body")
            .when(~is_json_value(body), "not_json")
            .when(~is_search_document(doc), "no_tabs")
            .when(~kept, "repeat"))


def split_quarantine(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Quarantined rows with their reason, and the rows that pass every check, unchanged.

    The repeat check keeps, per page key, the row that `dedupe_responses` keeps; the window is
    partitioned by page key, so each group holds only the copies of one page.
    """
    order = latest_first(RESPONSE_KEY)
    cols = responses.columns
    checked = responses.select(
        *cols, (F.row_number().over(order) == 1).alias("_kept"),
        parse_document(F.col("body")).alias("_doc"))
    reason = quarantine_reason(F.col("status"), F.col("body"), F.col("_doc"), F.col("_kept"))
    checked = checked.select(*cols, reason.alias("reason"))
    bad = checked.filter(F.col("reason").isNotNull()).select(*RESPONSE_KEY, "fetched_at", "status", "reason")
    good = checked.filter(F.col("reason").isNull()).select(*cols)
    return bad, good
