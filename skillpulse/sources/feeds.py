"""Landed feed responses: unwrapping page envelopes and response arrays into records.

Each record of a body is parsed into a variant of its own, so a body may have any length.
Records stay variants (column ``rec``) inside the library so that validation sees each value's JSON type; the public readers render them
back to JSON text. Every step works within one landed row, except page assembly, which
groups the small per-page facts (offset, record count, flags) of one fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillpulse.functions.json import as_sent, field, is_json, parse_array, parse_object, parse_texts

PAGE_COLUMNS = ["page_id", "fetch_id", "snapshot_date", "page_offset"]


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Each landed page with its parsed body: is_json, the jobs array, its size and totalCount."""
    doc = parse_object(F.col("body"), "jobs:array<variant>,totalCount:variant")
    parsed = pages.select(*PAGE_COLUMNS, "landed_at", "body", doc.alias("_doc"))
    jobs = F.col("_doc.jobs")
    return parsed.select(
        *PAGE_COLUMNS, "landed_at",
        (F.col("_doc").isNotNull() | is_json(F.col("body"))).alias("is_json"),
        jobs.alias("jobs"),
        F.coalesce(F.size(jobs), F.lit(0)).cast("int").alias("n_jobs"),
        F.try_variant_get(F.col("_doc.totalCount"), "$", "bigint").alias("total_count"))


def paged_records(pages: DataFrame) -> DataFrame:
    """One row per element of each page's jobs array, as a variant ``rec`` with its position."""
    parsed = parsed_pages(pages)
    return parsed.select(*PAGE_COLUMNS, "landed_at", F.posexplode("jobs").alias("element_index", "rec")) \
        .withColumn("element_index", F.col("element_index").cast("int"))


def read_paged_feed(pages: DataFrame) -> DataFrame:
    """One row per posting record of every landed page, the record as its own JSON text."""
    values, texts = (parse_object(F.col("body"), f"jobs:array<{kind}>")["jobs"] for kind in ("variant", "string"))
    rows = pages.select(*PAGE_COLUMNS, F.posexplode(as_sent(values, texts)).alias("element_index", "record"))
    return rows.withColumn("element_index", F.col("element_index").cast("int"))


def _page_fold(acc: Column, p: Column) -> Column:
    """One step of following a fetch's pages in offset order.

    The next page is the one whose offset equals the records taken so far; a repeated
    offset (the same page landed again) is passed over after its first, preferred copy.
    """
    done, nxt = acc["done"], acc["next"]
    repeat = p["page_offset"] == acc["last_offset"]
    first_page = p["page_offset"] == 0
    expected = F.when(first_page & p["is_json"], p["total_count"]).otherwise(acc["expected"])
    received = acc["received"] + p["n_jobs"]
    take = ~done & ~repeat & (p["page_offset"] == nxt) & p["is_json"] & (p["n_jobs"] > 0)
    stop_now = ~done & ~repeat & (
        (p["page_offset"] > nxt)
        | ((p["page_offset"] == nxt) & (~p["is_json"] | (p["n_jobs"] == 0))))
    broken_now = ~done & ~repeat & (p["page_offset"] == nxt) & ~p["is_json"]
    after_take_done = F.coalesce(received >= expected, F.lit(True))
    return F.struct(
        F.when(take, received).otherwise(nxt).alias("next"),
        F.when(take, received).otherwise(acc["received"]).alias("received"),
        F.when(take, acc["pages"] + 1).otherwise(acc["pages"]).alias("pages"),
        (done | stop_now | (take & after_take_done)).alias("done"),
        (acc["broken"] | broken_now).alias("broken"),
        F.when(~done & ~repeat & (p["page_offset"] == nxt), expected).otherwise(acc["expected"]).alias("expected"),
        p["page_offset"].alias("last_offset"),
        F.when(take, F.array_append(acc["taken"], p["page_id"])).otherwise(acc["taken"]).alias("taken"))


def assemble_fetches(pages: DataFrame) -> DataFrame:
    """Per fetch_id: the pages taken in offset order up to the first page's totalCount.

    Returns fetch_id, snapshot_date, first_landed_at, expected, received, pages, broken,
    complete and taken_pages (the page ids taken). Only a few numbers per page are grouped,
    never a page body, so a fetch of any size stays small in its task.
    """
    facts = parsed_pages(pages).select(
        "fetch_id", "snapshot_date", "landed_at",
        F.struct(F.col("page_offset").cast("bigint").alias("page_offset"),
                 (-F.unix_micros("landed_at")).alias("neg_landed"),
                 (-F.col("page_id")).alias("neg_page_id"),
                 F.col("page_id"), F.col("is_json"), F.col("n_jobs").cast("bigint").alias("n_jobs"),
                 F.col("total_count")).alias("page"))
    grouped = facts.groupBy("fetch_id").agg(
        F.min("snapshot_date").alias("snapshot_date"),
        F.min("landed_at").alias("first_landed_at"),
        F.sort_array(F.collect_list("page")).alias("pages_sorted"))
    init = F.struct(
        F.lit(0).cast("bigint").alias("next"), F.lit(0).cast("bigint").alias("received"),
        F.lit(0).alias("pages"), F.lit(False).alias("done"), F.lit(False).alias("broken"),
        F.lit(None).cast("bigint").alias("expected"), F.lit(-1).cast("bigint").alias("last_offset"),
        F.array().cast(T.ArrayType(T.LongType())).alias("taken"))
    state = F.aggregate("pages_sorted", init, _page_fold)
    out = grouped.select("fetch_id", "snapshot_date", "first_landed_at", state.alias("s"))
    return out.select(
        "fetch_id", "snapshot_date", "first_landed_at",
        F.col("s.expected").alias("expected"),
        F.col("s.received").alias("received"),
        F.col("s.pages").cast("int").alias("pages"),
        F.col("s.broken").alias("broken"),
        (~F.col("s.broken") & F.coalesce(F.col("s.received") >= F.col("s.expected"), F.lit(False)))
        .alias("complete"),
        F.col("s.taken").alias("taken_pages"))


def assemble_pages(pages: DataFrame) -> DataFrame:
    """Per fetch: expected and received records, pages taken, and whether it is broken or complete."""
    return assemble_fetches(pages).select(
        "fetch_id", "snapshot_date", "expected", "received", "pages", "broken", "complete")


def taken_pages(assembled: DataFrame) -> DataFrame:
    """(fetch_id, page_id) of every page a fetch takes."""
    return assembled.select("fetch_id", F.explode("taken_pages").alias("page_id"))


def _has_id(element: Column) -> Column:
    return field(element, "id").isNotNull()


def flat_elements(dumps: DataFrame, records_only: bool = False, limit: int | None = None,
                  with_text: bool = False) -> DataFrame:
    """One row per element of each response array, as variant ``rec`` with its position.

    With ``records_only`` elements without an ``id`` key are dropped; ``limit`` then keeps
    the first records of each response. With ``with_text`` each element also carries its own
    JSON text (``element``). All steps work inside the row's own array.
    """
    values = parse_array(F.col("body"))
    indexed = F.transform(values, lambda e, i: F.struct(i.cast("int").alias("element_index"), e.alias("rec")))
    if with_text:
        texts = as_sent(values, parse_texts(F.col("body")))
        indexed = F.zip_with(indexed, texts, lambda e, text: F.struct(e["element_index"].alias("element_index"), e["rec"].alias("rec"), text.alias("element")))
    if records_only:
        indexed = F.filter(indexed, lambda x: _has_id(x["rec"]))
        if limit:
            indexed = F.slice(indexed, 1, int(limit))
    rows = dumps.select("dump_id", "snapshot_date", "landed_at", F.explode(indexed).alias("_e"))
    return rows.select("dump_id", "snapshot_date", "landed_at", "_e.*")


def _with_element_text(dumps: DataFrame, records_only: bool, limit: int | None) -> DataFrame:
    return flat_elements(dumps, records_only, limit, with_text=True).select(
        "dump_id", "snapshot_date", "element_index", "element")


def read_flat_feed(dumps: DataFrame) -> DataFrame:
    """One row per element of each response array, metadata included, as its own JSON text."""
    return _with_element_text(dumps, False, None)


def drop_feed_metadata(dumps: DataFrame) -> DataFrame:
    """Only elements that are objects with a key named ``id``, whatever its value."""
    return _with_element_text(dumps, True, None)


def limit_feed(dumps: DataFrame, limit: int | None = None) -> DataFrame:
    """The first ``limit`` posting records of each response; None or 0 keeps all."""
    return _with_element_text(dumps, True, limit)
