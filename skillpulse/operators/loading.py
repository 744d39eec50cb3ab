"""Loading validated postings into a snapshot history: raw rows, upsert and load counts.

A batch row carries ``_order``, its place in arrival order (load time, load id, then the
record's position), so "the later record wins" is a ``max_by`` per key rather than a
row-by-row replay. Stored rows rank below every batch row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpulse.functions.json import to_payload
from skillpulse.operators.normalize import (flat_model_columns, paged_model_columns, with_flat_fields,
                                            with_paged_fields)
from skillpulse.operators.validate import fetch_outcomes, flat_valid, checked_paged_records
from skillpulse.schemas import FLAT_SOURCE, HISTORY_COLUMNS, PAGED_SOURCE
from skillpulse.sources.feeds import flat_elements

KEY = ["source_job_id", "snapshot_date"]


def _stamp(run_id: str | None, loaded_at: Column | None) -> tuple[Column, Column]:
    return (F.lit(run_id).cast("string"),
            loaded_at if loaded_at is not None else F.current_timestamp())


def paged_batch(pages: DataFrame, run_id: str | None = None, loaded_at: Column | None = None) -> DataFrame:
    """Raw history rows of every record in the taken pages of fetches that pass validation.

    Columns: the history columns plus ``load_id`` (the fetch_id) and ``_order``.
    """
    checked = checked_paged_records(pages)
    return paged_batch_from(pages, fetch_outcomes(pages, checked), run_id, loaded_at, checked)


def paged_batch_from(pages: DataFrame, outcomes: DataFrame, run_id: str | None = None,
                     loaded_at: Column | None = None, checked: DataFrame | None = None) -> DataFrame:
    """As ``paged_batch``, from fetch outcomes already computed (and possibly stored)."""
    checked = checked if checked is not None else checked_paged_records(pages)
    passed = outcomes.where("passed").select(
        "fetch_id", F.col("snapshot_date").alias("_fetch_day"), "first_landed_at",
        F.explode("taken_pages").alias("page_id"))
    loaded = with_paged_fields(checked.join(passed, ["fetch_id", "page_id"]))
    run, at = _stamp(run_id, loaded_at)
    payload = to_payload(F.struct(*paged_model_columns()))
    return loaded.select(
        F.lit(PAGED_SOURCE).alias("source"),
        F.try_variant_get("rec", "$.guid", "string").alias("source_job_id"),
        F.col("_fetch_day").alias("snapshot_date"),
        payload.alias("payload"), run.alias("run_id"), at.alias("loaded_at"),
        F.col("fetch_id").alias("load_id"),
        F.struct(F.col("first_landed_at").alias("t"), F.col("fetch_id").alias("load"),
                 F.col("page_offset").cast("bigint").alias("pos"),
                 F.col("element_index").cast("bigint").alias("sub")).alias("_order"))


def flat_raw_rows(dumps: DataFrame, run_id: str | None = None, loaded_at: Column | None = None,
                  checked: DataFrame | None = None) -> DataFrame:
    """Raw history rows of the valid flat-feed records, with dump_id and element_index kept.

    ``checked`` holds the records of ``dumps`` where they have been judged already.
    """
    if checked is None:
        valid = with_flat_fields(flat_elements(dumps, records_only=True)).where(flat_valid())
    else:
        valid = with_flat_fields(checked.where("valid"))
    run, at = _stamp(run_id, loaded_at)
    payload = to_payload(F.struct(*flat_model_columns()))
    return valid.select(
        "dump_id", "element_index",
        F.lit(FLAT_SOURCE).alias("source"),
        F.try_variant_get("rec", "$.id", "string").alias("source_job_id"),
        "snapshot_date", run.alias("run_id"), payload.alias("payload"), at.alias("loaded_at"),
        F.struct(F.col("landed_at").alias("t"), F.col("dump_id").alias("load"),
                 F.col("element_index").cast("bigint").alias("pos"),
                 F.lit(0).cast("bigint").alias("sub")).alias("_order"))


def to_raw_rows(dumps: DataFrame, run_id: str | None = None) -> DataFrame:
    """Valid flat-feed postings wrapped in the raw history envelope."""
    return flat_raw_rows(dumps, run_id).select(
        "dump_id", "element_index", "source", "source_job_id", "snapshot_date", "run_id", "payload")


def flat_batch(dumps: DataFrame, run_id: str | None = None, loaded_at: Column | None = None,
               checked: DataFrame | None = None) -> DataFrame:
    """Raw history rows of valid flat-feed records with ``load_id`` (the dump_id) and ``_order``."""
    rows = flat_raw_rows(dumps, run_id, loaded_at, checked)
    return rows.select(*HISTORY_COLUMNS, F.col("dump_id").alias("load_id"), "_order")


def upsert(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into current history rows: per key the latest batch row wins.

    A winning batch row replaces payload, run_id and loaded_at; a stored row keeps its
    source. Keys absent from the batch stay as they are, so applying a batch twice gives
    the same rows.
    """
    stored = existing.select(*HISTORY_COLUMNS, F.lit(0).alias("_prio"),
                             F.lit(None).cast(batch.schema["_order"].dataType).alias("_order"))
    fresh = batch.select(*HISTORY_COLUMNS, F.lit(1).alias("_prio"), "_order")
    both = stored.unionByName(fresh)
    rank = F.struct("_prio", "_order")
    merged = both.groupBy(*KEY).agg(
        F.min_by("source", "_prio").alias("source"),
        F.max_by(F.struct("payload", "run_id", "loaded_at"), rank).alias("_w"))
    return merged.select("source", *KEY, "_w.payload", "_w.run_id", "_w.loaded_at")


def load_stats(existing_keys: DataFrame, batch: DataFrame, loads: DataFrame) -> DataFrame:
    """Inserted, updated and total rows per load, the loads applied in ``_order``.

    A key counts as inserted for the first load that sends it when no stored row holds it;
    every other row of a load counts as updated. ``loads`` lists every load (``load_id``)
    so that loads without valid rows report zeros.
    """
    totals = batch.groupBy("load_id").agg(F.count("*").alias("total"))
    first = batch.groupBy(*KEY).agg(F.min_by("load_id", "_order").alias("load_id"))
    new_keys = first.join(existing_keys.select(*KEY).distinct(), KEY, "left_anti")
    inserted = new_keys.groupBy("load_id").agg(F.count("*").alias("inserted"))
    out = loads.join(totals, "load_id", "left").join(inserted, "load_id", "left")
    total = F.coalesce("total", F.lit(0)).cast("bigint")
    ins = F.coalesce("inserted", F.lit(0)).cast("bigint")
    return out.select("*", ins.alias("_ins"), total.alias("_tot")).select(
        *[c for c in loads.columns],
        F.col("_ins").alias("inserted"), (F.col("_tot") - F.col("_ins")).alias("updated"),
        F.col("_tot").alias("total"))


def record_batch(records: DataFrame, source: str, run_id: str | None = None, loaded_at: Column | None = None) -> DataFrame:
    """Raw history rows of records of any source, ready to merge.

    ``records`` holds the struct ``record`` with any fields, of which only ``guid`` (text or a
    whole number) is needed, and ``snapshot_date``, ``load_id`` and ``_order``. A record
    without a guid is left out.
    """
    run, at = _stamp(run_id, loaded_at)
    return records.where("record.guid IS NOT NULL").select(
        F.lit(source).alias("source"), F.col("record.guid").cast("string").alias("source_job_id"), "snapshot_date",
        to_payload(F.col("record")).alias("payload"), run.alias("run_id"), at.alias("loaded_at"), "load_id", "_order")


def flat_records(dumps: DataFrame) -> DataFrame:
    """The valid flat-feed records in the form that ``record_batch`` takes."""
    valid = with_flat_fields(flat_elements(dumps, records_only=True)).where(flat_valid())
    return valid.select(
        F.struct(*flat_model_columns()).alias("record"), "snapshot_date", F.col("dump_id").alias("load_id"),
        F.struct(F.col("landed_at").alias("t"), F.col("dump_id").alias("load"),
                 F.col("element_index").cast("bigint").alias("pos")).alias("_order"))
