"""Jobs that look after the accumulated histories: merge an archive, audit them, store them compactly."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpulse.operators import compaction as cp
from skillpulse.operators.demand import DEMAND_KEY
from skillpulse.operators.history import HISTORY_KEY, RAW_ORDER, current_snapshots, latest_rows
from skillpulse.operators.loading import flat_batch, paged_batch_from
from skillpulse.operators.reconciliation import expected_rows, reconcile
from skillpulse.operators.validate import checked_paged_records, fetch_outcomes
from skillpulse.plans import history_jobs as hj
from skillpulse.plans.inputs import Tables
from skillpulse.schemas import HISTORY, HISTORY_COLUMNS
from skillpulse.session import new_run_dir
from skillpulse.sources import history_store as hs


def _both_current(t: Tables) -> DataFrame:
    return current_snapshots(t.paged_snapshots).unionByName(current_snapshots(t.flat_snapshots))


def compact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store both histories with one row per unchanged stretch of days; fail if a day cannot be rebuilt."""
    current = _both_current(Tables(spark, folder))
    compact = hj.stage_table(spark, cp.compact_history(current), f"{new_run_dir(spark, 'compact-history')}/history")
    cp.check_rebuilt(current, cp.daily_history(compact))
    return compact


def landed_pages(spark: SparkSession, pages: DataFrame, store: hj.Store) -> DataFrame:
    """The history rows of a page table's valid fetches, stored.

    Each page table is judged by itself, as two of them may use one fetch_id for different fetches.
    """
    records = hj.stage_table(spark, checked_paged_records(pages), store.batch("paged-records"))
    outcomes = hj.stage_table(spark, fetch_outcomes(pages, records), store.batch("paged-outcomes"))
    return hj.stage_table(spark, paged_batch_from(pages, outcomes, checked=records), store.batch("paged"))


def reconcile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Posting days on which the stored histories differ from what the landed responses hold."""
    t, store = Tables(spark, folder), hj.Store(new_run_dir(spark, "expected-history"))
    batches = [landed_pages(spark, pages, store) for pages in (t.board_pages, t.read("short_pages"))]
    batches.append(hj.stage_table(spark, flat_batch(t.board_dumps), store.batch("flat")))
    expected = hj.stage_table(spark, expected_rows(batches), store.batch("expected"))
    return reconcile(expected, _both_current(t))


def merge_archive(spark: SparkSession, archive: DataFrame, base_raw: DataFrame, store: hj.Store) -> DataFrame:
    """Merge raw rows of a recovered archive into the stored flat history; the days it touches.

    Of all rows for a posting and day the latest load stays, ties by raw_id, and what is stored
    already wins over an equal row, so merging again changes nothing. Only touched days are
    written, together with the posting days inserted and updated on each.
    """
    path = store.flat_history
    days = hj.stage_table(spark, archive.select("snapshot_date").distinct(), store.batch("archive-days"))
    known = base_raw.select(*HISTORY_COLUMNS, "raw_id")
    if found := hs.versions(spark, path):
        written = hs.read_versions(spark, path, found, HISTORY).select("snapshot_date").distinct()
        stored = hj.read_history(spark, path).withColumn("raw_id", F.lit(sys.maxsize))
        known = known.join(F.broadcast(written), "snapshot_date", "left_anti").unionByName(stored)
    # Distinct snapshot days: bounded by the calendar, safe to broadcast.
    known = known.join(F.broadcast(days), "snapshot_date", "left_semi").withColumn("_known", F.lit(True))
    known = latest_rows(known, HISTORY_KEY, RAW_ORDER)
    added = latest_rows(archive.select(*HISTORY_COLUMNS, "raw_id"), HISTORY_KEY, RAW_ORDER).withColumn("_known", F.lit(False))
    merged = latest_rows(known.unionByName(added), HISTORY_KEY, [*RAW_ORDER, "_known"]).drop("raw_id")
    merged = hj.stage_table(spark, merged, store.batch("archive"))

    new = merged.where("NOT _known").join(known.select(*HISTORY_KEY, F.lit(True).alias("_before")), HISTORY_KEY, "left")
    run, _ = hj.load_stamp()
    stats = new.groupBy("snapshot_date").agg(F.count_if(F.col("_before").isNull()).alias("inserted"), F.count("_before").alias("updated"), F.count("*").alias("total"))
    version = hs.new_version(spark, path, store.run)
    hs.write_version(stats.select(F.lit(None).cast("bigint").alias("load_id"), "snapshot_date", F.lit(True).alias("passed"), F.lit(run).alias("run_id"),
                                  "inserted", "updated", "total"), store.flat_stats, version)
    hs.write_days(merged.select(*HISTORY_COLUMNS), path, version, days)
    hs.commit(spark, path, version)
    return days


def merge_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Demand per day and technology after the flat feed's second archive is merged, and before."""
    t = Tables(spark, folder)
    store = hj.Store(new_run_dir(spark, "merge-backfill"))
    histories = t.paged_snapshots, t.flat_snapshots
    before = hj.stage_table(spark, hj.rebuild_from_store(spark, store, *histories, t.tech_keywords), f"{store.root}/demand-before")
    days = merge_archive(spark, t.read("flat_backfill"), t.flat_snapshots, store)
    after = hj.refresh_days(spark, store, *histories, t.tech_keywords, days)
    both = after.join(before.withColumnRenamed("job_count", "previous_count"), DEMAND_KEY, "full")
    return both.select(*DEMAND_KEY, *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("job_count", "previous_count")))
