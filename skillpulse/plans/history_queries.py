"""History, loading and quality jobs over a table folder.

Jobs that store tables write them under a fresh folder in the shared work area (the
session's checkpoint folder), so the given tables are only ever read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpulse.operators import history as hi
from skillpulse.operators import loading as ld
from skillpulse.operators import quality as qa
from skillpulse.operators import reports as rp
from skillpulse.operators import staging as st
from skillpulse.operators import tags as tg
from skillpulse.plans import history_jobs as hj
from skillpulse.plans.inputs import Tables
from skillpulse.schemas import FLAT_SOURCE, HISTORY_COLUMNS, PAGED_SOURCE
from skillpulse.session import new_run_dir
from skillpulse.sources import history_store as hs
from skillpulse.sources.dictionary import load_dictionary as read_dictionary


def _both_current(t: Tables) -> DataFrame:
    return hi.current_snapshots(t.paged_snapshots).unionByName(hi.current_snapshots(t.flat_snapshots))


def current_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per (source, source_job_id, snapshot_date) of both histories."""
    return _both_current(Tables(spark, folder))


def scan_snapshots(spark: SparkSession, folder: str, source: str = PAGED_SOURCE,
                   first_day=None, last_day=None) -> DataFrame:
    """Stored rows of one feed's raw history within [first_day, last_day]; None is open."""
    t = Tables(spark, folder)
    raw = t.paged_snapshots if source == PAGED_SOURCE else t.flat_snapshots
    if first_day is not None:
        raw = raw.where(F.col("snapshot_date") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        raw = raw.where(F.col("snapshot_date") <= F.lit(last_day).cast("date"))
    return raw


def load_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The technology dictionary, values unchanged."""
    return read_dictionary(spark, f"{folder.rstrip('/')}/tech_keywords.parquet")


def to_raw_rows(spark: SparkSession, folder: str, run_id: str = "manual-load") -> DataFrame:
    """Valid flat-feed records wrapped in the raw history envelope."""
    return ld.to_raw_rows(Tables(spark, folder).board_dumps, run_id)


def posting_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """First and last listed day, days listed and days missed per posting."""
    return hi.posting_lifetimes(_both_current(Tables(spark, folder)))


def daily_posting_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Listed, appearing, returning and dropped postings per feed and day."""
    return hi.daily_posting_churn(_both_current(Tables(spark, folder)))


def posting_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Postings whose stored record changed since their previous listed day."""
    return hi.posting_changes(_both_current(Tables(spark, folder)))


def check_raw_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Unique-key, unique-id and not-null audits of both raw histories."""
    t = Tables(spark, folder)
    return qa.check_raw_constraints(t.paged_snapshots, "paged_snapshots").unionByName(
        qa.check_raw_constraints(t.flat_snapshots, "flat_snapshots"))


def with_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw history row with its source's attribution."""
    t = Tables(spark, folder)
    raw = t.paged_snapshots.unionByName(t.flat_snapshots)
    return qa.with_attribution(raw, t.feed_sources)


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine of both feeds, raw text kept, and return its rows."""
    t = Tables(spark, folder)
    path = f"{new_run_dir(spark, 'quarantine')}/rejected"
    hs.append_table(qa.rejected_records(t.board_pages, t.board_dumps), path)
    return spark.read.parquet(path).select(
        "source", "file_id", "snapshot_date", "element_index", "record_id", "reason")


def load_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Inserted, updated and total rows per flat-feed dump, applied in landing order."""
    t = Tables(spark, folder)
    dumps = t.board_dumps
    batch = ld.flat_batch(dumps)
    existing = hi.current_snapshots(t.flat_snapshots).select(*HISTORY_COLUMNS)
    loads = dumps.select(F.col("dump_id").alias("load_id"), "snapshot_date")
    stats = ld.load_stats(existing, batch, loads)
    return stats.select(F.col("load_id").alias("dump_id"), "snapshot_date", "inserted", "updated", "total")


def upsert_snapshots(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Merge one day's flat-feed batch into the stored flat history; the day's rows after.

    The default day is the first snapshot day among the landed responses.
    """
    t = Tables(spark, folder)
    dumps = t.board_dumps
    if day is None:
        day = dumps.agg(F.min("snapshot_date")).first()[0]
    store = hj.Store(new_run_dir(spark, "upsert"))
    day_dumps = dumps.where(F.col("snapshot_date") == F.lit(day).cast("date"))
    hj.ingest_flat(spark, day_dumps, t.flat_snapshots, store)
    history = hj.history_view(spark, t.flat_snapshots, store.flat_history)
    return history.where(F.col("snapshot_date") == F.lit(day).cast("date"))


def ingest_paged_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landed paged-feed pages into the paged history; the whole history after."""
    t = Tables(spark, folder)
    store = hj.Store(new_run_dir(spark, "ingest-paged"))
    hj.ingest_paged(spark, t.board_pages, t.paged_snapshots, store)
    return hj.history_view(spark, t.paged_snapshots, store.paged_history)


def ingest_flat_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landed flat-feed responses into the flat history; the whole history after."""
    t = Tables(spark, folder)
    store = hj.Store(new_run_dir(spark, "ingest-flat"))
    hj.ingest_flat(spark, t.board_dumps, t.flat_snapshots, store)
    return hj.history_view(spark, t.flat_snapshots, store.flat_history)


def build_tech_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and store the demand table from both histories; return the stored rows."""
    t = Tables(spark, folder)
    path = f"{new_run_dir(spark, 'demand')}/demand"
    return hj.build_demand(spark, t.paged_snapshots, t.flat_snapshots, t.tech_keywords, path)


def daily_refresh(spark: SparkSession, folder: str, run_date=None) -> DataFrame:
    """One day's refresh: ingest that day's responses of both feeds, rebuild demand, the day's rows.

    The default run date is the latest snapshot day among the landed responses.
    """
    t = Tables(spark, folder)
    pages, dumps = t.board_pages, t.board_dumps
    if run_date is None:
        run_date = hj.latest_landed_day(pages, dumps)
    day = F.lit(run_date).cast("date")
    store = hj.Store(new_run_dir(spark, "daily-refresh"))
    hj.ingest_paged(spark, pages.where(F.col("snapshot_date") == day), t.paged_snapshots, store)
    hj.ingest_flat(spark, dumps.where(F.col("snapshot_date") == day), t.flat_snapshots, store)
    demand = hj.rebuild_from_store(spark, store, t.paged_snapshots, t.flat_snapshots, t.tech_keywords)
    return demand.where(F.col("snapshot_date") == day).select("technology", "tech_group", "job_count")


def incremental_demand_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store demand from the existing histories, load all landed responses, refresh touched days."""
    t = Tables(spark, folder)
    store = hj.Store(new_run_dir(spark, "incremental"))
    hj.rebuild_from_store(spark, store, t.paged_snapshots, t.flat_snapshots, t.tech_keywords)
    paged = hj.ingest_paged(spark, t.board_pages, t.paged_snapshots, store)
    flat = hj.ingest_flat(spark, t.board_dumps, t.flat_snapshots, store)
    touched = paged.touched_days.unionByName(flat.touched_days).distinct()
    return hj.refresh_days(spark, store, t.paged_snapshots, t.flat_snapshots, t.tech_keywords, touched)


def run_model_tests(spark: SparkSession, folder: str) -> DataFrame:
    """The thirteen not-null tests over staged postings, tags and the stored demand table."""
    t = Tables(spark, folder)
    stg_paged = st.stage_paged(t.paged_snapshots, ["title"])
    stg_flat = st.stage_flat(t.flat_snapshots, ["title"])
    stacked = st.union_feeds(st.stage_paged(t.paged_snapshots, ["categories"]),
                             st.stage_flat(t.flat_snapshots, ["categories"]))
    demand = build_tech_demand(spark, folder)
    return qa.run_model_tests(stg_paged, stg_flat, tg.job_tags(stacked), demand)


def publish_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and store the demand table, then every dashboard figure from the stored rows."""
    return rp.dashboard_panels(build_tech_demand(spark, folder), Tables(spark, folder).feed_sources)
