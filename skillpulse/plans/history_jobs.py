"""Jobs that load landed responses into stored histories and keep the demand table current.

Stored tables live under one root folder in the shared work area:

- ``paged_history``, ``flat_history``: the days that loads have changed, in versions, each day
  holding all current rows per (source_job_id, snapshot_date) of that day. Every other day is
  read from the base history the loads started from, so a load writes only the days it
  touches and never copies the rest;
- ``paged_load_stats``, ``flat_load_stats``: inserted, updated and total rows per load, in the
  same versions, so that rows and counts of a load take effect together or not at all;
- ``demand``: the demand table, partitioned by snapshot_date;
- ``quarantine``: unreadable bodies and invalid records with their raw text, also in versions;
- ``_batches``: each load's judged records and its batch, written once so that counts, merge
  and quarantine read the same rows and never parse the landed records again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillpulse.functions.json import is_json, parse_array
from skillpulse.operators import loading as ld
from skillpulse.operators.demand import demand_from_histories
from skillpulse.operators.history import current_snapshots
from skillpulse.operators.quality import flat_rejects, paged_rejects
from skillpulse.operators.validate import checked_flat_records, checked_paged_records, fetch_outcomes
from skillpulse.schemas import DEMAND, HISTORY, HISTORY_COLUMNS
from skillpulse.sources import history_store as hs


@dataclass(frozen=True)
class Store:
    """Paths of the stored tables under ``root``.

    Loads of a named ``run`` build on the runs whose names sort before it, so a run can be
    repeated. Without a name, every load builds on all others.
    """

    root: str
    run: str = ""

    @property
    def paged_history(self) -> str:
        return f"{self.root}/paged_history"

    @property
    def flat_history(self) -> str:
        return f"{self.root}/flat_history"

    @property
    def demand(self) -> str:
        return f"{self.root}/demand"

    @property
    def paged_stats(self) -> str:
        return f"{self.root}/paged_load_stats"

    @property
    def flat_stats(self) -> str:
        return f"{self.root}/flat_load_stats"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def batch(self, name: str) -> str:
        return f"{self.root}/_batches/{name}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class LoadResult:
    """What one load did: the snapshot days it touched and, when asked for, counts of all loads so far."""

    touched_days: DataFrame
    stats_path: str

    @property
    def stats(self) -> DataFrame:
        return read_log(self.touched_days.sparkSession, self.stats_path)


def load_stamp(run_id: str | None = None) -> tuple[str, Column]:
    """A run id and a load time, each fixed once for the whole load."""
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return run_id or str(uuid.uuid4()), F.lit(now).cast("timestamp")


def read_history(spark: SparkSession, path: str, before: str | None = None) -> DataFrame:
    """The stored days of a history, with the history columns in their usual order."""
    found = hs.versions(spark, path, before)
    if not found:
        return spark.createDataFrame([], HISTORY).select(*HISTORY_COLUMNS)
    rows = hs.read_versions(spark, path, found, HISTORY)
    # One row per stored day: bounded by the calendar, safe to broadcast.
    latest = rows.join(F.broadcast(hs.latest_of_days(rows)), ["snapshot_date", "version"], "left_semi")
    return latest.where("source_job_id IS NOT NULL").select(*HISTORY_COLUMNS)


def history_view(spark: SparkSession, base_raw: DataFrame, path: str, days: DataFrame | None = None,
                 before: str | None = None) -> DataFrame:
    """Current history: stored days from ``path``, every other day from the base raw history.

    With ``days`` only those snapshot days are read. The day filter is applied to the raw
    rows before the current row per key is chosen, so a load never shuffles the history of
    days it does not touch; on a day-partitioned base it also prunes partitions.
    """
    if days is not None:
        # Distinct snapshot days of one load: bounded by the calendar, safe to broadcast.
        days = F.broadcast(days)
        base_raw = base_raw.join(days, "snapshot_date", "left_semi")
    base = current_snapshots(base_raw).select(*HISTORY_COLUMNS)
    found = hs.versions(spark, path, before)
    if not found:
        return base
    stored = read_history(spark, path, before)
    if days is not None:
        stored = stored.join(days, "snapshot_date", "left_semi")
    written = hs.read_versions(spark, path, found, HISTORY).select("snapshot_date").distinct()
    return base.join(F.broadcast(written), "snapshot_date", "left_anti").unionByName(stored)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Load counts or quarantined rows of all loads that took effect, with their ``version``."""
    found = hs.latest_of_runs(hs.versions(spark, path))
    return spark.read.option("basePath", path).parquet(*(f"{path}/version={v}" for v in found))


def stage_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def apply_batch(spark: SparkSession, batch: DataFrame, loads: DataFrame, base_raw: DataFrame,
                store: Store, history_path: str, stats_path: str, rejects: DataFrame | None = None) -> LoadResult:
    """Merge a staged batch into the history, writing the touched days only.

    The counts compare the batch with the history before the merge. Rows, counts and rejects take
    effect together; a load that fails half-way changes nothing.
    """
    days = batch.select("snapshot_date").distinct()
    existing = history_view(spark, base_raw, history_path, days, store.run or None)
    version = hs.new_version(spark, history_path, store.run)
    hs.write_version(ld.load_stats(existing, batch, loads), stats_path, version)
    if rejects is not None:
        hs.write_version(rejects, store.quarantine, version)
    hs.write_days(ld.upsert(existing, batch), history_path, version, days)
    hs.commit(spark, history_path, version)
    return LoadResult(days, stats_path)


def ingest_paged(spark: SparkSession, pages: DataFrame, existing_raw: DataFrame, store: Store,
                 run_id: str | None = None) -> LoadResult:
    """Load landed paged-feed pages: assemble and validate each fetch whole, then upsert.

    A fetch with an unreadable taken page or one invalid taken record loads nothing; its
    load-stat row reports passed = false and its rejects go to the quarantine.
    """
    run, at = load_stamp(run_id)
    records = stage_table(spark, checked_paged_records(pages), store.batch("paged-records"))
    outcomes = stage_table(spark, fetch_outcomes(pages, records), store.batch("paged-outcomes"))
    batch = stage_table(spark, ld.paged_batch_from(pages, outcomes, run, at, records), store.batch("paged"))
    loads = outcomes.select(F.col("fetch_id").alias("load_id"), "snapshot_date", "passed",
                            F.lit(run).alias("run_id"))
    return apply_batch(spark, batch, loads, existing_raw, store, store.paged_history, store.paged_stats, paged_rejects(pages, records))


def ingest_flat(spark: SparkSession, dumps: DataFrame, existing_raw: DataFrame, store: Store,
                run_id: str | None = None) -> LoadResult:
    """Load landed flat-feed responses: skip and quarantine invalid records, upsert the rest."""
    run, at = load_stamp(run_id)
    records = stage_table(spark, checked_flat_records(dumps), store.batch("flat-records"))
    batch = stage_table(spark, ld.flat_batch(dumps, run, at, records), store.batch("flat"))
    loads = dumps.select(F.col("dump_id").alias("load_id"), "snapshot_date", parse_array(F.col("body")).isNotNull().alias("passed"),
                         F.lit(run).alias("run_id"))
    rejects = flat_rejects(dumps, records).unionByName(not_array_bodies(dumps))
    return apply_batch(spark, batch, loads, existing_raw, store, store.flat_history, store.flat_stats, rejects)


def not_array_bodies(dumps: DataFrame) -> DataFrame:
    """Flat-feed bodies that are JSON but not an array; they load nothing and are reported."""
    return dumps.where(parse_array(F.col("body")).isNull() & is_json(F.col("body"))).select(
        F.lit("tidelist").alias("source"), F.col("dump_id").alias("file_id"), "snapshot_date",
        F.lit(None).cast("int").alias("element_index"), F.lit(None).cast("string").alias("record_id"),
        F.lit("body").alias("reason"), F.col("body").alias("raw_text"))


def build_demand(spark: SparkSession, paged_raw: DataFrame, flat_raw: DataFrame, dictionary: DataFrame,
                 path: str, deduplicate: bool = True) -> DataFrame:
    """Rebuild the demand table whole and store it; staging and tag layers stay lazy."""
    hs.write_table(demand_from_histories(paged_raw, flat_raw, dictionary, deduplicate), path)
    return read_demand(spark, path)


def read_demand(spark: SparkSession, path: str) -> DataFrame:
    stored = T.StructType([f for f in DEMAND.fields if f.name != "snapshot_date"] + [DEMAND["snapshot_date"]])
    return hs.read_stored(spark, path, stored, "technology").select("snapshot_date", "technology", "tech_group", "job_count")


def refresh_days(spark: SparkSession, store: Store, base_paged: DataFrame, base_flat: DataFrame,
                 dictionary: DataFrame, days: DataFrame) -> DataFrame:
    """Recompute demand for ``days`` from the current histories and overwrite only those days."""
    paged = history_view(spark, base_paged, store.paged_history, days)
    flat = history_view(spark, base_flat, store.flat_history, days)
    hs.overwrite_days(demand_from_histories(paged, flat, dictionary, deduplicate=False), store.demand, days)
    return read_demand(spark, store.demand)


def rebuild_from_store(spark: SparkSession, store: Store, base_paged: DataFrame, base_flat: DataFrame,
                       dictionary: DataFrame) -> DataFrame:
    """Rebuild the demand table whole from the current histories."""
    return build_demand(spark, history_view(spark, base_paged, store.paged_history),
                        history_view(spark, base_flat, store.flat_history), dictionary, store.demand,
                        deduplicate=False)


def landed_days(pages: DataFrame, dumps: DataFrame) -> DataFrame:
    """Distinct snapshot days of the landed responses of both feeds."""
    return pages.select("snapshot_date").unionByName(dumps.select("snapshot_date")).distinct()


def latest_landed_day(pages: DataFrame, dumps: DataFrame) -> dt.date | None:
    """The greatest snapshot day among landed responses (one small aggregate)."""
    return landed_days(pages, dumps).agg(F.max("snapshot_date")).first()[0]


def load_records(spark: SparkSession, records: DataFrame, source: str, existing_raw: DataFrame, store: Store,
                 loads: DataFrame | None = None) -> DataFrame:
    """Load records of any source (see ``record_batch``) and return the source's history afterwards.

    ``loads`` lists all loads (``load_id``, ``snapshot_date``), so that those without a record are
    counted too; without it, only loads with records are.
    """
    run, at = load_stamp()
    path = f"{store.root}/{source}_history"
    batch = stage_table(spark, ld.record_batch(records, source, run, at), store.batch(source))
    loads = batch.select("load_id", "snapshot_date").distinct() if loads is None else loads
    apply_batch(spark, batch, loads, existing_raw, store, path, f"{store.root}/{source}_load_stats")
    return history_view(spark, existing_raw, path)
