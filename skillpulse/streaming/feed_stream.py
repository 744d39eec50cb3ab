"""Continuous ingestion of landed feed responses with Structured Streaming.

Both feeds' landed rows arrive as one stream (``trigger(availableNow=True)`` processes
what has landed and stops). Each micro-batch, in ``foreachBatch``:

1. appends its rows to the stored landed table under its own batch id (redoing a batch
   overwrites the same folder, so a restart never doubles rows);
2. finds the snapshot days it touches and rebuilds those days of each feed's stored
   history from the history as it was before the stream plus *every* landed row of those
   days, in landing order. Pages of one fetch that arrive in different batches are thus
   assembled together, a late row revises its own day, and the result does not depend on
   batch boundaries or restarts;
3. writes its load counts with that history, and its rejected rows under its batch id;
4. optionally recomputes the demand of the touched days.

No watermark is used: state lives in the stored tables, and a watermark would drop valid
late rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillpulse.operators import loading as ld
from skillpulse.operators.history import current_snapshots
from skillpulse.operators.quality import flat_rejects, paged_rejects
from skillpulse.operators.validate import fetch_outcomes
from skillpulse.plans import history_jobs as hj
from skillpulse.schemas import BOARD_DUMPS, BOARD_PAGES, FLAT_SOURCE, HISTORY_COLUMNS, PAGED_SOURCE
from skillpulse.sources import history_store as hs

LANDED = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("page_offset", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def read_landed(spark: SparkSession, folder: str, file_pattern: str, schema: T.StructType,
                max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet tables in ``folder`` whose names match ``file_pattern``.

    A table is a single file or, as Spark writes it, a folder of part files.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(f"{folder.rstrip('/')}/{file_pattern}")


def landed_union(pages: DataFrame, dumps: DataFrame) -> DataFrame:
    """Both feeds' landed rows on one schema: feed, file_id, fetch_id, day, offset, time, body."""
    p = pages.select(F.lit(PAGED_SOURCE).alias("feed"), F.col("page_id").alias("file_id"), "fetch_id",
                     "snapshot_date", "page_offset", "landed_at", "body")
    d = dumps.select(F.lit(FLAT_SOURCE).alias("feed"), F.col("dump_id").alias("file_id"),
                     F.lit(None).cast("bigint").alias("fetch_id"), "snapshot_date",
                     F.lit(None).cast("int").alias("page_offset"), "landed_at", "body")
    return p.unionByName(d)


def as_pages(landed: DataFrame) -> DataFrame:
    return landed.where(F.col("feed") == PAGED_SOURCE).select(
        F.col("file_id").alias("page_id"), "fetch_id", "snapshot_date", "page_offset", "landed_at", "body")


def as_dumps(landed: DataFrame) -> DataFrame:
    return landed.where(F.col("feed") == FLAT_SOURCE).select(
        F.col("file_id").alias("dump_id"), "snapshot_date", "landed_at", "body")


@dataclass(frozen=True)
class StreamStore(hj.Store):
    """The stored tables of a stream, plus its landed rows and its checkpoint."""

    @property
    def landed(self) -> str:
        return f"{self.root}/landed"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


class IngestBatch:
    """The ``foreachBatch`` function of the ingestion stream."""

    def __init__(self, store: StreamStore, base_paged: DataFrame, base_flat: DataFrame,
                 dictionary: DataFrame | None = None):
        self.store = store
        self.base_paged = base_paged
        self.base_flat = base_flat
        self.dictionary = dictionary

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = self.store
        # Landed rows are stored by day, so a later batch reads only the days it touches.
        (batch.hint("rebalance", "snapshot_date").write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("snapshot_date").parquet(f"{store.landed}/batch_id={batch_id}"))
        days_path = f"{store.root}/_batches/days-{batch_id}"
        days = hj.stage_table(spark, batch.select("snapshot_date").distinct(), days_path)
        landed = spark.read.schema(LANDED).parquet(store.landed).join(F.broadcast(days), "snapshot_date", "left_semi")
        run, at = hj.load_stamp(f"stream-batch-{batch_id}")

        pages = as_pages(landed)
        outcomes = hj.stage_table(spark, fetch_outcomes(pages), f"{store.root}/_batches/outcomes-{batch_id}")
        paged = hj.stage_table(spark, ld.paged_batch_from(pages, outcomes, run, at),
                           f"{store.root}/_batches/paged-{batch_id}")
        paged_loads = outcomes.select(F.col("fetch_id").alias("load_id"), "snapshot_date", "passed")
        self._rebuild(spark, paged, paged_loads, self.base_paged, days, store.paged_history, store.paged_stats)

        dumps = as_dumps(landed)
        flat = hj.stage_table(spark, ld.flat_batch(dumps, run, at), f"{store.root}/_batches/flat-{batch_id}")
        flat_loads = dumps.select(F.col("dump_id").alias("load_id"), "snapshot_date")
        self._rebuild(spark, flat, flat_loads, self.base_flat, days, store.flat_history, store.flat_stats)

        rejects = paged_rejects(as_pages(batch)).unionByName(flat_rejects(as_dumps(batch))) \
            .unionByName(hj.not_array_bodies(as_dumps(batch)))
        rejects.write.mode("overwrite").parquet(f"{store.quarantine}/batch_id={batch_id}")
        if self.dictionary is not None:
            hj.refresh_days(spark, store, self.base_paged, self.base_flat, self.dictionary, days)

    @staticmethod
    def _rebuild(spark: SparkSession, loaded: DataFrame, loads: DataFrame, base_raw: DataFrame,
                 days: DataFrame, history_path: str, stats_path: str) -> None:
        # Distinct snapshot days of one micro-batch: bounded by the calendar, safe to broadcast.
        base = current_snapshots(base_raw.join(F.broadcast(days), "snapshot_date", "left_semi")) \
            .select(*HISTORY_COLUMNS)
        # A batch that is redone writes a new version, which replaces what it wrote before.
        version = hs.new_version(spark, history_path)
        hs.write_version(ld.load_stats(base, loaded, loads), stats_path, version)
        hs.write_days(ld.upsert(base, loaded), history_path, version, days)
        hs.commit(spark, history_path, version)


def run_ingest_stream(spark: SparkSession, pages: DataFrame, dumps: DataFrame, base_paged: DataFrame,
                      base_flat: DataFrame, store: StreamStore, dictionary: DataFrame | None = None,
                      stop_after_batches: int | None = None) -> None:
    """Start (or resume from its checkpoint) the ingestion stream and run it over what has landed.

    ``stop_after_batches`` stops the query once that many batches have completed in this
    run, as an operator stopping the job would.
    """
    if dictionary is not None and not hs.table_exists(spark, store.demand):
        hj.rebuild_from_store(spark, store, base_paged, base_flat, dictionary)
    handler = IngestBatch(store, base_paged, base_flat, dictionary)
    done = []

    def step(batch: DataFrame, batch_id: int) -> None:
        if stop_after_batches is not None and len(done) >= stop_after_batches:
            raise StopStream()
        handler(batch, batch_id)
        done.append(batch_id)

    query = (landed_union(pages, dumps).writeStream.foreachBatch(step)
             .option("checkpointLocation", store.checkpoint).trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    except Exception as err:
        if stop_after_batches is None or "StopStream" not in str(err):
            raise


class StopStream(Exception):
    """Raised inside a batch to stop the stream before that batch runs."""


def stream_histories(spark: SparkSession, store: StreamStore, base_paged: DataFrame,
                     base_flat: DataFrame) -> DataFrame:
    """Both current histories after the stream, on (source, source_job_id, snapshot_date, payload)."""
    cols = ["source", "source_job_id", "snapshot_date", "payload"]
    return (hj.history_view(spark, base_paged, store.paged_history).select(*cols)
            .unionByName(hj.history_view(spark, base_flat, store.flat_history).select(*cols)))


def stream_quarantine(spark: SparkSession, store: StreamStore) -> DataFrame:
    """The quarantine the stream appended, without the raw text; no rows if nothing had landed."""
    schema = T.StructType([T.StructField("source", T.StringType()), T.StructField("file_id", T.LongType()),
                           T.StructField("snapshot_date", T.DateType()),
                           T.StructField("element_index", T.IntegerType()),
                           T.StructField("record_id", T.StringType()), T.StructField("reason", T.StringType()),
                           T.StructField("raw_text", T.StringType()), T.StructField("batch_id", T.LongType())])
    written = hs.path_exists(spark, store.quarantine)
    rows = spark.read.schema(schema).parquet(store.quarantine) if written else spark.createDataFrame([], schema)
    return rows.select(
        "source", "file_id", "snapshot_date", "element_index", "record_id", "reason")


__all__ = ["BOARD_DUMPS", "BOARD_PAGES", "StreamStore", "read_landed", "run_ingest_stream"]
