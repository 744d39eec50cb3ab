"""Streaming jobs over the landed-response tables of a folder, each run to completion.

The landed tables are read as file streams (``availableNow``), so the same jobs keep
running unchanged when new files land in the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillpulse.operators.quality import flat_rejects, paged_rejects
from skillpulse.plans import history_jobs as hj
from skillpulse.plans.inputs import Tables, use_job_settings
from skillpulse.schemas import BOARD_DUMPS, BOARD_PAGES
from skillpulse.session import new_run_dir
from skillpulse.sources import history_store as hs
from skillpulse.streaming import daily_runs as dr
from skillpulse.streaming import feed_stream as fs
from skillpulse.streaming.fetch_tracking import COMPLETENESS, fetch_completeness


def landed_streams(spark: SparkSession, folder: str, max_files: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Streams of the landed paged-feed pages and flat-feed responses in ``folder``."""
    use_job_settings(spark)
    return (fs.read_landed(spark, folder, "board_pages*.parquet", BOARD_PAGES, max_files),
            fs.read_landed(spark, folder, "board_dumps*.parquet", BOARD_DUMPS, max_files))


def ingest_with_stream(spark: SparkSession, landing: str, history_folder: str, store: fs.StreamStore,
                       with_demand: bool = False, max_files: int | None = None,
                       stop_after_batches: int | None = None) -> None:
    """Run the ingestion stream over ``landing`` against the histories stored in ``history_folder``."""
    t = Tables(spark, history_folder)
    pages, dumps = landed_streams(spark, landing, max_files)
    fs.run_ingest_stream(spark, pages, dumps, t.paged_snapshots, t.flat_snapshots, store,
                         t.tech_keywords if with_demand else None, stop_after_batches)


def stream_ingest_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest both feeds' landed responses as a stream; both histories afterwards."""
    store = fs.StreamStore(new_run_dir(spark, "stream-ingest"))
    ingest_with_stream(spark, folder, folder, store)
    return histories_after(spark, folder, store)


def histories_after(spark: SparkSession, history_folder: str, store: fs.StreamStore) -> DataFrame:
    """Both current histories of a stream's store over the histories in ``history_folder``."""
    t = Tables(spark, history_folder)
    return fs.stream_histories(spark, store, t.paged_snapshots, t.flat_snapshots)


def stream_tech_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the demand table current from the ingestion stream; the table afterwards."""
    store = fs.StreamStore(new_run_dir(spark, "stream-demand"))
    ingest_with_stream(spark, folder, folder, store, with_demand=True)
    return hj.read_demand(spark, store.demand)


def stream_rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine unreadable bodies and invalid records as responses land; the quarantine afterwards."""
    store = fs.StreamStore(new_run_dir(spark, "stream-quarantine"))
    pages, dumps = landed_streams(spark, folder)

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        rejects = paged_rejects(fs.as_pages(batch)).unionByName(flat_rejects(fs.as_dumps(batch)))
        rejects.write.mode("overwrite").parquet(f"{store.quarantine}/batch_id={batch_id}")

    query = (fs.landed_union(pages, dumps).writeStream.foreachBatch(quarantine)
             .option("checkpointLocation", store.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return fs.stream_quarantine(spark, store)


def stream_fetch_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per-fetch records received against announced, kept as streaming state; the final rows."""
    store = fs.StreamStore(new_run_dir(spark, "stream-fetches"))
    pages, _ = landed_streams(spark, folder)
    out = f"{store.root}/fetch_updates"

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{out}/batch={batch_id}")

    query = (fetch_completeness(pages).writeStream.outputMode("update").foreachBatch(save)
             .option("checkpointLocation", store.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_completeness(spark, out)


def latest_completeness(spark: SparkSession, path: str) -> DataFrame:
    """The last update written for each fetch; no rows if none was written, as no page had landed."""
    if not hs.path_exists(spark, path):
        return spark.createDataFrame([], COMPLETENESS)
    updates = spark.read.parquet(path)
    latest = Window.partitionBy("fetch_id").orderBy(F.col("batch_id").desc())
    return (updates.withColumn("_n", F.row_number().over(latest)).where("_n = 1")
            .select(*[f.name for f in COMPLETENESS.fields]))


def refresh_with_stream(spark: SparkSession, landing: str, history_folder: str, store: fs.StreamStore,
                        max_files: int | None = None, stop_after_batches: int | None = None) -> None:
    """Start the scheduled stream over ``landing``: store what has landed, then run every landing day that is due."""
    t = Tables(spark, history_folder)
    tables = {name: fs.read_landed(spark, landing, f"{name}*.parquet", BOARD_PAGES, max_files) for name in ("board_pages", "short_pages")}
    dumps = fs.read_landed(spark, landing, "board_dumps*.parquet", BOARD_DUMPS, max_files)
    if dr.store_landed(dr.landed_feeds(tables, dumps), store, stop_after_batches):
        dr.run_landing_days(spark, store, t.paged_snapshots, t.flat_snapshots, t.tech_keywords)


def stream_daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh both feeds once per landing day from a stream; the load counts of each run."""
    store = fs.StreamStore(new_run_dir(spark, "stream-refresh"))
    refresh_with_stream(spark, folder, folder, store)
    return dr.run_stats(spark, store)
