"""The daily refresh of both feeds as a scheduled stream.

A scheduled start of the stream first stores whatever has landed. Then each landing day (the UTC
day on which responses landed) is one run, in order: it loads the day's responses, also those for
earlier snapshot days, and refreshes the stored demand. A paged fetch whose pages land on several
days is loaded again on each of them, from all of its pages so far.

How the landed rows fall into micro-batches does not matter, as runs begin only after the last
one. A run that was cut off, or whose day has got more rows since, is repeated together with all
later ones. Every run builds on the histories as the earlier runs left them, so repeating one
gives the same figures.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpulse.functions.json import parse_array
from skillpulse.operators import loading as ld
from skillpulse.operators.quality import flat_rejects, paged_rejects
from skillpulse.operators.validate import checked_flat_records, checked_paged_records, fetch_outcomes
from skillpulse.plans import history_jobs as hj
from skillpulse.schemas import FLAT_SOURCE, PAGED_SOURCE
from skillpulse.sources import history_store as hs
from skillpulse.streaming.feed_stream import LANDED, StopStream, StreamStore, as_dumps, as_pages, landed_union

RUN_LANDED = (f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in LANDED.fields if f.name not in ('fetch_id', 'snapshot_date'))}, "
              "fetch_id string, run_date date, snapshot_date date")


def landed_feeds(page_tables: dict[str, DataFrame], dumps: DataFrame) -> DataFrame:
    """Landed rows of several page tables, as one paged feed, and of the flat feed, with their ``run_date``.

    Page tables number their fetches on their own, so a fetch is named by its table too.
    """
    rows = None
    for name, pages in page_tables.items():
        named = landed_union(pages, dumps).where(F.col("feed") == PAGED_SOURCE).withColumn("fetch_id", F.concat_ws("/", F.lit(name), "fetch_id"))
        rows = named if rows is None else rows.unionByName(named)
    flat = landed_union(next(iter(page_tables.values())), dumps).where(F.col("feed") == FLAT_SOURCE).withColumn("fetch_id", F.lit(None).cast("string"))
    return rows.unionByName(flat).withColumn("run_date", F.to_date("landed_at"))


def store_landed(landed: DataFrame, store: StreamStore, stop_after_batches: int | None = None) -> bool:
    """Run the stream over what has landed and store its rows; false if it was stopped before the end."""
    done = []

    def save(batch: DataFrame, batch_id: int) -> None:
        if stop_after_batches is not None and len(done) >= stop_after_batches:
            raise StopStream()
        # A batch that is redone overwrites its own folder.
        (batch.hint("rebalance", "snapshot_date").write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("snapshot_date").parquet(f"{store.landed}/batch_id={batch_id}"))
        done.append(batch_id)

    query = landed.writeStream.foreachBatch(save).option("checkpointLocation", store.checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    except Exception as error:
        if "StopStream" not in str(error):
            raise
        return False
    return True


def _judged_pages(spark: SparkSession, landed: DataFrame, first: dt.date, store: StreamStore) -> tuple[DataFrame, DataFrame, DataFrame]:
    """History rows, loads and rejects of all paged fetches with a page that landed from ``first`` on.

    A fetch is one load per landing day, made of the pages that it had by then.
    """
    pages = landed.where(F.col("feed") == PAGED_SOURCE)
    loads = pages.where(F.col("run_date") >= F.lit(first)).select("fetch_id", "snapshot_date", F.col("run_date").alias("_run")).distinct()
    by_load = pages.join(loads, ["fetch_id", "snapshot_date"]).where(F.col("run_date") <= F.col("_run"))
    by_load = as_pages(by_load.withColumn("fetch_id", F.concat_ws("/", "_run", "fetch_id")))
    run, at = hj.load_stamp()
    records = hj.stage_table(spark, checked_paged_records(by_load), store.batch("paged-records"))
    outcomes = hj.stage_table(spark, fetch_outcomes(by_load, records), store.batch("paged-outcomes"))
    day = F.substring_index("load_id", "/", 1).cast("date").alias("run_date")
    batch = ld.paged_batch_from(by_load, outcomes, run, at, records).select("*", day)
    own = by_load.where(F.to_date("landed_at") == F.substring_index("fetch_id", "/", 1).cast("date"))
    rejects = paged_rejects(own, records.join(own.select("fetch_id", "page_id"), ["fetch_id", "page_id"], "left_semi"))
    return batch, outcomes.select(F.col("fetch_id").alias("load_id"), "snapshot_date", "passed").select("*", day), rejects


def _judged_dumps(spark: SparkSession, landed: DataFrame, first: dt.date, store: StreamStore) -> tuple[DataFrame, DataFrame, DataFrame]:
    """History rows, loads and rejects of all flat responses that landed from ``first`` on."""
    dumps = as_dumps(landed.where((F.col("feed") == FLAT_SOURCE) & (F.col("run_date") >= F.lit(first))))
    run, at = hj.load_stamp()
    records = hj.stage_table(spark, checked_flat_records(dumps), store.batch("flat-records"))
    batch = ld.flat_batch(dumps, run, at, records).withColumn("run_date", F.to_date("_order.t"))
    loads = dumps.select(F.col("dump_id").alias("load_id"), "snapshot_date", parse_array(F.col("body")).isNotNull().alias("passed"), F.to_date("landed_at").alias("run_date"))
    return batch, loads, flat_rejects(dumps, records).unionByName(hj.not_array_bodies(dumps))


def run_landing_days(spark: SparkSession, store: StreamStore, base_paged: DataFrame, base_flat: DataFrame, dictionary: DataFrame) -> None:
    """Run every landing day that is new, unfinished or changed, and all days after it.

    Records are judged once for all of these days. Each day's loads then take effect on their own,
    and demand follows them day by day.
    """
    landed = spark.read.schema(RUN_LANDED).parquet(store.landed)
    sizes = landed.groupBy("run_date").agg(F.count("*").alias("n")).orderBy("run_date").collect()
    finished, runs = set(hs.names_in(spark, f"{store.root}/runs")), {r.run_date: f"{r.run_date}.{r.n}" for r in sizes}
    due = [day for day, name in runs.items() if name not in finished]
    if not due:
        return
    if not hs.table_exists(spark, store.demand):
        hj.build_demand(spark, base_paged, base_flat, dictionary, store.demand)
    feeds = []
    for judge, base, history, stats in ((_judged_pages, base_paged, store.paged_history, store.paged_stats),
                                        (_judged_dumps, base_flat, store.flat_history, store.flat_stats)):
        batch, loads, rejects = judge(spark, landed, due[0], store)
        feeds.append((*(hj.stage_table(spark, df, store.batch(name)) for name, df in (("rows", batch), ("loads", loads))), base, history, stats))
        rejects.write.parquet(f"{store.quarantine}/version={hs.new_version(spark, store.quarantine, due[0].isoformat())}")
    for day in (d for d in runs if d >= due[0]):
        own = replace(store, run=day.isoformat())
        for batch, loads, base, history, stats in feeds:
            today = F.col("run_date") == F.lit(day)
            hj.apply_batch(spark, batch.where(today).drop("run_date"), loads.where(today).drop("run_date"), base, own, history, stats)
        touched = landed.where(F.col("run_date") == F.lit(day)).select("snapshot_date").distinct()
        hj.refresh_days(spark, own, base_paged, base_flat, dictionary, touched)
        hs.add_name(spark, f"{store.root}/runs", runs[day])


def run_stats(spark: SparkSession, store: StreamStore) -> DataFrame:
    """Per run and feed: inserted, updated and total postings, and the loads that failed."""
    def of_feed(source: str, path: str) -> DataFrame:
        run = F.substring_index("version", ".", 1).cast("date")
        return hj.read_log(spark, path).groupBy(run.alias("run_date"), F.lit(source).alias("source")).agg(
            *(F.sum(c).alias(c) for c in ("inserted", "updated", "total")), F.count_if(~F.col("passed")).alias("failed"))

    return of_feed(PAGED_SOURCE, store.paged_stats).unionByName(of_feed(FLAT_SOURCE, store.flat_stats))
