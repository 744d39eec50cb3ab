"""How long postings stay open, per technology."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A share of open postings this close to a half counts as a half.
TOLERANCE = 1e-9


def time_to_fill(listed: DataFrame, credited: DataFrame) -> DataFrame:
    """Median days that postings stay open, by the Kaplan-Meier estimate, per technology.

    ``listed`` holds (source, source_job_id, snapshot_date), repeats allowed; ``credited`` holds
    each posting's technologies once. Postings listed on their source's last day are still open:
    they count as open for at least their days so far. Those listed on its first day are left
    out, as their start is unknown. The median is null where over half are still open.
    """
    postings = listed.groupBy("source", "source_job_id").agg(F.min("snapshot_date").alias("first"), F.max("snapshot_date").alias("last"))
    # One row per source.
    feeds = F.broadcast(postings.groupBy("source").agg(F.min("first").alias("feed_first"), F.max("last").alias("feed_last")))
    known = postings.join(feeds, "source").where("first > feed_first").select(
        "source", "source_job_id", (F.datediff("last", "first") + 1).alias("days"), (F.col("last") < F.col("feed_last")).alias("closed"))

    key = ["technology", "tech_group"]
    lengths = known.join(credited, ["source", "source_job_id"]).groupBy(*key, "days").agg(
        F.count("*").alias("postings"), F.count_if("closed").alias("closed"))
    # One row per technology and number of days, so windows are small.
    by_days = Window.partitionBy(*key)
    at_least = F.sum("postings").over(by_days.orderBy(F.desc("days")))
    still_open = lengths.withColumn("left", 1 - F.col("closed") / at_least)
    still_open = still_open.withColumn("open_share", F.product("left").over(by_days.orderBy("days")))
    return still_open.groupBy(*key).agg(
        F.sum("postings").alias("postings"), F.sum("closed").alias("closed"),
        F.min(F.when(F.col("open_share") <= 0.5 + TOLERANCE, F.col("days"))).cast("int").alias("median_days"))
