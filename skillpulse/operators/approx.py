"""Approximate counts and quantiles with bounded error, for histories too large to count exactly.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) merged map-side, so
each group keeps a fixed-size sketch instead of its set of ids. Quantiles use Spark's
Greenwald-Khanna summaries (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches: 1% keeps a 5% bound
# (demand) and a 3% bound (daily postings) several deviations away.
DISTINCT_RSD = 0.01
# Quantile accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_tech_demand(mentions: DataFrame) -> DataFrame:
    """Estimated distinct postings per (snapshot_date, technology, tech_group), at least 1."""
    out = mentions.groupBy("snapshot_date", "technology", "tech_group").agg(
        F.approx_count_distinct("source_job_id", DISTINCT_RSD).alias("job_count"))
    return out.withColumn("job_count", F.greatest(F.col("job_count"), F.lit(1)).cast("bigint"))


def approx_daily_postings(raw: DataFrame) -> DataFrame:
    """Estimated distinct postings per (source, snapshot_date) over all raw rows."""
    out = raw.groupBy("source", "snapshot_date").agg(
        F.approx_count_distinct("source_job_id", DISTINCT_RSD).alias("postings"))
    return out.withColumn("postings", F.greatest(F.col("postings"), F.lit(1)).cast("bigint"))


def approx_salary_quantiles(salaried: DataFrame) -> DataFrame:
    """Per technology: exact salaried postings, approximate median and 90th percentile of min_salary."""
    out = salaried.groupBy("technology", "tech_group").agg(
        F.count("*").alias("salaried_postings"),
        F.percentile_approx("min_salary", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"))
    return out.select("technology", "tech_group", "salaried_postings",
                      F.col("_q")[0].alias("median_min"), F.col("_q")[1].alias("p90_min"))
