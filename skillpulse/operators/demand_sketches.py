"""Distinct postings over any range of days, from small stored daily summaries.

A posting is listed on many days, so daily counts cannot be added up. A sketch of the postings
of one day and technology can: merged with those of other days, it estimates how many different
postings there were in all. Its size does not depend on the number of postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A sketch has 2 ** 13 registers: 8 KB at most, and a standard error of 1.2 %.
SKETCH_BITS = 13


def daily_sketches(mentions: DataFrame) -> DataFrame:
    """One sketch of the postings per snapshot day, technology and group."""
    return mentions.groupBy("snapshot_date", "technology", "tech_group").agg(F.hll_sketch_agg("source_job_id", SKETCH_BITS).alias("postings"))


def demand_in_ranges(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated distinct postings per range, technology and group; only those that are mentioned.

    ``ranges`` has the columns ``range`` (its name, of any type), ``first_day`` and ``last_day``.
    """
    # At most one row per range and calendar day.
    days = ranges.select("range", F.explode(F.sequence("first_day", "last_day")).alias("snapshot_date"))
    merged = sketches.join(F.broadcast(days), "snapshot_date").groupBy("range", "technology", "tech_group").agg(F.hll_union_agg("postings").alias("postings"))
    return merged.select("range", "technology", "tech_group", F.greatest(F.hll_sketch_estimate("postings"), F.lit(1)).cast("bigint").alias("job_count"))


def rolling_demand(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimated distinct postings of the ``days`` calendar days that end on each snapshot day."""
    ends = sketches.select("snapshot_date").distinct()
    ranges = ends.select(F.col("snapshot_date").alias("range"), F.date_sub("snapshot_date", days - 1).alias("first_day"), F.col("snapshot_date").alias("last_day"))
    return demand_in_ranges(sketches, ranges).withColumnRenamed("range", "snapshot_date")
