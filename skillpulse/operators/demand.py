"""Daily technology demand: distinct postings per day and technology."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpulse.functions.dates import iso_week_start
from skillpulse.operators.matching import all_mentions
from skillpulse.operators.staging import stage_flat, stage_paged, union_feeds
from skillpulse.operators.tags import drop_blank_tags, explode_tags, job_tags
from skillpulse.schemas import FLAT_SOURCE, OTHER, PAGED_SOURCE

DEMAND_KEY = ["snapshot_date", "technology", "tech_group"]


def tag_rows(paged_raw: DataFrame, flat_raw: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Cleaned tag rows of both feeds' current postings, repeats kept.

    Only the categories are parsed and carried through the shuffle that picks the current
    row per posting and day; stored histories, already one row per key, skip that shuffle.
    """
    stacked = union_feeds(stage_paged(paged_raw, ["categories"], deduplicate),
                          stage_flat(flat_raw, ["categories"], deduplicate))
    return drop_blank_tags(explode_tags(stacked))


def distinct_tags(paged_raw: DataFrame, flat_raw: DataFrame) -> DataFrame:
    """job_tags over both feeds' current postings."""
    stacked = union_feeds(stage_paged(paged_raw, ["categories"]), stage_flat(flat_raw, ["categories"]))
    return job_tags(stacked)


def tech_demand(mentions: DataFrame) -> DataFrame:
    """Distinct postings per (snapshot_date, technology, tech_group).

    Spark plans the distinct count as a partial aggregate keyed on the posting id too, so
    a hot key such as ``other`` is spread across tasks before the final count.
    """
    return mentions.groupBy(*DEMAND_KEY).agg(F.count_distinct("source_job_id").alias("job_count"))


def demand_from_histories(paged_raw: DataFrame, flat_raw: DataFrame, dictionary: DataFrame,
                          deduplicate: bool = True) -> DataFrame:
    """The demand table from raw histories and the dictionary.

    Duplicate tags are not removed first: they cannot change a distinct posting count, so
    the distinct step of the tag layer is folded into the count's partial aggregate.
    """
    return tech_demand(all_mentions(tag_rows(paged_raw, flat_raw, deduplicate), dictionary))


def demand_by_source(paged_raw: DataFrame, flat_raw: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Distinct postings per (snapshot_date, source, technology, tech_group), feed kept."""
    def feed_tags(staged: DataFrame, source: str) -> DataFrame:
        return drop_blank_tags(explode_tags(staged.select("source_job_id", "snapshot_date", "categories"))) \
            .withColumn("source", F.lit(source))
    tags = feed_tags(stage_paged(paged_raw, ["categories"]), PAGED_SOURCE).unionByName(
        feed_tags(stage_flat(flat_raw, ["categories"]), FLAT_SOURCE))
    from skillpulse.operators.matching import credit_tags
    credited = credit_tags(tags, dictionary, keep_unmatched=True)
    mentions = credited.select(
        "snapshot_date", "source",
        F.coalesce("technology", F.lit(OTHER)).alias("technology"),
        F.when(F.col("technology").isNull(), F.lit(OTHER)).otherwise(F.col("tech_group")).alias("tech_group"),
        "source_job_id")
    return mentions.groupBy("snapshot_date", "source", "technology", "tech_group").agg(
        F.count_distinct("source_job_id").alias("job_count"))


def weekly_tech_demand(mentions: DataFrame) -> DataFrame:
    """Distinct postings per ISO week and technology, with the days it was mentioned."""
    weekly = mentions.withColumn("week_start", iso_week_start(F.col("snapshot_date")))
    return weekly.groupBy("week_start", "technology", "tech_group").agg(
        F.count_distinct("source_job_id").alias("job_count"),
        F.count_distinct("snapshot_date").cast("int").alias("days_present"))


def tech_demand_share(demand: DataFrame, tags: DataFrame) -> DataFrame:
    """Each day's demand as a share of that day's distinct tagged postings."""
    tagged = tags.groupBy("snapshot_date").agg(F.count_distinct("source_job_id").alias("tagged_postings"))
    return demand.join(tagged, "snapshot_date").select(
        *DEMAND_KEY, "job_count", "tagged_postings",
        (F.col("job_count") / F.col("tagged_postings")).alias("share"))
