"""Tags: one row per category element of a posting-day, cleaned and de-duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillpulse.functions.text import clean_tag

TAG_COLUMNS = ["source_job_id", "snapshot_date", "category"]


def explode_tags(stacked: DataFrame) -> DataFrame:
    """One row per category element as sent; an empty array gives no rows."""
    return stacked.select("source_job_id", "snapshot_date", F.explode("categories").alias("category"))


def drop_blank_tags(tags: DataFrame) -> DataFrame:
    """Trim spaces from each tag and drop tags that are NULL or empty afterwards."""
    cleaned = tags.withColumn("category", clean_tag(F.col("category")))
    return cleaned.where(F.col("category").isNotNull() & (F.col("category") != ""))


def job_tags(stacked: DataFrame) -> DataFrame:
    """Distinct (source_job_id, snapshot_date, cleaned tag); case-sensitive, feed dropped."""
    return drop_blank_tags(explode_tags(stacked)).distinct()
