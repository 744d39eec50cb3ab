"""Posting analytics over staged rows: companies, salaries, locations, types, age and expiry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillpulse.functions.numbers import ratio
from skillpulse.schemas import FLAT_SOURCE, PAGED_SOURCE


def with_feed(staged_paged: DataFrame, staged_flat: DataFrame, columns: list[str]) -> DataFrame:
    """Both staged feeds stacked on ``columns`` with the feed kept as ``source``."""
    return (staged_paged.select(F.lit(PAGED_SOURCE).alias("source"), *columns)
            .unionByName(staged_flat.select(F.lit(FLAT_SOURCE).alias("source"), *columns)))


def company_demand(staged_paged: DataFrame, staged_flat: DataFrame) -> DataFrame:
    """Distinct listed postings per (snapshot_date, company_name), overall and per feed."""
    rows = with_feed(staged_paged, staged_flat, ["source_job_id", "snapshot_date", "company_name"])
    rows = rows.where(F.col("company_name").isNotNull())
    return rows.groupBy("snapshot_date", "company_name").agg(
        F.count_distinct("source_job_id").alias("job_count"),
        F.count_distinct(F.when(F.col("source") == PAGED_SOURCE, F.col("source_job_id"))).alias("paged_count"),
        F.count_distinct(F.when(F.col("source") == FLAT_SOURCE, F.col("source_job_id"))).alias("flat_count"))


def top_companies(companies: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` companies with the most postings on the latest day, ties by name."""
    latest_day = companies.agg(F.max("snapshot_date")).scalar()
    latest = companies.where(F.col("snapshot_date") == latest_day)
    order = [F.col("job_count").desc(), F.col("company_name")]
    top = latest.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "company_name", "job_count")


def salaried_mentions(mentions: DataFrame, staged: DataFrame) -> DataFrame:
    """The latest demand day's (technology, posting, feed) rows that state a minimum salary.

    ``staged`` holds source, source_job_id, snapshot_date, min_salary and max_salary of
    both feeds; a posting listed by both feeds contributes a row per feed.
    """
    latest_day = mentions.agg(F.max("snapshot_date")).scalar()
    techs = mentions.where(F.col("snapshot_date") == latest_day).select(
        "technology", "tech_group", "source_job_id").distinct()
    day_rows = staged.where((F.col("snapshot_date") == latest_day) & F.col("min_salary").isNotNull())
    return techs.join(day_rows.select("source", "source_job_id",
                                      F.col("min_salary").cast("double").alias("min_salary"),
                                      F.col("max_salary").cast("double").alias("max_salary")),
                      "source_job_id")


def salary_by_technology(mentions: DataFrame, staged: DataFrame) -> DataFrame:
    """Salary summary per technology on the latest day, values as stored (no conversion)."""
    rows = salaried_mentions(mentions, staged)
    return rows.groupBy("technology", "tech_group").agg(
        F.count("*").alias("salaried_postings"),
        F.min("min_salary").alias("min_low"), F.max("max_salary").alias("max_high"),
        F.avg("min_salary").alias("avg_min"), F.avg("max_salary").alias("avg_max"))


def salary_disclosure_rate(staged: DataFrame) -> DataFrame:
    """Per feed and day: staged rows, rows stating any salary, and their ratio."""
    disclosed = F.col("min_salary").isNotNull() | F.col("max_salary").isNotNull()
    out = staged.groupBy("source", "snapshot_date").agg(
        F.count("*").alias("postings"), F.count_if(disclosed).alias("with_salary"))
    return out.withColumn("rate", ratio(F.col("with_salary"), F.col("postings")))


def location_demand(staged_paged: DataFrame) -> DataFrame:
    """Distinct paged-feed postings per (snapshot_date, location restriction)."""
    rows = staged_paged.select("source_job_id", "snapshot_date",
                               F.explode("location_restrictions").alias("location"))
    return rows.groupBy("snapshot_date", "location").agg(F.count_distinct("source_job_id").alias("job_count"))


def employment_mix(staged_paged: DataFrame) -> DataFrame:
    """Distinct paged-feed postings per (snapshot_date, employment_type); NULL is its own type."""
    return staged_paged.groupBy("snapshot_date", "employment_type").agg(
        F.count_distinct("source_job_id").alias("job_count"))


def posting_age(staged: DataFrame) -> DataFrame:
    """Per feed and day: rows with a publish date, their mean and greatest age in days."""
    aged = staged.where(F.col("pub_date").isNotNull()).select(
        "source", "snapshot_date", F.datediff("snapshot_date", F.to_date("pub_date")).alias("age"))
    return aged.groupBy("source", "snapshot_date").agg(
        F.count("*").alias("postings"), F.avg("age").alias("avg_age_days"),
        F.max("age").cast("int").alias("max_age_days"))


def expired_still_listed(staged_paged: DataFrame) -> DataFrame:
    """Paged-feed rows listed on a day that starts after their stated expiry."""
    day_start = F.col("snapshot_date").cast("timestamp")
    rows = staged_paged.where(F.col("expiry_date").isNotNull() & (F.col("expiry_date") < day_start))
    return rows.select("source_job_id", "snapshot_date", "expiry_date",
                       F.datediff("snapshot_date", F.to_date("expiry_date")).alias("days_past"))


def company_tech_demand(mentions: DataFrame, staged: DataFrame) -> DataFrame:
    """Distinct postings per (company, technology) over the whole history, with first and last day.

    Mentions link to the company of every staged row with the same posting id and day, so
    a posting listed by both feeds under two company names counts for both.
    """
    companies = staged.where(F.col("company_name").isNotNull()).select(
        "source_job_id", "snapshot_date", F.col("company_name").alias("company")).distinct()
    linked = mentions.select("snapshot_date", "technology", "tech_group", "source_job_id").distinct() \
        .join(companies, ["source_job_id", "snapshot_date"])
    return linked.groupBy("company", "technology", "tech_group").agg(
        F.count_distinct("source_job_id").alias("job_count"),
        F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen"))


def salary_by_period(salaried: DataFrame) -> DataFrame:
    """Salary summary per technology, salary period and currency, so unlike units never mix.

    ``salaried`` holds technology, tech_group, source, source_job_id, salary_period,
    currency, min_salary and max_salary; a missing period or currency stays NULL and forms
    its own group.
    """
    return salaried.groupBy("technology", "tech_group", "salary_period", "currency").agg(
        F.count("*").alias("salaried_postings"),
        F.min("min_salary").alias("min_low"), F.max("max_salary").alias("max_high"),
        F.avg("min_salary").alias("avg_min"), F.avg("max_salary").alias("avg_max"))


def new_posting_demand(mentions: DataFrame, listed: DataFrame) -> DataFrame:
    """Per day and technology, postings mentioned on the first day they were ever listed.

    ``listed`` holds (source_job_id, snapshot_date) of every current history row of both
    feeds. The first day per posting is one aggregate keyed by posting; the equi-join on
    (posting, first day) keeps only first-day mentions before the distinct count.
    """
    first = listed.groupBy("source_job_id").agg(F.min("snapshot_date").alias("snapshot_date"))
    fresh = mentions.join(first, ["source_job_id", "snapshot_date"], "left_semi")
    return fresh.groupBy("snapshot_date", "technology", "tech_group").agg(
        F.count_distinct("source_job_id").alias("new_job_count"))
