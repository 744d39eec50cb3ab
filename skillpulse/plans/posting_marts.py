"""Daily posting snapshots as a dimensional model: a fact table and its four dimensions.

A fact is one posting on one day. It has keys into the dimensions day, source, company and
technology; a posting names several technologies, so that key is a list. A member's key is a
digest of its name and thus the same in every build; a missing name is a member of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpulse.functions.text import clean_tag
from skillpulse.operators.matching import credit_tags
from skillpulse.operators.staging import stage_flat, stage_paged
from skillpulse.plans.history_jobs import stage_table
from skillpulse.plans.inputs import Tables
from skillpulse.schemas import OTHER
from skillpulse.session import new_run_dir
from skillpulse.sources.history_store import write_table

POSTING = ["source", "source_job_id", "snapshot_date"]
SALARIES = ["min_salary", "max_salary"]


def _key(name: Column | str) -> Column:
    return F.coalesce(F.md5(name), F.lit("none"))


def posting_days(paged_raw: DataFrame, flat_raw: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every current row of both histories with its company, salaries and sorted technologies."""
    columns = ["source", "company_name", *SALARIES, "categories"]
    rows = stage_paged(paged_raw, columns).unionByName(stage_flat(flat_raw, columns))
    usable = F.filter(F.transform("categories", clean_tag), lambda tag: tag != "")
    tags = rows.select(*POSTING, "company_name", *SALARIES, F.explode_outer(F.array_distinct(usable)).alias("category"))
    technology = F.when(F.col("category").isNotNull(), F.coalesce("technology", F.lit(OTHER)))
    credited = credit_tags(tags, dictionary, keep_unmatched=True)
    return credited.groupBy(*POSTING, "company_name", *SALARIES).agg(F.array_sort(F.collect_set(technology)).alias("technologies"))


def build_marts(spark: SparkSession, postings: DataFrame, dictionary: DataFrame, sources: DataFrame, root: str) -> dict[str, DataFrame]:
    """Store the fact table and its dimensions under ``root`` and return the stored tables."""
    day = postings.select("snapshot_date").distinct()
    source = postings.select("source").distinct().join(sources, "source", "full")
    company = postings.select("company_name").distinct()
    technology = dictionary.select("technology", "tech_group").union(spark.range(1).select(F.lit(OTHER), F.lit(OTHER)))
    tables = {
        "day": day.select("snapshot_date", F.trunc("snapshot_date", "week").alias("week_start"), F.trunc("snapshot_date", "month").alias("month_start")),
        "source": source.select(_key("source").alias("source_key"), "*"),
        "company": company.select(_key("company_name").alias("company_key"), "*"),
        "technology": technology.groupBy("technology").agg(F.array_sort(F.collect_set("tech_group")).alias("tech_groups"))
        .select(_key("technology").alias("technology_key"), "*"),
    }
    stored = {name: stage_table(spark, table, f"{root}/{name}") for name, table in tables.items()}
    fact = postings.select(
        _key("source").alias("source_key"), _key("company_name").alias("company_key"), "source_job_id",
        F.transform("technologies", _key).alias("technology_keys"), *SALARIES, "snapshot_date")
    write_table(fact, f"{root}/fact")
    return stored | {"fact": spark.read.schema(fact.schema).parquet(f"{root}/fact")}


def _with_member(rows: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Rows with the member that ``key`` names; a key without a member fails the job."""
    joined = rows.join(dimension.withColumn("_known", F.lit(True)), key, "left")
    lost = F.raise_error(F.concat(F.lit(f"no member for {key} "), F.col(key).cast("string"))).cast("boolean")
    return joined.where(F.col(key).isNull() | F.coalesce("_known", lost)).drop("_known")


def read_marts(marts: dict[str, DataFrame]) -> DataFrame:
    """The fact table with the names of its members."""
    rows = _with_member(marts["fact"], marts["day"].select("snapshot_date"), "snapshot_date")
    rows = _with_member(rows, marts["source"].select("source_key", "source", F.col("name").alias("source_name")), "source_key")
    rows = _with_member(rows, marts["company"], "company_key")
    rows = rows.select("*", F.explode_outer("technology_keys").alias("technology_key"))
    rows = _with_member(rows, marts["technology"], "technology_key")
    return rows.groupBy(*POSTING, "source_name", "company_name", *SALARIES).agg(
        F.array_sort(F.collect_set("technology")).alias("technologies")).select(*POSTING, "source_name", "company_name", "technologies", *SALARIES)


def build_dimensional_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the dimensional model of both histories; its facts with their members' names."""
    t = Tables(spark, folder)
    root = new_run_dir(spark, "marts")
    postings = stage_table(spark, posting_days(t.paged_snapshots, t.flat_snapshots, t.tech_keywords), f"{root}/_postings")
    return read_marts(build_marts(spark, postings, t.tech_keywords, t.feed_sources, root))
