"""Posting, dictionary, approximate and trend analyses over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpulse.operators import approx as ap
from skillpulse.operators import demand as dm
from skillpulse.operators import demand_sketches as sk
from skillpulse.operators import dictionary_insights as di
from skillpulse.operators import hiring as hr
from skillpulse.operators import matching as mt
from skillpulse.operators import postings as po
from skillpulse.operators import staging as st
from skillpulse.operators import tags as tg
from skillpulse.operators import text_mentions as tm
from skillpulse.operators import trends as tr
from skillpulse.plans.demand_reports import stored_demand
from skillpulse.plans.history_jobs import stage_table
from skillpulse.plans.inputs import Tables
from skillpulse.session import new_run_dir

SALARY_COLUMNS = ["source_job_id", "snapshot_date", "min_salary", "max_salary"]


def _tags(t: Tables) -> DataFrame:
    return dm.distinct_tags(t.paged_snapshots, t.flat_snapshots)


def _mentions(t: Tables) -> DataFrame:
    return mt.all_mentions(_tags(t), t.tech_keywords)


def _staged(t: Tables, columns: list[str]) -> DataFrame:
    """Both feeds' staged rows on the common ``columns`` (beyond the row columns), feed kept."""
    cols = ["source_job_id", "snapshot_date", *columns]
    return po.with_feed(st.stage_paged(t.paged_snapshots, columns), st.stage_flat(t.flat_snapshots, columns), cols)


def company_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct postings per company and day, overall and per feed."""
    t = Tables(spark, folder)
    return po.company_demand(st.stage_paged(t.paged_snapshots, ["company_name"]),
                             st.stage_flat(t.flat_snapshots, ["company_name"]))


def top_companies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten companies with the most postings on the latest day."""
    return po.top_companies(company_demand(spark, folder))


def salary_by_technology(spark: SparkSession, folder: str) -> DataFrame:
    """Salary summary per technology on the latest day."""
    t = Tables(spark, folder)
    return po.salary_by_technology(_mentions(t), _staged(t, ["min_salary", "max_salary"]))


def salary_disclosure_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of listed postings stating a salary, per feed and day."""
    return po.salary_disclosure_rate(_staged(Tables(spark, folder), ["min_salary", "max_salary"]))


def location_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Paged-feed postings per location restriction and day."""
    return po.location_demand(st.stage_paged(Tables(spark, folder).paged_snapshots, ["location_restrictions"]))


def employment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Paged-feed postings per employment type and day."""
    return po.employment_mix(st.stage_paged(Tables(spark, folder).paged_snapshots, ["employment_type"]))


def posting_age(spark: SparkSession, folder: str) -> DataFrame:
    """Age of listed postings since publication, per feed and day."""
    return po.posting_age(_staged(Tables(spark, folder), ["pub_date"]))


def expired_still_listed(spark: SparkSession, folder: str) -> DataFrame:
    """Paged-feed postings listed after their stated expiry."""
    return po.expired_still_listed(st.stage_paged(Tables(spark, folder).paged_snapshots, ["expiry_date"]))


def company_tech_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct postings per company and technology over the whole history."""
    t = Tables(spark, folder)
    return po.company_tech_demand(_mentions(t), _staged(t, ["company_name"]))


def unmatched_tag_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Tags no keyword matches, by how many postings carry them."""
    t = Tables(spark, folder)
    return di.unmatched_tag_frequency(mt.unmatched_tags(_tags(t), t.tech_keywords))


def keyword_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Tags credited to more than one technology."""
    t = Tables(spark, folder)
    return di.keyword_overlaps(mt.match_keywords(_tags(t), t.tech_keywords))


def unused_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary rows that matched no tag anywhere."""
    t = Tables(spark, folder)
    return di.unused_keywords(mt.match_keywords(_tags(t), t.tech_keywords), t.tech_keywords)


def tag_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Tags that differ only in case, hyphens, underscores or spacing."""
    return di.tag_variants(_tags(Tables(spark, folder)))


def tech_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Postings mentioning both technologies of a pair on the same day."""
    return di.tech_cooccurrence(_mentions(Tables(spark, folder)))


def heavy_hitter_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty tags carried by the most postings over the whole history."""
    return di.heavy_hitter_tags(_tags(Tables(spark, folder)))


def approx_tech_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct postings per day and technology."""
    t = Tables(spark, folder)
    return ap.approx_tech_demand(mt.all_mentions(dm.tag_rows(t.paged_snapshots, t.flat_snapshots),
                                                 t.tech_keywords))


def approx_daily_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct postings per feed and day over all raw rows."""
    t = Tables(spark, folder)
    return ap.approx_daily_postings(t.paged_snapshots.unionByName(t.flat_snapshots))


def approx_salary_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of minimum salary per technology, latest day."""
    t = Tables(spark, folder)
    return ap.approx_salary_quantiles(po.salaried_mentions(_mentions(t), _staged(t, ["min_salary", "max_salary"])))


def demand_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Rising, falling and flat technologies by their daily trend."""
    return tr.demand_trends(stored_demand(Tables(spark, folder)))


def demand_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Technology-days far from their usual demand."""
    return tr.demand_anomalies(stored_demand(Tables(spark, folder)))


def demand_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Technologies whose daily demand crosses the alert threshold."""
    return tr.demand_alerts(stored_demand(Tables(spark, folder)))


def salary_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each technology's advertised minimum salaries differ from the rest, latest day."""
    t = Tables(spark, folder)
    paged = st.stage_paged(t.paged_snapshots, ["min_salary", "max_salary", "salary_period", "currency"])
    flat = st.stage_flat(t.flat_snapshots, ["min_salary", "max_salary"]).select(
        "*", F.lit(None).cast("string").alias("salary_period"), F.lit(None).cast("string").alias("currency"))
    cols = [*SALARY_COLUMNS, "salary_period", "currency"]
    staged = po.with_feed(paged, flat, cols)
    salaried = po.salaried_mentions(_mentions(t), staged.drop("salary_period", "currency"))
    segments = staged.select("source", "source_job_id", "snapshot_date", "salary_period", "currency")
    latest_day = _mentions(t).agg(F.max("snapshot_date")).scalar()
    segments = segments.where(F.col("snapshot_date") == latest_day).drop("snapshot_date")
    return tr.salary_significance(salaried.join(segments, ["source", "source_job_id"]))


def cross_feed_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of postings, one per board, that are the same job under different ids, per day."""
    return tr.cross_feed_duplicates(_staged(Tables(spark, folder), ["company_name", "title"]))


def salary_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Salary summary per technology, salary period and currency on the latest day."""
    t = Tables(spark, folder)
    paged = st.stage_paged(t.paged_snapshots, ["min_salary", "max_salary", "salary_period", "currency"])
    flat = st.stage_flat(t.flat_snapshots, ["min_salary", "max_salary"]).select(
        "*", F.lit(None).cast("string").alias("salary_period"), F.lit(None).cast("string").alias("currency"))
    staged = po.with_feed(paged, flat, [*SALARY_COLUMNS, "salary_period", "currency"])
    salaried = po.salaried_mentions(_mentions(t), staged.drop("salary_period", "currency"))
    latest_day = _mentions(t).agg(F.max("snapshot_date")).scalar()
    segments = staged.where(F.col("snapshot_date") == latest_day).select(
        "source", "source_job_id", "salary_period", "currency")
    return po.salary_by_period(salaried.join(segments, ["source", "source_job_id"]))


def new_posting_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Postings mentioning each technology on the first day they were listed, per day."""
    t = Tables(spark, folder)
    listed = _staged(t, []).select("source_job_id", "snapshot_date")
    return po.new_posting_demand(_mentions(t), listed)


def salary_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly median salary per technology over the whole history."""
    t = Tables(spark, folder)
    columns = ["categories", "min_salary"]
    paged = st.stage_paged(t.paged_snapshots, [*columns, "currency", "salary_period"])
    missing = F.lit(None).cast("string")
    flat = st.stage_flat(t.flat_snapshots, columns).select("*", missing.alias("currency"), missing.alias("salary_period"))
    staged = po.with_feed(paged, flat, ["source_job_id", "snapshot_date", *columns, "currency", "salary_period"])
    return tr.salary_trends(staged, t.tech_keywords)


def rolling_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct postings per technology in the 30 days up to each snapshot day, from stored sketches."""
    t = Tables(spark, folder)
    sketches = sk.daily_sketches(mt.all_mentions(dm.tag_rows(t.paged_snapshots, t.flat_snapshots), t.tech_keywords))
    return sk.rolling_demand(stage_table(spark, sketches, new_run_dir(spark, "demand-sketches")))


def time_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median days that postings for each technology stay open."""
    t = Tables(spark, folder)
    tags = _staged(t, ["categories"]).select("source", "source_job_id", F.explode("categories").alias("category"))
    credited = mt.credit_tags(tg.drop_blank_tags(tags).distinct(), t.tech_keywords, keep_unmatched=False)
    credited = credited.select("source", "source_job_id", "technology", "tech_group").distinct()
    return hr.time_to_fill(t.paged_snapshots.unionByName(t.flat_snapshots), credited)


def untagged_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Postings per day and technology that carry its tag, and those that name it only in their texts."""
    t = Tables(spark, folder)
    rows = tm.with_texts(t.paged_snapshots, "title", "description_html").unionByName(tm.with_texts(t.flat_snapshots, "position", "description"))
    tagged = mt.match_keywords(dm.tag_rows(t.paged_snapshots, t.flat_snapshots), t.tech_keywords)
    return tm.untagged_demand(tagged, tm.text_mentions(rows, t.tech_keywords))
