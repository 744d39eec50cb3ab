"""Tag, matching, demand and dashboard jobs over the snapshot histories of a table folder.

Each function takes a session and the folder holding the tables and returns a lazy
DataFrame; nothing is collected on the Spark driver. Reports about the latest day, or that
compare days, first store the demand table in the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillpulse.operators import demand as dm
from skillpulse.operators import matching as mt
from skillpulse.operators import reports as rp
from skillpulse.operators import staging as st
from skillpulse.operators import tags as tg
from skillpulse.plans.history_jobs import stage_table
from skillpulse.plans.inputs import Tables
from skillpulse.session import new_run_dir


def _stacked(t: Tables) -> DataFrame:
    return st.union_feeds(st.stage_paged(t.paged_snapshots, ["categories"]),
                          st.stage_flat(t.flat_snapshots, ["categories"]))


def _demand(t: Tables) -> DataFrame:
    return dm.demand_from_histories(t.paged_snapshots, t.flat_snapshots, t.tech_keywords)


def stored_demand(t: Tables) -> DataFrame:
    """The demand table, computed once and stored, for reports that read it several times."""
    return stage_table(t.spark, _demand(t), new_run_dir(t.spark, "demand"))


def stage_paged(spark: SparkSession, folder: str) -> DataFrame:
    """Typed staging columns of the paged feed's current rows."""
    return st.stage_paged(Tables(spark, folder).paged_snapshots)


def stage_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Typed staging columns of the flat feed's current rows, under common names."""
    return st.stage_flat(Tables(spark, folder).flat_snapshots)


def union_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds' staged (source_job_id, snapshot_date, categories), feed dropped."""
    return _stacked(Tables(spark, folder))


def explode_tags(spark: SparkSession, folder: str) -> DataFrame:
    """One row per category element of the stacked feeds, as sent."""
    return tg.explode_tags(_stacked(Tables(spark, folder)))


def drop_blank_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Space-trimmed category elements, blanks dropped, repeats kept."""
    return tg.drop_blank_tags(tg.explode_tags(_stacked(Tables(spark, folder))))


def job_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned tags per posting and day across both feeds."""
    return tg.job_tags(_stacked(Tables(spark, folder)))


def match_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Every (tag, dictionary row) pair where the tag contains the keyword."""
    t = Tables(spark, folder)
    return mt.match_keywords(tg.job_tags(_stacked(t)), t.tech_keywords)


def unmatched_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tags containing no keyword, as technology and group ``other``."""
    t = Tables(spark, folder)
    return mt.unmatched_tags(tg.job_tags(_stacked(t)), t.tech_keywords)


def all_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Matched and unmatched tags as one mention list."""
    t = Tables(spark, folder)
    return mt.all_mentions(tg.job_tags(_stacked(t)), t.tech_keywords)


def tech_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct postings per snapshot day and technology."""
    return _demand(Tables(spark, folder))


def demand_history(spark: SparkSession, folder: str) -> DataFrame:
    """The whole demand history, newest day and largest count first."""
    return rp.demand_history(_demand(Tables(spark, folder)))


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Demand rows of the most recent snapshot day."""
    return rp.latest_snapshot(stored_demand(Tables(spark, folder)))


def latest_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The latest day's technologies by postings, ``other`` included."""
    return rp.latest_ranking(stored_demand(Tables(spark, folder)))


def classified_only(spark: SparkSession, folder: str) -> DataFrame:
    """The latest day's demand without ``other``."""
    return rp.classified_only(rp.latest_snapshot(stored_demand(Tables(spark, folder))))


def top_technologies(spark: SparkSession, folder: str) -> DataFrame:
    """The latest day's twenty most demanded dictionary technologies."""
    return rp.top_technologies(stored_demand(Tables(spark, folder)))


def top_technologies_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """The latest day's three most demanded technologies per group."""
    return rp.top_technologies_by_group(stored_demand(Tables(spark, folder)))


def demand_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The latest day's headline figures."""
    return rp.demand_kpis(stored_demand(Tables(spark, folder)))


def demand_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """The latest day's demand per group, with shares."""
    return rp.demand_by_group(stored_demand(Tables(spark, folder)))


def dictionary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """The latest day's classified and unclassified mentions."""
    return rp.dictionary_coverage(stored_demand(Tables(spark, folder)))


def kpi_history(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures for every snapshot day."""
    return rp.kpi_history(_demand(Tables(spark, folder)))


def group_share_history(spark: SparkSession, folder: str) -> DataFrame:
    """Demand per group for every day, with the day's shares."""
    return rp.group_share_history(_demand(Tables(spark, folder)))


def daily_tech_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of each dictionary technology within each day."""
    return rp.daily_tech_rank(_demand(Tables(spark, folder)))


def demand_change(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day change per technology."""
    return rp.demand_change(stored_demand(Tables(spark, folder)))


def weekly_tech_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct postings per ISO week and technology."""
    t = Tables(spark, folder)
    return dm.weekly_tech_demand(mt.all_mentions(dm.tag_rows(t.paged_snapshots, t.flat_snapshots),
                                                 t.tech_keywords))


def demand_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct postings per day, feed and technology."""
    t = Tables(spark, folder)
    return dm.demand_by_source(t.paged_snapshots, t.flat_snapshots, t.tech_keywords)


def tech_demand_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's demand as a share of the day's tagged postings."""
    t = Tables(spark, folder)
    tags = dm.tag_rows(t.paged_snapshots, t.flat_snapshots)
    return dm.tech_demand_share(dm.tech_demand(mt.all_mentions(tags, t.tech_keywords)), tags)
