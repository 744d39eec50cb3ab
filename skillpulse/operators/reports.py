"""Dashboard reports over the demand table: latest day, rankings, KPIs and shares.

The demand table holds one row per day, technology and group, so it is small; every
report still stays a lazy plan. "Latest" is one global date found by a scalar subquery.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillpulse.functions.numbers import whole_percent
from skillpulse.schemas import OTHER


def latest_snapshot(demand: DataFrame) -> DataFrame:
    """Rows of the greatest snapshot_date in the whole table."""
    latest_day = demand.agg(F.max("snapshot_date")).scalar()
    return demand.where(F.col("snapshot_date") == latest_day)


def classified_only(demand: DataFrame) -> DataFrame:
    """Rows whose technology is not exactly ``other``."""
    return demand.where(F.col("technology") != OTHER)


def demand_history(demand: DataFrame) -> DataFrame:
    """All demand rows, newest day first and the most demanded technology first."""
    return demand.orderBy(F.col("snapshot_date").desc(), F.col("job_count").desc(),
                          F.col("technology"), F.col("tech_group"))


def latest_ranking(demand: DataFrame) -> DataFrame:
    """The latest day's technologies by postings, ``other`` included."""
    return latest_snapshot(demand).select("technology", "tech_group", "job_count").orderBy(
        F.col("job_count").desc(), F.col("technology"), F.col("tech_group"))


def top_technologies(demand: DataFrame, n: int = 20) -> DataFrame:
    """The latest day's ``n`` most demanded dictionary technologies, ties by name."""
    ranked = classified_only(latest_snapshot(demand)).orderBy(
        F.col("job_count").desc(), F.col("technology"), F.col("tech_group")).limit(n)
    w = Window.orderBy(F.col("job_count").desc(), F.col("technology"), F.col("tech_group"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"),
                         "technology", "tech_group", "job_count")


def top_technologies_by_group(demand: DataFrame, k: int = 3) -> DataFrame:
    """The latest day's ``k`` most demanded technologies within each group."""
    w = Window.partitionBy("tech_group").orderBy(F.col("job_count").desc(), F.col("technology"))
    ranked = classified_only(latest_snapshot(demand)).select(
        "tech_group", F.row_number().over(w).cast("int").alias("rank"), "technology", "job_count")
    return ranked.where(F.col("rank") <= k)


def _kpis(rows: DataFrame, by: list[str]) -> DataFrame:
    mentions = F.coalesce(F.sum("job_count"), F.lit(0)).cast("bigint")
    other = F.coalesce(F.sum(F.when(F.col("technology") == OTHER, F.col("job_count"))), F.lit(0)).cast("bigint")
    agg = rows.groupBy(*by).agg(
        F.count_if(F.col("technology") != OTHER).cast("bigint").alias("technologies"),
        mentions.alias("mentions"), other.alias("other_mentions"))
    return agg.withColumn("other_pct", whole_percent(F.col("other_mentions"), F.col("mentions")))


def demand_kpis(demand: DataFrame) -> DataFrame:
    """One row: technologies tracked, mentions, ``other`` mentions and their whole percent."""
    return _kpis(latest_snapshot(demand), []).select(
        "technologies", "mentions", "other_mentions", "other_pct")


def kpi_history(demand: DataFrame) -> DataFrame:
    """The headline figures and coverage for every snapshot day."""
    return _kpis(demand, ["snapshot_date"]).select(
        "snapshot_date", "technologies", "mentions", "other_mentions",
        (F.col("mentions") - F.col("other_mentions")).alias("classified_mentions"), "other_pct")


def demand_by_group(demand: DataFrame) -> DataFrame:
    """The latest day's demand per group without ``other``, with shares, largest first."""
    groups = classified_only(latest_snapshot(demand)).groupBy("tech_group").agg(
        F.sum("job_count").cast("bigint").alias("job_count"))
    total = F.sum("job_count").over(Window.partitionBy())
    return groups.select("tech_group", "job_count", (F.col("job_count") / total).alias("share")).orderBy(
        F.col("job_count").desc(), F.col("tech_group"))


def group_share_history(demand: DataFrame) -> DataFrame:
    """Demand per group for every day, with each group's share of the day."""
    groups = classified_only(demand).groupBy("snapshot_date", "tech_group").agg(
        F.sum("job_count").cast("bigint").alias("job_count"))
    day_total = F.sum("job_count").over(Window.partitionBy("snapshot_date"))
    return groups.select("snapshot_date", "tech_group", "job_count",
                         (F.col("job_count") / day_total).alias("share"))


def dictionary_coverage(demand: DataFrame) -> DataFrame:
    """Two rows, classified and unclassified mentions of the latest day, zeros included."""
    latest = latest_snapshot(demand)
    sums = latest.agg(
        F.coalesce(F.sum(F.when(F.col("technology") != OTHER, F.col("job_count"))), F.lit(0))
        .cast("bigint").alias("classified"),
        F.coalesce(F.sum(F.when(F.col("technology") == OTHER, F.col("job_count"))), F.lit(0))
        .cast("bigint").alias("unclassified"))
    return sums.unpivot([], ["classified", "unclassified"], "kind", "mentions")


def daily_tech_rank(demand: DataFrame) -> DataFrame:
    """Rank of each dictionary technology within its day; ties share a rank."""
    day = Window.partitionBy("snapshot_date")
    ordered = day.orderBy(F.col("job_count").desc())
    return classified_only(demand).select(
        "snapshot_date", "technology", "tech_group", "job_count",
        F.rank().over(ordered).cast("int").alias("rank"),
        F.count("*").over(day).cast("int").alias("technologies_that_day"))


def demand_change(demand: DataFrame) -> DataFrame:
    """Day-over-day change per technology between consecutive snapshot days present."""
    days = demand.select("snapshot_date").distinct()
    days = days.select("snapshot_date",
                       F.lag("snapshot_date").over(Window.orderBy("snapshot_date")).alias("prev_date"))
    days = days.where(F.col("prev_date").isNotNull())
    current = days.join(demand, "snapshot_date").select(
        "snapshot_date", "prev_date", "technology", "tech_group", "job_count")
    previous = days.join(demand.withColumnRenamed("snapshot_date", "prev_date"), "prev_date").select(
        "snapshot_date", "prev_date", "technology", "tech_group", F.col("job_count").alias("prev_job_count"))
    both = current.join(previous, ["snapshot_date", "prev_date", "technology", "tech_group"], "full")
    return both.select(
        "snapshot_date", "prev_date", "technology", "tech_group",
        F.coalesce("job_count", F.lit(0)).cast("bigint").alias("job_count"),
        F.coalesce("prev_job_count", F.lit(0)).cast("bigint").alias("prev_job_count"),
        (F.coalesce("job_count", F.lit(0)) - F.coalesce("prev_job_count", F.lit(0))).cast("bigint").alias("change"))


def dashboard_panels(demand: DataFrame, sources: DataFrame) -> DataFrame:
    """Every figure of the dashboard for the latest day, one row each, and the sources to name.

    ``position`` orders the figures of a panel. Without demand only the sources appear.
    """
    def figures(panel: str, values: dict[str, Column]) -> DataFrame:
        rows = F.array(*(F.struct(F.lit(i).alias("position"), F.lit(label).alias("label"), value.cast("bigint").alias("value"))
                         for i, (label, value) in enumerate(values.items(), 1)))
        return kpis.select(F.lit(panel).alias("panel"), F.inline(rows))

    kpis = demand_kpis(demand).where("mentions > 0")
    other = F.col("other_mentions")
    largest = Window.orderBy(F.col("job_count").desc(), F.col("tech_group"))
    parts = [
        figures("metrics", {name: F.col(name) for name in ("technologies", "mentions", "other_pct")}),
        top_technologies(demand).select(F.lit("ranking").alias("panel"), F.col("rank").alias("position"),
                                        F.col("technology").alias("label"), "tech_group", F.col("job_count").alias("value")),
        demand_by_group(demand).select(F.lit("groups").alias("panel"), F.row_number().over(largest).alias("position"),
                                       F.col("tech_group").alias("label"), F.col("job_count").alias("value")),
        figures("coverage", {"classified": F.col("mentions") - other, "unclassified": other}),
        sources.where("attribution_required").select(
            F.lit("attribution").alias("panel"), F.row_number().over(Window.orderBy("source")).alias("position"),
            F.format_string("Data from %s (%s)", "name", "homepage").alias("label")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.select("panel", "position", "label", "tech_group", "value")
