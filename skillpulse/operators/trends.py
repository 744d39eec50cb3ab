"""Trend, anomaly, alert and salary-difference analyses over the demand table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillpulse.functions.dates import iso_week_start
from skillpulse.operators.history import latest_rows
from skillpulse.operators.matching import credit_tags
from skillpulse.operators.tags import drop_blank_tags
from skillpulse.schemas import FLAT_SOURCE, PAGED_SOURCE

# A slope, in postings per day, below which a technology counts as flat.
FLAT_SLOPE = 0.05
# Days of history a baseline needs, and the days it looks back over.
BASELINE_MIN_DAYS = 7
BASELINE_DAYS = 14
# How many standard deviations from the baseline mean make an anomaly.
ANOMALY_Z = 3.0
# Postings per day whose crossing raises an alert.
ALERT_THRESHOLD = 10
# Standard deviation, in postings, that a baseline has at least: a constant level still varies by chance.
LEAST_DEVIATION = 1.0
# Two-sided 5% points of Student's t for 1 to 10 degrees of freedom.
T_POINTS = [12.706, 4.303, 3.182, 2.776, 2.571, 2.447, 2.365, 2.306, 2.262, 2.228]


def _t_point(df: Column) -> Column:
    """The |t| that chance exceeds in 5% of cases; past the table, an expansion in 1 / df around 1.96."""
    table = F.array(*(F.lit(p) for p in T_POINTS))
    return F.when(df < len(T_POINTS) + 1, F.get(table, F.greatest(F.floor(df), F.lit(1)).cast("int") - 1)) \
        .otherwise(1.96 + 2.372 / df + 2.823 / (df * df))


def demand_trends(demand: DataFrame) -> DataFrame:
    """Least-squares slope of daily postings per technology, days without postings counted as 0.

    Sums over a technology's own rows are combined with sums over all snapshot days, so no
    technology-by-day grid is built. direction is rising, falling or flat.
    """
    origin = demand.agg(F.min("snapshot_date")).scalar()
    days = demand.select("snapshot_date").distinct().withColumn(
        "x", F.datediff("snapshot_date", origin).cast("double"))
    n = days.agg(F.count("*")).scalar()
    sx = days.agg(F.sum("x")).scalar()
    sxx = days.agg(F.sum(F.col("x") * F.col("x"))).scalar()
    first_day = days.agg(F.min("snapshot_date")).scalar()
    last_day = days.agg(F.max("snapshot_date")).scalar()
    rows = demand.join(days, "snapshot_date")
    per_tech = rows.groupBy("technology", "tech_group").agg(
        F.sum("job_count").cast("double").alias("sy"), F.sum(F.col("x") * F.col("job_count")).alias("sxy"),
        F.count("*").alias("days_present"),
        F.min_by("job_count", "snapshot_date").alias("_first_count"),
        F.min("snapshot_date").alias("_first_seen"),
        F.max_by("job_count", "snapshot_date").alias("_last_count"),
        F.max("snapshot_date").alias("_last_seen"))
    denom = n * sxx - sx * sx
    slope = F.when(denom != 0, (n * F.col("sxy") - sx * F.col("sy")) / denom).otherwise(0.0)
    out = per_tech.select(
        "technology", "tech_group", "days_present", n.alias("days_in_range"),
        F.when(F.col("_first_seen") == first_day, F.col("_first_count")).otherwise(0)
        .cast("bigint").alias("first_day_count"),
        F.when(F.col("_last_seen") == last_day, F.col("_last_count")).otherwise(0)
        .cast("bigint").alias("last_day_count"),
        (F.col("sy") / n).alias("mean_daily"), slope.alias("slope_per_day"))
    return out.withColumn("direction", F.when(F.col("slope_per_day") > FLAT_SLOPE, "rising")
                          .when(F.col("slope_per_day") < -FLAT_SLOPE, "falling").otherwise("flat"))


def demand_anomalies(demand: DataFrame) -> DataFrame:
    """Technology-days whose postings lie more than ANOMALY_Z deviations from the prior baseline.

    The baseline is the mean and standard deviation of the technology's previous
    BASELINE_DAYS snapshot days. A day without postings counts as 0, so a fall to zero is
    flagged, and the deviation is at least LEAST_DEVIATION, so is a jump from a constant level.
    """
    days = demand.agg(F.array_sort(F.collect_set("snapshot_date"))).scalar()
    counts = F.map_from_entries(F.collect_list(F.struct("snapshot_date", "job_count")))
    demand = demand.groupBy("technology", "tech_group").agg(counts.alias("counts")).select(
        "technology", "tech_group", "counts", F.explode(days).alias("snapshot_date")).select(
        "snapshot_date", "technology", "tech_group",
        F.coalesce(F.try_element_at("counts", F.col("snapshot_date")), F.lit(0)).alias("job_count"))
    w = Window.partitionBy("technology", "tech_group").orderBy("snapshot_date").rowsBetween(-BASELINE_DAYS, -1)
    scored = demand.select(
        "snapshot_date", "technology", "tech_group", "job_count",
        F.avg("job_count").over(w).alias("baseline_mean"),
        F.stddev_samp("job_count").over(w).alias("baseline_std"),
        F.count("job_count").over(w).alias("baseline_days"))
    z = (F.col("job_count") - F.col("baseline_mean")) / F.greatest("baseline_std", F.lit(LEAST_DEVIATION))
    scored = scored.withColumn("z_score", z)
    flagged = scored.where((F.col("baseline_days") >= BASELINE_MIN_DAYS) & (F.abs("z_score") > ANOMALY_Z))
    return flagged.withColumn("kind", F.when(F.col("z_score") > 0, "spike").otherwise("drop"))


def demand_alerts(demand: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Alerts where a technology's postings cross ``threshold`` between consecutive snapshot days.

    A technology absent on a day counts 0 there; the previous day is the latest earlier
    snapshot day of the whole table.
    """
    days = demand.select("snapshot_date").distinct()
    days = days.select("snapshot_date",
                       F.lag("snapshot_date").over(Window.orderBy("snapshot_date")).alias("prev_date"))
    days = days.where(F.col("prev_date").isNotNull())
    current = days.join(demand, "snapshot_date").select(
        "snapshot_date", "prev_date", "technology", "tech_group", "job_count")
    previous = days.join(demand.withColumnRenamed("snapshot_date", "prev_date"), "prev_date").select(
        "snapshot_date", "prev_date", "technology", "tech_group", F.col("job_count").alias("prev_job_count"))
    both = current.join(previous, ["snapshot_date", "prev_date", "technology", "tech_group"], "full").select(
        "snapshot_date", "prev_date", "technology", "tech_group",
        F.coalesce("job_count", F.lit(0)).alias("job_count"),
        F.coalesce("prev_job_count", F.lit(0)).alias("prev_job_count"))
    up = (F.col("prev_job_count") < threshold) & (F.col("job_count") >= threshold)
    down = (F.col("prev_job_count") >= threshold) & (F.col("job_count") < threshold)
    return both.where(up | down).select(
        "snapshot_date", "technology", "tech_group", "prev_job_count", "job_count",
        F.lit(threshold).alias("threshold"), F.when(up, "crossed_above").otherwise("crossed_below").alias("alert"))


def salary_significance(salaried: DataFrame) -> DataFrame:
    """Welch's t-test of each technology's minimum salaries against all other salaried postings.

    Rows compare only like with like: the same salary period and currency. ``salaried``
    holds technology, tech_group, source, source_job_id, salary_period, currency and
    min_salary; a missing period or currency forms its own segment.
    """
    segment = ["salary_period", "currency"]
    salaried = salaried.select(
        "technology", "tech_group", "source", "source_job_id", "min_salary",
        *[F.coalesce(F.col(c), F.lit("unstated")).alias(c) for c in segment])
    tech = salaried.groupBy(*segment, "technology", "tech_group").agg(
        F.count("*").alias("n1"), F.sum("min_salary").alias("s1"),
        F.sum(F.col("min_salary") * F.col("min_salary")).alias("q1"))
    # The rest of a segment is its total minus the technology's own rows; totals come from
    # one row per (segment, posting, feed) so a posting is not weighted by its mentions.
    postings = salaried.select(*segment, "source", "source_job_id", "min_salary").distinct()
    total = postings.groupBy(*segment).agg(
        F.count("*").alias("n"), F.sum("min_salary").alias("s"),
        F.sum(F.col("min_salary") * F.col("min_salary")).alias("q"))
    j = tech.join(total, segment, "inner")
    div = F.try_divide
    n1, s1, q1 = F.col("n1").cast("double"), F.col("s1"), F.col("q1")
    n2, s2, q2 = (F.col("n") - F.col("n1")).cast("double"), F.col("s") - F.col("s1"), F.col("q") - F.col("q1")
    m1, m2 = div(s1, n1), div(s2, n2)
    v1 = div(q1 - n1 * m1 * m1, n1 - 1)
    v2 = div(q2 - n2 * m2 * m2, n2 - 1)
    a1, a2 = div(v1, n1), div(v2, n2)
    se2 = a1 + a2
    testable = (n1 > 1) & (n2 > 1) & (se2 > 0)
    out = j.select(*segment, "technology", "tech_group", F.col("n1").alias("postings"),
                   m1.alias("mean_min"), n2.cast("bigint").alias("rest_postings"), m2.alias("rest_mean_min"),
                   F.when(testable, div(m1 - m2, F.sqrt(se2))).alias("t_stat"),
                   F.when(testable, div(se2 * se2, div(a1 * a1, n1 - 1) + div(a2 * a2, n2 - 1)))
                   .alias("welch_df"))
    return out.withColumn("significant", F.coalesce(F.abs("t_stat") > _t_point(F.col("welch_df")), F.lit(False)))


def cross_feed_duplicates(staged: DataFrame) -> DataFrame:
    """Jobs listed on both boards under different ids: pairs of one posting from each board.

    Postings match on the snapshot day and on company and title, case and spacing ignored. The
    n-th posting of one board, by id, pairs with the n-th of the other, so each is in one pair
    at most and demand can leave out one of the two. An id that both boards list on a day is no
    duplicate here, as demand counts it once already.
    """
    def norm(c):
        return F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))
    key = ["snapshot_date", "company_key", "title_key"]
    job = F.struct(norm(F.col("company_name")).alias("company_key"), norm(F.col("title")).alias("title_key"))
    on_one_board = staged.groupBy("snapshot_date", "source_job_id").agg(
        F.min("source").alias("source"), F.max("source").alias("_last"), F.min(job).alias("_job")).where("source = _last")
    jobs = on_one_board.select("snapshot_date", "_job.*", "source", "source_job_id").dropna(subset=key)
    jobs = jobs.withColumn("_n", F.row_number().over(Window.partitionBy(*key, "source").orderBy("source_job_id")))
    paged = jobs.where(F.col("source") == PAGED_SOURCE).select(*key, "_n", F.col("source_job_id").alias("paged_job_id"))
    flat = jobs.where(F.col("source") == FLAT_SOURCE).select(*key, "_n", F.col("source_job_id").alias("flat_job_id"))
    return paged.join(flat, [*key, "_n"]).drop("_n")


def salary_trends(staged: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Median advertised minimum salary per week, technology, currency and period, and its change.

    A posting counts once a week, by its last row of that week; one that states no salary
    there is left out. The change is from the latest earlier week that has a figure.
    ``staged`` holds source, source_job_id, snapshot_date, categories, min_salary, currency
    and salary_period.
    """
    weekly = staged.withColumn("week_start", iso_week_start(F.col("snapshot_date")))
    last = latest_rows(weekly, ["source", "source_job_id", "week_start"], ["snapshot_date"]).where("min_salary IS NOT NULL")
    unit = [F.coalesce(c, F.lit("")).alias(c) for c in ("currency", "salary_period")]
    tags = last.select("week_start", "source", "source_job_id", F.col("min_salary").cast("double"), *unit,
                       F.explode("categories").alias("category"))
    key = ["technology", "tech_group", "currency", "salary_period"]
    credited = credit_tags(drop_blank_tags(tags), dictionary, keep_unmatched=False)
    paid = credited.select("week_start", *key, "source", "source_job_id", "min_salary").distinct()
    medians = paid.groupBy("week_start", *key).agg(F.count("*").alias("postings"), F.median("min_salary").alias("median_salary"))
    earlier = F.lag("median_salary").over(Window.partitionBy(*key).orderBy("week_start"))
    return medians.select("week_start", *key, "postings", "median_salary", (F.col("median_salary") - earlier).alias("change"))
