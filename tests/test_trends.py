"""Trend, anomaly and salary analyses against values worked out by hand."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from skillpulse.operators import trends as tr

DAYS = [dt.date(2025, 9, 1) + dt.timedelta(n) for n in range(11)]
DEMAND = "snapshot_date date, technology string, tech_group string, job_count bigint"


def test_anomalies_flag_falls_to_zero_and_jumps_from_a_constant_level(spark):
    rows = [(day, "steady", "g", 20) for day in DAYS]
    rows += [(day, "gone", "g", 20) for day in DAYS[:10]]
    rows += [(day, "jump", "g", 5 if day < DAYS[10] else 500) for day in DAYS]
    found = tr.demand_anomalies(spark.createDataFrame(rows, DEMAND)).collect()
    assert {(r.snapshot_date, r.technology, r.job_count, r.kind) for r in found} == {
        (DAYS[10], "gone", 0, "drop"), (DAYS[10], "jump", 500, "spike")}


def test_trend_slopes(spark):
    rows = [(day, "up", "g", 2 * n + 1) for n, day in enumerate(DAYS)] + [(DAYS[0], "once", "g", 11)]
    found = {r.technology: r for r in tr.demand_trends(spark.createDataFrame(rows, DEMAND)).collect()}
    assert found["up"].slope_per_day == pytest.approx(2) and found["up"].direction == "rising"
    # 11 on the first of eleven days, else 0: (0 - 5) * 11 / 110.
    assert found["once"].slope_per_day == pytest.approx(-0.5) and found["once"].direction == "falling"


def test_alerts_at_crossings(spark):
    rows = [(DAYS[0], "a", "g", 9), (DAYS[1], "a", "g", 10), (DAYS[2], "b", "g", 1)]
    found = tr.demand_alerts(spark.createDataFrame(rows, DEMAND), 10).collect()
    assert {(r.snapshot_date, r.technology, r.alert) for r in found} == {
        (DAYS[1], "a", "crossed_above"), (DAYS[2], "a", "crossed_below")}


def test_two_postings_are_not_significant(spark):
    # |t| is 3.6 with about one degree of freedom: over 1.96, but far below 12.7.
    salaries = [("a", 100.0), ("a", 140.0), ("b", 45.0), ("b", 46.0), ("b", 47.0), ("b", 48.0)]
    rows = [(tech, "g", "summitboard", str(i), pay, "year", "USD") for i, (tech, pay) in enumerate(salaries)]
    found = tr.salary_significance(spark.createDataFrame(
        rows, "technology string, tech_group string, source string, source_job_id string, min_salary double, salary_period string, currency string"))
    row = found.where("technology = 'a'").first()
    assert row.t_stat > 1.96 and row.welch_df < 2 and not row.significant


def test_weekly_salaries(spark):
    # Python is credited in both weeks; the posting "p" counts by its last row of each week.
    rows = [("s", "p", DAYS[0], ["python", "Python 3"], 10.0), ("s", "p", DAYS[1], ["python"], 30.0), ("s", "q", DAYS[1], ["python"], 20.0),
            ("s", "r", DAYS[1], ["python"], None), ("s", "p", DAYS[8], ["python", " "], 40.0), ("s", "q", DAYS[8], ["cooking"], 99.0)]
    staged = spark.createDataFrame(
        [(*r, None, "year") for r in rows],
        "source string, source_job_id string, snapshot_date date, categories array<string>, min_salary double, currency string, salary_period string")
    words = spark.createDataFrame([("Python", "Python", "languages")], "technology string, keyword string, tech_group string")
    found = sorted(tuple(r) for r in tr.salary_trends(staged, words).collect())
    assert found == [(DAYS[0], "Python", "languages", "", "year", 2, statistics.median([30, 20]), None),
                     (DAYS[7], "Python", "languages", "", "year", 1, 40.0, 15.0)]


def test_one_job_on_both_boards_is_a_pair(spark):
    rows = [("summitboard", "p1", DAYS[0], "Acme  Inc", "Data Engineer"), ("summitboard", "p2", DAYS[0], "ACME Inc", "data engineer"),
            ("tidelist", "f1", DAYS[0], " acme inc ", "Data  Engineer"), ("tidelist", "f2", DAYS[1], "Acme Inc", "Data Engineer"),
            # One id on both boards counts once without this report.
            ("summitboard", "both", DAYS[0], "Bolt", "Cook"), ("tidelist", "both", DAYS[0], "Bolt", "Cook"),
            ("summitboard", "p3", DAYS[0], None, "Cook"), ("tidelist", "f3", DAYS[0], None, "Cook")]
    staged = spark.createDataFrame(rows, "source string, source_job_id string, snapshot_date date, company_name string, title string")
    assert [tuple(r) for r in tr.cross_feed_duplicates(staged).collect()] == [(DAYS[0], "acme inc", "data engineer", "p1", "f1")]
