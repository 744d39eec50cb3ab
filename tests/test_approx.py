"""Approximate queries stay within their stated error bounds against exact counts."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from skillpulse.plans import analytics_queries as aq
from skillpulse.plans import demand_reports as dr
from skillpulse.plans.inputs import Tables
from skillpulse.operators import demand as dm
from skillpulse.operators import matching as mt
from skillpulse.operators import postings as po
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_approx_tech_demand(spark, scale):
    folder = data_dir(scale)
    exact = {tuple(r[:3]): r[3] for r in dr.tech_demand(spark, folder).collect()}
    approx = {tuple(r[:3]): r[3] for r in aq.approx_tech_demand(spark, folder).collect()}
    assert set(approx) == set(exact)
    within = sum(abs(approx[k] - v) <= max(2, 0.05 * v) for k, v in exact.items())
    assert within >= 0.99 * len(exact) and min(approx.values()) >= 1


@pytest.mark.parametrize("scale", SCALES)
def test_rolling_demand(spark, scale):
    folder = data_dir(scale)
    t = Tables(spark, folder)
    mentioned = {}
    for r in mt.all_mentions(dm.tag_rows(t.paged_snapshots, t.flat_snapshots), t.tech_keywords).distinct().collect():
        mentioned.setdefault((r.technology, r.tech_group), {}).setdefault(r.snapshot_date, set()).add(r.source_job_id)
    days = {day for by_day in mentioned.values() for day in by_day}
    exact = {}
    for key, by_day in mentioned.items():
        for last in days:
            found = set().union(*(ids for day, ids in by_day.items() if 0 <= (last - day).days < 30))
            if found:
                exact[last, *key] = len(found)
    rolling = {tuple(r[:3]): r[3] for r in aq.rolling_demand(spark, folder).collect()}
    assert set(rolling) == set(exact)
    within = sum(abs(rolling[k] - v) <= max(2, 0.05 * v) for k, v in exact.items())
    assert within >= 0.99 * len(exact) and min(rolling.values()) >= 1


@pytest.mark.parametrize("scale", SCALES)
def test_approx_daily_postings(spark, scale):
    folder = data_dir(scale)
    t = Tables(spark, folder)
    raw = t.paged_snapshots.unionByName(t.flat_snapshots)
    exact = {(r[0], r[1]): r[2] for r in raw.groupBy("source", "snapshot_date").agg(
        F.count_distinct("source_job_id")).collect()}
    approx = {(r[0], r[1]): r[2] for r in aq.approx_daily_postings(spark, folder).collect()}
    assert set(approx) == set(exact)
    within = sum(abs(approx[k] - v) <= max(2, 0.03 * v) for k, v in exact.items())
    assert within >= 0.99 * len(exact) and min(approx.values()) >= 1


@pytest.mark.parametrize("scale", SCALES)
def test_approx_salary_quantiles(spark, scale):
    folder = data_dir(scale)
    exact = {(r.technology, r.tech_group): r.salaried_postings for r in aq.salary_by_technology(spark, folder).collect()}
    t = Tables(spark, folder)
    from skillpulse.plans.analytics_queries import _mentions, _staged
    values = {}
    for r in po.salaried_mentions(_mentions(t), _staged(t, ["min_salary", "max_salary"])).collect():
        values.setdefault((r.technology, r.tech_group), []).append(r.min_salary)
    got = aq.approx_salary_quantiles(spark, folder).collect()
    assert {(r.technology, r.tech_group) for r in got} == set(exact)
    for r in got:
        vals = sorted(values[(r.technology, r.tech_group)])
        n = len(vals)
        assert r.salaried_postings == n == exact[(r.technology, r.tech_group)]
        slack = math.ceil(0.01 * n) + 1
        for q, got_value in ((0.5, r.median_min), (0.9, r.p90_min)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got_value]
            assert ranks and any(abs(rank - target) <= slack for rank in ranks)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitter_tags(spark, scale):
    folder = data_dir(scale)
    t = Tables(spark, folder)
    from skillpulse.operators.demand import distinct_tags
    counts = {r[0]: r[1] for r in distinct_tags(t.paged_snapshots, t.flat_snapshots).groupBy("category").agg(
        F.count_distinct("source_job_id")).collect()}
    c20 = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    got = aq.heavy_hitter_tags(spark, folder).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1)) and len(got) <= 20
    for r in got:
        assert abs(r.postings - counts[r.category]) <= 0.02 * counts[r.category]
        assert counts[r.category] >= 0.95 * c20
    shown = {r.category for r in got}
    assert all(tag in shown for tag, c in counts.items() if c >= 1.05 * c20)
