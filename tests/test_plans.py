"""Physical-plan checks: no Python evaluation on the hot paths, keyword matching by equality,
pruned scans, and the latest-day filter pushed into the Parquet scan."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from skillpulse.plans import demand_reports as dr
from skillpulse.plans import feed_jobs as fj
from skillpulse.plans import history_jobs as hj
from skillpulse.plans.inputs import Tables
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_demand_has_no_python_and_matches_keywords_by_equality(spark):
    plan = _plan(dr.tech_demand(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "CartesianProduct" not in plan


def test_feed_jobs_have_no_python(spark):
    folder = data_dir("sf0.001")
    for job in (fj.validate_strict, fj.normalize_paged, fj.normalize_flat, fj.validate_lenient, fj.assemble_pages):
        assert not any(node in _plan(job(spark, folder)) for node in PYTHON_NODES), job.__name__


def test_staging_reads_only_needed_columns(spark):
    plan = _plan(dr.job_tags(spark, data_dir("sf0.001")))
    assert "run_id" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_latest_day_filter_reaches_the_scan(spark):
    plan = _plan(dr.latest_snapshot(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date,ScalarSubquery" in plan


def test_touched_days_filter_before_the_current_row_shuffle(spark):
    t = Tables(spark, data_dir("sf0.001"))
    days = t.board_dumps.select("snapshot_date").distinct()
    view = hj.history_view(spark, t.flat_snapshots, tempfile.mkdtemp() + "/none", days)
    plan = _plan(view)
    exchange = plan.index("Exchange hashpartitioning(source")
    assert plan.index("LeftSemi") > exchange


def test_counts_spread_a_hot_key(spark):
    plan = _plan(dr.tech_demand(spark, data_dir("sf0.001")).where(F.col("technology") == "other"))
    assert "hashpartitioning(snapshot_date" in plan and "source_job_id" in plan.split("hashpartitioning(snapshot_date")[1]
