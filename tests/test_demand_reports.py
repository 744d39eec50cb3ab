"""Demand and dashboard jobs agree with their reference SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from skillpulse.plans import demand_reports as jobs
from skillpulse.plans import demand_reports_sql as ref
from tests.conftest import assert_same, data_dir

CASES = [
    (jobs.stage_paged, ref.STAGE_PAGED_SQL),
    (jobs.stage_flat, ref.STAGE_FLAT_SQL),
    (jobs.union_feeds, ref.UNION_FEEDS_SQL),
    (jobs.explode_tags, ref.EXPLODE_TAGS_SQL),
    (jobs.drop_blank_tags, ref.DROP_BLANK_TAGS_SQL),
    (jobs.job_tags, ref.JOB_TAGS_SQL),
    (jobs.match_keywords, ref.MATCH_KEYWORDS_SQL),
    (jobs.unmatched_tags, ref.UNMATCHED_TAGS_SQL),
    (jobs.all_mentions, ref.ALL_MENTIONS_SQL),
    (jobs.tech_demand, ref.TECH_DEMAND_SQL),
    (jobs.demand_history, ref.DEMAND_HISTORY_SQL),
    (jobs.latest_snapshot, ref.LATEST_SNAPSHOT_SQL),
    (jobs.latest_ranking, ref.LATEST_RANKING_SQL),
    (jobs.classified_only, ref.CLASSIFIED_ONLY_SQL),
    (jobs.top_technologies, ref.TOP_TECHNOLOGIES_SQL),
    (jobs.top_technologies_by_group, ref.TOP_TECHNOLOGIES_BY_GROUP_SQL),
    (jobs.demand_kpis, ref.DEMAND_KPIS_SQL),
    (jobs.demand_by_group, ref.DEMAND_BY_GROUP_SQL),
    (jobs.dictionary_coverage, ref.DICTIONARY_COVERAGE_SQL),
    (jobs.kpi_history, ref.KPI_HISTORY_SQL),
    (jobs.group_share_history, ref.GROUP_SHARE_HISTORY_SQL),
    (jobs.daily_tech_rank, ref.DAILY_TECH_RANK_SQL),
    (jobs.demand_change, ref.DEMAND_CHANGE_SQL),
    (jobs.weekly_tech_demand, ref.WEEKLY_TECH_DEMAND_SQL),
    (jobs.demand_by_source, ref.DEMAND_BY_SOURCE_SQL),
    (jobs.tech_demand_share, ref.TECH_DEMAND_SHARE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), folder, sql)
