"""History, quality and posting-analysis jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from skillpulse.plans import analytics_queries as aq
from skillpulse.plans import analytics_queries_sql as aref
from skillpulse.plans import demand_reports_sql as dref
from skillpulse.plans import history_queries as hq
from skillpulse.plans import history_queries_sql as href
from tests.conftest import assert_same, data_dir

CASES = [
    (hq.current_snapshots, dref.CURRENT_SNAPSHOTS_SQL),
    (hq.scan_snapshots, href.SCAN_SNAPSHOTS_SQL),
    (hq.load_dictionary, href.LOAD_DICTIONARY_SQL),
    (hq.posting_lifetimes, href.POSTING_LIFETIMES_SQL),
    (hq.daily_posting_churn, href.DAILY_POSTING_CHURN_SQL),
    (hq.check_raw_constraints, href.CHECK_RAW_CONSTRAINTS_SQL),
    (hq.with_attribution, href.WITH_ATTRIBUTION_SQL),
    (hq.build_tech_demand, href.BUILD_TECH_DEMAND_SQL),
    (hq.run_model_tests, href.RUN_MODEL_TESTS_SQL),
    (aq.company_demand, aref.COMPANY_DEMAND_SQL),
    (aq.top_companies, aref.TOP_COMPANIES_SQL),
    (aq.salary_by_technology, aref.SALARY_BY_TECHNOLOGY_SQL),
    (aq.salary_disclosure_rate, aref.SALARY_DISCLOSURE_RATE_SQL),
    (aq.location_demand, aref.LOCATION_DEMAND_SQL),
    (aq.employment_mix, aref.EMPLOYMENT_MIX_SQL),
    (aq.posting_age, aref.POSTING_AGE_SQL),
    (aq.expired_still_listed, aref.EXPIRED_STILL_LISTED_SQL),
    (aq.company_tech_demand, aref.COMPANY_TECH_DEMAND_SQL),
    (aq.unmatched_tag_frequency, aref.UNMATCHED_TAG_FREQUENCY_SQL),
    (aq.keyword_overlaps, aref.KEYWORD_OVERLAPS_SQL),
    (aq.unused_keywords, aref.UNUSED_KEYWORDS_SQL),
    (aq.tag_variants, aref.TAG_VARIANTS_SQL),
    (aq.tech_cooccurrence, aref.TECH_COOCCURRENCE_SQL),
    (aq.heavy_hitter_tags, aref.HEAVY_HITTER_TAGS_SQL),
    (aq.salary_by_period, aref.SALARY_BY_PERIOD_SQL),
    (aq.new_posting_demand, aref.NEW_POSTING_DEMAND_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), folder, sql)
