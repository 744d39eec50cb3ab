"""A worked example from landed responses to the dashboard figures, checked by hand.

All records, companies and links below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from skillpulse.operators import reports as rp
from skillpulse.plans import history_jobs as hj
from skillpulse.schemas import BOARD_DUMPS, BOARD_PAGES, RAW_SNAPSHOTS, TECH_KEYWORDS

DAY = dt.date(2024, 1, 1)
LANDED = dt.datetime(2024, 1, 1, 6, 0, tzinfo=dt.timezone.utc)

PAGE = {"totalCount": 2, "jobs": [
    {"guid": "p-1", "title": "Web Developer", "companyName": "Acme", "companySlug": "acme",
     "applicationLink": "https://example.com/p-1", "pubDate": 1704067200, "expiryDate": 1706745600,
     "minSalary": 40, "maxSalary": 65, "salaryPeriod": "hourly", "currency": "EUR",
     "timezoneRestrictions": [9.5], "categories": ["JavaScript-Developer", "Copywriter"]},
    {"guid": "p-2", "title": "Tester", "companyName": "Birch", "companySlug": "birch",
     "applicationLink": "https://example.com/p-2", "pubDate": 1704070800, "minSalary": None,
     "timezoneRestrictions": [-3, 0], "categories": ["QA-Lead", " QA-Lead ", "Mobile-QA", ""]}]}

DUMP = [{"legal": "notice"},
        {"id": "101", "slug": "s-101", "position": "Engineer", "company": "Cedar",
         "date": "2024-01-01T10:00:00+02:00", "apply_url": "https://example.com/a/101",
         "url": "https://example.com/101", "salary_min": 60000, "salary_max": 90000,
         "tags": ["python", "blockchain", "machine learning"]},
        {"id": "102", "slug": "s-102", "position": "Clerk", "company": "Dune",
         "date": "2024-01-01T09:00:00+00:00", "apply_url": "https://example.com/a/102",
         "url": "https://example.com/102", "salary_min": 0, "salary_max": 0, "tags": []},
        {"id": "103", "position": "Missing required fields"}]

# Dictionary rows the example touches, plus decoys that must not match.
DICTIONARY = [("Python", "Python", "language"), ("JavaScript", "JavaScript", "language"),
              ("Java", "Java", "language"), ("QA/Testing", "QA", "role_discipline"),
              ("Artificial Intelligence", "AI", "ml"), ("Blockchain", "Blockchain", "domain"),
              ("Machine Learning", "Machine-Learning", "ml"), ("Go", "Golang", "language"),
              ("Rust", "Rust", "language"), ("Docker", "Docker", "devops")]


def _run(spark):
    pages = spark.createDataFrame([(1, 10, DAY, 0, LANDED, json.dumps(PAGE))], BOARD_PAGES)
    dumps = spark.createDataFrame([(2, DAY, LANDED, json.dumps(DUMP))], BOARD_DUMPS)
    empty = spark.createDataFrame([], RAW_SNAPSHOTS)
    dictionary = spark.createDataFrame(DICTIONARY, TECH_KEYWORDS)
    store = hj.Store(tempfile.mkdtemp(prefix="e2e-"))
    paged = hj.ingest_paged(spark, pages, empty, store)
    flat = hj.ingest_flat(spark, dumps, empty, store)
    demand = hj.rebuild_from_store(spark, store, empty, empty, dictionary)
    return store, paged, flat, demand


def test_worked_example(spark):
    store, paged, flat, demand = _run(spark)
    rows = {(r.technology, r.tech_group): r.job_count for r in demand.collect()}
    assert rows == {("other", "other"): 2, ("JavaScript", "language"): 1, ("Java", "language"): 1,
                    ("Python", "language"): 1, ("QA/Testing", "role_discipline"): 1,
                    ("Blockchain", "domain"): 1, ("Artificial Intelligence", "ml"): 1}
    kpis = rp.demand_kpis(demand).first()
    assert (kpis.technologies, kpis.mentions, kpis.other_mentions, kpis.other_pct) == (6, 8, 2, 25)
    coverage = {r.kind: r.mentions for r in rp.dictionary_coverage(demand).collect()}
    assert coverage == {"classified": 6, "unclassified": 2}
    groups = {r.tech_group: r.job_count for r in rp.demand_by_group(demand).collect()}
    assert groups == {"language": 3, "role_discipline": 1, "domain": 1, "ml": 1}

    assert [tuple(r) for r in paged.stats.select("inserted", "updated", "total").collect()] == [(2, 0, 2)]
    assert [tuple(r) for r in flat.stats.select("inserted", "updated", "total").collect()] == [(2, 0, 2)]
    history = {r.source_job_id: json.loads(r.payload)
               for r in hj.read_history(spark, store.flat_history).collect()}
    assert set(history) == {"101", "102"}
    assert history["102"]["salary_min"] is None and history["102"]["salary_max"] is None
    assert history["101"]["location"] == "" and history["101"]["description"] == ""
    paged_rows = {r.source_job_id: json.loads(r.payload)
                  for r in hj.read_history(spark, store.paged_history).collect()}
    assert paged_rows["p-2"]["timezone_restrictions"] == [-3.0, 0.0]
    assert paged_rows["p-2"]["seniority"] == [] and paged_rows["p-2"]["expiry_date"] is None
    assert paged_rows["p-1"]["description_html"] is None
    rejects = spark.read.parquet(store.quarantine).where(F.col("reason") == "record").collect()
    assert [(r.source, r.record_id) for r in rejects] == [("tidelist", "103")]


def test_upsert_cases(spark):
    """Empty batch, first load, same again, one key again, a new key twice, the next day."""
    empty = spark.createDataFrame([], RAW_SNAPSHOTS)
    store = hj.Store(tempfile.mkdtemp(prefix="upsert-"))

    def record(i):
        return {"id": i, "slug": f"s-{i}", "position": "P", "company": "C", "date": "2024-01-01T00:00:00Z",
                "apply_url": "https://example.com/a", "url": "https://example.com/u"}

    def load(dump_id, day, ids):
        landed = LANDED + dt.timedelta(minutes=dump_id)
        body = json.dumps([{"legal": "x"}] + [record(i) for i in ids])
        dumps = spark.createDataFrame([(dump_id, day, landed, body)], BOARD_DUMPS)
        stats = hj.ingest_flat(spark, dumps, empty, store).stats
        got = stats.where(F.col("load_id") == dump_id).select("inserted", "updated").first()
        return tuple(got), hj.history_view(spark, empty, store.flat_history).count()

    nxt = DAY + dt.timedelta(days=1)
    assert load(1, DAY, []) == ((0, 0), 0)
    assert load(2, DAY, ["p-1", "p-2"]) == ((2, 0), 2)
    assert load(3, DAY, ["p-1", "p-2"]) == ((0, 2), 2)
    assert load(4, DAY, ["p-1"]) == ((0, 1), 2)
    assert load(5, DAY, ["p-3", "p-3"]) == ((1, 1), 3)
    assert load(6, nxt, ["p-1"]) == ((1, 0), 4)
