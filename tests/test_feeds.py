"""Feed reading, assembly, validation, normalization and loading against plain-Python rules."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from skillpulse.plans import feed_jobs as fj
from skillpulse.plans import history_queries as hq
from skillpulse.plans.inputs import Tables
from tests import feed_rules as R
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def _pages(spark, folder):
    return [r.asDict() for r in Tables(spark, folder).board_pages.collect()]


def _dumps(spark, folder):
    return [r.asDict() for r in Tables(spark, folder).board_dumps.collect()]


@pytest.mark.parametrize("scale", SCALES)
def test_read_paged_feed(spark, scale):
    folder = data_dir(scale)
    expected = {}
    for p in _pages(spark, folder):
        doc = R.loads(p["body"])
        if isinstance(doc, dict) and isinstance(doc.get("jobs"), list):
            for i, rec in enumerate(doc["jobs"]):
                expected[(p["page_id"], i)] = rec
    got = {(r.page_id, r.element_index): json.loads(r.record) for r in fj.read_paged_feed(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_read_flat_feed_and_metadata(spark, scale):
    folder = data_dir(scale)
    elements, records = {}, {}
    for d in _dumps(spark, folder):
        doc = R.loads(d["body"])
        if isinstance(doc, list):
            for i, e in enumerate(doc):
                elements[(d["dump_id"], i)] = e
                if isinstance(e, dict) and "id" in e:
                    records[(d["dump_id"], i)] = e
    got = {(r.dump_id, r.element_index): json.loads(r.element) for r in fj.read_flat_feed(spark, folder).collect()}
    assert got == elements
    got = {(r.dump_id, r.element_index): json.loads(r.element)
           for r in fj.drop_feed_metadata(spark, folder).collect()}
    assert got == records
    limited = {(r.dump_id, r.element_index) for r in fj.limit_feed(spark, folder, 2).collect()}
    by_dump = defaultdict(list)
    for key in sorted(records):
        by_dump[key[0]].append(key)
    assert limited == {k for keys in by_dump.values() for k in keys[:2]}
    assert {(r.dump_id, r.element_index) for r in fj.limit_feed(spark, folder, 0).collect()} == set(records)


def _fetches(spark, folder):
    by_fetch = defaultdict(list)
    for p in _pages(spark, folder):
        by_fetch[p["fetch_id"]].append(p)
    return by_fetch


@pytest.mark.parametrize("scale", SCALES)
def test_assemble_pages(spark, scale):
    folder = data_dir(scale)
    expected = {}
    for fetch_id, pages in _fetches(spark, folder).items():
        a = R.assemble(pages)
        expected[fetch_id] = (a["expected"], a["received"], a["pages"], a["broken"], a["complete"])
    got = {r.fetch_id: (r.expected, r.received, r.pages, r.broken, r.complete)
           for r in fj.assemble_pages(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_validate_strict(spark, scale):
    folder = data_dir(scale)
    expected = {}
    for fetch_id, pages in _fetches(spark, folder).items():
        a = R.assemble(pages)
        by_id = {p["page_id"]: p for p in pages}
        recs = [rec for pid in a["taken"] for rec in R.loads(by_id[pid]["body"])["jobs"]]
        invalid = sum(not R.paged_valid(rec) for rec in recs)
        expected[fetch_id] = (len(recs), invalid, invalid == 0 and not a["broken"])
    got = {r.fetch_id: (r.records, r.invalid_records, r.passed) for r in fj.validate_strict(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_validate_lenient(spark, scale):
    folder = data_dir(scale)
    expected = {}
    for d in _dumps(spark, folder):
        doc = R.loads(d["body"])
        if not isinstance(doc, list):
            continue
        for i, e in enumerate(doc):
            if isinstance(e, dict) and "id" in e:
                rid = e["id"]
                text = rid if isinstance(rid, str) else (None if rid is None else json.dumps(rid))
                expected[(d["dump_id"], i)] = (text, R.flat_valid(e))
    got = {(r.dump_id, r.element_index): (r.record_id, r.valid) for r in fj.validate_lenient(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_normalize_flat(spark, scale):
    folder = data_dir(scale)
    expected = {}
    for d in _dumps(spark, folder):
        doc = R.loads(d["body"])
        if not isinstance(doc, list):
            continue
        for i, e in enumerate(doc):
            if not (isinstance(e, dict) and "id" in e):
                continue
            sal = {}
            for k in ("salary_min", "salary_max"):
                v = e.get(k)
                if R.is_num(v):
                    sal[k] = None if v == 0 else float(v)
                else:
                    sal[k] = float(v) if R.numeric_text(v) else None
            tags = e.get("tags", [])
            date = e.get("date")
            expected[(d["dump_id"], i)] = (
                e["id"] if isinstance(e["id"], str) else None,
                tags if isinstance(tags, list) and all(isinstance(t, str) for t in tags) else None,
                R.parse_iso(date) if isinstance(date, str) and R.ISO.match(date) else None,
                e.get("location", "") if isinstance(e.get("location", ""), str) else None,
                sal["salary_min"], sal["salary_max"])
    got = {}
    for r in fj.normalize_flat(spark, folder).collect():
        date = r.date.replace(tzinfo=dt.timezone.utc) if r.date else None
        got[(r.dump_id, r.element_index)] = (r.guid, r.tags, date, r.location, r.salary_min, r.salary_max)
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_normalize_paged(spark, scale):
    folder = data_dir(scale)
    expected = {}
    for p in _pages(spark, folder):
        doc = R.loads(p["body"])
        if not (isinstance(doc, dict) and isinstance(doc.get("jobs"), list)):
            continue
        for i, rec in enumerate(doc["jobs"]):
            name = R.pick(rec, "companyName", "company_name")
            minimum = R.pick(rec, "minSalary", "min_salary")
            cats = R.pick(rec, "categories")
            tz = R.pick(rec, "timezoneRestrictions", "timezone_restrictions")
            pub = R.pick(rec, "pubDate")
            expiry = R.pick(rec, "expiryDate", "expiry_date")
            expected[(p["page_id"], i)] = (
                name if isinstance(name, str) else None,
                float(minimum) if R.is_num(minimum) or R.numeric_text(minimum) else None,
                [] if cats is R.MISSING else (cats if isinstance(cats, list) else None),
                [] if tz is R.MISSING else ([float(x) for x in tz] if isinstance(tz, list) else None),
                dt.datetime.fromtimestamp(pub, dt.timezone.utc) if R.is_num(pub) else None,
                dt.datetime.fromtimestamp(expiry, dt.timezone.utc) if R.is_num(expiry) else None)
    got = {}
    for r in fj.normalize_paged(spark, folder).collect():
        utc = [x.replace(tzinfo=dt.timezone.utc) if x else None for x in (r.pub_date, r.expiry_date)]
        got[(r.page_id, r.element_index)] = (r.company_name, r.min_salary, r.categories,
                                             r.timezone_restrictions, *utc)
    assert got == expected


def _current(rows):
    best = {}
    for r in rows:
        key = (r["source_job_id"], r["snapshot_date"])
        if key not in best or (r["loaded_at"], r["raw_id"]) > (best[key]["loaded_at"], best[key]["raw_id"]):
            best[key] = r
    return {k: json.loads(v["payload"]) for k, v in best.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_flat_feed(spark, scale):
    folder = data_dir(scale)
    t = Tables(spark, folder)
    history = _current([r.asDict() for r in t.flat_snapshots.collect()])
    for d in sorted(_dumps(spark, folder), key=lambda d: (d["landed_at"], d["dump_id"])):
        doc = R.loads(d["body"])
        if not isinstance(doc, list):
            continue
        for e in doc:
            if isinstance(e, dict) and "id" in e and R.flat_valid(e):
                history[(e["id"], d["snapshot_date"])] = e
    got = {(r.source_job_id, r.snapshot_date): json.loads(r.payload) for r in hq.ingest_flat_feed(spark, folder).collect()}
    assert set(got) == set(history)
    for key, rec in history.items():
        if "slug" in rec and "guid" not in rec:
            assert got[key]["slug"] == rec["slug"] and got[key]["position"] == rec["position"]
            assert got[key]["tags"] == rec.get("tags", [])


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_paged_feed(spark, scale):
    folder = data_dir(scale)
    t = Tables(spark, folder)
    history = _current([r.asDict() for r in t.paged_snapshots.collect()])
    fetches = _fetches(spark, folder)
    order = sorted(fetches, key=lambda f: (min(p["landed_at"] for p in fetches[f]), f))
    for fetch_id in order:
        pages = fetches[fetch_id]
        a = R.assemble(pages)
        by_id = {p["page_id"]: p for p in pages}
        taken = sorted((by_id[pid] for pid in a["taken"]), key=lambda p: p["page_offset"])
        recs = [rec for p in taken for rec in R.loads(p["body"])["jobs"]]
        if a["broken"] or not all(R.paged_valid(r) for r in recs):
            continue
        for rec in recs:
            history[(rec["guid"], pages[0]["snapshot_date"])] = rec
    got = {(r.source_job_id, r.snapshot_date): json.loads(r.payload)
           for r in hq.ingest_paged_feed(spark, folder).collect()}
    assert set(got) == set(history)
    for key, rec in history.items():
        if "pubDate" in rec:
            assert got[key]["title"] == rec["title"]
            assert R.same_instant(got[key]["pub_date"], dt.datetime.fromtimestamp(rec["pubDate"], dt.timezone.utc))
            assert got[key]["categories"] == rec.get("categories", [])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["read_paged_feed", "read_flat_feed", "drop_feed_metadata", "limit_feed"])
def test_readers_match_reference_sql(spark, scale, name):
    from skillpulse.plans import feed_jobs_sql
    from tests.conftest import duck
    folder = data_dir(scale)
    df = getattr(fj, name)(spark, folder)
    json_col = df.columns[-1]
    got = sorted((*r[:-1], json.dumps(json.loads(r[-1]), sort_keys=True)) for r in df.collect())
    cur = duck(folder).execute(getattr(feed_jobs_sql, f"{name.upper()}_SQL"))
    assert [d[0] for d in cur.description] == df.columns and json_col in ("record", "element")
    want = sorted((*r[:-1], json.dumps(json.loads(r[-1]), sort_keys=True)) for r in cur.fetchall())
    assert got == want


def test_assemble_multi_page_fetches(spark):
    """Made-up fetches: chained pages, a page landed twice, a gap, an off-chain page, a broken page."""
    import datetime as _dt

    from skillpulse.schemas import BOARD_PAGES
    from skillpulse.sources import feeds as fd

    def body(offset, n, total=None, broken=False):
        text = json.dumps({"offset": offset, "totalCount": total, "jobs": [{"guid": f"g{offset + i}"} for i in range(n)]})
        return text[:-5] if broken else text

    day = _dt.date(2024, 1, 1)
    t0 = _dt.datetime(2024, 1, 1, 6, tzinfo=_dt.timezone.utc)
    specs = {
        1: [(0, body(0, 100, 250)), (100, body(100, 100, 999)), (200, body(200, 50, 1))],
        2: [(0, body(0, 100, 300)), (0, body(0, 100, 300)), (200, body(200, 100))],
        3: [(0, body(0, 100, 300)), (50, body(50, 10)), (100, body(100, 100)), (200, body(200, 5, broken=True))],
        4: [(0, body(0, 0, 10))],
        5: [(100, body(100, 5, 105))],
        6: [(0, body(0, 3, broken=True))],
        7: [(0, body(0, 60, 60)), (60, body(60, 40))],
    }
    rows, page_id = [], 0
    for fetch_id, pages in specs.items():
        for k, (offset, text) in enumerate(pages):
            page_id += 1
            rows.append((page_id, fetch_id, day, offset, t0 + _dt.timedelta(seconds=k), text))
    df = spark.createDataFrame(rows, BOARD_PAGES)
    got = {r.fetch_id: (r.expected, r.received, r.pages, r.broken, r.complete) for r in fd.assemble_pages(df).collect()}
    expected = {}
    for fetch_id in specs:
        pages = [dict(zip(["page_id", "fetch_id", "snapshot_date", "page_offset", "landed_at", "body"], r))
                 for r in rows if r[1] == fetch_id]
        a = R.assemble(pages)
        expected[fetch_id] = (a["expected"], a["received"], a["pages"], a["broken"], a["complete"])
    assert got == expected
    assert got[1] == (250, 250, 3, False, True) and got[2] == (300, 100, 1, False, False)
    assert got[3] == (300, 200, 2, True, False) and got[7] == (60, 60, 1, False, True)
