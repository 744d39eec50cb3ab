"""Loading counts, raw envelopes, change detection, quarantine and refreshes against plain Python."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from skillpulse.operators import quality as qa
from skillpulse.operators.history import posting_changes
from skillpulse.operators.staging import stage_paged
from skillpulse.plans import history_jobs as hj
from skillpulse.plans import history_queries as hq
from skillpulse.plans.inputs import Tables
from skillpulse.schemas import RAW_SNAPSHOTS
from tests import feed_rules as R
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def _valid_flat(spark, folder):
    """(dump, element index, id, day, landed, record) of valid flat records in landing order."""
    out = []
    dumps = [r.asDict() for r in Tables(spark, folder).board_dumps.collect()]
    for d in sorted(dumps, key=lambda d: (d["landed_at"], d["dump_id"])):
        doc = R.loads(d["body"])
        if not isinstance(doc, list):
            continue
        for i, e in enumerate(doc):
            if isinstance(e, dict) and "id" in e and R.flat_valid(e):
                out.append((d["dump_id"], i, e["id"], d["snapshot_date"], e))
    return dumps, out


@pytest.mark.parametrize("scale", SCALES)
def test_load_stats(spark, scale):
    folder = data_dir(scale)
    dumps, valid = _valid_flat(spark, folder)
    seen = {(r.source_job_id, r.snapshot_date) for r in Tables(spark, folder).flat_snapshots.collect()}
    expected = {d["dump_id"]: [0, 0, 0] for d in dumps}
    for dump_id, _, rid, day, _ in valid:
        stats = expected[dump_id]
        stats[2] += 1
        if (rid, day) in seen:
            stats[1] += 1
        else:
            stats[0] += 1
            seen.add((rid, day))
    got = {r.dump_id: [r.inserted, r.updated, r.total] for r in hq.load_stats(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_to_raw_rows(spark, scale):
    folder = data_dir(scale)
    _, valid = _valid_flat(spark, folder)
    got = {(r.dump_id, r.element_index): r for r in hq.to_raw_rows(spark, folder, "run-1").collect()}
    assert set(got) == {(d, i) for d, i, *_ in valid}
    for dump_id, i, rid, day, rec in valid:
        row = got[(dump_id, i)]
        payload = json.loads(row.payload)
        assert (row.source, row.source_job_id, row.snapshot_date, row.run_id) == ("tidelist", rid, day, "run-1")
        assert list(payload) == ["guid", "slug", "position", "company", "tags", "date", "location",
                                 "description", "apply_url", "url", "salary_min", "salary_max"]
        assert payload["tags"] == rec.get("tags", []) and payload["location"] == rec.get("location", "")
        assert R.same_instant(payload["date"], R.parse_iso(rec["date"]))
        for k in ("salary_min", "salary_max"):
            v = rec.get(k)
            want = None if v is None or (R.is_num(v) and v == 0) else float(v)
            assert payload[k] == want


@pytest.mark.parametrize("scale", SCALES)
def test_posting_changes(spark, scale):
    folder = data_dir(scale)
    t = Tables(spark, folder)
    best = {}
    for r in t.paged_snapshots.collect() + t.flat_snapshots.collect():
        key = (r.source, r.source_job_id, r.snapshot_date)
        if key not in best or (r.loaded_at, r.raw_id) > (best[key].loaded_at, best[key].raw_id):
            best[key] = r
    by_posting = {}
    for (source, pid, day), r in best.items():
        by_posting.setdefault((source, pid), []).append((day, json.loads(r.payload)))
    expected = {}
    for (source, pid), rows in by_posting.items():
        rows.sort(key=lambda x: x[0])
        for (prev_day, prev), (day, cur) in zip(rows, rows[1:]):
            changed = sorted(k for k in set(prev) | set(cur) if k not in prev or k not in cur or prev[k] != cur[k])
            if changed:
                expected[(source, pid, day)] = (prev_day, changed)
    got = {(r.source, r.source_job_id, r.snapshot_date): (r.prev_date, r.changed_fields)
           for r in hq.posting_changes(spark, folder).collect()}
    assert got == expected


def test_changes_compare_numbers_exactly(spark):
    # Made-up payloads of one posting on four days.
    payloads = ['{"a": 9007199254740992, "b": 1, "c": [1.5, 100]}', '{"a": 9007199254740993, "b": 1.0, "c": [1.50, 1e2]}',
                '{"b": 10e-1, "a": 9007199254740993, "c": [15e-1, 100.0]}', '{"a": 9007199254740993, "b": 1, "c": [100, 1.5]}']
    rows = [(i, "s", "x", dt.date(2024, 1, i + 1), dt.datetime(2024, 1, 1), None, p) for i, p in enumerate(payloads)]
    found = posting_changes(spark.createDataFrame(rows, RAW_SNAPSHOTS)).collect()
    assert {r.snapshot_date.day: r.changed_fields for r in found} == {2: ["a"], 4: ["c"]}


def test_staged_salaries_keep_all_digits(spark):
    # Made-up payloads; the second has a salary that is no number.
    payloads = ['{"title": "t", "min_salary": 12345678901234567.89, "max_salary": 5e4}', '{"min_salary": "much", "max_salary": null, "title": "u"}']
    rows = [(i, "s", str(i), dt.date(2024, 1, 1), dt.datetime(2024, 1, 1), None, p) for i, p in enumerate(payloads)]
    staged = stage_paged(spark.createDataFrame(rows, RAW_SNAPSHOTS), ["title", "min_salary", "max_salary"])
    assert {r.title: (r.min_salary, r.max_salary) for r in staged.collect()} == {
        "t": (decimal.Decimal("12345678901234567.89"), 50_000), "u": (None, None)}


@pytest.mark.parametrize("scale", SCALES)
def test_rejected_records(spark, scale):
    folder = data_dir(scale)
    t = Tables(spark, folder)
    expected = set()
    for p in t.board_pages.collect():
        doc = R.loads(p.body)
        if doc is R.MISSING:
            expected.add(("summitboard", p.page_id, p.snapshot_date, None, None, "body"))
        elif isinstance(doc, dict) and isinstance(doc.get("jobs"), list):
            for i, rec in enumerate(doc["jobs"]):
                if not R.paged_valid(rec):
                    guid = rec.get("guid") if isinstance(rec, dict) else None
                    rid = guid if isinstance(guid, str) or guid is None else json.dumps(guid)
                    expected.add(("summitboard", p.page_id, p.snapshot_date, i, rid, "record"))
    for d in t.board_dumps.collect():
        doc = R.loads(d.body)
        if doc is R.MISSING:
            expected.add(("tidelist", d.dump_id, d.snapshot_date, None, None, "body"))
        elif isinstance(doc, list):
            for i, e in enumerate(doc):
                if isinstance(e, dict) and "id" in e and not R.flat_valid(e):
                    rid = e["id"] if isinstance(e["id"], str) or e["id"] is None else json.dumps(e["id"])
                    expected.add(("tidelist", d.dump_id, d.snapshot_date, i, rid, "record"))
    got = {tuple(r) for r in hq.rejected_records(spark, folder).collect()}
    assert got == expected


def test_incremental_refresh_equals_rebuild(spark):
    folder = data_dir("sf0.001")
    t = Tables(spark, folder)
    incremental = {tuple(r) for r in hq.incremental_demand_refresh(spark, folder).collect()}
    store = hj.Store(tempfile.mkdtemp(prefix="rebuild-"))
    hj.ingest_paged(spark, t.board_pages, t.paged_snapshots, store)
    hj.ingest_flat(spark, t.board_dumps, t.flat_snapshots, store)
    rebuilt = {tuple(r) for r in hj.rebuild_from_store(spark, store, t.paged_snapshots, t.flat_snapshots,
                                                       t.tech_keywords).collect()}
    assert incremental == rebuilt


def test_daily_refresh_is_repeatable(spark):
    folder = data_dir("sf0.001")
    first = sorted(tuple(r) for r in hq.daily_refresh(spark, folder).collect())
    assert first and first == sorted(tuple(r) for r in hq.daily_refresh(spark, folder).collect())


def test_attribution_fails_for_unknown_source(spark):
    # A made-up raw row from a source the registry does not know.
    raw = spark.createDataFrame(
        [(1, "nowhere", "x", dt.date(2024, 1, 1), dt.datetime(2024, 1, 1), None, "{}")], RAW_SNAPSHOTS)
    sources = Tables(spark, data_dir("sf0.001")).feed_sources
    with pytest.raises(Exception, match="registry"):
        qa.with_attribution(raw, sources).collect()
    known = raw.withColumn("source", F.lit("tidelist"))
    row = qa.with_attribution(known, sources).first()
    assert row.attribution == f"Data from {row.name} ({row.homepage})"
