"""Whole loads, daily runs of a stream, whole JSON bodies and plain backslashes, on records made up here."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from skillpulse.operators.matching import match_keywords, unmatched_tags
from skillpulse.plans import history_jobs as hj
from skillpulse.plans import stream_queries as sq
from skillpulse.schemas import BOARD_DUMPS, BOARD_PAGES, RAW_SNAPSHOTS, TECH_KEYWORDS
from skillpulse.sources import feeds
from skillpulse.sources import history_store as hs
from skillpulse.streaming import daily_runs as dr
from skillpulse.streaming import feed_stream as fs

DAY = dt.date(2024, 1, 1)


def landed(day: int, hour: int = 6) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


def job(guid: str, **changes) -> dict:
    return {"guid": guid, "title": "Tester", "companyName": "Birch", "companySlug": "birch", "applicationLink": "https://example.com/x",
            "pubDate": 1704067200, "categories": ["Python"]} | changes


def listing(guid: str, **changes) -> dict:
    return {"id": guid, "slug": "s", "position": "Engineer", "company": "Cedar", "date": "2024-01-01T10:00:00+02:00",
            "apply_url": "https://example.com/a", "url": "https://example.com/b", "tags": ["python"]} | changes


def page(total: int, *jobs: dict) -> str:
    return json.dumps({"totalCount": total, "jobs": jobs})


def test_an_interrupted_load_changes_nothing(spark, tmp_path, monkeypatch):
    store, base = hj.Store(str(tmp_path)), spark.createDataFrame([], RAW_SNAPSHOTS)

    def load(dump_id: int, *records: dict):
        return hj.ingest_flat(spark, spark.createDataFrame([(dump_id, DAY, landed(dump_id), json.dumps(records))], BOARD_DUMPS), base, store)

    def state() -> tuple[list, list]:
        rows = hj.history_view(spark, base, store.flat_history).collect()
        return sorted((r.source_job_id, json.loads(r.payload)["slug"]) for r in rows), sorted(r.load_id for r in hj.read_log(spark, store.flat_stats).collect())

    load(1, listing("a"), listing("b"))
    before = state()
    assert before == ([("a", "s"), ("b", "s")], [1])
    for step in ("write_days", "commit"):
        with monkeypatch.context() as broken:
            def stop(*_):
                raise RuntimeError("power cut")
            broken.setattr(hs, step, stop)
            with pytest.raises(RuntimeError):
                load(2, listing("b", slug="new"), listing("c"))
        assert state() == before
    load(3, listing("b", slug="newer"))
    assert state() == ([("a", "s"), ("b", "newer")], [1, 3])


def test_landing_days_run_alike_in_any_batches(spark, tmp_path):
    # Fetch 7 of both page tables: one is complete on the first day, the other lands over two days.
    tables = {
        "board_pages": (BOARD_PAGES, [[(1, 7, DAY, 0, landed(1), page(1, job("p")))], [(2, 8, DAY, 0, landed(2), page(1, job("q", title=None)))]]),
        "short_pages": (BOARD_PAGES, [[(1, 7, DAY, 0, landed(1), page(2, job("r")))], [(3, 7, DAY, 1, landed(2), page(9, job("s")))]]),
        "board_dumps": (BOARD_DUMPS, [[(1, DAY, landed(2), json.dumps([listing("1"), listing("1"), listing("2", slug=None)]))], [(2, DAY, landed(2, 9), "[] trailing")]]),
    }
    landing, base = str(tmp_path / "landing"), tmp_path / "base"
    os.makedirs(landing)
    for name, (schema, files) in tables.items():
        for i, rows in enumerate(files):
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "parts" / f"{name}{i}"))
            [part] = (tmp_path / "parts" / f"{name}{i}").glob("*.parquet")
            os.rename(part, f"{landing}/{name}{i}.parquet")
    known = [(1, "summitboard", "p", DAY, landed(1), None, json.dumps({"categories": ["old"]}))]
    spark.createDataFrame(known, RAW_SNAPSHOTS).write.parquet(str(base / "paged_snapshots.parquet"))
    spark.createDataFrame([], RAW_SNAPSHOTS).write.parquet(str(base / "flat_snapshots.parquet"))
    spark.createDataFrame([("Python", "python", "language")], TECH_KEYWORDS).write.parquet(str(base / "tech_keywords.parquet"))

    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    want = [(first, "summitboard", 1, 1, 2, 0), (second, "summitboard", 1, 1, 2, 1), (second, "tidelist", 1, 1, 2, 1)]
    store = fs.StreamStore(str(tmp_path / "store"))
    sq.refresh_with_stream(spark, landing, str(base), store, max_files=1, stop_after_batches=1)
    assert not hs.names_in(spark, f"{store.root}/runs")
    sq.refresh_with_stream(spark, landing, str(base), store, max_files=1)
    assert sorted(map(tuple, dr.run_stats(spark, store).collect())) == want
    demand = {r.technology: r.job_count for r in hj.read_demand(spark, store.demand).collect()}
    assert demand == {"Python": 4}
    # The last run was cut off before it was noted down; repeating it gives the same figures.
    os.remove(f"{store.root}/runs/2024-01-02.4")
    sq.refresh_with_stream(spark, landing, str(base), store)
    assert sorted(map(tuple, dr.run_stats(spark, store).collect())) == want
    assert {r.technology: r.job_count for r in hj.read_demand(spark, store.demand).collect()} == demand


def write_folders(spark, root, tables: dict) -> str:
    """Write each table as Spark does: a folder of several part files."""
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_daily_runs_read_tables_stored_as_folders(spark, tmp_path):
    folder = write_folders(spark, tmp_path, {
        "board_pages": (BOARD_PAGES, [(1, 7, DAY, 0, landed(1), page(2, job("p"))), (2, 7, DAY, 1, landed(1), page(2, job("q")))]),
        "short_pages": (BOARD_PAGES, [(1, 7, DAY, 0, landed(1), page(1, job("r", title=None)))]),
        "board_dumps": (BOARD_DUMPS, [(1, DAY, landed(1), json.dumps([listing("1")])), (2, DAY, landed(1, 9), json.dumps([listing("1"), listing("2")]))]),
        "paged_snapshots": (RAW_SNAPSHOTS, []), "flat_snapshots": (RAW_SNAPSHOTS, []), "tech_keywords": (TECH_KEYWORDS, [("Python", "python", "language")])})
    assert sorted(map(tuple, sq.stream_daily_refresh(spark, folder).collect())) == [(DAY, "summitboard", 2, 0, 2, 1), (DAY, "tidelist", 2, 1, 3, 0)]


def test_fetch_completeness_reads_tables_stored_as_folders(spark, tmp_path):
    folder = write_folders(spark, tmp_path, {
        "board_pages": (BOARD_PAGES, [(1, 7, DAY, 0, landed(1), page(2, job("p"))), (2, 7, DAY, 1, landed(1), page(2, job("q"))), (3, 8, DAY, 0, landed(1), page(3, job("r")))])})
    assert sorted(map(tuple, sq.stream_fetch_completeness(spark, folder).collect())) == [(7, DAY, 2, 2, 2, False, True), (8, DAY, 3, 1, 1, False, False)]


def session_without_settings(spark):
    """A session of its own, as a job finds it that runs before all others."""
    fresh = spark.newSession()
    fresh.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    return fresh


def test_fetch_completeness_counts_records_with_repeated_keys_in_any_session(spark, tmp_path):
    # The repeated key is made up for this test.
    body = page(1, job("p")).replace('"title"', '"title": "Old", "title"')
    folder = write_folders(spark, tmp_path, {"board_pages": (BOARD_PAGES, [(1, 7, DAY, 0, landed(1), body)])})
    assert list(map(tuple, sq.stream_fetch_completeness(session_without_settings(spark), folder).collect())) == [(7, DAY, 1, 1, 1, False, True)]


def test_fetch_completeness_has_no_rows_before_pages_land(spark, tmp_path):
    found = sq.stream_fetch_completeness(spark, str(tmp_path))
    assert found.columns == ["fetch_id", "snapshot_date", "expected", "received", "pages", "broken", "complete"] and found.isEmpty()


def test_quarantine_stream_reads_tables_stored_as_folders(spark, tmp_path):
    folder = write_folders(spark, tmp_path, {
        "board_pages": (BOARD_PAGES, [(1, 7, DAY, 0, landed(1), page(1, job("p"))), (2, 8, DAY, 0, landed(1), "not JSON")]),
        "board_dumps": (BOARD_DUMPS, [(1, DAY, landed(1), json.dumps([listing("1")])), (2, DAY, landed(1, 9), json.dumps([listing("2"), listing("3", slug=None)]))])})
    found = sq.stream_rejected_records(spark, folder).select("source", "file_id", "element_index", "record_id").collect()
    assert sorted(map(tuple, found)) == [("summitboard", 2, None, None), ("tidelist", 2, 1, "3")]


def test_quarantine_stream_accepts_repeated_keys_in_any_session(spark, tmp_path):
    # The repeated keys are made up for this test: the last value counts, and the second record's is missing.
    body = json.dumps([listing("1"), listing("2", slug=None)]).replace('"slug"', '"slug": "old", "slug"')
    folder = write_folders(spark, tmp_path, {"board_pages": (BOARD_PAGES, []), "board_dumps": (BOARD_DUMPS, [(1, DAY, landed(1), body)])})
    found = sq.stream_rejected_records(session_without_settings(spark), folder).select("element_index", "record_id", "reason").collect()
    assert list(map(tuple, found)) == [(1, "2", "record")]


def test_quarantine_stream_has_no_rows_before_responses_land(spark, tmp_path):
    found = sq.stream_rejected_records(spark, str(tmp_path))
    assert found.columns == ["source", "file_id", "snapshot_date", "element_index", "record_id", "reason"] and found.isEmpty()


def test_only_whole_json_bodies_load(spark):
    bodies = ['["notice", null, 1.50, {"id": "1"}]', '[{"id": "1"}] <!-- cached -->', '[{"id": "1"}][{"id": "2"}]', '[{"id": "1"}]]', '[1], [2]', ' [] ', '{"id": 1}']
    dumps = spark.createDataFrame([(i, DAY, landed(1), body) for i, body in enumerate(bodies)], BOARD_DUMPS)
    assert [(r.dump_id, json.loads(r.element)) for r in feeds.read_flat_feed(dumps).orderBy("dump_id", "element_index").collect()] == [
        (0, "notice"), (0, None), (0, 1.5), (0, {"id": "1"})]
    envelopes = [page(1, job("a")), page(1, job("a")) + "x", page(1, job("a")) * 2, '{"jobs": ["text", null]}', '{"jobs": 5}', "[]"]
    pages = spark.createDataFrame([(i, i, DAY, 0, landed(1), body) for i, body in enumerate(envelopes)], BOARD_PAGES)
    assert [(r.page_id, json.loads(r.record)) for r in feeds.read_paged_feed(pages).orderBy("page_id", "element_index").collect()] == [
        (0, job("a")), (3, "text"), (3, None)]
    assert [r.is_json for r in feeds.parsed_pages(pages).orderBy("page_id").collect()] == [True, False, False, True, True, True]


def test_a_backslash_in_a_keyword_is_plain_text(spark):
    tags = spark.createDataFrame([(DAY, "1", "asp.NET\\Core 8"), (DAY, "2", "core"), (DAY, "3", "a\\xb")], "snapshot_date date, source_job_id string, category string")
    words = spark.createDataFrame([("Net", "net\\core", "x"), ("Any", "A\\_B", "x"), ("End", "\\", "x")], TECH_KEYWORDS)
    assert sorted((r.source_job_id, r.technology) for r in match_keywords(tags, words).collect()) == [("1", "End"), ("1", "Net"), ("3", "Any"), ("3", "End")]
    assert [r.source_job_id for r in unmatched_tags(tags, words).collect()] == ["2"]
    assert match_keywords(tags.where(F.lit(False)), words).count() == 0
