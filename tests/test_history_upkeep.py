"""Compact, audited and merged histories, time to fill and untagged demand, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skillpulse.operators import compaction as cp
from skillpulse.operators.demand import demand_from_histories
from skillpulse.operators.hiring import time_to_fill
from skillpulse.operators.reconciliation import expected_rows, reconcile
from skillpulse.operators.text_mentions import named_technologies
from skillpulse.plans import analytics_queries as aq
from skillpulse.plans import history_jobs as hj
from skillpulse.plans import history_upkeep as hu
from skillpulse.plans.history_queries import current_snapshots
from skillpulse.plans.inputs import Tables
from skillpulse.schemas import BOARD_DUMPS, RAW_SNAPSHOTS, TECH_KEYWORDS
from tests.conftest import data_dir, tag_credits

SCALES = ["sf0.001", "odd"]
DAY = dt.date(2024, 1, 1)
ONE = dt.timedelta(days=1)


def credited(folder: str) -> dict[str, set[tuple[str, str]]]:
    found = defaultdict(set)
    for row in tag_credits(folder).to_pylist():
        if row["keyword"] is not None:
            found[row["category"]].add((row["technology"], row["tech_group"]))
    return found


def tags_of(payload: dict) -> list[str]:
    tags = payload.get("categories" if "company_name" in payload else "tags")
    return [str(tag).strip(" ") for tag in tags if tag is not None] if isinstance(tags, list) else []


@pytest.mark.parametrize("scale", SCALES)
def test_compact_history_has_one_row_per_unchanged_stretch(spark, scale):
    folder = data_dir(scale)
    want, last = [], None
    for r in sorted(current_snapshots(spark, folder).collect(), key=lambda r: (r.source, r.source_job_id, r.snapshot_date)):
        now = (r.source, r.source_job_id), r.snapshot_date, json.loads(r.payload)
        if last and last[0] == now[0] and last[1] + ONE == now[1] and last[2] == now[2]:
            want[-1][3] = r.snapshot_date
        else:
            want.append([*now[0], r.snapshot_date, r.snapshot_date, r.payload])
        last = now
    assert sorted(map(list, hu.compact_history(spark, folder).collect())) == want


def test_a_wrong_compact_history_is_noticed(spark):
    days = [("a", "1", DAY + i * ONE, payload) for i, payload in enumerate(['{"x": 1, "y": [1, 2]}', '{"y":[1,2.0],"x":1.0}', '{"x": 1, "y": [2, 1]}', "no json"])]
    current = spark.createDataFrame(days, "source string, source_job_id string, snapshot_date date, payload string")
    compact = cp.compact_history(current)
    assert sorted((r.valid_from.day, r.valid_to.day) for r in compact.collect()) == [(1, 2), (3, 3), (4, 4)]
    cp.check_rebuilt(current, cp.daily_history(compact))
    for wrong in (compact.where("valid_from > '2024-01-01'"), compact.withColumn("payload", F.lit("{}")), compact.unionByName(compact)):
        with pytest.raises(cp.CompactionError):
            cp.check_rebuilt(current, cp.daily_history(wrong))


def comparable(payload: str) -> dict:
    """A payload with its points in time as instants."""
    found = json.loads(payload)
    for key in ("date", "pub_date", "expiry_date"):
        if isinstance(found.get(key), str):
            found[key] = dt.datetime.fromisoformat(found[key]).timestamp()
    return found


@pytest.mark.parametrize("scale", SCALES)
def test_reconciled_history_lists_every_difference(spark, scale, tmp_path):
    folder = data_dir(scale)
    t, empty = Tables(spark, folder), spark.createDataFrame([], RAW_SNAPSHOTS)
    # New ids keep the fetches of both tables apart, so one load can take them all.
    both_pages = t.board_pages.unionByName(t.read("short_pages").withColumn("fetch_id", F.col("fetch_id") + 10**9).withColumn("page_id", F.col("page_id") + 10**9))
    store = hj.Store(str(tmp_path))
    hj.ingest_paged(spark, both_pages, empty, store)
    hj.ingest_flat(spark, t.board_dumps, empty, store)
    loaded = hj.read_history(spark, store.paged_history).unionByName(hj.read_history(spark, store.flat_history)).collect()
    expected = {(r.source, r.source_job_id, r.snapshot_date): comparable(r.payload) for r in loaded}
    judged = {(source, day) for source, _, day in expected}
    stored = {(r.source, r.source_job_id, r.snapshot_date): comparable(r.payload) for r in current_snapshots(spark, folder).collect() if (r.source, r.snapshot_date) in judged}
    want = {}
    for key in expected.keys() | stored.keys():
        a, b = expected.get(key), stored.get(key)
        if a is None or b is None:
            want[key] = ("missing" if b is None else "unexpected", [])
        elif a != b:
            want[key] = ("changed", sorted(k for k in a.keys() | b.keys() if k not in a or k not in b or a[k] != b[k]))
    rows = hu.reconcile_history(spark, folder).collect()
    assert len(rows) == len(want) > 0
    assert {(r.source, r.source_job_id, r.snapshot_date): (r.status, r.changed_fields) for r in rows} == want


def test_reconciling_ignores_the_spelling_of_times(spark, tmp_path):
    record = {"id": "1", "slug": "s", "position": "Engineer", "company": "Cedar", "date": "2024-01-01T10:00:00+02:00", "apply_url": "https://example.com/a",
              "url": "https://example.com/b", "tags": ["python"]}
    dumps = spark.createDataFrame([(1, DAY, dt.datetime(2024, 1, 1), json.dumps([record, record | {"id": "2"}, record | {"id": "3"}]))], BOARD_DUMPS)
    expected = expected_rows([hj.stage_table(spark, hj.ld.flat_batch(dumps), str(tmp_path / "batch"))])
    payload = json.loads(hj.ld.to_raw_rows(dumps).where("source_job_id = '1'").head().payload)
    stored = [("1", DAY, payload | {"date": "2024-01-01T08:00:00Z"}), ("2", DAY, payload | {"guid": "2", "slug": "t", "more": None}), ("4", DAY, payload), ("5", DAY + ONE, payload)]
    current = spark.createDataFrame([("tidelist", key, day, json.dumps(p)) for key, day, p in stored], "source string, source_job_id string, snapshot_date date, payload string")
    assert sorted((r.source_job_id, r.status, r.changed_fields) for r in reconcile(expected, current).collect()) == [
        ("2", "changed", ["more", "slug"]), ("3", "missing", []), ("4", "unexpected", [])]


@pytest.mark.parametrize("scale", SCALES)
def test_merged_backfill_gives_the_demand_of_both_archives(spark, scale):
    folder = data_dir(scale)
    t = Tables(spark, folder)

    def demand(flat) -> dict:
        return {tuple(r[:3]): r.job_count for r in demand_from_histories(t.paged_snapshots, flat, t.tech_keywords).collect()}

    before, after = demand(t.flat_snapshots), demand(t.flat_snapshots.unionByName(t.read("flat_backfill")))
    got = {tuple(r[:3]): (r.job_count, r.previous_count) for r in hu.merge_backfill(spark, folder).collect()}
    assert got == {key: (after.get(key, 0), before.get(key, 0)) for key in before.keys() | after.keys()}
    assert before != after


def test_merging_an_archive_again_changes_nothing(spark, tmp_path):
    def raw(*rows):
        return spark.createDataFrame([(i, "tidelist", key, DAY + day * ONE, dt.datetime(2024, 1, at), None, text) for i, key, day, at, text in rows], RAW_SNAPSHOTS)

    base = raw((1, "a", 0, 5, "old"), (9, "b", 0, 5, "kept"), (3, "c", 0, 6, "kept"), (4, "d", 1, 5, "other day"))
    archive = raw((2, "a", 0, 5, "new"), (8, "b", 0, 5, "lost"), (7, "c", 0, 5, "lost"), (5, "e", 0, 1, "earlier"), (6, "e", 0, 2, "new"))
    store, want = hj.Store(str(tmp_path)), [("a", "new"), ("b", "kept"), ("c", "kept"), ("d", "other day"), ("e", "new")]
    for _ in range(2):
        assert [r.snapshot_date for r in hu.merge_archive(spark, archive, base, store).collect()] == [DAY]
        assert sorted((r.source_job_id, r.payload) for r in hj.history_view(spark, base, store.flat_history).collect()) == want
        assert [(r.inserted, r.updated) for r in hj.read_log(spark, store.flat_stats).collect()] == [(1, 1)]


@pytest.mark.parametrize("scale", SCALES)
def test_time_to_fill_follows_the_estimate(spark, scale):
    folder = data_dir(scale)
    credits, days, techs = credited(folder), defaultdict(set), defaultdict(set)
    for r in current_snapshots(spark, folder).collect():
        days[r.source, r.source_job_id].add(r.snapshot_date)
        for tag in tags_of(json.loads(r.payload)):
            techs[r.source, r.source_job_id] |= credits.get(tag, set())
    first = {s: min(min(d) for (source, _), d in days.items() if source == s) for s, _ in days}
    last = {s: max(max(d) for (source, _), d in days.items() if source == s) for s, _ in days}
    open_for = defaultdict(list)
    for key, listed in days.items():
        if min(listed) > first[key[0]]:
            for tech in techs[key]:
                open_for[tech].append(((max(listed) - min(listed)).days + 1, max(listed) < last[key[0]]))
    want = {}
    for tech, found in open_for.items():
        share, median = 1.0, None
        for u in sorted({n for n, _ in found}):
            share *= 1 - sum(n == u and closed for n, closed in found) / sum(n >= u for n, _ in found)
            median = u if median is None and share <= 0.5 + 1e-9 else median
        want[tech] = (len(found), sum(closed for _, closed in found), median)
    assert {(r.technology, r.tech_group): tuple(r[2:]) for r in aq.time_to_fill(spark, folder).collect()} == want


def test_open_postings_count_for_their_days_so_far(spark):
    # Posting 0 marks the first day; 1 closes after 2 days, 2 after 4, and 3 is still open after 3.
    spans = {"0": (0, 0), "1": (1, 2), "2": (1, 4), "3": (7, 9)}
    listed = spark.createDataFrame([("s", key, DAY + day * ONE) for key, span in spans.items() for day in span], "source string, source_job_id string, snapshot_date date")
    credits = spark.createDataFrame([("s", key, "Python", "language") for key in spans] + [("s", "3", "Rust", "language")], "source string, source_job_id string, technology string, tech_group string")
    assert sorted(map(tuple, time_to_fill(listed, credits).collect())) == [("Python", "language", 3, 2, 4), ("Rust", "language", 1, 0, None)]


def words(text: str) -> str:
    return " " + " ".join(re.findall(r"[^\W_]+", re.sub("<[^>]*>", " ", text))).lower() + " "


@pytest.mark.parametrize("scale", SCALES)
def test_untagged_demand_counts_postings_that_only_name_a_technology(spark, scale):
    folder = data_dir(scale)
    credits, tagged, named = credited(folder), defaultdict(set), defaultdict(set)
    keywords = [(k.technology, k.tech_group, words(k.keyword)) for k in Tables(spark, folder).tech_keywords.collect() if words(k.keyword).strip()]
    for r in current_snapshots(spark, folder).collect():
        payload = json.loads(r.payload)
        for tag in tags_of(payload):
            for tech in credits.get(tag, ()):
                tagged[r.snapshot_date, *tech].add(r.source_job_id)
        paged = "company_name" in payload
        texts = [words(str(payload[k])) for k in (("title", "description_html") if paged else ("position", "description")) if payload.get(k) is not None]
        for technology, group, phrase in keywords:
            if any(phrase in text for text in texts):
                named[r.snapshot_date, technology, group].add(r.source_job_id)
    want = {key: (len(tagged[key]), len(named[key] - tagged[key])) for key in set(tagged) | set(named)}
    assert {tuple(r[:3]): (r.tagged, r.text_only) for r in aq.untagged_demand(spark, folder).collect()} == want


def test_texts_name_technologies_by_whole_words(spark):
    texts = spark.createDataFrame([("1", "HTML and <b>Deep</b>_NETS"), ("2", "<ml>"), ("3", "m l, deep"), ("4", ""), ("5", "use ML")], "digest string, text string")
    dictionary = spark.createDataFrame([("Learning", "ML", "x"), ("Nets", "Deep-Nets", "x"), ("None", "_%", "x")], TECH_KEYWORDS)
    assert sorted((r.digest, r.technology) for r in named_technologies(texts, dictionary).collect()) == [("1", "Nets"), ("5", "Learning")]
    assert named_technologies(texts, dictionary.where("technology = 'None'")).count() == 0
