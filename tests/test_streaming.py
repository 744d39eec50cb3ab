"""Streaming jobs end where the batch jobs end, whatever the micro-batch boundaries."""

from __future__ import annotations

import json
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from skillpulse.plans import feed_jobs as fj
from skillpulse.plans import history_queries as hq
from skillpulse.plans import stream_queries as sq
from skillpulse.plans.inputs import Tables
from skillpulse.streaming import feed_stream as fs
from skillpulse.streaming.fetch_tracking import assemble_facts
from tests.conftest import data_dir

SCALE = "sf0.001"


def _land_in_parts(spark, folder, parts=3):
    """Re-land the tables as several files, rows split in landing order, in a scratch folder."""
    landing = tempfile.mkdtemp(prefix="landing-")
    t = Tables(spark, folder)
    for name, df in (("board_pages", t.board_pages), ("board_dumps", t.board_dumps)):
        rows = df.toPandas().sort_values(["landed_at", df.columns[0]]).reset_index(drop=True)
        rows["landed_at"] = pd.to_datetime(rows["landed_at"]).dt.tz_localize("UTC").astype("datetime64[us, UTC]")
        schema = pa.Schema.from_pandas(rows, preserve_index=False)
        size = -(-len(rows) // parts)
        for i in range(parts):
            chunk = rows.iloc[i * size:(i + 1) * size]
            path = os.path.join(landing, f"{name}-part{i}.parquet")
            pq.write_table(pa.Table.from_pandas(chunk, schema=schema, preserve_index=False), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return landing


def _keyed(rows):
    return {(r.source, r.source_job_id, r.snapshot_date): json.loads(r.payload) for r in rows}


def test_stream_ingest_equals_batch_ingest_in_any_batches(spark):
    folder = data_dir(SCALE)
    batch = _keyed(hq.ingest_paged_feed(spark, folder).collect() + hq.ingest_flat_feed(spark, folder).collect())
    whole = _keyed(sq.stream_ingest_feeds(spark, folder).collect())
    assert whole == batch
    landing = _land_in_parts(spark, folder)
    store = fs.StreamStore(tempfile.mkdtemp(prefix="stream-"))
    sq.ingest_with_stream(spark, landing, folder, store, max_files=1, stop_after_batches=1)
    sq.ingest_with_stream(spark, landing, folder, store, max_files=1)
    assert _keyed(sq.histories_after(spark, folder, store).collect()) == batch
    again = fs.StreamStore(store.root)
    sq.ingest_with_stream(spark, landing, folder, again, max_files=1)
    assert _keyed(sq.histories_after(spark, folder, again).collect()) == batch


def test_stream_demand_equals_rebuild(spark):
    folder = data_dir(SCALE)
    streamed = {tuple(r) for r in sq.stream_tech_demand(spark, folder).collect()}
    store = fs.StreamStore(tempfile.mkdtemp(prefix="demand-"))
    t = Tables(spark, folder)
    from skillpulse.plans import history_jobs as hj
    hj.ingest_paged(spark, t.board_pages, t.paged_snapshots, store)
    hj.ingest_flat(spark, t.board_dumps, t.flat_snapshots, store)
    rebuilt = {tuple(r) for r in hj.rebuild_from_store(spark, store, t.paged_snapshots, t.flat_snapshots,
                                                       t.tech_keywords).collect()}
    assert streamed == rebuilt


def test_stream_quarantine_and_fetches_equal_batch(spark):
    folder = data_dir(SCALE)
    batch = sorted(tuple(r) for r in hq.rejected_records(spark, folder).collect())
    assert sorted(tuple(r) for r in sq.stream_rejected_records(spark, folder).collect()) == batch
    fetches = sorted(tuple(r) for r in fj.assemble_pages(spark, folder).collect())
    assert sorted(tuple(r) for r in sq.stream_fetch_completeness(spark, folder).collect()) == fetches


def test_fetch_fold_handles_repeats_gaps_and_broken_pages():
    # (offset, landed micros, page_id, is_json, n_jobs, totalCount)
    pages = [(0, 1, 1, True, 100, 250), (0, 2, 2, True, 100, 250), (100, 3, 3, True, 100, 999),
             (200, 4, 4, False, 0, None)]
    assert assemble_facts(pages) == (250, 200, 2, True, False)
    assert assemble_facts([(100, 1, 1, True, 5, 5)]) == (None, 0, 0, False, False)
    assert assemble_facts([(0, 1, 1, True, 0, 3)]) == (3, 0, 0, False, False)
    assert assemble_facts([(0, 1, 1, True, 3, 3), (3, 1, 2, True, 0, 3)]) == (3, 3, 1, False, True)
