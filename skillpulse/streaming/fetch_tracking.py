"""Tracking paged-feed fetch completeness as pages land, with per-fetch streaming state.

Each page is reduced in Spark to a few facts (offset, landing time, page id, whether the
body is JSON, its record count and announced total). ``applyInPandasWithState`` keeps
those facts per fetch across micro-batches and re-derives the fetch's assembly whenever a
page of it lands, so the result does not depend on the order or batching of its pages.
The state per fetch is one small row per page, never a page body.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from skillpulse.sources.feeds import parsed_pages

FACTS = ["page_offset", "landed_us", "page_id", "is_json", "n_jobs", "total_count"]

STATE = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    *[T.StructField(f, T.ArrayType(T.BooleanType() if f == "is_json" else T.LongType())) for f in FACTS],
])

COMPLETENESS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("expected", T.LongType()),
    T.StructField("received", T.LongType()),
    T.StructField("pages", T.IntegerType()),
    T.StructField("broken", T.BooleanType()),
    T.StructField("complete", T.BooleanType()),
])


def assemble_facts(pages: list[tuple]) -> tuple:
    """(expected, received, pages, broken, complete) from page facts, as assemble_pages defines them."""
    ordered = sorted(pages, key=lambda p: (p[0], -p[1], -p[2]))
    expected, nxt, received, taken, broken, last = None, 0, 0, 0, False, None
    for offset, _, _, is_json, n_jobs, total in ordered:
        if offset == last:
            continue
        last = offset
        if offset < nxt:
            continue
        if offset > nxt:
            break
        if offset == 0 and is_json:
            expected = None if pd.isna(total) else int(total)
        if not is_json:
            broken = True
            break
        if n_jobs == 0:
            break
        received += int(n_jobs)
        taken += 1
        nxt = received
        if expected is None or received >= expected:
            break
    complete = (not broken) and expected is not None and received >= expected
    return expected, received, taken, broken, complete


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    (fetch_id,) = key
    pages, day = [], None
    if state.exists:
        saved = state.get
        day = saved[0]
        pages = list(zip(*saved[1:]))
    for pdf in batches:
        day = day if day is not None else pdf["snapshot_date"].min()
        day = min(day, pdf["snapshot_date"].min())
        pages.extend(pdf[FACTS].itertuples(index=False, name=None))
    columns = [list(col) for col in zip(*pages)]
    state.update((day, *[[None if pd.isna(v) else v for v in col] for col in columns]))
    expected, received, taken, broken, complete = assemble_facts(pages)
    yield pd.DataFrame([{"fetch_id": fetch_id, "snapshot_date": day, "expected": expected,
                         "received": received, "pages": taken, "broken": broken, "complete": complete}])


def fetch_completeness(pages: DataFrame) -> DataFrame:
    """Updated per-fetch completeness rows for a stream of landed pages (output mode update)."""
    facts = parsed_pages(pages).select(
        "fetch_id", "snapshot_date", F.col("page_offset").cast("bigint").alias("page_offset"),
        F.unix_micros("landed_at").alias("landed_us"), "page_id", "is_json",
        F.col("n_jobs").cast("bigint").alias("n_jobs"), "total_count")
    return facts.groupBy("fetch_id").applyInPandasWithState(
        _update, COMPLETENESS, STATE, "update", GroupStateTimeout.NoTimeout)
