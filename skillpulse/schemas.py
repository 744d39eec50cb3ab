"""Schemas of the stored tables and the constants the feeds share."""

from __future__ import annotations

from pyspark.sql import types as T

# Feed keys as they appear in the snapshot histories and the source registry.
PAGED_SOURCE = "summitboard"
FLAT_SOURCE = "tidelist"

# Label given to tags that no dictionary keyword matches.
OTHER = "other"

BOARD_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("page_offset", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

BOARD_DUMPS = T.StructType([
    T.StructField("dump_id", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

RAW_SNAPSHOTS = T.StructType([
    T.StructField("raw_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("source_job_id", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("payload", T.StringType()),
])

TECH_KEYWORDS = T.StructType([
    T.StructField("technology", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("tech_group", T.StringType()),
])

FEED_SOURCES = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("homepage", T.StringType()),
    T.StructField("attribution_required", T.BooleanType()),
])

TABLE_SCHEMAS = {
    "board_pages": BOARD_PAGES,
    "board_dumps": BOARD_DUMPS,
    "paged_snapshots": RAW_SNAPSHOTS,
    "flat_snapshots": RAW_SNAPSHOTS,
    "tech_keywords": TECH_KEYWORDS,
    "feed_sources": FEED_SOURCES,
}

# Demand table: one row per (snapshot_date, technology, tech_group).
DEMAND = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("technology", T.StringType()),
    T.StructField("tech_group", T.StringType()),
    T.StructField("job_count", T.LongType()),
])

# Stored history: the current row per (source_job_id, snapshot_date) of one feed.
HISTORY_COLUMNS = ["source", "source_job_id", "snapshot_date", "payload", "run_id", "loaded_at"]
HISTORY = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("source_job_id", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("snapshot_date", T.DateType()),
])
