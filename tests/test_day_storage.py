"""Stored days that become empty, and landed bodies longer than one variant can hold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skillpulse.plans.history_jobs import read_demand
from skillpulse.sources import feeds
from skillpulse.sources import history_store as hs

FIRST, SECOND = dt.date(2025, 9, 1), dt.date(2025, 9, 2)


def test_a_day_without_new_rows_replaces_its_old_rows(spark, tmp_path):
    path = str(tmp_path / "demand")
    demand = spark.createDataFrame(
        [(FIRST, "Python", "languages", 1), (SECOND, "Python", "languages", 2)],
        "snapshot_date date, technology string, tech_group string, job_count bigint")
    hs.write_table(demand, path)
    hs.overwrite_days(demand.where("false"), path, demand.where("job_count = 1"))
    assert [tuple(r) for r in read_demand(spark, path).collect()] == [(SECOND, "Python", "languages", 2)]
    assert {r.snapshot_date for r in hs.stored_days(spark, path).collect()} == {FIRST, SECOND}


def test_a_body_above_128_mib_gives_all_its_records(spark):
    record = """concat('{"id":"7","description":"', repeat('x', 4000), '"},')"""
    dump = spark.range(1).select(
        F.col("id").alias("dump_id"), F.lit(FIRST).alias("snapshot_date"), F.current_timestamp().alias("landed_at"),
        F.expr(f"""concat('[', repeat({record}, 35000), '{{"id":"8"}}]')""").alias("body"))
    assert dump.select(F.length("body")).first()[0] > 128 << 20
    assert feeds.flat_elements(dump, records_only=True).count() == 35001
