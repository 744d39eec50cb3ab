"""The dimensional model and the encrypted backup, on the small tables."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from skillpulse.plans import history_backup as hb
from skillpulse.plans import posting_marts as pm
from skillpulse.plans.history_queries import current_snapshots
from skillpulse.plans.inputs import Tables
from tests.conftest import data_dir, tag_credits

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_marts_hold_every_posting_day_with_its_own_technologies(spark, scale):
    folder = data_dir(scale)
    credits = {}
    for row in tag_credits(folder).to_pylist():
        credits.setdefault(row["category"], set()).add(row["technology"])
    names = {r.source: r.name for r in Tables(spark, folder).feed_sources.collect()}
    want = {}
    for r in current_snapshots(spark, folder).collect():
        payload = json.loads(r.payload)
        tags = payload.get("categories" if "company_name" in payload else "tags")
        tags = [str(tag).strip(" ") for tag in tags if tag is not None] if isinstance(tags, list) else []
        found = set().union(*(credits[tag] for tag in tags if tag))
        want[r.source, r.source_job_id, r.snapshot_date] = (names.get(r.source), payload.get("company_name", payload.get("company")), sorted(found, key=str.encode))
    rows = pm.build_dimensional_marts(spark, folder).collect()
    assert len(rows) == len(want)
    assert {(r.source, r.source_job_id, r.snapshot_date): (r.source_name, r.company_name, r.technologies) for r in rows} == want


def test_a_key_without_member_fails(spark):
    rows = spark.createDataFrame([("a",), (None,)], "company_key string")
    with pytest.raises(Exception, match="no member for company_key a"):
        pm._with_member(rows, rows.where("false"), "company_key").count()


@pytest.mark.parametrize("scale", SCALES)
def test_backup_gives_back_every_row(spark, scale):
    folder = data_dir(scale)
    got = hb.backup_and_restore(spark, folder)
    for name in hb.HISTORIES:
        rows, original = got.where(F.col("table_name") == name).drop("table_name"), Tables(spark, folder).read(name)
        assert rows.columns == original.columns
        assert sorted(map(repr, rows.collect())) == sorted(map(repr, original.collect()))


def test_backup_needs_its_key_and_notices_changes(spark):
    raw = Tables(spark, data_dir("odd")).flat_snapshots
    path = tempfile.mkdtemp() + "/backup"
    hb.write_backup(raw, path, b"k" * 32)
    with pytest.raises(Exception, match="AES"):
        hb.read_backup(spark, path, b"x" * 32).collect()
    restored = hb.read_backup(spark, path, b"k" * 32)
    assert "6b6b6b" not in restored._jdf.queryExecution().toString().lower()
    hb.check_equal(raw, restored)
    with pytest.raises(hb.BackupError):
        hb.check_equal(raw, restored.withColumn("payload", F.concat("payload", F.lit(" "))))
    with pytest.raises(hb.BackupError):
        hb.check_equal(raw, restored.unionByName(restored.limit(1)))
