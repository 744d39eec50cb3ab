"""Shared fixtures: one local Spark session and a DuckDB comparison over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import re
import tempfile
from functools import lru_cache

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from skillpulse.plans.demand_reports_sql import TAGS
from skillpulse.session import RECOMMENDED_CONF

TABLES = ["board_pages", "board_dumps", "paged_snapshots", "flat_snapshots", "tech_keywords",
          "feed_sources"]


def data_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="skillpulse-tests-")
    builder = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.checkpoint.dir", checkpoints)
               .config("spark.driver.memory", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@lru_cache
def tag_credits(folder: str) -> pa.Table:
    """Each distinct tag with the dictionary rows whose keyword it contains, or 'other' without one."""
    con = duck(folder, credits=False)
    tags = [r[0] for r in con.execute("WITH " + TAGS + " SELECT DISTINCT category FROM tags").fetchall()]
    rows = []
    keywords = con.execute("SELECT technology, keyword, tech_group FROM tech_keywords").fetchall()
    for tag in tags:
        # In a keyword, _ stands for any one character.
        hits = [(tag, *k) for k in keywords if re.search(re.escape(k[1].lower()).replace("_", "."), tag.lower(), re.DOTALL)]
        rows += hits or [(tag, "other", None, "other")]
    return pa.table([pa.array(column, pa.string()) for column in zip(*rows)], names=["category", "technology", "keyword", "tech_group"])


def duck(folder: str, credits: bool = True) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    if credits:
        con.register("tag_credits", tag_credits(folder))
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def normalized_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, normalized_rows([tuple(r) for r in df.collect()])


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, normalized_rows(cur.fetchall())


def assert_same(df, folder: str, sql: str):
    """The Spark result and the reference SQL give the same columns and the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(folder, sql)
    assert s_cols == d_cols
    assert len(s_rows) == len(d_rows)
    assert s_rows == d_rows
