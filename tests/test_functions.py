"""Column helpers on small rows built here, odd values included; all values are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillpulse.functions import dates, json as js, numbers, text
from skillpulse.functions.dates import from_iso
from skillpulse.functions.numbers import text_to_double
from skillpulse.operators.matching import all_mentions


def test_json_helpers(spark):
    rows = [('{"a": "x", "n": 1.50, "c": ["p", 2, null], "s": "[1, 2]"}',), ('{"a": null}',), ("{}",)]
    df = spark.createDataFrame(rows, "payload string")
    got = df.select(js.json_text("payload", "a").alias("a"), js.json_text("payload", "n").alias("n"),
                    js.json_string_array("payload", "c").alias("c"),
                    js.json_string_array("payload", "s").alias("s")).collect()
    assert [tuple(r) for r in got] == [("x", "1.5", ["p", "2", None], []), (None, None, [], []),
                                       (None, None, [], [])]


def test_json_kinds(spark):
    rows = [('{"v": "t"}',), ('{"v": 3}',), ('{"v": 2.5}',), ('{"v": null}',), ("{}",), ('{"v": [1]}',),
            ('{"v": {"k": 1}}',), ('{"v": true}',)]
    df = spark.createDataFrame(rows, "j string").select(js.field(F.try_parse_json("j"), "v").alias("v"))
    kinds = [r[0] for r in df.select(js.json_kind(F.col("v"))).collect()]
    assert kinds == ["string", "number", "number", "null", None, "array", "object", "boolean"]


def test_lists_and_numbers(spark):
    df = spark.createDataFrame([([1, -3],), (None,)], "tz array<int>")
    assert [r[0] for r in df.select(js.list_or_empty(F.col("tz"), T.DoubleType())).collect()] == [[1.0, -3.0], []]
    nums = spark.createDataFrame([(1, 8), (0, 0), (5, 40), (0, 3)], "p long, t long")
    assert [r[0] for r in nums.select(numbers.percent(F.col("p"), F.col("t"))).collect()] == [12, 0, 12, 0]
    vals = spark.createDataFrame([("80",), ("x",), (None,)], "s string")
    number = numbers.to_numeric(F.col("s")).cast("double")
    assert [r[0] for r in vals.where("s IS NULL OR s = '80'").select(number).collect()] == [80.0, None]
    with pytest.raises(Exception, match="not a number: x"):
        vals.select(number).collect()
    z = spark.createDataFrame([(0.0,), (5.0,)], "v double")
    assert [r[0] for r in z.select(numbers.zero_to_null(F.col("v"))).collect()] == [None, 5.0]


def test_dates_and_text(spark):
    df = spark.createDataFrame([("2024-01-01T10:00:00+02:00",), ("yesterday",), ("2024-01-01",), (None,)], "s string")
    got = [r[0] for r in df.select(dates.from_iso(F.col("s")).cast("string")).collect()]
    assert got == ["2024-01-01 08:00:00", None, "2024-01-01 00:00:00", None]
    tags = spark.createDataFrame([("  Go \t",), ("Data_Science",), ("ml--ops",)], "t string")
    assert [r[0] for r in tags.select(text.clean_tag(F.col("t"))).collect()] == ["Go \t", "Data_Science", "ml--ops"]
    assert [r[0] for r in tags.select(text.tag_normal_form(F.col("t"))).collect()] == ["go", "data science", "ml ops"]
    days = spark.createDataFrame([("2025-12-31",), ("2025-12-28",)], "d string").select(F.col("d").cast("date"))
    assert [str(r[0]) for r in days.select(dates.iso_week_start(F.col("d"))).collect()] == ["2025-12-29", "2025-12-22"]


def test_keyword_patterns(spark):
    from skillpulse.operators.matching import match_keywords
    tags = spark.createDataFrame([("a", "ML_Ops-Lead"), ("b", "mlxops"), ("c", "HTML"), ("d", "machine learning")],
                                 "source_job_id string, category string").withColumn(
        "snapshot_date", F.lit("2024-01-01").cast("date"))
    dictionary = spark.createDataFrame([("MLOps", "Ml_Ops", "ml"), ("Machine Learning", "ML", "ml"),
                                        ("Machine Learning", "Machine-Learning", "ml")],
                                       "technology string, keyword string, tech_group string")
    got = sorted((r.source_job_id, r.keyword) for r in match_keywords(tags, dictionary).collect())
    assert got == [("a", "ML"), ("a", "Ml_Ops"), ("b", "ML"), ("b", "Ml_Ops"), ("c", "ML")]


def test_dates_and_numbers_as_feeds_write_them(spark):
    """Offsets without seconds and a small z are dates; type suffixes are no numbers."""
    rows = spark.createDataFrame([("2025-09-01T00:00+05:30", "50f"), ("2025-09-01T10:00:00z", " 1.5e3 ")], "day string, pay string")
    got = rows.select(from_iso(F.col("day")).cast("string"), text_to_double(F.col("pay"))).collect()
    assert [tuple(r) for r in got] == [("2025-08-31 18:30:00", None), ("2025-09-01 10:00:00", 1500.0)]


def test_keywords_match_in_a_dictionary_of_any_size(spark):
    """A quarter of a million made-up keywords, wildcards included, next to three that match."""
    extra = spark.range(250_000).selectExpr("concat('tool', id) AS technology", "concat('unused', id) AS keyword", "'none' AS tech_group")
    own = spark.createDataFrame([("Sparx", "SPAR", "data"), ("Any", "____________", "data"), ("Dot", "a_b", "data")], extra.schema)
    tags = spark.createDataFrame([("d", "1", "big spark"), ("d", "2", "a-b"), ("d", "3", "zz"), ("d", "4", "twelve chars")], "snapshot_date string, source_job_id string, category string")
    got = {(r.source_job_id, r.technology) for r in all_mentions(tags, own.union(extra)).collect()}
    assert got == {("1", "Sparx"), ("2", "Dot"), ("3", "other"), ("4", "Any")}
