"""What the dictionary misses, double-counts or never uses, and how tags are spelled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillpulse.functions.text import tag_normal_form
from skillpulse.operators.demand import tech_demand
from skillpulse.operators.matching import all_mentions
from skillpulse.schemas import OTHER


def unmatched_tag_frequency(unmatched: DataFrame) -> DataFrame:
    """Per unmatched tag: distinct postings, distinct days, first and last day; most carried first."""
    out = unmatched.groupBy("category").agg(
        F.count_distinct("source_job_id").alias("postings"),
        F.count_distinct("snapshot_date").alias("days"),
        F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen"))
    return out.orderBy(F.col("postings").desc(), F.col("category"))


def keyword_overlaps(matched: DataFrame) -> DataFrame:
    """Tags credited to two or more technologies, with the technologies and postings carrying them.

    Technologies per tag are collected after a distinct, so each list is bounded by the
    dictionary, not by the data.
    """
    techs = matched.select("category", "technology").distinct().groupBy("category").agg(
        F.array_sort(F.collect_list("technology")).alias("technologies"))
    techs = techs.where(F.size("technologies") >= 2)
    postings = matched.groupBy("category").agg(F.count_distinct("source_job_id").alias("postings"))
    return techs.join(postings, "category").select(
        "category", "technologies", F.size("technologies").cast("int").alias("n_technologies"), "postings")


def unused_keywords(matched: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Dictionary rows whose keyword matched no tag anywhere."""
    used = matched.select("technology", "keyword", "tech_group").distinct()
    return dictionary.join(used, ["technology", "keyword", "tech_group"], "left_anti").select(
        "technology", "keyword", "tech_group")


def tag_variants(tags: DataFrame) -> DataFrame:
    """Tags sharing a normal form (case, -, _ and spacing ignored), with the postings carrying any."""
    normal = tags.select("category", "source_job_id", tag_normal_form(F.col("category")).alias("normal_form"))
    normal = normal.where(F.col("normal_form") != "")
    variants = normal.select("normal_form", "category").distinct().groupBy("normal_form").agg(
        F.array_sort(F.collect_list("category")).alias("variants"))
    variants = variants.where(F.size("variants") >= 2)
    postings = normal.groupBy("normal_form").agg(F.count_distinct("source_job_id").alias("postings"))
    return variants.join(postings, "normal_form").select("normal_form", "variants", "postings")


def tech_cooccurrence(mentions: DataFrame) -> DataFrame:
    """Postings credited to both technologies of a pair on the same day, for every pair that occurs.

    The self-join is keyed on (snapshot_date, source_job_id): a posting pairs only its own
    technologies, at most the dictionary's size squared, never other postings.
    """
    techs = mentions.where(F.col("technology") != OTHER).select(
        "snapshot_date", "source_job_id", "technology").distinct()
    a = techs.alias("a")
    b = techs.alias("b")
    pairs = a.join(b, (F.col("a.snapshot_date") == F.col("b.snapshot_date"))
                   & (F.col("a.source_job_id") == F.col("b.source_job_id"))
                   & (F.col("a.technology") < F.col("b.technology")))
    return pairs.groupBy(F.col("a.snapshot_date").alias("snapshot_date"),
                         F.col("a.technology").alias("tech_a"), F.col("b.technology").alias("tech_b")) \
        .agg(F.count_distinct(F.col("a.source_job_id")).alias("job_count"))


def heavy_hitter_tags(tags: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` tags carried by the most distinct postings over the whole history.

    Counts are exact: a two-phase distinct count pre-aggregates (tag, posting) pairs
    before the per-tag total, so a hot tag never gathers its raw rows in one task; the
    top ``n`` is taken without a full sort.
    """
    counts = tags.groupBy("category").agg(F.count_distinct("source_job_id").alias("postings"))
    order = [F.col("postings").desc(), F.col("category")]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "category", "postings")


def dictionary_change_impact(tags: DataFrame, dictionary: DataFrame, revised: DataFrame) -> DataFrame:
    """Daily demand under the present and a revised dictionary, side by side; absent counts are 0."""
    key = ["snapshot_date", "technology", "tech_group"]
    before = tech_demand(all_mentions(tags, dictionary))
    after = tech_demand(all_mentions(tags, revised)).withColumnRenamed("job_count", "revised_count")
    both = before.join(after, key, "full").fillna(0, ["job_count", "revised_count"])
    return both.select(*key, "job_count", "revised_count", (F.col("revised_count") - F.col("job_count")).alias("change"))
