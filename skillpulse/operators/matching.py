"""Matching tags against the technology dictionary.

A tag is credited to every dictionary row whose keyword it contains, ignoring case
(``ILIKE '%keyword%'``: ``_`` stands for one character and ``%`` for any run). A tag that
matches no row is credited to technology and group ``other``.

Each distinct tag is matched once and the result is joined back to the tag rows. Keywords are
filed under the rarest three neighbouring characters they have, and a tag is looked up by each of
its own. So the work grows with the characters of distinct tags and with the matches, not with
tags times keywords, and one method serves a dictionary of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillpulse.functions.text import is_pattern_keyword, keyword_hit
from skillpulse.schemas import OTHER

DICT_COLUMNS = ["technology", "keyword", "tech_group"]
#: Keywords are found by so many neighbouring characters.
INDEX_RUN = 3


def prepared_dictionary(dictionary: DataFrame) -> DataFrame:
    """Dictionary rows with the lower-cased keyword and its ILIKE pattern."""
    return dictionary.select(
        *DICT_COLUMNS,
        F.lower("keyword").alias("_kw_lower"),
        # A backslash is plain text in a keyword, but an escape in a pattern.
        F.concat(F.lit("%"), F.replace("keyword", F.lit("\\"), F.lit("\\\\")), F.lit("%")).alias("_kw_pattern"),
        is_pattern_keyword(F.col("keyword")).alias("_kw_is_pattern"))


def _runs(text: Column, size: int) -> Column:
    """All runs of ``size`` neighbouring characters; none if the text is shorter."""
    starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.substring(text, at, size))


def keyword_index(dictionary: DataFrame) -> DataFrame:
    """Dictionary rows filed under ``_run``: characters that every tag with the keyword has.

    It is the rarest run of three characters, or all characters of a shorter keyword. Of a keyword
    with wildcards only the longest part between them counts; of wildcards alone, the empty text.
    """
    longest = F.aggregate(F.split("_kw_lower", "[%_]+"), F.lit(""), lambda best, part: F.when(F.length(part) > F.length(best), part).otherwise(best))
    kw = prepared_dictionary(dictionary).where("_kw_lower IS NOT NULL").withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", longest)
    runs = kw.withColumn("_run", F.explode(F.when(F.length("_part") < INDEX_RUN, F.array("_part")).otherwise(F.array_distinct(_runs(F.col("_part"), INDEX_RUN)))))
    counted = runs.withColumn("_uses", F.count("*").over(Window.partitionBy("_run")))
    place = F.row_number().over(Window.partitionBy("_row").orderBy("_uses", "_run"))
    return counted.withColumn("_place", place).where("_place = 1").drop("_row", "_part", "_uses", "_place")


def _credit_distinct_tags(tags: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(category, dictionary row) for every distinct tag and each keyword it contains."""
    distinct = tags.select("category").distinct().withColumn("_tag_lower", F.lower("category"))
    runs = F.array_distinct(F.concat(F.array(F.lit("")), *(_runs(F.col("_tag_lower"), size) for size in range(1, INDEX_RUN + 1))))
    found = distinct.select("category", "_tag_lower", F.explode(runs).alias("_run")).join(keyword_index(dictionary), "_run")
    hit = keyword_hit(F.col("category"), F.col("_tag_lower"), F.col("_kw_lower"), F.col("_kw_pattern"), F.col("_kw_is_pattern"))
    return found.where(hit).select("category", *DICT_COLUMNS)


def credit_tags(tags: DataFrame, dictionary: DataFrame, keep_unmatched: bool) -> DataFrame:
    """Tag rows with the dictionary rows they match.

    With ``keep_unmatched`` a tag without any match is kept once with NULL dictionary
    columns (a left join), else it is dropped (an inner join).
    """
    credited = _credit_distinct_tags(tags, dictionary)
    return tags.join(credited, "category", "left" if keep_unmatched else "inner").select(*tags.columns, *DICT_COLUMNS)


def match_keywords(tags: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per (tag row, dictionary row) where the tag contains the keyword."""
    return credit_tags(tags, dictionary, keep_unmatched=False).select(
        "snapshot_date", "source_job_id", "category", *DICT_COLUMNS)


def unmatched_tags(tags: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Tag rows containing no keyword, labelled technology and group ``other``."""
    missed = tags.join(_credit_distinct_tags(tags, dictionary).select("category").distinct(), "category", "left_anti")
    return missed.select("snapshot_date", "source_job_id", "category",
                         F.lit(OTHER).alias("technology"), F.lit(OTHER).alias("tech_group"))


def all_mentions(tags: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Matched and unmatched tags as (snapshot_date, technology, tech_group, source_job_id).

    One left join replaces the union of the matched and the unmatched rows: a tag with no
    match comes out once with NULL dictionary columns and becomes ``other``.
    """
    credited = credit_tags(tags, dictionary, keep_unmatched=True)
    return credited.select(
        "snapshot_date",
        F.coalesce("technology", F.lit(OTHER)).alias("technology"),
        F.when(F.col("technology").isNull(), F.lit(OTHER)).otherwise(F.col("tech_group")).alias("tech_group"),
        "source_job_id")
