"""Technologies that postings name in their texts, compared with those in their tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpulse.functions.json import payload_struct
from skillpulse.operators.demand import DEMAND_KEY
from skillpulse.operators.history import HISTORY_KEY, RAW_ORDER, latest_rows
from skillpulse.schemas import OTHER


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; everything else separates, markup tags included."""
    plain = F.regexp_replace(text, "<[^>]*>", " ")
    return F.transform(F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def _phrases(found: Column, size: int) -> Column:
    """All phrases of ``size`` neighbouring words, joined by spaces."""
    if size == 1:
        return found
    starts = F.when(F.size(found) >= size, F.sequence(F.lit(1), F.size(found) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.array_join(F.slice(found, at, size), " "))


def named_technologies(texts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(digest, technology, tech_group) for each text that holds all words of a keyword side by side.

    ``texts`` has a ``digest`` and a ``text``. Each text gives its phrases of the lengths that
    keywords have, which an equi-join looks up, so the work does not grow with the dictionary.
    """
    keywords = dictionary.select("technology", "tech_group", words(F.col("keyword")).alias("_words")).where(F.size("_words") > 0)
    # As many rows as there are different keyword lengths.
    sizes = sorted(r[0] for r in keywords.select(F.size("_words")).distinct().collect())
    if not sizes:
        return texts.select("digest", *(F.lit("").alias(c) for c in ("technology", "tech_group"))).where(F.lit(False))
    split = texts.select("digest", words(F.col("text")).alias("_words"))
    phrases = split.select("digest", F.explode(F.array_distinct(F.concat(*(_phrases(F.col("_words"), n) for n in sizes)))).alias("_phrase"))
    wanted = keywords.select("technology", "tech_group", F.array_join("_words", " ").alias("_phrase"))
    return phrases.join(wanted, "_phrase").select("digest", "technology", "tech_group").distinct()


def with_texts(raw: DataFrame, title: str, description: str) -> DataFrame:
    """Raw history rows without payload, with ``texts``: the payload's title and description."""
    parsed = raw.select(*HISTORY_KEY, *RAW_ORDER, payload_struct(F.col("payload"), [title, description], []).alias("p"))
    return parsed.select(*HISTORY_KEY, *RAW_ORDER, F.array(f"p.{title}", f"p.{description}").alias("texts"))


def text_mentions(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(snapshot_date, technology, tech_group, source_job_id) for technologies that current rows name.

    Texts hardly change from day to day, so each different text is searched once. The current row
    per posting and day is chosen with digests in place of texts.
    """
    digests = F.transform("texts", lambda text: F.sha2(text, 256))
    current = latest_rows(rows.select(*HISTORY_KEY, *RAW_ORDER, digests.alias("digests")), HISTORY_KEY, RAW_ORDER)
    texts = rows.select(F.explode("texts").alias("text")).where("text IS NOT NULL")
    texts = texts.select(F.sha2("text", 256).alias("digest"), "text").dropDuplicates(["digest"])
    listed = current.select("snapshot_date", "source_job_id", F.explode("digests").alias("digest"))
    return listed.join(named_technologies(texts, dictionary), "digest").select(*DEMAND_KEY, "source_job_id").distinct()


def untagged_demand(tagged: DataFrame, named: DataFrame) -> DataFrame:
    """Per day and technology: postings whose tags mention it, and those where only a text does.

    Both inputs hold (snapshot_date, technology, tech_group, source_job_id); ``other`` is left out.
    """
    both = tagged.where(F.col("technology") != OTHER).select(*DEMAND_KEY, "source_job_id", F.lit(True).alias("by_tag")).unionByName(
        named.select(*DEMAND_KEY, "source_job_id", F.lit(False).alias("by_tag")))
    postings = both.groupBy(*DEMAND_KEY, "source_job_id").agg(F.max("by_tag").alias("by_tag"))
    return postings.groupBy(*DEMAND_KEY).agg(F.count_if("by_tag").alias("tagged"), F.count_if(~F.col("by_tag")).alias("text_only"))
