"""Find secrets in texts and tell live credentials from widely copied examples.

A credential in a real leak belongs to one owner, or to the few that copied the leak. The
same value under many owners, or in very many repositories of one, is an example from
documentation or a template. So every
candidate's hash is counted over distinct repositories and owners of the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpulse.llm.spans import joined, with_spans
from skillpulse.llm.storage import BROADCAST_KEYS, stored

ASSIGNMENT = r"""(?=[pPsStTaA])((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order in which spans at one place are listed. Runs that are too short never
#: match the second and third pattern; for assignments the value's length is checked after.
PATTERNS = {"assign": ASSIGNMENT, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
MIN_VALUE = 6
#: A value under more owners than this counts as a copied example.
MAX_OWNERS = 3
#: So does a value in more repositories than this, even if they all have one owner.
MAX_REPOSITORIES = 100
#: Values that stand for a secret: one repeated character, or a word for a missing value.
STAND_IN = r"^(?:AKIA)?(.)\1*$|^(?i:example|placeholder|change[_-]?me|redacted|undefined)$"
PLACEHOLDER = "[secret]"

_TEXT_KEY = ["text_hash", "text_bytes"]


def _text_key(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("text_hash"), F.octet_length(text).alias("text_bytes")]


def find_candidates(df: DataFrame, text: str, repository: Column, owner: Column, keep: list[str]) -> DataFrame:
    """One stored row per text with its candidate spans by start, then kind; without the text."""
    base = df.select(*keep, repository.alias("repository"), owner.alias("owner"), F.coalesce(text, F.lit("")).alias("_text"))
    found = with_spans(base, "_text", PATTERNS)
    found = found.withColumn("assign", F.filter("assign", lambda s: F.length(F.regexp_extract(s["value"], ASSIGNMENT, 2)) >= MIN_VALUE))

    def of_kind(rank: int, kind: str) -> Column:
        secret = (lambda value: F.regexp_extract(value, ASSIGNMENT, 2)) if kind == "assign" else (lambda value: value)
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
                                                    F.lit(kind).alias("kind"), secret(s["value"]).alias("secret")))

    spans = F.concat(*(of_kind(rank, kind) for rank, kind in enumerate(PATTERNS)))
    return stored(found.select(*keep, "repository", "owner", *_text_key(F.col("_text")), F.array_sort(spans).alias("candidates")), "secret-candidates")


def value_ownership(candidates: DataFrame) -> DataFrame:
    """Per hashed value: in how many repositories and under how many owners it occurs.

    A null repository or owner counts as one of its own. Repeats are removed before the
    counts, so a value that fills a third of the corpus is spread over all tasks.
    """
    values = candidates.select("repository", "owner", F.explode("candidates.secret").alias("secret"))
    places = values.select(F.sha2("secret", 256).alias("secret_hash"), "repository", "owner").distinct()
    by_owner = places.groupBy("secret_hash", "owner").agg(F.count("*").alias("repositories"))
    return by_owner.groupBy("secret_hash").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))


def live_spans(candidates: DataFrame, max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """Per distinct text, the places of values that look live: no stand-ins, and not widely copied.

    Each place comes with the numbers of repositories and owners that have its value.
    """
    texts = candidates.where(F.size("candidates") > 0).dropDuplicates(_TEXT_KEY)
    spans = texts.select(*_TEXT_KEY, F.explode("candidates").alias("span"))
    spans = spans.where(~F.col("span.secret").rlike(STAND_IN)).withColumn("secret_hash", F.sha2("span.secret", 256))
    few = value_ownership(candidates).where((F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories))
    # The value is the end of its match, but for a closing quote that the match leaves out.
    place = F.struct((F.col("span.end") - F.length("span.secret")).alias("start"), F.col("span.end").alias("end"), F.lit("live").alias("kind"), "repositories", "owners")
    return spans.join(few, "secret_hash").groupBy(*_TEXT_KEY).agg(F.array_sort(F.collect_set(place)).alias("live"))


def scan_secrets(df: DataFrame, text: str, repository: Column, owner: Column, keep: list[str]) -> DataFrame:
    """Every row's candidate spans and live spans, with the columns ``keep``.

    A null or empty text has no spans. Equal rows each give a row.
    """
    candidates = find_candidates(df, text, repository, owner, keep)
    live = live_spans(candidates)
    return candidates.join(live, _TEXT_KEY, "left").select(*keep, "candidates", F.coalesce("live", F.array().cast(live.schema["live"].dataType)).alias("live"))


def redact_secrets(df: DataFrame, text: str, repository: Column, owner: Column) -> DataFrame:
    """The same rows and columns with each live secret replaced by a placeholder."""
    live = stored(live_spans(find_candidates(df, text, repository, owner, [])), "live-secrets")
    few = live.limit(BROADCAST_KEYS // 10 + 1).count() <= BROADCAST_KEYS // 10
    live = live.select(F.col("text_hash").alias("_hash"), F.col("text_bytes").alias("_bytes"), F.col("live").alias("_live"))
    value = F.coalesce(text, F.lit(""))
    same = (F.xxhash64(value) == F.col("_hash")) & (F.octet_length(value) == F.col("_bytes"))
    cut = F.aggregate(
        "_live", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda done, s: F.when(s["end"] <= done["at"], done).otherwise(F.struct(s["end"].alias("at"), F.concat(
            done["out"], F.substring(F.col(text), done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0))), F.lit(PLACEHOLDER)).alias("out"))),
        lambda done: F.concat(done["out"], F.substring(F.col(text), done["at"] + 1, F.length(text))))
    joined_rows = df.join(F.broadcast(live) if few else live, same, "left")
    return joined_rows.select(*(F.when(F.col("_live").isNull(), F.col(text)).otherwise(cut).alias(c) if c == text else F.col(c) for c in df.columns))


def secret_report(df: DataFrame) -> DataFrame:
    """Per document: spans of each kind, digests of their places, and how many look live."""
    found = scan_secrets(df, "text", F.col("doc_id"), F.col("source"), ["doc_id"])

    def count(kind: str) -> Column:
        return F.size(F.filter("candidates", lambda s: s["kind"] == kind)).cast("long")

    base = joined(F.col("candidates"))
    every = F.concat(*(F.transform(c, lambda s, rank=rank: F.struct(s["start"].alias("start"), (s["rank"] if rank is None else F.lit(rank)).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
                       for c, rank in (("candidates", None), ("live", len(PATTERNS)))))
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in PATTERNS), F.sha2(base, 256).alias("base_sha256"),
                        joined(F.array_sort(every)).alias("spans"),
                        F.size("live").cast("long").alias("n_live"))
