"""Find personal data by labelers that vote, with reliabilities learned from their agreement.

Patterns propose candidates. Four labelers judge each one: its format, lists of known
prefixes and endings, the words before it, and the characters around it. Expectation
maximisation estimates how reliable each labeler is for each kind, without labelled data.
The resulting probabilities train a classifier on the candidate's own features, which
decides about candidates that break the strict format rules.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpulse.llm.spans import in_runs, joined, with_spans
from skillpulse.llm.storage import stored

#: Kinds in the order in which their spans are listed. The lookarounds skip places where the
#: pattern without them could not start a match either; they keep long runs linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "local_phone": r"(?<![0-9A-Za-z+.)-]\x20?)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9A-Za-z-])",
}
BASE = ("email", "ip", "card", "phone")

#: Endings of mail hosts, issuer prefixes of cards, and calling codes.
MAIL_ENDINGS = r"\.(com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$"
CARD_PREFIXES = "^(4|5[1-5]|2[2-7]|3[47]|6011|65|35)"
CALLING_CODES = r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
#: First parts of addresses that name no single host on the internet.
RESERVED_ADDRESSES = r"^(0|10|127|22[4-9]|2[3-5][0-9])\."

CUES = {
    "email": "mail|contact|write|correo|courriel|kontakt",
    "ip": r"\bip\b|address|server|host|from|login",
    "card": "card|visa|master|credit|tarjeta|carte|karte|pay",
    "phone": "phone|tel|call|mobile|fax|contact|handy",
    "local_phone": "phone|tel|call|mobile|fax|contact|handy",
}
COUNTER_CUES = r"version|release|order|isbn|invoice|part no|serial|doi|section"
LABELERS = ("format", "lists", "words", "edges")
FEATURES = ("length", "before", "after", "digits")


def _luhn(digits: Column) -> Column:
    """Whether a digit string has a right check digit."""
    values = F.transform(F.reverse(F.split(digits, "")), lambda d: d.cast("int"))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _well_formed(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    # A part of more than three digits, once leading zeros are off, is over 255.
    parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
    small = F.forall(parts, lambda p: (F.length(p) <= 3) & (F.substring(p, 1, 3).try_cast("int") <= 255))
    return (F.when(kind == "ip", small)
            .when(kind == "card", F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(True))


def _by_kind(kind: Column, values: dict[str, Column]) -> Column:
    return F.coalesce(*(F.when(kind == name, value) for name, value in values.items()))


def _votes(kind: Column, value: Column, before: Column, after: Column, base: Column) -> list[Column]:
    """One vote per labeler: 1 for personal data, -1 against, 0 for no opinion."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    lists = _by_kind(kind, {
        "email": F.when(F.lower(value).rlike(MAIL_ENDINGS), 1).otherwise(0),
        "ip": F.when(value.rlike(RESERVED_ADDRESSES), -1).otherwise(1),
        "card": F.when(digits.rlike(CARD_PREFIXES), 1).otherwise(-1),
        "phone": F.when(value.rlike(CALLING_CODES), 1).otherwise(-1),
        "local_phone": F.when(digits.rlike("^[2-9][0-9]{2}[2-9]"), 1).otherwise(-1)})
    lowered = F.lower(before)
    words = F.when(lowered.rlike(COUNTER_CUES), -1).when(_by_kind(kind, {k: lowered.rlike(cue) for k, cue in CUES.items()}), 1).otherwise(0)
    attached = before.rlike("[A-Za-z0-9_/=]$") | after.rlike("^[A-Za-z0-9_/=]")
    return [F.when(base, 1).otherwise(-1), lists, words, F.when(attached, -1).otherwise(1)]


def _features(value: Column, before: Column, after: Column) -> list[Column]:
    def sort_of(character: Column) -> Column:
        return (F.when(character == "", "none").when(character.rlike(r"\s"), "space").when(character.rlike(r"[\p{L}\p{N}]"), "word").otherwise("mark"))

    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return [F.least(F.floor(F.length(value) / 4), F.lit(8)).cast("string"), sort_of(F.right(before, F.lit(1))), sort_of(F.left(after, F.lit(1))),
            F.least(digits, F.lit(20)).cast("string")]


def find_candidates(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """One stored row per text with all candidates, their votes and features; without the text."""
    found = with_spans(df.select(*keep, F.coalesce(text, F.lit("")).alias("_text")), "_text", PATTERNS)

    def of_kind(rank: int, name: str) -> Column:
        kind = F.lit(name)

        def judged(span: Column) -> Column:
            value, before, after = span["value"], span["before"], span["after"]
            good = _well_formed(kind, value)
            return F.struct(F.lit(rank).alias("rank"), span["start"].alias("start"), span["end"].alias("end"), kind.alias("kind"),
                            (good if name in BASE else F.lit(False)).alias("base"),
                            F.array(*(v.cast("int") for v in _votes(kind, value, before, after, good))).alias("votes"),
                            F.array(*_features(value, before, after)).alias("features"))

        return F.transform(name, judged)

    spans = F.concat(*(of_kind(rank, name) for rank, name in enumerate(PATTERNS)))
    found = found.select(F.monotonically_increasing_id().alias("row"), *keep, F.array_sort(spans).alias("found"))
    # A well-formed span settles its own place: looser candidates that overlap it are left out.
    place = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))
    found = found.select("*", F.array_sort(F.transform(F.filter("found", lambda s: s["base"]), place)).alias("places"))
    found = found.select("*", in_runs(F.col("places")).alias("runs"))
    # Most runs of sure spans lie elsewhere as a whole, which their ends tell.
    found = found.select("*", F.transform("runs", lambda run: F.struct(F.array_min(run["start"]).alias("start"), F.array_max(run["end"]).alias("end"), run.alias("run"))).alias("sure"))
    meets = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    free = F.filter("found", lambda s: s["base"] | ~F.exists("sure", lambda r: F.coalesce(meets(s, r), F.lit(False)) & F.exists(r["run"], lambda b: meets(s, b))))
    return stored(found.select("row", *keep, free.alias("candidates")), "personal-data-candidates")


def reliabilities(patterns: list[tuple[str, tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[str, tuple[int, ...]], float]:
    """Probability of personal data for each kind's vote pattern, by expectation maximisation.

    ``patterns`` has (kind, votes, count): at most 81 rows a kind, whatever the corpus size.
    A labeler that has no opinion says nothing; kinds are fitted apart.
    """
    chance = {}
    for kind in {k for k, _, _ in patterns}:
        own = [(votes, n) for k, votes, n in patterns if k == kind]
        belief = {votes: min(0.95, max(0.05, 0.5 + sum(votes) / (2 * len(votes)))) for votes, _ in own}
        for _ in range(rounds):
            share = (1 + sum(belief[v] * n for v, n in own)) / (2 + sum(n for _, n in own))
            rates = []
            for i in range(len(LABELERS)):
                yes = [sum(n * belief[v] for v, n in own if v[i] == vote) for vote in (-1, 1)]
                no = [sum(n * (1 - belief[v]) for v, n in own if v[i] == vote) for vote in (-1, 1)]
                # Four earlier cases in favour of each labeler keep it better than chance.
                rates.append(((yes[1] + 3) / (sum(yes) + 4), (no[1] + 1) / (sum(no) + 4)))
            for votes, _ in own:
                odds = math.log(share / (1 - share))
                for vote, (hit, slip) in zip(votes, rates):
                    odds += {1: math.log(hit / slip), -1: math.log((1 - hit) / (1 - slip)), 0: 0.0}[vote]
                belief[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        chance |= {(kind, votes): p for votes, p in belief.items()}
    return chance


def _lookup(table: dict[str, float], key: Column) -> Column:
    """The value of ``key`` in a small table, 0 where it has none."""
    if not table:
        return F.lit(0.0)
    pairs = reduce(lambda out, item: [*out, F.lit(item[0]), F.lit(float(item[1]))], table.items(), [])
    return F.coalesce(F.try_element_at(F.create_map(*pairs), key), F.lit(0.0))


def accepted_spans(candidates: DataFrame) -> DataFrame:
    """Per stored row, the candidates outside the strict rules that the trained classifier accepts."""
    spans = candidates.select("row", F.explode("candidates").alias("s")).select("row", "s.*")
    votes = F.array_join(F.col("votes").cast("array<string>"), " ")
    counted = spans.groupBy("kind", "votes").count().collect()
    chance = reliabilities([(r["kind"], tuple(r["votes"]), r["count"]) for r in counted])
    scored = spans.withColumn("chance", _lookup({f"{k} {' '.join(map(str, v))}": p for (k, v), p in chance.items()}, F.concat_ws(" ", "kind", votes)))

    # Features have at most 21 values each, so the trained weights are a small table too.
    named = F.explode(F.transform("features", lambda value, i: F.concat_ws(" ", "kind", i, value)))
    trained = scored.select(named.alias("feature"), "kind", "chance").groupBy("kind", "feature").agg(
        F.sum("chance").alias("yes"), F.sum(1 - F.col("chance")).alias("no")).collect()
    total = {kind: [sum(getattr(r, side) for r in trained if r.kind == kind) / len(FEATURES) for side in ("yes", "no")] for kind in {r.kind for r in trained}}
    weights = {r.feature: math.log((r.yes + 1) / (total[r.kind][0] + 20)) - math.log((r.no + 1) / (total[r.kind][1] + 20)) for r in trained}
    evidence = F.aggregate(F.transform("features", lambda value, i: _lookup(weights, F.concat_ws(" ", "kind", i, value))), F.lit(0.0), lambda a, b: a + b)
    odds = F.log(F.greatest("chance", F.lit(1e-9)) / F.greatest(1 - F.col("chance"), F.lit(1e-9))) + evidence
    chosen = scored.where(~F.col("base") & (odds > 0))
    return chosen.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("rank", "start", "end", F.concat(F.lit("likely_"), "kind").alias("kind")))).alias("added"))


def personal_data_report(df: DataFrame) -> DataFrame:
    """Per document: well-formed spans of each kind, a digest of their places, and all spans.

    A null or empty text has none; equal rows each give a row.
    """
    found = find_candidates(df, "text", ["doc_id"])
    added = accepted_spans(found)
    base = F.filter("candidates", lambda s: s["base"])
    result = found.join(added, "row", "left").select("doc_id", base.alias("base"), F.coalesce("added", F.array().cast(added.schema["added"].dataType)).alias("added"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    listed = joined(F.col("base"))
    return result.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in BASE), F.sha2(listed, 256).alias("base_sha256"),
                         F.concat_ws(",", F.nullif(listed, F.lit("")), F.nullif(joined(F.col("added")), F.lit(""))).alias("spans"))
