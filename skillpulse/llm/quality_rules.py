"""Judge texts by a short list of readable rules, learned from labelled examples.

Each text is described by a few statistics. Rules are conjunctions of thresholds on them, such
as "over 0.3 capitals a character and under 12 words a line". They are learned one after another:
a rule grows on one part of the examples until it covers hardly any good text, is cut back to
what holds on the other part, and then what it covers is set aside for the next one. The
finished list is one Spark expression, which anyone can read and keep.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpulse.llm.storage import stored

#: Rules are learned from at most so many labelled texts, chosen by a hash of their keys.
MAX_EXAMPLES = 20_000
#: A rule must be right in this share of the examples it covers, and cover so many.
MIN_PRECISION, MIN_COVERED = 0.95, 5
MAX_CONDITIONS = 4
#: Words count as telling if this share of the examples with them is bad, beyond chance.
TELLING_SHARE = 0.9
#: The fixed rules before the learned ones: fewest words, and most repeated words in a hundred.
MIN_WORDS, MAX_REPEATED = 20, 30
WINDOW = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MORE = ("n_lines", "n_distinct", "n_capitals", "n_digits", "n_marks", "n_telling")
_CLASSES = np.zeros((256, 5), np.int64)
for _kind, _bytes in enumerate((b" \t\n\x0b\x0c\r", b"#*$%&|<>", range(65, 91), range(48, 58), b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~")):
    _CLASSES[list(_bytes), _kind] = 1
_LETTERS = re.compile(r"[^\W\d_]+")


def repeated_words(words: list) -> int:
    """How many words lie in a run of eight words that the text has at least twice."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict = {}
    runs = np.array([numbers.setdefault(word, len(numbers)) for word in words])
    # Numbers of runs of two, four and eight words, each from two shorter runs.
    for size in (1, 2, 4):
        pairs = runs[:-size] * len(words) + runs[size:]
        distinct, runs, times = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(distinct) == len(pairs):
            return 0
    found, inside = times[runs] > 1, np.zeros(len(words), bool)
    for k in range(WINDOW):
        inside[k:k + len(found)] |= found
    return int(inside.sum())


def describe(text: str | None, telling: frozenset[str] = frozenset()) -> tuple[int, ...]:
    """The statistics of one text, in the order of ``COUNTS`` and the helper counts after them."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    spaces, symbols, capitals, digits, marks = (np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASSES).tolist()
    return (len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated_words(words), len(lines), len(set(words)), capitals, digits, marks,
            sum(map(telling.__contains__, _LETTERS.findall(text.lower()))) if telling else 0)


def text_statistics(text: Column, telling: frozenset[str] = frozenset()) -> Column:
    """A struct of all counts of a text; ``telling`` words are counted too."""
    def count(texts: pa.Array) -> pa.Array:
        rows = np.array([describe(t, telling) for t in texts.to_pylist()], np.int64).reshape(-1, len(COUNTS) + len(_MORE))
        return pa.StructArray.from_arrays([pa.array(column.copy()) for column in rows.T], [*COUNTS, *_MORE])

    # Not to be evaluated again for every count that is read from it.
    return F.arrow_udf(count, f"struct<{','.join(f'{name}:bigint' for name in COUNTS + _MORE)}>").asNondeterministic()(text)


def base_failed(s: Column) -> Column:
    """Whether a text is too short or repeats itself too much."""
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEATED * s["n_words"])


def measures(s: Column) -> dict[str, Column]:
    """What the conditions are about: counts in proportion to the text's size, with four decimals."""
    def share(part: str, whole: str) -> Column:
        return F.round(F.coalesce(F.try_divide(s[part], s[whole]), F.lit(0.0)), 4)

    return {
        "words": s["n_words"].cast("double"),
        "word length": share("word_chars", "n_words"),
        "symbols a word": share("n_symbols", "n_words"),
        "repeated lines": share("n_dup_lines", "n_lines"),
        "repeated words": share("n_repeat_words", "n_words"),
        "distinct words": share("n_distinct", "n_words"),
        "words a line": share("n_words", "n_lines"),
        "capitals": share("n_capitals", "word_chars"),
        "digits": share("n_digits", "word_chars"),
        "marks a word": share("n_marks", "n_words"),
        "telling words": s["n_telling"].cast("double"),
    }


@dataclass
class Condition:
    """A threshold on one measure: ``above`` it, or at most it."""

    measure: str
    above: bool
    threshold: float

    def holds(self, values):
        """Over a table of measures or a dictionary of columns."""
        own = values[self.measure]
        return own > self.threshold if self.above else own <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:g}"


@dataclass
class DecisionList:
    """Rules that reject texts, in order, and the words whose number they may ask for."""

    rules: list[list[Condition]] = field(default_factory=list)
    telling: frozenset[str] = frozenset()

    def first_rule(self, s: Column) -> Column:
        """The number, from 1, of the first rule that rejects a text with the statistics ``s``, else null."""
        values = measures(s)
        result = F.when(F.lit(False), F.lit(0))
        for number, rule in enumerate(self.rules, 1):
            every = F.lit(True)
            for condition in rule:
                every = every & condition.holds(values)
            result = result.when(every, F.lit(number))
        return result

    def __str__(self) -> str:
        return "\n".join(" and ".join(map(str, rule)) for rule in self.rules)


def _covered(rule: list[Condition], table: pd.DataFrame) -> np.ndarray:
    inside = np.ones(len(table), bool)
    for condition in rule:
        inside &= condition.holds(table).to_numpy()
    return inside


def _best_condition(table: pd.DataFrame, bad: np.ndarray) -> Condition | None:
    """The condition that gains most: many bad texts left, and a larger share of them than before."""
    best, most = None, 1e-9
    before = np.log2(bad.mean())
    for name in table.columns:
        values, place = np.unique(table[name].to_numpy(), return_inverse=True)
        hits, all_rows = (np.cumsum(np.bincount(place, weights=w, minlength=len(values)))[:-1] for w in (bad.astype(float), np.ones(len(bad))))
        for above, p, n in ((False, hits, all_rows), (True, bad.sum() - hits, len(bad) - all_rows)):
            gains = p * (np.log2(np.maximum(p, 1e-9) / np.maximum(n, 1)) - before)
            if len(gains) and gains.max() > most:
                at = int(gains.argmax())
                # Half-way to the next value, so that texts close to the known ones fall on their side.
                best, most = Condition(name, above, float(round((values[at] + values[at + 1]) / 2, 5))), gains[at]
    return best


def learn_rules(table: pd.DataFrame, bad: np.ndarray) -> list[list[Condition]]:
    """Rules that cover bad examples, by growing each on two thirds of them and pruning it on the rest."""
    rules, growing = [], np.random.default_rng(3).random(len(table)) < 2 / 3
    left = np.ones(len(table), bool)
    while (left & growing & bad).any():
        rule, inside = [], left & growing
        while len(rule) < MAX_CONDITIONS and not bad[inside].all() and (condition := _best_condition(table[inside], bad[inside])):
            rule.append(condition)
            inside &= condition.holds(table).to_numpy()

        def worth(size: int) -> tuple[float, int]:
            n = left & ~growing & _covered(rule[:size], table)
            return (2 * bad[n].sum() - n.sum()) / max(1, n.sum()), -size

        rule = rule[:max(range(1, len(rule) + 1), key=worth, default=0)]
        inside = left & _covered(rule, table)
        held_out = inside & ~growing
        if not rule or held_out.sum() < MIN_COVERED or bad[held_out].mean() < MIN_PRECISION or bad[inside].mean() < MIN_PRECISION:
            break
        rules.append(rule)
        left &= ~inside
    return rules


def telling_words(examples: DataFrame) -> frozenset[str]:
    """Words that stand almost only in bad examples, and in more of them than chance explains."""
    words = examples.select("bad", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0))).alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n"), F.count_if("bad").alias("bad"))
    size, n_bad = examples.agg(F.count("*"), F.count_if("bad")).head()
    if not 0 < n_bad < size:
        return frozenset()
    # The chance of so many bad texts in a row, over all words that were tried, is under one in twenty.
    least = np.log(20 * max(1, counts.count())) / -np.log(n_bad / size) / TELLING_SHARE
    found = counts.where((F.col("n") >= float(least)) & (F.col("bad") >= TELLING_SHARE * F.col("n")))
    return frozenset(r.word for r in found.select("word").collect())


def learn_decision_list(df: DataFrame, labels: DataFrame, key: str, text: str) -> DecisionList:
    """The rules that tell the bad texts of ``df`` from the good ones.

    ``labels`` has ``key`` and a boolean ``bad``; rows with a null are left out, and one bad label
    makes a text bad. At most ``MAX_EXAMPLES`` of them are used. Equal texts count once.
    """
    judged = labels.where(F.col(key).isNotNull() & F.col("bad").isNotNull()).groupBy(key).agg(F.max("bad").alias("bad"))
    chosen = judged.orderBy(F.xxhash64(key), key).limit(MAX_EXAMPLES).select(F.col(key).alias("_key"), F.col("bad").alias("_bad"))
    examples = df.join(F.broadcast(chosen), F.col(key) == F.col("_key")).select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col("_bad").alias("bad"))
    examples = stored(examples.groupBy("text").agg(F.max("bad").alias("bad")), "labelled-texts")
    telling = telling_words(examples)
    described = examples.select("bad", text_statistics(F.col("text"), telling).alias("s"))
    rows = described.where(~base_failed(F.col("s"))).select("bad", *(c.alias(name) for name, c in measures(F.col("s")).items()))
    table = rows.toPandas()
    table = table.sort_values(list(table.columns), ignore_index=True)
    return DecisionList(learn_rules(table.drop(columns="bad"), table["bad"].to_numpy(bool)), telling)


def judge_by_rules(df: DataFrame, rules: DecisionList, key: str, text: str) -> DataFrame:
    """Per row: its ``key``, its counts, ``base_failed``, the ``rule`` that rejects it if any, and ``kept``.

    A null text is an empty one, which fails for having too few words. Repeated rows each give a row.
    """
    described = df.select(key, text_statistics(F.col(text), rules.telling).alias("_s"))
    judged = described.select(key, *(F.col("_s")[name].alias(name) for name in COUNTS), base_failed(F.col("_s")).alias("base_failed"), rules.first_rule(F.col("_s")).alias("rule"))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
