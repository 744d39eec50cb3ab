"""Pattern matches with their places in a text, from built-in Spark functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,value:string,before:string,after:string>>"
#: So many characters before a match are kept with it.
CONTEXT = 40
#: Places are added up in runs of so many matches, as an array that grows by one is copied each time.
RUN = 256


def in_runs(items: Column) -> Column:
    """An array cut into arrays of ``RUN`` elements; one empty array if there are none."""
    return F.transform(F.sequence(F.lit(0), F.greatest(F.floor((F.size(items) - 1) / RUN), F.lit(0)).cast("int")), lambda run: F.slice(items, run * RUN + 1, F.lit(RUN)))


def with_spans(df: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """Add one array of matches per pattern: the leftmost non-overlapping ones.

    Places count code points from 0, ends exclusive. A match also has the characters before it and
    the one after it. The text around the matches is split off only where there are any; match
    lengths and gap lengths then give the places. Time grows in proportion to the text.
    """
    def each(prefix: str, make) -> list[Column]:
        return [make(name).alias(f"_{name}_{prefix}") for name in patterns]

    def match(name: str) -> Column:
        hits, gaps = F.col(f"_{name}_hits"), F.col(f"_{name}_gaps")
        following = lambda i: F.concat(F.get(gaps, i + 1), F.coalesce(F.get(hits, i + 1), F.lit("")))
        return F.transform(hits, lambda hit, i: F.struct(hit.alias("hit"), F.get(gaps, i).alias("gap"), F.left(following(i), F.lit(1)).alias("after")))

    def sums(name: str) -> Column:
        """Where each run starts."""
        size = lambda run: F.aggregate(run, F.lit(0), lambda total, m: total + F.length(m["gap"]) + F.length(m["hit"]))
        return F.aggregate(f"_{name}_runs", F.array(F.lit(0)), lambda starts, run: F.concat(starts, F.array(F.element_at(starts, -1) + size(run))))

    def placed(name: str) -> Column:
        runs, starts = F.col(f"_{name}_runs"), F.col(f"_{name}_starts")

        def last(text: Column) -> Column:
            return F.right(text, F.lit(CONTEXT))

        def step(state: Column, m: Column) -> Column:
            start, before = state["at"] + F.length(m["gap"]), last(F.concat(state["tail"], m["gap"]))
            end = start + F.length(m["hit"])
            span = F.struct(start.alias("start"), end.alias("end"), m["hit"].alias("value"), before.alias("before"), m["after"].alias("after"))
            return F.struct(end.alias("at"), last(F.concat(before, m["hit"])).alias("tail"), F.concat(state["spans"], F.array(span)).cast(SPAN).alias("spans"))

        def place(run: Column, i: Column) -> Column:
            # Every match has a character at least, so the last ones of the run before hold all the context.
            earlier = F.when(i > 0, F.slice(F.get(runs, i - 1), -CONTEXT, CONTEXT))
            tail = F.coalesce(last(F.array_join(F.transform(earlier, lambda m: F.concat(m["gap"], m["hit"])), "")), F.lit(""))
            first = F.struct(F.get(starts, i).alias("at"), tail.alias("tail"), F.array().cast(SPAN).alias("spans"))
            return F.aggregate(run, first, step, lambda state: state["spans"])

        return F.when(F.size(f"_{name}_hits") > 0, F.flatten(F.transform(runs, place))).otherwise(F.array().cast(SPAN))

    df = df.select("*", *each("hits", lambda name: F.regexp_extract_all(text, F.lit(patterns[name]), 0)))
    df = df.select("*", *each("gaps", lambda name: F.when(F.size(f"_{name}_hits") > 0, F.split(text, patterns[name], -1))))
    df = df.select("*", *each("matches", lambda name: F.when(F.size(f"_{name}_hits") > 0, match(name))))
    df = df.select("*", *each("runs", lambda name: F.when(F.size(f"_{name}_hits") > 0, in_runs(F.col(f"_{name}_matches")))))
    df = df.select("*", *each("starts", sums))
    df = df.select("*", *(placed(name).alias(name) for name in patterns))
    return df.drop(*(f"_{name}_{part}" for name in patterns for part in ("hits", "gaps", "matches", "runs", "starts")))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span in the given order, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
