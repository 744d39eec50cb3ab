"""Near-duplicate documents by min-max hashing, with every link confirmed on full shingle sets.

Each hash function gives two signature values, the smallest and the largest hash of a
document's shingles, so 64 functions give 128 values. They form 32 bands of 4 values; two
documents with a similarity of 0.75 share a band with a probability of 0.999995.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpulse.llm.components import components
from skillpulse.llm.storage import keep_keys, stored
from skillpulse.llm.text_arrays import mixed, shingle_sets, text_slices

FUNCTIONS, BAND_VALUES = 64, 4
#: Links need this many hundredths of the union in common.
SIMILARITY = 75
#: Buckets of up to so many documents give their pairs by a join; larger ones are compared in blocks.
PAIRED_BUCKET, BLOCK = 16, 400

_random = np.random.default_rng(75)
_FACTORS = _random.integers(1, 1 << 63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _random.integers(1, 1 << 63, FUNCTIONS, dtype=np.uint64)
_WEIGHTS = _random.integers(1, 1 << 63, (2 * FUNCTIONS // BAND_VALUES, BAND_VALUES), dtype=np.uint64) | np.uint64(1)


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One row of band keys per non-empty shingle set."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    ends = np.empty((2, FUNCTIONS, len(sets)), np.uint64)
    hashed = np.empty_like(values)
    for k in range(FUNCTIONS):
        np.bitwise_xor(values, _MASKS[k], out=hashed)
        np.multiply(hashed, _FACTORS[k], out=hashed)
        ends[0, k] = np.minimum.reduceat(hashed, starts)
        ends[1, k] = np.maximum.reduceat(hashed, starts)
    # A band takes the minima, or the maxima, of functions of its own, which are independent.
    bands = ends.reshape(len(_WEIGHTS), BAND_VALUES, len(sets))
    return mixed((mixed(bands) * _WEIGHTS[:, :, None]).sum(axis=1, dtype=np.uint64)).T


def _signatures(texts: pa.Array) -> pa.Array:
    sizes, sums, keys = [], [], []
    for data, offsets in text_slices(texts):
        sets = shingle_sets(data, offsets)
        sizes += map(len, sets)
        sums += [(s.sum(dtype=np.uint64), mixed(s).sum(dtype=np.uint64)) for s in sets]
        if filled := [s for s in sets if len(s)]:
            keys.append(band_keys(filled))
    sizes = np.array(sizes, np.int64)
    sums = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
    flat = np.concatenate([np.zeros(0, np.uint64), *(k.ravel() for k in keys)]).view(np.int64)
    offsets = np.append(0, np.cumsum((sizes > 0) * len(_WEIGHTS))).astype(np.int32)
    bands = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
    return pa.StructArray.from_arrays([pa.array(sizes), pa.array(sums[:, 0].copy()), pa.array(sums[:, 1].copy()), bands], ["n_shingles", "set_a", "set_b", "bands"])


def _shingles(texts: pa.Array) -> pa.Array:
    sets = [s for data, offsets in text_slices(texts) for s in shingle_sets(data, offsets)]
    offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)))


def signature(text: Column) -> Column:
    """Shingle count, two sums that identify the shingle set, and its band keys."""
    return F.arrow_udf(_signatures, "struct<n_shingles:bigint,set_a:bigint,set_b:bigint,bands:array<bigint>>")(text)


def shingles(text: Column) -> Column:
    """The text's distinct shingles as hashes."""
    return F.arrow_udf(_shingles, "array<bigint>")(text)


def _close_in_size(a: Column, b: Column) -> Column:
    return 100 * F.least(a, b) >= SIMILARITY * F.greatest(a, b)


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", F.size("set_a").alias("size_a"), F.size("set_b").alias("size_b"),
                                                         F.size(F.array_intersect("set_a", "set_b")).cast("long").alias("common"))
    return both.where(100 * F.col("common") >= SIMILARITY * (F.col("size_a") + F.col("size_b") - F.col("common"))).select("a", "b")


def _similar_in_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of a block's documents, in different components, that are similar by their short hashes."""
    sizes, parts = rows["n_shingles"].to_numpy(), rows["component"].to_numpy()
    owner = np.repeat(np.arange(len(rows)), [len(s) for s in rows["short"]])
    _, column, times = np.unique(np.concatenate(rows["short"].to_list()), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(rows), len(rows)), np.float32)
    for low in range(0, int(column.max(initial=-1)) + 1, 4096):
        own = (column >= low) & (column < low + 4096)
        has = np.zeros((len(rows), 4096), np.float32)
        has[owner[own], column[own] - low] = 1
        common += has @ has.T
    # Short hashes of one document may coincide. Two documents have at most so many more shingles
    # in common as either one loses by that; full sets decide later.
    lost = sizes - np.array([len(np.unique(s)) for s in rows["short"]])
    common = common + np.minimum(lost[:, None], lost[None, :])
    close = 100 * common >= SIMILARITY * (sizes[:, None] + sizes[None, :] - common)
    a, b = np.nonzero(np.triu(close & (parts[:, None] != parts[None, :]), 1))
    nodes = rows["node"].to_numpy()
    return pd.DataFrame({"a": nodes[a], "b": nodes[b]})


def _unsettled_pairs(members: DataFrame, parts: DataFrame, sets: DataFrame) -> DataFrame:
    """Candidate pairs whose documents the links so far leave in different components.

    Small buckets give their pairs by a join. In a large one, the documents are compared in
    blocks of a few hundred inside a task, so only similar pairs become rows.
    """
    placed = members.join(parts, "node", "left").select("key", "node", "n_shingles", F.coalesce("component", "node").alias("component"))
    split = placed.groupBy("key").agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
    placed = stored(placed.join(split.where("low < high").select("key", "size"), "key"), "unsettled-members")

    few = placed.where(F.col("size") <= PAIRED_BUCKET)
    other = few.select("key", F.col("node").alias("b"), F.col("n_shingles").alias("size_b"), F.col("component").alias("part_b"))
    pairs = few.join(other, "key").where((F.col("node") < F.col("b")) & (F.col("component") != F.col("part_b")) & _close_in_size(F.col("n_shingles"), F.col("size_b")))

    many = placed.where(F.col("size") > PAIRED_BUCKET).withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    many = many.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    short = sets.select("node", F.transform("shingles", lambda s: F.shiftright(s, 32).cast("int")).alias("short"))
    blocks = many.join(short, "node").groupBy("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    return pairs.select(F.col("node").alias("a"), "b").unionByName(blocks.applyInPandas(_similar_in_block, "a bigint, b bigint")).distinct()


def near_duplicate_groups(df: DataFrame, key: str, text: str) -> DataFrame:
    """Every row's key, shingle count and component: the smallest key reachable over links.

    Documents with equal shingle sets are one node of the graph, so copies give no pairs.
    Rows without words have no links. Rows with a null key are linked with nothing and get a
    null component. ``key`` must be a bigint column with one text per value; repeated rows
    share their component.
    """
    signed = stored(df.select(F.col(key).alias("key"), signature(F.col(text)).alias("s")).select("key", "s.*"), "signatures")
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = stored(signed.where("n_shingles > 0 AND key IS NOT NULL").groupBy(*same_set).agg(F.min("key").alias("node"), F.any_value("bands").alias("bands")), "shingle-classes")

    banded = classes.select("node", "n_shingles", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.min(F.struct("node", "n_shingles")).alias("low"), F.max("node").alias("high")).where("low.node < high")
    members = stored(banded.join(shared.select("key", "low"), "key"), "band-members")
    texts = keep_keys(df.select(F.col(key).alias("node"), text), stored(members.select("node").distinct(), "candidate-keys"), "node")
    sets = stored(texts.select("node", shingles(F.col(text)).alias("shingles")), "shingle-sets")

    # First each bucket's members against its smallest, then only what that leaves apart.
    stars = members.where((F.col("node") != F.col("low.node")) & _close_in_size(F.col("n_shingles"), F.col("low.n_shingles")))
    links = stored(confirmed(stars.select(F.col("low.node").alias("a"), F.col("node").alias("b")).distinct(), sets), "star-links")
    rest = confirmed(_unsettled_pairs(members.drop("low"), stored(components(links), "star-components"), sets), sets)
    parts = components(links.unionByName(rest))

    known = classes.join(parts, "node", "left").select(*same_set, F.coalesce("component", "node").alias("component"))
    return signed.join(known, same_set, "left").select(
        F.col("key").alias(key), "n_shingles", F.when(F.col("key").isNotNull(), F.coalesce("component", "key")).alias("component"))
