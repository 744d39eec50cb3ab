"""Shuffle rows uniformly into shards of exact size with one exchange.

The number of rows that each input partition sends to each shard is drawn first, from the
law a uniform shuffle of all rows would give it. Then every partition deals its own rows
out at random by those numbers, the rows are exchanged, and each shard is permuted again.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillpulse.session import new_run_dir

#: A shard is permuted in random blocks of about this many rows, so that no task holds a shard.
BLOCK_ROWS = 4_000
#: numpy draws from fewer than a billion rows at once.
NUMPY_ROWS = 1_000_000_000


def hypergeometric(random: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of ``sample`` rows drawn from ``good + bad`` are good ones, for numbers of any size.

    The chances are summed up to ten standard deviations around the likeliest number.
    """
    rows = good + bad
    mode = (good + 1) * (sample + 1) // (rows + 2)
    reach = 50 + int(10 * math.sqrt(sample * (good / rows) * (bad / rows) * (rows - sample) / max(1, rows - 1))) if rows else 0
    low = max(0, sample - bad, mode - reach)
    k = np.arange(low, min(good, sample, mode + reach))
    steps = np.log(good - k) + np.log(sample - k) - np.log(k + 1) - np.log(bad - sample + k + 1)
    chances = np.append(0.0, np.cumsum(steps))
    sums = np.cumsum(np.exp(chances - chances.max()))
    return low + int(np.searchsorted(sums, random.random() * sums[-1], "right"))


def _drawn(random: np.random.Generator, left: np.ndarray, rows: int) -> np.ndarray:
    """How many of each shard's free places ``rows`` rows take when they choose at random."""
    rest = int(left.sum())
    if rest < NUMPY_ROWS:
        return random.multivariate_hypergeometric(left, rows, method="marginals")
    taken = np.zeros_like(left)
    for shard, places in enumerate(left.tolist()):
        rest -= places
        taken[shard] = hypergeometric(random, places, rest, rows)
        rows -= int(taken[shard])
    return taken


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard; shard sizes differ by one at most.

    It has partitions times shards entries.
    """
    random, matrix, total = np.random.default_rng(seed), np.zeros((len(rows), shards), np.int64), sum(rows)
    left = total // shards + (np.arange(shards) < total % shards)
    for part, n in enumerate(rows):
        matrix[part] = _drawn(random, left, n)
        left -= matrix[part]
    return matrix


@lru_cache(maxsize=2)
def _dealt(matrix: Broadcast, part: int, seed: int) -> np.ndarray:
    """The shard of each row of a partition, in a random order."""
    counts = matrix.value[part]
    return np.random.default_rng((seed, part)).permutation(np.repeat(np.arange(len(counts), dtype=np.int32), counts))


def write_shards(df: DataFrame, shards: int = 16, seed: int = 7) -> DataFrame:
    """Write all rows into ``shards`` folders and return the written table.

    It has the columns of ``df`` and ``_shard``, ``_block`` and ``_place``, from which
    ``with_slots`` makes each row's slot. ``df`` must be read straight from files: its
    partitions are then the same when counted, when dealt out and when a task is repeated.
    Columns of any type, nulls and equal rows are carried along; an empty table gives none.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, "shards")
    counted = {r.part: r["count"] for r in df.select(F.spark_partition_id().alias("part")).groupBy("part").count().collect()}
    rows = [counted.get(part, 0) for part in range(max(counted, default=-1) + 1)]
    matrix = spark.sparkContext.broadcast(communication_matrix(rows, shards, seed).astype(np.int32))

    def deal(positions: pa.Array) -> pa.Array:
        # A position is the partition's number, then the row's number within it in 33 bits.
        values = positions.to_numpy()
        if not len(values):
            return pa.array([], pa.int32())
        return pa.array(_dealt(matrix, int(values[0] >> 33), seed)[values & ((1 << 33) - 1)])

    blocks = max(1, -(-sum(rows) // (shards * BLOCK_ROWS)))
    placed = df.withColumn("_position", F.monotonically_increasing_id())
    placed = placed.withColumn("_shard", F.arrow_udf(deal, "int").asNondeterministic()("_position"))
    placed = placed.withColumn("_order", F.xxhash64("_position", F.lit(seed))).withColumn("_block", F.pmod("_order", F.lit(blocks)).cast("int"))
    place = F.row_number().over(Window.partitionBy("_shard", "_block").orderBy("_order", "_position"))
    placed = placed.withColumn("_place", place).drop("_order", "_position")
    placed.write.partitionBy("_shard").parquet(path)
    return spark.read.schema(placed.schema).parquet(path)


def with_slots(written: DataFrame, shards: DataFrame) -> DataFrame:
    """Add ``slot`` to rows of a written table: gapless numbers from 0 within each shard.

    ``shards`` is the table that ``write_shards`` returned; ``written`` may be any selection
    of its columns that keeps the three placing ones.
    """
    sizes = shards.groupBy("_shard", "_block").count()
    before = F.sum("count").over(Window.partitionBy("_shard").orderBy("_block")) - F.col("count")
    return written.join(sizes.select("_shard", "_block", before.alias("_before")), ["_shard", "_block"]).withColumn("slot", F.col("_before") + F.col("_place") - 1)
