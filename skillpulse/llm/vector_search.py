"""Exact nearest vectors by inner product, pruned with segment statistics.

A vector is cut into segments; their means and deviations bound the distance of two vectors
from below, and so their inner product from above. The bounds are taken with one, then four,
then sixteen segments. Only candidates that could still enter a query's list are scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = (1, 4, 16)
QUERY_BLOCK, CANDIDATE_BLOCK = 2_048, 8_192
SCALE = 1024
_LONG = (1 << 63) - 1


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, weighted by the root of their length.

    The squared distance of two such rows is a lower bound of that of the vectors.
    """
    edges = np.unique(np.linspace(0, vectors.shape[1], segments + 1).astype(int))
    lengths = np.diff(edges)
    means = np.add.reduceat(vectors, edges[:-1], axis=1) / lengths
    spread = np.add.reduceat((vectors - np.repeat(means, lengths, axis=1)) ** 2, edges[:-1], axis=1) / lengths
    return np.hstack([means, np.sqrt(spread)]) * np.tile(np.sqrt(lengths), 2)


def _scores(candidates: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products as integers; beyond the range of a long they are its ends."""
    largest = np.abs(candidates).max(initial=0) * np.abs(query).max(initial=0) * len(query)
    if largest < 1 << 53:
        return (candidates @ query).astype(np.int64)
    factors = [int(x) for x in query]
    return np.array([max(-_LONG, min(_LONG, sum(int(x) * y for x, y in zip(row, factors)))) for row in candidates], np.int64)


def best_matches(query_ids, queries: np.ndarray, ids, candidates: np.ndarray, k: int) -> tuple[list, list, list]:
    """Each query's ``k`` highest scores among the candidates other than itself, ties to the smaller id."""
    levels = [(segment_statistics(queries, s), segment_statistics(candidates, s)) for s in SEGMENTS]
    size = (candidates ** 2).sum(axis=1)
    found = [], [], []
    for i, query in enumerate(queries):
        alive, least, own = np.flatnonzero(ids != query_ids[i]), -np.inf, (query ** 2).sum()
        for of_query, of_candidates in levels:
            nearest = ((of_candidates[alive] - of_query[i]) ** 2).sum(axis=1)
            most = (own + size[alive] - nearest) / 2 + 1e-9 * (own + size[alive]) + 1e-6
            if len(alive) > k:
                # The scores of those with the highest bounds set what the others must reach.
                first = alive[np.argpartition(-most, k - 1)[:k]]
                least = max(least, _scores(candidates[first], query).min())
                alive = alive[most >= least]
        scores = _scores(candidates[alive], query)
        best = np.lexsort((ids[alive], -scores))[:k]
        found[0].extend([query_ids[i]] * len(best))
        found[1].extend(ids[alive][best].tolist())
        found[2].extend(scores[best].tolist())
    return found


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def top_matches(df: DataFrame, key: str, vector: str, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query row's best matches among all other rows.

    Components count as floor(1024 * x). Rows with a null key, a null or empty vector, or a
    component that is null or not finite take no part. Vectors match only others of their
    length. Rows that share a key are one row, with the smallest of their vectors.
    """
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = df.where(F.col(key).isNotNull() & (F.size(x) > 0) & finite).groupBy(F.col(key).alias("id")).agg(F.min(x).alias("x"), F.max(is_query).alias("asks"))
    rows = rows.select("id", "asks", F.size("x").alias("length"), F.transform("x", lambda v: F.floor(v.cast("double") * SCALE).cast("double")).alias("x"))
    total, asking = df.select(F.count("*"), F.count(F.when(is_query, 1))).head()
    parts, query_parts = (max(1, -(-n // size)) for n, size in ((total, CANDIDATE_BLOCK), (asking, QUERY_BLOCK)))

    def over(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def own(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    # A block of queries meets every block of candidates; a task holds one block of each.
    keys = ["length", "part", "query_part"]
    candidates = rows.select("id", "x", "length", own(parts).alias("part"), over(query_parts).alias("query_part"))
    queries = rows.where("asks").select("id", "x", "length", own(query_parts).alias("query_part"), over(parts).alias("part"))

    def search(asked: pa.Table, others: pa.Table) -> pa.Table:
        found = [[], [], []]
        if len(asked) and len(others):
            found = best_matches(asked["id"].to_numpy(), _matrix(asked["x"]), others["id"].to_numpy(), _matrix(others["x"]), k)
        return pa.table([pa.array(column, pa.int64()) for column in found], names=["query_id", "vec_id", "score"])

    matches = queries.groupBy(keys).cogroup(candidates.groupBy(keys)).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return matches.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
