"""Whiten embeddings with a covariance that is put together from variances alone.

The variance of a sum of two dimensions tells their covariance: it is half of what the sum's
variance has beyond the two single ones. So tasks add up squares of centred whole numbers, for
every dimension and every pair's sum. All of it is exact, whatever the order of the rows.

Values are centred on the whole part of their mean before they are squared; the remaining
fraction is taken off the sums, which is exact too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpulse.llm.storage import stored

#: Entries count in steps of 1 / SCALE.
SCALE = 256
#: A component with a smaller share of the variance than this is rounding noise.
NO_VARIANCE = 1e-12
_LONG = (1 << 63) - 1


@dataclass
class Space:
    """What is known about the distinct vectors of one length."""

    n: int
    whole: np.ndarray
    """The mean's whole part, per dimension."""
    rest: np.ndarray
    """``n`` times the mean's fraction, a whole number."""
    values: np.ndarray | None = None
    axes: np.ndarray | None = None
    explained: np.ndarray | None = None

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """One column per component; not a number where a component has no variance."""
        centred = (x - self.whole).astype(np.float64) - (self.rest / self.n).astype(np.float64)
        return centred @ self.axes / np.where(self.values > 0, np.sqrt(np.abs(self.values)), np.nan)

    def deviations(self, x: np.ndarray) -> list[int]:
        """The squared length of ``n`` times each vector minus the sums of all; at most the largest long."""
        y = x - self.whole
        largest = float(np.abs(y).max(initial=0)) + 1
        if largest * max(largest, self.n) * y.shape[1] >= 1 << 62:
            y = y.astype(object)
        rest = self.rest if y.dtype == object else self.rest.astype(np.int64)
        own = sum(int(r) ** 2 for r in self.rest)
        return [min(_LONG, self.n ** 2 * int(a) - 2 * self.n * int(b) + own) for a, b in zip((y * y).sum(axis=1), (y * rest).sum(axis=1))]


def _by_length(x: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors of each length."""
    lengths = pc.list_value_length(x).to_numpy()
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield at, x.take(pa.array(at)).flatten().to_numpy().reshape(len(at), length)


def _summed(vectors: DataFrame, rows: Callable[[np.ndarray], list[np.ndarray]]) -> dict[int, list[list[int]]]:
    """Per vector length, the exact sums over all vectors of each of the arrays that ``rows`` gives for some of them.

    There is one array per dimension at most. Sums travel as text, as they may be beyond a long.
    """
    names = ["length", "part", "sums"]

    def add(batches):
        total = {}
        for batch in batches:
            for _, x in _by_length(batch.column(0)):
                for part, sums in enumerate(rows(x)):
                    key = x.shape[1], part
                    total[key] = total.get(key, 0) + sums.astype(object)
        for (length, part), sums in total.items():
            yield pa.record_batch([pa.array([length], pa.int32()), pa.array([part], pa.int32()), pa.array([[str(s) for s in sums]])], names=names)

    def merge(parts: pa.Table) -> pa.Table:
        sums = [str(sum(map(int, column))) for column in zip(*parts["sums"].to_pylist())]
        return pa.table([parts["length"][:1], parts["part"][:1], pa.array([sums])], names=names)

    kinds = "length int, part int, sums array<string>"
    found = vectors.mapInArrow(add, kinds).groupBy("length", "part").applyInArrow(merge, kinds).collect()
    result = {}
    for row in sorted(found, key=lambda r: (r.length, r.part)):
        result.setdefault(row.length, []).append([int(s) for s in row.sums])
    return result


def _totals(x: np.ndarray) -> list[np.ndarray]:
    return [np.array([len(x), *_exact(x).sum(axis=0)], object)]


def _exact(x: np.ndarray) -> np.ndarray:
    """``x`` as Python's own numbers if squares of sums over a batch could leave the range of a long."""
    return x if np.abs(x.astype(np.float64)).max(initial=0) < 1 << 23 else x.astype(object)


def _pair_squares(x: np.ndarray) -> list[np.ndarray]:
    """Per dimension, the sum of its squares and then those of its sums with every later dimension."""
    result = []
    for i in range(x.shape[1]):
        sums = x[:, i:] + x[:, i:i + 1]
        sums[:, 0] = x[:, i]
        result.append((sums * sums).sum(axis=0))
    return result


def covariance(n: int, rest: list[int], squares: list[list[int]]) -> np.ndarray:
    """The covariance matrix, divisor ``n``, from sums of squares of single and paired dimensions."""
    own = [n * row[0] - r * r for row, r in zip(squares, rest)]
    matrix = np.zeros((len(rest), len(rest)))
    for i, row in enumerate(squares):
        matrix[i, i] = own[i] / (n * n)
        for j, square in enumerate(row[1:], i + 1):
            both = n * square - (rest[i] + rest[j]) ** 2
            matrix[i, j] = matrix[j, i] = (both - own[i] - own[j]) / (2 * n * n)
    return matrix


def fit_spaces(vectors: DataFrame, components: int) -> dict[int, Space]:
    """One space per vector length, from the distinct ``vectors`` (one column, arrays of longs)."""
    spaces = {}
    for length, ((n, *sums),) in _summed(vectors, _totals).items():
        whole = [s // n for s in sums]
        kind = np.int64 if max(map(abs, whole)) < 1 << 62 else object
        spaces[length] = Space(n, np.array(whole, kind), np.array([s - n * w for s, w in zip(sums, whole)], object))

    for length, squares in _summed(vectors, lambda x: _pair_squares(_exact(x - spaces[x.shape[1]].whole))).items():
        space = spaces[length]
        matrix = covariance(space.n, list(space.rest), squares)
        values, axes = np.linalg.eigh(matrix)
        total = np.trace(matrix)
        values, space.axes = values[::-1][:components], axes[:, ::-1][:, :components]
        space.values = np.where(values > NO_VARIANCE * total, values, 0)
        space.explained = space.values / total if total > 0 else np.full(len(values), np.nan)
    return spaces


def identity_errors(vectors: DataFrame, spaces: dict[int, Space]) -> dict[int, float]:
    """Per vector length, how far the whitened vectors' covariance is from the identity matrix."""
    def products(batches):
        total = {}
        for batch in batches:
            for _, x in _by_length(batch.column(0)):
                w = spaces[x.shape[1]].whitened(x)
                total[x.shape[1]] = total.get(x.shape[1], 0) + w.T @ w
        for length, matrix in total.items():
            places = np.indices(matrix.shape).reshape(2, -1)
            yield pa.record_batch([pa.array(np.full(matrix.size, length, np.int32)), *(pa.array(p.astype(np.int32)) for p in places), pa.array(matrix.ravel())],
                                  names=["length", "a", "b", "product"])

    sums = vectors.mapInArrow(products, "length int, a int, b int, product double").groupBy("length", "a", "b").agg(F.sum("product").alias("product"))
    errors = {}
    for r in sums.collect():
        error = abs(r["product"] / spaces[r.length].n - (r.a == r.b))
        if error == error:
            errors[r.length] = max(error, errors.get(r.length, 0.0))
    return errors


def whitened_components(df: DataFrame, key: str, vector: str, components: int = 4) -> DataFrame:
    """Each vector's leading components, whitened: one row per vector and component, from 1.

    The columns are ``key``, ``component``, ``n`` (distinct vectors that the space was fitted to),
    ``deviation``, ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error``. Entries count as floor(256 * c). A row with a null or empty vector, or
    with an entry that is null or not finite, gives no rows; repeated rows each give theirs.
    Vectors of different lengths have spaces of their own, as if they were different tables.
    A component without variance has a null ``whitened``.
    """
    def finite(values: Column) -> Column:
        return (F.size(values) > 0) & F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))

    rows = df.where(finite(F.col(vector))).select(F.transform(vector, lambda v: F.floor(v.cast("double") * SCALE)).alias("x"), F.col(key).alias("id"))
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    spaces = fit_spaces(distinct, components)
    errors = identity_errors(distinct, spaces)

    def project(batches):
        for batch in batches:
            for at, x in _by_length(batch.column(0)):
                space = spaces[x.shape[1]]
                w = space.whitened(x)
                size = w.shape[1]
                rows = np.repeat(at, size)
                yield pa.record_batch(
                    [batch.column(1).take(pa.array(rows)), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(len(rows), space.n)), pa.array(np.repeat(np.array(space.deviations(x), np.int64), size)),
                     pa.array(w.ravel(), from_pandas=True), pa.array(np.tile(space.explained, len(x)), from_pandas=True),
                     pa.array([errors.get(x.shape[1])] * len(rows), pa.float64())],
                    names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = df.schema[key].dataType.simpleString()
    return rows.mapInArrow(project, f"`{key}` {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
