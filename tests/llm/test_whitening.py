"""Whitened embeddings against numpy and exact fractions, on small vectors made up here."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from skillpulse.llm.whitening import whitened_components

SCHEMA = "vec_id long, embedding array<double>, component string"


def scaled(vector):
    return [math.floor(256 * c) for c in vector]


def test_components_equal_those_of_the_distinct_vectors(spark):
    dice = np.random.default_rng(4)
    vectors = (dice.standard_normal((120, 6)) * [5, 3, 2, 1, 0.5, 0.2] + 7).tolist()
    vectors += vectors[:30] + [vectors[0]] * 50
    odd = [None, [], [None] + [0.0] * 5, [math.nan] * 6, [math.inf] * 6, [-math.inf] + [0.0] * 5]
    rows = [(i, v, "clash") for i, v in enumerate(vectors + odd)] + [(0, vectors[0], "clash"), (None, vectors[1], None)]
    got = whitened_components(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding").collect()
    whole = [(i, scaled(v)) for i, v, _ in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    fit = np.array(sorted({tuple(x) for _, x in whole}))
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(whole)
    by_row = {}
    for r in got:
        by_row.setdefault((r.vec_id, r.component), []).append(r)
    for i, x in whole:
        for component in range(1, 5):
            r = by_row[i, component][0]
            want = (np.array(x) - sums / n) @ axes[:, -component] / math.sqrt(values[-component])
            assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-9)
            assert r.n == n and r.deviation == sum((n * a - int(s)) ** 2 for a, s in zip(x, sums))
            assert r.explained == pytest.approx(values[-component] / values.sum(), rel=1e-9)
            assert r.identity_error < 1e-9
    assert len(by_row[0, 1]) == 2


def test_huge_entries_few_rows_and_other_lengths(spark):
    rows = [(1, [1e15, 0.0]), (2, [-1e15, 1.0]), (3, [0.0, 2.0]), (4, [3.0] * 5), (5, [0.5]), (6, [1.5])]
    got = whitened_components(spark.createDataFrame([(*r, "") for r in rows], SCHEMA), "vec_id", "embedding").collect()
    found = {(r.vec_id, r.component): r for r in got}
    assert sorted(found) == [(i, c) for i, most in ((1, 2), (2, 2), (3, 2), (4, 4), (5, 1), (6, 1)) for c in range(1, most + 1)]
    # 1e15 * 256 * 3 squared is beyond a long, which is then the result.
    assert found[1, 1].deviation == (1 << 63) - 1 and found[4, 1].deviation == 0
    assert found[4, 1].whitened is None and found[4, 1].explained is None
    assert abs(found[5, 1].whitened) == pytest.approx(1) and found[5, 1].whitened == -found[6, 1].whitened
    middle = Fraction(scaled([2.0])[0] * 3 - (0 + 256 + 512)) ** 2
    assert found[3, 1].deviation == middle


def test_no_vectors(spark):
    assert whitened_components(spark.createDataFrame([], SCHEMA), "vec_id", "embedding").count() == 0
