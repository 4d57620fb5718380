"""Whitening against numpy over the list of different vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from basketlens.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, whitened string, x string, k1 string"


def _expected(vectors: np.ndarray, by_rows: bool):
    x = np.floor(vectors.astype(np.float64) * 64).astype(np.int64) + 1_000_000
    fit = x if by_rows else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    deviations = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums, strict=True)) for row in x]
    return n, deviations, (x - sums / n) @ axes / np.sqrt(values), values / values.sum()


@pytest.mark.parametrize("by_rows", [False, True])
def test_matches_numpy(spark, by_rows):
    draw = np.random.default_rng(3)
    vectors = (draw.standard_normal((300, 6)) @ draw.standard_normal((6, 6))).astype(np.float32)
    # A third of the rows is one vector.
    vectors[:100] = vectors[0]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0, 2.0], [1e30] * 6]
    rows = [(i, v.tolist(), "clash", "clash", "clash") for i, v in enumerate(vectors)] + [(1000 + i, v, None, None, None) for i, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), components=4, by_rows=by_rows).collect()}
    n, deviations, whitened, explained = _expected(vectors, by_rows)
    assert set(found) == set(range(300))
    result = np.array([found[i]["whitened"] for i in range(300)])
    signs = np.sign((result * whitened[:, :4]).sum(axis=0))
    np.testing.assert_allclose(result, whitened[:, :4] * signs, atol=1e-8)
    for i, r in found.items():
        assert r["vectors"] == n and int(r["deviation"]) == deviations[i] and r["identity_error"] < 1e-9
        np.testing.assert_allclose(r["explained"], explained[:4], rtol=1e-9)


def test_tables_without_spread(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([(1, None, None, None, None)], SCHEMA)).collect() == []
    same = whiten(spark.createDataFrame([(None, [1.0, 2.0], None, None, None), (2, [1.0, 2.0], None, None, None)], SCHEMA)).collect()
    assert [(r["whitened"], int(r["deviation"]), r["identity_error"]) for r in same] == [([], 0, None)] * 2
    # Points on a line have one component.
    line = whiten(spark.createDataFrame([(i, [float(i), 2.0 * i], None, None, None) for i in range(5)], SCHEMA)).collect()
    assert all(len(r["whitened"]) == 1 and r["explained"][0] == pytest.approx(1) for r in line)


def test_refuses_sums_that_do_not_fit(spark):
    far = [(i, [1.6e10 * (i % 2), float(i)], None, None, None) for i in range(60_000)]
    with pytest.raises(ValueError):
        whiten(spark.createDataFrame(far, SCHEMA))
