"""Whitened embeddings against plain linear algebra on the same levels."""

import math
import random

import numpy as np
import pytest

from voltspan.llm.exact_spectrum import characteristic_polynomial, largest_roots, principal_components
from voltspan.llm.whitening import whiten

INF, NAN = math.inf, math.nan


def _scatter(rows, columns, seed):
    draw = random.Random(seed)
    x = np.array([[draw.randint(-40, 40) * (j + 1) for j in range(columns)] for _ in range(rows)], object)
    return (x.T @ x).tolist()


@pytest.mark.parametrize("rows, columns", [(30, 9), (3, 9), (1, 1), (60, 24)])
def test_components_equal_those_of_floating_point(spark, rows, columns):
    matrix = _scatter(rows, columns, rows)
    values, vectors = np.linalg.eigh(np.array(matrix, float))
    found = principal_components(spark, matrix, 4)
    assert len(found) == min(4, rows, columns)
    for k, (value, vector) in enumerate(found, 1):
        assert value == pytest.approx(values[-k], rel=1e-12)
        assert abs(np.dot(vector, vectors[:, -k])) == pytest.approx(1, abs=1e-12)


def test_polynomial_and_repeated_roots(spark):
    matrix = [[2, 0, 0, 0], [0, 5, 0, 0], [0, 0, 5, 0], [0, 0, 0, 0]]
    assert characteristic_polynomial(spark, matrix) == [0, -50, 45, -12, 1]
    assert [root >> 160 for root in largest_roots([0, -50, 45, -12, 1], 4)] == [5, 5, 2]
    (_, a), (_, b), (_, c) = principal_components(spark, matrix, 3)
    assert np.allclose(np.array([a, b, c]) @ np.array([a, b, c]).T, np.eye(3), atol=1e-15)


def test_whitened_vectors_equal_a_plain_computation(spark):
    draw = random.Random(2)
    good = [[draw.gauss(0, 1 / (i + 1)) for i in range(6)] for _ in range(80)]
    good += good[:30]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [NAN] * 6, [INF] + [0.0] * 5, [0.5] * 7]
    rows = [(i, v, "clash") for i, v in enumerate(good + odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, levels string")
    result = whiten(vectors).collect()
    x = np.floor(np.array(good, np.float32).astype(float) * 256)
    fit = np.unique(x, axis=0)
    n, values = len(fit), np.linalg.eigvalsh(np.cov(fit.T, bias=True))
    assert sorted((r.vec_id, r.component) for r in result) == [(i, k) for i in range(110) for k in range(1, 5)]
    whitened = np.array([r.whitened for r in sorted(result)]).reshape(-1, 4)
    assert np.allclose(np.cov(whitened[:80].T, bias=True), np.eye(4), atol=1e-9)
    deviation = ((n * x - fit.sum(0)) ** 2).sum(1)
    for r in result:
        assert (r.n, r.deviation) == (n, deviation[r.vec_id]) and 0 <= r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_tables_without_variance_give_no_rows(spark, rows):
    assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect() == []


def test_very_large_entries_stay_exact(spark):
    vectors = spark.createDataFrame([(i, [i * 1e13, 1.0 * (i % 3)]) for i in range(9)], "vec_id long, embedding array<double>")
    result = whiten(vectors).collect()
    assert len(result) == 18 and {r.deviation for r in result if r.vec_id != 4} == {None}
    assert max(r.identity_error for r in result) < 1e-6
