"""Whitening against exact fractions and a numerical eigenvalue solver."""

import random

import numpy as np
import pytest

from kontor.llm import whitening

SCHEMA = "key long, x array<long>, whitened string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "old") for i, v in enumerate(vectors)], SCHEMA)


def test_whitened_rows_equal_brute_force(spark):
    draw = random.Random(3)
    scales = [90, 40, 40, 7, 1]
    vectors = [[1_000_000 + round(draw.gauss(0, s)) for s in scales] for _ in range(300)]
    vectors += [vectors[0]] * 200 + [None, []]  # copies count once in the fit
    docs = table(spark, vectors)
    fitted = whitening.fit(docs, "x", components=4)
    distinct = np.unique(np.array(vectors[:300]), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    assert fitted.n == n and fitted.sums == sums.tolist() and fitted.identity_error < 1e-9
    assert fitted.variances == pytest.approx(variances[::-1][:4], rel=1e-9)
    assert fitted.explained == pytest.approx(variances[::-1][:4] / variances.sum(), rel=1e-9)

    rows = {r.key: r for r in whitening.whiten(docs, fitted, "x").collect()}
    assert sorted(rows) == list(range(500))
    for key in (0, 7, 299, 499):
        vector = vectors[key]
        assert rows[key].deviation == sum((n * v - int(s)) ** 2 for v, s in zip(vector, sums))
        want = (np.array(vector) - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
        assert np.abs(rows[key].whitened) == pytest.approx(np.abs(want), abs=1e-6)


def test_equal_variances_and_directions_without_any(spark):
    # the corners of a square, in a space with a third dimension that never changes
    corners = table(spark, [[1, 1, 5], [1, -1, 5], [-1, 1, 5], [-1, -1, 5]])
    fitted = whitening.fit(corners, "x")
    assert fitted.variances == [1.0, 1.0] and fitted.explained == [0.5, 0.5] and fitted.identity_error < 1e-12
    assert whitening.whiten(corners, fitted, "x").columns == ["key", "x", "deviation", "whitened"]


@pytest.mark.parametrize("vectors", [[], [None], [[3, 4], [3, 4]]])
def test_tables_without_any_variance_give_no_rows(spark, vectors):
    docs = table(spark, vectors)
    fitted = whitening.fit(docs, "x")
    assert fitted.components == [] and whitening.whiten(docs, fitted, "x").count() == 0


def test_polynomial_of_a_matrix_with_zeros_below_the_diagonal(spark):
    matrix = [[2, 0, 0, 1], [0, 3, 0, 0], [0, 0, 3, 0], [1, 0, 0, 2]]  # eigenvalues 3, 3, 3 and 1
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert polynomial == [27, -54, 36, -10, 1]
    assert whitening.largest_roots(polynomial, 9) == [3, 3, 3, 1]
