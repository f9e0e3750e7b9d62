"""Exact spectra and whitened vectors against plain computations."""

from __future__ import annotations

import numpy as np
import pytest

from feedtally.llm import exact_spectrum, whitening

KINDS = "vec_id long, embedding array<double>, whitened string, n int"


def plain_polynomial(matrix: list[list[int]]) -> list[int]:
    """The characteristic polynomial by the traces of powers, constant term first."""
    a = np.array(matrix, dtype=object)
    size, turned, found = len(a), np.zeros_like(a), [1]
    for k in range(1, size + 1):
        turned = a @ (turned + found[-1] * np.eye(size, dtype=int).astype(object))
        found.append(-sum(turned[i, i] for i in range(size)) // k)
    return [int(x) for x in found[::-1]]


@pytest.mark.parametrize("size,most", [(1, 5), (2, 1), (5, 3), (9, 10**12)])
def test_characteristic_polynomials_are_exact(spark, size, most):
    rng = np.random.default_rng(size)
    for rank in {1, size}:
        half = rng.integers(-most, most + 1, (rank, size)).astype(object)
        matrix = [[int(x) for x in row] for row in half.T @ half]
        assert exact_spectrum.characteristic_polynomial(spark, matrix) == plain_polynomial(matrix)


def test_equal_and_zero_and_close_roots():
    # (x - 7)^2 (x - 3) x^2, and two roots that differ by one in 10^15
    roots = exact_spectrum.largest_roots([0, 0, -147, 91, -17, 1], 5)
    assert [round(a / (1 << b), 12) for a, b in roots] == [7, 7, 3]
    near = 10**15
    roots = exact_spectrum.largest_roots([near * (near + 1), -2 * near - 1, 1], 2)
    assert [(a + (1 << b - 1)) >> b for a, b in roots] == [near + 1, near]
    vectors = exact_spectrum.null_vectors([[near, 0], [0, near + 1]], roots)
    assert np.allclose(np.abs(vectors), [[0, 1], [1, 0]], atol=1e-15)
    equal = exact_spectrum.null_vectors([[4, 0, 0], [0, 4, 0], [0, 0, 1]], [(4, 0), (4, 0)])
    assert np.allclose(equal @ equal.T, np.eye(2)) and np.allclose(equal[:, 2], 0)


def checked(spark, vectors: list, ids: list) -> None:
    table = spark.createDataFrame([(i, x, "kept out of the way", 1) for i, x in zip(ids, vectors)], KINDS)
    usable = [(i, x) for i, x in zip(ids, vectors) if x is not None and all(c is not None and np.isfinite(c) for c in x)]
    width = max(len(x) for _, x in usable)
    steps = np.array([[int(np.floor(256 * c)) for c in x] + [0] * (width - len(x)) for _, x in usable])
    once = np.unique(steps, axis=0)
    n, sums = len(once), once.sum(axis=0)
    values, turned = np.linalg.eigh(np.cov(once.T.astype(float), bias=True))
    spread = values[::-1][:4]
    spread = spread[spread > 1e-6]
    model = whitening.fit(table)
    found = sorted(whitening.whiten(table, model).collect(), key=lambda row: row.vec_id)
    assert model.n == n and [row.vec_id for row in found] == sorted(i for i, _ in usable)
    assert np.allclose(model.explained, spread / values.sum(), rtol=1e-9) and model.identity_error < 1e-9
    order = np.argsort([i for i, _ in usable], kind="stable")
    expected = ((steps - once.mean(axis=0)) @ turned[:, ::-1][:, : len(spread)] / np.sqrt(spread))[order]
    given = np.array([row.whitened for row in found])
    assert np.allclose(given * np.sign((given * expected).sum(axis=0)), expected, atol=1e-7)
    assert [int(row.deviation) for row in found] == [sum((n * int(c) - int(s)) ** 2 for c, s in zip(x, sums)) for x in steps[order]]


def test_vectors_are_whitened_as_by_a_plain_eigendecomposition(spark):
    rng = np.random.default_rng(12)
    plain = (rng.standard_normal((300, 7)) * [5, 4, 3, 2, 1, 1, 1]).tolist()
    odd = [None, [None] * 7, [float("nan")] * 7, [float("inf")] + [0.0] * 6, [], [1.0, -2.0], [-0.0] * 7]
    checked(spark, plain + plain[:90] + [plain[0]] * 200 + odd, list(range(590 + len(odd))))


def test_vectors_in_a_plane_and_large_entries(spark):
    rng = np.random.default_rng(4)
    flat = rng.integers(-9, 9, (80, 2)) @ np.array([[1, 0, 2, 0, 0], [0, 3, 1, 0, 0]])
    checked(spark, flat.astype(float).tolist(), list(range(80)))
    checked(spark, (rng.integers(-(10**6), 10**6, (60, 3)) * 1_000.0).tolist(), list(range(60)))


def test_tables_without_spread(spark):
    table = spark.createDataFrame([(1, [2.0, 3.0], "", 1), (None, [2.0, 3.0], "", 1), (2, None, "", 1)], KINDS)
    model = whitening.fit(table)
    assert (model.n, model.explained, model.identity_error) == (1, [], None)
    assert [(row.vec_id, row.deviation, row.whitened) for row in whitening.whiten(table, model).orderBy("vec_id").collect()] == [(None, 0, []), (1, 0, [])]
    for nothing in (table.where("false"), table.where("vec_id = 2")):
        assert whitening.fit(nothing) is None and whitening.whiten(nothing, None).count() == 0
