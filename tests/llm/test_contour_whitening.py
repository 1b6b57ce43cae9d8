"""Whitening against numpy's eigenvalue solver and exact whole-number arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tessera.llm.contour_whitening import count_above, fit_whitening, identity_error, leading_components, tridiagonal, whiten


def _with_spectrum(values, seed=3):
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    matrix = (turn * values) @ turn.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("spectrum", [
    np.arange(1.0, 41), np.geomspace(1e6, 1e-6, 40), np.ones(40), np.repeat([9.0, 5.0, 1.0], [5, 25, 10]),
    np.array([5.0, 3.0, 1.0] + [0.0] * 37), np.linspace(1, 1.000001, 40), np.array([2.0]), np.zeros(4)])
def test_components_equal_the_full_solution(spectrum):
    matrix = _with_spectrum(spectrum)
    values, vectors = leading_components(matrix, 32)
    expected = np.array(sorted(spectrum[spectrum > 1e-12 * spectrum.sum()], reverse=True)[:32])
    scale = max(spectrum.max(), 1e-300)
    assert len(values) == len(expected) and np.allclose(values, expected, rtol=0, atol=1e-13 * scale)
    assert np.allclose(matrix @ vectors, vectors * values, rtol=0, atol=1e-12 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_inertia_counts_eigenvalues():
    matrix = _with_spectrum(np.arange(1.0, 31))
    parts = tridiagonal(matrix)
    assert [count_above(*parts, s) for s in (0.5, 1.5, 15.2, 29.9, 31)] == [30, 29, 15, 1, 0]


def test_vectors_are_whitened_and_odd_ones_left_out(spark):
    random = np.random.default_rng(1)
    good = (random.standard_normal((300, 6)) * [4, 3, 2, 1, 0.5, 0] + [0, 9, 0, 0, 0, 2]).astype(np.float32)
    good[7] = [30000, -30000, 1, 1, 1, 2]  # products beyond the exact range of doubles
    odd = [None, [], [1.0] * 5, [1.0] * 7, [None] + [1.0] * 5, [math.nan] + [1.0] * 5, [math.inf] + [1.0] * 5, [1e30] + [1.0] * 5]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(good)] + [(0, good[0].tolist(), "x")] + [(1000 + i, v, "x") for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id int, embedding array<float>, whitened string").repartition(3)
    fitted = fit_whitening(df, components=4)

    x = [[math.floor(64 * float(c)) + 1_000_000 for c in v] for v in [*good, good[0]]]
    sums, n = [sum(c) for c in zip(*x)], len(x)
    assert (fitted.count, fitted.sums) == (n, sums)
    centred = np.array([[(n * c - s) / n for c, s in zip(v, sums)] for v in x])
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    assert np.allclose(fitted.values, values[::-1][:4], rtol=1e-9)
    assert np.allclose(fitted.explained, values[::-1][:4] / np.trace(covariance))
    own = {r["vec_id"]: r for r in whiten(df, fitted).collect()}
    assert own.keys() == set(range(300))
    expected = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    signs = np.sign((fitted.vectors * vectors[:, ::-1][:, :4]).sum(axis=0))
    for i in range(300):
        assert own[i]["deviation"] == sum((n * c - s) ** 2 for c, s in zip(x[i], sums))
        assert np.allclose(own[i]["whitened"], expected[i] * signs, atol=1e-6)
    assert identity_error(df, fitted) < 1e-9


def test_tables_without_variance(spark):
    empty = spark.createDataFrame([], "vec_id int, embedding array<double>")
    assert whiten(empty, fit_whitening(empty)).count() == 0 and identity_error(empty, fit_whitening(empty)) == 0
    same = spark.createDataFrame([(1, [1.0, 2.0]), (None, [1.0, 2.0])], "vec_id int, embedding array<double>")
    assert sorted(map(tuple, whiten(same, fit_whitening(same)).collect()), key=str) == [(1, 0, []), (None, 0, [])]
