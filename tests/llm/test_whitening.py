"""Whitening against plain numpy, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from farelane.llm.whitening import fit_whitening, identity_error, refine_eigenvectors, usable_vectors

SCHEMA = "vec_id long, embedding array<double>, id string, vector int"


@pytest.mark.parametrize("values", [
    [9.0, 4.0, 1.0, 0.5],
    [5.0, 5.0, 5.0, 1.0, 1.0 + 1e-12, 0.0, 0.0, 3.0],
    [1e6, 1.0, 1.0, 1.0 - 1e-9, 1e-6, 0.0, 2.0, 2.0 + 1e-14],
    [0.0, 0.0],
])
def test_refined_vectors_solve_the_matrix_to_double_precision(values):
    rng = np.random.default_rng(1)
    turn, _ = np.linalg.qr(rng.normal(size=(len(values), len(values))))
    a = turn * np.array(values) @ turn.T
    a = (a + a.T) / 2
    rough = np.linalg.eigh(a.astype(np.float32))[1]
    found, x = refine_eigenvectors(a, rough)
    assert np.allclose(found, sorted(values, reverse=True), rtol=0, atol=1e-14 * max(1, *values))
    assert np.abs(x.T @ x - np.eye(len(a))).max() < 1e-13
    assert np.abs(a @ x - x * found).max() < 1e-14 * max(1, *values)


def test_matches_numpy_and_leaves_out_unusable_vectors(spark):
    rng = np.random.default_rng(2)
    x = np.floor(rng.normal(size=(300, 5)) * [90, 50, 20, 9, 4]) + 1_000_000
    rows = [(i, v.tolist(), "extra", 1) for i, v in enumerate(x)]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0]]
    rows += [(1000 + i, v, None, None) for i, v in enumerate(odd)] + [rows[0]]
    x = np.vstack([x, x[:1]])
    vectors = usable_vectors(spark.createDataFrame(rows, SCHEMA))
    fit = fit_whitening(vectors, components=3)
    out = fit.apply(vectors)
    found = out.orderBy("id").toPandas()
    order = np.argsort([r[0] for r in rows if r[0] < 1000], kind="stable")
    assert found["id"].tolist() == sorted([*range(300), 0])

    centred = x - x.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(x))
    want = (centred @ directions[:, ::-1][:, :3] / np.sqrt(variances[::-1][:3]))[order]
    got = np.array(found["whitened"].tolist())
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    whole = x.astype(int)
    assert found["squared_deviation"].tolist() == ((len(x) * whole - whole.sum(axis=0)) ** 2).sum(axis=1)[order].tolist()
    assert identity_error(out) < 1e-12
    assert np.isclose(fit.total_variance, variances.sum())


def test_tables_without_variance_or_rows(spark):
    one = usable_vectors(spark.createDataFrame([(1, [2.0, 3.0], "a", 1)] * 2, SCHEMA))
    out = fit_whitening(one).apply(one)
    assert [r["whitened"] for r in out.collect()] == [[None, None]] * 2 and identity_error(out) is None
    none = usable_vectors(spark.createDataFrame([(1, None, "a", 1)], SCHEMA))
    assert fit_whitening(none).apply(none).collect() == [] and identity_error(fit_whitening(none).apply(none)) is None


def test_large_and_fractional_vectors(spark):
    rows = [(i, [1e14 * i, 0.0], "a", 1) for i in range(3)]
    large = usable_vectors(spark.createDataFrame(rows, SCHEMA))
    assert all(r["squared_deviation"] is None for r in fit_whitening(large).apply(large).where("id <> 1").collect())
    parts = usable_vectors(spark.createDataFrame([(i, [i / 2, 0.25], "a", 1) for i in range(4)], SCHEMA))
    assert all(r["squared_deviation"] is None for r in fit_whitening(parts).apply(parts).collect())
