"""Whitened vectors against a plain eigendecomposition, and the eigenvalue solver on difficult matrices."""

import math

import numpy as np
import pytest

from citysense.llm.whitening import OFFSET, eigenvalues_above, leading_components, whiten


def matrices():
    rng = np.random.default_rng(1)
    wide, few = rng.standard_normal((200, 40)), rng.standard_normal((5, 30))
    return {"random": np.cov(wide.T), "few vectors": np.cov(few.T, bias=True), "equal": np.eye(20),
            "clusters": np.diag([5.0] * 10 + [1.0] * 3 + [0.1] * 20), "falling": np.diag(10.0 ** -np.arange(20)),
            "zero diagonal": np.array([[1.0, 1.0], [1.0, 1.0]]), "single": np.array([[3.0]]), "none": np.zeros((4, 4)),
            "empty": np.zeros((0, 0))}


@pytest.mark.parametrize("name", matrices())
def test_leading_components(name):
    matrix = matrices()[name]
    values, vectors = leading_components(matrix)
    expected = np.linalg.eigvalsh(matrix)[::-1]
    expected = expected[expected > 1e-13 * expected.sum()][:16]
    assert values == pytest.approx(expected, rel=1e-6, abs=1e-14)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max(initial=0) < 1e-12
    assert np.abs(matrix @ vectors - vectors * values).max(initial=0) < 1e-12 * expected.max(initial=1)


def test_inertia_counts_eigenvalues():
    rng = np.random.default_rng(2)
    for _ in range(20):
        matrix = rng.standard_normal((9, 9))
        matrix = matrix + matrix.T - np.diag(np.diag(matrix)) * 2  # a zero diagonal needs pivots of two rows
        assert eigenvalues_above(matrix, 0.0) == (np.linalg.eigvalsh(matrix) > 0).sum()


def test_same_rows_as_a_plain_decomposition(spark):
    rng = np.random.default_rng(3)
    rows = [(n, (rng.standard_normal(6) * [9, 5, 3, 2, 1, 0.5] + 1000).tolist()) for n in range(300)]
    rows += [(n, rows[0][1]) for n in range(300, 400)] + [rows[5], rows[5]]
    unusable = [(900, None), (901, [1.0, None] + [0.0] * 4), (902, [math.nan] * 6), (903, [math.inf] * 6), (None, [1.0] * 6)]
    short = [(904, [1000.0] * 5)]
    table = spark.createDataFrame(rows + unusable + short, "vec_id long, embedding array<double>").selectExpr("*", "'a' as component")
    got = whiten(table.repartition(4), most=4).collect()

    x = {n: [math.floor(64 * c) + OFFSET for c in v + [0.0] * (6 - len(v))] for n, v in rows + short}
    fitted = sorted(set(map(tuple, x.values())))
    count, sums = len(fitted), [sum(column) for column in zip(*fitted)]
    away = np.array([[(count * a - s) / count for a, s in zip(v, sums)] for v in fitted])
    values, vectors = np.linalg.eigh(away.T @ away / count)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == 4 * len(rows + short)
    signs = {}
    for r in got:
        centred = [(count * a - s) / count for a, s in zip(x[r["vec_id"]], sums)]
        plain = float(np.dot(centred, vectors[:, r["component"] - 1]) / math.sqrt(values[r["component"] - 1]))
        if abs(plain) > 0.1:
            sign = signs.setdefault(r["component"], np.sign(plain * r["whitened"]))
            assert sign * r["whitened"] == pytest.approx(plain, rel=1e-9, abs=1e-9)
        assert r["deviation"] == sum((count * a - s) ** 2 for a, s in zip(x[r["vec_id"]], sums))
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-9)
        assert r["n"] == count and r["identity_error"] < 1e-9
    assert len({r["identity_error"] for r in got}) == 1


def test_tables_without_variance_and_values_beyond_a_long(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, []), (2, None)], schema)).count() == 0
    far = whiten(spark.createDataFrame([(1, [1e9, 2.0]), (2, [-1e9, 2.0])], schema)).collect()
    assert [(r["component"], r["deviation"], abs(r["whitened"])) for r in far] == [(1, None, pytest.approx(1.0))] * 2
