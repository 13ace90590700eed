"""Whitened vectors against an eigendecomposition of their covariance on one machine."""

import numpy as np
import pytest

from streamkeep.llm import whitening


def _table(spark, rows, kind="double"):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], f"vec_id long, embedding array<{kind}>")


@pytest.mark.parametrize("kind, offset", [("double", 0.0), ("bigint", 1_000_000)])
def test_equal_to_the_eigenvectors_of_the_covariance(spark, kind, offset):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) * 40 + offset
    x = np.floor(x).astype(np.int64) if kind == "bigint" else x
    vectors = _table(spark, x.tolist(), kind)
    fitted = whitening.fit(vectors)
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    assert fitted.deviations == pytest.approx(np.sqrt(values[::-1]), rel=1e-9)
    assert np.abs(np.sum(fitted.components * axes.T[::-1], axis=1)) == pytest.approx(np.ones(12), abs=1e-9)
    assert fitted.explained.sum() == pytest.approx(1)
    whitened = whitening.whiten(vectors, fitted, most=5)
    found = np.array([r["whitened"] for r in whitened.orderBy("vec_id").collect()])
    expected = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.abs(found) == pytest.approx(np.abs(expected), abs=1e-7)
    assert whitening.identity_error(whitened) < 1e-9


def test_equal_deviations_and_missing_directions(spark):
    """Corners of a cube in a space with two more dimensions: three equal components and no others."""
    corners = [[a, b, c, 7.0, a + 1] for a in (-1.0, 1.0) for b in (-1.0, 1.0) for c in (-1.0, 1.0)]
    fitted = whitening.fit(_table(spark, corners * 3))
    assert fitted.deviations == pytest.approx([2 ** 0.5, 1, 1])
    assert whitening.identity_error(whitening.whiten(_table(spark, corners), fitted)) < 1e-9


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [[1.0, 2.0], None, [], [1.0, None], [nan, 1.0], [inf, 1.0], [3.0, 1.0], [3.0, 1.0], [1.0, 2.0, 3.0]]
    table = _table(spark, rows).selectExpr("*", "'x' AS whitened", "1 AS n")
    kept = whitening.usable(table)
    assert sorted(r["vec_id"] for r in kept.collect()) == [0, 6, 7]
    found = whitening.whiten(kept, whitening.fit(kept)).orderBy("vec_id").collect()
    assert [len(r["whitened"]) for r in found] == [1, 1, 1] and found[1]["whitened"] == found[2]["whitened"] and found[0]["n"] == 1
    assert whitening.fit(table.limit(0)) is None
    same = _table(spark, [[1.0, 2.0]] * 3)
    assert [r["whitened"] for r in whitening.whiten(same, whitening.fit(same)).collect()] == [[]] * 3
    assert whitening.identity_error(whitening.whiten(same, whitening.fit(same))) == 0
