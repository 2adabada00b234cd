"""Principal components, compared with numpy's own on the whole matrix."""

import numpy as np
import pytest

from sluice.llm.whitening import deviations, eigenvalues_above, fixed_point, leading_components, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def symmetric(values, seed=0):
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return q @ np.diag(values) @ q.T


@pytest.mark.parametrize("values", [
    np.arange(1.0, 41), 2.0 ** np.arange(30), np.r_[np.ones(20), 5.0], np.r_[np.full(12, 3.0), np.ones(12)],
    np.r_[np.zeros(10), 1e-3, 7.0], np.r_[np.linspace(1, 1.001, 30), 1e6], [4.0], np.r_[[1.0] * 7, [1 + 1e-9] * 3, [0.5] * 4]])
def test_leading_components(values):
    a = symmetric(values)
    a = (a + a.T) / 2
    found, vectors = leading_components(a, 8)
    wanted = sorted((v for v in values if v > 0), reverse=True)[:8]
    assert np.allclose(found, wanted, rtol=1e-11, atol=1e-13 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(wanted)), atol=1e-12)
    assert np.abs(a @ vectors - vectors * found).max() < 1e-12 * max(values)


def test_inertia_counts_eigenvalues():
    a = symmetric(np.arange(20.0))
    assert [eigenvalues_above(a, s) for s in (-0.5, 3.5, 18.5, 19.5)] == [20, 16, 1, 0]
    assert eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


def test_deviations_are_exact_beyond_64_bits():
    x = np.array([[3, -5], [1 << 40, 7]])
    total = [int(v) for v in x.sum(0)]
    for n in (2, 10 ** 9):
        assert [int(d) for d in deviations(x, n, total)] == [
            sum((n * int(v) - t) ** 2 for v, t in zip(row, total)) for row in x]


def test_whitened_vectors_against_numpy(spark):
    rng = np.random.default_rng(3)
    points = (rng.normal(size=(300, 12)) * np.arange(1, 13) * 0.05).astype(np.float32)
    rows = [(k, p.tolist(), "x") for k, p in enumerate(points)]
    rows += [(0, points[0].tolist(), None), (900, None, ""), (901, [None] + [0.1] * 11, ""), (902, [float("nan")] * 12, ""),
             (903, [float("inf")] * 12, ""), (904, [], ""), (None, points[5].tolist(), "")]
    got = whiten(fixed_point(spark.createDataFrame(rows, SCHEMA).repartition(3))).collect()
    used = np.concatenate([points, points[:1], points[5:6]])
    x = np.floor(used.astype(float) * 1024).astype(int) + 100_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 302 * 8 and {r.n for r in got} == {302} and sum(r.vec_id is None for r in got) == 8
    centred = x - x.mean(0)
    for r in got:
        k = -r.component
        row = 5 if r.vec_id is None else r.vec_id
        assert abs(abs(r.whitened) - abs(centred[row] @ vectors[:, k]) / values[k] ** 0.5) < 1e-8
        assert int(r.deviation) == int(((302 * x[row] - x.sum(0)) ** 2).sum())
        assert abs(r.explained - values[k] / values.sum()) < 1e-10 and r.identity_error < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    for rows in ([], [(1, [0.5, 0.5], "")], [(k, [0.5, 0.25], "") for k in range(4)]):
        assert whiten(fixed_point(spark.createDataFrame(rows, SCHEMA))).collect() == []
    assert {r.component for r in whiten(fixed_point(spark.createDataFrame([(1, [0.0, 1.0], ""), (2, [1.0, 1.0], "")], SCHEMA))).collect()} == {1}
    with pytest.raises(ValueError, match="different lengths"):
        whiten(fixed_point(spark.createDataFrame([(1, [0.0, 1.0], ""), (2, [1.0], "")], SCHEMA)))
