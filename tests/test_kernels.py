"""The per-series model arithmetic against closed forms and brute force."""

import tracemalloc

import numpy as np
import pytest

from monthcast.operators import kernels as K


def test_ridge_closed_form():
    w, b = K.ridge(np.array([[-1.0], [0.0], [1.0]]), np.array([1.0, 2.0, 6.0]), 1.0)
    assert w[0] == pytest.approx(5 / 3) and b == pytest.approx(3.0)


def test_ridge_dual_matches_primal():
    rng = np.random.default_rng(1)
    t = rng.normal(size=(8, 20))
    y = rng.normal(size=8)
    w, b = K.ridge(t, y, 0.3)
    tc = t - t.mean(0)
    w2 = np.linalg.solve(tc.T @ tc + 0.3 * np.eye(20), tc.T @ (y - y.mean()))
    assert np.allclose(w, w2) and b == pytest.approx(y.mean() - t.mean(0) @ w2)


def test_metrics_examples():
    y, p = np.array([1.0, 2.0, 3.0]), np.array([2.0, 3.0, 4.0])
    assert K.rmse(y, p) == pytest.approx(1.0)
    assert K.r2_score(y, p) == pytest.approx(-0.5)
    assert K.r2_score(np.ones(3), np.ones(3)) == 1.0
    assert K.r2_score(np.ones(3), np.zeros(3)) == 0.0
    assert np.isnan(K.r2_score(np.ones(1), np.ones(1)))


def test_standardize_constant_column():
    x = np.array([[1.0, 5.0], [2.0, 5.0], [3.0, 5.0]])
    mean, scale = K.standardize_stats(x)
    z = (x - mean) / scale
    assert np.allclose(z[:, 0], [-1.224745, 0, 1.224745], atol=1e-6) and np.all(z[:, 1] == 0)


def brute_mi(x, y):
    n = len(x)
    x, y = x / x.std(), y / y.std()
    h = K.harmonic_numbers(n)
    tot = 0.0
    for i in range(n):
        dx, dy = np.abs(x - x[i]), np.abs(y - y[i])
        d = np.maximum(dx, dy)
        d[i] = np.inf
        r = np.sort(d)[2]
        dx[i] = dy[i] = np.inf
        tot += h[(dx < r).sum()] + h[(dy < r).sum()]
    return max(0.0, h[n - 1] + h[2] - tot / n)


def test_mutual_information_brute_force():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(120, 3))
    x[:, 2] = np.round(x[:, 2])  # repeated values exercise ties
    y = x[:, 0] * 2 + rng.normal(size=120) * 0.3
    got = K.mutual_information(x, y)
    for j in range(3):
        assert got[j] == pytest.approx(brute_mi(x[:, j], y))
    assert K.mutual_information(np.c_[np.ones(10)], rng.normal(size=10))[0] == 0.0


def test_top_k_ties_prefer_later_column():
    assert list(K.top_k(np.array([0.5, 0.2, 0.5, 0.1]), 1)) == [2]
    assert list(K.top_k(np.array([0.5, 0.2, 0.5, 0.1]), 3)) == [0, 1, 2]
    assert list(K.top_k(np.array([0.1, 0.2]), 10)) == [0, 1]


def test_polynomial_terms_by_exponent():
    z = np.array([[2.0, 3.0]])
    terms = K.poly_terms(z, 2)[0]
    exps = K.exponent_table(2, 2)
    by_exp = {tuple(e): v for e, v in zip(exps, terms)}
    assert by_exp == {(1, 0): 2.0, (0, 1): 3.0, (2, 0): 4.0, (1, 1): 6.0, (0, 2): 9.0}
    assert len(K.exponent_table(10, 7)) == 19447 == K.n_terms(10, 7)
    assert len({tuple(e) for e in K.exponent_table(4, 3)}) == K.n_terms(4, 3)


def test_grid_prefers_earliest_tie():
    scores = np.zeros((2, 2, 2))
    scores[1, 0, 0] = scores[0, 1, 1] = 0.7
    assert K.best_setting(scores) == (0, 1, 1)
    scores[:] = np.nan
    scores[1, 1, 1] = -5.0
    assert K.best_setting(scores) == (1, 1, 1)


@pytest.mark.parametrize("decimals", [12, 1, 0])
def test_mutual_information_of_many_rows_equals_all_pairs(monkeypatch, decimals):
    rng = np.random.default_rng(6)
    x = rng.lognormal(size=(250, 1)).round(decimals)
    y = (rng.normal(size=250) + x[:, 0]).round(decimals)
    pairs = K.mutual_information(x, y)
    monkeypatch.setattr(K, "PAIRWISE_ROWS", 3)
    assert K.mutual_information(x, y) == pairs


def test_mutual_information_does_not_compare_all_pairs_of_many_rows():
    """All pairs of these rows would take tens of gigabytes."""
    x = np.random.default_rng(7).normal(size=(60000, 1))
    assert K.mutual_information(x, x[:, 0] ** 2)[0] > 1


def test_grid_scores_equal_explicit_fits_without_forming_more_terms_than_rows(monkeypatch):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(18, 6))
    y = x[:, 1] * x[:, 2] + 0.1 * rng.normal(size=18)
    folds = np.repeat([1, 2, 3], 6)
    ks, degrees, alphas = (2, 4), (1, 3, 5), (1.0, 0.01)
    expected = np.zeros((2, 3, 2))
    for (ai, a), (di, d), (ki, k), f in ((a, d, k, f) for a in enumerate(alphas) for d in enumerate(degrees) for k in enumerate(ks) for f in (1, 2, 3)):
        fit = folds != f
        expected[ai, di, ki] += K.r2_score(y[~fit], K.predict(K.fit_pipeline(x[fit], y[fit], k, d, a), x[~fit])) / 3
    explicit = K.poly_terms

    def small_terms(z, degree):
        assert K.n_terms(z.shape[1], degree) <= 12
        return explicit(z, degree)

    monkeypatch.setattr(K, "poly_terms", small_terms)
    assert np.allclose(K.grid_scores(x, y, folds, ks, degrees, alphas), expected, rtol=1e-6)


def test_scoring_compares_rows_in_small_arrays():
    """Distances of all rows to all others at once don't fit the processor's cache, and take over twice the time."""
    draw = np.random.default_rng(8)
    x, y = np.round(draw.normal(size=(299, 60)), 1), np.round(draw.normal(size=299), 1)
    tracemalloc.start()
    K.mutual_information(x, y)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5_000_000
    distances = np.maximum(np.abs(x[:, None] - x[None]), np.abs(y[:, None] - y[None])[:, :, None])
    distances[np.arange(299), np.arange(299)] = np.inf
    radii = np.sort(distances, axis=0)[2]
    assert np.array_equal(K.pairwise_radii(x, y), radii)
    assert np.array_equal(K.pairwise_closer(x, radii), (np.abs(x[:, None] - x[None]) < radii).sum(axis=0))
