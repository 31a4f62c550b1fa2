"""Per-series model arithmetic run inside grouped pandas functions.

Spark groups the training matrix by series and hands each group (one series,
at most one row per month) to these NumPy routines.  They implement the model
stages: standardisation, the nearest-neighbour mutual-information score,
top-k selection, polynomial terms, ridge regression and the fit metrics.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

NEIGHBOURS = 3
PAIRWISE_ROWS = 300
MOST_UINT8 = 255


# ---------------------------------------------------------------- statistics


def standardize_stats(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Column means and population standard deviations; a constant column has its value and 1.

    Constant columns are told by their range: rounding can leave them a tiny deviation.
    """
    constant = x.max(axis=0) == x.min(axis=0)
    return np.where(constant, x[0], x.mean(axis=0)), np.where(constant, 1.0, x.std(axis=0))


def r2_score(y: np.ndarray, pred: np.ndarray) -> float:
    """1 - SSE/SST.  A constant label scores 1 for a perfect fit and 0 otherwise;
    fewer than two rows have no score (NaN)."""
    if len(y) < 2:
        return float("nan")
    sse = float(np.sum((y - pred) ** 2))
    sst = float(np.sum((y - y.mean()) ** 2))
    if sst == 0:
        return 1.0 if sse == 0 else 0.0
    return 1.0 - sse / sst


def rmse(y: np.ndarray, pred: np.ndarray) -> float:
    return float(np.sqrt(np.mean((y - pred) ** 2))) if len(y) else float("nan")


# ---------------------------------------------------------------- mutual information


@lru_cache(maxsize=64)
def harmonic_numbers(n: int) -> np.ndarray:
    """H(0..n) with H(0) = 0."""
    return np.concatenate([[0.0], np.cumsum(1.0 / np.arange(1, n + 1))])


def neighbour_radii(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Third-smallest Chebyshev distance of every point to the others.

    Points are compared within a window of their order on the axis where they lie farther apart.
    It widens for those whose distance reaches past its ends.
    """
    n = len(x)
    width = max(1, int(n**0.5) // 2)
    if np.median(np.diff(np.sort(x)[::width])) < np.median(np.diff(np.sort(y)[::width])):
        x, y = y, x
    order = np.argsort(x, kind="stable")
    a, b = x[order], y[order]
    radii, open_ = np.empty(n), np.arange(n)
    edges = np.concatenate([[-np.inf], a, [np.inf]])
    while len(open_):
        size = min(n, 2 * width + 1)
        left = []
        for part in np.array_split(open_, -(-len(open_) * size // (1 << 20))):
            first = np.clip(part - width, 0, n - size)
            near = first[:, None] + np.arange(size)
            d = np.maximum(np.abs(a[near] - a[part, None]), np.abs(b[near] - b[part, None]))
            d[np.arange(len(part)), part - first] = np.inf
            radii[order[part]] = r = np.partition(d, NEIGHBOURS - 1, axis=1)[:, NEIGHBOURS - 1]
            left.append(part[np.minimum(a[part] - edges[first], edges[first + size + 1] - a[part]) < r])
        open_, width = np.concatenate(left), 3 * width
    return radii


def count_closer(v: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """How many values, its own included, are strictly closer to each value than its radius."""
    u, where, counts = np.unique(v, return_inverse=True, return_counts=True)
    before = np.concatenate([[0], np.cumsum(counts)])
    # The differences themselves decide; limits found by adding the radius may be off by rounding.
    low = np.searchsorted(u, v - radii)
    high = np.searchsorted(u, v + radii)
    edge = np.concatenate([[-np.inf], u, [np.inf]])
    while (wider := v - edge[low] < radii).any():
        low -= wider
    while (narrower := (low < where) & (v - edge[low + 1] >= radii)).any():
        low += narrower
    while (wider := edge[high + 1] - v < radii).any():
        high += wider
    while (narrower := (high > where + 1) & (edge[high] - v >= radii)).any():
        high -= narrower
    return np.where(radii > 0, before[np.maximum(high, where + 1)] - before[np.minimum(low, where)], 0)


def pairwise_radii(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Third-smallest Chebyshev distance of every row to the others, for each column of ``x`` paired with ``y``.

    Rows are compared with one row after the other, so that all arrays stay small enough for the processor's cache.
    """
    first, second, third = (np.full(x.shape, np.inf) for _ in range(3))
    d, larger = np.empty(x.shape), np.empty(x.shape)
    for i in range(len(x)):
        np.abs(np.subtract(x, x[i], out=d), out=d)
        np.maximum(d, np.abs(y - y[i])[:, None], out=d)
        d[i] = np.inf
        np.maximum(first, d, out=larger)
        np.minimum(first, d, out=first)
        np.maximum(second, larger, out=d)
        np.minimum(second, larger, out=second)
        np.minimum(third, d, out=third)
    return third


def pairwise_closer(v: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """How many rows of ``v``, itself included, are strictly closer to each row than its radius, by column of ``radii``."""
    counts = np.zeros(radii.shape, dtype=np.int64)
    closer = np.empty(radii.shape, dtype=bool)
    for rows in np.split(v, range(MOST_UINT8, len(v), MOST_UINT8)):
        some = np.zeros(radii.shape, dtype=np.uint8)
        for row in rows:
            np.less(np.abs(v - row), radii, out=closer)
            some += closer.view(np.uint8)
        counts += some
    return counts


def mutual_information(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Nearest-neighbour (k = 3) mutual information of every column of ``x`` with ``y``.

    Both sides are scaled to unit population deviation.  For each row, ``d`` is the
    third-smallest Chebyshev distance to the other rows and ``nx``/``ny`` count the
    other rows strictly closer than ``d`` on each axis; the score is
    ``max(0, H(n-1) + H(k-1) - mean(H(nx) + H(ny)))``.  A constant column scores 0.
    """
    n, p = x.shape
    scores = np.zeros(p)
    if n <= NEIGHBOURS:
        return scores
    sy = y.std()
    if y.max() == y.min():
        return scores
    h = harmonic_numbers(n)
    ys = y / sy
    sx = x.std(axis=0)
    if n > PAIRWISE_ROWS:
        for c in np.flatnonzero(x.max(axis=0) > x.min(axis=0)):
            xs = x[:, c] / sx[c]
            radius = neighbour_radii(xs, ys)
            nx, ny = (count_closer(v, radius) - (radius > 0) for v in (xs, ys))
            scores[c] = max(0.0, h[n - 1] + h[NEIGHBOURS - 1] - (h[nx] + h[ny]).mean())
        return scores
    live = np.flatnonzero(x.max(axis=0) > x.min(axis=0))
    xs = x[:, live] / sx[live]
    radius = pairwise_radii(xs, ys)
    nx, ny = (np.ascontiguousarray((pairwise_closer(v, radius) - (radius > 0)).T) for v in (xs, ys[:, None]))
    scores[live] = np.maximum(0.0, h[n - 1] + h[NEIGHBOURS - 1] - (h[nx] + h[ny]).mean(axis=1))
    return scores


def top_k(scores: np.ndarray, k: int) -> np.ndarray:
    """0-based indices of the ``k`` best scores (rounded to 9 decimals; ties go to the
    later column), returned in column order."""
    p = len(scores)
    order = sorted(range(p), key=lambda i: (-round(float(scores[i]), 9), -i))
    return np.sort(np.array(order[: min(k, p)], dtype=int))


# ---------------------------------------------------------------- polynomial terms


@lru_cache(maxsize=128)
def exponent_table(k: int, degree: int) -> np.ndarray:
    """Exponent vectors of every monomial of ``k`` variables with total degree 1..degree,
    graded by degree (so a lower degree's terms are a prefix)."""
    rows: list[np.ndarray] = []
    prev = [(np.eye(k, dtype=int)[j], j) for j in range(k)]
    rows += [e for e, _ in prev]
    for _ in range(2, degree + 1):
        nxt = []
        for j in range(k):
            for e, last in prev:
                if last <= j:
                    e2 = e.copy()
                    e2[j] += 1
                    nxt.append((e2, j))
        rows += [e for e, _ in nxt]
        prev = nxt
    return np.array(rows, dtype=int).reshape(-1, k)


def n_terms(k: int, degree: int) -> int:
    from math import comb

    return comb(k + degree, degree) - 1


def poly_terms(z: np.ndarray, degree: int) -> np.ndarray:
    """All monomials of the columns of ``z`` up to ``degree``, in ``exponent_table`` order."""
    n, k = z.shape
    blocks = [z]
    prev = z
    prev_last = np.arange(k)
    for _ in range(2, degree + 1):
        parts, lasts = [], []
        for j in range(k):
            sel = prev_last <= j
            parts.append(prev[:, sel] * z[:, j : j + 1])
            lasts.append(np.full(int(sel.sum()), j))
        prev = np.concatenate(parts, axis=1) if parts else np.empty((n, 0))
        prev_last = np.concatenate(lasts) if lasts else np.empty(0, dtype=int)
        blocks.append(prev)
    return np.concatenate(blocks, axis=1)


# ---------------------------------------------------------------- ridge


class RidgePath:
    """Ridge fits of one design for many penalties, sharing one eigen-decomposition.

    Minimises ``sum((y - b - t.w)^2) + alpha * |w|^2`` with an unpenalised
    intercept.  When terms outnumber rows the dual (rows x rows) system is solved.
    """

    def __init__(self, t: np.ndarray, y: np.ndarray):
        self.mu = t.mean(axis=0)
        self.ym = float(y.mean())
        tc = t - self.mu
        yc = y - self.ym
        self.tc = tc
        n, p = tc.shape
        self.dual = p > n
        gram = tc @ tc.T if self.dual else tc.T @ tc
        self.s, self.v = np.linalg.eigh(gram)
        self.s = np.maximum(self.s, 0.0)
        self.proj = self.v.T @ (yc if self.dual else tc.T @ yc)

    def coefficients(self, alpha: float) -> tuple[np.ndarray, float]:
        sol = self.v @ (self.proj / (self.s + alpha))
        w = self.tc.T @ sol if self.dual else sol
        return w, self.ym - float(self.mu @ w)


def ridge(t: np.ndarray, y: np.ndarray, alpha: float) -> tuple[np.ndarray, float]:
    return RidgePath(t, y).coefficients(alpha)


# ---------------------------------------------------------------- pipeline


def fit_pipeline(x: np.ndarray, y: np.ndarray, k: int, degree: int, alpha: float) -> dict:
    """Standardise, keep the top-k features by mutual information, expand, fit ridge."""
    mean, scale = standardize_stats(x)
    z = (x - mean) / scale
    kept = top_k(mutual_information(z, y), k)
    terms = poly_terms(z[:, kept], degree)
    w, b = ridge(terms, y, alpha)
    return {
        "kept": kept,
        "means": mean[kept],
        "scales": scale[kept],
        "exponents": exponent_table(len(kept), degree),
        "coefficients": w,
        "intercept": b,
        "degree": degree,
    }


def predict(model: dict, x: np.ndarray) -> np.ndarray:
    z = (x[:, model["kept"]] - model["means"]) / model["scales"]
    return poly_terms(z, model["degree"]) @ model["coefficients"] + model["intercept"]


def term_products(a: np.ndarray, b: np.ndarray, degrees: tuple[int, ...]) -> dict[int, np.ndarray]:
    """For each degree, ``poly_terms(a, degree) @ poly_terms(b, degree).T`` without the terms themselves.

    The products of all terms of one degree sum up to the complete homogeneous polynomial of the
    columns' products, which grows column by column.
    """
    top = max(degrees)
    sums = np.zeros((top + 1, len(a), len(b)))
    sums[0] = 1.0
    for x, y in zip(a.T, b.T):
        both = np.outer(x, y)
        for d in range(1, top + 1):
            sums[d] += both * sums[d - 1]
    upto = np.cumsum(sums[1:], axis=0)
    return {d: upto[d - 1] for d in degrees}


def ridge_predictions(gram: np.ndarray, cross: np.ndarray, y: np.ndarray, alphas: np.ndarray) -> np.ndarray:
    """Ridge predictions, one column per penalty, from the products of the fitted rows' terms with
    each other (``gram``) and of the predicted rows' terms with theirs (``cross``)."""
    mean = gram.mean(axis=0)
    centred = gram - mean - (mean - mean.mean())[:, None]
    crossed = cross - mean - (cross.mean(axis=1) - mean.mean())[:, None]
    s, v = np.linalg.eigh(centred)
    sol = v @ ((v.T @ (y - y.mean()))[:, None] / (np.maximum(s, 0.0)[:, None] + alphas))
    return y.mean() + crossed @ sol


def r2_columns(y: np.ndarray, pred: np.ndarray) -> np.ndarray:
    """``r2_score`` of every column of ``pred``."""
    if len(y) < 2:
        return np.full(pred.shape[1], np.nan)
    sse = ((y[:, None] - pred) ** 2).sum(axis=0)
    sst = float(np.sum((y - y.mean()) ** 2))
    return np.where(sse == 0, 1.0, 0.0) if sst == 0 else 1.0 - sse / sst


def grid_scores(
    x: np.ndarray,
    y: np.ndarray,
    folds: np.ndarray,
    ks: tuple[int, ...],
    degrees: tuple[int, ...],
    alphas: tuple[float, ...],
) -> np.ndarray:
    """Mean R² over the folds for every (alpha, degree, k) setting, refitting every
    stage on each fold's complement.  Shape (len(alphas), len(degrees), len(ks)).

    Where a setting has more terms than rows, only products of rows are formed, never the terms.
    """
    fold_ids = [f for f in (1, 2, 3) if np.any(folds == f)]
    out = np.zeros((len(alphas), len(degrees), len(ks)))
    penalties = np.array(alphas, dtype=float)
    for f in fold_ids:
        fit, ev = folds != f, folds == f
        mean, scale = standardize_stats(x[fit])
        z_fit = (x[fit] - mean) / scale
        z_ev = (x[ev] - mean) / scale
        mi = mutual_information(z_fit, y[fit])
        for ki, k in enumerate(ks):
            kept = top_k(mi, k)
            a, b = z_fit[:, kept], z_ev[:, kept]
            many = tuple(d for d in degrees if n_terms(len(kept), d) > len(a))
            grams, crosses = (term_products(r, a, many) if many else {} for r in (a, b))
            for di, d in enumerate(degrees):
                if d in grams:
                    pred = ridge_predictions(grams[d], crosses[d], y[fit], penalties)
                else:
                    path, terms = RidgePath(poly_terms(a, d), y[fit]), poly_terms(b, d)
                    pred = np.column_stack([terms @ w + c for w, c in map(path.coefficients, alphas)])
                out[:, di, ki] += r2_columns(y[ev], pred)
    return out / max(len(fold_ids), 1)


def best_setting(scores: np.ndarray) -> tuple[int, int, int]:
    """Index (alpha, degree, k) of the highest score; ties go to the earliest setting
    with alpha varying slowest and k fastest.  NaN never wins."""
    flat = np.where(np.isnan(scores), -np.inf, scores).ravel()
    idx = int(np.argmax(flat))
    return tuple(int(i) for i in np.unravel_index(idx, scores.shape))
