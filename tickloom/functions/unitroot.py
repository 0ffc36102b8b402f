"""Unit-root and cointegration statistics for one series or one aligned pair.

These are the per-group kernels of the cointegration jobs: Spark aligns and
groups the series, and each group (one symbol, or one pair of symbols, at
most a few thousand daily values) is tested here with numpy.

The response-surface constants below are MacKinnon's published values for
the Dickey-Fuller distribution (1994 p-value surfaces, 2010 critical
values), for a test with a constant and for the two-variable
Engle-Granger residual test.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tickloom.functions.stats import normal_cdf

# p-value surfaces: (tau_min, tau_max, tau_star, small-p coefficients,
# large-p coefficients), coefficients in rising powers of the statistic.
ADF_CONSTANT_P = (-18.83, 2.74, -1.61, (2.1659, 1.4412, 0.038269),
                  (1.7339, 0.93202, -0.12745, -0.010368))
EG_TWO_SERIES_P = (-18.86, 0.92, -2.62, (2.92, 1.5012, 0.039796),
                   (2.1945, 0.64695, -0.29198, -0.042377))

# Critical values b0 + b1/T + b2/T^2 + b3/T^3 for 1%, 5% and 10%.
ADF_CONSTANT_CRIT = ((-3.43035, -6.5393, -16.786, -79.433),
                     (-2.86154, -2.8903, -4.234, -40.040),
                     (-2.56677, -1.5384, -2.809, 0.0))
EG_TWO_SERIES_CRIT = ((-3.89644, -10.9519, -22.527, 0.0),
                      (-3.33613, -6.1101, -6.823, 0.0),
                      (-3.04445, -4.2412, -2.720, 0.0))

PERFECT_FIT_R2 = 1 - 100 * math.sqrt(np.finfo(float).eps)


def poly(coefs, x: float) -> float:
    return sum(c * x ** i for i, c in enumerate(coefs))


def pvalue(t: float, surface) -> float:
    tau_min, tau_max, tau_star, small, large = surface
    if t > tau_max:
        return 1.0
    if t < tau_min:
        return 0.0
    return normal_cdf(poly(small if t <= tau_star else large, t))


def critical_values(nobs: int, table) -> tuple[float, float, float]:
    inv = 1.0 / nobs
    return tuple(b0 + b1 * inv + b2 * inv ** 2 + b3 * inv ** 3 for b0, b1, b2, b3 in table)


def triangle(z: np.ndarray) -> np.ndarray:
    """Upper-triangular R with Z'Z = R'R, rows up to their sign.

    The Cholesky factor of Z'Z costs a fraction of a QR factorisation. Columns
    that nearly depend on each other would lose digits there and take the QR."""
    size = np.sqrt(np.einsum("ij,ij->j", z, z))
    if size.all() and z.shape[0] > z.shape[1]:
        gram = (z.T @ z) / np.outer(size, size)
        try:
            r = np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            r = None
        if r is not None and r.diagonal().min() > 1e-3:
            return r * size
    return np.linalg.qr(z, mode="r")


@dataclass
class UnitRoot:
    t_stat: float | None
    used_lag: int | None
    nobs: int | None
    status: str


def max_lag(n: int, trend_terms: int) -> int:
    return min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - trend_terms - 1)


def _design(y: np.ndarray, k: int, rows: int, constant: bool) -> tuple[np.ndarray, np.ndarray]:
    """Regression of dy(t) on [const], y(t-1), dy(t-1..t-k) for the last rows."""
    dy = np.diff(y)
    n = len(dy)
    cols = [y[n - rows:n]]                       # y(t-1) for dy(t), t = n-rows .. n-1
    for j in range(1, k + 1):
        cols.append(dy[n - rows - j:n - j])
    if constant:
        cols.append(np.ones(rows))
    return dy[n - rows:], np.column_stack(cols)


def adf(y: np.ndarray, constant: bool = True, lags: int | None = None) -> UnitRoot:
    """Augmented Dickey-Fuller t-ratio with the lag length picked by AIC.

    Lags 0..K are compared on the rows usable at K (AIC = m ln(RSS/m) + 2p,
    ties to the smaller lag); the chosen lag is refitted on all rows it
    allows. Returns the t-ratio of y(t-1).
    """
    y = np.asarray(y, dtype=float)
    if len(y) == 0 or y.max() == y.min():
        return UnitRoot(None, None, None, "constant")
    k_max = max_lag(len(y), 1 if constant else 0) if lags is None else lags
    if k_max < 0:
        return UnitRoot(None, None, None, "too_short")
    n_diff = len(y) - 1
    rows = n_diff - k_max
    # The candidate models are nested: [const], y(t-1), dy(t-1..t-k). One QR
    # of the widest design gives every model's RSS as the tail of R's last
    # column, so the lag search costs one factorisation.
    dy, x = _design(y, k_max, rows, constant)
    lead = [x.shape[1] - 1, 0] if constant else [0]
    ordered = x[:, lead + list(range(1, k_max + 1))]
    r = triangle(np.column_stack([ordered, dy]))
    tail = r[:, -1] ** 2
    best = None
    for k in range(k_max + 1):
        p = len(lead) + k
        rss = float(tail[p:].sum())
        aic = rows * math.log(rss / rows) + 2 * p if rss > 0 else -math.inf
        if best is None or aic < best[0]:
            best = (aic, k)
    k = best[1]
    rows = n_diff - k
    dy, x = _design(y, k, rows, constant)
    p = x.shape[1]
    if rows <= p:  # as many terms as rows: nothing is left to judge the fit by
        return UnitRoot(None, k, rows, "too_short")
    # With y(t-1) last of the terms, the end of R has its coefficient and what the fit leaves.
    r = triangle(np.column_stack([x[:, 1:], x[:, 0], dy]))
    left = abs(r[p, p]) / math.sqrt(rows - p)
    if left == 0 or r[p - 1, p - 1] == 0:
        return UnitRoot(None, k, rows, "too_short")
    return UnitRoot(float(r[p - 1, p] * np.sign(r[p - 1, p - 1]) / left), k, rows, "ok")


@dataclass
class Cointegration:
    t_stat: float | None
    p_value: float | None
    crit: tuple | None
    nobs: int
    status: str


def engle_granger(y: np.ndarray, x: np.ndarray) -> Cointegration:
    """Two-step test: residuals of y on [1, x], then a no-constant ADF."""
    y = np.asarray(y, dtype=float)
    x = np.asarray(x, dtype=float)
    n = len(y)
    if n < 3:
        return Cointegration(None, None, None, n, "too_short")
    crit = critical_values(n - 1, EG_TWO_SERIES_CRIT)
    # A series that never changes explains nothing beyond the constant.
    off, dy = x - x.mean(), y - y.mean()
    slope = 0.0 if x.max() == x.min() else float(off @ dy) / float(off @ off)
    resid = dy - slope * off
    tss = float(dy @ dy)
    r2 = 1.0 - float(resid @ resid) / tss if tss > 0 else 1.0
    if r2 >= PERFECT_FIT_R2:
        return Cointegration(None, 0.0, crit, n, "perfect_fit")
    res = adf(resid, constant=False)
    if res.status != "ok":
        return Cointegration(None, None, None, n, res.status)
    return Cointegration(res.t_stat, pvalue(res.t_stat, EG_TWO_SERIES_P), crit, n, "ok")
