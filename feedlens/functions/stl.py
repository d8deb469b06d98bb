"""STL: Seasonal-Trend decomposition using Loess (Cleveland et al., 1990).

A NumPy implementation of the published procedure for one evenly spaced
series: an inner loop of detrending, cycle-subseries smoothing, low-pass
filtering of the seasonal part and trend smoothing, and an outer loop of
bisquare robustness weights.  Every point is fitted (no jumps).  Loess fits
are vectorised over all points of a pass.  Spark calls it once per series
through ``applyInPandas``, so each series is decomposed in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class STLParams:
    period: int
    seasonal: int = 7
    trend: int | None = None
    low_pass: int | None = None
    seasonal_deg: int = 1
    trend_deg: int = 1
    low_pass_deg: int = 1
    inner: int = 2
    outer: int = 15

    def resolved(self) -> "STLParams":
        trend = self.trend
        if trend is None:
            trend = int(np.ceil(1.5 * self.period / (1 - 1.5 / self.seasonal)))
            trend += (trend % 2) == 0
        low_pass = self.low_pass
        if low_pass is None:
            low_pass = self.period + 1
            low_pass += (low_pass % 2) == 0
        return STLParams(self.period, self.seasonal, trend, low_pass, self.seasonal_deg, self.trend_deg,
                         self.low_pass_deg, self.inner, self.outer)


def _loess(y: np.ndarray, xs: np.ndarray, left: np.ndarray, right: np.ndarray, span: int, deg: int,
           rw: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Local fits of each row of y (positions 1..n) at points xs using windows [left, right] (1-based).

    ``y`` and ``rw`` are (rows, n) arrays fitted with the same windows; returns
    the fitted values and a flag telling whether each fit was possible.
    """
    n = y.shape[1]
    width = int((right - left).max()) + 1
    j = left[:, None] + np.arange(width)[None, :]
    valid = j <= right[:, None]
    jc = np.clip(j, 1, n)
    h = np.maximum(xs - left, right - xs).astype(float)
    if span > n:
        h = h + (span - n) // 2
    r = np.abs(jc - xs[:, None])
    h9, h1 = 0.999 * h[:, None], 0.001 * h[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        w0 = np.where(r <= h1, 1.0, (1.0 - (r / h[:, None]) ** 3) ** 3)
    w0 = np.where(valid & (r <= h9), w0, 0.0)
    w = np.broadcast_to(w0, (y.shape[0],) + w0.shape)
    if rw is not None:
        w = w * rw[:, jc - 1]
    a = w.sum(axis=-1)
    ok = a > 0
    w = np.where(ok[..., None], w / np.where(ok, a, 1.0)[..., None], 0.0)
    if deg > 0:
        a1 = (w * jc).sum(axis=-1)
        c = (w * (jc - a1[..., None]) ** 2).sum(axis=-1)
        use = ok & (h > 0) & (np.sqrt(c) > 0.001 * (n - 1))
        b = np.where(use, (xs - a1) / np.where(use, c, 1.0), 0.0)
        w = np.where(use[..., None], w * (b[..., None] * (jc - a1[..., None]) + 1.0), w)
    fit = (w * y[:, jc - 1]).sum(axis=-1)
    return fit, ok


def _smooth(y: np.ndarray, span: int, deg: int, rw: np.ndarray | None) -> np.ndarray:
    """Loess fit at every point of each row of y with ``span`` neighbours."""
    n = y.shape[1]
    if n < 2:
        return y.copy()
    xs = np.arange(1, n + 1, dtype=float)
    if span >= n:
        left = np.ones(n, dtype=int)
        right = np.full(n, n, dtype=int)
    else:
        half = (span + 1) // 2
        left = np.clip(np.arange(1, n + 1) - half + 1, 1, n - span + 1)
        right = left + span - 1
    fit, ok = _loess(y, xs, left, right, span, deg, rw)
    return np.where(ok, fit, y)


def _cycle_subseries(y: np.ndarray, period: int, span: int, deg: int, rw: np.ndarray | None) -> np.ndarray:
    """Smooth each cycle-subseries and extend it by one point at both ends (length n + 2 * period).

    Subseries of equal length are smoothed together as the rows of one array.
    """
    n = len(y)
    out = np.zeros(n + 2 * period)
    lengths = [len(range(j, n, period)) for j in range(period)]
    for k in sorted(set(lengths)):
        cols = [j for j in range(period) if lengths[j] == k]
        idx = np.array([np.arange(j, n, period) for j in cols])
        sub = y[idx]
        srw = None if rw is None else rw[idx]
        smooth = _smooth(sub, span, deg, srw)
        ext = np.empty((len(cols), k + 2))
        ext[:, 1:-1] = smooth
        fit, ok = _loess(sub, np.array([0.0]), np.array([1]), np.array([min(span, k)]), span, deg, srw)
        ext[:, 0] = np.where(ok[:, 0], fit[:, 0], smooth[:, 0])
        fit, ok = _loess(sub, np.array([k + 1.0]), np.array([max(1, k - span + 1)]), np.array([k]), span, deg, srw)
        ext[:, -1] = np.where(ok[:, 0], fit[:, 0], smooth[:, -1])
        for row, j in enumerate(cols):
            out[j::period][: k + 2] = ext[row]
    return out


def _moving_average(x: np.ndarray, length: int) -> np.ndarray:
    c = np.cumsum(np.concatenate([[0.0], x]))
    return (c[length:] - c[:-length]) / length


def _robustness_weights(y: np.ndarray, fit: np.ndarray) -> np.ndarray:
    r = np.abs(y - fit)
    cmad = 6.0 * np.median(r)
    c9, c1 = 0.999 * cmad, 0.001 * cmad
    with np.errstate(divide="ignore", invalid="ignore"):
        w = (1.0 - (r / cmad) ** 2) ** 2
    return np.where(r <= c1, 1.0, np.where(r <= c9, w, 0.0))


def stl(y, params: STLParams) -> dict[str, np.ndarray]:
    """Decompose ``y`` into trend, seasonal and residual (observed = trend + seasonal + resid)."""
    p = params.resolved()
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < 2 * p.period:
        raise ValueError("a series needs at least two full periods")
    trend = np.zeros(n)
    season = np.zeros(n)
    rw = None
    for outer in range(p.outer + 1):
        for _ in range(p.inner):
            c = _cycle_subseries(y - trend, p.period, p.seasonal, p.seasonal_deg, rw)
            low = _moving_average(_moving_average(_moving_average(c, p.period), p.period), 3)
            low = _smooth(low[None, :], p.low_pass, p.low_pass_deg, None)[0]
            season = c[p.period : p.period + n] - low
            trend = _smooth((y - season)[None, :], p.trend, p.trend_deg, None if rw is None else rw[None, :])[0]
        if outer < p.outer:
            rw = _robustness_weights(y, trend + season)
    return {"observed": y, "trend": trend, "seasonal": season, "resid": y - trend - season}
