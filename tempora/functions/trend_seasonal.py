"""Piecewise-linear trend plus Fourier seasonality plus holidays, for one series (NumPy only).

The additive model of Taylor and Letham (2018): time is scaled to [0, 1] over the history and
``y`` by ``max(abs(y))``; the trend is ``m + k t + sum_j delta_j (t - s_j)+`` with up to 25
changepoints ``s_j`` at evenly spaced rows of the first 80 percent of the history; yearly (10
harmonics), weekly (3) and daily (4) Fourier terms enter when the history allows them; one
holiday regressor enters when the history has holidays. The fit is the posterior mode: Laplace
prior (scale 0.05) on the slope changes, Gaussian priors on the rest. It alternates a weighted
ridge solve (the L1 term by iteratively reweighted least squares) with a closed-form noise
update. With multiplicative seasonality the seasonal and holiday terms are shares of the trend,
``trend (1 + seasonal)``; the same solve then runs on the model linearised around the last round. Bounds are 80 percent quantiles of sampled futures: new changepoints at the history's
rate with Laplace slope changes of the fitted mean size, plus Gaussian noise.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

DAY_US = 86_400_000_000
# (name, period in days, harmonics, minimum history in days, spacing must be below, in days)
SEASONALITIES = [("yearly", 365.25, 10, 730.0, math.inf), ("weekly", 7.0, 3, 14.0, 7.0), ("daily", 1.0, 4, 2.0, 1.0)]
CHANGEPOINT_PRIOR, SEASON_PRIOR, HOLIDAY_PRIOR, TREND_PRIOR, NOISE_PRIOR = 0.05, 10.0, 10.0, 5.0, 0.5


def fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    """sin and cos of 2 pi i t / P for i = 1..order, t in days since the epoch."""
    cols = []
    for i in range(1, order + 1):
        ang = 2 * math.pi * i * days / period
        cols += [np.sin(ang), np.cos(ang)]
    return np.column_stack(cols)


def changepoint_rows(n: int, n_changepoints: int = 25, fraction: float = 0.8) -> np.ndarray:
    """Rows of the candidate changepoints: j (h - 1) / c rounded half to even, j = 1..c."""
    hist = int(math.floor(n * fraction))
    c = min(n_changepoints, hist - 1)
    if c <= 0:
        return np.zeros(0, dtype=int)
    return np.round(np.linspace(0, hist - 1, c + 1)).astype(int)[1:]


@dataclass
class TrendSeasonalFit:
    y_scale: float
    t0: float
    t_span: float
    k: float
    m: float
    cp_t: np.ndarray
    deltas: np.ndarray
    seasons: dict = field(default_factory=dict)
    holiday_beta: float | None = None
    sigma: float = 0.0
    multiplicative: bool = False

    def components(self, days: np.ndarray, holiday: np.ndarray) -> dict:
        t = (days - self.t0) / self.t_span
        trend = self.m + self.k * t + (np.maximum(t[:, None] - self.cp_t[None, :], 0.0) @ self.deltas if len(self.deltas) else 0.0)
        out = {"trend": trend}
        level = trend if self.multiplicative else 1.0
        for name, period, order, _, _ in SEASONALITIES:
            beta = self.seasons.get(name)
            out[name] = level * (fourier(days, period, order) @ beta) if beta is not None else None
        out["holidays"] = level * self.holiday_beta * holiday if self.holiday_beta is not None else None
        return out


def _linearised(x: np.ndarray, ys: np.ndarray, beta: np.ndarray, n_trend: int) -> tuple[np.ndarray, np.ndarray]:
    """Design and target of ``trend (1 + seasonal)`` around ``beta``; the first ``n_trend`` columns are the trend's."""
    trend, season = x[:, :n_trend] @ beta[:n_trend], x[:, n_trend:] @ beta[n_trend:]
    return np.hstack([x[:, :n_trend] * (1 + season)[:, None], x[:, n_trend:] * trend[:, None]]), ys + trend * season


def fit(days: np.ndarray, y: np.ndarray, holiday: np.ndarray, iters: int = 60, multiplicative: bool = False) -> TrendSeasonalFit:
    """Posterior-mode fit; ``days`` is time in days (float), ``holiday`` a 0/1 indicator."""
    n = len(y)
    order = np.argsort(days, kind="stable")
    days, y, holiday = days[order], y[order], holiday[order]
    y_scale = float(np.max(np.abs(y))) or 1.0
    ys = y / y_scale
    t0, span = float(days[0]), float(days[-1] - days[0]) or 1.0
    t = (days - t0) / span
    cp_t = t[changepoint_rows(n)]
    blocks = [np.ones((n, 1)), t[:, None]]
    prior = [1 / TREND_PRIOR ** 2, 1 / TREND_PRIOR ** 2]
    if len(cp_t):
        blocks.append(np.maximum(t[:, None] - cp_t[None, :], 0.0))
    spacing = float(np.min(np.diff(days))) if n > 1 else math.inf
    names = []
    for name, period, k, min_days, max_spacing in SEASONALITIES:
        if span >= min_days and spacing < max_spacing:
            blocks.append(fourier(days, period, k))
            names.append((name, 2 * k))
    use_holidays = bool(np.any(holiday > 0))
    if use_holidays:
        blocks.append(holiday[:, None].astype(float))
    x = np.hstack(blocks)
    n_cp = len(cp_t)
    n_season = sum(w for _, w in names)
    ridge = np.array(prior + [0.0] * n_cp + [1 / SEASON_PRIOR ** 2] * n_season
                     + ([1 / HOLIDAY_PRIOR ** 2] if use_holidays else []))
    is_cp = np.zeros(x.shape[1], dtype=bool)
    is_cp[2:2 + n_cp] = True
    n_trend, plain, target = 2 + n_cp, x, ys
    if multiplicative:  # start from a straight line without seasons
        beta = np.zeros(x.shape[1])
        beta[:2] = np.linalg.lstsq(x[:, :2], ys, rcond=None)[0]
    else:
        beta = np.linalg.lstsq(x, ys, rcond=None)[0] if n > x.shape[1] else np.zeros(x.shape[1])
    sigma2 = max(float(np.var(ys - x @ beta)), 1e-6)
    xtx, xty = x.T @ x, x.T @ ys
    for _ in range(iters):
        if multiplicative:
            x, target = _linearised(plain, ys, beta, n_trend)
            xtx, xty = x.T @ x, x.T @ target
        pen = ridge.copy()
        pen[is_cp] = 1.0 / (CHANGEPOINT_PRIOR * np.maximum(np.abs(beta[is_cp]), 1e-6))
        new = np.linalg.solve(xtx / sigma2 + np.diag(pen), xty / sigma2)
        rss = float(np.sum((target - x @ new) ** 2))
        # noise update: minimise rss / (2 s^2) + n log s + s^2 / (2 prior^2)
        a = 1.0 / NOISE_PRIOR ** 2
        sigma2 = max((-n + math.sqrt(n * n + 4 * a * rss)) / (2 * a), 1e-12)
        done = np.max(np.abs(new - beta)) < 1e-8
        beta = new
        if done:
            break
    deltas = np.where(np.abs(beta[is_cp]) < 1e-7, 0.0, beta[is_cp])
    fitted = TrendSeasonalFit(y_scale, t0, span, float(beta[1]), float(beta[0]), cp_t, deltas, sigma=math.sqrt(sigma2), multiplicative=multiplicative)
    pos = 2 + n_cp
    for name, width in names:
        fitted.seasons[name] = beta[pos:pos + width]
        pos += width
    if use_holidays:
        fitted.holiday_beta = float(beta[pos])
    return fitted


def predict(model: TrendSeasonalFit, days: np.ndarray, holiday: np.ndarray, samples: int = 1000,
            interval: float = 0.8, seed: int = 0) -> dict:
    """Point forecast, bounds and components (in data units) at ``days``."""
    comp = model.components(days, holiday)
    total = comp["trend"] + sum(v for k, v in comp.items() if k != "trend" and v is not None)
    rng = np.random.default_rng(seed)
    t = (days - model.t0) / model.t_span
    future = t > 1.0
    trend_noise = np.zeros((samples, len(days)))
    if np.any(future) and len(model.cp_t):
        t_max = float(t.max())
        rate = len(model.cp_t) * (t_max - 1.0)
        scale = float(np.mean(np.abs(model.deltas))) + 1e-8
        for s in range(samples):
            k = rng.poisson(rate)
            if k == 0:
                continue
            where = rng.uniform(1.0, t_max, size=k)
            dl = rng.laplace(0.0, scale, size=k)
            trend_noise[s] = np.maximum(t[None, :] - where[:, None], 0.0).T @ dl
    draws = total[None, :] + trend_noise + rng.normal(0.0, model.sigma, size=(samples, len(days)))
    lo, hi = np.quantile(draws, [(1 - interval) / 2, (1 + interval) / 2], axis=0)
    s = model.y_scale
    out = {"yhat": total * s, "yhat_lower": lo * s, "yhat_upper": hi * s}
    for k, v in comp.items():
        out[k] = None if v is None else v * s
    return out
