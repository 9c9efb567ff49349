"""The model over all series' features, the choice of seasonality and the period search, on series made up for the tests."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from tempora.functions import trend_seasonal
from tempora.operators.decomposition import detect_period, period_scores
from tempora.plans.models import compare_seasonality_modes

START = dt.datetime(2024, 1, 1)


def seasonal_values(n, multiplicative):
    """A trend that grows fourfold with a weekly cycle, as a share of it or of fixed size."""
    rng = np.random.default_rng(6)
    t = np.arange(n)
    trend, cycle = 50 + 150 * t / n, np.array([-0.3, -0.2, 0, 0.1, 0.2, 0.4, -0.2])[t % 7]
    return (trend * (1 + cycle) if multiplicative else trend + 60 * cycle) + rng.normal(0, 1.0, n)


@pytest.mark.parametrize("multiplicative", [True, False])
def test_fit_recovers_a_simulated_series(multiplicative):
    n, days = 400, np.arange(430.0)
    values = seasonal_values(430, multiplicative)
    fitted = {mode: trend_seasonal.fit(days[:n], values[:n], np.zeros(n), multiplicative=mode) for mode in (True, False)}
    parts = fitted[multiplicative].components(days, np.zeros(430))
    assert np.abs(parts["trend"] * fitted[multiplicative].y_scale - (50 + 150 * days / 430)).max() < 4
    errors = {mode: np.abs(trend_seasonal.predict(f, days[n:], np.zeros(30), 10)["yhat"] - values[n:]).mean() for mode, f in fitted.items()}
    assert errors[multiplicative] < 2.5 < errors[not multiplicative]


def test_each_series_gets_its_mode(spark):
    rows = [(name, START + dt.timedelta(days=i), float(v), i % 50 == 0) for name, mode in (("share", True), ("fixed", False)) for i, v in enumerate(seasonal_values(400, mode))]
    rows += [("short", START, 1.0, False), ("flat", START, 1.0, False), ("flat", START + dt.timedelta(days=1), 1.0, False), ("flat", START + dt.timedelta(days=2), 1.0, False)]
    found = {r["series"]: r for r in compare_seasonality_modes(spark.createDataFrame(rows, "series string, ts timestamp_ntz, y double, is_holiday boolean"), ["series"]).collect()}
    assert {k: r["mode"] for k, r in found.items()} == {"share": "multiplicative", "fixed": "additive", "flat": "additive"}
    assert found["share"]["rmse_multiplicative"] < 0.5 * found["share"]["rmse_additive"] and (found["share"]["n_train"], found["share"]["n_test"]) == (320, 80)


def test_period_scores_equal_a_direct_decomposition(spark):
    rng, rows, expected = random.Random(1), [], {}
    for name, n, cycle in (("weekly", 100, 7), ("dozen", 90, 12), ("short", 22, 7), ("tiny", 6, 2)):
        y = [1e6 + 5 * (t % cycle) + 0.1 * t + rng.random() for t in range(n)]
        rows += [(name, t, v) for t, v in enumerate(y)]
        for m in (7, 12, 24):
            if m < n / 3:
                h = m // 2
                weights = np.full(2 * h + 1, 1 / m)
                if m % 2 == 0:
                    weights[[0, -1]] /= 2
                rest = np.array(y[h : n - h]) - np.convolve(y, weights, "valid")
                phase = np.arange(h, n - h) % m
                means = np.array([rest[phase == p].mean() for p in range(m)])
                expected[name, m] = 1 - np.var(rest - means[phase]) / np.var(rest)
    known = spark.createDataFrame(rows, "k string, pos long, y double")
    found = {(r["k"], r["period"]): r["score"] for r in period_scores(known, ["k"], [7, 12, 24]).collect()}
    assert found == {k: pytest.approx(v, abs=1e-6) for k, v in expected.items()}
    best = {r["k"]: r["period"] for r in detect_period(known, ["k"], [7, 12, 24]).where("rank = 1").collect()}
    assert best == {name: max((m for k, m in expected if k == name), key=lambda m: expected[name, m], default=None) for name in best}
    assert (len(best), best["weekly"], best["tiny"]) == (4, 7, None)
