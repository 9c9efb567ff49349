"""Backtests with only what was booked by the forecast day, against a rebuild of the history for each fold."""

import datetime as dt
import math
import random

from tempora.operators.baselines import BASELINE_MODELS
from tempora.plans.as_known import backtest_known
from tempora.plans.backtest import Folds

START = dt.datetime(2024, 1, 1)


def bookings():
    """Made up for the test: late, corrected, withdrawn and never booked days, and one booked all at once."""
    rng = random.Random(8)
    rows, booking = [], 0
    for series in ("a", "b", "late"):
        for day in range(60):
            if rng.random() < 0.1:
                continue
            at, when = START + dt.timedelta(days=day), 0.5 if rng.random() < 0.7 else rng.choice([1, 2, 9, 30, -2])
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                booking += 1
                booked = START + dt.timedelta(days=58.5) if series == "late" else at + dt.timedelta(days=when)
                rows.append((series, at, rng.choice([None, *(round(rng.uniform(-5, 99), 2) for _ in range(8))]), booked, booking))
                when += rng.choice([0, 1, 20])
    return rows + rows[::7]


def rebuilt(rows, before):
    latest = {}
    for _, day, y, booked, number in sorted(rows, key=lambda r: (r[3], r[4])):
        if booked < before and day < before:
            latest[day] = y
    return [(d, y) for d, y in sorted(latest.items()) if y is not None]


def forecast(model, train, day, m=7):
    values, n = [y for _, y in train], len(train)
    recent, step = values[-m:][::-1], (day - train[-1][0]).days
    if model == "naive":
        return values[-1]
    if model == "mean":
        return sum(values) / n
    if model == "moving_average":
        return sum(recent) / len(recent)
    if model == "weighted_ma":
        weights = [math.exp((m - 1 - i) / (m - 1)) for i in range(len(recent))]
        return sum(w * y for w, y in zip(weights, recent)) / sum(weights)
    back = m - (step - 1) % m
    return values[-back] if back <= n else values[-1]


def test_each_fold_knows_what_was_booked(spark):
    rows, folds = bookings(), Folds("expanding", window=10, step=4, horizon=6)
    expected = {}
    finals = []
    for series in ("a", "b", "late"):
        own = [r for r in rows if r[0] == series]
        final = rebuilt(own, dt.datetime(2030, 1, 1))
        finals += [(series, i, day, y) for i, (day, y) in enumerate(final)]
        for fold in range((len(final) - 16) // 4 + 1):
            tests, train = final[10 + 4 * fold : 16 + 4 * fold], final[: 10 + 4 * fold]
            known = rebuilt(own, tests[0][0])
            for model in BASELINE_MODELS:
                scores = []
                for basis in (known, train):
                    errors = [y - forecast(model, basis, day) for day, y in tests] if basis else []
                    scores += [math.sqrt(sum(e * e for e in errors) / 6), sum(map(abs, errors)) / 6] if basis else [None, None]
                expected[series, model, fold] = tests[0][0], len(known), len(train), *scores
    table = spark.createDataFrame(rows, "k string, day timestamp_ntz, y double, booked_at timestamp_ntz, booking_id long")
    final = spark.createDataFrame(finals, "k string, pos long, ts timestamp_ntz, y double")
    found = backtest_known(table, final, ["k"], folds).collect()
    assert len(found) == len(expected) > 100 and any(r["n_known"] == 0 for r in found)
    for row in found:
        want = expected[row["k"], row["model"], row["fold"]]
        assert tuple(row)[3:6] == want[:3]
        for got, value in zip(tuple(row)[6:], want[3:], strict=True):
            assert (got is None) == (value is None) and (got is None or math.isclose(got, value, rel_tol=1e-9, abs_tol=1e-9)), (row, want)
