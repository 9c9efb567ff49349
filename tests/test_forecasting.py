"""Baseline forecasts, accuracy metrics and backtest folds on hand-worked series."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tempora.operators.baselines import forecast_baselines
from tempora.operators.evaluation import accuracy_report, forecast_errors, leaderboard
from tempora.plans.backtest import Folds, backtest_errors, horizon_metrics
from tempora.sources.curate import non_null_series

from series_helpers import daily

SERIES = [10, 20, 30, 12, 22, 32, 14, 24, 34]


def known(df):
    return non_null_series(df, ["sid"])


def test_baselines_hand_worked(make_series):
    fc = forecast_baselines(known(make_series(daily(SERIES))), ["sid"], m=3, w=3, horizon=4)
    got = {(r.model, r.step): r.yhat for r in fc.collect()}
    assert got[("naive", 1)] == 34
    assert got[("mean", 2)] == pytest.approx(22)
    assert got[("moving_average", 3)] == pytest.approx(24)
    assert got[("weighted_ma", 1)] == pytest.approx(27.201567, abs=1e-6)
    assert [got[("seasonal_naive", h)] for h in (1, 2, 3, 4)] == [14, 24, 34, 14]


def test_seasonal_naive_short_series(make_series):
    fc = forecast_baselines(known(make_series(daily([5, 6]))), ["sid"], ["seasonal_naive"], m=3, horizon=3)
    assert [r.yhat for r in fc.orderBy("step").collect()] == [6, 5, 6]


def test_weighted_ma_renormalises_short_series(make_series):
    fc = forecast_baselines(known(make_series(daily([4, 8]))), ["sid"], ["weighted_ma"], m=7, w=7, horizon=1)
    w1, w2 = math.exp(5 / 6), math.exp(1.0)
    assert fc.first().yhat == pytest.approx((4 * w1 + 8 * w2) / (w1 + w2))


def test_forecast_dates_follow_last_stamp(make_series):
    fc = forecast_baselines(known(make_series(daily([1, None, 3]))), ["sid"], ["naive"], horizon=2)
    rows = fc.orderBy("step").collect()
    assert [r.ts.isoformat() for r in rows] == ["2024-01-04T00:00:00", "2024-01-05T00:00:00"]


def test_metrics_hand_worked(spark, make_series):
    train = known(make_series(daily(SERIES)))
    actual = spark.createDataFrame([("a", h, None, float(v)) for h, v in enumerate([100, 0, 50, 50], 1)],
                                   "sid string, step int, ts timestamp_ntz, y double")
    fcst = spark.createDataFrame([("a", "m", h, float(v)) for h, v in enumerate([90, 10, 50, 70], 1)],
                                 "sid string, model string, step int, yhat double")
    errors = forecast_errors(actual, fcst, ["sid"])
    lag3 = F.lag("y", 3).over(Window.partitionBy("sid").orderBy("pos"))
    den = train.withColumn("d", F.abs(F.col("y") - lag3)).groupBy("sid").agg(F.avg("d").alias("mase_den"))
    r = accuracy_report(errors, ["sid", "model"], den).first()
    assert r.mse == pytest.approx(150)
    assert r.rmse == pytest.approx(12.247449, abs=1e-6)
    assert r.mae == pytest.approx(10)
    assert r.mape == pytest.approx(16.666667, abs=1e-6)
    assert r.smape == pytest.approx(60.964912, abs=1e-6)
    assert r.r2 == pytest.approx(0.88)
    assert r.rmse_pct == pytest.approx(24.494897, abs=1e-6)
    assert r.mase == pytest.approx(5)
    assert r.score == pytest.approx(73.916627, abs=1e-6)
    assert r.grade == "B"


def test_all_zero_metrics(spark):
    errors = spark.createDataFrame([("a", "m", 1, None, 0.0, 0.0, 0.0, 0.0)],
                                   "sid string, model string, step int, ts timestamp_ntz, y double, yhat double, e double, abs_e double")
    r = accuracy_report(errors, ["sid", "model"]).first()
    assert r.mape == 0 and r.smape == 0 and math.isinf(r.rmse_pct)


def test_leaderboard_null_last_and_ties(spark):
    rep = spark.createDataFrame([("a", "x", 2.0), ("a", "b", 2.0), ("a", "c", None), ("a", "d", 1.0)],
                                "sid string, model string, rmse double")
    got = {r.model: r.rank for r in leaderboard(rep, ["sid"]).collect()}
    assert got == {"d": 1, "b": 2, "x": 3, "c": 4}


def _fold_bounds(spark, n, folds):
    df = spark.createDataFrame(daily(range(n)), "sid string, ts timestamp_ntz, t bigint, y double")
    _, table = backtest_errors(known(df), ["sid"], folds, m=7)
    return sorted((r.fold, r.train_start, r.train_end, r.test_start, r.test_end) for r in table.collect())


def test_fold_counts(spark):
    assert len(_fold_bounds(spark, 200, Folds("rolling", window=100, step=10, horizon=30))) == 8
    assert len(_fold_bounds(spark, 200, Folds("expanding", window=50, step=10, horizon=30))) == 13
    kf = _fold_bounds(spark, 200, Folds("kfold", k=5, horizon=30))
    assert [f[3] for f in kf] == [35, 68, 101, 134, 167]
    hold = _fold_bounds(spark, 200, Folds("holdout", horizon=None))
    assert hold == [(0, 0, 160, 160, 200)]
    assert _fold_bounds(spark, 125, Folds("rolling", window=100, step=10, horizon=30)) == []


def test_backtest_forecasts_match_refit(spark):
    """A fold's forecast equals a forecaster fitted on exactly that fold's training rows."""
    values = [float((i * 7) % 11 + i / 3) for i in range(160)]
    df = spark.createDataFrame(daily(values), "sid string, ts timestamp_ntz, t bigint, y double")
    errors, _ = backtest_errors(known(df), ["sid"], Folds("rolling", window=100, step=10, horizon=30), m=7)
    row = errors.filter((F.col("fold") == 2) & (F.col("model") == "moving_average") & (F.col("step") == 1)).first()
    assert row.yhat == pytest.approx(sum(values[113:120]) / 7)
    row = errors.filter((F.col("fold") == 1) & (F.col("model") == "mean") & (F.col("step") == 5)).first()
    assert row.yhat == pytest.approx(sum(values[10:110]) / 100)


def test_horizon_metrics_do_not_depend_on_row_order(spark):
    rows = [("a", "m", h, float(10 + h), float(10 + h - e)) for h in (1, 2, 3) for e in (1.0, 3.0)]
    schema = "k string, model string, horizon_days int, y double, yhat double"
    measure = lambda r: {x.horizon_days: x.mse for x in horizon_metrics(spark.createDataFrame(r, schema), ["k"], 0.5).collect()}
    forward, backward = measure(rows), measure(rows[::-1])
    assert forward == backward and forward == pytest.approx({2: 5.0, 3: 5.0})
