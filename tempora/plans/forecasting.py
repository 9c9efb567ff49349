"""Baseline forecasting and model comparison jobs over the curated shop takings and meter series.

Each job takes a Spark session and the folder holding the raw tables and returns a DataFrame;
jobs that publish a table write it under the session's output folder (see ``tempora.session``).
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.operators import feature_model
from tempora.operators.baselines import BASELINE_MODELS, forecast_baselines
from tempora.operators.evaluation import (
    accuracy_report,
    error_stats,
    errors_by_calendar,
    leaderboard,
)
from tempora.plans.backtest import Folds, backtest, backtest_errors, backtest_summary
from tempora.plans.inputs import TAKINGS_SERIES_SQL, known_meters, known_takings
from tempora.plans.preparation import store_meter_features
from tempora.session import persisted_by, table_path, write_table
from tempora.sources.curate import METER_KEYS, TAKINGS_KEYS

K = TAKINGS_KEYS
FC_COLS = [*K, "model", "step", "ts", "yhat"]


def _one(model: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return forecast_baselines(known_takings(spark, tables_dir), K, [model], m=7, w=7, horizon=30)

    job.__name__ = f"forecast_{model}"
    job.__doc__ = f"30-day {model} forecast of every takings series (period and window 7)."
    return job


forecast_naive = _one("naive")
forecast_mean = _one("mean")
forecast_moving_average = _one("moving_average")
forecast_weighted_ma = _one("weighted_ma")
forecast_seasonal_naive = _one("seasonal_naive")


def forecast_all_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five baselines for every takings series, window equal to the period 7, 30 days ahead."""
    return forecast_baselines(known_takings(spark, tables_dir), K, BASELINE_MODELS, m=7, w=7, horizon=30)


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First floor(0.8 n) known values of each series are 'train', the rest 'test'."""
    known = known_takings(spark, tables_dir)
    n = F.count(F.lit(1)).over(Window.partitionBy(*K))
    out = known.withColumn("n", n).withColumn(
        "split", F.when(F.col("pos") < F.floor(F.col("n") * 0.8), F.lit("train")).otherwise(F.lit("test"))
    )
    return out.select(*K, F.col("pos").alias("t"), "ts", "y", "split")


def _holdout_errors(known: DataFrame, keys: list[str], m: int, mase_period: int):
    errors, folds = backtest_errors(known, keys, Folds("holdout", horizon=None), m=m, w=m, mase_period=mase_period)
    return errors.drop("fold", "train_start", "train_end", "test_start", "test_end"), folds.drop("fold")


def holdout_forecast_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baselines fitted on each series' first 80 percent, paired with the held-out actuals by step."""
    errors, _ = _holdout_errors(known_takings(spark, tables_dir), K, 7, 7)
    return errors.select(*K, "model", "step", "ts", "y", "yhat", "e", "abs_e")


def holdout_report(known: DataFrame, keys: list[str], m: int, mase_period: int) -> tuple[DataFrame, DataFrame]:
    errors, _ = _holdout_errors(known, keys, m, mase_period)
    rep = accuracy_report(errors, [*keys, "model"])
    return errors.drop("mase_den"), rep


REPORT_COLS = ["n", "mse", "rmse", "mae", "mape", "smape", "r2", "rmse_pct", "mase", "score", "grade"]


def holdout_accuracy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full accuracy report of each baseline on each series' held-out 20 percent."""
    _, rep = holdout_report(known_takings(spark, tables_dir), K, 7, 7)
    return rep.select(*K, "model", *REPORT_COLS)


def holdout_score_and_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, rep = holdout_report(known_takings(spark, tables_dir), K, 7, 7)
    return rep.select(*K, "model", "score", "grade")


def holdout_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, rep = holdout_report(known_takings(spark, tables_dir), K, 7, 7)
    return leaderboard(rep, K).select(*K, "model", "rank", "rmse", "mae", "mape", "r2", "smape", "mase")


def holdout_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out residuals of each series' lowest-RMSE baseline."""
    errors, rep = holdout_report(known_takings(spark, tables_dir), K, 7, 7)
    winners = leaderboard(rep, K).filter(F.col("rank") == 1).select(*K, "model")
    return errors.join(winners, [*K, "model"], "left_semi").select(*K, "model", "step", "ts", "y", "yhat", "e")


def holdout_error_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    errors, _ = _holdout_errors(known_takings(spark, tables_dir), K, 7, 7)
    return error_stats(errors, [*K, "model"])


def holdout_errors_by_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    errors, _ = _holdout_errors(known_takings(spark, tables_dir), K, 7, 7)
    return errors_by_calendar(errors, [*K, "model"])


TOURNAMENT_COLS = ["rank", "rmse", "mae", "mape", "smape", "r2", "mase", "score", "grade"]


def run_tournament(spark: SparkSession, known: DataFrame, keys: list[str], m: int, name: str) -> DataFrame:
    """Hold out 20 percent, forecast with all baselines, score, rank; publish board and winner residuals.

    The curated input feeds several branches (test rows, fold states, scaling denominators,
    residuals); it is persisted by series for the two writes, so the raw tables are read, deduplicated
    and shuffled by series once, and released when both tables are written.
    """
    with persisted_by(known, keys, "pos") as known:
        errors, rep = holdout_report(known, keys, m, m)
        board = leaderboard(rep, keys).select(*keys, "model", *TOURNAMENT_COLS)
        stored = write_table(board, spark, f"{name}_leaderboard")
        winners = stored.filter(F.col("rank") == 1).select(*keys, "model")
        residuals = errors.join(winners, [*keys, "model"], "left_semi").select(*keys, "model", "step", "ts", "y", "yhat", "e")
        write_table(residuals, spark, f"{name}_winner_residuals")
    return stored


def baseline_tournament(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every takings series: hold out the last 20 percent, run all baselines (period 7), rank by RMSE."""
    return run_tournament(spark, known_takings(spark, tables_dir), K, 7, "baseline_tournament")


def meter_baseline_tournament(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every meter series with a daily cycle: period 24 intervals, MASE at lag 24, ranked by RMSE."""
    known = known_meters(spark, tables_dir).drop("interval_min")
    return run_tournament(spark, known, METER_KEYS, 24, "meter_baseline_tournament")


def future_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' winning baseline refitted on all history and forecast 30 days ahead."""
    known = known_takings(spark, tables_dir)
    board = baseline_tournament(spark, tables_dir)
    winners = board.filter(F.col("rank") == 1).select(*K, "model")
    fc = forecast_baselines(known, K, BASELINE_MODELS, m=7, w=7, horizon=30)
    out = fc.join(winners, [*K, "model"], "left_semi").select(
        *FC_COLS, F.lit(None).cast("double").alias("yhat_lower"), F.lit(None).cast("double").alias("yhat_upper")
    )
    return write_table(out, spark, "future_forecast")


def feature_model_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next readings of every meter in its last 20 percent, from one model over all meters' features; the model is stored.

    Without any training pair, the last value is repeated.
    """
    stored = store_meter_features(spark, tables_dir, lambda rows: feature_model.add_targets(rows, METER_KEYS))
    pairs = stored.where("target IS NOT NULL")
    tests = pairs.where("NOT training")
    if pairs.where("training").isEmpty():
        predicted = tests.withColumn("yhat", F.col("y"))
    else:
        path = table_path(spark, f"feature_model/{uuid.uuid4().hex}")
        feature_model.fit(pairs, METER_KEYS).write().save(path)
        predicted = feature_model.predict(PipelineModel.load(path), tests)
    return predicted.select("meter_id", (F.col("t") + 1).alias("t"), F.col("target_ts").alias("ts"), F.col("target").alias("y"), "yhat")


def _bt(kind: str, **kw):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return backtest(known_takings(spark, tables_dir), K, Folds(kind, **kw), m=7, w=7, mase_period=7)

    job.__name__ = f"backtest_{kind}"
    job.__doc__ = f"{kind} backtest of the five baselines on every takings series."
    return job


backtest_holdout = _bt("holdout", horizon=None)
backtest_rolling = _bt("rolling", window=100, step=10, horizon=30)
backtest_expanding = _bt("expanding", window=50, step=10, horizon=30)
backtest_kfold = _bt("kfold", k=5, horizon=30)


def rolling_backtest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and spread of the rolling backtest's metrics per series and model."""
    return backtest_summary(backtest_rolling(spark, tables_dir), K)


def backtest_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baselines refitted at calendar cutoffs (initial 730, period 180, horizon 365 days)."""
    from tempora.plans.backtest import cutoff_backtest

    return cutoff_backtest(known_takings(spark, tables_dir), K, 730, 180, 365, m=7)


def horizon_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors by horizon of the calendar-cutoff backtest, smoothed over the nearest 10 percent."""
    from tempora.plans.backtest import horizon_metrics as by_horizon

    return by_horizon(backtest_cutoffs(spark, tables_dir), K)


def train_mean_forecaster(train, horizon: int):
    """Sample user forecaster: the mean of the training values, refusing negative means."""
    mean = float(train["y"].mean())
    if mean < 0:
        raise ValueError("negative mean")
    return [mean] * horizon


def custom_forecaster(spark: SparkSession, tables_dir: str, func=train_mean_forecaster) -> DataFrame:
    """Rolling backtest (window 100, step 10, horizon 30) of a user forecasting function."""
    from tempora.plans.backtest import custom_backtest

    return custom_backtest(known_takings(spark, tables_dir), K, func, Folds("rolling", window=100, step=10, horizon=30))


# Reference SQL (DuckDB) of the split and two baseline forecasts, over the raw tables.
HOLDOUT_SPLIT_SQL = TAKINGS_SERIES_SQL + """
SELECT shop_id, dept_key, pos AS t, ts, y,
       CASE WHEN pos < floor(n * 0.8) THEN 'train' ELSE 'test' END AS split
FROM known
"""

FORECAST_NAIVE_SQL = TAKINGS_SERIES_SQL + """
, last AS (SELECT shop_id, dept_key, arg_max(y, pos) AS yhat, max(ts) AS last_ts FROM known GROUP BY shop_id, dept_key)
SELECT shop_id, dept_key, 'naive' AS model, CAST(h AS INT) AS step, last_ts + to_days(CAST(h AS INT)) AS ts, yhat
FROM last CROSS JOIN range(1, 31) AS r(h)
"""

FORECAST_MEAN_SQL = TAKINGS_SERIES_SQL + """
, agg AS (SELECT shop_id, dept_key, avg(y) AS yhat, max(ts) AS last_ts FROM known GROUP BY shop_id, dept_key)
SELECT shop_id, dept_key, 'mean' AS model, CAST(h AS INT) AS step, last_ts + to_days(CAST(h AS INT)) AS ts, yhat
FROM agg CROSS JOIN range(1, 31) AS r(h)
"""

FORECAST_MOVING_AVERAGE_SQL = TAKINGS_SERIES_SQL + """
, agg AS (SELECT shop_id, dept_key, avg(y) FILTER (WHERE n - pos <= 7) AS yhat, max(ts) AS last_ts
          FROM known GROUP BY shop_id, dept_key)
SELECT shop_id, dept_key, 'moving_average' AS model, CAST(h AS INT) AS step,
       last_ts + to_days(CAST(h AS INT)) AS ts, yhat
FROM agg CROSS JOIN range(1, 31) AS r(h)
"""
