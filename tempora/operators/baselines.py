"""Baseline forecasters: naive, mean, moving average, weighted moving average, seasonal naive.

Every baseline is a function of a few running quantities at the last training row: the last
value, the training mean and the most recent ``max(m, w)`` values. ``baseline_state`` computes
those quantities for *every* row of every series in one window pass, so that a forecast made at
any cutoff is a lookup instead of a refit. Backtests use this to score hundreds of folds without
copying training rows per fold.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.functions.columns import add_steps

BASELINE_MODELS = ["naive", "mean", "moving_average", "weighted_ma", "seasonal_naive"]


def baseline_state(
    known: DataFrame,
    keys: list[str],
    m: int = 7,
    w: int | None = None,
    train_window: int | None = None,
    mase_period: int | None = None,
) -> DataFrame:
    """Add the state of a forecaster trained on the rows up to and including this one.

    ``known`` holds the known values of each series numbered ``pos`` = 0..n-1. With
    ``train_window`` the training rows are the last ``train_window`` rows (a rolling window);
    without it they start at position 0. Added columns: ``n_train``, ``train_mean``, ``recent``
    (values at this row and the ones before it, newest first) and ``mase_den`` (mean absolute
    seasonal difference over the training rows, for MASE).
    """
    w = m if w is None else w
    depth = max(m, w)
    win = Window.partitionBy(*keys).orderBy("pos")
    if train_window is None:
        frame = win.rowsBetween(Window.unboundedPreceding, 0)
        n_train = (F.col("pos") + 1).cast("bigint")
    else:
        frame = win.rowsBetween(-(train_window - 1), 0)
        n_train = F.least(F.col("pos") + 1, F.lit(train_window)).cast("bigint")
    out = known.withColumn("n_train", n_train).withColumn("train_mean", F.avg("y").over(frame))
    out = out.withColumn("recent", F.array(*[F.lag("y", j).over(win) if j else F.col("y") for j in range(depth)]))
    if mase_period:
        d = F.abs(F.col("y") - F.lag("y", mase_period).over(win))
        out = out.withColumn("_sdiff", d)
        if train_window is None:
            den = F.avg("_sdiff").over(frame)
        elif train_window - 1 - mase_period >= 0:
            den = F.avg("_sdiff").over(win.rowsBetween(-(train_window - 1 - mase_period), 0))
        else:
            den = F.lit(None).cast("double")
        out = out.withColumn("mase_den", den).drop("_sdiff")
    return out


def _recent(j: int) -> F.Column:
    return F.element_at(F.col("recent"), j + 1)


def baseline_yhat(model: str, m: int, w: int, step: F.Column) -> F.Column:
    """Forecast of one baseline at ``step`` from the state columns of ``baseline_state``."""
    n = F.col("n_train")
    if model == "naive":
        return _recent(0)
    if model == "mean":
        return F.col("train_mean")
    if model == "moving_average":
        k = F.least(n, F.lit(w))
        total = sum((F.when(F.lit(j) < k, _recent(j)).otherwise(0.0) for j in range(w)), F.lit(0.0))
        return total / k
    if model == "weighted_ma":
        if w == 1:
            return _recent(0)
        k = F.least(n, F.lit(w))
        weights = [math.exp((w - (j + 1)) / (w - 1)) for j in range(w)]
        num = sum((F.when(F.lit(j) < k, _recent(j) * wt).otherwise(0.0) for j, wt in enumerate(weights)), F.lit(0.0))
        den = sum((F.when(F.lit(j) < k, F.lit(wt)).otherwise(0.0) for j, wt in enumerate(weights)), F.lit(0.0))
        return num / den
    if model == "seasonal_naive":
        r = F.lit(m) - F.pmod(step - 1, F.lit(m))
        return F.when(r > n, _recent(0)).otherwise(F.element_at(F.col("recent"), r.cast("int")))
    raise ValueError(f"unknown baseline model: {model}")


def with_baseline_forecasts(rows: DataFrame, models: list[str], m: int, w: int) -> DataFrame:
    """One row per input row and model with ``model`` and ``yhat``; input rows carry ``step`` and state."""
    unknown = set(models) - set(BASELINE_MODELS)
    if unknown:
        raise ValueError(f"unknown baseline models: {sorted(unknown)}")
    pairs = F.array(
        *[F.struct(F.lit(name).alias("model"), baseline_yhat(name, m, w, F.col("step")).alias("yhat")) for name in models]
    )
    return rows.withColumn("_p", F.explode(pairs)).withColumn("model", F.col("_p.model")).withColumn(
        "yhat", F.col("_p.yhat").cast("double")
    ).drop("_p")


def chosen_yhat(m: int, w: int) -> F.Column:
    """Forecast at ``step`` of the baseline that each row names in ``model``, from its state columns."""
    by_model = [F.when(F.col("model") == name, baseline_yhat(name, m, w, F.col("step"))) for name in BASELINE_MODELS]
    return F.coalesce(*by_model).cast("double")


def last_state(known: DataFrame, keys: list[str], m: int, w: int, mase_period: int | None = None) -> DataFrame:
    """State at the last known row of each series (a forecaster fitted on the whole series)."""
    st = baseline_state(known, keys, m=m, w=w, mase_period=mase_period)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return st.withColumn("n", n).filter(F.col("pos") == F.col("n") - 1).withColumnRenamed("ts", "last_ts")


def forecast_baselines(
    known: DataFrame,
    keys: list[str],
    models: list[str] | None = None,
    m: int = 7,
    w: int | None = None,
    horizon: int = 30,
    step_unit: str = "DAY",
    step_size=1,
) -> DataFrame:
    """Forecasts ``keys..., model, step, ts, yhat`` of each baseline for ``horizon`` steps.

    ``known`` is the known values numbered ``pos``; ``step_size`` may be a column (per-series
    spacing, e.g. a meter's interval in minutes).
    """
    models = models or BASELINE_MODELS
    w = m if w is None else w
    st = last_state(known, keys, m, w)
    rows = st.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    size = F.col(step_size) if isinstance(step_size, str) else (step_size if isinstance(step_size, F.Column) else F.lit(step_size))
    rows = rows.withColumn("ts", add_steps(F.col("last_ts"), step_unit, F.col("step") * size))
    out = with_baseline_forecasts(rows, models, m, w)
    return out.select(*keys, "model", F.col("step").cast("int").alias("step"), "ts", "yhat")
