"""Backtests of the baseline forecasters over every series at once.

Fold schemes over the positions 0..n-1 of each series' known values (ranges half-open):

* holdout: one fold, train [0, floor(fraction*n)), test the next H rows (all by default);
* rolling: floor((n - w - H)/S) + 1 folds, train [iS, iS + w), test [iS + w, iS + w + H);
* expanding: the same count, train [0, w + iS), test the following H rows;
* kfold: block b = n div (k + 1); fold i trains on [0, n - (k - i)b), tests min(b, H) rows.

Plan: one window pass computes the forecaster state at every position (``baseline_state``);
the state rows sitting at a fold's last training position are picked by a filter, each test
row is exploded to the (at most ceil(H/S)) folds whose test range holds it, and the two meet
in one equi-join on ``keys, fold``. No training row is copied per fold, so an expanding
backtest costs O(n) per series rather than O(n^2/S).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.operators.baselines import BASELINE_MODELS, baseline_state, with_baseline_forecasts
from tempora.operators.evaluation import accuracy_report


@dataclass(frozen=True)
class Folds:
    kind: str  # holdout, rolling, expanding, kfold
    window: int = 100
    step: int = 10
    horizon: int | None = 30
    k: int = 5
    fraction: float = 0.8

    def __post_init__(self):
        if self.kind not in ("holdout", "rolling", "expanding", "kfold"):
            raise ValueError(f"unknown fold scheme: {self.kind}")


def _fold_columns(folds: Folds) -> tuple:
    """Column expressions over ``n`` and ``pos``: (number of folds, cutoff of fold i, test length of fold i)."""
    n = F.col("n")
    if folds.kind == "holdout":
        c = F.floor(n * F.lit(folds.fraction)).cast("bigint")
        rest = n - c
        length = rest if folds.horizon is None else F.least(rest, F.lit(folds.horizon))
        count = F.when((c >= 1) & (length >= 1), F.lit(1)).otherwise(F.lit(0))
        return count, (lambda i: c), (lambda i: length)
    if folds.kind in ("rolling", "expanding"):
        w, s, h = folds.window, folds.step, folds.horizon
        count = F.when(n >= w + h, F.floor((n - w - h) / F.lit(s)) + 1).otherwise(F.lit(0)).cast("bigint")
        return count, (lambda i: i * s + w), (lambda i: F.lit(h))
    k, h = folds.k, folds.horizon
    b = F.floor(n / F.lit(k + 1)).cast("bigint")
    count = F.when(b > 0, F.lit(k)).otherwise(F.lit(0))
    return count, (lambda i: n - (F.lit(k) - i) * b), (lambda i: F.least(b, F.lit(h)))


def _with_n(known: DataFrame, keys: list[str]) -> DataFrame:
    return known.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))


def fold_states(state: DataFrame, folds: Folds) -> DataFrame:
    """The state row at the last training position of each fold, with fold bounds."""
    count, cutoff, length = _fold_columns(folds)
    p1 = F.col("pos") + 1  # cutoff if this row were the last training row
    if folds.kind == "holdout":
        fold = F.when((count == 1) & (p1 == cutoff(None)), F.lit(0))
    elif folds.kind in ("rolling", "expanding"):
        rel = p1 - F.lit(folds.window)
        fold = F.when((rel >= 0) & (F.pmod(rel, F.lit(folds.step)) == 0) & (F.floor(rel / folds.step) < count), F.floor(rel / folds.step))
    else:
        b = F.floor(F.col("n") / F.lit(folds.k + 1))
        back = F.col("n") - p1
        j = F.floor(back / b)
        fold = F.when((b > 0) & (F.pmod(back, b) == 0) & (j >= 1) & (j <= folds.k), F.lit(folds.k) - j)
    st = state.withColumn("fold", fold.cast("int")).filter(F.col("fold").isNotNull())
    i = F.col("fold")
    c = cutoff(i).cast("bigint")
    train_start = (c - F.lit(folds.window)) if folds.kind == "rolling" else F.lit(0).cast("bigint")
    return (
        st.withColumn("train_start", train_start.cast("bigint"))
        .withColumn("train_end", c)
        .withColumn("test_start", c)
        .withColumn("test_end", (c + length(i)).cast("bigint"))
    )


def test_rows(known_n: DataFrame, folds: Folds) -> DataFrame:
    """Each known row once per fold whose test range holds it, with ``fold`` and ``step``."""
    count, cutoff, length = _fold_columns(folds)
    p = F.col("pos")
    if folds.kind == "holdout":
        c = cutoff(None)
        fold_ids = F.when((count == 1) & (p >= c) & (p < c + length(None)), F.array(F.lit(0)))
    elif folds.kind in ("rolling", "expanding"):
        w, s, h = folds.window, folds.step, folds.horizon
        lo = F.greatest(F.lit(0), F.ceil((p - w - h + 1) / F.lit(s)))
        hi = F.least(count - 1, F.floor((p - w) / F.lit(s)))
        fold_ids = F.when(hi >= lo, F.sequence(lo.cast("int"), hi.cast("int")))
    else:
        k, h = folds.k, folds.horizon
        n = F.col("n")
        b = F.floor(n / F.lit(k + 1))
        j = F.ceil((n - p) / b)
        ok = (b > 0) & (j >= 1) & (j <= k) & (p < n - j * b + F.least(b, F.lit(h)))
        fold_ids = F.when(ok, F.array((F.lit(k) - j).cast("int")))
    rows = known_n.withColumn("fold", F.explode(fold_ids)).withColumn("fold", F.col("fold").cast("int"))
    return rows.withColumn("step", (p - cutoff(F.col("fold")) + 1).cast("int"))


STATE_FIELDS = ["n_train", "train_mean", "recent", "mase_den", "train_start", "train_end", "test_start", "test_end"]


def backtest_errors(
    known: DataFrame,
    keys: list[str],
    folds: Folds,
    m: int = 7,
    w: int | None = None,
    models: list[str] | None = None,
    mase_period: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """(errors per ``keys, fold, model, step`` with the fold's bounds and ``mase_den``; fold table).

    The state row of each fold and the fold's test rows are unioned and the state is carried
    forward to the test rows by a window over ``(keys, fold)`` ordered by position. Every step
    stays in the partitioning by series keys established by the first window, so the backtest
    adds no join and no shuffle of its own.
    """
    models = models or BASELINE_MODELS
    w = m if w is None else w
    train_window = folds.window if folds.kind == "rolling" else None
    known_n = _with_n(known, keys)
    state = baseline_state(known_n, keys, m=m, w=w, train_window=train_window, mase_period=mase_period)
    fstate = fold_states(state, folds)
    st = F.struct(*[F.col(c) for c in STATE_FIELDS])
    state_rows = fstate.select(*keys, "fold", "pos", F.lit(None).cast("timestamp_ntz").alias("ts"),
                               F.lit(None).cast("double").alias("y"), st.alias("st"))
    tests = test_rows(known_n, folds).select(*keys, "fold", "pos", "ts", "y",
                                             F.lit(None).cast(state_rows.schema["st"].dataType).alias("st"))
    both = state_rows.unionByName(tests)
    carry = Window.partitionBy(*keys, "fold").orderBy("pos", F.col("st").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    both = both.withColumn("_is_state", F.col("st").isNotNull()).withColumn("st", F.last("st", ignorenulls=True).over(carry))
    joined = both.filter(~F.col("_is_state") & F.col("st").isNotNull()).select(
        *keys, "fold", "pos", "ts", "y", "st.*"
    ).withColumn("step", (F.col("pos") - F.col("test_start") + 1).cast("int"))
    fc = with_baseline_forecasts(joined, models, m, w)
    e = F.col("y") - F.col("yhat")
    errors = fc.select(*keys, "fold", "model", "step", "ts", "y", "yhat", e.alias("e"), F.abs(e).alias("abs_e"),
                       "train_start", "train_end", "test_start", "test_end", "mase_den")
    folds_table = fstate.select(*keys, "fold", "train_start", "train_end", "test_start", "test_end", "mase_den")
    return errors, folds_table


def backtest(
    known: DataFrame,
    keys: list[str],
    folds: Folds,
    m: int = 7,
    w: int | None = None,
    models: list[str] | None = None,
    mase_period: int = 7,
) -> DataFrame:
    """Metrics per series, model and fold with the fold's bounds."""
    errors, _ = backtest_errors(known, keys, folds, m=m, w=w, models=models, mase_period=mase_period)
    bounds = ["train_start", "train_end", "test_start", "test_end"]
    rep = accuracy_report(errors, [*keys, "fold", "model"], carried=bounds)
    return rep.select(*keys, "model", "fold", *bounds, "rmse", "mae", "mape", "r2", "smape", "mase")


def backtest_summary(results: DataFrame, keys: list[str]) -> DataFrame:
    """Mean and population std of RMSE, MAE, MAPE and R2 over the folds that produced them."""
    aggs = [F.count("rmse").alias("n_folds")]
    for metric in ("rmse", "mae", "mape", "r2"):
        aggs += [F.avg(metric).alias(f"avg_{metric}"), F.stddev_pop(metric).alias(f"std_{metric}")]
    return results.groupBy(*keys, "model").agg(*aggs)


# ---------------------------------------------------------------- calendar cutoffs

_EPOCH = "1970-01-01 00:00:00"


def _seconds(c) -> F.Column:
    return F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), c)


def cutoff_backtest(
    known: DataFrame,
    keys: list[str],
    initial_days: int = 730,
    period_days: int = 180,
    horizon_days: int = 365,
    m: int = 7,
    w: int | None = None,
    models: list[str] | None = None,
) -> DataFrame:
    """Baselines refitted at calendar cutoffs stepped back from each series' end.

    Cutoff i is ``max(ts) - horizon - i * period`` while at or after ``min(ts) + initial``. The
    training rows are those at or before it, the test rows those in ``(cutoff, cutoff + horizon]``,
    the h-th paired with step h. Like the positional backtests, the forecaster state is computed
    once per row; the row that is last before a cutoff and every test row find their cutoffs by
    arithmetic (at most ``horizon / period + 1`` per row), and meet in one equi-join.
    """
    models = models or BASELINE_MODELS
    w = m if w is None else w
    day = 86400
    h_s, p_s, i_s = horizon_days * day, period_days * day, initial_days * day
    part = Window.partitionBy(*keys)
    s = known.withColumn("_sec", _seconds(F.col("ts")))
    s = s.withColumn("_max", F.max("_sec").over(part)).withColumn("_min", F.min("_sec").over(part))
    first_cut = F.col("_max") - h_s
    n_cut = F.when(first_cut >= F.col("_min") + i_s, F.floor((first_cut - F.col("_min") - i_s) / p_s) + 1).otherwise(0)
    s = s.withColumn("_ncut", n_cut.cast("bigint"))
    state = baseline_state(s, keys, m=m, w=w)
    nxt = F.lead("_sec").over(Window.partitionBy(*keys).orderBy("pos"))
    state = state.withColumn("_next", F.coalesce(nxt, F.lit(1 << 62)))
    # cutoffs c_i in [this row's time, next row's time): this row is the last training row
    lo = F.greatest(F.lit(0), F.floor((first_cut - F.col("_next")) / p_s) + 1)
    hi = F.least(F.col("_ncut") - 1, F.floor((first_cut - F.col("_sec")) / p_s))
    state = state.withColumn("cut", F.explode(F.when(hi >= lo, F.sequence(lo.cast("bigint"), hi.cast("bigint")))))
    fstate = state.select(*keys, "cut", F.col("pos").alias("_train_pos"), "n_train", "train_mean", "recent",
                          (first_cut - F.col("cut") * p_s).alias("_cut_sec"), "_max")
    # test rows: c_i < ts <= c_i + horizon
    tlo = F.greatest(F.lit(0), F.floor((F.col("_max") - h_s - F.col("_sec")) / p_s) + 1)
    thi = F.least(F.col("_ncut") - 1, F.floor((F.col("_max") - F.col("_sec")) / p_s))
    tests = s.withColumn("cut", F.explode(F.when(thi >= tlo, F.sequence(tlo.cast("bigint"), thi.cast("bigint")))))
    tests = tests.select(*keys, "cut", "pos", "ts", "y", "_sec")
    joined = tests.join(fstate, [*keys, "cut"], "inner").withColumn("step", (F.col("pos") - F.col("_train_pos")).cast("int"))
    fc = with_baseline_forecasts(joined, models, m, w)
    cutoff_ts = F.timestamp_add("SECOND", F.col("_cut_sec") - _seconds(F.col("ts")), F.col("ts"))
    return fc.select(
        *keys, "model", cutoff_ts.alias("cutoff"), "ts",
        F.floor((F.col("_sec") - F.col("_cut_sec")) / day).cast("int").alias("horizon_days"), "y", "yhat",
    )


def horizon_metrics(results: DataFrame, keys: list[str], rolling_window: float = 0.1) -> DataFrame:
    """Error metrics by forecast horizon, each over the nearest ``rolling_window`` share of all
    predictions of a series and model, taken from that horizon and the next shorter ones. Of the last
    horizon that is needed all predictions count, each in part, so row order makes no difference. Horizons with too few predictions are left out.
    Percentage errors are fractions. One grouped pandas function per series and model; a group
    holds at most cutoffs x horizon rows."""
    import numpy as np
    import pandas as pd
    from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

    from tempora.session import TASK_COLUMN, ship_package, spread_groups

    ship_package(results.sparkSession)
    has_bounds = "yhat_lower" in results.columns
    cols = [*keys, "model", "horizon_days", "y", "yhat"] + (["yhat_lower", "yhat_upper"] if has_bounds else [])
    base = results.select(*cols).filter(F.col("y").isNotNull() & F.col("yhat").isNotNull())
    metrics = ["mse", "rmse", "mae", "mape", "mdape", "smape", "coverage"]
    schema = StructType([*base.select(*keys, "model").schema.fields, StructField("horizon_days", IntegerType()),
                         StructField("n", LongType()), *[StructField(mn, DoubleType()) for mn in metrics]])
    names = schema.fieldNames()

    def weighted_mean(values, weights):
        known = np.isfinite(values)
        return float(np.average(values[known], weights=weights[known])) if known.any() else None

    def weighted_median(values, weights):
        known = np.isfinite(values)
        if not known.any():
            return None
        order = np.argsort(values[known])
        values, reached = values[known][order], np.cumsum(weights[known][order])
        half = reached[-1] / 2
        low, high = np.searchsorted(reached, half * (1 - 1e-12)), np.searchsorted(reached, half * (1 + 1e-12), side="right")
        return float((values[low] + values[min(high, len(values) - 1)]) / 2)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("horizon_days", kind="stable")
        y, yh = pdf["y"].to_numpy(float), pdf["yhat"].to_numpy(float)
        e = y - yh
        with np.errstate(divide="ignore", invalid="ignore"):
            ape = np.where(y != 0, np.abs(e / y), np.nan)
            den = (np.abs(y) + np.abs(yh)) / 2
            sape = np.where(den != 0, np.abs(e) / den, np.nan)
        cover = ((y >= pdf["yhat_lower"].to_numpy(float)) & (y <= pdf["yhat_upper"].to_numpy(float))).astype(float) \
            if has_bounds else np.full(len(y), np.nan)
        hz = pdf["horizon_days"].to_numpy()
        total = len(y)
        wnd = max(int(np.ceil(rolling_window * total)), 1)
        out = []
        for h in np.unique(hz):
            upto = np.searchsorted(hz, h, side="right")
            if upto < wnd:
                continue
            last = hz[upto - wnd]
            start, end = np.searchsorted(hz, last, side="left"), np.searchsorted(hz, last, side="right")
            weights = np.ones(upto - start)
            weights[:end - start] = (wnd - (upto - end)) / (end - start)
            sl = slice(start, upto)
            row = {k: pdf[k].iloc[0] for k in keys}
            row.update({
                "model": pdf["model"].iloc[0], "horizon_days": int(h), "n": wnd,
                "mse": weighted_mean(e[sl] ** 2, weights), "mae": weighted_mean(np.abs(e[sl]), weights),
                "mape": weighted_mean(ape[sl], weights), "mdape": weighted_median(ape[sl], weights),
                "smape": weighted_mean(sape[sl], weights), "coverage": weighted_mean(cover[sl], weights),
            })
            row["rmse"] = float(np.sqrt(row["mse"]))
            out.append(row)
        return pd.DataFrame(out, columns=names)

    return spread_groups(base, [*keys, "model"]).groupBy(TASK_COLUMN, *keys, "model").applyInPandas(run, schema)


# ---------------------------------------------------------------- user forecasters

def call_forecaster(func, train, horizon: int):
    """Forecast values from a user function of (train rows, horizon): its result is used through
    ``.predict(steps=)`` (an array, or a dict with 'forecast'), else ``.forecast(n)``, else it is
    taken as the forecast itself (or called with the horizon when callable)."""
    import numpy as np

    res = func(train, horizon)
    if hasattr(res, "predict"):
        out = res.predict(steps=horizon)
        if isinstance(out, dict):
            out = out["forecast"]
    elif hasattr(res, "forecast"):
        out = res.forecast(horizon)
    elif callable(res):
        out = res(horizon)
    else:
        out = res
    return np.asarray(out, dtype=float).ravel()


def custom_backtest(known: DataFrame, keys: list[str], func, folds: Folds) -> DataFrame:
    """Backtest a user forecasting function on every series and fold.

    Each known row is sent to the (at most ``window / step``, plus ``horizon / step``) folds whose
    training or test range holds it; ``func`` runs once per (series, fold) in a grouped pandas
    function. A fold where it raises, or returns fewer than H values, gets status 'failed' and
    NULL metrics; other folds and series are unaffected.
    """
    import numpy as np
    import pandas as pd
    from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

    from tempora.session import TASK_COLUMN, ship_package, spread_groups

    if folds.kind not in ("rolling", "expanding"):
        raise ValueError("custom backtests support rolling and expanding folds")
    ship_package(known.sparkSession)
    known_n = _with_n(known, keys)
    count, cutoff, length = _fold_columns(folds)
    p = F.col("pos")
    w, s, h = folds.window, folds.step, folds.horizon
    # folds whose training or test range holds position p
    lo = F.greatest(F.lit(0), F.ceil((p - w - h + 1) / F.lit(s)))
    hi = F.least(count - 1, F.floor(p / F.lit(s))) if folds.kind == "rolling" else count - 1
    rows = known_n.withColumn("fold", F.explode(F.when(hi >= lo, F.sequence(lo.cast("int"), hi.cast("int")))))
    c = cutoff(F.col("fold"))
    start = (c - F.lit(w)) if folds.kind == "rolling" else F.lit(0)
    role = F.when((p >= start) & (p < c), F.lit("train")).when((p >= c) & (p < c + length(F.col("fold"))), F.lit("test"))
    rows = rows.withColumn("role", role).filter(F.col("role").isNotNull())
    rows = rows.select(*keys, F.col("fold").cast("int").alias("fold"), "pos", "ts", "y", "role")
    schema = StructType([*rows.select(*keys, "fold").schema.fields, StructField("status", StringType()),
                         *[StructField(mn, DoubleType()) for mn in ("rmse", "mae", "mape", "r2")]])
    names = schema.fieldNames()

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        train = pdf[pdf["role"] == "train"][["ts", "y"]].reset_index(drop=True)
        test = pdf[pdf["role"] == "test"]["y"].to_numpy(float)
        row = {k: pdf[k].iloc[0] for k in [*keys, "fold"]}
        row.update({"status": "failed", "rmse": None, "mae": None, "mape": None, "r2": None})
        try:
            yhat = call_forecaster(func, train, len(test))
        except Exception:
            return pd.DataFrame([row])[names]
        if len(yhat) < len(test) or not np.all(np.isfinite(yhat[:len(test)])):
            return pd.DataFrame([row])[names]
        e = test - yhat[:len(test)]
        mse = float(np.mean(e * e))
        nz = test != 0
        sst = float(np.var(test))
        r2 = None if len(test) < 2 else ((1.0 if np.all(e == 0) else 0.0) if sst == 0 else 1 - mse / sst)
        row.update({"status": "ok", "rmse": float(np.sqrt(mse)), "mae": float(np.mean(np.abs(e))),
                    "mape": float(100 * np.mean(np.abs(e[nz] / test[nz]))) if nz.any() else 0.0, "r2": r2})
        return pd.DataFrame([row])[names]

    return spread_groups(rows, [*keys, "fold"]).groupBy(TASK_COLUMN, *keys, "fold").applyInPandas(run, schema)
