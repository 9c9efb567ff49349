"""Forecast accuracy: error metrics, error statistics, score, grade and ranking.

Input is an error table with ``y`` (actual), ``yhat`` and ``e = y - yhat``; groups are the
series keys plus ``model`` (and ``fold`` in a backtest). Every metric is one aggregate pass
with partial aggregation, so a group of any size is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.functions.columns import INF, positive_part

GRADE_BOUNDS = [(90, "A+"), (80, "A"), (70, "B"), (60, "C"), (50, "D")]


def forecast_errors(actuals: DataFrame, forecasts: DataFrame, keys: list[str]) -> DataFrame:
    """Pair actuals ``keys..., step, ts, y`` with forecasts ``keys..., model, step, yhat`` by position."""
    a = actuals.select(*keys, "step", "ts", "y")
    f = forecasts.select(*keys, "model", "step", "yhat")
    out = a.join(f, [*keys, "step"], "inner")
    e = F.col("y") - F.col("yhat")
    return out.select(*keys, "model", "step", "ts", "y", "yhat", e.alias("e"), F.abs(e).alias("abs_e"))


def metric_aggregates() -> list[F.Column]:
    """Aggregates over rows with non-NULL ``y`` and ``e`` giving the building blocks of the metrics."""
    y, e, yh = F.col("y"), F.col("e"), F.col("yhat")
    ape = F.when(y != 0, F.abs(e / y))
    sden = (F.abs(y) + F.abs(yh)) / 2.0
    sape = F.when(sden != 0, F.abs(e) / sden)
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.coalesce(100.0 * F.avg(ape), F.lit(0.0)).alias("mape"),
        F.coalesce(100.0 * F.avg(sape), F.lit(0.0)).alias("smape"),
        F.avg(y).alias("_ymean"),
        F.var_pop(y).alias("_yvar"),
        F.max(F.abs(e)).alias("_emax"),
    ]


def finish_metrics(agg: DataFrame) -> DataFrame:
    """Turn ``metric_aggregates`` output into rmse, r2 and rmse_pct."""
    n, mse = F.col("n"), F.col("mse")
    rmse = F.sqrt(mse)
    sst = F.col("_yvar")
    r2 = (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(F.col("_emax") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(1.0 - mse / sst)
    )
    rmse_pct = F.when(F.col("_ymean") == 0, F.lit(INF)).otherwise(100.0 * rmse / F.col("_ymean"))
    return (
        agg.withColumn("rmse", rmse)
        .withColumn("r2", r2)
        .withColumn("rmse_pct", rmse_pct)
        .drop("_ymean", "_yvar", "_emax")
    )


def mase_column(mae: F.Column, den: F.Column) -> F.Column:
    return F.when(den.isNull(), F.lit(None).cast("double")).when(den == 0, F.lit(INF)).otherwise(mae / den)


def score_column() -> F.Column:
    s = (
        30.0 * positive_part(F.col("r2"))
        + 0.25 * positive_part(100.0 - F.col("mape"))
        + 0.25 * positive_part(100.0 - F.col("rmse_pct"))
        + 0.2 * positive_part(100.0 - F.col("smape"))
    )
    return F.least(F.lit(100.0), s)


def grade_column(score: F.Column) -> F.Column:
    out = None
    for bound, label in GRADE_BOUNDS:
        out = F.when(score >= bound, F.lit(label)) if out is None else out.when(score >= bound, F.lit(label))
    return out.otherwise(F.lit("F"))


def score_and_grade(report: DataFrame) -> DataFrame:
    score = score_column()
    return report.withColumn("score", score).withColumn("grade", grade_column(F.col("score")))


def accuracy_report(errors: DataFrame, group: list[str], mase_den: DataFrame | None = None,
                    carried: list[str] = ()) -> DataFrame:
    """Metrics per group over rows with known actuals.

    The MASE denominator comes from a ``mase_den`` column of ``errors`` (constant within a group)
    or from a ``keys..., mase_den`` table; ``carried`` columns, constant within a group, are kept.
    """
    known = errors.filter(F.col("y").isNotNull() & F.col("e").isNotNull())
    inline_den = mase_den is None and "mase_den" in errors.columns
    extra = [F.max(c).alias(c) for c in carried] + ([F.max("mase_den").alias("mase_den")] if inline_den else [])
    rep = finish_metrics(known.groupBy(*group).agg(*metric_aggregates(), *extra))
    if inline_den:
        rep = rep.withColumn("mase", mase_column(F.col("mae"), F.col("mase_den"))).drop("mase_den")
    elif mase_den is not None:
        on = [c for c in mase_den.columns if c != "mase_den"]
        rep = rep.join(mase_den, on, "left").withColumn("mase", mase_column(F.col("mae"), F.col("mase_den"))).drop("mase_den")
    else:
        rep = rep.withColumn("mase", F.lit(None).cast("double"))
    return score_and_grade(rep)


def leaderboard(report: DataFrame, keys: list[str]) -> DataFrame:
    """Rank models within each series by ascending RMSE, NULL last, ties by model name."""
    w = Window.partitionBy(*keys).orderBy(F.col("rmse").asc_nulls_last(), F.col("model").asc())
    return report.withColumn("rank", F.row_number().over(w).cast("int"))


def error_stats(errors: DataFrame, group: list[str]) -> DataFrame:
    """Mean, population std and extremes of signed, absolute and percentage errors; signed quartiles."""
    known = errors.filter(F.col("y").isNotNull())
    e, a = F.col("e"), F.col("abs_e")
    pe = F.when(F.col("y") != 0, 100.0 * e / F.col("y"))
    return known.groupBy(*group).agg(
        F.avg(e).alias("e_mean"),
        F.stddev_pop(e).alias("e_std"),
        F.min(e).alias("e_min"),
        F.max(e).alias("e_max"),
        F.percentile(e, 0.5).alias("e_median"),
        F.percentile(e, 0.25).alias("e_q25"),
        F.percentile(e, 0.75).alias("e_q75"),
        F.avg(a).alias("abs_mean"),
        F.stddev_pop(a).alias("abs_std"),
        F.min(a).alias("abs_min"),
        F.max(a).alias("abs_max"),
        F.avg(pe).alias("pe_mean"),
        F.stddev_pop(pe).alias("pe_std"),
        F.min(pe).alias("pe_min"),
        F.max(pe).alias("pe_max"),
    )


def errors_by_calendar(errors: DataFrame, group: list[str]) -> DataFrame:
    """Mean absolute error by month, year and weekday (Monday 0), as grouping sets in one pass."""
    known = errors.filter(F.col("y").isNotNull())
    parts = known.select(
        *group,
        "abs_e",
        F.month("ts").alias("month"),
        F.year("ts").alias("year"),
        F.weekday("ts").alias("dayofweek"),
    )
    exploded = parts.withColumn(
        "_g",
        F.explode(
            F.array(
                F.struct(F.lit("month").alias("grouping"), F.col("month").alias("part")),
                F.struct(F.lit("year").alias("grouping"), F.col("year").alias("part")),
                F.struct(F.lit("dayofweek").alias("grouping"), F.col("dayofweek").alias("part")),
            )
        ),
    )
    return exploded.groupBy(*group, F.col("_g.grouping").alias("grouping"), F.col("_g.part").cast("int").alias("part")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("abs_e").alias("mae")
    )
