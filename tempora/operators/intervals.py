"""Forecast intervals of the baselines, taken from the errors that the same baseline made before.

A forecaster's state at every row of a series comes from one window pass, so the forecasts of all past days
and steps are lookups. Bounds are order statistics of the errors at a step, found by their place in a sorted
window that can spill; no step's errors are gathered into one value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.operators.baselines import baseline_state, chosen_yhat


def past_errors(series: DataFrame, keys: list[str], m: int = 7, horizon: int = 30, least: int = 50) -> DataFrame:
    """``keys..., step, origin, pos, e``: each known day less what the series' ``model`` forecast ``step`` days before.

    ``series`` is ``keys..., pos, y, observed, model`` without gaps in ``pos``; forecasters learn from ``y``, from at
    least ``least`` rows, and are held against ``observed``. ``origin`` is the last row a forecast knew.
    """
    order = Window.partitionBy(*keys).orderBy("pos")
    ahead = F.array(*[F.lead("observed", h).over(order) for h in range(1, horizon + 1)])
    states = baseline_state(series.withColumn("ahead", ahead), keys, m=m, w=m).where(F.col("pos") + 1 >= least)
    rows = states.select(*keys, "model", "pos", "n_train", "train_mean", "recent", F.posexplode("ahead").alias("before", "actual"))
    rows = rows.where("actual IS NOT NULL").withColumn("step", F.col("before") + 1)
    error = F.round(F.col("actual") - chosen_yhat(m, m), 6)
    return rows.select(*keys, "step", F.col("pos").alias("origin"), (F.col("pos") + F.col("step")).alias("pos"), error.alias("e"))


def error_bounds(errors: DataFrame, keys: list[str], share: float = 0.05, fraction: float = 0.8) -> DataFrame:
    """``keys..., step, low, high, coverage`` from ``past_errors`` with the series' length ``n``.

    Of k errors the j-th smallest and the j-th largest bound the interval, j = floor((k + 1) share / 2), so that
    the next error lies between them with at least the wanted chance if errors keep their nature. Without a
    j both are null. ``coverage`` is the test of that: bounds from the days in the first ``fraction`` of the
    series, held against the errors of all forecasts that knew those days.
    """
    part, tails = [*keys, "step"], round(2 / share)
    cut = F.floor(F.col("n") * fraction)
    rows = errors.withColumn("early", (F.col("pos") < cut).cast("int")).withColumn("tested", F.col("origin") >= cut - 1)
    whole, sorted_part = Window.partitionBy(*part), Window.partitionBy(*part).orderBy("e")
    so_far = sorted_part.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("place", F.row_number().over(sorted_part)).withColumn("early_place", F.sum("early").over(so_far))
    rows = rows.withColumn("k", F.count("*").over(whole)).withColumn("early_k", F.sum("early").over(whole))
    j, early_j = F.floor((F.col("k") + 1) / tails), F.floor((F.col("early_k") + 1) / tails)
    early_at = lambda place: F.max(F.when((F.col("early") == 1) & (F.col("early_place") == place), F.col("e"))).over(whole)
    rows = rows.withColumn("early_low", early_at(early_j)).withColumn("early_high", early_at(F.col("early_k") + 1 - early_j))
    at = lambda place: F.max(F.when((j > 0) & (F.col("place") == place), F.col("e")))
    held = F.when(F.col("tested") & (early_j > 0), F.col("e").between(F.col("early_low"), F.col("early_high")).cast("int"))
    return rows.groupBy(*part).agg(at(j).alias("low"), at(F.col("k") + 1 - j).alias("high"), F.avg(held).alias("coverage"))
