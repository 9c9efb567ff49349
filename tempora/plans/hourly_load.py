"""Hourly load: meters of any interval on one clock grid, forecasts summed per site, and incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.columns import add_steps
from tempora.operators import cleaning
from tempora.operators.baselines import chosen_yhat, last_state
from tempora.operators.decomposition import decompose_stl
from tempora.operators.grid import fill_grid, runs, start_of_hour
from tempora.plans.forecasting import run_tournament
from tempora.plans.inputs import meter_series
from tempora.session import bounded_tasks, cut_lineage, persisted_by, write_table
from tempora.sources.curate import METER_KEYS
from tempora.sources.tables import read_table

MK = METER_KEYS
LEAST_KNOWN = 4
WEEK = 7 * 24


def observed_hours(series: DataFrame, meters: DataFrame) -> DataFrame:
    """``meter_id, t, ts, observed``: kWh of each clock hour from a meter's first to its last known one.

    An hour is the mean of its known reads times the reads an hour should have, so a missing quarter of an
    hour does not lower it. Meters with fewer than 4 known hours, or another interval than 15 or 60
    minutes, are left out.
    """
    intervals = meters.where(F.col("interval_min").isin(15, 60)).select("meter_id", "interval_min")
    reads = series.where(F.col("y").isNotNull()).join(intervals, "meter_id")
    hours = reads.groupBy("meter_id", "interval_min", start_of_hour(F.col("ts")).alias("ts")).agg(F.avg("y").alias("mean"))
    hours = hours.select("meter_id", "ts", (F.col("mean") * 60 / F.col("interval_min")).alias("observed"))
    enough = F.count("*").over(Window.partitionBy("meter_id"))
    return fill_grid(hours.withColumn("n", enough).where(F.col("n") >= LEAST_KNOWN), MK, "HOUR")


def clean_grid(observed: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``y``: ``observed`` with gaps filled by a cubic spline over ``t``, then outliers winsorized."""
    filled = cleaning.interpolate(observed.withColumn("y", F.col("observed")), keys, 3).drop("filled")
    return cleaning.winsorize(filled, keys, 3.0)


def meter_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One gap-free, cleaned hourly kWh series for each meter; stored."""
    with bounded_tasks(spark, read_table(spark, tables_dir, "meter_reads").count()):
        observed = observed_hours(meter_series(spark, tables_dir), read_table(spark, tables_dir, "meters"))
        cleaned = clean_grid(cut_lineage(observed, "observed_hours"), MK)
        return write_table(cleaned.select("meter_id", "t", "ts", "observed", F.col("y").alias("kwh")), spark, "meter_hourly_load")


def meter_stl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust daily decomposition of every meter's hourly load, stored with the meters' load profiles.

    A profile is the mean seasonal part of each hour of the day. Meters with fewer than two days are left out.
    """
    load = meter_hourly_load(spark, tables_dir).select("meter_id", F.col("t").alias("pos"), "ts", F.col("kwh").alias("y"))
    parts = decompose_stl(load, MK, 24).select("meter_id", F.col("pos").alias("t"), "ts", "observed", "trend", "seasonal", "resid")
    stored = write_table(parts, spark, "meter_components")
    write_table(stored.groupBy("meter_id", F.hour("ts").alias("hour")).agg(F.avg("seasonal").alias("kwh")), spark, "meter_load_profiles")
    return stored


def forecast_sites(load: DataFrame, winners: DataFrame, meters: DataFrame, m: int = 24, horizon: int = 30 * 24) -> DataFrame:
    """``site_id, ts, kwh, meters``: each site's load in the ``horizon`` hours after its latest reading.

    ``load`` is ``meter_id, pos, ts, y``; ``winners`` names the baseline ``model`` of each meter, which is fitted on
    all its rows. A meter that ended before the site's latest hour is forecast on from its own last row,
    unless it was removed by then.
    """
    register = meters.select("meter_id", "site_id", "removed_at")
    states = last_state(load, MK, m, m).join(winners.select("meter_id", "model"), "meter_id").join(register, "meter_id")
    states = states.withColumn("latest", F.max("last_ts").over(Window.partitionBy("site_id")))
    states = states.where("removed_at IS NULL OR removed_at > latest")
    hours = states.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    hours = hours.withColumn("step", F.timestamp_diff("HOUR", F.col("last_ts"), F.col("latest")) + F.col("ahead"))
    forecast = hours.select("site_id", add_steps(F.col("latest"), "HOUR", F.col("ahead")).alias("ts"), chosen_yhat(m, m).alias("yhat"))
    return forecast.groupBy("site_id", "ts").agg(F.sum("yhat").alias("kwh"), F.count("*").alias("meters"))


def site_hourly_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's hourly load for 30 days, summed over its meters, each forecast by its best baseline.

    Stores the board of every meter's baselines and the forecast.
    """
    load = meter_hourly_load(spark, tables_dir).select("meter_id", F.col("t").alias("pos"), "ts", F.col("kwh").alias("y"))
    with bounded_tasks(spark, load.count()), persisted_by(load, MK, "pos") as load:
        winners = run_tournament(spark, load, MK, 24, "site_hourly_forecast").where("rank = 1")
        forecast = forecast_sites(load, winners, read_table(spark, tables_dir, "meters"))
        return write_table(forecast, spark, "site_hourly_forecast")


def find_incidents(observed: DataFrame, k: float = 3.0, weeks: int = 4, least: int = 4) -> DataFrame:
    """Maximal runs of hours in which a meter used unusually much or little, or was silent.

    ``observed`` is ``meter_id, t, ts, observed`` without gaps. An hour's expected value is the median of the same
    hour of the week up to ``weeks`` before and after, if ``least`` of them are known. It is high or low where
    its deviation lies outside the meter's interquartile fences over all deviations, ``k`` ranges wide.
    """
    hour = Window.partitionBy(*MK).orderBy("t")
    around = F.array(*[f("observed", WEEK * i).over(hour) for i in range(1, weeks + 1) for f in (F.lag, F.lead)])
    rows = observed.withColumn("around", F.sort_array(F.array_compact(around))).withColumn("n", F.size("around"))
    middle = (F.get("around", F.floor((F.col("n") - 1) / 2).cast("int")) + F.get("around", F.floor(F.col("n") / 2).cast("int"))) / 2
    rows = rows.withColumn("expected", F.when(F.col("n") >= least, middle)).drop("around", "n")
    fenced = cleaning.iqr_fences(rows.withColumn("y", F.round(F.col("observed") - F.col("expected"), 6)), MK, k)
    kind = F.when(F.col("observed").isNull(), "silent").when(F.col("y") > F.col("upper"), "high").when(F.col("y") < F.col("lower"), "low")
    return runs(fenced.withColumn("kind", kind), MK, "kind").groupBy("meter_id", "kind", "run").agg(
        F.min("ts").alias("first_hour"), F.max("ts").alias("last_hour"), F.count("*").alias("hours"),
        F.sum("observed").alias("observed_kwh"), F.sum("expected").alias("expected_kwh"),
    ).drop("run")


def meter_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of unusual or missing use of every meter, with their energy; stored."""
    meters = read_table(spark, tables_dir, "meters")
    found = find_incidents(observed_hours(meter_series(spark, tables_dir), meters))
    found = found.join(meters.select("meter_id", "site_id"), "meter_id")
    columns = ["meter_id", "site_id", "kind", "first_hour", "last_hour", "hours", "observed_kwh", "expected_kwh"]
    with bounded_tasks(spark, read_table(spark, tables_dir, "meter_reads").count()):
        return write_table(found.select(*columns), spark, "meter_incidents")
