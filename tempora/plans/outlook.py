"""Takings outlook: forecasts with tested intervals, and forecasts that add up from department to company."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.columns import add_steps
from tempora.operators.baselines import chosen_yhat, last_state
from tempora.operators.intervals import error_bounds, past_errors
from tempora.operators.reconcile import reconcile
from tempora.plans.daily_takings import daily_calendar, open_weekdays
from tempora.plans.forecasting import run_tournament
from tempora.plans.inputs import known_takings
from tempora.session import cut_lineage, write_table
from tempora.sources.curate import TAKINGS_KEYS
from tempora.sources.tables import read_table

K = TAKINGS_KEYS
WEEK, HORIZON = 7, 30
#: Levels above the series, upwards, with the columns that name their nodes.
LEVELS = {"shop": ["region_code", "shop_id"], "region": ["region_code"], "total": []}


def _winners(spark: SparkSession, history: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``keys..., model``: the baseline that forecast each series' last 20 percent best. The board is stored."""
    return run_tournament(spark, history.select(*keys, "pos", "ts", "y"), keys, WEEK, name).where("rank = 1").select(*keys, "model")


def _is_open(ts: F.Column) -> F.Column:
    return F.array_contains("open", F.weekday(ts))


def interval_forecast(calendar: DataFrame, winners: DataFrame, open_days: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """``shop_id, dept_key, model, step, ts, yhat, yhat_lower, yhat_upper, coverage`` of every series and step.

    ``calendar`` is the result of ``daily_calendar``. Closed weekdays get 0 with bounds of 0. Bounds and
    coverage are null where a series has too few past errors for them.
    """
    series = calendar.select(*K, F.col("t").alias("pos"), "ts", F.col("takings").alias("y"), "observed").join(winners, K)
    series = cut_lineage(series, "interval_series")
    lengths = series.groupBy(*K).agg(F.count("*").alias("n"))
    bounds = error_bounds(past_errors(series, K, WEEK, horizon).join(lengths, K), K)
    steps = last_state(series, K, WEEK, WEEK).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    steps = steps.select(*K, "model", "step", add_steps(F.col("last_ts"), "DAY", F.col("step")).alias("ts"), chosen_yhat(WEEK, WEEK).alias("yhat"))
    found = steps.join(bounds, [*K, "step"], "left").join(open_days, "shop_id")
    opened = lambda value: F.when(_is_open(F.col("ts")), value).otherwise(0.0)
    return found.select(
        *K, "model", "step", "ts", opened(F.col("yhat")).alias("yhat"), opened(F.col("yhat") + F.col("low")).alias("yhat_lower"),
        opened(F.col("yhat") + F.col("high")).alias("yhat_upper"), "coverage",
    )


def forecast_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30 days of every takings series with 95 percent intervals and how often such intervals held; stored."""
    known = cut_lineage(known_takings(spark, tables_dir).select(*K, "ts", "y"), "known_takings")
    calendar = cut_lineage(daily_calendar(known), "takings_calendar")
    winners = _winners(spark, calendar.select(*K, F.col("t").alias("pos"), "ts", F.col("takings").alias("y")), K, "forecast_intervals")
    return write_table(interval_forecast(calendar, winners, open_weekdays(known)), spark, "forecast_intervals")


def complete_to(history: DataFrame, winners: DataFrame, keys: list[str], until: F.Column, horizon: int = HORIZON) -> DataFrame:
    """``keys..., ts, y, ahead``: the history, then the winner's forecasts from each series' own end to ``horizon`` days
    past ``until``. ``ahead`` is true for the days after ``until``."""
    states = last_state(history, keys, WEEK, WEEK).join(winners, keys).withColumn("until", until)
    last_step = (F.datediff("until", "last_ts") + F.lit(horizon)).cast("int")
    steps = states.withColumn("step", F.explode(F.sequence(F.lit(1), last_step))).withColumn("ts", add_steps(F.col("last_ts"), "DAY", F.col("step")))
    forecast = steps.select(*keys, "ts", chosen_yhat(WEEK, WEEK).alias("y"), (F.col("ts") > F.col("until")).alias("ahead"))
    return history.select(*keys, "ts", "y", F.lit(False).alias("ahead")).unionByName(forecast)


def coherent_forecast(spark: SparkSession, calendar: DataFrame, open_days: DataFrame, shops: DataFrame) -> DataFrame:
    """``level, region_code, shop_id, dept_key, ts, k, base, yhat`` for series, shops, regions and the total.

    Series of unknown shops, and of shops closed for good by the latest day, are left out. Every node is
    forecast by its own best baseline; ``reconcile`` then makes the levels add up. Series that ended early are
    forecast on from their own last row, so that the histories of the levels above them are whole.
    """
    latest = calendar.agg(F.max("ts")).first()[0]
    if latest is None:
        latest = F.lit(None).cast("timestamp_ntz")
    else:
        latest = F.lit(latest.isoformat()).cast("timestamp_ntz")
    going = shops.where(F.col("closed_on").isNull() | (F.col("closed_on") > latest)).select("shop_id", "region_code")
    keys = ["region_code", *K]
    series = calendar.join(going, "shop_id").select(*keys, F.col("t").alias("pos"), "ts", F.col("takings").alias("y"))
    series = cut_lineage(series, "coherent_series")
    whole = cut_lineage(complete_to(series, _winners(spark, series, keys, "coherent_series"), keys, latest), "coherent_completed")

    past = whole.where("NOT ahead")
    nodes = []
    for level, names in LEVELS.items():
        node = F.concat_ws("/", F.lit(level), *names).alias("node")
        nodes.append(past.groupBy(*names, "ts").agg(F.sum("y").alias("y")).select(node, "ts", "y"))
    sums = reduce(DataFrame.unionByName, nodes)
    days = F.row_number().over(Window.partitionBy("node").orderBy("ts")) - 1
    sums = cut_lineage(sums.withColumn("pos", days.cast("long")), "coherent_sums")
    upper = complete_to(sums, _winners(spark, sums, ["node"], "coherent_levels"), ["node"], latest).where("ahead")
    upper = cut_lineage(upper.select("node", "ts", F.col("y").alias("base")), "coherent_upper")

    leaves = whole.where("ahead").join(open_days, "shop_id").select(*keys, "ts", F.col("y").alias("base"), _is_open(F.col("ts")).alias("open"))
    own = []
    for level, names in LEVELS.items():
        named = past.select(*names).distinct().withColumn("node", F.concat_ws("/", F.lit(level), *names)) if names else None
        own.append((names, upper.join(named, "node") if names else upper.where(F.col("node") == level)))
    found = reconcile(leaves, own, keys)
    columns = ["region_code", "shop_id", "dept_key"]
    types = {f.name: f.dataType for f in series.schema}
    tables = [
        table.select(F.lit(level).alias("level"), *[F.col(c) if c in table.columns else F.lit(None).cast(types[c]).alias(c) for c in columns], "ts", "k", "base", "yhat")
        for level, table in zip(["series", *LEVELS], found, strict=True)
    ]
    return reduce(DataFrame.unionByName, tables)


def coherent_takings_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30 days of takings for every department, shop, region and the company, which add up; stored."""
    known = cut_lineage(known_takings(spark, tables_dir).select(*K, "ts", "y"), "known_takings")
    calendar = cut_lineage(daily_calendar(known), "takings_calendar")
    forecast = coherent_forecast(spark, calendar, open_weekdays(known), read_table(spark, tables_dir, "shops"))
    return write_table(forecast, spark, "coherent_takings_forecast")
