"""Profiling aggregations: overview, summary statistics, seasonal profiles, box-plot figures,
histograms, seasonal subseries, stacking and preview. One row (or a bounded set of rows) per
series; every aggregate combines map-side before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.functions.columns import short_number

# English month names, January first, and weekday names, Monday first
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December"]
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def series_overview(series: DataFrame, keys: list[str]) -> DataFrame:
    out = series.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.avg("y").alias("mean"),
        F.stddev_samp("y").alias("std"),
    )
    return out.select(
        *keys, "n_rows", "first_ts", "last_ts",
        F.timestamp_diff("DAY", F.col("first_ts"), F.col("last_ts")).cast("bigint").alias("span_days"),
        "mean", "std",
        F.date_format("first_ts", "yyyy-MM-dd").alias("first_label"),
        F.date_format("last_ts", "yyyy-MM-dd").alias("last_label"),
        short_number(F.col("mean")).alias("mean_label"),
        short_number(F.col("std")).alias("std_label"),
    )


def describe(series: DataFrame, keys: list[str]) -> DataFrame:
    y = F.col("y")
    return series.groupBy(*keys).agg(
        F.count(y).alias("count"), F.avg(y).alias("mean"), F.stddev_samp(y).alias("std"), F.min(y).alias("min"),
        F.percentile(y, 0.25).alias("q25"), F.percentile(y, 0.5).alias("median"),
        F.percentile(y, 0.75).alias("q75"), F.max(y).alias("max"),
    )


def approx_describe(series: DataFrame, keys: list[str], accuracy: int = 1000) -> DataFrame:
    """As ``describe`` with quantile sketches: rank error at most count/accuracy, bounded memory per series."""
    y = F.col("y")
    q = F.percentile_approx(y, [0.25, 0.5, 0.75], accuracy)
    out = series.groupBy(*keys).agg(
        F.count(y).alias("count"), F.avg(y).alias("mean"), F.min(y).alias("min"), F.max(y).alias("max"), q.alias("_q")
    )
    return out.select(*keys, "count", "mean", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q75"), "max")


def seasonal_profile(series: DataFrame, keys: list[str]) -> DataFrame:
    """Statistics by month, weekday (Monday 0) and hour in one pass over the rows."""
    known = series.filter(F.col("y").isNotNull())
    months = F.array(*[F.lit(n) for n in MONTH_NAMES])
    days = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    parts = F.array(
        F.struct(F.lit("month").alias("period"), F.month("ts").alias("part")),
        F.struct(F.lit("dayofweek").alias("period"), F.weekday("ts").alias("part")),
        F.struct(F.lit("hour").alias("period"), F.hour("ts").alias("part")),
    )
    rows = known.select(*keys, "y", F.inline(parts))
    out = rows.groupBy(*keys, "period", "part").agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean"), F.stddev_samp("y").alias("std"),
        F.min("y").alias("min"), F.max("y").alias("max"),
    )
    label = (
        F.when(F.col("period") == "month", F.element_at(months, F.col("part")))
        .when(F.col("period") == "dayofweek", F.element_at(days, F.col("part") + 1))
        .otherwise(F.concat(F.lpad(F.col("part").cast("string"), 2, "0"), F.lit(":00")))
    )
    return out.select(*keys, "period", F.col("part").cast("int").alias("part"), label.alias("label"), "n", "mean", "std", "min", "max")


def box_stats(series: DataFrame, keys: list[str]) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier counts, overall and by month."""
    known = series.filter(F.col("y").isNotNull())
    rows = known.select(*keys, "y", F.explode(F.array(F.lit("all"), F.month("ts").cast("string"))).alias("grp"))
    part = Window.partitionBy(*keys, "grp")
    rows = rows.withColumn("_q1", F.percentile("y", 0.25).over(part)).withColumn("_q3", F.percentile("y", 0.75).over(part))
    lo = F.col("_q1") - 1.5 * (F.col("_q3") - F.col("_q1"))
    hi = F.col("_q3") + 1.5 * (F.col("_q3") - F.col("_q1"))
    y = F.col("y")
    out = rows.groupBy(*keys, "grp").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("_q1").alias("q1"),
        F.percentile(y, 0.5).alias("median"),
        F.first("_q3").alias("q3"),
        F.min(F.when(y >= lo, y)).alias("whisker_low"),
        F.max(F.when(y <= hi, y)).alias("whisker_high"),
        F.count_if((y < lo) | (y > hi)).alias("n_beyond"),
        F.avg(y).alias("mean"),
        F.stddev_pop(y).alias("std"),
    )
    return out


def histogram(series: DataFrame, keys: list[str], bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins from each series' min to max, empty bins included."""
    known = series.filter(F.col("y").isNotNull())
    rng = known.groupBy(*keys).agg(F.min("y").alias("_mn"), F.max("y").alias("_mx"))
    rng = rng.select(
        *keys,
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("hi"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    binned = known.join(rng, keys, "inner").withColumn(
        "bin", F.least(F.lit(bins - 1), F.floor((F.col("y") - F.col("lo")) / F.col("width"))).cast("int")
    )
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = grid.join(counts, [*keys, "bin"], "left")
    return out.select(
        *keys, "bin",
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_low"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("bin_high"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def seasonal_subseries(series: DataFrame, keys: list[str], m: int = 7) -> DataFrame:
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return series.withColumn("phase", F.pmod(F.col("t"), F.lit(m)).cast("int")).withColumn(
        "cycle", F.floor(F.col("t") / m).cast("bigint")
    ).withColumn("whole_cycle", F.col("cycle") < F.floor(n / m))


def stack_series(df: DataFrame, ids: list[str], value_columns: list[str]) -> DataFrame:
    """Several value columns of one table as separate series: the column name becomes ``series``."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in value_columns])
    long = cast.unpivot(ids, value_columns, "series", "value")
    return long.withColumn("value", F.when(F.isnan("value"), F.lit(None).cast("double")).otherwise(F.col("value")))


def preview(series: DataFrame, k: int = 10) -> DataFrame:
    return series.filter(F.col("t") < k)
