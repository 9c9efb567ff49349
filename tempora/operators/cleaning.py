"""Cleaning operators: missing-value profile and fills, outlier flags and treatments, planted anomalies.

All take a series table ``keys..., t, y`` (``ts`` rides along) and work per series with window
functions partitioned by the keys, so every series is handled by one task and no value crosses
between series. Only the cubic spline fill runs Python, and only for series that have a gap.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.functions.splines import interpolate_gaps


def _part(keys):
    return Window.partitionBy(*keys)


def _ordered(keys, col="t"):
    return Window.partitionBy(*keys).orderBy(col)


def missing_profile(series: DataFrame, keys: list[str]) -> DataFrame:
    return series.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("y").isNull()).alias("n_missing")
    ).withColumn("pct_missing", 100.0 * F.col("n_missing") / F.col("n_rows"))


def fill_forward(series: DataFrame, keys: list[str]) -> DataFrame:
    w = _ordered(keys).rowsBetween(Window.unboundedPreceding, 0)
    return series.withColumn("filled", F.col("y").isNull()).withColumn("y", F.last("y", ignorenulls=True).over(w))


def fill_backward(series: DataFrame, keys: list[str]) -> DataFrame:
    # a running frame in descending order; Spark re-evaluates unbounded-following frames per row
    w = Window.partitionBy(*keys).orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return series.withColumn("filled", F.col("y").isNull()).withColumn("y", F.last("y", ignorenulls=True).over(w))


def drop_missing(series: DataFrame, keys: list[str]) -> DataFrame:
    kept = series.filter(F.col("y").isNotNull()).withColumnRenamed("t", "old_t")
    return kept.withColumn("t", (F.row_number().over(_ordered(keys, "ts")) - 1).cast("bigint"))


def interpolate_linear(series: DataFrame, keys: list[str]) -> DataFrame:
    """Straight line between the neighbouring known values; ends stay missing."""
    back = _ordered(keys).rowsBetween(Window.unboundedPreceding, 0)
    fwd = Window.partitionBy(*keys).orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, 0)
    known_t = F.when(F.col("y").isNotNull(), F.col("t"))
    s = (
        series.withColumn("_t0", F.last(known_t, True).over(back))
        .withColumn("_y0", F.last("y", True).over(back))
        .withColumn("_t1", F.last(known_t, True).over(fwd))
        .withColumn("_y1", F.last("y", True).over(fwd))
    )
    lin = F.col("_y0") + (F.col("_y1") - F.col("_y0")) * (F.col("t") - F.col("_t0")) / (F.col("_t1") - F.col("_t0"))
    return (
        s.withColumn("filled", F.col("y").isNull() & F.col("_t0").isNotNull() & F.col("_t1").isNotNull())
        .withColumn("y", F.when(F.col("y").isNull(), lin).otherwise(F.col("y")))
        .drop("_t0", "_y0", "_t1", "_y1")
    )


def interpolate(series: DataFrame, keys: list[str], order: int = 3) -> DataFrame:
    """Fill interior gaps with the interpolating spline of ``order`` (1 or 3) through all known points.

    Series without an interior gap, or with fewer than ``order + 1`` known values, pass through on
    the JVM; the rest are solved per series by a grouped pandas function.
    """
    if order == 1:
        return interpolate_linear(series, keys)
    if order != 3:
        raise ValueError("interpolation order must be 1 or 3")
    part = _part(keys)
    known_t = F.when(F.col("y").isNotNull(), F.col("t"))
    tagged = (
        series.withColumn("_lo", F.min(known_t).over(part))
        .withColumn("_hi", F.max(known_t).over(part))
        .withColumn("_nk", F.count("y").over(part))
    )
    gap = F.max(F.when(F.col("y").isNull() & (F.col("t") > F.col("_lo")) & (F.col("t") < F.col("_hi")), 1)).over(part)
    tagged = tagged.withColumn("_gap", F.coalesce(gap, F.lit(0)) * F.when(F.col("_nk") >= order + 1, 1).otherwise(0))
    tagged = tagged.drop("_lo", "_hi", "_nk")
    cols = series.columns
    plain = tagged.filter(F.col("_gap") == 0).drop("_gap").withColumn("filled", F.lit(False))
    gappy = tagged.filter(F.col("_gap") == 1).drop("_gap")
    out_schema = gappy.select(*cols, F.lit(False).alias("filled")).schema

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        y = pdf["y"].to_numpy(dtype="float64", na_value=np.nan)
        filled_y, filled = interpolate_gaps(pdf["t"].to_numpy(dtype="float64"), y)
        pdf = pdf.assign(y=filled_y, filled=filled)
        return pdf[out_schema.fieldNames()]

    from tempora.session import TASK_COLUMN, ship_package, spread_groups

    ship_package(series.sparkSession)
    solved = spread_groups(gappy, keys).groupBy(TASK_COLUMN, *keys).applyInPandas(solve, out_schema)
    return plain.select(*out_schema.fieldNames()).unionByName(solved)


def iqr_fences(series: DataFrame, keys: list[str], k: float = 3.0) -> DataFrame:
    """Adds ``lower``, ``upper`` (quartiles -/+ k IQR, linear interpolation) and ``is_outlier``."""
    part = _part(keys)
    q1 = F.percentile("y", 0.25).over(part)
    q3 = F.percentile("y", 0.75).over(part)
    s = series.withColumn("_q1", q1).withColumn("_q3", q3)
    iqr = F.col("_q3") - F.col("_q1")
    s = s.withColumn("lower", F.col("_q1") - k * iqr).withColumn("upper", F.col("_q3") + k * iqr).drop("_q1", "_q3")
    flag = F.coalesce((F.col("y") < F.col("lower")) | (F.col("y") > F.col("upper")), F.lit(False))
    return s.withColumn("is_outlier", flag)


def zscore_flags(series: DataFrame, keys: list[str], k: float = 3.0) -> DataFrame:
    part = _part(keys)
    s = series.withColumn("_mu", F.avg("y").over(part)).withColumn("_sd", F.stddev_pop("y").over(part))
    z = F.when(F.col("_sd") != 0, (F.col("y") - F.col("_mu")) / F.col("_sd"))
    s = s.withColumn("z", z).drop("_mu", "_sd")
    return s.withColumn("is_outlier", F.coalesce(F.abs(F.col("z")) > k, F.lit(False)))


def remove_outliers(series: DataFrame, keys: list[str], k: float = 3.0) -> DataFrame:
    kept = iqr_fences(series, keys, k).filter(~F.col("is_outlier")).drop("lower", "upper", "is_outlier")
    kept = kept.withColumnRenamed("t", "old_t")
    return kept.withColumn("t", (F.row_number().over(_ordered(keys, "ts")) - 1).cast("bigint"))


def cap_outliers(series: DataFrame, keys: list[str], k: float = 3.0) -> DataFrame:
    s = iqr_fences(series, keys, k)
    y = F.col("y")
    capped = F.when(F.col("is_outlier") & (y < F.col("lower")), F.col("lower")).when(
        F.col("is_outlier") & (y > F.col("upper")), F.col("upper")
    ).otherwise(y)
    return s.withColumn("capped", F.col("is_outlier")).withColumn("y", capped).drop("lower", "upper", "is_outlier")


def winsorize(series: DataFrame, keys: list[str], k: float = 3.0, limit: float = 0.01) -> DataFrame:
    """In series with an IQR outlier, clamp all values to the (j+1)-th smallest and largest, j = floor(limit n)."""
    s = iqr_fences(series, keys, k)
    part = _part(keys)
    known = F.col("y").isNotNull()
    s = s.withColumn("_any", F.max(F.col("is_outlier").cast("int")).over(part))
    s = s.withColumn("_n", F.count("y").over(part)).withColumn("_j", F.floor(F.col("_n") * limit) + 1)
    asc = Window.partitionBy(*keys).orderBy(F.col("y").asc_nulls_last(), "t")
    desc = Window.partitionBy(*keys).orderBy(F.col("y").desc_nulls_last(), "t")
    s = s.withColumn("_ra", F.row_number().over(asc)).withColumn("_rd", F.row_number().over(desc))
    s = s.withColumn("_lo", F.max(F.when(known & (F.col("_ra") == F.col("_j")), F.col("y"))).over(part))
    s = s.withColumn("_hi", F.max(F.when(known & (F.col("_rd") == F.col("_j")), F.col("y"))).over(part))
    clamped = F.least(F.greatest(F.col("y"), F.col("_lo")), F.col("_hi"))
    s = s.withColumn("y", F.when((F.col("_any") == 1) & known, clamped).otherwise(F.col("y")))
    return s.drop("lower", "upper", "is_outlier", "_any", "_n", "_j", "_ra", "_rd", "_lo", "_hi")


def inject_anomalies(series: DataFrame, keys: list[str], n_anomalies: int = 10, factor: float = 3.0, seed: int = 42) -> DataFrame:
    """Multiply or divide ``min(n_anomalies, rows)`` randomly chosen rows per series by ``factor``.

    The choice hashes (seed, keys, t), so it ignores partitioning and row order.
    """
    pick = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys], F.col("t"))
    coin = F.xxhash64(F.lit(seed + 1), *[F.col(k) for k in keys], F.col("t"))
    w = Window.partitionBy(*keys).orderBy(pick, "t")
    s = series.withColumn("y_original", F.col("y")).withColumn("anomaly", F.row_number().over(w) <= n_anomalies)
    up = F.pmod(coin, F.lit(2)) == 0
    changed = F.when(up, F.col("y") * factor).otherwise(F.col("y") / factor)
    return s.withColumn("y", F.when(F.col("anomaly"), changed).otherwise(F.col("y")))
