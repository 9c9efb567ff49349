"""Data preparation jobs: missing values, outliers, calendar and window features, scaling.

Meter jobs read the curated kWh series per meter; takings jobs the daily series per shop and
department. Each returns a DataFrame; the feature and scaling jobs also publish tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.operators import cleaning, features
from tempora.plans.inputs import METER_SERIES_SQL, TAKINGS_SERIES_SQL, meter_series, takings
from tempora.session import bounded_tasks, write_table
from tempora.sources.curate import METER_KEYS, TAKINGS_KEYS
from tempora.sources.tables import read_table

MK = METER_KEYS
TK = TAKINGS_KEYS


def meter_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.missing_profile(meter_series(spark, tables_dir), MK)


def meter_interpolate(spark: SparkSession, tables_dir: str, order: int = 3) -> DataFrame:
    s = meter_series(spark, tables_dir).select("meter_id", "t", "ts", "y")
    return cleaning.interpolate(s, MK, order).select("meter_id", "t", "ts", "y", "filled")


def meter_fill_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = meter_series(spark, tables_dir).select("meter_id", "t", "ts", "y")
    return cleaning.fill_forward(s, MK).select("meter_id", "t", "ts", "y", "filled")


def meter_fill_backward(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = meter_series(spark, tables_dir).select("meter_id", "t", "ts", "y")
    return cleaning.fill_backward(s, MK).select("meter_id", "t", "ts", "y", "filled")


def meter_drop_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = meter_series(spark, tables_dir).select("meter_id", "t", "ts", "y")
    return cleaning.drop_missing(s, MK).select("meter_id", "t", "old_t", "ts", "y")


def takings_outliers_iqr(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = takings(spark, tables_dir)
    return cleaning.iqr_fences(s, TK, 3.0).select(*TK, "t", "y", "lower", "upper", "is_outlier")


def takings_outliers_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.zscore_flags(takings(spark, tables_dir), TK, 3.0).select(*TK, "t", "y", "z", "is_outlier")


def takings_remove_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = takings(spark, tables_dir).select(*TK, "t", "ts", "y")
    return cleaning.remove_outliers(s, TK, 3.0).select(*TK, "t", "old_t", "ts", "y")


def takings_cap_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = takings(spark, tables_dir).select(*TK, "t", "ts", "y")
    return cleaning.cap_outliers(s, TK, 3.0).select(*TK, "t", "ts", "y", "capped")


def takings_winsorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = takings(spark, tables_dir).select(*TK, "t", "ts", "y")
    return cleaning.winsorize(s, TK, 3.0).select(*TK, "t", "ts", "y")


def takings_inject_anomalies(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    s = takings(spark, tables_dir).select(*TK, "t", "y")
    return cleaning.inject_anomalies(s, TK, 10, 3.0, seed).select(*TK, "t", "y_original", "y", "anomaly")


def meter_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = meter_series(spark, tables_dir).select("meter_id", "t", "ts", "y")
    return features.difference(s, MK).select("meter_id", "t", "ts", "dy")


def takings_holiday_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = takings(spark, tables_dir).select(*TK, "t", "ts")
    shops = read_table(spark, tables_dir, "shops").select("shop_id", "region_code")
    s = s.join(shops, "shop_id", "left")
    out = features.holiday_effect(s, "region_code", read_table(spark, tables_dir, "holidays"), 1.5)
    return out.select(*TK, "t", "ts", "is_holiday", "effect")


def meter_calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = meter_series(spark, tables_dir).select("meter_id", "t", "ts")
    return features.calendar_features(s).select("meter_id", "t", "ts", *features.CALENDAR_PARTS)


def meter_cyclical_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = features.calendar_features(meter_series(spark, tables_dir).select("meter_id", "t", "ts"), parts=["hour", "month", "dayofweek"])
    cyc = [f"{p}_{fn}" for p in ("hour", "month", "dayofweek") for fn in ("sin", "cos")]
    return features.cyclical_features(s).select("meter_id", "t", *cyc)


def meter_lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = meter_series(spark, tables_dir).select("meter_id", "t", "y")
    return features.lag_features(s, MK).select("meter_id", "t", *[f"lag_{k}" for k in features.LAGS])


def rolling_names() -> list[str]:
    return [f"rolling_{w}_{s}" for w in features.ROLLING_WINDOWS for s in ("mean", "std", "min", "max")]


def meter_rolling_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = meter_series(spark, tables_dir).select("meter_id", "t", "y")
    return features.rolling_features(s, MK).select("meter_id", "t", *rolling_names())


def takings_fourier_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = takings(spark, tables_dir).select(*TK, "t")
    return features.fourier_features(s).select(*TK, "t", *features.fourier_names())


def _scaling_input(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    s = meter_series(spark, tables_dir).select("meter_id", "t", "ts", "y")
    s = features.lag_features(features.calendar_features(s), MK)
    feats = [*features.CALENDAR_PARTS, *[f"lag_{k}" for k in features.LAGS]]
    return s, feats


def _scale(spark: SparkSession, tables_dir: str, method: str) -> DataFrame:
    """Stores the features once, so that fitting and applying the scaler do not both curate and shuffle the raw reads."""
    s, feats = _scaling_input(spark, tables_dir)
    s = write_table(s.select(*MK, "t", *feats), spark, "meter_scaling_input")
    params = write_table(features.fit_scaler(s, MK, feats, method), spark, f"meter_scaler_{method}")
    scaled = features.apply_scaler(s, params, MK, feats)
    return scaled.select("meter_id", "t", *feats)


def meter_scale_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-meter standardisation of calendar and lag features; the fitted parameters are stored."""
    return _scale(spark, tables_dir, "standard")


def meter_scale_minmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-meter 0-1 scaling of calendar and lag features; the fitted parameters are stored."""
    return _scale(spark, tables_dir, "minmax")


def build_feature_table(series: DataFrame, keys: list[str]) -> DataFrame:
    """Clean each series (cubic fill, winsorize), then add calendar, cyclical, Fourier, lag and
    rolling features. Rows are sorted for the lags, while they are short; the rolling windows keep that order."""
    s = cleaning.interpolate(series.select(*keys, "t", "ts", "y"), keys, 3).drop("filled")
    s = cleaning.winsorize(s, keys, 3.0)
    s = s.withColumn("t", (F.row_number().over(Window.partitionBy(*keys).orderBy("ts")) - 1).cast("bigint"))
    s = features.fourier_features(features.cyclical_features(features.calendar_features(features.lag_features(s, keys))))
    s = features.rolling_features(s, keys)
    cyc = [f"{p}_{fn}" for p in ("hour", "month", "dayofweek") for fn in ("sin", "cos")]
    cols = [*keys, "t", "ts", "y", *features.CALENDAR_PARTS, *cyc, *features.fourier_names(),
            *[f"lag_{k}" for k in features.LAGS], *rolling_names()]
    return s.select(*cols)


def store_meter_features(spark: SparkSession, tables_dir: str, extend: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Writes the complete feature rows of every meter, and the rows each meter had before and after the NULL drop.

    ``extend`` may add columns to the complete rows, which still lie together by meter then. The wide rows are
    written once and never shuffled.
    """
    with bounded_tasks(spark, read_table(spark, tables_dir, "meter_reads").count()):
        series = write_table(meter_series(spark, tables_dir).select(*MK, "t", "ts", "y"), spark, "meter_features_input")
        kept = write_table(extend(build_feature_table(series, MK).dropna()), spark, "meter_features")
    before = series.groupBy(*MK).agg(F.count(F.lit(1)).alias("rows_before"))
    after = kept.groupBy(*MK).agg(F.count(F.lit(1)).alias("rows_after"))
    report = before.join(after, MK, "left").fillna(0, ["rows_after"])
    write_table(report, spark, "meter_features_report")
    return kept


def meter_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready features per meter; publishes the table and rows before/after the NULL drop."""
    return store_meter_features(spark, tables_dir)


# Reference SQL (DuckDB) of the meter jobs above, each over the raw tables.
MISSING_PROFILE_SQL = METER_SERIES_SQL + """
SELECT meter_id, count(*) AS n_rows, count(*) FILTER (WHERE y IS NULL) AS n_missing,
       100.0 * count(*) FILTER (WHERE y IS NULL) / count(*) AS pct_missing
FROM series GROUP BY meter_id
"""

FILL_FORWARD_SQL = METER_SERIES_SQL + """
SELECT meter_id, t, ts,
       coalesce(y, last_value(y IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY t
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS y,
       y IS NULL AS filled
FROM series
"""

FILL_BACKWARD_SQL = METER_SERIES_SQL + """
SELECT meter_id, t, ts,
       coalesce(y, first_value(y IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY t
                ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS y,
       y IS NULL AS filled
FROM series
"""

DROP_MISSING_SQL = METER_SERIES_SQL + """
SELECT meter_id, row_number() OVER (PARTITION BY meter_id ORDER BY ts) - 1 AS t, t AS old_t, ts, y
FROM series WHERE y IS NOT NULL
"""

DIFFERENCE_SQL = METER_SERIES_SQL + """
SELECT * FROM (
  SELECT meter_id, t, ts, y - lag(y) OVER (PARTITION BY meter_id ORDER BY t) AS dy FROM series
) WHERE t > 0
"""

LAG_FEATURES_SQL = METER_SERIES_SQL + """
SELECT meter_id, t,
       lag(y, 1) OVER w AS lag_1, lag(y, 2) OVER w AS lag_2, lag(y, 3) OVER w AS lag_3,
       lag(y, 7) OVER w AS lag_7, lag(y, 14) OVER w AS lag_14, lag(y, 28) OVER w AS lag_28,
       lag(y, 30) OVER w AS lag_30
FROM series WINDOW w AS (PARTITION BY meter_id ORDER BY t)
"""

CALENDAR_FEATURES_SQL = METER_SERIES_SQL + """
SELECT meter_id, t, ts, CAST(hour(ts) AS INT) AS hour, CAST(isodow(ts) - 1 AS INT) AS dayofweek,
       CAST(day(ts) AS INT) AS dayofmonth, CAST(month(ts) AS INT) AS month,
       CAST(quarter(ts) AS INT) AS quarter, CAST(year(ts) AS INT) AS year,
       CAST(weekofyear(ts) AS INT) AS weekofyear, CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM series
"""

PREVIEW_SQL = METER_SERIES_SQL + """
SELECT meter_id, t, ts, y FROM series WHERE t < 10
"""

ROLLING_FEATURES_SQL = METER_SERIES_SQL + """
SELECT meter_id, t,
""" + ",\n".join(
    f"  CASE WHEN count(y) OVER w{w} = {w} THEN {fn}(y) OVER w{w} END AS rolling_{w}_{name}"
    for w in (7, 14, 30) for name, fn in (("mean", "avg"), ("std", "stddev_samp"), ("min", "min"), ("max", "max"))
) + """
FROM series
WINDOW w7 AS (PARTITION BY meter_id ORDER BY t ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w14 AS (PARTITION BY meter_id ORDER BY t ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY meter_id ORDER BY t ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

OUTLIERS_ZSCORE_SQL = TAKINGS_SERIES_SQL + """
, stats AS (SELECT shop_id, dept_key, avg(y) AS mu, stddev_pop(y) AS sd FROM series GROUP BY shop_id, dept_key)
SELECT s.shop_id, s.dept_key, s.t, s.y, CASE WHEN st.sd <> 0 THEN (s.y - st.mu) / st.sd END AS z,
       coalesce(abs(CASE WHEN st.sd <> 0 THEN (s.y - st.mu) / st.sd END) > 3, false) AS is_outlier
FROM series s JOIN stats st ON st.shop_id = s.shop_id AND st.dept_key = s.dept_key
"""

_IQR_FENCES_SQL = TAKINGS_SERIES_SQL + """
, q AS (SELECT shop_id, dept_key, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3
        FROM series GROUP BY shop_id, dept_key)
, flagged AS (
  SELECT s.*, q.q1 - 3 * (q.q3 - q.q1) AS lower, q.q3 + 3 * (q.q3 - q.q1) AS upper,
         coalesce(s.y < q.q1 - 3 * (q.q3 - q.q1) OR s.y > q.q3 + 3 * (q.q3 - q.q1), false) AS is_outlier
  FROM series s JOIN q ON q.shop_id = s.shop_id AND q.dept_key = s.dept_key
)
"""

OUTLIERS_IQR_SQL = _IQR_FENCES_SQL + """
SELECT shop_id, dept_key, t, y, lower, upper, is_outlier FROM flagged
"""

CAP_OUTLIERS_SQL = _IQR_FENCES_SQL + """
SELECT shop_id, dept_key, t, ts,
       CASE WHEN is_outlier AND y < lower THEN lower WHEN is_outlier AND y > upper THEN upper ELSE y END AS y,
       is_outlier AS capped
FROM flagged
"""

REMOVE_OUTLIERS_SQL = _IQR_FENCES_SQL + """
SELECT shop_id, dept_key, row_number() OVER (PARTITION BY shop_id, dept_key ORDER BY ts) - 1 AS t, t AS old_t, ts, y
FROM flagged WHERE NOT is_outlier
"""

CYCLICAL_FEATURES_SQL = METER_SERIES_SQL + """
SELECT meter_id, t,
       sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
       sin(2 * pi() * month(ts) / 12) AS month_sin, cos(2 * pi() * month(ts) / 12) AS month_cos,
       sin(2 * pi() * (isodow(ts) - 1) / 7) AS dayofweek_sin, cos(2 * pi() * (isodow(ts) - 1) / 7) AS dayofweek_cos
FROM series
"""
