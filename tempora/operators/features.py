"""Feature operators: calendar parts, cyclical encodings, Fourier terms, lags, rolling windows,
differences, holiday effects and per-series scaling.

Lags and rolling windows count rows, not elapsed time. All of them are window expressions over
one partitioning of the series keys, so Spark plans a whole feature set as one exchange, one
sort and one window stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.functions.columns import TWO_PI

LAGS = [1, 2, 3, 7, 14, 28, 30]
ROLLING_WINDOWS = [7, 14, 30]
FOURIER_PERIODS = [7, 30, 365]
FOURIER_ORDER = 5
CALENDAR_PARTS = ["hour", "dayofweek", "dayofmonth", "month", "quarter", "year", "weekofyear", "is_weekend"]
# period of each cyclical part (month is one-based)
CYCLES = {"hour": 24, "month": 12, "dayofweek": 7}


def calendar_columns(ts: str = "ts") -> dict[str, F.Column]:
    c = F.col(ts)
    dow = F.weekday(c)  # Monday 0 .. Sunday 6
    return {
        "hour": F.hour(c),
        "dayofweek": dow,
        "dayofmonth": F.dayofmonth(c),
        "month": F.month(c),
        "quarter": F.quarter(c),
        "year": F.year(c),
        "weekofyear": F.weekofyear(c),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0),
    }


def calendar_features(df: DataFrame, ts: str = "ts", parts: list[str] | None = None) -> DataFrame:
    cols = calendar_columns(ts)
    parts = parts or CALENDAR_PARTS
    return df.withColumns({p: cols[p].cast("int") for p in parts})


def cyclical_features(df: DataFrame) -> DataFrame:
    """Sine and cosine of 2 pi part / period for hour, month and dayofweek where present."""
    out = {}
    for part, period in CYCLES.items():
        if part in df.columns:
            angle = F.lit(TWO_PI) * F.col(part) / period
            out[f"{part}_sin"] = F.sin(angle)
            out[f"{part}_cos"] = F.cos(angle)
    return df.withColumns(out)


def fourier_names(periods=FOURIER_PERIODS, order=FOURIER_ORDER) -> list[str]:
    return [f"fourier_{p}_{fn}_{i}" for p in periods for i in range(1, order + 1) for fn in ("sin", "cos")]


def fourier_features(df: DataFrame, t: str = "t", periods=FOURIER_PERIODS, order: int = FOURIER_ORDER) -> DataFrame:
    out = {}
    for p in periods:
        for i in range(1, order + 1):
            angle = F.lit(TWO_PI * i / p) * F.col(t)
            out[f"fourier_{p}_sin_{i}"] = F.sin(angle)
            out[f"fourier_{p}_cos_{i}"] = F.cos(angle)
    return df.withColumns(out)


def lag_features(df: DataFrame, keys: list[str], lags=LAGS, t: str = "t", y: str = "y") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(t)
    return df.withColumns({f"lag_{k}": F.lag(y, k).over(w) for k in lags})


def rolling_features(df: DataFrame, keys: list[str], windows=ROLLING_WINDOWS, t: str = "t", y: str = "y") -> DataFrame:
    """Trailing windows that include the current row; NULL unless all w rows exist and are known."""
    base = Window.partitionBy(*keys).orderBy(t)
    out = {}
    for w in windows:
        frame = base.rowsBetween(-(w - 1), 0)
        full = F.count(y).over(frame) == w
        out[f"rolling_{w}_mean"] = F.when(full, F.avg(y).over(frame))
        out[f"rolling_{w}_std"] = F.when(full, F.stddev_samp(y).over(frame))
        out[f"rolling_{w}_min"] = F.when(full, F.min(y).over(frame))
        out[f"rolling_{w}_max"] = F.when(full, F.max(y).over(frame))
    return df.withColumns(out)


def difference(df: DataFrame, keys: list[str], t: str = "t", y: str = "y") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(t)
    return df.withColumn("dy", F.col(y) - F.lag(y, 1).over(w)).filter(F.col(t) > 0)


def holiday_effect(series: DataFrame, region: str, holidays: DataFrame, amplitude: float = 1.5, ts: str = "ts") -> DataFrame:
    """``amplitude`` on a holiday of the row's region (or a nationwide one), else 0.3 at weekends, else 0.

    ``series`` carries the region code in column ``region``. Holidays are matched by calendar date.
    The calendar is deduplicated to one row per (date, region) before the join.
    """
    cal = holidays.select(F.col("holiday_date").cast("date").alias("_hd"), F.col("region_code").alias("_hr")).distinct()
    day = F.to_date(F.col(ts))
    national = cal.filter(F.col("_hr").isNull()).select("_hd").distinct().withColumn("_nat", F.lit(True))
    regional = cal.filter(F.col("_hr").isNotNull()).withColumn("_reg", F.lit(True))
    s = series.withColumn("_hd", day)
    s = s.join(national, "_hd", "left")
    s = s.join(regional, (s["_hd"] == regional["_hd"]) & (s[region] == regional["_hr"]), "left").drop(regional["_hd"]).drop("_hr")
    is_hol = F.coalesce(F.col("_nat"), F.lit(False)) | F.coalesce(F.col("_reg"), F.lit(False))
    weekend = F.weekday(F.col(ts)) >= 5
    eff = F.when(is_hol, F.lit(amplitude)).when(weekend, F.lit(0.3)).otherwise(F.lit(0.0))
    return s.withColumn("is_holiday", is_hol).withColumn("effect", eff).drop("_hd", "_nat", "_reg")


def fit_scaler(df: DataFrame, keys: list[str], features: list[str], method: str = "standard") -> DataFrame:
    """Per series and feature parameters, long form ``keys..., feature, center, scale``.

    standard: mean and population std; minmax: min and max - min. A zero scale maps to 0.
    """
    if method == "standard":
        # partial deviations of equal values, merged from several tasks, can differ from 0 by rounding
        aggs = [F.struct(F.lit(f).alias("feature"), F.avg(f).alias("center"),
                         F.when(F.max(f) - F.min(f) == 0, 0.0).otherwise(F.stddev_pop(f)).alias("scale")) for f in features]
    elif method == "minmax":
        aggs = [F.struct(F.lit(f).alias("feature"), F.min(f).cast("double").alias("center"),
                         (F.max(f) - F.min(f)).cast("double").alias("scale")) for f in features]
    else:
        raise ValueError(f"unknown scaling method: {method}")
    wide = df.groupBy(*keys).agg(F.array(*aggs).alias("_p"))
    return wide.select(*keys, F.inline("_p"))


def apply_scaler(df: DataFrame, params: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """Apply fitted parameters: (x - center) / scale, 0 where scale is 0, NULL kept."""
    wide = params.groupBy(*keys).agg(
        *[F.max(F.when(F.col("feature") == f, F.struct("center", "scale"))).alias(f"_p_{i}") for i, f in enumerate(features)]
    )
    s = df.join(wide, keys, "left")
    out = {}
    for i, f in enumerate(features):
        c, sc = F.col(f"_p_{i}.center"), F.col(f"_p_{i}.scale")
        x = F.col(f).cast("double")
        out[f] = F.when(x.isNull(), F.lit(None).cast("double")).when((sc == 0) | sc.isNull(), F.lit(0.0)).otherwise((x - c) / sc)
    return s.withColumns(out).drop(*[f"_p_{i}" for i in range(len(features))])
