"""Synthetic panels with known components, for testing decompositions and forecasts.

One series per id of a driving table (shops for daily sales, meters for hourly energy). Rows are
generated where the ids live (``explode(sequence(...))`` per id row), so the panel is built in
parallel by every task holding ids, with no cross join and nothing sent through the driver.
Noise is a Box-Muller normal from two hashes of ``(seed, id, t)``: the same seed gives the same
rows whatever the partitioning or row order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.functions.columns import TWO_PI

# fixed holiday dates of the synthetic panels
PANEL_HOLIDAYS = ["2020-01-01", "2020-03-20", "2020-04-01", "2020-12-25"]

SALES_COLUMNS = ["trend", "seasonal", "dayofweek_effect", "holiday_effect", "noise"]
ENERGY_COLUMNS = ["trend", "seasonal", "hourofday_effect", "dayofweek_effect", "holiday_effect", "noise"]

_SCALE = float(1 << 53)


def _uniform(seed: int, salt: int, *cols: Column) -> Column:
    """Uniform in (0, 1) from a 64-bit hash of the seed, a salt and the given columns."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") + 0.5) / _SCALE


def gaussian(seed: int, *cols: Column) -> Column:
    """Standard normal, deterministic in (seed, cols) (Box-Muller)."""
    u1, u2 = _uniform(seed, 1, *cols), _uniform(seed, 2, *cols)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(F.lit(TWO_PI) * u2)


def _sin(t: Column, period: float) -> Column:
    return F.sin(F.lit(TWO_PI / period) * t)


def calendar_parts(ts: Column, with_hour: bool) -> dict[str, Column]:
    dow = F.weekday(ts)
    parts = {"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts)}
    if with_hour:
        parts["hour"] = F.hour(ts)
    parts.update({
        "dayofweek": dow, "quarter": F.quarter(ts), "weekofyear": F.weekofyear(ts),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0),
    })
    return {k: v.cast("int") for k, v in parts.items()}


def _holiday(day: Column) -> Column:
    return day.isin(*[dt.date.fromisoformat(d) for d in PANEL_HOLIDAYS])


def sales_panel(ids: DataFrame, id_col: str = "shop_id", seed: int = 42, points: int = 1000,
                start: str = "2020-01-01") -> DataFrame:
    """Daily sales per id: 500 + 0.1 t + 100 (s(365) + 0.5 s(7)) + weekday + holiday + N(0, 20^2), floored at 0."""
    base = ids.select(F.col(id_col)).distinct()
    rows = base.select(id_col, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(points - 1).cast("bigint"))).alias("t"))
    date = F.timestamp_add("DAY", F.col("t"), F.lit(start).cast("timestamp_ntz"))
    rows = rows.withColumn("date", date)
    t = F.col("t").cast("double")
    dow = F.weekday("date")
    comps = {
        "trend": 0.1 * t,
        "seasonal": 100.0 * (_sin(t, 365) + 0.5 * _sin(t, 7)),
        "dayofweek_effect": F.when(dow == 0, -30.0).when(dow == 4, 30.0).when(dow == 5, 50.0)
        .when(dow == 6, 80.0).otherwise(0.0),
        "holiday_effect": F.when(_holiday(F.to_date("date")), 150.0).when(dow >= 5, 30.0).otherwise(0.0),
        "noise": 20.0 * gaussian(seed, F.col(id_col), F.col("t")),
    }
    rows = rows.withColumns(comps)
    sales = F.greatest(F.lit(0.0), 500.0 + sum((F.col(c) for c in SALES_COLUMNS), F.lit(0.0)))
    rows = rows.withColumn("sales", sales).withColumns(calendar_parts(F.col("date"), with_hour=False))
    return rows.select(id_col, "t", "date", "sales", *SALES_COLUMNS,
                       "year", "month", "day", "dayofweek", "quarter", "weekofyear", "is_weekend")


def energy_panel(ids: DataFrame, id_col: str = "meter_id", seed: int = 42, points: int = 2000,
                 start: str = "2019-01-01") -> DataFrame:
    """Hourly energy per id: 200 + 0.05 t + 50 (s(8760) + 0.7 s(168) + 0.5 s(24)) + hour and weekday
    bands + holiday + N(0, 10^2), floored at 0."""
    base = ids.select(F.col(id_col)).distinct()
    rows = base.select(id_col, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(points - 1).cast("bigint"))).alias("t"))
    stamp = F.timestamp_add("HOUR", F.col("t"), F.lit(start).cast("timestamp_ntz"))
    rows = rows.withColumn("timestamp", stamp)
    t = F.col("t").cast("double")
    dow, hour = F.weekday("timestamp"), F.hour("timestamp")
    at_midnight = (hour == 0) & (F.minute("timestamp") == 0) & (F.second("timestamp") == 0)
    comps = {
        "trend": 0.05 * t,
        "seasonal": 50.0 * (_sin(t, 8760) + 0.7 * _sin(t, 168) + 0.5 * _sin(t, 24)),
        "hourofday_effect": F.when(hour <= 5, -20.0).when((hour >= 8) & (hour <= 12), 20.0)
        .when((hour >= 18) & (hour <= 22), 40.0).otherwise(0.0),
        "dayofweek_effect": F.when(dow >= 5, -15.0).otherwise(0.0),
        "holiday_effect": F.when(at_midnight & _holiday(F.to_date("timestamp")), 45.0).when(dow >= 5, 9.0).otherwise(0.0),
        "noise": 10.0 * gaussian(seed, F.col(id_col), F.col("t")),
    }
    rows = rows.withColumns(comps)
    energy = F.greatest(F.lit(0.0), 200.0 + sum((F.col(c) for c in ENERGY_COLUMNS), F.lit(0.0)))
    rows = rows.withColumn("energy_consumption", energy).withColumns(calendar_parts(F.col("timestamp"), with_hour=True))
    return rows.select(id_col, "t", "timestamp", "energy_consumption", *ENERGY_COLUMNS,
                       "year", "month", "day", "hour", "dayofweek", "quarter", "weekofyear", "is_weekend")
