"""Trend-plus-seasonality model of every series: one grouped pandas function per series fits the
model on its history and predicts its future rows, returning one model row that carries the
parameters and the predicted path as arrays. Forecast, component and changepoint tables are
``inline`` projections of that stored row, so the fit runs once however many views are read."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from tempora.functions import trend_seasonal as ts_model
from tempora.session import TASK_COLUMN, ship_package, spread_groups

ARR = ArrayType(DoubleType())
TS_ARR = ArrayType(TimestampNTZType())
PARTS = ["trend", "yearly", "weekly", "daily", "holidays"]

MODEL_FIELDS = [
    StructField("status", StringType()), StructField("n", LongType()), StructField("y_scale", DoubleType()),
    StructField("k", DoubleType()), StructField("m", DoubleType()), StructField("sigma", DoubleType()),
    StructField("changepoints", TS_ARR), StructField("deltas", ARR), StructField("yearly_beta", ARR),
    StructField("weekly_beta", ARR), StructField("daily_beta", ARR), StructField("holiday_beta", DoubleType()),
    StructField("out_ts", TS_ARR), StructField("out_history", ArrayType(BooleanType())),
    StructField("yhat", ARR), StructField("yhat_lower", ARR), StructField("yhat_upper", ARR),
    *[StructField(f"{p}_part", ARR) for p in PARTS],
]


def _days(ts: pd.Series) -> np.ndarray:
    return ts.to_numpy(dtype="datetime64[us]").astype("int64") / ts_model.DAY_US


def fit_predict(rows: DataFrame, keys: list[str], samples: int = 1000, seed: int = 42,
                multiplicative: F.Column | None = None) -> DataFrame:
    """``rows``: ``keys..., ts, y, is_holiday, is_future`` (history rows have a known y, future rows
    a NULL y). Returns one model row per series with at least two known values. ``multiplicative`` says, the
    same for all rows of a series, whether its seasonality is a share of the trend."""
    ship_package(rows.sparkSession)
    base = rows.select(*keys, "ts", "y", F.col("is_holiday").cast("double").alias("hol"), "is_future",
                       (F.lit(False) if multiplicative is None else multiplicative).alias("mult"))
    schema = StructType([*rows.select(*keys).schema.fields, *MODEL_FIELDS])
    names = schema.fieldNames()

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts")
        hist = pdf[~pdf["is_future"] & pdf["y"].notna()]
        row = {n: None for n in names}
        row.update({k: pdf[k].iloc[0] for k in keys})
        row["n"] = len(hist)
        if len(hist) < 2:
            row["status"] = "too_short"
            return pd.DataFrame([row])[names]
        model = ts_model.fit(_days(hist["ts"]), hist["y"].to_numpy(dtype=float), hist["hol"].fillna(0).to_numpy(),
                             multiplicative=bool(pdf["mult"].iloc[0]))
        out_rows = pdf[pdf["is_future"] | pdf["y"].notna()]
        key_seed = zlib.crc32(repr([row[k] for k in keys]).encode()) ^ seed
        pred = ts_model.predict(model, _days(out_rows["ts"]), out_rows["hol"].fillna(0).to_numpy(), samples, seed=key_seed)
        cp_rows = ts_model.changepoint_rows(len(hist))
        row.update({
            "status": "ok", "y_scale": model.y_scale, "k": model.k, "m": model.m, "sigma": model.sigma,
            "changepoints": list(hist["ts"].iloc[cp_rows]), "deltas": model.deltas.tolist(),
            "holiday_beta": model.holiday_beta,
            "out_ts": list(out_rows["ts"]), "out_history": (~out_rows["is_future"]).tolist(),
        })
        for name in ("yearly", "weekly", "daily"):
            beta = model.seasons.get(name)
            row[f"{name}_beta"] = None if beta is None else beta.tolist()
        for col in ("yhat", "yhat_lower", "yhat_upper"):
            row[col] = pred[col].tolist()
        for p in PARTS:
            row[f"{p}_part"] = None if pred[p] is None else pred[p].tolist()
        return pd.DataFrame([row])[names]

    return spread_groups(base, keys).groupBy(TASK_COLUMN, *keys).applyInPandas(run, schema)


def forecast_rows(models: DataFrame, keys: list[str], include_history: bool = True) -> DataFrame:
    """``keys..., ts, is_history, yhat, yhat_lower, yhat_upper`` from stored model rows."""
    ok = models.filter(F.col("status") == "ok")
    z = F.arrays_zip(F.col("out_ts").alias("ts"), F.col("out_history").alias("is_history"),
                     F.col("yhat").alias("yhat"), F.col("yhat_lower").alias("yhat_lower"),
                     F.col("yhat_upper").alias("yhat_upper"))
    out = ok.select(*keys, F.inline(z))
    return out if include_history else out.filter(~F.col("is_history"))


def component_rows(models: DataFrame, keys: list[str]) -> DataFrame:
    """Trend, yearly, weekly, daily and holiday parts of each forecast row (NULL when not modelled)."""
    ok = models.filter(F.col("status") == "ok")
    n = F.size("out_ts")
    filled = {p: F.coalesce(F.col(f"{p}_part"), F.array_repeat(F.lit(None).cast("double"), n)) for p in PARTS}
    z = F.arrays_zip(F.col("out_ts").alias("ts"), F.col("out_history").alias("is_history"),
                     F.col("yhat").alias("yhat"), *[filled[p].alias(p) for p in PARTS])
    return ok.select(*keys, F.inline(z))


def changepoint_rows(models: DataFrame, keys: list[str]) -> DataFrame:
    """``keys..., j, ts, delta``: every candidate changepoint with its fitted slope change."""
    ok = models.filter(F.col("status") == "ok")
    z = F.arrays_zip(F.col("changepoints").alias("ts"), F.col("deltas").alias("delta"))
    return ok.select(*keys, F.posexplode(z).alias("_j", "_c")).select(
        *keys, (F.col("_j") + 1).cast("int").alias("j"), F.col("_c.ts").alias("ts"), F.col("_c.delta").alias("delta")
    )
