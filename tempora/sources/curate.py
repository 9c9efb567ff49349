"""Curated series from raw deliveries: resends and late corrections resolved, units unified.

A series is a long table ``keys..., ts, t, y``: ``ts`` the time stamp, ``t`` the position from 0
in time order within the keys, ``y`` the value (NULL when missing). Deduplication is a
``groupBy`` with ``max_by``, so copies and corrections collapse with a map-side partial
aggregate before any shuffle, however many copies one key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempora.functions.columns import fold_text, nan_to_null

TAKINGS_KEYS = ["shop_id", "dept_key"]
METER_KEYS = ["meter_id"]


def number_rows(df: DataFrame, keys: list[str], order: list, name: str = "t") -> DataFrame:
    """Position from 0 within each key in the given order."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("bigint"))


def keyed_takings(takings: DataFrame) -> DataFrame:
    """Raw bookings with their department key; rows without a department are left out."""
    # folded on the rows as they are read: a join on the few departments would shuffle all rows to a few tasks
    return takings.filter(F.col("dept").isNotNull()).select(
        "shop_id", fold_text(F.col("dept")).alias("dept_key"), "business_date", "recorded_at", "takings_id", "amount", "currency",
    )


def curate_takings(takings: DataFrame) -> DataFrame:
    """Daily series per shop and department from raw shop takings.

    The department key ignores Unicode composition, white space and case. Among rows of one
    shop, department and day the latest ``recorded_at`` wins, ties to the largest ``takings_id``.
    """
    winners = keyed_takings(takings).groupBy("shop_id", "dept_key", "business_date").agg(
        F.max_by(
            F.struct("amount", "currency", "takings_id"),
            F.struct("recorded_at", "takings_id"),
        ).alias("w")
    )
    out = winners.select(
        "shop_id",
        "dept_key",
        F.col("business_date").cast("timestamp_ntz").alias("ts"),
        nan_to_null(F.col("w.amount")).alias("y"),
        F.upper(F.trim(F.col("w.currency"))).alias("currency"),
        F.col("w.takings_id").alias("takings_id"),
    )
    out = number_rows(out, TAKINGS_KEYS, ["ts"])
    return out.select("shop_id", "dept_key", "ts", "t", "y", "currency", "takings_id")


def resolve_reads(reads: DataFrame) -> DataFrame:
    """One row per (meter_id, read_at): latest ``received_at`` wins, ties to the largest ``read_id``."""
    return reads.groupBy("meter_id", "read_at").agg(
        F.max_by(
            F.struct("reading", "status", "read_id", "received_at"),
            F.struct("received_at", "read_id"),
        ).alias("w")
    )


def kwh(reading, unit) -> F.Column:
    """Reading in kWh: meters reporting Wh are divided by 1000."""
    r = nan_to_null(reading)
    return F.when(F.lower(F.trim(unit)) == "wh", r / 1000.0).otherwise(r)


def curate_meter_reads(reads: DataFrame, meters: DataFrame) -> DataFrame:
    """kWh series per meter from raw interval reads; reads of unknown meters are left out."""
    resolved = resolve_reads(reads.select("meter_id", "read_at", "reading", "status", "read_id", "received_at"))
    joined = resolved.join(meters.select("meter_id", "unit"), "meter_id", "inner")
    out = joined.select(
        "meter_id",
        F.col("read_at").alias("ts"),
        kwh(F.col("w.reading"), F.col("unit")).alias("y"),
        F.upper(F.trim(F.col("w.status"))).alias("status"),
        F.col("w.read_id").alias("read_id"),
        F.col("w.received_at").alias("received_at"),
    )
    out = number_rows(out, METER_KEYS, ["ts"])
    return out.select("meter_id", "ts", "t", "y", "status", "read_id", "received_at")


def unknown_meter_reads(reads: DataFrame, meters: DataFrame) -> DataFrame:
    """Raw reads whose meter is not in the meter register, with a reason, for quarantine."""
    return reads.join(meters.select("meter_id"), "meter_id", "left_anti").withColumn(
        "reason", F.lit("unknown meter_id")
    )


def non_null_series(series: DataFrame, keys: list[str]) -> DataFrame:
    """The series' known values renumbered 0..n-1 in time order (``pos``)."""
    known = series.filter(F.col("y").isNotNull())
    return number_rows(known, keys, ["t"], "pos")
