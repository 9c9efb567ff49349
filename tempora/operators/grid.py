"""Series on a gap-free time grid, and the runs of equal rows on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.functions.columns import add_steps


def start_of_hour(ts: Column) -> Column:
    """The clock hour of a wall-clock time, whatever the session's time zone is."""
    return add_steps(F.to_date(ts).cast("timestamp_ntz"), "HOUR", F.hour(ts))


def fill_grid(known: DataFrame, keys: list[str], unit: str) -> DataFrame:
    """``keys..., t, ts, observed``: one row for each ``unit`` (HOUR or DAY) from a series' first to its last row.

    ``known`` is ``keys..., ts, observed`` on the grid, one row a time. Each row brings the missing times up
    to the next one, so nothing is joined.
    """
    following = F.lead("ts").over(Window.partitionBy(*keys).orderBy("ts"))
    missing = F.coalesce(F.timestamp_diff(unit, F.col("ts"), following) - 1, F.lit(0))
    rows = known.withColumn("_missing", missing).withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_missing"))))
    rows = rows.select(*keys, add_steps(F.col("ts"), unit, F.col("_i")).alias("ts"), F.when(F.col("_i") == 0, F.col("observed")).alias("observed"))
    first = F.min("ts").over(Window.partitionBy(*keys))
    return rows.select(*keys, F.timestamp_diff(unit, first, F.col("ts")).alias("t"), "ts", "observed")


def runs(rows: DataFrame, keys: list[str], kind: str) -> DataFrame:
    """Adds ``run``, equal for consecutive positions ``t`` of one ``kind``. Rows without a kind belong to none."""
    place = F.row_number().over(Window.partitionBy(*keys, kind).orderBy("t"))
    return rows.where(F.col(kind).isNotNull()).withColumn("run", F.col("t") - place)
