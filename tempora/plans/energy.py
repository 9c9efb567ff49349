"""Energy jobs over the curated meter series: daily load per site and suspicious reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.operators.cleaning import iqr_fences
from tempora.plans.inputs import METER_SERIES_SQL, meter_series
from tempora.session import write_table
from tempora.sources.curate import METER_KEYS
from tempora.sources.tables import read_table


def daily_site_load(series: DataFrame, meters: DataFrame) -> DataFrame:
    """Daily kWh per site with completeness against the slots a full day holds.

    Two-level aggregation: first per (site, day, meter), which also yields each meter's expected
    slots once, then per (site, day). No distinct count, and a site with many meters is combined
    map-side before its single shuffle key.
    """
    reg = meters.select("meter_id", "site_id", (F.lit(1440) / F.col("interval_min")).cast("bigint").alias("_slots"))
    rows = series.select("meter_id", F.to_date("ts").alias("day"), "y").join(reg, "meter_id", "inner")
    per_meter = rows.groupBy("site_id", "day", "meter_id").agg(
        F.sum("y").alias("kwh"), F.count(F.lit(1)).alias("n_slots"),
        F.count_if(F.col("y").isNull()).alias("n_null"), F.first("_slots").alias("expected"),
    )
    out = per_meter.groupBy("site_id", "day").agg(
        F.sum("kwh").alias("kwh"), F.count(F.lit(1)).alias("n_meters"), F.sum("n_slots").alias("n_slots"),
        F.sum("n_null").alias("n_null"), F.sum("expected").alias("expected_slots"),
    )
    return out.withColumn("completeness", (F.col("n_slots") - F.col("n_null")) / F.col("expected_slots")).select(
        "site_id", "day", "kwh", F.col("n_meters").cast("bigint"), F.col("n_slots").cast("bigint"),
        F.col("n_null").cast("bigint"), F.col("expected_slots").cast("bigint"), "completeness",
    )


def site_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily energy use per site with data completeness, from the curated meter series."""
    return daily_site_load(meter_series(spark, tables_dir), read_table(spark, tables_dir, "meters"))


def anomaly_scan_meters(spark: SparkSession, tables_dir: str, k: float = 3.0) -> DataFrame:
    """Reads outside each meter's interquartile fences (k = 3), with site and direction; stored for review."""
    series = meter_series(spark, tables_dir).select("meter_id", "t", "ts", "y")
    flagged = iqr_fences(series, METER_KEYS, k).filter(F.col("is_outlier"))
    sites = read_table(spark, tables_dir, "meters").select("meter_id", "site_id")
    out = flagged.join(sites, "meter_id", "inner").select(
        "meter_id", "site_id", "ts", "y", "lower", "upper",
        F.when(F.col("y") > F.col("upper"), F.lit("high")).otherwise(F.lit("low")).alias("direction"),
    )
    return write_table(out, spark, "meter_anomalies")


def upsert_meter_reads(spark: SparkSession, tables_dir: str, batches_per_commit: int = 62) -> DataFrame:
    """Merge the daily arrival batches of meter reads into the curated store (latest arrival wins)."""
    from tempora.session import store_path
    from tempora.sources.merge_store import merge_arrivals

    reads = read_table(spark, tables_dir, "meter_reads")
    meters = read_table(spark, tables_dir, "meters")
    return merge_arrivals(spark, reads, meters, store_path(spark, tables_dir, "meter_reads"), batches_per_commit)


# Reference SQL (DuckDB) of the daily site load, over the raw tables.
SITE_DAILY_LOAD_SQL = METER_SERIES_SQL + """
, per_meter AS (
  SELECT m.site_id, CAST(s.ts AS DATE) AS day, s.meter_id, sum(s.y) AS kwh, count(*) AS n_slots,
         count(*) FILTER (WHERE s.y IS NULL) AS n_null, 1440 // any_value(m.interval_min) AS expected
  FROM series s JOIN meters m ON m.meter_id = s.meter_id
  GROUP BY m.site_id, CAST(s.ts AS DATE), s.meter_id
)
SELECT site_id, day, sum(kwh) AS kwh, count(*) AS n_meters, sum(n_slots) AS n_slots, sum(n_null) AS n_null,
       sum(expected) AS expected_slots, (sum(n_slots) - sum(n_null)) / sum(expected) AS completeness
FROM per_meter GROUP BY site_id, day
"""
