"""The curated series every job starts from, built lazily from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.sources.curate import (
    METER_KEYS,
    TAKINGS_KEYS,
    curate_meter_reads,
    curate_takings,
    non_null_series,
)
from tempora.sources.tables import read_table


def takings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate_takings(read_table(spark, tables_dir, "shop_takings"))


def known_takings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return non_null_series(takings(spark, tables_dir), TAKINGS_KEYS)


def meter_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate_meter_reads(read_table(spark, tables_dir, "meter_reads"), read_table(spark, tables_dir, "meters"))


def known_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known meter values numbered ``pos``, with the meter's interval in minutes."""
    known = non_null_series(meter_series(spark, tables_dir), METER_KEYS)
    meters = read_table(spark, tables_dir, "meters").select("meter_id", F.col("interval_min"))
    return known.join(meters, "meter_id", "inner")


# Reference SQL (DuckDB dialect) of the curated meter series, as a CTE named ``series``:
# latest arrival per (meter, slot), kWh, NaN as NULL, rows numbered per meter by time.
METER_SERIES_SQL = """
WITH ranked AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.meter_id, r.read_at
                                 ORDER BY r.received_at DESC, r.read_id DESC) AS rn
  FROM meter_reads r
), resolved AS (
  SELECT k.meter_id, k.read_at AS ts,
         CASE WHEN isnan(k.reading) THEN NULL
              WHEN lower(trim(m.unit)) = 'wh' THEN k.reading / 1000.0
              ELSE k.reading END AS y
  FROM ranked k JOIN meters m ON m.meter_id = k.meter_id
  WHERE k.rn = 1
), series AS (
  SELECT meter_id, ts, y, row_number() OVER (PARTITION BY meter_id ORDER BY ts) - 1 AS t
  FROM resolved
)
"""


# Reference SQL (DuckDB dialect) of the curated takings series, as a CTE named ``series``:
# department folded (NFC, white space removed, lower case), latest booking per day, NaN as NULL.
TAKINGS_SERIES_SQL = r"""
WITH keyed AS (
  SELECT shop_id, lower(regexp_replace(nfc_normalize(dept), '\s+', '', 'g')) AS dept_key,
         business_date, amount, currency, recorded_at, takings_id
  FROM shop_takings
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY shop_id, dept_key, business_date
                               ORDER BY recorded_at DESC, takings_id DESC) AS rn
  FROM keyed
), series AS (
  SELECT shop_id, dept_key, CAST(business_date AS TIMESTAMP) AS ts,
         row_number() OVER (PARTITION BY shop_id, dept_key ORDER BY business_date) - 1 AS t,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS y,
         upper(trim(currency)) AS currency, takings_id
  FROM ranked WHERE rn = 1
), known AS (
  SELECT shop_id, dept_key, ts, y,
         row_number() OVER (PARTITION BY shop_id, dept_key ORDER BY t) - 1 AS pos,
         count(*) OVER (PARTITION BY shop_id, dept_key) AS n
  FROM series WHERE y IS NOT NULL
)
"""
