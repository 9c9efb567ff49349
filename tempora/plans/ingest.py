"""Ingest and storage jobs: binding raw tables as series, uploaded CSV files, CSV sinks,
calendars, synthetic panels and the versioned model store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from tempora.functions.columns import nan_to_null
from tempora.plans.inputs import takings
from tempora.session import store_path, table_path, write_table
from tempora.sources import files, synthetic, uploads
from tempora.sources.roles import guess_roles
from tempora.sources.tables import read_table


def as_series(df: DataFrame, keys: list[str], tiebreak: list[str] = (), time_col: str | None = None,
              value_col: str | None = None) -> DataFrame:
    """Bind a raw table as series ``keys..., ts, t, y, time_column, value_column``.

    Time and value columns are the given ones or guessed from the names (value among numeric
    columns). Rows without a time are dropped; ``t`` numbers each key's rows by time, ties broken
    by ``tiebreak``. Repeated rows stay repeated.
    """
    guessed_time, guessed_value = guess_roles(df, keys)
    time_col = time_col or guessed_time
    value_col = value_col or guessed_value
    rows = df.select(*keys, *tiebreak, F.col(time_col).cast("timestamp_ntz").alias("ts"),
                     nan_to_null(F.col(value_col)).alias("y"))
    rows = rows.filter(F.col("ts").isNotNull())
    w = Window.partitionBy(*keys).orderBy("ts", *tiebreak)
    rows = rows.withColumn("t", (F.row_number().over(w) - 1).cast("bigint"))
    return rows.select(*keys, "ts", "t", "y", F.lit(time_col).alias("time_column"), F.lit(value_col).alias("value_column"))


def takings_as_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw shop takings bound as series per shop and department as delivered (names guessed)."""
    raw = read_table(spark, tables_dir, "shop_takings")
    return as_series(raw, ["shop_id", "dept"], tiebreak=["takings_id", "recorded_at"])


def shop_time_grid(spark: SparkSession, tables_dir: str, periods: int = 400) -> DataFrame:
    """Hourly, daily, weekly (Sundays) and monthly (month-end) stamps from each shop's opening day."""
    shops = read_table(spark, tables_dir, "shops").select("shop_id", F.col("opened_on").alias("start"))
    return files.time_grid(shops, periods).select("shop_id", "freq", "i", "ts")


CURATED_CSV_SCHEMA = StructType([
    StructField("shop_id", LongType()), StructField("dept_key", StringType()),
    StructField("ts", TimestampNTZType()), StructField("t", LongType()), StructField("y", DoubleType()),
])


def takings_write_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the curated takings series as a header CSV folder (replacing it) and read it back."""
    path = table_path(spark, "takings_series_csv")
    files.write_csv(takings(spark, tables_dir).select(*CURATED_CSV_SCHEMA.fieldNames()), path)
    return files.read_csv(spark, path, CURATED_CSV_SCHEMA)


def load_uploaded_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse uploaded CSV lines into one series per file; invalid lines are quarantined."""
    series, quarantine = uploads.parse_uploaded_series(read_table(spark, tables_dir, "upload_lines"))
    write_table(quarantine, spark, "upload_quarantine")
    return write_table(series, spark, "uploaded_series")


def read_uploaded_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every uploaded file read with header names, inferred column types and a parsed time column."""
    return uploads.read_uploaded_csv(read_table(spark, tables_dir, "upload_lines"))


def shop_sales_panel(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Synthetic daily sales with true components, one series per shop."""
    return synthetic.sales_panel(read_table(spark, tables_dir, "shops"), "shop_id", seed)


def meter_energy_panel(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Synthetic hourly energy use with true components, one series per meter."""
    return synthetic.energy_panel(read_table(spark, tables_dir, "meters"), "meter_id", seed)


def load_or_build_panel(spark: SparkSession, tables_dir: str, kind: str = "sales", force: bool = False,
                        path: str | None = None) -> DataFrame:
    """The stored synthetic panel of ``kind``; built and stored first when absent or forced."""
    builders = {"sales": shop_sales_panel, "energy": meter_energy_panel}
    if kind not in builders:
        raise ValueError(f"unknown panel kind: {kind}")
    path = path or store_path(spark, tables_dir, f"{kind}_panel")
    return files.load_or_build(spark, path, lambda: builders[kind](spark, tables_dir), force)
