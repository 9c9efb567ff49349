"""Profiling, decomposition and diagnostic jobs over the curated series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.operators import decomposition as dec
from tempora.operators import diagnostics as diag
from tempora.operators import profiling as prof
from tempora.plans.inputs import METER_SERIES_SQL, TAKINGS_SERIES_SQL, known_meters, known_takings, meter_series, takings
from tempora.session import cut_lineage, latest_run, store_path, write_run
from tempora.sources.curate import METER_KEYS, TAKINGS_KEYS
from tempora.sources.tables import read_table

MK = METER_KEYS
TK = TAKINGS_KEYS
COMPONENT_COLS = [*TK, "t", "ts", "observed", "trend", "seasonal", "resid"]


def takings_series_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.series_overview(takings(spark, tables_dir), TK)


def meter_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.describe(meter_series(spark, tables_dir), MK)


def meter_approx_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.approx_describe(meter_series(spark, tables_dir), MK)


def meter_seasonal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.seasonal_profile(meter_series(spark, tables_dir), MK)


def takings_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.box_stats(takings(spark, tables_dir), TK)


def meter_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.histogram(meter_series(spark, tables_dir), MK, 30)


def takings_seasonal_subseries(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = takings(spark, tables_dir).select(*TK, "t", "y")
    return prof.seasonal_subseries(s, TK, 7)


def takings_stacked(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "shop_takings").withColumn("ts", F.col("business_date").cast("timestamp_ntz"))
    return prof.stack_series(raw, ["takings_id", "shop_id", "dept", "ts"], ["amount", "units"])


def meter_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.preview(meter_series(spark, tables_dir).select("meter_id", "t", "ts", "y"), 10)


def additive_components(spark: SparkSession, tables_dir: str, m: int = 7) -> DataFrame:
    comp = dec.decompose(known_takings(spark, tables_dir).drop("t"), TK, m)
    return comp.withColumnRenamed("pos", "t").select(*COMPONENT_COLS)


def takings_decompose_additive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classical additive decomposition (period 7) of every takings series."""
    return additive_components(spark, tables_dir, 7)


def takings_component_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dec.component_strength(additive_components(spark, tables_dir), TK)


def _materialised_known(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Known takings values, checkpointed: the period and model-type searches read them in many
    branches, which would otherwise each re-read and re-deduplicate the raw deliveries."""
    return cut_lineage(known_takings(spark, tables_dir).select(*TK, "pos", "ts", "y"), name)


def takings_detect_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dec.detect_period(_materialised_known(spark, tables_dir, "detect_period_input"), TK)


def takings_model_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dec.model_type(known_takings(spark, tables_dir), TK, 7)


def takings_seasonal_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    comp = additive_components(spark, tables_dir)
    return comp.filter(F.col("t") < 7).select(*TK, F.col("t").cast("int").alias("phase"), "ts", "seasonal")


def takings_seasonality_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dec.seasonality_survey(_materialised_known(spark, tables_dir, "seasonality_survey_input"), TK)


def meter_acf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.acf(known_meters(spark, tables_dir), MK)


def meter_pacf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.pacf(known_meters(spark, tables_dir), MK)


def _resid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return additive_components(spark, tables_dir).withColumnRenamed("t", "pos")


def takings_ljung_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    sums = diag.autocovariance_sums(_resid(spark, tables_dir), TK, "resid", 10)
    return diag.ljung_box_from_sums(sums, TK)


def takings_normality_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.normality_test(_resid(spark, tables_dir), TK, "resid")


def takings_residual_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.residual_report(_resid(spark, tables_dir), TK, "resid")


def takings_qq_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diag.qq_points(_resid(spark, tables_dir), TK, "resid")


def takings_component_store(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store the additive decomposition of every takings series at ``path`` in place of what it held, and reload it."""
    path = path or store_path(spark, tables_dir, "takings_components")
    write_run(additive_components(spark, tables_dir), path)
    return latest_run(spark, path)


def sales_decompose_multiplicative(spark: SparkSession, tables_dir: str, m: int = 7) -> DataFrame:
    """Classical multiplicative decomposition of each shop's synthetic (always positive) sales."""
    from tempora.plans.ingest import shop_sales_panel

    panel = shop_sales_panel(spark, tables_dir).select("shop_id", F.col("t").alias("pos"), F.col("date").alias("ts"),
                                                       F.col("sales").alias("y"))
    bad = F.max(F.when(F.col("y").isNull() | (F.col("y") <= 0), 1).otherwise(0)).over(Window.partitionBy("shop_id"))
    panel = panel.withColumn("_bad", bad).filter(F.col("_bad") == 0).drop("_bad")
    comp = dec.decompose(panel, ["shop_id"], m, multiplicative=True)
    return comp.select("shop_id", F.col("pos").alias("t"), F.col("ts").alias("date"), "observed", "trend", "seasonal", "resid")


def takings_decompose_stl(spark: SparkSession, tables_dir: str, m: int = 7) -> DataFrame:
    """Robust STL (period 7, seasonal span 13, trend span 21) of every daily takings series."""
    comp = dec.decompose_stl(known_takings(spark, tables_dir).drop("t"), TK, m)
    return comp.withColumnRenamed("pos", "t").select(*COMPONENT_COLS)


# Reference SQL (DuckDB) of the meter summary statistics, over the raw tables.
DESCRIBE_SQL = METER_SERIES_SQL + """
SELECT meter_id, count(y) AS count, avg(y) AS mean, stddev_samp(y) AS std, min(y) AS min,
       quantile_cont(y, 0.25) AS q25, quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q75,
       max(y) AS max
FROM series GROUP BY meter_id
"""

SEASONAL_SUBSERIES_SQL = TAKINGS_SERIES_SQL + """
SELECT shop_id, dept_key, t, y, CAST(t % 7 AS INT) AS phase, t // 7 AS cycle,
       t // 7 < count(*) OVER (PARTITION BY shop_id, dept_key) // 7 AS whole_cycle
FROM series
"""
