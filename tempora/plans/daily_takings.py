"""Daily takings on a gap-free calendar, in which closed weekdays and lost days differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.operators.grid import fill_grid
from tempora.plans.hourly_load import LEAST_KNOWN, clean_grid
from tempora.plans.inputs import known_takings
from tempora.session import cut_lineage, write_table
from tempora.sources.curate import TAKINGS_KEYS

K = TAKINGS_KEYS


def open_weekdays(known: DataFrame) -> DataFrame:
    """``shop_id, open``: the weekdays (0 is Monday) on which any department of a shop ever took anything."""
    return known.where("y IS NOT NULL").groupBy("shop_id").agg(F.collect_set(F.weekday("ts")).alias("open"))


def daily_calendar(known: DataFrame) -> DataFrame:
    """``shop_id, dept_key, t, ts, observed, kind, takings`` of every day from a series' first to its last value.

    A weekday on which no department of the shop ever took anything is ``closed`` and counts 0. Other days
    are ``known`` or a ``gap``; gaps are filled and outliers winsorized over the open days alone. Series with
    fewer than 4 known days are left out.
    """
    open_days = open_weekdays(known)
    known = known.select(*K, "ts", F.col("y").alias("observed"), F.count("*").over(Window.partitionBy(*K)).alias("n"))
    days = fill_grid(known.where(F.col("n") >= LEAST_KNOWN), K, "DAY").join(open_days, "shop_id")
    kind = F.when(~F.array_contains("open", F.weekday("ts")), "closed").when(F.col("observed").isNotNull(), "known").otherwise("gap")
    days = cut_lineage(days.withColumn("kind", kind).withColumnRenamed("t", "day").drop("open"), "takings_days")
    trading = days.where("kind != 'closed'")
    trading = trading.withColumn("t", (F.row_number().over(Window.partitionBy(*K).orderBy("day")) - 1).cast("long"))
    cleaned = clean_grid(trading, K).withColumnRenamed("y", "takings")
    closed = days.where("kind = 'closed'").withColumn("takings", F.lit(0.0))
    return cleaned.drop("t").unionByName(closed).select(*K, F.col("day").alias("t"), "ts", "observed", "kind", "takings")


def takings_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One gap-free, cleaned daily series for each shop and department; stored."""
    return write_table(daily_calendar(known_takings(spark, tables_dir)), spark, "takings_calendar")
