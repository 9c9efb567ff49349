"""Backtest of the accuracy that users really got, with late bookings and corrections still missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.columns import nan_to_null
from tempora.operators.as_known import state_at, versions
from tempora.operators.baselines import BASELINE_MODELS, baseline_state, with_baseline_forecasts
from tempora.plans.backtest import Folds, fold_states, test_rows
from tempora.plans.inputs import known_takings
from tempora.session import cut_lineage
from tempora.sources.curate import TAKINGS_KEYS, keyed_takings
from tempora.sources.tables import read_table

K = TAKINGS_KEYS


def backtest_known(bookings: DataFrame, final: DataFrame, keys: list[str], folds: Folds, m: int = 7) -> DataFrame:
    """Score baselines fitted on what was booked by each fold's first test day, and on the final values.

    ``bookings`` is ``keys..., day, y, booked_at, booking_id``; ``final`` the known values of the final series,
    numbered ``pos``. A test row takes the forecast dated on its own day.
    """
    numbered = cut_lineage(final.select(*keys, "pos", "ts", "y").withColumn("n", F.count("*").over(Window.partitionBy(*keys))), "final_series")
    tests = test_rows(numbered, folds).select(*keys, "fold", "ts", "y", "step")
    cutoffs = tests.where("step = 1").select(*keys, "fold", F.col("ts").alias("cutoff"))
    columns = [*keys, "fold", "n_train", "train_mean", "recent", "last_ts"]
    hindsight = fold_states(baseline_state(numbered, keys, m=m), folds).withColumnRenamed("ts", "last_ts").select(*columns, F.lit(True).alias("is_final"))
    as_known = state_at(versions(bookings, keys), cutoffs, keys, m).where("n_train > 0").select(*columns, F.lit(False).alias("is_final"))

    paired = tests.drop("step").join(hindsight.unionByName(as_known), [*keys, "fold"]).withColumn("step", F.datediff("ts", "last_ts"))
    errors = with_baseline_forecasts(paired, BASELINE_MODELS, m, m).withColumn("e", F.col("y") - F.col("yhat"))
    of = lambda is_final, value: F.when(F.col("is_final") == is_final, value)
    scores = errors.groupBy(*keys, "model", "fold").agg(
        F.coalesce(F.max(of(False, F.col("n_train"))), F.lit(0)).cast("long").alias("n_known"),
        F.max(of(True, F.col("n_train"))).cast("long").alias("n_final"),
        F.sqrt(F.avg(of(False, F.col("e") * F.col("e")))).alias("rmse"),
        F.avg(of(False, F.abs("e"))).alias("mae"),
        F.sqrt(F.avg(of(True, F.col("e") * F.col("e")))).alias("rmse_final"),
        F.avg(of(True, F.abs("e"))).alias("mae_final"),
    )
    return scores.join(cutoffs, [*keys, "fold"]).select(*keys, "model", "fold", "cutoff", "n_known", "n_final", "rmse", "mae", "rmse_final", "mae_final")


def backtest_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expanding backtest of the baselines with only the takings booked by each forecast day."""
    raw = keyed_takings(read_table(spark, tables_dir, "shop_takings"))
    bookings = raw.select(*K, F.col("business_date").cast("timestamp_ntz").alias("day"), nan_to_null("amount").alias("y"), F.col("recorded_at").cast("timestamp_ntz").alias("booked_at"), F.col("takings_id").alias("booking_id"))
    return backtest_known(bookings, known_takings(spark, tables_dir), K, Folds("expanding", window=50, step=10, horizon=30))
