"""Comparison and forecasts of the baselines on every uploaded file's series, each at its own frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.columns import add_steps
from tempora.operators.baselines import chosen_yhat, last_state
from tempora.operators.evaluation import leaderboard
from tempora.plans.forecasting import holdout_report
from tempora.plans.ingest import load_uploaded_series
from tempora.session import cut_lineage, write_table
from tempora.sources.curate import non_null_series

K = ["upload_id"]
#: Seasonal period of files with times within the day, and of daily files.
HOURLY, DAILY = 24, 7
BOARD = ["rank", "rmse", "mae", "mape", "smape", "r2", "mase", "score", "grade"]


def with_period(series: DataFrame) -> DataFrame:
    """Known values numbered ``pos`` with the file's seasonal period ``m``."""
    within_day = F.max(F.col("ts") != F.to_date("ts").cast("timestamp_ntz")).over(Window.partitionBy(*K))
    return non_null_series(series, K).withColumn("m", F.when(within_day, HOURLY).otherwise(DAILY))


def compare_files(known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ranked baselines of each file, errors of all baselines) on the last 20 percent of each file."""
    parts = [holdout_report(known.where(F.col("m") == m).drop("m"), K, m, m) for m in (DAILY, HOURLY)]
    errors, reports = (a.unionByName(b) for a, b in zip(*parts, strict=True))
    return leaderboard(reports, K).select(*K, "model", *BOARD), errors


def forecast_files(known: DataFrame, winners: DataFrame, horizon: int = 30) -> DataFrame:
    """``upload_id, model, step, ts, yhat`` of each file's winner, fitted on the whole file.

    Times go on at the file's most frequent gap, the shorter one in a tie. Files with one time are left out.
    """
    times = known.select(*K, "ts").distinct()
    gap = F.timestamp_diff("SECOND", F.lag("ts").over(Window.partitionBy(*K).orderBy("ts")), F.col("ts"))
    gaps = times.withColumn("gap", gap).where("gap IS NOT NULL").groupBy(*K, "gap").count()
    spacing = gaps.groupBy(*K).agg(F.max_by("gap", F.struct("count", -F.col("gap"))).alias("gap"))
    made = []
    for m in (DAILY, HOURLY):
        steps = last_state(known.where(F.col("m") == m), K, m, m).join(winners.select(*K, "model"), K).join(spacing, K)
        steps = steps.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        made.append(steps.select(*K, "model", "step", add_steps(F.col("last_ts"), "SECOND", F.col("step") * F.col("gap")).alias("ts"), chosen_yhat(m, m).alias("yhat")))
    return made[0].unionByName(made[1])


def _stored_board(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    known = cut_lineage(with_period(load_uploaded_series(spark, tables_dir)), "uploaded_values")
    board, errors = compare_files(known)
    board = write_table(board, spark, "upload_leaderboard")
    residuals = errors.join(board.where("rank = 1").select(*K, "model"), [*K, "model"], "left_semi")
    write_table(residuals.select(*K, "model", "step", "ts", "y", "yhat", "e"), spark, "upload_winner_residuals")
    return known, board


def upload_tournament(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked board of the baselines for every uploaded file; stored with the winners' residuals."""
    return _stored_board(spark, tables_dir)[1]


def upload_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30 dated steps for every uploaded file from its best baseline; stored."""
    known, board = _stored_board(spark, tables_dir)
    return write_table(forecast_files(known, board.where("rank = 1")), spark, "upload_forecast")
