"""Statistical model jobs over the daily takings series: unit-root tests, ARIMA order suggestion,
(seasonal) ARIMA fits stored as model tables, forecasts from stored models, and the model store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.operators import arima_models as am
from tempora.operators import diagnostics as diag
from tempora.operators import unit_root
from tempora.operators.decomposition import decompose_stl
from tempora.plans.analysis import additive_components
from tempora.plans.inputs import known_takings
from tempora.session import cut_lineage, store_path, write_table
from tempora.sources import files
from tempora.sources.curate import TAKINGS_KEYS

K = TAKINGS_KEYS
ADF_COLS = ["statistic", "p_value", "used_lag", "n_obs", "crit_1", "crit_5", "crit_10", "is_stationary", "n_diffs"]
ARIMA_COLS = ["p", "d", "q", "const", "ar", "ma", "sigma2", "loglik", "aic", "bic", "resid_std", "n", "status"]
SARIMA_COLS = ["p", "d", "q", "sp", "sd", "sq", "m", "ar", "ma", "sar", "sma", "sigma2", "loglik", "aic", "bic", "status"]


def _tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return am.unit_root_and_order(known_takings(spark, tables_dir), K)


def adf_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test of every takings series."""
    return unit_root.adf_test(known_takings(spark, tables_dir), K).select(*K, *ADF_COLS)


def suggest_arima_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ARIMA order per takings series from the unit-root test and leading significant (P)ACF lags."""
    return _tests(spark, tables_dir).select(*K, "p", "d", "q", "n_used")


def stationarity_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-root verdict, suggested order and decomposition-residual autocorrelation per series."""
    tests = _tests(spark, tables_dir).select(*K, "statistic", "p_value", "is_stationary", "p", "d", "q")
    resid = additive_components(spark, tables_dir).withColumnRenamed("t", "pos")
    lb = diag.ljung_box_from_sums(diag.autocovariance_sums(resid, K, "resid", 10), K)
    return tests.join(lb.select(*K, F.col("p_value").alias("ljung_p")), K, "left")


def stored_arima(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit ARIMA (suggested orders) to every takings series and store the model table."""
    return write_table(am.fit_arima(known_takings(spark, tables_dir), K), spark, "arima_models")


def fit_arima(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_arima(spark, tables_dir).select(*K, *ARIMA_COLS)


def forecast_arima(spark: SparkSession, tables_dir: str, horizon: int = 30, alpha: float = 0.05) -> DataFrame:
    """30-day ARIMA forecasts of every series from the stored models, with a flat error band."""
    return am.forecast_models(stored_arima(spark, tables_dir), K, "arima", horizon, alpha, band="flat")


def model_residual_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What structure each takings series' ARIMA model and robust decomposition (period 7) leave in their residuals."""
    known = cut_lineage(known_takings(spark, tables_dir).select(*K, "pos", "ts", "y"), "known_takings")
    models = write_table(am.fit_arima(known, K), spark, "arima_models")
    left = am.one_step_errors(known, models, K).withColumn("method", F.lit("arima"))
    left = left.unionByName(decompose_stl(known, K, 7).select(*K, "pos", "resid", F.lit("stl").alias("method")))
    return diag.residual_report(cut_lineage(left, "model_residuals"), [*K, "method"])


def stored_sarima(spark: SparkSession, tables_dir: str, order=(1, 1, 1), seasonal_order=(1, 1, 1, 7)) -> DataFrame:
    models = am.fit_sarima(known_takings(spark, tables_dir), K, order, seasonal_order)
    return write_table(models, spark, "sarima_models")


def fit_sarima(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal ARIMA (1,1,1)(1,1,1,7) of every takings series; the model table is stored."""
    return stored_sarima(spark, tables_dir).select(*K, *SARIMA_COLS)


def forecast_sarima(spark: SparkSession, tables_dir: str, horizon: int = 30, alpha: float = 0.05) -> DataFrame:
    """30-day seasonal ARIMA forecasts with intervals that widen with the horizon."""
    models = stored_sarima(spark, tables_dir).filter(F.col("status") == "ok")
    return am.forecast_models(models, K, "sarima", horizon, alpha, band="psi")


def auto_sarima(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal ARIMA orders chosen per series by stepwise search (period 7), fitted and stored."""
    models = write_table(am.auto_sarima(known_takings(spark, tables_dir), K, 7), spark, "auto_sarima_models")
    return models.select(*K, *SARIMA_COLS, "const", "n")


def model_store(spark: SparkSession, tables_dir: str, name: str = "takings_arima",
                metadata: dict[str, str] | None = None) -> DataFrame:
    """Save the ARIMA model table under a name and new version, then load that name's latest version."""
    models = stored_arima(spark, tables_dir).withColumn("model_type", F.lit("arima"))
    path = store_path(spark, tables_dir, "models")
    files.save_models(models, path, name, metadata or {"source": "shop_takings", "horizon": "30"})
    latest = files.load_models(spark, path, name)
    return latest.select("name", "version", *K, "model_type", "p", "d", "q", "aic", "bic", "metadata")


def _trend_seasonal_input(spark: SparkSession, tables_dir: str, horizon: int = 30, holidays: bool = True) -> DataFrame:
    """History rows of every takings series plus ``horizon`` future days, with regional holiday flags."""
    from tempora.operators.features import holiday_effect
    from tempora.sources.tables import read_table

    hist = known_takings(spark, tables_dir).select(*K, "ts", "y").withColumn("is_future", F.lit(False))
    last = hist.groupBy(*K).agg(F.max("ts").alias("_last"))
    future = last.select(*K, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h")).join(last, K).select(
        *K, F.timestamp_add("DAY", F.col("_h"), F.col("_last")).alias("ts"), F.lit(None).cast("double").alias("y"),
        F.lit(True).alias("is_future"),
    )
    rows = hist.unionByName(future)
    if not holidays:
        return rows.withColumn("is_holiday", F.lit(False))
    shops = read_table(spark, tables_dir, "shops").select("shop_id", "region_code")
    rows = rows.join(shops, "shop_id", "left")
    flagged = holiday_effect(rows, "region_code", read_table(spark, tables_dir, "holidays"))
    return flagged.drop("region_code", "effect")


def stored_trend_seasonal(spark: SparkSession, tables_dir: str, holidays: bool = True) -> DataFrame:
    from tempora.operators.trend_seasonal import fit_predict

    name = "trend_seasonal_models" if holidays else "trend_seasonal_models_plain"
    return write_table(fit_predict(_trend_seasonal_input(spark, tables_dir, 30, holidays), K), spark, name)


def fit_trend_seasonal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend-plus-seasonality model of every takings series with regional holidays; stored."""
    return stored_trend_seasonal(spark, tables_dir).select(
        *K, "status", "n", "y_scale", "k", "m", "sigma", "changepoints", "deltas", "yearly_beta",
        "weekly_beta", "daily_beta", "holiday_beta",
    )


def forecast_trend_seasonal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History and 30 future days of every takings series with 80 percent bounds."""
    from tempora.operators.trend_seasonal import forecast_rows

    return forecast_rows(stored_trend_seasonal(spark, tables_dir), K, include_history=True)


def forecast_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend, yearly, weekly, daily and holiday parts of every trend-plus-seasonality forecast row."""
    from tempora.operators.trend_seasonal import component_rows

    return component_rows(stored_trend_seasonal(spark, tables_dir), K)


def trend_changepoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate changepoints of each takings series' trend with the fitted slope changes."""
    from tempora.operators.trend_seasonal import changepoint_rows

    return changepoint_rows(stored_trend_seasonal(spark, tables_dir), K)


def compare_seasonality_modes(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys..., mode, rmse_additive, rmse_multiplicative, n_train, n_test`` of every series.

    ``rows`` is ``keys..., ts, y, is_holiday`` with known values. Both modes are fitted on the first 80 percent and
    forecast the rest; each series and mode is a task of its own. Ties are additive. Series with fewer than
    3 values are left out.
    """
    from tempora.operators.trend_seasonal import fit_predict, forecast_rows

    place, part = Window.partitionBy(*keys).orderBy("ts"), Window.partitionBy(*keys)
    split = F.row_number().over(place) > F.floor(F.count("*").over(part) * 0.8)
    held = cut_lineage(rows.withColumn("is_future", split).withColumn("n", F.count("*").over(part)).where("n >= 3").drop("n"), "mode_rows")
    both = held.withColumn("mode", F.explode(F.array(F.lit("additive"), F.lit("multiplicative"))))
    history = both.withColumn("y", F.when(~F.col("is_future"), F.col("y")))
    fits = cut_lineage(fit_predict(history, [*keys, "mode"], samples=1, multiplicative=F.col("mode") == "multiplicative"), "mode_fits")
    errors = forecast_rows(fits, [*keys, "mode"], include_history=False).join(held.where("is_future").select(*keys, "ts", "y"), [*keys, "ts"])
    rmse = lambda mode: F.sqrt(F.avg(F.when(F.col("mode") == mode, (F.col("y") - F.col("yhat")) ** 2))).alias(f"rmse_{mode}")
    scores = errors.groupBy(*keys).agg(rmse("additive"), rmse("multiplicative"), F.count_if(F.col("mode") == "additive").alias("n_test"))
    trained = fits.where("mode = 'additive'").select(*keys, F.col("n").alias("n_train"))
    better = F.when(F.col("rmse_multiplicative") < F.col("rmse_additive"), "multiplicative").otherwise("additive")
    return scores.join(trained, keys).select(*keys, better.alias("mode"), "rmse_additive", "rmse_multiplicative", "n_train", "n_test")


def seasonality_mode_choice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Additive or multiplicative seasonality for every takings series, by its held-out days.

    The model of the better mode is fitted again on the whole series with 30 days ahead, and stored.
    """
    from tempora.operators.trend_seasonal import fit_predict

    rows = cut_lineage(_trend_seasonal_input(spark, tables_dir), "trend_rows")
    choice = write_table(compare_seasonality_modes(rows.where("NOT is_future").drop("is_future"), K), spark, "seasonality_modes")
    chosen = rows.join(choice.select(*K, "mode"), K)
    write_table(fit_predict(chosen, K, multiplicative=F.col("mode") == "multiplicative"), spark, "trend_seasonal_models_by_mode")
    return choice


def model_tournament(spark: SparkSession, tables_dir: str, m: int = 7) -> DataFrame:
    """Hold out the last 20 percent of each takings series and rank baselines, ARIMA, seasonal
    ARIMA (1,1,1)(1,1,1,7) and the trend-plus-seasonality model on it by RMSE.

    Every family forecasts the test rows of every series in one job of its own; their forecasts
    are unioned, paired with the actuals by step in one join, scored in one aggregation and ranked.
    The leaderboard and the winners' residuals are stored.
    """
    from tempora.operators.evaluation import accuracy_report, leaderboard
    from tempora.operators.trend_seasonal import forecast_rows, fit_predict
    from tempora.plans.backtest import Folds, backtest_errors

    known = cut_lineage(known_takings(spark, tables_dir).select(*K, "pos", "t", "ts", "y"), "tournament_takings")
    base_err, folds = backtest_errors(known, K, Folds("holdout", horizon=None), m=m, w=m, mase_period=m)
    actuals = base_err.filter(F.col("model") == "naive").select(*K, "step", "ts", "y")
    cut = folds.select(*K, F.col("train_end").alias("_cut"), (F.col("test_end") - F.col("test_start")).alias("_h"))
    train = known.join(cut, K).filter(F.col("pos") < F.col("_cut"))
    arima_fc = am.forecast_models(am.fit_arima(train.drop("_cut", "_h"), K).join(cut, K), K, "arima", "_h", band="flat")
    sarima_fc = am.forecast_models(am.fit_sarima(train.drop("_cut", "_h"), K).join(cut, K), K, "sarima", "_h")
    test_rows = known.join(cut, K).filter(F.col("pos") >= F.col("_cut"))
    ts_rows = train.select(*K, "ts", "y", F.lit(False).alias("is_future")).unionByName(
        test_rows.select(*K, "ts", F.lit(None).cast("double").alias("y"), F.lit(True).alias("is_future"))
    ).withColumn("is_holiday", F.lit(False))
    ts_fc = forecast_rows(fit_predict(ts_rows, K, samples=1), K, include_history=False)  # the board needs no bounds
    ts_fc = ts_fc.withColumn("step", F.row_number().over(Window.partitionBy(*K).orderBy("ts")).cast("int"))
    fams = [f.select(*K, "model", "step", "yhat") for f in (arima_fc, sarima_fc)]
    fams.append(ts_fc.select(*K, F.lit("trend_seasonal").alias("model"), "step", "yhat"))
    fitted = fams[0].unionByName(fams[1]).unionByName(fams[2])
    e = F.col("y") - F.col("yhat")
    model_err = actuals.join(fitted, [*K, "step"], "inner").select(
        *K, "model", "step", "ts", "y", "yhat", e.alias("e"), F.abs(e).alias("abs_e"))
    errors = base_err.select(*K, "model", "step", "ts", "y", "yhat", "e", "abs_e").unionByName(model_err)
    errors = cut_lineage(errors, "model_tournament_errors")  # read twice below; every model is fitted once
    rep = accuracy_report(errors, [*K, "model"], folds.select(*K, "mase_den"))
    board = write_table(leaderboard(rep, K).select(*K, "model", "rank", "rmse", "mae", "mape", "smape", "r2", "mase",
                                                   "score", "grade"), spark, "model_tournament_leaderboard")
    winners = board.filter(F.col("rank") == 1).select(*K, "model")
    write_table(errors.join(winners, [*K, "model"], "left_semi"), spark, "model_tournament_winner_residuals")
    return board
