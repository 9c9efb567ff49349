"""Jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from tempora.plans import analysis, curation, energy, forecasting, preparation

TABLES = ["meter_reads", "meters", "sites", "shop_takings", "shops", "holidays", "upload_lines"]

CASES = {
    "missing_profile": (preparation.meter_missing_profile, preparation.MISSING_PROFILE_SQL, ["meter_id"]),
    "fill_forward": (preparation.meter_fill_forward, preparation.FILL_FORWARD_SQL, ["meter_id", "t"]),
    "fill_backward": (preparation.meter_fill_backward, preparation.FILL_BACKWARD_SQL, ["meter_id", "t"]),
    "drop_missing": (preparation.meter_drop_missing, preparation.DROP_MISSING_SQL, ["meter_id", "t"]),
    "difference": (preparation.meter_difference, preparation.DIFFERENCE_SQL, ["meter_id", "t"]),
    "lag_features": (preparation.meter_lag_features, preparation.LAG_FEATURES_SQL, ["meter_id", "t"]),
    "calendar_features": (preparation.meter_calendar_features, preparation.CALENDAR_FEATURES_SQL, ["meter_id", "t"]),
    "rolling_features": (preparation.meter_rolling_features, preparation.ROLLING_FEATURES_SQL, ["meter_id", "t"]),
    "preview": (analysis.meter_preview, preparation.PREVIEW_SQL, ["meter_id", "t"]),
    "describe": (analysis.meter_describe, analysis.DESCRIBE_SQL, ["meter_id"]),
    "site_daily_load": (energy.site_daily_load, energy.SITE_DAILY_LOAD_SQL, ["site_id", "day"]),
    "takings_series": (curation.store_takings_series, curation.TAKINGS_SERIES_STORE_SQL, ["shop_id", "dept_key", "ts"]),
    "holdout_split": (forecasting.holdout_split, forecasting.HOLDOUT_SPLIT_SQL, ["shop_id", "dept_key", "t"]),
    "forecast_naive": (forecasting.forecast_naive, forecasting.FORECAST_NAIVE_SQL, ["shop_id", "dept_key", "model", "step"]),
    "forecast_mean": (forecasting.forecast_mean, forecasting.FORECAST_MEAN_SQL, ["shop_id", "dept_key", "model", "step"]),
    "outliers_zscore": (preparation.takings_outliers_zscore, preparation.OUTLIERS_ZSCORE_SQL, ["shop_id", "dept_key", "t"]),
    "seasonal_subseries": (analysis.takings_seasonal_subseries, analysis.SEASONAL_SUBSERIES_SQL, ["shop_id", "dept_key", "t"]),
    "forecast_moving_average": (forecasting.forecast_moving_average, forecasting.FORECAST_MOVING_AVERAGE_SQL,
                                ["shop_id", "dept_key", "model", "step"]),
    "outliers_iqr": (preparation.takings_outliers_iqr, preparation.OUTLIERS_IQR_SQL, ["shop_id", "dept_key", "t"]),
    "cap_outliers": (preparation.takings_cap_outliers, preparation.CAP_OUTLIERS_SQL, ["shop_id", "dept_key", "t"]),
    "remove_outliers": (preparation.takings_remove_outliers, preparation.REMOVE_OUTLIERS_SQL, ["shop_id", "dept_key", "t"]),
    "cyclical_features": (preparation.meter_cyclical_features, preparation.CYCLICAL_FEATURES_SQL, ["meter_id", "t"]),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    job, sql, key = CASES[name]
    tables = os.path.join(data_dir, folder)
    got = job(spark, tables)
    names, rows = duck(tables, sql)
    assert got.columns == names
    expected = {tuple(_norm(r[names.index(k)]) for k in key): [_norm(v) for v in r] for r in rows}
    actual = {tuple(_norm(r[k]) for k in key): [_norm(v) for v in r] for r in got.collect()}
    assert len(actual) == got.count() == len(rows)
    assert actual.keys() == expected.keys()
    for k, row in actual.items():
        for col, a, b in zip(names, row, expected[k]):
            assert _same(a, b), (name, k, col, a, b)
