"""Profiles, features, diagnostics and error statistics against direct computations on one made-up set of series."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tempora.operators import decomposition, evaluation, features, profiling
from tempora.plans.backtest import backtest_summary
from tempora.plans.preparation import meter_scale_standard
from tempora.session import latest_run, write_run
from tempora.sources.files import load_models, save_models
from tempora.sources.synthetic import energy_panel

START = dt.datetime(2023, 12, 20, 22)
close = lambda value: pytest.approx(value, rel=1e-9, abs=1e-9)


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(12)
    made = {"a": rng.normal(50, 9, 400), "b": rng.gamma(2.0, 5.0, 90) + 3 * np.sin(np.arange(90)), "c": np.full(12, 4.5)}
    return {k: [None if i % 31 == 7 and k != "c" else float(v) for i, v in enumerate(y)] for k, y in made.items()}


@pytest.fixture(scope="module")
def series(spark, values):
    rows = [(k, START + dt.timedelta(hours=7 * i), i, v) for k, y in values.items() for i, v in enumerate(y)]
    return spark.createDataFrame(rows, "sid string, ts timestamp_ntz, t long, y double").cache()


@pytest.fixture(scope="module")
def known(series):
    from tempora.sources.curate import non_null_series

    return non_null_series(series, ["sid"]).withColumn("resid", F.col("y")).drop("t").cache()


def present(y):
    return np.array([v for v in y if v is not None])


def test_overview(series, values):
    for r in profiling.series_overview(series, ["sid"]).collect():
        y = values[r["sid"]]
        last = START + dt.timedelta(hours=7 * (len(y) - 1))
        assert (r["n_rows"], r["first_ts"], r["last_ts"], r["span_days"]) == (len(y), START, last, (last - START).days)
        assert (r["mean"], r["std"]) == (close(present(y).mean()), close(present(y).std(ddof=1)))
        assert (r["first_label"], r["mean_label"]) == ("2023-12-20", f"{present(y).mean():.2f}")


def test_seasonal_profile_and_box_stats(series, values):
    groups, months = defaultdict(list), defaultdict(list)
    for k, y in values.items():
        for i, v in enumerate(y):
            at = START + dt.timedelta(hours=7 * i)
            if v is not None:
                for period, part, label in (("month", at.month, f"{at:%B}"), ("dayofweek", at.weekday(), f"{at:%A}"), ("hour", at.hour, f"{at:%H}:00")):
                    groups[k, period, part, label].append(v)
                months[k, "all"].append(v)
                months[k, str(at.month)].append(v)
    found = {(r["sid"], r["period"], r["part"], r["label"]): r for r in profiling.seasonal_profile(series, ["sid"]).collect()}
    assert found.keys() == groups.keys()
    for key, own in groups.items():
        r = found[key]
        assert (r["n"], r["mean"], r["min"], r["max"]) == (len(own), close(np.mean(own)), min(own), max(own))
        assert r["std"] == (close(np.std(own, ddof=1)) if len(own) > 1 else None)
    boxes = {(r["sid"], r["grp"]): r for r in profiling.box_stats(series, ["sid"]).collect()}
    assert boxes.keys() == months.keys()
    for key, own in months.items():
        r, (q1, q2, q3) = boxes[key], np.quantile(own, [0.25, 0.5, 0.75])
        inside = [v for v in own if q1 - 1.5 * (q3 - q1) <= v <= q3 + 1.5 * (q3 - q1)]
        assert (r["q1"], r["median"], r["q3"], r["mean"], r["std"]) == tuple(map(close, (q1, q2, q3, np.mean(own), np.std(own))))
        assert (r["whisker_low"], r["whisker_high"], r["n_beyond"]) == (min(inside), max(inside), len(own) - len(inside))


def test_histogram_and_stacking(series, values, spark):
    found = defaultdict(dict)
    for r in profiling.histogram(series, ["sid"], 8).collect():
        found[r["sid"]][r["bin"]] = (r["bin_low"], r["bin_high"], r["count"])
    for k, y in values.items():
        counts, edges = np.histogram(present(y), 8)
        assert [found[k][i][2] for i in range(8)] == counts.tolist()
        assert [found[k][i][0] for i in range(8)] == close(edges[:-1]) and found[k][7][1] == close(edges[-1])
    wide = spark.createDataFrame([(1, 2, 3.5), (2, None, math.nan)], "id long, units int, amount double")
    stacked = {(r["id"], r["series"]): r["value"] for r in profiling.stack_series(wide, ["id"], ["units", "amount"]).collect()}
    assert stacked == {(1, "units"): 2.0, (1, "amount"): 3.5, (2, "units"): None, (2, "amount"): None}


def test_fourier_and_scaling(series, values):
    row = features.fourier_features(series).where("sid = 'a' AND t = 41").first()
    for p in (7, 30, 365):
        for i in range(1, 6):
            assert row[f"fourier_{p}_sin_{i}"] == close(math.sin(2 * math.pi * i * 41 / p))
            assert row[f"fourier_{p}_cos_{i}"] == close(math.cos(2 * math.pi * i * 41 / p))
    for method in ("standard", "minmax"):
        scaled = features.apply_scaler(series, features.fit_scaler(series, ["sid"], ["y"], method), ["sid"], ["y"])
        for r in scaled.collect():
            own, value = present(values[r["sid"]]), values[r["sid"]][r["t"]]
            centre, width = (own.mean(), own.std()) if method == "standard" else (own.min(), np.ptp(own))
            assert r["y"] == (None if value is None else 0.0 if np.ptp(own) == 0 else close((value - centre) / width))


def test_holidays_of_the_region_or_everywhere(spark):
    days = [dt.datetime(2024, 5, d) for d in (1, 2, 3, 4)]  # Wednesday to Saturday
    rows = spark.createDataFrame([(r, d) for r in ("NW", "SE") for d in days], "region string, ts timestamp_ntz")
    holidays = spark.createDataFrame([(days[0].date(), None, "May"), (days[0].date(), None, "Labour"), (days[1].date(), "NW", "Fair"), (days[3].date(), "SE", "Fete")], "holiday_date date, region_code string, holiday_name string")
    found = {(r["region"], r["ts"].day): (r["is_holiday"], r["effect"]) for r in features.holiday_effect(rows, "region", holidays).collect()}
    assert found == {("NW", 1): (True, 1.5), ("SE", 1): (True, 1.5), ("NW", 2): (True, 1.5), ("SE", 2): (False, 0.0), ("NW", 3): (False, 0.0), ("SE", 3): (False, 0.0), ("NW", 4): (False, 0.3), ("SE", 4): (True, 1.5)}


def autocovariances(y, lags):
    z = y - y.mean()
    return np.array([z[k:] @ z[: len(z) - k] for k in range(lags + 1)])


def test_error_statistics(spark):
    rng = np.random.default_rng(7)
    rows = [("m", START + dt.timedelta(days=11 * i), float(y), float(e)) for i, (y, e) in enumerate(zip(rng.integers(0, 5, 80), rng.normal(size=80)))]
    errors = spark.createDataFrame(rows, "model string, ts timestamp_ntz, y double, e double").withColumn("abs_e", F.abs("e"))
    r, e = evaluation.error_stats(errors, ["model"]).first(), np.array([x[3] for x in rows])
    percent = np.array([100 * x[3] / x[2] for x in rows if x[2]])
    for name, own in (("e", e), ("abs", abs(e)), ("pe", percent)):
        assert [r[f"{name}_{s}"] for s in ("mean", "std", "min", "max")] == close([own.mean(), own.std(), own.min(), own.max()])
    assert [r["e_q25"], r["e_median"], r["e_q75"]] == close(np.quantile(e, [0.25, 0.5, 0.75]))
    groups = defaultdict(list)
    for _, ts, _, error in rows:
        for key in (("month", ts.month), ("year", ts.year), ("dayofweek", ts.weekday())):
            groups[key].append(abs(error))
    found = {(x["grouping"], x["part"]): (x["n"], x["mae"]) for x in evaluation.errors_by_calendar(errors, ["model"]).collect()}
    assert found == {k: (len(v), close(np.mean(v))) for k, v in groups.items()}


def test_backtest_summary(spark):
    rows = [("a", "m", 1.0, 2.0, 3.0, 0.5), ("a", "m", 3.0, 4.0, None, 0.1), ("a", "m", None, None, None, None)]
    r = backtest_summary(spark.createDataFrame(rows, "sid string, model string, rmse double, mae double, mape double, r2 double"), ["sid"]).first()
    assert (r["n_folds"], r["avg_rmse"], r["std_rmse"], r["avg_mae"], r["avg_mape"], r["std_mape"], r["avg_r2"]) == (2, 2.0, 1.0, 3.0, 3.0, 0.0, close(0.3))


def test_multiplicative_parts_and_model_type(spark):
    cycle = np.array([0.5, 0.8, 1.0, 1.2, 1.3, 1.5, 0.7])
    rows = [("share", t, START, float((100 + t) * cycle[t % 7])) for t in range(140)] + [("fixed", t, START, float(100 + t + 40 * cycle[t % 7])) for t in range(140)]
    known = spark.createDataFrame(rows, "sid string, pos long, ts timestamp_ntz, y double")
    parts = {r["pos"]: r for r in decomposition.decompose(known.where("sid = 'share'"), ["sid"], 7, multiplicative=True).collect()}
    assert all(r["trend"] * r["seasonal"] * r["resid"] == close(r["observed"]) for r in parts.values())
    assert [parts[t]["seasonal"] for t in range(7)] == pytest.approx(cycle / cycle.mean(), abs=0.01)
    assert {r["sid"]: r["model_type"] for r in decomposition.model_type(known, ["sid"]).collect()} == {"share": "multiplicative", "fixed": "additive"}


def test_energy_panel_is_the_sum_of_its_parts(spark):
    rows = energy_panel(spark.createDataFrame([(1,), (2,), (2,)], "meter_id long"), points=500).collect()
    assert len(rows) == 1000
    for r in rows:
        parts = sum(r[c] for c in ("trend", "seasonal", "hourofday_effect", "dayofweek_effect", "holiday_effect", "noise"))
        assert r["energy_consumption"] == close(max(0.0, 200 + parts)) and r["trend"] == close(0.05 * r["t"])
    noise = np.array([r["noise"] for r in rows])
    assert abs(noise.mean()) < 1.2 and noise.std() == pytest.approx(10, abs=0.8)


def test_stores_keep_versions_and_replace_content(spark, tmp_path):
    path = str(tmp_path / "models")
    for aic in (1.5, 2.5):
        save_models(spark.createDataFrame([("a", aic)], "sid string, aic double"), path, "mine", {"source": "test"})
    save_models(spark.createDataFrame([("a", 9.0)], "sid string, aic double"), path, "other")
    assert [(r["aic"], r["metadata"]) for r in load_models(spark, path, "mine").collect()] == [(2.5, {"source": "test"})]
    table = str(tmp_path / "parts")
    held = write_run(spark.createDataFrame([(1, None), (2, 2.0)], "t long, y double"), table)
    write_run(spark.createDataFrame([(3, 3.0)], "t long, y double"), table)
    assert [tuple(r) for r in latest_run(spark, table).collect()] == [(3, 3.0)]
    assert sorted(map(tuple, held.collect())) == [(1, None), (2, 2.0)]


def test_a_constant_feature_has_no_scale_however_its_rows_are_spread(spark):
    values = [0.1, 0.3, 0.7, 1.1, 2.3, 5.7]
    rows = spark.range(0, 101, 1, 7).select(F.lit(1).alias("sid"), *[F.lit(v).alias(f"x{i}") for i, v in enumerate(values)])
    fitted = features.fit_scaler(rows, ["sid"], [f"x{i}" for i in range(len(values))])
    assert [r.scale for r in fitted.collect()] == [0.0] * len(values)


def test_scaling_curates_the_raw_reads_once(spark, tmp_path):
    hours = [dt.datetime(2024, 1, 1, h) for h in range(12)]
    reads = [(i, 1, 1, ts, None if i == 3 else float(i), "OK", ts) for i, ts in enumerate(hours)]
    schema = "read_id long, meter_id long, site_id long, read_at timestamp_ntz, reading double, status string, received_at timestamp_ntz"
    spark.createDataFrame([*reads, reads[0]], schema).write.parquet(f"{tmp_path}/meter_reads.parquet")
    spark.createDataFrame([(1, "kWh")], "meter_id long, unit string").write.parquet(f"{tmp_path}/meters.parquet")
    scaled = meter_scale_standard(spark, str(tmp_path))
    assert not [f for f in scaled.inputFiles() if "meter_reads" in f]
    got = {r.t: r for r in scaled.collect()}
    assert len(got) == 12 and got[0].lag_1 is None and got[4].lag_1 is None
    assert got[5].dayofweek == 0.0 and abs(sum(r.hour for r in got.values())) < 1e-9
