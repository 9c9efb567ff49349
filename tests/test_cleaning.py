"""Fills, outlier rules, calendar parts and decomposition on hand-worked series."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tempora.operators import cleaning, decomposition, features
from tempora.sources.curate import non_null_series

from series_helpers import daily

GAPS = [None, 1, 8, None, 64, 125, None]


def _y(df, col="y"):
    return [r[col] for r in df.orderBy("t").collect()]


def test_fills(make_series):
    s = make_series(daily(GAPS))
    cubic = _y(cleaning.interpolate(s, ["sid"], 3))
    assert cubic[0] is None and cubic[-1] is None and cubic[3] == pytest.approx(27)
    assert _y(cleaning.interpolate(s, ["sid"], 1))[3] == pytest.approx(36)
    assert _y(cleaning.fill_forward(s, ["sid"]))[3] == 8
    assert _y(cleaning.fill_backward(s, ["sid"]))[3] == 64
    assert _y(cleaning.fill_forward(s, ["sid"]))[0] is None


def test_fills_never_cross_series(make_series):
    s = make_series(daily([1, None], key="a"), daily([None, 5], key="b"))
    got = {(r.sid, r.t): r.y for r in cleaning.fill_backward(s, ["sid"]).collect()}
    assert got[("a", 1)] is None and got[("b", 0)] == 5


def test_interpolate_short_series_unchanged(make_series):
    s = make_series(daily([1, None, 3]))
    assert _y(cleaning.interpolate(s, ["sid"], 3)) == [1, None, 3]


def test_outliers(make_series):
    s = make_series(daily(list(range(1, 100)) + [1000]))
    flagged = cleaning.iqr_fences(s, ["sid"], 3.0)
    rows = flagged.filter("is_outlier").collect()
    assert len(rows) == 1 and rows[0].y == 1000
    q = flagged.first()
    assert q.lower == pytest.approx(25.75 - 3 * 49.5) and q.upper == pytest.approx(223.75)
    capped = _y(cleaning.cap_outliers(s, ["sid"], 3.0))
    assert capped[-1] == pytest.approx(223.75)
    w = _y(cleaning.winsorize(s, ["sid"], 3.0))
    assert w[0] == 2 and w[-1] == 99
    plain = make_series(daily(list(range(1, 101))))
    assert _y(cleaning.winsorize(plain, ["sid"], 3.0)) == list(range(1, 101))


def test_constant_series_has_no_outliers(make_series):
    s = make_series(daily([5] * 40))
    assert cleaning.iqr_fences(s, ["sid"]).filter("is_outlier").count() == 0
    assert cleaning.zscore_flags(s, ["sid"]).filter("is_outlier").count() == 0


def test_inject_anomalies_law(make_series):
    s = make_series(daily([float(i + 1) for i in range(50)]))
    a = cleaning.inject_anomalies(s, ["sid"], 10, 3.0, 7).collect()
    chosen = [r for r in a if r.anomaly]
    assert len(chosen) == 10
    for r in a:
        if r.anomaly:
            assert r.y == pytest.approx(3 * r.y_original) or r.y == pytest.approx(r.y_original / 3)
        else:
            assert r.y == r.y_original
    again = cleaning.inject_anomalies(s.repartition(3), ["sid"], 10, 3.0, 7).collect()
    assert sorted((r.t, r.y) for r in again) == sorted((r.t, r.y) for r in a)


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 3),)], "ts timestamp_ntz")
    r = features.calendar_features(df).first()
    assert (r.dayofweek, r.weekofyear, r.year, r.is_weekend) == (6, 53, 2021, 1)


def test_rolling_needs_full_window(make_series):
    s = make_series(daily([1, 2, None, 4, 5, 6, 7, 8, 9, 10]))
    rows = features.rolling_features(s, ["sid"], windows=[3]).orderBy("t").collect()
    assert rows[4].rolling_3_mean is None and rows[5].rolling_3_mean == pytest.approx(5)
    assert rows[5].rolling_3_std == pytest.approx(1.0)


def test_additive_decomposition(make_series):
    known = non_null_series(make_series(daily([10, 20, 30, 12, 22, 32, 14, 24, 34])), ["sid"])
    comp = decomposition.decompose(known, ["sid"], 3).orderBy("pos").collect()
    for r in comp:
        assert r.trend == pytest.approx((58 + 2 * r.pos) / 3)
        assert r.resid == pytest.approx(0, abs=1e-9)
    assert [comp[i].seasonal for i in range(3)] == pytest.approx([-28 / 3, 0, 28 / 3])
    strength = decomposition.component_strength(
        decomposition.decompose(known, ["sid"], 3).withColumn("resid", F.round("resid", 9)), ["sid"]).first()
    assert strength.seasonal_strength == pytest.approx(1) and strength.trend_strength == pytest.approx(1)
