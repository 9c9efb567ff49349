"""Intervals from past errors and forecasts that add up, against direct computations on series made up for the tests."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tempora.operators.reconcile import reconcile
from tempora.plans.daily_takings import daily_calendar, open_weekdays
from tempora.plans.outlook import coherent_forecast, interval_forecast

FIRST = dt.datetime(2024, 1, 1)  # a Monday
DAY = dt.timedelta(days=1)
KNOWN = "shop_id long, dept_key string, ts timestamp_ntz, y double"


def takings(shop, dept, start, days, seed, closed=(6,)):
    draw = random.Random(seed)
    return [
        (shop, dept, FIRST + d * DAY, round(100.0 + 10 * (d % 7) + draw.gauss(0, 5), 2))
        for d in range(start, start + days) if d % 7 not in closed and (d == start or draw.random() > 0.03)
    ]


def test_intervals_are_order_statistics_of_past_errors(spark):
    known = spark.createDataFrame(takings(1, "food", 0, 170, 1) + takings(1, "toys", 0, 60, 2), KNOWN)
    calendar = daily_calendar(known).cache()
    winners = spark.createDataFrame([(1, "food", "naive"), (1, "toys", "mean")], "shop_id long, dept_key string, model string")
    found = {(r["dept_key"], r["step"]): r for r in interval_forecast(calendar, winners, open_weekdays(known), 30).collect()}
    assert len(found) == 60
    rows = calendar.where("dept_key = 'food'").orderBy("t").collect()
    y, seen, n = [r["takings"] for r in rows], [r["observed"] for r in rows], len(rows)
    for h in range(1, 31):
        row, ts = found["food", h], rows[-1]["ts"] + h * DAY
        assert row["ts"] == ts
        if ts.weekday() == 6:
            assert (row["yhat"], row["yhat_lower"], row["yhat_upper"]) == (0.0, 0.0, 0.0)
            continue
        past = [(d - h, d, round(seen[d] - y[d - h], 6)) for d in range(49 + h, n) if seen[d] is not None]
        errors = sorted(e for _, _, e in past)
        j = (len(errors) + 1) // 40
        expected = (y[-1] + errors[j - 1], y[-1] + errors[-j]) if j else (None, None)
        assert (row["yhat_lower"], row["yhat_upper"]) == (pytest.approx(expected) if j else expected)
        cut = math.floor(0.8 * n)
        early = sorted(e for _, d, e in past if d < cut)
        j, tested = (len(early) + 1) // 40, [e for origin, _, e in past if origin >= cut - 1]
        share = sum(early[j - 1] <= e <= early[-j] for e in tested) / len(tested) if j and tested else None
        assert row["coverage"] == (None if share is None else pytest.approx(share))
    assert any(found["food", h]["coverage"] is not None for h in range(1, 31))
    assert all(found["toys", h]["yhat_lower"] in (None, 0.0) for h in range(1, 31))


def test_reconciled_values_are_the_least_squares_solution(spark):
    draw = random.Random(5)
    leaves = [(r, s, d, 1, draw.uniform(10, 99), (r, s, d) != ("a", 1, "x")) for r, s in (("a", 1), ("a", 2), ("b", 3)) for d in ("x", "y", "z")]
    leaves.append(("c", 4, "x", 1, 7.0, False))
    nodes = {"shop": [(r, s, 1, draw.uniform(50, 300)) for r, s in (("a", 1), ("a", 2), ("b", 3), ("c", 4))], "region": [(r, 1, draw.uniform(100, 500)) for r in "abc"], "total": [(1, 700.0)]}
    own = [
        (["region", "shop"], spark.createDataFrame(nodes["shop"], "region string, shop long, ts int, base double")),
        (["region"], spark.createDataFrame(nodes["region"], "region string, ts int, base double")),
        ([], spark.createDataFrame(nodes["total"], "ts int, base double")),
    ]
    found = reconcile(spark.createDataFrame(leaves, "region string, shop long, dept string, ts int, base double, open boolean"), own, ["region", "shop", "dept"])
    found = [[r.asDict() for r in level.collect()] for level in found]

    opened = [x for x in leaves if x[5]]
    sums = [[x[:3] == leaf[:3] for leaf in opened] for x in opened]
    base = [x[4] for x in opened]
    for level, width in (("shop", 2), ("region", 1), ("total", 0)):
        for node in nodes[level]:
            row = [leaf[:width] == node[:width] for leaf in opened]
            if any(row):
                sums.append(row)
                base.append(node[-1])
    sums, base = np.array(sums, float), np.array(base)
    weight = 1 / np.sqrt(sums.sum(1))
    best = np.linalg.lstsq(sums * weight[:, None], base * weight, rcond=None)[0]
    values = {(r["region"], r["shop"], r["dept"]): r for r in found[0]}
    assert [values[x[:3]]["yhat"] for x in opened] == pytest.approx(best.tolist())
    assert {(k, r["k"], r["yhat"]) for k, r in values.items() if not r["k"]} == {(("a", 1, "x"), 0, 0.0), (("c", 4, "x"), 0, 0.0)}
    assert found[3][0]["yhat"] == pytest.approx(best.sum()) and found[3][0]["k"] == len(opened)
    for r in found[1]:
        assert r["yhat"] == pytest.approx(sum(v["yhat"] for k, v in values.items() if k[1] == r["shop"]))
    assert {r["region"]: r["k"] for r in found[2]} == {"a": 5, "b": 3, "c": 0}


def test_levels_add_up_when_series_end_early(spark):
    known = spark.createDataFrame(takings(1, "food", 0, 90, 1) + takings(1, "toys", 20, 50, 2) + takings(2, "food", 0, 90, 3, ()) + takings(3, "food", 0, 90, 4) + takings(4, "food", 0, 60, 5), KNOWN)
    shops = spark.createDataFrame([(1, "n", None), (2, "s", None), (4, "s", FIRST + 61 * DAY)], "shop_id long, region_code string, closed_on timestamp_ntz").withColumn("closed_on", F.to_date("closed_on"))
    rows = coherent_forecast(spark, daily_calendar(known), open_weekdays(known), shops).collect()
    last = FIRST + 89 * DAY
    assert {r["ts"] for r in rows} == {last + h * DAY for h in range(1, 31)}
    assert {(r["level"], r["region_code"], r["shop_id"], r["dept_key"]) for r in rows} == {
        ("series", "n", 1, "food"), ("series", "n", 1, "toys"), ("series", "s", 2, "food"), ("shop", "n", 1, None), ("shop", "s", 2, None),
        ("region", "n", None, None), ("region", "s", None, None), ("total", None, None, None)}
    for ts in {r["ts"] for r in rows}:
        totals = [sum(r["yhat"] for r in rows if r["ts"] == ts and r["level"] == level) for level in ("series", "shop", "region", "total")]
        assert totals == pytest.approx([totals[0]] * 4)
        assert [r["k"] for r in rows if r["ts"] == ts and r["level"] == "total"] == [1 if ts.weekday() == 6 else 3]
    assert all(r["yhat"] == 0 for r in rows if r["ts"].weekday() == 6 and r["region_code"] == "n")


def test_empty_tables(spark):
    none = spark.createDataFrame([], KNOWN)
    shops = spark.createDataFrame([], "shop_id long, region_code string, closed_on date")
    assert coherent_forecast(spark, daily_calendar(none), open_weekdays(none), shops).isEmpty()
