"""Hourly and daily grids, site forecasts, incidents and upload forecasts on series made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tempora.plans.daily_takings import daily_calendar
from tempora.plans.hourly_load import clean_grid, find_incidents, forecast_sites, observed_hours
from tempora.plans.upload_forecasts import compare_files, forecast_files, with_period
from tempora.session import bounded_tasks

START = dt.datetime(2024, 3, 30, 5)
HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


def test_hours_of_mixed_intervals_are_whole_and_comparable(spark):
    cubic = lambda t: 0.001 * t**3 - 0.1 * t * t + t + 50
    reads = []
    for t in range(60):
        for quarter in range(4):
            if t % 7 != 3 and (t, quarter) != (20, 1):  # each seventh hour is lost, one quarter too
                reads.append((1, START + t * HOUR + quarter * HOUR / 4, cubic(t) / 4))
        reads.append((2, START + t * HOUR, cubic(t) if t not in (0, 1, 30, 31, 59) else None))
    reads += [(3, START + t * HOUR, 1.0) for t in range(3)] + [(4, START + t * HOUR / 2, 1.0) for t in range(30)]
    meters = spark.createDataFrame([(1, 15), (2, 60), (3, 60), (4, 30)], "meter_id long, interval_min int")
    observed = observed_hours(spark.createDataFrame(reads, "meter_id long, ts timestamp_ntz, y double"), meters)
    rows = clean_grid(observed, ["meter_id"]).orderBy("meter_id", "t").collect()
    for meter, first, last in ((1, 0, 58), (2, 2, 58)):
        own = [r for r in rows if r["meter_id"] == meter]
        assert [(r["t"], r["ts"]) for r in own] == [(i, START + (first + i) * HOUR) for i in range(last - first + 1)]
        assert [r["y"] for r in own] == pytest.approx([cubic(first + i) for i in range(len(own))])
        lost = {t for t in range(first, last + 1) if (t % 7 == 3 if meter == 1 else t in (30, 31))}
        assert {first + r["t"] for r in own if r["observed"] is None} == lost
    assert {r["meter_id"] for r in rows} == {1, 2}


def test_site_forecast_adds_meters_that_ended_at_different_times(spark):
    load = [(m, t, START + t * HOUR, float(100 * m + t % 24)) for m, n in ((1, 72), (2, 60), (3, 50), (4, 30)) for t in range(n)]
    winners = [(1, "seasonal_naive"), (2, "naive"), (3, "naive"), (4, "mean")]
    meters = [(1, 7, None), (2, 7, START + 1000 * HOUR), (3, 7, START + 55 * HOUR), (4, 8, START)]
    found = forecast_sites(
        spark.createDataFrame(load, "meter_id long, pos long, ts timestamp_ntz, y double"),
        spark.createDataFrame(winners, "meter_id long, model string"),
        spark.createDataFrame(meters, "meter_id long, site_id long, removed_at timestamp_ntz"), horizon=48,
    ).orderBy("ts").collect()
    # meter 3 was removed before the site's last hour; site 8 has no meter in service
    expected = [(7, START + (71 + h) * HOUR, 100 + (71 + h) % 24 + 200 + 59 % 24, 2) for h in range(1, 49)]
    assert [tuple(r) for r in found] == expected


def test_incidents_are_runs_of_one_kind(spark):
    normal = lambda t: 10.0 + t % 168 % 5 + (t * 7919 % 11) / 100
    values = [normal(t) for t in range(168 * 10)]
    values[900:905] = [90.0] * 5
    values[905:907] = [0.0] * 2
    values[1000:1004] = [None] * 4
    values[1005] = None
    rows = [(1, t, START + t * HOUR, v) for t, v in enumerate(values)]
    found = find_incidents(spark.createDataFrame(rows, "meter_id long, t long, ts timestamp_ntz, observed double")).orderBy("first_hour").collect()
    assert [(r["kind"], r["first_hour"], r["last_hour"], r["hours"]) for r in found] == [
        (kind, START + a * HOUR, START + b * HOUR, b - a + 1) for kind, a, b in (("high", 900, 904), ("low", 905, 906), ("silent", 1000, 1003), ("silent", 1005, 1005))]
    assert [r["observed_kwh"] for r in found] == [450.0, 0.0, None, None]
    assert found[0]["expected_kwh"] == pytest.approx(sum(map(normal, range(900, 905))), abs=0.5)


def test_closed_weekdays_differ_from_lost_days(spark):
    first = dt.datetime(2024, 1, 1)  # a Monday
    known = []
    for day in range(42):
        if day % 7 == 6:
            continue
        opened = day - day // 7
        if day not in (9, 10):
            known.append((1, "food", first + day * DAY, 100.0 + 2 * opened))
        if day % 7 == 5 and day != 12:
            known.append((1, "garden", first + day * DAY, 50.0))
    known += [(2, "food", first + day * DAY, 1.0) for day in range(3)]
    rows = daily_calendar(spark.createDataFrame(known, "shop_id long, dept_key string, ts timestamp_ntz, y double")).orderBy("dept_key", "t").collect()
    food = [r for r in rows if r["dept_key"] == "food"]
    assert [(r["t"], r["ts"]) for r in food] == [(d, first + d * DAY) for d in range(41)]
    assert [r["kind"] for r in food] == ["closed" if d % 7 == 6 else "gap" if d in (9, 10) else "known" for d in range(41)]
    assert [r["takings"] for r in food] == pytest.approx([0.0 if d % 7 == 6 else 100.0 + 2 * (d - d // 7) for d in range(41)])
    garden = [r for r in rows if r["dept_key"] == "garden"]
    assert len(garden) == 36 and {r["kind"] for r in garden if r["ts"].weekday() == 6} == {"closed"}
    assert [r["takings"] for r in garden if r["kind"] == "gap"] == pytest.approx([50.0] * sum(r["kind"] == "gap" for r in garden))
    assert {r["shop_id"] for r in rows} == {1}


def test_uploads_go_on_at_their_own_spacing(spark):
    rows = [(1, START.replace(hour=0) + d * DAY, d, float(d % 7)) for d in range(60) if d not in (11, 12)]
    rows += [(2, START + h * 6 * HOUR, h, float(h)) for h in range(40)]
    rows += [(3, START, 0, 1.0), (3, START, 1, 2.0), (4, START, 0, 1.0), (5, START, 0, 1.0), (5, START + HOUR, 1, 1.0), (5, START + 3 * HOUR, 2, None), (5, START + 4 * HOUR, 3, 1.0)]
    known = with_period(spark.createDataFrame(rows, "upload_id long, ts timestamp_ntz, t long, y double"))
    assert {(r["upload_id"], r["m"]) for r in known.select("upload_id", "m").distinct().collect()} == {(1, 7), (2, 24), (3, 24), (4, 24), (5, 24)}
    board, _ = compare_files(known)
    ranks = {(r["upload_id"], r["rank"]): r["model"] for r in board.collect()}
    assert {u for u, _ in ranks} == {1, 2, 3, 5} and {r for _, r in ranks} == {1, 2, 3, 4, 5} and ranks[2, 1] == "naive"
    winners = spark.createDataFrame([(u, m) for (u, rank), m in ranks.items() if rank == 1], "upload_id long, model string")
    found = forecast_files(known, winners, 30).collect()
    assert {r["upload_id"] for r in found} == {1, 2, 5} and len(found) == 90
    assert {r["step"]: r["ts"] for r in found if r["upload_id"] == 2} == {h: START + (39 + h) * 6 * HOUR for h in range(1, 31)}
    assert {r["step"]: r["ts"] for r in found if r["upload_id"] == 5} == {h: START + (4 + h) * HOUR for h in range(1, 31)}
    assert {r["yhat"] for r in found if r["upload_id"] == 2} == {39.0}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "shop_id long, dept_key string, ts timestamp_ntz, y double")
    assert daily_calendar(none).isEmpty()
    assert find_incidents(none.select(F.lit(1).alias("meter_id"), F.lit(0).cast("long").alias("t"), "ts", F.col("y").alias("observed"))).isEmpty()


def test_more_rows_are_cut_into_more_tasks(spark):
    def tasks(rows):
        with bounded_tasks(spark, rows):
            return spark.range(10).repartition("id").select("id").groupBy("id").count()._jdf.queryExecution().executedPlan().toString()

    assert "hashpartitioning(id#" in tasks(10) and ", 4)" in tasks(10)
    assert ", 576)" in tasks(288_000_000)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
