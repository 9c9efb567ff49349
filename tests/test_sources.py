"""Sources and sinks: uploaded lines, CSV round trip, calendars, synthetic panels, merge store."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tempora.sources import files, synthetic
from tempora.session import persisted_by, write_table
from tempora.sources.curate import curate_takings
from tempora.sources.merge_store import MeterReadStore, merge_arrivals
from tempora.sources.roles import guess_time_column, guess_value_column
from tempora.sources.uploads import parse_number, parse_uploaded_series, read_uploaded_csv, split_fields

LINE_SCHEMA = "upload_id bigint, line_no int, file_name string, line string"


def test_role_rules():
    assert guess_time_column(["id", "Day_of", "date"]) == "date"
    assert guess_time_column(["a", "b"]) == "a"
    assert guess_value_column(["units", "amount", "price"]) == "amount"
    assert guess_value_column(["units", "unit_price"]) == "unit_price"


def test_uploaded_lines(spark):
    # made-up upload: a byte-order mark, quoted thousands, blanks, bad stamps and an extra field
    lines = [
        (1, 0, "a.csv", "\ufeffDate,Amount,Comment"),
        (1, 1, "a.csv", '2024-01-02,"1,250.5",fine\r'),
        (1, 2, "a.csv", "2024-01-01, n/a ,missing"),
        (1, 3, "a.csv", ""),
        (1, 4, "a.csv", "2024-02-30,5,bad date"),
        (1, 5, "a.csv", "2024-01-03,7,x,extra"),
        (1, 6, "a.csv", '2024-01-04,abc,"quoted, comma"'),
        (2, 0, "b.csv", "ds,y"),
        (2, 1, "b.csv", "2024-01-01T05:00:00,3"),
    ]
    series, quarantine = parse_uploaded_series(spark.createDataFrame(lines, LINE_SCHEMA))
    got = {(r.upload_id, r.line_no): r for r in series.collect()}
    assert set(got) == {(1, 1), (1, 2), (2, 1)}
    assert got[(1, 1)].y == 1250.5 and got[(1, 2)].y is None
    assert got[(1, 2)].t == 0 and got[(1, 1)].t == 1
    assert got[(1, 1)].time_column == "date" and got[(1, 1)].value_column == "amount"
    assert got[(2, 1)].ts == dt.datetime(2024, 1, 1, 5)
    reasons = {r.line_no: r.reason for r in quarantine.collect()}
    assert reasons == {3: "blank line", 4: "invalid time", 5: "field count", 6: "invalid value"}


def test_csv_round_trip(spark, tmp_path):
    # made-up rows with a comma, a quote and a missing value
    rows = [(1, 'a,b "c"', dt.datetime(2024, 1, 1), 0, None), (2, "plain", dt.datetime(2024, 1, 2), 1, 1.0 / 3)]
    schema = "shop_id bigint, dept_key string, ts timestamp_ntz, t bigint, y double"
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "csv")
    files.write_csv(df, path)
    files.write_csv(df, path)
    back = files.read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    header = spark.read.text(path).filter(F.col("value").startswith("shop_id")).count()
    assert header >= 1


def test_time_grid(spark):
    starts = spark.createDataFrame([(1, dt.date(2024, 1, 31)), (2, dt.date(2024, 2, 4))], "id bigint, start date")
    grid = {(r.id, r.freq, r.i): r.ts for r in files.time_grid(starts, 3).collect()}
    assert grid[(1, "H", 2)] == dt.datetime(2024, 1, 31, 2)
    assert grid[(1, "D", 1)] == dt.datetime(2024, 2, 1)
    assert grid[(1, "W", 0)] == dt.datetime(2024, 2, 4) and grid[(2, "W", 0)] == dt.datetime(2024, 2, 4)
    assert [grid[(1, "M", i)] for i in range(3)] == [dt.datetime(2024, 1, 31), dt.datetime(2024, 2, 29),
                                                    dt.datetime(2024, 3, 31)]


def test_sales_panel_is_deterministic_and_partition_free(spark):
    ids = spark.createDataFrame([(1,), (2,)], "shop_id bigint")
    a = synthetic.sales_panel(ids, seed=7, points=400)
    b = synthetic.sales_panel(ids.repartition(2), seed=7, points=400)
    assert sorted(a.collect()) == sorted(b.collect())
    stats = a.agg(F.avg("noise"), F.stddev("noise"), F.min("sales")).first()
    assert abs(stats[0]) < 2.5 and 17 < stats[1] < 23 and stats[2] >= 0
    r = a.filter("t = 0").first()
    assert r.date == dt.datetime(2020, 1, 1) and r.holiday_effect == 150 and r.dayofweek == 2


def test_load_or_build_writes_once(spark, tmp_path):
    path = str(tmp_path / "panel")
    calls = []

    def build():
        calls.append(1)
        return spark.range(3)

    files.load_or_build(spark, path, build)
    files.load_or_build(spark, path, build)
    assert len(calls) == 1
    files.load_or_build(spark, path, build, force=True)
    assert len(calls) == 2


def test_merge_store_laws(spark, tmp_path):
    # made-up reads: a resend, a late correction and a read of an unknown meter
    t = dt.datetime
    reads = [
        (1, 10, 1, t(2024, 1, 1, 0), 5.0, "OK", t(2024, 1, 1, 1)),
        (1, 10, 1, t(2024, 1, 1, 0), 5.0, "OK", t(2024, 1, 1, 1)),
        (2, 10, 1, t(2024, 1, 1, 1), 7.0, "OK", t(2024, 1, 1, 2)),
        (3, 10, 1, t(2024, 1, 1, 0), 6.0, "CORRECTED", t(2024, 1, 5, 0)),
        (4, 99, 1, t(2024, 1, 1, 0), 1.0, "OK", t(2024, 1, 2, 0)),
        (5, 11, 1, t(2024, 1, 2, 0), 3000.0, "ok ", t(2024, 1, 2, 3)),
    ]
    schema = ("read_id bigint, meter_id bigint, site_id bigint, read_at timestamp_ntz, reading double, "
              "status string, received_at timestamp_ntz")
    df = spark.createDataFrame(reads, schema)
    meters = spark.createDataFrame([(10, "kWh"), (11, "Wh")], "meter_id bigint, unit string")
    path = str(tmp_path / "store")
    first = sorted(merge_arrivals(spark, df, meters, path, batches_per_commit=1).collect())
    again = sorted(merge_arrivals(spark, df, meters, path, batches_per_commit=1).collect())
    at_once = sorted(merge_arrivals(spark, df, meters, str(tmp_path / "store2"), batches_per_commit=100).collect())
    assert first == again == at_once
    got = {(r.meter_id, r.read_at): r for r in first}
    assert len(got) == 3 and 99 not in {k[0] for k in got}
    assert got[(10, t(2024, 1, 1, 0))].y == 6.0 and got[(10, t(2024, 1, 1, 0))].read_id == 3
    assert got[(11, t(2024, 1, 2, 0))].y == pytest.approx(3.0)


def test_merge_store_takes_late_reads_and_batches_of_unknown_meters(spark, tmp_path):
    day = dt.datetime(2024, 1, 2)
    schema = "read_id long, meter_id long, read_at timestamp_ntz, reading double, status string, received_at timestamp_ntz"
    read = lambda i, meter, hour: (i, meter, day.replace(hour=hour), 1.0, "OK", day + dt.timedelta(days=1))
    meters = spark.createDataFrame([(1, "kWh")], "meter_id long, unit string")
    path = str(tmp_path / "late")
    merged = lambda rows: merge_arrivals(spark, spark.createDataFrame(rows, schema), meters, path).count()
    assert merged([read(1, 9, 0)]) == 0
    assert merged([read(1, 9, 0), read(2, 1, 1)]) == 1
    assert merged([read(1, 9, 0), read(2, 1, 1), read(3, 1, 2)]) == 2


def test_merge_store_reads_only_the_latest_files_of_each_day(spark, tmp_path):
    schema = "read_id long, meter_id long, read_at timestamp_ntz, reading double, status string, received_at timestamp_ntz"
    day = lambda d, hour=0: dt.datetime(2024, 1, d, hour)
    reads = [(1, 1, day(1), 1.0, "OK", day(2)), (2, 1, day(2), 2.0, None, day(3)), (3, 1, day(1), 5.0, "OK", day(4)), (4, None, day(1), 1.0, "OK", day(4))]
    meters = spark.createDataFrame([(1, "kWh"), (None, "kWh")], "meter_id long, unit string")
    path = str(tmp_path / "pruned")
    table = merge_arrivals(spark, spark.createDataFrame(reads, schema), meters, path, batches_per_commit=1)
    for old in (tmp_path / "pruned/data/commit=0/read_date=2024-01-01").glob("*.parquet"):
        old.write_text("made up for the test: a replaced file that cannot be read")
    assert sorted((r.read_at, r.y, r.status) for r in table.collect()) == [(day(1), 5.0, "OK"), (day(2), 2.0, None)]
    one = MeterReadStore(spark, path).current([dt.date(2024, 1, 2)])
    assert [r.y for r in one.collect()] == [2.0]


def test_only_plain_numbers_are_numbers(spark):
    texts = ["6f", "Infinity", "1e3", " 1,234.5 ", "-.5", "0x1", "", "7d"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, s string").orderBy("i").select(parse_number(F.col("s"))).collect()
    assert [r[0] for r in rows] == [None, None, 1000.0, 1234.5, -0.5, None, None, None]


def test_a_held_result_survives_the_next_run(spark):
    first = write_table(spark.range(3), spark, "held")
    write_table(spark.range(5), spark, "held")
    assert first.count() == 3


def test_fields_split_outside_quotes_and_an_open_quote_ends_with_the_line(spark):
    lines = ['a,"b,c",d', ",x,", 'a,b,"c, d', '"say ""hi"", you",2', ""]
    rows = spark.createDataFrame(list(enumerate(lines)), "i int, s string").orderBy("i").select(split_fields(F.col("s"))).collect()
    assert [r[0] for r in rows] == [["a", "b,c", "d"], ["", "x", ""], ["a", "b", '"c, d'], ['say "hi", you', "2"], [""]]


def test_read_uploaded_csv_keeps_every_line_and_column(spark):
    # made-up file with a second time column, an empty column, a blank line and a short line
    text = ["date,amount,checked,note", "2024-01-01,5,2024-02-01,", "", "2024-01-02,6", "2024-01-03,n/a,2024-02-03,"]
    lines = spark.createDataFrame([(1, i, "f.csv", t) for i, t in enumerate(text)] + [(2, 1, "g.csv", "1,2")], "upload_id int, line_no int, file_name string, line string")
    rows = {(r.upload_id, r.line_no): r for r in read_uploaded_csv(lines).collect()}
    assert {k: r.problem for k, r in rows.items()} == {(1, 1): None, (1, 2): "blank line", (1, 3): "field count", (1, 4): None, (2, 1): "no header"}
    assert rows[1, 1].numbers == {"amount": 5.0} and rows[1, 4].numbers == {"amount": None}
    assert rows[1, 1].stamps == {"checked": dt.datetime(2024, 2, 1)} and rows[1, 1].texts == {"note": ""}
    assert rows[1, 3].fields == ["2024-01-02", "6"] and rows[1, 1].ts == dt.datetime(2024, 1, 1)


def test_department_spellings_fold_without_a_join(spark):
    schema = "shop_id long, dept string, business_date date, recorded_at timestamp_ntz, takings_id long, amount double, currency string"
    day = dt.date(2024, 1, 1)
    rows = [(1, d, day, dt.datetime(2024, 1, 2), i, float(i), "eur") for i, d in enumerate(["Cafe\u0301", " caf\u00e9", None, "Toys"])]
    found = curate_takings(spark.createDataFrame(rows, schema))
    assert {(r.dept_key, r.y) for r in found.collect()} == {("caf\u00e9", 1.0), ("toys", 3.0)}
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_persisted_series_are_windowed_without_another_shuffle(spark):
    rows = [(k, i, float(i)) for k in ("a", "b", None) for i in (2, 0, 1, 1)]
    series = spark.createDataFrame(rows, "k string, pos long, y double")
    with persisted_by(series, ["k"], "pos") as kept:
        assert sorted(map(str, kept.collect())) == sorted(map(str, series.collect()))
        with persisted_by(kept, ["k"], "pos") as same:
            assert same is kept
        assert kept.storageLevel.useDisk
        running = kept.withColumn("s", F.sum("y").over(Window.partitionBy("k").orderBy("pos")))
        plan = running._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan.split("InMemoryRelation")[0]
    assert not kept.storageLevel.useDisk
