"""Closed forms and recovery checks for the per-series numerics and their Spark operators."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tempora.functions.trend_seasonal import changepoint_rows
from tempora.operators import decomposition
from tempora.session import spread_groups
from tempora.sources.curate import non_null_series

from series_helpers import daily


def test_changepoint_rows():
    assert list(changepoint_rows(200))[:3] == [6, 13, 19]
    assert len(changepoint_rows(200)) == 25
    assert len(changepoint_rows(2)) == 0


def test_stl_operator_skips_short_series(make_series):
    long = daily([float(i % 7) for i in range(30)], key="a")
    short = daily([1.0] * 10, key="b")
    known = non_null_series(make_series(long, short), ["sid"]).drop("t")
    comp = decomposition.decompose_stl(known, ["sid"], 7)
    assert {r.sid for r in comp.select("sid").distinct().collect()} == {"a"}
    assert comp.count() == 30


def test_series_are_dealt_evenly_over_tasks(spark):
    series = spark.range(4000).withColumnRenamed("id", "sid")
    dealt = spread_groups(series, ["sid"]).groupBy(F.spark_partition_id()).count().collect()
    assert len(dealt) == 4 and max(r["count"] for r in dealt) < 1200
