"""Small builders of hand-worked series for the tests."""

from __future__ import annotations

import datetime as dt


def daily(values, start="2024-01-01", key="a"):
    """Rows of one daily series ``sid, ts, t, y`` from a list of values (None for missing)."""
    d0 = dt.datetime.fromisoformat(start)
    return [(key, d0 + dt.timedelta(days=i), i, None if v is None else float(v)) for i, v in enumerate(values)]


SERIES_SCHEMA = "sid string, ts timestamp_ntz, t bigint, y double"
