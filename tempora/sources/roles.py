"""Guessing which column of a table is the time and which the value, from the column names.

The rules look at names in table order. They run once per table on the driver (over the schema)
or, for uploaded files whose header differs per file, as array expressions over each header row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

# names taken as the time column when present, and words that mark a time-like column
TIME_EXACT = ["date", "timestamp", "ds", "transaction_time"]
TIME_WORDS = ["date", "time", "timestamp", "ds", "day", "month", "year"]
# names taken as the value column when present, and words that mark a value-like column
VALUE_EXACT = ["sales", "energy_consumption", "y", "value", "amount"]
VALUE_WORDS = ["sales", "energy", "consumption", "value", "amount", "price", "count", "quantity", "y"]


def _first(names: list[str], pred) -> str | None:
    return next((n for n in names if pred(n)), None)


def guess_time_column(names: list[str], timestamp_like: list[str] | None = None) -> str:
    """First exact time name, else first name containing a time word, else (when given) the first
    timestamp-typed column, else the first column."""
    if not names:
        raise ValueError("a table without columns has no time column")
    low = {n: n.strip().lower() for n in names}
    found = _first(names, lambda n: low[n] in TIME_EXACT) or _first(names, lambda n: any(w in low[n] for w in TIME_WORDS))
    if found is None and timestamp_like:
        found = timestamp_like[0]
    return found or names[0]


def guess_value_column(names: list[str], exclude: list[str] = ()) -> str:
    """First exact value name, else first name containing a value word, else the first column,
    among ``names`` minus ``exclude``."""
    cands = [n for n in names if n not in set(exclude)]
    if not cands:
        raise ValueError("no numeric column to use as the value")
    low = {n: n.strip().lower() for n in cands}
    return (
        _first(cands, lambda n: low[n] in VALUE_EXACT)
        or _first(cands, lambda n: any(w in low[n] for w in VALUE_WORDS))
        or cands[0]
    )


def guess_roles(df: DataFrame, keys: list[str] = ()) -> tuple[str, str]:
    """(time column, value column) of a table; the value is chosen among numeric columns."""
    fields = [f for f in df.schema.fields if f.name not in set(keys)]
    names = [f.name for f in fields]
    stamps = [f.name for f in fields if isinstance(f.dataType, (TimestampType, TimestampNTZType, DateType))]
    time_col = guess_time_column(names, stamps)
    numeric = [f.name for f in fields if isinstance(f.dataType, NumericType)]
    return time_col, guess_value_column(numeric, [time_col])


def _first_index(names: Column, pred) -> Column:
    """1-based index of the first element of ``names`` satisfying ``pred``, or NULL."""
    idx = F.filter(F.sequence(F.lit(1), F.greatest(F.size(names), F.lit(1))), lambda i: pred(F.element_at(names, i)))
    return F.try_element_at(idx, F.lit(1))


def _is_in(c: Column, words: list[str]) -> Column:
    return c.isin(*words)


def _contains_any(c: Column, words: list[str]) -> Column:
    out = F.lit(False)
    for w in words:
        out = out | F.contains(c, F.lit(w))
    return out


def time_index(names: Column) -> Column:
    """The time rule over an array of lower-cased header names, as a 1-based index."""
    return F.coalesce(
        _first_index(names, lambda c: _is_in(c, TIME_EXACT)),
        _first_index(names, lambda c: _contains_any(c, TIME_WORDS)),
        F.lit(1),
    )


def value_index(names: Column, time_idx: Column) -> Column:
    """The value rule over an array of lower-cased header names, skipping the time column."""
    positions = F.sequence(F.lit(1), F.greatest(F.size(names), F.lit(1)))

    def first(pred):
        idx = F.filter(positions, lambda i: (i != time_idx) & pred(F.element_at(names, i)))
        return F.try_element_at(idx, F.lit(1))

    return F.coalesce(
        first(lambda c: _is_in(c, VALUE_EXACT)),
        first(lambda c: _contains_any(c, VALUE_WORDS)),
        first(lambda c: F.lit(True)),
    )
