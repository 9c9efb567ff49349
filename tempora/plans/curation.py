"""Curation jobs: raw deliveries in, stored clean series out.

``takings_series`` and ``meter_series`` are the first step of every other job. They resolve
resends and late corrections with one grouped ``max_by`` per (series, slot), which Spark combines
map-side, so a key delivered a thousand times costs one partial-aggregate row per task before the
shuffle. Both publish their result under the session's output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempora.plans.inputs import TAKINGS_SERIES_SQL, meter_series, takings
from tempora.session import write_table
from tempora.sources.curate import unknown_meter_reads
from tempora.sources.tables import read_table


def store_takings_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily takings per shop and department with resends and corrections resolved; stored."""
    return write_table(takings(spark, tables_dir), spark, "takings_series")


def store_meter_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """kWh series per meter with resends, corrections and units resolved; stored.

    Reads of meters missing from the register are written to a quarantine table instead.
    """
    reads = read_table(spark, tables_dir, "meter_reads")
    meters = read_table(spark, tables_dir, "meters")
    write_table(unknown_meter_reads(reads, meters), spark, "meter_reads_quarantine")
    return write_table(meter_series(spark, tables_dir), spark, "meter_series")


# Reference SQL (DuckDB) of the stored takings series.
TAKINGS_SERIES_STORE_SQL = TAKINGS_SERIES_SQL + """
SELECT shop_id, dept_key, ts, t, y, currency, takings_id FROM series
"""
