"""File sinks and stores: header CSV folders, build-once panels, versioned model tables, calendars."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV folder replacing whatever ``path`` held: no index column, NULL as an empty
    field, text with commas or quotes quoted, doubles at full precision."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("timestampNTZFormat", CSV_STAMP_FORMAT)
        .option("escapeQuotes", True)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a header CSV folder; with ``schema`` the columns get those names and types,
    otherwise Spark infers them from the data."""
    reader = spark.read.option("header", True).option("timestampNTZFormat", CSV_STAMP_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def load_or_build(spark: SparkSession, path: str, build, force: bool = False) -> DataFrame:
    """The Parquet table at ``path``; when absent, or when ``force``, ``build()`` is written there
    first. A present table is returned as stored, without rebuilding or rewriting it."""
    if force or not table_exists(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def save_models(models: DataFrame, path: str, name: str, metadata: dict[str, str] | None = None) -> DataFrame:
    """Append a model table to the store at ``path`` under ``name`` and a new version stamp.

    Every row gets ``name``, ``version`` (the save time, microseconds, TIMESTAMP_NTZ) and the
    ``metadata`` map. The store is partitioned by name and version, so loading one version
    reads only its folder. Returns the saved rows as they were written.
    """
    meta = metadata or {}
    pairs = [x for k, v in sorted(meta.items()) for x in (F.lit(str(k)), F.lit(str(v)))]
    meta_col = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")
    version = dt.datetime.now()
    stamped = models.select(
        F.lit(name).alias("name"), F.lit(str(version)).cast("timestamp_ntz").alias("version"), "*",
        meta_col.alias("metadata"),
    )
    stamped.write.mode("append").partitionBy("name", "version").parquet(path)
    return load_models(models.sparkSession, path, name, version)


def load_models(spark: SparkSession, path: str, name: str, version=None) -> DataFrame:
    """Rows of ``name`` at ``version``, or at its latest version when none is given."""
    stored = spark.read.parquet(path).withColumn("version", F.col("version").cast("timestamp_ntz"))
    rows = stored.filter(F.col("name") == name)
    if version is None:
        latest = rows.agg(F.max("version").alias("version"))
        rows = rows.join(latest, "version", "left_semi")
    else:
        rows = rows.filter(F.col("version") == F.lit(str(version)).cast("timestamp_ntz"))
    cols = ["name", "version"] + [c for c in rows.columns if c not in ("name", "version")]
    return rows.select(*cols)


def time_grid(starts: DataFrame, periods: int, freqs=("H", "D", "W", "M"), start: str = "start") -> DataFrame:
    """``freq, i, ts`` for each row of ``starts`` (other columns kept): ``periods`` stamps from
    ``start`` at midnight. H and D add hours and days; W starts on the first Sunday on or after the
    start and steps 7 days; M takes month ends from the start's month on."""
    if periods <= 0:
        raise ValueError("periods must be positive")
    bad = set(freqs) - {"H", "D", "W", "M"}
    if bad:
        raise ValueError(f"unknown frequencies: {sorted(bad)}")
    day = F.to_date(F.col(start))
    s0 = day.cast("timestamp_ntz")
    i = F.col("i")
    stamp = {
        "H": F.timestamp_add("HOUR", i, s0),
        "D": F.timestamp_add("DAY", i, s0),
        "W": F.timestamp_add("DAY", i * 7, F.next_day(F.date_sub(day, 1), "Sun").cast("timestamp_ntz")),
        "M": F.last_day(F.add_months(F.trunc(day, "month"), i.cast("int"))).cast("timestamp_ntz"),
    }
    rows = starts.withColumn("freq", F.explode(F.array(*[F.lit(f) for f in freqs])))
    rows = rows.withColumn("i", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(periods - 1).cast("bigint"))))
    ts = None
    for f in freqs:
        ts = F.when(F.col("freq") == f, stamp[f]) if ts is None else ts.when(F.col("freq") == f, stamp[f])
    return rows.withColumn("ts", ts)
