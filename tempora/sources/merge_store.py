"""A curated table of meter reads kept current by merging arriving batches, latest arrival winning.

Layout under the store folder:

* ``data/commit=<c>/read_date=<d>/``: Parquet files. A commit rewrites only the read dates its
  batches touch; the current content of a read date is the one written by the latest commit
  that touched it.
* ``log/``: one file per commit with a row per applied batch and touched read date:
  ``batch_date, n_reads, commit, read_date``. Appending it is the commit point: a commit whose log rows were never written is
  invisible to readers and its folder is overwritten when the work is redone.

The merge rule (latest ``received_at``, then largest ``read_id``) is idempotent, commutative and
associative, so re-applying a batch changes nothing and a group of consecutive batches applied in
one commit gives the same table as applying them one by one. Readers take each read date's
latest commit from the small log and name these partitions in a filter, so Spark reads no other files.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.sources.curate import kwh

KEY = ["meter_id", "read_at"]
COLUMNS = ["meter_id", "read_at", "y", "status", "read_id", "received_at"]
SCHEMA = "meter_id bigint, read_at timestamp_ntz, y double, status string, read_id bigint, received_at timestamp_ntz"


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class MeterReadStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def _log_path(self) -> str:
        return f"{self.path}/log"

    @property
    def _data_path(self) -> str:
        return f"{self.path}/data"

    def log(self) -> DataFrame | None:
        return _read(self.spark, self._log_path)

    def current(self, read_dates: list[dt.date] | None = None) -> DataFrame:
        """The merged table ``meter_id, read_at, y, status, read_id, received_at``, or only its ``read_dates``."""
        log = self.log()
        if log is None:
            return self.spark.createDataFrame([], SCHEMA)
        written = defaultdict(list)
        for r in log.where("read_date IS NOT NULL").groupBy("read_date").agg(F.max("commit").alias("commit")).collect():
            if read_dates is None or r.read_date in read_dates:
                written[r.commit].append(r.read_date)
        wanted = F.lit(False)
        for commit, dates in written.items():
            wanted = wanted | ((F.col("commit") == commit) & F.col("read_date").isin(dates))
        data = self.spark.read.schema(f"{SCHEMA}, commit int, read_date date").parquet(self._data_path)
        return data.where(wanted).select(*COLUMNS)

    def applied_batches(self) -> dict:
        """How many reads each applied batch date had when it was last merged."""
        log = self.log()
        return {} if log is None else {r.batch_date: r.n for r in log.groupBy("batch_date").agg(F.max_by("n_reads", "commit").alias("n")).collect()}

    def apply(self, batch: DataFrame, batch_dates: dict) -> None:
        """Merge ``batch`` (resolved columns ``COLUMNS``) as one commit recording ``batch_dates`` and their
        numbers of reads. A batch without a row to store is recorded too, with no read date."""
        log = self.log()
        commit = 0 if log is None else (log.agg(F.max("commit")).first()[0] + 1)
        # the batch tells which read dates it touches before it is merged; on disk, so that tasks keep their memory
        new = batch.select(*COLUMNS).withColumn("read_date", F.to_date("read_at")).persist(StorageLevel.DISK_ONLY)
        try:
            touched = [r.read_date for r in new.select("read_date").distinct().collect()]
            rows = new if log is None else new.unionByName(self.current(touched).withColumn("read_date", F.to_date("read_at")))
            merged = rows.groupBy(*KEY).agg(
                F.max_by(F.struct("y", "status", "read_id", "received_at"), F.struct("received_at", "read_id")).alias("w")
            ).select(*KEY, "w.*").withColumn("read_date", F.to_date("read_at"))
            merged.write.mode("overwrite").partitionBy("read_date").parquet(f"{self._data_path}/commit={commit}")
        finally:
            new.unpersist()
        applied = F.array(*[F.struct(F.lit(d).alias("batch_date"), F.lit(n).cast("bigint").alias("n_reads")) for d, n in batch_dates.items()])
        entries = self.spark.createDataFrame([(d,) for d in [*touched, None]], "read_date date").select(F.explode(applied).alias("b"), "read_date")
        entries.select("b.*", F.lit(commit).alias("commit"), "read_date").coalesce(1).write.mode("append").parquet(self._log_path)


def resolve_batch(reads: DataFrame, meters: DataFrame) -> DataFrame:
    """Reads of known meters in kWh, one row per (meter, slot): latest arrival, then largest id."""
    units = meters.select("meter_id", "unit")
    known = reads.join(units, "meter_id", "inner")
    rows = known.select("meter_id", "read_at", kwh(F.col("reading"), F.col("unit")).alias("y"),
                        F.upper(F.trim("status")).alias("status"), "read_id", "received_at")
    return rows.groupBy(*KEY).agg(
        F.max_by(F.struct("y", "status", "read_id", "received_at"), F.struct("received_at", "read_id")).alias("w")
    ).select(*KEY, "w.*")


def merge_arrivals(spark: SparkSession, reads: DataFrame, meters: DataFrame, path: str,
                   batches_per_commit: int = 62) -> DataFrame:
    """Apply the daily batches of ``reads`` (by the date of ``received_at``) to the store at ``path`` in
    ascending date order, then return the current table. Batches already applied are skipped, unless
    reads have been added to them since.

    Safe to re-run and to restart after a stop: applied batch dates are read from the store's log.
    """
    store = MeterReadStore(spark, path)
    done = store.applied_batches()
    dated = reads.withColumn("_batch", F.to_date("received_at"))
    found = {r._batch: r["count"] for r in dated.groupBy("_batch").count().collect()}
    dates = sorted(d for d, n in found.items() if done.get(d) != n)
    for i in range(0, len(dates), batches_per_commit):
        group = dates[i:i + batches_per_commit]
        batch = dated.filter(F.col("_batch").isin(group))
        store.apply(resolve_batch(batch.drop("_batch"), meters), {d: found[d] for d in group})
    return store.current()
