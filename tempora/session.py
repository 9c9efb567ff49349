"""Session plumbing: where jobs write their tables, and how Python workers import this package.

Jobs that persist a table (curated series, model stores, feature tables) write under one shared
folder named by the session's settings, in this order: ``spark.tempora.outputDir`` when set, otherwise
a ``tempora`` folder inside ``spark.checkpoint.dir``, otherwise one inside the warehouse
(``spark.sql.warehouse.dir``). Sessions with the same settings share it, so stores outlast them. On a cluster all
three name storage every executor can reach (HDFS, S3, a shared mount); the library never makes
up a machine-local folder of its own.
"""

from __future__ import annotations

import os
import shutil
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark import SparkFiles, StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.tempora.outputDir"
SHIP_PACKAGE_KEY = "spark.tempora.shipPackage"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder as the session names it, or None when unset."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir() or conf
    return None


def output_dir(spark: SparkSession) -> str:
    """Folder under which jobs write their named tables."""
    explicit = spark.conf.get(OUTPUT_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/") + "/tempora"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tempora"


def table_path(spark: SparkSession, name: str) -> str:
    return f"{output_dir(spark)}/{name}"


def store_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Folder of a store that outlasts the session. Each input folder has stores of its own."""
    return table_path(spark, f"stores/{zlib.crc32(tables_dir.rstrip('/').encode()):08x}/{name}")


def write_run(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` as the newest content of the table at ``path`` and return it read back, which also cuts the lineage.

    Every run has its own folder ``run=<time>_<id>`` below the path, so a result that is still held stays
    readable. Spark publishes a run's files only when all its tasks are done, so a broken job leaves
    nothing for readers. Folders of older runs may be deleted when nothing reads them any more.
    """
    run = f"{path.rstrip('/')}/run={datetime.now(UTC):%Y%m%dT%H%M%S%f}_{uuid.uuid4().hex[:8]}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(run)
    return df.sparkSession.read.parquet(run)


def latest_run(spark: SparkSession, path: str) -> DataFrame:
    """The newest content that ``write_run`` gave the table at ``path``."""
    from pyspark.sql import functions as F

    newest = spark.read.parquet(path).agg(F.max("run")).first()[0]
    return spark.read.parquet(f"{path.rstrip('/')}/run={newest}") if newest else spark.read.parquet(path).drop("run")


def write_table(df: DataFrame, spark: SparkSession, name: str, partition_by=None) -> DataFrame:
    """Write one run of the named table below the session's output folder; see ``write_run``."""
    return write_run(df, table_path(spark, name), partition_by)


def read_table_run(spark: SparkSession, name: str) -> DataFrame:
    """The newest run of a table that a job stored under ``name``, for instance ``future_forecast``."""
    return latest_run(spark, table_path(spark, name))


def cut_lineage(df: DataFrame, name: str) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder, or a written table when none is set.

    Either survives the loss of executors; a local checkpoint would not.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return write_table(df, df.sparkSession, f"_lineage/{name}")


@contextmanager
def persisted_by(df: DataFrame, keys: list[str], order: str) -> Iterator[DataFrame]:
    """``df`` persisted while open, with the rows of each series together and in ``order``.

    Windows and groups over ``keys`` then read it without another shuffle. What is already persisted is used as it
    is and stays so after it.
    """
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    kept = df.repartition(*keys).sortWithinPartitions(*keys, order).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (grouped pandas functions).

    On a cluster the package is normally installed on every node (``spark.tempora.shipPackage``
    set to false). Otherwise Spark distributes it once per application: the folder itself in local
    mode, else a zip file, which the executors fetch from the driver and import from.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)
    if spark.conf.get(SHIP_PACKAGE_KEY, "true").lower() != "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    if spark.sparkContext.master.startswith("local") and not spark.sparkContext.master.startswith("local-cluster"):
        spark.sparkContext.addFile(pkg_dir, recursive=True)
        return
    parent, name = os.path.split(pkg_dir)
    served = os.path.join(SparkFiles.getRootDirectory(), "packages")  # Spark's own folder of files to serve
    spark.sparkContext.addPyFile(shutil.make_archive(os.path.join(served, name), "zip", parent, name))


ROWS_PER_TASK = 500_000


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """While open, shuffles of about ``rows`` rows are cut into tasks of bounded size, so that sorting them needs no more
    memory when the input grows. Jobs must run, not only be planned, inside. The session's settings come back after it."""
    partitions = "spark.sql.shuffle.partitions"
    wanted = {partitions: str(max(int(spark.conf.get(partitions)), -(-rows // ROWS_PER_TASK))),
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}  # adaptive execution merges smaller tasks up to this
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


TASK_COLUMN = "_task"


def spread_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """Spread per-series groups over the session's shuffle partitions for CPU-heavy Python work.

    Adds ``_task`` (a hash bucket of the keys) and repartitions on it with an explicit count.
    Grouping on ``_task`` plus the keys then needs no further shuffle, and adaptive execution,
    which sizes partitions by bytes, cannot merge many small but expensive series into one task.
    """
    from pyspark.sql import functions as F

    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(n)).cast("int")
    # a bucket is a partition: hashed once more, several buckets would share one and a third of the tasks stay empty
    return df.withColumn(TASK_COLUMN, bucket).repartitionById(n, F.col(TASK_COLUMN))
