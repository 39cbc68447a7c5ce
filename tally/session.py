"""Session helpers: the settings every job in this package expects."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Streaming state (per-folder vocabularies, lines read, seen values) outgrows
# executor memory. RocksDB keeps it on local disk, within a fixed amount of
# memory per executor, and checkpoints the files that each micro-batch added. It
# could log single changes instead, but a restart would then replay all of them, and
# rows not yet in files would fill the shared memory and hold up later writes. Rows
# are not counted on the way, since each update would look its key up once more.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Rows of streaming state that one store holds well.
ROWS_PER_STORE = 1_000_000

# Settings the jobs rely on: UTC day boundaries, adaptive execution so that
# joins against small dimension tables become broadcasts only after their
# real size is measured, and skew splitting for the one-folder-holds-a-third
# case.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    **STATE_CONF,
    # Intermediates written by checkpoint() are removed by Spark once nothing
    # refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tally") -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started inside keep their state on disk (``STATE_CONF``), whoever
    built the session. What the session itself sets is left as it is."""
    added = [key for key in STATE_CONF if spark.conf.get(key, None) is None]
    for key in added:
        spark.conf.set(key, STATE_CONF[key])
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


@contextmanager
def stores_for(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Streaming queries started inside split their state into stores fit for ``n_rows`` rows,
    at least one for each core and at most ``spark.sql.shuffle.partitions``.

    Every micro-batch opens and saves all stores, however little they hold. Their number is
    fixed when a query first starts; a restart keeps it."""
    key = "spark.sql.shuffle.partitions"
    most = spark.conf.get(key)
    fit = max(spark.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_STORE))
    spark.conf.set(key, str(min(int(most), fit)))
    try:
        yield
    finally:
        spark.conf.set(key, most)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system that every executor and
    the driver can reach; it is read from the session, never invented.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # In local mode the driver and every executor share one file system,
        # so a private temporary folder is as shared as a folder can be.
        root = tempfile.mkdtemp(prefix="tally-checkpoints-")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints and intermediate tables")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/tally-{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be used by the Python process."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint folder and read back.

    For an intermediate that a query reads in several branches: Spark
    reuses a shuffle between branches only when their plans are identical,
    and filters inferred per branch usually make them differ, so each
    branch would otherwise recompute it from the source. Writing it once
    also cuts the lineage, so a lost executor does not restart the work
    from the source.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Like ``materialized``, as a Parquet table, which is several times smaller than a
    checkpoint when keys repeat."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
