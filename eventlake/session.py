"""Spark session configuration, checkpointing and concurrent actions."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")
R = TypeVar("R")

REQUIRED_SETTINGS = {
    # Interpret dates, hours and naive timestamps as UTC.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value when a message has duplicate JSON keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike the default encoding, this has statistics that enable data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

MAX_BROADCAST_ROWS = 200_000


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results. Called by every reader in the library."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(name: str = "eventlake") -> SparkSession:
    """Get or create a session; master and resources come from ``spark-submit``."""
    return configure(SparkSession.builder.appName(name).getOrCreate())


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors (``spark.checkpoint.dir``)."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="eventlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it is within the row limit."""
    df = materialise(df)
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``df`` and unpersist it on exit. Lost partitions are recomputed.

    With lazy caching, concurrent actions would each compute the data on different executors.
    """
    spark = df.sparkSession
    # Cached plan lookup uses the config of the thread's active session. New threads have none.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    try:
        df.persist().count()
        yield df
    finally:
        df.unpersist()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions to use them.

    Large inputs are never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    return df.repartition(num_cores) if 0 < 2 * num_partitions <= num_cores else df


def balanced_task_count(spark: SparkSession, size: int, max_task_size: int) -> int:
    """Return the smallest multiple of the core count that keeps tasks within ``max_task_size``."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(1, ceil(size / (num_cores * max_task_size)))


def run_in_parallel(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one Spark action per item concurrently, in the caller's job group."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
