"""Spark session setup and helpers for checkpointing, caching and shared scratch storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

import tillwatch
from tillwatch.storage.folders import Folder

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Pickle the few functions that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(tillwatch)


def build_session(
    app_name: str = "tillwatch", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The master and resource sizing come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to every executor.

    On a cluster, set it with `spark.checkpoint.dir`. The setting is optional only in local mode, which
    falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can read and write"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tillwatch-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch directory under the checkpoint directory. It is deleted on application exit."""
    scratch_dir = (
        Folder(spark, get_checkpoint_dir(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    )
    scratch_dir.create(temporary=True)
    return scratch_dir.path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet and read them back, giving Spark accurate size statistics.

    A regular checkpoint retains its plan's size estimate. In an iterative self-join, that estimate is raised
    to a power on every iteration, until computing the estimate itself stalls the job.
    """
    path = f"{create_scratch_dir(rows.sparkSession, 'table')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
