"""Spark session defaults, the shared working directory and concurrent execution of Spark actions."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import StorageDirectory

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 6

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_APP_SCRATCH_DIR_NAME = f"scratch-{uuid.uuid4().hex}"
_SCOPED_SCRATCH_DIR: ContextVar[str | None] = ContextVar("block_scratch", default=None)

_DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams and reports reuse more plans than the default codegen cache holds, and sessions may share compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Any session with adaptive query execution also works."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**_DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def local_session(
    cores: int | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session, tuned for the many short tasks that small datasets produce."""
    cores = cores or os.cpu_count()
    local_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": str(cores),
        # Keep pages small: every sort and aggregation zeroes a full memory page before processing its first row.
        "spark.buffer.pageSize": "2m",
        # AQE regenerates the plan description after every stage, even if it is never displayed.
        "spark.sql.ui.explainMode": "simple",
    }
    return build_session(f"local[{cores}]", {**local_conf, **(conf or {})})


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same SparkContext and configuration, but without the temp views and functions."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def fixed_split_session(spark: SparkSession) -> SparkSession:
    """Create a session with the current configuration whose input splits are the same on every scan of a DataFrame.

    Spark derives split sizes from the configuration of the session that opened the files and the current core count.
    """
    session = spark.newSession()
    parallelism = (
        spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
        or spark.sparkContext.defaultParallelism
    )
    for key, value in {
        _MIN_PARTITIONS_KEY: str(parallelism),
        **spark.conf.getAll,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillhouse-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def _get_scratch_dir(spark: SparkSession) -> str:
    """Return the active ``scratch_space`` directory, falling back to the application's scratch directory.

    The PID is appended because forked processes inherit the base name but must not share the directory.
    """
    dir_name = f"{_APP_SCRATCH_DIR_NAME}-{os.getpid()}"
    return _SCOPED_SCRATCH_DIR.get() or StorageDirectory(
        spark, get_shared_dir(spark)
    ).make_until_exit(dir_name)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in this context on exit, so they don't accumulate in long-running streams."""
    with StorageDirectory(spark, get_shared_dir(spark)).scratch() as path:
        token = _SCOPED_SCRATCH_DIR.set(path)
        try:
            yield
        finally:
            _SCOPED_SCRATCH_DIR.reset(token)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query in this context, so files don't accumulate in iterative jobs."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def materialize(
    df: DataFrame, reader: SparkSession | None = None, folders_by: str | None = None
) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back with ``reader``, or with its own session.

    Unlike a cache, the table survives executor loss. Downstream steps benefit from column pruning, partition
    pruning on ``folders_by`` and join planning based on the table's actual size. The table is deleted when the
    application exits.
    """
    spark = reader or df.sparkSession
    path = f"{_get_scratch_dir(spark)}/{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=folders_by)
    return spark.read.schema(df.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames in parallel."""
    return run_in_parallel(dfs[0].sparkSession, materialize, dfs)


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike ``materialize``, this preserves partitioning and row order within partitions."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on every item as concurrent Spark jobs, so one job's straggler tasks overlap with the next job.

    The first exception cancels pending items and is re-raised once the running ones have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        wait(futures, return_when=FIRST_EXCEPTION)
        pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]
