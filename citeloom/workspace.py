"""Intermediate storage and session utilities for jobs that share a Spark application.

Data that must survive executor loss is written to the directory configured in ``spark.checkpoint.dir``.
"""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from citeloom.sources import paths

T = TypeVar("T")

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
MAX_CONCURRENT_ACTIONS = 8
SCRATCH_TABLE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}


@functools.cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="citeloom-")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. If unset, only local mode falls back to a temporary directory."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_DIR_CONF_KEY} to a folder that every executor can read and write"
        )
    return _get_local_temp_dir()


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/citeloom/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, prefix: str, session: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back, using ``session`` if given.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics. The table
    is deleted when the application exits. Use :class:`Scratch` for tables needed only during a job.
    """
    path = new_run_dir(df.sparkSession, prefix)
    df.write.parquet(path)
    file_system, hadoop_path = paths.resolve_path(df.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    return (session or df.sparkSession).read.schema(df.schema).parquet(path)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings within a ``with`` block and restore the original values on exit."""
    original = {key: spark.conf.get(key) for key in settings}
    changed_keys = [key for key, value in settings.items() if original[key] != value]
    for key in changed_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in changed_keys:
            spark.conf.set(key, original[key])


class Scratch:
    """A temporary directory for one job's intermediate tables, deleted when the ``with`` block exits.

    Each step's shuffle files are cleaned up once its table is written, so peak shuffle disk usage is that of the
    largest step rather than the sum of all steps.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._purpose = prefix
        self._folder = new_run_dir(spark, prefix)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        file_system, hadoop_path = paths.resolve_path(self._spark, self._folder)
        file_system.delete(hadoop_path, True)

    def new_path(self) -> str:
        """Return a unique scratch path that is deleted when the block exits."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def store(self, df: DataFrame, session: SparkSession | None = None) -> DataFrame:
        """Materialize ``df`` for the duration of the block and read it back, using ``session`` if given."""
        path = self.new_path()
        with session_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
            df.write.options(**SCRATCH_TABLE_OPTIONS).parquet(path)
        return (session or df.sparkSession).read.schema(df.schema).parquet(path)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize the job's result so that it remains available after the block exits."""
        with session_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
            return materialize(df, self._purpose)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Lost partitions are recomputed from the lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with the caller's configuration plus ``settings``, leaving the caller's session unchanged."""
    session = spark.newSession()
    defaults = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        # Skip application settings, which cannot be set at runtime, but copy file system settings, which can.
        if defaults.get(key) != value and (
            spark.conf.isModifiable(key) or not key.startswith("spark.")
        ):
            session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
