"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table outlives any executor, cuts the lineage of iterative jobs, lets each consumer read only its
columns, and tells the planner how large the result really is.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillroll.runtime.files import Folder

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[str, str] = {}
_application_folders_lock = Lock()

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the checkpoint directory, creating it on first use."""
    with _application_folders_lock:
        checkpoint_dir = _get_checkpoint_dir(spark)
        if checkpoint_dir not in _application_folders:
            _application_folders[checkpoint_dir] = Folder(
                spark, checkpoint_dir
            ).subfolder_until_exit("tillroll")
        return _application_folders[checkpoint_dir]


def scratch_path(spark: SparkSession, prefix: str = "rows") -> str:
    """Return a unique path that is cleaned up with the active `scratch_scope`, or otherwise on application exit."""
    return f"{_scope_folder.get() or application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit, so they do not accumulate in long-running applications."""
    with Folder(spark, application_folder(spark)).temporary_subfolder(
        "scope"
    ) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def save(rows: DataFrame, target: str | None = None) -> DataFrame:
    """Write the rows as a new Parquet table and read them back. An existing `target` is never overwritten."""
    path = target or scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch table and read them back to avoid recomputation."""
    return save(rows)


def materialize_partitions(
    rows: DataFrame, partition_column: str, values: Iterable[str]
) -> dict[str, DataFrame]:
    """Materialize the rows in a single partitioned write and return a DataFrame for each of `values`.

    The values of `partition_column` must be plain strings that need no escaping in a partition path.
    """
    spark = rows.sparkSession
    path = scratch_path(rows.sparkSession)
    rows.write.partitionBy(partition_column).parquet(path)
    reader = spark.read.schema(rows.drop(partition_column).schema)
    entries = Folder(spark, path).names()
    return {
        value: reader.parquet(
            *(
                f"{path}/{entry}"
                for entry in entries
                if entry == f"{partition_column}={value}"
            )
        )
        for value in values
    }


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete the intermediate scratch tables it created."""
    target = scratch_path(spark)
    with scratch_scope(spark):
        return save(compute(), target)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in this context instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
