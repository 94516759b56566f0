"""Intermediate tables stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from reelpick.sources.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_application_folders_lock = Lock()
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch directory, which is deleted when the application exits."""
    root = get_checkpoint_dir(spark)
    app_key = (root, spark.sparkContext.applicationId)
    with _application_folders_lock:
        if app_key not in _application_folders:
            scratch_dir = f"{root}/reelpick-{uuid4().hex}"
            FileSystem(spark, root).create_temporary_folder(scratch_dir)
            _application_folders[app_key] = scratch_dir
    return f"{_application_folders[app_key]}/{uuid4().hex}"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from `spark.checkpoint.dir` or the SparkContext.

    Falls back to the system temp directory in local mode only.
    """
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise ValueError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to scratch space and read it back with `spark`, which defaults to the DataFrame's session.

    This truncates the lineage, gives downstream readers a stable snapshot, and provides the planner with accurate
    size statistics for choosing between a broadcast and a shuffle.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark)
    if scope := _scope.get():
        scope.callback(lambda: FileSystem(spark, path).remove_own(path))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size. The broadcast is destroyed when the active `scratch_scope`, if any, exits."""
    broadcast_var = spark.sparkContext.broadcast(value)
    if scope := _scope.get():
        scope.callback(broadcast_var.destroy)
    return broadcast_var


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the materialized tables and broadcasts created in a `with` block or decorated job when it exits.

    They must not be read after the scope exits, so a decorated job must return only data it has written to a store.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield
