"""Helpers for running a job as a query, with an input store and a temporary output store."""

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelpick.sources.scratch import new_scratch_path
from reelpick.sources.store import Store
from reelpick.sources.tables import Table
from reelpick.sources.topics import read_topic


def create_workspace(spark: SparkSession, data_dir: str) -> tuple[Store, Store]:
    """Return an input store for `data_dir` and an empty output store in scratch space."""
    return Store(spark, data_dir), Store(spark, new_scratch_path(spark))


def drain(
    job: Callable[..., StreamingQuery], data: Store, topic: Table, *args, **kwargs
) -> None:
    """Run a streaming job over the recorded `topic` in `data`, blocking until all records are processed."""
    job(
        read_topic(data.spark, data.export_path(topic), topic),
        *args,
        drain=True,
        **kwargs
    ).awaitTermination()
