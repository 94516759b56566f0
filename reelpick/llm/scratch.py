"""Intermediate tables in the shared checkpoint directory, deleted as soon as the steps that read them finish."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelpick.session import get_parallelism
from reelpick.sources.files import FileSystem
from reelpick.sources.scratch import new_scratch_path

ITEMS_PER_FILE = 10_000

WRITE_CONF = {
    # Delete a table's upstream shuffle files immediately instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small, since both the JVM and Python hold a batch of texts off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Readers load a whole row group into memory, so with large rows the writer must check its size after every row.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


class ScratchStorage:
    """Materializes intermediate tables so that they survive executor loss.

    When used as a context manager, it deletes its tables on exit. Otherwise they last for the lifetime of the
    application, which is required when a DataFrame returned to the caller still reads them.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._tables: dict[str, DataFrame | None] = {}
        self._max_files: int | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for path in self._tables:
            FileSystem(self._spark, path).remove_own(path)

    def size_for(self, num_items: int) -> None:
        """Cap the file count of subsequent `table` writes based on the number of documents or vectors."""
        self._max_files = max(
            2 * self._spark.sparkContext.defaultParallelism, num_items // ITEMS_PER_FILE
        )

    def table(self, df: DataFrame, large_rows: bool = False) -> DataFrame:
        """Write `df` to Parquet and read it back, truncating its lineage and giving all readers the same rows."""
        df = df.coalesce(self._max_files) if self._max_files else df
        with self._writing() as path:
            df.write.options(**(LARGE_ROW_OPTIONS if large_rows else {})).parquet(path)
        stored_df = self._tables[path] = self._spark.read.schema(df.schema).parquet(
            path
        )
        return stored_df

    def blocks(self, blocks: DataFrame) -> DataFrame:
        """Materialize like `table`, but bucket by `address` so that only the replies are shuffled, not the blocks."""
        target_buckets = max(
            get_parallelism(self._spark),
            3 * self._spark.sparkContext.defaultParallelism,
        )
        num_buckets = min(
            target_buckets,
            int(self._spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        table_name = f"blocks_{uuid4().hex}"
        with self._writing() as path:
            writer = blocks.write.bucketBy(num_buckets, "address").options(
                compression="none", **LARGE_ROW_OPTIONS
            )
            writer.saveAsTable(table_name, format="parquet", path=path)
        stored_df = self._tables[path] = self._spark.table(table_name)
        # Dropping an external table keeps its files, and the plan of `stored_df` retains the bucketing metadata.
        self._spark.sql(f"DROP TABLE {table_name}")
        return stored_df

    def release(self, df: DataFrame) -> None:
        """Delete a table's files early, if this instance wrote it."""
        for path, stored_df in self._tables.items():
            if stored_df is df:
                FileSystem(self._spark, path).remove_own(path)

    @contextmanager
    def _writing(self) -> Iterator[str]:
        """Yield a new scratch path with `WRITE_CONF` applied to the session, restoring the previous config on exit."""
        path = new_scratch_path(self._spark)
        conf = self._spark.conf
        previous_conf = {key: conf.get(key) for key in WRITE_CONF}
        self._tables[path] = None
        try:
            for key, value in WRITE_CONF.items():
                conf.set(key, value)
            yield path
        finally:
            for key, value in previous_conf.items():
                conf.set(key, value)
