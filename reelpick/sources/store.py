"""A directory of Parquet tables that supports overwrites, appends and upserts with concurrent readers.

Plain Parquet has no atomic overwrite or upsert, so every write adds a commit directory (see `commits`) and reads
resolve each key to its latest commit. An interrupted job leaves the table unchanged, and a job may write to the
table it reads. Each table supports one writer at a time, and `rewrite` may run concurrently with that writer.

A table with no commits is read from the plain Parquet export `<root>/<name>.parquet`.
"""

from collections.abc import Callable, Mapping
from copy import copy
from functools import partial
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, element_at, lit, rank, split

from reelpick.session import run_concurrently
from reelpick.sources.commits import (
    MARKER_FOLDER,
    Commit,
    get_active_commits,
    get_commits_since_overwrite,
    parse_write_number,
)
from reelpick.sources.files import FileSystem
from reelpick.sources.tables import Table

RowFilter = Callable[[DataFrame], DataFrame]

# Prefix of micro-batch labels, which become obsolete once the next batch is committed.
BATCH_LABEL = "batch-"

# Keep both small: reading long arrays holds a row group in memory, and a lookup in a sorted table reads a full page.
ROW_GROUP_BYTES = 16 << 20
PAGE_ROWS = 4_000

# Zstandard's window is large enough to match the previous row's list, provided the ids are byte-aligned rather than
# dictionary-encoded and bit-packed. Row group size then no longer reflects reader memory, so cap the row count too.
REPEATED_LIST_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary#recs.list.element.mid": False,
    "parquet.block.row.count.limit": 100,
}


def all_rows(rows: DataFrame) -> DataFrame:
    return rows


class Store:
    """Reads and writes the tables under `root`, on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)
        self._label = ""
        self._hidden_labels: set[str] = set()
        self._oldest_scans: dict[Table, tuple[Commit, DataFrame]] = {}

    def once(self, label: str) -> "Store":
        """Return an idempotent view of this store that skips writes to tables already committed under `label`.

        With one label per delivery or micro-batch, a rerun completes the missing writes without repeating the others.
        Overwriting a table discards its earlier commits, so their labels can be applied again.
        """
        labelled_store = copy(self)
        labelled_store._label = quote(label, safe="")
        return labelled_store

    def without(self, labels: set[str]) -> "Store":
        """Return a view of this store that excludes commits with any of the given `labels`."""
        view = copy(self)
        view._hidden_labels = labels
        return view

    def labels(self, table: Table) -> set[str]:
        return {commit.label for commit in self._commits(table)}

    def has(self, table: Table) -> bool:
        """Return whether the table exists, either as commits or as an export."""
        return self.was_written(table) or self._files.exists(self.export_path(table))

    def was_written(self, table: Table) -> bool:
        return bool(self._commits(table))

    def was_applied(self, table: Table) -> bool:
        """Return whether the table already has a commit with this store's label."""
        return self._applied(self._commits(table)) is not None

    def origin(self, table: Table) -> str:
        """Return the label of the table's latest overwrite, or an empty string if there is none."""
        return next(
            (
                commit.label
                for commit in get_commits_since_overwrite(self._commits(table))
                if not commit.first
            ),
            "",
        )

    def export_path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"

    def read(self, table: Table, key_filter: RowFilter = all_rows) -> DataFrame:
        """Read a snapshot of the table, isolated from later writes. `key_filter` runs before upserts are merged."""
        if active_commits := get_active_commits(self._commits(table)):
            return self._merge(table, active_commits, key_filter)
        return key_filter(
            self.spark.read.schema(table.columns).parquet(self.export_path(table))
        )

    def read_or_empty(
        self, table: Table, key_filter: RowFilter = all_rows
    ) -> DataFrame:
        if self.has(table):
            return self.read(table, key_filter)
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in table.schema
        ]
        return self.spark.range(0).select(null_columns).limit(0)

    def read_as_stream(self, table: Table) -> DataFrame:
        """Read a single-commit table as a stream that emits all rows in its first micro-batch."""
        [commit] = get_active_commits(self._commits(table))
        return self.spark.readStream.schema(table.columns).parquet(
            self._path(table, commit.folder)
        )

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows`. Like the other write methods, this returns the committed rows."""
        return self._commit(table, rows, whole=True)

    def replace_all(self, rows_by_table: Mapping[Table, DataFrame]) -> list[DataFrame]:
        """Overwrite several tables concurrently."""
        return run_concurrently(
            self.spark,
            *(
                partial(self.replace, table, rows)
                for table, rows in rows_by_table.items()
            ),
        )

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append `rows` to a table that has no key."""
        if table.key:
            raise ValueError(f"{table.name} has a key, so it takes upserts")
        return self._commit(table, rows, whole=False)

    def upsert(self, table: Table, rows: DataFrame) -> DataFrame:
        """Upsert `rows` by the table's key, without rewriting existing data."""
        if not table.key:
            raise ValueError(f"{table.name} has no key to upsert by")
        return self._commit(table, rows, whole=False)

    def rewrite(self, table: Table) -> None:
        """Compact the table into one sorted commit, so that reads no longer have to merge multiple commits."""
        if len(active_commits := get_active_commits(self._commits(table))) > 1:
            self._write(
                table,
                _apply_sort_order(table, self._merge(table, active_commits, all_rows)),
                1,
                active_commits[-1].last,
                label="",
            )

    def obsolete_paths(self, table: Table) -> list[str]:
        """List paths no new reader needs: old versions, compacted commits, failed writes and stale batch markers."""
        if not (active_commits := get_active_commits(commits := self._commits(table))):
            return []
        past_write_numbers = range(active_commits[-1].last)
        inactive_commits = set(commits) - set(active_commits)
        inactive_folders = set(self._files.names_in(self._path(table, ""))) - {
            commit.folder for commit in active_commits
        }
        names = [
            name
            for name in inactive_folders
            if parse_write_number(name) in past_write_numbers
        ]
        names += [
            commit.marker
            for commit in inactive_commits
            if commit.last in past_write_numbers
            and commit.label.startswith(BATCH_LABEL)
        ]
        return sorted(self._path(table, name) for name in names)

    def _commit(self, table: Table, rows: DataFrame, whole: bool) -> DataFrame:
        commits = self._commits(table)
        if applied_commit := self._applied(commits):
            return self._scan(table, [applied_commit])
        if not whole and not commits and self._files.exists(self.export_path(table)):
            # The export is ignored once the table has a commit, so import it as the initial commit.
            commits = [
                self._write(
                    table, _apply_sort_order(table, self.read(table)), 0, 1, label=""
                )
            ]
        rows = _conform_to_schema(table, rows)
        if whole:
            rows = _apply_sort_order(table, rows)
        elif table.order:
            rows = rows.sortWithinPartitions(*table.order)
        write_number = max((commit.last for commit in commits), default=0) + 1
        return self._scan(
            table,
            [
                self._write(
                    table, rows, 0 if whole else write_number, write_number, self._label
                )
            ],
        )

    def _write(
        self, table: Table, rows: DataFrame, first: int, last: int, label: str
    ) -> Commit:
        commit = Commit(first, last, uuid4().hex[:12], label)
        writer = rows.write.option("parquet.block.size", ROW_GROUP_BYTES)
        if table.order:
            writer.option(f"parquet.bloom.filter.enabled#{table.order[0]}", True)
            writer.option("parquet.bloom.filter.adaptive.enabled", True)
            writer.option("parquet.page.row.count.limit", PAGE_ROWS)
        if table.repeats_lists:
            writer.options(**REPEATED_LIST_OPTIONS)
        writer.parquet(self._path(table, commit.folder))
        self._files.create_empty(self._path(table, commit.marker))
        return commit

    def _merge(
        self, table: Table, commits: list[Commit], key_filter: RowFilter
    ) -> DataFrame:
        """Merge commits on read. The much larger base is only filtered, and not shuffled while the deltas are small."""
        base_df = key_filter(self._scan_oldest(table, commits[0]))
        if len(commits) == 1:
            return base_df
        deltas = self._scan(table, commits[1:])
        if not table.key:
            return base_df.unionByName(key_filter(deltas))
        upserts = key_filter(
            deltas.withColumn(
                "commit", element_at(split("_metadata.file_path", "/"), -2)
            )
        )
        commit_rank = rank().over(
            Window.partitionBy(*table.key).orderBy(desc("commit"))
        )
        latest_upserts = (
            upserts.withColumn("age", commit_rank)
            .filter("age = 1")
            .drop("age", "commit")
        )
        return latest_upserts.unionByName(
            base_df.join(upserts, list(table.key), "left_anti")
        )

    def _scan_oldest(self, table: Table, commit: Commit) -> DataFrame:
        """Memoize the scan of the immutable base commit, so a stream lists its files once rather than every batch."""
        if table not in self._oldest_scans or self._oldest_scans[table][0] != commit:
            self._oldest_scans[table] = commit, self._scan(table, [commit])
        return self._oldest_scans[table][1]

    def _scan(self, table: Table, commits: list[Commit]) -> DataFrame:
        return self.spark.read.schema(table.columns).parquet(
            *(self._path(table, commit.folder) for commit in commits)
        )

    def _commits(self, table: Table) -> list[Commit]:
        commits = map(
            Commit.from_marker, self._files.names_in(self._path(table, MARKER_FOLDER))
        )
        return [commit for commit in commits if commit.label not in self._hidden_labels]

    def _applied(self, commits: list[Commit]) -> Commit | None:
        matching_commits = (
            commit
            for commit in get_commits_since_overwrite(commits)
            if commit.label == self._label
        )
        return next(matching_commits, None) if self._label else None

    def _path(self, table: Table, relative_path: str) -> str:
        return f"{self.root}/{table.name}/{relative_path}"


def _apply_sort_order(table: Table, rows: DataFrame) -> DataFrame:
    return rows.orderBy(*table.order) if table.order else rows


def _conform_to_schema(table: Table, rows: DataFrame) -> DataFrame:
    rows = rows.select(table.schema.names)
    actual_schema = rows.schema.simpleString()
    expected_schema = table.schema.simpleString()
    if actual_schema != expected_schema:
        raise TypeError(
            f"{table.name} is declared as {expected_schema}, but was given {actual_schema}"
        )
    return rows
