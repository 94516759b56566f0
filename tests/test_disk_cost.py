"""Disk usage tests for output compression and shuffle file cleanup."""

from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelpick.plans import history
from reelpick.sources import tables
from reelpick.sources.store import Store


@pytest.fixture
def kept_bytes(spark) -> Callable[[], int]:
    """Return a function that sums the sizes of shuffle files created during the test and still on disk."""
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    return lambda: sum(
        path.stat().st_size
        for path in list_shuffle_files() - initial_files
        if path.exists()
    )


def test_near_duplicate_neighbor_lists_compress_well(spark, out):
    n_movies, list_length = 120, 30_000
    recs_expr = f"transform(sequence(0, {list_length}), n -> named_struct('mid', xxhash64(n), 'score', 1D))"
    neighbors_df = spark.range(0, n_movies, 1, 1).selectExpr(
        "id AS mid", f"filter({recs_expr}, (_, n) -> n != id) AS recs"
    )
    stored_df = out.replace(tables.CONTENT_NEIGHBORS, neighbors_df)
    digests = [
        sorted(df.selectExpr("mid", "xxhash64(recs)").collect())
        for df in (stored_df, neighbors_df)
    ]
    assert digests[0] == digests[1]
    [part_file] = Path(out.root).rglob("part-*.parquet")
    assert part_file.stat().st_size < n_movies * list_length / 4
    assert pq.read_metadata(part_file).num_row_groups > 1


def test_replay_cleans_up_intermediate_shuffle_files(
    spark, odd_dir, out, executed, kept_bytes
):
    assert not history.replay_live_recs(Store(spark, odd_dir), out).isEmpty()
    assert kept_bytes() < executed.shuffled_bytes() / 10
