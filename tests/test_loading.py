"""Tests for loading and merging batches of text files, and for multi-stage runs. All input files are synthetic."""

import gzip

import pytest
from reelpick.plans import merging
from reelpick.sources import tables
from reelpick.sources.store import Store
from tests.comparing import assert_same_rows, run_sql

MOVIE_LINES = [
    "1^One^^^^^^Drama|War^^A",
    "mid^title",
    "2^Too^^^^^^Drama^^B",
    "2^Two^^^^^^War|Drama^^B",
    "3^3^^^^^^Tv^^C",
]
RATING_LINES = [
    "uid,mid,score,ts",
    "7,1,4.0,100",
    "7,2,2.0,100",
    "8,2,5.0,2678400",
    "8,9,1.0,5",
]
TAG_LINES = [
    "7,1,good,100",
    "8,1,Good,100",
    "8,1,good,200",
    "8,9,lost,1",
    "7,2,a,b,100",
]


@pytest.fixture
def delivery_of(spark, tmp_path_factory):
    def write_source_files(
        movies=MOVIE_LINES, ratings=RATING_LINES, tags=TAG_LINES
    ) -> Store:
        source_dir = tmp_path_factory.mktemp("delivery")
        for name, lines in {"movies": movies, "ratings": ratings, "tags": tags}.items():
            (source_dir / f"{name}.csv").write_text("\r\n".join(lines), "utf-8")
        return Store(spark, source_dir)

    return write_source_files


def test_in_place_merge_also_deduplicates_keys_missing_from_source(
    delivery_of, store_with
):
    existing_rows = [(1, 1, 2.0, 5), (1, 1, 2.0, 5), (1, 1, 4.0, 4), (2, 1, 3.0, None)]
    existing_rows += [(1, 2, None, 9), (1, 3, float("nan"), 9)]
    source = delivery_of(ratings=["2,1,1.0,0", "3,1,5.0,1"])
    empty_store = store_with()
    in_place_store = store_with()
    expected = [(1, 1, 2.0, 5, "store"), (2, 1, 1.0, 0, "file"), (3, 1, 5.0, 1, "file")]
    assert_same_rows(
        merging.merge_ratings(source, store_with(ratings=existing_rows), empty_store),
        expected,
    )

    existing_df = store_with(ratings=existing_rows).read(tables.RATINGS_BY_USER)
    for _ in range(2):
        in_place_store.replace_all(
            dict.fromkeys(
                [tables.RATINGS_BY_USER, tables.RATINGS_BY_MOVIE], existing_df
            )
        )
        assert_same_rows(
            merging.merge_ratings(source, in_place_store, in_place_store), expected
        )
        assert_same_rows(
            in_place_store.read(tables.RATINGS_BY_MOVIE).drop("line_no"),
            [row[:4] for row in expected],
        )
