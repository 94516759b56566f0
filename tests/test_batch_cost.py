"""Tests that rows scanned per incremental micro-batch stay roughly constant as the tables grow tenfold."""

import pytest

from reelpick.plans.merging import consolidate
from reelpick.sources import tables
from reelpick.sources.store import Store
from reelpick.streaming import charts, ingest, live, monitoring, search_index
from tests import samples
from tests.test_streams import FileTopic

SIZES = (12_000, 120_000)
MANY = range(100, 2_600)
GUEST_USER_ID = 0

TABLE_COLUMN_EXPRS = {
    tables.RATINGS: (
        f"explode(array({GUEST_USER_ID}, {GUEST_USER_ID}, id)) uid",
        "id mid",
        "id % 10 / 2 score",
        "int(id) ts",
    ),
    tables.MOVIE_NEIGHBORS: (
        "id AS mid",
        "array(named_struct('mid', id ^ 1, 'score', 0.9D)) AS recs",
    ),
    tables.MOVIES: (
        "id AS mid",
        *(f"'Drama' AS {column}" for column in tables.MOVIE_TEXT_COLUMNS),
    ),
    tables.USER_FACTORS: ("id AS uid", "array_repeat(0.1D, 50) AS features"),
    tables.MOVIE_FACTORS: ("id AS mid", "array_repeat(0.1D, 50) AS features"),
}


@pytest.fixture(scope="module", autouse=True)
def small_pages():
    """Give even the small tables several Parquet pages per file, so page granularity doesn't bias the comparison."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("reelpick.sources.store.PAGE_ROWS", 500)
        yield


@pytest.fixture(scope="module")
def stores(spark, tmp_path_factory):
    stores_by_size = {
        size: Store(spark, tmp_path_factory.mktemp("grown")) for size in SIZES
    }
    for size, store in stores_by_size.items():
        store.replace_all(
            {
                table: spark.range(size).selectExpr(*exprs)
                for table, exprs in TABLE_COLUMN_EXPRS.items()
            }
        )
    return stores_by_size


@pytest.fixture
def assert_steady(spark, stores, tmp_path_factory, executed, monkeypatch):
    """Return a helper that asserts a job's second batch scans a similar number of rows at both table sizes.

    The helper calls `start_job(stream, store, out)` once per batch. The first batch may depend on the table size.
    """
    monkeypatch.setattr(live, "MAX_NEIGHBORS_READ_WHOLE", 0)

    def count_scanned_rows(
        size, start_job, table, make_first_batch, second_batch
    ) -> int:
        topic = FileTopic(spark, tmp_path_factory.mktemp("topic"), table)
        out = Store(spark, tmp_path_factory.mktemp("out"))
        for rows in (make_first_batch(size), second_batch):
            consolidate(out)
            topic.send_rows(samples.to_arrow_table(table, rows))
            executed.forget()
            start_job(topic.stream(), stores[size], out, drain=True).awaitTermination()
        return executed.scanned_rows()

    def check(start_job, table, make_first_batch, second_batch) -> None:
        small_count, large_count = (
            count_scanned_rows(size, start_job, table, make_first_batch, second_batch)
            for size in SIZES
        )
        assert large_count < small_count + SIZES[1] / 4

    return check


def make_rating_messages(ids, first_seq=0, prefix="") -> list[tuple]:
    return samples.make_messages([f"{prefix}{n}|{n + 1}|5|{n}" for n in ids], first_seq)


@pytest.mark.parametrize(
    ("job", "users"),
    [
        (live.recommend_live, [5, 9_000]),
        (live.recommend_live, [GUEST_USER_ID, 9_000]),
        (live.recommend_live, MANY),
        (live.track_latest_ratings, MANY),
        (charts.track_genre_charts, MANY),
        (monitoring.monitor_model_error, MANY),
    ],
)
def test_rating_stream_scan_is_bounded(assert_steady, job, users):
    assert_steady(
        job,
        tables.RATING_MESSAGES,
        lambda _: make_rating_messages([1]),
        make_rating_messages(users, 10),
    )


def test_log_ingest_scan_is_bounded(assert_steady):
    def make_log_messages(ids) -> list[tuple]:
        return make_rating_messages(ids, prefix="MOVIE_RATING_PREFIX:")

    def start_job(log_stream, _, out, drain):
        return ingest.ingest_logged_ratings(log_stream, out, drain=drain)

    assert_steady(
        start_job,
        tables.APP_LOG,
        lambda size: make_log_messages(range(size)),
        make_log_messages([*MANY, 11_000, 10**9]),
    )


def test_search_index_scan_is_bounded(assert_steady):
    tag_rows = [(1, mid, "tag", 0) for mid in MANY]
    assert_steady(
        search_index.index_new_tags, tables.USER_TAGS, lambda _: tag_rows[:1], tag_rows
    )
