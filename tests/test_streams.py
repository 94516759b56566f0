import math
import random
import time
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from reelpick.operators.live_scoring import ScoringRule
from reelpick.plans.history import publish_live_neighbors, publish_recent_lists
from reelpick.plans.merging import consolidate
from reelpick.queries import live, streams
from reelpick.sources import tables, topics
from reelpick.sources.store import Store
from reelpick.streaming import charts, ingest
from reelpick.streaming.live import recommend_live, recommend_live_from_log, serve_live
from tests import brute_force, samples
from tests.comparing import as_tuples, assert_same_rows, read_rows

STREAMING_JOBS = [
    live.streaming_recommender_job,
    live.live_recs_counted_penalty,
    live.live_recs_by_content,
    live.log_to_live_recs,
    live.live_candidates,
    live.stream_recent_ratings,
    streams.log_filter_job,
    streams.parse_rating_messages,
    streams.log_rating_ingest,
    streams.stream_throughput,
    streams.stream_movie_statistics,
    streams.stream_genre_top_movies,
    streams.stream_trending_movies,
    streams.stream_search_index_tags,
    streams.stream_model_error,
    streams.approx_popular_movies,
]


class FileTopic:
    """Directory-backed test topic that stores messages as Parquet files."""

    def __init__(self, spark, topic_dir, table=tables.RATING_MESSAGES):
        self._spark = spark
        self._folder = topic_dir
        self._table = table
        self._files = 0

    def send(self, *payloads: str) -> None:
        self.send_rows(
            samples.to_arrow_table(
                self._table, samples.make_messages(list(payloads), self._files * 10**6)
            )
        )

    def send_rows(self, rows) -> None:
        self._files += 1
        pq.write_table(rows, self._folder / ".unfinished")
        (self._folder / ".unfinished").rename(self._folder / f"{self._files}.parquet")

    def stream(self):
        return topics.read_topic(self._spark, str(self._folder), self._table)


@pytest.fixture
def topic(spark, tmp_path):
    return FileTopic(spark, tmp_path)


@pytest.mark.parametrize("query", STREAMING_JOBS)
def test_result_is_independent_of_batching_arrival_order_and_restarts(
    spark, odd_dir, tmp_path, monkeypatch, query
):
    original_write = Store._write

    def inject_failure(*_):
        raise InterruptedError

    def fail_before_last_table(self, table, *args):
        return (
            inject_failure
            if table in (tables.LIVE_RECS, tables.REJECTED_MESSAGES)
            else original_write
        )(self, table, *args)

    @contextmanager
    def fail_after_batch():
        yield
        inject_failure()

    def drain_with_restarts(job, source_store, table, *args, **kwargs):
        """Interrupt the first batch during or after its writes and replay it, then compact before the last batch."""
        rows = pq.read_table(source_store.export_path(table))
        topic = FileTopic(spark, tmp_path, table)
        out = args[-1]
        arrival_order = random.Random(0).sample(range(len(rows)), len(rows))

        def send_and_drain(batch_index: int) -> None:
            topic.send_rows(rows.take(arrival_order[batch_index::3]))
            job(topic.stream(), *args, drain=True, **kwargs).awaitTermination()

        if job is ingest.filter_log:
            # This job has no batch callback to patch, so delete its commit to simulate a failure after the write.
            send_and_drain(0)
            for filename in ("0", ".0.crc"):
                Path(out.root, "_checkpoints/filter_log/commits", filename).unlink()
        else:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                patch.setattr(Store, "_write", fail_before_last_table)
                patch.setattr(
                    "reelpick.streaming.runner.scratch_scope", fail_after_batch
                )
                send_and_drain(0)
        send_and_drain(1)
        consolidate(out)
        send_and_drain(2)

    single_batch_df = query(spark, odd_dir)
    monkeypatch.setattr(f"{query.__module__}.drain", drain_with_restarts)
    monkeypatch.setattr("reelpick.streaming.live.MAX_NEIGHBORS_READ_WHOLE", 0)
    assert_same_rows(query(spark, odd_dir), single_batch_df)


def test_log_to_live_recs_end_to_end(on_all_data):
    for data_dir, result in on_all_data(live.log_to_live_recs).items():
        events = brute_force.parse_events(
            brute_force.extract_forwarded_messages(read_rows(data_dir, "app_log"))
        )
        similarities = brute_force.build_similarity_lookup(
            read_rows(data_dir, "movie_neighbors")
        )
        assert_same_rows(
            result,
            brute_force.compute_live_entries(
                events, similarities, read_rows(data_dir, "ratings")
            ),
        )


@pytest.mark.parametrize(("penalty", "divisor"), [("positional", 3), ("count", 2)])
def test_positional_and_count_penalties(store_with, out, topic, penalty, divisor):
    store = store_with(
        ratings=[], movie_neighbors=[(1, [(9, 0.1)]), (9, [(1, 0.8), (2, 0.6)])]
    )
    topic.send("7|1|1|0", "7|1|5|0", "7|2|1|0", "7|1|3|0", "7|1|5|0")
    recommend_live(
        topic.stream(), store, out, rule=ScoringRule(penalty=penalty), drain=True
    ).awaitTermination()
    assert_same_rows(
        out.read(tables.LIVE_RECS),
        [(7, 12, [(9, 0.8 * 3.5 + math.log10(2 / divisor), 2, 2)])],
    )


def test_running_recommender_reloads_similarity_table_and_keeps_recent_ratings(
    store_with, out, topic
):
    old_store = store_with(
        ratings=[(7, 3, None, None)],
        movie_neighbors=[(1, [(2, 0.9), (3, 1.0)]), (2, [(1, 0.9)])],
    )
    new_store = store_with(movie_neighbors=[(4, [(5, 0.7)]), (5, [(1, 0.8)])])

    def send_and_read_recs(*payloads: str) -> list[tuple]:
        initial_batch_count = len(get_completed_batches())
        deadline = time.monotonic() + 120
        topic.send(*payloads)
        while len(get_completed_batches()) == initial_batch_count:
            assert not query.awaitTermination(0.1) and time.monotonic() < deadline
        return as_tuples(
            out.read(tables.LIVE_RECS).select("uid", "recs.mid", "recs.score")
        )

    def get_completed_batches() -> list:
        return [progress for progress in query.recentProgress if progress.numInputRows]

    query = recommend_live(topic.stream(), old_store, out)
    try:
        old_store.replace(
            tables.MOVIE_NEIGHBORS, new_store.read(tables.MOVIE_NEIGHBORS)
        )
        assert_same_rows(
            send_and_read_recs("7|1|5|0", "8|1|2|0", "no rating"),
            [(7, [2], [4.5]), (8, [2], [1.8])],
        )
        publish_live_neighbors(new_store, out)
        assert_same_rows(
            send_and_read_recs("7|4|1|0", "8|1|2|0"), [(7, [5], [4.0]), (8, [], [])]
        )
        assert [progress.numInputRows for progress in get_completed_batches()] == [3, 2]
    finally:
        query.stop()
    assert as_tuples(out.read(tables.REJECTED_LIVE_MESSAGES)) == [
        (6, "no rating", "fields")
    ]


def test_log_filter_output_is_readable_by_rating_topic_jobs(spark, odd_dir, out):
    log_df = topics.read_topic(spark, f"{odd_dir}/app_log.parquet", tables.APP_LOG)
    topic_path = f"{out.root}/topic"
    ingest.filter_log(log_df, topic_path, out, drain=True).awaitTermination()
    messages_df = topics.read_topic(spark, topic_path, tables.RATING_MESSAGES)
    ingest.parse_rating_topic(messages_df, out, drain=True).awaitTermination()
    forwarded_messages = brute_force.extract_forwarded_messages(
        read_rows(odd_dir, "app_log")
    )
    assert_same_rows(
        out.read(tables.RATING_EVENTS), brute_force.parse_events(forwarded_messages)
    )
    invalid_messages = [
        (seq, text) for seq, text in forwarded_messages if not brute_force.rating(text)
    ]
    assert_same_rows(
        out.read(tables.REJECTED_MESSAGES).drop("reason"), invalid_messages
    )


def test_finds_most_rated_movies_when_cardinality_exceeds_sketch_capacity(out, topic):
    counts = Counter(
        {
            **dict.fromkeys(range(100, 60_100), 1),
            1: 38_000,
            2: 701,
            3: 500,
            4: 399,
            5: 400,
        }
    )
    mids = list(counts.elements())
    random.Random(0).shuffle(mids)
    for batch in (sorted(mids[:50_000]), mids[50_000:]):
        topic.send(*(f"7|{mid}|4|0" for mid in batch))
        charts.track_most_rated(topic.stream(), out, drain=True).awaitTermination()
    actual = as_tuples(out.read(tables.MOST_RATED_LIVE))
    assert {mid for mid, *_ in actual} - {5} == {1, 2, 3}
    assert all(
        total == 100_000 and abs(count - counts[mid]) <= 100
        for mid, count, total in actual
    )


def test_recent_ratings_are_published_in_key_value_format(store_with, out):
    recent_lists_df = publish_recent_lists(
        store_with(ratings=[(7, 1, 4.0, 5), (7, 2**33, 0.5, 6), (7, 3, 1.0, None)]), out
    )
    assert as_tuples(recent_lists_df.select("key", "items")) == [
        ("uid:7", ("8589934592:0.5", "1:4.0"))
    ]


def test_converts_kafka_records_to_and_from_messages(spark):
    timestamp = datetime(2025, 2, 1, 12, tzinfo=UTC)
    rows = [(1, 5, timestamp, b"a"), (0, 6, timestamp, b"b"), (1, 6, timestamp, None)]
    records_df = spark.createDataFrame(
        rows, "partition int, offset long, timestamp timestamp, value binary"
    )
    messages_df = topics.from_kafka_records(records_df, tables.RATING_MESSAGES)
    seqs, timestamps, payloads = zip(*as_tuples(messages_df))
    assert (
        seqs[0] < seqs[1] < seqs[2]
        and set(timestamps) == {timestamp.replace(tzinfo=None)}
        and payloads == ("a", "b", None)
    )
    output_df = topics.to_kafka_records(
        messages_df.selectExpr("*", "'k' AS msg_key"), 1
    )
    assert output_df.first().asDict() == {"key": "k", "value": "a", "partition": 0}
    with pytest.raises(ValueError, match="expected kafka://"):
        topics.read_topic(
            spark, "kafka://servers-without-topic", tables.RATING_MESSAGES
        )


def test_forwarded_messages_keep_key_and_are_partitioned_by_user(spark):
    payload_expr = "concat(id % 100, repeat(' ', id % 3), '|', id) AS payload"
    messages_df = spark.range(600).selectExpr("'k' AS msg_key", payload_expr)
    records = as_tuples(topics.to_kafka_records(messages_df, 8))
    assert {key for key, _, _ in records} == {"k"} and {
        partition for _, _, partition in records
    } == set(range(8))
    assert (
        len({(int(value.split("|")[0]), partition) for _, value, partition in records})
        == 100
    )
    with pytest.raises(ValueError, match="number of partitions"):
        topics.build_topic_writer(messages_df, "kafka://broker/ratings")


def test_options_are_passed_to_kafka_reader_and_writer(spark, topic, monkeypatch):
    # These are dummy credentials.
    options = {"startingOffsets": "earliest", "kafka.sasl.jaas.config": 'user="me";'}
    captured_options = []
    messages_df = topic.stream().selectExpr("*", "'k' AS msg_key")
    records_df = spark.createDataFrame(
        [], "partition int, offset long, timestamp timestamp, value binary"
    )
    monkeypatch.setattr(DataStreamReader, "load", lambda _: records_df)
    for builder in (DataStreamReader, DataStreamWriter):
        monkeypatch.setattr(
            builder,
            "options",
            lambda self, **kwargs: captured_options.append(kwargs) or self,
        )
    topics.read_topic(spark, "kafka://broker/ratings", tables.RATING_MESSAGES, options)
    topics.build_topic_writer(messages_df, "kafka://broker/ratings", 4, options)
    assert captured_options == [
        {"kafka.bootstrap.servers": "broker", "subscribe": "ratings", **options},
        options,
    ]


def test_job_rejects_checkpoint_from_another_job(store_with, out, topic):
    store = store_with(ratings=[], movie_neighbors=[], movies=[], genre_names=[])
    conflicting_jobs = [
        (recommend_live, recommend_live_from_log),
        (charts.track_movie_statistics, charts.track_genre_charts),
    ]
    for first_job, second_job in conflicting_jobs:
        first_job(topic.stream(), store, out, drain=True).awaitTermination()
        with pytest.raises(ValueError, match=f"checkpoint of {first_job.__name__};"):
            second_job(topic.stream(), store, out, drain=True)


def test_batch_emits_only_its_own_recs_and_retries_failed_delivery(
    spark, store_with, out, topic, tmp_path
):
    store = store_with(ratings=[], movie_neighbors=[(1, [(2, 0.9)]), (2, [(1, 0.8)])])
    sink_dir = Path(out.root, "sink")

    def serve(path: Path) -> None:
        source_options = {"path": str(tmp_path), "maxFilesPerTrigger": "1"}
        sink_options = {"compression": "gzip"}
        io_args = "parquet", source_options, "json", sink_options | {"path": str(path)}
        serve_live(store, out, *io_args, drain=True).awaitTermination()

    topic.send("7|1|5|0", "8|1|2|0", "9|broken")
    with pytest.raises(StreamingQueryException):
        serve(tmp_path / "1.parquet" / "not-a-folder")
    topic.send("7|3|5|0")
    serve(sink_dir)
    served_df = spark.read.schema(tables.SERVED_LISTS.columns).json(
        str(sink_dir / "*.json.gz")
    )
    assert_same_rows(
        served_df, [(7, 0, [(2, 4.0)]), (8, 3, [(2, 1.6)]), (7, 10**6, [])]
    )
    assert_same_rows(
        live.get_latest_served_entries(served_df),
        [(7, 0, None, None, 10**6), (8, 1, 2, 1.6, 3)],
    )


def test_genre_chart_promotes_movie_without_new_ratings_when_another_mean_drops(
    store_with, out, topic
):
    movies = [samples.movie(mid) for mid in (1, 2, 3, 4)]
    ratings = [(7, mid, 6.0 - mid, 0) for mid in (1, 2, 3, 4)]
    store = store_with(movies=movies, ratings=ratings, genre_names=[("Drama",)])
    for message, expected_mids in [
        ("7|4|5|0", (1, 2)),
        ("7|1|1|0", (2, 4)),
        ("7|3|5|0", (2, 3)),
    ]:
        topic.send(message)
        charts.track_genre_charts(
            topic.stream(), store, out, length=2, drain=True
        ).awaitTermination()
        assert as_tuples(out.read(tables.LIVE_GENRE_CHARTS).select("recs.mid")) == [
            (expected_mids,)
        ]
