"""Rating ingestion from the application log and the rating topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from reelpick.operators import records
from reelpick.session import run_concurrently
from reelpick.sources import tables
from reelpick.sources.lookups import build_key_filter
from reelpick.sources.store import Store
from reelpick.sources.topics import Options, build_topic_writer
from reelpick.streaming.runner import start_batches, start_writer

# The key of every message that the log filter forwards.
FORWARDED_KEY = "logProcessor"


def filter_log(
    log: DataFrame,
    topic: str,
    out: Store,
    *,
    partitions: int | None = None,
    sink_options: Options | None = None,
    drain: bool = False,
) -> StreamingQuery:
    """Forward rating records from the application log to the rating topic. `out` only holds the checkpoint.

    For a Kafka topic, set `partitions` to its partition count so that users can be distributed across partitions.
    """
    messages = records.extract_forwarded_messages(log).withColumn(
        "msg_key", lit(FORWARDED_KEY)
    )
    return start_writer(
        "filter_log",
        build_topic_writer(messages, topic, partitions, sink_options),
        out,
        drain,
    )


def parse_rating_topic(
    messages: DataFrame, out: Store, *, drain: bool = False
) -> StreamingQuery:
    """Append valid rating messages to a table of typed events, and quarantine invalid ones."""

    def process_batch(parsed_df: DataFrame, sink: Store) -> None:
        run_concurrently(
            out.spark,
            lambda: sink.append(
                tables.RATING_EVENTS, records.filter_valid_records(parsed_df)
            ),
            lambda: sink.append(
                tables.REJECTED_MESSAGES, records.filter_rejected_records(parsed_df)
            ),
        )

    return start_batches(
        "parse_rating_topic",
        records.parse_messages(messages),
        process_batch,
        out,
        drain,
    )


def ingest_logged_ratings(
    log: DataFrame, out: Store, *, drain: bool = False
) -> StreamingQuery:
    """Ingest deduplicated ratings from the application log, and quarantine marked records that fail to parse.

    Duplicates can arrive arbitrarily late, so no watermark could safely expire the deduplication state. Batches are
    deduplicated against the target table instead: it is sorted by `ts`, so each reads only the time ranges it touches.
    """
    dedup_keys = list(tables.LOGGED_RATINGS.key)

    def upsert_new_ratings(parsed_df: DataFrame, sink: Store) -> None:
        events = records.filter_valid_records(parsed_df)
        deduplicated_df = events.groupBy(*dedup_keys).agg(F.min("seq").alias("seq"))
        existing_df = sink.read_or_empty(
            tables.LOGGED_RATINGS, build_key_filter(events, "ts")
        ).withColumnRenamed("seq", "known_seq")
        upserts = deduplicated_df.join(existing_df, dedup_keys, "left").filter(
            "known_seq IS NULL OR seq < known_seq"
        )
        sink.upsert(tables.LOGGED_RATINGS, upserts)

    def process_batch(parsed_df: DataFrame, sink: Store) -> None:
        run_concurrently(
            out.spark,
            lambda: upsert_new_ratings(parsed_df, sink),
            lambda: sink.append(
                tables.REJECTED_LOG_RECORDS, records.filter_rejected_records(parsed_df)
            ),
        )

    parsed_df = records.parse_messages(records.extract_marked_messages(log))
    return start_batches("ingest_logged_ratings", parsed_df, process_batch, out, drain)
