"""Monitoring of the rating topic's health and the saved model's error on live ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, pmod, when
from pyspark.sql.streaming import StreamingQuery

from reelpick.functions.dates import epoch_seconds, year_month_day
from reelpick.operators.factors import FactorModel, error_aggregates, rmse
from reelpick.operators.ratings import aggregate_rating_pairs
from reelpick.operators.records import parse_messages, rating_events
from reelpick.plans.models import load_model
from reelpick.sources import tables
from reelpick.sources.lookups import build_key_filter
from reelpick.sources.store import Store
from reelpick.streaming.runner import start_batches


def monitor_throughput(
    messages: DataFrame, out: Store, *, slot_seconds: int = 2, drain: bool = False
) -> StreamingQuery:
    """Track total and valid message counts and the maximum delay per tumbling window of arrival time."""
    arrival_ts = epoch_seconds(col("received_at"))
    is_valid = isnull("reason")
    grouped_by_slot = parse_messages(messages).groupBy(
        (arrival_ts - pmod(arrival_ts, lit(slot_seconds))).alias("slot")
    )
    metrics = grouped_by_slot.agg(
        count("*").alias("n_messages"),
        count_if(is_valid).alias("n_valid"),
        F.max(when(is_valid, arrival_ts - col("ts"))).alias("max_delay"),
    )

    def process_batch(updates: DataFrame, sink: Store) -> None:
        sink.upsert(tables.THROUGHPUT, updates)

    return start_batches(
        "monitor_throughput", metrics, process_batch, out, drain, mode="update"
    )


def monitor_model_error(
    messages: DataFrame, model: Store, out: Store, *, drain: bool = False
) -> StreamingQuery:
    """Track daily prediction error on live ratings to show when to retrain. The model is loaded once at startup."""
    saved_model = load_model(model)
    events = rating_events(messages).withColumn("day", year_month_day(col("ts")))

    def process_batch(batch_df: DataFrame, sink: Store) -> None:
        batch_model = FactorModel(
            build_key_filter(batch_df, "uid")(saved_model.users),
            build_key_filter(batch_df, "mid")(saved_model.movies),
        )
        batch_metrics = (
            batch_model.predict(aggregate_rating_pairs(batch_df, "day"))
            .groupBy("day")
            .agg(*error_aggregates())
        )
        previous_metrics = sink.read_or_empty(
            tables.DAILY_MODEL_ERROR, build_key_filter(batch_df, "day")
        ).drop("rmse")
        sums = [
            F.sum(column).alias(column) for column in batch_metrics.drop("day").columns
        ]
        sink.upsert(
            tables.DAILY_MODEL_ERROR,
            previous_metrics.unionByName(batch_metrics)
            .groupBy("day")
            .agg(*sums)
            .withColumn("rmse", rmse()),
        )

    return start_batches("monitor_model_error", events, process_batch, out, drain)
