"""Message topics. A location is `kafka://<servers>/<topic>`, a Parquet file, or a landing directory of Parquet files.

All sources share the schema (seq, received_at, payload). Kafka needs the `spark-sql-kafka` connector on the classpath.
`options` are passed through to Spark's reader or writer and override the defaults, e.g. `startingOffsets`,
`kafka.group.id` or `kafka.sasl.jaas.config`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    lit,
    pmod,
    substring_index,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from reelpick.functions.text import trimmed
from reelpick.sources.files import FileSystem
from reelpick.sources.tables import FORWARDED_MESSAGES, Table

Options = Mapping[str, str]

KAFKA_SCHEME = "kafka://"
MAX_KAFKA_PARTITIONS = 1 << 16

# Limit the micro-batch size when catching up on a backlog.
MAX_BYTES_PER_BATCH = 1 << 30
MAX_RECORDS_PER_BATCH = 20_000_000


def read_topic(
    spark: SparkSession, location: str, table: Table, options: Options | None = None
) -> DataFrame:
    """Read the topic as a stream with the schema of `table`. Kafka topics start at the latest offsets by default."""
    source_format, source_options = locate(spark, location)
    return read_source(
        spark, source_format, {**source_options, **(options or {})}, table
    )


def read_source(
    spark: SparkSession, source_format: str, options: Options, table: Table
) -> DataFrame:
    """Read a stream from Kafka, or from any other Spark source with the schema of `table`."""
    reader = spark.readStream.format(source_format)
    if source_format == "kafka":
        reader = reader.option("maxOffsetsPerTrigger", MAX_RECORDS_PER_BATCH)
        return from_kafka_records(reader.options(**options).load(), table)
    if "maxfilespertrigger" not in map(str.lower, options):
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    return reader.schema(table.columns).options(**options).load()


def read_topic_batch(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read all messages currently in the topic as a batch DataFrame."""
    source_format, source_options = locate(spark, location)
    reader = spark.read.format(source_format).options(**source_options)
    return (
        from_kafka_records(reader.load(), table)
        if source_format == "kafka"
        else reader.schema(table.columns).load()
    )


def locate(spark: SparkSession, location: str) -> tuple[str, Options]:
    """Resolve a topic location to a Spark source format and reader options."""
    if location.startswith(KAFKA_SCHEME):
        servers, topic = _parse_kafka_address(location)
        return "kafka", {"kafka.bootstrap.servers": servers, "subscribe": topic}
    if FileSystem(spark, location).is_file(location):
        # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
        directory, separator, filename = location.rpartition("/")
        location = f"{directory}{separator}{{{filename}}}"
    return "parquet", {"path": location}


def build_topic_writer(
    messages: DataFrame,
    location: str,
    num_partitions: int | None = None,
    options: Options | None = None,
) -> DataStreamWriter:
    """Build a writer that appends messages with a `msg_key`: exactly once to a directory, at least once to Kafka."""
    if location.startswith(KAFKA_SCHEME):
        if not num_partitions:
            raise ValueError(
                f"give the number of partitions of {location}, so that the messages can be spread out"
            )
        servers, topic = _parse_kafka_address(location)
        writer = to_kafka_records(messages, num_partitions).writeStream.format("kafka")
        writer = writer.option("kafka.bootstrap.servers", servers).option(
            "topic", topic
        )
    else:
        writer = (
            messages.select(FORWARDED_MESSAGES.schema.names)
            .writeStream.format("parquet")
            .option("path", location)
        )
    return writer.options(**(options or {}))


def from_kafka_records(records: DataFrame, table: Table) -> DataFrame:
    """Convert Kafka records to messages. `seq` is unique but ordered per partition, so producers should key by user."""
    return records.select(
        (col("offset") * MAX_KAFKA_PARTITIONS + col("partition")).alias("seq"),
        convert_timezone(None, lit("UTC"), "timestamp").alias("received_at"),
        col("value").cast(table.schema["payload"].dataType).alias("payload"),
    )


def to_kafka_records(messages: DataFrame, num_partitions: int) -> DataFrame:
    """Convert messages to Kafka records, hash-partitioned by user id (the first payload field).

    All messages may share one key, so partitioning by user avoids skew while preserving per-user ordering.
    """
    user_id = trimmed(substring_index("payload", "|", 1))
    partition = pmod(xxhash64(user_id), lit(num_partitions)).cast("int")
    return messages.select(
        col("msg_key").alias("key"),
        col("payload").alias("value"),
        partition.alias("partition"),
    )


def _parse_kafka_address(location: str) -> tuple[str, str]:
    servers, _, topic = location.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not topic:
        raise ValueError(f"expected {KAFKA_SCHEME}<servers>/<topic>, got {location}")
    return servers, topic
