"""Parse delimited text into typed records. Malformed lines get a rejection reason instead of failing the job."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    isnotnull,
    isnull,
    regexp_extract,
    split,
    struct,
    when,
)

from reelpick.functions.numbers import parse_decimal, parse_integer
from reelpick.functions.text import decode_utf8, split_fields, trimmed
from reelpick.sources.tables import MOVIE_TEXT_COLUMNS

# Prefix that the web application logs before each rating.
RATING_MARKER = "MOVIE_RATING_PREFIX:"


@dataclass(frozen=True)
class Field:
    """A field's name, its parser, and the rejection reason to report if the parser returns null."""

    name: str
    parse: Callable[[Column], Column] = trimmed
    reason: str | None = None


@dataclass(frozen=True)
class RecordFormat:
    separator: str
    fields: tuple[Field, ...]


_UID = Field("uid", partial(parse_integer, data_type="bigint"), "id")
_MID = replace(_UID, name="mid")
_SCORE = Field("score", parse_decimal, "score")
_TS = Field("ts", partial(parse_integer, data_type="int"), "ts")

MOVIE_LINE = RecordFormat("^", (_MID, *map(Field, MOVIE_TEXT_COLUMNS)))
RATING_LINE = RecordFormat(",", (_UID, _MID, _SCORE, _TS))
TAG_LINE = RecordFormat(",", (_UID, _MID, Field("tag"), _TS))
RATING_MESSAGE = replace(RATING_LINE, separator="|")


def parse_records(
    df: DataFrame, text_col: str, record_format: RecordFormat
) -> DataFrame:
    """Parse `text_col` into typed columns. Only invalid records get a `reason` and keep their raw text.

    The reason is 'fields' if there are too few fields, else that of the first invalid field. Extra fields are ignored.
    """
    raw_fields = col("pieces")
    parsed_cols = [
        field.parse(get(raw_fields, i)).alias(field.name)
        for i, field in enumerate(record_format.fields)
    ]
    has_missing_fields = (
        get(raw_fields, len(record_format.fields) - 1).isNull().alias("short")
    )
    reason = when(col("short"), "fields")
    for field in record_format.fields:
        if field.reason:
            reason = reason.when(isnull(field.name), field.reason)
    return (
        df.withColumn(
            "pieces",
            split_fields(text_col, record_format.separator, len(record_format.fields)),
        )
        # The generator blocks predicate pushdown, which would otherwise repeat the split for every field.
        .select(*df.columns, inline(array(struct(*parsed_cols, has_missing_fields))))
        .withColumn("reason", reason)
        .withColumn(text_col, when(isnotnull("reason"), col(text_col)))
        .drop("short")
    )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(isnull("reason")).drop("reason")


def filter_rejected_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(isnotnull("reason"))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Apply `parse_records` to a batch or stream whose `payload` is formatted as `uid|mid|score|ts`."""
    return parse_records(messages, "payload", RATING_MESSAGE)


def rating_events(messages: DataFrame) -> DataFrame:
    """The valid messages as (seq, uid, mid, score, ts)."""
    return filter_valid_records(parse_messages(messages)).select(
        "seq", "uid", "mid", "score", "ts"
    )


def extract_forwarded_messages(log_records: DataFrame) -> DataFrame:
    """Return log records containing the marker, with the non-empty text between their first two colons as `payload`.

    This misses the rating if a colon (e.g. in a timestamp) precedes the marker. `extract_marked_messages` handles that.
    """
    segment = trimmed(get(split("payload", ":", 3), 1))
    return (
        _filter_marked_records(log_records)
        .withColumn("payload", segment)
        .filter("payload != ''")
    )


def extract_marked_messages(log_records: DataFrame) -> DataFrame:
    """Return log records containing the marker, with the text from the first marker to the next colon as `payload`."""
    return _filter_marked_records(log_records).withColumn(
        "payload", regexp_extract("payload", f"{RATING_MARKER}([^:]*)", 1)
    )


def _filter_marked_records(log_records: DataFrame) -> DataFrame:
    marked = log_records.filter(col("payload").cast("string").contains(RATING_MARKER))
    return marked.withColumn("payload", decode_utf8(col("payload")))
