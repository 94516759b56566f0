"""Write web pages to WARC archives, and read archives back as reassembled, decoded records."""

import base64
import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    md5,
    sha2,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelpick.llm.scratch import ScratchStorage
from reelpick.llm.warc_format import (
    Headers,
    format_chunks,
    format_record,
    parse_records,
    parse_response,
    parse_unsigned_int,
)
from reelpick.operators.skew import broadcast_if_small, join_skewed_with_aggregate
from reelpick.sources.files import FileSystem

MIN_REVISIT_BYTES = 1000
SEGMENT_BYTES = 16 << 10
MAX_SEGMENT_BYTES = 8 << 20
CHUNK_BYTES = 4 << 10
ARCHIVE_BYTES = 64 << 20
BATCH_BYTES = 1 << 20
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RESPONSE_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

_SEGMENT_NUMBER = "warc-segment-number"
_HEADERS = pa.map_(pa.string(), pa.string())
_NAMED_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(_NAMED_HEADERS, pa.string())
    | {
        "headers": _HEADERS,
        "status": pa.int32(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "total": pa.int64(),
        "headers": _HEADERS,
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    date: str = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    segment_bytes: int = SEGMENT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write a record for every (page_id, url, html) row to `.warc.gz` archives in `output_dir`, which must not exist.

    Each page is written as a chunked HTTP response. Responses over `segment_bytes` are split into continuation records,
    which may spill into the next archive. Among pages with identical html of at least `min_revisit_bytes`, the one
    with the largest (page_id, url) is written as the response, and the others as revisit records that refer to it.

    Null html is treated as empty, a null url becomes `about:blank`, and whitespace in a url is percent-encoded. A
    non-null id is written to the `WARC-Page-ID` header. Duplicate rows produce duplicate records. Other columns are
    ignored, and empty input produces a directory with no records.
    """
    if not 0 < segment_bytes <= MAX_SEGMENT_BYTES:
        raise ValueError(f"segment_bytes must be from 1 to {MAX_SEGMENT_BYTES}")
    batch_bytes = min(BATCH_BYTES, archive_bytes)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for page in _iter_rows(batches)
            for record in _format_page(page, date, segment_bytes)
        )
        members = (
            {"payload": member}
            for record in records
            for member in _gzip_members(record)
        )
        for batch in _batch_by_bytes(members, batch_bytes):
            yield pa.record_batch(
                {"run": [b"".join(member["payload"] for member in batch)[:-1]]}
            )

    # Spark has no raw binary writer, but its text writer accepts a custom line separator. A gzip member under
    # 16 MiB ends with a zero byte, so that byte is stripped above and written back as the separator.
    compressed = _with_originals(pages, min_revisit_bytes).mapInArrow(
        compress, "run binary"
    )
    writer = compressed.select(col("run").cast("string")).write.option(
        "maxRecordsPerFile", archive_bytes // batch_bytes
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    fs = FileSystem(pages.sparkSession, output_dir)
    for name in fs.names_in(output_dir):
        if name.endswith(".txt"):
            fs.rename_own(
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
            )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Return (record_id, record_type, target_uri, refers_to, headers, status, payload, error) per logical record.

    Archives may be plain or gzipped, and each must fit into a task's memory. Segments are grouped by origin id across
    all archives, ordered by number and checked against the total length; unsegmented records are not shuffled.
    The payload of an HTTP message is its body without chunk framing; for other records it is the content block.

    Corrupt data never fails the job. A record with missing or conflicting segments or broken framing has a null payload
    and an `error`. A partly unreadable archive yields the records before the failure, plus one row with an `error`.
    """

    def read_unsegmented_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for archive in _iter_rows(batches, 1):
            try:
                records = parse_records(archive["content"])
                yield from (
                    _decode_record(headers, block)
                    for headers, block in records
                    if _SEGMENT_NUMBER not in headers
                )
            except ValueError as exc:
                yield {"error": f"{exc} in {archive['path']}"}

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for archive in _iter_rows(batches, 1):
            try:
                records = parse_records(archive["content"])
                yield from (
                    _parse_segment(headers, block)
                    for headers, block in records
                    if _SEGMENT_NUMBER in headers
                )
            except ValueError:
                # `read_unsegmented_records` reports this error.
                continue

    def reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (
            record
            for group in _iter_rows(batches, 1)
            for record in _reassemble_segments(**group)
        )

    def map_partitions(df: DataFrame, func, schema: pa.Schema) -> DataFrame:
        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.RecordBatch.from_pylist(rows, schema)
                for rows in _batch_by_bytes(func(batches), BATCH_BYTES)
            )

        return df.mapInArrow(process_batches, from_arrow_schema(schema))

    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    groups = map_partitions(archives, read_segments, _SEGMENT_SCHEMA).groupBy("origin")
    groups = groups.agg(
        collect_list("headers").alias("heads"),
        array_distinct(
            sort_array(collect_list(struct("number", "total", "payload")))
        ).alias("parts"),
    )
    return map_partitions(
        archives, read_unsegmented_records, _RECORD_SCHEMA
    ).unionByName(map_partitions(groups, reassemble_records, _RECORD_SCHEMA))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add `revisited`, a struct of `columns` from the record that a revisit refers to; null for other records."""
    originals = records.where(col("record_type") != "revisit").groupBy(
        col("record_id").alias("refers_to")
    )
    originals = originals.agg(F.max(struct(*columns)).alias("revisited"))
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = join_skewed_with_aggregate(
        records.where(is_revisit), originals, "refers_to", "left"
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return (page_id, url, payload, name, original); `original` is the `name` of the response among duplicates."""
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    pages = pages.select("page_id", "url", payload).withColumn(
        "digest", sha2("payload", 256)
    )
    pages = pages.withColumn("name", md5(to_json(struct("page_id", "url", "digest"))))
    by_digest = pages.where(length("payload") >= min_revisit_bytes).groupBy("digest")
    by_digest = by_digest.agg(
        count("*").alias("pages"),
        F.max(struct("page_id", "url", "name"))["name"].alias("original"),
    )
    originals = ScratchStorage(pages.sparkSession).table(
        by_digest.where(col("pages") > 1).drop("pages")
    )
    return pages.join(broadcast_if_small(originals), "digest", "left").drop("digest")


def _format_page(page: dict, date: str, segment_bytes: int) -> Iterator[bytes]:
    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    record_id = _record_id(page["name"])
    common_headers = {"WARC-Date": date, "WARC-Target-URI": url}
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **common_headers,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(page['payload']).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original"] not in (None, page["name"]):
        original_id = _record_id(page["original"])
        revisit_headers = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
        }
        yield format_record(headers | revisit_headers, RESPONSE_HEAD)
        return

    block = RESPONSE_HEAD + format_chunks(page["payload"], CHUNK_BYTES)
    first, *rest = (
        block[start : start + segment_bytes]
        for start in range(0, len(block), segment_bytes)
    )
    yield format_record(headers | {"WARC-Segment-Number": 1 if rest else None}, first)
    for number, segment in enumerate(rest, 2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(f"{page['name']}/{number}"),
            **common_headers,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number > len(rest) else None,
        }
        yield format_record(continuation_headers, segment)


def _record_id(name: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _gzip_members(record: bytes) -> Iterator[bytes]:
    """Compress a record into one gzip member, or several if oversized headers bring it to 16 MiB or more."""
    limit = 2**24 - 1
    return (
        gzip.compress(record[start : start + limit], 1, mtime=0)
        for start in range(0, len(record), limit)
    )


def _parse_segment(headers: Headers, block: bytes) -> dict:
    is_first = headers.get("warc-type") != "continuation"
    return {
        "origin": headers.get(
            "warc-record-id" if is_first else "warc-segment-origin-id"
        ),
        "number": parse_unsigned_int(headers[_SEGMENT_NUMBER]),
        "total": parse_unsigned_int(headers.get("warc-segment-total-length")),
        "headers": headers if is_first else None,
        "payload": block,
    }


def _reassemble_segments(
    origin: str, heads: list[list[tuple]], parts: list[dict]
) -> Iterator[dict]:
    """Concatenate the sorted, distinct segments and yield one record per copy of the first segment."""
    block = b"".join(part["payload"] for part in parts)
    error = None
    if (
        not heads
        or [part["number"] for part in parts] != list(range(1, len(parts) + 1))
        or parts[-1]["total"] is None
    ):
        error = "missing or conflicting segments"
    elif parts[-1]["total"] != len(block):
        error = "wrong total length"
    for headers in map(dict, heads or [{"warc-record-id": origin}]):
        yield (
            _header_columns(headers) | {"error": error}
            if error
            else _decode_record(headers, block)
        )


def _decode_record(headers: Headers, block: bytes) -> dict:
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return _header_columns(headers) | {"payload": block}
    try:
        return _header_columns(headers) | dict(
            zip(("status", "payload"), parse_response(block))
        )
    except ValueError as exc:
        return _header_columns(headers) | {"error": str(exc)}


def _header_columns(headers: Headers) -> dict:
    return {column: headers.get(name) for column, name in _NAMED_HEADERS.items()} | {
        "headers": headers
    }


def _iter_rows(
    batches: Iterable[pa.RecordBatch], slice_size: int = 256
) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), slice_size):
            yield from batch.slice(start, slice_size).to_pylist()


def _batch_by_bytes(rows: Iterable[dict], batch_bytes: int) -> Iterator[list[dict]]:
    batch, buffered_bytes = [], 0
    for row in rows:
        batch.append(row)
        buffered_bytes += max(len(row.get("payload") or b""), 256)
        if buffered_bytes >= batch_bytes:
            yield batch
            batch, buffered_bytes = [], 0
    if batch:
        yield batch
