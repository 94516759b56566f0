import gzip
import zlib
from hashlib import sha1

import pytest
from pyspark.errors import AnalysisException

from reelpick.llm import queries
from reelpick.llm.warc import read_warc, write_warc
from reelpick.llm.warc_format import parse_chunks, parse_records
from tests.comparing import as_tuples, assert_same_rows, read_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

SCHEMA = "page_id long, url string, html string"
CHUNKED_RESPONSE = (
    b"HTTP/1.1 404 Not Found\r\ntransfer-encoding: Chunked\r\n\r\n"
    b"4;x=y\r\nWiki\r\nA\r\npedia\r\n0\r\n\r\n0\r\nX: 1\r\n\r\n"
)


def make_warc_record(block: bytes, *headers: str) -> bytes:
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def segments(name: str, total: int = len(CHUNKED_RESPONSE)) -> list[bytes]:
    """Return a synthetic response as three WARC segments, split mid-header and mid-chunk."""
    first_headers = (
        "WARC-Type: response",
        f"WARC-Record-ID: {name}",
        "Content-Type: application/http;\r\n msgtype=response",
    )
    continuation_headers = "WARC-Type: continuation", f"WARC-Segment-Origin-ID: {name}"
    return [
        make_warc_record(
            CHUNKED_RESPONSE[:30], *first_headers, "WARC-Segment-Number: 1"
        ),
        make_warc_record(
            CHUNKED_RESPONSE[30:63], *continuation_headers, "WARC-Segment-Number: 2"
        ),
        make_warc_record(
            CHUNKED_RESPONSE[63:],
            *continuation_headers,
            "WARC-Segment-Number: 3",
            f"WARC-Segment-Total-Length: {total}",
        ),
    ]


def expected_report(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            (n for n, _, other_html in pages if other_html == html and n is not None),
            default=None,
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and page_id != canonical_id
            else ("response", None)
        )
        yield page_id, len(payload), sha1(payload).hexdigest(), *type_and_ref


@pytest.mark.parametrize(
    "body",
    [b"", b"4\r\nWiki\r\n", b"5\r\nWiki\r\n0\r\n\r\n", b"-4\r\nWiki\r\n0\r\n\r\n"],
)
def test_parse_chunks_rejects_malformed_input(body):
    with pytest.raises(ValueError):
        parse_chunks(body)


def test_read_warc_reassembles_segments_across_archives_and_reports_corruption(
    spark, tmp_path
):
    complete, missing_middle, missing_last, missing_first = map(
        segments, ("whole", "gapped", "unended", "headless")
    )
    wrong_length = segments("wrong", total=7)
    warcinfo = make_warc_record(
        b"software: test", "WARC-Type: warcinfo", "WARC-Record-ID: info"
    )
    bad_framing = make_warc_record(
        CHUNKED_RESPONSE[:70],
        "WARC-Record-ID: unframed",
        "Content-Type: application/http",
    )
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            [
                complete[2],
                warcinfo,
                complete[1],
                *missing_middle[::2],
                *wrong_length,
                bad_framing,
            ]
        )
    )
    gzip_members = map(
        gzip.compress, [complete[1], complete[0], *missing_last[:2], *missing_first[1:]]
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join(gzip_members))
    # This archive is intentionally truncated.
    (tmp_path / "c.warc").write_bytes(
        make_warc_record(b"fine", "WARC-Record-ID: before") + warcinfo[:-9]
    )

    records_df = read_warc(spark, str(tmp_path)).select(
        "record_id", "status", "payload", "error"
    )
    actual = {row[0]: row[1:] for row in as_tuples(records_df)}
    assert actual.pop(None)[2].startswith("truncated record in")
    assert actual == {
        "whole": (404, b"Wikipedia\r\n0\r\n", None),
        "info": (None, b"software: test", None),
        "before": (None, b"fine", None),
        "wrong": (None, None, "wrong total length"),
        "unframed": (None, None, "broken chunk framing"),
        **dict.fromkeys(
            ["gapped", "unended", "headless"],
            (None, None, "missing or conflicting segments"),
        ),
    }


def test_edge_case_pages_round_trip_across_small_archives(spark, table_of, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 5000),
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n",
    ]
    pages_df = table_of(
        [
            (n, f"http://example.org/é {n}\r\nX: y", text)
            for n, text in enumerate(texts)
        ],
        SCHEMA,
    )
    write_warc(
        pages_df,
        output_dir := str(tmp_path / "crawl"),
        segment_bytes=100,
        archive_bytes=8000,
    )
    url_template = "http://example.org/é%20{}%0D%0AX:%20y"
    expected = [
        (url_template.format(n), (text or "").encode(), None)
        for n, text in enumerate(texts)
    ]
    assert_same_rows(
        read_warc(spark, output_dir)["target_uri", "payload", "error"], expected
    )

    archives = [path.read_bytes() for path in (tmp_path / "crawl").glob("*.warc.gz")]
    assert len(archives) > 5
    assert all(
        len(list(parse_records(zlib.decompressobj(31).decompress(archive)))) == 1
        for archive in archives
    )
    with pytest.raises(AnalysisException):
        write_warc(pages_df, output_dir)


def test_round_trip_handles_revisits_nulls_and_duplicates(spark, table_of, tmp_path):
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    long_text = generate_text(2, 9000)
    pages = [
        (1, "a", at_threshold),
        (3, None, at_threshold),
        (None, "b", at_threshold),
        (4, "c", below_threshold),
        (5, "c", below_threshold),
        (6, None, None),
    ]
    pages += [
        (7, "d", long_text),
        (7, "d", long_text),
        (8, "e", long_text),
        (8, "e", long_text),
    ]
    table_of(pages, SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert_same_rows(
        queries.warc_round_trip(spark, str(tmp_path)), list(expected_report(pages))
    )


def test_round_trip_on_empty_input(spark, table_of, tmp_path):
    table_of([], SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.warc_round_trip(spark, str(tmp_path)).isEmpty()


def test_round_trip_on_sample_data(spark, sample_dir):
    assert_same_rows(
        queries.warc_round_trip(spark, sample_dir),
        list(expected_report(read_rows(sample_dir, "pages"))),
    )
