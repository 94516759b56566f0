"""Tests for parsing lines, messages and log records. The malformed records here are synthetic."""

from hypothesis import given, settings
from hypothesis import strategies as st

from reelpick.operators import records
from reelpick.queries import streams
from reelpick.sources import tables
from tests import brute_force, samples
from tests.comparing import as_tuples, assert_same_rows, read_rows

PADDING = st.text(" \t\r\n\x00\x1f", max_size=2)
NUMBERS = (
    st.integers(-(2**31) - 2, 2**31 + 2)
    | st.integers(0, 99)
    | st.sampled_from([2**63 - 1, 2**63, -(2**63)])
)
FIELDS = st.one_of(
    st.builds("{}{}{}".format, PADDING, NUMBERS, PADDING),
    st.builds("{:+05d}".format, NUMBERS),
    st.builds(str, NUMBERS),
    st.builds(str, st.floats() | st.text("01.eE+-dfx_ \x7f\xa0٣", max_size=4)),
)


def get_rejection_reasons(spark, record_format, lines):
    lines_df = spark.createDataFrame(
        samples.to_arrow_table(tables.RATING_LINES, samples.add_line_numbers(lines))
    )
    return dict(
        zip(
            lines,
            records.parse_records(lines_df, "line", record_format)
            .toArrow()["reason"]
            .to_pylist(),
        )
    )


def test_rating_line_rejection_reason_is_first_failed_check(spark):
    expected = {
        "1,2,4.5,100": None,
        " +01 ,\t-2,.5e1,-7\r,surplus": None,
        "1,2,4.,2147483647": None,
        "": "fields",
        "x,2,4.5,,,": "fields",
        "1;2;4.5;100": "fields",
        "uid,mid,score,ts": "id",
        "1,12.0,x,x": "id",
        "9223372036854775808,2,4,1": "id",
        "1,2,NaN,x": "score",
        "1,2,4d,100": "score",
        "1,2,1e999,100": "score",
        "1,2,4.5,2147483648": "ts",
        "1,2,4.5, ": "ts",
        "1,2,4.5,,x": "ts",
    }
    assert get_rejection_reasons(spark, records.RATING_LINE, list(expected)) == expected


def test_movie_line_last_field_can_be_whitespace_but_not_empty(spark):
    middle = "^t^d^l^i^s^l^g^a^"
    expected = {
        f"1{middle}x": None,
        f"1{middle} ": None,
        f"1{middle}^x": None,
        f"1{middle}": "fields",
        f"{middle}x": "id",
    }
    assert get_rejection_reasons(spark, records.MOVIE_LINE, list(expected)) == expected


def test_tag_line_does_not_support_quoted_commas(spark):
    expected = {"1,2,,100": None, '1,2,"a,b",100': "ts", "1,2,room,101,100": None}
    assert get_rejection_reasons(spark, records.TAG_LINE, list(expected)) == expected


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(FIELDS, min_size=3, max_size=5).map("|".join), min_size=40, max_size=80
    )
)
def test_message_parsing_matches_python_reference(spark, payloads):
    messages = samples.make_messages(payloads)
    actual_df = records.rating_events(
        spark.createDataFrame(samples.to_arrow_table(tables.RATING_MESSAGES, messages))
    )
    assert as_tuples(actual_df) == brute_force.parse_events(messages)


def test_log_filter_forwards_text_between_first_two_colons(on_all_data):
    for data_dir, result in on_all_data(streams.log_filter_job).items():
        expected = [
            (seq, "logProcessor", text)
            for seq, text in brute_force.extract_forwarded_messages(
                read_rows(data_dir, "app_log")
            )
        ]
        assert_same_rows(result, expected)


def test_log_ingest_deduplicates_ratings(on_all_data):
    for data_dir, result in on_all_data(streams.log_rating_ingest).items():
        marked_records = brute_force.filter_marked_records(
            read_rows(data_dir, "app_log")
        )
        events = brute_force.parse_events(
            [
                (seq, text.split(brute_force.MARKER, 1)[1].split(":")[0])
                for seq, text in marked_records
            ]
        )
        first_seq_by_rating = {tuple(rating): seq for seq, *rating in reversed(events)}
        assert_same_rows(
            result, [(seq, *rating) for rating, seq in first_seq_by_rating.items()]
        )
