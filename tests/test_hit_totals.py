"""Tests for per-candidate hit aggregation, with manually computed expected results."""

import pyarrow as pa

from reelpick.operators.hit_totals import LIST_COLUMNS, total_hits

LARGE = 2**60


def test_total_hits_handles_duplicate_null_and_empty_ratings():
    rows = [
        (1, [5, 6], [0.75, 1.0], [6, 9, 5, 6], [4.0, 1.0, 2.0, 5.0]),
        (2, [0, LARGE], [1.0, 1.0], [None, LARGE + 1], [5.0, 5.0]),
        (3, [7], [1.0], [], []),
        (4, [7], [1.0], None, None),
        (5, [7], [1.0], 63 * [7], 63 * [4.0]),
        (6, [7], [1.0], [7], [3.0]),
    ]
    batch = pa.record_batch(
        dict(zip(["rec_mid", *LIST_COLUMNS], map(list, zip(*rows))))
    )
    actual = pa.Table.from_batches(
        total_hits([batch[:0], batch[2:4], batch, batch[5:]])
    )
    assert [tuple(row.values()) for row in actual.to_pylist()] == [
        (1, 3.5, 2, 1, 0b1001, 2),
        (5, 4.0, 63, 0, 2**63 - 1, None),
        *2 * [(6, 3.0, 0, 1, 0, 0)],
    ]
