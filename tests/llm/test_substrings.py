import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from reelpick.llm import queries
from reelpick.llm.arrays import find_true_runs, mix64
from reelpick.llm.recompression import high_level_symbols
from reelpick.llm.substring_dedup import remove_repeated_words
from reelpick.llm.suffix_dedup import remove_repeated_bytes
from tests.comparing import as_tuples, assert_same_rows
from tests.llm.corpus import (
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def without_repeated_bytes(rows, width):
    """Yield the expected (doc_id, n_bytes, spans, kept) rows by brute-force counting of all byte windows."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - width + 1):
            if counts[text[start : start + width]] > 1:
                duplicate_mask[start : start + width] = True
        spans = np.column_stack(find_true_runs(duplicate_mask)).tolist()
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def without_repeated_words(rows, width):
    """Yield the expected (doc_id, n_words, n_removed, text) rows by removing every previously seen word window."""
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words, removed = split_words(text), set()
        for start in range(len(words) - width + 1):
            if (window := tuple(words[start : start + width])) in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def make_repetitive_rows():
    base_text = generate_text(10, 400)
    passage = generate_text(11, 70)
    texts = [apply_random_edits(base_text, n % 7, n) for n in range(25)]
    texts += [
        f"{generate_text(20 + n, n)} {passage}\n{generate_text(60 + n, 30)}"
        for n in range(25)
    ]
    texts += ["la " * 19, "la " * 20, "lo " * 21, "a b c " * 150, "é" * 101]
    texts += [passage[:199], passage[:200], passage[3:204]]
    # Two documents that would contain a duplicate substring if they were concatenated.
    texts += [
        generate_text(12, 60)[:170],
        generate_text(12, 60)[170:],
        generate_text(12, 60),
    ]
    return list(enumerate(texts, 100))


def test_removes_repeated_bytes_from_edge_case_rows(table_of):
    rows = (
        make_edge_case_rows()
        + make_repetitive_rows()
        + [(99, generate_text(1, 30_000)[5000:-5000])]
    )
    deduped_df = remove_repeated_bytes(
        table_of(rows), block_bytes=40_000, range_size=20_000
    )
    assert_same_rows(deduped_df, list(without_repeated_bytes(rows, 200)))


@pytest.mark.parametrize("width", [16, 24])
def test_removes_repeated_bytes_with_small_alphabet(table_of, width):
    rng = random.Random(width)
    rows = [
        (n, "".join(rng.choices("ab\0", [30, 10, 1], k=rng.randrange(300))))
        for n in range(40)
    ]
    deduped_df = remove_repeated_bytes(
        table_of(rows), width, block_bytes=6000, range_size=400
    )
    assert_same_rows(deduped_df, list(without_repeated_bytes(rows, width)))


def test_detects_substrings_of_deduplicated_passage(table_of):
    """Two texts share a long passage, which is sorted only once. The others contain roughly window-sized substrings."""
    passage = generate_text(13, 20_000)
    texts = [f"{generate_text(14, 50)} {passage}", f"{passage} {generate_text(15, 50)}"]
    texts += [
        f"#{passage[997 * n :][: 196 + n % 12]}#" for n in range(len(passage) // 1000)
    ]
    rows = list(enumerate(texts))
    assert_same_rows(
        remove_repeated_bytes(table_of(rows)), list(without_repeated_bytes(rows, 200))
    )


def test_byte_deduplication_does_not_shuffle_full_texts(spark, executed):
    # Use random hex strings because they compress poorly. Also include nulls, empty text, and duplicate rows and ids.
    rng = random.Random(0)
    rows = [(n, rng.randbytes(5000).hex()) for n in range(200)]
    rows += [
        rows[0],
        (1, rows[2][1][100:400]),
        (None, rows[3][1][-250:]),
        (None, None),
        (7, None),
        (8, ""),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    assert_same_rows(
        remove_repeated_bytes(docs_df), list(without_repeated_bytes(rows, 200))
    )
    assert executed.shuffled_bytes() < sum(len(text or "") for _, text in rows) / 2


def test_removes_repeated_bytes_from_sample_data(spark, sample_dir, sample_documents):
    expected = without_repeated_bytes([row[:2] for row in sample_documents], 200)
    expected = [
        (n, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        for n, size, spans, deduped in expected
    ]
    assert_same_rows(queries.repeated_bytes(spark, sample_dir), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_corpus_and_texts_shorter_than_window(table_of, rows):
    assert_same_rows(
        remove_repeated_bytes(table_of(rows)), list(without_repeated_bytes(rows, 200))
    )
    assert_same_rows(
        remove_repeated_words(table_of(rows)).select("doc_id", "text"), rows
    )


@pytest.mark.parametrize("alphabet", [2, 3, 1000])
def test_interior_symbols_are_independent_of_context(alphabet):
    rng = np.random.default_rng(alphabet)
    n_symbols = 0
    for _ in range(100):
        passage = rng.integers(alphabet, size=25)
        interiors = set()
        for offset in range(8):
            tokens = np.insert(rng.integers(alphabet, size=7), offset, passage)
            symbols, _, starts, ends = high_level_symbols(
                mix64(tokens.astype(np.uint64) + 1), 20
            )
            is_interior = (starts >= offset) & (ends < offset + 25)
            interiors.add(
                tuple(
                    zip(
                        symbols[is_interior],
                        starts[is_interior] - offset,
                        ends[is_interior] - offset,
                    )
                )
            )
        [interior] = interiors
        n_symbols += len(interior)
    assert n_symbols > 100


@pytest.mark.parametrize("width", [1, 7, 20, 50])
def test_removes_repeated_words_from_edge_case_rows(table_of, width):
    rows = (
        make_edge_case_rows()
        + make_repetitive_rows()
        + [(-n, generate_text(n, 300, vocabulary=2)) for n in range(1, 12)]
    )
    docs_df = table_of(rows)
    deduped_df = remove_repeated_words(docs_df, width, block_bytes=9000)
    assert deduped_df.columns == [*docs_df.columns, "n_words", "n_removed"]
    actual = as_tuples(deduped_df.select("doc_id", "n_words", "n_removed", "text"))
    actual = [(*fields, " ".join(split_words(text))) for *fields, text in actual]
    assert_same_rows(actual, list(without_repeated_words(rows, width)))


def test_word_deduplication_preserves_remaining_text_and_extra_columns(table_of):
    rows = [
        (2, " keep\tthis\n\na b  c\nand  this ", 0),
        (1, "a\tb c", 0),
        (3, "end: a b c\n", 0),
        (4, None, 0),
    ]
    deduped_df = remove_repeated_words(
        table_of(rows, "doc_id long, text string, n_words int").selectExpr(
            "*", "now()"
        ),
        3,
    )
    expected = [
        (1, "a\tb c", 3),
        (2, " keep\tthis\n\nand  this ", 7),
        (3, "end: ", 4),
        (4, None, 0),
    ]
    assert_same_rows(
        deduped_df.select("doc_id", "text", "n_words", "rest"),
        [(*row, "extra") for row in expected],
    )


def test_removes_repeated_words_from_sample_data(spark, sample_dir, sample_documents):
    expected = without_repeated_words([row[:2] for row in sample_documents], 20)
    expected = [
        (*fields, sha256(text.encode()).hexdigest()) for *fields, text in expected
    ]
    assert_same_rows(queries.repeated_words(spark, sample_dir), expected)
