import base64
import random
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from reelpick.llm import bpe, queries
from reelpick.llm.token_counts import PieceModel, count_tokens
from reelpick.llm.vocabulary import SPLIT_PATTERN, Vocabulary
from tests.comparing import as_tuples, assert_same_rows
from tests.llm.corpus import make_edge_case_rows


def build_tiktoken_encoding(filename):
    lines = (
        line.rpartition(b" ")
        for line in queries.tokenizer_file(filename).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def make_random_text_rows():
    rng = random.Random(0)
    fragments = [*"aeinst  \n\r\t'.1▁é中🙂\x1f\x85 　﻿", "'s", "'ll", "the", "<s>"]
    return [
        (100 + n, "".join(rng.choices(fragments, k=rng.randrange(80))))
        for n in range(400)
    ]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(queries.tokenizer_file(queries.RANK_FILE))


@pytest.fixture(scope="module")
def piece_file():
    return queries.tokenizer_file(queries.PIECE_MODEL_FILE)


@pytest.mark.parametrize("name", [queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_bpe_matches_tiktoken_and_round_trips_on_edge_cases(table_of, name):
    rows = make_edge_case_rows() + make_random_text_rows()
    reference = build_tiktoken_encoding(name)
    vocabulary = Vocabulary.from_file(queries.tokenizer_file(name))
    encoded_df = bpe.encode(table_of(rows), vocabulary, block_bytes=5000)
    expected = [
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(
        encoded_df.withColumn("decoded", bpe.decode("token_ids", vocabulary)), expected
    )


def test_bpe_matches_tiktoken_on_short_and_long_words(vocabulary):
    rng = random.Random(1)
    reference = build_tiktoken_encoding(queries.RANK_FILE)
    words = [
        "".join(rng.choices("aaeehnst", k=length))
        for length in range(1, 120)
        for _ in range(5)
    ]
    assert vocabulary.encode_words(pa.array(words)).to_pylist() == [
        reference.encode_ordinary(word) for word in words
    ]


def test_unknown_ids_decode_to_null(table_of, vocabulary):
    ids_df = table_of(
        [(0, [64]), (1, []), (2, None), (3, [64, None]), (4, [-1]), (5, [10**6])],
        "n int, ids array<int>",
    )
    decoded = dict(as_tuples(ids_df.select("n", bpe.decode("ids", vocabulary))))
    assert decoded == {0: b"a", 1: b"", 2: None, 3: None, 4: None, 5: None}


def test_vocabulary_requires_all_byte_tokens():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})


def test_token_counts_match_sentencepiece_on_edge_cases(table_of, piece_file):
    rows = make_edge_case_rows() + make_random_text_rows()
    reference = SentencePieceProcessor(model_file=str(piece_file))
    expected = [
        (doc_id, len((text or "").encode()), len(reference.encode(text or "")))
        for doc_id, text in rows
    ]
    assert_same_rows(
        count_tokens(table_of(rows), PieceModel(piece_file), block_bytes=5000), expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_produces_no_tokens(table_of, vocabulary, piece_file, rows):
    assert_same_rows(
        bpe.encode(table_of(rows), vocabulary), [(doc_id, []) for doc_id, _ in rows]
    )
    assert_same_rows(
        count_tokens(table_of(rows), PieceModel(piece_file)),
        [(doc_id, 0, 0) for doc_id, _ in rows],
    )


def test_bpe_shuffles_only_words_and_token_ids(table_of, vocabulary, capsys):
    bpe.encode(table_of([(1, "some words")]), vocabulary).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_bpe_round_trip_on_sample_data(spark, sample_dir, sample_documents):
    reference = build_tiktoken_encoding(queries.RANK_FILE)
    expected = []
    for doc_id, text, *_ in sample_documents:
        token_ids = reference.encode_ordinary(text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir), expected)


def test_token_counts_match_sentencepiece_on_sample_data(
    spark, sample_dir, sample_documents, piece_file
):
    reference = SentencePieceProcessor(model_file=str(piece_file))
    counts = [
        (doc_id, len(text.encode()), len(reference.encode(text)))
        for doc_id, text, *_ in sample_documents
    ]
    assert_same_rows(
        queries.token_counts(spark, sample_dir),
        [(*row, row[2] > 4096) for row in counts],
    )
