import zlib

import numpy as np
import pytest

from reelpick.llm import language_id, queries
from reelpick.llm.language_id import (
    LanguageModel,
    identify_language,
    filter_identified,
    make_codewords,
    train,
)
from tests.comparing import as_tuples
from tests.llm.corpus import generate_language_text

SCHEMA = "doc_id long, text string, lang string"


def predict_languages(docs_df, model):
    return {
        doc_id: pred
        for doc_id, pred in as_tuples(
            docs_df.select("doc_id", identify_language("text", model))
        )
    }


@pytest.mark.parametrize("languages", [2, 3, 4, 7, 8, 20, 100])
def test_hamming_distance_is_at_least_half_codeword_length(languages):
    codewords = make_codewords(languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        ~np.eye(languages, dtype=bool)
    ]
    assert distances.min() >= codewords.shape[1] / 2


def test_decode_corrects_single_bit_errors_and_weights_bits_by_reliability():
    codewords = make_codewords(4)
    uniform_model = LanguageModel(
        list("abcd"), codewords, None, np.full(codewords.shape, 1 / 7)
    )
    assert (
        uniform_model.decode(codewords[2] * (1 - 2 * np.eye(7)))[0].tolist() == [2] * 7
    )

    differing_bits = np.flatnonzero(codewords[0] != codewords[1])
    ambiguous_code = codewords[:1].copy()
    ambiguous_code[0, differing_bits[:2]] *= -1
    assert [output.tolist() for output in uniform_model.decode(ambiguous_code)] == [
        [0],
        [0],
    ]
    reliability = np.ones(codewords.shape)
    reliability[:, differing_bits[2:]] = 0.5
    assert LanguageModel(list("abcd"), codewords, None, reliability).decode(
        ambiguous_code
    )[0].tolist() == [1]


def test_learns_rare_languages_despite_class_imbalance(table_of):
    labels = [0] * 1500 + [language for language in range(1, 12) for _ in range(3)]
    train_df = table_of(
        [
            (n, generate_language_text(label, n), f"l{label}")
            for n, label in enumerate(labels)
        ],
        SCHEMA,
    )
    model = train(train_df, shards=4, rows_per_shard=240)
    predictions = predict_languages(
        table_of([(n, generate_language_text(n % 12, -n)) for n in range(1, 121)]),
        model,
    )
    assert all(language == f"l{n % 12}" for n, (language, _, _) in predictions.items())


def test_identifies_and_filters_edge_case_texts(table_of):
    rows = [(n, generate_language_text(n % 3, n), f"l{n % 3}") for n in range(30)]
    model = train(
        table_of(
            [
                *rows,
                *rows,
                (None, None, "ghost"),
                (1, "123", "digits"),
                (2, "text", None),
            ],
            SCHEMA,
        )
    )
    assert model.languages == ["l0", "l1", "l2"]

    mixed_text = (
        generate_language_text(0, 1, 2000) + " " + generate_language_text(1, 1, 60_000)
    )
    texts = [
        None,
        "",
        " 12 ... 🙂",
        "中",
        mixed_text,
        generate_language_text(0, 99, 300) + " " + generate_language_text(2, 99, 300),
    ]
    docs_df = table_of(
        [
            *enumerate(texts),
            (None, generate_language_text(2, 77)),
            (None, generate_language_text(2, 77)),
        ]
    )
    predictions = predict_languages(docs_df, model)
    assert predictions[0] == predictions[1] == predictions[2] == ("und", 0.0, True)
    assert (
        predictions[3][0] in model.languages
        and predictions[4][0] == "l1"
        and predictions[None][0] == "l2"
    )
    assert predictions[5][1] < 0.5 < predictions[4][1]

    filtered_df = filter_identified(docs_df, model, min_margin=0.5)
    assert filtered_df.columns == docs_df.columns
    assert sorted(as_tuples(filtered_df.select("doc_id")), key=str) == [
        (4,),
        (None,),
        (None,),
    ]


def test_models_with_zero_or_one_language(table_of):
    docs_df = table_of([(1, "some text"), (2, "42")])
    empty_model = train(table_of([], SCHEMA))
    monolingual_model = train(table_of([(1, "word", "only")], SCHEMA))
    assert predict_languages(docs_df, empty_model) == {
        1: ("und", 0.0, True),
        2: ("und", 0.0, True),
    }
    assert predict_languages(docs_df, monolingual_model) == {
        1: ("only", 1.0, False),
        2: ("und", 0.0, True),
    }
    assert filter_identified(docs_df, empty_model).count() == 1
    assert filter_identified(table_of([]), monolingual_model).isEmpty()


def test_train_rejects_too_many_languages(table_of, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 languages"):
        train(table_of([(n, "word", str(n)) for n in range(3)], SCHEMA))


def test_held_out_accuracy_on_sample_data(spark, sample_dir, sample_documents):
    rows = queries.languages(spark, sample_dir).collect()
    labels = {row[0]: row[2] for row in sample_documents}
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )
