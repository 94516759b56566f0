from collections import Counter
from hashlib import sha256

import corpus_pipeline
from tests.comparing import as_tuples, assert_same_rows
from tests.llm.corpus import apply_random_edits, generate_language_text, split_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_transforms_edge_case_rows(spark, table_of):
    texts = {n: generate_language_text(n % 2, n, 200) for n in range(20)}
    passage = generate_language_text(0, 99, 60)
    texts |= {
        20: texts[0],
        22: apply_random_edits(texts[2], 1, 1),
        24: f"{passage}\n{generate_language_text(0, 24, 90)}",
        28: passage,
    }
    texts |= {
        26: f"{generate_language_text(0, 26, 90)}\n{passage}",
        30: None,
        31: "",
        32: "12 34 ...",
        33: generate_language_text(1, 33, 30_000),
    }
    rows = [
        (n, text, f"l{n % 2}", "abc"[n % 3], len(text or ""))
        for n, text in texts.items()
    ]
    rows += [rows[5], (None, generate_language_text(1, 77), None, None, None)]

    results = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, table_of(rows, SCHEMA), "unused")
        assert name == "bpe" or result_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        rows = results[name] = as_tuples(result_df)
    id_counts = {
        name: Counter(row[0] for row in rows) for name, rows in results.items()
    }

    assert id_counts["language_id"] == Counter(
        [*range(20), 5, 20, 22, 24, 26, 28, 33, None]
    )
    assert id_counts["near_dedup"] == Counter([*range(20), 24, 26, 28, 33, None])
    deduped_text = generate_language_text(0, 26, 90) + "\n"
    unchanged_rows = [row for row in results["near_dedup"] if row[0] not in (26, 28)]
    assert_same_rows(
        results["substring_dedup"],
        [*unchanged_rows, (26, deduped_text, "l0", "c", len(deduped_text))],
    )
    assert (
        set(results["mixing"]) <= set(results["substring_dedup"])
        and max(id_counts["mixing"].values()) == 2
    )
    digests = [
        (doc_id, sha256(text.encode()).hexdigest())
        for doc_id, text, *_ in results["mixing"]
    ]
    assert_same_rows([(row[0], row[3]) for row in results["bpe"]], digests)


def test_each_stage_handles_null_and_blank_texts(spark, table_of):
    rows = [
        (1, None, None, None, None),
        (2, "", "l0", "a", 0),
        (3, " \n", "l0", "a", 2),
    ]
    counts = {
        name: stage(spark, table_of(rows, SCHEMA), "unused").count()
        for name, stage in corpus_pipeline.STAGES
    }
    assert counts == {
        "language_id": 0,
        "near_dedup": 3,
        "substring_dedup": 3,
        "mixing": 0,
        "bpe": 3,
    }


def test_pipeline_handles_empty_corpus(spark, table_of, tmp_path):
    table_of([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_language_filter_retains_prose_in_sample_data(
    spark, sample_dir, sample_documents
):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(
            spark, docs_df, sample_dir
        ).collect()
    }
    dropped_ids = [
        doc_id
        for doc_id, text, *_ in sample_documents
        if doc_id not in retained_ids and len(split_words(text)) >= 20
    ]
    assert len(dropped_ids) <= len(sample_documents) / 200
