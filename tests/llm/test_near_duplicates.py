from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reelpick.llm import minhash, queries
from reelpick.llm.components import connected_components
from reelpick.llm.embedding_dedup import find_near_duplicate_vectors, choose_lsh_params
from reelpick.llm.scratch import ScratchStorage
from tests.comparing import as_tuples, assert_same_rows, read_rows
from tests.llm.corpus import (
    INVALID_VECTORS,
    apply_random_edits,
    is_valid_vector,
    make_edge_case_rows,
    generate_text,
    split_words,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def get_component_min_ids(ids, adjacency):
    """Return the smallest id in each row's connected component."""
    min_ids = {}
    for start in sorted(range(len(ids)), key=lambda row: (ids[row] is None, ids[row])):
        stack = [start]
        while stack:
            if (row := stack.pop()) not in min_ids:
                min_ids[row] = ids[start]
                stack.extend(adjacency[row])
    return [min_ids[row] for row in range(len(ids))]


def exact_document_groups(rows, width):
    shingle_sets = []
    inverted_index = defaultdict(list)
    for row, (_, text) in enumerate(rows):
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(row)
    adjacency = []
    for shingles in shingle_sets:
        overlaps = Counter(
            row for shingle in shingles for row in inverted_index[shingle]
        ).items()
        adjacency.append(
            [
                row
                for row, overlap in overlaps
                if 100 * overlap
                >= 80 * (len(shingles) + len(shingle_sets[row]) - overlap)
            ]
        )
    min_ids = get_component_min_ids([doc_id for doc_id, _ in rows], adjacency)
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def exact_vector_groups(rows):
    blocks = defaultdict(list)
    adjacency = [[] for _ in rows]
    for row, (_, vector, label) in enumerate(rows):
        if is_valid_vector(vector) and label is not None:
            blocks[label, len(vector)].append(row)
    for members in blocks.values():
        vectors = np.array([rows[row][1] for row in members], np.longdouble)
        unit_vectors = vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))
        for i, j in zip(*np.nonzero(unit_vectors @ unit_vectors.T >= 0.98)):
            adjacency[members[i]] += [members[j]] * int(i != j)
    min_ids = get_component_min_ids([row[0] for row in rows], adjacency)
    return [
        (row[0], len(neighbors), min_id, row[0] == min_id)
        for row, neighbors, min_id in zip(rows, adjacency, min_ids)
    ]


def make_near_duplicate_rows():
    base_text = generate_text(30, 150)
    chain_words = generate_text(31, 400).split()
    texts = [apply_random_edits(base_text, n % 8, n) for n in range(150)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += ["A B", "a\n b", "a b c", "É", "é", "a a a a a a", "a a a a a a a a a"]
    # With 5-word shingles, these pairs have Jaccard similarity 40/50 (at the threshold) and 39/50 (just below).
    texts += [
        generate_text(32, 44),
        generate_text(32, 54),
        generate_text(33, 43),
        generate_text(33, 54),
    ]
    return list(enumerate(texts, 100))


def test_connected_components_on_long_path_and_star_graphs(spark, table_of):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1300)]
        + [(-1, -2)]
    )
    with ScratchStorage(spark) as scratch:
        actual = as_tuples(
            connected_components(
                table_of(edges, "a long, b long")
                .select("a", "b")
                .toDF("node", "other"),
                scratch,
            )
        )
    members = defaultdict(list)
    for node, component in sorted(actual):
        members[component].append(node)
    assert sorted(members.values()) == [
        [-2, -1],
        list(range(301)),
        list(range(1000, 1300)),
    ]


def test_half_key_collision_rate_follows_jaccard_similarity():
    texts = [
        generate_text(seed, n_words, vocabulary=10**6)
        for seed in range(400)
        for n_words in (84, 104)
    ]
    keys = minhash.half_keys(
        minhash.shingle_sets(pa.array(texts), 5), minhash.MinHashParams()
    )
    collisions = (keys[::2] == keys[1::2]).sum(axis=1)
    assert keys.shape[1] == 32
    assert collisions.mean() / 32 == pytest.approx(0.8**3, abs=0.02)
    assert collisions.var() == pytest.approx(32 * 0.8**3 * (1 - 0.8**3), rel=0.25)


def test_edge_case_documents_match_brute_force_with_small_tiles(table_of):
    rows = make_edge_case_rows() + make_near_duplicate_rows()
    assert_same_rows(
        minhash.find_near_duplicates(table_of(rows), part_weight=8000),
        exact_document_groups(rows, 5),
    )


def test_drop_near_duplicates_keeps_one_row_per_group(table_of):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (3, text),
        (2, text),
        (2, text),
        (2, apply_random_edits(text, 1, 1)),
        (2, other_text),
        (None, "a b"),
        (7, None),
        (8, ""),
    ]
    docs_df = table_of(rows)
    deduped_df = minhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == {
        2: 2,
        None: 1,
        7: 1,
        8: 1,
    }


def test_near_duplicate_documents_on_sample_data(
    spark, sample_dir, sample_documents, executed
):
    expected = exact_document_groups([row[:2] for row in sample_documents], 4)
    assert_same_rows(queries.near_duplicate_documents(spark, sample_dir), expected)
    assert executed.unscalable_steps() == []


def test_handles_empty_tables(table_of):
    assert minhash.find_near_duplicates(table_of([])).isEmpty()
    assert find_near_duplicate_vectors(table_of([], VECTOR_SCHEMA)).isEmpty()


def test_lsh_params_scale_with_vector_count_and_preserve_recall():
    (base_tables, base_bits), (tables, bits) = (
        choose_lsh_params(count, 0.98, 1e-6) for count in (10**3, 10**10)
    )
    assert (
        base_bits < bits
        and base_tables < tables
        and (1 - 0.9362**bits) ** tables < 1.1e-6
    )


def test_edge_case_vectors_match_brute_force_with_small_tiles(table_of):
    rng = np.random.default_rng(0)
    center, orthogonal = np.eye(2, 16)
    vectors = [
        center + rng.normal(0, stddev, 16) for stddev in rng.uniform(0, 0.06, 200)
    ]
    vectors += [
        np.cos(angle) * center + np.sin(angle) * orthogonal
        for angle in np.arange(0, 3, 0.15)
    ]
    vectors += [
        *rng.normal(size=(50, 16)),
        *[center] * 9,
        1e300 * center,
        1e-300 * center,
        center[:8],
        center[:8],
    ]
    vectors = [vector.tolist() for vector in vectors] + 2 * INVALID_VECTORS
    rows = [
        (n, vector, None if n % 11 == 3 else int(n % 7 == 1))
        for n, vector in enumerate(vectors)
    ]
    rows += [rows[0], (None, vectors[0], 0), (None, vectors[0], 5)]
    actual_df = find_near_duplicate_vectors(
        table_of(rows, VECTOR_SCHEMA), within="label", part_size=24
    )
    assert_same_rows(actual_df, exact_vector_groups(rows))


def test_near_duplicate_embeddings_on_sample_data(spark, sample_dir, executed):
    expected = exact_vector_groups(read_rows(sample_dir, "embeddings"))
    assert_same_rows(queries.near_duplicate_embeddings(spark, sample_dir), expected)
    assert executed.unscalable_steps() == []
