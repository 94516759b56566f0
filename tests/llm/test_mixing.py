import itertools
import random
from collections import Counter

import pytest

from reelpick.llm import mixing, queries
from reelpick.llm.quotas import (
    STEPS_PER_PASS,
    min_cost_max_flow,
    sort_sources,
    allocate_by_weight,
)
from tests.comparing import as_tuples, assert_same_rows
from tests.llm.corpus import make_edge_case_rows, generate_text, split_words

SCHEMA = "doc_id long, text string, source string"


def test_redistributes_allocation_above_source_limit():
    targets = allocate_by_weight(
        100,
        {"a": 5, "b": 2, "c": 1, None: 2},
        {"a": 20, "b": 30, "c": 99, None: 99, "unweighted": 9},
    )
    assert targets == pytest.approx(
        {"a": 20, "b": 30, "c": 50 / 3, None: 100 / 3, "unweighted": 0}
    )


def test_sorts_sources_by_code_point_with_nulls_last():
    assert sort_sources([None, "b", "", "B", "a10", "a9"]) == [
        "",
        "B",
        "a10",
        "a9",
        "b",
        None,
    ]


@pytest.mark.parametrize("seed", range(20))
def test_min_cost_max_flow_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    patterns = rng.sample(
        [("a",), ("b",), ("c",), ("a", "b"), ("b", "c"), ("a", "c"), ("a", "b", "c")], 3
    )
    sizes = {pattern: STEPS_PER_PASS * rng.randint(1, 2) for pattern in patterns}
    quotas = {source: rng.randrange(14) for source in "abc"}

    def compute_objective(supplies):
        steps = (
            n * STEPS_PER_PASS // size
            for n_words, size in zip(supplies, sizes.values())
            for n in range(n_words)
        )
        return sum(supplies), -sum(step**2 for step in steps)

    def is_feasible(supplies):
        subsets = (
            subset
            for count in (1, 2, 3)
            for subset in itertools.combinations(range(3), count)
        )
        get_sources = lambda subset: {
            source for index in subset for source in patterns[index]
        }
        return all(
            sum(supplies[i] for i in subset)
            <= sum(map(quotas.get, get_sources(subset)))
            for subset in subsets
        )

    flows = min_cost_max_flow(sizes, quotas, max_passes=2)
    assert all(amount >= 0 for flow in flows.values() for amount in flow.values())
    assert all(
        sum(flow.get(source, 0) for flow in flows.values()) <= quota
        for source, quota in quotas.items()
    )
    feasible_supplies = filter(
        is_feasible,
        itertools.product(*(range(2 * size + 1) for size in sizes.values())),
    )
    assert compute_objective(
        [sum(flows[pattern].values()) for pattern in patterns]
    ) == max(map(compute_objective, feasible_supplies))


def test_allocates_shared_documents_to_avoid_oversampling(table_of):
    memberships = [["web"]] * 40 + [["web", "books"]] * 20 + [["books"]] * 20
    rows = [(n, generate_text(n, 10), sources) for n, sources in enumerate(memberships)]
    docs_df = table_of(rows, "doc_id long, text string, source array<string>")
    allocations = mixing.allocate_samples(docs_df, {"web": 1, "books": 1}).collect()
    assert {row.copies for row in allocations} == {1}
    shared_copies = {
        (share.source, share.copies)
        for row in allocations
        if len(row.source) == 2
        for share in row.shares
    }
    assert shared_copies == {("books", 1), ("web", 0)}


def test_mix_preserves_edge_case_rows_and_is_independent_of_partitioning(table_of):
    rows = [
        (*row, source)
        for row, source in zip(make_edge_case_rows(), itertools.cycle(["a", None, ""]))
    ]
    docs_df = table_of(rows, SCHEMA)
    allocations = as_tuples(
        mixing.allocate_samples(docs_df, **queries.MIX_CONFIG).select(
            "doc_id", "text", "source", "size", "copies"
        )
    )
    assert_same_rows(
        [row[:4] for row in allocations],
        [(*row, len(split_words(row[1]))) for row in rows],
    )
    assert all(copies <= 2 and (size or not copies) for *_, size, copies in allocations)

    mixed_df = mixing.mix(docs_df.repartition(7), **queries.MIX_CONFIG)
    assert mixed_df.columns == docs_df.columns
    extra_values = ["extra"] * (len(docs_df.columns) - 3)
    assert_same_rows(
        mixed_df,
        [(*row[:3], *extra_values) for row in allocations for _ in range(row[4])],
    )


def test_different_seeds_sample_different_documents(table_of):
    docs_df = table_of([(n, generate_text(n, 5), "a") for n in range(100)], SCHEMA)
    first, second = (
        set(as_tuples(mixing.mix(docs_df, {"a": 1}, 0.5, seed=seed).select("doc_id")))
        for seed in (1, 2)
    )
    assert len(first) == len(second) == 50 and first != second


def test_mix_handles_empty_corpus(table_of):
    assert mixing.mix(table_of([], SCHEMA), **queries.MIX_CONFIG).isEmpty()


def test_source_totals_are_within_half_a_document_of_target_on_sample_data(
    spark, sample_dir, sample_documents
):
    rows = queries.source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        row[0]: len(split_words(row[1])) for row in sample_documents
    }
    sizes = Counter()
    sampled_words = Counter()
    targets = {row.source: row.target for row in rows}
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    assert all(
        row.source_size == sizes[row.source]
        and row.taken in (0, row.size, 2 * row.size)
        for row in rows
    )
    assert sum(targets.values()) == pytest.approx(1.5 * sizes.total())

    weights = dict(zip(sorted(sizes), itertools.cycle([5, 2, 1])))
    words_per_weight = max(
        target / weights[source] for source, target in targets.items()
    )
    for source, target in targets.items():
        assert target == pytest.approx(
            min(2 * sizes[source], words_per_weight * weights[source])
        )
        assert (
            abs(sampled_words[source] - target)
            <= max(row.size for row in rows if row.source == source) / 2 + 1
        )
