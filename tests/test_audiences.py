from collections import Counter
from reelpick.queries.statistics import approx_distinct_users
from tests.comparing import as_tuples, read_rows


def assert_close(estimates: dict[int, int], exact_counts: dict[int, int]) -> None:
    assert estimates.keys() == exact_counts.keys()
    errors = [
        (abs(estimates[mid] - n_users), n_users)
        for mid, n_users in exact_counts.items()
    ]
    assert sum(
        error <= max(0.05 * n_users, 1) for error, n_users in errors
    ) >= 0.95 * len(errors)
    assert all(error <= max(0.2 * n_users, 3) for error, n_users in errors)


def test_distinct_user_counts_are_within_tolerance_and_rating_counts_are_exact(
    on_all_data,
):
    for data_dir, result in on_all_data(approx_distinct_users).items():
        pairs, rows = [row[:2] for row in read_rows(data_dir, "ratings")], as_tuples(
            result
        )
        assert {mid: n_ratings for mid, n_ratings, _ in rows} == Counter(
            mid for _, mid in pairs
        )
        assert_close(
            {mid: n_users for mid, _, n_users in rows},
            Counter(mid for _, mid in set(pairs)),
        )
