"""Test 2D dominance counts and the lock wait blame built on them against all-pairs references."""

import random

import pytest

from realmscope.operators import timelines
from realmscope.operators.dominance import (
    count_dominated_points,
    count_double_overlaps,
    count_enclosed_spans,
)
from realmscope.plans import locks
from realmscope.plans.locks import lock_wait_blame
from tests.building import at, create_df, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, load_reference_sql

POINTS_SCHEMA = "key string, id int, x int, y int"
SPAN_TYPE = "struct<start timestamp_ntz, end timestamp_ntz>"


def make_random_points(seed: int, count: int) -> list[tuple]:
    """Generate random points on a small grid so that ties and duplicates are common."""
    rng = random.Random(seed)
    keys = ["hot", "hot", "hot", "a", f"only{seed}"]
    return [
        (rng.choice(keys), n, rng.randrange(30), rng.randrange(30))
        for n in range(count)
    ]


def assert_dominance_counts(spark, corners: list[tuple], points: list[tuple]) -> None:
    expected = [
        (key, n, x, y, sum(p[0] == key and p[2] < x and p[3] < y for p in points))
        for key, n, x, y in corners
    ]
    result_df = count_dominated_points(
        create_df(spark, POINTS_SCHEMA, corners),
        create_df(spark, POINTS_SCHEMA, points),
        ["key"],
    )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize(("corners", "points"), [(200, 1_000), (20, 0), (0, 20)])
def test_counts_points_strictly_dominated_by_each_corner(spark, corners, points):
    assert_dominance_counts(
        spark, make_random_points(1, corners), make_random_points(2, points)
    )


def test_counts_are_unchanged_when_hot_key_is_sliced(spark, monkeypatch):
    monkeypatch.setattr(timelines, "MIN_SLICE_ROWS", 50)
    assert_dominance_counts(
        spark, make_random_points(3, 200), make_random_points(4, 1_000)
    )


def test_span_with_shared_endpoint_is_not_enclosed(spark):
    spans = [(start, end) for start in range(6) for end in range(start + 1, 7)]
    span_rows = [
        (end - start, at(seconds=start), at(seconds=end)) for start, end in spans
    ]
    spans_df = create_df(
        spark, "length int, start timestamp_ntz, end timestamp_ntz", span_rows
    )
    expected = [
        (end - start, sum(start < a and b < end for a, b in spans))
        for start, end in spans
    ]
    result_df = count_enclosed_spans(spans_df, spans_df, []).select(
        "length", "enclosed"
    )
    assert_same_rows(result_df.collect(), expected)


def test_counts_only_rows_overlapping_in_both_spans(spark):
    rng = random.Random(5)

    def make_random_span() -> range:
        start = rng.randrange(20)
        return range(start, start + rng.choice([1, 2, 5, 15]))

    def create_span_pairs_df(rows):
        span_rows = [
            (n, *((at(seconds=s.start), at(seconds=s.stop)) for s in row))
            for n, row in rows
        ]
        return create_df(
            spark, f"id int, first {SPAN_TYPE}, second {SPAN_TYPE}", span_rows
        )

    queries, candidates = (
        [(n, (make_random_span(), make_random_span())) for n in range(count)]
        for count in (60, 150)
    )
    expected = [
        (
            n,
            sum(
                all(set(a) & set(b) for a, b in zip(query, candidate))
                for _, candidate in candidates
            ),
        )
        for n, query in queries
    ]
    result_df = count_double_overlaps(
        create_span_pairs_df(queries), create_span_pairs_df(candidates), []
    )
    assert_same_rows(result_df.select("id", "both").collect(), expected)


def make_random_locks(
    run_ids: range, resources: str, acquired: bool, modes: list[str]
) -> list[dict]:
    """Generate one lock request per run and character in ``resources``.

    Intervals are sampled independently, so no two runs overlap the same set of runs.
    """
    rng, rows = random.Random(run_ids.start), []
    for run_id in run_ids:
        for resource in resources:
            start, end = (at(seconds=n) for n in sorted(rng.sample(range(500), 2)))
            timestamps = {
                "requested_at": start,
                "acquired_at": start if acquired else None,
            }
            lock = {
                "run_id": run_id,
                "resource": resource,
                "lock_mode": rng.choice(modes),
            }
            rows.append({**lock, **timestamps, "released_at": end})
    return rows


@pytest.fixture
def listed(monkeypatch) -> list[int]:
    """Record the number of (hold, wait) pairs enumerated by each ``points_within`` call."""

    def points_within_spy(*args):
        pairs_df = timelines.points_within(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    pair_counts = []
    monkeypatch.setattr(locks, "points_within", points_within_spy)
    return pair_counts


def test_no_pairs_enumerated_when_waiters_retry_hot_resource(spark, tmp_path, listed):
    rng = random.Random(6)
    rows = make_random_locks(range(300), "a", True, ["EXCLUSIVE", "SHARED"])
    for run_id in range(290, 600):
        endpoints = sorted(rng.choices(range(500), k=2 * rng.randint(1, 5)))
        for start, end in zip(endpoints[::2], endpoints[1::2]):
            timestamps = {
                "requested_at": at(seconds=start),
                "released_at": at(seconds=end),
            }
            lock = {"run_id": run_id, "resource": "a", "lock_mode": "EXCLUSIVE"}
            rows.append({**lock, **timestamps, "acquired_at": None})
    data_dir = write_tables(tmp_path, lock_requests=rows)
    assert_matches_sql(
        lock_wait_blame(spark, data_dir), load_reference_sql(lock_wait_blame), data_dir
    )
    assert listed == [0]


def test_no_pairs_enumerated_when_holders_block_different_waiters_on_two_resources(
    spark, tmp_path, listed
):
    rows = make_random_locks(range(600), "ab", True, ["EXCLUSIVE"])
    rows += make_random_locks(range(590, 1_200), "ab", False, ["EXCLUSIVE", "SHARED"])
    data_dir = write_tables(tmp_path, lock_requests=rows)
    assert_matches_sql(
        lock_wait_blame(spark, data_dir), load_reference_sql(lock_wait_blame), data_dir
    )
    assert listed == [0]


def test_waiter_is_counted_once_across_counting_and_enumeration_paths(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(locks, "PAIRS_PER_SPAN", 1)
    modes = ["EXCLUSIVE", "SHARED"]
    rows = make_random_locks(range(80), "aabc", True, modes)
    rows += make_random_locks(range(60, 140), "abbc", False, modes)
    rows += make_random_locks(range(140, 200), "a", False, modes)
    data_dir = write_tables(tmp_path, lock_requests=rows)
    assert_matches_sql(
        lock_wait_blame(spark, data_dir, few_waits=0),
        load_reference_sql(lock_wait_blame),
        data_dir,
    )
