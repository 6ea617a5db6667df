"""Time span operators and jobs, checked against a minute-by-minute reference calculation."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from realmscope.operators.timelines import merge_spans, points_within, sum_over_windows
from realmscope.plans.locks import lock_peak_contention, lock_wait_blame
from realmscope.plans.runs import jobs_outside_ticket_cover
from tests.building import at, create_df, write_tables
from tests.comparing import assert_same_rows

MICROS_PER_MINUTE = 60_000_000


def make_random_spans(seed: int, count: int) -> list[tuple]:
    """Generate (key, id, start, end) spans in minutes; many touch, nest or cross several slices."""
    rng, spans = random.Random(seed), []
    for span_id in range(count):
        start = rng.randrange(0, 600, 10)
        key = rng.choice(["hot", "hot", "hot", "a", f"only{seed}", None])
        spans.append((key, span_id, start, start + rng.choice([10, 10, 20, 60, 200])))
    return spans


def create_spans_df(spark, spans):
    rows = [
        (key, id, at(minutes=start), at(minutes=end)) for key, id, start, end in spans
    ]
    return create_df(
        spark, "key string, id int, start timestamp_ntz, end timestamp_ntz", rows
    )


def minutes(span) -> set[int]:
    return set(range(span[2], span[3]))


def filter_spans_by_key(window, spans):
    return [span for span in spans if span[0] == window[0] and window[0] is not None]


def test_adjacent_spans_are_merged_only_when_requested(spark):
    spans = [
        (0, 300),
        (10, 20),
        (130, 140),
        (300, 310),
        (400, 400),
        (500, 450),
        (600, 610),
    ]
    spans_df = create_spans_df(spark, [("k", 0, *span) for span in spans])

    def make_expected(*merged_spans):
        return [
            ("k", at(minutes=start), at(minutes=end), n)
            for start, end, n in merged_spans
        ]

    default_df = merge_spans(spans_df, ["key"])
    adjacent_df = merge_spans(spans_df, ["key"], touching=True)
    assert_same_rows(
        default_df.collect(), make_expected((0, 300, 3), (300, 310, 1), (600, 610, 1))
    )
    assert_same_rows(adjacent_df.collect(), make_expected((0, 310, 4), (600, 610, 1)))


def test_peak_concurrency(spark, tmp_path):
    spans = [span for span in make_random_spans(1, 80) if span[0]]
    expected = []
    for key in {span[0] for span in spans}:
        key_spans = filter_spans_by_key((key,), spans)
        concurrency = Counter(minute for span in key_spans for minute in minutes(span))
        peak = max(concurrency.values())
        first_peak_minute = min(
            minute for minute, count in concurrency.items() if count == peak
        )
        expected.append(
            (key, len(key_spans), peak, at(minutes=first_peak_minute), peak)
        )
    locks = [
        {
            "resource": key,
            "requested_at": at(minutes=start),
            "released_at": at(minutes=end),
        }
        for key, _, start, end in spans
    ]
    result = lock_peak_contention(spark, write_tables(tmp_path, lock_requests=locks))
    assert_same_rows(result.collect(), expected)


def test_window_sums_include_both_bounds(spark):
    windows = make_random_spans(2, 60)
    events = make_random_spans(3, 150)
    expected = [
        (
            w[1],
            sum(e[1] for e in filter_spans_by_key(w, events) if w[2] <= e[2] <= w[3]),
        )
        for w in windows
    ]
    result = sum_over_windows(
        create_spans_df(spark, windows),
        create_spans_df(spark, events),
        ["key"],
        "start",
        {"total": F.col("id")},
    )
    assert_same_rows(result.select("id", "total").collect(), expected)


def test_uncovered_time(spark, tmp_path):
    windows = make_random_spans(4, 80)
    tickets = make_random_spans(5, 25)
    expected = []
    for window in windows:
        uncovered = minutes(window).difference(
            *map(minutes, filter_spans_by_key(window, tickets))
        )
        if uncovered:
            expected.append(
                (
                    window[1],
                    window[0],
                    at(minutes=min(uncovered)),
                    len(uncovered) * MICROS_PER_MINUTE,
                )
            )
    runs = [
        {
            "run_id": n,
            "principal": key,
            "submitted_at": at(minutes=a),
            "finished_at": at(minutes=b),
        }
        for key, n, a, b in windows
    ]
    logins = [
        {
            "principal": key,
            "ts": at(minutes=start),
            "ticket": {"expires_at": at(minutes=end)},
        }
        for key, _, start, end in tickets
    ]
    data_dir = write_tables(tmp_path, job_runs=runs, auth_messages=logins)
    result = jobs_outside_ticket_cover(spark, data_dir, longer_than=timedelta())
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("few_waits", [1000, 0], ids=["compared", "swept"])
def test_each_hold_wait_overlap_is_attributed_once(spark, tmp_path, few_waits):
    holds, waits = ([s for s in make_random_spans(seed, 90) if s[0]] for seed in (6, 7))
    expected = []
    for run_id in range(60):
        overlaps = [
            (wait[1] % 70, wait[0], overlap_minutes)
            for hold in holds
            for wait in filter_spans_by_key(hold, waits)
            if hold[1] % 60 == run_id != wait[1] % 70
            if (overlap_minutes := len(minutes(hold) & minutes(wait)))
        ]
        if overlaps:
            waiters, resources, durations = zip(*overlaps)
            expected.append(
                (run_id, len(set(waiters)), len(set(resources)), sum(durations) * 60.0)
            )

    locks = [
        {
            "run_id": span_id % num_runs,
            "resource": key,
            "requested_at": at(minutes=start),
            "acquired_at": at(minutes=start) if spans is holds else None,
            "released_at": at(minutes=end),
        }
        for spans, num_runs in ((holds, 60), (waits, 70))
        for key, span_id, start, end in spans
    ]
    data_dir = write_tables(tmp_path, lock_requests=locks)
    result = lock_wait_blame(spark, data_dir, few_waits=few_waits).drop(
        "engine", "principal"
    )
    assert_same_rows(result.collect(), expected)


def test_points_are_joined_across_tiles(spark):
    windows = make_random_spans(8, 40)
    points = make_random_spans(9, 150)
    expected = [
        (w[1], p[1])
        for w in windows
        for p in filter_spans_by_key(w, points)
        if w[2] <= p[2] <= w[3]
    ]
    points_df = create_spans_df(spark, points).drop("end").toDF("key", "point", "ts")
    result = points_within(
        create_spans_df(spark, windows), points_df, ["key"], "ts", tile_rows=4
    )
    assert_same_rows(result.select("id", "point").collect(), expected)
