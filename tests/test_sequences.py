"""Funnel matching within a time limit, checked against brute-force enumeration."""

import random
from datetime import timedelta

import pytest

from realmscope.constants import AUTH_STEPS
from realmscope.operators import timelines
from realmscope.operators.sequences import find_best_funnel_matches
from realmscope.plans.flows import auth_deadline_check
from tests.building import at, create_df, write_tables
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("max_key_rows", [1_000_000, 40])
def test_best_funnel_match_agrees_with_brute_force(spark, monkeypatch, max_key_rows):
    monkeypatch.setattr(timelines, "MIN_SLICE_ROWS", 50)
    rng = random.Random(0)
    flow_specs = [(600, 2_000), *((rng.randrange(25), 14) for _ in range(120))]
    flows = [
        [(rng.randint(1, 4), rng.randrange(span)) for _ in range(n)]
        for n, span in flow_specs
    ]

    expected = []
    for flow, events in enumerate(flows):
        starts = sorted({time for step, time in events if step == 1})
        matches = [[start] for start in starts]
        for times in matches:
            next_times = {time for step, time in events if step == len(times) + 1}
            matches += [
                [*times, time]
                for time in next_times
                if times[-1] <= time <= times[0] + 5
            ]
        if matches:
            best = min(
                matches, key=lambda times: (-len(times), times[-1] - times[0], times[0])
            )
            attempt_stats = (
                len(starts),
                at(seconds=best[0]),
                starts.index(best[0]) + 1,
            )
            expected.append(
                (flow, *attempt_stats, len(best), timedelta(seconds=best[-1] - best[0]))
            )

    rows = [
        (n, step, at(seconds=time))
        for n, events in enumerate(flows)
        for step, time in events
    ]
    events_df = create_df(spark, "flow int, step int, ts timestamp_ntz", rows)
    result = find_best_funnel_matches(
        events_df, ["flow"], 4, timedelta(seconds=5), max_key_rows
    )
    assert_same_rows(result.collect(), expected)


def test_finds_retry_that_completes_within_deadline(spark, tmp_path):
    def make_attempt(flow: int, *seconds: float) -> list[dict]:
        step_times = zip(AUTH_STEPS, seconds)
        return [
            {"flow_id": flow, "msg_type": step, "ts": at(seconds=n)}
            for step, n in step_times
        ]

    messages = make_attempt(1, 0, 1) + make_attempt(1, 30, 31, 31, 32, 33, 35)
    messages += make_attempt(2, 0, 1, 2, 3, 4, 5.000001) + make_attempt(3, 0, 0, 0)[1:]
    messages += [
        *make_attempt(4, 0),
        {"flow_id": 4, "msg_type": "AS_REP", "error_code": "KRB-1"},
    ]
    assert_same_rows(
        auth_deadline_check(
            spark, write_tables(tmp_path, auth_messages=messages)
        ).collect(),
        [
            (1, 2, 2, at(seconds=30), 6, 5_000_000, True),
            (2, 1, 1, at(), 5, 4_000_000, False),
            (4, 1, 1, at(), 1, 0, False),
        ],
    )
