"""Failure factor analysis, checked against a brute-force search of all 63 factor combinations."""

import itertools
import random
from collections import Counter
from fractions import Fraction

from realmscope.operators.segments import find_high_lift_segments
from realmscope.plans.failures import failure_factor_analysis
from tests.building import create_df, write_tables
from tests.comparing import assert_same_rows


def enumerate_subsets(conditions) -> list[frozenset]:
    sizes = range(1, len(conditions) + 1)
    return [
        frozenset(subset)
        for size in sizes
        for subset in itertools.combinations(conditions, size)
    ]


def test_minimal_segments_match_brute_force(spark):
    rng, rows = random.Random(0), []
    for _ in range(2_500):
        a, b, c, d, e, f = values = [
            rng.choice([0, 0, 1, 1, 2, None]) for _ in range(6)
        ]
        patterns = {
            "pair": a == b == 2,
            "triple": c == d == e == 1,
            "unknown": f is None and a == 0,
        }
        patterns |= {
            "all six": not any(v != 0 for v in values),
            "noise": rng.random() < 0.03,
        }
        outcome = next((name for name, matches in patterns.items() if matches), None)
        rows.append((*values, outcome, rng.randint(1, 4)))

    sizes = Counter()
    case_counts = Counter()
    totals = Counter()
    for *values, outcome, count in rows:
        totals[outcome] += count
        for segment in enumerate_subsets(
            [item for item in enumerate(values) if item[1] is not None]
        ):
            sizes[segment] += count
            case_counts[outcome, segment] += count
    lifts = {
        (outcome, segment): lift
        for (outcome, segment), n in case_counts.items()
        if outcome and n >= 5 and 20 * n >= totals[outcome]
        if (lift := Fraction(n * totals.total(), sizes[segment] * totals[outcome])) >= 3
    }
    expected = [
        (
            name,
            *map(dict(segment).get, range(6)),
            sizes[segment],
            case_counts[name, segment],
            float(lift),
        )
        for (name, segment), lift in lifts.items()
        if not any(
            (name, subset) in lifts for subset in enumerate_subsets(segment)[:-1]
        )
    ]
    schema = "a int, b int, c int, d int, e int, f int, outcome string, count bigint"
    result = find_high_lift_segments(
        create_df(spark, schema, rows), list("abcdef"), 3, 5, 0.05
    )
    assert_same_rows(result.collect(), expected)
    assert {1, 2, 3} <= {6 - row.count(None) for row in expected} and len(lifts) > len(
        expected
    )


def test_lift_threshold_is_inclusive_and_null_factors_are_ignored(spark, tmp_path):
    hosts = [
        {"host_id": 1, "java_version": "8", "jce_policy": False},
        {"host_id": 2, "java_version": "8", "jce_policy": True},
        {"host_id": 3, "java_version": "11", "jce_policy": False},
        {"host_id": 4, "java_version": "8"},
    ]
    reply_counts = {
        (1, " krb-1"): 7,
        (1, None): 3,
        (2, None): 7,
        (3, None): 7,
        (4, "KRB-9"): 6,
    }
    replies = [
        {"host_id": host, "error_code": code}
        for host, code in Counter(reply_counts).elements()
    ]
    data_dir = write_tables(
        tmp_path,
        auth_messages=replies,
        host_facts=hosts,
        error_dictionary=[
            {"code": "KRB-1", "subtree": "cipher", "cause": "no policy files"}
        ],
    )
    actual = failure_factor_analysis(spark, data_dir).collect()
    assert_same_rows(
        actual, [("cipher", None, None, "8", False, None, None, 10, 7, 3.0)]
    )
