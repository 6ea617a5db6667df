"""Test sliced windows, as-of joins, quantiles and dependent jobs against plain Python results."""

import random
import statistics
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from realmscope.constants import AUTH_STEPS
from realmscope.operators import timelines
from realmscope.operators.quantiles import exact_quantiles
from realmscope.operators.timelines import asof_join, with_running
from realmscope.plans.failures import cause_pareto
from realmscope.plans.flows import compute_step_times
from realmscope.plans.metrics import metric_outliers
from realmscope.streaming.alerts import compute_burst_alerts
from tests.building import at, create_df, write_tables
from tests.comparing import assert_same_rows

EVENTS_SCHEMA = "key string, ts timestamp_ntz, id bigint, value bigint"


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    """Lower the minimum slice size so hot keys are sliced even in small test datasets."""
    monkeypatch.setattr(timelines, "MIN_SLICE_ROWS", 10)


def make_random_events(seed: int, count: int = 300) -> list[tuple]:
    """Generate events with a hot key, null keys and values, tied timestamps and empty slices."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot", "hot", "hot", "a", "b", f"rare{event_id % 9}", None]),
            at(hours=rng.choice([0, 1, 2, 7]), minutes=rng.randrange(0, 60, 5)),
            event_id,
            rng.choice([None, *range(-4, 9)]),
        )
        for event_id in range(count)
    ]


def group_events_by_key(
    events: list[tuple], descending: bool = False
) -> list[list[tuple]]:
    by_key = defaultdict(list)
    for event in sorted(events, key=lambda event: event[1:3], reverse=descending):
        by_key[event[0]].append(event)
    return list(by_key.values())


@pytest.mark.parametrize("exclusive", [False, True])
@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_span_slices(spark, descending, exclusive):
    events, expected = make_random_events(1), []
    for key_events in group_events_by_key(events, descending):
        for index, event in enumerate(key_events):
            window_rows = key_events[:index] if exclusive else key_events[: index + 1]
            values = [e[3] for e in window_rows if e[3] is not None]
            running = (
                (sum(values), min(values), max(values))
                if values
                else (None, None, None)
            )
            expected.append((*event, *running))

    value = F.col("value")
    result = with_running(
        create_df(spark, EVENTS_SCHEMA, events),
        keys=["key"],
        order=["ts", "id"],
        aggregates={
            "total": (F.sum, value),
            "least": (F.min, value),
            "most": (F.max, value),
        },
        descending=descending,
        exclusive=exclusive,
    )
    assert_same_rows(result.collect(), expected)


def test_hot_key_with_tied_timestamps_is_split_across_partitions_and_computed_once(
    spark,
):
    session = spark.newSession()
    udf_calls = spark.sparkContext.accumulator(0)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)

    @F.udf("bigint")
    def make_skewed_key(row_id):
        udf_calls.add(1)
        return row_id if row_id % 3 else -1

    df = session.range(3_000).select(
        make_skewed_key("id").alias("key"), F.lit(0).alias("ts")
    )
    numbered_df = with_running(df, ["key"], ["ts"], {"number": (F.sum, F.lit(1))})
    rows = numbered_df.withColumn("task", F.spark_partition_id()).collect()
    hot_key_rows = [row for row in rows if row.key == -1]
    assert sorted(row.number for row in hot_key_rows) == list(range(1, 1_001))
    assert len({row.task for row in hot_key_rows}) >= 3 and udf_calls.value == 3_000


@pytest.mark.parametrize("descending", [False, True])
def test_segments_are_merged_across_slices(spark, descending):
    events, expected = make_random_events(2), []
    for key_events in group_events_by_key(events, descending):
        boundaries = [
            0,
            *(i for i, e in enumerate(key_events) if i and e[3] == 0),
            len(key_events),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            ids = [event[2] for event in key_events[start:end]]
            expected.append((key_events[0][0], len(ids), min(ids), max(ids)))

    segment_start = F.when(F.col("value") == 0, F.struct("ts", "id"))
    segmented_df = with_running(
        create_df(spark, EVENTS_SCHEMA, events),
        keys=["key"],
        order=["ts", "id"],
        aggregates={"opener": (F.min if descending else F.max, segment_start)},
        descending=descending,
    )
    result = segmented_df.groupBy("key", "opener").agg(
        F.count("*"), F.min("id"), F.max("id")
    )
    result = result.drop("opener")
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("within", [None, timedelta(minutes=10), timedelta(hours=5)])
@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_finds_the_nearest_event(spark, forward, within):
    rows = make_random_events(3)
    events = make_random_events(4, count=60)
    expected = []
    for row in rows:
        distances = [((e[1] - row[1]) * (1 if forward else -1), e) for e in events]
        candidates = [
            event[1:]
            for distance, event in distances
            if row[0] and event[0] == row[0]
            if timedelta() <= distance <= (within or timedelta.max)
        ]
        expected.append(
            (*row, *(min if forward else max)(candidates, default=(None, None, None)))
        )

    right = create_df(spark, EVENTS_SCHEMA, events).toDF(
        "key", "at", "event_id", "payload"
    )
    result = asof_join(
        create_df(spark, EVENTS_SCHEMA, rows),
        right,
        ["key"],
        "ts",
        "at",
        forward,
        within,
    )
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize(
    "max_group_rows", [1000, 30], ids=["folded", "hot keys followed"]
)
def test_raises_one_alert_per_cooldown_period(spark, max_group_rows):
    events = [e for e in make_random_events(5) if e[0]]
    cooldown = timedelta(minutes=10)
    expected = []
    for key_events in group_events_by_key(events):
        key_alerts = []
        for key, ts, message_id, _ in key_events:
            if not key_alerts or ts >= key_alerts[-1][1] + cooldown:
                key_alerts.append([key, ts, message_id, 0])
            else:
                key_alerts[-1][3] += 1
        expected += key_alerts

    failures = create_df(spark, EVENTS_SCHEMA, events).toDF(
        "principal", "ts", "message_id", "code"
    )
    alerts = compute_burst_alerts(
        failures.withColumn("code", F.lit("KRB-1")), max_group_rows
    )
    result = alerts.select("principal", "raised_at", "message_id", "suppressed")
    assert_same_rows(result.collect(), expected)


def test_step_times_handle_cascading_out_of_order_messages(spark):
    # Each message type occurs just before the previous step, then again in the correct order.
    rows = [(1, at(seconds=10), "AS_REQ")]
    for step, msg_type in enumerate(AUTH_STEPS[1:], start=1):
        rows += [
            (1, at(seconds=10 * step - 1), msg_type),
            (1, at(seconds=10 * step + 10), msg_type),
        ]
    rows += [(2, at(), msg_type) for msg_type in AUTH_STEPS]
    rows += [
        (3, at(seconds=5), "AS_REQ"),
        (3, at(), "AS_REP"),
        (3, at(seconds=9), "TGS_REQ"),
    ]
    rows += [(4, at(), "AS_REP")]

    result = compute_step_times(
        create_df(spark, "flow_id int, ts timestamp_ntz, msg_type string", rows)
    )
    assert_same_rows(
        result.collect(),
        [
            (1, *(at(seconds=10 * step) for step in range(1, 7)), 6),
            (2, *[at()] * 6, 6),
            (3, at(seconds=5), *[None] * 5, 1),
            (4, *[None] * 6, 0),
        ],
    )


def make_random_readings() -> list[tuple]:
    rng = random.Random(6)
    values = [
        0.0,
        -0.0,
        1e-9,
        5.0,
        5.0,
        5.001,
        -3e12,
        *(rng.gauss(0, 50) for _ in range(60)),
    ]
    keys = ["hot"] * 200 + ["warm"] * 41 + ["few"] * 4 + ["one"]
    return [(key, rng.choice(values)) for key in keys]


@pytest.mark.parametrize(
    "max_group_rows", [1000, 20], ids=["built in", "hot groups ranked"]
)
def test_quantiles_are_exact(spark, max_group_rows):
    rows = [*make_random_readings(), ("hot", None), *[("blank", None)] * 30]
    levels = {"least": 0.0, "median": 0.5, "p95": 0.95, "most": 1.0}
    expected = []
    for key in {key for key, _ in rows}:
        values = [value for k, value in rows if k == key and value is not None]
        if values:
            expected.append((key, *np.quantile(values, list(levels.values())).tolist()))

    histogram = (
        create_df(spark, "key string, value double", rows)
        .groupBy("key", "value")
        .count()
    )
    result = exact_quantiles(histogram, ["key"], "value", levels, max_group_rows)
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize(
    "max_group_rows", [1000, 20], ids=["built in", "hot groups ranked"]
)
def test_median_and_mad_are_exact(spark, tmp_path, max_group_rows):
    rows = make_random_readings()
    samples = []
    expected = []
    for minute, (key, value) in enumerate(rows):
        samples.append({"metric": key, "reading": value, "ts": at(minutes=minute)})
        values = [v for k, v in rows if k == key]
        median = statistics.median(values)
        mad = statistics.median(abs(v - median) for v in values)
        if mad and value != median:
            expected.append((key, at(minutes=minute), value, median, mad))

    data_dir = write_tables(tmp_path, metric_samples=samples)
    outliers = metric_outliers(
        spark, data_dir, 0, min_readings=1, max_group_rows=max_group_rows
    )
    result = outliers.select("metric", "ts", "reading", "series_median", "series_mad")
    assert_same_rows(result.collect(), expected)


def test_pareto_includes_causes_only_until_threshold_is_reached(spark, tmp_path):
    failures = [{"error_code": code} for code in "C" * 20 + "A" * 60 + "B" * 20]
    causes = [{"code": code, "cause": code.lower()} for code in "ABC"]
    data_dir = write_tables(tmp_path, auth_messages=failures, error_dictionary=causes)
    assert_same_rows(
        cause_pareto(spark, data_dir).collect(),
        [
            ("a", 60, 1, 0.6, 0.6, True),
            ("b", 20, 2, 0.2, 0.8, True),
            ("c", 20, 3, 0.2, 1.0, False),
        ],
    )
