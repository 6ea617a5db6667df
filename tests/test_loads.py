"""Tests for shuffles, scan counts and edge-case handling in the streaming load jobs."""

import math
import re
from pathlib import Path

import pytest
from pyspark.sql.streaming import StreamingQuery

from realmscope.sources.storage import replace_parts
from realmscope.streaming import loads
from tests.building import at, write_parquet_file, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, load_reference_sql


@pytest.fixture
def history_plan(spark, tmp_path, monkeypatch):
    """Return a function that loads readings and returns the merge plan (broadcast off by default)."""
    plans = []

    def spy_replace_parts(df, *args) -> None:
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        plans.append(plan.partition("== Initial Plan ==")[0])
        replace_parts(df, *args)

    def run_load(readings: list[dict], spark_conf: dict) -> str:
        session = spark.newSession()
        job = loads.metric_history_load
        inbox = tmp_path / "inbox"
        for key, value in {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            **spark_conf,
        }.items():
            session.conf.set(key, value)
        data_dir = write_tables(tmp_path / "data", metric_samples=readings)
        write_parquet_file(inbox / "0.parquet", "metric_samples", readings)
        original_conf = session.conf.getAll
        assert_matches_sql(
            job(session, data_dir, inbox=str(inbox)), load_reference_sql(job), data_dir
        )
        assert session.conf.getAll == original_conf
        return plans[-1]

    monkeypatch.setattr(loads, "replace_parts", spy_replace_parts)
    return run_load


def test_hourly_aggregation_adds_no_extra_shuffle(history_plan, monkeypatch):
    monkeypatch.setattr(loads, "PARTITION_READINGS", 20, raising=False)
    readings = [
        {"host_id": n % 9, "ts": at(minutes=n), "reading": n / 4} for n in range(300)
    ]
    plan = history_plan(readings, {})
    assert "LeftSemi" in plan and "Exchange" not in plan.partition("LeftSemi")[0]
    assert set(re.findall(r"hashpartitioning\(.*?, (\d+)\)", plan)) == {"15"}


def test_small_batch_is_rebalanced_before_sorting(history_plan):
    plan = history_plan([{"ts": at()}], {"spark.sql.autoBroadcastJoinThreshold": "10m"})
    assert "BroadcastHashJoin" in plan and "REBALANCE" in plan.partition("LeftSemi")[0]


def test_skewed_series_is_split_across_tasks(history_plan):
    hot_readings = [
        {"ts": at(microseconds=7_919 * n), "reading": math.sin(n)}
        for n in range(20_000)
    ]
    other_readings = [{"host_id": n, "ts": at()} for n in range(2, 100)]
    spark_conf = {
        "spark.sql.files.maxRecordsPerFile": 2_000,
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    assert "skew=true" in history_plan(hot_readings + other_readings, spark_conf)


def test_metric_history_load_deduplicates_readings_and_drops_null_keys(
    spark, tmp_path, out_dir
):
    samples = [(0, 2.0), (0, 1.0), (1, 5.0), (2, None), (3, math.nan), (60, math.inf)]
    readings = [
        {"ts": at(minutes=minute), "reading": value} for minute, value in samples
    ]
    readings += [
        {"ts": at(), column: None}
        for column in ("host_id", "component", "metric", "ts")
    ]
    expected = [
        (1, "hive", "up", at(), 2, 2, 1, 1.0, 5.0, 3.0, 5.0),
        (1, "hive", "up", at(hours=1), 0, 1, 0, None, None, None, None),
    ]
    for batch_id, batch in enumerate([readings * 3, [], readings]):
        write_parquet_file(
            tmp_path / "inbox" / f"{batch_id}.parquet", "metric_samples", batch
        )
        history_df = loads.metric_history_load(
            spark, "", out_dir, str(tmp_path / "inbox")
        )
        assert_same_rows(history_df.collect(), expected)


def test_auth_trail_load_scans_batch_twice(spark, tmp_path, out_dir, monkeypatch):
    original_await = StreamingQuery.awaitTermination
    input_row_counts = []

    def await_and_record_counts(query) -> None:
        original_await(query)
        input_row_counts.extend(
            progress.numInputRows for progress in query.recentProgress
        )

    monkeypatch.setattr(StreamingQuery, "awaitTermination", await_and_record_counts)
    messages = [{"flow_id": n % 10 or None, "principal": "p"} for n in range(100)]
    write_parquet_file(tmp_path / "inbox" / "0.parquet", "auth_messages", messages)
    summary_df = loads.auth_trail_load(spark, "", out_dir, str(tmp_path / "inbox"))
    assert dict(summary_df.select("verdict", "messages").collect()) == {
        "accepted": 90,
        "no_flow": 10,
    }
    assert sum(input_row_counts) == 2 * len(messages)
    output_dirs = {path.name for path in Path(out_dir).iterdir() if path.is_dir()}
    assert output_dirs == {"checkpoint", "trail", "quarantine"}


def test_messages_load_once_across_empty_single_verdict_and_repeated_batches(
    spark, tmp_path, out_dir
):
    valid = {"message_id": 9, "flow_id": 1, "principal": "p"}
    invalid = {"message_id": 10, "flow_id": 1, "ts": at(days=-1), "received_at": at()}
    null_type = valid | {"message_id": 11, "msg_type": None}
    null_ts = {"message_id": 12, "ts": None}
    batches = [
        [],
        [invalid, invalid],
        [valid, valid],
        [valid, invalid, null_type, null_ts, null_ts],
    ]
    for batch_id, batch in enumerate(batches):
        write_parquet_file(
            tmp_path / "inbox" / f"{batch_id}.parquet", "auth_messages", batch
        )
        summary_df = loads.auth_trail_load(spark, "", out_dir, str(tmp_path / "inbox"))
    assert_same_rows(
        summary_df.collect(),
        [
            (at().date(), "accepted", 2, 0, at(), at()),
            (at(days=-1).date(), "no_principal", 1, 1, at(days=-1), at(days=-1)),
            (None, "no_flow", 1, 0, None, None),
        ],
    )
