"""Tests for skewed joins and the physical plans of report queries."""

import logging

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realmscope.operators import joins, timelines
from realmscope.operators.joins import lookup_by_keys, split_hot_keys, tiled_join
from realmscope.operators.timelines import with_running
from realmscope.plans.cases import case_exact_duplicates
from realmscope.plans.flows import request_reply_pairs, stuck_requests
from realmscope.plans.query_tuning import guarded_lookup_join, join_skew_profile
from realmscope.plans.tickets import ticket_validity_at_use
from tests.building import at, create_df, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, load_reference_sql


@pytest.fixture
def cramped(spark, monkeypatch):
    """Return a session with auto-broadcast disabled and skew thresholds lowered for small tables."""
    monkeypatch.setattr(timelines, "MIN_SLICE_ROWS", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    return session


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory) -> str:
    """Write 60,000 requests and cases, half sharing a hot key (flow and principal, or case body)."""
    keys = [0 if i % 2 == 0 else i for i in range(60_000)]
    tables = {
        "auth_messages": [
            {
                "msg_type": "AS_REQ",
                "flow_id": key,
                "principal": str(key),
                "ts": at(seconds=i),
            }
            for i, key in enumerate(keys)
        ],
        "case_revisions": [
            {"case_path": str(n), "body": str(key)} for n, key in enumerate(keys)
        ],
        "principal_dump": [{"principal": str(key)} for key in range(30_000)],
    }
    source_dir = write_tables(tmp_path_factory.mktemp("single"), **tables)
    data_dir = tmp_path_factory.mktemp("skewed")
    for table in tables:
        df = spark.read.parquet(f"{source_dir}/{table}.parquet")
        df.repartition(8).write.parquet(f"{data_dir}/{table}.parquet")
    return str(data_dir)


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_max_partition_fraction(df: DataFrame) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "job", [request_reply_pairs, stuck_requests, case_exact_duplicates]
)
def test_join_to_aggregate_splits_skewed_partition(cramped, skewed_dir, capsys, job):
    result_df = job(cramped, skewed_dir)
    result_df.collect()
    assert "skew=true" in get_query_plan(result_df, capsys)


def test_salting_distributes_hot_principal_across_partitions(cramped, skewed_dir):
    joined_df = guarded_lookup_join(cramped, skewed_dir, max_rows=10)
    assert tuple(joined_df.agg(F.count("*"), F.count_if("registered")).first()) == (
        60_000,
        45_000,
    )
    assert get_max_partition_fraction(joined_df) < 0.35


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(600).select(
        F.when(F.col("id") < 500, 0).otherwise(F.col("id")), "id"
    )
    pairs_df = tiled_join(
        skewed_df.toDF("key", "a"), skewed_df.toDF("key", "b"), "key", tile_rows=10
    )
    assert pairs_df.count() == pairs_df.distinct().count() == 500 * 500 + 100
    assert get_max_partition_fraction(pairs_df) < 0.35


@pytest.mark.parametrize(
    ("max_rows", "max_bytes", "verdict"),
    [(2, 2000, "small"), (1, 2000, "large"), (2, 1000, "large")],
)
def test_broadcast_guard_checks_row_and_byte_limits(
    spark, tmp_path, caplog, max_rows, max_bytes, verdict
):
    data_dir = write_tables(
        tmp_path, principal_dump=[{"principal": char * 600} for char in "xy"]
    )
    with caplog.at_level(logging.INFO, "realmscope"):
        guarded_lookup_join(spark, data_dir, max_rows, max_bytes)
    assert f"treated as {verdict}" in caplog.text


@pytest.mark.parametrize(
    ("max_rows", "report", "join"),
    [
        (1000, "small and broadcast", "BroadcastHashJoin"),
        (3, "large and shuffled", "SortMergeJoin"),
    ],
)
def test_broadcast_guard_changes_join_strategy_but_not_results(
    spark, awkward_dir, caplog, capsys, max_rows, report, join
):
    with caplog.at_level(logging.INFO, "realmscope"):
        joined_df = guarded_lookup_join(spark, awkward_dir, max_rows)
    assert report in caplog.text
    assert join in get_query_plan(joined_df, capsys)
    assert_matches_sql(joined_df, load_reference_sql(guarded_lookup_join), awkward_dir)


def test_skew_profile_predicts_join_row_count(spark, awkward_dir):
    left_df = spark.read.parquet(f"{awkward_dir}/auth_messages.parquet")
    right_df = spark.read.parquet(f"{awkward_dir}/keytab_scans.parquet")
    predicted_count = (
        join_skew_profile(spark, awkward_dir).agg(F.sum("joined_rows")).first()[0]
    )
    assert predicted_count == left_df.join(right_df, "principal").count()


def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, sample_dir, capsys, monkeypatch
):
    def explain_and_checkpoint(df: DataFrame) -> DataFrame:
        df.explain("formatted")
        return original_checkpoint(df)

    original_checkpoint = type(spark.range(0)).checkpoint
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", explain_and_checkpoint)
    plan = get_query_plan(ticket_validity_at_use(spark, sample_dir), capsys)
    assert "EqualTo(msg_type,TGS_REQ)" in plan and "EqualTo(msg_type,AS_REP)" in plan
    assert "ticket:struct<expires_at:timestamp_ntz>" in plan and "enctype" not in plan
    assert "LessThanOrEqual(ts," in get_query_plan(
        stuck_requests(spark, sample_dir), capsys
    )


def test_running_total_distributes_hot_key_across_partitions(cramped, skewed_dir):
    messages_df = cramped.read.parquet(f"{skewed_dir}/auth_messages.parquet")
    numbered_df = with_running(
        messages_df, ["principal"], ["ts"], {"number": (F.sum, F.lit(1))}
    )
    assert numbered_df.agg(F.max("number")).first()[0] == 30_000
    assert get_max_partition_fraction(numbered_df.filter(F.col("number") > 0)) < 0.2


@pytest.mark.parametrize(
    ("pushed", "broadcast_bytes", "step"),
    [
        (9, 0, "PushedFilters: [In(id"),
        (2, 99, "BroadcastHashJoin"),
        (2, 3, "SortMergeJoin"),
    ],
)
def test_lookup_returns_same_rows_for_every_strategy(
    spark, monkeypatch, out_dir, pushed, broadcast_bytes, step
):
    monkeypatch.setattr(joins, "MAX_PUSHED_VALUES", pushed)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    create_df(spark, "n int, id int", [(n, n // 2) for n in range(40)]).write.parquet(
        out_dir
    )
    keys_df = create_df(spark, "id int", [(3,), (3,), (11,), (99,), (None,)])
    result_df = lookup_by_keys(spark.read.parquet(out_dir), keys_df)
    assert step in result_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(result_df.collect(), [(6, 3), (7, 3), (22, 11), (23, 11)])


def test_split_hot_keys_isolates_all_rows_of_hot_key(spark):
    df = create_df(spark, "key int", [(n % 3 and n,) for n in range(9_000)])
    cold_df, hot_df = split_hot_keys(df, ["key"], 1_000)
    assert (cold_df.count(), hot_df.groupBy("key").count().collect()) == (
        6_000,
        [(0, 3_000)],
    )
    assert split_hot_keys(df, ["key"], 9_000) == (df, None)
