"""Tests for jobs with no exact SQL equivalent: sketches, digests, models and incident detection."""

import math
import random
from datetime import datetime, timedelta
from importlib import resources

import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from realmscope.plans.cases import case_class_model
from realmscope.plans.incidents import incident_cause_ranking
from realmscope.plans.replicas import replica_bucket_diff
from realmscope.plans.runs import job_failure_model
from realmscope.plans.traffic import (
    active_principals_approx,
    clock_offset_quantiles_approx,
    heavy_requesters_approx,
)
from tests.building import at, write_tables
from tests.comparing import assert_same_rows, connect_duckdb


def query(data_dir: str, name: str) -> list[tuple]:
    sql_file = resources.files("realmscope.plans") / "sql" / f"{name}.sql"
    with connect_duckdb(data_dir) as conn:
        return conn.sql(sql_file.read_text()).fetchall()


@pytest.mark.parametrize(
    "job",
    [
        active_principals_approx,
        case_class_model,
        clock_offset_quantiles_approx,
        heavy_requesters_approx,
        incident_cause_ranking,
        job_failure_model,
        replica_bucket_diff,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_clock_quantile_rank_error_is_within_half_percent(spark, large_dir):
    exact_rows = query(large_dir, "exact_clock_errors")
    rows = clock_offset_quantiles_approx(spark, large_dir).collect()
    rows_by_key = {(row.server, row.day): row for row in rows}
    assert len(rows_by_key) == len(exact_rows)
    for server, day, values in exact_rows:
        row, n = rows_by_key[server, day], len(values)
        assert (row.samples, row.max_us) == (n, values[-1])
        for quantile, estimate in (
            (0.5, row.p50_us),
            (0.9, row.p90_us),
            (0.99, row.p99_us),
        ):
            lower = math.floor((quantile - 0.005) * n)
            upper = math.ceil((quantile + 0.005) * n)
            assert estimate in values[max(lower - 1, 0) : upper]


def test_distinct_principal_estimates_are_accurate_and_reuse_stored_sketches(
    spark, large_dir, empty_dir, out_dir
):
    daily = query(large_dir, "exact_daily_principals")

    def expected(row, days: int) -> object:
        window = [(row.server, row.day - timedelta(offset)) for offset in range(days)]
        names = {
            name
            for server, day, seen in daily
            if (server, day) in window
            for name in seen
        }
        return pytest.approx(len(names), rel=0.03, abs=1)

    rows = active_principals_approx(spark, large_dir, out_dir).collect()
    assert len(rows) == len(daily)
    assert all(
        (r.principals_day, r.principals_week) == (expected(r, 1), expected(r, 7))
        for r in rows
    )
    two_week_rows = active_principals_approx(
        spark, empty_dir, out_dir, days=14
    ).collect()
    assert len(two_week_rows) == len(daily)
    assert all(row.principals_week == expected(row, 14) for row in two_week_rows)


def test_late_arriving_rows_merge_into_stored_sketches_idempotently(
    spark, tmp_path, out_dir
):
    on_time = [{"principal": f"user{n}"} for n in range(100)]
    on_time.append({"principal": "user0", "server": "hive"})
    active_principals_approx(
        spark, write_tables(tmp_path / "first", auth_messages=on_time), out_dir
    )
    late_dir = write_tables(
        tmp_path / "late", auth_messages=[{"principal": "straggler"}]
    )
    for _ in range(2):
        rows = active_principals_approx(spark, late_dir, out_dir).collect()
        assert_same_rows(
            rows, [("kdc01", at().date(), 101, 101), ("hive", at().date(), 1, 1)]
        )


def assert_counts_within_tolerance(rows, counts: dict[str, int], total: int) -> None:
    reported = {row.principal for row in rows}
    assert {name for name, n in counts.items() if n >= total * 0.002} <= reported
    assert reported <= {name for name, n in counts.items() if n >= total * 0.001}
    for row in rows:
        assert row.total_requests == total
        assert abs(row.requests - counts[row.principal]) <= total * 0.001


def test_heavy_requesters_match_exact_counts_within_tolerance(spark, large_dir):
    counts = dict(query(large_dir, "exact_request_counts"))
    rows = heavy_requesters_approx(spark, large_dir).collect()
    assert_counts_within_tolerance(rows, counts, sum(counts.values()))


def test_heavy_requesters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    row_id = F.col("id")
    principal = (
        F.when(row_id % 500 == 0, "just heavy")
        .when(row_id % 1250 == 1, "too light")
        .otherwise(row_id.cast("string"))
    )
    messages = spark.range(1_000_000).select(
        principal.alias("principal"), F.lit("AS_REQ").alias("msg_type")
    )
    messages.write.parquet(f"{tmp_path}/auth_messages.parquet")
    counts = {"just heavy": 2000, "too light": 800}
    assert_counts_within_tolerance(
        heavy_requesters_approx(spark, str(tmp_path)).collect(), counts, 1_000_000
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_bucket_diff_reports_exactly_the_mismatched_buckets(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = query(data_dir, "differing_buckets")
    rows = replica_bucket_diff(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(
        row.primary_digest and row.primary_digest != row.standby_digest for row in rows
    )


def test_case_classifier_is_accurate_on_holdout_set(spark, large_dir, out_dir):
    rows = case_class_model(spark, large_dir, out_dir).collect()
    correct = [
        row.predicted_class == row.given_class for row in rows if row.given_class
    ]
    assert sum(correct) / len(correct) >= 0.75
    assert all(0 <= row.confidence <= 1 for row in rows)
    metrics = spark.read.parquet(f"{out_dir}/accuracy").collect()
    assert_same_rows(metrics, [(len(correct), sum(correct) / len(correct))])
    assert PipelineModel.load(f"{out_dir}/model").stages


def test_holdout_labels_do_not_leak_into_case_classifier(spark, awkward_dir, tmp_path):
    relabelled = [
        (
            {**row, "problem_class": "never seen"}
            if row["changed_at"] >= datetime(2026, 3, 8)
            else row
        )
        for row in pq.read_table(f"{awkward_dir}/case_revisions.parquet").to_pylist()
    ]
    baseline, actual = (
        case_class_model(spark, data_dir).drop("given_class").collect()
        for data_dir in (awkward_dir, write_tables(tmp_path, case_revisions=relabelled))
    )
    assert_same_rows(baseline, actual)


def test_case_classifier_learns_minority_class_below_one_percent(spark, tmp_path):
    texts = {
        "clock": "time drift on",
        "keytab": "stale key on",
        "trust": "realm link on",
    }
    labels = ["clock"] * 1_000 + ["keytab"] * 1_000 + ["trust"] * 19
    cases = [
        {"case_path": str(n), "problem_class": label, "body": f"{texts[label]} host{n}"}
        for n, label in enumerate(labels)
    ]
    cases = [{**case, "changed_at": at(days=-30)} for case in cases]
    cases.append({"case_path": "new", "body": "realm link on host5"})
    predictions = case_class_model(spark, write_tables(tmp_path, case_revisions=cases))
    assert predictions.first().predicted_class == "trust"


def test_case_classifier_trains_on_single_example_without_text(spark, tmp_path):
    cases = [
        {"case_path": "old", "problem_class": "clock", "changed_at": at(days=-30)},
        {"case_path": "new", "body": "anything"},
    ]
    predictions = case_class_model(
        spark, write_tables(tmp_path / "both", case_revisions=cases)
    )
    assert_same_rows(predictions.collect(), [("new", None, "clock", 1.0)])
    untrained = case_class_model(
        spark, write_tables(tmp_path / "new", case_revisions=cases[1:])
    )
    assert_same_rows(untrained.collect(), [("new", None, None, None)])


def test_failure_model_meets_auc_threshold(spark, large_dir, out_dir):
    rows = job_failure_model(spark, large_dir, out_dir).collect()
    pos, neg = (
        [r.failure_risk for r in rows if r.failed is label] for label in (True, False)
    )
    auc = sum((a > b) + (a == b) / 2 for a in pos for b in neg) / len(pos) / len(neg)
    assert auc >= 0.72
    assert all(0 <= row.failure_risk <= 1 for row in rows)
    metrics = spark.read.parquet(f"{out_dir}/quality").collect()
    assert_same_rows(metrics, [(len(pos), len(neg), auc)])


def test_scored_run_outcomes_do_not_leak_into_failure_model(
    spark, awkward_dir, tmp_path
):
    null_outcome = dict.fromkeys(["run_state", "finished_at", "cpu_ms", "result_rows"])
    masked_runs = [
        run | null_outcome if run["submitted_at"] >= datetime(2026, 3, 15) else run
        for run in pq.read_table(f"{awkward_dir}/job_runs.parquet").to_pylist()
    ]
    hosts = pq.read_table(f"{awkward_dir}/host_facts.parquet").to_pylist()
    baseline, actual = (
        job_failure_model(spark, data_dir).drop("failed").collect()
        for data_dir in (
            awkward_dir,
            write_tables(tmp_path, job_runs=masked_runs, host_facts=hosts),
        )
    )
    assert_same_rows(baseline, actual)


def test_no_training_failures_gives_zero_risk_and_chance_auc(spark, tmp_path, out_dir):
    runs = [{"run_state": "SUCCEEDED", "finished_at": at(hours=1)}]
    for state in ("RUNNING", "FAILED", "SUCCEEDED"):
        runs.append({"submitted_at": at(days=9), "run_state": state})
    scored = job_failure_model(spark, write_tables(tmp_path, job_runs=runs), out_dir)
    assert_same_rows(
        scored.collect(), [(2, None, 0.0), (3, True, 0.0), (4, False, 0.0)]
    )
    assert_same_rows(spark.read.parquet(f"{out_dir}/quality").collect(), [(1, 1, 0.5)])


def test_detects_outages_of_any_duration_in_one_day_of_probes(spark, tmp_path):
    outage_hours = {"short": 3, "long": 10, "all day": 24, "steady": 0}
    probes = [
        {
            "component": component,
            "host_id": host,
            "ts": at(minutes=minute),
            # One host in five is always down, which sets the baseline failure rate.
            "reading": float(host > 0 and minute >= 60 * hours),
        }
        for component, hours in outage_hours.items()
        for host in range(5)
        for minute in range(0, 24 * 60, 15)
    ]
    rows = incident_cause_ranking(
        spark, write_tables(tmp_path, metric_samples=probes)
    ).collect()
    assert_same_rows(
        [
            (row.service, row.started_at, row.ended_at, row.rank, row.cause)
            for row in rows
        ],
        [
            (name, at(), at(hours=n), 1, "process down")
            for name, n in outage_hours.items()
            if n
        ],
    )


def test_long_partial_outages_are_not_treated_as_baseline(spark, tmp_path):
    outage_hours = {"short": 3, "half a day": 12, "most of the day": 18}
    rng = random.Random(2)

    def is_down(component: str, host: int, minute: int) -> bool:
        if component in outage_hours:
            return host < 4 and minute < 60 * outage_hours[component]
        return host < 2 if component == "steady" else rng.random() < 0.08

    probes = [
        {
            "component": c,
            "host_id": h,
            "ts": at(minutes=m),
            "reading": 1.0 - is_down(c, h, m),
        }
        for c in (*outage_hours, "steady", "noisy")
        for h in range(10)
        for m in range(0, 24 * 60, 15)
    ]
    rows = incident_cause_ranking(
        spark, write_tables(tmp_path, metric_samples=probes)
    ).collect()
    assert_same_rows(
        [(row.service, row.started_at, row.ended_at) for row in rows],
        [(name, at(), at(hours=n)) for name, n in outage_hours.items()],
    )


def test_detects_incidents_and_excludes_baseline_errors_from_causes(spark, tmp_path):
    rng, messages = random.Random(1), []
    for minute in range(0, 5 * 24 * 60, 2):
        hour = minute // 60
        base_row = {"ts": at(minutes=minute), "principal": "etl@A"}
        for server in ("kdc01", "hive"):
            code = "KRB-1" if rng.random() < 0.1 else None
            if server == "hive" and 30 <= hour < 33:
                code = code or "KRB-2"
            message = {**base_row, "server": server, "service": f"{server}/n@A"}
            messages.append({**message, "msg_type": "AS_REQ"})
            if not (server == "kdc01" and 70 <= hour < 72):
                messages.append({**message, "error_code": code})
    probes = [
        {
            "component": "yarn",
            "ts": at(minutes=minute),
            "reading": float(minute // 60 != 100),
        }
        for minute in range(0, 5 * 24 * 60, 5)
    ]
    error_dictionary = [
        {"code": "KRB-1", "cause": "wrong password"},
        {"code": "KRB-2", "cause": "key version out of date", "fix": "ship the key"},
    ]
    data_dir = write_tables(
        tmp_path,
        auth_messages=messages,
        metric_samples=probes,
        error_dictionary=error_dictionary,
        kadmin_log=[{"principal": "hive/n@A", "command": "cpw", "ts": at(hours=30)}],
    )

    rows = incident_cause_ranking(spark, data_dir).collect()
    top_causes = {
        (r.service, r.cause): r for r in rows if r.rank == 1 and r.severity > 30
    }
    assert set(top_causes) == {
        ("hive", "key version out of date"),
        ("kdc", "server not answering"),
        ("yarn", "process down"),
    }
    outage = top_causes["kdc", "server not answering"]
    assert (outage.started_at, outage.ended_at, outage.events) == (
        at(hours=70),
        at(hours=72),
        60,
    )
    causes = {row.cause for row in rows}
    assert (
        "password changed shortly before" in causes and "wrong password" not in causes
    )
