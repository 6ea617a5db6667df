"""Tests for batch job outputs, input validation and rerun behaviour."""

import shutil
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from realmscope.plans.classifier import error_classifier
from realmscope.plans.failures import (
    error_code_lookup,
    four_level_triage,
    root_cause_matrix,
)
from realmscope.plans.hosts import host_diagnosis, node_onboarding
from realmscope.plans.identity import cross_realm_diagnosis
from realmscope.plans.keys import password_change_fallout
from realmscope.plans.keytabs import keytab_patrol, kvno_repair
from realmscope.plans.locks import hung_query_report
from realmscope.plans.logs import log_ingest, log_secret_scan
from realmscope.plans.replicas import standby_sync
from realmscope.plans.runs import long_job_expiry
from realmscope.plans.traffic import drill_report, health_scorecard, kdc_outage_impact
from realmscope.streaming.loads import stream_log_classifier
from tests.building import at, create_input_df, write_tables
from tests.comparing import assert_same_rows


@pytest.fixture
def stored(spark, out_dir):
    """Return a function that reads selected columns of a job's output table as sorted tuples."""

    def read_output(table: str, *columns: str) -> list[tuple]:
        rows = spark.read.parquet(f"{out_dir}/{table}").select(*columns).collect()
        return sorted(map(tuple, rows), key=repr)

    return read_output


def list_matching_dirs(path: str, pattern: str) -> set[str]:
    return {str(match.relative_to(path)) for match in Path(path).glob(pattern)}


def make_warning_row(message: str, day: int = 10) -> dict:
    return {"line_text": f"2026-03-{day} 00:00:00,000 WARN [t] a.B: {message}"}


def test_ingest_appends_only_new_lines(spark, tmp_path, out_dir, stored):
    # The malformed line is synthetic test data.
    lines = [
        make_warning_row("a"),
        make_warning_row("b", day=11),
        {"line_text": "#?!"},
        {"line_text": None},
    ]
    first_dir = write_tables(tmp_path / "first", raw_logs=lines)
    second_dir = write_tables(
        tmp_path / "second",
        raw_logs=[lines[0], {**make_warning_row("c"), "line_id": 9}],
    )

    for data_dir, expected_count in ((first_dir, 4), (first_dir, 4), (second_dir, 5)):
        assert log_ingest(spark, data_dir, out_dir).count() == expected_count
    assert stored("parsed", "message") == [("a",), ("b",), ("c",)]
    assert stored("quarantine", "line_id", "line_text") == [(3, "#?!")]
    assert list_matching_dirs(f"{out_dir}/parsed", "*/*") == {
        "day=2026-03-10/component=hive",
        "day=2026-03-11/component=hive",
    }


def test_ingest_reads_json_and_rejects_schema_mismatch(spark, tmp_path, out_dir):
    logs_df = create_input_df(spark, "raw_logs", [make_warning_row("a")])
    logs_df.write.json(f"{tmp_path}/json")
    ingested_df = log_ingest(
        spark, str(tmp_path), out_dir, f"{tmp_path}/json", file_format="json"
    )
    assert ingested_df.first().message == "a"
    logs_df.drop("line_text").write.mode("append").json(f"{tmp_path}/json")
    with pytest.raises(ValueError, match="line_text is missing"):
        log_ingest(
            spark, str(tmp_path), out_dir, f"{tmp_path}/json", file_format="json"
        )

    logs_df.drop("line_text").withColumn("line_no", F.lit("1")).write.parquet(
        f"{tmp_path}/other"
    )
    with pytest.raises(
        ValueError, match="line_no is string, not bigint; line_text is missing"
    ):
        log_ingest(spark, str(tmp_path), out_dir, in_dir=f"{tmp_path}/other")


def test_classifier_partitions_by_class_and_writes_review_table(
    spark, tmp_path, out_dir, stored
):
    lines = [make_warning_row("clock is off"), make_warning_row("something new")]
    data_dir = write_tables(tmp_path, raw_logs=lines, triage_rules=[{"regex": "clock"}])
    error_classifier(spark, data_dir, out_dir)
    partitions = list_matching_dirs(f"{out_dir}/classified", "problem_class=*")
    assert partitions == {"problem_class=clock", "problem_class=unclassified"}
    assert stored("review", "line_id", "message") == [(2, "something new")]


def test_classifier_rejects_invalid_regex_before_writing(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path, triage_rules=[{"regex": "fine"}, {"regex": "(open"}]
    )
    with pytest.raises(ValueError, match=r"invalid regex in rules \[2\]"):
        error_classifier(spark, data_dir, out_dir)
    assert not Path(out_dir).exists()


@pytest.mark.parametrize(
    "job", [error_classifier, error_code_lookup, stream_log_classifier]
)
def test_rejects_duplicate_codes_in_error_dictionary(spark, tmp_path, job):
    entries = [{"code": "KRB-1", "cause": "one"}, {"code": "KRB-1", "cause": "other"}]
    with pytest.raises(ValueError, match="KRB-1"):
        job(spark, write_tables(tmp_path, error_dictionary=entries))


def test_masked_logs_keep_all_lines_and_redact_secrets(
    spark, tmp_path, out_dir, stored
):
    # The password and email address are synthetic test data.
    texts = ["password=hunter2 for ann@example.org as ann@CORE.EXAMPLE", "plain", None]
    data_dir = write_tables(tmp_path, raw_logs=[{"line_text": text} for text in texts])
    assert log_secret_scan(spark, data_dir, out_dir).count() == 1
    assert stored("masked_logs", "line_id", "masked_text") == [
        (1, "[SECRET] for [EMAIL] as ann@CORE.EXAMPLE"),
        (2, "plain"),
        (3, None),
    ]
    assert "hunter2" not in str(stored("masked_logs", "*"))


def test_root_cause_matrix_reports_unmatched_symptoms(spark, tmp_path, out_dir, stored):
    failures = [{"error_code": code} for code in ("KRB-1", " krb-2", "KRB-2")]
    rules = [{"rule_kind": "matrix", "error_code": "KRB-1"}]
    data_dir = write_tables(tmp_path, auth_messages=failures, triage_rules=rules)
    root_cause_matrix(spark, data_dir, out_dir)
    assert stored("routed", "message_id", "rule_id") == [(1, 1), (2, None), (3, None)]
    assert stored("unmatched_symptoms", "*") == [("kdc01", "AS_REP", "KRB-2", 2, 2)]


def test_triage_writes_only_failed_attempts(spark, awkward_dir, out_dir, stored):
    flows = (
        four_level_triage(spark, awkward_dir, out_dir)
        .select("flow_id", "verdict")
        .collect()
    )
    failed_flows = [flow for flow in flows if flow.verdict != "pass"]
    assert_same_rows(stored("failed_attempts", "flow_id", "verdict"), failed_flows)
    assert len(list_matching_dirs(f"{out_dir}/failed_attempts", "verdict=*")) == 4


def test_diagnosis_counts_failing_hosts(spark, awkward_dir, out_dir, stored):
    hosts = host_diagnosis(spark, awkward_dir, out_dir).collect()
    failure_counts = dict(stored("failing_hosts_per_check", "*"))
    assert len(failure_counts) == 6
    assert failure_counts == {
        check: sum(not h[f"{check}_ok"] for h in hosts) for check in failure_counts
    }


def test_diagnosis_validates_input_schema(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    wrong_type_df = create_input_df(spark, "host_facts", [{}]).withColumn(
        "rdns", F.lit("no")
    )
    pq.write_table(wrong_type_df.toArrow(), tmp_path / "host_facts.parquet")
    with pytest.raises(ValueError, match="rdns is string"):
        host_diagnosis(spark, data_dir)


def test_keytab_patrol_overwrites_previous_findings(spark, tmp_path, out_dir, stored):
    for mode, expected_findings in (("644", [("/k", True)]), ("400", [])):
        scans = [{"principal": "p", "kvno": 1, "file_mode": mode}]
        principals = [{"principal": "p"}]
        data_dir = write_tables(
            tmp_path / mode, keytab_scans=scans, principal_dump=principals
        )
        keytab_patrol(spark, data_dir, out_dir)
        assert stored("findings", "file_path", "loose_mode") == expected_findings
        assert len(stored("patrol", "*")) == 1


def test_kvno_repair_is_idempotent(spark, awkward_dir, out_dir, stored):
    kvno_repair(spark, awkward_dir, out_dir)
    kvno_repair(spark, awkward_dir, out_dir)
    next_plan_df = kvno_repair(spark, awkward_dir, out_dir, rescan=False)
    assert {row.action for row in next_plan_df.collect()} == {"keep", "review"}
    scanned, *repaired = (
        stored(f"inventory/batch={version}", "*") for version in (0, 1, 3, 4)
    )
    assert scanned != repaired[0] == repaired[1] == repaired[2]


def test_onboarding_writes_principals_distribution_list_and_blocked_hosts(
    spark, tmp_path, out_dir, stored
):
    host_realms = [
        ("a.x", "R"),
        ("A.X.", "R"),
        ("b.x", "R"),
        ("short", "R"),
        (None, "R"),
        ("c.x", None),
    ]
    hosts = [
        {"hostname": name, "realm": realm, "service_roles": ["s"]}
        for name, realm in host_realms
    ]
    data_dir = write_tables(
        tmp_path, host_facts=hosts, principal_dump=[{"principal": "s/b.x@R"}]
    )
    node_onboarding(spark, data_dir, out_dir)
    assert stored("principals_to_create", "*") == [("s/a.x@R",)]
    assert stored("distribution_list", "host_id", "is_new") == [
        (1, True),
        (2, True),
        (3, False),
    ]
    reasons = dict(stored("blocked_hosts", "*"))
    assert reasons == {4: "short_hostname", 5: "no_hostname", 6: "no_realm"}


LAGGING_STANDBY_ROWS = [
    {"principal": "new"},
    {"principal": "changed", "kvno": 2},
    {"principal": "changed", "kvno": 5, "kdc": "kdc02"},
    {"principal": "gone", "kdc": "kdc02"},
]


def test_sync_recovers_from_interruption_and_is_idempotent(
    spark, tmp_path, out_dir, stored, monkeypatch
):
    data_dir = write_tables(tmp_path, principal_dump=LAGGING_STANDBY_ROWS)
    original_parquet = DataFrameWriter.parquet

    def interrupt_merge(writer, path):
        if path.endswith("standby/batch=1"):
            Path(path).mkdir()
            raise KeyboardInterrupt
        original_parquet(writer, path)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DataFrameWriter, "parquet", interrupt_merge)
        standby_sync(spark, data_dir, out_dir)
    assert stored("standby/batch=0", "principal") == [("changed",), ("gone",)]

    expected_changes = [("changed", "update"), ("gone", "delete"), ("new", "insert")]
    retry_df = standby_sync(spark, data_dir, out_dir)
    assert_same_rows(retry_df.select("principal", "action").collect(), expected_changes)
    # Simulate the storage retention policy deleting the superseded snapshot.
    shutil.rmtree(f"{out_dir}/standby/batch=0")
    assert {row.action for row in standby_sync(spark, data_dir, out_dir).collect()} == {
        "unchanged"
    }
    assert stored("applied_changes", "principal", "action") == expected_changes


def test_sync_rejects_duplicate_principal(spark, tmp_path):
    rows_with_duplicate = [*LAGGING_STANDBY_ROWS, {"principal": "new", "kvno": 3}]
    with pytest.raises(ValueError, match="new"):
        standby_sync(spark, write_tables(tmp_path, principal_dump=rows_with_duplicate))


def test_sync_detects_standby_mismatch_after_write(spark, tmp_path, monkeypatch):
    original_parquet = DataFrameWriter.parquet

    def write_twice(writer, path):
        original_parquet(writer, path)
        if path.endswith("standby/batch=1"):
            original_parquet(writer.mode("append"), path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_twice)
    with pytest.raises(RuntimeError, match="differs from the primary in p"):
        standby_sync(spark, write_tables(tmp_path, principal_dump=[{"principal": "p"}]))


def test_rerunning_a_day_overwrites_only_its_partition(
    spark, tmp_path, out_dir, stored
):
    def write_auth_messages(error_code: str | None) -> str:
        replies = [
            {"principal": "a@R", "ts": at(days=n), "error_code": error_code}
            for n in (0, 1)
        ]
        return write_tables(tmp_path / str(error_code), auth_messages=replies)

    health_scorecard(spark, write_auth_messages(None), out_dir)
    health_scorecard(
        spark, write_auth_messages("KRB-1"), out_dir, day=date(2026, 3, 11)
    )
    grades = stored("scorecard", "day", "grade")
    assert grades == [(date(2026, 3, 10), "A"), (date(2026, 3, 11), "D")]


def test_drill_report_uses_given_periods(spark, tmp_path, out_dir, stored):
    replies = [{"ts": at(hours=hour), "principal": "a"} for hour in (0, 2, 2, 2, 3)]
    data_dir = write_tables(tmp_path, auth_messages=replies)
    drill_report(spark, data_dir, out_dir, at(), at(hours=1), at(hours=2), at(hours=3))
    assert ("kdc01", "replies", 1, 3, 2, 2.0) in stored("drill_report", "*")


def test_affected_principals_are_written_for_every_outage(spark, awkward_dir, out_dir):
    outages_df = kdc_outage_impact(spark, awkward_dir, out_dir)
    assert outages_df.filter(F.col("recovered_at").isNull()).count() > 0
    principals_by_outage = spark.read.parquet(f"{out_dir}/affected_principals").groupBy(
        "scope", "started_at"
    )
    expected_df = outages_df.select("scope", "started_at", "principals")
    assert_same_rows(principals_by_outage.count().collect(), expected_df.collect())


def test_unrecovered_hosts_are_listed_per_change(spark, awkward_dir, out_dir):
    changes = password_change_fallout(spark, awkward_dir, out_dir).collect()
    expected = [
        (c.change_id, n, n) for c in changes if (n := c.hosts_hit - c.hosts_recovered)
    ]
    hosts_by_change = spark.read.parquet(f"{out_dir}/unrecovered_hosts").groupBy(
        "change_id"
    )
    assert expected
    assert_same_rows(
        hosts_by_change.agg(F.count("*"), F.count_distinct("host_id")).collect(),
        expected,
    )


def test_realm_pairs_without_a_route_are_written(spark, tmp_path, out_dir, stored):
    pairs = [("u@A", "s@B"), ("u@B", "s@A"), ("u@A", "s@C")]
    replies = [{"msg_type": "TGS_REP", "principal": p, "service": s} for p, s in pairs]
    trusts = [{"principal": "krbtgt/B@A"}]
    data_dir = write_tables(tmp_path, auth_messages=replies, principal_dump=trusts)
    cross_realm_diagnosis(spark, data_dir, out_dir)
    assert stored("missing_routes", "client_realm", "service_realm", "diagnosis") == [
        ("A", "C", "no_trust"),
        ("B", "A", "wrong_direction"),
    ]


def test_expiry_warnings_include_only_unfinished_runs(spark, tmp_path, out_dir, stored):
    runs = [
        {},
        {"submitted_at": at(days=-9)},
        {"submitted_at": at(days=-9), "finished_at": at()},
    ]
    long_job_expiry(
        spark, write_tables(tmp_path, job_runs=runs), out_dir, as_of=at(days=2)
    )
    assert stored("warnings", "run_id", "deadline", "status") == [
        (1, at(days=7), "at_risk"),
        (2, at(days=-2), "outlived"),
    ]


def test_hung_query_report_uses_given_as_of_and_age_limit(
    spark, tmp_path, out_dir, stored
):
    runs = [{}, {}, {"submitted_at": at(minutes=10)}]
    locks = [
        {"run_id": 1, "resource": "t", "acquired_at": at()},
        {"run_id": 2, "resource": "t"},
    ]
    data_dir = write_tables(tmp_path, job_runs=runs, lock_requests=locks)
    hung_query_report(
        spark, data_dir, out_dir, as_of=at(minutes=15), age_limit=timedelta(minutes=5)
    )
    assert stored(
        "hung_runs", "run_id", "reason", "blocker_run_id", "runs_blocked"
    ) == [
        (1, "unexplained", None, 1),
        (2, "lock_wait", 1, 0),
    ]
