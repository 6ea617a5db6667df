"""Streaming jobs under varying micro-batch boundaries, crashes and duplicate deliveries."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from realmscope.cli import SPARK_CONF
from realmscope.sources.storage import read_merged
from realmscope.streaming.alerts import (
    BURST_ALERTS_SCHEMA,
    auth_alerting,
    stream_alert_dedup,
    stream_failure_rates,
    stream_overdue_heartbeats,
)
from realmscope.streaming.loads import (
    auth_trail_load,
    case_library_publish,
    kadmin_replay,
    metric_history_load,
    stream_log_classifier,
)
from realmscope.streaming.sessions import (
    FLOWS_SCHEMA,
    SPANS_SCHEMA,
    stream_flow_progress,
    stream_request_pairs,
    stream_ticket_spans,
)
from tests.building import at, write_parquet_file, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, load_reference_sql
from tests.mishaps import (
    corrupt_parquet_files,
    delete_last_commit,
    simulate_partial_commit,
)
from tests.running import run_checks_concurrently

INPUT_TABLE_BY_JOB = {
    stream_request_pairs: "auth_messages",
    auth_alerting: "auth_messages",
    auth_trail_load: "auth_messages",
    case_library_publish: "case_revisions",
    kadmin_replay: "kadmin_log",
    metric_history_load: "metric_samples",
    stream_alert_dedup: "auth_messages",
    stream_failure_rates: "auth_messages",
    stream_flow_progress: "auth_messages",
    stream_log_classifier: "raw_logs",
    stream_overdue_heartbeats: "metric_samples",
    stream_ticket_spans: "auth_messages",
}


@pytest.fixture(scope="module")
def rows_after_trouble(request, spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def check(job) -> int:
        session = spark.newSession()
        for setting, value in SPARK_CONF.items():
            if setting.startswith("spark.sql.streaming."):
                session.conf.set(setting, value)
        input_dir = root / job.__name__ / "inbox"
        out_dir = root / job.__name__ / "out"

        rows = pq.read_table(
            f"{awkward_dir}/{INPUT_TABLE_BY_JOB[job]}.parquet"
        ).sort_by("received_at")
        input_dir.mkdir(parents=True)
        boundaries = [
            int(len(rows) * fraction) for fraction in (0, 0.22, 0.47, 0.81, 1)
        ]
        for file_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            # Simulate a lagging collector: every fifth row arrives last, along with the duplicates.
            on_time_indices = [i for i in range(start, end) if i % 5 or file_index == 3]
            pq.write_table(
                rows.take(on_time_indices), input_dir / f"{file_index}.parquet"
            )
            if file_index == 2:
                delete_last_commit(out_dir)
            if file_index == 3:
                simulate_partial_commit(out_dir, delete_last_commit(out_dir))
                pq.write_table(rows[:start], input_dir / "everything-again.parquet")
            result = job(session, awkward_dir, str(out_dir), str(input_dir))
        return assert_matches_sql(result, load_reference_sql(job), awkward_dir)

    yield from run_checks_concurrently(request, check)


@pytest.fixture
def deliver(spark, tmp_path, out_dir):
    """Provide a helper that writes a new input file, restarts the job and returns its result."""
    input_dir = tmp_path / "inbox"

    def write_and_run(job, rows: list[dict], **options) -> list[tuple]:
        write_parquet_file(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
            INPUT_TABLE_BY_JOB[job],
            rows,
        )
        return job(spark, str(tmp_path), out_dir, str(input_dir), **options).collect()

    return write_and_run


def test_late_replies_merge_and_retract_alerts(deliver):
    job, late_ts = auth_alerting, at(days=2)

    def make_failure(hour: int) -> dict:
        return {"message_id": hour, "ts": at(hours=hour), "error_code": "KRB-1"}

    def make_alert(start: int, end: int) -> tuple:
        return ("kdc01", at(hours=start), at(hours=end), end - start, end - start, 1.0)

    failures = [make_failure(hour) for hour in (0, 1, 2, 4, 5, 6)]
    assert_same_rows(deliver(job, failures), [make_alert(0, 3), make_alert(4, 7)])
    assert_same_rows(
        deliver(job, [{**make_failure(3), "received_at": late_ts}]), [make_alert(0, 7)]
    )
    successes = [
        {"message_id": 10 + n, "ts": at(hours=2), "received_at": late_ts}
        for n in range(4)
    ]
    assert_same_rows(deliver(job, successes), [make_alert(3, 7)])


def test_alert_is_written_in_same_batch_and_replaced_by_late_event(
    spark, out_dir, deliver
):
    def get_alerts_after(minute: int) -> list:
        failure = {"message_id": minute, "ts": at(minutes=minute), "error_code": " x"}
        deliver(stream_alert_dedup, [{**failure, "principal": "p"}] * 50)
        alerts_df = read_merged(
            spark, f"{out_dir}/alerts", BURST_ALERTS_SCHEMA, ["message_id"]
        )
        return sorted(
            (row.message_id, row.code, row.suppressed) for row in alerts_df.collect()
        )

    assert get_alerts_after(5) == [(5, "X", 0)]
    assert get_alerts_after(10) == [(5, "X", 1)]
    assert get_alerts_after(0) == [(0, "X", 1), (10, "X", 0)]


def test_late_file_with_old_mtime_is_counted_once(spark, tmp_path, out_dir, deliver):
    newer = {"message_id": 1, "ts": at(hours=9)}
    older = {"message_id": 2, "ts": at()}
    deliver(stream_failure_rates, [newer])
    write_parquet_file(
        tmp_path / "inbox" / "old.parquet", "auth_messages", [older, older, newer]
    )
    os.utime(tmp_path / "inbox" / "old.parquet", (1e9, 1e9))
    windows = stream_failure_rates(
        spark, str(tmp_path), out_dir, str(tmp_path / "inbox")
    ).collect()
    assert_same_rows(
        windows, [("kdc01", at(hours=hour), 1, 0, 0.0, 0) for hour in (0, 9)]
    )


@pytest.mark.parametrize(
    ("job", "key", "history"),
    [
        (kadmin_replay, "principal", "journal"),
        (case_library_publish, "case_path", "change_log"),
    ],
)
def test_in_order_rows_skip_history_and_late_rows_read_only_their_week(
    out_dir, deliver, job, key, history
):
    def get_counts_after(hours: int, keys: range) -> dict:
        cols = (
            ("change_id", "ts")
            if job is kadmin_replay
            else ("revision_id", "changed_at")
        )
        extra = (
            {"command": "cpw" if hours else "addprinc"} if job is kadmin_replay else {}
        )
        rows = [
            {key: str(n), cols[0]: 1_000 * hours + n, cols[1]: at(hours=hours)}
            for n in keys
        ]
        count_col = "changes" if job is kadmin_replay else "revisions"
        return {
            int(row[key]): row[count_col]
            for row in deliver(job, [row | extra for row in rows])
        }

    get_counts_after(0, range(1_000))
    corrupt_parquet_files(Path(out_dir, history))
    assert get_counts_after(1, range(1_000)) == dict.fromkeys(range(1_000), 2)
    get_counts_after(200, range(500))
    assert get_counts_after(199, range(500)) == {
        n: 4 if n < 500 else 2 for n in range(1_000)
    }


def test_late_principal_creation_replays_subsequent_changes(deliver):
    def apply_commands(*commands: tuple[int, str]) -> tuple:
        rows = [
            {"change_id": n, "ts": at(days=n), "command": name} for n, name in commands
        ]
        [state] = deliver(kadmin_replay, [{**row, "principal": "p"} for row in rows])
        return state.status, state.kvno, state.changes

    assert apply_commands((0, "addprinc"), (1, "cpw"), (5, "ktadd"), (7, "cpw")) == (
        "active",
        4,
        4,
    )
    assert apply_commands((3, "delprinc")) == ("deleted", None, 5)
    assert apply_commands((4, "addprinc"), (8, "cpw"), (7, "cpw")) == ("active", 4, 7)
    assert apply_commands((2, "cpw"), (6, "cpw")) == ("active", 5, 9)


def test_correction_lowers_stored_max_without_rewriting_other_partitions(
    spark, tmp_path, out_dir
):
    def run_load(name: str, readings: list[dict]) -> dict:
        archive_dir = write_tables(tmp_path / name, metric_samples=readings)
        return {
            row[3]: row[4:]
            for row in metric_history_load(spark, archive_dir, out_dir).collect()
        }

    values = {0: 10.0, 15: 900.0, 30: None, 60: 7.0, -60: 5.0}
    before = run_load(
        "first", [{"ts": at(minutes=n), "reading": values[n]} for n in values]
    )
    assert before[at()] == (2, 1, 0, 10.0, 900.0, 455.0, 900.0)
    previous_day_dir = Path(out_dir, "history", f"day={at(days=-1).date()}")
    mtimes = {file: file.stat().st_mtime_ns for file in previous_day_dir.iterdir()}
    corrupt_parquet_files(Path(out_dir, "readings", f"hour={at(hours=1):%FT%H}"))

    correction = {"ts": at(minutes=15), "received_at": at(days=40)}
    readings = [{**correction, "reading": value} for value in (6.0, 4.0, float("-inf"))]
    assert run_load("second", readings) == before | {
        at(): (2, 1, 1, 4.0, 10.0, 7.0, 4.0)
    }
    assert mtimes == {
        file: file.stat().st_mtime_ns for file in previous_day_dir.iterdir()
    }
    assert spark.read.parquet(f"{out_dir}/history").count() == 3


def test_late_replies_are_quarantined(spark, out_dir, deliver):
    job = stream_failure_rates
    replies = [
        {"received_at": at(hours=1)},
        {"received_at": at(hours=1, microseconds=1)},
    ]
    assert_same_rows(deliver(job, replies), [("kdc01", at(), 1, 0, 0.0, 1)])
    late_df = spark.read.parquet(f"{out_dir}/late_replies")
    assert [row.message_id for row in late_df.collect()] == [2]


def test_overdue_heartbeat_is_reported_before_process_resumes(deliver):
    job = stream_overdue_heartbeats

    def make_alert(host: int, resumed=None) -> tuple:
        return (host, "hive", at(), at(minutes=20), resumed)

    heartbeats = [{"host_id": host, "ts": at()} for host in (1, 2)]
    heartbeats.append({"host_id": 3, "ts": at(minutes=21)})
    assert_same_rows(deliver(job, heartbeats), [make_alert(1), make_alert(2)])
    late_heartbeat = {"host_id": 1, "ts": at(minutes=15), "received_at": at(minutes=30)}
    resumed_heartbeat = {"host_id": 2, "ts": at(minutes=30)}
    assert_same_rows(
        deliver(job, [late_heartbeat, resumed_heartbeat]),
        [make_alert(2, at(minutes=30))],
    )


def test_pending_request_survives_restarts_and_clock_skew(deliver):
    def make_message(
        message_id: int, msg_type: str, flow_id: int, ts, received_at
    ) -> dict:
        fields = ("message_id", "msg_type", "flow_id", "ts", "received_at")
        return dict(zip(fields, (message_id, msg_type, flow_id, ts, received_at)))

    future_dated = [
        make_message(8, "AP_REQ", 8, at(days=9), at()),
        make_message(9, "AS_REP", 9, at(days=9), at()),
    ]
    deliver(
        stream_request_pairs, [make_message(1, "AS_REQ", 1, at(), at()), *future_dated]
    )
    deliver(stream_request_pairs, [make_message(2, "AS_REQ", 2, at(), at(minutes=50))])
    reply = make_message(3, "AS_REP", 1, at(seconds=30), at(hours=1))
    assert_same_rows(
        deliver(stream_request_pairs, [reply]),
        [(1, 3, 30_000_000, False), (2, None, None, None), (8, None, None, None)],
    )


def test_login_exactly_at_span_end_starts_new_span(deliver):
    times = [at(), at(days=7), at(days=14, microseconds=-1)]
    logins = [{"principal": "p", "host_id": 1, "ts": ts} for ts in times]
    assert_same_rows(
        deliver(stream_ticket_spans, logins),
        [
            ("p", 1, at(), at(days=7), 1),
            ("p", 1, at(days=7), at(days=21, microseconds=-1), 2),
        ],
    )


def test_open_spans_are_written_and_merged_by_late_login(spark, out_dir, deliver):
    def get_spans_after(*days: int) -> list:
        logins = [
            {"message_id": n, "principal": "p", "host_id": 1, "ts": at(days=n)}
            for n in days
        ]
        deliver(stream_ticket_spans, logins)
        key_cols = ["principal", "host_id", "span_start"]
        spans_df = read_merged(spark, f"{out_dir}/spans", SPANS_SCHEMA, key_cols)
        return sorted(spans_df.select("span_start", "span_end", "logins").collect())

    assert get_spans_after(0, 12) == [
        (at(), at(days=7), 1),
        (at(days=12), at(days=19), 1),
    ]
    assert get_spans_after(6, 12) == [(at(), at(days=19), 3)]


def test_late_revision_does_not_restore_deleted_case(spark, out_dir, deliver):
    job = case_library_publish
    # The token is fake test data.
    original = {"revision_id": 1, "case_path": "a.md", "body": "token: abc123"}
    assert [row.body for row in deliver(job, [original])] == ["[SECRET]"]
    deletion = {**original, "revision_id": 3, "changed_at": at(days=2), "deleted": True}
    assert not deliver(job, [deletion])
    assert not deliver(
        job, [original, {**original, "revision_id": 2, "changed_at": at(days=1)}]
    )

    change_log = spark.read.parquet(f"{out_dir}/change_log")
    log_rows = change_log.select("changed_on", "case_path", "revision_id").collect()
    assert_same_rows(log_rows, [(at(days=n).date(), "a.md", n + 1) for n in range(3)])
    published = [
        pq.read_table(file).to_pylist() for file in Path(out_dir).rglob("*.parquet")
    ]
    assert "abc123" not in str(published)


@pytest.mark.parametrize("job", INPUT_TABLE_BY_JOB)
def test_job_without_input_files_returns_empty_result(spark, empty_dir, tmp_path, job):
    assert job(spark, empty_dir, inbox=str(tmp_path)).collect() == []


def test_running_job_picks_up_new_files(spark, tmp_path, out_dir):
    session = spark.newSession()
    input_dir = tmp_path / "inbox"
    write_parquet_file(
        input_dir / "1.parquet",
        "kadmin_log",
        [{"principal": "p", "command": "addprinc"}],
    )
    change = {"change_id": 2, "principal": "p", "command": "cpw"}
    write_parquet_file(tmp_path / "2.parquet", "kadmin_log", [change])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            kadmin_replay, session, "", out_dir, str(input_dir), "200 milliseconds"
        )
        while not (session.streams.active or future.done()):
            time.sleep(0.1)
        query = session.streams.active[0]
        try:
            query.processAllAvailable()
            (input_dir / "2.parquet").hardlink_to(tmp_path / "2.parquet")
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(future.result().collect(), [("p", "active", 2, 2, "cpw", at())])


def test_backfill_resumes_with_new_archive_rows_then_live_files(
    spark, tmp_path, out_dir, deliver
):
    replies = [{"ts": at(seconds=second)} for second in (10, 20, 20, 0, 30)]
    for row_count in (2, 4):
        archive_dir = write_tables(
            tmp_path / f"first-{row_count}", auth_messages=replies[:row_count]
        )
        assert (
            stream_failure_rates(spark, archive_dir, out_dir).first().replies
            == row_count
        )
    assert deliver(stream_failure_rates, replies)[0].replies == 5


def test_reused_flow_id_keeps_only_first_attempt(spark, out_dir, deliver):
    for day in (0, 5, 37):
        deliver(
            stream_flow_progress,
            [{"flow_id": 1, "msg_type": "AS_REQ", "ts": at(days=day)}],
        )
        flows_df = read_merged(spark, f"{out_dir}/flows", FLOWS_SCHEMA, ["flow_id"])
        assert_same_rows(flows_df.collect(), [(1, at(), 1, at(), "expired")])
