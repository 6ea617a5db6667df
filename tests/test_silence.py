"""Feed inactivity monitoring: timers that fire without input, restarts and late data."""

import time
from datetime import timedelta
from pathlib import Path

import pytest

from realmscope.sources.schemas import RAW_LOGS_SCHEMA
from realmscope.sources.storage import read_merged
from realmscope.streaming import silence
from tests.building import at, write_parquet_file
from tests.comparing import assert_same_rows
from tests.mishaps import delete_last_commit


@pytest.fixture
def deliver(spark, tmp_path, out_dir):
    """Provide a helper that runs the monitor on per-feed arrival minutes and returns all alerts."""
    input_dir = tmp_path / "inbox"

    def write_and_run(arrivals: dict[str, list[float]], **options) -> list[tuple]:
        for feed, minutes in arrivals.items():
            rows = [{"received_at": at(minutes=minute)} for minute in minutes]
            write_parquet_file(
                input_dir / feed / f"{time.time_ns()}.parquet", feed, rows
            )
        return silence.stream_collector_silence(
            spark, "", out_dir, str(input_dir), **options
        ).collect()

    return write_and_run


def make_alert(feed: str, last_seen: int, resumed: int | None = None) -> tuple:
    return (
        feed,
        at(minutes=last_seen),
        at(minutes=last_seen + 20),
        resumed and at(minutes=resumed),
    )


def test_alerts_are_closed_split_and_retracted_regardless_of_file_order(
    out_dir, deliver
):
    logs, metrics = "raw_logs", "metric_samples"
    alerts = deliver({logs: [0, 20, 20, 90], metrics: [45]})
    assert_same_rows(
        alerts,
        [make_alert(logs, 20, 90), make_alert(logs, 90), make_alert(metrics, 45)],
    )
    delete_last_commit(Path(out_dir))
    assert_same_rows(
        deliver({logs: [0, 50, 100], metrics: [200]}),
        [
            make_alert(logs, 20, 50),
            make_alert(logs, 50, 90),
            make_alert(logs, 100),
            make_alert(metrics, 45, 200),
            make_alert(metrics, 200),
        ],
    )


def test_timer_survives_restart_and_alerts_once_without_input(out_dir, deliver):
    timeout = timedelta(seconds=10)
    assert deliver({"auth_messages": [0]}, patience=timeout, run_out=False) == []
    time.sleep(timeout.total_seconds())
    for _ in range(2):
        alerts = deliver({}, patience=timeout, run_out=False)
        assert alerts == [("auth_messages", at(), at() + timeout, None)]
    assert len(list(Path(out_dir, "alerts").glob("*/batch=*"))) == 1


def test_running_monitor_alerts_while_feed_is_idle(spark, tmp_path, out_dir):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.streaming.stateStore.providerClass", silence.ROCKSDB_PROVIDER
    )
    session.conf.set("spark.sql.shuffle.partitions", 1)
    write_parquet_file(
        tmp_path / "logs" / "1.parquet", "raw_logs", [{"received_at": at()}]
    )
    feeds = {
        "logs": session.readStream.schema(RAW_LOGS_SCHEMA).parquet(f"{tmp_path}/logs")
    }
    end_markers = session.readStream.schema("feed string").parquet(f"{tmp_path}/none*")
    monitor = silence.build_feed_monitor(
        feeds, end_markers, out_dir, timedelta(seconds=2)
    )
    query = monitor.trigger(processingTime="500 milliseconds").start()
    alerts = []
    try:
        for _ in range(120):
            query.awaitTermination(0.5)
            alerts_df = read_merged(
                spark, f"{out_dir}/alerts", silence.ALERTS_SCHEMA, silence.ALERT_KEY
            )
            if alerts := alerts_df.collect():
                break
    finally:
        query.stop()
    assert alerts == [("logs", at(), at(seconds=2), None)]
