"""Detect feed outages with timers, since a stopped feed delivers no rows to react to.

Each feed has a processing-time timer in Spark's state store, reset by its latest arrival. Spark
runs a batch on every trigger, even without data, and the timer fires in the first batch after it
expires. Tasks pre-aggregate their rows into intervals with no long gaps, so the single task that
handles a feed sees only a few rows per batch regardless of volume.
"""

import sys
import uuid
from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import (
    DataStreamWriter,
    StatefulProcessor,
    StatefulProcessorHandle,
)
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from realmscope.constants import EPOCH, MICROSECOND
from realmscope.sources.schemas import TABLE_SCHEMAS
from realmscope.sources.storage import (
    FILE_SOURCE_OPTIONS,
    stage_backfill,
    ensure_checkpoint_dir,
    get_job_dir,
    merge_batch,
    read_merged,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEEDS = ["auth_messages", "raw_logs", "metric_samples"]
SILENCE_TIMEOUT = timedelta(minutes=20)

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Internally, the monitor represents timestamps as microseconds since the epoch.
INTERVALS_SCHEMA = "first_us bigint, last_us bigint"
FEED_STATE_SCHEMA = "firsts array<bigint>, lasts array<bigint>, overdue boolean"
CHANGES_SCHEMA = "feed string, last_us bigint, resumed_us bigint, remove boolean"
ALERTS_SCHEMA = "feed string, last_seen_at timestamp_ntz, due_at timestamp_ntz, resumed_at timestamp_ntz"
ALERT_KEY = ["feed", "last_seen_at"]


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray, max_gap_us: int
) -> list[list[int]]:
    """Merge intervals at most ``max_gap_us`` apart and return the resulting starts and ends."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_gap = starts[1:] > max_ends[:-1] + max_gap_us
    return [
        starts[np.append(True, is_gap)].tolist(),
        max_ends[np.append(is_gap, True)].tolist(),
    ]


def _compute_alerts(
    starts: list[int], ends: list[int], overdue: bool
) -> dict[int, int | None]:
    """Map the last arrival before each outage to the first one after it, or None if ongoing."""
    return dict(zip(ends, [*starts[1:], *[None] * overdue]))


class FeedSilenceProcessor(StatefulProcessor):
    """Track a feed's activity intervals and timeout timer, and emit changes to its alerts.

    The state holds one interval per outage, so its size is bounded by elapsed time. All intervals
    are retained, so an out-of-order file shortens or retracts the alert it falls within. A row with
    null timestamps marks the end of the feed and expires its timer immediately.
    """

    def __init__(self, patience_us: int):
        self.patience_us = patience_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle, self.state = handle, handle.getValueState(
            "feed", FEED_STATE_SCHEMA
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        rows, now_ms = list(rows), timerValues.getCurrentProcessingTimeInMs()
        starts, ends, overdue = self.state.get() or ([], [], False)
        new_intervals = [
            (row.first_us, row.last_us) for row in rows if row.last_us is not None
        ]
        if new_intervals:
            prev_last_seen = ends[-1:]
            intervals = np.array([*zip(starts, ends), *new_intervals])
            starts, ends = _merge_intervals(*intervals.T, self.patience_us)
            if ends[-1:] != prev_last_seen:
                overdue = False
                self._set_timer(now_ms + self.patience_us // 1000)
        if ends and not overdue and len(new_intervals) < len(rows):
            self._set_timer(now_ms - 1)
        yield from self._move_to(key[0], (starts, ends, overdue))

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        starts, ends, _ = self.state.get()
        yield from self._move_to(key[0], (starts, ends, True))

    def _set_timer(self, expiry_ms: int) -> None:
        for old_expiry_ms in list(self.handle.listTimers()):
            self.handle.deleteTimer(old_expiry_ms)
        self.handle.registerTimer(expiry_ms)

    def _move_to(self, feed: str, new_state: tuple) -> Iterator[Row]:
        old_alerts = _compute_alerts(*self.state.get() or ([], [], False))
        new_alerts = _compute_alerts(*new_state)
        self.state.update(new_state)
        for last_us, resumed_us in new_alerts.items() - old_alerts.items():
            yield Row(feed=feed, last_us=last_us, resumed_us=resumed_us, remove=False)
        for last_us in old_alerts.keys() - new_alerts.keys():
            yield Row(feed=feed, last_us=last_us, resumed_us=None, remove=True)


def build_feed_monitor(
    feeds: dict[str, DataFrame],
    end_markers: DataFrame,
    out_dir: str,
    patience: timedelta,
) -> DataStreamWriter:
    """Return an unstarted stream writer that maintains the ``alerts`` table for the given feeds.

    Each feed needs a ``received_at`` column. ``end_markers`` is a stream that names each ``feed``
    that has ended. The session must use the RocksDB state store.
    """
    patience_us = patience // MICROSECOND

    def reduce_to_intervals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bounds = np.zeros((2, 0), np.int64)
        for timestamps in (
            batch[0].cast("int64").to_numpy() for batch in batches if len(batch)
        ):
            bounds = _merge_intervals(
                *np.hstack([bounds, [timestamps, timestamps]]), patience_us
            )
        yield pa.record_batch(list(bounds), ["first_us", "last_us"])

    def update_alerts(changes: DataFrame, batch_id: int) -> None:
        # Spark commits a batch's state only after the batch has been fully consumed.
        changes = changes.checkpoint()
        if not changes.isEmpty():
            merge_batch(changes, f"{out_dir}/alerts", ALERT_KEY, batch_id)

    ensure_checkpoint_dir(end_markers.sparkSession)
    # On restart, Spark rejects timers whose grouping key is declared nullable.
    intervals = end_markers.fillna("")
    for name, feed_df in feeds.items():
        feed_intervals = (
            feed_df.select("received_at")
            .dropna()
            .mapInArrow(reduce_to_intervals, INTERVALS_SCHEMA)
        )
        feed_intervals = feed_intervals.withColumn("feed", F.lit(name))
        intervals = intervals.unionByName(feed_intervals, allowMissingColumns=True)
    epoch = F.lit(EPOCH.isoformat()).cast("timestamp_ntz")
    last_seen_at, resumed_at = (
        epoch + F.lit(MICROSECOND) * F.col(c) for c in ("last_us", "resumed_us")
    )
    return (
        intervals.groupBy("feed")
        .transformWithState(
            FeedSilenceProcessor(patience_us),
            CHANGES_SCHEMA,
            "Update",
            "ProcessingTime",
        )
        .select(
            "feed",
            last_seen_at.alias("last_seen_at"),
            (last_seen_at + patience).alias("due_at"),
            resumed_at.alias("resumed_at"),
            "remove",
        )
        .writeStream.outputMode("update")
        .foreachBatch(update_alerts)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
    )


def stream_collector_silence(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
    patience: timedelta = SILENCE_TIMEOUT,
    run_out: bool = True,
) -> DataFrame:
    """Open one alert when a feed stops delivering rows, and close it when the feed resumes.

    The feeds are auth messages, logs and metrics, each in an ``inbox`` subdirectory named after its
    table. A feed's clock follows ``received_at`` and advances in processing time from its latest
    row, including across restarts. After the ``patience`` timeout, an open alert goes to ``alerts``.

    Without a trigger interval (``every``), the input is treated as complete, and ``run_out`` expires
    all pending timers at the end. Disable it for scheduled runs so that those timers carry over to
    a later run. Do not change ``patience`` between runs that share an ``out_dir``.
    """
    out_dir = get_job_dir(spark, "stream_collector_silence", out_dir)
    # Use a separate session so that the monitor's settings do not affect the caller's.
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    session.conf.set(
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", True
    )
    session.conf.set("spark.sql.shuffle.partitions", len(FEEDS))
    # With both timers and no-data micro-batches, an availableNow query would never terminate.
    session.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", bool(every))

    # Use glob patterns for the paths, because the directories may not exist yet.
    feeds = {}
    for feed in FEEDS:
        source_path = f"{inbox}/{{{feed}}}"
        options = FILE_SOURCE_OPTIONS
        if not inbox:
            archive = spark.read.parquet(f"{data_dir}/{feed}.parquet").select(
                "received_at"
            )
            source_path, options = stage_backfill(archive, f"{out_dir}/{feed}")
        feeds[feed] = (
            session.readStream.schema(TABLE_SCHEMAS[feed])
            .options(**options)
            .parquet(source_path)
        )
    reader = session.readStream.schema("feed string").options(**FILE_SOURCE_OPTIONS)
    monitor = build_feed_monitor(
        feeds, reader.parquet(f"{out_dir}/{{ends}}"), out_dir, patience
    )
    monitor.trigger(processingTime=every, availableNow=None if every else True)
    monitor.start().awaitTermination()

    if not every:
        # Even when empty, this file triggers one more batch, in which expired timers fire.
        end_markers = spark.range(int(run_out), numPartitions=1).select(
            F.explode(F.lit(FEEDS))
        )
        end_markers.toDF("feed").write.parquet(f"{out_dir}/ends/{uuid.uuid4().hex}")
        monitor.start().awaitTermination()
    return read_merged(spark, f"{out_dir}/alerts", ALERTS_SCHEMA, ALERT_KEY)
