"""Streaming failure rates and alerts for rejected requests, failure bursts and missed heartbeats."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realmscope.constants import ALLOWED_LATENESS, REPLY_TYPES, MICROSECOND
from realmscope.operators.timelines import asof_join, sum_over_windows
from realmscope.sources.schemas import AUTH_MESSAGES_SCHEMA, METRIC_SAMPLES_SCHEMA
from realmscope.sources.storage import (
    FILE_SOURCE_OPTIONS,
    append_new,
    stage_backfill,
    compute_changes,
    ensure_checkpoint_dir,
    list_completed_batches,
    get_job_dir,
    merge_batch,
    read_merged,
    read_since,
)

# Alert when a server rejects at least this percentage of requests for this many consecutive hours.
BREACH_PERCENT = 25
BREACH_HOURS = 3

SUPPRESSION_WINDOW = timedelta(minutes=10)
MAX_FOLDED_ROWS = 20_000

HEARTBEAT_TIMEOUT = timedelta(minutes=20)

RATE_WINDOWS_SCHEMA = """
    server string, window_start timestamp_ntz, replies bigint, failures bigint, late_replies bigint
"""
HOURLY_COUNTS_SCHEMA = (
    "server string, hour timestamp_ntz, replies bigint, failures bigint"
)
REFUSAL_ALERTS_SCHEMA = """
    server string, started_at timestamp_ntz, ended_at timestamp_ntz, replies bigint,
    failures bigint, peak_rate double
"""
FAILURES_SCHEMA = "message_id bigint, principal string, code string, ts timestamp_ntz"
BURST_ALERTS_SCHEMA = """
    message_id bigint, principal string, code string, raised_at timestamp_ntz, suppressed bigint
"""
HEARTBEAT_ALERTS_SCHEMA = """
    host_id bigint, component string, last_seen_at timestamp_ntz, due_at timestamp_ntz,
    resumed_at timestamp_ntz
"""
LIVE_INTERVALS_SCHEMA = (
    f"{HEARTBEAT_ALERTS_SCHEMA}, first_seen_at timestamp_ntz, overdue boolean"
)


def _deduplicate_messages(
    batch: DataFrame, journal_path: str, batch_id: int
) -> DataFrame:
    """Append unseen messages to the journal and return them, deduplicated. Idempotent on replay.

    Duplicates share the same ``received_at``, so only that range of the journal is scanned.
    """
    with_day = batch.withColumn("day", F.col("received_at").cast("date"))
    return append_new(
        with_day, journal_path, ["received_at", "message_id"], "day", batch_id
    ).drop("day")


def stream_failure_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute five-minute failure rates per server, tracking late replies separately.

    Replies can arrive days late and must still be counted, so windows are never finalized. Writes
    the counts to ``windows``, late replies to ``late_replies`` and all replies to ``journal``.
    """
    out_dir = get_job_dir(spark, "stream_failure_rates", out_dir)
    windows_path = f"{out_dir}/windows"
    key = ["server", "window_start"]
    is_late = F.col("received_at") - F.col("ts") > ALLOWED_LATENESS

    def update_windows(batch: DataFrame, batch_id: int) -> None:
        batch = _deduplicate_messages(batch, f"{out_dir}/journal", batch_id)
        late_replies = batch.filter(is_late)
        late_replies.write.mode("overwrite").parquet(
            f"{out_dir}/late_replies/batch={batch_id}"
        )

        window_start = F.window("ts", "5 minutes").start
        batch_counts = batch.groupBy("server", window_start.alias("window_start")).agg(
            F.count_if(~is_late).alias("replies"),
            F.count_if(~is_late & F.col("error_code").isNotNull()).alias("failures"),
            F.count_if(is_late).alias("late_replies"),
        )
        totals = (
            read_merged(spark, windows_path, RATE_WINDOWS_SCHEMA, key, before=batch_id)
            .join(batch_counts, key, "left_semi")
            .unionByName(batch_counts)
            .groupBy(*key)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("replies", "failures", "late_replies")
                )
            )
        )
        merge_batch(totals, windows_path, key, batch_id)

    columns = ["message_id", "ts", "received_at", "msg_type", "server", "error_code"]
    options = FILE_SOURCE_OPTIONS
    if not inbox:
        archive = spark.read.parquet(f"{data_dir}/auth_messages.parquet")
        inbox, options = stage_backfill(archive.select(columns), out_dir)
    query = (
        spark.readStream.schema(AUTH_MESSAGES_SCHEMA)
        .options(**options)
        .parquet(inbox)
        .filter(F.col("msg_type").isin(REPLY_TYPES))
        .select(columns)
        .writeStream.foreachBatch(update_windows)
        .trigger(processingTime=every, availableNow=None if every else True)
        .start(checkpointLocation=f"{out_dir}/checkpoint")
    )
    query.awaitTermination()

    failure_rate = F.try_divide("failures", "replies").alias("failure_rate")
    return read_merged(spark, windows_path, RATE_WINDOWS_SCHEMA, key).select(
        *key, "replies", "failures", failure_rate, "late_replies"
    )


def auth_alerting(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain alerts for servers with a high failure rate over consecutive hours.

    Writes a ``journal`` of replies, ``hourly_counts`` (only one row per server and hour) and
    ``alerts``. A late reply can extend, merge or retract alerts, so each batch writes a new
    snapshot of the counts, recomputes the alerts from it and merges only the changes.
    """
    out_dir = get_job_dir(spark, "auth_alerting", out_dir)
    hourly_path = f"{out_dir}/hourly_counts"
    alerts_path = f"{out_dir}/alerts"
    key = ["server", "started_at"]

    def update_alerts(batch: DataFrame, batch_id: int) -> None:
        new_replies = _deduplicate_messages(
            batch, f"{out_dir}/journal", batch_id
        ).select(
            "server",
            F.window("ts", "1 hour").start.alias("hour"),
            F.lit(1).alias("replies"),
            F.col("error_code").isNotNull().cast("int").alias("failures"),
        )
        previous_ids = list_completed_batches(spark, hourly_path, before=batch_id)[-1:]
        counts = (
            spark.read.schema(HOURLY_COUNTS_SCHEMA)
            .parquet(
                *(f"{hourly_path}/batch={previous_id}" for previous_id in previous_ids)
            )
            .unionByName(new_replies)
            .groupBy("server", "hour")
            .agg(F.sum("replies").alias("replies"), F.sum("failures").alias("failures"))
        )
        counts.write.mode("overwrite").parquet(f"{hourly_path}/batch={batch_id}")

        # Gaps and islands: the hour minus the row number is constant across consecutive hours.
        one_hour = F.lit(timedelta(hours=1))
        row_number = F.row_number().over(Window.partitionBy("server").orderBy("hour"))
        updated_alerts = (
            spark.read.schema(HOURLY_COUNTS_SCHEMA)
            .parquet(f"{hourly_path}/batch={batch_id}")
            .filter(F.col("failures") * 100 >= F.col("replies") * BREACH_PERCENT)
            .withColumn("run", F.col("hour") - one_hour * row_number)
            .groupBy("server", "run")
            .agg(
                F.min("hour").alias("started_at"),
                (F.max("hour") + one_hour).alias("ended_at"),
                F.sum("replies").alias("replies"),
                F.sum("failures").alias("failures"),
                F.max(F.col("failures") / F.col("replies")).alias("peak_rate"),
            )
            .filter(F.col("ended_at") - F.col("started_at") >= one_hour * BREACH_HOURS)
        )
        existing_alerts = read_merged(
            spark, alerts_path, REFUSAL_ALERTS_SCHEMA, key, before=batch_id
        )
        merge_batch(
            compute_changes(existing_alerts, updated_alerts, key),
            alerts_path,
            key,
            batch_id,
        )

    columns = ["message_id", "ts", "received_at", "msg_type", "server", "error_code"]
    options = FILE_SOURCE_OPTIONS
    if not inbox:
        archive = spark.read.parquet(f"{data_dir}/auth_messages.parquet")
        inbox, options = stage_backfill(archive.select(columns), out_dir)
    query = (
        spark.readStream.schema(AUTH_MESSAGES_SCHEMA)
        .options(**options)
        .parquet(inbox)
        .filter(F.col("msg_type").isin(REPLY_TYPES))
        .select(columns)
        .writeStream.foreachBatch(update_alerts)
        .trigger(processingTime=every, availableNow=None if every else True)
        .start(checkpointLocation=f"{out_dir}/checkpoint")
    )
    query.awaitTermination()

    return read_merged(spark, alerts_path, REFUSAL_ALERTS_SCHEMA, key)


def compute_burst_alerts(
    failures: DataFrame, max_folded_rows: int = MAX_FOLDED_ROWS
) -> DataFrame:
    """Return the failures that trigger an alert, each with a count of ``suppressed`` failures.

    A failure triggers an alert if it is the first for its principal and code, or occurs at least
    ``SUPPRESSION_WINDOW`` after the previous alert, so each decision depends on the one before.
    Keys with at most ``max_folded_rows`` rows are collected into an array and folded. For larger
    (hot) keys, each timestamp is linked to the first one after its suppression window, and pointer
    doubling traverses that chain in a logarithmic number of passes.
    """
    key = ["principal", "code"]
    ts = F.col("ts")
    message_id = F.col("message_id")
    columns = [
        message_id,
        *key,
        ts.alias("raised_at"),
        F.col("suppressed").cast("long"),
    ]
    hot_keys = failures.groupBy(*key).count().filter(F.col("count") > max_folded_rows)
    has_hot_keys = not hot_keys.isEmpty()
    if has_hot_keys:
        ensure_checkpoint_dir(failures.sparkSession)
        hot_keys = hot_keys.checkpoint()
    small_key_rows = (
        failures.join(hot_keys, key, "left_anti").checkpoint()
        if has_hot_keys
        else failures
    )

    history = F.col("history")
    history_size = F.size("history")

    def append_if_due(acc: Column, index: Column) -> Column:
        suppressed_until = history[F.element_at(acc, -1)]["ts"] + SUPPRESSION_WINDOW
        is_due = history[index]["ts"] >= suppressed_until
        return F.when(is_due, F.array_append(acc, index)).otherwise(acc)

    def build_alert(index: Column, alert_position: Column) -> Column:
        next_index = F.coalesce(F.get("raised", alert_position + 1), history_size)
        return history[index].withField("suppressed", next_index - index - 1)

    alerts = (
        small_key_rows.groupBy(*key)
        .agg(F.sort_array(F.collect_list(F.struct(ts, message_id))).alias("history"))
        .withColumn(
            "raised",
            F.aggregate(
                F.sequence(F.lit(0), history_size - 1), F.array(F.lit(0)), append_if_due
            ),
        )
        .select(*key, F.inline(F.transform("raised", build_alert)))
        .select(*columns)
    )
    if not has_hot_keys:
        return alerts

    counts_by_ts = (
        failures.groupBy(*key, ts)
        .agg(F.min(message_id).alias("message_id"), F.count("*").alias("failures"))
        .join(hot_keys, key, "left_semi")
        .checkpoint()
    )
    window_ends = counts_by_ts.withColumn("quiet_until", ts + SUPPRESSION_WINDOW)
    successors = counts_by_ts.select(
        *key, ts.alias("next_at"), message_id.alias("next_id")
    )
    pointers = asof_join(
        window_ends, successors, key, "quiet_until", "next_at", forward=True
    )
    pointers = pointers.select("message_id", "next_id").dropna().checkpoint()
    alert_ids = (
        counts_by_ts.groupBy(*key)
        .agg(F.min_by(message_id, ts).alias("message_id"))
        .drop(*key)
    )
    while True:
        new_alert_ids = (
            alert_ids.join(pointers, "message_id").select("next_id").checkpoint()
        )
        if new_alert_ids.isEmpty():
            break
        alert_ids = alert_ids.union(new_alert_ids)
        next_hops = pointers.select(
            message_id.alias("next_id"), F.col("next_id").alias("further_id")
        )
        pointers = (
            pointers.join(next_hops, "next_id")
            .select(message_id, F.col("further_id").alias("next_id"))
            .checkpoint()
        )
    alert_windows = counts_by_ts.join(alert_ids, "message_id", "left_semi").withColumns(
        {"start": ts, "end": ts + (SUPPRESSION_WINDOW - MICROSECOND)}
    )
    window_counts = sum_over_windows(
        alert_windows, counts_by_ts, key, "ts", {"covered": F.col("failures")}
    )
    return alerts.union(
        window_counts.withColumn("suppressed", F.col("covered") - 1).select(*columns)
    )


def stream_alert_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate each burst of failures with the same principal and code into a single alert.

    Writes a ``journal`` of failures within the allowed lateness, and ``alerts``. An alert is
    emitted in the same batch as the failure that triggers it. An out-of-order failure can change
    which failure starts a burst, so a key's alerts are recomputed starting from the alert whose
    suppression window contains the key's earliest new failure.
    """
    ensure_checkpoint_dir(spark)
    out_dir = get_job_dir(spark, "stream_alert_dedup", out_dir)
    alerts_path = f"{out_dir}/alerts"
    journal_path = f"{out_dir}/journal"
    key = ["principal", "code"]
    ts = F.col("ts")
    raised_at = F.col("raised_at")
    since = F.col("since")

    def update_alerts(batch: DataFrame, batch_id: int) -> None:
        min_ts = batch.agg(F.min(ts)).first()[0]
        if min_ts is None:
            return
        with_day = batch.withColumn("day", ts.cast("date"))
        append_new(with_day, journal_path, ["ts", "message_id"], "day", batch_id)

        # Rebalancing reshuffles the aggregate, which lets AQE split the skewed join on a hot key.
        affected_keys = (
            batch.groupBy(*key).agg(F.min(ts).alias("since")).hint("rebalance")
        )
        existing_alerts = (
            read_merged(
                spark, alerts_path, BURST_ALERTS_SCHEMA, ["message_id"], before=batch_id
            )
            .filter(raised_at > (min_ts - SUPPRESSION_WINDOW).isoformat())
            .join(affected_keys, key)
            .filter(raised_at + SUPPRESSION_WINDOW > since)
            .drop("since")
            .checkpoint()
        )
        recompute_from = affected_keys.union(existing_alerts.select(*key, raised_at))
        recompute_from = (
            recompute_from.groupBy(*key)
            .agg(F.min(since).alias("since"))
            .hint("rebalance")
        )
        failures = (
            read_since(
                spark, journal_path, FAILURES_SCHEMA, min_ts - SUPPRESSION_WINDOW
            )
            .join(recompute_from, key)
            .filter(ts >= since)
            .drop("since")
            .checkpoint()
        )
        changes = compute_changes(
            existing_alerts, compute_burst_alerts(failures), ["message_id"]
        )
        merge_batch(changes, alerts_path, ["message_id"], batch_id)

    columns = ["message_id", "ts", "received_at", "principal", "error_code"]
    options = FILE_SOURCE_OPTIONS
    if not inbox:
        archive = spark.read.parquet(f"{data_dir}/auth_messages.parquet")
        inbox, options = stage_backfill(archive.select(columns), out_dir)
    query = (
        spark.readStream.schema(AUTH_MESSAGES_SCHEMA)
        .options(**options)
        .parquet(inbox)
        .filter(F.col("error_code").isNotNull() & F.col("principal").isNotNull())
        .filter(F.col("received_at") - ts <= ALLOWED_LATENESS)
        .select(
            "message_id", "principal", F.upper(F.trim("error_code")).alias("code"), ts
        )
        .writeStream.foreachBatch(update_alerts)
        .trigger(processingTime=every, availableNow=None if every else True)
        .start(checkpointLocation=f"{out_dir}/checkpoint")
    )
    query.awaitTermination()

    return read_merged(spark, alerts_path, BURST_ALERTS_SCHEMA, ["message_id"])


def stream_overdue_heartbeats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Raise an alert when a process's heartbeat is overdue, and resolve it when heartbeats resume.

    The latest heartbeat across all processes is the event-time clock, so a process is reported in
    the batch that advances the clock past its deadline. If the heartbeat was only delayed, the
    alert is retracted. Writes ``alerts`` and ``stretches``, the intervals in which a process was
    never overdue. Merging a heartbeat into the intervals is idempotent, so no journal is needed.
    """
    ensure_checkpoint_dir(spark)
    out_dir = get_job_dir(spark, "stream_overdue_heartbeats", out_dir)
    alerts_path = f"{out_dir}/alerts"
    intervals_path = f"{out_dir}/stretches"
    process_key = ["host_id", "component"]
    key = [*process_key, "last_seen_at"]
    first_seen = F.col("first_seen_at")
    last_seen = F.col("last_seen_at")
    resumed_at = F.col("resumed_at")
    bounds = [
        F.min(first_seen).alias("first_seen_at"),
        F.max(last_seen).alias("last_seen_at"),
    ]

    def update_alerts(batch: DataFrame, batch_id: int) -> None:
        min_ts = batch.agg(F.min("ts")).first()[0]
        if min_ts is None:
            return
        existing_intervals = (
            read_merged(
                spark, intervals_path, LIVE_INTERVALS_SCHEMA, key, before=batch_id
            )
            .filter(resumed_at.isNull() | (resumed_at >= min_ts.isoformat()))
            .checkpoint()
        )
        intervals = existing_intervals.select(
            *process_key, first_seen, last_seen
        ).union(batch.select(*process_key, "ts", "ts"))

        # No gap within a time bucket can exceed the timeout, so only its first and last heartbeat
        # are needed. This bounds the rows per process by the time range rather than the volume.
        time_bucket = F.window(
            first_seen, f"{HEARTBEAT_TIMEOUT.total_seconds()} seconds"
        )
        process_window = Window.partitionBy(*process_key).orderBy(first_seen)
        previous_end = F.max(last_seen).over(
            process_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        max_event_time = intervals.agg(F.max(last_seen)).scalar()
        updated_intervals = (
            intervals.groupBy(*process_key, time_bucket)
            .agg(*bounds)
            .withColumn("after_silence", first_seen > previous_end + HEARTBEAT_TIMEOUT)
            .withColumn("stretch", F.count_if("after_silence").over(process_window))
            .groupBy(*process_key, "stretch")
            .agg(*bounds)
            .withColumn("due_at", last_seen + HEARTBEAT_TIMEOUT)
            .withColumn("resumed_at", F.lead(first_seen).over(process_window))
            .withColumn(
                "overdue", F.col("due_at") < F.coalesce(resumed_at, max_event_time)
            )
            .checkpoint()
        )
        existing_alerts = existing_intervals.filter(F.col("overdue")).select(
            *key, "due_at", resumed_at
        )
        changes = compute_changes(
            existing_alerts, updated_intervals.filter(F.col("overdue")), key
        )
        merge_batch(changes, alerts_path, key, batch_id)
        merge_batch(
            compute_changes(existing_intervals, updated_intervals, key),
            intervals_path,
            key,
            batch_id,
        )

    options = FILE_SOURCE_OPTIONS
    if not inbox:
        archive = spark.read.parquet(f"{data_dir}/metric_samples.parquet")
        inbox, options = stage_backfill(archive, out_dir)
    query = (
        spark.readStream.schema(METRIC_SAMPLES_SCHEMA)
        .options(**options)
        .parquet(inbox)
        .filter((F.col("metric") == "up") & (F.col("reading") == 1))
        .filter(F.col("received_at") - F.col("ts") <= ALLOWED_LATENESS)
        .select(*process_key, "ts")
        .writeStream.foreachBatch(update_alerts)
        .trigger(processingTime=every, availableNow=None if every else True)
        .start(checkpointLocation=f"{out_dir}/checkpoint")
    )
    query.awaitTermination()

    return read_merged(spark, alerts_path, HEARTBEAT_ALERTS_SCHEMA, key)
