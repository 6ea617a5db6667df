"""Streaming jobs over auth messages: request/reply matching, flow tracking and login sessions.

Rows that reach the collector more than ``ALLOWED_LATENESS`` after their event time are dropped. The
rest are appended to a ``journal`` partitioned by day, so a batch reads only the range it needs.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realmscope.constants import (
    ALLOWED_LATENESS,
    EPOCH,
    SECONDS_DECIMAL_TYPE,
    RENEWABLE_LIFETIME,
    REPLY_TYPES,
    REPLY_TIMEOUT,
    AUTH_STEPS,
)
from realmscope.operators.joins import split_hot_keys
from realmscope.operators.timelines import points_within
from realmscope.plans.flows import STEP_TIME_COLUMNS, compute_step_times
from realmscope.sources.schemas import AUTH_MESSAGES_SCHEMA
from realmscope.sources.storage import (
    FILE_SOURCE_OPTIONS,
    append_new,
    stage_backfill,
    compute_changes,
    list_completed_batches,
    get_job_dir,
    merge_batch,
    read_merged,
    read_since,
)

# The join key includes a time bucket, so a busy flow's messages join only to those close in time.
JOIN_BUCKET_SECONDS = 60
# Hot key threshold: a larger exchange could produce too many pairs in one bucket for a single task.
CROWDED_MESSAGES = 2_000

FLOW_TIMEOUT = timedelta(minutes=1)

EXCHANGES_SCHEMA = """
    message_id bigint, ts timestamp_ntz, flow_id bigint, server string, exchange string,
    is_reply boolean, refused boolean, batch_id bigint
"""
PAIRS_SCHEMA = "request_id bigint, reply_id bigint, latency_us bigint, refused boolean"
SPANS_SCHEMA = """
    principal string, host_id bigint, span_start timestamp_ntz, span_end timestamp_ntz,
    logins bigint
"""
FLOW_STEPS_SCHEMA = "flow_id bigint, msg_type string, ts timestamp_ntz"
FLOWS_SCHEMA = """
    flow_id bigint, started_at timestamp_ntz, steps_reached int, last_step_at timestamp_ntz,
    outcome string
"""


def _find_new_pairs(messages: DataFrame, batch_id: int) -> DataFrame:
    """Return the request/reply pairs (``PAIRS_SCHEMA``) with at least one message from this batch.

    Hot keys use a tiled range join, which spreads their pairs across tasks and avoids rejoining
    messages from earlier batches to each other.
    """
    join_keys = ["flow_id", "server", "exchange"]
    ts = F.col("ts")
    is_reply = F.col("is_reply")
    message = F.struct("message_id", ts, "refused", "batch_id")
    cold_df, hot_df = split_hot_keys(
        messages.dropna(subset=join_keys), join_keys, CROWDED_MESSAGES
    )

    bucket = F.floor((ts - EPOCH).cast("long") / JOIN_BUCKET_SECONDS)
    first_bucket = F.floor(
        (ts - REPLY_TIMEOUT - EPOCH).cast("long") / JOIN_BUCKET_SECONDS
    )
    buckets = F.explode(F.sequence(first_bucket, bucket)).alias("slot")
    requests = cold_df.filter(~is_reply).select(
        *join_keys, bucket.alias("slot"), message.alias("request")
    )
    replies = cold_df.filter(is_reply).select(
        *join_keys, buckets, message.alias("reply")
    )
    pairs = requests.join(replies, [*join_keys, "slot"]).select("request", "reply")

    if hot_df is not None:
        # New requests join to all replies; earlier requests join only to new replies.
        is_new = F.col("batch_id") == batch_id
        join_flags = F.explode(
            F.when(is_new, F.lit([True, False])).otherwise(F.lit([True]))
        )
        window_cols = (
            ts.alias("start"),
            (ts + REPLY_TIMEOUT).alias("end"),
            is_new.alias("new_request"),
        )
        requests = hot_df.filter(~is_reply).select(
            *join_keys, *window_cols, message.alias("request")
        )
        replies = hot_df.filter(is_reply).withColumn("new_request", join_flags)
        replies = replies.select(*join_keys, "new_request", ts, message.alias("reply"))
        hot_pairs = points_within(requests, replies, [*join_keys, "new_request"], "ts")
        pairs = pairs.union(hot_pairs.select("request", "reply"))

    latency = F.col("reply.ts") - F.col("request.ts")
    return (
        pairs.filter(latency.between(timedelta(), REPLY_TIMEOUT))
        .filter(F.greatest("request.batch_id", "reply.batch_id") == batch_id)
        .select(
            F.col("request.message_id").alias("request_id"),
            F.col("reply.message_id").alias("reply_id"),
            (latency.cast(SECONDS_DECIMAL_TYPE) * 1_000_000)
            .cast("long")
            .alias("latency_us"),
            "reply.refused",
        )
    )


def stream_request_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match requests to replies as they arrive, and report requests with no reply within the timeout.

    Each match is written to ``pairs`` once, by the batch that delivers the second of its two
    messages. A request stays in ``unanswered`` from its own batch until a matching reply arrives.
    """
    out_dir = get_job_dir(spark, "stream_request_pairs", out_dir)
    journal_dir = f"{out_dir}/journal"
    pairs_dir = f"{out_dir}/pairs"
    unanswered_dir = f"{out_dir}/unanswered"

    ts = F.col("ts")

    def match_requests(batch_df: DataFrame, batch_id: int) -> None:
        min_ts, max_ts = batch_df.agg(F.min(ts), F.max(ts)).first()
        if min_ts is None:
            return
        metadata_cols = {
            "batch_id": F.lit(batch_id).cast("long"),
            "day": ts.cast("date"),
        }
        append_new(
            batch_df.withColumns(metadata_cols),
            journal_dir,
            ["ts", "message_id"],
            "day",
            batch_id,
        )

        candidates = read_since(
            spark, journal_dir, EXCHANGES_SCHEMA, min_ts - REPLY_TIMEOUT
        )
        candidates = candidates.filter(ts <= (max_ts + REPLY_TIMEOUT).isoformat())
        _find_new_pairs(candidates, batch_id).write.parquet(
            f"{pairs_dir}/batch={batch_id}", mode="overwrite"
        )

        # Insert new unmatched requests into `unanswered`, and delete earlier ones that now match.
        matched = spark.read.schema(PAIRS_SCHEMA).parquet(
            f"{pairs_dir}/batch={batch_id}"
        )
        answered = matched.select("request_id", F.lit(True).alias("remove")).distinct()
        changes = (
            candidates.filter(~F.col("is_reply"))
            .select(F.col("message_id").alias("request_id"), "batch_id")
            .join(answered, "request_id", "left")
            .fillna({"remove": False})
            .filter(F.col("remove") != (F.col("batch_id") == batch_id))
            .drop("batch_id")
        )
        merge_batch(changes, unanswered_dir, ["request_id"], batch_id)

    columns = [
        "message_id",
        "ts",
        "received_at",
        "flow_id",
        "msg_type",
        "server",
        "error_code",
    ]
    options = FILE_SOURCE_OPTIONS
    if not inbox:
        archive = spark.read.parquet(f"{data_dir}/auth_messages.parquet")
        inbox, options = stage_backfill(archive.select(columns), out_dir)
    query = (
        spark.readStream.schema(AUTH_MESSAGES_SCHEMA)
        .options(**options)
        .parquet(inbox)
        .filter(F.col("msg_type").isin(AUTH_STEPS))
        .filter(F.col("received_at") - ts <= ALLOWED_LATENESS)
        .select(
            "message_id",
            ts,
            "flow_id",
            "server",
            F.substring_index("msg_type", "_", 1).alias("exchange"),
            F.col("msg_type").isin(REPLY_TYPES).alias("is_reply"),
            F.col("error_code").isNotNull().alias("refused"),
        )
        .writeStream.foreachBatch(match_requests)
        .trigger(processingTime=every, availableNow=None if every else True)
        .start(checkpointLocation=f"{out_dir}/checkpoint")
    )
    query.awaitTermination()

    batch_dirs = [
        f"{pairs_dir}/batch={batch_id}"
        for batch_id in list_completed_batches(spark, pairs_dir)
    ]
    unanswered = read_merged(spark, unanswered_dir, "request_id bigint", ["request_id"])
    return (
        spark.read.schema(PAIRS_SCHEMA)
        .parquet(*batch_dirs)
        .unionByName(unanswered, allowMissingColumns=True)
    )


def stream_ticket_spans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize logins into the spans during which a principal holds a renewable ticket on a host.

    Each batch's new logins are merged into the ``spans`` table, which also includes open spans. A
    span is replaced when a late login extends it or merges it with another.
    """
    out_dir = get_job_dir(spark, "stream_ticket_spans", out_dir)
    journal_dir = f"{out_dir}/journal"
    spans_dir = f"{out_dir}/spans"
    client_keys = ["principal", "host_id"]
    merge_keys = [*client_keys, "span_start"]
    ts = F.col("ts")
    start = F.col("span_start")
    end = F.col("span_end")

    def merge_logins(batch_df: DataFrame, batch_id: int) -> None:
        min_ts = batch_df.agg(F.min(ts)).first()[0]
        if min_ts is None:
            return
        # Logins within one lifetime all overlap, so a hot client pre-aggregates to a few spans.
        dated_df = batch_df.withColumn("day", ts.cast("date"))
        new_spans = (
            append_new(dated_df, journal_dir, ["ts", "message_id"], "day", batch_id)
            .groupBy(
                *client_keys,
                F.window(ts, f"{RENEWABLE_LIFETIME.total_seconds()} seconds"),
            )
            .agg(F.min(ts), F.max(ts) + RENEWABLE_LIFETIME, F.count("*"))
            .drop("window")
        )
        existing_spans = (
            read_merged(spark, spans_dir, SPANS_SCHEMA, merge_keys, before=batch_id)
            .filter(end > min_ts.isoformat())
            .join(new_spans, client_keys, "left_semi")
        )
        client_window = Window.partitionBy(*client_keys).orderBy(start)
        prev_max_end = F.max(end).over(
            client_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        merged_spans = (
            existing_spans.union(new_spans)
            .withColumn("after_lapse", start >= prev_max_end)
            .withColumn("span", F.count_if("after_lapse").over(client_window))
            .groupBy(*client_keys, "span")
            .agg(
                F.min(start).alias("span_start"),
                F.max(end).alias("span_end"),
                F.sum("logins").alias("logins"),
            )
        )
        merge_batch(
            compute_changes(existing_spans, merged_spans, merge_keys),
            spans_dir,
            merge_keys,
            batch_id,
        )

    columns = [
        "message_id",
        "ts",
        "received_at",
        "msg_type",
        "principal",
        "host_id",
        "error_code",
    ]
    options = FILE_SOURCE_OPTIONS
    if not inbox:
        archive = spark.read.parquet(f"{data_dir}/auth_messages.parquet")
        inbox, options = stage_backfill(archive.select(columns), out_dir)
    query = (
        spark.readStream.schema(AUTH_MESSAGES_SCHEMA)
        .options(**options)
        .parquet(inbox)
        .filter((F.col("msg_type") == "AS_REP") & F.col("error_code").isNull())
        .filter(F.col("principal").isNotNull() & F.col("host_id").isNotNull())
        .filter(F.col("received_at") - ts <= ALLOWED_LATENESS)
        .select("message_id", ts, *client_keys)
        .writeStream.foreachBatch(merge_logins)
        .trigger(processingTime=every, availableNow=None if every else True)
        .start(checkpointLocation=f"{out_dir}/checkpoint")
    )
    query.awaitTermination()

    return read_merged(spark, spans_dir, SPANS_SCHEMA, merge_keys)


def stream_flow_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track attempts through the six authentication steps and mark each as complete or expired.

    The ``flows`` table holds one row per flow id, for its earliest attempt, no matter how much later
    the id reappears. A flow is recorded as expired until a batch completes it. The table is
    partitioned by day, and unchanged partitions are never rewritten.
    """
    out_dir = get_job_dir(spark, "stream_flow_progress", out_dir)
    journal_dir = f"{out_dir}/journal"
    flows_dir = f"{out_dir}/flows"

    ts = F.col("ts")
    flow_id = F.col("flow_id")
    started_at = F.col("as_req_at")
    deadline = started_at + FLOW_TIMEOUT
    on_time_steps = [
        F.when(F.col(step) <= deadline, F.col(step)) for step in STEP_TIME_COLUMNS
    ]
    steps_reached = sum(step.isNotNull().cast("int") for step in on_time_steps)
    outcome = F.when(steps_reached == len(AUTH_STEPS), "complete").otherwise("expired")

    def upsert_flows(batch_df: DataFrame, batch_id: int) -> None:
        bounds = batch_df.agg(F.min(ts), F.max(ts), F.min(flow_id), F.max(flow_id))
        min_ts, max_ts, *id_range = bounds.first()
        if min_ts is None:
            return
        dated_df = batch_df.withColumn("day", ts.cast("date"))
        append_new(
            dated_df, journal_dir, ["ts", "flow_id", "msg_type"], "day", batch_id
        )

        # Read all steps of every attempt whose timeout window covers a row in this batch.
        steps = (
            read_since(spark, journal_dir, FLOW_STEPS_SCHEMA, min_ts - FLOW_TIMEOUT)
            .filter(ts <= (max_ts + FLOW_TIMEOUT).isoformat())
            .join(
                batch_df.select(flow_id).distinct().hint("rebalance"),
                "flow_id",
                "left_semi",
            )
            .hint("rebalance")
        )
        attempts = compute_step_times(steps).filter(started_at <= max_ts.isoformat())
        # Filter the large flows table first; this needs no shuffle when the batch is small.
        existing_flows = (
            read_merged(spark, flows_dir, FLOWS_SCHEMA, ["flow_id"], before=batch_id)
            .filter(flow_id.between(*id_range))
            .join(attempts, "flow_id", "left_semi")
            .select(flow_id, F.col("started_at").alias("known_start"))
        )
        changes = (
            attempts.join(existing_flows, "flow_id", "left")
            .filter(started_at <= F.coalesce("known_start", started_at))
            .select(
                flow_id,
                started_at.alias("started_at"),
                steps_reached.alias("steps_reached"),
                F.greatest(*on_time_steps).alias("last_step_at"),
                outcome.alias("outcome"),
                started_at.cast("date").alias("day"),
            )
        )
        merge_batch(changes, flows_dir, ["flow_id"], batch_id, split_by="day")

    columns = ["ts", "received_at", "flow_id", "msg_type", "error_code"]
    options = FILE_SOURCE_OPTIONS
    if not inbox:
        archive = spark.read.parquet(f"{data_dir}/auth_messages.parquet")
        inbox, options = stage_backfill(archive.select(columns), out_dir)
    query = (
        spark.readStream.schema(AUTH_MESSAGES_SCHEMA)
        .options(**options)
        .parquet(inbox)
        .filter(flow_id.isNotNull() & F.col("error_code").isNull())
        .filter(F.col("msg_type").isin(AUTH_STEPS))
        .filter(F.col("received_at") - ts <= ALLOWED_LATENESS)
        .select(flow_id, "msg_type", ts)
        .writeStream.foreachBatch(upsert_flows)
        .trigger(processingTime=every, availableNow=None if every else True)
        .start(checkpointLocation=f"{out_dir}/checkpoint")
    )
    query.awaitTermination()

    return read_merged(spark, flows_dir, FLOWS_SCHEMA, ["flow_id"])
