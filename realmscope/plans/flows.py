"""Funnel and latency reports for authentication flows.

A flow is one authentication attempt. It has three exchanges (AS, TGS and AP), each consisting of a
request and its reply.
"""

from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realmscope.constants import (
    SECONDS_DECIMAL_TYPE,
    KDC_REPLY_TYPES,
    KDC_REQUEST_TYPES,
    PRIMARY_KDC,
    REPLY_TYPES,
    REPLY_TIMEOUT,
    REPORT_TIME,
    REQUEST_TYPES,
    STANDBY_KDC,
    AUTH_STEPS,
)
from realmscope.operators.quantiles import exact_quantiles
from realmscope.operators.sequences import find_best_funnel_matches
from realmscope.operators.timelines import asof_join
from realmscope.sources.storage import ensure_checkpoint_dir

STEP_TIME_COLUMNS = [
    "as_req_at",
    "as_rep_at",
    "tgs_req_at",
    "tgs_rep_at",
    "ap_req_at",
    "ap_rep_at",
]


def compute_step_times(messages: DataFrame) -> DataFrame:
    """Return the timestamp of each step and the ``steps_reached`` count for each ``flow_id``.

    A step is reached at the earliest ``ts`` of its ``msg_type`` at or after the previous step.
    For nearly all flows that is the earliest message of each type, found by a single aggregation
    with map-side combine. The few flows whose earliest messages are out of order are re-aggregated
    after filtering out messages that precede an earlier step. Each iteration resolves at least one
    more step, and a flow's messages are never collected into a single task.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    msg_type, ts = F.col("msg_type"), F.col("ts")
    min_ts_aggs = [
        F.min(F.when(msg_type == s, ts)).alias(name)
        for s, name in zip(AUTH_STEPS, STEP_TIME_COLUMNS)
    ]

    has_prior_steps = F.lit(True)
    out_of_order = F.lit(False)
    step_cols = [F.col("as_req_at")]
    for prev_col, curr_col in pairwise(STEP_TIME_COLUMNS):
        has_prior_steps &= F.col(prev_col).isNotNull()
        out_of_order |= (
            has_prior_steps
            & F.col(curr_col).isNotNull()
            & (F.col(curr_col) < F.col(prev_col))
        )
        step_cols.append(F.when(has_prior_steps, F.col(curr_col)).alias(curr_col))
    lower_bound = F.when(msg_type == "AS_REQ", F.col("as_req_at"))
    for i in range(1, len(AUTH_STEPS)):
        lower_bound = lower_bound.when(
            msg_type == AUTH_STEPS[i], F.greatest(*STEP_TIME_COLUMNS[: i + 1])
        )

    step_times = messages.groupBy("flow_id").agg(*min_ts_aggs).checkpoint()
    resolved = step_times.filter(~out_of_order)
    while not step_times.filter(out_of_order).isEmpty():
        messages = (
            messages.join(step_times.filter(out_of_order), "flow_id")
            .filter(ts >= lower_bound)
            .select("flow_id", "msg_type", "ts")
            .checkpoint()
        )
        step_times = messages.groupBy("flow_id").agg(*min_ts_aggs).checkpoint()
        resolved = resolved.unionByName(step_times.filter(~out_of_order))

    steps_reached = sum(
        F.col(name).isNotNull().cast("int") for name in STEP_TIME_COLUMNS
    )
    return resolved.select("flow_id", *step_cols).withColumn(
        "steps_reached", steps_reached
    )


def flow_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the six protocol steps each flow reached, and when.

    Error replies do not count as steps, and a flow that starts from a cached ticket reaches none.
    """
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")

    steps = messages.filter(F.col("flow_id").isNotNull()).select(
        "flow_id",
        F.when(F.col("error_code").isNull(), F.col("msg_type")).alias("msg_type"),
        "ts",
    )
    return compute_step_times(steps)


def flow_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flows that reach each protocol step, grouped by login request date."""
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")

    steps = messages.filter(F.col("flow_id").isNotNull() & F.col("error_code").isNull())
    step_counts = [
        F.count_if(F.col("steps_reached") > i) for i in range(len(AUTH_STEPS))
    ]
    step_index = F.col("place")
    return (
        compute_step_times(steps)
        .filter(F.col("as_req_at").isNotNull())
        .groupBy(F.col("as_req_at").cast("date").alias("day"))
        .agg(F.array(*step_counts).alias("survivors"))
        .select("*", F.posexplode("survivors").alias("place", "flows"))
        .select(
            "day",
            (step_index + 1).alias("step"),
            F.get(F.lit(AUTH_STEPS), step_index).alias("msg_type"),
            "flows",
            F.try_divide("flows", F.get("survivors", step_index - 1)).alias(
                "step_ratio"
            ),
        )
    )


def auth_deadline_check(
    spark: SparkSession, data_dir: str, deadline: timedelta = timedelta(seconds=5)
) -> DataFrame:
    """Report each flow's best try and whether it completed within ``deadline``.

    A try can start at any login request, so a flow whose first try stalled still counts as in time
    if a retry met the deadline. Tries are ranked by most steps reached, then shortest duration,
    then earliest start.
    """
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")

    step = (
        F.array_position(F.lit(AUTH_STEPS), F.col("msg_type")).cast("int").alias("step")
    )
    ok_messages = messages.filter(
        F.col("flow_id").isNotNull() & F.col("error_code").isNull()
    )
    events = ok_messages.filter(F.col("msg_type").isin(AUTH_STEPS)).select(
        "flow_id", step, "ts"
    )
    return find_best_funnel_matches(
        events, ["flow_id"], len(AUTH_STEPS), deadline
    ).select(
        "flow_id",
        "tries",
        "best_try",
        "started_at",
        "steps_reached",
        (F.col("duration").cast(SECONDS_DECIMAL_TYPE) * 1_000_000)
        .cast("long")
        .alias("duration_us"),
        (F.col("steps_reached") == len(AUTH_STEPS)).alias("in_time"),
    )


def join_first_reply(messages: DataFrame, timeout: timedelta) -> DataFrame:
    """As-of join each request to its first reply within ``timeout`` and add ``latency_us``.

    Replies are matched on flow, server and exchange.
    """
    join_keys = ["flow_id", "server", "exchange"]
    messages = messages.withColumn("exchange", F.substring_index("msg_type", "_", 1))
    requests = (
        messages.filter(F.col("msg_type").isin(REQUEST_TYPES))
        .select(*join_keys, F.col("message_id").alias("request_id"), "msg_type", "ts")
        .distinct()
    )
    replies = (
        messages.filter(F.col("msg_type").isin(REPLY_TYPES))
        .select(
            *join_keys,
            F.col("ts").alias("replied_at"),
            F.col("message_id").alias("reply_id"),
            F.col("error_code").isNotNull().alias("refused"),
        )
        .distinct()
    )
    pairs = asof_join(
        requests, replies, join_keys, "ts", "replied_at", forward=True, within=timeout
    )
    latency_seconds = (F.col("replied_at") - F.col("ts")).cast(SECONDS_DECIMAL_TYPE)
    return pairs.withColumn("latency_us", (latency_seconds * 1_000_000).cast("long"))


def request_reply_pairs(
    spark: SparkSession, data_dir: str, timeout: timedelta = REPLY_TIMEOUT
) -> DataFrame:
    """Pair each request with its first reply and latency, keeping unanswered requests.

    ``retried`` is true if the client sent the same request type again later in the flow.
    """
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")

    # The rebalance hint forces a new shuffle, so AQE can split the join on a skewed flow_id.
    retries = (
        messages.filter(F.col("msg_type").isin(REQUEST_TYPES))
        .groupBy("flow_id", "msg_type")
        .agg(F.min("ts").alias("first_asked_at"), F.max("ts").alias("last_asked_at"))
        .filter(F.col("first_asked_at") < F.col("last_asked_at"))
        .hint("rebalance")
    )
    outcome = (
        F.when(F.col("reply_id").isNull(), "unanswered")
        .when(F.col("refused"), "refused")
        .otherwise("granted")
    )
    return (
        join_first_reply(messages, timeout)
        .join(retries, ["flow_id", "msg_type"], "left")
        .withColumns(
            {"outcome": outcome, "retried": F.col("ts") < F.col("last_asked_at")}
        )
        .fillna({"retried": False})
        .select("request_id", "reply_id", "latency_us", "outcome", "retried")
    )


def latency_profile(
    spark: SparkSession, data_dir: str, timeout: timedelta = REPLY_TIMEOUT
) -> DataFrame:
    """Compute exact reply latency quantiles, in milliseconds, per server and request type."""
    ensure_checkpoint_dir(spark)
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")

    group_keys = ["server", "msg_type"]
    histogram = (
        join_first_reply(messages, timeout)
        .groupBy(*group_keys, (F.col("latency_us") / 1000).alias("ms"))
        .count()
        .checkpoint()
    )
    totals = histogram.groupBy(*group_keys).agg(
        F.sum("count").alias("requests"),
        F.sum(F.when(F.col("ms").isNotNull(), F.col("count")).otherwise(0)).alias(
            "answered"
        ),
        F.max("ms").alias("max_ms"),
    )
    quantile_levels = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    quantiles = exact_quantiles(histogram, group_keys, "ms", quantile_levels)
    return totals.join(quantiles, group_keys, "left").select(
        *group_keys, "requests", "answered", *quantile_levels, "max_ms"
    )


def stuck_requests(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    patience: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """List exchanges still awaiting a reply at ``as_of`` after more than ``patience``."""
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")

    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    ts = F.col("ts")
    last_reply_at = F.col("last_reply_at")
    is_request = F.col("msg_type").isin(REQUEST_TYPES)
    is_reply = F.col("msg_type").isin(REPLY_TYPES)
    flow_messages = messages.filter(
        F.col("flow_id").isNotNull() & (ts <= as_of_ts)
    ).withColumn("exchange", F.substring_index("msg_type", "_", 1))
    # Few exchanges end with a request, so find those first and join back only their requests.
    # The rebalance hint forces a new shuffle, so AQE can split the join on a skewed flow_id.
    unanswered = (
        flow_messages.groupBy("flow_id", "exchange")
        .agg(
            F.max(F.when(is_request, ts)).alias("last_request_at"),
            F.max(F.when(is_reply, ts)).alias("last_reply_at"),
        )
        .filter(last_reply_at.isNull() | (F.col("last_request_at") > last_reply_at))
        .hint("rebalance")
    )
    return (
        flow_messages.filter(is_request)
        .join(unanswered, ["flow_id", "exchange"])
        .filter(last_reply_at.isNull() | (ts > last_reply_at))
        .select("message_id", "flow_id", "msg_type", "ts", "server")
        .distinct()
        .groupBy("flow_id", "msg_type")
        .agg(
            F.min(ts).alias("waiting_since"),
            (as_of_ts - F.min(ts)).cast("long").alias("waited_seconds"),
            F.count("*").alias("open_requests"),
            F.max_by("server", F.struct("ts", "message_id")).alias("last_server"),
        )
        .filter(F.col("waiting_since") < as_of_ts - patience)
    )


def kdc_failover_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily failover counts and delays between the primary and standby KDCs.

    A failover is an exchange with requests to both KDCs. It counts as ``rescued`` if the second KDC
    replied successfully. Long delays suggest lowering the client timeout; a low ``rescued`` count
    suggests checking the replica.
    """
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")

    msg_type = F.col("msg_type")
    kdc_attempts = (
        messages.filter(F.col("server").isin(PRIMARY_KDC, STANDBY_KDC))
        .filter(
            F.col("flow_id").isNotNull()
            & msg_type.isin(KDC_REQUEST_TYPES + KDC_REPLY_TYPES)
        )
        .groupBy(
            "flow_id", F.substring_index(msg_type, "_", 1).alias("exchange"), "server"
        )
        .agg(
            F.min(F.when(msg_type.isin(KDC_REQUEST_TYPES), F.col("ts"))).alias(
                "asked_at"
            ),
            F.bool_or(
                msg_type.isin(KDC_REPLY_TYPES) & F.col("error_code").isNull()
            ).alias("granted"),
        )
        .filter(F.col("asked_at").isNotNull())
    )
    attempt = F.struct("asked_at", "server", "granted")
    delay = (
        (F.col("second.asked_at") - F.col("first.asked_at"))
        .cast(SECONDS_DECIMAL_TYPE)
        .cast("double")
    )
    return (
        kdc_attempts.groupBy("flow_id", "exchange")
        .agg(F.min(attempt).alias("first"), F.max(attempt).alias("second"))
        .filter(F.col("first.server") != F.col("second.server"))
        .groupBy(
            F.col("first.asked_at").cast("date").alias("day"),
            F.col("first.server").alias("from_kdc"),
            F.col("second.server").alias("to_kdc"),
        )
        .agg(
            F.count("*").alias("failovers"),
            F.count_if("second.granted").alias("rescued"),
            F.avg(delay).alias("mean_delay_s"),
            F.max(delay).alias("max_delay_s"),
        )
    )
