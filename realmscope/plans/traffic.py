"""Authentication traffic health metrics: failure rates, outages, drills, clock skew and usage."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realmscope.constants import (
    MAX_CLOCK_SKEW,
    SECONDS_DECIMAL_TYPE,
    KDC_REPLY_TYPES,
    KDC_REQUEST_TYPES,
    PRIMARY_KDC,
    REPLY_TYPES,
    REQUEST_TYPES,
    STANDBY_KDC,
)
from realmscope.operators.quantiles import exact_quantiles
from realmscope.sources.storage import (
    ensure_checkpoint_dir,
    list_completed_batches,
    get_job_dir,
)

INDICATOR_WEIGHTS = {"success_rate": 50, "clock_rate": 30, "aes_rate": 20}

# 2**14 HyperLogLog registers give a standard error of about 0.8 percent.
SKETCH_BITS = 14
# Pre-aggregate per-partition sketches into this many groups so no single task merges them all.
NUM_MERGE_GROUPS = 256


def failure_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's failure rate over one-hour windows that slide every 15 minutes."""
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")

    is_failure = F.col("error_code").isNotNull()
    # Pre-aggregate into 15-minute buckets so overlapping windows duplicate counts, not raw rows.
    bucket_counts = (
        messages.filter(F.col("msg_type").isin(REPLY_TYPES))
        .select(
            "message_id",
            "server",
            F.window("ts", "15 minutes").start.alias("quarter"),
            is_failure.alias("failed"),
            F.when(is_failure, F.col("principal")).alias("failing_principal"),
        )
        .distinct()
        .groupBy("server", "quarter", "failing_principal")
        .agg(F.count("*").alias("replies"), F.count_if("failed").alias("failures"))
    )
    window_start = F.window("quarter", "1 hour", "15 minutes").start
    return bucket_counts.groupBy("server", window_start.alias("window_start")).agg(
        F.sum("replies").alias("replies"),
        F.sum("failures").alias("failures"),
        (F.sum("failures") / F.sum("replies")).alias("failure_rate"),
        F.count_distinct("failing_principal").alias("failing_principals"),
    )


def health_scorecard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Publish a daily authentication health score and grade for every realm.

    The score is a weighted average of the success, in-tolerance clock and AES ticket rates,
    excluding null rates. Writes ``scorecard`` partitioned by day. If ``day`` is given, only that
    day is read and overwritten.
    """
    out_dir = get_job_dir(spark, "health_scorecard", out_dir)
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")
    ts = F.col("ts")
    if day is not None:
        messages = messages.filter((ts >= day) & (ts < day + timedelta(days=1)))

    indicators = (
        messages.filter(F.col("principal").contains("@"))
        .select(
            "message_id",
            F.substring_index("principal", "@", -1).alias("realm"),
            ts.cast("date").alias("day"),
            F.when(
                F.col("msg_type").isin(REPLY_TYPES), F.col("error_code").isNull()
            ).alias("granted"),
            (F.abs(F.col("client_ts") - ts) <= MAX_CLOCK_SKEW).alias("clock_ok"),
            F.lower("enctype").startswith("aes").alias("uses_aes"),
        )
        .distinct()
        .groupBy("realm", "day")
        .agg(
            F.avg(F.col("granted").cast("int")).alias("success_rate"),
            F.avg(F.col("clock_ok").cast("int")).alias("clock_rate"),
            F.avg(F.col("uses_aes").cast("int")).alias("aes_rate"),
        )
    )
    weighted_sum, total_weight = F.lit(0), F.lit(0)
    for indicator, weight in INDICATOR_WEIGHTS.items():
        weighted_sum += F.coalesce(F.col(indicator) * weight, F.lit(0))
        total_weight += F.when(F.col(indicator).isNotNull(), weight).otherwise(0)
    # Round so that floating-point error cannot push a score below a grade threshold.
    rounded_score = F.round("score", 6)
    scorecard = indicators.withColumn(
        "score", 100 * F.try_divide(weighted_sum, total_weight)
    ).withColumn(
        "grade",
        F.when(rounded_score >= 90, "A")
        .when(rounded_score >= 75, "B")
        .when(rounded_score >= 60, "C")
        .when(rounded_score.isNotNull(), "D"),
    )

    (
        scorecard.hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(f"{out_dir}/scorecard")
    )
    stored = spark.read.schema(scorecard.schema).parquet(f"{out_dir}/scorecard")
    return stored.select(*scorecard.columns)


def drill_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    baseline_start: datetime = datetime(2026, 3, 10, 8),
    baseline_end: datetime = datetime(2026, 3, 10, 16),
    drill_start: datetime = datetime(2026, 3, 11, 8),
    drill_end: datetime = datetime(2026, 3, 11, 16),
) -> DataFrame:
    """Compare each server's traffic during a failover drill with a baseline period.

    Both periods include their start and exclude their end. Writes ``drill_report``.
    """
    out_dir = get_job_dir(spark, "drill_report", out_dir)
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")

    in_baseline, in_drill = (
        (F.col("ts") >= start.isoformat()) & (F.col("ts") < end.isoformat())
        for start, end in ((baseline_start, baseline_end), (drill_start, drill_end))
    )
    periods = F.array_compact(
        F.array(F.when(in_baseline, "baseline"), F.when(in_drill, "drill"))
    )
    is_reply = F.col("msg_type").isin(REPLY_TYPES)
    is_success = F.col("error_code").isNull()
    served_principal = F.when(is_reply & is_success, F.col("principal"))
    metrics = (
        messages.filter(in_baseline | in_drill)
        .select("message_id", "ts", "server", "msg_type", "principal", "error_code")
        .distinct()
        .withColumn("period", F.explode(periods))
        .groupBy("server", "period")
        .agg(
            F.count_if(F.col("msg_type").isin(REQUEST_TYPES)).alias("requests"),
            F.count_if(is_reply).alias("replies"),
            F.count_if(is_reply & ~is_success).alias("failures"),
            F.count_distinct(served_principal).alias("principals_served"),
        )
    )
    report = (
        metrics.unpivot(["server", "period"], None, "measure", "value")
        .groupBy("server", "measure")
        .pivot("period", ["baseline", "drill"])
        .sum("value")
        .fillna(0, ["baseline", "drill"])
        .withColumn("difference", F.col("drill") - F.col("baseline"))
        .withColumn("relative_change", F.try_divide("difference", "baseline"))
    )
    report.write.mode("overwrite").parquet(f"{out_dir}/drill_report")
    return spark.read.parquet(f"{out_dir}/drill_report")


def kdc_outage_impact(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_duration: timedelta = timedelta(minutes=5),
    min_requests: int = 5,
) -> DataFrame:
    """Detect outages of one or both KDCs and report the affected principals.

    A gap between replies is an outage if it contains at least ``min_requests`` requests spanning
    more than ``min_duration``; other gaps are treated as idle time. Writes ``outages`` and
    ``affected_principals``.

    There are only three scopes (each KDC, and both), so a window over raw messages partitioned by
    scope would not scale. Messages are instead grouped into time slots of ``min_duration``. Any
    longer gap crosses a slot boundary, so each slot's first and last reply suffice to detect it.
    """
    ensure_checkpoint_dir(spark)
    out_dir = get_job_dir(spark, "kdc_outage_impact", out_dir)
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")

    ts = F.col("ts")
    gap_start = F.col("last_heard_at")
    gap_end = F.col("recovered_at")
    traffic = (
        messages.filter(F.col("server").isin(PRIMARY_KDC, STANDBY_KDC))
        .filter(F.col("msg_type").isin(KDC_REQUEST_TYPES + KDC_REPLY_TYPES))
        .withColumn(
            "slot", F.window(ts, f"{min_duration.total_seconds()} seconds").start
        )
        .withColumn("scope", F.explode(F.array("server", F.lit("both"))))
    )
    reply_time = F.when(F.col("msg_type").isin(KDC_REPLY_TYPES), ts)
    scope_window = Window.partitionBy("scope").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # A slot begins in one gap between replies and, if it has a reply, ends in another.
    first_gap = F.struct(
        F.col("reply_before").alias("last_heard_at"),
        F.coalesce("first_reply", "reply_after").alias("recovered_at"),
    )
    last_gap = F.struct(
        F.coalesce("last_reply", "reply_before").alias("last_heard_at"),
        F.col("reply_after").alias("recovered_at"),
    )
    reply_gaps = (
        traffic.groupBy("scope", "slot")
        .agg(
            F.min(reply_time).alias("first_reply"),
            F.max(reply_time).alias("last_reply"),
        )
        .withColumn(
            "reply_before", F.max("last_reply").over(scope_window.orderBy("slot"))
        )
        .withColumn(
            "reply_after",
            F.min("first_reply").over(scope_window.orderBy(F.desc("slot"))),
        )
        .select(
            "scope", "slot", F.inline(F.array_distinct(F.array(first_gap, last_gap)))
        )
        .filter(
            gap_start.isNull() | gap_end.isNull() | (gap_end - gap_start > min_duration)
        )
        .checkpoint()
    )
    unanswered_requests = (
        traffic.filter(F.col("msg_type").isin(KDC_REQUEST_TYPES))
        .join(reply_gaps, ["scope", "slot"])
        .filter(gap_start.isNull() | (ts > gap_start))
        .filter(gap_end.isNull() | (ts <= gap_end))
        .select("message_id", "scope", "recovered_at", "ts", "principal", "host_id")
        .distinct()
        .checkpoint()
    )
    outages = (
        unanswered_requests.groupBy("scope", "recovered_at")
        .agg(
            F.min(ts).alias("started_at"),
            (F.max(ts) - F.min(ts)).alias("asked_for"),
            F.count("*").alias("requests"),
            F.count_distinct("principal").alias("principals"),
            F.count_distinct("host_id").alias("hosts"),
        )
        .filter(
            (F.col("requests") >= min_requests) & (F.col("asked_for") > min_duration)
        )
        .select(
            "scope", "started_at", "recovered_at", "requests", "principals", "hosts"
        )
    )
    outages.write.mode("overwrite").parquet(f"{out_dir}/outages")

    outages = spark.read.parquet(f"{out_dir}/outages")
    # A struct key makes the join null-safe: recovered_at is null for an ongoing outage.
    outage_key = F.struct("scope", "recovered_at").alias("silence")
    affected_principals = (
        unanswered_requests.filter(F.col("principal").isNotNull())
        .groupBy(outage_key, "principal")
        .agg(F.count("*").alias("requests"))
        .join(outages.select(outage_key, "scope", "started_at"), "silence")
        .select("scope", "started_at", "principal", "requests")
    )
    affected_principals.write.mode("overwrite").parquet(
        f"{out_dir}/affected_principals"
    )
    return outages


def clock_skew_by_host(
    spark: SparkSession, data_dir: str, tolerance: timedelta = MAX_CLOCK_SKEW
) -> DataFrame:
    """Measure each host's clock offset from the servers and flag hosts that exceed ``tolerance``.

    The status is based on the median offset, which is robust to outliers.
    """
    ensure_checkpoint_dir(spark)
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")

    offset_seconds = (
        (F.col("client_ts") - F.col("ts")).cast(SECONDS_DECIMAL_TYPE).cast("double")
    )
    histogram = (
        messages.filter(F.col("host_id").isNotNull() & F.col("client_ts").isNotNull())
        .groupBy("host_id", offset_seconds.alias("offset"))
        .agg(F.count_distinct("message_id").alias("count"))
        .checkpoint()
    )
    limit = tolerance.total_seconds()
    offset = F.col("offset")
    median = F.col("median_offset_s")
    host_stats = histogram.groupBy("host_id").agg(
        F.sum("count").alias("samples"),
        F.sum(F.when(offset > limit, F.col("count")).otherwise(0)).alias("ahead"),
        F.sum(F.when(offset < -limit, F.col("count")).otherwise(0)).alias("behind"),
        F.max(F.abs(offset)).alias("max_abs_offset_s"),
    )
    medians = exact_quantiles(
        histogram, ["host_id"], "offset", {"median_offset_s": 0.5}
    )
    status = (
        F.when(median > limit, "ahead").when(median < -limit, "behind").otherwise("ok")
    )
    return host_stats.join(medians, "host_id").select(
        "host_id",
        "samples",
        "ahead",
        "behind",
        median,
        "max_abs_offset_s",
        status.alias("status"),
    )


def clock_share_of_failures(
    spark: SparkSession, data_dir: str, threshold_percent: int = 80
) -> DataFrame:
    """Measure the share of authentication failures that coincide with clock skew.

    For each error subtree, counts the failures whose flow has a client clock out of tolerance.
    """
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")
    error_dictionary = spark.read.parquet(f"{data_dir}/error_dictionary.parquet")

    skew_by_flow = (
        messages.filter(F.col("client_ts").isNotNull())
        .groupBy("flow_id")
        .agg(
            F.bool_or(F.abs(F.col("client_ts") - F.col("ts")) > MAX_CLOCK_SKEW).alias(
                "is_off"
            )
        )
    )
    failures = F.col("failures")
    measured = F.col("measured")
    skewed = F.col("skewed")
    return (
        messages.filter(F.col("error_code").isNotNull())
        .groupBy("flow_id", F.upper(F.trim("error_code")).alias("code"))
        .agg(F.count_distinct("message_id").alias("failures"))
        .join(skew_by_flow, "flow_id", "left")
        .groupBy("code", "is_off")
        .agg(F.sum(failures).alias("failures"))
        .join(error_dictionary, "code", "left")
        .fillna({"subtree": "unknown"})
        .groupBy("subtree")
        .agg(
            F.sum(failures).alias("failures"),
            F.sum(F.when(F.col("is_off").isNotNull(), failures).otherwise(0)).alias(
                "measured"
            ),
            F.sum(F.when(F.col("is_off"), failures).otherwise(0)).alias("skewed"),
        )
        .withColumn("skewed_share", F.try_divide(skewed, measured))
        .withColumn(
            "mostly_clock",
            (measured > 0) & (skewed * 100 >= measured * threshold_percent),
        )
    )


def clock_offset_quantiles_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate daily quantiles of absolute client clock offset to detect drift early."""
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")

    abs_offset_seconds = F.abs(F.col("client_ts") - F.col("ts")).cast(
        SECONDS_DECIMAL_TYPE
    )
    quantiles = F.percentile_approx("error_us", [0.5, 0.9, 0.99], int(1 / rank_error))
    return (
        messages.filter(F.col("client_ts").isNotNull())
        .withColumn("error_us", (abs_offset_seconds * 1_000_000).cast("long"))
        .groupBy("server", F.col("ts").cast("date").alias("day"))
        .agg(
            F.count("*").alias("samples"),
            quantiles[0].alias("p50_us"),
            quantiles[1].alias("p90_us"),
            quantiles[2].alias("p99_us"),
            F.max("error_us").alias("max_us"),
        )
    )


def active_principals_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, days: int = 7
) -> DataFrame:
    """Estimate the distinct principals each server served per day and per trailing week.

    Merges the messages into a new version of ``daily_sketches`` and computes the result from that
    table alone, so a window of any number of ``days`` can be queried after the raw messages expire.
    Late-arriving rows are merged into their event day, and reloading the same rows is idempotent.
    """
    out_dir = get_job_dir(spark, "active_principals_approx", out_dir)
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")

    # Hash the principal names because the HLL sketch ignores empty strings.
    sketches = (
        messages.filter(
            F.col("msg_type").isin(REPLY_TYPES) & F.col("error_code").isNull()
        )
        .filter(F.col("principal").isNotNull())
        .groupBy("server", F.col("ts").cast("date").alias("day"))
        .agg(F.hll_sketch_agg(F.xxhash64("principal"), SKETCH_BITS).alias("sketch"))
    )
    table = f"{out_dir}/daily_sketches"
    previous_ids = list_completed_batches(spark, table)[-1:]
    version_path = f"{table}/batch={max(previous_ids, default=-1) + 1}"
    (
        spark.read.schema(sketches.schema)
        .parquet(*(f"{table}/batch={batch_id}" for batch_id in previous_ids))
        .unionByName(sketches)
        .groupBy("server", "day")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .write.mode("overwrite")
        .parquet(version_path)
    )

    daily_estimate = F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))
    return (
        spark.read.schema(sketches.schema)
        .parquet(version_path)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy("server", F.date_add("day", "age").alias("day"))
        .agg(
            F.max(daily_estimate).alias("principals_day"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("principals_week"),
        )
        .filter(F.col("principals_day").isNotNull())
    )


def heavy_requesters_approx(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the heavy hitters among principals sending KDC requests, with estimated counts.

    A frequent-items sketch avoids shuffling all principals. It is sized to keep its error under a
    quarter of ``min_share``: every principal above that share is reported, and none below half
    of it.
    """
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")

    max_items = F.lit(int(14 / min_share))
    sketch = F.call_function("approx_top_k_accumulate", F.col("principal"), max_items)
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), max_items)
    return (
        messages.filter(
            F.col("msg_type").isin(KDC_REQUEST_TYPES) & F.col("principal").isNotNull()
        )
        .groupBy(F.spark_partition_id() % NUM_MERGE_GROUPS)
        .agg(sketch.alias("sketch"), F.count("*").alias("requests"))
        .groupBy(F.lit("all").alias("scope"))
        .agg(
            F.call_function("approx_top_k_estimate", merged_sketch, max_items).alias(
                "leaders"
            ),
            F.sum("requests").alias("total_requests"),
        )
        .select(F.inline("leaders").alias("principal", "requests"), "total_requests")
        .filter(F.col("requests") >= F.col("total_requests") * min_share * 0.75)
    )
