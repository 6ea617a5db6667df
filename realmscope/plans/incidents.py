"""Detect incidents across all sources and rank their likely causes.

Every platform has a background error rate. An incident is a period in which a service's error rate
is well above its baseline. Each cause is ranked by how far it exceeds its own baseline, so routine
errors never rank first on volume alone. Baselines use only hours consistent with the lowest decile
of hourly rates, so an incident is detectable unless it covers 90% of the data. Hours in which most
probes fail are always excluded from the baseline.

All inputs are first normalized to a common signal schema: per ``component``, ``hour`` and
``source``, the number of failure ``events`` with their ``symptom`` or error ``code``. ``exposure``
counts all of the source's observations, successful or not, so every source yields a rate.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from realmscope.constants import PRIMARY_KDC, REPLY_TYPES, REQUEST_TYPES, STANDBY_KDC
from realmscope.functions.text import (
    ERROR_CODE_PATTERN,
    ERROR_LEVELS,
    SERVICE_LOG_PATTERN,
    iso_time,
)
from realmscope.operators.timelines import asof_join
from realmscope.sources.storage import ensure_checkpoint_dir

HOUR = timedelta(hours=1)

# An hour is anomalous at this multiple of the baseline rate. Incidents may span one-hour gaps.
MIN_RATE_RATIO = 2.5
MAX_INCIDENT_GAP = HOUR
# Minimum log-likelihood ratios for reporting an incident and any cause ranked below the first.
MIN_SEVERITY = 8
MIN_CAUSE_SCORE = 5
# Baseline hours are selected against this quantile of the hourly rates. Sampling noise puts it
# BASELINE_STDDEVS standard deviations below the true rate, so that margin is added back.
BASELINE_QUANTILE = 0.1
BASELINE_STDDEVS = 1.3
# Pseudocounts that smooth the baseline rates and act as the fallback if no hour qualifies.
PRIOR_EVENTS = 0.5
PRIOR_EXPOSURE = 50
# An error reply is attributed to a client or service key change within this lookback window.
KEY_CHANGE_WINDOW = timedelta(days=1)


def _poisson_llr(observed: Column, expected: Column) -> Column:
    """Return the Poisson log-likelihood ratio, or zero unless observed exceeds expected."""
    llr = observed * F.log(F.try_divide(observed, expected)) - (observed - expected)
    return F.when(observed > expected, llr).otherwise(0.0)


def incident_cause_ranking(
    spark: SparkSession, data_dir: str, min_severity: float = MIN_SEVERITY, top: int = 5
) -> DataFrame:
    """Group auth errors, outages, key changes and log errors into incidents and rank their causes.

    Returns up to ``top`` causes per incident, each with its evidence and its ``share`` of the
    incident's total score. ``severity`` is the highest log-likelihood ratio of any of the
    incident's sources against its baseline.
    """
    ensure_checkpoint_dir(spark)
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")
    logs = spark.read.parquet(f"{data_dir}/raw_logs.parquet")
    samples = spark.read.parquet(f"{data_dir}/metric_samples.parquet")
    admin_log = spark.read.parquet(f"{data_dir}/kadmin_log.parquet")
    error_dictionary = spark.read.parquet(f"{data_dir}/error_dictionary.parquet")

    component = F.col("component")
    hour = F.col("hour")
    events = F.col("events")
    # Treat both KDCs as one service, since a failure on one affects the other.
    service = F.when(component.isin(PRIMARY_KDC, STANDBY_KDC), "kdc").otherwise(
        component
    )
    # Partition sizes are bounded by the number of hours and causes, so plain windows are safe.
    series_keys = ["service", "component", "source"]
    series_window = Window.partitionBy(*series_keys)
    cause_window = Window.partitionBy(*series_keys, "cause")
    hour_window = Window.partitionBy(*series_keys, hour)
    exposure = F.col("exposure")
    hour_events = F.sum(events).over(hour_window)
    hour_exposure = F.sum(exposure).over(hour_window)
    is_outage = F.col("dead")
    is_baseline = F.col("quiet")

    def sum_if(
        value: Column, condition: Column, window: WindowSpec = series_window
    ) -> Column:
        return F.sum(F.when(condition, value).otherwise(0)).over(window)

    mean_rate = F.try_divide(sum_if(events, ~is_outage), sum_if(exposure, ~is_outage))
    hour_rate = F.try_divide(
        hour_events + BASELINE_STDDEVS * F.sqrt(hour_events) + 1, hour_exposure
    )
    is_first_in_hour = F.row_number().over(hour_window.orderBy("cause")) == 1
    reference_rate = F.least(
        mean_rate, F.percentile("hour_rate", BASELINE_QUANTILE).over(series_window)
    )
    is_outlier = (
        _poisson_llr(hour_events, reference_rate * hour_exposure) >= MIN_CAUSE_SCORE
    )
    signals = (
        _extract_auth_signals(messages)
        .unionByName(
            _extract_key_change_signals(messages, admin_log), allowMissingColumns=True
        )
        .unionByName(_extract_log_signals(logs), allowMissingColumns=True)
        .unionByName(_extract_probe_signals(samples), allowMissingColumns=True)
        .join(error_dictionary, "code", "left")
        .withColumns({"service": service, "cause": F.coalesce("cause", "symptom")})
        .groupBy(*series_keys, "hour", "cause")
        .agg(
            F.sum("exposure").alias("exposure"),
            F.greatest(F.sum(events), F.lit(0)).alias("events"),
            F.min("fix").alias("fix"),
        )
        .repartition(*series_keys)
        .withColumn(
            "dead", (F.col("source") == "probes") & (2 * hour_events > hour_exposure)
        )
        .withColumn("hour_rate", F.when(is_first_in_hour & ~is_outage, hour_rate))
        .withColumn("quiet", ~is_outage & ~is_outlier)
        .withColumn(
            "weight", exposure / (sum_if(exposure, is_baseline) + PRIOR_EXPOSURE)
        )
        .withColumn("series_events", sum_if(events, is_baseline) + PRIOR_EVENTS)
        .withColumn(
            "cause_events", sum_if(events, is_baseline, cause_window) + PRIOR_EVENTS
        )
        .checkpoint()
    )

    service_window = Window.partitionBy("service").orderBy(hour)
    is_within_gap = hour - F.lag(hour).over(service_window) <= MAX_INCIDENT_GAP + HOUR
    baseline_events = F.sum("weight") * F.first("series_events")
    incident_hours = (
        signals.groupBy(*series_keys, hour)
        .agg(
            F.sum(events).alias("events"),
            baseline_events.alias("usual"),
            F.bool_or(is_outage).alias("dead"),
        )
        .filter(is_outage | (events > 0) & (events >= MIN_RATE_RATIO * F.col("usual")))
        .withColumn("opens", F.when(is_within_gap, 0).otherwise(1))
        .withColumn("stretch", F.sum("opens").over(service_window))
        .groupBy("service", "stretch")
        .agg(F.min(hour).alias("started_at"), F.max(hour).alias("last_hour"))
        .withColumn(
            "hour", F.explode(F.sequence("started_at", "last_hour", F.lit(HOUR)))
        )
    )

    incident_keys = ["service", "started_at", "last_hour"]
    incident_window = Window.partitionBy(*incident_keys)
    source_window = Window.partitionBy(*incident_keys, "component", "source")
    weight = F.sum("weight").over(source_window)
    expected = F.col("expected")
    source_llr = _poisson_llr(
        F.sum(events).over(source_window), weight * F.col("series_events")
    )
    causes = (
        signals.join(incident_hours, ["service", "hour"])
        .repartition(*incident_keys)
        .withColumns(
            {"expected": weight * F.col("cause_events"), "surprise": source_llr}
        )
        .withColumn("severity", F.max("surprise").over(incident_window))
        .filter((F.col("severity") >= min_severity) & (events > 0))
        .groupBy(*incident_keys, "severity", "component", "source", "cause", expected)
        .agg(
            F.sum(events).alias("events"),
            F.min(hour).alias("onset"),
            F.min("fix").alias("fix"),
        )
        .filter(events > expected)
        .groupBy(*incident_keys, "severity", "component", "cause")
        .agg(
            F.concat_ws(",", F.sort_array(F.collect_set("source"))).alias("sources"),
            F.sum(events).alias("events"),
            F.sum(expected).alias("expected_events"),
            F.sum(_poisson_llr(events, expected)).alias("score"),
            F.min("onset").alias("onset"),
            F.min("fix").alias("fix"),
        )
        .withColumn(
            "share", F.try_divide("score", F.sum("score").over(incident_window))
        )
    )

    rank_window = incident_window.orderBy(
        F.round("score", 6).desc(), "onset", "component", "cause"
    )
    return (
        causes.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top)
        .filter((F.col("rank") == 1) | (F.col("score") >= MIN_CAUSE_SCORE))
        .select(
            F.concat_ws(" ", "service", "started_at").alias("incident_id"),
            "service",
            "started_at",
            (F.col("last_hour") + HOUR).alias("ended_at"),
            "severity",
            "rank",
            "cause",
            "component",
            "sources",
            "events",
            "expected_events",
            "share",
            "fix",
        )
    )


def _extract_auth_signals(messages: DataFrame) -> DataFrame:
    """Count error replies by code and unanswered requests, per server and hour.

    Also emits reply counts as the exposure for the ``key_changes`` source.
    """
    requests = F.col("requests")
    replies = F.col("replies")
    code = F.col("code")
    hourly_counts = (
        messages.filter(F.col("msg_type").isin(REQUEST_TYPES + REPLY_TYPES))
        .select(
            "message_id",
            F.col("server").alias("component"),
            F.window("ts", "1 hour").start.alias("hour"),
            F.col("msg_type").isin(REPLY_TYPES).alias("is_reply"),
            F.upper(F.trim("error_code")).alias("code"),
        )
        .distinct()
        .groupBy("component", "hour", "code")
        .agg(
            F.count_if(~F.col("is_reply")).alias("requests"),
            F.count_if(F.col("is_reply")).alias("replies"),
        )
        .checkpoint()
    )
    error_signals = hourly_counts.withColumns(
        {
            "source": F.lit("refusals"),
            "exposure": replies,
            "events": F.when(code.isNotNull(), replies).otherwise(0),
            "symptom": F.lit("unknown error code"),
        }
    )
    unanswered_signals = hourly_counts.drop("code").withColumns(
        {
            "source": F.lit("silence"),
            "exposure": requests,
            "events": requests - replies,
            "symptom": F.lit("server not answering"),
        }
    )
    key_change_exposure = hourly_counts.select(
        "component",
        "hour",
        F.lit("key_changes").alias("source"),
        replies.alias("exposure"),
    )
    return error_signals.unionByName(
        unanswered_signals, allowMissingColumns=True
    ).unionByName(key_change_exposure, allowMissingColumns=True)


def _extract_key_change_signals(messages: DataFrame, admin_log: DataFrame) -> DataFrame:
    """Return error replies within ``KEY_CHANGE_WINDOW`` after a client or service key change."""
    error_replies = (
        messages.filter(
            F.col("msg_type").isin(REPLY_TYPES) & F.col("error_code").isNotNull()
        )
        .withColumn("principal", F.explode(F.array("principal", "service")))
        .select("message_id", F.col("server").alias("component"), "ts", "principal")
        .distinct()
    )
    command = F.col("command")
    changes = (
        admin_log.filter(F.col("succeeded") & command.isin("ktadd", "cpw", "delprinc"))
        .select("principal", F.col("ts").alias("changed_at"), "change_id", "command")
        .distinct()
    )
    symptom = (
        F.when(command == "cpw", "password changed shortly before")
        .when(command == "ktadd", "keytab exported again shortly before")
        .otherwise("principal deleted shortly before")
    )
    return (
        asof_join(error_replies, changes, ["principal"], "ts", "changed_at")
        .filter(F.col("ts") - F.col("changed_at") <= KEY_CHANGE_WINDOW)
        .groupBy(
            "message_id", "component", F.window("ts", "1 hour").start.alias("hour")
        )
        .agg(F.max_by(symptom, F.struct("changed_at", "change_id")).alias("symptom"))
        .withColumns(
            {"source": F.lit("key_changes"), "exposure": F.lit(0), "events": F.lit(1)}
        )
    )


def _extract_log_signals(logs: DataFrame) -> DataFrame:
    """Count error lines and total service log lines per component and hour."""
    text = F.col("line_text")
    is_error = F.regexp_extract(text, SERVICE_LOG_PATTERN, 2).isin(ERROR_LEVELS)
    message = F.regexp_extract(text, SERVICE_LOG_PATTERN, 5)
    symptom = F.when(message.contains("OutOfMemoryError"), "out of memory")
    return (
        logs.filter(text.rlike(SERVICE_LOG_PATTERN))
        .select(
            "line_id",
            "component",
            iso_time(text.substr(1, 23)).alias("ts"),
            F.when(is_error, F.regexp_substr(message, F.lit(ERROR_CODE_PATTERN))).alias(
                "code"
            ),
            F.when(is_error, symptom.otherwise("other log errors")).alias("symptom"),
        )
        .distinct()
        .groupBy(
            "component", F.window("ts", "1 hour").start.alias("hour"), "code", "symptom"
        )
        .agg(F.count("*").alias("exposure"), F.count("symptom").alias("events"))
        .withColumn("source", F.lit("logs"))
    )


def _extract_probe_signals(samples: DataFrame) -> DataFrame:
    """Count failed and total liveness probes per component and hour."""
    return (
        samples.filter((F.col("metric") == "up") & F.col("reading").isin(0.0, 1.0))
        .groupBy("host_id", "component", "ts")
        .agg(F.bool_or(F.col("reading") == 0).alias("down"))
        .groupBy("component", F.window("ts", "1 hour").start.alias("hour"))
        .agg(F.count("*").alias("exposure"), F.count_if("down").alias("events"))
        .withColumns({"source": F.lit("probes"), "symptom": F.lit("process down")})
    )
