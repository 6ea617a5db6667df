"""Query and application runs: tenant chargeback, login expiry and failure analysis."""

import logging
from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realmscope.constants import (
    SECONDS_DECIMAL_TYPE,
    PRIMARY_KDC,
    RENEWABLE_LIFETIME,
    REPORT_TIME,
)
from realmscope.functions.text import ERROR_LEVELS, SERVICE_LOG_PATTERN, iso_time
from realmscope.operators.timelines import asof_join, sum_over_windows, with_running
from realmscope.plans.hosts import build_compliance_rules
from realmscope.sources.storage import ensure_checkpoint_dir, get_job_dir

log = logging.getLogger(__name__)

NUM_FEATURES = 1024


def tenant_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage by tenant and engine, including each tenant's share of the engine's CPU time.

    A proxied run is attributed to the end user, not to the gateway acting on their behalf.
    """
    runs = spark.read.parquet(f"{data_dir}/job_runs.parquet")
    principal_dump = spark.read.parquet(f"{data_dir}/principal_dump.parquet")

    user_usage = runs.groupBy(
        F.coalesce("proxy_user", "principal").alias("principal"), "engine"
    ).agg(
        F.count("*").alias("runs"),
        F.count("proxy_user").alias("proxied_runs"),
        F.sum("cpu_ms").alias("cpu_ms"),
        F.sum("input_bytes").alias("input_bytes"),
    )
    usage = (
        user_usage.join(
            principal_dump.filter(F.col("kdc") == PRIMARY_KDC), "principal", "left"
        )
        .fillna({"tenant": "unassigned", "cpu_ms": 0, "input_bytes": 0})
        .groupBy("tenant", "engine")
        .agg(
            F.sum("runs").alias("runs"),
            F.sum("proxied_runs").alias("proxied_runs"),
            F.count("principal").alias("users"),
            F.sum("cpu_ms").alias("cpu_ms"),
            F.sum("input_bytes").alias("input_bytes"),
        )
    )
    engine_totals = runs.groupBy("engine").agg(F.sum("cpu_ms").alias("engine_cpu_ms"))
    return usage.join(engine_totals, "engine").select(
        *usage.columns, F.try_divide("cpu_ms", "engine_cpu_ms").alias("cpu_share")
    )


def long_job_expiry(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = REPORT_TIME,
    longer_than: timedelta = timedelta(days=1),
) -> DataFrame:
    """List long-running jobs started without a keytab, and when their seven-day login expires.

    These jobs copy the ticket cache at startup, so later logins do not extend the deadline. Writes
    ``deadlines`` for all of them and ``warnings`` for those still running.
    """
    out_dir = get_job_dir(spark, "long_job_expiry", out_dir)
    runs = spark.read.parquet(f"{data_dir}/job_runs.parquet")
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")

    client_keys = ["principal", "host_id"]
    end_time = F.coalesce("finished_at", F.lit(as_of.isoformat()).cast("timestamp_ntz"))
    candidate_runs = (
        runs.filter(~F.col("has_keytab").eqNullSafe(True))
        .filter(end_time - F.col("submitted_at") > longer_than)
        .select("run_id", *client_keys, "submitted_at", "finished_at")
    )
    # Rebalancing reshuffles the aggregate, so AQE can split the join on a skewed client.
    candidate_clients = candidate_runs.select(*client_keys).distinct().hint("rebalance")
    logins = (
        messages.filter((F.col("msg_type") == "AS_REP") & F.col("error_code").isNull())
        .select(*client_keys, F.col("ts").alias("login_at"))
        .distinct()
        .join(candidate_clients, client_keys, "left_semi")
    )
    status = (
        F.when(end_time >= F.col("deadline"), "outlived")
        .when(F.col("finished_at").isNull(), "at_risk")
        .otherwise("finished_in_time")
    )
    deadlines = (
        asof_join(candidate_runs, logins, client_keys, "submitted_at", "login_at")
        .withColumn(
            "deadline", F.coalesce("login_at", "submitted_at") + RENEWABLE_LIFETIME
        )
        .withColumn("status", status)
    )
    deadlines.write.mode("overwrite").parquet(f"{out_dir}/deadlines")

    deadlines = spark.read.parquet(f"{out_dir}/deadlines")
    warnings = deadlines.filter(F.col("finished_at").isNull()).drop("finished_at")
    warnings.write.mode("overwrite").parquet(f"{out_dir}/warnings")
    return deadlines.select("run_id", "principal", "login_at", "deadline", "status")


def jobs_outside_ticket_cover(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    longer_than: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Find long runs during which the principal at some point had no valid ticket on any host.

    Avoids joining runs to tickets. A forward pass over each principal's tickets finds coverage
    gaps, and a reverse pass computes the uncovered time remaining after each run's start and end.
    """
    ensure_checkpoint_dir(spark)
    runs = spark.read.parquet(f"{data_dir}/job_runs.parquet")
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")

    event_time = F.col("at")
    covered_until = F.col("covered_until")
    end_time = F.coalesce("finished_at", F.lit(as_of.isoformat()).cast("timestamp_ntz"))
    run_boundaries = runs.filter(end_time - F.col("submitted_at") > longer_than).select(
        "run_id", "principal", F.explode(F.array("submitted_at", end_time)).alias("at")
    )
    tickets = (
        messages.filter((F.col("msg_type") == "AS_REP") & F.col("error_code").isNull())
        .filter(
            F.col("principal").isNotNull() & (F.col("ticket.expires_at") > F.col("ts"))
        )
        .select(
            "principal",
            F.col("ts").alias("at"),
            F.col("ticket.expires_at").alias("until"),
        )
    )
    # Add run boundaries as zero-length intervals so that no gap spans a run's start or end.
    intervals = tickets.unionByName(
        run_boundaries.select("principal", event_time, event_time.alias("until"))
    ).distinct()
    coverage_aggs = {"covered_until": (F.max, F.col("until"))}
    gap_us = ((event_time - covered_until).cast(SECONDS_DECIMAL_TYPE) * 1_000_000).cast(
        "long"
    )
    gaps = (
        with_running(
            intervals, ["principal"], ["at", "until"], coverage_aggs, exclusive=True
        )
        .filter(covered_until < event_time)
        .select("principal", covered_until.alias("at"), gap_us.alias("gap_us"))
        .checkpoint()
    )

    timeline = run_boundaries.withColumn("gap_us", F.lit(0)).unionByName(
        gaps, allowMissingColumns=True
    )
    remaining_gap_aggs = {
        "ahead_us": (F.sum, F.col("gap_us")),
        "next_gap_at": (F.min, F.when(F.col("gap_us") > 0, event_time)),
    }
    return (
        with_running(
            timeline,
            ["principal"],
            ["at", "gap_us"],
            remaining_gap_aggs,
            descending=True,
        )
        .filter(F.col("run_id").isNotNull())
        .groupBy("run_id", "principal")
        .agg(
            F.min("next_gap_at").alias("first_uncovered_at"),
            (F.max("ahead_us") - F.min("ahead_us")).alias("uncovered_us"),
        )
        .filter(F.col("uncovered_us") > 0)
    )


def failed_run_postmortem(
    spark: SparkSession, data_dir: str, lead_time: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count host errors, authentication failures, key changes and lock waits for each failed run.

    The event window extends from ``lead_time`` before submission to the end of the run, inclusive.
    """
    ensure_checkpoint_dir(spark)
    runs = spark.read.parquet(f"{data_dir}/job_runs.parquet")
    logs = spark.read.parquet(f"{data_dir}/raw_logs.parquet")
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")
    admin_log = spark.read.parquet(f"{data_dir}/kadmin_log.parquet")
    locks = spark.read.parquet(f"{data_dir}/lock_requests.parquet")

    failed_runs = (
        runs.filter(F.col("run_state") == "FAILED")
        .filter(F.col("finished_at") >= F.col("submitted_at"))
        .withColumns(
            {"start": F.col("submitted_at") - lead_time, "end": F.col("finished_at")}
        )
    )
    host_windows = failed_runs.select("run_id", "host_id", "start", "end")
    principal_windows = failed_runs.select("run_id", "principal", "start", "end")

    # Only events for the hosts and principals of failed runs need sorting. Rebalancing reshuffles
    # the aggregates, so AQE can split the joins on a skewed key.
    hosts = failed_runs.select("host_id").distinct().hint("rebalance")
    principals = failed_runs.select("principal").distinct().hint("rebalance")

    errors = (
        logs.filter(
            F.regexp_extract("line_text", SERVICE_LOG_PATTERN, 2).isin(ERROR_LEVELS)
        )
        .select(
            "line_id", "host_id", iso_time(F.col("line_text").substr(1, 23)).alias("ts")
        )
        .distinct()
        .join(hosts, "host_id", "left_semi")
    )
    host_error_counts = sum_over_windows(
        host_windows, errors, ["host_id"], "ts", {"error_lines": F.lit(1)}
    )

    auth_failures = (
        messages.filter(F.col("error_code").isNotNull())
        .select("principal", "ts", "message_id", "error_code")
        .distinct()
        .join(principals, "principal", "left_semi")
        .checkpoint()
    )
    key_changes = (
        admin_log.filter(
            F.col("succeeded") & F.col("command").isin("ktadd", "cpw", "delprinc")
        )
        .select("principal", "ts", "change_id")
        .distinct()
        .join(principals, "principal", "left_semi")
    )
    events = auth_failures.unionByName(key_changes, allowMissingColumns=True)
    event_indicators = {
        "auth_failures": F.col("message_id").isNotNull(),
        "key_changes": F.col("change_id").isNotNull(),
    }
    principal_event_counts = sum_over_windows(
        principal_windows, events, ["principal"], "ts", event_indicators
    )
    first_auth_failures = (
        asof_join(
            principal_windows, auth_failures, ["principal"], "start", "ts", forward=True
        )
        .filter(F.col("ts") <= F.col("end"))
        .select("run_id", F.col("error_code").alias("first_error_code"))
    )

    lock_wait_counts = (
        locks.filter(
            F.col("acquired_at").isNull()
            | (F.col("acquired_at") > F.col("requested_at"))
        )
        .groupBy("run_id")
        .agg(F.count("*").alias("lock_waits"))
    )
    return (
        host_error_counts.join(principal_event_counts, "run_id")
        .join(first_auth_failures, "run_id", "left")
        .join(lock_wait_counts, "run_id", "left")
        .select(
            "run_id",
            "error_lines",
            "auth_failures",
            "first_error_code",
            "key_changes",
            F.coalesce("lock_waits", F.lit(0)).alias("lock_waits"),
        )
    )


def job_failure_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = datetime(2026, 3, 15),
) -> DataFrame:
    """Train a model on historical runs and predict the failure probability of new submissions.

    Fits a logistic regression on runs that finished before ``cutoff``, using only features known at
    submission, and scores runs submitted at or after it. Writes ``model``, ``failure_risks`` scored
    with the saved model, and ``quality`` metrics. If the training set does not contain both
    classes, no model is trained and every run is scored with the historical failure rate.
    """
    ensure_checkpoint_dir(spark)
    out_dir = get_job_dir(spark, "job_failure_model", out_dir)
    runs = spark.read.parquet(f"{data_dir}/job_runs.parquet")
    hosts = spark.read.parquet(f"{data_dir}/host_facts.parquet")

    rules = build_compliance_rules()
    categorical_features = {
        "on_engine": F.col("engine"),
        "with_keytab": F.col("has_keytab"),
        "proxied": F.col("proxy_user").isNotNull(),
        "is_statement": F.col("sql_text").isNotNull(),
        "size_known": F.col("input_bytes").isNotNull(),
        "clock_ok": rules["clock"],
        "name_ok": rules["fqdn"],
        "ciphers_ok": rules["jce"],
        "java_known": F.col("java_version").isNotNull(),
        "uses_rdns": F.col("rdns"),
    }
    # Encode nulls as a separate category.
    features = {
        name: F.coalesce(column.cast("string"), F.lit("?"))
        for name, column in categorical_features.items()
    }
    features["log_input_gb"] = F.coalesce(F.log10(F.col("input_bytes") / 1e9), F.lit(0))

    state = F.col("run_state")
    is_failed = F.col("failed")
    is_new = F.col("is_new")
    features_df = (
        runs.withColumn(
            "failed", F.when(state.isin("FAILED", "SUCCEEDED"), state == "FAILED")
        )
        .withColumn("is_new", F.col("submitted_at") >= cutoff.isoformat())
        .filter(
            is_new
            | (is_failed.isNotNull() & (F.col("finished_at") < cutoff.isoformat()))
        )
        .join(hosts, "host_id", "left")
        .withColumns(features)
        .select("run_id", "failed", "is_new", *features)
        .checkpoint()
    )
    train_df = features_df.filter(~is_new)
    scoring_df = features_df.filter(is_new)
    train_count, failure_count = train_df.agg(
        F.count("*"), F.count_if(is_failed)
    ).first()

    risk = F.lit(failure_count / max(train_count, 1))
    if 0 < failure_count < train_count:
        hasher = FeatureHasher(inputCols=list(features), outputCol="features")
        stages = [
            hasher.setNumFeatures(NUM_FEATURES),
            LogisticRegression(regParam=0.01, tol=1e-4),
        ]
        model = Pipeline(stages=stages).fit(
            train_df.withColumn("label", is_failed.cast("double"))
        )
        model.write().overwrite().save(f"{out_dir}/model")
        scoring_df = PipelineModel.load(f"{out_dir}/model").transform(scoring_df)
        risk = vector_to_array(F.col("probability"))[1]
    predictions = scoring_df.select("run_id", "failed", risk.alias("failure_risk"))
    predictions.write.mode("overwrite").parquet(f"{out_dir}/failure_risks")

    predictions = spark.read.parquet(f"{out_dir}/failure_risks")
    eval_df = predictions.filter(is_failed.isNotNull()).withColumn(
        "label", is_failed.cast("double")
    )
    positives, negatives = eval_df.agg(
        F.count_if(is_failed), F.count_if(~is_failed)
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="failure_risk", numBins=0
    )
    auc = evaluator.evaluate(eval_df) if positives and negatives else None
    metrics = spark.range(1, numPartitions=1).select(
        F.lit(positives).cast("long").alias("positives"),
        F.lit(negatives).cast("long").alias("negatives"),
        F.lit(auc).cast("double").alias("auc"),
    )
    metrics.write.mode("overwrite").parquet(f"{out_dir}/quality")
    log.info(
        "trained on %d runs; area under the ROC curve on later ones: %s",
        train_count,
        auc,
    )
    return predictions
