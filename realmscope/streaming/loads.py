"""Streaming jobs that load tables incrementally as files arrive."""

import math

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from realmscope.constants import MAX_CLOCK_SKEW, KEY_COMMANDS, AUTH_STEPS
from realmscope.functions.text import (
    ERROR_CODE_PATTERN,
    PROBLEM_LEVELS,
    SERVICE_LOG_PATTERN,
    mask_secrets,
)
from realmscope.plans.classifier import match_rules
from realmscope.sources.schemas import (
    AUTH_MESSAGES_SCHEMA,
    CASE_REVISIONS_SCHEMA,
    KADMIN_LOG_SCHEMA,
    METRIC_SAMPLES_SCHEMA,
    RAW_LOGS_SCHEMA,
)
from realmscope.sources.storage import (
    FILE_SOURCE_OPTIONS,
    append_new,
    stage_backfill,
    ensure_checkpoint_dir,
    build_append_stats,
    get_job_dir,
    merge_batch,
    read_merged,
    read_partitions,
    replace_parts,
    set_aside,
)

# The library is hash-partitioned by case path so that a small batch reads only a few case bodies.
# Existing tables were written with this bucket count, so it cannot change without rewriting them.
NUM_LIBRARY_BUCKETS = 32
# A batch gets at least one shuffle partition per this many readings.
PARTITION_READINGS = 500_000

LOADED_MESSAGES_SCHEMA = f"{AUTH_MESSAGES_SCHEMA}, verdict string, event_day date"
CLASSIFIED_LINES_SCHEMA = """
    line_id bigint, host_id bigint, component string, received_at timestamp_ntz,
    problem_class string, code string, cause string, day date
"""
KEY_CHANGE_TYPE = "struct<ts: timestamp_ntz, change_id: bigint, command: string>"
KEY_STATES_SCHEMA = f"""
    principal string, status string, kvno int, changes bigint, last_command string,
    last_changed_at timestamp_ntz, latest {KEY_CHANGE_TYPE}, boundary {KEY_CHANGE_TYPE}
"""
LIBRARY_SCHEMA = """
    case_path string, revision_id bigint, changed_at timestamp_ntz, problem_class string,
    revisions bigint, first_changed_at timestamp_ntz, body string, bucket int
"""
DELETED_CASES_SCHEMA = """
    case_path string, revision_id bigint, changed_at timestamp_ntz, revisions bigint,
    first_changed_at timestamp_ntz
"""
SERIES_HOUR_KEY = ["host_id", "component", "metric", "hour_start"]
METRIC_HISTORY_SCHEMA = """
    host_id bigint, component string, metric string, hour_start timestamp_ntz, samples bigint,
    invalid_samples bigint, conflicts bigint, min_value double, max_value double, mean_value double,
    latest_value double
"""


def _truncate_to_week(ts: Column) -> Column:
    """Return the Monday of a timestamp's week. Manual logs are too sparse for daily partitions."""
    return F.trunc(ts.cast("date"), "week")


def auth_trail_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load the auth trail into a daily table, merging late rows and quarantining invalid ones.

    Writes ``trail`` and ``quarantine``, both partitioned by event day and deduplicated on
    ``message_id``. Late rows are appended to their event day's partition. Returns summary
    statistics for both tables per day and verdict.
    """
    out_dir = get_job_dir(spark, "auth_trail_load", out_dir)
    trail_path = f"{out_dir}/trail"
    quarantine_path = f"{out_dir}/quarantine"
    # Create the tables on the first run so that they are readable before any rows arrive.
    for table_path in (trail_path, quarantine_path):
        empty_df = spark.createDataFrame([], LOADED_MESSAGES_SCHEMA).limit(0)
        empty_df.write.mode("ignore").partitionBy("event_day").parquet(table_path)

    def build_stats(condition: Column) -> Column:
        return build_append_stats(
            F.col("message_id"), F.when(condition, F.col("event_day")), condition
        )

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        is_valid = F.col("verdict") == "accepted"
        key = ["message_id"]
        observation = Observation()
        # A single scan collects day and ID statistics for both tables and extracts rejected rows.
        observed = batch.observe(
            observation,
            build_stats(is_valid).alias("trail"),
            build_stats(~is_valid).alias("quarantine"),
        )
        with set_aside(observed.filter(~is_valid), out_dir) as rejected:
            valid = batch.filter(is_valid)
            stats = observation.get
            append_new(
                valid, trail_path, key, "event_day", batch_id, extent=stats["trail"]
            )
            append_new(
                rejected,
                quarantine_path,
                key,
                "event_day",
                batch_id,
                extent=stats["quarantine"],
            )

    verdict = (
        F.when(~F.col("msg_type").isin(AUTH_STEPS), "unknown_type")
        .when(F.col("flow_id").isNull(), "no_flow")
        .when(F.col("principal").isNull(), "no_principal")
        .when(F.col("ts") - F.col("received_at") > MAX_CLOCK_SKEW, "from_future")
        .otherwise("accepted")
    )
    options = FILE_SOURCE_OPTIONS
    if not inbox:
        archive = spark.read.parquet(f"{data_dir}/auth_messages.parquet")
        inbox, options = stage_backfill(archive, out_dir)
    query = (
        spark.readStream.schema(AUTH_MESSAGES_SCHEMA)
        .options(**options)
        .parquet(inbox)
        .withColumns({"verdict": verdict, "event_day": F.col("ts").cast("date")})
        .writeStream.foreachBatch(load_batch)
        .trigger(processingTime=every, availableNow=None if every else True)
        .start(checkpointLocation=f"{out_dir}/checkpoint")
    )
    query.awaitTermination()

    is_late = F.col("received_at").cast("date") > F.col("event_day")
    return (
        read_partitions(spark, trail_path, LOADED_MESSAGES_SCHEMA)
        .unionByName(read_partitions(spark, quarantine_path, LOADED_MESSAGES_SCHEMA))
        .groupBy("event_day", "verdict")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(is_late).alias("late_messages"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def stream_log_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Classify incoming problem log lines and return totals per component, class and cause.

    Writes ``classified``, partitioned by arrival day and deduplicated on ``line_id``. The rules and
    error dictionary are read from ``data_dir``; rule changes take effect when the job restarts.
    """
    rules = spark.read.parquet(f"{data_dir}/triage_rules.parquet")
    error_dictionary = spark.read.parquet(f"{data_dir}/error_dictionary.parquet")
    duplicate = (
        error_dictionary.groupBy("code").count().filter(F.col("count") > 1).first()
    )
    if duplicate:
        raise ValueError(f"the error dictionary holds {duplicate.code} more than once")
    top_rule_id = F.get(match_rules(rules, F.col("message")), 0)

    out_dir = get_job_dir(spark, "stream_log_classifier", out_dir)
    classified_path = f"{out_dir}/classified"
    # Create the table on the first run so that it is readable before any rows arrive.
    empty_df = spark.createDataFrame([], CLASSIFIED_LINES_SCHEMA).limit(0)
    empty_df.write.mode("ignore").partitionBy("day").parquet(classified_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        append_new(batch, classified_path, ["line_id"], "day", batch_id)
        batch.unpersist()

    options = FILE_SOURCE_OPTIONS
    if not inbox:
        archive = spark.read.parquet(f"{data_dir}/raw_logs.parquet")
        inbox, options = stage_backfill(archive, out_dir)
    query = (
        spark.readStream.schema(RAW_LOGS_SCHEMA)
        .options(**options)
        .parquet(inbox)
        .filter(
            F.regexp_extract("line_text", SERVICE_LOG_PATTERN, 2).isin(PROBLEM_LEVELS)
        )
        .withColumn("message", F.regexp_extract("line_text", SERVICE_LOG_PATTERN, 5))
        .withColumn("rule_id", top_rule_id)
        .withColumn("code", F.regexp_substr("message", F.lit(ERROR_CODE_PATTERN)))
        .withColumn("day", F.col("received_at").cast("date"))
        .join(rules, "rule_id", "left")
        .join(error_dictionary, "code", "left")
        .fillna({"problem_class": "unclassified", "cause": "unknown"})
        .select(*empty_df.columns)
        .writeStream.foreachBatch(write_batch)
        .trigger(processingTime=every, availableNow=None if every else True)
        .start(checkpointLocation=f"{out_dir}/checkpoint")
    )
    query.awaitTermination()

    return (
        spark.read.schema(CLASSIFIED_LINES_SCHEMA)
        .parquet(classified_path)
        .groupBy("component", "problem_class", "cause")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("host_id").alias("hosts"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def kadmin_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Replay the kadmin log to incrementally maintain each principal's key version (kvno).

    Writes a ``journal`` of key changes, partitioned by week, and the ``principals`` state table.
    The version is the number of changes since the principal's ``boundary``, its latest creation or
    deletion. In-order rows need only the state table. Late rows are deduplicated against their own
    week's journal partition, and only a late creation triggers a recount of subsequent changes.
    """
    ensure_checkpoint_dir(spark)
    out_dir = get_job_dir(spark, "kadmin_replay", out_dir)
    journal_path = f"{out_dir}/journal"
    principals_path = f"{out_dir}/principals"

    change = F.struct("ts", "change_id", "command")
    latest = F.col("latest")
    boundary = F.col("boundary")
    old = F.col("old")
    is_active = boundary.command == "addprinc"
    same_boundary = boundary.eqNullSafe(old.boundary)
    status = (
        F.when(is_active, "active").when(~is_active, "deleted").otherwise("unknown")
    )
    is_late_creation = F.coalesce(
        is_active & ~same_boundary & (boundary < old.latest), F.lit(False)
    )

    def apply_changes(batch: DataFrame, batch_id: int) -> None:
        existing_states = (
            read_merged(
                spark,
                principals_path,
                KEY_STATES_SCHEMA,
                ["principal"],
                before=batch_id,
            )
            .join(batch.select("principal").distinct(), "principal", "left_semi")
            .select(
                "principal", F.struct("kvno", "changes", latest, boundary).alias("old")
            )
            .checkpoint()
        )
        flagged = batch.join(existing_states, "principal", "left")
        flagged = flagged.withColumn("may_repeat", change <= old.latest).drop("old")
        new_changes = append_new(
            flagged, journal_path, ["ts", "change_id"], "week", batch_id
        )

        is_boundary = F.col("command").isin("addprinc", "delprinc")
        merged = (
            new_changes.groupBy("principal")
            .agg(
                F.count("*").alias("changes"),
                F.max(change).alias("latest"),
                F.max(F.when(is_boundary, change)).alias("boundary"),
            )
            .join(existing_states, "principal", "left")
            .withColumns(
                {name: F.greatest(name, old[name]) for name in ("latest", "boundary")}
            )
            .checkpoint()
        )
        changes_to_count = new_changes.withColumn("again", F.lit(False))
        if (
            start_week := merged.filter(is_late_creation)
            .agg(F.min(_truncate_to_week(boundary.ts)))
            .first()[0]
        ):
            history = read_partitions(spark, journal_path, new_changes.schema).filter(
                F.col("week") >= start_week
            )
            changes_to_count = changes_to_count.unionByName(
                history.withColumn("again", F.lit(True))
            )
        version_counts = (
            changes_to_count.join(merged, "principal")
            .filter((F.col("again") == is_late_creation) & (change >= boundary))
            .select("principal")
            # Rebalancing after the join lets AQE split it when a hot principal causes skew.
            .hint("rebalance")
            .groupBy("principal")
            .count()
        )
        kvno = F.when(same_boundary, old.kvno).otherwise(0) + F.coalesce(
            "count", F.lit(0)
        )
        updated_states = merged.join(version_counts, "principal", "left").select(
            "principal",
            status.alias("status"),
            F.when(is_active, kvno).cast("int").alias("kvno"),
            (F.col("changes") + F.coalesce(old.changes, F.lit(0))).alias("changes"),
            latest.command.alias("last_command"),
            latest.ts.alias("last_changed_at"),
            latest,
            boundary,
        )
        merge_batch(updated_states, principals_path, ["principal"], batch_id)

    options = FILE_SOURCE_OPTIONS
    if not inbox:
        archive = spark.read.parquet(f"{data_dir}/kadmin_log.parquet")
        inbox, options = stage_backfill(archive, out_dir)
    query = (
        spark.readStream.schema(KADMIN_LOG_SCHEMA)
        .options(**options)
        .parquet(inbox)
        .filter(F.col("succeeded") & F.col("command").isin(KEY_COMMANDS))
        .select("change_id", "principal", "ts", "command")
        .withColumn("week", _truncate_to_week(F.col("ts")))
        .writeStream.foreachBatch(apply_changes)
        .trigger(processingTime=every, availableNow=None if every else True)
        .start(checkpointLocation=f"{out_dir}/checkpoint")
    )
    query.awaitTermination()

    return read_merged(spark, principals_path, KEY_STATES_SCHEMA, ["principal"]).drop(
        "latest", "boundary"
    )


def case_library_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert case revisions into the published library, with secrets masked.

    Writes the ``library`` of current cases and a ``change_log`` of all revisions, partitioned by
    week. The ``deleted`` table holds tombstones, so a late older revision cannot restore a deleted
    case. Only revisions no newer than their case's stored revision are deduplicated against the
    change log, and only within their own week's partition.
    """
    ensure_checkpoint_dir(spark)
    out_dir = get_job_dir(spark, "case_library_publish", out_dir)
    library_path = f"{out_dir}/library"
    tombstones_path = f"{out_dir}/deleted"
    key = ["case_path"]
    change_log_path = f"{out_dir}/change_log"
    sort_key = F.struct("changed_at", "revision_id")
    content = F.struct("revision_id", "changed_at", "problem_class", "body", "deleted")

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        buckets = batch.agg(F.collect_set("bucket")).first()[0]
        tombstones = read_merged(
            spark, tombstones_path, DELETED_CASES_SCHEMA, key, before=batch_id
        )
        existing_cases = (
            read_merged(spark, library_path, LIBRARY_SCHEMA, key, before=batch_id)
            .filter(F.col("bucket").isin(buckets))
            .withColumn("deleted", F.lit(False))
            .unionByName(
                tombstones.withColumn("deleted", F.lit(True)), allowMissingColumns=True
            )
            .join(batch.select(key).distinct(), key, "left_semi")
            .withColumn("was_deleted", F.col("deleted"))
            .checkpoint()
        )
        maybe_duplicate = (sort_key <= F.col("newest")).alias("may_repeat")
        log_entries = batch.join(
            existing_cases.select(*key, sort_key.alias("newest")), key, "left"
        ).select(
            "revision_id",
            "case_path",
            "changed_on",
            "changed_at",
            "deleted",
            "week",
            maybe_duplicate,
        )
        new_entries = append_new(
            log_entries, change_log_path, ["revision_id"], "week", batch_id
        )
        updated_cases = (
            existing_cases.unionByName(batch, allowMissingColumns=True)
            .unionByName(
                new_entries.select(*key, F.lit(1).alias("revisions")),
                allowMissingColumns=True,
            )
            .groupBy(key)
            .agg(
                F.max_by(content, sort_key).alias("newest"),
                F.sum("revisions").alias("revisions"),
                F.min(F.least("first_changed_at", "changed_at")).alias(
                    "first_changed_at"
                ),
                F.max("bucket").alias("bucket"),
                F.bool_or("was_deleted").alias("was_deleted"),
            )
            .select("*", "newest.*")
            .drop("newest")
            .checkpoint()
        )
        library_changes = updated_cases.drop("was_deleted").withColumnRenamed(
            "deleted", "remove"
        )
        merge_batch(library_changes, library_path, key, batch_id, split_by="bucket")
        tombstone_changes = updated_cases.filter(
            F.col("deleted") | F.col("was_deleted")
        )
        is_restored = (~F.col("deleted")).alias("remove")
        merge_batch(
            tombstone_changes.select(*tombstones.columns, is_restored),
            tombstones_path,
            key,
            batch_id,
        )
        batch.unpersist()

    options = FILE_SOURCE_OPTIONS
    if not inbox:
        # Staged backfill files remain under out_dir, so mask secrets in them too.
        archive = spark.read.parquet(f"{data_dir}/case_revisions.parquet")
        inbox, options = stage_backfill(
            archive.withColumn("body", mask_secrets(F.col("body"))), out_dir
        )
    query = (
        spark.readStream.schema(CASE_REVISIONS_SCHEMA)
        .options(**options)
        .parquet(inbox)
        .withColumn("body", mask_secrets(F.col("body")))
        .withColumn("changed_on", F.col("changed_at").cast("date"))
        .withColumn("week", _truncate_to_week(F.col("changed_at")))
        .withColumn("bucket", F.pmod(F.hash("case_path"), F.lit(NUM_LIBRARY_BUCKETS)))
        .writeStream.foreachBatch(publish_batch)
        .trigger(processingTime=every, availableNow=None if every else True)
        .start(checkpointLocation=f"{out_dir}/checkpoint")
    )
    query.awaitTermination()

    return read_merged(spark, library_path, LIBRARY_SCHEMA, ["case_path"]).drop(
        "bucket"
    )


def aggregate_hourly_metrics(readings: DataFrame) -> DataFrame:
    """Aggregate readings into hourly ``METRIC_HISTORY_SCHEMA`` rows. NaN marks an invalid reading.

    A sample consists of all readings with the same series and ``ts``. Its value is the most
    recently received valid reading, with ties broken by the lowest value. Duplicate readings do
    not affect the result.
    """
    reading = F.nullif("reading", F.lit(math.nan))
    value = F.col("value")
    precedence = F.when(reading.isNotNull(), F.struct("received_at", -reading))
    # max() over a struct makes Spark use a sort-based aggregate, which needs no hash table.
    latest = F.max(F.when(value.isNotNull(), F.struct("ts", value)))
    return (
        readings.groupBy(*SERIES_HOUR_KEY, "ts")
        .agg(
            F.max_by(reading, precedence).alias("value"),
            (F.min(reading) < F.max(reading)).alias("conflict"),
        )
        .groupBy(*SERIES_HOUR_KEY)
        .agg(
            F.count(value).alias("samples"),
            F.count_if(value.isNull()).alias("invalid_samples"),
            F.count_if("conflict").alias("conflicts"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            latest["value"].alias("latest_value"),
        )
    )


def _configure_shuffle_reuse(session: SparkSession, num_partitions: int) -> None:
    """Configure a stream's own session so an aggregation reuses the preceding join's shuffle."""
    conf = session.conf
    conf.set("spark.sql.shuffle.partitions", num_partitions)
    # Still split a hot series across tasks. Partial aggregates are shuffled only in that case.
    conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", True)
    # Once AQE converts a shuffled join to a broadcast join, it can no longer split it for skew.
    conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", -1)
    # Use a shuffled hash join for normal-sized partitions so each task sorts its readings once.
    advisory_size = conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    conf.set("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", advisory_size)


def _is_broadcast_join(df: DataFrame) -> bool:
    """Return whether the physical plan contains a broadcast hash join."""
    return "BroadcastHashJoin" in df._jdf.queryExecution().sparkPlan().toString()


def metric_history_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly aggregates of monitoring metrics, merging late and corrected readings.

    ``history`` is a plain table partitioned by day and retained longer than the monitoring system's
    raw samples. A correction can retract an hour's maximum, which cannot be handled from the
    aggregate alone. The series-hours affected by a batch are therefore recomputed from
    ``readings``, a journal partitioned by hour, and only their daily partitions are overwritten.
    A journal partition can be deleted once no more readings can arrive for that hour.
    """
    out_dir = get_job_dir(spark, "metric_history_load", out_dir)
    readings_path = f"{out_dir}/readings"
    history_path = f"{out_dir}/history"
    day = F.col("hour_start").cast("date")
    min_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def merge_readings(batch: DataFrame, batch_id: int) -> None:
        # Duplicates do not affect the aggregates, so skip both batch and journal deduplication.
        raw_readings = batch.withColumn("may_repeat", F.lit(False))
        new_readings = append_new(
            raw_readings,
            readings_path,
            batch.columns,
            "hour",
            batch_id,
            keep_copies=True,
        )
        stats = new_readings.agg(
            F.collect_set("hour"), F.collect_set(day), F.count("*")
        )
        hours, days, row_count = stats.first()
        session = batch.sparkSession
        _configure_shuffle_reuse(
            session, max(min_partitions, math.ceil(row_count / PARTITION_READINGS))
        )
        # Rebalancing reshuffles the aggregate, which lets AQE split the join on a hot series.
        affected_keys = (
            new_readings.select(SERIES_HOUR_KEY).distinct().hint("rebalance")
        )
        readings = read_partitions(session, readings_path, batch.schema, hours)
        readings = readings.join(affected_keys, SERIES_HOUR_KEY, "left_semi")
        # Small batches join without a shuffle, so rebalance to avoid tasks sorting all they scan.
        recomputed = aggregate_hourly_metrics(
            readings.hint("rebalance") if _is_broadcast_join(readings) else readings
        )
        existing_history = read_partitions(
            session, history_path, METRIC_HISTORY_SCHEMA, days
        )
        merged = existing_history.join(
            affected_keys, SERIES_HOUR_KEY, "left_anti"
        ).unionByName(recomputed)
        replace_parts(merged.withColumn("day", day), history_path, "day", batch_id)

    options = FILE_SOURCE_OPTIONS
    if not inbox:
        archive = spark.read.parquet(f"{data_dir}/metric_samples.parquet")
        inbox, options = stage_backfill(archive, out_dir)
    finite_or_nan = F.when(F.abs("reading") < math.inf, F.col("reading")).otherwise(
        math.nan
    )
    query = (
        spark.readStream.schema(METRIC_SAMPLES_SCHEMA)
        .options(**options)
        .parquet(inbox)
        .withColumn("reading", finite_or_nan)
        .withColumn("hour_start", F.window("ts", "1 hour").start)
        .withColumn(
            "hour",
            F.translate(F.col("hour_start").cast("string").substr(1, 13), " ", "T"),
        )
        .writeStream.foreachBatch(merge_readings)
        .trigger(processingTime=every, availableNow=None if every else True)
        .start(checkpointLocation=f"{out_dir}/checkpoint")
    )
    query.awaitTermination()

    return read_partitions(spark, history_path, METRIC_HISTORY_SCHEMA)
