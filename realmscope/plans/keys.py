"""Reconstruct key versions from the admin log and measure the impact of key changes on logins.

Each principal's commands are applied in order of ``ts``, then ``change_id``. Only successful
commands that create, change or delete a key are considered.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realmscope.constants import KEY_COMMANDS, PRIMARY_KDC, REPORT_TIME, MICROSECOND
from realmscope.operators.timelines import asof_join, points_within, with_running
from realmscope.plans.keytabs import get_latest_scans
from realmscope.sources.storage import ensure_checkpoint_dir, get_job_dir


def _get_versioned_key_changes(admin_log: DataFrame) -> DataFrame:
    """Return each key change with its ``position`` in the principal's log and resulting ``kvno``.

    Versions count up from 1 at the most recent creation. The version is null from a deletion
    until the next creation, and when the creation is missing from the log.
    """
    ensure_checkpoint_dir(admin_log.sparkSession)
    command = F.col("command")
    position = F.col("position")
    changes = (
        admin_log.filter(F.col("succeeded") & command.isin(KEY_COMMANDS))
        .select("change_id", "principal", "ts", "command")
        .distinct()
    )
    boundary = F.when(command.isin("addprinc", "delprinc"), F.struct("ts", "change_id"))
    numbered_changes = with_running(
        changes,
        keys=["principal"],
        order=["ts", "change_id"],
        aggregates={"position": (F.sum, F.lit(1)), "last_boundary": (F.max, boundary)},
    ).checkpoint()
    creations = numbered_changes.filter(command == "addprinc").select(
        "last_boundary", position.alias("created_position")
    )
    return (
        numbered_changes.join(creations, "last_boundary", "left")
        .withColumn("kvno", (position - F.col("created_position") + 1).cast("int"))
        .select(*changes.columns, "position", "kvno")
        .checkpoint()
    )


def key_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a key version history from the admin log, each version valid until the next change."""
    admin_log = spark.read.parquet(f"{data_dir}/kadmin_log.parquet")

    changes = _get_versioned_key_changes(admin_log)
    next_changes = changes.select(
        "principal",
        (F.col("position") - 1).alias("position"),
        F.col("ts").alias("valid_to"),
    )
    return (
        changes.filter(F.col("command") != "delprinc")
        .join(next_changes, ["principal", "position"], "left")
        .withColumnRenamed("ts", "valid_from")
        .select("change_id", "principal", "command", "kvno", "valid_from", "valid_to")
    )


def stale_key_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find login requests made with a stale key version, and the change that replaced it."""
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")
    admin_log = spark.read.parquet(f"{data_dir}/kadmin_log.parquet")

    changes = _get_versioned_key_changes(admin_log)
    versions = changes.select(
        "principal",
        F.col("ts").alias("changed_at"),
        "position",
        F.col("kvno").alias("current_kvno"),
    )
    requests = (
        messages.filter((F.col("msg_type") == "AS_REQ") & (F.col("kvno") >= 1))
        .filter(F.col("principal").isNotNull())
        .select("message_id", "principal", "ts", F.col("kvno").alias("used_kvno"))
        .distinct()
    )
    # Each change increments the version by one, so the version lag locates the replacing change.
    versions_behind = F.col("current_kvno") - F.col("used_kvno")
    return (
        asof_join(requests, versions, ["principal"], "ts", "changed_at")
        .filter(versions_behind > 0)
        .withColumn("position", F.col("position") - versions_behind + 1)
        .drop("ts")
        .join(changes, ["principal", "position"])
        .select(
            "message_id",
            "principal",
            "used_kvno",
            "current_kvno",
            F.col("ts").alias("replaced_at"),
            F.col("command").alias("replaced_by"),
        )
    )


def kdc_restore_impact(
    spark: SparkSession, data_dir: str, backup_at: datetime = datetime(2026, 3, 15)
) -> DataFrame:
    """Report the changes a KDC restore from backup would revert and the number of hosts affected."""
    admin_log = spark.read.parquet(f"{data_dir}/kadmin_log.parquet")
    scans = spark.read.parquet(f"{data_dir}/keytab_scans.parquet")

    is_after_backup = F.col("ts") > backup_at.isoformat()
    principal_exists = F.col("command") != "delprinc"
    sort_key = F.struct("ts", "change_id")
    changed_principals = (
        admin_log.filter(F.col("succeeded") & F.col("command").isin(KEY_COMMANDS))
        .select("change_id", "principal", "ts", "command")
        .distinct()
        .groupBy("principal")
        .agg(
            F.count_if(is_after_backup).alias("lost_changes"),
            F.max_by(principal_exists, F.when(~is_after_backup, sort_key)).alias(
                "in_backup"
            ),
            F.max_by(principal_exists, sort_key).alias("exists_now"),
        )
        .filter(F.col("lost_changes") > 0)
    )
    host_counts = (
        get_latest_scans(scans, "principal")
        .groupBy("principal")
        .agg(F.count("*").alias("hosts"))
    )
    effect = (
        F.when(F.col("in_backup") & F.col("exists_now"), "key_rolled_back")
        .when(F.col("exists_now"), "lost")
        .when(F.col("in_backup"), "revived")
        .otherwise("none")
    )
    return (
        changed_principals.join(host_counts, "principal", "left")
        .fillna({"hosts": 0})
        .select("principal", "lost_changes", effect.alias("effect"), "hosts")
    )


def key_rotation_due(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    max_age: timedelta = timedelta(days=180),
) -> DataFrame:
    """List enabled principals overdue for key rotation, with the number of hosts affected.

    Keys missing from the log are assumed to predate it and are listed with a null age.
    """
    dump = spark.read.parquet(f"{data_dir}/principal_dump.parquet")
    admin_log = spark.read.parquet(f"{data_dir}/kadmin_log.parquet")
    scans = spark.read.parquet(f"{data_dir}/keytab_scans.parquet")

    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    latest_key_changes = (
        admin_log.filter(
            F.col("succeeded") & F.col("command").isin("addprinc", "ktadd", "cpw")
        )
        .filter(F.col("ts") <= as_of_ts)
        .groupBy("principal")
        .agg(F.max("ts").alias("keyed_at"))
    )
    host_counts = (
        get_latest_scans(scans, "principal")
        .groupBy("principal")
        .agg(F.count("*").alias("hosts"))
    )
    return (
        dump.filter((F.col("kdc") == PRIMARY_KDC) & ~F.col("disabled"))
        .join(latest_key_changes, "principal", "left")
        .filter(F.col("keyed_at").isNull() | (F.col("keyed_at") < as_of_ts - max_age))
        .join(host_counts, "principal", "left")
        .fillna({"hosts": 0})
        .withColumn("age_days", F.extract(F.lit("DAY"), as_of_ts - F.col("keyed_at")))
        .select("principal", "tenant", "kvno", "keyed_at", "age_days", "hosts")
    )


def password_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which administrators changed passwords of principals that log in with keytabs.

    Such a change invalidates every deployed copy of the key and violates production policy. A
    change is ``risky`` if a scan had already found the principal in a keytab when it was made.
    """
    admin_log = spark.read.parquet(f"{data_dir}/kadmin_log.parquet")
    scans = spark.read.parquet(f"{data_dir}/keytab_scans.parquet")

    # Rebalancing adds a shuffle after the aggregation so Spark can split a skewed join on principal.
    first_scans = (
        scans.groupBy("principal")
        .agg(F.min("scanned_at").alias("since"))
        .hint("rebalance")
    )
    is_risky = F.col("succeeded") & (F.col("ts") >= F.col("since"))
    return (
        admin_log.filter(F.col("command") == "cpw")
        .select("change_id", "ts", "principal", "succeeded", "issued_by")
        .distinct()
        .join(first_scans, "principal", "left")
        .groupBy("issued_by")
        .agg(
            F.count_if(F.col("succeeded")).alias("changes"),
            F.count_if(~F.col("succeeded")).alias("refused"),
            F.count_if(is_risky).alias("risky_changes"),
            F.count_distinct(F.when(is_risky, F.col("principal"))).alias(
                "principals_at_risk"
            ),
            F.max(F.when(is_risky, F.col("ts"))).alias("last_risky_at"),
        )
    )


def password_change_fallout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: timedelta = timedelta(days=1),
) -> DataFrame:
    """Count the failed logins and recovered hosts after each password change.

    A password change invalidates all of the principal's keytabs. Writes ``unrecovered_hosts``: per
    change, the hosts that had a failure within ``horizon`` and have not logged in since.

    Avoids a many-to-many join of changes to failures, since a busy principal has many of both.
    Instead, each failure defines the interval of change times it counts toward, and a sweep-line
    running sum aggregates those intervals.
    """
    ensure_checkpoint_dir(spark)
    out_dir = get_job_dir(spark, "password_change_fallout", out_dir)
    admin_log = spark.read.parquet(f"{data_dir}/kadmin_log.parquet")
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")

    changes = (
        admin_log.filter(F.col("succeeded") & (F.col("command") == "cpw"))
        .select("change_id", "principal", F.col("ts").alias("changed_at"))
        .distinct()
        .checkpoint()
    )
    client_keys = ["principal", "host_id"]
    ts = F.col("ts")
    replies = messages.filter(
        (F.col("msg_type") == "AS_REP") & F.col("principal").isNotNull()
    )
    error_replies = replies.filter(F.col("error_code").isNotNull()).select(
        "message_id", *client_keys, ts
    )
    # Rebalancing adds a shuffle after the aggregation so Spark can split a skewed join on client.
    last_logins = (
        replies.filter(F.col("error_code").isNull())
        .groupBy(*client_keys)
        .agg(F.max(ts).alias("last_login_at"))
        .hint("rebalance")
    )
    # Count each host once per change, using its last failure within the horizon. A failure is the
    # last one for any change whose horizon includes it and ends before the host's next failure.
    failures = (
        with_running(
            error_replies.distinct(),
            keys=client_keys,
            order=["ts", "message_id"],
            aggregates={"next_failure_at": (F.min, ts)},
            descending=True,
            exclusive=True,
        )
        .join(last_logins, client_keys, "left")
        .select(
            *client_keys,
            ts,
            (ts - horizon).alias("counts_after"),
            F.least(ts, F.col("next_failure_at") - horizon).alias("is_last_until"),
            F.coalesce(F.col("last_login_at") > ts, F.lit(False)).alias("recovered"),
        )
        .checkpoint()
    )

    unrecovered_intervals = (
        failures.filter(F.col("host_id").isNotNull() & ~F.col("recovered"))
        .filter(F.col("counts_after") < F.col("is_last_until"))
        .select(
            *client_keys,
            ts.alias("last_failure_at"),
            (F.col("counts_after") + MICROSECOND).alias("start"),
            F.col("is_last_until").alias("end"),
        )
    )
    unrecovered_hosts = points_within(
        unrecovered_intervals, changes, ["principal"], "changed_at"
    ).select(*changes.columns, "host_id", "last_failure_at")
    unrecovered_hosts.write.mode("overwrite").parquet(f"{out_dir}/unrecovered_hosts")

    count_cols = ["failures_before", "failures_after", "hosts_hit", "hosts_recovered"]

    def make_delta(event_time: Column, **increments: Column | int) -> Column:
        delta_cols = [F.lit(increments.get(name, 0)).alias(name) for name in count_cols]
        return F.struct(event_time.alias("changed_at"), *delta_cols)

    has_host = F.col("host_id").isNotNull().cast("int")
    recovered = F.col("recovered").cast("int")
    deltas = F.array(
        make_delta(
            F.col("counts_after"),
            failures_after=1,
            hosts_hit=has_host,
            hosts_recovered=recovered,
        ),
        make_delta(
            F.col("is_last_until"), hosts_hit=-has_host, hosts_recovered=-recovered
        ),
        make_delta(ts, failures_after=-1, failures_before=1),
        make_delta(ts + horizon, failures_before=-1),
    )
    # Intervals are (start, end], so a change sorts before a delta with the same timestamp.
    timeline = changes.withColumn("is_step", F.lit(False)).unionByName(
        failures.select("principal", F.lit(True).alias("is_step"), F.inline(deltas)),
        allowMissingColumns=True,
    )
    running_sums = {name: (F.sum, F.col(name)) for name in count_cols}
    return (
        with_running(timeline, ["principal"], ["changed_at", "is_step"], running_sums)
        .filter(~F.col("is_step"))
        .fillna(0, count_cols)
        .select(*changes.columns, *count_cols)
    )
