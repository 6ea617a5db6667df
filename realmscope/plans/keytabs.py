"""Keytab audits: file health, key version drift and the blast radius of a leaked key.

Anyone who can read a keytab can authenticate as its principal, and a keytab is valid only while its
key version (``kvno``) matches the KDC's. Jobs use each host's latest scan unless stated otherwise.
"""

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realmscope.constants import (
    PRIMARY_KDC,
    PRIVATE_FILE_MODES,
    SERVICE_PRINCIPAL_PATTERN,
)
from realmscope.sources.schemas import KEYTAB_SCANS_SCHEMA, validate_schema
from realmscope.sources.storage import (
    ensure_checkpoint_dir,
    list_completed_batches,
    get_job_dir,
)

KEYTAB_ENTRY_COLUMNS = ["host_id", "file_path", "principal"]


def get_latest_scans(scans: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct ``host_id``, ``columns`` and ``scanned_at`` of each host's latest scan.

    Aggregating each entry to its last-seen time deduplicates the weekly scans before the join.
    """
    last_seen = F.max("scanned_at").alias("scanned_at")
    entries = scans.groupBy("host_id", *columns).agg(last_seen)
    return entries.join(
        scans.groupBy("host_id").agg(last_seen), ["host_id", "scanned_at"], "semi"
    )


def keytab_patrol(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Audit keytab files for insecure permissions, unreadable or foreign entries and stale keys.

    Old keys are not flagged if the current key is also present. Writes the full report to
    ``patrol`` and the unhealthy files to ``findings``; a rerun overwrites both.
    """
    validate_schema(
        spark.read.parquet(f"{data_dir}/keytab_scans.parquet"), "keytab_scans"
    )
    scans = spark.read.schema(KEYTAB_SCANS_SCHEMA).parquet(
        f"{data_dir}/keytab_scans.parquet"
    )
    principal_dump = spark.read.parquet(f"{data_dir}/principal_dump.parquet")
    hosts = spark.read.parquet(f"{data_dir}/host_facts.parquet")
    out_dir = get_job_dir(spark, "keytab_patrol", out_dir)

    principal = F.col("principal")
    file_mode = F.col("file_mode")
    kdc_keys = principal_dump.filter(F.col("kdc") == PRIMARY_KDC).select(
        "principal", "kvno", "kdc"
    )
    exists_in_kdc = F.col("kdc").isNotNull()
    entry_checks = (
        get_latest_scans(
            scans, "file_path", "principal", "file_mode", "kvno", "enctype"
        )
        .join(kdc_keys, ["principal", "kvno"], "left")
        .groupBy(*KEYTAB_ENTRY_COLUMNS)
        .agg(
            F.count(principal).alias("entries"),
            F.bool_or(file_mode.isNull() | ~file_mode.isin(PRIVATE_FILE_MODES)).alias(
                "loose_mode"
            ),
            F.bool_or(principal.isNull() | F.col("kvno").isNull()).alias("unreadable"),
            F.bool_or(exists_in_kdc).alias("has_current_key"),
        )
    )
    hostname = F.regexp_replace(F.lower(F.trim("hostname")), r"\.\z", "")
    key_host = F.lower(F.regexp_extract(principal, SERVICE_PRINCIPAL_PATTERN, 2))
    issue_columns = [
        "loose_mode",
        "unreadable",
        "unknown_principal",
        "foreign_host",
        "wrong_kvno",
    ]
    report = (
        entry_checks.join(hosts, "host_id", "left")
        .join(kdc_keys, "principal", "left")
        .groupBy("host_id", "file_path")
        .agg(
            F.sum("entries").alias("entries"),
            F.bool_or("loose_mode").alias("loose_mode"),
            F.bool_or("unreadable").alias("unreadable"),
            F.bool_or(principal.isNotNull() & ~exists_in_kdc).alias(
                "unknown_principal"
            ),
            (F.count_if((key_host != "") & (key_host != hostname)) > 0).alias(
                "foreign_host"
            ),
            F.bool_or(exists_in_kdc & ~F.col("has_current_key")).alias("wrong_kvno"),
        )
        .withColumn("healthy", ~F.greatest(*issue_columns))
    )
    report.write.mode("overwrite").parquet(f"{out_dir}/patrol")

    report = spark.read.parquet(f"{out_dir}/patrol")
    report.filter(~F.col("healthy")).write.mode("overwrite").parquet(
        f"{out_dir}/findings"
    )
    return report


def kvno_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each principal's hosts and how many are behind or ahead of the KDC's key version."""
    scans = spark.read.parquet(f"{data_dir}/keytab_scans.parquet")
    principal_dump = spark.read.parquet(f"{data_dir}/principal_dump.parquet")

    kvno = F.col("kvno")
    kdc_kvno = F.col("kdc_kvno")
    host_count = F.col("hosts")
    kdc_versions = principal_dump.filter(F.col("kdc") == PRIMARY_KDC).select(
        "principal", kvno.alias("kdc_kvno")
    )
    deployed_versions = (
        get_latest_scans(scans, "principal", "kvno")
        .dropna(subset=["principal", "kvno"])
        .groupBy("principal", "host_id")
        .agg(F.max(kvno).alias("kvno"))
        .groupBy("principal", "kvno")
        .agg(F.count("*").alias("hosts"))
    )
    has_stale_hosts = F.col("hosts_stale") > 0
    has_hosts_ahead = F.col("hosts_ahead") > 0
    status = (
        F.when(kdc_kvno.isNull(), "orphan")
        .when(host_count == 0, "missing")
        .when(has_stale_hosts & has_hosts_ahead, "mixed")
        .when(has_stale_hosts, "stale")
        .when(has_hosts_ahead, "ahead")
        .otherwise("match")
    )
    return (
        deployed_versions.join(kdc_versions, "principal", "full")
        .fillna({"hosts": 0})
        .groupBy("principal", "kdc_kvno")
        .agg(
            F.sum(host_count).alias("hosts"),
            F.sum(F.when(kvno < kdc_kvno, host_count).otherwise(0)).alias(
                "hosts_stale"
            ),
            F.sum(F.when(kvno > kdc_kvno, host_count).otherwise(0)).alias(
                "hosts_ahead"
            ),
        )
        .withColumn("status", status)
    )


def kvno_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rescan: bool = True
) -> DataFrame:
    """Plan repairs for keytabs whose key version differs from the KDC's and update the inventory.

    Snapshots the latest scans to ``inventory``, writes ``repair_plan``, and merges the plan into
    the next inventory version. If ``rescan`` is false, starts from the latest stored inventory
    when there is one. The plan sets absolute key versions, so applying it is idempotent.

    The KDC's versions are never modified. A key newer than the KDC's indicates a restored or
    lagging database; overwriting it could destroy the only valid copy, so it is flagged for review.
    """
    out_dir = get_job_dir(spark, "kvno_repair", out_dir)
    scans = spark.read.parquet(f"{data_dir}/keytab_scans.parquet")
    principal_dump = spark.read.parquet(f"{data_dir}/principal_dump.parquet")

    version = max(list_completed_batches(spark, f"{out_dir}/inventory"), default=-1)
    if rescan or version < 0:
        version += 1
        snapshot = (
            get_latest_scans(scans, "file_path", "principal", "kvno")
            .filter(F.col("principal").isNotNull())
            .groupBy(*KEYTAB_ENTRY_COLUMNS)
            .agg(F.max("kvno").alias("kvno"))
        )
        snapshot.write.mode("overwrite").parquet(f"{out_dir}/inventory/batch={version}")
    inventory = spark.read.parquet(f"{out_dir}/inventory/batch={version}")

    kvno, kdc_kvno = F.col("kvno"), F.col("kdc_kvno")
    kdc_versions = principal_dump.filter(F.col("kdc") == PRIMARY_KDC).select(
        "principal", kvno.alias("kdc_kvno")
    )
    action = (
        F.when(kdc_kvno.isNull(), "remove")
        .when(kvno == kdc_kvno, "keep")
        .when(kvno > kdc_kvno, "review")
        .otherwise("ship")
    )
    plan = inventory.join(kdc_versions, "principal", "left").select(
        *KEYTAB_ENTRY_COLUMNS, kvno.alias("old_kvno"), action.alias("action"), kdc_kvno
    )
    plan.write.mode("overwrite").parquet(f"{out_dir}/repair_plan")

    plan = spark.read.parquet(f"{out_dir}/repair_plan")
    changes = plan.filter(F.col("action").isin("ship", "remove"))
    updates = plan.filter(F.col("action") == "ship").select(
        *KEYTAB_ENTRY_COLUMNS, kdc_kvno.alias("kvno")
    )
    merged = inventory.join(changes, KEYTAB_ENTRY_COLUMNS, "left_anti").unionByName(
        updates
    )
    merged.write.mode("overwrite").parquet(f"{out_dir}/inventory/batch={version + 1}")

    merged = spark.read.parquet(f"{out_dir}/inventory/batch={version + 1}")
    return plan.join(merged, KEYTAB_ENTRY_COLUMNS, "left").select(
        *KEYTAB_ENTRY_COLUMNS, "old_kvno", "action", kvno.alias("new_kvno")
    )


def keytab_scan_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keytab entries added or removed between each host's last two scans.

    Entries have no primary key, so the two scans are compared by occurrence count.
    """
    scans = spark.read.parquet(f"{data_dir}/keytab_scans.parquet")

    host_window = Window.partitionBy("host_id")
    last_two_scans = (
        scans.select("host_id", "scanned_at")
        .distinct()
        .withColumn(
            "age", F.row_number().over(host_window.orderBy(F.desc("scanned_at")))
        )
        .filter(F.col("age") <= 2)
        .withColumn("scans", F.count("*").over(host_window))
        .filter(F.col("scans") == 2)
    )
    count_before = F.col("copies_before")
    count_after = F.col("copies_after")
    drift = (
        F.when(count_before == 0, "added")
        .when(count_after == 0, "removed")
        .otherwise("recounted")
    )
    entry_columns = [
        "host_id",
        "file_path",
        "file_mode",
        "principal",
        "kvno",
        "enctype",
    ]
    return (
        scans.groupBy(*entry_columns, "scanned_at")
        .count()
        .join(last_two_scans, ["host_id", "scanned_at"])
        .groupBy(*entry_columns)
        .agg(
            F.sum(F.when(F.col("age") == 2, F.col("count")).otherwise(0)).alias(
                "copies_before"
            ),
            F.sum(F.when(F.col("age") == 1, F.col("count")).otherwise(0)).alias(
                "copies_after"
            ),
        )
        .filter(count_before != count_after)
        .withColumn("drift", drift)
    )


def exposed_keytab_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """For keytabs exposed in any scan, find later logins from hosts that never held the key."""
    ensure_checkpoint_dir(spark)
    scans = spark.read.parquet(f"{data_dir}/keytab_scans.parquet")
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")

    exposed_principals = (
        scans.filter(
            F.col("principal").isNotNull()
            & ~F.col("file_mode").isin(PRIVATE_FILE_MODES)
        )
        .groupBy("principal")
        .agg(
            F.min("scanned_at").alias("exposed_since"),
            F.count_distinct("host_id").alias("exposed_hosts"),
        )
        .checkpoint()
    )
    # Rebalancing adds a shuffle after the aggregate, so AQE can split a join skewed by a hot client.
    key_holders = (
        scans.select("principal", "host_id", F.lit(True).alias("holds_key"))
        .distinct()
        .hint("rebalance")
    )
    is_foreign_host = F.col("host_id").isNotNull() & F.col("holds_key").isNull()
    login_stats = (
        messages.filter((F.col("msg_type") == "AS_REP") & F.col("error_code").isNull())
        .select("message_id", "principal", "host_id", "ts")
        .distinct()
        .join(exposed_principals, "principal")
        .filter(F.col("ts") >= F.col("exposed_since"))
        .join(key_holders, ["principal", "host_id"], "left")
        .groupBy("principal")
        .agg(
            F.count("*").alias("logins"),
            F.count_if(is_foreign_host).alias("foreign_logins"),
            F.count_distinct(F.when(is_foreign_host, F.col("host_id"))).alias(
                "foreign_hosts"
            ),
            F.min(F.when(is_foreign_host, F.col("ts"))).alias("first_foreign_at"),
        )
    )
    return exposed_principals.join(login_stats, "principal", "left").fillna(
        0, ["logins", "foreign_logins", "foreign_hosts"]
    )


def keytab_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts connected by shared keytabs to measure the blast radius of a leak.

    Each host holding a principal's key is linked only to the holder with the lowest ID, so a key on
    n hosts adds n edges. The groups are the connected components of the resulting graph.

    Each iteration contracts every node into the minimum of its neighbourhood, and two iterations
    with the same ordering collapse any star. A new random ordering is then used, which removes a
    constant fraction of the nodes for any topology, so even a long chain converges quickly
    (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    work_dir = get_job_dir(spark, "keytab_sharing_groups")
    scans = spark.read.parquet(f"{data_dir}/keytab_scans.parquet")

    host_principals = get_latest_scans(scans, "principal").filter(
        F.col("principal").isNotNull()
    )
    # Rebalancing adds a shuffle after the aggregate, so AQE can split a skewed join.
    anchors = (
        host_principals.groupBy("principal")
        .agg(F.min("host_id").alias("anchor"))
        .hint("rebalance")
    )
    links = (
        host_principals.join(anchors, "principal")
        .groupBy("host_id", "anchor")
        .count()
        .checkpoint()
    )

    edges = links.select(F.col("anchor").alias("src"), F.col("host_id").alias("dst"))
    edges = edges.filter(F.col("src") != F.col("dst"))
    mappings = []
    for iteration in itertools.count():
        if edges.isEmpty():
            break
        sort_key = (
            F.xxhash64(F.lit(iteration // 2), "peer")
            if iteration >= 2
            else F.col("peer")
        )
        mapping = (
            edges.withColumn("node", F.explode(F.array("src", "dst")))
            .withColumn("peer", F.explode(F.array("src", "dst")))
            .groupBy("node")
            .agg(F.min_by("peer", sort_key).alias("merged_into"))
        )
        mapping.write.parquet(f"{work_dir}/merge-{iteration}")
        mapping = spark.read.schema(mapping.schema).parquet(
            f"{work_dir}/merge-{iteration}"
        )
        mappings.append(mapping)

        endpoints = F.col("a.merged_into"), F.col("b.merged_into")
        edges = (
            edges.join(mapping.alias("a"), F.col("src") == F.col("a.node"))
            .join(mapping.alias("b"), F.col("dst") == F.col("b.node"))
            .select(
                F.least(*endpoints).alias("src"), F.greatest(*endpoints).alias("dst")
            )
            .filter(F.col("src") != F.col("dst"))
            .distinct()
        )
        edges.write.parquet(f"{work_dir}/edges-{iteration}")
        edges = spark.read.schema(edges.schema).parquet(f"{work_dir}/edges-{iteration}")

    # Compose the mappings in reverse, from the last (smallest) one back to the original hosts.
    anchored_count = F.when(
        F.col("host_id") == F.col("anchor"), F.col("count")
    ).otherwise(0)
    hosts = (
        links.groupBy(F.col("host_id").alias("node"))
        .agg(F.sum(anchored_count).alias("principals"))
        .withColumn("merged_into", F.col("node"))
    )
    *earlier_mappings, labels = hosts, *mappings
    for mapping in reversed(earlier_mappings):
        label_lookup = labels.select(
            F.col("node").alias("via"), F.col("merged_into").alias("label")
        )
        labels = (
            mapping.join(label_lookup, F.col("merged_into") == F.col("via"), "left")
            .withColumn("merged_into", F.coalesce("label", "merged_into"))
            .drop("via", "label")
        )
    labels = labels.checkpoint()

    groups = labels.groupBy("merged_into").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_hosts"),
        F.sum("principals").alias("group_principals"),
    )
    return labels.join(groups.hint("rebalance"), "merged_into").select(
        F.col("node").alias("host_id"), "group_id", "group_hosts", "group_principals"
    )
