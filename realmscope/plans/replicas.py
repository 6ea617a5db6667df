"""Replica reconciliation: primary vs. standby KDC databases, and auth messages across systems."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realmscope.constants import (
    EPOCH,
    SECONDS_DECIMAL_TYPE,
    KDC_REQUEST_TYPES,
    PRIMARY_KDC,
    REPORT_TIME,
    STANDBY_KDC,
)
from realmscope.operators.hash_trees import diff_hash_trees, write_hash_tree
from realmscope.sources.storage import (
    ensure_checkpoint_dir,
    list_completed_batches,
    get_job_dir,
)

# The attributes a KDC stores for each principal.
ENTRY_COLUMNS = [
    "kvno",
    "enctypes",
    "tenant",
    "proxy_for",
    "max_life_hours",
    "disabled",
    "modified_at",
]


def _get_kdc_entries(dump: DataFrame, kdc: str) -> DataFrame:
    """Return one KDC's ``principal`` and ``entry`` rows, with enctypes deduplicated and sorted."""
    dump = dump.withColumn("enctypes", F.sort_array(F.array_distinct("enctypes")))
    return dump.filter(F.col("kdc") == kdc).select(
        "principal", F.struct(*ENTRY_COLUMNS).alias("entry")
    )


def _diff_entries(primary: DataFrame, standby: DataFrame) -> DataFrame:
    """Return the principals whose entries are missing, extra or changed on the standby."""
    primary = primary.toDF("principal", "primary")
    standby = standby.toDF("principal", "standby")
    source = F.col("primary")
    target = F.col("standby")
    status = (
        F.when(target.isNull(), "missing")
        .when(source.isNull(), "extra")
        .otherwise("changed")
    )
    changed_cols = [
        F.when(~source[name].eqNullSafe(target[name]), name) for name in ENTRY_COLUMNS
    ]
    return (
        primary.join(standby, "principal", "full")
        .filter(~source.eqNullSafe(target))
        .select(
            "principal",
            status.alias("status"),
            F.when(status == "changed", F.concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
            (source["kvno"] - target["kvno"]).alias("kvno_lag"),
        )
    )


def replica_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the principals that differ between primary and standby, with the changed columns.

    Encryption types are compared as sets, because their order does not affect clients.
    """
    dump = spark.read.parquet(f"{data_dir}/principal_dump.parquet")

    return _diff_entries(
        _get_kdc_entries(dump, PRIMARY_KDC), _get_kdc_entries(dump, STANDBY_KDC)
    )


def replica_tree_diff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    only: str | None = None,
) -> DataFrame:
    """Diff the KDC databases using persisted hash trees (Merkle trees).

    Writes each KDC's tree to ``trees/<kdc>`` and compares entries only in mismatched leaves. Dumps
    rarely arrive together, so ``only`` selects a single KDC to load and leaves the other's tree
    unchanged. Returns the same result as ``replica_row_diff``, and writes the number of compared
    and mismatched nodes per tree level to ``descent``.
    """
    if only not in (None, PRIMARY_KDC, STANDBY_KDC):
        raise ValueError(f"{only} is neither {PRIMARY_KDC} nor {STANDBY_KDC}")
    out_dir = get_job_dir(spark, "replica_tree_diff", out_dir)
    dump = spark.read.parquet(f"{data_dir}/principal_dump.parquet")

    tree_paths = {kdc: f"{out_dir}/trees/{kdc}" for kdc in (PRIMARY_KDC, STANDBY_KDC)}
    for kdc in [only] if only else tree_paths:
        write_hash_tree(_get_kdc_entries(dump, kdc), ["principal"], tree_paths[kdc])
    primary, standby, level_stats = diff_hash_trees(spark, *tree_paths.values())
    level_stats.write.mode("overwrite").parquet(f"{out_dir}/descent")
    return _diff_entries(primary, standby)


def replica_bucket_diff(
    spark: SparkSession, data_dir: str, hex_digits: int = 3
) -> DataFrame:
    """Find the hash buckets of principals that differ between the two KDC databases.

    A bucket's digest is built by summing two 60-bit chunks of each row's SHA-256. It is
    order-independent, and only one partial aggregate per bucket and task is shuffled.
    """
    dump = spark.read.parquet(f"{data_dir}/principal_dump.parquet")

    # Cast the timestamp to a string because JSON serialization would drop its microseconds.
    row_hashes = (
        dump.filter(F.col("kdc").isin(PRIMARY_KDC, STANDBY_KDC))
        .withColumn("modified_at", F.col("modified_at").cast("string"))
        .select(
            "kdc",
            F.substring(F.md5("principal"), 1, hex_digits).alias("bucket"),
            F.sha2(F.to_json(F.struct("principal", *ENTRY_COLUMNS)), 256).alias("hash"),
        )
    )
    chunks = [
        F.conv(F.substring("hash", pos, 15), 16, 10).cast("decimal(20,0)")
        for pos in (1, 16)
    ]
    counts, digests = [], []
    for role, kdc in (("primary", PRIMARY_KDC), ("standby", STANDBY_KDC)):
        matches_kdc = F.col("kdc") == kdc
        sums = [F.sum(F.when(matches_kdc, chunk)) for chunk in chunks]
        counts.append(F.count_if(matches_kdc).alias(f"{role}_rows"))
        digests.append(
            F.md5(F.concat_ws(":", F.count_if(matches_kdc), *sums)).alias(
                f"{role}_digest"
            )
        )
    return (
        row_hashes.groupBy("bucket")
        .agg(*counts, *digests)
        .filter(F.col("primary_digest") != F.col("standby_digest"))
    )


def standby_replication_lag(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Measure the standby's replication lag per realm.

    An entry is pending if it is missing from the standby or has an older ``modified_at`` there.
    The lag is the age of the oldest pending entry at ``as_of``, the time of the dump.
    """
    dump = spark.read.parquet(f"{data_dir}/principal_dump.parquet")

    principal = F.col("principal")
    changed_at = F.col("changed_at")
    copied_at = F.col("copied_at")
    entries = dump.groupBy("principal").agg(
        F.max(F.when(F.col("kdc") == PRIMARY_KDC, F.col("modified_at"))).alias(
            "changed_at"
        ),
        F.max(F.when(F.col("kdc") == STANDBY_KDC, F.col("modified_at"))).alias(
            "copied_at"
        ),
    )
    pending_since = F.when(copied_at.isNull() | (copied_at < changed_at), changed_at)
    lag = F.lit(as_of.isoformat()).cast("timestamp_ntz") - F.col("oldest_pending_at")
    realm = F.when(principal.contains("@"), F.substring_index(principal, "@", -1))
    return (
        entries.filter(changed_at.isNotNull())
        .groupBy(realm.alias("realm"))
        .agg(
            F.count("*").alias("principals"),
            F.count(pending_since).alias("pending"),
            F.min(pending_since).alias("oldest_pending_at"),
            F.max(copied_at).alias("newest_copied_at"),
        )
        .withColumn("lag_seconds", F.greatest(lag.cast("long"), F.lit(0)))
    )


def standby_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sync the standby table with the primary and verify the result.

    The first run initializes the ``standby`` table from the dump. Each run then merges inserts,
    updates and deletes into a new table version, so an interrupted run leaves the previous version
    intact, and records them in ``applied_changes``. The primary is the source of truth. Raises
    ``ValueError`` if either KDC's dump contains a duplicate principal.
    """
    dump = spark.read.parquet(f"{data_dir}/principal_dump.parquet")
    dump = dump.filter(F.col("kdc").isin(PRIMARY_KDC, STANDBY_KDC))
    duplicate = (
        dump.groupBy("kdc", "principal").count().filter(F.col("count") > 1).first()
    )
    if duplicate:
        raise ValueError(
            f"the dump of {duplicate.kdc} holds {duplicate.principal} more than once"
        )
    ensure_checkpoint_dir(spark)
    out_dir = get_job_dir(spark, "standby_sync", out_dir)

    primary = dump.filter(F.col("kdc") == PRIMARY_KDC).select(
        "principal", *ENTRY_COLUMNS
    )
    if not list_completed_batches(spark, f"{out_dir}/standby"):
        initial_snapshot = dump.filter(F.col("kdc") == STANDBY_KDC).select(
            "principal", *ENTRY_COLUMNS
        )
        initial_snapshot.write.mode("overwrite").parquet(f"{out_dir}/standby/batch=0")
    batch_id = max(list_completed_batches(spark, f"{out_dir}/standby")) + 1
    standby = spark.read.parquet(f"{out_dir}/standby/batch={batch_id - 1}")

    source, target = F.col("wanted"), F.col("found")
    action = (
        F.when(target.isNull(), "insert")
        .when(source.isNull(), "delete")
        .when(source != target, "update")
        .otherwise("unchanged")
    )
    merge_plan = (
        primary.select("principal", F.struct(*ENTRY_COLUMNS).alias("wanted"))
        .join(
            standby.select("principal", F.struct(*ENTRY_COLUMNS).alias("found")),
            "principal",
            "full",
        )
        .select(
            "principal",
            action.alias("action"),
            target["kvno"].alias("kvno_before"),
            "wanted.*",
        )
        .checkpoint()
    )
    changes = merge_plan.filter(F.col("action") != "unchanged")
    changes.write.mode("overwrite").parquet(
        f"{out_dir}/applied_changes/batch={batch_id}"
    )

    changes = spark.read.parquet(f"{out_dir}/applied_changes/batch={batch_id}")
    upserts = changes.filter(F.col("action") != "delete").select(
        "principal", *ENTRY_COLUMNS
    )
    merged = standby.join(changes, "principal", "left_anti").unionByName(upserts)
    # Defer the _SUCCESS marker so that a version that fails verification never becomes current.
    version_path = f"{out_dir}/standby/batch={batch_id}"
    writer = merged.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.mode("overwrite").parquet(version_path)

    merged = spark.read.parquet(version_path)
    mismatch = (
        primary.withColumn("sign", F.lit(1))
        .unionByName(merged.withColumn("sign", F.lit(-1)))
        .groupBy("principal", *ENTRY_COLUMNS)
        .agg(F.sum("sign").alias("balance"))
        .filter(F.col("balance") != 0)
        .first()
    )
    if mismatch:
        raise RuntimeError(
            f"the stored standby differs from the primary in {mismatch.principal}"
        )
    success_marker = spark._jvm.org.apache.hadoop.fs.Path(f"{version_path}/_SUCCESS")
    success_marker.getFileSystem(spark._jsc.hadoopConfiguration()).createNewFile(
        success_marker
    )

    return merge_plan.select(
        "principal",
        "action",
        "kvno_before",
        F.col("kvno").alias("kvno_after"),
        F.col("modified_at").alias("modified_after"),
    )


def failover_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the principals that would lose or gain access on a failover to the standby KDC.

    The standby would either reject a valid principal (``missing``, ``disabled``, ``wrong_key``) or
    accept one that the primary has deleted or disabled (``still_admitted``). The number of KDC
    requests that reference the principal, as client or service, indicates the impact.
    """
    dump = spark.read.parquet(f"{data_dir}/principal_dump.parquet")
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")

    primary = dump.filter(F.col("kdc") == PRIMARY_KDC).alias("primary")
    standby = dump.filter(F.col("kdc") == STANDBY_KDC).alias("standby")
    enabled_on_primary = F.col("primary.disabled").eqNullSafe(False)
    enabled_on_standby = F.col("standby.disabled").eqNullSafe(False)
    risk = (
        F.when(enabled_on_primary & F.col("standby.kvno").isNull(), "missing")
        .when(enabled_on_primary & ~enabled_on_standby, "disabled")
        .when(
            enabled_on_primary & (F.col("primary.kvno") != F.col("standby.kvno")),
            "wrong_key",
        )
        .when(~enabled_on_primary & enabled_on_standby, "still_admitted")
    )
    request_stats = (
        messages.filter(F.col("msg_type").isin(KDC_REQUEST_TYPES))
        .withColumn("principal", F.explode(F.array("principal", "service")))
        .groupBy("principal")
        .agg(
            F.count_distinct("message_id").alias("requests"),
            F.max("ts").alias("last_request_at"),
        )
    )
    return (
        primary.join(standby, "principal", "full")
        .select("principal", risk.alias("risk"))
        .filter(F.col("risk").isNotNull())
        .join(request_stats, "principal", "left")
        .fillna({"requests": 0})
    )


def auth_trail_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order-independent checksums of the auth messages for cross-system reconciliation.

    Each field is encoded as its length in UTF-8 bytes, a colon and its value, or as ``-`` if it
    is null. The fingerprint per day and server is the sum, modulo 2**61, of the first 32 bits of
    each row's MD5, so any SQL engine can reproduce it. Duplicate rows change the fingerprint.
    """
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")

    epoch_micros = ((F.col("ts") - EPOCH).cast(SECONDS_DECIMAL_TYPE) * 1_000_000).cast(
        "long"
    )
    other_cols = [
        "flow_id",
        "msg_type",
        "principal",
        "service",
        "host_id",
        "error_code",
    ]
    encoded_fields = []
    for field in (F.col("message_id"), epoch_micros, *map(F.col, other_cols)):
        text = field.cast("string")
        length_prefixed = F.concat(
            F.octet_length(text).cast("string"), F.lit(":"), text
        )
        encoded_fields.append(F.coalesce(length_prefixed, F.lit("-")))
    row_hash = F.conv(F.substring(F.md5(F.concat(*encoded_fields)), 1, 8), 16, 10).cast(
        "decimal(18,0)"
    )
    return messages.groupBy(F.col("ts").cast("date").alias("day"), "server").agg(
        F.count("*").alias("row_count"),
        (F.sum(row_hash) % 2**61).cast("long").alias("fingerprint"),
    )
