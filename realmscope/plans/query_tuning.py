"""Query tuning: join skew, oversized lookups, map join fallbacks and nondeterministic results.

SQL statements can be many kilobytes long, so their SHA-256 hash is shuffled instead of the text.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realmscope.constants import SECONDS_DECIMAL_TYPE, PRIMARY_KDC
from realmscope.sources.storage import ensure_checkpoint_dir

log = logging.getLogger(__name__)

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Principals that account for more than this fraction of the auth messages are salted.
HOT_KEY_FRACTION = 0.005

MAP_JOIN_FALLBACK_MESSAGE = "map join fell back to common join tag="


def join_skew_profile(
    spark: SparkSession, data_dir: str, hot_percent: int = 1
) -> DataFrame:
    """Predict the output size and skew of joining auth messages to keytab scans on principal.

    Only per-key counts are shuffled, so profiling is far cheaper than running the join. A
    principal is ``hot`` if it would produce more than ``hot_percent`` percent of the output rows.
    """
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")
    scans = spark.read.parquet(f"{data_dir}/keytab_scans.parquet")

    principal = F.col("principal")
    left_rows = F.col("left_rows")
    right_rows = F.col("right_rows")
    key_counts = (
        messages.select(principal, F.lit(True).alias("is_left"))
        .unionByName(scans.select(principal, F.lit(False).alias("is_left")))
        .groupBy("principal")
        .agg(
            F.count_if(F.col("is_left")).alias("left_rows"),
            F.count_if(~F.col("is_left")).alias("right_rows"),
        )
        .withColumn(
            "joined_rows",
            F.when(principal.isNull(), 0).otherwise(left_rows * right_rows),
        )
    )
    # Cast to decimal because the sum of the products can overflow a long.
    joined_rows = F.col("joined_rows").cast("decimal(28,0)")
    total_rows = F.col("total")
    side = (
        F.when(principal.isNull(), "null_key")
        .when(right_rows == 0, "left_only")
        .when(left_rows == 0, "right_only")
        .otherwise("both")
    )
    return key_counts.withColumn(
        "total", key_counts.agg(F.sum(joined_rows)).scalar()
    ).select(
        *key_counts.columns,
        side.alias("side"),
        F.try_divide("joined_rows", total_rows.cast("double")).alias("output_share"),
        (joined_rows * 100 > total_rows * hot_percent).alias("hot"),
    )


def guarded_lookup_join(
    spark: SparkSession,
    data_dir: str,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Enrich auth messages from the principal database, broadcasting it only if it is small.

    Measures the lookup table's row count and the byte size of its values, then logs the chosen
    join strategy. Above either limit, it uses a sort-merge join and salts the hot principals.
    Both strategies return the same rows.
    """
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")
    dump = spark.read.parquet(f"{data_dir}/principal_dump.parquet")

    message_keys = messages.select("message_id", "principal")
    lookup = dump.filter(F.col("kdc") == PRIMARY_KDC).select(
        "principal", "tenant", "disabled"
    )
    row_bytes = F.octet_length(F.concat_ws("", "principal", "tenant"))
    row_count, size_bytes = lookup.agg(
        F.count("*"), F.coalesce(F.sum(row_bytes), F.lit(0))
    ).first()

    if row_count <= max_rows and size_bytes <= max_bytes:
        log.info(
            "lookup of %d rows and %d bytes treated as small and broadcast",
            row_count,
            size_bytes,
        )
        joined = message_keys.join(F.broadcast(lookup), "principal", "left")
    else:
        log.info(
            "lookup of %d rows and %d bytes treated as large and shuffled",
            row_count,
            size_bytes,
        )
        # Find hot keys in one pass with a fixed-size sketch; only their lookup rows are replicated.
        key_hash = F.xxhash64("principal")
        hot_hashes = (
            message_keys.select(key_hash.alias("name"))
            .freqItems(["name"], HOT_KEY_FRACTION)
            .first()[0]
        )
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_salts = F.when(key_hash.isin(hot_hashes), num_partitions).otherwise(1)
        # Include the input partition ID so even duplicates of one message can get different salts.
        salt = F.pmod(F.hash("message_id", F.spark_partition_id()), num_salts)
        salted_messages = message_keys.withColumn("salt", salt)
        salted_lookup = lookup.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        joined = salted_messages.join(
            salted_lookup.hint("merge"), ["principal", "salt"], "left"
        )

    is_registered = F.col("disabled").isNotNull().alias("registered")
    return joined.select("message_id", "principal", is_registered, "tenant", "disabled")


def mapjoin_fallback_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much slower a statement runs when its map join falls back to a common join."""
    logs = spark.read.parquet(f"{data_dir}/raw_logs.parquet")
    runs = spark.read.parquet(f"{data_dir}/job_runs.parquet")

    # The tag is the rest of the line. The lookahead also matches fallback messages inside a tag.
    tags = F.regexp_extract_all(
        "line_text", F.lit(f"(?s){MAP_JOIN_FALLBACK_MESSAGE}(?=(.*))"), 1
    )
    # Rebalancing reshuffles the aggregate, which lets AQE split a join skewed by a reused tag.
    fallback_tags = (
        logs.filter(F.col("line_text").contains(MAP_JOIN_FALLBACK_MESSAGE))
        .select(F.explode(tags).alias("run_tag"), F.lit(True).alias("noticed"))
        .distinct()
        .hint("rebalance")
    )
    is_fallback = F.col("noticed").isNotNull()
    duration = (
        (F.col("finished_at") - F.col("submitted_at"))
        .cast(SECONDS_DECIMAL_TYPE)
        .cast("double")
    )
    return (
        runs.filter((F.col("run_state") == "SUCCEEDED") & F.col("sql_text").isNotNull())
        .filter(F.col("finished_at") > F.col("submitted_at"))
        .withColumn("statement", F.unhex(F.sha2("sql_text", 256)))
        .join(fallback_tags, "run_tag", "left")
        .groupBy("engine", "statement")
        .agg(
            F.min("run_id").alias("first_run_id"),
            F.count_if(is_fallback).alias("fallback_runs"),
            F.count_if(~is_fallback).alias("normal_runs"),
            F.avg(F.when(is_fallback, duration)).alias("fallback_mean_s"),
            F.avg(F.when(~is_fallback, duration)).alias("normal_mean_s"),
        )
        .filter(F.col("fallback_runs") > 0)
        .select(
            "first_run_id",
            "engine",
            "fallback_runs",
            "normal_runs",
            "fallback_mean_s",
            "normal_mean_s",
            (F.col("fallback_mean_s") / F.col("normal_mean_s")).alias("slowdown"),
        )
    )


def unstable_query_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose row count differs from other runs of the same statement and input snapshot.

    The expected row count is the most frequent one, with ties broken by the earliest run.
    """
    ensure_checkpoint_dir(spark)
    runs = spark.read.parquet(f"{data_dir}/job_runs.parquet")

    group_keys = ["statement", "input_snapshot"]
    successful_runs = (
        runs.filter(F.col("run_state") == "SUCCEEDED")
        .dropna(subset=["sql_text", "input_snapshot", "result_rows"])
        .withColumn("statement", F.unhex(F.sha2("sql_text", 256)))
        .select(*group_keys, "run_id", "submitted_at", "engine", "result_rows")
        .checkpoint()
    )
    # Rebalancing reshuffles the aggregate, which lets AQE split a join skewed by a hot statement.
    inconsistent_groups = (
        successful_runs.groupBy(*group_keys, "result_rows")
        .agg(
            F.count("*").alias("runs"),
            F.min(F.struct("submitted_at", "run_id")).alias("first"),
        )
        .groupBy(*group_keys)
        .agg(
            F.min_by("result_rows", F.struct(-F.col("runs"), "first")).alias(
                "usual_rows"
            ),
            F.sum("runs").alias("group_runs"),
            F.max("runs").alias("agreeing_runs"),
        )
        .filter(F.col("agreeing_runs") < F.col("group_runs"))
        .hint("rebalance")
    )
    return (
        successful_runs.join(inconsistent_groups, group_keys)
        .filter(F.col("result_rows") != F.col("usual_rows"))
        .select(
            "run_id",
            "engine",
            "input_snapshot",
            "result_rows",
            "usual_rows",
            "group_runs",
            "agreeing_runs",
        )
    )
