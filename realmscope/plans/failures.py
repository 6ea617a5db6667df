"""Authentication failure reports: error codes, root causes and triage.

A failure is an authentication message with a non-null error code. Codes may be padded or lower
case, so they are normalized before any lookup. Duplicate messages are removed after filtering and
column pruning, so that only the rows and columns a report needs are shuffled.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realmscope.constants import MAX_CLOCK_SKEW, SECONDS_DECIMAL_TYPE, REPLY_TYPES
from realmscope.operators.segments import find_high_lift_segments
from realmscope.operators.timelines import with_running
from realmscope.sources.storage import ensure_checkpoint_dir, get_job_dir

SYMPTOM_COLUMNS = ["server", "msg_type", "error_code"]
FACTOR_COLUMNS = ["server", "realm", "java_version", "jce_policy", "rdns", "skewed"]


def error_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each observed error code with its counts, cause and fix, flagging unknown codes.

    Raises ``ValueError`` if the error dictionary has a duplicate code, which would fan out the
    join.
    """
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")
    error_lookup = spark.read.parquet(f"{data_dir}/error_dictionary.parquet")
    duplicate = error_lookup.groupBy("code").count().filter(F.col("count") > 1).first()
    if duplicate:
        raise ValueError(f"the error dictionary holds {duplicate.code} more than once")

    code_stats = (
        messages.filter(F.col("error_code").isNotNull())
        .select(
            "message_id", "ts", "principal", F.upper(F.trim("error_code")).alias("code")
        )
        .distinct()
        .groupBy("code")
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("principal").alias("principals"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )
    return code_stats.join(error_lookup, "code", "left").select(
        *code_stats.columns,
        F.col("subtree").isNotNull().alias("known"),
        "subtree",
        "cause",
        "fix",
    )


def cause_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures, principals and hosts at every level of the root-cause tree.

    The levels are subtree, cause and code; the grand total has depth 0.
    """
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")
    error_lookup = spark.read.parquet(f"{data_dir}/error_dictionary.parquet")

    # Pre-aggregate, because a rollup replicates its input rows for every grouping level.
    failure_counts = (
        messages.filter(F.col("error_code").isNotNull())
        .select(
            "message_id",
            "principal",
            "host_id",
            F.upper(F.trim("error_code")).alias("code"),
        )
        .distinct()
        .groupBy("code", "principal", "host_id")
        .count()
    )
    return (
        failure_counts.join(error_lookup, "code", "left")
        .fillna("unknown", ["subtree", "cause"])
        .rollup("subtree", "cause", "code")
        .agg(
            (3 - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("count").alias("failures"),
            F.count_distinct("principal").alias("principals"),
            F.count_distinct("host_id").alias("hosts"),
        )
        .select("depth", "subtree", "cause", "code", "failures", "principals", "hosts")
    )


def top_problems(
    spark: SparkSession, data_dir: str, top_n: int = 50, top_n_per_subtree: int = 5
) -> DataFrame:
    """Rank the most frequent problems overall and within each root-cause subtree.

    A problem is a (server, error code) pair.
    """
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")
    error_lookup = spark.read.parquet(f"{data_dir}/error_dictionary.parquet")

    problems = (
        messages.filter(F.col("error_code").isNotNull())
        .select(
            "message_id",
            "server",
            "host_id",
            F.upper(F.trim("error_code")).alias("code"),
        )
        .distinct()
        .groupBy("server", "code")
        .agg(F.count("*").alias("failures"), F.count_distinct("host_id").alias("hosts"))
    )
    # Malformed codes have unbounded cardinality, so avoid ranking in a single-partition window.
    ranked = with_running(
        problems.withColumn("rarity", -F.col("failures")),
        keys=[],
        order=["rarity", "server", "code"],
        aggregates={"overall_rank": (F.sum, F.lit(1))},
    )
    subtree_window = Window.partitionBy("subtree").orderBy("overall_rank")
    return (
        ranked.join(error_lookup, "code", "left")
        .fillna({"subtree": "unknown"})
        .withColumn("subtree_rank", F.row_number().over(subtree_window))
        .filter(F.col("subtree_rank") <= max(top_n, top_n_per_subtree))
        .filter(
            (F.col("overall_rank") <= top_n)
            | (F.col("subtree_rank") <= top_n_per_subtree)
        )
        .withColumn("subtree_rank", F.col("subtree_rank").cast("long"))
        .select(
            "server",
            "code",
            "subtree",
            "failures",
            "hosts",
            "overall_rank",
            "subtree_rank",
        )
    )


def cause_pareto(
    spark: SparkSession, data_dir: str, cutoff_percent: int = 80
) -> DataFrame:
    """Rank causes by failure count and compute their cumulative share (Pareto analysis).

    Causes are flagged ``vital`` up to and including the one whose cumulative share reaches
    ``cutoff_percent``.
    """
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")
    error_lookup = spark.read.parquet(f"{data_dir}/error_dictionary.parquet")

    cause_counts = (
        messages.filter(F.col("error_code").isNotNull())
        .groupBy(F.upper(F.trim("error_code")).alias("code"))
        .agg(F.count_distinct("message_id").alias("failures"))
        .join(error_lookup, "code", "left")
        .fillna({"cause": "unknown"})
        .groupBy("cause")
        .agg(F.sum("failures").alias("failures"))
    )
    # A single-partition window is safe here: the error dictionary bounds the number of causes.
    rank_window = Window.orderBy(F.desc("failures"), "cause")
    failures = F.col("failures")
    running_total = F.sum(failures).over(rank_window)
    total = F.sum(failures).over(Window.partitionBy())
    return cause_counts.select(
        "cause",
        "failures",
        F.row_number().over(rank_window).cast("long").alias("position"),
        (failures / total).alias("share"),
        (running_total / total).alias("running_share"),
        ((running_total - failures) * 100 < total * cutoff_percent).alias("vital"),
    )


def failure_factor_analysis(
    spark: SparkSession,
    data_dir: str,
    min_lift: float = 3,
    min_failures: int = 5,
    min_share: float = 0.05,
) -> DataFrame:
    """Find the server and host-setting segments with elevated failure rates, per subtree.

    A segment filters on a subset of the reply's server and its host's realm, Java version, cipher
    policy, reverse DNS setting and clock skew; the other columns are null. It is reported for a
    root-cause subtree if its failure rate is at least ``min_lift`` times the overall rate, it has
    at least ``min_failures`` and ``min_share`` of the subtree's failures, and no proper subset of
    its conditions also qualifies.
    """
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")
    hosts = spark.read.parquet(f"{data_dir}/host_facts.parquet")
    error_lookup = spark.read.parquet(f"{data_dir}/error_dictionary.parquet")

    limit_ms = int(MAX_CLOCK_SKEW.total_seconds()) * 1000
    hosts = hosts.withColumn(
        "skewed", ~F.col("clock_offset_ms").between(-limit_ms, limit_ms)
    )
    subtree = F.when(F.col("code").isNotNull(), F.coalesce("subtree", F.lit("unknown")))
    counts = (
        messages.filter(F.col("msg_type").isin(REPLY_TYPES))
        .select(
            "message_id",
            "server",
            "host_id",
            F.upper(F.trim("error_code")).alias("code"),
        )
        .distinct()
        .groupBy("server", "host_id", "code")
        .count()
        .join(hosts, "host_id", "left")
        .join(error_lookup, "code", "left")
        .withColumn("outcome", subtree)
    )
    return find_high_lift_segments(
        counts, FACTOR_COLUMNS, min_lift, min_failures, min_share
    ).select(
        F.col("outcome").alias("subtree"),
        *FACTOR_COLUMNS,
        F.col("size").alias("replies"),
        F.col("cases").alias("failures"),
        "lift",
    )


def root_cause_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each failure a root cause and remedy by matching its symptoms to triage rules.

    A matrix rule matches when each symptom column is null (a wildcard) or equals the failure's
    value. The most specific rule is chosen, with ties broken by lowest priority, then lowest id.
    Writes ``routed`` and, to help maintain the rules, ``unmatched_symptoms``.
    """
    ensure_checkpoint_dir(spark)
    out_dir = get_job_dir(spark, "root_cause_matrix", out_dir)
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")
    rules = spark.read.parquet(f"{data_dir}/triage_rules.parquet")

    failures = (
        messages.filter(F.col("error_code").isNotNull())
        .withColumn("error_code", F.upper(F.trim("error_code")))
        .select("message_id", *SYMPTOM_COLUMNS)
    )
    matrix_rules = (
        rules.filter(F.col("rule_kind") == "matrix")
        .withColumn("pattern", F.array(*SYMPTOM_COLUMNS))
        .withColumn("specificity", F.size(F.array_compact("pattern")))
        .drop(*SYMPTOM_COLUMNS)
    )

    # Expand the three symptoms into all eight wildcard patterns so matching is an equi-join.
    patterns = failures.select(*SYMPTOM_COLUMNS).distinct()
    for symptom in SYMPTOM_COLUMNS:
        patterns = patterns.withColumn(
            f"any_{symptom}", F.explode(F.array(symptom, F.lit(None)))
        )
    rule_fields = F.struct(
        "rule_id", "specificity", "problem_class", "root_cause", "remedy"
    )
    precedence = F.struct(-F.col("specificity"), "priority", "rule_id")
    best_matches = (
        patterns.withColumn(
            "pattern", F.array(*(f"any_{symptom}" for symptom in SYMPTOM_COLUMNS))
        )
        .join(matrix_rules, "pattern")
        .groupBy(*SYMPTOM_COLUMNS)
        .agg(F.min_by(rule_fields, precedence).alias("best"))
        .select(*SYMPTOM_COLUMNS, "best.*")
        .checkpoint()
    )
    routed = failures.distinct().join(best_matches, SYMPTOM_COLUMNS, "left")
    routed.write.mode("overwrite").parquet(f"{out_dir}/routed")

    routed = spark.read.parquet(f"{out_dir}/routed")
    unmatched_symptoms = (
        routed.filter(F.col("rule_id").isNull())
        .groupBy(*SYMPTOM_COLUMNS)
        .agg(
            F.count("*").alias("failures"),
            F.min("message_id").alias("example_message_id"),
        )
    )
    unmatched_symptoms.write.mode("overwrite").parquet(f"{out_dir}/unmatched_symptoms")
    return routed.select(
        "message_id",
        "error_code",
        "rule_id",
        "specificity",
        "problem_class",
        "root_cause",
        "remedy",
    )


def four_level_triage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify each authentication attempt using the triage decision tree.

    An exchange has failed if it was attempted but has no successful reply. Verdicts are named after
    the checks an operator would run: ``kinit`` for the login, ``kvno`` for the service ticket,
    ``access`` for the service itself, and ``cross_realm`` for ticket or access failures where the
    client and service are in different realms. Writes ``attempts``, and ``failed_attempts``
    partitioned by verdict.
    """
    out_dir = get_job_dir(spark, "four_level_triage", out_dir)
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")

    client = F.col("principal")
    service = F.col("service")
    is_cross_realm = (
        client.contains("@")
        & service.contains("@")
        & (F.substring_index(client, "@", -1) != F.substring_index(service, "@", -1))
    )
    agg_exprs = [(F.count_if(is_cross_realm) > 0).alias("cross_realm")]
    for level, exchange in (("login", "AS"), ("ticket", "TGS"), ("access", "AP")):
        is_request = F.col("msg_type") == f"{exchange}_REQ"
        is_reply = F.col("msg_type") == f"{exchange}_REP"
        succeeded = F.bool_or(is_reply & F.col("error_code").isNull())
        last_code = F.max_by(
            "error_code", F.when(is_reply, F.struct("ts", "message_id"))
        )
        agg_exprs.append(
            (F.bool_or(is_request | is_reply) & ~succeeded).alias(f"{level}_broken")
        )
        agg_exprs.append(last_code.alias(f"{level}_code"))

    login_failed = F.col("login_broken")
    ticket_failed = F.col("ticket_broken")
    access_failed = F.col("access_broken")
    verdict = (
        F.when(login_failed, "kinit")
        .when(F.col("cross_realm") & (ticket_failed | access_failed), "cross_realm")
        .when(ticket_failed, "kvno")
        .when(access_failed, "access")
        .otherwise("pass")
    )
    error_code = (
        F.when(login_failed, F.col("login_code"))
        .when(ticket_failed, F.col("ticket_code"))
        .when(access_failed, F.col("access_code"))
    )
    attempts = (
        messages.filter(F.col("flow_id").isNotNull())
        .groupBy("flow_id")
        .agg(*agg_exprs)
        .select(
            "flow_id",
            "cross_realm",
            verdict.alias("verdict"),
            error_code.alias("error_code"),
        )
    )
    attempts.write.mode("overwrite").parquet(f"{out_dir}/attempts")

    attempts = spark.read.parquet(f"{out_dir}/attempts")
    (
        attempts.filter(F.col("verdict") != "pass")
        .hint("rebalance", "verdict")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("verdict")
        .parquet(f"{out_dir}/failed_attempts")
    )
    return attempts


def login_failure_episodes(
    spark: SparkSession, data_dir: str, min_failures: int = 3
) -> DataFrame:
    """List episodes of repeated login failures with their cause and time to recovery.

    An episode is a run of consecutive failed logins for a principal on a host. Its cause is taken
    from the first failure, since later failures are often a consequence of it.
    """
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")
    error_lookup = spark.read.parquet(f"{data_dir}/error_dictionary.parquet")

    client_keys = ["principal", "host_id"]
    logins = (
        messages.filter(F.col("msg_type") == "AS_REP")
        .dropna(subset=client_keys)
        .select(
            "message_id",
            "ts",
            *client_keys,
            F.upper(F.trim("error_code")).alias("code"),
        )
        .distinct()
    )
    # Sessionize: failures with the same next successful login belong to the same episode.
    successful_login = F.when(F.col("code").isNull(), F.struct("ts", "message_id"))
    recovery_agg = {"recovery": (F.min, successful_login)}
    episodes = (
        with_running(
            logins, client_keys, ["ts", "message_id"], recovery_agg, descending=True
        )
        .filter(F.col("code").isNotNull())
        .groupBy(*client_keys, "recovery")
        .agg(
            F.min(F.struct("ts", "message_id", "code")).alias("first"),
            F.count("*").alias("failures"),
        )
        .filter(F.col("failures") >= min_failures)
    )
    duration = (F.col("recovery.ts") - F.col("first.ts")).cast(SECONDS_DECIMAL_TYPE)
    return episodes.join(
        error_lookup, F.col("first.code") == error_lookup.code, "left"
    ).select(
        F.col("first.message_id").alias("first_message_id"),
        *client_keys,
        F.col("first.ts").alias("started_at"),
        "failures",
        F.coalesce("cause", F.lit("unknown")).alias("cause"),
        F.col("recovery.ts").alias("recovered_at"),
        duration.cast("double").alias("duration_s"),
    )
