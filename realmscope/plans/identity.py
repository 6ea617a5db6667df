"""Identity reports: unknown services, dormant principals, proxy chains and cross-realm trust.

All reports treat the primary KDC's database as the source of truth.
"""

import itertools
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from realmscope.constants import (
    KDC_REQUEST_TYPES,
    PRIMARY_KDC,
    SERVICE_PRINCIPAL_PATTERN,
)
from realmscope.operators.graphs import build_distance_index, shortest_paths
from realmscope.plans.keytabs import get_latest_scans
from realmscope.sources.storage import ensure_checkpoint_dir, get_job_dir

# Common service name errors, in match priority order.
NAME_ERROR_TYPES = ["wrong_case", "short_name", "wrong_realm"]

# The principal krbtgt/B@A lets clients of realm A reach realm B. Groups: 1 is B, 2 is A.
TRUST_PRINCIPAL_PATTERN = r"\Akrbtgt/([^@]+)@([^@]+)\z"

# Factor by which the traversed length of a proxy chain grows in each iteration.
GROWTH_PER_ITERATION = 4


def unknown_service_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose requests for services not registered in the KDC and suggest the intended name.

    Requested and registered names are normalized to one join key per error type, so a single
    equi-join finds all near matches.
    """
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")
    dump = spark.read.parquet(f"{data_dir}/principal_dump.parquet")

    known = dump.filter(F.col("kdc") == PRIMARY_KDC).select(
        F.col("principal").alias("service")
    )
    unknown = (
        messages.filter((F.col("msg_type") == "TGS_REQ") & F.col("service").isNotNull())
        .select("message_id", "service", "host_id")
        .distinct()
        .groupBy("service")
        .agg(F.count("*").alias("requests"), F.count_distinct("host_id").alias("hosts"))
        .join(known, "service", "left_anti")
    )

    is_well_formed = F.col("service").rlike(SERVICE_PRINCIPAL_PATTERN)
    role, host, realm = (
        F.regexp_extract("service", SERVICE_PRINCIPAL_PATTERN, group)
        for group in (1, 2, 3)
    )
    lowercase_name = F.translate("service", ascii_uppercase, ascii_lowercase)
    short_name = F.concat(
        role, F.lit("/"), F.substring_index(host, ".", 1), F.lit("@"), realm
    )
    without_realm = F.concat(role, F.lit("/"), host)
    join_keys = ["mistake", "spelling"]
    suggestions = (
        known.filter(is_well_formed)
        .select(
            "service",
            F.posexplode(F.array(lowercase_name, short_name, without_realm)).alias(
                *join_keys
            ),
        )
        .groupBy(*join_keys)
        .agg(F.min("service").alias("suggestion"))
    )
    name_variants = F.when(
        is_well_formed, F.array(lowercase_name, "service", without_realm)
    )
    best_match = F.min(
        F.when(F.col("suggestion").isNotNull(), F.struct("mistake", "suggestion"))
    )
    reason = F.coalesce(
        F.get(F.lit(NAME_ERROR_TYPES), best_match["mistake"]), F.lit("not_registered")
    )
    return (
        unknown.select("*", F.posexplode_outer(name_variants).alias(*join_keys))
        .join(suggestions, join_keys, "left")
        .groupBy(*unknown.columns)
        .agg(reason.alias("reason"), best_match["suggestion"].alias("suggestion"))
    )


def dormant_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enabled principals that appear in no KDC request, as candidates for disabling.

    ``keytab_hosts`` counts the hosts that still hold the key. ``krbtgt`` principals are excluded
    because the KDC uses them implicitly.
    """
    dump = spark.read.parquet(f"{data_dir}/principal_dump.parquet")
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")
    scans = spark.read.parquet(f"{data_dir}/keytab_scans.parquet")

    active_principals = (
        messages.filter(F.col("msg_type").isin(KDC_REQUEST_TYPES))
        .select(F.explode(F.array("principal", "service")).alias("principal"))
        .distinct()
    )
    host_counts = (
        get_latest_scans(scans, "principal")
        .groupBy("principal")
        .agg(F.count("*").alias("keytab_hosts"))
    )
    return (
        dump.filter((F.col("kdc") == PRIMARY_KDC) & ~F.col("disabled"))
        .filter(~F.col("principal").startswith("krbtgt/"))
        .join(active_principals, "principal", "left_anti")
        .join(host_counts, "principal", "left")
        .fillna({"keytab_hosts": 0})
        .select("principal", "tenant", "modified_at", "keytab_hosts")
    )


def _resolve_pointer_chains(pointers: DataFrame) -> tuple[DataFrame, int]:
    """Follow ``next`` from every ``name`` until each path has ``ended`` or entered a cycle.

    Returns the paths and the number of cyclic paths. Pointer jumping keeps the number of
    iterations logarithmic in the chain length. For a cyclic path, ``at`` is a node on its cycle.
    For nodes on a cycle, ``lowest`` is the minimum name in that cycle.
    """
    spark = pointers.sparkSession
    work_dir = get_job_dir(spark, "proxy_chains")
    paths = pointers.select(
        "name",
        F.col("next").alias("at"),
        F.lit(1).cast("long").alias("hops"),
        F.col("next").alias("lowest"),
        F.lit(False).alias("ended"),
    )
    # Finished paths join on their own name and ignore the match. This avoids skew when many
    # paths end at the same node.
    is_active = ~F.col("ended")
    join_key = F.when(is_active, F.col("at")).otherwise(F.col("name"))
    suffix = F.when(is_active, F.col("onward"))
    has_ended = suffix.isNull() | suffix["ended"]
    has_changed = F.when(has_ended, is_active).otherwise(
        suffix["lowest"] < F.col("lowest")
    )
    for iteration in itertools.count():
        previous_paths = paths
        suffixes = paths.select(
            F.col("name").alias("origin"), F.struct("*").alias("onward")
        )
        paths = paths.withColumn("changed", F.lit(False))
        for _ in range(GROWTH_PER_ITERATION - 1):
            paths = paths.join(suffixes, join_key == F.col("origin"), "left").select(
                "name",
                F.coalesce(suffix["at"], "at").alias("at"),
                (F.col("hops") + F.coalesce(suffix["hops"], F.lit(0))).alias("hops"),
                F.least("lowest", suffix["lowest"]).alias("lowest"),
                has_ended.alias("ended"),
                (F.col("changed") | has_changed).alias("changed"),
            )
        progress = Observation()
        paths.observe(
            progress,
            F.count_if(is_active).alias("going"),
            F.count_if("changed").alias("changed"),
        ).write.parquet(f"{work_dir}/walks-{iteration}")
        paths = spark.read.schema(paths.schema).parquet(f"{work_dir}/walks-{iteration}")

        if not progress.get["going"]:
            return paths, 0
        if not progress.get["changed"]:
            # The set of endpoints shrinks every iteration while any path has yet to reach its cycle.
            previous_endpoints = (
                previous_paths.filter(is_active).select("at").distinct()
            )
            if previous_endpoints.join(
                paths.select("at").distinct(), "at", "left_anti"
            ).isEmpty():
                return paths, progress.get["going"]


def effective_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve proxy chains to find the effective identity of each run.

    A chain ends at a name with no proxy target, or just before it would revisit a name, in which
    case it is flagged as ``looped``. Chains are resolved once per name, not once per run.
    """
    runs = spark.read.parquet(f"{data_dir}/job_runs.parquet")
    dump = spark.read.parquet(f"{data_dir}/principal_dump.parquet")

    pointers = dump.filter(
        (F.col("kdc") == PRIMARY_KDC) & F.col("proxy_for").isNotNull()
    ).select(F.col("principal").alias("name"), F.col("proxy_for").alias("next"))
    paths, cyclic_count = _resolve_pointer_chains(pointers)
    chains = paths.filter(F.col("ended")).select(
        "name", F.col("at").alias("last"), "hops", F.lit(False).alias("looped")
    )
    if cyclic_count:
        cyclic_paths = paths.filter(~F.col("ended")).join(pointers, "name")
        cycle_nodes = cyclic_paths.select(F.col("at").alias("name")).distinct()
        cycles = cyclic_paths.join(cycle_nodes, "name", "left_semi").checkpoint()
        # With the cycle edges removed, each remaining path ends at its cycle's entry node.
        entry_paths, _ = _resolve_pointer_chains(
            cyclic_paths.join(cycles.select("name"), "name", "left_anti")
        )
        cycle_entries = entry_paths.select("name", "at", "hops").unionByName(
            cycles.select("name", F.col("name").alias("at"), F.lit(0).alias("hops"))
        )
        # A chain that enters a cycle ends at the entry node's predecessor on that cycle.
        cycle_sizes = (
            cycles.groupBy("lowest")
            .agg(F.count("*").alias("ring_size"))
            .hint("rebalance")
        )
        predecessors = cycles.join(cycle_sizes, "lowest").select(
            F.col("next").alias("at"), F.col("name").alias("last"), "ring_size"
        )
        total_hops = F.col("hops") + F.col("ring_size") - 1
        cyclic_chains = cycle_entries.join(predecessors, "at").select(
            "name", "last", total_hops.alias("hops"), F.lit(True).alias("looped")
        )
        chains = chains.unionByName(cyclic_chains)

    return (
        runs.select("run_id", F.coalesce("proxy_user", "principal").alias("name"))
        .join(chains, "name", "left")
        .select(
            "run_id",
            F.col("name").alias("start_identity"),
            F.coalesce("last", "name").alias("effective_identity"),
            F.col("hops").cast("int"),
            "looped",
        )
        .fillna({"hops": 0, "looped": False})
    )


def proxy_user_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find principals that run jobs on behalf of disabled, unknown or cross-realm users.

    The KDC never sees the user a gateway impersonates, so disabling the account does not block
    these runs.
    """
    runs = spark.read.parquet(f"{data_dir}/job_runs.parquet")
    dump = spark.read.parquet(f"{data_dir}/principal_dump.parquet")

    gateway = F.col("principal")
    user = F.col("proxy_user")
    run_count = F.col("runs")
    accounts = dump.filter(F.col("kdc") == PRIMARY_KDC).select(
        F.col("principal").alias("proxy_user"), "disabled"
    )
    is_disabled = F.col("disabled")
    is_unknown = F.col("disabled").isNull()
    is_cross_realm = (
        gateway.contains("@")
        & user.contains("@")
        & (F.substring_index(gateway, "@", -1) != F.substring_index(user, "@", -1))
    )
    return (
        runs.filter(gateway.isNotNull() & user.isNotNull())
        .groupBy("principal", "proxy_user")
        .agg(F.count("*").alias("runs"), F.max("submitted_at").alias("last_at"))
        .join(accounts, "proxy_user", "left")
        .groupBy("principal")
        .agg(
            F.sum(run_count).alias("proxied_runs"),
            F.count("*").alias("users"),
            F.sum(F.when(is_disabled, run_count).otherwise(0)).alias(
                "runs_for_disabled"
            ),
            F.sum(F.when(is_unknown, run_count).otherwise(0)).alias("runs_for_unknown"),
            F.sum(F.when(is_cross_realm, run_count).otherwise(0)).alias(
                "runs_across_realms"
            ),
            F.max(F.when(is_disabled | is_unknown, F.col("last_at"))).alias(
                "last_suspect_at"
            ),
        )
    )


def get_enabled_trusts(dump: DataFrame) -> DataFrame:
    """Return the primary KDC's enabled cross-realm trusts as checkpointed edges of cost 1."""
    return (
        dump.filter((F.col("kdc") == PRIMARY_KDC) & ~F.col("disabled"))
        .filter(F.col("principal").startswith("krbtgt/"))
        .select(
            F.regexp_extract("principal", TRUST_PRINCIPAL_PATTERN, 2).alias("src"),
            F.regexp_extract("principal", TRUST_PRINCIPAL_PATTERN, 1).alias("dst"),
            F.lit(1).alias("cost"),
        )
        .filter(F.col("src") != F.col("dst"))
        .checkpoint()
    )


def trust_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all reachable realm pairs with the length and first hop of the shortest path.

    Trusts are directed, and a realm is reachable from itself only through a cycle.
    """
    ensure_checkpoint_dir(spark)
    dump = spark.read.parquet(f"{data_dir}/principal_dump.parquet")

    trusts = get_enabled_trusts(dump)
    first_hops = trusts.select(
        F.col("src").alias("from_realm"),
        F.col("dst").alias("node"),
        F.col("dst").alias("via"),
        "cost",
    )
    return shortest_paths(first_hops, trusts).select(
        "from_realm",
        F.col("node").alias("to_realm"),
        F.col("cost").cast("int").alias("hops"),
        F.col("via").alias("next_realm"),
    )


def cross_realm_diagnosis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Diagnose cross-realm failures by checking for a trust route between the realms.

    Routes are computed in both directions, but only for realm pairs with traffic, and only the
    trusts reachable from those realms are indexed.
    Writes ``missing_routes``: the pairs that have traffic but no route.
    """
    ensure_checkpoint_dir(spark)
    out_dir = get_job_dir(spark, "cross_realm_diagnosis", out_dir)
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")
    dump = spark.read.parquet(f"{data_dir}/principal_dump.parquet")

    pair_keys = ["client_realm", "service_realm"]
    traffic = (
        messages.filter(F.col("msg_type") == "TGS_REP")
        .filter(F.col("principal").contains("@") & F.col("service").contains("@"))
        .select(
            "message_id",
            F.substring_index("principal", "@", -1).alias("client_realm"),
            F.substring_index("service", "@", -1).alias("service_realm"),
            F.col("error_code").isNotNull().alias("failed"),
        )
        .filter(F.col("client_realm") != F.col("service_realm"))
        .distinct()
        .groupBy(*pair_keys)
        .agg(F.count("*").alias("replies"), F.count_if("failed").alias("failures"))
        .checkpoint()
    )
    trusts = get_enabled_trusts(dump)

    realms = traffic.select(
        F.explode(F.array(*pair_keys)).alias("node"), F.lit(0).alias("cost")
    )
    realms = realms.distinct()
    reachable_realms = (
        shortest_paths(realms, trusts)
        .select(F.col("node").alias("src"))
        .hint("rebalance")
    )
    reachable_trusts = trusts.join(reachable_realms, "src", "left_semi").checkpoint()

    # A route is a path to a pivot joined to a path from that pivot. Zero-cost self paths let
    # either realm be the pivot.
    self_paths = realms.select(
        "*",
        F.col("node").alias("pivot"),
        F.explode(F.lit([True, False])).alias("outward"),
    )
    pivot_paths = (
        build_distance_index(reachable_trusts).drop("rank").unionByName(self_paths)
    )
    client_paths = pivot_paths.select(
        F.col("node").alias("client_realm"),
        "pivot",
        F.col("outward").alias("back"),
        "cost",
    )
    service_paths = pivot_paths.select(
        F.col("node").alias("service_realm"),
        "pivot",
        (~F.col("outward")).alias("back"),
        F.col("cost").alias("rest"),
    )
    total_hops = (F.col("cost") + F.col("rest")).cast("int")
    routes = (
        traffic.join(client_paths, "client_realm")
        .join(service_paths, ["service_realm", "pivot", "back"])
        .groupBy(*pair_keys)
        .agg(
            F.min(F.when(~F.col("back"), total_hops)).alias("hops"),
            F.bool_or("back").alias("back"),
        )
    )
    diagnosis = (
        F.when(F.col("hops") == 1, "direct")
        .when(F.col("hops") > 1, "transitive")
        .when(F.col("back"), "wrong_direction")
        .otherwise("no_trust")
    )
    report = (
        traffic.join(routes, pair_keys, "left")
        .select(*pair_keys, "replies", "failures", "hops", diagnosis.alias("diagnosis"))
        .checkpoint()
    )
    missing_routes = report.filter(F.col("hops").isNull())
    missing_routes.write.mode("overwrite").parquet(f"{out_dir}/missing_routes")
    return report
