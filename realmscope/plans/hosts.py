"""Host inventory reports: compliance checks, data quality audits and onboarding plans.

A key is deployed if it appears in its host's latest scan.

When the lookup side of a join is aggregated on the join key, it has a ``rebalance`` hint. This
makes the join shuffle both sides, which adaptive query execution (AQE) needs to split a skewed key.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realmscope.constants import MAX_CLOCK_SKEW, PRIMARY_KDC, PRIVATE_FILE_MODES
from realmscope.plans.keytabs import get_latest_scans
from realmscope.sources.schemas import validate_schema
from realmscope.sources.storage import get_job_dir

FQDN_PATTERN = r"\A[a-z0-9-]++(?:\.[a-z0-9-]++)++\z"

# Earlier Java 8 updates need JCE policy files to use strong ciphers.
FIRST_UNRESTRICTED_JAVA8_UPDATE = 152


def build_compliance_rules() -> dict[str, Column]:
    """Return the Kerberos client requirements as named predicates on ``host_facts``.

    Clock skew must be within the KDC's limit, the hostname must be fully qualified with matching
    forward and reverse DNS, client reverse lookups must be disabled, and Java must support AES-256.
    A predicate may evaluate to null when its inputs are null.
    """
    limit_ms = MAX_CLOCK_SKEW // timedelta(milliseconds=1)
    hostname = F.regexp_replace(F.lower(F.trim("hostname")), r"\.\z", "")
    reverse_name = F.regexp_replace(F.lower(F.trim("reverse_name")), r"\.\z", "")
    java8_update = F.regexp_extract("java_version", r"\A1\.8\.0_([0-9]+)", 1).try_cast(
        "double"
    )
    is_unrestricted = java8_update.isNull() | (
        java8_update >= FIRST_UNRESTRICTED_JAVA8_UPDATE
    )
    return {
        "clock": F.col("clock_offset_ms").between(-limit_ms, limit_ms),
        "fqdn": F.col("ip").isNotNull()
        & hostname.contains(".")
        & (hostname == reverse_name),
        "rdns": ~F.col("rdns"),
        "jce": F.col("java_version").isNotNull()
        & (is_unrestricted | F.col("jce_policy")),
    }


def host_diagnosis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check each host's clock, FQDN, reverse DNS, keytab mode, key versions and cipher policy.

    Checks follow an operator's troubleshooting order, since clock skew explains most obscure
    errors. A null result counts as a failure. Raises an error if an input column is missing or has
    the wrong type. Writes ``hosts`` and ``failing_hosts_per_check``.
    """
    hosts = spark.read.parquet(f"{data_dir}/host_facts.parquet")
    scans = spark.read.parquet(f"{data_dir}/keytab_scans.parquet")
    principals = spark.read.parquet(f"{data_dir}/principal_dump.parquet")
    validate_schema(hosts, "host_facts")
    validate_schema(scans, "keytab_scans")
    validate_schema(principals, "principal_dump")
    out_dir = get_job_dir(spark, "host_diagnosis", out_dir)

    is_private = F.col("file_mode").isNotNull() & F.col("file_mode").isin(
        PRIVATE_FILE_MODES
    )
    keytab_status = (
        get_latest_scans(scans, "file_mode", "principal", "kvno")
        .join(
            principals.filter(F.col("kdc") == PRIMARY_KDC),
            ["principal", "kvno"],
            "left",
        )
        .groupBy("host_id", "principal")
        .agg(
            F.bool_and(is_private).alias("private"),
            F.bool_or(F.col("kdc").isNotNull()).alias("current"),
        )
        .groupBy("host_id")
        .agg(
            F.bool_and("private").alias("private"),
            F.bool_and("current").alias("current"),
        )
    )
    rules = build_compliance_rules()
    checks = {
        "clock": rules["clock"],
        "fqdn": rules["fqdn"],
        "rdns": rules["rdns"],
        "mode": F.col("private"),
        "kvno": F.col("current"),
        "jce": rules["jce"],
    }
    ok_cols = [
        F.coalesce(rule, F.lit(False)).alias(f"{name}_ok")
        for name, rule in checks.items()
    ]
    failed_checks = [F.when(~F.col(f"{name}_ok"), name) for name in checks]
    report = (
        hosts.join(keytab_status, "host_id", "left")
        .select("host_id", *ok_cols)
        .withColumn("first_failed", F.coalesce(*failed_checks, F.lit("pass")))
    )
    report.write.mode("overwrite").parquet(f"{out_dir}/hosts")

    report = spark.read.parquet(f"{out_dir}/hosts")
    failure_counts = report.agg(
        *(F.count_if(~F.col(f"{name}_ok")).alias(name) for name in checks)
    )
    failures_per_check = failure_counts.unpivot(
        [], list(checks), "check", "failing_hosts"
    )
    failures_per_check.write.mode("overwrite").parquet(
        f"{out_dir}/failing_hosts_per_check"
    )
    return report


def inventory_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality rules over the host inventory and the keytab scans.

    Values are validated without normalization, and a rule skips rows where it evaluates to null.
    """
    hosts = spark.read.parquet(f"{data_dir}/host_facts.parquet")
    scans = spark.read.parquet(f"{data_dir}/keytab_scans.parquet")

    ip_counts = (
        hosts.groupBy("ip").agg(F.count("*").alias("hosts_at_ip")).hint("rebalance")
    )
    host_rows = hosts.join(ip_counts, "ip", "left").withColumn("rows", F.lit(1))
    host_rules = {
        "hostname_present": F.col("hostname").isNotNull(),
        "hostname_format": F.col("hostname").rlike(FQDN_PATTERN),
        "ip_unique": F.col("hosts_at_ip") == 1,
        "clock_in_range": build_compliance_rules()["clock"],
        "rdns_off": ~F.col("rdns"),
    }
    scan_rows = (
        scans.groupBy(
            "host_id",
            "file_mode",
            F.col("principal").isNotNull().alias("has_principal"),
        )
        .agg(F.count("*").alias("rows"))
        .join(hosts.select("host_id", F.lit(True).alias("listed")), "host_id", "left")
    )
    scan_rules = {
        "principal_present": F.col("has_principal"),
        "mode_allowed": F.col("file_mode").isin(PRIVATE_FILE_MODES),
        "host_known": F.col("listed").isNotNull(),
    }

    reports, row_count = [], F.col("rows")
    for df, rules in ((host_rows, host_rules), (scan_rows, scan_rules)):
        rule_results = [
            F.struct(
                F.lit(rule_name).alias("rule"),
                F.coalesce(
                    F.sum(F.when(passed.isNotNull(), row_count)), F.lit(0)
                ).alias("checked"),
                F.coalesce(F.sum(F.when(~passed, row_count)), F.lit(0)).alias("failed"),
                F.min(F.when(~passed, F.col("host_id"))).alias("example_host_id"),
            )
            for rule_name, passed in rules.items()
        ]
        reports.append(
            df.agg(F.array(*rule_results).alias("outcomes")).select(
                F.inline("outcomes")
            )
        )
    return reports[0].unionByName(reports[1])


def dns_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that hostnames and IP addresses map one-to-one in forward and reverse DNS.

    Clients build service principals from these lookups, so any finding can break a login.
    """
    hosts = spark.read.parquet(f"{data_dir}/host_facts.parquet")
    for column in ("hostname", "reverse_name"):
        normalized = F.regexp_replace(F.lower(F.trim(column)), r"\.\z", "")
        hosts = hosts.withColumn(column, F.nullif(normalized, F.lit("")))

    hostname = F.col("hostname")
    ip = F.col("ip")
    reverse_name = F.col("reverse_name")
    shared_hostnames = (
        hosts.groupBy("hostname")
        .agg((F.min(ip) != F.max(ip)).alias("many_ips"))
        .filter(F.col("many_ips"))
        .hint("rebalance")
    )
    shared_ips = (
        hosts.groupBy("ip")
        .agg((F.min(hostname) != F.max(hostname)).alias("many_names"))
        .filter(F.col("many_names"))
        .hint("rebalance")
    )
    findings = F.array(
        F.when(hostname.isNull(), "no_name"),
        F.when(hostname.isNotNull() & ip.isNull(), "no_forward"),
        F.when(ip.isNotNull() & reverse_name.isNull(), "no_reverse"),
        F.when(hostname != reverse_name, "reverse_differs"),
        F.when(F.col("many_ips"), "name_many_ips"),
        F.when(F.col("many_names"), "ip_many_names"),
    )
    return (
        hosts.join(shared_hostnames, "hostname", "left")
        .join(shared_ips, "ip", "left")
        .select(
            "host_id",
            F.explode(F.array_compact(findings)).alias("finding"),
            "hostname",
            "ip",
        )
    )


def node_onboarding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Determine which service principals to create and which keytabs to distribute.

    Returns the next ``action`` for each host and planned role. Writes ``plan``,
    ``principals_to_create``, ``distribution_list`` and ``blocked_hosts`` (with the reason).
    """
    out_dir = get_job_dir(spark, "node_onboarding", out_dir)
    hosts = spark.read.parquet(f"{data_dir}/host_facts.parquet")
    principals = spark.read.parquet(f"{data_dir}/principal_dump.parquet")
    scans = spark.read.parquet(f"{data_dir}/keytab_scans.parquet")

    hostname = F.regexp_replace(F.lower(F.trim("hostname")), r"\.\z", "")
    blocked_reason = (
        F.when(hostname.isNull(), "no_hostname")
        .when(~hostname.contains("."), "short_hostname")
        .when(F.col("realm").isNull(), "no_realm")
    )
    principal = F.concat("service_role", F.lit("/"), hostname, F.lit("@"), "realm")
    host_roles = (
        hosts.withColumn("service_role", F.explode(F.array_distinct("service_roles")))
        .filter(F.col("service_role").isNotNull())
        .withColumn("reason", blocked_reason)
        .withColumn("principal", F.when(F.col("reason").isNull(), principal))
    )
    deployed_keys = get_latest_scans(scans, "principal", "kvno")
    next_action = (
        F.when(F.col("reason").isNotNull(), "blocked")
        .when(F.col("kvno").isNull(), "create")
        .when(F.col("disabled"), "enable")
        .when(F.col("scanned_at").isNull(), "distribute")
        .otherwise("ready")
    )
    plan = (
        host_roles.join(
            principals.filter(F.col("kdc") == PRIMARY_KDC), "principal", "left"
        )
        .join(deployed_keys, ["host_id", "principal", "kvno"], "left")
        .select(
            "host_id",
            "service_role",
            "principal",
            next_action.alias("action"),
            "reason",
        )
    )
    plan.write.mode("overwrite").parquet(f"{out_dir}/plan")

    plan = spark.read.parquet(f"{out_dir}/plan")
    action = F.col("action")
    to_create = plan.filter(action == "create").select("principal").distinct()
    to_create.write.mode("overwrite").parquet(f"{out_dir}/principals_to_create")
    to_distribute = (
        plan.filter(action.isin("create", "distribute"))
        .select(
            "host_id", "service_role", "principal", (action == "create").alias("is_new")
        )
        .sortWithinPartitions("host_id")
    )
    to_distribute.write.mode("overwrite").parquet(f"{out_dir}/distribution_list")
    blocked_hosts = (
        plan.filter(action == "blocked").select("host_id", "reason").distinct()
    )
    blocked_hosts.write.mode("overwrite").parquet(f"{out_dir}/blocked_hosts")
    return plan.drop("reason")


def cipher_retirement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the remediation each host needs before DES, 3DES and RC4 can be disabled.

    Returns the current deployed keys that would stop working, with the first applicable remedy:
    ``rekey`` if the KDC has no AES key, ``export`` if the host's keytabs lack it, or
    ``install_policy`` if the host's Java is known not to support it.
    """
    scans = spark.read.parquet(f"{data_dir}/keytab_scans.parquet")
    principals = spark.read.parquet(f"{data_dir}/principal_dump.parquet")
    hosts = spark.read.parquet(f"{data_dir}/host_facts.parquet")

    has_aes = F.exists("enctypes", lambda enctype: F.lower(enctype).startswith("aes"))
    enabled_principals = principals.filter(
        (F.col("kdc") == PRIMARY_KDC) & ~F.col("disabled")
    ).select("principal", "kvno", F.coalesce(has_aes, F.lit(False)).alias("aes_at_kdc"))
    deployed_keys = (
        get_latest_scans(scans, "principal", "kvno", "enctype")
        .join(enabled_principals, ["principal", "kvno"])
        .groupBy("host_id", "principal", "aes_at_kdc")
        .agg(F.count_if(F.lower("enctype").startswith("aes")).alias("aes_keys"))
    )
    java_supports_aes256 = F.coalesce(build_compliance_rules()["jce"], F.lit(False))
    remedy = (
        F.when(~F.col("aes_at_kdc"), "rekey")
        .when(F.col("aes_keys") == 0, "export")
        .when(
            F.col("java_version").isNotNull() & ~java_supports_aes256, "install_policy"
        )
    )
    return (
        deployed_keys.join(hosts, "host_id", "left")
        .select("host_id", "principal", remedy.alias("remedy"))
        .filter(F.col("remedy").isNotNull())
    )
