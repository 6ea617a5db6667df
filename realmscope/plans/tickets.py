"""Validity, flag, policy and cipher reports for login tickets and delegation tokens."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realmscope.constants import (
    SECONDS_DECIMAL_TYPE,
    KEY_COMMANDS,
    PRIMARY_KDC,
    RENEWABLE_LIFETIME,
)
from realmscope.functions.text import SERVICE_LOG_PATTERN, iso_time
from realmscope.operators.timelines import asof_join, merge_spans, with_running
from realmscope.sources.storage import ensure_checkpoint_dir

# Forwardable, renewable, initial, pre-authenticated.
TICKET_FLAGS = ["F", "R", "I", "A"]

# Cipher generations from weakest to strongest.
CIPHER_GENERATIONS = ["DES", "3DES", "RC4", "AES"]
OBSOLETE_CIPHER_GENERATIONS = ["DES", "3DES", "RC4"]

# Matches a delegation token log message. Capture groups: 1 id, 2 action, 3 owner.
TOKEN_EVENT_PATTERN = (
    r"\Adelegation id=(\S+) action=(issue|renew|use|cancel) owner=(\S+)\z"
)

NUM_SALT_BUCKETS = 32


def ticket_validity_at_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the login ticket was still valid at the time of each service ticket request.

    Each request is matched to the principal's latest preceding login on that host. A login replaces
    the ticket cache, so older tickets are ignored even if they expire later.
    """
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")

    client_keys = ["principal", "host_id"]
    service_requests = (
        messages.filter(F.col("msg_type") == "TGS_REQ")
        .select(*client_keys, "message_id", "ts")
        .distinct()
    )
    grants = (
        messages.filter((F.col("msg_type") == "AS_REP") & F.col("error_code").isNull())
        .filter(F.col("ticket.expires_at").isNotNull())
        .select(
            *client_keys,
            F.col("ts").alias("granted_at"),
            F.col("message_id").alias("grant_id"),
            "ticket.expires_at",
        )
        .distinct()
    )
    age_seconds = (F.col("ts") - F.col("granted_at")).cast(SECONDS_DECIMAL_TYPE)
    status = (
        F.when(F.col("grant_id").isNull(), "never")
        .when(F.col("ts") < F.col("expires_at"), "valid")
        .otherwise("expired")
    )
    return asof_join(service_requests, grants, client_keys, "ts", "granted_at").select(
        "message_id",
        "grant_id",
        "expires_at",
        (age_seconds * 1_000_000).cast("long").alias("age_us"),
        status.alias("status"),
    )


def ticket_cover_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each principal's overlapping login tickets, from any host, into continuous spans."""
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")

    tickets = (
        messages.filter((F.col("msg_type") == "AS_REP") & F.col("error_code").isNull())
        .filter(F.col("principal").isNotNull())
        .select(
            "message_id",
            "principal",
            F.col("ts").alias("start"),
            F.col("ticket.expires_at").alias("end"),
        )
        .distinct()
    )
    return merge_spans(tickets, ["principal"]).withColumnsRenamed(
        {"start": "span_start", "end": "span_end", "merged": "tickets"}
    )


def ticket_flag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate login ticket counts and lifetimes by realm and flag combination."""
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")

    principal, ts = F.col("principal"), F.col("ts")
    flags = [
        F.when(F.array_contains("ticket.flags", flag), flag) for flag in TICKET_FLAGS
    ]
    tickets = (
        messages.filter((F.col("msg_type") == "AS_REP") & F.col("error_code").isNull())
        .filter(F.col("ticket.expires_at") > ts)
        .select(
            "message_id",
            F.when(
                principal.contains("@"), F.substring_index(principal, "@", -1)
            ).alias("realm"),
            F.concat_ws("", *flags).alias("flags"),
            (F.col("ticket.expires_at") - ts)
            .cast(SECONDS_DECIMAL_TYPE)
            .cast("double")
            .alias("life_s"),
            (F.col("ticket.renew_till") - ts)
            .cast(SECONDS_DECIMAL_TYPE)
            .cast("double")
            .alias("renew_s"),
        )
        .distinct()
    )
    return tickets.groupBy("realm", "flags").agg(
        F.count("*").alias("tickets"),
        (F.avg("life_s") / 3600).alias("mean_life_hours"),
        (F.max("life_s") / 3600).alias("max_life_hours"),
        (F.max("renew_s") / 3600).alias("max_renew_hours"),
    )


def ticket_policy_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count login tickets issued against policy, by principal, server and violation type.

    The types are ``born_expired`` (already expired when issued), ``unregistered`` (the principal did
    not exist at the time), ``disabled`` (the principal is disabled on the primary KDC) and
    ``too_long`` (the lifetime exceeds the principal's limit). The last two apply only to tickets
    issued since the principal's entry was last modified. The admin log can have missing rows, so a
    principal counts as absent only if the commands before and after the ticket both indicate it.
    If there is no later command, the current principal dump is checked instead.
    """
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")
    principal_dump = spark.read.parquet(f"{data_dir}/principal_dump.parquet")
    admin_log = spark.read.parquet(f"{data_dir}/kadmin_log.parquet")

    ts = F.col("ts")
    tickets = (
        messages.filter((F.col("msg_type") == "AS_REP") & F.col("error_code").isNull())
        .filter(F.col("principal").isNotNull())
        .withColumn("life", F.col("ticket.expires_at") - ts)
        .select("message_id", "principal", "server", "ts", "life")
        .distinct()
    )
    key_changes = admin_log.filter(
        F.col("succeeded") & F.col("command").isin(KEY_COMMANDS)
    )
    for direction, forward in (("before", False), ("after", True)):
        command = F.struct("change_id", "command").alias(direction)
        commands = key_changes.select("principal", ts.alias("changed_at"), command)
        tickets = asof_join(
            tickets, commands, ["principal"], "ts", "changed_at", forward
        )
        tickets = tickets.drop("changed_at")
    absent_before = F.coalesce(F.col("before.command") == "delprinc", F.lit(True))
    absent_after = F.coalesce(
        F.col("after.command") == "addprinc", F.col("kdc").isNull()
    )

    issued_since_modified = ts >= F.col("modified_at")
    max_lifetime = F.lit(timedelta(hours=1)) * F.col("max_life_hours")
    violation = (
        F.when(F.col("life") <= timedelta(), "born_expired")
        .when(absent_before & absent_after, "unregistered")
        .when(issued_since_modified & F.col("disabled"), "disabled")
        .when(issued_since_modified & (F.col("life") > max_lifetime), "too_long")
    )
    # Rebalance the few violations so that the aggregation does not depend on the join's
    # partitioning, which lets AQE split a skewed join key.
    return (
        tickets.join(
            principal_dump.filter(F.col("kdc") == PRIMARY_KDC), "principal", "left"
        )
        .select("principal", "server", "ts", violation.alias("violation"))
        .filter(F.col("violation").isNotNull())
        .hint("rebalance")
        .groupBy("principal", "server", "violation")
        .agg(
            F.count("*").alias("tickets"),
            F.min(ts).alias("first_at"),
            F.max(ts).alias("last_at"),
        )
    )


def redundant_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients that add KDC load by logging in again instead of using their ticket cache.

    A login is redundant when the principal's previous ticket on that host is less than halfway
    through its lifetime. The usual cause is a script that runs ``kinit`` for every task.
    """
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")

    client_keys = ["principal", "host_id"]
    logins = (
        messages.filter((F.col("msg_type") == "AS_REP") & F.col("error_code").isNull())
        .dropna(subset=client_keys)
        .select(*client_keys, "ts", "message_id", "ticket.expires_at")
        .distinct()
    )
    previous_login_agg = {
        "previous": (F.max, F.struct("ts", "message_id", "expires_at"))
    }
    is_redundant = F.col("ts") - F.col("previous.ts") < F.col(
        "previous.expires_at"
    ) - F.col("ts")
    return (
        with_running(
            logins,
            client_keys,
            ["ts", "message_id"],
            previous_login_agg,
            exclusive=True,
        )
        .groupBy(*client_keys)
        .agg(F.count("*").alias("logins"), F.count_if(is_redundant).alias("redundant"))
        .filter(F.col("redundant") > 0)
        .withColumn("redundant_share", F.col("redundant") / F.col("logins"))
    )


def delegation_token_ledger(
    spark: SparkSession, data_dir: str, lifetime: timedelta = RENEWABLE_LIFETIME
) -> DataFrame:
    """Reconstruct each delegation token's lifecycle from the logs and count uses after expiry.

    A delegation token lets a job's tasks access services without contacting the KDC. It expires on
    cancellation or ``lifetime`` after issue, whichever is earlier, regardless of renewals.
    """
    ensure_checkpoint_dir(spark)
    logs = spark.read.parquet(f"{data_dir}/raw_logs.parquet")

    line_text = F.col("line_text")
    event_time = F.col("at")
    action = F.col("action")
    events = (
        logs.filter(line_text.contains("delegation id="))
        .withColumn("message", F.regexp_extract(line_text, SERVICE_LOG_PATTERN, 5))
        .filter(F.col("message").rlike(TOKEN_EVENT_PATTERN))
        .select(
            "line_id",
            iso_time(line_text.substr(1, 23)).alias("at"),
            F.regexp_extract("message", TOKEN_EVENT_PATTERN, 1).alias("token_id"),
            F.regexp_extract("message", TOKEN_EVENT_PATTERN, 2).alias("action"),
            F.regexp_extract("message", TOKEN_EVENT_PATTERN, 3).alias("owner"),
        )
        .filter(event_time.isNotNull())
        .distinct()
        .checkpoint()
    )
    issued_at = F.min(F.when(action == "issue", event_time))
    cancelled_at = F.min(F.when(action == "cancel", event_time))
    token_summary = events.groupBy("token_id").agg(
        F.min_by("owner", F.struct("at", "line_id")).alias("owner"),
        issued_at.alias("issued_at"),
        cancelled_at.alias("cancelled_at"),
        F.least(cancelled_at, issued_at + lifetime).alias("ends_at"),
        F.count_if(action == "renew").alias("renewals"),
        F.count_if(action == "use").alias("uses"),
        F.max(F.when(action == "use", event_time)).alias("last_used_at"),
    )

    # Few tokens are used after expiry, but one may account for most uses, so salt the join key.
    salted_expired_tokens = token_summary.filter(
        F.col("last_used_at") >= F.col("ends_at")
    ).select(
        "token_id",
        "ends_at",
        F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1))).alias("salt"),
    )
    expired_use_counts = (
        events.filter(action == "use")
        .withColumn("salt", F.pmod(F.hash("line_id"), F.lit(NUM_SALT_BUCKETS)))
        .join(salted_expired_tokens, ["token_id", "salt"])
        .groupBy("token_id")
        .agg(F.count_if(event_time >= F.col("ends_at")).alias("uses_after_end"))
    )
    return (
        token_summary.drop("last_used_at")
        .join(expired_use_counts, "token_id", "left")
        .fillna({"uses_after_end": 0})
    )


def _get_cipher_strength(enctype: Column) -> Column:
    """Return an encryption type's index in ``CIPHER_GENERATIONS``, or null if it is unrecognized."""
    name = F.lower(enctype)
    return (
        F.when(name.startswith("des-"), CIPHER_GENERATIONS.index("DES"))
        .when(name.startswith("des3"), CIPHER_GENERATIONS.index("3DES"))
        .when(
            name.startswith("rc4") | name.startswith("arcfour"),
            CIPHER_GENERATIONS.index("RC4"),
        )
        .when(name.startswith("aes"), CIPHER_GENERATIONS.index("AES"))
    )


def cipher_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each realm's enabled principals by cipher generation.

    ``strongest_for`` counts principals that support no stronger generation and so depend on this one.
    """
    principal_dump = spark.read.parquet(f"{data_dir}/principal_dump.parquet")

    principal = F.col("principal")
    strengths = F.array_distinct(
        F.array_compact(F.transform("enctypes", _get_cipher_strength))
    )
    return (
        principal_dump.filter((F.col("kdc") == PRIMARY_KDC) & ~F.col("disabled"))
        .select(
            F.when(
                principal.contains("@"), F.substring_index(principal, "@", -1)
            ).alias("realm"),
            strengths.alias("strengths"),
        )
        .withColumn("strength", F.explode_outer("strengths"))
        .withColumn(
            "generation",
            F.coalesce(F.get(F.lit(CIPHER_GENERATIONS), "strength"), F.lit("NONE")),
        )
        .groupBy("realm", "generation")
        .agg(
            F.count("*").alias("principals"),
            F.count_if(F.equal_null("strength", F.array_max("strengths"))).alias(
                "strongest_for"
            ),
        )
        .withColumn("obsolete", F.col("generation").isin(OBSOLETE_CIPHER_GENERATIONS))
    )


def cipher_downgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect logins that used a weaker cipher than the same principal's previous login."""
    messages = spark.read.parquet(f"{data_dir}/auth_messages.parquet")

    logins = (
        messages.filter((F.col("msg_type") == "AS_REP") & F.col("error_code").isNull())
        .withColumn("strength", _get_cipher_strength(F.col("enctype")))
        .dropna(subset=["principal", "strength"])
        .select("message_id", "principal", "host_id", "ts", "strength")
        .distinct()
    )
    previous_login_agg = {"previous": (F.max, F.struct("ts", "message_id", "strength"))}
    return (
        with_running(
            logins,
            ["principal"],
            ["ts", "message_id"],
            previous_login_agg,
            exclusive=True,
        )
        .filter(F.col("strength") < F.col("previous.strength"))
        .select(
            "message_id",
            "principal",
            "host_id",
            "ts",
            F.col("previous.message_id").alias("previous_id"),
            F.get(F.lit(CIPHER_GENERATIONS), "previous.strength").alias(
                "from_generation"
            ),
            F.get(F.lit(CIPHER_GENERATIONS), "strength").alias("to_generation"),
        )
    )
