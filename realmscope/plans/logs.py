"""Log processing: ingestion, secret masking, and format-specific reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realmscope.functions.text import (
    EMAIL_PATTERN,
    EXCEPTION_PATTERN,
    STACK_FRAME_PATTERN,
    KDC_LOG_PATTERN,
    SECRET_PATTERN,
    SERVICE_LOG_PATTERN,
    ACCESS_LOG_PATTERN,
    iso_time,
    mask_secrets,
    web_time,
)
from realmscope.operators.timelines import asof_join, with_running
from realmscope.sources.schemas import RAW_LOGS_SCHEMA, validate_schema
from realmscope.sources.storage import ensure_checkpoint_dir, get_job_dir, list_dir

NEGOTIATION_WINDOW = timedelta(seconds=10)


def log_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    in_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Parse raw log lines into date-partitioned tables, quarantining malformed lines.

    Reads the Parquet, ORC, JSON or CSV files in ``in_dir``, by default the ``raw_logs`` table. A
    line is parsed if it matches a known log format and has a valid timestamp. Writes ``parsed``,
    partitioned by day and component, plus ``quarantine`` and ``unparsed`` (blank lines and stack
    trace continuations), which keep the raw text and are partitioned by arrival day. Lines already
    stored are skipped, so reloading the same or overlapping files is idempotent. Returns all lines
    in the three tables after the load.
    """
    in_dir = in_dir or f"{data_dir}/raw_logs.parquet"
    if file_format in ("parquet", "orc"):
        validate_schema(spark.read.load(in_dir, file_format), "raw_logs")
    logs = (
        spark.read.format(file_format)
        .schema(RAW_LOGS_SCHEMA)
        .options(mode="FAILFAST", header=True, enforceSchema=False)
        .load(in_dir)
    )
    if file_format == "json":
        # Missing JSON fields are read as null, so require each column at least once per file.
        present_columns = F.array_intersect(
            F.json_object_keys("value"), F.lit(logs.columns)
        )
        invalid_file = (
            spark.read.text(in_dir)
            .filter(F.trim("value") != "")
            .select(
                "_metadata.file_path", F.explode_outer(present_columns).alias("name")
            )
            .groupBy("file_path")
            .agg(
                F.array_except(F.lit(logs.columns), F.collect_set("name")).alias(
                    "missing"
                )
            )
            .filter(F.size("missing") > 0)
            .first()
        )
        if invalid_file:
            errors = "; ".join(f"{name} is missing" for name in invalid_file.missing)
            raise ValueError(f"{invalid_file.file_path}: {errors}")
    out_dir = get_job_dir(spark, "log_ingest", out_dir)

    text = F.col("line_text")
    raw_ts = F.col("stamp")
    status = F.col("status")
    is_service, is_kdc, is_web = (
        F.col("layout") == name for name in ("service", "kdc", "web")
    )
    classified = (
        logs.distinct()
        .withColumn(
            "layout",
            F.when(text.rlike(SERVICE_LOG_PATTERN), "service")
            .when(text.rlike(KDC_LOG_PATTERN), "kdc")
            .when(text.rlike(ACCESS_LOG_PATTERN), "web"),
        )
        .withColumn(
            "stamp",
            F.when(is_service, text.substr(1, 23))
            .when(is_kdc, text.substr(1, 19))
            .when(is_web, F.regexp_extract(text, ACCESS_LOG_PATTERN, 3)),
        )
        .withColumn(
            "logged_at", F.when(is_web, web_time(raw_ts)).otherwise(iso_time(raw_ts))
        )
        .withColumn("layout", F.when(F.col("logged_at").isNotNull(), F.col("layout")))
        .withColumn(
            "status",
            F.when(F.col("logged_at").isNotNull(), "parsed")
            .when(text.isNull() | ~text.rlike(r"[^ \t]"), "blank")
            .when(
                text.rlike(STACK_FRAME_PATTERN) | text.rlike(EXCEPTION_PATTERN),
                "continuation",
            )
            .otherwise("quarantined"),
        )
    )
    web_user = F.nullif(F.regexp_extract(text, ACCESS_LOG_PATTERN, 2), F.lit("-"))
    source_cols = [
        "line_id",
        "host_id",
        "component",
        "file_path",
        "line_no",
        "received_at",
    ]
    lines = classified.select(
        *source_cols,
        "status",
        "layout",
        "logged_at",
        F.coalesce("logged_at", "received_at").cast("date").alias("day"),
        F.when(is_service, F.regexp_extract(text, SERVICE_LOG_PATTERN, 2)).alias(
            "level"
        ),
        F.when(is_service, F.regexp_extract(text, SERVICE_LOG_PATTERN, 5)).alias(
            "message"
        ),
        F.when(is_kdc, F.regexp_extract(text, KDC_LOG_PATTERN, 3))
        .when(is_web, F.regexp_extract(text, ACCESS_LOG_PATTERN, 1))
        .alias("client_ip"),
        F.when(is_kdc, F.regexp_extract(text, KDC_LOG_PATTERN, 5))
        .when(is_web, web_user)
        .alias("principal"),
        F.when(is_kdc, F.regexp_extract(text, KDC_LOG_PATTERN, 4))
        .when(is_web, F.regexp_extract(text, ACCESS_LOG_PATTERN, 5))
        .alias("outcome"),
        F.when(status != "parsed", text).alias("line_text"),
    )
    # Partition the staging data by status so each table benefits from partition and column pruning.
    staging_path = f"{get_job_dir(spark, 'log_staging')}/lines"
    lines.write.partitionBy("status").parquet(staging_path)
    lines = spark.read.schema(lines.schema).parquet(staging_path)

    parsed_cols = [
        "layout",
        "logged_at",
        "level",
        "message",
        "client_ip",
        "principal",
        "outcome",
    ]
    table_specs = [
        ("parsed", ["parsed"], parsed_cols, ["day", "component"]),
        ("quarantine", ["quarantined"], ["line_text"], ["day"]),
        ("unparsed", ["blank", "continuation"], ["line_text"], ["day"]),
    ]
    all_lines = lines.limit(0)
    for table, statuses, columns, partition_cols in table_specs:
        path = f"{out_dir}/{table}"
        new_lines = lines.filter(status.isin(statuses)).select(
            *source_cols, "day", "status", *columns
        )
        if existing_partitions := list_dir(spark, path):
            # Read IDs only from the affected partitions, so load cost does not grow with history.
            days = new_lines.agg(F.collect_set(F.col("day").cast("string"))).first()[0]
            day_paths = [
                f"{path}/day={day}"
                for day in days
                if f"day={day}" in existing_partitions
            ]
            existing_ids = spark.read.schema("line_id bigint").parquet(
                *day_paths, recursiveFileLookup=True
            )
            new_lines = new_lines.join(existing_ids, "line_id", "left_anti")
        new_lines.hint("rebalance", *partition_cols).write.mode("append").partitionBy(
            *partition_cols
        ).parquet(path)
        stored_lines = spark.read.schema(new_lines.schema).parquet(path)
        all_lines = all_lines.unionByName(stored_lines, allowMissingColumns=True)
    return all_lines.select("line_id", "status", *parsed_cols)


def log_secret_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the log lines that contain credentials or email addresses, with both masked.

    Writes ``masked_logs``, a masked copy of all lines that is safe to attach to a support case.
    """
    out_dir = get_job_dir(spark, "log_secret_scan", out_dir)
    logs = spark.read.parquet(f"{data_dir}/raw_logs.parquet")

    text = F.col("line_text")
    secret_count = F.regexp_count(text, F.lit(SECRET_PATTERN))
    # An email address inside a credential is masked as part of it and is not counted.
    email_count = F.regexp_count(
        F.regexp_replace(text, SECRET_PATTERN, "[SECRET]"), F.lit(EMAIL_PATTERN)
    )
    # Masking leaves nearly all lines unchanged, so skip the regex counts for those.
    is_masked = F.col("masked_text") != text
    masked_logs = (
        logs.distinct()
        .withColumn("masked_text", mask_secrets(text))
        .withColumn(
            "secrets", F.when(is_masked, secret_count).otherwise(0).cast("long")
        )
        .withColumn("emails", F.when(is_masked, email_count).otherwise(0).cast("long"))
        .drop("line_text")
    )
    masked_logs.write.mode("overwrite").parquet(f"{out_dir}/masked_logs")

    return (
        spark.read.parquet(f"{out_dir}/masked_logs")
        .filter((F.col("secrets") > 0) | (F.col("emails") > 0))
        .select("line_id", "host_id", "file_path", "secrets", "emails", "masked_text")
    )


def stack_trace_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble multi-line log records and find the root exception of each stack trace.

    A record spans from one service log line up to the next in the same file. Lines are classified
    and their text dropped before the shuffle, and large files are processed in chunks.
    """
    logs = spark.read.parquet(f"{data_dir}/raw_logs.parquet")

    text = F.col("line_text")
    lines = logs.select(
        "host_id",
        "file_path",
        "line_no",
        "line_id",
        F.regexp_extract(text, SERVICE_LOG_PATTERN, 2).alias("level"),
        text.rlike(STACK_FRAME_PATTERN).alias("is_frame"),
        F.regexp_extract(text, EXCEPTION_PATTERN, 1).alias("exception"),
    ).distinct()

    header = F.when(F.col("level") != "", F.struct("line_no", "line_id", "level"))
    lines_with_header = with_running(
        lines,
        keys=["host_id", "file_path"],
        order=["line_no", "line_id"],
        aggregates={"opener": (F.max, header)},
    )
    # Most records are a single line, so filter out the header lines before the next shuffle.
    exception_line = F.when(
        F.col("exception") != "", F.struct("line_no", "line_id", "exception")
    )
    return (
        lines_with_header.filter(F.col("opener.line_id") != F.col("line_id"))
        .groupBy(
            F.col("opener.line_id").alias("line_id"),
            F.col("opener.level").alias("level"),
        )
        .agg(
            (F.count("*") + 1).alias("line_count"),
            F.count_if("is_frame").alias("frames"),
            F.min(exception_line)["exception"].alias("top_exception"),
            F.max(exception_line)["exception"].alias("root_exception"),
        )
        .filter((F.col("frames") > 0) | F.col("top_exception").isNotNull())
    )


def kdc_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the KDC log by day and client IP, including the most frequent rejection reason."""
    logs = spark.read.parquet(f"{data_dir}/raw_logs.parquet")

    text = F.col("line_text")
    requests = (
        logs.filter(text.rlike(KDC_LOG_PATTERN))
        .select(
            "line_id",
            iso_time(text.substr(1, 19)).cast("date").alias("day"),
            F.regexp_extract(text, KDC_LOG_PATTERN, 2).alias("request"),
            F.regexp_extract(text, KDC_LOG_PATTERN, 3).alias("client_ip"),
            F.regexp_extract(text, KDC_LOG_PATTERN, 4).alias("outcome"),
            F.regexp_extract(text, KDC_LOG_PATTERN, 5).alias("client"),
        )
        .filter(F.col("day").isNotNull())
        .distinct()
    )
    # Grouping sets count by client and by outcome in one pass; the column not grouped on is null.
    group_keys = ["day", "client_ip"]
    counts = requests.groupingSets(
        [[*group_keys, "client"], [*group_keys, "outcome"]],
        *group_keys,
        "client",
        "outcome",
    ).agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("request") == "AS_REQ").alias("logins"),
    )

    line_count = F.col("lines")
    outcome = F.col("outcome")
    rejection_sort_key = F.when(outcome != "ISSUE", F.struct(-line_count, outcome))
    return counts.groupBy(*group_keys).agg(
        F.sum(F.when(outcome.isNotNull(), line_count)).alias("requests"),
        F.sum(F.when(outcome.isNotNull(), F.col("logins"))).alias("logins"),
        F.sum(F.when(outcome != "ISSUE", line_count).otherwise(0)).alias("refused"),
        F.count("client").alias("clients"),
        F.min(rejection_sort_key)["outcome"].alias("top_refusal"),
    )


def web_401_report(
    spark: SparkSession, data_dir: str, within: timedelta = NEGOTIATION_WINDOW
) -> DataFrame:
    """Count total and unresolved HTTP 401 challenges per host and client IP.

    SPNEGO negotiation always begins with a 401, so a challenge is unresolved only if the same
    client gets no successful response for the same page in the following ``within`` interval.
    """
    ensure_checkpoint_dir(spark)
    logs = spark.read.parquet(f"{data_dir}/raw_logs.parquet")

    text = F.col("line_text")
    join_keys = ["host_id", "client_ip", "page"]
    requests_per_second = (
        logs.filter(text.rlike(ACCESS_LOG_PATTERN))
        .select(
            "line_id",
            "host_id",
            F.regexp_extract(text, ACCESS_LOG_PATTERN, 1).alias("client_ip"),
            F.regexp_extract(text, ACCESS_LOG_PATTERN, 3).alias("stamp"),
            F.regexp_extract(text, ACCESS_LOG_PATTERN, 4).alias("page"),
            F.regexp_extract(text, ACCESS_LOG_PATTERN, 5)
            .try_cast("int")
            .alias("status"),
        )
        .distinct()
        .groupBy(*join_keys, web_time(F.col("stamp")).alias("at"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("status") == 401).alias("challenges"),
            F.bool_or(F.col("status") < 400).alias("served"),
        )
        .checkpoint()
        .filter(F.col("at").isNotNull())
    )
    successes = requests_per_second.filter(F.col("served")).select(
        *join_keys, F.col("at").alias("served_at")
    )

    is_unresolved = (F.col("challenges") > 0) & F.col("served_at").isNull()
    return (
        asof_join(
            requests_per_second,
            successes,
            join_keys,
            "at",
            "served_at",
            forward=True,
            within=within,
        )
        .groupBy("host_id", "client_ip")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("challenges").alias("challenges"),
            F.sum(F.when(is_unresolved, F.col("challenges")).otherwise(0)).alias(
                "unresolved"
            ),
            F.max(F.when(is_unresolved, F.col("at"))).alias("last_unresolved_at"),
        )
        .filter(F.col("challenges") > 0)
    )
