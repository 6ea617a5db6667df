"""Input table schemas. All timestamps are UTC, stored without a time zone.

Collectors deliver some rows twice, so rows with the same ID are exact duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Authentication log: one row per protocol message.
AUTH_MESSAGES_SCHEMA = """
    message_id bigint, ts timestamp_ntz, received_at timestamp_ntz, flow_id bigint,
    msg_type string, server string, principal string, service string, host_id bigint,
    client_ts timestamp_ntz, kvno int, enctype string, error_code string,
    ticket struct<expires_at: timestamp_ntz, renew_till: timestamp_ntz, flags: array<string>>
"""

# Collected log files: one row per physical line.
RAW_LOGS_SCHEMA = """
    line_id bigint, host_id bigint, component string, file_path string, line_no bigint,
    received_at timestamp_ntz, line_text string
"""

# Process metrics: one row per sample.
METRIC_SAMPLES_SCHEMA = """
    host_id bigint, component string, ts timestamp_ntz, received_at timestamp_ntz, metric string,
    reading double
"""

# Host inventory: one row per host.
HOST_FACTS_SCHEMA = """
    host_id bigint, hostname string, ip string, reverse_name string, realm string,
    service_roles array<string>, clock_offset_ms bigint, rdns boolean, java_version string,
    jce_policy boolean
"""

# KDC database dumps: one row per principal and KDC.
PRINCIPAL_DUMP_SCHEMA = """
    principal string, kdc string, kvno int, enctypes array<string>, tenant string,
    proxy_for string, max_life_hours int, disabled boolean, modified_at timestamp_ntz
"""

# kadmin audit log: one row per command.
KADMIN_LOG_SCHEMA = """
    change_id bigint, ts timestamp_ntz, received_at timestamp_ntz, principal string,
    command string, succeeded boolean, issued_by string
"""

# Keytab file listings: one row per key entry and scan.
KEYTAB_SCANS_SCHEMA = """
    host_id bigint, scanned_at timestamp_ntz, file_path string, file_mode string,
    principal string, kvno int, enctype string
"""

# Queries and applications: one row per run.
JOB_RUNS_SCHEMA = """
    run_id bigint, run_tag string, engine string, principal string, proxy_user string,
    host_id bigint, submitted_at timestamp_ntz, finished_at timestamp_ntz, run_state string,
    has_keytab boolean, input_bytes bigint, cpu_ms bigint, sql_text string,
    input_snapshot string, result_rows bigint
"""

# Table locks: one row per request.
LOCK_REQUESTS_SCHEMA = """
    lock_id bigint, run_id bigint, resource string, lock_mode string,
    requested_at timestamp_ntz, acquired_at timestamp_ntz, released_at timestamp_ntz
"""

# Case library revision history: one row per saved revision.
CASE_REVISIONS_SCHEMA = """
    revision_id bigint, case_path string, changed_at timestamp_ntz, received_at timestamp_ntz,
    component string, doc_kind string, problem_class string, review_score int, deleted boolean,
    body string
"""

# One row per error code.
ERROR_DICTIONARY_SCHEMA = (
    "code string, subtree string, cause string, fix string, severity string"
)

# Log patterns and the symptom matrix: one row per rule.
TRIAGE_RULES_SCHEMA = """
    rule_id bigint, rule_kind string, priority int, problem_class string, regex string,
    server string, msg_type string, error_code string, root_cause string, remedy string
"""

TABLE_SCHEMAS = {
    "auth_messages": AUTH_MESSAGES_SCHEMA,
    "raw_logs": RAW_LOGS_SCHEMA,
    "metric_samples": METRIC_SAMPLES_SCHEMA,
    "host_facts": HOST_FACTS_SCHEMA,
    "principal_dump": PRINCIPAL_DUMP_SCHEMA,
    "kadmin_log": KADMIN_LOG_SCHEMA,
    "keytab_scans": KEYTAB_SCANS_SCHEMA,
    "job_runs": JOB_RUNS_SCHEMA,
    "lock_requests": LOCK_REQUESTS_SCHEMA,
    "case_revisions": CASE_REVISIONS_SCHEMA,
    "error_dictionary": ERROR_DICTIONARY_SCHEMA,
    "triage_rules": TRIAGE_RULES_SCHEMA,
}


def validate_schema(df: DataFrame, table: str) -> None:
    """Raise ``ValueError`` listing every column of ``table`` that is missing or has the wrong type.

    Reading Parquet with an explicit schema is not enough: it fills missing columns with nulls.
    """
    actual_types = dict(df.dtypes)
    errors = []
    for field in StructType.fromDDL(TABLE_SCHEMAS[table]):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise ValueError(f"{table}: {'; '.join(errors)}")
