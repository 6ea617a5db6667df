"""Helpers for building small input tables from only the values relevant to a test."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from realmscope.sources.schemas import TABLE_SCHEMAS

START_TIME = datetime(2026, 3, 10)

_ID_COLUMNS = {
    "auth_messages": "message_id",
    "raw_logs": "line_id",
    "host_facts": "host_id",
    "kadmin_log": "change_id",
    "job_runs": "run_id",
    "lock_requests": "lock_id",
    "case_revisions": "revision_id",
    "triage_rules": "rule_id",
}
_DEFAULTS = {
    "auth_messages": {"ts": START_TIME, "msg_type": "AS_REP", "server": "kdc01"},
    "raw_logs": {"host_id": 1, "component": "hive", "file_path": "/log", "line_no": 1},
    "metric_samples": {
        "host_id": 1,
        "component": "hive",
        "metric": "up",
        "reading": 1.0,
    },
    "principal_dump": {
        "kdc": "kdc01",
        "kvno": 1,
        "disabled": False,
        "modified_at": START_TIME,
    },
    "kadmin_log": {"ts": START_TIME, "succeeded": True},
    "keytab_scans": {
        "host_id": 1,
        "scanned_at": START_TIME,
        "file_path": "/k",
        "file_mode": "400",
    },
    "job_runs": {
        "run_tag": "q",
        "engine": "hive",
        "run_state": "RUNNING",
        "submitted_at": START_TIME,
    },
    "lock_requests": {"lock_mode": "EXCLUSIVE", "requested_at": START_TIME},
    "case_revisions": {"changed_at": START_TIME, "deleted": False},
    "error_dictionary": {"subtree": "clock"},
    "triage_rules": {"rule_kind": "pattern", "priority": 10, "problem_class": "clock"},
}


def at(**offset: float) -> datetime:
    """Return ``START_TIME`` plus the given offset, e.g. ``at(minutes=5)``."""
    return START_TIME + timedelta(**offset)


def _to_arrow_table(schema: str, records: Sequence[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema)))


def _build_table_with_defaults(table: str, rows: Iterable[Mapping]) -> pa.Table:
    records = []
    columns = set(StructType.fromDDL(TABLE_SCHEMAS[table]).names)
    for row_id, row in enumerate(rows, start=1):
        assert set(row) <= columns, f"unknown columns in {row}"
        record = {_ID_COLUMNS.get(table, ""): row_id, **_DEFAULTS.get(table, {}), **row}
        record.setdefault(
            "received_at", record.get("ts") or record.get("changed_at") or START_TIME
        )
        records.append(record)
    return _to_arrow_table(TABLE_SCHEMAS[table], records)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(_to_arrow_table(schema, records), struct_type)


def create_input_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame for an input table, with defaults for ids and non-nullable columns."""
    return spark.createDataFrame(
        _build_table_with_defaults(table, rows),
        StructType.fromDDL(TABLE_SCHEMAS[table]),
    )


def write_parquet_file(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows of an input table to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_build_table_with_defaults(table, rows), path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to ``data_dir`` and return its path; omitted tables are empty."""
    for table in TABLE_SCHEMAS:
        write_parquet_file(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)
