"""Test reports on small inputs against hand-computed results: ties, boundaries and nulls."""

import hashlib
import math
from collections.abc import Callable
from datetime import datetime

import pytest

from realmscope.cli import discover_jobs
from tests.building import at, write_tables
from tests.comparing import assert_same_rows
from tests.running import run_checks_concurrently

DAY = at().date()
ERROR_DICTIONARY_ROWS = [
    {"code": "KRB-1", "subtree": "clock", "cause": "skew"},
    {"code": "KRB-2", "subtree": "keytab", "cause": "stale key"},
]


def rows(column_names: str, *values, **defaults) -> list[dict]:
    """Build row dicts from space-separated column names, adding ``defaults`` to each row."""
    columns = column_names.split()
    tuples = (value if len(columns) > 1 else [value] for value in values)
    return [{**defaults, **dict(zip(columns, value, strict=True))} for value in tuples]


def make_log_row(message: str, ts: datetime = at(), level: str = "ERROR") -> dict:
    return {"line_text": f"{ts:%Y-%m-%d %H:%M:%S},000 {level} [main] a.B: {message}"}


def login(principal: str | None, issued: float, expires: float, **overrides) -> dict:
    """Build a successful login row; ``issued`` and ``expires`` are offsets in hours."""
    ticket = {"expires_at": at(hours=expires), **overrides.pop("ticket", {})}
    return {
        "principal": principal,
        "ts": at(hours=issued),
        "ticket": ticket,
        "host_id": 1,
        **overrides,
    }


def twice(records: list[dict], id_column: str = "message_id") -> list[dict]:
    """Return the rows plus a duplicate of the first, to simulate redelivery."""
    return [*records, {**records[0], id_column: 1}]


FAILURE_ROWS = twice(
    rows(
        "error_code principal host_id",
        ("KRB-1", "a", 1),
        (" krb-1", "A", 1),
        ("KRB-2", "a", None),
        ("KRB-9", None, 2),
        (None, "b", 3),
    )
)
FLOW_STEP_ROWS = rows(
    "flow_id msg_type ts error_code",
    (1, "AS_REP", at(seconds=-1), None),
    (1, "AS_REQ", at(), None),
    (1, "AS_REP", at(), None),
    (1, "TGS_REQ", at(days=1), None),
    (1, "TGS_REP", at(days=2), "KRB-1"),
    (1, "AP_REQ", at(days=3), None),
    (2, "TGS_REQ", at(), None),
    (3, "AS_REQ", at(hours=1), None),
    (None, "AS_REQ", at(), None),
)
KEY_CHANGE_ROWS = rows(
    "command ts succeeded",
    ("addprinc", at(), True),
    ("ktadd", at(), True),
    ("cpw", at(hours=1), False),
    ("cpw", at(hours=2), True),
    ("delprinc", at(hours=4), True),
    ("ktadd", at(hours=5), True),
    principal="p",
)

# Maps each report name to (input tables, expected rows).
EXAMPLES = {
    "case_change_summary": (
        {
            "case_revisions": twice(
                rows(
                    "changed_at deleted",
                    (at(days=1), False),
                    (at(days=1), True),
                    (at(), False),
                    case_path="a",
                ),
                "revision_id",
            )
        },
        [("a", 3, at(), at(days=1), 2, True)],
    ),
    "capability_matrix": (
        {
            "case_revisions": rows(
                "case_path component doc_kind review_score",
                ("a", "hive", "incident", 2),
                ("b", "hive", "incident", 4),
                ("c", "hive", "runbook", 5),
                ("c", "hive", "runbook", 1),
                ("d", "hive", "drill", None),
                ("e", None, "manual", 5),
            )
        },
        [("hive", 3.0, 1.0, None, None, None, 1, 11.0, False)],
    ),
    "case_coverage_gaps": (
        {
            "auth_messages": FAILURE_ROWS,
            "error_dictionary": ERROR_DICTIONARY_ROWS,
            "case_revisions": rows(
                "case_path problem_class doc_kind",
                ("a", "clock", "runbook"),
                ("b", "integration", "incident"),
                ("c", None, "runbook"),
            ),
        },
        [
            ("clock", 2, 1, 1, 0.5, 0.5, 0.0),
            ("keytab", 1, 0, 0, 0.25, 0.0, 0.25),
            ("unknown", 1, 0, 0, 0.25, 0.0, 0.25),
            ("integration", 0, 1, 0, 0.0, 0.5, -0.5),
        ],
    ),
    "case_search": (
        {
            "error_dictionary": ERROR_DICTIONARY_ROWS,
            "case_revisions": rows(
                "case_path body",
                ("b", "KEY, disk"),
                ("a", "disk key"),
                ("c", "?"),
                ("d", None),
            ),
        },
        [("stale key", 1, "a", math.sqrt(0.5)), ("stale key", 2, "b", math.sqrt(0.5))],
    ),
    "rule_overlaps": (
        {
            "triage_rules": rows(
                "regex problem_class", ("x", "a"), ("y", "a"), ("z", "b")
            ),
            "raw_logs": [
                make_log_row("xyz"),
                make_log_row("xy"),
                make_log_row("x"),
                make_log_row("xz", level="INFO"),
            ],
        },
        [(1, 2, 2, 2 / 3, True), (1, 3, 1, 1 / 3, False), (2, 3, 1, 0.5, False)],
    ),
    "cause_tree_rollup": (
        {"auth_messages": FAILURE_ROWS, "error_dictionary": ERROR_DICTIONARY_ROWS[:1]},
        [
            (0, None, None, None, 4, 2, 2),
            (1, "clock", None, None, 2, 2, 1),
            (2, "clock", "skew", None, 2, 2, 1),
            (3, "clock", "skew", "KRB-1", 2, 2, 1),
            (1, "unknown", None, None, 2, 1, 1),
            (2, "unknown", "unknown", None, 2, 1, 1),
            (3, "unknown", "unknown", "KRB-2", 1, 1, 0),
            (3, "unknown", "unknown", "KRB-9", 1, 0, 1),
        ],
    ),
    "top_problems": (
        {"auth_messages": FAILURE_ROWS, "error_dictionary": ERROR_DICTIONARY_ROWS[:1]},
        [
            ("kdc01", "KRB-1", "clock", 2, 1, 1, 1),
            ("kdc01", "KRB-2", "unknown", 1, 0, 2, 1),
            ("kdc01", "KRB-9", "unknown", 1, 1, 3, 2),
        ],
    ),
    "login_failure_episodes": (
        {
            "error_dictionary": ERROR_DICTIONARY_ROWS,
            "auth_messages": [
                {
                    "principal": "p",
                    "host_id": 1,
                    "ts": at(seconds=n // 2),
                    "error_code": code,
                }
                for n, code in enumerate(
                    ["krb-2", "X", "X", None, "X", "X", None, "X", "X", "X"]
                )
            ],
        },
        [
            (1, "p", 1, at(), 3, "stale key", at(seconds=1), 1.0),
            (8, "p", 1, at(seconds=3), 3, "unknown", None, None),
        ],
    ),
    "flow_progress": (
        {"auth_messages": FLOW_STEP_ROWS},
        [
            (1, at(), at(), at(days=1), None, None, None, 3),
            (2, None, None, None, None, None, None, 0),
            (3, at(hours=1), None, None, None, None, None, 1),
        ],
    ),
    "flow_funnel": (
        {"auth_messages": FLOW_STEP_ROWS},
        [
            (DAY, 1, "AS_REQ", 2, None),
            (DAY, 2, "AS_REP", 1, 0.5),
            (DAY, 3, "TGS_REQ", 1, 1.0),
            (DAY, 4, "TGS_REP", 0, 0.0),
            (DAY, 5, "AP_REQ", 0, None),
            (DAY, 6, "AP_REP", 0, None),
        ],
    ),
    "latency_profile": (
        {
            "auth_messages": rows("flow_id", 1, 2, 3, None, msg_type="AS_REQ")
            + rows(
                "flow_id ts", (1, at()), (2, at(seconds=30)), (3, at(seconds=30.001))
            )
            + rows("flow_id msg_type", (None, "AS_REP"), (1, "AP_REQ"))
        },
        [
            ("kdc01", "AS_REQ", 4, 2, 15_000.0, 28_500.0, 29_700.0, 30_000.0),
            ("kdc01", "AP_REQ", 1, 0, None, None, None, None),
        ],
    ),
    "kdc_failover_delay": (
        {
            "auth_messages": rows("flow_id", 1, 2, 3, None, msg_type="AS_REQ")
            + rows(
                "flow_id msg_type ts",
                (1, "AS_REQ", at(seconds=3)),
                (1, "AS_REP", at(seconds=4)),
                (2, "AS_REQ", at()),
                (3, "TGS_REQ", at(seconds=1)),
                (None, "AS_REQ", at(seconds=1)),
                server="kdc02",
            )
        },
        [(DAY, "kdc01", "kdc02", 2, 1, 1.5, 3.0)],
    ),
    "dns_consistency": (
        {
            "host_facts": rows(
                "hostname ip reverse_name",
                (" A.x. ", "1", "a.x"),
                (".", "1", "a.x"),
                ("b", None, None),
                ("c", "2", None),
                ("d", "2", "c"),
            )
        },
        [
            (2, "no_name", None, "1"),
            (3, "no_forward", "b", None),
            (4, "no_reverse", "c", "2"),
            (4, "ip_many_names", "c", "2"),
            (5, "reverse_differs", "d", "2"),
            (5, "ip_many_names", "d", "2"),
        ],
    ),
    "cipher_retirement_impact": (
        {
            "principal_dump": rows(
                "principal enctypes", ("old", None), ("new", ["AES256", "rc4"])
            ),
            "host_facts": rows("java_version", "11.0.1", "1.8.0_151", "1.8.0_152"),
            "keytab_scans": rows(
                "host_id principal enctype",
                (1, "old", "rc4"),
                (1, "new", "rc4"),
                (2, "new", "aes256"),
                (3, "new", "aes256"),
                kvno=1,
            ),
        },
        [(1, "old", "rekey"), (1, "new", "export"), (2, "new", "install_policy")],
    ),
    "unknown_service_diagnosis": (
        {
            "principal_dump": rows("principal", "hive/n.b@R", "hive/n.a@R"),
            "auth_messages": rows(
                "service",
                *("hive/n.a@R", "HIVE/n.b@r", "hive/n@R", "hive/n.b@S", "hive", None),
                msg_type="TGS_REQ",
            ),
        },
        [
            ("HIVE/n.b@r", 1, 0, "wrong_case", "hive/n.b@R"),
            ("hive/n@R", 1, 0, "short_name", "hive/n.a@R"),
            ("hive/n.b@S", 1, 0, "wrong_realm", "hive/n.b@R"),
            ("hive", 1, 0, "not_registered", None),
        ],
    ),
    "dormant_principals": (
        {
            "principal_dump": rows(
                "principal", "client", "service", "idle", "krbtgt/A@B"
            )
            + rows("principal", "off", disabled=True),
            "auth_messages": rows(
                "msg_type principal service",
                ("TGS_REQ", "client", "service"),
                ("AP_REQ", "idle", None),
            ),
            "keytab_scans": rows(
                "host_id principal scanned_at",
                (1, "idle", at()),
                (1, "idle", at()),
                (2, "idle", at()),
                (2, None, at(days=1)),
            ),
        },
        [("idle", None, at(), 1)],
    ),
    "proxy_user_audit": (
        {
            "principal_dump": rows(
                "principal disabled", ("off@A", True), ("far@B", False)
            ),
            "job_runs": rows(
                "proxy_user submitted_at",
                ("off@A", at()),
                ("nobody", at(hours=1)),
                ("far@B", at(hours=2)),
                ("far@B", at(hours=2)),
                (None, at(hours=3)),
                principal="hive@A",
            ),
        },
        [("hive@A", 4, 3, 1, 1, 2, at(hours=1))],
    ),
    "trust_paths": (
        {
            "principal_dump": rows(
                "principal",
                "krbtgt/C@A",
                "krbtgt/B@A",
                "krbtgt/D@B",
                "krbtgt/D@C",
                "krbtgt/A@A",
            )
            + rows("principal", "krbtgt/A@D", disabled=True)
        },
        [("A", "D", 2, "B"), *((a, b, 1, b) for a, b in ("AB", "AC", "BD", "CD"))],
    ),
    "key_version_history": (
        {"kadmin_log": twice(KEY_CHANGE_ROWS, "change_id")},
        [
            (1, "p", "addprinc", 1, at(), at()),
            (2, "p", "ktadd", 2, at(), at(hours=2)),
            (4, "p", "cpw", 3, at(hours=2), at(hours=4)),
            (6, "p", "ktadd", None, at(hours=5), None),
        ],
    ),
    "stale_key_logins": (
        {
            "kadmin_log": KEY_CHANGE_ROWS,
            "auth_messages": rows(
                "kvno ts",
                (2, at(hours=2, microseconds=-1)),
                (2, at(hours=2)),
                (3, at(hours=3)),
                (None, at(hours=3)),
                msg_type="AS_REQ",
                principal="p",
            ),
        },
        [(2, "p", 2, 3, at(hours=2), "cpw")],
    ),
    "kdc_restore_impact": (
        {
            "kadmin_log": rows(
                "principal", "kept", "a", "b", command="addprinc", ts=at(days=5)
            )
            + rows(
                "principal command",
                ("a", "cpw"),
                ("b", "delprinc"),
                ("c", "addprinc"),
                ("d", "addprinc"),
                ("d", "delprinc"),
                ts=at(days=5, seconds=1),
            ),
            "keytab_scans": rows("principal", "a", "a"),
        },
        [
            ("a", 1, "key_rolled_back", 1),
            ("b", 1, "revived", 0),
            ("c", 1, "lost", 0),
            ("d", 2, "none", 0),
        ],
    ),
    "key_rotation_due": (
        {
            "principal_dump": rows("principal", "just in time", "overdue", "unlogged"),
            "kadmin_log": rows(
                "principal command ts",
                ("just in time", "cpw", at(days=-168)),
                ("overdue", "ktadd", at(days=-168, seconds=-1)),
                ("overdue", "modprinc", at()),
            ),
        },
        [
            ("overdue", None, 1, at(days=-168, seconds=-1), 180, 0),
            ("unlogged", None, 1, None, None, 0),
        ],
    ),
    "password_change_audit": (
        {
            "keytab_scans": rows("principal", "p"),
            "kadmin_log": rows(
                "ts succeeded",
                (at(seconds=-1), True),
                (at(), True),
                (at(hours=1), False),
                principal="p",
                command="cpw",
            ),
        },
        [(None, 2, 1, 1, 1, at())],
    ),
    "kvno_mismatch": (
        {
            "principal_dump": rows("principal", "both", "fine", "nowhere", kvno=2),
            "keytab_scans": rows(
                "host_id principal kvno",
                (1, "both", 1),
                (2, "both", 3),
                (1, "fine", 1),
                (1, "fine", 2),
                (1, "nowhere", None),
                (1, "stray", 1),
            ),
        },
        [
            ("both", 2, 2, 1, 1, "mixed"),
            ("fine", 2, 1, 0, 0, "match"),
            ("nowhere", 2, 0, 0, 0, "missing"),
            ("stray", None, 1, 0, 0, "orphan"),
        ],
    ),
    "keytab_scan_drift": (
        {
            "keytab_scans": rows("principal", "ancient", scanned_at=at(days=-7))
            + rows("principal", None, "gone", "more")
            + rows("principal", None, "more", "more", "new", scanned_at=at(days=7))
            + rows("principal", "only scan", host_id=2)
        },
        [
            (1, "/k", "400", "gone", None, None, 1, 0, "removed"),
            (1, "/k", "400", "more", None, None, 1, 2, "recounted"),
            (1, "/k", "400", "new", None, None, 0, 1, "added"),
        ],
    ),
    "exposed_keytab_logins": (
        {
            "keytab_scans": rows(
                "host_id principal file_mode",
                (1, "p", "644"),
                (2, "p", "0400"),
                (1, "q", None),
            ),
            "auth_messages": rows(
                "host_id ts",
                (3, at(seconds=-1)),
                (3, at()),
                (2, at()),
                (None, at()),
                principal="p",
            ),
        },
        [("p", at(), 1, 3, 1, 1, at())],
    ),
    "stack_trace_roots": (
        {
            "raw_logs": [
                {"line_text": "a.EarlyError"},
                make_log_row("failed"),
                *rows(
                    "line_text",
                    "a.TopException: x",
                    "\tat a.B",
                    None,
                    "Caused by: b.RootError",
                ),
                make_log_row("no trace"),
                {"line_text": "junk"},
            ]
        },
        [(2, "ERROR", 5, 1, "a.TopException", "b.RootError")],
    ),
    "kdc_log_summary": (
        {
            "raw_logs": [
                {
                    "line_text": f"2026-{day}T00:00:00Z kdc[1]: {kind} 1.1.1.1 {outcome} u for s"
                }
                for day, kind, outcome in [
                    ("03-10", "AS_REQ", "ISSUE"),
                    ("03-10", "AS_REQ", "ISSUE"),
                    ("03-10", "TGS_REQ", "KRB-2"),
                    ("03-10", "AS_REQ", "KRB-1"),
                    ("02-30", "AS_REQ", "KRB-2"),
                ]
            ]
        },
        [(DAY, "1.1.1.1", 4, 3, 2, 1, "KRB-1")],
    ),
    "web_401_report": (
        {
            "raw_logs": [
                {
                    "line_text": f'1.1.1.1 - - [10/Mar/2026:{time}] "GET {page} HTTP/1.1" {status} 0'
                }
                for time, page, status in [
                    ("00:00:00 +0000", "/a", 401),
                    ("00:00:01 +0000", "/a", 401),
                    ("00:00:02 +0000", "/b", 401),
                    ("08:00:11 +0800", "/a", 200),
                ]
            ]
        },
        [(1, "1.1.1.1", 4, 3, 2, at(seconds=2))],
    ),
    "scrape_gaps": (
        {
            "metric_samples": rows(
                "host_id ts",
                (1, at(minutes=14)),
                (1, at(minutes=45)),
                (2, at(minutes=30)),
            )
        },
        [
            (1, "hive", at(minutes=15), at(minutes=45), 2, False),
            (2, "hive", at(minutes=45), at(minutes=60), 1, True),
        ],
    ),
    "service_outages": (
        {
            "metric_samples": [
                {"ts": at(minutes=minute), "reading": reading}
                for minute, reading in [
                    (0, 1),
                    (0, 0),
                    (1, None),
                    (2, 0),
                    (3, 1),
                    (4, 0),
                ]
            ]
        },
        [
            (1, "hive", at(), 2, at(minutes=3), 180.0, 180.0),
            (1, "hive", at(minutes=4), 1, None, None, 180.0),
        ],
    ),
    "offheap_leak_trend": (
        {
            "metric_samples": [
                {
                    "host_id": host,
                    "ts": at(hours=hour),
                    "metric": metric,
                    "reading": reading,
                }
                for host, sizes in enumerate(
                    [(20, 26, 32), (20, 20, 20), (20, math.nan, 90)]
                )
                for hour, size in enumerate(sizes)
                for metric, reading in (("rss_mb", size), ("heap_mb", 10))
            ]
        },
        [
            (0, "hive", 3, 6.0, 1.0, True),
            (1, "hive", 3, 0.0, None, False),
            (2, "hive", 2, None, None, False),
        ],
    ),
    "oom_hang_detection": (
        {
            "raw_logs": rows("host_id", 1, 2, 3, 4, **make_log_row("OutOfMemoryError")),
            "metric_samples": rows(
                "host_id metric reading",
                (1, "up", 0),
                (1, "rss_mb", 9),
                (2, "up", 0),
                (2, "rss_mb", math.nan),
                (3, "up", 1),
                ts=at(minutes=30),
            )
            + rows("ts", at(), at(minutes=31), host_id=4),
        },
        [
            (1, 1, "hive", at(), 1, 1, "hung"),
            (2, 2, "hive", at(), 1, 0, "exited"),
            (3, 3, "hive", at(), 0, 0, "survived"),
            (4, 4, "hive", at(), 0, 0, "unobserved"),
        ],
    ),
    "mapjoin_fallback_cost": (
        {
            "raw_logs": [make_log_row("map join fell back to common join tag=q1")] * 2,
            "job_runs": rows(
                "run_tag finished_at",
                ("q0", at()),
                ("q", at(seconds=2)),
                ("Q1", at(seconds=4)),
                ("q1", at(seconds=9)),
                run_state="SUCCEEDED",
                sql_text="select 1",
            ),
        },
        [(2, "hive", 1, 2, 9.0, 3.0, 3.0)],
    ),
    "unstable_query_results": (
        {
            "job_runs": rows(
                "sql_text result_rows submitted_at",
                ("q", 5, at(hours=1)),
                ("q", 7, at()),
                ("q", None, at()),
                ("Q", 5, at()),
                run_state="SUCCEEDED",
                input_snapshot="v1",
            )
        },
        [(1, "hive", "v1", 5, 7, 2, 1)],
    ),
    "replica_row_diff": (
        {
            "principal_dump": rows(
                "principal enctypes", ("a", ["x", "y"]), ("b", []), ("c", None)
            )
            + rows(
                "principal enctypes kvno",
                ("a", ["y", "x", "x"], 1),
                ("b", None, 3),
                ("d", None, 1),
                kdc="kdc02",
            )
        },
        [
            ("b", "changed", "kvno,enctypes", -2),
            ("c", "missing", None, None),
            ("d", "extra", None, None),
        ],
    ),
    "standby_replication_lag": (
        {
            "principal_dump": rows(
                "principal modified_at",
                ("a@R", at(days=11)),
                ("b@R", at(days=10)),
                ("c", at()),
            )
            + rows("principal", "a@R", "c", "extra@S", kdc="kdc02")
        },
        [("R", 2, 2, at(days=10), at(), 172_800), (None, 1, 0, None, at(), 0)],
    ),
    "failover_readiness": (
        {
            "principal_dump": rows("principal", "same", "new", "rekeyed", "enabled")
            + rows(
                "principal kvno disabled",
                ("same", 1, False),
                ("rekeyed", 2, False),
                ("enabled", 2, True),
                ("deleted", 1, False),
                kdc="kdc02",
            ),
            "auth_messages": twice(
                rows("principal service", ("new", "new"), msg_type="AS_REQ")
            ),
        },
        [
            ("new", "missing", 1, at()),
            ("rekeyed", "wrong_key", 0, None),
            ("enabled", "disabled", 0, None),
            ("deleted", "still_admitted", 0, None),
        ],
    ),
    "auth_trail_fingerprint": (
        {
            "auth_messages": twice(
                rows("principal service", ("é", ""), ts=datetime(1970, 1, 1))
            )
        },
        [
            (
                datetime(1970, 1, 1).date(),
                "kdc01",
                2,
                2
                * int(
                    hashlib.md5("1:11:0-6:AS_REP2:é0:--".encode()).hexdigest()[:8], 16
                ),
            )
        ],
    ),
    "tenant_usage": (
        {
            "principal_dump": rows(
                "principal tenant", ("gateway", "ops"), ("ann", "sales")
            ),
            "job_runs": rows(
                "principal proxy_user cpu_ms engine",
                ("gateway", "ann", 30, "hive"),
                ("ann", None, None, "hive"),
                (None, None, 10, "hive"),
                ("gateway", None, None, "spark"),
            ),
        },
        [
            ("sales", "hive", 2, 1, 1, 30, 0, 0.75),
            ("unassigned", "hive", 1, 0, 0, 10, 0, 0.25),
            ("ops", "spark", 1, 0, 1, 0, 0, None),
        ],
    ),
    "failed_run_postmortem": (
        {
            "job_runs": rows(
                "principal host_id",
                ("p", 1),
                (None, None),
                run_state="FAILED",
                finished_at=at(),
            ),
            "raw_logs": [
                make_log_row("a", at(hours=-1)),
                make_log_row("b"),
                make_log_row("c", at(seconds=1)),
            ],
            "auth_messages": rows(
                "error_code ts",
                ("early", at(minutes=-61)),
                ("b", at()),
                ("a", at()),
                principal="p",
            )
            + rows("error_code", "of nobody"),
            "kadmin_log": KEY_CHANGE_ROWS,
            "lock_requests": rows(
                "acquired_at", None, at(), at(seconds=1), run_id=1, resource="t"
            ),
        },
        [(1, 2, 2, "b", 1, 2), (2, 0, 0, None, 0, 0)],
    ),
    "ticket_cover_spans": (
        {
            "auth_messages": twice(
                [
                    login("p", *hours)
                    for hours in ((0, 9), (1, 2), (8, 10), (10, 11), (12, 12))
                ]
            )
        },
        [("p", at(), at(hours=10), 3), ("p", at(hours=10), at(hours=11), 1)],
    ),
    "ticket_flag_profile": (
        {
            "auth_messages": [
                login(
                    "a@x@R",
                    0,
                    1,
                    ticket={"flags": ["A", "F", "F"], "renew_till": at(hours=5)},
                ),
                login("b@R", 0, 2, ticket={"flags": ["F", "Z", "A"]}),
                login("c", 0, 0.5),
                login("expired@R", 0, 0),
            ]
        },
        [("R", "FA", 2, 1.5, 2.0, 5.0), (None, "", 1, 0.5, 0.5, None)],
    ),
    "ticket_policy_violations": (
        {
            "principal_dump": rows(
                "principal disabled", ("off", True), ("on", False), max_life_hours=2
            ),
            "kadmin_log": rows(
                "principal command ts",
                ("gone", "delprinc", at(hours=5)),
                ("on", "addprinc", at()),
            ),
            "auth_messages": [
                login("gone", 4, 5),
                login("gone", 6, 7),
                login("on", -1, 0),
                login("on", 0, 2),
                login("on", 1, 3.5),
                login("off", -1, 0),
                login("off", 0, 1),
                login("never", 0, 1),
                login("never", 2, 2),
            ],
        },
        [
            (principal, "kdc01", violation, 1, at(hours=hour), at(hours=hour))
            for principal, violation, hour in [
                ("gone", "unregistered", 6),
                ("on", "unregistered", -1),
                ("on", "too_long", 1),
                ("off", "disabled", 0),
                ("never", "unregistered", 0),
                ("never", "born_expired", 2),
            ]
        ],
    ),
    "redundant_logins": (
        {
            "auth_messages": twice(
                [login("p", 0, 10), login("p", 5, 15), login("p", 9.9, 20)]
            )
        },
        [("p", 1, 3, 1, 1 / 3)],
    ),
    "delegation_token_ledger": (
        {
            "raw_logs": [
                make_log_row(
                    f"delegation id={token_id} action={action} owner={owner}",
                    at(days=day),
                )
                for token_id, action, owner, day in [
                    ("t", "issue", "bob", 0),
                    ("t", "use", "ann", 0),
                    ("t", "renew", "ann", 6),
                    ("t", "use", "ann", 7),
                    ("t", "cancel", "ann", 8),
                    ("T", "use", "eve", 9),
                ]
            ]
        },
        [
            ("t", "bob", at(), at(days=8), at(days=7), 1, 2, 1),
            ("T", "eve", None, None, None, 0, 1, 0),
        ],
    ),
    "cipher_census": (
        {
            "principal_dump": rows(
                "principal enctypes",
                ("a@R", ["AES256", "aes128", "arcfour", None]),
                ("b@R", ["rc4", "des3"]),
                ("c", ["camellia"]),
            )
        },
        [
            ("R", "AES", 1, 1, False),
            ("R", "RC4", 2, 1, True),
            ("R", "3DES", 1, 0, True),
            (None, "NONE", 1, 1, False),
        ],
    ),
    "cipher_downgrades": (
        {
            "auth_messages": rows(
                "enctype", "AES", "other", None, "rc4", "arcfour", principal="p"
            )
        },
        [(4, "p", None, at(), 1, "AES", "RC4")],
    ),
    "failure_rate_windows": (
        {
            "auth_messages": twice(
                rows(
                    "ts error_code", (at(), "X"), (at(minutes=45), None), principal="p"
                )
            )
        },
        [
            *(
                ("kdc01", at(minutes=minute), 1, 1, 1.0, 1)
                for minute in (-45, -30, -15)
            ),
            ("kdc01", at(), 2, 1, 0.5, 1),
            *(("kdc01", at(minutes=minute), 1, 0, 0.0, 0) for minute in (15, 30, 45)),
        ],
    ),
    "clock_skew_by_host": (
        {
            "auth_messages": [
                {"host_id": host, "client_ts": at(seconds=offset)}
                for host, offset in [
                    (1, 299),
                    (1, 301),
                    (2, -300),
                    (2, -300.5),
                    (None, 900),
                ]
            ]
        },
        [(1, 2, 1, 0, 300.0, 301.0, "ok"), (2, 2, 0, 1, -300.25, 300.5, "behind")],
    ),
    "clock_share_of_failures": (
        {
            "error_dictionary": ERROR_DICTIONARY_ROWS,
            "auth_messages": rows("flow_id", 1, 1, 1, 1, 2, 3, error_code="krb-1")
            + rows("flow_id", None, error_code="KRB-9")
            + rows(
                "flow_id client_ts",
                (1, at(seconds=-301)),
                (2, at(seconds=300)),
                (None, at()),
            ),
        },
        [("clock", 6, 5, 4, 0.8, True), ("unknown", 1, 0, 0, None, False)],
    ),
}


@pytest.fixture(scope="module")
def reported(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")
    jobs = discover_jobs()

    def run_report(name: str) -> list:
        return jobs[name](
            spark, write_tables(base_dir / name, **EXAMPLES[name][0])
        ).collect()

    yield from run_checks_concurrently(request, run_report)


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_returns_expected_rows(reported: Callable, name):
    assert_same_rows(reported(name=name), EXAMPLES[name][1])
