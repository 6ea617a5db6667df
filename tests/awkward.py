"""Generate a small dataset with as many edge cases as the tables' constraints allow.

Values come from low-cardinality domains, and timestamps are built from the same durations that the
reports use as thresholds. Ties, boundary values, nulls, duplicates and hot keys are therefore common.
All data, including the credentials and malformed lines, is synthetic.
"""

import random
from datetime import datetime, timedelta

from realmscope.constants import AUTH_STEPS, MICROSECOND

ZERO = timedelta()
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
REPORT_TIME = datetime(2026, 3, 22)

REALMS = ["A.X", "B.X", "C.X", "D.X", "E.X", "a.x"]
SERVICES = [
    "hive/n1.x@A.X",
    "hive/n2.x@A.X",
    "HTTP/N3.x@B.X",
    "hdfs/n1.x@C.X",
    "hive/n1.y@A.X",
]
USERS = [
    "etl@A.X",
    "ann@B.X",
    "bob@C.X",
    "eve@D.X",
    "etl@a.x",
    "local",
    "odd@x@E.X",
    "end@",
    "",
]
MISSPELLED_PRINCIPALS = [
    "HIVE/n1.x@a.x",
    "hive/n1@A.X",
    "hive/n2.x@E.X",
    "hive/n9@D.X",
    "a/b/c@A.X",
    "ETL@A.X",
]
ERROR_CODES = ["KRB-1", "KRB-2", "KRB-3", " krb-1 ", "KRB-9", "KRB-4", ""]
CIPHERS = [
    "aes256-cts",
    "AES128-CTS",
    "rc4-hmac",
    "arcfour",
    "des3-cbc",
    "des-cbc",
    "des",
    None,
]
MESSAGES = [
    "clock differs by 7 seconds KRB-1 then KRB-2",
    "call timed out KRB-77",
    "Keytab refused, call timed out",
    "keytab is empty KRB-3",
    "java.lang.OutOfMemoryError: heap",
    "outofmemoryerror",
    "Password = hunter2 and TOKEN:me@example.org for ann@B.X",
    "mail a@b.cD@e.f, x.y@example.org. @example.org no@dot",
    "first\nsecond line",
    "节点 连接超时",
    "",
]
LINKS = [
    "1.md",
    "./2.md#part",
    "../b/3.md",
    "/a//4.md",
    "../../a/1.md",
    "#top",
    "",
    "https://example.org/1.md",
    "x/../5.md",
    "/6.md",
    "1.MD",
    "..",
]


class EdgeCaseTables:
    """Seeded test data generator with one method per table, named after the table it builds."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def skewed(self, choices):
        """Return the first choice 30% of the time, and a uniformly random choice otherwise."""
        return choices[0] if self.random.random() < 0.3 else self.random.choice(choices)

    def nudge(self) -> timedelta:
        return self.pick(ZERO, ZERO, ZERO, MICROSECOND, -MICROSECOND)

    def time(self) -> datetime:
        day = datetime(2026, 3, self.pick(3, 10, 10, 11, 11, 14, 15, 21, 21, 22))
        hours = self.pick(0, 0, 8, 9, 10, 11, 16, 23)
        return (
            day
            + HOUR * hours
            + MINUTE * self.pick(0, 0, 5, 10, 15, 20, 59)
            + self.nudge()
        )

    def arrival(self, event_time: datetime) -> datetime:
        typical_delays = [ZERO, SECOND, MINUTE, 40 * MINUTE] * 3
        edge_delays = [
            HOUR,
            HOUR + MICROSECOND,
            3 * DAY,
            -5 * MINUTE,
            -5 * MINUTE - MICROSECOND,
            -9 * DAY,
        ]
        return event_time + self.pick(*typical_delays, *edge_delays)

    def principal(self) -> str | None:
        return self.skewed([*USERS, *SERVICES, None])

    def host(self) -> int:
        return self.skewed(range(1, 7))

    def with_copies(self, rows: list[dict], id_column: str | None = None) -> list[dict]:
        self.random.shuffle(rows)
        if id_column:
            rows = [
                {**row, id_column: row_id} for row_id, row in enumerate(rows, start=-3)
            ]
        return rows + self.random.choices(rows, k=len(rows) // 10) + rows[:1] * 20

    def _message(self, ts: datetime, msg_type: str, flow: dict) -> dict:
        is_reply = msg_type.endswith("REP")
        error_rate = 0.4 if is_reply else 0.03
        clock_skew = (
            self.pick(ZERO, 5 * MINUTE, -5 * MINUTE, HOUR, -HOUR) + self.nudge()
        )
        lifetime = self.pick(
            -HOUR, ZERO, 5 * MINUTE, 5 * MINUTE, HOUR, HOUR, 8 * HOUR, DAY
        )
        ticket = {
            "expires_at": self.pick(ts + lifetime, ts + lifetime, ts + lifetime, None),
            "renew_till": self.pick(ts + 7 * DAY, ts - HOUR, None),
            "flags": self.pick(["F", "R"], ["A", "F", "F", "x", None], [], None),
        }
        return {
            **flow,
            "ts": ts,
            "received_at": self.arrival(ts),
            "msg_type": msg_type,
            "server": self.pick(*[flow["server"]] * 9, "kdc02"),
            "client_ts": self.pick(ts + clock_skew, None),
            "kvno": self.pick(0, 1, 1, 2, 3, None),
            "enctype": self.pick(*CIPHERS),
            "error_code": (
                self.skewed(ERROR_CODES) if self.random.random() < error_rate else None
            ),
            "ticket": self.pick(ticket, ticket, ticket, None),
        }

    def auth_messages(self) -> list[dict]:
        rows = []
        for i in range(260):
            flow = {
                "flow_id": self.pick(*[i] * 7, 0, 0, None),
                "server": self.skewed(["kdc01", "kdc01", "kdc02", "hive", "HTTP"]),
                "principal": self.principal(),
                "service": self.pick(*SERVICES, *MISSPELLED_PRINCIPALS, "none", None),
                "host_id": self.pick(*[self.host()] * 9, None),
            }
            ts = self.time()
            for step in (*AUTH_STEPS, self.pick("UNKNOWN", "as_req", "AS_REQ_REP")):
                for _ in range(
                    self.pick(0, 1, 1, 1, 1, 2, 3) if step in AUTH_STEPS else i % 2
                ):
                    delay = SECOND * self.pick(0, 0, 0, 1, 10, 30, 30, -30, 300)
                    ts += delay + self.nudge()
                    rows.append(self._message(ts, step, flow))
        for day, server in ((1, "kdc01"), (12, "kdc01"), (13, "kdc02"), (23, "kdc02")):
            for minute in (0, 1, 2, 3, 4, 5, self.pick(5, 17)):
                flow = {
                    "server": server,
                    "principal": self.principal(),
                    "host_id": self.host(),
                }
                rows.append(
                    self._message(datetime(2026, 3, day, 6, minute), "AS_REQ", flow)
                )
        # One server rejects every request, which provides a failure pattern to isolate.
        failure = {"msg_type": "AP_REP", "server": "ranger", "error_code": "KRB-2"}
        failure |= dict.fromkeys(["ts", "received_at"], datetime(2026, 3, 10))
        failures = [
            {**failure, "message_id": 10**6 + n, "host_id": n or None} for n in range(9)
        ]
        return self.with_copies(rows, "message_id") + failures

    def _line(self) -> str | None:
        random_ts = self.time()
        minutes = self.random.randrange(0, 300, 5)
        ts = self.pick(random_ts, datetime(2026, 3, 21) + MINUTE * minutes)
        valid_ts_text = f"{ts:%F %T},{ts.microsecond // 1000:03d}"
        ts_text = self.pick(*[valid_ts_text] * 9, "2026-02-30 10:00:00,000")
        level = self.pick("INFO", "WARN", "ERROR", "ERROR", "FATAL", "WARNING")
        fallback_prefix = "map join fell back to common join tag="
        action = self.pick("issue", "renew", "use", "use", "cancel", "lose")
        fallback_message = f"{self.pick('', fallback_prefix)}{fallback_prefix}q{self.random.randrange(30)}"
        message = self.pick(
            *MESSAGES,
            *[
                f"delegation id={self.pick(*'aAbcdefgh')} action={action} owner={self.host()}"
            ]
            * 4,
            *[fallback_message + self.pick("", "", " ")] * 2,
        )
        client_ip = self.pick("10.0.0.1", "10.0.0.2")
        access_time = self.pick(
            *[f"10/Mar/2026:00:00:{self.pick(0, 5, 10, 11, 21):02d} +0000"] * 3,
            f"10/Mar/2026:07:59:{self.pick(49, 50, 55)} +0800",
            "09/Mar/2026:22:30:15 -0130",
            self.pick("31/Apr/2026:00:00:00 +0000", "10/Foo/2026:24:00:00 +0000"),
        )
        access_line = (
            f'{client_ip} - {self.pick("-", "ann")} [{access_time}]'
            f' "GET {self.pick("/", "/a", "/b")} HTTP/1.1"'
            f" {self.pick(200, 302, 400, 401, 401, 401)} -"
        )
        kdc_line = (
            f"{self.pick(f'{ts:%FT%T}', f'{ts:%FT%T}', '2026-03-10T25:00:00')}Z kdc[7]:"
            f" {self.pick('AS_REQ', 'TGS_REQ')} {client_ip} {self.pick('ISSUE', 'KRB-1', 'KRB-2')}"
            f" {self.pick(*USERS[:5])} for {SERVICES[0]}"
        )
        service_line = f"{ts_text} {level} [pool 1] a.B: {message}"
        stack_trace = [
            "\tat a.B.c(B.java:1)",
            "a.FirstException: x",
            "Caused by: b.C$DeepError",
            "Error",
        ]
        malformed_line = self.pick(
            None,
            "",
            " \t",
            "\n",
            f" {service_line}",
            f"{kdc_line}\n",
            access_line[:-2],
            "�#",
        )
        return self.pick(
            *[service_line] * 6,
            access_line,
            access_line,
            kdc_line,
            *stack_trace,
            malformed_line,
        )

    def raw_logs(self) -> list[dict]:
        rows = [
            {
                "host_id": self.skewed([1, 2, 3]),
                "component": self.pick("hive", "hive", "a/b=c", ""),
                "file_path": self.pick("/a.log", "/b.log"),
                "line_no": self.random.randrange(-5, 60) * 25_000,
                "received_at": self.time(),
                "line_text": self._line(),
            }
            for _ in range(1500)
        ]
        return self.with_copies(rows, "line_id")

    def metric_samples(self) -> list[dict]:
        rows = []
        invalid_values = [None, float("nan"), float("inf"), float("-inf")]
        for host, component in [(h, c) for h in (1, 2, 3, 4) for c in ("hive", "")]:
            ts = datetime(2026, 3, 21)
            rss_growth = self.pick(0, 0, 1, 40)
            for scrape in range(self.pick(2, 13, 40, 40)):
                ts += MINUTE * self.pick(0, 5, 10, 15, 15, 15, 20, 45) + self.nudge()
                readings = {
                    "up": self.pick(1.0, 1.0, 1.0, 0.0, 0.0, 0.5),
                    "threads": self.pick(500.0, 501.0, 502.0, 504.0, 900.0),
                    "heap_mb": 100.0,
                    "rss_mb": 300.0 + rss_growth * scrape,
                }
                for metric, reading in readings.items():
                    for value in self.pick(
                        *[[reading]] * 9, [reading, 0.0], [self.pick(*invalid_values)]
                    ):
                        scrape_fields = {
                            "host_id": host,
                            "component": component,
                            "ts": ts,
                        }
                        arrival_fields = {"received_at": self.arrival(ts)}
                        rows.append(
                            {
                                **scrape_fields,
                                **arrival_fields,
                                "metric": metric,
                                "reading": value,
                            }
                        )
        return self.with_copies(rows)

    def host_facts(self) -> list[dict]:
        hostnames = [
            "n1.x",
            "n2.x",
            "N3.X",
            " n1.x. ",
            "n2.x..",
            "n4",
            ".",
            "",
            "n5.x\n",
            None,
        ]
        roles = [["hive", "hive", None], ["HTTP", "hdfs", "hive"], [], None]
        java_versions = [
            "1.8.0_151-b12",
            "1.8.0_152",
            "1.8.0_66",
            "1.8.0_x",
            "11.0.19",
            "1.8.0",
            None,
        ]
        return [
            {
                "host_id": host,
                "hostname": (hostname := self.skewed(hostnames)),
                "ip": self.pick(f"10.0.0.{host}", f"10.0.0.{host}", "10.0.0.1", None),
                "reverse_name": self.pick(
                    hostname, hostname, hostname, self.pick(*hostnames)
                ),
                "realm": self.skewed(["A.X", "B.X", "C.X", None]),
                "service_roles": self.pick(*roles),
                "clock_offset_ms": self.pick(
                    0, 0, 300_000, -300_000, 300_001, -(2**63), None
                ),
                "rdns": self.pick(False, False, False, True, None),
                "java_version": self.pick(*java_versions),
                "jce_policy": self.pick(True, False, None),
            }
            for host in range(2, 60)
        ]

    def _entry(self) -> dict:
        ciphers = [self.pick(*CIPHERS) for _ in range(self.pick(0, 1, 2, 3))]
        return {
            "kvno": self.pick(1, 2, 2, 2, 3),
            "enctypes": self.pick(ciphers, ciphers, ciphers, None),
            "tenant": self.pick("red", "blue", "unassigned", None),
            "proxy_for": self.pick(*USERS, *(f"p{n}" for n in range(30)), *[None] * 4),
            "max_life_hours": self.pick(10, None),
            "disabled": self.random.random() < 0.2,
            "modified_at": REPORT_TIME + self.nudge(),
        }

    def principal_dump(self) -> list[dict]:
        realms = [*REALMS, *(f"R{n}" for n in range(6))]
        trusts = {
            f"krbtgt/{self.pick(*realms)}@{self.pick(*realms)}" for _ in range(26)
        }
        principals = [*USERS[:-1], *SERVICES, *sorted(trusts), "krbtgt/A.X@B@C"]
        principals += [f"p{n}" for n in range(28)]
        rows = []
        for principal in principals:
            entry = self._entry()
            field, value = self.pick(*self._entry().items())
            reordered = {"enctypes": entry["enctypes"] and entry["enctypes"][::-1]}
            replica = {
                **entry,
                **self.pick({}, {}, {field: value}, reordered, self._entry()),
            }
            kdc_entries = (
                ("kdc01", entry, 0.9),
                ("kdc02", replica, 0.9),
                ("old", replica, 0.2),
            )
            for kdc, kdc_entry, probability in kdc_entries:
                if self.random.random() < probability:
                    rows.append({**kdc_entry, "principal": principal, "kdc": kdc})
        return rows

    def kadmin_log(self) -> list[dict]:
        commands = [*["addprinc", "ktadd", "cpw"] * 2, "cpw", "delprinc", "modprinc"]
        rows = [
            {
                "ts": (ts := self.time()),
                "received_at": self.arrival(ts),
                "principal": self.principal() or "gone@A.X",
                "command": self.pick(*commands),
                "succeeded": self.random.random() < 0.9,
            }
            for _ in range(250)
        ]
        return self.with_copies(rows, "change_id")

    def keytab_scans(self) -> list[dict]:
        rows = [
            {
                "host_id": (host := self.skewed(range(1, 50))),
                "scanned_at": datetime(2026, 3, self.pick(3, 11, 21)),
                "file_path": self.pick("/a.keytab", "/b.keytab"),
                "file_mode": self.pick(*["400", "0400"] * 4, "644", None),
                "principal": self.pick(
                    self.principal(), SERVICES[0], f"p{host // 2 + self.pick(0, 1)}"
                ),
                "kvno": self.pick(1, 2, 2, 2, 3, None),
                "enctype": self.pick(*CIPHERS[:3], None),
            }
            for _ in range(320)
        ]
        return self.with_copies(rows)

    def job_runs(self) -> list[dict]:
        rows = []
        for i in range(300):
            start = self.time()
            duration = self.pick(
                -HOUR, ZERO, MINUTE, HOUR, 6 * HOUR, DAY, 2 * DAY, 7 * DAY
            )
            duration += self.nudge()
            rows.append(
                {
                    "run_id": i - 2,
                    "run_tag": f"q{self.random.randrange(60)}",
                    "engine": self.pick("hive", "spark"),
                    "principal": self.principal(),
                    "proxy_user": self.pick(None, None, self.principal(), f"p{i % 30}"),
                    "host_id": self.pick(*[self.host()] * 9, None),
                    "submitted_at": start,
                    "finished_at": self.pick(start + duration, start + duration, None),
                    "run_state": self.pick(
                        "SUCCEEDED", "SUCCEEDED", "FAILED", "KILLED"
                    ),
                    "has_keytab": self.pick(True, False, None),
                    "input_bytes": self.pick(0, -1, 10**6, 10**12, None),
                    "cpu_ms": self.pick(0, 5, 70, None),
                    "sql_text": self.pick(
                        "select 1", "SELECT 1", "select 1 ", "", None
                    ),
                    "input_snapshot": self.pick("s1", "s2", None),
                    "result_rows": self.pick(1, 1, 2, 3, None),
                }
            )
        return rows

    def lock_requests(self) -> list[dict]:
        rows = []
        for _ in range(520):
            requested_at = self.time()
            acquired_at = requested_at + self.pick(
                ZERO, ZERO, MICROSECOND, 5 * MINUTE, HOUR, DAY, -MINUTE
            )
            released_at = requested_at + self.pick(
                ZERO, 5 * MINUTE, HOUR, 8 * HOUR, DAY, -HOUR
            )
            rows.append(
                {
                    "run_id": self.pick(*[self.random.randrange(-4, 160)] * 19, 7),
                    "resource": self.pick(
                        *[f"t{self.random.randrange(70)}"] * 4, "hot"
                    ),
                    "lock_mode": self.pick(
                        "SHARED", "SHARED", "EXCLUSIVE", "EXCLUSIVE", "other"
                    ),
                    "requested_at": requested_at,
                    "acquired_at": self.pick(
                        acquired_at, acquired_at, acquired_at, None, None
                    ),
                    "released_at": self.pick(released_at, None),
                }
            )
        return rows

    def _body(self) -> str | None:
        rng = random.Random(self.random.randrange(6))
        words = rng.choices(["clock", "Key", "lost", "a1", "时", "钟", "É", "to"], k=40)
        words = words[: self.pick(4, 5, 30, 36, 40, 40)]
        if self.random.random() < 0.4:
            words[self.random.randrange(len(words))] = "edited"
        text = self.pick(" ", " ", "\t\r\n ").join(words)
        links = " ".join(f"[see]({self.pick(*LINKS)})" for _ in range(3))
        sensitive_text = "secret: s3cr3t! mail ann@example.org"
        return self.pick(
            text,
            text,
            text.upper(),
            f"{text} {links}",
            links,
            sensitive_text,
            " \n",
            None,
        )

    def case_revisions(self) -> list[dict]:
        rows = [
            {
                "case_path": f"{self.pick('a/', 'a/', 'b/', '')}{self.random.randrange(25)}.md",
                "changed_at": (changed_at := self.time()),
                "received_at": self.arrival(changed_at),
                "component": self.skewed(["hive", "Hive", "hdfs", None]),
                "doc_kind": self.pick(
                    "incident", "runbook", "manual", "source_note", "drill", "x"
                ),
                "problem_class": self.pick("clock", "keytab", "", None),
                "review_score": self.pick(1, 3, 3, 5, None),
                "deleted": self.random.random() < 0.15,
                "body": self._body(),
            }
            for _ in range(220)
        ]
        return self.with_copies(rows, "revision_id")

    def error_dictionary(self) -> list[dict]:
        return [
            {
                "code": "KRB-1",
                "subtree": "clock",
                "cause": "clock lost, clock 时",
                "fix": "resync",
            },
            {"code": "KRB-2", "subtree": "keytab", "cause": "Key lost forever"},
            {
                "code": "KRB-3",
                "subtree": "clock",
                "cause": "Key lost forever",
                "fix": "ship",
            },
            {"code": "KRB-4", "subtree": "unknown", "cause": "unknown"},
            {"code": "krb-9", "subtree": "kdc", "cause": "???"},
        ]

    def triage_rules(self) -> list[dict]:
        patterns = [
            "(?i)keytab",
            "keytab",
            "timed out|refused",
            "[0-9]+ sec",
            "^$",
            "never",
            None,
        ]
        rules = [{"rule_kind": "pattern", "regex": regex} for regex in patterns]
        for _ in range(12):
            rules.append(
                {
                    "rule_kind": "matrix",
                    "regex": "call",
                    "server": self.pick("kdc01", "hive", None),
                    "msg_type": self.pick("AS_REP", "AP_REP", "TGS_REP", None),
                    "error_code": self.pick("KRB-1", "KRB-2", "krb-1", "", None),
                    "root_cause": self.pick("one", "other", None),
                    "remedy": self.pick("this", None),
                }
            )
        self.random.shuffle(rules)
        return [
            {
                **rule,
                "priority": self.pick(10, 20),
                "problem_class": self.pick("kdc", "a/b", ""),
            }
            for rule in rules
        ]
