"""Protocol constants and default limits for a Kerberos-secured platform."""

from datetime import date, datetime, timedelta

from pyspark.sql.types import DecimalType

# The six messages of a full authentication, in protocol order (RFC 4120): a request and a reply
# each for the login (AS), service ticket (TGS) and service access (AP) exchanges.
AUTH_STEPS = ["AS_REQ", "AS_REP", "TGS_REQ", "TGS_REP", "AP_REQ", "AP_REP"]
REQUEST_TYPES = ["AS_REQ", "TGS_REQ", "AP_REQ"]
REPLY_TYPES = ["AS_REP", "TGS_REP", "AP_REP"]
KDC_REQUEST_TYPES = ["AS_REQ", "TGS_REQ"]
KDC_REPLY_TYPES = ["AS_REP", "TGS_REP"]

PRIMARY_KDC = "kdc01"
STANDBY_KDC = "kdc02"

# Admin commands that modify a key: addprinc creates version 1, a keytab export (ktadd) and
# a password change (cpw) each increment the version, and delprinc deletes the key.
KEY_COMMANDS = ["addprinc", "ktadd", "cpw", "delprinc"]

# Matches a service principal. Groups: 1 role, 2 host, 3 realm.
SERVICE_PRINCIPAL_PATTERN = r"\A([^/@]+)/([^/@]+)@([^@]+)\z"

# File modes under which only the owner can read a keytab.
PRIVATE_FILE_MODES = ["400", "0400"]

MAX_CLOCK_SKEW = timedelta(minutes=5)
REPLY_TIMEOUT = timedelta(seconds=30)
RENEWABLE_LIFETIME = timedelta(days=7)

# A row is late if it reaches the collector more than this long after its event time.
ALLOWED_LATENESS = timedelta(hours=1)

# As-of time of the snapshots. Durations of open runs and locks are measured up to this time
# unless the caller overrides it.
REPORT_TIME = datetime(2026, 3, 22)

# All timestamps are naive UTC. Casting the difference of two to SECONDS_DECIMAL_TYPE preserves
# microseconds and, unlike timestamp_diff, ignores the session time zone. Likewise, jobs pass
# datetimes to Spark as ISO strings: a datetime object would be read in the system time zone.
EPOCH = date(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECONDS_DECIMAL_TYPE = DecimalType(18, 6)
