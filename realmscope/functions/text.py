"""Text helpers: log patterns, timestamp parsing, tokenization and masking of sensitive data."""

from datetime import timedelta
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

PROBLEM_LEVELS = ["WARN", "ERROR", "FATAL"]
ERROR_LEVELS = ["ERROR", "FATAL"]

# Java service log line. Groups: 1 time, 2 level, 3 thread, 4 logger, 5 message.
SERVICE_LOG_PATTERN = (
    r"(?s)\A(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) ([A-Z]+) \[([^\]]*)\] (\S+): (.*)\z"
)
# KDC log line. Groups: 1 time, 2 request, 3 client address, 4 outcome, 5 client, 6 service.
KDC_LOG_PATTERN = (
    r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)Z kdc\[\d+\]: (AS_REQ|TGS_REQ) (\d+\.\d+\.\d+\.\d+)"
    r" (\S+) (\S+) for (\S+)\z"
)
# Web console access log line. Groups: 1 client address, 2 user, 3 time, 4 page, 5 status.
ACCESS_LOG_PATTERN = (
    r"\A(\d+\.\d+\.\d+\.\d+) - (\S+) \[(\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4})\]"
    r' "[A-Z]+ (\S+) [^"]*" (\d{3}) \S+\z'
)
# Stack trace lines: frames and exception headers. The group captures the exception class.
STACK_FRAME_PATTERN = r"\A\tat "
EXCEPTION_PATTERN = r"(?s)\A(?:Caused by: )?([\w.$]+(?:Exception|Error))(?:: .*)?\z"

ERROR_CODE_PATTERN = r"KRB-[0-9]+"

SECRET_PATTERN = r"(?i)(password|secret|token) *[=:] *[!-~]+"
# A match can start only at the start of a word or the end of the previous match, and possessive
# quantifiers prevent backtracking. This keeps the scan linear on very long lines.
EMAIL_PATTERN = (
    r"(?:(?<![A-Za-z0-9._-])|\G)[A-Za-z0-9._-]++@[a-z0-9-]++(?:\.[a-z0-9-]++)++"
)

# Matches a token in text whose ASCII letters are already lowercased. Chinese is written without
# spaces, so each ideograph is a separate token.
TOKEN_PATTERN = r"[a-z0-9]+|[一-鿿]"

MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]


def iso_time(stamp: Column) -> Column:
    """Parse a service or KDC log timestamp, returning null if it is invalid."""
    parsed = F.replace(stamp, F.lit(","), F.lit(".")).try_cast("timestamp_ntz")
    return F.when(~stamp.startswith("0000"), parsed)


def web_time(stamp: Column) -> Column:
    """Parse a timestamp like ``01/Mar/2026:15:29:07 +0800`` to UTC, returning null if invalid."""
    day = stamp.substr(1, 2)
    year = stamp.substr(8, 4)
    time_of_day = stamp.substr(13, 8)
    month = F.array_position(F.lit(MONTHS), stamp.substr(4, 3)).cast("string")
    local_ts = iso_time(
        F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit(" "), time_of_day)
    )

    sign = F.when(stamp.substr(22, 1) == "-", -1).otherwise(1)
    hours = stamp.substr(23, 2).try_cast("int")
    minutes = stamp.substr(25, 2).try_cast("int")
    offset_minutes = F.when(
        (hours < 24) & (minutes < 60), sign * (hours * 60 + minutes)
    )
    return local_ts - F.lit(timedelta(minutes=1)) * offset_minutes


def tokens(text: Column) -> Column:
    """Tokenize text into lowercase ASCII alphanumeric runs and individual CJK ideographs."""
    lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(TOKEN_PATTERN), 0)


def shingle_hashes(words: Column, size: int) -> Column:
    """Return the sorted, distinct hashes of all ``size``-word shingles, or null if there are none.

    ``words`` is evaluated once per shingle, so pass a column reference rather than an expression.
    """
    starts = F.sequence(F.lit(1), F.size(words) - size + 1)
    hashes = F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, size)))
    return F.when(F.size(words) >= size, F.sort_array(F.array_distinct(hashes)))


def mask_secrets(text: Column) -> Column:
    """Replace credentials with ``[SECRET]``, then email addresses with ``[EMAIL]``.

    Every job that publishes free text applies this masking policy. Kerberos principals are not
    masked because their realms are uppercase.
    """
    without_credentials = F.regexp_replace(text, SECRET_PATTERN, "[SECRET]")
    return F.regexp_replace(without_credentials, EMAIL_PATTERN, "[EMAIL]")
