"""Column expressions for web server access log lines (common log format).

A line is accepted only when all of it has the shape::

    host - - [day/Mon/year:hh:mm:ss +zzzz] "METHOD path HTTP/d.d" status bytes

with an upper-case method, a path without blanks, a numeric status and a
numeric byte count.  The UTC offset is matched but ignored: the request time
is kept as wall-clock ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One non-blank character: anything but Unicode White_Space and U+001C..U+001F.
NON_BLANK = r"[^\p{IsWhite_Space}\x{1C}-\x{1F}]"

# Groups: 1 host, 2 time, 3 path, 4 bytes.  \z anchors at the very end, so a
# trailing line break is not accepted either.
LOG_LINE = (
    rf"^({NON_BLANK}+) - - \[({NON_BLANK}+) [+-][0-9]+\] "
    rf"\"[A-Z]+ ({NON_BLANK}+) HTTP/[0-9]\.[0-9]\" [0-9]+ ([0-9]+)\z"
)

# The same with "-" for an unknown byte count, as failed requests have.  Groups: 1 host, 2 path, 3 status.
RESPONSE_LINE = (
    rf"^({NON_BLANK}+) - - \[{NON_BLANK}+ [+-][0-9]+\] "
    rf"\"[A-Z]+ ({NON_BLANK}+) HTTP/[0-9]\.[0-9]\" ([0-9]+) (?:[0-9]+|-)\z"
)

# Day of month, English month abbreviation, year, then the time of day.
LOG_TIME_FORMAT = "d/MMM/yyyy:HH:mm:ss"


def is_log_line(line: Column) -> Column:
    """True when the whole line has the accepted shape."""
    return line.rlike(LOG_LINE)


def log_fields(line: Column) -> Column:
    """Array ``[host, time, path, bytes]`` of an accepted line.

    The four groups cannot contain blanks, so one regex replacement that
    joins them with single spaces and a split on spaces recover them all:
    the line is matched once for the test and once for the capture.
    """
    return F.split(F.regexp_replace(line, LOG_LINE, "$1 $2 $3 $4"), " ")


def response_fields(line: Column) -> Column:
    """Array ``[host, path, status]`` of a line of :data:`RESPONSE_LINE`'s shape, as in :func:`log_fields`."""
    return F.split(F.regexp_replace(line, RESPONSE_LINE, "$1 $2 $3"), " ")


def log_time(text: Column) -> Column:
    """Wall-clock time of ``day/Mon/year:hh:mm:ss``; NULL for an impossible or malformed date.

    The CSV reader's timestamp parser is used because it parses straight to
    ``timestamp_ntz`` (no session time zone, so 02:30 on a daylight-saving
    change stays 02:30) and yields NULL instead of failing on a bad value.
    Tab as separator and quoting switched off keep the whole text one field.
    """
    options = {"timestampNTZFormat": LOG_TIME_FORMAT, "sep": "\t", "quote": "", "mode": "PERMISSIVE"}
    return F.from_csv(text, "t TIMESTAMP_NTZ", options).getField("t")
