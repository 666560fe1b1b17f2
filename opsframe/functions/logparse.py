"""Column expressions that read the shipped log formats.

* web access log: combined format followed by ``rt=<seconds>``;
* ``auth.log`` and ``syslog``: a leading RFC 3339 time;
* website monitor: ``[yyyy-MM-dd HH:mm:ss] STATUS | url | detail``.

A line that does not parse yields nulls rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsframe.functions.times import parse_utc

# Combined log format: client, ident, user, [time], "request", status, bytes, "referer", "agent".
COMBINED = r'^(\S+) (\S+) (\S+) \[([^\]]+)\] "([^"]*)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"'
ACCESS_TIME = r"\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]"
REQUEST_TIME = r" rt=([0-9]+(?:\.[0-9]+)?)\s*$"
RFC3339_PREFIX = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2}))"
PROBE_LINE = r"^\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\] ([^|]*)\|([^|]*)\|(.*)$"
FAILED_LOGIN = "Failed password for"
LOGIN_SOURCE = r" from ([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}) port"

ACCESS_LOG = "/var/log/nginx/access.log"
AUTH_LOG = "/var/log/auth.log"
SYSLOG = "/var/log/syslog"
PROBE_LOG = "/var/log/website-monitor.log"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract(line, pattern: str, group: int) -> Column:
    """Regex group, or null when the line does not match."""
    line = _c(line)
    return F.when(line.rlike(pattern), F.regexp_extract(line, pattern, group))


def access_time(line) -> Column:
    """Event time from the bracketed ``dd/MMM/yyyy:HH:mm:ss Z`` field."""
    return F.try_to_timestamp(extract(line, ACCESS_TIME, 1), F.lit("dd/MMM/yyyy:HH:mm:ss Z"))


def rfc3339_time(line) -> Column:
    """Event time from a leading RFC 3339 timestamp."""
    return F.try_to_timestamp(extract(line, RFC3339_PREFIX, 1))


def probe_time(line) -> Column:
    """Event time from a leading ``[yyyy-MM-dd HH:mm:ss]`` in UTC."""
    return parse_utc(extract(line, PROBE_LINE, 1), "yyyy-MM-dd HH:mm:ss")


def event_time(path, line) -> Column:
    """Event time of a line according to the file it came from."""
    path = _c(path)
    return (F.when(path == ACCESS_LOG, access_time(line))
            .when(path.isin(AUTH_LOG, SYSLOG), rfc3339_time(line))
            .when(path == PROBE_LOG, probe_time(line)))


def access_fields(line) -> dict[str, Column]:
    """Parsed access-log fields; all null unless the line is in combined format
    with a readable time."""
    ok = _c(line).rlike(COMBINED)
    ts = F.try_to_timestamp(F.regexp_extract(_c(line), COMBINED, 4), F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    valid = ok & ts.isNotNull()
    return {
        "client_ip": F.when(valid, F.regexp_extract(_c(line), COMBINED, 1)),
        "event_time": F.when(valid, ts),
        "request": F.when(valid, F.regexp_extract(_c(line), COMBINED, 5)),
        "status": F.when(valid, F.regexp_extract(_c(line), COMBINED, 6).cast("int")),
        "request_time": F.when(valid, extract(line, REQUEST_TIME, 1).cast("double")),
    }


def probe_fields(line) -> dict[str, Column]:
    """Parsed website-monitor fields; all null unless the line has the probe form."""
    ts = probe_time(line)
    ok = _c(line).rlike(PROBE_LINE) & ts.isNotNull()
    detail = F.regexp_extract(_c(line), PROBE_LINE, 4)
    return {
        "ts": F.when(ok, ts),
        "status": F.when(ok, F.trim(F.regexp_extract(_c(line), PROBE_LINE, 2))),
        "url": F.when(ok, F.trim(F.regexp_extract(_c(line), PROBE_LINE, 3))),
        "http_code": F.when(ok, extract(detail, r"HTTP ([0-9]+)", 1).try_cast("int")),
        "exit_code": F.when(ok, extract(detail, r"curl exit code: ([0-9]+)", 1).try_cast("int")),
    }


def failed_login_ip(line) -> Column:
    """Source address of an SSH ``Failed password`` line, else null."""
    return F.when(_c(line).contains(FAILED_LOGIN), extract(line, LOGIN_SOURCE, 1))
