"""Website probe classification and the probe log line format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsframe.functions.times import format_utc


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify_probe(exit_code, http_code) -> Column:
    """``DOWN`` for a failed connection (any non-zero exit) whatever the code;
    ``UP`` for HTTP 200-399 (redirects count as up); ``WARN`` otherwise."""
    exit_code, http_code = _c(exit_code), _c(http_code)
    return (F.when(exit_code != 0, F.lit("DOWN"))
            .when(http_code.between(200, 399), F.lit("UP"))
            .otherwise(F.lit("WARN")))


def probe_line(ts, status, target, exit_code, http_code) -> Column:
    """``[yyyy-MM-dd HH:mm:ss] STAT | target | detail`` with the status padded to four
    characters; the detail is the curl exit code for ``DOWN``, else the HTTP code."""
    status = _c(status)
    detail = F.when(status == "DOWN",
                    F.concat(F.lit("Connection failed (curl exit code: "),
                             F.coalesce(_c(exit_code).cast("string"), F.lit("")), F.lit(")"))) \
        .otherwise(F.concat(F.lit("HTTP "), F.coalesce(_c(http_code).cast("string"), F.lit(""))))
    return F.concat(F.lit("["), format_utc(ts), F.lit("] "), F.rpad(status, 4, " "), F.lit(" | "),
                    F.coalesce(_c(target), F.lit("")), F.lit(" | "), detail)
