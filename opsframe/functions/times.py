"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def hour_bucket(ts) -> Column:
    """Whole hours since the epoch: a cheap, fine-grained bucket for splitting hot keys."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR))


def minute_bucket(ts) -> Column:
    """Whole minutes since the epoch, for keys with very many rows an hour."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(60_000_000))


def format_utc(ts, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format a timestamp as UTC wall-clock text (the session zone is UTC in jobs)."""
    return F.date_format(_col(ts), pattern)


def parse_utc(text, pattern: str) -> Column:
    """Parse wall-clock text that carries no zone, reading it as UTC."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit(" +0000")), F.lit(pattern + " Z"))
