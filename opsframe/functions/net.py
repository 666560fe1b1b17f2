"""IPv4 addresses and CIDR blocks as 64-bit integers.

Addresses become longs so containment is arithmetic on native columns; text
that is not a dotted IPv4 address (padding aside) becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOTTED = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$"
_CIDR = r"^([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})/([0-9]{1,2})$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ipv4_to_long(text) -> Column:
    """Dotted IPv4 text (trimmed) to its 32-bit value as a long; null when invalid."""
    t = F.trim(_c(text))
    parts = F.split(t, r"\.")
    octets = [F.try_element_at(parts, F.lit(i)).try_cast("long") for i in range(1, 5)]
    valid = t.rlike(_DOTTED)
    for o in octets:
        valid = valid & (o <= 255)
    value = (octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3])
    return F.when(valid, value)


def long_to_ipv4(value) -> Column:
    """A 32-bit value back to dotted text; null stays null."""
    v = _c(value)
    parts = [F.pmod(F.floor(v / F.lit(float(1 << s))), F.lit(256)).cast("string") for s in (24, 16, 8, 0)]
    return F.concat(*[x for part in parts for x in (F.lit("."), part)][1:])


def cidr_address(cidr) -> Column:
    """Stated address of ``a.b.c.d/p`` (not masked)."""
    t = F.trim(_c(cidr))
    return F.when(t.rlike(_CIDR), ipv4_to_long(F.regexp_extract(t, _CIDR, 1)))


def cidr_prefix(cidr) -> Column:
    """Prefix length of ``a.b.c.d/p``; null when invalid or above 32."""
    t = F.trim(_c(cidr))
    p = F.regexp_extract(t, _CIDR, 2).cast("int")
    return F.when(t.rlike(_CIDR) & (p <= 32), p)


def block_size(prefix) -> Column:
    """Addresses in a block of the given prefix length: 2^(32-p)."""
    return F.pow(F.lit(2.0), F.lit(32) - _c(prefix)).cast("long")


def network_of(address, prefix) -> Column:
    """Address masked to the prefix length."""
    size = block_size(prefix)
    return _c(address) - F.pmod(_c(address), size)
