"""Tag-map helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def merge_tags(*maps) -> Column:
    """Merge tag maps left to right; a later map's value wins on an equal key.

    Keys compare exactly, so ``role`` and ``Role`` are both kept. A null map
    contributes nothing. Earlier entries whose key reappears are filtered out
    first, because ``map_concat`` rejects duplicate keys.
    """
    cols = [F.coalesce(_c(m), F.create_map().cast("map<string,string>")) for m in maps]
    merged = cols[0]
    for nxt in cols[1:]:
        keys = F.map_keys(nxt)
        merged = F.map_concat(F.map_filter(merged, lambda k, v: ~F.array_contains(keys, k)), nxt)
    return merged


def case_clashes(tags) -> Column:
    """``array<struct<key_lower, keys>>``: groups of keys that differ only in letter case."""
    keys = F.map_keys(_c(tags))
    lowered = F.array_distinct(F.transform(keys, lambda k: F.lower(k)))
    groups = F.transform(lowered, lambda lk: F.struct(
        lk.alias("key_lower"), F.array_sort(F.filter(keys, lambda k: F.lower(k) == lk)).alias("keys")))
    return F.filter(groups, lambda g: F.size(g["keys"]) >= 2)
