"""Resource inventory operators: current state from an observation log, role
groups, and drift between declared and observed properties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def current_state(observations: DataFrame, key: str, ts: str, count_name: str | None = None) -> DataFrame:
    """Latest observation per key, whatever the arrival order, optionally with the
    number of distinct observation times.

    One aggregation: ``max_by`` keeps the newest row, reduced per task before the
    shuffle, so a resource observed a million times still moves one row per task.
    """
    others = [c for c in observations.columns if c != key]
    aggs = [F.max_by(F.struct(*[F.col(c) for c in others]), F.col(ts)).alias("_row")]
    if count_name:
        aggs.append(F.count_distinct(ts).alias(count_name))
    out = observations.groupBy(key).agg(*aggs)
    cols = [key, *[F.col(f"_row.{c}").alias(c) for c in others]]
    if count_name:
        cols.append(count_name)
    return out.select(*cols)


def inventory_groups(hosts: DataFrame, id_col: str, tag: str, prefix: str, filters: Sequence[Column] = (),
                     tags_col: str = "tags") -> DataFrame:
    """Group hosts by a tag's value into ``<prefix><value>`` groups with sorted members.

    Hosts without the tag (case-sensitive key) or failing a filter are left out.
    """
    value = F.try_element_at(F.col(tags_col), F.lit(tag))
    kept = hosts
    for f in filters:
        kept = kept.where(F.coalesce(f, F.lit(False)))
    return (kept.where(value.isNotNull())
            .groupBy(F.concat(F.lit(prefix), value).alias("group_name"))
            .agg(F.array_sort(F.collect_list(id_col)).alias("hosts"), F.count(F.lit(1)).alias("host_count")))


def _actual(key: Column, tags: str, props: str, tag_prefix: str) -> Column:
    return F.when(key.startswith(tag_prefix),
                  F.try_element_at(F.col(tags), F.substring(key, len(tag_prefix) + 1, 1 << 20))) \
        .otherwise(F.try_element_at(F.col(props), key))


def drift_diff(resources: DataFrame, declared: str = "declared", tags: str = "tags", props: str = "props",
               tag_prefix: str = "tag:") -> DataFrame:
    """Add ``drifted``: the declared entries whose observed value differs.

    A key ``tag:K`` is compared with tag ``K``, any other key with the observed
    property of that name; an absent observed value differs. Undeclared
    properties are ignored. Works per row with higher-order functions, so no
    shuffle is involved.
    """
    differs = F.map_filter(F.col(declared), lambda k, v: ~F.coalesce(
        _actual(k, tags, props, tag_prefix).eqNullSafe(v) & _actual(k, tags, props, tag_prefix).isNotNull(),
        F.lit(False)))
    actual_map = F.transform_values(differs, lambda k, v: _actual(k, tags, props, tag_prefix))
    return resources.withColumns({"drifted": differs, "drifted_actual": actual_map})


def drift_status(state: Column, drifted: Column) -> Column:
    """``DELETED``, ``MODIFIED`` or ``IN_SYNC``."""
    return (F.when(state == "deleted", F.lit("DELETED"))
            .when(F.size(drifted) > 0, F.lit("MODIFIED"))
            .otherwise(F.lit("IN_SYNC")))
