"""Pattern filters, first matches and counts whose null and repeat semantics several jobs share."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_pattern(df: DataFrame, column: str, regex: str | None = None,
                   glob: str | None = None) -> DataFrame:
    """Keep rows matching a Java regular expression or a ``*``/``?`` wildcard."""
    if regex is not None:
        return df.where(F.col(column).rlike(regex))
    like = (glob or "*").replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    like = like.replace("*", "%").replace("?", "_")
    return df.where(F.col(column).like(like))


def count_related(parent: DataFrame, child: DataFrame, parent_key: str, child_fk: str,
                  child_key: str, labels: Sequence[str], name: str = "count") -> DataFrame:
    """Children per parent row, zero included (``COUNT(child) ... LEFT JOIN``).

    The child side is aggregated before the join, so the join sees one row per
    parent key however skewed the children are, and a child key listed twice
    counts once.
    """
    counts = (child.where(F.col(child_fk).isNotNull())
              .groupBy(F.col(child_fk).alias(parent_key))
              .agg(F.count_distinct(child_key).alias(name)))
    return (parent.select(parent_key, *labels)
            .join(counts, parent_key, "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint")))


def find_one(df: DataFrame, condition: Column | None, id_col: str) -> DataFrame:
    """First match by lowest id, or no row (``findOne``)."""
    matches = df if condition is None else df.where(condition)
    return matches.orderBy(F.col(id_col)).limit(1)


def table_census(tables: Mapping[str, DataFrame], name_col: str = "table_name",
                 count_col: str = "row_count") -> DataFrame:
    """One ``(table, count)`` row per table, by ``UNION ALL`` of global counts."""
    parts = [df.agg(F.count(F.lit(1)).alias(count_col))
             .select(F.lit(label).alias(name_col), F.col(count_col))
             for label, df in tables.items()]
    return reduce(DataFrame.unionAll, parts)
