"""Edits expressed as new DataFrames: update, first-match edits, insert-if-absent
and the latest value of a change log.

Parquet files are immutable, so an edit is a transformation whose result is
written as a new version of the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, assignments: Mapping[str, Column], condition: Column | None = None) -> DataFrame:
    """``UPDATE ... SET ... [WHERE]``; every assignment reads the old row."""
    if condition is None:
        return df.withColumns(dict(assignments))
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c) if c in df.columns else F.lit(None))
                           for c, v in assignments.items()})


def _first_match_id(df: DataFrame, condition: Column, id_col: str) -> Column:
    """Lowest matching id as a scalar subquery: computed once, then used as a value."""
    return df.where(condition).agg(F.min(id_col)).scalar()


def update_one(df: DataFrame, condition: Column, assignments: Mapping[str, Column], id_col: str) -> DataFrame:
    """Edit only the first match, by lowest id (``updateOne``); no match changes nothing."""
    hit = F.coalesce(F.col(id_col) == _first_match_id(df, condition, id_col), F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c) if c in df.columns else F.lit(None))
                           for c, v in assignments.items()})


def delete_one(df: DataFrame, condition: Column, id_col: str) -> DataFrame:
    """Remove only the first match, by lowest id (``deleteOne``)."""
    return df.where(F.coalesce(F.col(id_col) != _first_match_id(df, condition, id_col), F.lit(True)))


def first_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """The row with the smallest ``order`` value per key (partial aggregation, no sort)."""
    others = [c for c in df.columns if c not in key]
    packed = F.struct(*[F.col(c) for c in others])
    return (df.groupBy(*key).agg(F.min_by(packed, F.col(order)).alias("_row"))
            .select(*key, *[F.col(f"_row.{c}").alias(c) for c in others]))


def insert_if_absent(target: DataFrame, rows: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """``INSERT ... ON CONFLICT (key) DO NOTHING``: the new rows whose key is unseen.

    Within ``rows`` the earliest row per key wins; rows with a null key are
    skipped, as the key is required. Returns only what would be inserted; the
    caller appends it.
    """
    present = rows
    for k in key:
        present = present.where(F.col(k).isNotNull())
    first = first_per_key(present, key, order_by)
    return first.join(target.select(*key).where(F.col(key[0]).isNotNull()), list(key), "left_anti")


def kv_latest(writes: DataFrame, key: str, value: str, seq: str) -> DataFrame:
    """Current value of each key in a change log (``SET`` then ``GET``)."""
    return writes.groupBy(key).agg(F.max_by(value, seq).alias(value))
