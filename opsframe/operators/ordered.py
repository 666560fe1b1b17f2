"""Ordered per-key computations that stay balanced when one key is huge.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so a
key holding a third of the data becomes a third of the job on one core. The
helpers here split each key into time buckets: the window runs per
``(key, bucket)``, and what crosses a bucket boundary (a running total, the
last row) is carried by a small per-bucket table -- one row per key and bucket
-- that is itself windowed and joined back.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsframe.session import materialize


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null keys as equal; keeps the left key columns."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` (compared left to right) per key.

    ``max_by`` is an aggregate, so each task first reduces its own rows to one
    per key before the shuffle: a hot key moves one row per task, not all rows.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    rank = F.struct(*[F.col(c) for c in order])
    return (df.groupBy(*keys).agg(F.max_by(packed, rank).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]))


def running(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column,
            aggregates: Mapping[str, tuple[str, Column]]) -> DataFrame:
    """Running ``sum`` or ``max`` per key in ``order``, inclusive of the current row.

    ``aggregates`` maps an output name to ``("sum" | "max" | "min", expression)``.
    ``bucket`` must be non-decreasing in ``order`` (for example the hour of the
    ordering timestamp).
    """
    b = df.withColumn("_bucket", bucket)
    b = b.withColumns({f"_v_{n}": e for n, (_, e) in aggregates.items()})
    fn = {"sum": F.sum, "max": F.max, "min": F.min}
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = b.withColumns({f"_l_{n}": fn[k](f"_v_{n}").over(w) for n, (k, _) in aggregates.items()})
    totals = b.groupBy(*keys, "_bucket").agg(*[fn[k](f"_v_{n}").alias(f"_t_{n}")
                                               for n, (k, _) in aggregates.items()])
    wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, "_bucket", *[fn[k](f"_t_{n}").over(wb).alias(f"_o_{n}")
                                              for n, (k, _) in aggregates.items()])
    joined = null_safe_join(local, carry, [*keys, "_bucket"])
    outs = {}
    for n, (k, _) in aggregates.items():
        if k == "sum":
            outs[n] = F.coalesce(F.col(f"_o_{n}"), F.lit(0)) + F.col(f"_l_{n}")
        elif k == "max":
            outs[n] = F.greatest(F.col(f"_o_{n}"), F.col(f"_l_{n}"))
        else:
            outs[n] = F.least(F.col(f"_o_{n}"), F.col(f"_l_{n}"))
    drop = ["_bucket"] + [f"_{p}_{n}" for n in aggregates for p in ("v", "l", "o")]
    return joined.withColumns(outs).drop(*drop)


def previous_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str],
                    bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>``: the value of ``c`` on the previous row of the same key in ``order``.

    The first row of a bucket takes the last row of the key's previous non-empty
    bucket; the first row of a key gets nulls.
    """
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*[F.col(c) for c in order])
    local = b.withColumns({f"_lag_{c}": F.lag(c).over(w) for c in columns}) \
             .withColumn("_first", F.row_number().over(w) == 1)
    last = b.groupBy(*keys, "_bucket").agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*[F.col(c) for c in order])).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    carry = last.select(*keys, "_bucket", F.lag("_last").over(wb).alias("_carry"))
    joined = null_safe_join(local, carry, [*keys, "_bucket"])
    outs = {f"{prefix}{c}": F.when(F.col("_first"), F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}"))
            for c in columns}
    return joined.withColumns(outs).drop("_bucket", "_first", "_carry", *[f"_lag_{c}" for c in columns])


def newest_before(df: DataFrame, samples: DataFrame, keys: Sequence[str], at: str, ts: str, bucket: Callable[[Column], Column]) -> DataFrame:
    """Add to each row the newest sample of its key at or before the time ``at``, as a struct ``sample``.

    ``samples`` holds ``keys``, ``ts`` and further columns; of several at one time the greatest counts. Rows with a null key or without a
    sample get null. Both sides go through one running maximum, so neither a busy key nor a long gap gathers rows in a task.
    """
    sample = F.struct(ts, *[c for c in samples.columns if c not in (*keys, ts)])
    rows = df.select(*keys, F.col(at).alias("_time"), F.lit(1).alias("_kind"), F.struct("*").alias("_row"))
    found = samples.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])).select(
        *keys, F.col(ts).alias("_time"), F.lit(0).alias("_kind"), sample.alias("_sample"))
    both = running(materialize(rows.unionByName(found, allowMissingColumns=True), "rows-and-samples"), keys, [F.col("_time"), F.col("_kind")],
                   bucket("_time"), {"sample": ("max", F.col("_sample"))})
    return both.where("_kind = 1").select("_row.*", "sample")


def sequence_numbers(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column,
                     name: str = "seq") -> DataFrame:
    """1, 2, 3... per key in ``order`` (a ``row_number`` that splits hot keys)."""
    return running(df, keys, order, bucket, {name: ("sum", F.lit(1).cast("bigint"))})
