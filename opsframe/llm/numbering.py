"""Gapless numbering inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each ``keys`` combination from 0 without gaps, in column ``name``.

    Rows are dealt to lanes by a hash of the ``order`` columns, numbered inside
    their lane and shifted by the rows of the lanes before it, so one
    combination may hold most of the table without meeting in one task. Rows
    equal in ``order`` get different numbers in any order. ``keys`` must not be
    null. ``df`` is read twice: pass a stored table, not a long plan.
    """
    lanes = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laned = df.withColumn("_lane", F.pmod(F.xxhash64(*order), F.lit(lanes)))
    before = Window.partitionBy(*keys).orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (laned.groupBy(*keys, "_lane").agg(F.count("*").alias("_rows"))
               .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows"))
    inside = F.row_number().over(Window.partitionBy(*keys, "_lane").orderBy(*order)) - 1
    return (laned.withColumn("_inside", inside).join(offsets, [*keys, "_lane"])
            .withColumn(name, F.col("_inside") + F.col("_before")).drop("_lane", "_inside", "_before"))
