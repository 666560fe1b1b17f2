"""Declared constraints and the checks that enforce them.

Every check returns a DataFrame of violations ``(key_value, column_name, rule)``
so the checks of one table can be unioned and written as one report. A
loader refuses a batch whenever its report is non-empty.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsframe.session import materialize


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent_table: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """Constraints of one table: the ``CREATE TABLE`` of a schema-on-write store."""

    name: str
    schema: T.StructType
    key: str
    not_null: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    allowed_values: Mapping[str, Sequence[str]] = field(default_factory=dict)
    decimal: Mapping[str, tuple[int, int]] = field(default_factory=dict)
    foreign_keys: Sequence[ForeignKey] = ()


_VIOLATION = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("rule", T.StringType()),
])


def _finding(column: str, rule: str):
    return F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"))


def row_findings(spec: TableSpec) -> Column:
    """The row-level rules that a row breaks: not null, length, allowed values, decimal range.

    A null value gets only the ``not_null`` finding.
    """
    checks = []
    for column in spec.not_null:
        checks.append(F.when(F.col(column).isNull(), _finding(column, "not_null")))
    for column, limit in spec.max_length.items():
        checks.append(F.when(F.char_length(F.col(column)) > limit, _finding(column, "max_length")))
    for column, values in spec.allowed_values.items():
        checks.append(F.when(~F.col(column).isin(list(values)), _finding(column, "allowed_values")))
    for column, (precision, scale) in spec.decimal.items():
        bound = F.lit(10 ** (precision - scale)).cast(T.DecimalType(38, scale))
        checks.append(F.when(F.abs(F.col(column).cast(T.DecimalType(38, scale))) >= bound,
                             _finding(column, "decimal_range")))
    return F.array_compact(F.array(*checks)) if checks else F.array().cast("array<struct<column_name:string,rule:string>>")


def check_domains(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Row-level rules in one pass, see :func:`row_findings`: the table is scanned once and not shuffled."""
    return (df.select(F.col(spec.key).alias("key_value"), F.explode(row_findings(spec)).alias("f"))
            .select("key_value", "f.column_name", "f.rule"))


def check_unique(df: DataFrame, keys: Sequence[str], rule: str = "unique") -> DataFrame:
    """Key values found on more than one row (``PRIMARY KEY``/``UNIQUE``); nulls are skipped."""
    cond = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    dup = df.where(cond).groupBy(*keys).count().where(F.col("count") > 1)
    key_value = F.col(keys[0]) if len(keys) == 1 else F.to_json(F.struct(*keys))
    return dup.select(key_value.alias("key_value"), F.lit(",".join(keys)).alias("column_name"),
                      F.lit(rule).alias("rule"))


def check_foreign_keys(child: DataFrame, parent: DataFrame, column: str, parent_column: str,
                       key: str) -> DataFrame:
    """Child rows whose non-null reference has no parent row (``FOREIGN KEY``)."""
    parents = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    orphans = child.where(F.col(column).isNotNull()).join(parents, column, "left_anti")
    return orphans.select(F.col(key).alias("key_value"), F.lit(column).alias("column_name"),
                          F.lit("foreign_key").alias("rule"))


def validate_table(df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]) -> DataFrame:
    """All violations of one table, identical findings collapsed, tagged with the table name."""
    parts = [check_domains(df, spec), check_unique(df, [spec.key])]
    for fk in spec.foreign_keys:
        parts.append(check_foreign_keys(df, parents[fk.parent_table], fk.column, fk.parent_column, spec.key))
    report = reduce(DataFrame.unionByName, parts)
    return report.select(F.lit(spec.name).alias("table_name"), "key_value", "column_name", "rule").distinct()


def refused_batches(df: DataFrame, spec: TableSpec, batch: Sequence[str], parents: Mapping[str, DataFrame],
                    stored: DataFrame) -> DataFrame:
    """The batches, by their ``batch`` columns, with a row that breaks a rule of the table.

    Keys must be unique within a batch and not be ``stored`` yet. All batches are
    checked together, however many there are.
    """
    keyed = df.where(F.col(spec.key).isNotNull())
    broken = [df.where(F.size(row_findings(spec)) > 0),
              keyed.groupBy(*batch, spec.key).count().where("count > 1"),
              keyed.join(stored.select(spec.key), spec.key, "left_semi")]
    for fk in spec.foreign_keys:
        known = parents[fk.parent_table].select(F.col(fk.parent_column).alias(fk.column))
        broken.append(df.where(F.col(fk.column).isNotNull()).join(known, fk.column, "left_anti"))
    return reduce(DataFrame.unionByName, [rows.select(*batch) for rows in broken]).distinct()


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Supply omitted columns (``DEFAULT``); a column that is present keeps its nulls.

    The value ``"now"`` stands for the current timestamp.
    """
    missing = {}
    for column, value in defaults.items():
        if column in df.columns:
            continue
        missing[column] = F.current_timestamp() if value == "now" else F.lit(value)
    return df.withColumns(missing) if missing else df


def assign_ids(df: DataFrame, order_by: Sequence[str], name: str = "id", start: int = 1) -> DataFrame:
    """Consecutive surrogate keys in ``order_by`` order, from ``start`` (``AUTO_INCREMENT``).

    A global ``row_number`` would pull every row into one task. Instead rows are
    range-partitioned on the order, numbered within each partition, and shifted
    by the row counts of the partitions before them. The partitioned rows are
    written out once so the boundaries cannot move between the count and the numbering.
    """
    spark = df.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    ranged = (df.repartitionByRange(parts, *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()))
    ranged = materialize(ranged, "assign_ids")
    # Offsets: one row per partition, so the table is as small as the partition count.
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                         F.min("_local").alias("_first"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (ranged.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local") - F.col("_first") + F.lit(start)).cast("bigint"))
            .drop("_part", "_local", "_offset", "_first"))


def cast_to_spec(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns with their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
