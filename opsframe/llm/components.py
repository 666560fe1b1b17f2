"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Map every node of the links ``a, b`` to the smallest node it is connected with.

    Each round hangs every node with a smaller neighbour on its smallest one,
    shortens the resulting paths by doubling, and replaces both ends of the links by
    their roots; it ends when no link joins two roots. Returns ``node, root`` for
    the nodes that are not roots themselves. Links from a node to itself or with a
    null end join nothing.
    """
    spark = links.sparkSession
    node_type = links.schema["a"].dataType.simpleString()
    roots = spark.createDataFrame([], f"node {node_type}, root {node_type}")
    links = materialize(_joining(links), "component-links")
    while not links.isEmpty():
        parents = materialize(links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root")), "component-parents")
        while not parents.join(parents.select(F.col("node").alias("root")), "root", "left_semi").isEmpty():
            parents = materialize(_lifted(parents, "root", parents), "component-parents")
        roots = materialize(_lifted(roots, "root", parents).unionByName(parents), "component-roots")
        lifted = _lifted(_lifted(links, "high", parents), "low", parents)
        links = materialize(_joining(lifted.toDF("a", "b")), "component-links")
    return roots


def _joining(links: DataFrame) -> DataFrame:
    return (links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())


def _lifted(table: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """``table`` with the values of ``column`` replaced by their parents where they have one."""
    up = parents.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
    return (table.join(up, F.col(column) == F.col("_node"), "left")
            .withColumn(column, F.coalesce("_root", column)).drop("_node", "_root"))
