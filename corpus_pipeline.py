"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, root)``, works on everything its predecessor kept, and
returns documents with their columns; the last returns the packed pieces. ``run``
stores every stage as Parquet, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.llm.decontaminate import benchmark_matches
from opsframe.llm.language import UNDETERMINED, fit, identify
from opsframe.llm.lines import without_boilerplate
from opsframe.llm.queries import documents, pack_documents
from opsframe.llm.simhash import near_duplicates
from opsframe.session import materialize


def row_key(docs: DataFrame) -> Column:
    """Tells documents apart by id and text, as different texts may share an id or have none."""
    # The type is that of stored keys, which may be null, so that joins with them need no other shuffle.
    return F.struct("doc_id", F.xxhash64("text")).cast(f"struct<doc_id:{docs.schema['doc_id'].dataType.simpleString()},text_hash:bigint>")


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a language: no text or no letters. ``lang`` becomes the predicted one, learned from all labels together."""
    predicted = docs.select(F.struct("*").alias("row"), identify(F.col("text"), fit(docs)).lang_pred.alias("predicted"))
    return predicted.where(F.col("predicted") != UNDETERMINED).select(
        *[F.col("predicted").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def unrepeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the lines that recur over a source; documents made of nothing else go."""
    cleaned = without_boilerplate(docs, "source").where((F.col("lines_removed") == 0) | (F.trim("text") != ""))
    return cleaned.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and of repeated rows one."""
    keyed = docs.withColumn("_key", row_key(docs))
    groups = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), 4, 4)
    kept = materialize(groups.where("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct(), "kept-documents")
    # Both steps use one shuffle of the texts, by key.
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    keyed = docs.withColumn("_key", row_key(docs))
    found = benchmark_matches(keyed.select(F.col("_key").alias("doc_id"), "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    leaked = materialize(found.select(F.col("doc_id").alias("_key")).distinct(), "contaminated")
    return keyed.join(leaked, "_key", "left_anti").select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs)


STAGES = [("language", known_language), ("lines", unrepeated_lines), ("near duplicates", one_of_each),
          ("benchmarks", without_benchmarks), ("packing", sequences)]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
