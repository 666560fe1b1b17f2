"""The operators applied to the tables below a folder, each a function ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.llm.decontaminate import benchmark_matches
from opsframe.llm.infill import fill_in_middle, restored
from opsframe.llm.language import fit, identify
from opsframe.llm.licenses import license_matches
from opsframe.llm.lines import without_boilerplate
from opsframe.llm.negatives import hard_negatives
from opsframe.llm.neighbours import nearest
from opsframe.llm.packing import pack, token_pieces
from opsframe.llm.pivots import near_vectors
from opsframe.llm.repeats import without_repeats
from opsframe.llm.secrets import BASE_KINDS, find_secrets
from opsframe.llm.sharding import shard_by_size
from opsframe.llm.simhash import near_duplicates

#: Rank file of the tokenizer, in the folder that TOKENIZER_DIR names.
RANKS = "byte_bpe_50k.tiktoken"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices that documents contain, with their place."""
    return license_matches(documents(spark, root))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item or a near copy of one."""
    return benchmark_matches(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack ``doc_id, text`` into sequences of 2048 ids; ``ids_crc32`` identifies each piece's ids."""
    pieces = token_pieces(docs, f"{tokenizers or os.environ['TOKENIZER_DIR']}/{RANKS}")
    return (pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as training sequences with little padding."""
    return pack_documents(documents(spark, root))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, equal texts together."""
    return (shard_by_size(documents(spark, root), 24)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, and how many of them look live.

    The documents name one origin, their source, which stands for repository and owner.
    """
    source = F.col("source")
    found = find_secrets(documents(spark, root).select("doc_id", source.alias("repository"), source.alias("owner"), "text"))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    base = F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s.live)).cast("long").alias("n_live"))


def site_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that recur over their source."""
    return without_boilerplate(documents(spark, root).select("doc_id", "source", "text"), "source")


def embeddings(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/embeddings.parquet")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest vectors by cosine for every fiftieth vector id."""
    return nearest(embeddings(spark, root), F.col("vec_id") % 50 == 0, 5)


def training_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth vector id and its 5 nearest vectors of the same label.

    Every seventh vector gets a wrong label first, so that labels don't just repeat the clusters.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(embeddings(spark, root).withColumn("label", label), F.col("vec_id") % 100 == 0)


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.95 or more."""
    return near_vectors(embeddings(spark, root), 0.95)


def infill_examples(spark: SparkSession, root: str) -> DataFrame:
    """All documents as fill-in-the-middle examples, by the hashes of the output and of the text restored from it."""
    return (fill_in_middle(documents(spark, root))
            .select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
                    F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, kept from training to measure accuracy."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from those that aren't held out."""
    docs = documents(spark, root)
    network = fit(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(F.col("text"), network).alias("predicted"))
            .select("doc_id", "held_out", "predicted.*"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of 4-word shingles are linked by up to 4 bits."""
    return (near_duplicates(documents(spark, root), 4, 4)
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the 400-byte strings that also start elsewhere.

    ``text`` is what stays, with a replacement character where a cut parts the bytes of one.
    """
    return (without_repeats(documents(spark, root))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                    F.make_valid_utf8(F.col("kept").cast("string")).alias("text")))
