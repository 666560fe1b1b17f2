"""Pack tokenised documents into sequences of a fixed capacity with little padding.

Documents are cut into pieces of at most the capacity. Only the histogram of
piece lengths, which has one entry per length, reaches the driver: there
shortest-pack-first places the lengths from longest to shortest, a whole count at
a time, and the pieces look their places up by their rank among equal lengths.
"""

from __future__ import annotations

import base64
import json
import re
from collections import defaultdict
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsframe.llm.numbering import number_within
from opsframe.session import materialize

#: Splits text before byte-pair merges; belongs to the rank files it is used with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space of this length can exhaust the stack of the pattern's matcher.
LONG_SPACE = re.compile(r"\s{50000}")


@lru_cache(maxsize=2)
def _encoder(ranks: bytes, tokenizer: str):
    """A function from a text to its ids.

    The rank file's encoder is several times faster than the tokenizer of the same vocabulary, which is left the texts with very long white space.
    """
    import tiktoken
    from tokenizers import Tokenizer

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    added = {token["content"]: token["id"] for token in json.loads(tokenizer)["added_tokens"]}
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens=added)
    whole = cache(lambda: Tokenizer.from_str(tokenizer))

    def encode(text: str) -> np.ndarray:
        if LONG_SPACE.search(text):
            return np.array(whole().encode(text, add_special_tokens=False).ids, "<u4")
        return fast.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)

    return encode


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenise ``doc_id, text`` and cut each document into pieces of at most ``capacity`` ids.

    ``ranks_file`` is a byte-pair rank file (base64 token and rank per line), read
    here and sent along with the tasks, as is the tokenizer's ``.json`` file beside it. Added
    tokens, such as ``<|endoftext|>``, have ids of their own in texts too. Every document ends with ``end_id``; a
    null or empty text is that id alone. One row per piece: ``doc_id``, ``start``
    (ids of the document before it), ``length``, ``doc_tokens`` (ids of the whole
    document) and ``ids`` (little-endian unsigned 32-bit ids). Repeated rows are
    packed as often as they occur; other columns are ignored.
    """
    ranks = Path(ranks_file).read_bytes()
    tokenizer = Path(ranks_file).with_suffix(".json").read_text("utf-8")
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("start", T.LongType()),
                           T.StructField("length", T.LongType()), T.StructField("doc_tokens", T.LongType()),
                           T.StructField("ids", T.BinaryType())])

    def cut(batches):
        encode, end = _encoder(ranks, tokenizer), np.array([end_id], "<u4")
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows, starts, lengths, totals, ids = [], [], [], [], []
                for i, text in enumerate(part.column(1)):
                    tokens = np.concatenate([encode(text.as_py() or ""), end])
                    for start in range(0, len(tokens), capacity):
                        piece = tokens[start:start + capacity]
                        rows.append(i)
                        starts.append(start)
                        lengths.append(len(piece))
                        totals.append(len(tokens))
                        ids.append(piece.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()), pa.array(ids, pa.binary())],
                    names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def plan_packs(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Shortest-pack-first over a histogram of lengths.

    Returns runs ``(length, first_rank, end_rank, per_pack, first_sequence,
    offset)``: the pieces of that length with a rank in the range fill consecutive
    sequences, ``per_pack`` in each, from the given offset on. Packs alike in
    free space are kept as ranges of sequence numbers with a count, so the work
    depends on the number of lengths, not of documents.
    """
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free space -> (first sequence, packs)
    runs, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            space = max(free, default=0)
            if space < length:
                packs = -(-left // (capacity // length))
                free[capacity].append((sequences, packs))
                sequences, space = sequences + packs, capacity
            first, packs = free[space].pop()
            if not free[space]:
                del free[space]
            next_space = max(free, default=0)  # fill the shortest packs until others are the shortest
            each = min(space // length, max(space - next_space, 0) // length + 1, left)
            filled = min(packs, left // each)
            if filled < packs:
                free[space].append((first + filled, packs - filled))
            if space > each * length:
                free[space - each * length].append((first, filled))
            runs.append((length, rank, rank + filled * each, each, first, capacity - space))
            rank, left = rank + filled * each, left - filled * each
    return runs


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` (1 to ``capacity``); its
    other columns pass through. The pieces of a sequence follow each other from
    offset 0 without gaps, and together never exceed the capacity.
    """
    spark = pieces.sparkSession
    stored = materialize(pieces.select("doc_id", "start", "length", F.struct("*").alias("piece")), "pack-pieces")
    histogram = {r.length: r["count"] for r in stored.groupBy("length").count().collect()}
    runs = spark.createDataFrame(plan_packs(histogram, capacity), "run_length long, first_rank long, end_rank long, "
                                 "per_pack long, first_sequence long, first_offset long")
    ranked = number_within(stored, ["length"], ["doc_id", "start"], "rank")
    nth = F.col("rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(runs), (F.col("length") == F.col("run_length"))
                        & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
            .select("piece.*", (F.col("first_sequence") + F.floor(nth / F.col("per_pack"))).alias("sequence_id"),
                    (F.col("first_offset") + nth % F.col("per_pack") * F.col("length")).alias("offset")))
