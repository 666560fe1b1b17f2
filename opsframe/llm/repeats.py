"""Remove long byte strings that occur more than once in a corpus.

Equal strings of ``length`` bytes choose the same anchor inside them, so every text is
divided into runs of string starts by the anchor their strings choose, and only runs
with equal anchors can repeat each other. Runs that are equal as a whole are settled by
their hashes. For the others, those at the edges of repeated passages, an enhanced
suffix array of the runs that share an anchor gives the maximal repeats. An anchor inside
a very common passage can have any number of different runs; these are first divided
into narrower runs with longer anchors, down to single strings, so no array grows with them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsframe.session import materialize

ANCHOR_BYTES = 32
#: Bytes of runs that one suffix array takes together, few enough for the processor's
#: cache; runs of one anchor are never parted.
ARRAY_BYTES = 250_000
#: Bytes of different runs up to which an anchor is left to one suffix array.
CROWD_BYTES = 1_000_000
CHUNK_BYTES = 1 << 19
#: Most runs whose copies are looked up apart from the others.
FREQUENT_RUNS = 10_000


def anchor_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Divide the starts of ``length``-byte strings by the anchor that each string chooses.

    An anchor is the substring with the least hash, the leftmost of equals, so
    the choice depends on the string alone. Returns the runs' first starts, their
    ends, and the anchors' positions.
    """
    size = min(ANCHOR_BYTES, length)
    hashes = data.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    covered, factor = 1, 0x2545F4914F6CDD1D
    while covered < size:  # hashes of twice as many bytes each time
        step = min(covered, size - covered)
        hashes = (hashes[:-step] * np.uint64(factor)) ^ (hashes[step:] >> np.uint64(17)) ^ hashes[step:]
        covered, factor = covered + step, factor * factor % 2**64
    places = np.arange(len(hashes), dtype=np.uint64)
    bits = np.uint64((CHUNK_BYTES + length).bit_length())  # the same for every text, as it decides between near-equal hashes
    least = (hashes * np.uint64(0xD6E8FEB86659FD93) >> bits << bits) | places
    covered, window = 1, length - size + 1
    while covered < window:
        step = min(covered, window - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    anchors = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    firsts = np.concatenate([[0], np.nonzero(np.diff(anchors))[0] + 1])
    return firsts, np.append(firsts[1:], len(anchors)), anchors[firsts]


def text_runs(text: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """``(first start, starts, anchor hash, run hash)`` of all runs of a text, without gaps."""
    import xxhash

    for at in range(0, max(0, len(text) - length + 1), CHUNK_BYTES):
        part = text[at:at + CHUNK_BYTES + length - 1]
        for first, end, anchor in zip(*(x.tolist() for x in anchor_runs(np.frombuffer(part, np.uint8), length))):
            yield (at + first, end - first, _signed(xxhash.xxh3_64_intdigest(part[anchor:anchor + ANCHOR_BYTES])),
                   _signed(xxhash.xxh3_64_intdigest(part[first:end + length - 1])))


def narrower_runs(piece: bytes, length: int, width: int) -> Iterator[tuple[int, int, int, int]]:
    """Divide one run's text into runs of up to ``width`` starts, as ``text_runs`` does.

    Starts are divided by their distance to the anchor. Their new anchor is all that the strings
    of a distance range have in common, so equal strings still get equal anchors.
    """
    import xxhash

    anchor, last = int(anchor_runs(np.frombuffer(piece, np.uint8), length)[2][0]), len(piece) - length
    for part in range((anchor - last) // width, anchor // width + 1):
        nearest = anchor - part * width
        first, end = max(0, nearest - width + 1), min(last, nearest) + 1
        yield (first, end - first, _signed(xxhash.xxh3_64_intdigest(piece[nearest:nearest - width + 1 + length], 1)),
               _signed(xxhash.xxh3_64_intdigest(piece[first:end + length - 1])))


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def suffix_array(texts: list[bytes], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes of several texts in order, with the common prefix of neighbours.

    Returns the joined bytes, the suffixes of at least ``least`` bytes in order, and the
    length that each shares with the one before it. Suffixes end with their text.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    rest = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))  # bytes up to the text's end
    padded = np.append(data, np.zeros(7, np.uint8)).astype(np.uint64)
    key = np.minimum(rest, 7).astype(np.uint64)
    for i in range(7):
        key |= np.where(rest > i, padded[i:i + len(data)], np.uint64(0)) << np.uint64(56 - 8 * i)
    levels, covered = [(7, _ranks(key))], 7
    while covered < sizes.max(initial=0) and levels[-1][1].max(initial=0) + 1 < len(data):
        rank = levels[-1][1]
        after = np.zeros(len(data), np.uint64)  # ended suffixes come first
        after[:-covered or None][rest[:-covered or None] > covered] = (rank[covered:] + 1)[(rest > covered)[:len(data) - covered]]
        covered *= 2
        levels.append((covered, _ranks(rank.astype(np.uint64) << np.uint64(32) | after)))
    order = np.argsort(levels[-1][1], kind="stable")
    order = order[rest[order] >= least]
    shared = np.zeros(len(order), np.int64)
    a, b, open_ = order[:-1].copy(), order[1:].copy(), np.ones(max(0, len(order) - 1), bool)
    for size, rank in reversed(levels):
        left = np.minimum(rest[order[:-1]], rest[order[1:]]) - shared[1:]
        at = np.nonzero(open_ & (left > 0))[0]
        at = at[rank[a[at]] == rank[b[at]]]
        step = np.minimum(size, left[at])
        shared[1 + at] += step
        a[at], b[at] = np.minimum(a[at] + step, len(data) - 1), np.minimum(b[at] + step, len(data) - 1)
    for _ in range(6):  # the last bytes, fewer than the first level's
        left = np.minimum(rest[order[:-1]], rest[order[1:]]) - shared[1:]
        open_ &= (left > 0) & (data[a] == data[b])
        shared[1:] += open_
        a, b = np.minimum(a + open_, len(data) - 1), np.minimum(b + open_, len(data) - 1)
    return data, order, shared


def _ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int32)
    ordered = keys[order]
    ranks[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))[:len(keys)]
    return ranks


def maximal_repeats(texts: list[bytes], least: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(length, places)`` of every repeat of ``least`` bytes or more that can't be
    extended at all its places alike. Places count over the joined texts.

    The intervals of suffixes with a common prefix form a tree; a scan with a stack
    closes them from the longest prefix up. One whose suffixes all follow the same
    byte is part of a longer repeat and is left out.
    """
    data, order, shared = suffix_array(texts, least)
    begins = np.zeros(len(data) + 1, bool)
    begins[np.cumsum([0] + [len(t) for t in texts])] = True
    before = np.where(begins[order], -1, data[order - 1].astype(np.int64)) if len(order) else order
    long = np.nonzero(shared >= least)[0]
    stack: list[list[int]] = []  # [length, first suffix, byte before all of them or -1]

    def close(down_to: int, end: int) -> Iterator[tuple[int, np.ndarray]]:
        while stack and stack[-1][0] > down_to:
            length, first, byte = stack.pop()
            if byte < 0:
                yield length, order[first:end]
            lower = stack[-1][0] if stack else 0
            if down_to > lower:
                stack.append([down_to, first, byte])
            elif stack and stack[-1][2] != byte:
                stack[-1][2] = -1

    previous = -2
    for i, length, byte, byte_before in zip(long.tolist(), shared[long].tolist(), before[long].tolist(), before[long - 1].tolist()):
        if i != previous + 1:
            yield from close(0, previous + 1)
            stack.append([length, i - 1, byte_before])
        elif length < stack[-1][0]:
            yield from close(length, i)
        elif length > stack[-1][0]:
            stack.append([length, i - 1, byte_before])
        if stack[-1][2] != byte:
            stack[-1][2] = -1
        previous = i
    yield from close(0, previous + 1)


def same_text(a: DataFrame, b: DataFrame) -> Column:
    """Rows of one document; those without an id are told apart by their text."""
    return a.doc_id.eqNullSafe(b.doc_id) & (a.text_hash == b.text_hash)


def settle(runs: DataFrame, place: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``runs`` into those that recur as a whole and those still open.

    Open are the runs of an anchor that has different ones, unless all of them recur: one
    ``place`` for each different run, with ``anchor`` and the anchor's ``starts_in_all``.
    """
    key = ["anchor", "run"]
    distinct = materialize(runs.groupBy(*key).agg(F.count("*").alias("copies"), F.min(F.struct(*place)).alias("place")), "distinct-runs")
    mixed = (distinct.groupBy("anchor").agg(F.count("*").alias("runs"), F.min("copies").alias("least"), F.sum("place.starts").alias("starts_in_all"))
             .where("runs > 1 and least = 1"))
    # Each frequent run holds over 1 / FREQUENT_RUNS of all, so there are fewer than that, and no other key is hot.
    often = F.col("copies") * FREQUENT_RUNS > runs.count()
    frequent = F.broadcast(distinct.where(often).where("copies > 1").select(*key))
    others = runs.join(frequent, key, "left_anti").join(distinct.where(~often).where("copies > 1").select(*key), key)
    return (runs.join(frequent, key).unionByName(others),
            distinct.join(mixed, "anchor").select("place.*", "anchor", "runs", "starts_in_all"))


def repeated_spans(docs: DataFrame, length: int, crowd_bytes: int = CROWD_BYTES) -> DataFrame:
    """Byte spans ``doc_id, text_hash, start, end`` covered by repeated strings of ``length`` bytes.

    ``docs`` has ``doc_id, text``. Spans may overlap; together they hold every byte of
    a string of that length that also starts elsewhere, in the same text or another.
    Anchors with over ``crowd_bytes`` of different runs are divided further.
    """
    id_type = docs.schema["doc_id"].dataType
    texts = docs.where(F.octet_length("text") >= length).select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    key = [T.StructField("doc_id", id_type), T.StructField("text_hash", T.LongType())]
    runs_schema = T.StructType([*key, *[T.StructField(c, T.LongType()) for c in ("start", "starts", "anchor", "run")]])

    def divide(batches):
        for batch in batches:
            found = [(i, *run) for i, text in enumerate(batch.column(2)) for run in text_runs(text.as_py().encode(), length)]
            columns = np.array(found, np.int64).reshape(-1, 5).T
            rows = pa.array(columns[0])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), *map(pa.array, columns[1:])],
                                             names=runs_schema.names)

    runs = materialize(texts.mapInArrow(divide, runs_schema), "text-runs")
    copied, open_runs = settle(runs, ["doc_id", "text_hash", "start", "starts"])
    crowded = F.col("starts_in_all") + F.col("runs") * (length - 1) > crowd_bytes
    wanted = materialize(open_runs.groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("start", "starts", "anchor", crowded.alias("crowded"))).alias("runs")), "wanted-runs")
    pieces_schema = T.StructType([*key, T.StructField("start", T.LongType()), T.StructField("anchor", T.LongType()),
                                  T.StructField("crowded", T.BooleanType()), T.StructField("piece", T.BinaryType())])

    def cut(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                text, found = batch.column(2)[i].as_py().encode(), batch.column(3)[i].as_py()
                same = pa.array([i] * len(found), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(same), batch.column(1).take(same),
                     *(pa.array([r[c] for r in found]) for c in ("start", "anchor", "crowded")),
                     pa.array([text[r["start"]:r["start"] + r["starts"] + length - 1] for r in found], pa.binary())],
                    names=pieces_schema.names)

    pieces = materialize(texts.join(wanted, same_text(texts, wanted)).select(texts.doc_id, texts.text_hash, "text", "runs")
                         .mapInArrow(cut, pieces_schema).withColumn("piece_id", F.monotonically_increasing_id()), "run-pieces")
    spans_schema = T.StructType([*key, T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])

    def search(batches):
        held, size, last = [], 0, None
        for batch in batches:
            anchors = batch.column("anchor").to_pylist()
            sizes = [len(piece) for piece in batch.column("piece").to_pylist()]
            begin = 0
            for i, anchor in enumerate(anchors):
                if anchor != last and size >= ARRAY_BYTES:
                    yield covered([*held, batch.slice(begin, i - begin)])
                    held, size, begin = [], 0, i
                size, last = size + sizes[i], anchor
            held.append(batch.slice(begin))
        if held:
            yield covered(held)

    def covered(batches):
        table = pa.Table.from_batches(batches).combine_chunks()
        pieces = table.column("piece").to_pylist()
        edges = np.cumsum([0] + [len(p) for p in pieces])
        change = np.zeros(edges[-1] + 1, np.int64)
        for size, places in maximal_repeats(pieces, length):
            np.add.at(change, places, 1)
            np.add.at(change, places + size, -1)
        inside = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
        cuts = np.zeros(len(inside), bool)
        cuts[edges] = True  # a span ends with its piece
        starts = np.nonzero(inside[1:] & (~inside[:-1] | cuts[:-1]))[0]
        ends = np.nonzero(inside[:-1] & (~inside[1:] | cuts[:-1]))[0]
        ends = ends[np.searchsorted(ends, starts, "right")] if len(starts) else ends[:0]
        rows = np.searchsorted(edges, starts, "right") - 1
        at, take = table.column("start").to_numpy()[rows] - edges[rows], pa.array(rows, pa.int64())
        return pa.RecordBatch.from_arrays([table.column("doc_id").combine_chunks().take(take), table.column("text_hash").combine_chunks().take(take),
                                           pa.array(starts + at), pa.array(ends + at)], names=spans_schema.names)

    few = pieces.where("not crowded").drop("crowded", "piece_id")
    spans = few.repartition(F.col("anchor")).sortWithinPartitions("anchor").mapInArrow(search, spans_schema)
    span = ["doc_id", "text_hash", "start", (F.col("start") + F.col("starts") + length - 1).alias("end")]
    narrow_schema = T.StructType([T.StructField("piece_id", T.LongType()), *runs_schema])

    def narrow(width):
        def run(batches):
            for batch in batches:
                found = [(i, *part) for i, piece in enumerate(batch.column("piece")) for part in narrower_runs(piece.as_py(), length, width)]
                rows, first, *columns = np.array(found, np.int64).reshape(-1, 5).T
                columns = [batch.column("start").to_numpy()[rows] + first, *columns]
                yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(rows)) for c in ("piece_id", "doc_id", "text_hash")),
                                                  *map(pa.array, columns)], names=narrow_schema.names)
        return run

    crowd = pieces.where("crowded").drop("crowded", "anchor")
    for width in (length // 16 + 1, 1):  # runs of one start are equal as a whole or not at all
        parts = materialize(crowd.mapInArrow(narrow(width), narrow_schema), "narrower-runs")
        same, open_parts = settle(parts, ["piece_id", "start", "starts"])
        spans = spans.unionByName(same.select(*span))
        inner = open_parts.select("piece_id", F.col("start").alias("from"), "starts")
        crowd = pieces.join(inner, "piece_id").select(
            "piece_id", "doc_id", "text_hash", F.col("from").alias("start"),
            F.substring("piece", (F.col("from") - F.col("start") + 1).cast("int"), (F.col("starts") + length - 1).cast("int")).alias("piece"))
    return spans.unionByName(copied.select(*span))


def without_repeats(docs: DataFrame, length: int = 400, crowd_bytes: int = CROWD_BYTES) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Texts are judged as given, in UTF-8, and never joined. Returns ``doc_id, n_bytes, kept,
    n_removed, n_spans`` for every row of ``doc_id, text``: the bytes that stay and the number
    of removed stretches. A null text is an empty one; repeated rows repeat each other.
    ``crowd_bytes`` bounds what one task compares at a time, not the result.
    """
    spans = materialize(repeated_spans(docs, length, crowd_bytes).groupBy("doc_id", "text_hash")
                        .agg(F.collect_set(F.struct("start", "end")).alias("spans")), "repeated-spans")
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n_bytes", T.LongType()),
                           T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())])

    def remove(batches):
        for batch in batches:
            kept, sizes, counts = [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                data, parts, end, stretches = (text.as_py() or "").encode(), [], 0, 0
                for span in sorted((s["start"], s["end"]) for s in found.as_py() or ()):
                    if span[0] > end or not stretches:
                        parts.append(data[end:span[0]])
                        stretches += 1
                    end = max(end, span[1])
                kept.append(b"".join([*parts, data[end:]]))
                sizes.append(len(data))
                counts.append(stretches)
            removed = [size - len(rest) for size, rest in zip(sizes, kept)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()),
                                              pa.array(removed, pa.int64()), pa.array(counts, pa.int64())], names=schema.names)

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return keyed.join(spans, same_text(keyed, spans), "left").select(keyed.doc_id, "text", "spans").mapInArrow(remove, schema)
