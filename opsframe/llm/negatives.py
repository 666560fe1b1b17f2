"""Mine hard negatives for contrastive training with randomly rotated one-bit codes.

Every vector keeps the signs of its rotated components, its inner product with that code
(the alignment) and the length of what the code misses (the residual). Popcounts over the
bits of an anchor's rotated components estimate inner products, and the
Cauchy-Schwarz inequality turns the missed parts into an interval that always
holds the true score. Rows whose interval can still matter are scored in integers.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsframe.llm.neighbours import rotation
from opsframe.session import materialize

#: Components are scaled by this and rounded down, so scores are exact.
SCALE = 256
#: Bits kept of an anchor's rotated components.
PLANES = 6
#: Anchors sent to the tasks at a time; more take more passes over the codes.
ANCHORS_PER_PASS = 8192
ROWS_AT_A_TIME = 2048
BEST_SCHEMA = "slot long, vec_id long, score long, row long"


class Codes(NamedTuple):
    """Rows of an index: integer vectors and their one-bit codes."""

    row: np.ndarray
    vec_id: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    bits: np.ndarray
    alignment: np.ndarray
    residual: np.ndarray

    def part(self, at: slice) -> Codes:
        return Codes(*(column[at] for column in self))


def words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def index_vectors(vectors: DataFrame, dims: int) -> DataFrame:
    """Integer vectors with code, alignment and residual, for rows of ``dims`` finite values and a label."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                values = batch.column(3).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
                whole = np.floor(SCALE * values)
                rotated = whole @ rotation(dims)
                alignment = np.abs(rotated).sum(1) / np.sqrt(dims)
                residual = np.sqrt(np.maximum((whole**2).sum(1) - alignment**2, 0))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:3], *(pa.array([r.tobytes() for r in rows], pa.binary()) for rows in (whole, words(rotated > 0))),
                     pa.array(alignment), pa.array(residual)], names=list(Codes._fields))

    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("label").isNotNull() & whole & (F.size("embedding") == dims))
            .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
            .mapInArrow(run, "row long, vec_id long, label long, vector binary, bits binary, alignment double, residual double"))


def codes(batch: pa.RecordBatch | pa.Table) -> Codes:
    def column(name):
        values = batch.column(name)
        return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values

    return Codes(*(np.frombuffer(b"".join(column(c).to_pylist()), t).reshape(batch.num_rows, -1) if t else column(c).to_numpy()
                   for c, t in zip(Codes._fields, (None, None, None, np.float64, np.uint64, None, None))))


class Anchors:
    """Anchors with the bit planes of their rotated components."""

    def __init__(self, rows: Codes):
        self.rows, dims = rows, rows.vector.shape[1]
        rotated = rows.vector @ rotation(dims)
        self.low = rotated.min(1)
        self.step = np.maximum((rotated.max(1) - self.low) / (2**PLANES - 1), 1e-300)
        levels = np.rint((rotated - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes = [words(levels >> i & 1) for i in range(PLANES)]
        kept = self.low[:, None] + self.step[:, None] * levels
        self.total, self.lost = kept.sum(1), np.linalg.norm(rotated - kept, axis=1)
        self.norm = np.linalg.norm(rotated, axis=1)

    def intervals(self, rows: Codes) -> tuple[np.ndarray, np.ndarray]:
        """Bounds on every row's inner product with every anchor."""
        root = np.sqrt(rows.vector.shape[1])
        ones = np.bitwise_count(rows.bits).sum(1, dtype=np.float64)
        inside = np.zeros((len(rows.row), len(self.norm)))
        for i, plane in enumerate(self.planes):
            for word in range(plane.shape[1]):
                inside += np.bitwise_count(rows.bits[:, word, None] & plane[:, word]) * float(1 << i)
        on_code = (2 * (ones[:, None] * self.low + inside * self.step) - self.total) / root  # anchor times unit code
        missed = np.sqrt(np.maximum(self.norm**2 - np.maximum(np.abs(on_code) - self.lost, 0)**2, 0))
        middle = rows.alignment[:, None] * on_code
        length = rows.alignment + rows.residual
        slack = rows.alignment[:, None] * self.lost + rows.residual[:, None] * missed + 1e-9 * length[:, None] * self.norm
        return middle - slack, middle + slack


class Best:
    """The ``k`` best rows of every slot: largest score first, then smallest id."""

    def __init__(self, slots: int, k: int):
        self.k, self.bar = k, np.full(slots, -np.inf)
        self.found = np.zeros(0, [("slot", np.int64), ("score", np.int64), ("vec_id", np.int64), ("row", np.int64)])

    def add(self, slots: np.ndarray, scores: np.ndarray, rows: np.ndarray, index: Codes) -> None:
        if not len(slots):
            return
        new = np.zeros(len(slots), self.found.dtype)
        new["slot"], new["score"], new["vec_id"], new["row"] = slots, scores, index.vec_id[rows], index.row[rows]
        both = np.concatenate([self.found, new])
        both = both[np.lexsort((both["row"], both["vec_id"], -both["score"], both["slot"]))]
        first = np.searchsorted(both["slot"], both["slot"])
        place = np.arange(len(both)) - first
        self.found = both[place < self.k]
        last = both[place == self.k - 1]
        self.bar[last["slot"]] = last["score"]

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(self.found[c]) for c in ("slot", "vec_id", "score", "row")],
                                          names=["slot", "vec_id", "score", "row"])


def slices(rows: int):
    """Few rows first: their scores set bars that save the later ones work."""
    at, size = 0, 64
    while at < rows:
        yield slice(at, at + size)
        at, size = at + size, min(2 * size, ROWS_AT_A_TIME)


def score_open(anchors: Anchors, rows: Codes, open_: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Integer scores of the open pairs: the rows and anchors that have any, and their table of scores, NaN where closed."""
    at, to = np.nonzero(open_.any(1))[0], np.nonzero(open_.any(0))[0]
    scores = rows.vector[at] @ anchors.rows.vector[to].T
    return at, to, np.where(open_[np.ix_(at, to)], scores, np.nan)


def search_positives(anchors: Codes, k: int):
    """Each anchor's best rows of its own label; the anchor's place is the slot."""

    def run(batches):
        known, best = Anchors(anchors), Best(len(anchors.row), k)
        for batch in batches:
            for part in slices(batch.num_rows):
                rows = codes(batch.slice(part.start, part.stop - part.start))
                open_ = (known.intervals(rows)[1] >= best.bar) & (rows.label[:, None] == anchors.label) & (rows.row[:, None] != anchors.row)
                at, to, scores = score_open(known, rows, open_)
                i, j = np.nonzero(scores >= best.bar[to])
                best.add(to[j], scores[i, j], at[i], rows)
        yield best.batch()
    return run


def search_negatives(anchors: Codes, positives: np.ndarray, floor: tuple[int, int], k: int):
    """Each positive's best rows of other labels between its floor and its own score.

    ``positives`` has a row of scores per anchor, NaN where there are fewer.
    The slot is the place in that table.
    """
    least = np.ceil(positives * floor[0] / floor[1] - 1e-6)
    highest = np.fmax.reduce(positives, axis=1, initial=-np.inf)

    def run(batches):
        known, best = Anchors(anchors), Best(positives.size, k)
        for batch in batches:
            for part in slices(batch.num_rows):
                rows = codes(batch.slice(part.start, part.stop - part.start))
                needed = np.fmax(least, best.bar.reshape(positives.shape))
                low, high = known.intervals(rows)
                open_ = (low <= highest) & (high >= np.fmin.reduce(needed, axis=1, initial=np.inf)) & (rows.label[:, None] != anchors.label)
                at, to, scores = score_open(known, rows, open_)
                for n in range(positives.shape[1]):
                    i, j = np.nonzero((scores <= positives[to, n]) & (scores >= needed[to, n]) & (scores * floor[1] >= positives[to, n] * floor[0]))
                    best.add(to[j] * positives.shape[1] + n, scores[i, j], at[i], rows)
        yield best.batch()
    return run


def top(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of what the tasks found for each slot, with their ``rank``."""
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   floor: tuple[int, int] = (80, 100)) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the rows of other labels that score almost as high.

    ``vectors`` has ``vec_id, embedding, label``; ``is_anchor`` selects the anchors. A score is the inner product of
    ``floor(256 * x)``; higher scores come first, ties by smaller ``vec_id``. Negatives score at most as high as
    the positive and at least ``floor`` (a fraction) of it. Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score,
    negative_score``; anchors and positives without any are left out.

    Every row is compared with every anchor, in blocks of anchors, and none is lost: the intervals are certain.
    Rows without a label or vector and vectors with null or non-finite values take no part, nor do those of another length than the most frequent one. Each repeated row
    counts by itself. Scores are exact up to 2^53. Other columns are ignored.
    """
    spark = vectors.sparkSession
    sizes = (vectors.where(F.col("label").isNotNull() & (F.size("embedding") > 0)).groupBy(F.size("embedding").alias("dims")).count()
             .orderBy(F.desc("count"), "dims").first())
    index = materialize(index_vectors(vectors, sizes.dims if sizes else 1), "labelled-codes")
    anchors = index.where(is_anchor)
    passes = -(-anchors.count() // ANCHORS_PER_PASS)
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    result = spark.createDataFrame([], columns)
    for n in range(passes):
        block = codes(anchors.where(F.pmod(F.xxhash64("row"), F.lit(passes)) == n).toArrow())
        if not len(block.row):
            continue
        found = top(index.mapInArrow(search_positives(block, positives), BEST_SCHEMA), positives).toArrow()
        slot, rank, score, vec_id = (found.column(c).to_numpy() for c in ("slot", "rank", "score", "vec_id"))
        scores = np.full((len(block.row), positives), np.nan)
        scores[slot, rank - 1] = score
        pairs = spark.createDataFrame(pa.table({
            "slot": slot * positives + rank - 1, "anchor_id": block.vec_id[slot], "positive_id": vec_id, "positive_score": score}))
        mined = top(index.mapInArrow(search_negatives(block, scores, floor, negatives), BEST_SCHEMA), negatives)
        named = mined.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(F.broadcast(pairs), "slot")
        # Stored, so that the next pass finds the driver's memory free.
        result = result.unionByName(materialize(named.select(*result.columns), "hard-negatives"))
    return result
