"""Find benchmark passages inside documents.

Windows as long as an item get SimHash fingerprints of their word shingles. An index
over blocks of fingerprint bits returns every item within ``RADIUS`` bits, and the
exact similarity of the weighted shingles decides. Windows that share no shingle with
any item have similarity zero, so only those around a shared shingle are built.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsframe.session import materialize

WORD = re.compile(r"\w+")
#: Shingle sets of similarity 0.8 have fingerprints about 9 of 64 bits apart, with a
#: standard deviation of about 3; unrelated ones about 32.
RADIUS = 18
#: Items searched in one pass; more items take more passes, so what is sent to the
#: tasks stays bounded.
ITEMS_PER_PASS = 20_000


def shingles(words: list[str], size: int) -> list[str]:
    """The word shingles of a text; a text shorter than ``size`` words is one shingle."""
    return [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: a shingle weighs as often as it occurs."""
    shared = sum(min(n, b[s]) for s, n in a.items() if s in b)
    return shared / (a.total() + b.total() - shared) if a or b else 0.0


class ItemIndex:
    """Benchmark items by shingle and by the bit blocks of their fingerprints."""

    def __init__(self, items: list[tuple[int, str]], size: int, radius: int = RADIUS):
        self.size, self.radius = size, radius
        self.edges = [round(i * 64 / (radius + 1)) for i in range(radius + 2)]
        self.items = [(item, counts, sum(counts.values())) for item, text in items
                      if (counts := Counter(shingles([w.lower() for w in WORD.findall(text or "")], size)))]
        self.words = {word: i for i, word in enumerate(sorted({w for _, c, _ in self.items for s in c for w in s.split()}), 1)}
        self.owners: dict[str, list[int]] = defaultdict(list)
        self.blocks: dict[tuple[int, int, int], list[int]] = defaultdict(list)
        self.prints = []
        for i, (_, counts, length) in enumerate(self.items):
            for shingle in counts:
                self.owners[shingle].append(i)
            self.prints.append(self.fingerprints(list(counts.elements()), length)[0])
            for block, value in enumerate(self.block_values(self.prints[i])):
                self.blocks[length, block, value].append(i)
        self.known = np.unique(np.array([self.key([self.words[w] for w in s.split()]) for s in self.owners], np.uint64))

    def key(self, word_ids: list[int]) -> int:
        key = 0
        for word in word_ids:
            key = (key * 1_000_003 + word) % 2**64
        return key

    def block_values(self, print_: int) -> list[int]:
        return [print_ >> low & (1 << high - low) - 1 for low, high in zip(self.edges, self.edges[1:])]

    def fingerprints(self, parts: list[str], length: int) -> list[int]:
        """The SimHash of every ``length`` shingles in a row."""
        import xxhash

        hashes = np.array([xxhash.xxh64_intdigest(s) for s in parts], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.int32)
        ones = np.vstack([np.zeros((1, 64), np.int32), bits.cumsum(0, dtype=np.int32)])
        majority = 2 * (ones[length:] - ones[:-length]) > length
        return np.packbits(majority, axis=1, bitorder="little").view(np.uint64)[:, 0].tolist()

    def shared(self, words: list[str]) -> np.ndarray:
        """Positions in ``words`` at which a shingle of some item may start."""
        size = min(self.size, len(words))
        ids = np.fromiter(map(self.words.get, words, repeat(0)), np.uint64, len(words))
        known = np.cumsum(np.concatenate([[0], ids > 0]))
        starts = np.nonzero(known[size:] - known[:-size] == size)[0]
        keys = np.zeros(len(starts), np.uint64)
        for i in range(size):
            keys = keys * np.uint64(1_000_003) + ids[starts + i]
        return starts[self.known[np.searchsorted(self.known, keys) % len(self.known)] == keys]

    def matches(self, text: str, threshold: float) -> list[tuple[int, int, int, float]]:
        """``(item_id, first word, words, similarity)`` of the best window for each item found."""
        words = WORD.findall(text.lower())
        if not words or not self.items:
            return []
        seeds: dict[int, set[int]] = defaultdict(set)  # window length -> window starts
        short: set[int] = set()
        last = max(0, len(words) - self.size)
        for at in self.shared(words).tolist():
            for item in self.owners.get(" ".join(words[at:at + self.size]), ()):
                length = self.items[item][2]
                if length <= last + 1:
                    seeds[length].update(range(max(0, at - length + 1), min(at, last + 1 - length) + 1))
                elif last + 1 >= threshold * length:
                    short.add(item)
        best: dict[int, tuple[float, int, int]] = {}
        for length, starts in seeds.items():
            order = sorted(starts)
            breaks = [0, *(i for i in range(1, len(order)) if order[i] != order[i - 1] + 1), len(order)]
            for a, b in zip(breaks, breaks[1:]):
                first = order[a]
                parts = shingles(words[first:order[b - 1] + length + self.size - 1], self.size)
                for i, print_ in enumerate(self.fingerprints(parts, length)):
                    near = {item for block, value in enumerate(self.block_values(print_))
                            for item in self.blocks.get((length, block, value), ())
                            if (self.prints[item] ^ print_).bit_count() <= self.radius}
                    for item in near:
                        score = similarity(Counter(parts[i:i + length]), self.items[item][1])
                        if score >= threshold and score > best.get(item, (0.0,))[0]:
                            best[item] = (score, first + i, length + self.size - 1)
        if short:  # the whole text is the window
            parts = shingles(words, self.size)
            print_, counts = self.fingerprints(parts, len(parts))[0], Counter(parts)
            for item in short:
                score = similarity(counts, self.items[item][1])
                if (self.prints[item] ^ print_).bit_count() <= self.radius and score >= threshold:
                    best[item] = max(best.get(item, (0.0,)), (score, 0, len(words)))
        return [(self.items[item][0], at, min(size, len(words)), score) for item, (score, at, size) in sorted(best.items())]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row per document and benchmark item whose passage it holds.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``. Returns ``doc_id,
    item_id, first_word, words, similarity`` for the window of the item's length
    that is most alike (the first of equals). Case and punctuation don't count. An item
    of fewer words than a shingle matches a text that is those words. Null and
    empty texts match nothing. Repeated rows of documents are reported repeatedly. Items without an
    id are found like others.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("item_id", benchmark.schema["item_id"].dataType),
                           T.StructField("first_word", T.LongType()), T.StructField("words", T.LongType()),
                           T.StructField("similarity", T.DoubleType())])
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))

    def search(index):
        def run(batches):
            for batch in batches:
                found = [(i, *match) for i, text in enumerate(batch.column(1)) if text.is_valid
                         for match in index.matches(text.as_py(), threshold)]
                rows, *columns = zip(*found) if found else ((),) * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())),
                     *(pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.int64(), pa.float64()]))],
                    names=schema.names)
        return run

    result = docs.sparkSession.createDataFrame([], schema)
    for part in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).collect()
        index = ItemIndex(sorted(((r.item_id, r.text) for r in rows), key=lambda item: (item[0] is None, *item)), shingle_words)
        # Stored, so that the next pass finds the driver's memory free.
        result = result.unionByName(materialize(docs.select("doc_id", "text").mapInArrow(search(index), schema), "benchmark-matches"))
    return result
