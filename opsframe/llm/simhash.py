"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

Fingerprints that differ in at most ``radius`` of 64 bits agree fully on some of any
``radius + 2`` blocks of bits. Fingerprints are therefore dealt to one shard for each
pair of blocks and their content; a BK-tree per shard, built where the shard is
read, finds its links. Trees hold distinct fingerprints only, so copies cost nothing.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from itertools import accumulate, combinations
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsframe.llm.components import components
from opsframe.session import materialize

#: Values that one tree may hold; more are divided first.
TREE_VALUES = 20_000


def simhash(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles.

    ASCII capitals are lower-cased and words end at ASCII white space. A bit is set
    if it is set in more than half of the shingles' XXH64 hashes (seed 42), repeats
    included. A shorter text is one shingle; a text without words gives zero.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends[:-1])]
    last = ends[shingle_words - 1:] or ends[-1:]
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, last)), np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        octets = hashes[at:at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, fingerprint`` for every row of ``doc_id, text``."""
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("fingerprint", T.LongType())])

    def compute(batches):
        for batch in batches:
            values = [simhash(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(compute, schema)


class BKTree:
    """Unsigned values keyed below each node by their Hamming distance to it. Values can be
    taken out; branches without any left are no longer entered."""

    def __init__(self, values):
        self.values, self.parents, self.children, self.left, self.present = [], [], [], [], []
        for value in values:
            self._add(value)

    def _add(self, value: int) -> None:
        node, new = (0 if self.values else -1), len(self.values)
        parent = -1
        while node >= 0:
            self.left[node] += 1
            parent = node
            distance = (self.values[node] ^ value).bit_count()
            node = self.children[node].setdefault(distance, new)
            if node == new:
                break
        self.values.append(value)
        self.parents.append(parent)
        self.children.append({})
        self.left.append(1)
        self.present.append(True)

    def take(self, value: int, radius: int) -> list[int]:
        """Remove and return the values within ``radius`` of ``value``."""
        taken, stack = [], [0]
        while stack:
            node = stack.pop()
            if not self.left[node]:
                continue
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius and self.present[node]:
                taken.append(self.values[node])
                self.present[node] = False
                up = node
                while up >= 0:
                    self.left[up] -= 1
                    up = self.parents[up]
            for edge, child in self.children[node].items():
                if abs(edge - distance) <= radius:
                    stack.append(child)
        return taken


def tree_links(values: list[int], radius: int, most: int = TREE_VALUES) -> list[tuple[int, int]]:
    """Links that connect exactly the distinct unsigned values connected by steps of at most ``radius`` bits.

    More than ``most`` values are divided: the bits in which they differ form ``radius + 1`` blocks, and
    values within the radius agree on one of them at least.
    """
    if len(values) > most:
        varying = reduce(or_, (value ^ values[0] for value in values))
        bits = [1 << i for i in range(varying.bit_length()) if varying >> i & 1]
        links = []
        for block in range(radius + 1):
            mask, groups = sum(bits[block::radius + 1]), defaultdict(list)
            for value in values:
                groups[value & mask].append(value)
            for group in groups.values():
                links += tree_links(group, radius, most if mask else len(group)) if len(group) > 1 else []
        return links
    if len(values) == 2:
        return [(values[0], values[1])] if (values[0] ^ values[1]).bit_count() <= radius else []
    tree, links = BKTree(values), []
    for seed in values:
        frontier = tree.take(seed, 0)
        while frontier:
            value = frontier.pop()
            near = tree.take(value, radius)
            links += [(value, other) for other in near]
            frontier += near
    return links


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` joining the distinct values of ``fingerprint`` that lie within ``radius`` bits.

    Within a shard the links form a spanning forest, not all pairs.
    """
    edges = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [int(np.array(a | b, np.uint64).view(np.int64)) for a, b in combinations(blocks, 2)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask))) for i, mask in enumerate(masks)])

    def search(batches):
        rest_keys, rest = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            shard = np.concatenate([rest_keys, batch.column(0).to_numpy()])
            members = np.concatenate([rest, batch.column(1).to_numpy()])
            bounds = np.concatenate([[0], np.nonzero(np.diff(shard))[0] + 1]) if len(shard) else np.zeros(1, np.int64)
            yield _links_of(members, bounds, radius)
            rest_keys, rest = shard[bounds[-1]:], members[bounds[-1]:]  # the last shard may go on
        yield _links_of(rest, np.array([0, len(rest)]), radius)

    shards = prints.select(F.explode(keys).alias("shard"), "fingerprint")
    return (shards.repartition(F.col("shard")).sortWithinPartitions("shard")
            .mapInArrow(search, "a long, b long"))


def _links_of(prints: np.ndarray, bounds: np.ndarray, radius: int) -> pa.RecordBatch:
    links = []
    for i in np.nonzero(np.diff(bounds) > 1)[0]:
        links += tree_links(prints[bounds[i]:bounds[i + 1]].view(np.uint64).tolist(), radius)
    ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others, by steps of at most ``radius`` bits.

    Returns ``doc_id, fingerprint, component_id`` for every row of ``doc_id, text``;
    ``component_id`` is the smallest ``doc_id`` of the group. Null and empty texts and
    texts of white space share the zero fingerprint. Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = components(near_links(distinct, radius))
    rooted = materialize(distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
                         .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "rooted-fingerprints")
    firsts = materialize(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "component-firsts")
    labels = materialize(rooted.join(firsts, "root").select("fingerprint", "component_id"), "component-labels")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")
