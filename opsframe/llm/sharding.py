"""Deal documents into shards of near-equal bytes, keeping equal texts together.

Longest-processing-time scheduling: groups of equal texts, largest first, go to the
least-loaded shard through a heap. The heap works on a histogram of group sizes
rounded to a thousandth, so the driver holds a bounded number of size classes
however many groups there are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.llm.numbering import number_within
from opsframe.session import materialize

#: Sizes that agree in their leading bits, this many steps per power of two, form
#: one class: at most 2**10 * 54 classes exist, and sizes in one differ by under 0.1 %.
STEPS_PER_DOUBLING = 1024


def schedule(classes: list[tuple[int, int, int]], shards: int) -> list[tuple[int, list[int]]]:
    """Deal size classes ``(class, groups, total_size)`` to shards, largest mean size first.

    Returns for each class the running ends of the shards' shares: the group with
    rank r belongs to the first shard whose end exceeds r. Groups of one class
    count alike, with their mean size, so all but the last few are dealt at once
    up to a common load; the heap deals the rest one by one.
    """
    heap = [(0.0, shard) for shard in range(shards)]
    dealt = []
    for size_class, groups, total in sorted(classes, key=lambda c: (-c[2] / c[1], c[0])):
        size, shares = total / groups, [0] * shards
        loads = sorted(heap)
        bulk = 0.0  # the level to which this class alone could fill the least-loaded shards
        running = 0.0
        for n, (load, _) in enumerate(loads, 1):
            running += load
            level = (running + total) / n
            if n == shards or level <= loads[n][0]:
                bulk = level
                break
        heap = []
        for load, shard in loads:
            shares[shard] = max(0, int((bulk - load) / size))
            heap.append((load + shares[shard] * size, shard))
        heapq.heapify(heap)
        for _ in range(groups - sum(shares)):
            load, shard = heap[0]
            shares[shard] += 1
            heapq.heapreplace(heap, (load + size, shard))
        ends, end = [], 0
        for share in shares:
            end += share
            ends.append(end)
        dealt.append((size_class, ends))
    return dealt


def shard_by_size(docs: DataFrame, shards: int, overhead: int = 8) -> DataFrame:
    """Give each document of ``doc_id, text`` a ``shard`` (0 to ``shards`` - 1) and a ``slot`` there.

    A document weighs its text's UTF-8 bytes plus ``overhead``; a null text has
    no bytes and groups with the empty one. Equal texts share a shard; beyond
    that the shards' total sizes are as equal as the largest groups allow. Slots
    count from 0 without gaps. Returns ``doc_id, size, text_crc32, shard, slot``, one
    row per input row; other columns are ignored. A group is known by 128 bits of
    hashes of its text.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = materialize(docs.select("doc_id", (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
                                    F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
                                    F.xxhash64(text).alias("hash_a"), F.xxhash64(F.lit(1), text).alias("hash_b")),
                        "shard-sizes")
    total = F.sum("size").alias("group_size")
    power = F.floor(F.log2("group_size"))
    groups = materialize(sized.groupBy("hash_a", "hash_b").agg(total).withColumn(
        "size_class", (power * STEPS_PER_DOUBLING + F.floor(
            (F.col("group_size") / F.pow(F.lit(2.0), power) - 1) * STEPS_PER_DOUBLING)).cast("long")), "shard-groups")
    classes = groups.groupBy("size_class").agg(F.count("*").alias("groups"), F.sum("group_size").alias("total")).collect()
    ends = spark.createDataFrame(schedule([tuple(c) for c in classes], shards), "size_class long, ends array<long>")
    ranked = number_within(groups, ["size_class"], ["hash_a", "hash_b"], "rank")
    placed = materialize(ranked.join(F.broadcast(ends), "size_class").select(
        "hash_a", "hash_b", F.size(F.filter("ends", lambda end: end <= F.col("rank"))).alias("shard")), "shard-places")
    sharded = materialize(sized.join(placed, ["hash_a", "hash_b"]).select("doc_id", "size", "text_crc32", "shard"),
                          "shard-documents")
    return number_within(sharded, ["shard"], ["doc_id"], "slot").select("doc_id", "size", "text_crc32", "shard", "slot")
