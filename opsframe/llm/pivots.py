"""Group near-duplicate vectors with a pivot-permutation index.

A vector is described by the reference points (pivots) nearest to it, in order. Vectors
close to each other order them almost alike, so each one looks for partners in the
inverted list of its nearest pivot, takes those that share several pivots with it, and
measures their cosine. Equal vectors are one entry, however many there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.llm.components import components
from opsframe.llm.neighbours import usable
from opsframe.session import materialize

#: Pivots that describe a vector.
PREFIX = 8
#: A vector is listed under its nearest pivot and those whose cosine is at most this much less.
MARGIN = 0.08
#: Pivots that two vectors must share to be compared.
SHARED = 2
#: Pivots are at most this close to each other, so a crowd of near copies holds one at most.
PIVOT_COSINE = 0.7
#: Values of all pivots together, which are sent to every task.
PIVOT_VALUES = 1 << 22
#: Rows of a list compared with as many others in one group; longer lists take several groups.
LIST_ROWS = 8192


def unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(1, keepdims=True)  # keeps the squares of very large and small values in range
    scaled = vectors / largest
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def choose_pivots(sample: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` rows of the sample, none within ``PIVOT_COSINE`` of another."""
    chosen, count = np.zeros((most, sample.shape[1])), 0
    for row in sample:
        if count < most and (not count or (chosen[:count] @ row).max() < PIVOT_COSINE):
            chosen[count], count = row, count + 1
    return chosen[:count]


def describe(entries: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``pivots``, the nearest ones in order, and ``lists``, how many of them list the vector."""
    dims, size = pivots.shape[1], min(PREFIX, len(pivots))
    step = max(1, PIVOT_VALUES // max(len(pivots), dims))

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                cosines = unit(matrix(part.column("embedding"), dims)) @ pivots.T
                nearest = np.argpartition(-cosines, size - 1, axis=1)[:, :size]
                values = np.take_along_axis(cosines, nearest, 1)
                order = np.lexsort((nearest, -values), axis=1)
                nearest, values = np.take_along_axis(nearest, order, 1), np.take_along_axis(values, order, 1)
                lists = (values >= values[:, :1] - MARGIN).sum(1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(list(nearest.astype(np.int32)), pa.list_(pa.int32())), pa.array(lists, pa.int32())],
                    names=[*part.schema.names, "pivots", "lists"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in entries.schema)
    return entries.mapInArrow(run, f"{fields}, pivots array<int>, lists int")


def links_in_list(pivot: int, members: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Compare the searching members of a pivot's list with its listed ones.

    Returns how many linked vectors each member gains, and links that connect the members as all their links do.
    A pair of vectors with different nearest pivots may meet in both lists; the smaller pivot counts it, for both.
    """
    ids, copies = members.column("entry").to_numpy(), members.column("copies").to_numpy()
    vectors = unit(matrix(members.column("embedding"), len(members.column("embedding")[0])))
    described = members.column("pivots").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    lists, homes = members.column("lists").to_numpy(), described[:, 0]
    listed = np.nonzero(members.column("listed").to_numpy(zero_copy_only=False))[0]
    under = described[listed].ravel()
    order = np.argsort(under, kind="stable")
    holders, under = np.repeat(np.arange(len(listed)), described.shape[1])[order], under[order]
    gained, group, links = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
    needed = min(SHARED, described.shape[1])
    for a in np.nonzero(members.column("searching").to_numpy(zero_copy_only=False))[0]:
        begins, ends = np.searchsorted(under, described[a]), np.searchsorted(under, described[a], "right")
        shared = np.bincount(np.concatenate([holders[i:j] for i, j in zip(begins, ends)]), minlength=len(listed))
        near = listed[shared >= needed]
        near = near[((vectors[near] * vectors[a]).sum(1) >= threshold) & (near != a)]
        if not len(near):
            continue
        same = homes[near] == pivot
        gained[a] += copies[near[same]].sum()
        other = near[~same]
        other = other[(homes[other] > pivot) | ~np.isin(homes[other], described[a, :lists[a]])]
        gained[a] += copies[other].sum()
        np.add.at(gained, other, copies[a])
        new = np.unique(group[near], return_index=True)
        for label, first in zip(*new):
            if label != group[a]:
                links.append((ids[a], ids[near[first]]))
                group[group == label] = group[a]
    return gained, np.array(links, np.int64).reshape(-1, 2)


def compare_lists(described: DataFrame, threshold: float) -> DataFrame:
    """``entry, links, other``: numbers of linked vectors to add up, and links to other entries."""
    listed = described.select("*", F.posexplode(F.slice("pivots", 1, F.col("lists"))).alias("place", "pivot"))
    parts = (listed.groupBy("pivot").count()
             .select("pivot", F.ceil(F.col("count") / LIST_ROWS).cast("int").alias("parts")))  # one row per pivot
    placed = listed.join(F.broadcast(parts), "pivot").withColumn("part", F.pmod(F.xxhash64("entry"), F.col("parts")).cast("int"))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    # Part i of those whose nearest pivot this is searches part j of the list.
    groups = F.filter(F.flatten(F.array(
        F.when(F.col("place") == 0, F.transform(every, lambda j: F.struct(F.col("part").alias("i"), j.alias("j"), F.lit(True).alias("searching"),
                                                                        (j == F.col("part")).alias("listed")))).otherwise(F.array()),
        F.transform(every, lambda i: F.struct(i.alias("i"), F.col("part").alias("j"), F.lit(False).alias("searching"), F.lit(True).alias("listed"))))),
        lambda g: g.searching | (F.col("place") > 0) | (g.i != g.j))
    rows = placed.withColumn("group", F.explode(groups)).select("pivot", "group.*", "entry", "copies", "embedding", "pivots", "lists")

    def search(key, members):
        gained, links = links_in_list(key[0].as_py(), members, threshold)
        some = np.nonzero(gained)[0]
        return pa.table({"entry": np.concatenate([members.column("entry").to_numpy()[some], links[:, 0]]),
                         "links": np.concatenate([gained[some], np.zeros(len(links), np.int64)]),
                         "other": pa.array(np.concatenate([np.zeros(len(some), np.int64), links[:, 1]]),
                                           mask=np.arange(len(some) + len(links)) < len(some))})

    return rows.groupBy("pivot", "i", "j").applyInArrow(search, "entry long, links long, other long")


def near_vectors(vectors: DataFrame, threshold: float = 0.95, pivots: int | None = None) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and group them.

    Returns for every row of ``vec_id, embedding``: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest ``vec_id`` reachable over links, its own included) and ``kept`` (whether that is its own). No link is
    below the threshold; the index may miss a few just above it (2 % or so at 0.95, hardly any from 0.97). Null and zero vectors, vectors
    with null or non-finite values and those of another length than the most frequent one link with nothing. Repeated rows
    are vectors linked with each other. Other columns are ignored.

    ``pivots`` defaults to four times the root of the number of different vectors, within a fixed size in bytes. They
    are chosen among four times as many vectors, picked by hash; all vectors are indexed. A group of many different vectors that are all
    near each other is compared pair by pair, in parts spread over the tasks.
    """
    spark, vector = vectors.sparkSession, F.col("embedding")
    sizes = (vectors.where(usable(vector)).groupBy(F.size(vector).alias("dims")).count().orderBy(F.desc("count"), "dims").first())
    dims = sizes.dims if sizes else 1
    takes_part = usable(vector) & (F.size(vector) == dims)
    hashes = F.when(takes_part, F.struct(F.xxhash64(vector).alias("a"), F.xxhash64(F.lit(1), vector).alias("b")))
    keyed = vectors.select("vec_id", hashes.alias("key"), "embedding")
    entries = materialize(keyed.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding"))
        .withColumn("entry", F.monotonically_increasing_id()), "different-vectors")
    most = max(1, min(pivots or int(4 * entries.count()**0.5), PIVOT_VALUES // dims))
    sample = entries.orderBy("key").select("embedding").limit(4 * most).toArrow()
    if not sample.num_rows:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    chosen = choose_pivots(unit(matrix(sample.column("embedding"), dims)), most)
    described = materialize(describe(entries.select("entry", "copies", "embedding"), chosen), "described-vectors")
    found = materialize(compare_lists(described, threshold), "vector-links")
    roots = components(found.where("other is not null").select(F.col("entry").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("entry").agg(F.sum("links").alias("links"))
    rooted = materialize(entries.select("key", "first", "copies", "entry").join(counts, "entry", "left")
                         .join(roots.withColumnRenamed("node", "entry"), "entry", "left")
                         .select("key", "first", F.coalesce("root", "entry").alias("root"),
                                 (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "rooted-vectors")
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = materialize(rooted.join(firsts, "root").select("key", "n_links", "component_id"), "vector-labels")
    component = F.coalesce("component_id", "vec_id")
    return keyed.join(labels, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
