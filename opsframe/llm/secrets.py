"""Find credentials in text and tell shared examples from live-looking ones.

Each value is counted over the whole corpus by the distinct repositories and owners
that hold it: a value that many of them share is a copied example, one that stays with
its owner looks live.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsframe.session import materialize

#: Kinds in the order that breaks ties: pattern, group that holds the value, and its
#: least length. Matches of a kind don't overlap; too short ones are dropped after matching.
BASE_KINDS = {
    "assign": (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: Further credential formats.
FURTHER_KINDS = {
    "bearer": (re.compile(r"(?ai:bearer)\x20+([A-Za-z0-9+/_.=-]+)"), 1, 16),
    "url": (re.compile(r"://[^\s/:@]+:([^\s/@]+)@"), 1, 6),
    "github": (re.compile(r"gh[pousr]_[A-Za-z0-9]+"), 0, 40),
    "private": (re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+"), 0, 80),
}
KINDS = {**BASE_KINDS, **FURTHER_KINDS}


def candidate_spans(text: str) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, value)`` in code points, by start and then by kind."""
    spans = [(match.start(), order, kind, match.end(), match[group])
             for order, (kind, (pattern, group, least)) in enumerate(KINDS.items())
             for match in pattern.finditer(text) if len(match[group]) >= least]
    return [(kind, start, end, value) for start, _, kind, end, value in sorted(spans)]


def find_secrets(docs: DataFrame, shared_owners: int = 3) -> DataFrame:
    """Credentials of ``doc_id, repository, owner, text``, one row per input row.

    ``spans`` is an array of structs: ``kind``, ``start``, ``end`` (code points, end exclusive),
    ``value_hash``, ``repositories`` and ``owners`` that hold the value anywhere, and
    ``live``: fewer than ``shared_owners`` owners do. A shared value is listed too: a real key
    in a page that many owners copied still has to be revoked. Null and empty texts
    have no spans. A null repository or owner counts as none.
    """
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                         T.StructField("end", T.LongType()), T.StructField("value", T.StringType())])
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("repository", docs.schema["repository"].dataType),
                           T.StructField("owner", docs.schema["owner"].dataType), T.StructField("found", T.ArrayType(span))])

    def scan(batches):
        found_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "value"), s)) for s in candidate_spans(text.as_py() or "")]
                     for text in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, found_type)], names=schema.names)

    scanned = docs.select("doc_id", "repository", "owner", "text").mapInArrow(scan, schema)
    hashed = F.transform("found", lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"),
                                                     F.sha2(s.value, 256).alias("value_hash")))
    # The row number ties spans to their row even if ids repeat.
    rows = materialize(scanned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "repository", "owner",
                                      hashed.alias("found")), "secret-candidates")
    spans = rows.select("row", "repository", "owner", F.inline("found"))
    holders = spans.select("value_hash", "repository", "owner").distinct()
    spread = materialize(
        holders.groupBy("value_hash", "owner").agg(F.count("repository").alias("repositories"))
        .groupBy("value_hash").agg(F.sum("repositories").alias("repositories"), F.count("owner").alias("owners")), "secret-spread")
    live = F.col("owners") < shared_owners
    judged = (spans.drop("repository", "owner").join(spread, "value_hash")
              .groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end", "value_hash", "repositories", "owners",
                                                          live.alias("live"))).alias("spans")))
    order = F.create_map(*[F.lit(x) for pair in zip(KINDS, range(len(KINDS))) for x in pair])
    in_order = F.array_sort("spans", lambda a, b: F.when(a.start != b.start, F.signum(a.start - b.start))
                            .otherwise(F.signum(order[a.kind] - order[b.kind])).cast("int"))
    return (rows.select("row", "doc_id").join(judged, "row", "left")
            .select("doc_id", F.coalesce(in_order, F.array().cast(judged.schema["spans"].dataType)).alias("spans")))
