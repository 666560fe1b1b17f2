"""Turn documents into fill-in-the-middle examples with a piece table.

A document is never copied while it is rearranged: it is a list of descriptors, each a
range of an unchanging buffer. Cutting splits a descriptor, an arrangement permutes the
list, and the inverse permutation gives the document back. Texts and hashes are read
off the descriptors at the end.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What stands before the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")
#: Order of (prefix, middle, suffix, and the sentinels of prefix, suffix and middle) in the output.
ARRANGEMENTS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}
HASHED_CHARS = 1 << 16
ROWS_AT_A_TIME = 500


class Piece(NamedTuple):
    """Characters ``start`` to ``end`` of a buffer."""

    buffer: str
    start: int
    end: int


def cut(pieces: list[Piece], at: int) -> list[Piece]:
    """Split the piece that holds the ``at``-th character of the table, so that a piece begins there."""
    for i, (buffer, start, end) in enumerate(pieces):
        if at <= end - start:
            return [*pieces[:i], Piece(buffer, start, start + at), Piece(buffer, start + at, end), *pieces[i + 1:]]
        at -= end - start
    raise IndexError("the table is shorter")


def permuted(pieces: list[Piece], order: tuple[int, ...]) -> list[Piece]:
    return [pieces[i] for i in order]


def inverse(order: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(sorted(range(len(order)), key=order.__getitem__))


def joined(pieces: list[Piece]) -> str:
    return "".join(buffer[start:end] for buffer, start, end in pieces)


def digest(pieces: list[Piece]) -> str:
    """The SHA-256 of the table's UTF-8 text, read in bounded steps."""
    state = hashlib.sha256()
    for buffer, start, end in pieces:
        for at in range(start, end, HASHED_CHARS):
            state.update(buffer[at:min(end, at + HASHED_CHARS)].encode())
    return state.hexdigest()


def sentinel_pieces() -> list[Piece]:
    marks, ends = "".join(SENTINELS), [0]
    for mark in SENTINELS:
        ends.append(ends[-1] + len(mark))
    return [Piece(marks, a, b) for a, b in zip(ends, ends[1:])]


def arranged(text: str, form: str, first: int, second: int) -> list[Piece]:
    """The text cut after ``first`` and ``second`` characters, with sentinels, in the order of ``form``."""
    return permuted(cut(cut([Piece(text, 0, len(text))], first), second) + sentinel_pieces(), ARRANGEMENTS[form])


def original(output: str, form: str) -> list[Piece]:
    """The pieces of an output that are the document, in their first order.

    Texts that hold a sentinel are never rearranged, so each one's first place is the added one.
    """
    if form not in ARRANGEMENTS:
        return [Piece(output, 0, len(output))]
    pieces, at = [Piece(output, 0, len(output))], 0
    for source in ARRANGEMENTS[form]:
        if source > 2:
            at = output.index(SENTINELS[source - 3], at)
            pieces = cut(pieces, at) if at else pieces
            at += len(SENTINELS[source - 3])
            pieces = cut(pieces, at)
    return permuted(pieces, inverse(ARRANGEMENTS[form]))[:3]


def draws(doc_id, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on the id and the seed alone."""
    digits = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digits[i:i + 8], 16) for i in range(0, 32, 8)]


def fill_in_middle(docs: DataFrame, rearranged_percent: int = 90, suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """Cut every document at two random places and put its middle last.

    Returns one row for each of ``doc_id, text``: ``doc_id``, ``n`` (characters), ``form``, ``prefix_chars``,
    ``middle_chars``, ``output`` and its ``output_sha256``. Of the documents, ``rearranged_percent`` are
    rearranged; of these, ``suffix_first_percent`` begin with the suffix (``spm``), the others with the
    prefix (``psm``). The rest stay ``plain``, as do empty texts and texts that hold a sentinel; they have
    no ``prefix_chars`` and ``middle_chars``. A null text is an empty one. Cuts depend on ``doc_id`` and ``seed`` alone, so
    repeated rows and repeated runs agree; rows without an id share their draws. Other columns are ignored.
    """
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n", T.LongType()), T.StructField("form", T.StringType()),
        T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
        T.StructField("output", T.StringType()), T.StructField("output_sha256", T.StringType())])

    def example(doc_id, text: str) -> tuple:
        first, second, kept, order = draws(doc_id, seed)
        if not text or any(mark in text for mark in SENTINELS) or kept % 100 >= rearranged_percent:
            return len(text), "plain", None, None, text, digest([Piece(text, 0, len(text))])
        first, second = sorted((first % (len(text) + 1), second % (len(text) + 1)))
        form = "spm" if order % 100 < suffix_first_percent else "psm"
        pieces = arranged(text, form, first, second)
        return len(text), form, first, second - first, joined(pieces), digest(pieces)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(at, ROWS_AT_A_TIME)
                rows = [example(i.as_py(), text.as_py() or "") for i, text in zip(part.column(0), part.column(1))]
                types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, zip(*rows), types)], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def restored(output: Column, form: Column) -> Column:
    """The document that an output of ``fill_in_middle`` was made from."""

    def restore(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([None if output is None else joined(original(output, form)) for output, form in zip(outputs, forms)], dtype=object)

    return F.pandas_udf(restore, T.StringType())(output, form)
