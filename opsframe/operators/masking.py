"""Pseudonymisation: names and addresses replaced by id-based placeholders,
money replaced by random amounts.

Keys and dates survive, so this is pseudonymisation, not anonymisation: rows
can still be linked across tables. Jobs apply it to copies, never in place.
"""

from __future__ import annotations

import random
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsframe.operators.edits import update_where


def constant(text: str) -> tuple[str, str]:
    """Rule: replace the value with fixed text."""
    return ("constant", text)


def prefixed_id(prefix: str) -> tuple[str, str]:
    """Rule: replace the value with ``prefix`` followed by the row's id in decimal."""
    return ("prefixed_id", prefix)


def pseudonymize(df: DataFrame, id_col: str, rules: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Apply masking rules per column; the old value is never read."""
    out = {}
    for column, (kind, text) in rules.items():
        if kind == "constant":
            out[column] = F.lit(text)
        elif kind == "prefixed_id":
            out[column] = F.concat(F.lit(text), F.col(id_col).cast("string"))
        else:
            raise ValueError(f"unknown masking rule {kind!r}")
    return update_where(df, out)


def uniform_draw(id_col: str, seed: int) -> Column:
    """A per-row uniform number in [0, 1) from a keyed hash of the row id.

    Unlike ``rand()``, the value does not change when a task is retried or the
    data is partitioned differently, so a recomputed partition masks the same way.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2 ** 32))


def randomize_amount(df: DataFrame, column: str, id_col: str, low: float = 4000, high: float = 6000,
                     seed: int | None = None, scale: int = 2, precision: int = 10) -> DataFrame:
    """Replace money with a uniform draw in [low, high] rounded to cents.

    The old value is ignored, so nulls and out-of-range amounts are replaced too.
    Rounding makes both ends reachable. Without a seed, one is drawn per call.
    """
    if seed is None:
        seed = random.SystemRandom().randrange(2 ** 31)
    amount = F.lit(float(low)) + uniform_draw(id_col, seed) * F.lit(float(high - low))
    return df.withColumn(column, F.round(amount, scale).cast(T.DecimalType(precision, scale)))
