"""Compare a Spark result with a DuckDB query over the same Parquet tables.

Rows are compared as multisets after normalising types both engines print
differently (decimals, time zones, arrays, maps, float noise).
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
import re

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


#: Type names of both engines by what they hold; widths of whole numbers and precisions don't count.
KINDS = {"whole": r"tinyint|smallint|int|integer|bigint|hugeint|u\w*int\w*", "fraction": r"float|double|decimal.*", "text": "string|varchar|json",
         "time": "timestamp.*", "date": "date", "truth": "boolean", "bytes": "binary|blob", "map": "map.*", "struct": "struct.*"}


def kind(type_name: str) -> str:
    name = type_name.lower()
    if name.startswith("array<"):
        return f"list of {kind(name[6:-1])}"
    if name.endswith("[]"):
        return f"list of {kind(name[:-2])}"
    return next((k for k, pattern in KINDS.items() if re.fullmatch(pattern, name)), name)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """The columns with their kinds, and the rows."""
    cur = con.execute(sql)
    columns = [(d[0], kind(str(d[1]))) for d in cur.description]
    return columns, sorted((tuple(norm(x) for x in r) for r in cur.fetchall()), key=repr)


def assert_same(df, con, sql: str, max_show: int = 5) -> int:
    columns, expected = duck_rows(con, sql)
    found = [(name, kind(type_name)) for name, type_name in df.dtypes]
    assert found == columns, f"columns differ: {found} vs {columns}"
    got = spark_rows(df)
    if got != expected:
        from collections import Counter
        g, e = Counter(got), Counter(expected)
        extra = list((g - e).elements())[:max_show]
        missing = list((e - g).elements())[:max_show]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected\n"
                             f"unexpected: {extra}\nmissing: {missing}")
    return len(got)
