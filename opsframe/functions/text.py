"""Text templates rendered from row values."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsframe.functions.times import format_utc

_FIELD = re.compile(r"\{([A-Za-z_][A-Za-z0-9_]*)(?::([^}]*))?\}")


def render_template(template: str) -> Column:
    """Fill ``{column}`` and ``{column:date pattern}`` placeholders from each row.

    Values are inserted verbatim (quotes, apostrophes and newlines kept); a
    null renders as empty text. The result is one ``concat`` of literals and
    columns, evaluated inside Spark.
    """
    parts: list[Column] = []
    pos = 0
    for m in _FIELD.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        name, pattern = m.group(1), m.group(2)
        value = format_utc(name, pattern) if pattern else F.col(name).cast("string")
        parts.append(F.coalesce(value, F.lit("")))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")
