"""Remove boilerplate lines: those that recur over too large a share of a site's pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.session import materialize


def line_hash(line):
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, ratio: float = 0.05) -> DataFrame:
    """Lines on more than ``ratio`` of a site's pages, whatever its size, and on at least two.

    ``docs`` has ``doc_id, site, text``. Pages with equal text count once, so a page that
    was copied often doesn't turn its own lines into boilerplate; outer spaces of
    a line don't count, and blank lines are none. Returns ``site`` and ``lines``, an
    array of structs ``line`` (hash) and ``first_doc``, the smallest id of a page holding
    it. A site has at most (mean lines of a page / ``ratio``) of them.
    """
    page, twin = F.xxhash64("text"), F.xxhash64(F.lit(1), "text")
    hashes = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), line_hash))
    pages = docs.where("text is not null").select("site", "doc_id", page.alias("page"), twin.alias("twin"), "text")
    totals = materialize(pages.select("site", "page", "twin").distinct().groupBy("site").agg(F.count("*").alias("pages")), "site-pages")
    lines = (pages.select("site", "doc_id", "page", "twin", F.explode(hashes).alias("line"))
             .groupBy("site", "line", "page", "twin").agg(F.min("doc_id").alias("first_doc"))
             .groupBy("site", "line").agg(F.count("*").alias("on_pages"), F.min("first_doc").alias("first_doc"))
             .where(F.col("on_pages") > 1))
    return materialize(lines.join(totals.withColumnRenamed("site", "_site"), F.col("site").eqNullSafe(F.col("_site")))
                       .where(F.col("on_pages") > ratio * F.col("pages"))
                       .groupBy("site").agg(F.collect_list(F.struct("line", "first_doc")).alias("lines")), "site-lines")


def without_boilerplate(docs: DataFrame, site: str = "site", ratio: float = 0.05) -> DataFrame:
    """Drop boilerplate lines from pages with ``doc_id``, ``text`` and a column naming their site.

    The page with the smallest id that holds a line keeps it, so no line leaves the
    corpus; lines that only pages without an id hold stay in all of them. Returns every input row with its columns, the new ``text``, and
    ``lines_removed``. Null texts stay null, and a null site is a site of its own. See
    ``boilerplate_lines`` for the rule.
    """
    rows = docs.select("doc_id", F.col(site).alias("site"), "text", F.struct("*").alias("row"))
    found = boilerplate_lines(rows.select("doc_id", "site", "text"), ratio)
    # The stored list of a few lines per site is joined by broadcast below Spark's size limit.
    listed = rows.join(found.select(F.col("site").alias("known_site"), "lines"), F.col("site").eqNullSafe(F.col("known_site")), "left")
    elsewhere = F.transform(F.filter("lines", lambda x: ~F.coalesce(x.first_doc == F.col("doc_id"), x.first_doc.isNull())), lambda x: x.line)
    split = listed.select("row", F.split("text", "\n").alias("old"), F.coalesce(elsewhere, F.array().cast("array<bigint>")).alias("repeated"))
    kept = F.filter("old", lambda x: (F.trim(x) == "") | ~F.array_contains("repeated", line_hash(x)))
    cleaned = split.select("row", "old", F.when(F.size("repeated") == 0, F.col("old")).otherwise(kept).alias("kept"))
    others = [F.array_join("kept", "\n").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "lines_removed"]
    return cleaned.select(*others, F.coalesce(F.size("old") - F.size("kept"), F.lit(0)).cast("long").alias("lines_removed"))
