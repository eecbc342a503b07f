"""Boilerplate lines by how often a site repeats them.

A line is boilerplate on a site when it stands on more than ``BOILERPLATE_RATIO``
of the site's pages, so menus and notices go while a sentence that many sites quote
stays. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxiflow.llm.storage import stored

BOILERPLATE_RATIO = 0.05
LEAST_PAGES = 2


def _lines(text: str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\r?\n")


def _line_id(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(pages: DataFrame, ratio: float = BOILERPLATE_RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Ids of the boilerplate lines of each site of ``pages(site, text)``, as ``(site, boilerplate)``.

    A page counts once however often it repeats a line. Blank lines never count.
    ``least_pages`` pages must have the line: one that a site never repeats is no
    boilerplate, however few pages the site has. Copies of a page repeat all of its
    lines, so remove copies first where sites are small.
    A site has at most its mean number of lines per page divided by ``ratio``.
    """
    pages = pages.filter("site IS NOT NULL")
    filled = F.filter(_lines("text"), lambda line: F.trim(line) != "")
    lines = pages.select("site", F.explode(F.array_distinct(F.transform(filled, _line_id))).alias("line"))
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    frequent = lines.groupBy("site", "line").agg(F.count("*").alias("n")).filter(F.col("n") >= least_pages)
    return (frequent.join(totals, "site").filter(F.col("n") > ratio * F.col("pages"))
            .groupBy("site").agg(F.sort_array(F.collect_set("line")).alias("boilerplate")))


def without_boilerplate(docs: DataFrame, site: str = "source", ratio: float = BOILERPLATE_RATIO,
                        least_pages: int = LEAST_PAGES) -> DataFrame:
    """Drop the boilerplate lines of every row of ``docs(doc_id, text, <site>)``.

    Returns a row per row: ``doc_id, text, n_lines, n_dropped``. The other lines keep
    their order and spelling. A null text counts as empty. Rows without a site keep
    all lines; repeated rows count as pages of their own; other columns are ignored
    and an empty table gives an empty result.
    """
    pages = docs.select("doc_id", F.col(site).alias("site"), "text")
    known = stored(boilerplate_lines(pages, ratio, least_pages), "boilerplate-lines")
    kept = F.when(F.col("boilerplate").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains("boilerplate", _line_id(line))))
    return (pages.join(known, "site", "left").select("doc_id", _lines("text").alias("lines"), "boilerplate")
            .select("doc_id", "lines", kept.alias("kept"))
            .select("doc_id", F.concat_ws("\n", "kept").alias("text"), F.size("lines").cast("bigint").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).cast("bigint").alias("n_dropped")))
