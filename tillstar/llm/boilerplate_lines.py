"""Removal of the lines that a site repeats over its pages.

For each host, the pages that contain a line are divided by all its pages.  Lines
over the given share are boilerplate and leave every page of that host.  Copies of
a page count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A list of boilerplate lines goes to all executors up to this many lines.
BROADCAST_LINES = 200_000


def _lines(text: str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate(pages: DataFrame, ratio: float = 0.05, least_pages: int = 5) -> DataFrame:
    """``source, lines``: the hashes of each host's boilerplate lines.

    A host has at most (lines a page) / ``ratio`` of them.  A line must also be on
    ``least_pages`` pages, so a host with few pages keeps its text.  Blank lines
    never count.
    """
    blank = F.xxhash64(F.lit(""))
    pages = pages.select("source", F.transform(_lines("text"), _hash).alias("hashes")).distinct()
    each = pages.select("source", F.explode(F.array_distinct("hashes")).alias("line")).where(F.col("line") != blank)
    counts = each.groupBy("source", "line").count().where(F.col("count") >= least_pages)
    totals = pages.groupBy("source").agg(F.count("*").alias("pages"))
    common = counts.alias("c").join(totals.alias("t"), F.expr("c.source <=> t.source")).where(F.col("count") > ratio * F.col("pages"))
    return common.groupBy("c.source").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate_lines(pages: DataFrame, ratio: float = 0.05, least_pages: int = 5, least_kept: float = 0.1) -> DataFrame:
    """All rows and columns of ``pages`` with boilerplate lines taken out of ``text``.

    Adds ``n_lines`` and ``n_removed``, in place of columns of those names.
    ``source`` names the host; rows without one form a host of their own.  Lines
    are compared without the spaces around them.  A null text stays null and has
    no lines.  A page keeps all its lines if a smaller share than ``least_kept`` of its
    text would be left; a comparison of whole documents may then judge the page.
    With 0 every boilerplate line goes.
    """
    found = boilerplate(pages, ratio, least_pages).cache()
    small = (found.agg(F.sum(F.size("lines"))).first()[0] or 0) <= BROADCAST_LINES
    found = found.select(F.col("source").alias("_host"), F.col("lines").alias("_boilerplate"))
    common = F.coalesce("_boilerplate", F.array().cast("array<bigint>"))
    kept = F.filter(_lines("text"), lambda line: ~F.array_contains(common, _hash(line)))
    others = [c for c in pages.columns if c not in ("n_lines", "n_removed")]
    count = F.when(F.col("text").isNull(), 0).otherwise(F.size(_lines("text")))
    marked = pages.select(*others).join(F.broadcast(found) if small else found, F.expr("source <=> _host"), "left") \
        .withColumn("_kept", kept) \
        .withColumn("_kept", F.when(F.length(F.array_join("_kept", "")) < least_kept * F.length("text"), _lines("text")).otherwise(F.col("_kept")))
    return marked.select(*[F.when(F.col("text").isNotNull(), F.array_join("_kept", "\n")).alias("text") if c == "text" else F.col(c) for c in others],
                         count.cast("long").alias("n_lines"),
                         F.when(F.col("text").isNull(), 0).otherwise(count - F.size("_kept")).cast("long").alias("n_removed"))
