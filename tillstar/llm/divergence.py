"""How much the sources of one language differ in the words they use.

The chance of a term in a source depends only on how often the source holds it, and
its distance to the language only on that and on the count in the whole language.  So
terms are grouped into cells of equal counts, and a distance is worked out once per
cell, not per term.  Cells are ranked by the number of terms before them, and only
those that reach the top are expanded into terms.

All chances are whole numbers in parts per billion, smoothed and rounded down, so
results do not depend on the order of any sum.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.session import stored

#: Letters, and everything that is not ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
GROUP = ["lang", "source"]


def _terms(text: Column) -> Column:
    """The terms of a text, with A to Z in lower case and other letters as they are."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))


def term_counts(documents: DataFrame, least_documents: int) -> DataFrame:
    """``lang, source, term, n, lang_n``: how often a source and its language hold each kept term.

    A term is kept where at least ``least_documents`` documents of the language hold it.
    """
    rows = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in GROUP], _terms(F.coalesce("text", F.lit(""))).alias("terms"))
    # The terms of a document, once with and once without repeats, in one pass.
    lists = rows.select(*GROUP, F.posexplode(F.array("terms", F.array_distinct("terms"))).alias("distinct", "terms"))
    counts = lists.select(*GROUP, "distinct", F.explode("terms").alias("term")).groupBy(*GROUP, "term").agg(
        F.sum(1 - F.col("distinct")).alias("n"), F.sum("distinct").alias("documents"))
    language = Window.partitionBy("lang", "term")
    kept = counts.withColumn("documents", F.sum("documents").over(language)).where(F.col("documents") >= least_documents)
    return kept.select(*GROUP, "term", "n", F.sum("n").over(language).alias("lang_n"))


def _chance(count: str, total: str, terms: str = "kept") -> str:
    """SQL: the smoothed chance of a term in parts per billion, 1 at least."""
    return f"(1 + (1000000000BD * ({count} + 5)) div greatest({total} + 5 * {terms}, 1))"


def _groups(documents: DataFrame, counts: DataFrame) -> DataFrame:
    """Every source with its number of kept terms' occurrences, that of its language, and the kept terms' number."""
    languages = counts.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(
        F.sum("n").alias("lang_total"), F.count(F.lit(1)).alias("kept"))
    totals = counts.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    return (
        documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in GROUP]).distinct()
        .join(totals, GROUP, "left").join(languages, "lang", "left").na.fill(0, ["total", "lang_total", "kept"])
    )


def _top_terms(counts: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The terms that a source uses more than its language, the largest differences first."""
    group = Window.partitionBy(*GROUP)
    value = F.expr(f"{_chance('n', 'total')} - {_chance('lang_n', 'lang_total')}")
    cells = counts.groupBy(*GROUP, "n", "lang_n").agg(F.count(F.lit(1)).alias("terms")) \
        .join(groups, GROUP).withColumn("value", value).where("value > 0")
    # Each value stands for a term at least, so more values than ranks are never needed.
    values = (
        cells.groupBy(*GROUP, "value").agg(F.sum("terms").alias("terms"))
        .withColumn("place", F.row_number().over(group.orderBy(F.desc("value")))).where(F.col("place") <= top)
        .withColumn("before", F.sum("terms").over(group.orderBy("place")) - F.col("terms")).where(F.col("before") < top)
    )
    reached = cells.join(values.select(*GROUP, "value", "before"), [*GROUP, "value"]).select(*GROUP, "n", "lang_n", "value", "before")
    equal = Window.partitionBy(*GROUP, "value").orderBy("term")
    return (
        counts.join(reached, [*GROUP, "n", "lang_n"]).withColumn("place", F.row_number().over(equal)).where(F.col("place") <= top)
        .withColumn("rank", F.col("before") + F.col("place")).where(F.col("rank") <= top)
        .select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), "value", F.col("rank").cast("int").alias("rank"))
    )


def _cells(pairs: DataFrame, *cells: str) -> DataFrame:
    """For every row the given cells: the counts in both sources, and how many terms have them."""
    structs = ", ".join("named_struct('n', bigint({}), 'm', bigint({}), 'terms', bigint({}))".format(*cell.split(", ")) for cell in cells)
    return pairs.selectExpr("lang", "source", "item", f"inline(array({structs}))")


def _source_distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Every two sources of a language with the sum of their differences over all kept terms.

    Only terms that both hold are joined.  The cells of all other terms follow from
    the counts of each source alone: a term counted too much there is taken off again.
    """
    other = {"source": "item", "n": "m", "total": "item_total"}
    pairs = groups.select(*GROUP, "total", "kept").join(groups.select("lang", "source", "total").withColumnsRenamed(other), "lang") \
        .where("source < item")
    shared = counts.select(*GROUP, "term", "n").join(counts.select(*GROUP, "term", "n").withColumnsRenamed(other), ["lang", "term"]) \
        .where("source < item").groupBy(*GROUP, "item", "n", "m").agg(F.count(F.lit(1)).alias("terms"))
    own = counts.groupBy(*GROUP, "n").agg(F.count(F.lit(1)).alias("terms"))
    cells = (
        _cells(shared, "n, m, terms", "n, 0, -terms", "0, m, -terms", "0, 0, terms")
        .unionByName(_cells(own.join(pairs, GROUP), "n, 0, terms", "0, 0, -terms"))
        .unionByName(_cells(own.withColumnsRenamed(other).join(pairs, ["lang", "item"]), "0, m, terms", "0, 0, -terms"))
        .unionByName(_cells(pairs, "0, 0, kept"))
        .groupBy(*GROUP, "item", "n", "m").agg(F.sum("terms").alias("terms"))
    )
    value = F.expr(f"terms * abs({_chance('n', 'total')} - {_chance('m', 'item_total')})")
    distances = cells.join(pairs, [*GROUP, "item"]).groupBy(*GROUP, "item").agg(F.sum(value).alias("value"))
    both = distances.selectExpr("lang", "value", "inline(array(struct(source, item), struct(item AS source, source AS item)))")
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    return both.select(*GROUP, F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))


def source_divergence(documents: DataFrame, least_documents: int = 30, top: int = 50) -> DataFrame:
    """What sets the sources of each language apart.

    Terms are stretches of letters and of characters outside ASCII.  Each language
    keeps those that at least ``least_documents`` of its documents hold.  Returns
    ``lang, source, part, item, value, rank``, with values in parts per billion and
    ranks from 1 for each source and part, by falling value and then by item:

    * ``pair``: every other source of the language, with the sum of the differences
      between the chances of all kept terms;
    * ``term``: the ``top`` terms that are likelier in the source than in its language.

    A null language, source or text counts as an empty string.  Sources without terms
    are compared too.  Repeated rows count as so many documents, an empty table has an
    empty result, and other columns do not matter.
    """
    counts = stored(term_counts(documents, least_documents), "terms")
    groups = stored(_groups(documents, counts), "sources")
    return _source_distances(counts, groups).unionByName(_top_terms(counts, groups, top))
