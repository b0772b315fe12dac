"""Product affinity: how often two products are bought in the same order.

Basket lines are line-grain sales, so each (order, product) appears once.
Pair tables by id count each unordered pair (``product_a < product_b``) with
a map-side-combined count.  Name-level reports first reduce each order to
its distinct names with multiplicities and build only pairs with
``product_1 <= product_2``, mirroring after aggregation.

Pairs grow with the square of an order, so an order is divided into blocks of
about ``BLOCK`` products by hash, and the pairs of any two blocks are a join key
of their own: the pairs of a very large order are built by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import materialize

BLOCK = 500
CELL = ["order_id", "_row", "_column"]


def _sides(lines: DataFrame, item: str) -> tuple[DataFrame, DataFrame]:
    """Both sides of the join of every order with itself, to be joined on ``CELL``.

    The ``n`` products of an order lie in ``ceil(n / BLOCK)`` blocks.  A product goes
    to a row of cells on one side and to a column on the other, so any two meet once.
    """
    blocks = lines.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("_blocks"))
    # Most orders have one block; only the others are worth a join.
    lines = lines.join(blocks.where(F.col("_blocks") > 1), "order_id", "left").withColumn(
        "_blocks", F.coalesce("_blocks", F.lit(1).cast("long")))
    own = F.pmod(F.xxhash64(item), F.col("_blocks"))
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    return (lines.withColumn("_row", own).withColumn("_column", each).drop("_blocks"),
            lines.withColumn("_column", own).withColumn("_row", each).drop("_blocks"))


def order_pair_counts(basket_lines: DataFrame) -> DataFrame:
    """For every pair of distinct products bought together, the number of
    orders containing both (one row per unordered pair, ``a < b``)."""
    lines = basket_lines.select("order_id", "product_id").where(
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
    ).distinct()
    a, b = _sides(lines, "product_id")
    return (
        a.withColumnRenamed("product_id", "product_a")
        .join(b.withColumnRenamed("product_id", "product_b"), CELL)
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def pairs_with(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """What ``new`` products of orders add to the pair counts: their pairs with each
    other and with the ``earlier`` products of the same orders.  No product of an order
    may be in both."""
    lines = new.withColumn("new", F.lit(True)).unionByName(earlier.withColumn("new", F.lit(False)))
    a, b = _sides(lines, "product_id")
    once = ~F.col("_new") | (F.col("product_id") < F.col("_other"))
    return (
        a.where("new").drop("new")
        .join(b.select(*CELL, F.col("product_id").alias("_other"), F.col("new").alias("_new")), CELL)
        .where(once & (F.col("product_id") != F.col("_other")))
        .groupBy(F.least("product_id", "_other").alias("product_a"), F.greatest("product_id", "_other").alias("product_b"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def product_affinity(basket_lines: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` product-name pairs bought together most often, both
    orientations listed, ties broken by the names.

    Orders are first reduced to their distinct names with multiplicities,
    so an order yields one pair row per two names present.
    """
    freq = _name_pair_frequencies(_name_counts(basket_lines, products))
    return freq.orderBy(F.col("frequency").desc(), "product_1", "product_2").limit(k)


def _name_counts(basket_lines: DataFrame, products: DataFrame) -> DataFrame:
    """``(order_id, product_name, m)``: how many distinct ids of a name an
    order holds."""
    lines = basket_lines.select("order_id", "product_id").where(
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
    ).distinct()
    return (
        lines.join(products.select("product_id", "product_name"), "product_id")
        .groupBy("order_id", "product_name")
        .agg(F.count(F.lit(1)).alias("m"))
    )


def _name_pair_frequencies(counts: DataFrame) -> DataFrame:
    """Ordered name pairs and their frequencies from per-order name counts.

    A pair of names in an order counts ``m1 * m2`` (``m * (m - 1)`` for ids
    sharing one name).  Only pairs with ``product_1 <= product_2`` are built
    per order; the mirrored orientation is added after aggregation.
    """
    a, b = _sides(counts, "product_name")
    a = a.withColumnsRenamed({"product_name": "product_1", "m": "m1"})
    b = b.withColumnsRenamed({"product_name": "product_2", "m": "m2"})
    weight = F.when(
        F.col("product_1") == F.col("product_2"), F.col("m1") * (F.col("m1") - 1)
    ).otherwise(F.col("m1") * F.col("m2"))
    half = (
        a.join(b, CELL)
        .where(F.col("product_1") <= F.col("product_2"))
        .select("product_1", "product_2", weight.alias("w"))
        .where(F.col("w") > 0)
        .groupBy("product_1", "product_2")
        .agg(F.sum("w").alias("frequency"))
    )
    mirrored = half.where(F.col("product_1") != F.col("product_2")).select(
        F.col("product_2").alias("product_1"), F.col("product_1").alias("product_2"), "frequency"
    )
    return half.unionByName(mirrored)


def product_affinity_large_baskets(basket_lines: DataFrame, products: DataFrame, k: int = 5,
                                   probe: int = 64) -> DataFrame:
    """The ``k`` most frequent product-name pairs, built for large baskets.

    Like :func:`product_affinity` it pairs names per order; in addition,
    names that cannot reach the top ``k`` are left out of the pairing.
    ``bound(n) = sum over orders of m(n) * (basket size - 1)`` caps every pair
    frequency of name ``n``.  The exact frequencies among the ``probe`` names
    with the largest bounds give a floor ``L`` for the ``k``-th largest
    frequency, and only names with ``bound >= L`` are paired.

    The floor is one number brought to the driver.  Returned frequencies are
    exact, so they lie within any stated error of the exact ones.
    """
    # Fixed once with a reliable checkpoint: the counts feed three plans.
    counts = materialize(_name_counts(basket_lines, products))
    sizes = counts.groupBy("order_id").agg(F.sum("m").alias("size"))
    bounds = (
        counts.join(sizes, "order_id")
        .groupBy("product_name")
        .agg(F.sum(F.col("m") * (F.col("size") - 1)).alias("bound"))
    )
    probe_names = bounds.orderBy(F.col("bound").desc(), "product_name").limit(probe).select("product_name")
    probe_freq = _name_pair_frequencies(counts.join(probe_names, "product_name", "left_semi"))
    kth = probe_freq.orderBy(F.col("frequency").desc()).limit(k).agg(
        F.count(F.lit(1)).alias("n"), F.min("frequency").alias("floor")
    ).first()
    floor = kth["floor"] if kth["n"] >= k else 0
    candidates = bounds.where(F.col("bound") >= floor).select("product_name")
    freq = _name_pair_frequencies(counts.join(candidates, "product_name", "left_semi"))
    return freq.orderBy(F.col("frequency").desc(), "product_1", "product_2").limit(k)
