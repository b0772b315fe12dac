"""Suppliers under one name each, where the product data spreads them over ids and spellings.

Ids that share a name are one supplier, also through a chain of other ids.  Each name
links its ids to the smallest of them, so links grow with the names and not with the
pairs of ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.measures import MONEY_SUM
from tillstar.session import materialize


def smallest_linked(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id that it is linked to, directly or through others.

    ``links`` holds pairs of ids, ``id`` and ``other``.  In every round larger
    neighbours, then smaller ones, are linked to the smallest neighbour of a node
    instead of the node itself.  Chains shrink by half or more, so their length
    matters little.  Ids without a link to another one are left out.
    """
    pairs = links.select(F.greatest("id", "other").alias("id"), F.least("id", "other").alias("root"))
    edges, seen = materialize(pairs.where("id > root").distinct()), None
    while (state := edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()) != seen:
        seen = state
        # Each edge from its smaller end: the larger one is linked to the smallest neighbour of that end.
        least = edges.groupBy(F.col("id").alias("root")).agg(F.min("root").alias("_least"))
        edges = edges.join(least, "root", "left").select("id", F.coalesce("_least", "root").alias("root")).distinct()
        # Each edge from its larger end: all smaller neighbours are linked to the smallest.
        least = edges.groupBy("id").agg(F.min("root").alias("_least"))
        others = edges.join(least, "id").where("root > _least").select(F.col("root").alias("id"), F.col("_least").alias("root"))
        edges = materialize(others.unionByName(least.withColumnRenamed("_least", "root")).distinct())
    return edges


def consolidated_suppliers(products: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per supplier with its ids, names and revenue.

    ``supplier_group`` is the smallest id and ``supplier_name`` the first name of the
    supplier.  Names compare exactly.  ``sales`` holds each sale with the
    ``supplier_id`` of its product; NULL totals are ignored, and revenue is NULL where
    none remains.
    """
    names = materialize(products.select("supplier_id", "supplier_name").distinct())
    first = names.groupBy("supplier_name").agg(F.min("supplier_id").alias("other"))
    roots = smallest_linked(names.join(first, "supplier_name").select(F.col("supplier_id").alias("id"), "other"))
    group = F.coalesce("root", "supplier_id").alias("supplier_group")
    roots = roots.withColumnRenamed("id", "supplier_id")
    suppliers = names.join(roots, "supplier_id", "left").groupBy(group).agg(
        F.min("supplier_name").alias("supplier_name"), F.count_distinct("supplier_id").alias("supplier_ids"),
        F.count_distinct("supplier_name").alias("supplier_names"))
    revenue = sales.groupBy("supplier_id").agg(F.sum("total_sale").alias("_revenue")).join(roots, "supplier_id", "left") \
        .groupBy(group).agg(F.sum("_revenue").cast(MONEY_SUM).alias("total_revenue"))
    return suppliers.join(revenue, "supplier_group", "left")
