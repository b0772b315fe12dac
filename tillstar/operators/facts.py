"""Sales facts from the transaction feed, and the lines that do not become sales.

A till line becomes a sale when it has every required field, names a stored
product and a stored customer, and is the first such line (by arrival
number) of its order.  ``grain='order'`` keeps one sale per order id;
``grain='line'`` keeps one per (order id, product id), so baskets keep every
product.

Lines are checked and picked on narrow numeric columns; product attributes are
joined to the picked lines only.  All joins are plain equi-joins.  Spark
broadcasts a dimension only when it knows that it is small; otherwise adaptive
execution splits hot products and customers, provided that the dimensions are
stored tables (see :func:`tillstar.session.stored`).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions import calendar
from tillstar.functions.measures import line_total
from tillstar.operators.dedup import distinct_by, first_per_key

REQUIRED_FIELDS = ["order_id", "order_ts", "product_id", "quantity_ordered", "customer_id", "time_id"]
ORDER_FACT_COLUMNS = ["order_id", "date_id", "time_id", "product_id", "customer_id", "quantity_ordered", "total_sale"]
LINE_FACT_COLUMNS = ["order_id", "product_id", "date_id", "time_id", "customer_id", "quantity_ordered", "total_sale"]
GRAIN_KEYS = {"order": ["order_id"], "line": ["order_id", "product_id"]}

# Reasons a till line does not become a sale, in the order they are tested.
REJECT_REASONS = ("missing_field", "unknown_product", "unknown_customer", "duplicate_order")


def classify_lines(lines: DataFrame, products: DataFrame, customers: DataFrame, distinct: bool = True) -> DataFrame:
    """Till lines with the first problem found.

    ``problem`` is NULL for a line that qualifies as a sale candidate, else
    ``missing_field``, ``unknown_product`` or ``unknown_customer``.  With
    ``distinct`` exact copies of a line are collapsed first.
    """
    needed = lines.select("line_seq", *REQUIRED_FIELDS)
    distinct = distinct_by(needed, "line_seq") if distinct else needed
    product_side = products.select("product_id", F.lit(True).alias("_known_product"))
    customer_side = customers.select("customer_id", F.lit(True).alias("_known_customer"))
    missing = F.lit(False)
    for c in REQUIRED_FIELDS:
        missing = missing | F.col(c).isNull()
    return (
        distinct.join(product_side, "product_id", "left")
        .join(customer_side, "customer_id", "left")
        .withColumn(
            "problem",
            F.when(missing, F.lit("missing_field"))
            .when(F.col("_known_product").isNull(), F.lit("unknown_product"))
            .when(F.col("_known_customer").isNull(), F.lit("unknown_customer")),
        )
        .drop("_known_product", "_known_customer")
    )


@dataclass
class SalesLoad:
    """The facts and rejects of one set of till lines against the dimensions."""

    lines: DataFrame
    products: DataFrame
    customers: DataFrame
    grain: str = "order"

    @cached_property
    def classified(self) -> DataFrame:
        return classify_lines(self.lines, self.products, self.customers)

    @cached_property
    def first_lines(self) -> DataFrame:
        """The lines that become sales.

        Exact copies of a line need no collapsing here: they are equal, so
        the first line per key is the same with or without them, and the
        feed is shuffled once less.
        """
        qualifying = (
            self.lines.select("line_seq", *REQUIRED_FIELDS)
            .dropna(subset=REQUIRED_FIELDS)
            .drop("time_id")
            .join(self.products.select("product_id"), "product_id", "left_semi")
            .join(self.customers.select("customer_id"), "customer_id", "left_semi")
        )
        return first_per_key(qualifying, GRAIN_KEYS[self.grain], "line_seq")

    @cached_property
    def chosen(self) -> DataFrame:
        """Sales with keys, totals and product attributes."""
        ts = F.col("order_ts")
        return self.first_lines.join(self.products, "product_id").select(
            "*",
            calendar.date_key(ts).alias("date_id"),
            calendar.time_key(ts).alias("time_id"),
            line_total(F.col("quantity_ordered"), F.col("product_price")).alias("total_sale"),
            F.to_date(ts).alias("date"),
        )

    @cached_property
    def facts(self) -> DataFrame:
        """The sales fact rows (the feed's own ``time_id`` is replaced by the
        time of day of ``order_ts``)."""
        cols = ORDER_FACT_COLUMNS if self.grain == "order" else LINE_FACT_COLUMNS
        return self.chosen.select(*cols)

    @cached_property
    def enriched(self) -> DataFrame:
        """Sales with product attributes and the order date, for reports."""
        return self.chosen.select(
            *(ORDER_FACT_COLUMNS if self.grain == "order" else LINE_FACT_COLUMNS),
            "date",
            "product_name",
            "supplier_id",
            "supplier_name",
            "store_id",
            "store_name",
        )

    @cached_property
    def rejects(self) -> DataFrame:
        """Every distinct line that is not a sale, with the first reason that
        applies; facts and rejects cover each line exactly once."""
        return (
            self.classified.join(self.first_lines.select("line_seq"), "line_seq", "left_anti")
            .select("line_seq", "order_id", F.coalesce("problem", F.lit("duplicate_order")).alias("reason"))
        )


def enrich_sales_from_star(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Star join of stored facts to the product dimension, with the sale date
    derived from ``date_id`` (no join to the dates table is needed)."""
    return sales.join(products.drop("product_price"), "product_id").withColumn(
        "date", calendar.date_of_key(F.col("date_id"))
    )


def enrich_transactions(lines: DataFrame, products: DataFrame, customers: DataFrame,
                        distinct: bool = True) -> DataFrame:
    """Each distinct till line whose product is stored, with product and
    customer attributes (customer name NULL when unknown).

    The same join serves batches and streams; each match appears once.
    Pass ``distinct=False`` when copies of a line were already removed.
    """
    if distinct:
        lines = distinct_by(lines, "line_seq")
    return (
        lines.join(
            products.select("product_id", "product_name", "product_price", "store_name", "supplier_name"),
            "product_id",
        )
        .join(customers.select("customer_id", "customer_name"), "customer_id", "left")
        .select(
            "line_seq",
            "order_id",
            "order_ts",
            "product_id",
            "product_name",
            "product_price",
            "store_name",
            "supplier_name",
            "quantity_ordered",
            "customer_id",
            "customer_name",
        )
    )
