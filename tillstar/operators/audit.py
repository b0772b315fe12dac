"""Audits of the feeds against the warehouse's constraints and name mapping.

Storage formats such as Parquet do not enforce primary keys, ``NOT NULL``,
lengths or foreign keys, so the loaders enforce them and these audits count
how often the feeds would have broken them.  Each table is scanned once: all
rules of a table are conditional counts of one aggregate, turned into rows
afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.parsing import parse_price
from tillstar.operators.dedup import distinct_by
from tillstar.operators.facts import REQUIRED_FIELDS


def _count_if(cond: F.Column) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _as_rows(table: str, counts: DataFrame, rules: list[str]) -> DataFrame:
    stacked = ", ".join(f"'{r}', `{r}`" for r in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stacked}) AS (rule, violations)").select(
        F.lit(table).alias("table_name"), "rule", F.col("violations").cast("bigint")
    )


def _any_null(cols: list[str]) -> F.Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def feed_constraint_audit(
    shoppers: DataFrame, catalog_feed: DataFrame, purchase_lines: DataFrame,
    products: DataFrame, customers: DataFrame,
) -> DataFrame:
    """Eleven ``(table_name, rule, violations)`` rows; counts may be 0.

    ``duplicate_key`` counts rows whose key occurs on an earlier row (the
    feeds' arrival numbers are unique, so this is rows minus distinct keys);
    lengths count characters.  Till lines are counted once per arrival number.
    """
    shopper_counts = shoppers.agg(
        (F.count(F.lit(1)) - F.count_distinct("customer_id")).alias("duplicate_key"),
        _count_if(_any_null(["customer_name", "gender"])).alias("null_field"),
        _count_if((F.char_length("gender") > 10) | (F.char_length("customer_name") > 255)).alias("too_long"),
    )
    catalog_counts = catalog_feed.agg(
        (F.count(F.lit(1)) - F.count_distinct("product_id")).alias("duplicate_key"),
        _count_if(_any_null(["product_name", "supplier_id", "supplier_name", "store_id", "store_name"])).alias(
            "null_field"
        ),
        _count_if(parse_price(F.col("product_price")).isNull()).alias("bad_price"),
    )
    lines = (
        distinct_by(purchase_lines, "line_seq")
        .join(products.select("product_id", F.lit(True).alias("_p")), "product_id", "left")
        .join(customers.select("customer_id", F.lit(True).alias("_c")), "customer_id", "left")
    )
    line_counts = lines.agg(
        _count_if(_any_null(REQUIRED_FIELDS)).alias("null_field"),
        _count_if(F.col("product_id").isNotNull() & F.col("_p").isNull()).alias("unknown_product"),
        _count_if(F.col("customer_id").isNotNull() & F.col("_c").isNull()).alias("unknown_customer"),
        (F.count("order_id") - F.count_distinct("order_id")).alias("duplicate_order"),
        _count_if(F.col("quantity_ordered") <= 0).alias("nonpositive_quantity"),
    )
    return (
        _as_rows("shoppers", shopper_counts, ["duplicate_key", "null_field", "too_long"])
        .unionByName(_as_rows("catalog_feed", catalog_counts, ["duplicate_key", "null_field", "bad_price"]))
        .unionByName(
            _as_rows(
                "purchase_lines",
                line_counts,
                ["null_field", "unknown_product", "unknown_customer", "duplicate_order", "nonpositive_quantity"],
            )
        )
    )


def master_data_conflicts(products: DataFrame) -> DataFrame:
    """Names and ids of the product dimension that do not map one to one.

    ``kind`` is ``supplier_id_names``, ``supplier_name_ids``,
    ``product_name_ids`` or ``store_id_names``; ``value`` is the offending id
    or name as text and ``variants`` the number of distinct partners.
    """

    def conflicts(kind: str, key: str, partner: str) -> DataFrame:
        return (
            products.groupBy(key)
            .agg(F.count_distinct(partner).alias("variants"))
            .where(F.col("variants") > 1)
            .select(F.lit(kind).alias("kind"), F.col(key).cast("string").alias("value"), "variants")
        )

    return (
        conflicts("supplier_id_names", "supplier_id", "supplier_name")
        .unionByName(conflicts("supplier_name_ids", "supplier_name", "supplier_id"))
        .unionByName(conflicts("product_name_ids", "product_name", "product_id"))
        .unionByName(conflicts("store_id_names", "store_id", "store_name"))
    )
