"""Dimension builders: customers, products, dates and times.

Master records arrive as feeds in which an id may be re-sent or replayed.
The first *valid* record of an id (smallest arrival number) is the one that
is stored; later records never change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions import calendar
from tillstar.functions.parsing import parse_price
from tillstar.operators.dedup import first_per_key

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "gender"]
PRODUCT_COLUMNS = [
    "product_id",
    "product_name",
    "product_price",
    "supplier_id",
    "supplier_name",
    "store_id",
    "store_name",
]
DATE_COLUMNS = ["date_id", "date", "day_of_week", "is_weekend", "month", "year", "quarter"]
TIME_COLUMNS = ["time_id", "hour", "minute", "second"]


def customer_records(shoppers: DataFrame) -> DataFrame:
    """Customer feed rows with a ``valid`` flag (name and gender present)."""
    return shoppers.select(
        *CUSTOMER_COLUMNS,
        "feed_seq",
        (F.col("customer_name").isNotNull() & F.col("gender").isNotNull()).alias("valid"),
    )


def product_records(catalog_feed: DataFrame) -> DataFrame:
    """Product feed rows with the parsed price and a ``valid`` flag.

    A record is valid when every descriptive field is present and the price
    parses (see :func:`tillstar.functions.parsing.parse_price`).
    """
    price = parse_price(F.col("product_price"))
    required = ["product_name", "supplier_id", "supplier_name", "store_id", "store_name"]
    valid = F.lit(True)
    for c in required:
        valid = valid & F.col(c).isNotNull()
    return catalog_feed.select(
        "product_id",
        "product_name",
        price.alias("product_price"),
        "supplier_id",
        "supplier_name",
        "store_id",
        "store_name",
        "feed_seq",
        (valid & price.isNotNull()).alias("valid"),
    )


def _first_valid(records: DataFrame, key: str, columns: list[str]) -> DataFrame:
    valid = records.where("valid").drop("valid")
    return first_per_key(valid, [key], "feed_seq").select(*columns, "feed_seq")


def customer_dim(shoppers: DataFrame, keep_seq: bool = False) -> DataFrame:
    """The customers dimension: first valid record per customer id."""
    dim = _first_valid(customer_records(shoppers), "customer_id", CUSTOMER_COLUMNS)
    return dim if keep_seq else dim.drop("feed_seq")


def product_dim(catalog_feed: DataFrame, keep_seq: bool = False) -> DataFrame:
    """The products dimension: first valid record per product id, priced."""
    dim = _first_valid(product_records(catalog_feed), "product_id", PRODUCT_COLUMNS)
    return dim if keep_seq else dim.drop("feed_seq")


def skipped_master_rows(shoppers: DataFrame, catalog_feed: DataFrame) -> DataFrame:
    """Every master record that is not the stored record of its id.

    ``reason`` is ``invalid`` for a record that fails validation, else
    ``duplicate_id`` (an earlier valid record holds the id).  Every feed row
    is either stored or listed here.
    """

    def skipped(records: DataFrame, key: str, stored: DataFrame, source: str) -> DataFrame:
        return (
            records.join(stored.select("feed_seq"), "feed_seq", "left_anti")
            .select(
                F.lit(source).alias("source"),
                "feed_seq",
                F.col(key).alias("entity_id"),
                F.when(F.col("valid"), F.lit("duplicate_id")).otherwise(F.lit("invalid")).alias("reason"),
            )
        )

    return skipped(
        customer_records(shoppers), "customer_id", customer_dim(shoppers, keep_seq=True), "shoppers"
    ).unionByName(
        skipped(product_records(catalog_feed), "product_id", product_dim(catalog_feed, keep_seq=True), "catalog_feed")
    )


def date_dimension(sales: DataFrame) -> DataFrame:
    """One row per calendar date that has at least one sale.

    Built from the distinct ``date_id`` values of the facts (a small,
    map-side-combined aggregate), with the calendar attributes derived
    from the key itself.
    """
    d = F.col("date")
    return (
        sales.select("date_id")
        .where(F.col("date_id").isNotNull())
        .distinct()
        .withColumn("date", calendar.date_of_key(F.col("date_id")))
        .select(
            "date_id",
            "date",
            calendar.weekday_name(d).alias("day_of_week"),
            calendar.is_weekend(d).alias("is_weekend"),
            F.month(d).alias("month"),
            F.year(d).alias("year"),
            calendar.quarter_of(d).alias("quarter"),
        )
    )


def time_dimension(sales: DataFrame) -> DataFrame:
    """One row per time of day, to the second, that has at least one sale."""
    t = F.col("time_id")
    return (
        sales.select("time_id")
        .where(t.isNotNull())
        .distinct()
        .select(
            "time_id",
            F.floor(t / 10000).cast("int").alias("hour"),
            F.pmod(F.floor(t / 100), F.lit(100)).cast("int").alias("minute"),
            F.pmod(t, F.lit(100)).cast("int").alias("second"),
        )
    )
