"""The four retail feeds, read from Parquet with explicit schemas.

* ``shoppers``       - customer master records as they arrived
* ``catalog_feed``   - product master records as they arrived
* ``purchase_lines`` - till lines (the transaction feed and stream source)
* ``landing_lines``  - raw CSV drop, one row per physical line of a file

Readers never infer: a file whose columns do not match fails at read time
instead of silently changing the types of every downstream job.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHOPPERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("feed_seq", T.LongType()),
    ]
)

CATALOG_FEED = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_price", T.StringType()),
        T.StructField("supplier_id", T.LongType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("feed_seq", T.LongType()),
    ]
)

PURCHASE_LINES = T.StructType(
    [
        T.StructField("line_seq", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_ts", T.TimestampNTZType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity_ordered", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("time_id", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

LANDING_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "shoppers": SHOPPERS,
    "catalog_feed": CATALOG_FEED,
    "purchase_lines": PURCHASE_LINES,
    "landing_lines": LANDING_LINES,
}


def feed_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one feed ``<source_dir>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(feed_path(source_dir, name))


@dataclass
class Feeds:
    """Lazily opened feeds of one source folder."""

    spark: SparkSession
    source_dir: str

    @cached_property
    def shoppers(self) -> DataFrame:
        return read_feed(self.spark, self.source_dir, "shoppers")

    @cached_property
    def catalog_feed(self) -> DataFrame:
        return read_feed(self.spark, self.source_dir, "catalog_feed")

    @cached_property
    def purchase_lines(self) -> DataFrame:
        return read_feed(self.spark, self.source_dir, "purchase_lines")

    @cached_property
    def landing_lines(self) -> DataFrame:
        return read_feed(self.spark, self.source_dir, "landing_lines")
