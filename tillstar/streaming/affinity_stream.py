"""Keep the number of orders that hold two products current as till lines stream in.

Every micro-batch stores the products that it adds to orders, and then what they add
to the pair counts: new products are paired with each other and with the products
that their orders held before.  Orders that gain nothing are not read again, so the
work follows the new lines.  A line may come months after the rest of its order.

Both tables get one partition per micro-batch, written once, and the second is
derived from the first.  A replay therefore adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.affinity import pairs_with
from tillstar.operators.facts import REQUIRED_FIELDS
from tillstar.plans.warehouse import Warehouse
from tillstar.streaming.star_stream import run_batches, till_line_stream


def _earlier(wh: Warehouse, orders: DataFrame, batch: int) -> DataFrame:
    """The products that other micro-batches stored for these orders."""
    stored = wh.table("baskets", exclude_batch=batch)
    low, high = orders.agg(F.min("order_id"), F.max("order_id")).first()
    return stored.where(F.col("order_id").between(low, high)).join(orders.select("order_id").distinct(), "order_id", "left_semi")


def add_micro_batch(wh: Warehouse, lines: DataFrame, batch: int) -> None:
    """Add the products of one micro-batch to the orders and to the pair counts."""
    if not wh.has_batch("baskets", batch):
        new = (
            lines.dropna(subset=REQUIRED_FIELDS)
            .join(wh.table("products").select("product_id"), "product_id", "left_semi")
            .join(wh.table("customers").select("customer_id"), "customer_id", "left_semi")
            .select("order_id", "product_id").distinct()
        )
        wh.write_batch("baskets", new.join(_earlier(wh, lines, batch), ["order_id", "product_id"], "left_anti"), batch)
    new = wh.table("baskets", only_batch=batch)
    wh.write_batch("pair_delta", pairs_with(new, _earlier(wh, new, batch)), batch)


def pair_counts(wh: Warehouse) -> DataFrame:
    """For every two products bought together so far, the number of orders that hold both."""
    return wh.table("pair_delta").groupBy("product_a", "product_b").agg(F.sum("orders").alias("orders"))


def start_affinity_stream(spark: SparkSession, lines_path: str, wh: Warehouse, checkpoint: str,
                          files_per_trigger: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the pair counts of ``wh`` current."""
    return run_batches(till_line_stream(spark, lines_path, files_per_trigger), wh, checkpoint, add_micro_batch, available_now)
