"""Keep the star schema current from the stream of till lines.

The stream is the transaction feed read as files (Parquet) as they land.  Every
micro-batch goes through the batch loader (:func:`tillstar.plans.etl.load_lines`):

* master data is re-read from the warehouse in every micro-batch, so products
  and customers loaded meanwhile are seen;
* the warehouse itself tells which lines and orders are stored.  Lines of any age
  are loaded once, no watermark drops data, and no state grows in memory;
* lines that do not become sales go to the ``transaction_rejects`` quarantine table;
* what the micro-batch adds per product and day, and per store and quarter, is
  stored as its partition of two tables; the reports here are sums over these.

A micro-batch writes its own partitions, each once, and derives them all from the
line outcomes that it stored first.  Replayed after a failure it writes what was
missing; a restart resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.calendar import date_of_key
from tillstar.functions.measures import MONEY_SUM
from tillstar.operators.facts import enrich_transactions
from tillstar.plans import reports
from tillstar.plans.etl import load_lines, till_lines, write_till_rejects
from tillstar.plans.merging import merge_warehouse
from tillstar.plans.warehouse import SCHEMAS, Warehouse
from tillstar.sources.feeds import PURCHASE_LINES

#: Micro-batches between two merges of the warehouse's small writes.
MERGE_EVERY = 100
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def till_line_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Till lines arriving as Parquet files in ``path`` (explicit schema)."""
    reader = spark.readStream.schema(PURCHASE_LINES).option("pathGlobFilter", "*.parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def run_batches(lines: DataFrame, wh: Warehouse, checkpoint: str, load: Callable[[Warehouse, DataFrame, int], None],
                available_now: bool, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Start a stream that gives every micro-batch to ``load`` with its load-batch number.
    The warehouse's small writes are merged after every ``merge_every`` micro-batches."""

    def run(batch: DataFrame, batch_id: int) -> None:
        load(wh, batch, wh.stream_batch(checkpoint, batch_id))
        if batch_id % merge_every == merge_every - 1:
            merge_warehouse(wh)

    writer = lines.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def load_micro_batch(wh: Warehouse, lines: DataFrame, batch: int) -> None:
    """Load one micro-batch of till lines into the warehouse."""
    outcomes = load_lines(wh, till_lines(lines), batch)
    write_till_rejects(wh, outcomes, batch)
    daily = (
        outcomes.where(F.col("reason").isNull())
        .groupBy("product_id", "date_id")
        .agg(
            F.sum("total_sale").cast(MONEY_SUM).alias("daily_sales"),
            F.count(F.lit(1)).alias("sales"),
            F.count("total_sale").alias("filled"),
        )
        .join(wh.table("products").select("product_id", "store_id", "store_name"), "product_id")
        .withColumn("date", date_of_key(F.col("date_id")))
    )
    wh.write_batch("product_day_delta", daily.select(*SCHEMAS["product_day_delta"].fieldNames()), batch)
    wh.write_batch("store_quarter_delta", _store_quarters(wh.table("product_day_delta", only_batch=batch)), batch)


def _store_quarters(daily: DataFrame) -> DataFrame:
    return daily.groupBy("store_name", F.quarter("date").alias("quarter")).agg(
        F.sum("daily_sales").cast(MONEY_SUM).alias("total_sales"))


def start_star_stream(spark: SparkSession, lines_path: str, wh: Warehouse, checkpoint: str,
                      files_per_trigger: int | None = 1, available_now: bool = True,
                      merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Start the stream that loads till lines into ``wh``."""
    return run_batches(till_line_stream(spark, lines_path, files_per_trigger), wh, checkpoint, load_micro_batch, available_now,
                       merge_every)


# -- results kept current by the stream ---------------------------------------

def store_quarterly_sales(wh: Warehouse) -> DataFrame:
    """Revenue per store name and quarter over everything streamed so far."""
    return (
        wh.table("store_quarter_delta")
        .groupBy("store_name", "quarter")
        .agg(F.sum("total_sales").cast(MONEY_SUM).alias("total_sales"))
        .orderBy("store_name", "quarter")
    )


def daily_store_revenue(wh: Warehouse) -> DataFrame:
    """Revenue and number of sales per store and order date; late lines
    update the day of their order, however late they arrive."""
    return (
        wh.table("product_day_delta")
        .groupBy("store_id", "date")
        .agg(F.sum("daily_sales").cast(MONEY_SUM).alias("revenue"), F.sum("sales").alias("sales"))
    )


def revenue_spikes(wh: Warehouse) -> DataFrame:
    """Spike labels of every product and day over everything streamed so far.

    A new sale moves its product's mean and may change the label of any earlier
    day, so labels are worked out from the daily sums when they are read.
    """
    daily = wh.table("product_day_delta").withColumnRenamed("daily_sales", "total_sale")
    return reports.revenue_spikes(daily.join(wh.table("products").select("product_id", "product_name"), "product_id"))


def start_enrich_stream(spark: SparkSession, lines_path: str, products: DataFrame, customers: DataFrame,
                        out_path: str, checkpoint: str, files_per_trigger: int | None = 1,
                        available_now: bool = True) -> StreamingQuery:
    """Join every arriving till line to product and customer master data.

    A stream-static join: each micro-batch joins its lines to the master
    tables with an ordinary join, so master data larger than memory is
    sort-merged rather than broadcast.  The result is written by the
    exactly-once Parquet file sink.
    """
    # The line numbers seen so far are the stream's state; RocksDB keeps them out of executor memory.
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    lines = till_line_stream(spark, lines_path, files_per_trigger).dropDuplicates(["line_seq"])
    enriched = enrich_transactions(lines, products, customers, distinct=False)
    writer = (
        enriched.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
