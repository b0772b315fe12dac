"""Warehouse loads: feeds, CSV drops and streamed till lines.

All three go through :func:`load_lines`.  It decides what becomes of every
transaction line, stores that decision in the ``line_outcomes`` table, and
derives dates, times, sales and rejects from the stored rows.  A load that stops
after any write and runs again under the same number therefore ends the same,
even if master data changed in between.  A recorded line is recorded again only
where the product or customer that it waited for has arrived.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import calendar
from tillstar.functions.measures import line_total
from tillstar.operators import dimensions
from tillstar.operators.dedup import first_per_key
from tillstar.operators.facts import REJECT_REASONS, REQUIRED_FIELDS, classify_lines
from tillstar.plans.warehouse import SCHEMAS, Warehouse
from tillstar.session import materialize, stored
from tillstar.sources import landing
from tillstar.sources.feeds import Feeds

log = logging.getLogger(__name__)

#: What tells one transaction line from another.
ORIGIN = ["file_name", "line_no", "line_hash"]
#: Reasons that end when master data arrives.
WAITING = ("unknown_product", "unknown_customer")


def till_lines(purchase_lines: DataFrame) -> DataFrame:
    """Lines of the till feed as :func:`load_lines` takes them; they belong to no file."""
    return purchase_lines.select(
        F.lit("").alias("file_name"), F.col("line_seq").alias("line_no"),
        F.xxhash64(*REQUIRED_FIELDS).alias("line_hash"), *REQUIRED_FIELDS,
    )


def _progress(reason: Column) -> Column:
    """How far a line has come.  Master data and sales are never removed, so a line
    only moves on through the reasons, in the order they are tested, to a sale."""
    position = F.array_position(F.array(*[F.lit(r) for r in REJECT_REASONS]), reason)
    return F.coalesce(position, F.lit(len(REJECT_REASONS) + 1))


def _undecided(wh: Warehouse, lines: DataFrame, batch: int, retry: bool) -> tuple[DataFrame, DataFrame]:
    """Distinct lines to decide on, and the stored orders among them.

    These are lines that no other load recorded and, with ``retry``, those still
    refused for want of master data; ``_before`` is the reason recorded for them.
    ``_line`` numbers the lines, for joins that would compare all of ``ORIGIN`` otherwise.
    Only stored rows within the lines' own ranges of numbers and orders are read:
    Parquet statistics skip the files of older loads.
    """
    outcomes, sales = wh.table("line_outcomes", exclude_batch=batch), wh.table("sales", exclude_batch=batch)
    before, distinct = F.lit(None).cast("string"), lines.select(*ORIGIN, *REQUIRED_FIELDS).dropDuplicates(ORIGIN)
    if wh.batches("line_outcomes") or wh.batches("sales"):
        low_line, high_line, low_order, high_order = lines.agg(
            F.min("line_no"), F.max("line_no"), F.min("order_id"), F.max("order_id")).first()
        outcomes = outcomes.where(F.col("line_no").between(low_line, high_line))
        sales = sales.where(F.col("order_id").between(low_order, high_order))
        # The stored side is reduced to these lines first, so history is not shuffled.
        recorded = outcomes.select(*ORIGIN, "reason").join(lines.select(*ORIGIN), ORIGIN, "left_semi").groupBy(*ORIGIN).agg(
            F.max_by("reason", _progress(F.col("reason"))).alias("_recorded"), F.lit(True).alias("_known"))
        waiting = F.col("_recorded").isin(*WAITING) if retry else F.lit(False)
        distinct = distinct.join(recorded, ORIGIN, "left").where(F.col("_known").isNull() | waiting)
        before = F.col("_recorded")
    lines = stored(distinct.select(
        *ORIGIN, F.monotonically_increasing_id().alias("_line"), *REQUIRED_FIELDS, before.alias("_before")), "undecided")
    return lines, sales.select("order_id").join(lines.select("order_id"), "order_id", "left_semi")


def _outcomes(wh: Warehouse, lines: DataFrame, batch: int, prices: DataFrame, retry: bool) -> DataFrame:
    """Each undecided line with its sale, or the reason why it is none.
    Lines that are refused for the same reason as before are left out."""
    lines, stored_orders = _undecided(wh, lines, batch, retry)
    classified = classify_lines(
        lines.select(F.struct(*ORIGIN, "_line", "_before").alias("line_seq"), *REQUIRED_FIELDS),
        wh.table("products"), wh.table("customers"), distinct=False,
    )
    candidates = classified.where(F.col("problem").isNull()).select("order_id", "line_seq")
    first = candidates.groupBy("order_id").agg(F.min("line_seq").alias("line_seq")).join(
        stored_orders, "order_id", "left_anti").select("line_seq._line", F.lit(True).alias("_sold"))
    ts = F.col("order_ts")
    decided = (
        classified.withColumn("_line", F.col("line_seq._line")).join(first, "_line", "left")
        .join(prices.select("product_id", F.col("product_price").alias("_price")), "product_id", "left")
        .select(
            "line_seq.*", "order_id",
            F.when(F.col("_sold").isNull(), F.coalesce("problem", F.lit("duplicate_order"))).alias("reason"),
            calendar.date_key(ts).alias("date_id"), calendar.time_key(ts).alias("time_id"), "product_id", "customer_id",
            "quantity_ordered",
            line_total(F.col("quantity_ordered"), F.coalesce("_price", F.lit(0).cast("decimal(10,2)"))).alias("total_sale"),
        )
    )
    news = F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.col("reason"))
    return decided.where(news).withColumn("retried", F.col("_before").isNotNull()).drop("_before", "_line")


def load_lines(wh: Warehouse, lines: DataFrame, batch: int, prices: DataFrame | None = None,
               retry: bool = False) -> DataFrame:
    """Load transaction lines as one load batch and return their stored outcomes.

    ``lines`` holds ``file_name, line_no, line_hash`` and the transaction fields.
    The first line of an order, by file and number, whose product and customer are
    stored becomes its sale, unless the order is stored.  Its total is the quantity
    times the price in ``prices`` (default: the stored products), 0.00 for a
    product that ``prices`` lacks.  Dates and times are appended before sales.

    Recorded lines are skipped.  With ``retry`` those refused for want of a product or
    customer are decided anew, and recorded again where that changes anything.
    """
    if not wh.has_batch("line_outcomes", batch):
        prices = wh.table("products") if prices is None else prices
        wh.write_batch("line_outcomes", _outcomes(wh, lines, batch, prices, retry), batch)
    outcomes = wh.table("line_outcomes", only_batch=batch)
    sold = outcomes.where(F.col("reason").isNull())
    wh.append_new("dates", dimensions.date_dimension(sold), batch, count=False)
    wh.append_new("times", dimensions.time_dimension(sold), batch, count=False)
    wh.write_batch("sales", sold.select(*SCHEMAS["sales"].fieldNames()), batch)
    return outcomes


def quarantine(wh: Warehouse) -> DataFrame:
    """Every line that was ever refused, with what has become of it by now.

    ``reason`` is why the line is refused today, and NULL once it became a sale.
    """
    refused = wh.table("line_outcomes").where(F.col("reason").isNotNull() | F.col("retried"))
    rest = [c for c in refused.columns if c not in ORIGIN]
    latest = F.max_by(F.struct(*rest), _progress(F.col("reason"))).alias("_now")
    return refused.groupBy(*ORIGIN).agg(latest).select(*ORIGIN, "_now.*").drop("retried")


def retry_quarantine(wh: Warehouse, batch: int) -> DataFrame:
    """Sell the quarantined lines whose product and customer have arrived since.

    An order without a sale gets one from its first such line, at the stored price
    of the product.  Returns the outcomes that changed; a second retry changes none.
    """
    waiting = quarantine(wh).where(F.col("reason").isin(*WAITING))
    lines = waiting.select(
        *ORIGIN, "order_id", calendar.timestamp_of_keys(F.col("date_id"), F.col("time_id")).alias("order_ts"),
        "product_id", "quantity_ordered", "customer_id", "time_id")
    return load_lines(wh, lines, batch, retry=True)


def _report(wh: Warehouse, batch: int, **more: int) -> dict[str, int]:
    """Rows that a load wrote per table, kept in ``load_counts`` as well."""
    counts = {name: wh.table(name, only_batch=batch).count() for name in ("customers", "products", "dates", "times", "sales")}
    counts |= more
    wh.write_batch("load_counts", wh.spark.createDataFrame(list(counts.items()), SCHEMAS["load_counts"]), batch)
    log.info("load %s: %s", batch, counts)
    return counts


def load_master(wh: Warehouse, feeds: Feeds, batch: int) -> None:
    """Append customers and products that are not stored yet; stored ones are never updated."""
    wh.append_new("customers", dimensions.customer_dim(feeds.shoppers), batch, count=False)
    wh.append_new("products", dimensions.product_dim(feeds.catalog_feed), batch, count=False)


def load_star(wh: Warehouse, feeds: Feeds, batch: int) -> dict[str, int]:
    """Append what the feeds add to the warehouse and count it per table.

    Sales are priced with the stored product.  Lines that become no sale go to
    ``transaction_rejects``, as do lines refused before whose reason has changed.
    """
    load_master(wh, feeds, batch)
    write_till_rejects(wh, load_lines(wh, till_lines(feeds.purchase_lines), batch, retry=True), batch)
    return _report(wh, batch)


def write_till_rejects(wh: Warehouse, outcomes: DataFrame, batch: int) -> None:
    """Quarantine the till lines that became no sale."""
    rejects = outcomes.where(F.col("reason").isNotNull())
    wh.write_batch("transaction_rejects", rejects.select(F.col("line_no").alias("line_seq"), "order_id", "reason"), batch)


def load_drop(wh: Warehouse, lines: DataFrame, batch: int, dialect: str = "plain",
              dates: str = "lenient") -> dict[str, int]:
    """Load a CSV drop into the warehouse as one load batch.

    * customers and products: per id the first parsed line in
      ``(file_name, line_no)`` order; ids already stored are skipped;
    * transactions: see :func:`load_lines`.  The price is that of the product's
      first parsed line in this drop, or 0.00 when the drop has no line for it.

    Lines that do not parse go to ``rejected_lines``, transactions that become no
    sale to ``drop_transaction_rejects``; a drop loaded again adds no row to
    either, unless master data that arrived meanwhile changes what becomes of a line.  Returns rows written per star table and the number of sales priced
    0.00 for want of a price.
    """
    position = F.struct("file_name", "line_no").alias("_pos")

    def first_records(kind: str) -> DataFrame:
        records = landing.ingest(lines, kind, dialect).select(position, *landing.RECORD_COLUMNS[kind])
        return first_per_key(records, [landing.KEY_COLUMNS[kind]], "_pos")

    products = materialize(first_records("products"))
    wh.append_new("customers", first_records("customers"), batch, count=False)
    wh.append_new("products", products, batch, count=False)
    parsed = landing.parse_kind(lines, "transactions", "plain", dates).where(F.col("reason").isNull())
    transactions = materialize(parsed.withColumnRenamed("order_date", "order_ts").select(
        "file_name", "line_no", F.xxhash64("line").alias("line_hash"), *REQUIRED_FIELDS))
    outcomes = load_lines(wh, transactions, batch, products, retry=True)
    rejects = outcomes.where(F.col("reason").isNotNull())
    wh.write_batch("drop_transaction_rejects", rejects.select("file_name", "line_no", "order_id", "reason"), batch)
    wh.append_new("rejected_lines", landing.rejected_lines(lines, dialect, dates, "plain"), batch, count=False)
    unpriced = wh.table("sales", only_batch=batch).join(products, "product_id", "left_anti").count()
    return _report(wh, batch, zero_priced_sales=unpriced)
