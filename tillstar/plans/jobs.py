"""Ready-to-run jobs over a folder of feeds.

Every job takes a session and the folder holding the feed tables
(``shoppers``, ``catalog_feed``, ``purchase_lines``, ``landing_lines`` as
Parquet) and returns a DataFrame.  Jobs that load a warehouse write it into
a fresh folder below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators import affinity, audit, dimensions
from tillstar.operators.facts import enrich_transactions
from tillstar.operators.history import product_history
from tillstar.operators.suppliers import consolidated_suppliers
from tillstar.plans import reports, warehouse
from tillstar.plans.etl import load_drop, load_master, load_star, retry_quarantine
from tillstar.plans.sql import run_select
from tillstar.plans.star import Star
from tillstar.plans.warehouse import SCHEMAS, STAR_TABLES, Warehouse, constraint_audit
from tillstar.session import materialize, stored, work_dir
from tillstar.sources import landing
from tillstar.sources.feeds import Feeds


def _star(spark: SparkSession, source_dir: str, grain: str = "order") -> Star:
    return Star.from_feeds(Feeds(spark, source_dir), grain=grain)


# -- dimensions and facts ---------------------------------------------------

def load_customer_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers dimension appended to a new warehouse and read back."""
    wh = Warehouse(spark, work_dir(spark, "customers"))
    wh.append_new("customers", dimensions.customer_dim(Feeds(spark, source_dir).shoppers), batch=0)
    return wh.table("customers")


def load_product_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products dimension appended to a new warehouse and read back."""
    wh = Warehouse(spark, work_dir(spark, "products"))
    wh.append_new("products", dimensions.product_dim(Feeds(spark, source_dir).catalog_feed), batch=0)
    return wh.table("products")


def _loaded(spark: SparkSession, source_dir: str, label: str) -> Warehouse:
    """A new warehouse with the star of the feeds."""
    wh = Warehouse(spark, work_dir(spark, label))
    load_star(wh, Feeds(spark, source_dir), batch=wh.next_batch())
    return wh


def load_sales_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-grain sales loaded into a new warehouse (dimensions first)."""
    return _loaded(spark, source_dir, "sales").table("sales")


def load_sales_facts_line_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line-grain sales, one per (order, product), appended to a new table."""
    star = _star(spark, source_dir, grain="line")
    wh = Warehouse(spark, work_dir(spark, "sales-lines"))
    wh.append_new("sales_lines", star.sales, batch=0)
    return wh.table("sales_lines")


def date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dates of the sales appended to a new warehouse and read back."""
    wh = Warehouse(spark, work_dir(spark, "dates"))
    wh.append_new("dates", _star(spark, source_dir).dates, batch=0, count=False)
    return wh.table("dates")


def time_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Times of day of the sales appended to a new warehouse and read back."""
    wh = Warehouse(spark, work_dir(spark, "times"))
    wh.append_new("times", _star(spark, source_dir).times, batch=0, count=False)
    return wh.table("times")


def transaction_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarantine table of till lines that became no sale."""
    wh = Warehouse(spark, work_dir(spark, "transaction-rejects"))
    wh.write_batch("transaction_rejects", _star(spark, source_dir).load.rejects, batch=0)
    return wh.table("transaction_rejects")


def skipped_master_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return dimensions.skipped_master_rows(feeds.shoppers, feeds.catalog_feed)


def enrich_transactions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return enrich_transactions(
        feeds.purchase_lines, stored(dimensions.product_dim(feeds.catalog_feed), "products"),
        stored(dimensions.customer_dim(feeds.shoppers), "customers"))


def feed_constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return audit.feed_constraint_audit(
        feeds.shoppers, feeds.catalog_feed, feeds.purchase_lines,
        stored(dimensions.product_dim(feeds.catalog_feed), "products"), stored(dimensions.customer_dim(feeds.shoppers), "customers"),
    )


def master_data_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.master_data_conflicts(dimensions.product_dim(Feeds(spark, source_dir).catalog_feed))


def create_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """The star of the feeds as catalog tables ``retail_star.*``, made afresh and described."""
    warehouse.create_star_schema(_loaded(spark, source_dir, "schema"), "retail_star", reset=True)
    return warehouse.describe_star_schema(spark, "retail_star")


def supplier_consolidation(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return consolidated_suppliers(star.products, star.enriched)


def product_dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every product, stored beside the products dimension."""
    wh, feed = Warehouse(spark, work_dir(spark, "history")), Feeds(spark, source_dir).catalog_feed
    wh.append_new("products", dimensions.product_dim(feed), batch=0, count=False)
    wh.write_batch("product_history", product_history(feed), batch=0)
    return wh.table("product_history")


# -- reports ----------------------------------------------------------------

def top_products_day_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_day_type(_star(spark, source_dir).enriched, year=2019)


def top_products_day_type_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_day_type_by_year(_star(spark, source_dir).enriched)


def store_quarterly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.store_quarterly_growth(_star(spark, source_dir).enriched, year=2019)


def store_quarterly_growth_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.store_quarterly_growth_by_year(_star(spark, source_dir).enriched)


def supplier_contribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.supplier_contribution(_star(spark, source_dir).enriched)


def seasonal_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.seasonal_sales(_star(spark, source_dir).enriched)


def seasonal_sales_2019(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.seasonal_sales(_star(spark, source_dir).enriched, year=2019)


def monthly_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_volatility(_star(spark, source_dir).enriched)


def product_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir, grain="line")
    return affinity.product_affinity(star.sales, star.products)


def order_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return affinity.order_pair_counts(_star(spark, source_dir, grain="line").sales)


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_rollup(_star(spark, source_dir).enriched)


def half_year_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.half_year_sales(_star(spark, source_dir).enriched)


def revenue_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_spikes(_star(spark, source_dir).enriched)


def daily_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_product_sales(_star(spark, source_dir).enriched)


def product_daily_average(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_daily_average(reports.daily_product_sales(_star(spark, source_dir).enriched))


def store_quarterly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarterly store report as a named view over the loaded star."""
    wh = _loaded(spark, source_dir, "store-quarters")
    return reports.create_store_quarterly_view(spark, wh.files("sales"), wh.files("products"))


def report_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_reconciliation(_star(spark, source_dir).enriched)


def run_sql(spark: SparkSession, source_dir: str, statement: str | None = None) -> DataFrame:
    """Run a SELECT over the star registered as views (``star_customers``,
    ``star_products``, ``star_dates``, ``star_times``, ``star_sales``).  Without a
    statement it lists revenue per store and year."""
    star = _star(spark, source_dir)
    for name in STAR_TABLES:
        getattr(star, name).createOrReplaceTempView(f"star_{name}")
    return run_select(spark, statement or DEFAULT_SQL)


DEFAULT_SQL = """
SELECT p.store_name, d.year, count(*) AS sales, sum(s.total_sale) AS revenue
FROM star_sales s
JOIN star_products p ON s.product_id = p.product_id
JOIN star_dates d ON s.date_id = d.date_id
GROUP BY p.store_name, d.year
ORDER BY p.store_name, d.year
"""


# -- the CSV drop -------------------------------------------------------------

def _landing(spark: SparkSession, source_dir: str) -> DataFrame:
    return Feeds(spark, source_dir).landing_lines


def _ingest(spark: SparkSession, source_dir: str, kind: str, dialect: str = "plain", dates: str = "lenient") -> DataFrame:
    """Accepted records of one kind; refused lines are kept in a table of their own."""
    parsed = landing.parse_kind(_landing(spark, source_dir), kind, dialect, dates)
    refused = parsed.where(F.col("reason").isNotNull()).withColumn("kind", F.lit(kind))
    wh = Warehouse(spark, work_dir(spark, f"ingest-{kind}"))
    wh.write_batch("rejected_lines", refused.select(*SCHEMAS["rejected_lines"].fieldNames()), batch=0)
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *landing.RECORD_COLUMNS[kind])


def ingest_customer_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ingest(spark, source_dir, "customers")


def ingest_product_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ingest(spark, source_dir, "products")


def ingest_product_csv_quoted(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ingest(spark, source_dir, "products", "quoted")


def ingest_transaction_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ingest(spark, source_dir, "transactions")


def ingest_transaction_csv_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ingest(spark, source_dir, "transactions", dates="strict")


def rejected_csv_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarantine table of the drop's lines that do not parse."""
    wh = Warehouse(spark, work_dir(spark, "rejected-lines"))
    wh.append_new("rejected_lines", landing.rejected_lines(_landing(spark, source_dir)), batch=0, count=False)
    return wh.table("rejected_lines")


def csv_file_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.file_accounting(_landing(spark, source_dir), "plain", "lenient")


def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    rows = [(t, int(counts[t])) for t in ("customers", "products", "dates", "times", "sales")]
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint")


def _etl(spark: SparkSession, source_dir: str, dialect: str) -> DataFrame:
    wh = Warehouse(spark, work_dir(spark, f"etl-{dialect}"))
    counts = load_drop(wh, _landing(spark, source_dir), batch=wh.next_batch(), dialect=dialect)
    return _counts_frame(spark, counts)


def etl_load_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the CSV drop into an empty warehouse; rows written per table."""
    return _etl(spark, source_dir, "plain")


def etl_load_star_quoted(spark: SparkSession, source_dir: str) -> DataFrame:
    """As :func:`etl_load_star`, reading master files in the quoted dialect."""
    return _etl(spark, source_dir, "quoted")


def incremental_sales_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the feeds' star, then the CSV drop on top; the sales the drop adds.

    The number of sales without a price is logged and kept in ``load_counts``."""
    wh = _loaded(spark, source_dir, "incremental")
    drop = wh.next_batch()
    load_drop(wh, _landing(spark, source_dir), batch=drop)
    return wh.table("sales", only_batch=drop)


def replay_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the CSV drop, then the feeds' customers and products; the sales that
    quarantined transactions become with them."""
    wh = Warehouse(spark, work_dir(spark, "replay"))
    load_drop(wh, _landing(spark, source_dir), batch=wh.next_batch())
    load_master(wh, Feeds(spark, source_dir), batch=wh.next_batch())
    retry = wh.next_batch()
    retry_quarantine(wh, retry)
    return wh.table("sales", only_batch=retry)


# -- export and the report run -------------------------------------------------

def export_report_tsv(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarterly store report written as a tab-separated file and read back."""
    from tillstar.sources.export import export_tsv, read_tsv_lines

    path = work_dir(spark, "export") + "/store_quarterly_sales"
    report = reports.store_quarterly_sales(_star(spark, source_dir).enriched)
    export_tsv(report, path)
    # Exporting again replaces the output this run just wrote.
    export_tsv(report, path, replace=True)
    return read_tsv_lines(spark, path)


def run_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ten reports run in turn, each exported to its own folder."""
    from tillstar.plans.run_reports import report_plans
    from tillstar.plans.run_reports import run_reports as run_all

    star = _star(spark, source_dir)
    line_star = star.at_grain("line")
    # The ten reports share their inputs: the enriched sales and the basket
    # lines are computed once and fixed by a reliable checkpoint.
    star.enriched = materialize(star.enriched)
    line_star.sales = materialize(line_star.sales)
    plans = report_plans(star, line_star)
    return run_all(spark, plans, work_dir(spark, "reports")).drop("revenue")


def etl_and_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the CSV drop into a new warehouse and run all ten reports on its tables."""
    from tillstar.plans.run_reports import load_and_report

    wh = Warehouse(spark, work_dir(spark, "etl-reports"))
    return load_and_report(wh, _landing(spark, source_dir), work_dir(spark, "reports")).drop("status")


def product_affinity_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five product-name pairs for large baskets (name-level pairing with
    pruning; the frequencies returned are exact)."""
    star = _star(spark, source_dir, grain="line")
    return affinity.product_affinity_large_baskets(star.sales, star.products)


# -- profiles -------------------------------------------------------------------

def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillstar.plans import profiles

    return profiles.basket_size_distribution(_star(spark, source_dir, grain="line").sales)


def arrival_delay_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillstar.plans import profiles

    return profiles.arrival_delay_profile(Feeds(spark, source_dir).purchase_lines)


def revenue_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillstar.plans import profiles

    star = _star(spark, source_dir)
    return profiles.revenue_by_gender(star.enriched, star.customers)


def store_day_revenue_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillstar.plans import profiles

    return profiles.store_day_revenue_by_year(_star(spark, source_dir).enriched)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillstar.plans import profiles

    return profiles.customer_cohort_retention(_star(spark, source_dir).enriched)


def customer_value_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillstar.plans import profiles

    return profiles.customer_value_scores(_star(spark, source_dir).enriched)


def product_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales of every product expected in 2020, learned from 2017 to 2019."""
    from tillstar.plans import profiles

    return profiles.product_demand_forecast(_star(spark, source_dir).enriched, year=2020)


def warehouse_constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star into a new warehouse and audit it against the
    constraints Parquet cannot enforce."""
    return constraint_audit(_loaded(spark, source_dir, "audit"))
