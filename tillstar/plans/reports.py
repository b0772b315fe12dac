"""The analytical reports over sales enriched with product attributes.

Every report takes *enriched sales*: one row per sale with ``order_id``,
``product_id``, ``quantity_ordered``, ``total_sale``, the sale ``date`` and
the product's ``product_name``, ``store_id``, ``store_name``,
``supplier_id`` and ``supplier_name``.  :class:`tillstar.plans.star.Star`
builds it from the feeds or from a stored warehouse.

Names are compared exactly (binary): ids that share a name form one group,
and spellings that differ in case, spacing or accents stay apart.  Money
sums are ``DECIMAL(20,2)``; ratios and means are doubles made from exact
sums.  Aggregations are combined on the map side; the only windows run over
already aggregated rows and are partitioned by store, supplier or product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions import calendar
from tillstar.functions.measures import MONEY_SUM, percent_change, spike_status


def _revenue() -> F.Column:
    return F.sum("total_sale")


def _money(col: F.Column) -> F.Column:
    return col.cast(MONEY_SUM)


def in_year(sales: DataFrame, year: int) -> DataFrame:
    """Sales dated in ``year``.

    The test is also stated as a ``date_id`` range, which a stored sales
    table can answer from Parquet row-group statistics (its batches are
    written sorted by ``date_id``).
    """
    return sales.where(
        F.col("date_id").between(year * 10000 + 101, year * 10000 + 1231) & (F.year("date") == year)
    )


def _ranked_cells(sales: DataFrame) -> DataFrame:
    return sales.groupBy(
        "product_name",
        F.month("date").alias("month"),
        calendar.day_type(F.col("date")).alias("day_type"),
    ).agg(_revenue().alias("total_revenue"))


def top_products_day_type(sales: DataFrame, year: int = 2019, k: int = 5) -> DataFrame:
    """The ``k`` largest product x month x day-type revenue cells of a year.

    Ranked overall (not per month), NULL revenue last, ties by product name,
    month and day type.
    """
    cells = _ranked_cells(in_year(sales, year))
    return cells.orderBy(
        F.col("total_revenue").desc_nulls_last(), "product_name", "month", "day_type"
    ).limit(k)


def top_products_day_type_by_year(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest product x month x day-type cells within every year.

    Spark plans the ``row_number() <= k`` filter as a group limit that keeps
    only the top rows of every year in each task before the shuffle, so a
    year's cells never meet in one task.
    """
    cells = sales.groupBy(
        F.year("date").alias("year"),
        "product_name",
        F.month("date").alias("month"),
        calendar.day_type(F.col("date")).alias("day_type"),
    ).agg(_revenue().alias("total_revenue"))
    w = Window.partitionBy("year").orderBy(
        F.col("total_revenue").desc_nulls_last(), "product_name", "month", "day_type"
    )
    return (
        cells.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("year", "rank", "product_name", "month", "day_type", "total_revenue")
        .orderBy("year", "rank")
    )


def _quarterly_growth(sales: DataFrame, by_year: bool) -> DataFrame:
    year_key = [F.year("date").alias("year")] if by_year else []
    quarterly = sales.groupBy(
        "store_id", "store_name", *year_key, F.quarter("date").alias("quarter")
    ).agg(_revenue().alias("total_revenue"))
    part = ["store_id", "year"] if by_year else ["store_id"]
    w = Window.partitionBy(*part).orderBy("quarter", "store_name")
    prev = F.lag("total_revenue").over(w)
    out = quarterly.withColumn("previous_quarter_revenue", prev).withColumn(
        "growth_rate", percent_change(F.col("total_revenue"), F.col("previous_quarter_revenue"))
    )
    cols = ["store_id", "store_name", *(["year"] if by_year else []), "quarter"]
    return out.select(*cols, "total_revenue", "previous_quarter_revenue", "growth_rate").orderBy(
        "store_id", *(["year"] if by_year else []), "quarter", "store_name"
    )


def store_quarterly_growth(sales: DataFrame, year: int = 2019) -> DataFrame:
    """Each store's quarterly revenue in ``year`` and its growth in percent
    over the previous quarter that had sales (the year filter comes first,
    so the first quarter present has no previous)."""
    return _quarterly_growth(in_year(sales, year), by_year=False)


def store_quarterly_growth_by_year(sales: DataFrame) -> DataFrame:
    """Quarterly store revenue and growth for every year; a year's first
    quarter never compares with the year before."""
    return _quarterly_growth(sales, by_year=True)


def supplier_contribution(sales: DataFrame) -> DataFrame:
    """All-time revenue per store, supplier and product name."""
    keys = ["store_id", "store_name", "supplier_id", "supplier_name", "product_name"]
    return (
        sales.groupBy(*keys)
        .agg(_revenue().alias("total_sales_contribution"))
        .orderBy("store_id", "store_name", "supplier_name", "product_name", "supplier_id")
    )


def seasonal_sales(sales: DataFrame, year: int | None = None) -> DataFrame:
    """Revenue per product name and season, all years pooled unless a
    ``year`` is given; ordered by name, then Spring to Winter."""
    if year is not None:
        sales = in_year(sales, year)
    return (
        sales.groupBy("product_name", calendar.season(F.month("date")).alias("season"))
        .agg(_revenue().alias("total_sales"))
        .orderBy("product_name", calendar.season_rank(F.col("season")))
    )


def monthly_volatility(sales: DataFrame) -> DataFrame:
    """Monthly revenue per store and supplier name (years pooled) with the
    signed percentage change from the previous month that had sales."""
    monthly = sales.groupBy("store_name", "supplier_name", F.month("date").alias("month")).agg(
        _revenue().alias("monthly_revenue")
    )
    w = Window.partitionBy("store_name", "supplier_name").orderBy("month")
    return (
        monthly.withColumn("previous_month_revenue", F.lag("monthly_revenue").over(w))
        .withColumn("volatility", percent_change(F.col("monthly_revenue"), F.col("previous_month_revenue")))
        .orderBy("store_name", "supplier_name", "month")
    )


def revenue_rollup(sales: DataFrame) -> DataFrame:
    """Revenue by store, supplier and product name with supplier, store and
    grand subtotals (marked by NULL names), all years pooled."""
    return (
        sales.rollup("store_name", "supplier_name", "product_name")
        .agg(_revenue().alias("total_sales"))
        .orderBy(
            F.col("store_name").asc_nulls_first(),
            F.col("supplier_name").asc_nulls_first(),
            F.col("product_name").asc_nulls_first(),
        )
    )


def half_year_sales(sales: DataFrame) -> DataFrame:
    """Revenue and units per product name in each half of the year, pooled
    over years.

    A half without sales is 0.  NULL totals are ignored, and a sum of nothing but
    NULL totals is NULL.
    """
    h1 = calendar.is_first_half(F.col("date"))

    def within(half: Column, value: str) -> Column:
        return F.sum(F.when(half, F.col(value)).otherwise(F.lit(0)))

    return (
        sales.groupBy("product_name")
        .agg(
            _money(within(h1, "total_sale")).alias("H1_revenue"),
            _money(within(~h1, "total_sale")).alias("H2_revenue"),
            within(h1, "quantity_ordered").alias("H1_quantity"),
            within(~h1, "quantity_ordered").alias("H2_quantity"),
            _revenue().alias("total_revenue"),
            F.sum("quantity_ordered").alias("total_quantity"),
        )
        .orderBy("product_name")
    )


def daily_product_sales(sales: DataFrame) -> DataFrame:
    """Revenue, units and number of sales per product and day with sales."""
    return sales.groupBy("product_id", "date").agg(
        _revenue().alias("daily_sales"),
        F.sum("quantity_ordered").alias("units"),
        F.count(F.lit(1)).alias("orders"),
    )


def product_daily_average(daily: DataFrame) -> DataFrame:
    """Mean daily revenue per product over its days with sales.

    ``days`` counts the product's days; the mean divides the exact total by
    the days whose sum is not NULL.
    """
    return daily.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("days"),
        _money(F.sum("daily_sales")).alias("total"),
        (F.sum("daily_sales").cast("double") / F.count("daily_sales")).alias("daily_avg_sales"),
    )


def revenue_spikes(sales: DataFrame, factor: int = 2) -> DataFrame:
    """Label every product-day ``Outlier`` or ``Normal`` against the
    product's mean daily revenue (the day itself included).

    The product totals come from a window over the daily rows of the same
    product, so the daily table is read once.  A product has at most one row
    per calendar day, which bounds the window partition.
    """
    daily = sales.groupBy("product_id", "product_name", "date").agg(_revenue().alias("daily_sales"))
    w = Window.partitionBy("product_id")
    total = F.sum("daily_sales").over(w)
    filled = F.count("daily_sales").over(w)
    return (
        daily.withColumn("_total", total)
        .withColumn("_filled", filled)
        .select(
            "product_id",
            "product_name",
            "date",
            "daily_sales",
            (F.col("_total").cast("double") / F.col("_filled")).alias("daily_avg_sales"),
            spike_status(F.col("daily_sales"), F.col("_filled"), F.col("_total"), factor).alias("status"),
        )
        .orderBy("product_id", "date", "product_name")
    )


def store_quarterly_sales(sales: DataFrame) -> DataFrame:
    """Revenue per store name and quarter, all years pooled."""
    return (
        sales.groupBy("store_name", F.quarter("date").alias("quarter"))
        .agg(_revenue().alias("total_sales"))
        .orderBy("store_name", "quarter")
    )


STORE_QUARTERLY_VIEW = "store_quarterly_sales"


def create_store_quarterly_view(spark: SparkSession, sales: str, products: str,
                                name: str = STORE_QUARTERLY_VIEW) -> DataFrame:
    """Store the quarterly store report as a named view, replacing any view of
    that name.

    ``sales`` and ``products`` are tables as SQL names them.  With the stored
    files (:meth:`tillstar.plans.warehouse.Warehouse.files`) the view reflects sales
    loaded later.
    """
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY VIEW `{name}` AS
        SELECT p.store_name,
               quarter(make_date(div(s.date_id, 10000), pmod(div(s.date_id, 100), 100), pmod(s.date_id, 100)))
                 AS quarter,
               sum(s.total_sale) AS total_sales
        FROM {sales} s JOIN {products} p ON s.product_id = p.product_id
        GROUP BY 1, 2
        """
    )
    return spark.table(name).orderBy("store_name", "quarter")


REPORT_NAMES = ("supplier_contribution", "seasonal_sales", "half_year_sales", "store_quarterly_sales",
                "revenue_rollup")


def report_reconciliation(sales: DataFrame) -> DataFrame:
    """Check that the additive reports add up to the fact table's revenue.

    One row per report with its total, the fact total and whether they are
    equal (both NULL also counts as equal).
    """
    money = "decimal(38,2)"

    def total(df: DataFrame, col: str, report: str) -> DataFrame:
        return df.agg(F.sum(col).cast(money).alias("report_total")).select(
            F.lit(report).alias("report"), "report_total"
        )

    rollup = revenue_rollup(sales).where(
        F.col("store_name").isNull() & F.col("supplier_name").isNull() & F.col("product_name").isNull()
    )
    parts = [
        total(supplier_contribution(sales), "total_sales_contribution", "supplier_contribution"),
        total(seasonal_sales(sales), "total_sales", "seasonal_sales"),
        total(half_year_sales(sales), "total_revenue", "half_year_sales"),
        total(store_quarterly_sales(sales), "total_sales", "store_quarterly_sales"),
        total(rollup, "total_sales", "revenue_rollup"),
    ]
    reports = parts[0]
    for p in parts[1:]:
        reports = reports.unionByName(p)
    fact_total = sales.agg(F.sum("total_sale").cast(money).alias("report_total")).select(
        F.lit("_facts").alias("report"), "report_total"
    )
    # One global aggregate turns the six one-row totals into columns, and
    # ``stack`` turns them back into one row per report: no join is needed.
    names = list(REPORT_NAMES)
    totals = reports.unionByName(fact_total).agg(
        *[F.max(F.when(F.col("report") == n, F.col("report_total"))).alias(n) for n in names],
        F.max(F.when(F.col("report") == "_facts", F.col("report_total"))).alias("_facts"),
    )
    stacked = ", ".join(f"'{n}', `{n}`" for n in names)
    return totals.selectExpr(f"stack({len(names)}, {stacked}) AS (report, report_total)", "_facts AS fact_total").select(
        "report",
        "report_total",
        "fact_total",
        F.col("report_total").eqNullSafe(F.col("fact_total")).alias("matches"),
    )
