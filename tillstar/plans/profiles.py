"""Profiles of the sales data that size and justify the jobs around them.

* basket sizes decide how expensive product-pair counting is;
* arrival delays show how late till lines reach the warehouse, which is why
  the stream keeps no watermark;
* revenue by customer gender is the report the customer dimension feeds;
* store days with their share of the year, and how many customers come back;
* customers rated by what they bought, and the demand to expect of each product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tillstar.functions.measures import MONEY_SUM
from tillstar.operators.dedup import distinct_by
from tillstar.operators.ranking import rating
from tillstar.session import materialize, stored

# Lower-cased, trimmed spellings of each gender group.
GENDER_SPELLINGS = {"Female": ("female", "f"), "Male": ("male", "m")}

# Upper bounds (in days after the order date) of the arrival-delay buckets.
DELAY_BUCKETS = ((0, "same_day"), (7, "1_to_7_days"), (30, "8_to_30_days"), (120, "31_to_120_days"))


def basket_size_distribution(line_sales: DataFrame) -> DataFrame:
    """Orders per basket size (distinct products in the order), with the
    lines and product pairs those orders hold."""
    sizes = line_sales.groupBy("order_id").agg(F.count(F.lit(1)).alias("basket_size"))
    k = F.col("basket_size")
    return (
        sizes.groupBy("basket_size")
        .agg(F.count(F.lit(1)).alias("orders"))
        .select(
            "basket_size",
            "orders",
            (k * F.col("orders")).alias("lines"),
            (F.col("orders") * k * (k - 1) / 2).cast("bigint").alias("pairs"),
        )
        .orderBy("basket_size")
    )


def arrival_delay_profile(purchase_lines: DataFrame) -> DataFrame:
    """Distinct till lines by how many calendar days after their order date
    they reached the warehouse (arrival time read in UTC)."""
    lines = distinct_by(purchase_lines.select("line_seq", "order_ts", "received_at"), "line_seq")
    # The UTC calendar date of the arrival instant, whatever the session time zone.
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("received_at")) / 86400).cast("int"))
    days = F.datediff(arrived, F.to_date("order_ts"))
    bucket = F.when(F.col("order_ts").isNull(), F.lit("no_order_date")).when(days < 0, F.lit("before_order"))
    for upper, name in DELAY_BUCKETS:
        bucket = bucket.when(days <= upper, F.lit(name))
    bucket = bucket.otherwise(F.lit("over_120_days"))
    counted = lines.groupBy(bucket.alias("delay")).agg(
        F.count(F.lit(1)).alias("lines"), F.max(days).alias("max_days")
    )
    return counted.orderBy("delay")


def gender_group(gender: F.Column) -> F.Column:
    """``Female``, ``Male`` or ``Unknown`` from a gender as sent."""
    g = F.lower(F.trim(gender))
    expr = None
    for name, spellings in GENDER_SPELLINGS.items():
        cond = g.isin(*spellings)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("Unknown"))


def revenue_by_gender(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, sales and revenue per year and customer gender group."""
    return (
        sales.join(customers.select("customer_id", "gender"), "customer_id")
        .groupBy(F.year("date").alias("year"), gender_group(F.col("gender")).alias("gender_group"))
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count(F.lit(1)).alias("sales"),
            F.sum("total_sale").cast(MONEY_SUM).alias("revenue"),
        )
        .orderBy("year", "gender_group")
    )


def store_day_revenue_by_year(sales: DataFrame) -> DataFrame:
    """Revenue and sales per store and day, with the day's share of the store's year.

    Days without sales are absent.  The share is NULL where the day has no revenue or
    the year's revenue is NULL or 0.
    """
    daily = sales.groupBy("store_id", "date").agg(
        F.sum("total_sale").cast(MONEY_SUM).alias("revenue"), F.count(F.lit(1)).alias("sales"))
    year = F.sum("revenue").over(Window.partitionBy("store_id", "year"))  # a row per day at most
    return daily.withColumn("year", F.year("date")).select(
        "store_id", "date", "year", "revenue", "sales",
        F.try_divide(F.col("revenue").cast("double"), year.cast("double")).alias("year_share"))


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """How many customers who first bought in a month have a sale in each month since.

    Customers are reduced to their months before anything is joined, so a customer
    with a large share of all sales is a few rows.
    """
    months = sales.select("customer_id", F.trunc("date", "month").alias("month")).distinct()
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = months.join(first, "customer_id").groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"))
    # Everybody has a sale in the first month.
    size = F.first("customers").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))


def customer_value_scores(sales: DataFrame) -> DataFrame:
    """Every customer's latest sale, number of sales and revenue, each rated from 1 to 5.

    Unknown totals add nothing to the revenue.  Equal customers get equal ratings.
    """
    customers = materialize(sales.groupBy("customer_id").agg(
        F.max("date").alias("last_date"), F.count(F.lit(1)).alias("sales"),
        F.coalesce(F.sum("total_sale"), F.lit(0)).cast(MONEY_SUM).alias("revenue")))
    return customers.select("*", *(rating(customers, measure).alias(score) for measure, score in (
        ("last_date", "recency_score"), ("sales", "frequency_score"), ("revenue", "revenue_score"))))


def product_demand_forecast(sales: DataFrame, year: int, history_years: int = 3, shared: float = 300.0) -> DataFrame:
    """Expected number of sales of each product in every month of ``year``.

    Learned from the ``history_years`` before it: a product's mean sales in a year times
    the month's part of the year.  That part is the product's own, blended with
    ``shared`` sales spread like those of all products, since most products sell too
    little to show a season.  ``actual`` counts the sales of the month itself, which the
    forecast never sees.
    """
    own_year = F.year("date")
    known = own_year.between(year - history_years, year - 1)
    cells = stored(sales.where(own_year.between(year - history_years, year)).groupBy("product_id", F.month("date").alias("of_year")).agg(
        F.count_if(known).alias("own"), F.count_if(own_year == year - 1).alias("last_year"), F.count_if(own_year == year).alias("actual")),
        "monthly-sales")
    season = cells.groupBy("of_year").agg(F.sum("own").alias("all")).select(
        "of_year", F.try_divide("all", F.sum("all").over(Window.partitionBy())).alias("part"))  # twelve rows
    months = cells.groupBy("product_id").agg(F.sum("own").alias("history")).where("history > 0").withColumn(
        "of_year", F.explode(F.sequence(F.lit(1), F.lit(12))))
    count = {c: F.coalesce(c, F.lit(0)) for c in ("own", "last_year", "actual", "part")}
    part = (count["own"] + shared * count["part"]) / (F.col("history") + shared)
    return months.join(cells, ["product_id", "of_year"], "left").join(F.broadcast(season), "of_year", "left").select(
        "product_id", F.make_date(F.lit(year), "of_year", F.lit(1)).alias("month"), "history", count["last_year"].alias("last_year"),
        count["actual"].alias("actual"), (F.col("history") / history_years * part).alias("forecast"))
