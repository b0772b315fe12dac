"""Run every report in turn and export each result.

A report that raises is logged and marked ``failed``; the reports after it
still run.  Each successful result is written to its own folder as a
tab-separated file.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators import affinity
from tillstar.plans import reports
from tillstar.plans.etl import load_drop
from tillstar.plans.star import Star
from tillstar.plans.warehouse import Warehouse
from tillstar.session import materialize
from tillstar.sources.export import export_tsv

log = logging.getLogger(__name__)

#: Names under which reports show revenue; a report has one of them at most.
REVENUE_COLUMNS = ("total_revenue", "total_sales_contribution", "total_sales", "monthly_revenue", "daily_sales")


def report_plans(star: Star, line_star: Star, year: int = 2019) -> list[tuple[str, Callable[[], DataFrame]]]:
    """The ten reports in their running order, as deferred plans."""
    s = star.enriched
    return [
        ("top_products_day_type", lambda: reports.top_products_day_type(s, year=year)),
        ("store_quarterly_growth", lambda: reports.store_quarterly_growth(s, year=year)),
        ("supplier_contribution", lambda: reports.supplier_contribution(s)),
        ("seasonal_sales", lambda: reports.seasonal_sales(s)),
        ("monthly_volatility", lambda: reports.monthly_volatility(s)),
        ("product_affinity", lambda: affinity.product_affinity(line_star.sales, line_star.products)),
        ("revenue_rollup", lambda: reports.revenue_rollup(s)),
        ("half_year_sales", lambda: reports.half_year_sales(s)),
        ("revenue_spikes", lambda: reports.revenue_spikes(s)),
        ("store_quarterly_sales", lambda: reports.store_quarterly_sales(s)),
    ]


def run_reports(spark: SparkSession, plans: list[tuple[str, Callable[[], DataFrame]]], out_dir: str) -> DataFrame:
    """Run and export each report; one ``(report, rows, revenue, status)`` row each.

    ``revenue`` adds up the report's revenue column over all its rows, subtotals
    included; it is NULL for a report without one.
    """
    results = []
    for name, plan in plans:
        try:
            # Fixed once, so that exporting and counting do not run the report twice.
            report = materialize(plan())
            export_tsv(report, f"{out_dir.rstrip('/')}/{name}")
            revenue = next((F.col(c) for c in REVENUE_COLUMNS if c in report.columns), F.lit(None))
            totals = report.agg(F.count(F.lit(1)), F.sum(revenue.cast("decimal(38,2)")).cast("decimal(38,2)")).first()
            results.append((name, *totals, "ok"))
        except Exception:  # a failed report is recorded and the next one runs
            log.exception("report %s failed", name)
            results.append((name, None, None, "failed"))
    return spark.createDataFrame(results, "report string, rows bigint, revenue decimal(38,2), status string")


def load_and_report(wh: Warehouse, lines: DataFrame, out_dir: str, year: int = 2019) -> DataFrame:
    """Load a CSV drop and run all reports on the stored tables.

    A drop that is loaded already adds nothing, so running again gives the same
    rows.  Baskets are the stored transaction lines whose product and customer are
    known, not only the one that became the sale of its order.
    """
    load_drop(wh, lines, batch=wh.next_batch())
    star = Star.from_tables(wh.table("customers"), wh.table("products"), wh.table("sales"))
    star.enriched = materialize(star.enriched)
    known = F.col("reason").isNull() | (F.col("reason") == "duplicate_order")
    baskets = wh.table("line_outcomes").where(known).select("order_id", "product_id").distinct()
    return run_reports(wh.spark, report_plans(star, replace(star, sales=baskets), year), out_dir)
