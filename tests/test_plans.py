"""Plan shape: filters and column pruning reach the scan, no Python UDF or
cartesian product, and per-year top-k is limited before its shuffle."""

from __future__ import annotations

from tillstar.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_or_cartesian(spark, data_root):
    sf = f"{data_root}/sf0.01"
    for job in (jobs.revenue_spikes, jobs.product_affinity, jobs.rejected_csv_lines,
                jobs.feed_constraint_audit, jobs.report_reconciliation, jobs.top_products_day_type_by_year):
        text = plan_text(job(spark, sf))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text, (job.__name__, bad)


def test_scan_prunes_columns(spark, data_root):
    text = plan_text(jobs.store_quarterly_growth(spark, f"{data_root}/sf0.01"))
    scans = [line for line in text.splitlines() if "purchase_lines.parquet" in line]
    assert scans and all("received_at" not in s for s in scans)


def test_year_filter_is_pushed_to_the_report_input(spark, data_root):
    text = plan_text(jobs.top_products_day_type(spark, f"{data_root}/sf0.01"))
    assert "year(" in text and "= 2019" in text


def test_group_limit_before_shuffle(spark, data_root):
    df = jobs.top_products_day_type_by_year(spark, f"{data_root}/sf0.01")
    assert "WindowGroupLimit" in plan_text(df)


def test_first_per_order_is_combined_before_its_shuffle(spark, data_root):
    text = plan_text(jobs.supplier_contribution(spark, f"{data_root}/sf0.01"))
    assert "partial_min(struct(line_seq" in text


def test_year_filter_reaches_stored_sales(spark, data_root, scratch):
    from tillstar.plans import reports
    from tillstar.plans.etl import load_star
    from tillstar.plans.star import Star
    from tillstar.plans.warehouse import Warehouse
    from tillstar.sources.feeds import Feeds

    wh = Warehouse(spark, scratch)
    load_star(wh, Feeds(spark, f"{data_root}/sf0.01"), batch=0)
    star = Star.from_tables(wh.table("customers"), wh.table("products"), wh.table("sales"))
    text = plan_text(reports.top_products_day_type(star.enriched, 2019))
    scan = [line for line in text.splitlines() if "PushedFilters" in line and "date_id" in line]
    assert scan and "GreaterThanOrEqual(date_id,20190101)" in scan[0]
