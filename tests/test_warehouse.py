"""The stored warehouse: loading twice equals loading once, the constraint
audit of a loaded warehouse is clean, catalog tables and views see it."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pytest

from tillstar.plans import reports
from tillstar.plans.etl import load_drop, load_star
from tillstar.plans.sql import create_view, run_select
from tillstar.plans.star import Star
from tillstar.plans.warehouse import STAR_TABLES, Warehouse, constraint_audit, create_star_schema, describe_star_schema
from tillstar.sources.feeds import CATALOG_FEED, PURCHASE_LINES, SHOPPERS, Feeds

QUARANTINE = ("transaction_rejects", "drop_transaction_rejects", "rejected_lines")


def test_loading_twice_equals_once_and_audit_is_clean(spark, data_root, scratch):
    feeds = Feeds(spark, f"{data_root}/odd")
    wh = Warehouse(spark, scratch)
    first = load_star(wh, feeds, batch=wh.next_batch())
    assert first["sales"] > 0
    snapshot = {t: sorted(tuple(r) for r in wh.table(t).collect()) for t in STAR_TABLES}
    again = load_star(wh, feeds, batch=wh.next_batch())
    assert set(again.values()) == {0}
    load_drop(wh, feeds.landing_lines, batch=wh.next_batch())
    kept = {t: wh.table(t).count() for t in QUARANTINE}
    load_drop(wh, feeds.landing_lines, batch=wh.next_batch())
    assert kept == {t: wh.table(t).count() for t in QUARANTINE} and all(kept.values())
    audit = {(r.table_name, r.rule): r.violations for r in constraint_audit(wh).collect()}
    # Loading keeps any non-null name and gender, so only overlong values
    # (which the warehouse's column sizes would refuse) may be reported.
    overlong = sum(1 for r in wh.table("customers").collect()
                   if len(r.gender) > 10 or len(r.customer_name) > 255)
    assert audit.pop(("customers", "too_long")) == overlong
    assert audit and set(audit.values()) == {0}, {k: v for k, v in audit.items() if v}
    for t in ("customers", "products"):
        # The drop adds new ids but never changes a stored record.
        stored = {r[0]: tuple(r) for r in wh.table(t).collect()}
        assert all(stored[row[0]] == row for row in snapshot[t])


def test_catalog_tables_and_views(spark, data_root, scratch):
    wh = Warehouse(spark, scratch)
    load_star(wh, Feeds(spark, f"{data_root}/sf0.001"), batch=0)
    names = create_star_schema(wh, "retail_test", reset=True)
    assert "retail_test.sales" in names
    n = run_select(spark, "SELECT count(*) AS n FROM retail_test.sales").first().n
    assert n == wh.table("sales").count()
    view = create_view(spark, "q10_test", """
        SELECT p.store_name, d.quarter, sum(s.total_sale) AS total_sales
        FROM retail_test.sales s JOIN retail_test.products p ON s.product_id = p.product_id
        JOIN retail_test.dates d ON s.date_id = d.date_id GROUP BY p.store_name, d.quarter""")
    star = Star.from_tables(wh.table("customers"), wh.table("products"), wh.table("sales"))
    want = sorted(tuple(r) for r in reports.store_quarterly_sales(star.enriched).collect())
    assert sorted(tuple(r) for r in view.collect()) == want


def test_catalog_tables_are_made_afresh(spark, data_root, scratch):
    wh = Warehouse(spark, scratch)
    create_star_schema(wh, "retail_fresh", reset=True)
    assert {r.table_rows for r in describe_star_schema(spark, "retail_fresh").collect()} == {0}
    load_star(wh, Feeds(spark, f"{data_root}/sf0.001"), batch=0)
    for reset in (False, True, False):  # later loads are added once, and old rows never remain
        create_star_schema(wh, "retail_fresh", reset)
        found = [tuple(r) for r in describe_star_schema(spark, "retail_fresh").collect()]
        counts = {t: wh.table(t).count() for t in STAR_TABLES}
        assert found == [(t, f.name, i, f.dataType.simpleString(), counts[t]) for t in STAR_TABLES
                         for i, f in enumerate(wh.table(t).schema.fields, 1)]
    empty = Warehouse(spark, f"{scratch}/empty")
    create_star_schema(empty, "retail_fresh", reset=True)
    assert spark.table("retail_fresh.sales").count() == 0


def test_only_queries_are_run(spark):
    spark.range(3).createOrReplaceTempView("three")
    for query, first in (("SELECT ';a' AS x", ";a"), ("/* how many */ SELECT count(*) FROM three;", 3),
                         ("WITH t AS (SELECT id FROM three) SELECT max(id) FROM t -- the last", 2),
                         ("FROM three SELECT id ORDER BY id DESC", 2), ("SELECT 1 AS a; -- done", 1),
                         ("SELECT ';--y' AS a; /* ; */ -- done; really", ";--y")):
        assert run_select(spark, query).first()[0] == first
    for other in ("DROP VIEW three", "WITH t AS (SELECT 1 AS id) INSERT INTO three SELECT * FROM t",
                  "FROM three INSERT INTO three SELECT id", "SELECT 1; DROP VIEW three"):
        with pytest.raises(ValueError):
            run_select(spark, other)
        with pytest.raises(ValueError):
            create_view(spark, "never", other)


def test_stored_price_and_view_over_later_loads(spark, scratch):
    """The rows are made up for the test."""
    product = "product_id bigint, product_name string, product_price decimal(10,2), supplier_id bigint, supplier_name string, store_id bigint, store_name string"
    wh = Warehouse(spark, scratch)
    wh.append_new("products", spark.createDataFrame([(1, "Lamp", Decimal("10.00"), 1, "Acme", 1, "North")], product), batch=0)
    wh.append_new("customers", spark.createDataFrame([(7, "Ada", "Female")], "customer_id bigint, customer_name string, gender string"), batch=0)

    def load(number, order):
        lines = spark.createDataFrame([(number, order, dt.datetime(2019, 5, 4), 1, 2, 7, 1, None)], PURCHASE_LINES)
        catalog = spark.createDataFrame([(1, "Lamp", "20.00$", 1, "Acme", 1, "North", 1)], CATALOG_FEED)
        feeds = SimpleNamespace(shoppers=spark.createDataFrame([], SHOPPERS), catalog_feed=catalog, purchase_lines=lines)
        return load_star(wh, feeds, wh.next_batch())

    assert load(1, 100) == {"customers": 0, "products": 0, "dates": 1, "times": 1, "sales": 1}
    reports.create_store_quarterly_view(spark, wh.files("sales"), wh.files("products"), "quarters_test")
    assert [tuple(r) for r in spark.table("quarters_test").collect()] == [("North", 2, Decimal("20.00"))]
    load(2, 101)
    assert [tuple(r) for r in spark.table("quarters_test").collect()] == [("North", 2, Decimal("40.00"))]
