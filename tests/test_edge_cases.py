"""A small hand-made drop whose loaded facts and report values are worked out
by hand: first row wins, an invalid row does not claim its order id,
30 February rolls over, a quoted comma needs the quoted dialect, and so on.
The names and values are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillstar.operators import affinity
from tillstar.plans import reports
from tillstar.plans.etl import load_drop, quarantine, retry_quarantine
from tillstar.plans.run_reports import load_and_report, run_reports
from tillstar.plans.star import Star
from tillstar.plans.warehouse import Warehouse

CUSTOMERS = """customer_id,customer_name,gender
1,Ada,Female
2,Ben,Male
2,Ben Again,Male
3,Cy,
4,,Male"""

PRODUCTS = """productID,productName,productPrice,supplierID,supplierName,storeID,storeName
10,Lamp,10.00$,1,Acme,1,North
11,Desk,25.50$,2,Bolt,1,North
12,Fan,4.25$,3,"Cool, Inc.",2,South
10,Lamp v2,99.00$,1,Acme,1,North
13,Mat,free,1,Acme,2,South"""

TRANSACTIONS = """order_id,order_date,product_id,quantity_ordered,customer_id,time_id
100,2019-01-05 10:00:00,10,1,1,7
100,2019-01-05 10:00:00,11,2,1,7
101,2019-01-07 09:30:15,99,1,2,7
101,2019-01-07 09:30:15,10,1,2,7
102,2019-07-01 23:59:59,10,10,1,7
103,2019-07-01 08:00:00,11,1,3,7
104,2019-02-30 12:00:00,11,1,4,7
105,2019-12-31 00:00:00,12,4,2,7
106,2020-01-06 10:00:00,11,2,2,7
107,not a date,10,1,1,7
108,2019-03-01 10:00:00,10,1,1,x
109,2019-03-01 10:00:00,10,1,1"""


def drop_lines(spark):
    rows = []
    for name, text in (("inbox/customers_000001.csv", CUSTOMERS), ("inbox/products_000001.csv", PRODUCTS),
                       ("inbox/transactions_000001.csv", TRANSACTIONS)):
        rows += [(name, i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


@pytest.fixture(scope="module")
def plain(spark, tmp_path_factory):
    from tillstar.session import work_dir

    wh = Warehouse(spark, work_dir(spark, "edge-plain"))
    counts = load_drop(wh, drop_lines(spark), batch=0)
    return wh, counts


def star_of(wh: Warehouse) -> Star:
    return Star.from_tables(wh.table("customers"), wh.table("products"), wh.table("sales"))


def test_loaded_facts(plain):
    wh, counts = plain
    facts = sorted(tuple(r) for r in wh.table("sales").collect())
    assert facts == [
        (100, 20190105, 100000, 10, 1, 1, Decimal("10.00")),
        (101, 20190107, 93015, 10, 2, 1, Decimal("10.00")),
        (102, 20190701, 235959, 10, 1, 10, Decimal("100.00")),
        (104, 20190302, 120000, 11, 4, 1, Decimal("25.50")),
        (106, 20200106, 100000, 11, 2, 2, Decimal("51.00")),
    ]
    assert counts["customers"] == 3 and counts["products"] == 2 and counts["sales"] == 5
    assert sorted(tuple(r) for r in wh.table("customers").collect()) == [
        (1, "Ada", "Female"), (2, "Ben", "Male"), (4, "", "Male")
    ]
    assert sorted((r.product_id, r.product_name, r.product_price) for r in wh.table("products").collect()) == [
        (10, "Lamp", Decimal("10.00")), (11, "Desk", Decimal("25.50"))
    ]


def test_rejects_and_quarantine(plain):
    wh, _ = plain
    rejected = {(r.line_no, r.kind, r.reason) for r in wh.table("rejected_lines").collect()}
    assert rejected == {
        (5, "customers", "field_count"),
        (4, "products", "field_count"),
        (6, "products", "bad_value"),
        (11, "transactions", "bad_value"),
        (12, "transactions", "bad_value"),
        (13, "transactions", "field_count"),
    }
    tx = {(r.line_no, r.order_id, r.reason) for r in wh.table("drop_transaction_rejects").collect()}
    assert tx == {
        (3, 100, "duplicate_order"),
        (4, 101, "unknown_product"),
        (7, 103, "unknown_customer"),
        (9, 105, "unknown_product"),
    }


def test_rerun_adds_nothing(spark, plain):
    wh, _ = plain
    before = wh.table("sales").count()
    again = load_drop(wh, drop_lines(spark), batch=wh.next_batch())
    assert {k: v for k, v in again.items() if k != "zero_priced_sales"} == {
        "customers": 0, "products": 0, "dates": 0, "times": 0, "sales": 0
    }
    assert wh.table("sales").count() == before


def drop_of(spark, **files):
    rows = [(f"inbox/{kind}_000001.csv", i + 1, line) for kind, lines in files.items() for i, line in enumerate(["header", *lines])]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


LATE = [
    "1,2019-01-05 10:00:00,10,1,1,7",   # product 10 arrives later
    "1,2019-01-05 10:00:00,11,2,1,7",   # never the first line of its order
    "2,2019-02-01 09:00:30,10,3,2,7",   # customer 2 arrives after the product
    "3,2019-03-01 10:00:00,99,1,1,7",   # product 99 never arrives
    "4,2019-03-02 10:00:00,12,1,1,7",   # sold at once
]


def test_quarantined_lines_are_sold_once_their_master_data_is_there(spark, scratch):
    wh = Warehouse(spark, scratch)
    load_drop(wh, drop_of(spark, customers=["1,Ada,Female"], products=["12,Fan,4.25$,3,Cool,2,South"], transactions=LATE), wh.next_batch())

    def state():
        return {(r.line_no, r.reason) for r in quarantine(wh).collect()}

    def retried():
        batch = wh.next_batch()
        retry_quarantine(wh, batch)
        return sorted(tuple(r) for r in wh.table("sales", only_batch=batch).collect())

    unknown = "unknown_product"
    assert state() == {(2, unknown), (3, unknown), (4, unknown), (5, unknown)}
    assert retried() == []
    more = drop_of(spark, products=["10,Lamp,10.00$,1,Acme,1,North", "11,Desk,25.50$,2,Bolt,1,North"])
    load_drop(wh, more, wh.next_batch())
    assert retried() == [(1, 20190105, 100000, 10, 1, 1, Decimal("10.00"))]
    assert state() == {(2, None), (3, "duplicate_order"), (4, "unknown_customer"), (5, unknown)}
    load_drop(wh, drop_of(spark, customers=["2,Ben,Male"]), wh.next_batch())
    assert retried() == [(2, 20190201, 90030, 10, 2, 3, Decimal("30.00"))]
    assert retried() == []
    assert state() == {(2, None), (3, "duplicate_order"), (4, None), (5, unknown)}
    assert {r.date_id for r in wh.table("dates").collect()} == {20190105, 20190201, 20190302}
    assert wh.table("sales").count() == wh.table("times").count() + 1 == 3


def test_a_drop_loaded_again_with_its_products_sells_its_orders(spark, scratch):
    wh = Warehouse(spark, scratch)
    without = drop_of(spark, customers=["1,Ada,Female"], transactions=LATE[:1])
    assert load_drop(wh, without, wh.next_batch())["sales"] == 0
    whole = drop_of(spark, customers=["1,Ada,Female"], products=["10,Lamp,10.00$,1,Acme,1,North"], transactions=LATE[:1])
    assert [load_drop(wh, whole, wh.next_batch())["sales"] for _ in range(2)] == [1, 0]
    assert wh.table("sales").first().total_sale == Decimal("10.00")


def test_half_years_without_any_known_total(spark):
    """The product's only sale has a total too large to be stored."""
    sales = spark.createDataFrame([("Lamp", dt.date(2019, 3, 1), None, 5)],
                                  "product_name string, date date, total_sale decimal(10,2), quantity_ordered int")
    assert tuple(reports.half_year_sales(sales).first()) == ("Lamp", None, Decimal("0.00"), 5, 0, None, 5)


def test_report_run_counts_rows_and_goes_on_after_a_failure(spark, scratch):
    rows = spark.createDataFrame([("two\nlines", Decimal("1.50")), ("x", None)], "name string, total_sales decimal(10,2)")
    plans = [("first", lambda: rows), ("broken", lambda: rows.select("missing")), ("last", lambda: rows.drop("total_sales"))]
    assert [tuple(r) for r in run_reports(spark, plans, scratch).collect()] == [
        ("first", 2, Decimal("1.50"), "ok"), ("broken", None, None, "failed"), ("last", 2, None, "ok")]


def test_load_and_report_twice(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    first, again = ({r.report: (r.rows, r.revenue) for r in load_and_report(wh, drop_lines(spark), f"{scratch}/{n}").collect()} for n in "ab")
    assert first == again and len(first) == 10
    assert first["half_year_sales"] == (2, Decimal("196.50"))
    assert first["revenue_rollup"] == (6, Decimal("786.00"))   # the same total on four levels
    assert first["product_affinity"] == (2, None)              # order 100 holds two products


def test_replayed_batch_writes_same_rows(spark, plain):
    wh, _ = plain
    before = sorted(tuple(r) for r in wh.table("sales").collect())
    load_drop(wh, drop_lines(spark), batch=0)
    assert sorted(tuple(r) for r in wh.table("sales").collect()) == before


def test_report_values(plain):
    wh, _ = plain
    s = star_of(wh).enriched
    q1 = [tuple(r) for r in reports.top_products_day_type(s, 2019).collect()]
    assert len(q1) == 4 and q1[0] == ("Lamp", 7, "Weekday", Decimal("100.00"))
    q2 = [tuple(r) for r in reports.store_quarterly_growth(s, 2019).collect()]
    assert q2[0][2:5] == (1, Decimal("45.50"), None)
    assert q2[1][2] == 3 and q2[1][3] == Decimal("100.00") and q2[1][5] == pytest.approx(119.78, abs=0.01)
    q5 = {(r.supplier_name, r.month): r for r in reports.monthly_volatility(s).collect()}
    assert q5[("Bolt", 1)].monthly_revenue == Decimal("51.00")
    assert q5[("Bolt", 3)].monthly_revenue == Decimal("25.50") and q5[("Bolt", 3)].volatility == pytest.approx(-50)
    q7 = reports.revenue_rollup(s).where(F.col("store_name").isNull()).collect()
    assert [r.total_sales for r in q7] == [Decimal("196.50")]
    q8 = {r.product_name: r for r in reports.half_year_sales(s).collect()}
    assert (q8["Desk"].H1_revenue, q8["Desk"].H2_revenue) == (Decimal("76.50"), Decimal("0.00"))
    q9 = reports.revenue_spikes(s).where(F.col("product_name") == "Lamp").collect()
    assert {r.daily_avg_sales for r in q9} == {40.0}
    assert [r.date for r in q9 if r.status == "Outlier"] == [dt.date(2019, 7, 1)]
    q10 = [tuple(r) for r in reports.store_quarterly_sales(s).collect()]
    assert q10 == [("North", 1, Decimal("96.50")), ("North", 3, Decimal("100.00"))]
    assert affinity.product_affinity(wh.table("sales"), wh.table("products")).count() == 0


def test_line_grain_pairs_and_quoted_dialect(spark):
    from tillstar.plans.star import Star
    from tillstar.session import work_dir

    wh = Warehouse(spark, work_dir(spark, "edge-quoted"))
    load_drop(wh, drop_lines(spark), batch=0, dialect="quoted")
    products = {r.product_id: r for r in wh.table("products").collect()}
    assert products[12].supplier_name == "Cool, Inc." and products[12].product_price == Decimal("4.25")
    s = Star.from_tables(wh.table("customers"), wh.table("products"), wh.table("sales")).enriched
    total = reports.revenue_rollup(s).where(F.col("store_name").isNull()).collect()[0].total_sales
    assert total == Decimal("213.50")


def test_reading_drop_files_from_a_folder(spark, scratch):
    import os

    from tillstar.sources import landing

    folder = scratch[len("file:"):] if scratch.startswith("file:") else scratch
    os.makedirs(f"{folder}/inbox")
    for name, text in (("customers_000001.csv", CUSTOMERS), ("products_000001.csv", PRODUCTS),
                       ("transactions_000001.csv", TRANSACTIONS)):
        with open(f"{folder}/inbox/{name}", "w") as fh:
            fh.write(text + "\n")
    lines = drop_lines(spark)
    for got, want in (
        (landing.read_customers(spark, f"{scratch}/inbox"), landing.ingest(lines, "customers")),
        (landing.read_products(spark, f"{scratch}/inbox", "quoted"), landing.ingest(lines, "products", "quoted")),
        (landing.read_transactions(spark, f"{scratch}/inbox"), landing.ingest(lines, "transactions")),
    ):
        assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_line_numbers_across_many_file_splits(spark, scratch):
    from tillstar.sources import landing

    folder = scratch[len("file:"):] if scratch.startswith("file:") else scratch
    import os

    os.makedirs(f"{folder}/inbox")
    lines = [f"{i},line {i}," + "x" * (i % 17) for i in range(1, 400)]
    lines[10] = ""
    with open(f"{folder}/inbox/transactions_000007.csv", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    old_open = spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        got = landing.read_drop_files(spark, f"{scratch}/inbox")
        assert got.rdd.getNumPartitions() > 10
        rows = sorted((r.line_no, r.line) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        spark.conf.set("spark.sql.files.openCostInBytes", old_open)
    assert rows == [(i + 1, line) for i, line in enumerate(lines)]
    assert {r[0] for r in rows} == set(range(1, len(lines) + 1))
