"""How the loader decides on lines.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tillstar.plans import etl
from tillstar.plans.warehouse import SCHEMAS, Warehouse

LINES = ("file_name string, line_no bigint, line_hash bigint, order_id bigint, order_ts timestamp_ntz, product_id bigint, "
         "quantity_ordered int, customer_id bigint, time_id int")


def test_lines_are_joined_by_one_number(spark, scratch):
    wh, day = Warehouse(spark, scratch), dt.datetime(2019, 5, 1)
    wh.write_batch("products", spark.createDataFrame([(1, "P", None, 1, "S", 1, "T")], SCHEMAS["products"]), 0)
    wh.write_batch("customers", spark.createDataFrame([(1, "C", "Male")], SCHEMAS["customers"]), 0)
    rows = [("b", 1, 5, 7, day, 1, 1, 1, 1), ("a", 2, 5, 7, day, 1, 2, 1, 1), ("a", 1, 5, 7, day, 9, 3, 1, 1), ("a", 2, 5, 7, day, 1, 2, 1, 1)]
    outcomes = etl._outcomes(wh, spark.createDataFrame(rows, LINES).repartition(3), 1, wh.table("products"), retry=False)
    joins = [step for step in outcomes._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftOuter" in step]
    assert any("_line#" in step for step in joins) and not any("(line_seq#" in step for step in joins)
    assert sorted((r.file_name, r.line_no, r.reason) for r in outcomes.collect() if r.reason) == [
        ("a", 1, "unknown_product"), ("b", 1, "duplicate_order")]
    assert [(r.file_name, r.line_no) for r in outcomes.collect() if not r.reason] == [("a", 2)]
