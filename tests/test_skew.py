"""Results stay whole and exact when one key holds a third of all rows and
adaptive execution splits skewed join partitions.  The rows are made up for
the test."""

from __future__ import annotations

import datetime as dt
import random

from helpers import assert_same_rows
from tillstar.operators.dedup import first_per_key
from tillstar.operators.facts import SalesLoad
from tillstar.session import stored
from tillstar.sources.feeds import PURCHASE_LINES

RECEIVED = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def skewed_lines(n: int = 6000):
    rnd = random.Random(7)
    rows = []
    for seq in range(1, n + 1):
        hot = seq % 3 == 0
        product = 1 if hot else rnd.randint(2, 60)
        order = 1 if seq % 9 == 0 else rnd.randint(2, 900)  # one order holds a ninth of all lines
        customer = 100 if hot else rnd.randint(101, 130)
        ts = dt.datetime(2019, 1, 1) + dt.timedelta(hours=order)
        rows.append((seq, order, ts, product, rnd.randint(-1, 5), customer, 1, RECEIVED))
        if seq % 50 == 0:
            rows.append(rows[-1])  # an exact copy
    return rows


def brute_force_first(rows, keys):
    best = {}
    for r in rows:
        k = tuple(r[i] for i in keys)
        if k not in best or r[0] < best[k][0]:
            best[k] = r
    return best


def test_first_per_key_with_a_hot_key(spark):
    rows = skewed_lines()
    df = spark.createDataFrame(rows, PURCHASE_LINES)
    got = first_per_key(df.drop("received_at"), ["product_id"], "line_seq").collect()
    want = brute_force_first(rows, [3])
    assert {r.product_id: r.line_seq for r in got} == {k[0]: v[0] for k, v in want.items()}


def test_sales_under_forced_skew_splitting(spark):
    conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        rows = skewed_lines()
        lines = spark.createDataFrame(rows, PURCHASE_LINES)
        products = spark.createDataFrame(
            [(p, f"P{p}", 1.5, 1, "S", p % 3, f"Store{p % 3}") for p in range(1, 61)],
            "product_id bigint, product_name string, product_price double, supplier_id bigint, "
            "supplier_name string, store_id bigint, store_name string",
        ).selectExpr("product_id", "product_name", "cast(product_price as decimal(10,2)) product_price",
                     "supplier_id", "supplier_name", "store_id", "store_name")
        customers = spark.createDataFrame([(c, "C", "F") for c in range(100, 131)],
                                          "customer_id bigint, customer_name string, gender string")
        load = SalesLoad(lines, products, customers)
        facts = [tuple(r) for r in load.facts.select("order_id", "product_id", "quantity_ordered").collect()]
        want = brute_force_first(rows, [1])
        assert_same_rows(facts, [(k[0], v[3], v[4]) for k, v in want.items()])
        distinct = {r[0] for r in rows}
        assert load.rejects.count() + len(facts) == len(distinct)

        # Dimensions made by an aggregate, as the star makes them: both joins split the hot key.
        records = spark.createDataFrame(rows, PURCHASE_LINES).repartition(4)
        stored_load = SalesLoad(records, stored(first_per_key(products, ["product_id"], "store_id"), "products"),
                                stored(first_per_key(customers, ["customer_id"], "customer_name"), "customers"))
        picked = stored_load.first_lines
        assert picked.count() == len(facts)
        picked.collect()
        plan = picked._jdf.queryExecution().executedPlan().toString()
        assert plan.split("Initial Plan")[0].count("SortMergeJoin(skew=true)") == 2
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
