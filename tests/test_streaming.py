"""Streams over small hand-made files end where the batch jobs end, whatever
the micro-batch boundaries, after a restart and after a replayed batch.
All ids, names and lines are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from tillstar.operators.facts import SalesLoad
from tillstar.plans import reports
from tillstar.plans.star import Star
from tillstar.plans.warehouse import Warehouse
from tillstar.session import work_dir
from tillstar.sources import landing
from tillstar.sources.feeds import PURCHASE_LINES
from tillstar.streaming import affinity_stream, csv_stream, star_stream

T0 = dt.datetime(2019, 5, 4, 10, 0, 0)
RECEIVED = dt.datetime(2019, 5, 4, 12, 0, 0, tzinfo=dt.timezone.utc)

# (line_seq, order_id, order_ts, product_id, quantity, customer_id, time_id)
FILES = [
    [
        (1, 10, T0, 1, 2, 100, 5),
        (2, 10, T0, 2, 1, 100, 5),          # second line of order 10
        (3, 11, T0, 9, 1, 100, 5),          # unknown product
        (4, 12, None, 1, 1, 100, 5),        # missing field
        (5, 13, dt.datetime(2018, 12, 30, 8), 2, 3, 101, 5),
    ],
    [
        (5, 13, dt.datetime(2018, 12, 30, 8), 2, 3, 101, 5),   # exact copy in a later file
        (6, 10, T0, 3, 1, 100, 5),          # order 10 was loaded in an earlier batch
        (7, 14, T0, 1, 4, 999, 5),          # unknown customer
        (8, 15, dt.datetime(2017, 1, 2, 9), 1, 1, 101, 5),     # arrives long after its order time
        (9, 16, T0, 3, -2, 101, 5),         # negative quantity is kept
    ],
    [
        (10, 17, T0, 2, 100000000, 100, 5),  # total beyond DECIMAL(10,2): NULL total
        (11, 18, dt.datetime(2019, 5, 5, 23, 59, 59), 1, 1, 100, 5),
        (12, 18, dt.datetime(2019, 5, 5, 23, 59, 59), 2, 1, 100, 5),
    ],
]


def write_lines(spark, folder: str, files, first: int = 0) -> None:
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local, exist_ok=True)
    base = time.time() - 100
    for i, rows in enumerate(files, start=first):
        name = f"{local}/lines-{i:03d}.parquet"
        data = [r + (RECEIVED,) for r in rows]
        spark.createDataFrame(data, PURCHASE_LINES).coalesce(1).write.parquet(name + ".tmp")
        part = [f for f in os.listdir(name + ".tmp") if f.endswith(".parquet")][0]
        os.rename(f"{name}.tmp/{part}", name)
        os.utime(name, (base + i, base + i))


def master(spark, wh: Warehouse) -> None:
    wh.append_new("customers", spark.createDataFrame(
        [(100, "Ada", "Female"), (101, "Ben", "Male")], "customer_id bigint, customer_name string, gender string"
    ), batch=0)
    wh.append_new("products", spark.createDataFrame(
        [(1, "Lamp", "10.00", 1, "Acme", 1, "North"), (2, "Desk", "25.50", 2, "Bolt", 1, "North"),
         (3, "Fan", "4.25", 3, "Cool", 2, "South")],
        "product_id bigint, product_name string, product_price string, supplier_id bigint, supplier_name string, "
        "store_id bigint, store_name string",
    ).selectExpr("product_id", "product_name", "cast(product_price as decimal(10,2)) product_price", "supplier_id",
                 "supplier_name", "store_id", "store_name"), batch=0)


def batch_expectation(spark, wh: Warehouse):
    rows = [r + (RECEIVED,) for f in FILES for r in f]
    lines = spark.createDataFrame(rows, PURCHASE_LINES)
    return SalesLoad(lines, wh.table("products"), wh.table("customers"))


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("files_per_trigger", [1, 3])
def test_star_stream_equals_batch(spark, files_per_trigger):
    wh = Warehouse(spark, work_dir(spark, "stream-wh"))
    master(spark, wh)
    src = work_dir(spark, "stream-src")
    write_lines(spark, src, FILES)
    q = star_stream.start_star_stream(spark, src, wh, work_dir(spark, "stream-ck"), files_per_trigger)
    q.awaitTermination()
    expected = batch_expectation(spark, wh)
    assert_same_rows(rows(wh.table("sales")), rows(expected.facts))
    assert_same_rows(rows(wh.table("transaction_rejects")), rows(expected.rejects))
    star = Star.from_tables(wh.table("customers"), wh.table("products"), expected.facts)
    assert_same_rows(rows(star_stream.store_quarterly_sales(wh)), rows(reports.store_quarterly_sales(star.enriched)))
    assert_same_rows(rows(star_stream.revenue_spikes(wh)), rows(reports.revenue_spikes(star.enriched)))
    daily = star.enriched.groupBy("store_id", "date").agg({"total_sale": "sum", "*": "count"})
    assert_same_rows(rows(star_stream.daily_store_revenue(wh)), rows(daily))
    dates = {r.date_id for r in wh.table("dates").collect()}
    assert dates == {r.date_id for r in expected.facts.collect()}


def test_star_stream_restart_and_replay(spark):
    wh = Warehouse(spark, work_dir(spark, "stream-wh"))
    master(spark, wh)
    src = work_dir(spark, "stream-src")
    ck = work_dir(spark, "stream-ck")
    write_lines(spark, src, FILES[:2])
    star_stream.start_star_stream(spark, src, wh, ck).awaitTermination()
    first = wh.table("sales").count()
    write_lines(spark, src, FILES[2:], first=2)  # a third file lands after the stop
    star_stream.start_star_stream(spark, src, wh, ck).awaitTermination()
    expected = batch_expectation(spark, wh)
    assert first < wh.table("sales").count()
    assert_same_rows(rows(wh.table("sales")), rows(expected.facts))
    # Replaying the last micro-batch rewrites the same rows.
    last = max(wh.batches("sales"))
    replay = spark.read.schema(PURCHASE_LINES).parquet(f"{src}/lines-002.parquet").dropDuplicates(["line_seq"])
    star_stream.load_micro_batch(wh, replay, last)
    assert_same_rows(rows(wh.table("sales")), rows(expected.facts))
    assert_same_rows(rows(wh.table("transaction_rejects")), rows(expected.rejects))


def test_micro_batch_stopped_after_any_write(spark, monkeypatch):
    """Replays agree with what was stored, even if a product was added in between."""
    lines = spark.createDataFrame([r + (RECEIVED,) for r in FILES[0] + FILES[1]], PURCHASE_LINES)
    write = Warehouse.write_batch
    for stop in (1, 4, 5, 6):
        wh = Warehouse(spark, work_dir(spark, "stopped"))
        master(spark, wh)
        left = [stop]

        def stopping(self, *args):
            written = write(self, *args)
            left[0] -= 1
            if not left[0]:
                raise RuntimeError("stopped for the test")
            return written

        monkeypatch.setattr(Warehouse, "write_batch", stopping)
        with pytest.raises(RuntimeError):
            star_stream.load_micro_batch(wh, lines, 5)
        monkeypatch.setattr(Warehouse, "write_batch", write)
        # Product 9, which line 3 names, arrives before the replay.
        late = wh.table("products").where("product_id = 1").withColumn("product_id", F.lit(9).cast("bigint"))
        wh.append_new("products", late, batch=1)
        star_stream.load_micro_batch(wh, lines, 5)
        assert sorted(r.order_id for r in wh.table("sales").collect()) == [10, 13, 15, 16]
        assert {(r.line_seq, r.reason) for r in wh.table("transaction_rejects").collect()} == {
            (2, "duplicate_order"), (3, "unknown_product"), (4, "missing_field"), (6, "duplicate_order"),
            (7, "unknown_customer")}
        assert sum(r.sales for r in wh.table("product_day_delta").collect()) == 4
        assert {r.date_id for r in wh.table("dates").collect()} == {r.date_id for r in wh.table("sales").collect()}
        star_stream.load_micro_batch(wh, lines, 6)  # the same lines from another stream add nothing
        assert wh.table("sales").count() == 4 and wh.table("transaction_rejects").count() == 5


CSV_FILES = {
    "transactions_000001.csv": [
        "order_id,order_date,product_id,quantity_ordered,customer_id,time_id",
        "1,2019-01-05 10:00:00,10,1,1,7",
        "2,2019-02-30 12:00:00,11,2,1,7",
        "",
        "3,not a date,10,1,1,7",
        "4,2019-3-7 9:05:01,10,1,1",
    ],
    "transactions_000002.csv": ["order_id,order_date,product_id,quantity_ordered,customer_id,time_id"],
    "transactions_000003.csv": [
        "order_id,order_date,product_id,quantity_ordered,customer_id,time_id",
        "5,2020-01-06 10:00:00 UTC,11,2,2,7",
        "5,2020-01-06 10:00:00 UTC,11,2,2,7",
    ],
}


def test_csv_stream_equals_batch_reader(spark):
    root = work_dir(spark, "csv-drop")
    local = root[len("file:"):] if root.startswith("file:") else root
    os.makedirs(f"{local}/inbox")
    base = time.time() - 100
    for i, (name, lines) in enumerate(sorted(CSV_FILES.items())):
        with open(f"{local}/inbox/{name}", "w") as fh:
            fh.write("\n".join(lines) + "\n")
        os.utime(f"{local}/inbox/{name}", (base + i, base + i))
    out = Warehouse(spark, work_dir(spark, "csv-out"))
    csv_stream.start_transaction_csv_stream(spark, f"{root}/inbox", out, work_dir(spark, "csv-ck")).awaitTermination()
    table = spark.createDataFrame(
        [(f"inbox/{n}", i + 1, line) for n, ls in CSV_FILES.items() for i, line in enumerate(ls)],
        "file_name string, line_no bigint, line string",
    )
    assert_same_rows(rows(out.table("transactions")), rows(landing.ingest(table, "transactions")))
    assert_same_rows(
        rows(out.table("transaction_csv_rejects")),
        rows(landing.rejected_lines(table).where("kind = 'transactions'")),
    )
    # The same files read in batch get the same line numbers.
    assert_same_rows(rows(landing.read_drop_files(spark, f"{root}/inbox")), rows(table))


def test_streams_into_a_loaded_warehouse_lose_nothing(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    master(spark, wh)
    sale = spark.createDataFrame([(1, 20190504, 100000, 1, 100, 1, "10.00")],
                                 "order_id bigint, date_id int, time_id int, product_id bigint, customer_id bigint, quantity_ordered int, total_sale string")
    wh.append_new("sales", sale.withColumn("total_sale", sale.total_sale.cast("decimal(10,2)")), batch=wh.next_batch())
    for number, files in enumerate((FILES[:1], FILES[2:])):  # each stream starts with a checkpoint of its own
        write_lines(spark, f"{scratch}/in{number}", files)
        star_stream.start_star_stream(spark, f"{scratch}/in{number}", wh, f"{scratch}/ck{number}").awaitTermination()
    assert {r.order_id for r in wh.table("sales").collect()} == {1, 10, 13, 17, 18}
    assert wh.next_batch() == 2


def test_pair_counts_stay_current(spark, scratch):
    """Late lines pair with earlier ones of their order, and a replay adds nothing."""
    wh = Warehouse(spark, f"{scratch}/wh")
    master(spark, wh)
    late = [[(20, 17, T0, 1, 1, 100, 5), (21, 10, T0, 1, 9, 100, 5), (22, 13, T0, 3, 1, 101, 5)]]
    write_lines(spark, f"{scratch}/in", FILES + late)
    affinity_stream.start_affinity_stream(spark, f"{scratch}/in", wh, f"{scratch}/ck", files_per_trigger=1).awaitTermination()
    want = {(1, 2): 3, (1, 3): 1, (2, 3): 2}   # orders 10, 17 and 18; order 10; orders 10 and 13
    assert {(r.product_a, r.product_b): r.orders for r in affinity_stream.pair_counts(wh).collect()} == want
    replay = spark.createDataFrame([r + (RECEIVED,) for r in late[0]], PURCHASE_LINES)
    affinity_stream.add_micro_batch(wh, replay, max(wh.batches("baskets")))
    affinity_stream.add_micro_batch(wh, replay, max(wh.batches("baskets")) + 1)
    assert {(r.product_a, r.product_b): r.orders for r in affinity_stream.pair_counts(wh).collect()} == want
