"""Versions of products, and suppliers that are spread over ids and names.
All names and values are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tillstar.operators.history import product_history
from tillstar.operators.suppliers import consolidated_suppliers
from tillstar.sources.feeds import CATALOG_FEED


@pytest.mark.parametrize("span", [1, 3, 1 << 16])
def test_versions_of_a_product(spark, span):
    def row(seq, price, name="Lamp", product=1):
        return (product, name, price, 1, "Acme", 1, "North", seq)

    feed = spark.createDataFrame([
        row(2, "12.5$"), row(3, "12.50$"), row(5, "free"), row(6, "13.00$"), row(7, None), row(8, "13.00$"), row(9, "12.50$"),
        row(10, "12.50$", "lamp"), row(4, "1.00$", product=2), row(1, "bad", product=3)], CATALOG_FEED)
    found = [(r.product_id, r.version, r.valid_from, r.valid_to, r.product_name, r.product_price)
             for r in product_history(feed, span).orderBy("product_id", "version").collect()]
    assert found == [
        (1, 1, 2, 6, "Lamp", Decimal("12.50")), (1, 2, 6, 9, "Lamp", Decimal("13.00")), (1, 3, 9, 10, "Lamp", Decimal("12.50")),
        (1, 4, 10, None, "lamp", Decimal("12.50")), (2, 1, 4, None, "Lamp", Decimal("1.00"))]


def test_a_long_chain_is_one_supplier(spark):
    chain = [(i * 11 % 301, name) for i in range(1, 301) for name in (f"n{i}", f"n{i + 1}")]  # ids 1 to 300 in another order
    products = spark.createDataFrame([*chain, (400, "Solo"), (401, "solo"), (402, "Pair"), (403, "Pair")], "supplier_id bigint, supplier_name string")
    sales = spark.createDataFrame([(7, Decimal("1.50")), (300, Decimal("2.00")), (300, None), (401, None)], "supplier_id bigint, total_sale decimal(10,2)")
    found = sorted(tuple(r) for r in consolidated_suppliers(products, sales).collect())
    assert found == [(1, "n1", 300, 301, Decimal("3.50")), (400, "Solo", 1, 1, None), (401, "solo", 1, 1, None), (402, "Pair", 2, 1, None)]
