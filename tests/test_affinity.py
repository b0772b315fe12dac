"""Pair counts against a brute-force count over small baskets, including a
large basket, a repeated product name and a product bought alone."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

from tillstar.operators import affinity

BASKETS = {
    1: [1, 2, 3],
    2: [1, 2],
    3: [4],
    4: list(range(1, 40)),  # one large basket
    5: [2, 3, 5],
    6: [5, 6],
}
# Ids 5 and 6 share a name, so the pair (E, E) exists; names are made up.
NAMES = {i: f"P{i}" for i in range(1, 40)}
NAMES[6] = NAMES[5] = "E"


def frames(spark):
    lines = spark.createDataFrame(
        [(o, p) for o, ps in BASKETS.items() for p in ps], "order_id bigint, product_id bigint"
    )
    products = spark.createDataFrame(list(NAMES.items()), "product_id bigint, product_name string")
    return lines, products


def brute_force_ids():
    c = Counter()
    for ps in BASKETS.values():
        for a, b in permutations(ps, 2):
            if a < b:
                c[(a, b)] += 1
    return c


def brute_force_names():
    c = Counter()
    for ps in BASKETS.values():
        for a, b in permutations(ps, 2):
            c[(NAMES[a], NAMES[b])] += 1
    return c


def test_order_pair_counts(spark):
    lines, _ = frames(spark)
    got = {(r.product_a, r.product_b): r.orders for r in affinity.order_pair_counts(lines).collect()}
    assert got == dict(brute_force_ids())
    assert sum(got.values()) == sum(len(ps) * (len(ps) - 1) // 2 for ps in BASKETS.values())


def test_named_frequencies_and_top_k(spark):
    lines, products = frames(spark)
    freq = affinity.product_affinity(lines, products, k=10_000)
    got = {(r.product_1, r.product_2): r.frequency for r in freq.collect()}
    assert got == dict(brute_force_names())
    assert got[("E", "E")] == 4  # ids 5 and 6 meet in baskets 4 and 6, both ways
    top = [tuple(r) for r in affinity.product_affinity(lines, products, k=5).collect()]
    want = sorted(brute_force_names().items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:5]
    assert top == [(a, b, n) for (a, b), n in want]


def test_large_basket_method_is_exact(spark):
    lines, products = frames(spark)
    want = [tuple(r) for r in affinity.product_affinity(lines, products, k=5).collect()]
    for probe in (1, 3, 64):
        got = [tuple(r) for r in affinity.product_affinity_large_baskets(lines, products, k=5, probe=probe).collect()]
        assert got == want


def test_a_large_order_is_spread_over_tasks(spark, monkeypatch):
    lines, products = frames(spark)
    monkeypatch.setattr(affinity, "BLOCK", 7)  # the basket of 39 products has six blocks
    test_order_pair_counts(spark)
    test_named_frequencies_and_top_k(spark)
    left, right = affinity._sides(lines, "product_id")
    cells = left.join(right.select(*affinity.CELL, "product_id").withColumnRenamed("product_id", "other"), affinity.CELL)
    sizes = {tuple(r)[:3]: r["count"] for r in cells.groupBy(*affinity.CELL).count().collect()}
    assert sum(n for (order, *_), n in sizes.items() if order == 4) == 39 * 39
    assert sum(order == 4 for order, *_ in sizes) > 25 and max(sizes.values()) < 39 * 39 / 4
