import random
from collections import Counter

import numpy as np
import xxhash

from tillstar.llm.components import components
from tillstar.llm.simhash import chained, fingerprint, near_duplicates


def plain(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)) if words else 0


def grouped(pairs, nodes):
    """The smallest node that each node reaches, by walking all pairs again and again."""
    least, moved = {n: n for n in nodes}, True
    while moved:
        moved = False
        for a, b in pairs:
            low = min(least[a], least[b])
            moved |= (least[a], least[b]) != (low, low)
            least[a] = least[b] = low
    return least


def test_against_all_pairs(docs):
    rng = random.Random(2)
    words = [f"w{i}É" for i in range(400)]
    rows = []
    for group in range(25):
        text = rng.choices(words, k=rng.choice([3, 60, 400]))
        for _ in range(rng.randrange(1, 7)):
            changed = list(text)
            for _ in range(rng.randrange(0, 4)):
                changed[rng.randrange(len(changed))] = rng.choice(words)
            rows.append((len(rows), rng.choice([" ", "\n\t"]).join(changed)))
    rows += [(900, None), (901, ""), (902, " \n")]
    rng.shuffle(rows)
    prints = {i: plain(t) for i, t in rows}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    least = grouped(pairs, prints)
    assert 25 < len(set(least.values())) < len(rows) - 10
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs(rows)).collect()}
    assert got == {i: (f"{f:016x}", least[i]) for i, f in prints.items()}


def test_ring_filter_keeps_every_near_pair():
    rng = random.Random(4)
    flips = [sum(1 << b for b in rng.sample(range(64), rng.randrange(0, 9))) for _ in range(20000)]
    for distance in (0, 3, 4, 7):
        assert chained(np.array(flips, np.uint64), distance).tolist() == [f.bit_count() <= distance for f in flips]


def test_components_of_a_long_path(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    pairs = [*zip(order, order[1:]), (1000, 1001), (1000, 1000)]
    got = {r.node: r.root for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**{n: 0 for n in order}, 1000: 1000, 1001: 1000}


def test_odd_rows(docs):
    rows = docs([(1, "a b"), (1, "a b"), (None, "a b"), (None, "other words")])
    assert Counter((r.doc_id, r.component_id) for r in near_duplicates(rows).collect()) == {(1, 1): 2, (None, 1): 1, (None, None): 1}
    assert near_duplicates(docs([])).count() == 0
    assert fingerprint(b"A b C d") == fingerprint(b"a B\nc D")
