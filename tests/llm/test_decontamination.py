import random
import re

import numpy as np

from tillstar.llm.decontamination import common_length, contaminated


def longest(a, b):
    """The textbook table of the longest common subsequence."""
    row = [0] * (len(b) + 1)
    for x in a:
        before = row
        row = [0]
        for j, y in enumerate(b):
            row.append(before[j] + 1 if x == y else max(before[j + 1], row[j]))
    return row[-1]


def test_common_length():
    rng = random.Random(1)
    for _ in range(300):
        a, b = (np.array(rng.choices(range(6), k=rng.randrange(1, 90))) for _ in range(2))
        assert common_length(a, b) == longest(a.tolist(), b.tolist())


def test_copies_and_paraphrases_but_no_others(spark, docs, data_root):
    benchmark = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet")
    items = [(r.item_id, r.text) for r in benchmark.orderBy("item_id").collect()]
    sample = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect()]
    rng, rows, want = random.Random(2), [], set()
    for n, (i, text) in enumerate(items):
        own = text.split()
        for k in rng.sample(range(len(own) // 2), len(own) // 8):
            own[k] = "changed"
        around = sample[n][1].split()
        cut = rng.randrange(len(around) + 1)
        rows += [(5000 + n, " ".join(around[:cut] + own + around[cut:])), (6000 + n, text.encode().upper().decode().replace(" ", "\n"))]
        want |= {(5000 + n, i), (6000 + n, i)}
    plain = lambda t: " ".join(re.findall(r"[^\W_]+", t.lower()))
    want |= {(d, i) for d, t in sample for i, item in items if plain(item) in plain(t)}
    want |= {(5000 + n, i) for n in range(len(items)) for i, item in items if plain(item) in plain(sample[n][1])}
    got = {(r.doc_id, r.item_id) for r in contaminated(docs(sample + rows), benchmark).collect()}
    assert len(want - got) <= 0.02 * len(want) and len(got - want) <= 0.02 * len(want)


def test_odd_rows(spark, docs):
    items = spark.createDataFrame([(1, "One two three four. The answer is five"), (2, None), (3, ""), (None, "x y"), (1, "One two three four. The answer is five")],
                                  "item_id long, text string")
    frame = docs([(7, None), (8, ""), (None, "so one two three four the answer is five"), (9, "one two three four and no more")])
    assert [(r.doc_id, r.item_id) for r in contaminated(frame.selectExpr("*", "1 AS id", "2 AS item_id"), items).collect()] == [(None, 1)]
    assert contaminated(docs([]), items).count() == 0 and contaminated(frame, items.limit(0)).count() == 0


def test_copies_of_thousands_of_items(spark, docs):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(6000)]
    items = [(i, " ".join(rng.choices(words, k=32))) for i in range(2500)]
    rows = [(n, " ".join(" ".join(rng.choices(words, k=24)) + " " + text for _, text in items[n * 10:n * 10 + 10])) for n in range(250)]
    got = {(r.doc_id, r.item_id) for r in contaminated(docs(rows), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == {(i // 10, i) for i, _ in items}


def test_copies_of_long_items(spark, docs):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(6000)]
    items = [(n, " ".join(rng.choices(words, k=n))) for n in (33, 70, 250, 900, 3000)]
    around = [" ".join(rng.choices(words, k=200)) for _ in range(6)]
    half = " ".join(items[3][1].split()[:450])
    rows = [(n, f"{before} {text} {before}") for before, (n, text) in zip(around, items)] + [(1, f"{around[5]} {half}")]
    got = sorted((r.doc_id, r.item_id) for r in contaminated(docs(rows), spark.createDataFrame(items, "item_id long, text string")).collect())
    assert got == [(n, n) for n, _ in items]


def test_an_item_in_most_documents(spark, docs):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(9000)]
    items = [(i, " ".join(rng.choices(words, k=25))) for i in range(3)]
    rows = [(n, " ".join(rng.choices(words, k=60) + [items[0][1]] * (n % 4 > 0) + rng.choices(words, k=60))) for n in range(3000)]
    got = {(r.doc_id, r.item_id) for r in contaminated(docs(rows), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == {(n, 0) for n in range(3000) if n % 4}
