import random

from pyspark.sql import functions as F

from tillstar.llm import fingerprints
from tillstar.llm.fingerprints import combined, fingerprint, likeness, with_next


def test_order_insertion_and_deletion(spark):
    rows = spark.createDataFrame([("a b. c\nd\n\ne", "e\n\na b. c\nd", "a b. c\nd", "\ne", "a b. c\nd\n\nE")], "a string, b string, c string, d string, e string")
    a, b, c, d, e = (fingerprint(F.col(x)) for x in "abcde")
    got = rows.select(a == b, combined(c, d) == a, combined(a, d, insert=False) == c, a == e, likeness(a, b), likeness(a, e)).first()
    assert tuple(got)[:5] == (True, True, True, False, 1.0) and 0 < got[5] < 1


def test_likeness_follows_the_shared_share(spark):
    rng = random.Random(1)
    rows = []
    for i in range(60):
        own = [f"Sentence {rng.random()}." for _ in range(40)]
        keep = rng.randrange(0, 41)
        rows.append((" ".join(own), " ".join(own[:keep] + [f"Other {rng.random()}." for _ in range(40 - keep)]), keep / (80 - keep)))
    got = spark.createDataFrame(rows, "a string, b string, share double").select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))), "share").collect()
    assert sum(abs(found - share) for found, share in got) / len(got) < 0.12


def test_next_document(docs, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_ROWS", 7)
    rng = random.Random(3)
    ids = rng.sample(range(-500, 500), 90) + [2**62, -(2**62)]
    rows = [(i, f"text {i}" if i % 7 else None) for i in ids]
    down = sorted(rows, reverse=True)
    texts = {i: t or "" for i, t in rows}
    want = {i: texts[down[(k + 1) % len(down)][0]] for k, (i, _) in enumerate(down)}
    assert {r.doc_id: r.next_text for r in with_next(docs(rows)).collect()} == want


def test_odd_rows(docs):
    got = with_next(docs([(1, "a"), (1, "a"), (None, "b")]).selectExpr("*", "1 AS key", "2 AS block", "3 AS vector")).collect()
    assert sorted((r.doc_id or 0, r.next_text) for r in got) == [(0, "a"), (1, "a"), (1, "b")]
    assert with_next(docs([(5, "x")])).first().next_text == "x"
    assert with_next(docs([])).count() == 0


def test_likeness_of_long_texts(spark):
    rng = random.Random(2)
    rows = []
    for size in (600, 3000, 20000):
        own, other = ([f"S{rng.random()}." for _ in range(size)] for _ in range(2))
        rows += [(" ".join(own), " ".join(own[:size // 2] + other[size // 2:]), 1 / 3), (" ".join(own), " ".join(other), 0.0)]
    got = spark.createDataFrame(rows, "a string, b string, share double").select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))), "share").collect()
    assert all(abs(found - share) < 0.2 for found, share in got)
    assert all(half > none + 0.05 for (half, _), (none, _) in zip(got[::2], got[1::2]))
