from collections import Counter

import numpy as np

from tillstar.llm.quality_classifier import STRIDE, WIDTH, chunks, learn, score_quality


def test_chunks_cover_each_text():
    texts = [b"", b"a", bytes(range(1, 17)), bytes(range(1, 18)), bytes(range(1, 100))]
    rows, starts = chunks(texts)
    for text, own in zip(texts, np.split(rows, starts[1:])):
        whole = b"".join(r.tobytes()[:STRIDE] for r in own) + own[-1].tobytes()[STRIDE:]
        assert whole.rstrip(b"\0") == text and own.shape[1] == WIDTH
        assert len(own) == 1 or len(text) > (len(own) - 2) * STRIDE + WIDTH


def test_accuracy_on_held_out_labels(spark, data_root):
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    network = learn(documents, labels.where("crc32(CAST(doc_id AS STRING)) % 5 <> 0"))
    rows = score_quality(documents, network).join(labels, "doc_id").where("crc32(CAST(doc_id AS STRING)) % 5 = 0").collect()
    right = [(r.score >= 0.3) == bool(r.quality) for r in rows]
    clean = [r.score >= 0.3 for r in rows if r.quality]
    assert np.mean(right) > 0.95 and np.mean(clean) > 0.98


def test_odd_rows(spark, docs):
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 1), (3, 0), (None, 1), (4, None), (2, 1)], "doc_id long, quality int")
    frame = docs([(1, "a"), (2, "good"), (2, "good"), (3, None), (None, ""), (5, "x" * 200_000)])
    network = learn(frame, labels)
    got = score_quality(frame.selectExpr("*", "1 AS id", "2 AS score", "3 AS label"), network).collect()
    assert Counter(r.doc_id for r in got) == {1: 1, 2: 2, 3: 1, None: 1, 5: 1} and all(0 <= r.score <= 1 for r in got)
    assert score_quality(docs([]), learn(docs([]), labels.limit(0))).count() == 0
