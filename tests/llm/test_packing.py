import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tillstar.llm.packing import Limits, pack_documents

ODD = ["It's  A Test of <|endoftext|> marks", "é ́x ño\tÀÉ 'Sno 12345", "漢字かな ΟΔΟΣ ς\x85y", "", None, "a", "\x00 b\x1cc"]


def packed(frame, **options):
    rows = pack_documents(frame, **options).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append(r)
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at and r.length == len(r.ids) // 4 > 0
            at += r.length
    return rows, sequences


def rejoined(rows):
    out, pieces = {}, defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    for i, own in pieces.items():
        own.sort(key=lambda r: r.start)
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        out[i] = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert {r.doc_tokens for r in own} == {len(out[i])}
    return out


def test_ids_survive_and_little_is_padded(spark, docs, data_root):
    sample = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect()]
    rows = sample + [(10_000 + i, t) for i, t in enumerate(ODD)]
    found, sequences = packed(docs(rows).repartition(3))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = tokenizer.encode_batch([t or "" for _, t in rows], add_special_tokens=False)
    assert rejoined(found) == {i: [*x.ids, 2] for (i, _), x in zip(rows, want)}
    lengths = [sum(r.length for r in own) for own in sequences.values()]
    assert max(lengths) <= 4096
    padding = sum(4096 - n for n in lengths if n & (n - 1))
    assert padding < 0.001 * sum(lengths)


def test_all_limits_hold(docs):
    from pyspark.sql import functions as F

    frame = docs([(i, "a " * (i % 23)) for i in range(400)]).withColumn("prompt_tokens", F.col("doc_id") % 9)
    limits = Limits(tokens=64, segments=5, loss_tokens=40)
    rows, sequences = packed(frame, limits=limits)
    assert rejoined(rows).keys() == set(range(400))
    for own in sequences.values():
        assert len(own) <= 5 and sum(r.length for r in own) <= 64
        assert sum(max(0, r.start + r.length - max(r.start, r.doc_id % 9)) for r in own) <= 40


def test_odd_rows(docs):
    rows, _ = packed(docs([(1, "x"), (1, "x"), (None, None)]).selectExpr("*", "1 AS id", "2 AS body", "3 AS start"))
    assert sorted((r.doc_id or 0, r.doc_tokens) for r in rows if not r.start) == [(0, 1), (1, 2), (1, 2)]
    assert pack_documents(docs([])).count() == 0
