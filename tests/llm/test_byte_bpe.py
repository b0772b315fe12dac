import os
import random

import pytest
from tokenizers import Tokenizer

from tillstar.llm import byte_bpe

ODD = [
    None, "", " ", "  \n ", "a", " a", "a ", "a  b", "a \n b\n\nc  ", "x\u00a0  y \u2003 z\u3000 w", "it's  we'll I'D", "12 3a4",
    "<|endoftext|>", "a <|endoftext|> b<|endoftext|>  c", "漢字かな 交じり文", "é é\u0301 ﬁ 👩\u200d👩\u200d👧 \u200b x\ufeff y", "\x00 b\x1c c\x85 d", "…— «à» "]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def check(tokenizer, frame, rows):
    found = {r.doc_id: r for r in byte_bpe.decode_documents(byte_bpe.encode_documents(frame)).collect()}
    want = tokenizer.encode_batch([t or "" for _, t in rows], add_special_tokens=False)
    assert {i: r.ids for i, r in found.items()} == {i: e.ids for (i, _), e in zip(rows, want)}
    assert {i: r.text for i, r in found.items()} == {i: tokenizer.decode(e.ids, skip_special_tokens=False) for (i, _), e in zip(rows, want)}


def test_ids_and_texts_equal_the_library(spark, docs, data_root, tokenizer, monkeypatch):
    monkeypatch.setattr(byte_bpe, "GROUP_BYTES", 1 << 19)  # several groups and parts of the word table
    sample = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect()]
    rows = sample + [(10_000 + i, t) for i, t in enumerate(ODD)]
    check(tokenizer, docs(rows).repartition(3), rows)


def test_random_mixtures_of_odd_characters(docs, tokenizer):
    draw = random.Random(5)
    signs = [" ", " ", " ", "\n", "\t", "\u00a0", "\u2009", "\u180e", "\x1f", "a", "B", "é", "7", "'s", "'", ".", "漢", "<|endoftext|>", "\u0301"]
    rows = [(i, "".join(draw.choices(signs, k=draw.randrange(30)))) for i in range(3000)]
    check(tokenizer, docs(rows), rows)


def test_very_long_text_without_spaces(docs, tokenizer):
    rows = [(1, "ab" * 200_000), (2, "word " * 300_000)]
    check(tokenizer, docs(rows), rows)


def test_odd_tables(docs):
    frame = docs([(1, "x y"), (1, "x y"), (None, None), (None, "z")]).selectExpr("*", "1 AS ids", "2 AS home", "3 AS body", "4 AS part")
    found = sorted(((r.doc_id or 0), len(r.ids)) for r in byte_bpe.encode_documents(frame).collect())
    assert found == [(0, 0), (0, 1), (1, 2), (1, 2)]
    assert byte_bpe.encode_documents(docs([])).count() == 0


def test_ids_that_are_no_text(spark):
    rows = spark.createDataFrame([(1, [162]), (2, None), (3, [999_999])], "doc_id long, ids array<int>")
    assert {r.doc_id: r.text for r in byte_bpe.decode_documents(rows).collect()} == {1: "�", 2: "", 3: ""}
