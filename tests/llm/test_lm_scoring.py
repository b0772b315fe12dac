import math
from collections import Counter, defaultdict

from tillstar.llm import suffix_tree
from tillstar.llm.lm_scoring import score_documents

HELD = "doc_id % 5 = 1"


def base(rows):
    """The baseline by its definition."""
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in rows}
    train = Counter(w for i, own in tokens.items() if i % 5 != 1 for w in own)
    total, distinct = sum(train.values()), len(train)
    return {i: (len(own), sum(w in train for w in own), total,
                round(sum(math.log10((train[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own), 6)) for i, own in tokens.items()}


def test_held_out_texts_are_likelier_than_by_word_counts(spark, data_root):
    got = score_documents(spark.read.parquet(f"{data_root}/sf0.1/documents.parquet"), HELD).where("held_out")
    score, base = got.selectExpr("sum(score)", "sum(base_score)").first()
    assert base < score < 0.5 * base


def test_counts_and_baseline(spark, docs, data_root):
    sample = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    rows = [tuple(r) for r in sample.collect()] + [(2001, None), (2002, ""), (2003, "Ünseen\x00wörd " + "x" * 90)]
    got = score_documents(docs(rows).repartition(3), HELD).collect()
    assert {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got} == base(rows)
    held = [r for r in got if r.held_out]
    assert {r.doc_id % 5 for r in held} == {1}


def plain_tree(texts):
    """The suffix tree by its definition, as dictionaries: a function from context and next byte to a probability."""
    after = defaultdict(Counter)
    for text in texts:
        for i in range(suffix_tree.DEPTH, len(text)):
            for depth in range(suffix_tree.SHORTEST, suffix_tree.DEPTH + 1):
                after[text[i - depth:i]][text[i]] += 1
    share = lambda context, byte: after[context][byte] / after[context].total()
    kept = {c for c in after if len(c) == suffix_tree.SHORTEST}
    for context, own in list(after.items()):
        if len(context) > suffix_tree.SHORTEST and own.total() >= suffix_tree.LEAST:
            if sum(n * math.log(share(context, b) / share(context[1:], b)) for b, n in own.items()) >= suffix_tree.DIVERGENCE:
                kept |= {context[i:] for i in range(len(context) - suffix_tree.SHORTEST)}

    def chance(context, byte):
        if len(context) < suffix_tree.SHORTEST:
            return 1 / 256
        if context not in kept:
            return chance(context[1:], byte)
        weight = suffix_tree.SMOOTHING * len(after[context])
        return (after[context][byte] + weight * chance(context[1:], byte)) / (after[context].total() + weight)
    return chance


def test_scores_equal_those_of_a_plain_tree(docs, data_root, spark):
    sample = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").limit(60)
    rows = [tuple(r) for r in sample.collect()] + [(9001, None), (9006, "abra cadabra " * 40), (9007, "abra cadabra " * 30)]
    padded = {i: b"\n" * suffix_tree.DEPTH + b"".join(w + b" " for w in (t or "").encode().lower().split()) + b"\n" for i, t in rows}
    chance = plain_tree([t for i, t in padded.items() if i % 5 != 1])
    for r in score_documents(docs(rows).repartition(3), HELD).collect():
        text = padded[r.doc_id]
        want = sum(math.log10(chance(text[i - suffix_tree.DEPTH:i], text[i])) for i in range(suffix_tree.DEPTH, len(text)))
        assert abs(r.score - want) <= suffix_tree.GRAIN * len(text) / 2 + 1e-6
    assert all(abs(sum(chance(c, b) for b in range(256)) - 1) < 1e-9 for c in (b"\n" * 7, b" cadabr", b"zzzzzzz"))


def test_odd_rows(docs):
    frame = docs([(1, "a b"), (1, "a b"), (None, "a"), (2, None)])
    got = score_documents(frame.selectExpr("*", "1 AS id", "2 AS body"), HELD).collect()
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known) for r in got) == {(1, True, 3, 2): 2, (None, False, 2, 2): 1, (2, False, 1, 1): 1}
    assert {r.n_known for r in score_documents(frame, "true").collect()} == {0}
    assert score_documents(docs([]), HELD).count() == 0
