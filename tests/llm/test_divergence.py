import re
from collections import Counter, defaultdict

from tillstar.llm.divergence import source_divergence


def expected(rows, least, top):
    """The same result from the definitions, term by term."""
    terms, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        terms[lang, source].update(found)
        documents[lang].update(set(found))
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = sorted(t for t, n in documents[lang].items() if n >= least)

        def chances(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = chances(sum((terms[lang, s] for s in names), Counter()))
        own = {s: chances(terms[lang, s]) for s in names}
        for s in names:
            pairs = {o: sum(abs(own[s][t] - own[o][t]) for t in kept) for o in names if o != s}
            above = {t: own[s][t] - whole[t] for t in kept if terms[lang, s][t] and own[s][t] > whole[t]}
            for part, values, limit in (("pair", pairs, None), ("term", above, top)):
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:limit]
                out |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return out


def check(spark, rows, least, top):
    frame = spark.createDataFrame([(t, l, s, 1, 2, "x") for t, l, s in rows], "text string, lang string, source string, n int, value int, term string")
    found = [tuple(r) for r in source_divergence(frame, least, top).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(rows, least, top)


def test_equals_the_definitions_on_samples(spark, data_root):
    for folder, least, top in (("odd", 30, 50), ("sf0.001", 3, 20)):
        rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("text", "lang", "source").collect()]
        check(spark, rows, least, top)


def test_ties_nulls_and_sources_without_terms(spark):
    rows = [("b a B-c É é", "en", "x"), ("a b c d e f g", "en", "y"), ("a b c d e f g", "en", "y"), (None, "en", "z"), ("12 3", "en", None),
            ("z ʒ 漢 \U0001f600 é", "en", "w"), ("z ʒ 漢 \U0001f600 é", "en", "w"), ("rare", "fr", "x"), ("word", None, "x"), (None, None, None)]
    for least, top in ((1, 50), (2, 3), (3, 50)):
        check(spark, rows, least, top)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
