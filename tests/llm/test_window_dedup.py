import random

from tillstar.llm.window_dedup import drop_repeated_windows


def brute(rows, width):
    """Every window of every document against all earlier ones."""
    seen, out = {}, []
    words = {i: (t or "").encode().split() for i, t in rows}
    for i in sorted(words):
        for s in range(len(words[i]) - width + 1):
            seen.setdefault(tuple(words[i][s:s + width]), (i, s))
    for i, own in words.items():
        gone = set()
        for s in range(len(own) - width + 1):
            if seen[tuple(own[s:s + width])] < (i, s):
                gone |= set(range(s, s + width))
        out.append((i, len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode()))
    return sorted(out)


def test_against_every_window(docs):
    rng = random.Random(5)
    pool = ["é x", "b", "cc", "d d", "e" * 70, "e" * 71]
    rows = [(i, rng.choice([" ", "\n", "\t "]).join(rng.choices(pool[:2 + i % 5], k=rng.randrange(0, 40)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, rows[7][1]), (103, " ".join(pool * 30)), (-4, rows[9][1])]
    for width in (1, 3, 5, 20):
        got = sorted(map(tuple, drop_repeated_windows(docs(rows).repartition(3), width).collect()))
        assert got == brute(rows, width)


def test_odd_rows(docs, spark):
    text = " ".join(map(str, range(30)))
    rows = docs([(1, text), (1, text), (None, text), (2, "x y")])
    clash = rows.selectExpr("*", "1 AS id", "'b' AS body", "2 AS runs", "3 AS version")
    got = {(r.doc_id, r.n_words, r.n_removed) for r in drop_repeated_windows(clash).collect()}
    assert got == {(1, 30, 0), (None, 30, 30), (2, 2, 0)}
    assert drop_repeated_windows(docs([])).count() == 0
