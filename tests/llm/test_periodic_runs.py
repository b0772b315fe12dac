import random

from tillstar.llm.periodic_runs import collapse_runs


def runs_of(words):
    """Every run, by trying all periods at all places."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            whole = end - start >= max(6, 4 * period)
            if whole and not any(s <= start and end <= s + n and period % q == 0 for s, n, q in found):
                found.append((start, end - start, period))
            start = max(start + 1, end - period + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def check(docs, rows):
    found = {r.doc_id: r for r in collapse_runs(docs(rows)).collect()}
    for i, text in rows:
        words = (text or "").split()
        want = runs_of(words)
        assert [tuple(run) for run in found[i].runs] == want, text
        assert (found[i].n_words, found[i].collapsed_text) == (len(words), collapsed(words, want))


def test_runs_equal_those_of_a_plain_search(docs):
    draw = random.Random(1)
    rows = []
    for i in range(1500):
        text = draw.choices("ab" if i % 3 else "abcde", k=draw.randrange(40))
        for _ in range(draw.randrange(3)):
            piece = draw.choices("abcd", k=draw.randrange(1, 12))
            text += (piece * draw.randrange(3, 9))[:draw.randrange(1, 80)]
        rows.append((i, " ".join(text)))
    check(docs, rows)


def test_odd_texts(docs):
    check(docs, [(1, None), (2, ""), (3, "a"), (4, " a\ta\na a\r\na a "), (5, "a a a a a"), (6, "é è " * 4), (7, "x " + "long" * 50 + (" " + "long" * 50) * 6)])


def test_very_long_text(docs):
    parts = [f"w{i % 2500}" for i in range(10_000)]
    row = collapse_runs(docs([(1, "start " + " ".join(parts * 30) + " end")])).first()
    assert [tuple(run) for run in row.runs] == [(1, 300_000, 2500)]
    assert row.collapsed_text == "start " + " ".join(parts[:2500]) + " end"


def test_odd_tables(docs):
    frame = docs([(1, "a " * 7), (1, "a " * 7), (None, None)]).selectExpr("*", "1 AS runs", "2 AS body", "3 AS n_words")
    assert sorted((r.doc_id or 0, len(r.runs), r.collapsed_text) for r in collapse_runs(frame).collect()) == [(0, 0, ""), (1, 1, "a"), (1, 1, "a")]
    assert collapse_runs(docs([])).count() == 0
