import random

import numpy as np

from tillstar.llm.suffix_dedup import drop_repeated_strings
from tillstar.llm.suffix_order import suffix_order


def test_order_of_suffixes():
    rng = random.Random(3)
    for letters in ("a", "ab", "abcd"):
        text = "".join(rng.choices(letters, k=1500)) + "abcab" * 40
        at = np.array(sorted(rng.sample(range(len(text) - 40), 900)))
        order, new = suffix_order(np.frombuffer(text.encode(), np.uint8), at, 20)
        found = [text[i:i + 20] for i in at[order]]
        assert found == sorted(found) and sorted(order) == list(range(len(at)))
        assert list(new) == [k == 0 or found[k] != found[k - 1] for k in range(len(found))]


def brute(rows, width):
    """Every string of every document against all older documents."""
    texts = sorted((i, (t or "").encode()) for i, t in rows)
    oldest, out = {}, []
    for i, t in texts:
        for s in range(len(t) - width + 1):
            oldest.setdefault(t[s:s + width], i)
    for i, t in texts:
        gone = [False] * (len(t) + 1)
        for s in range(len(t) - width + 1):
            if oldest[t[s:s + width]] < i:
                gone[s:s + width] = [True] * width
        spans = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(t)))
        out.append((i, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def test_against_every_string(docs):
    rng = random.Random(8)
    pool = ["".join(rng.choices("abñ 漢", k=rng.randrange(5, 60))) for _ in range(25)]
    rows = [(i, "".join(rng.choices(pool, k=rng.randrange(0, 9)))) for i in range(70)]
    rows += [(100, None), (101, ""), (102, rows[7][1]), (103, "a" * 900), (104, "a" * 500), (105, "ab" * 300), (-2, rows[5][1])]
    for width in (16, 50):
        got = sorted((*r[:4], bytes(r[4])) for r in drop_repeated_strings(docs(rows).repartition(3), width).collect())
        assert got == brute(rows, width)


def test_odd_rows(docs):
    text = " ".join(map(str, range(30)))
    got = {(r.doc_id, r.n_bytes, r.n_removed) for r in drop_repeated_strings(docs([(1, text), (1, text), (None, text)])).collect()}
    assert got == {(1, 79, 0), (None, 79, 79)}
    assert drop_repeated_strings(docs([])).count() == 0
