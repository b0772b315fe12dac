import random
from collections import Counter

from tillstar.llm.boilerplate_lines import drop_boilerplate_lines


def pages(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def test_against_counting_each_page(spark):
    rng = random.Random(6)
    lines = [f"line {i}" for i in range(40)]
    rows = [(i, rng.choice(["a", "b", None, "rare"] if i % 9 == 0 else ["a", "b", None]),
             "\n".join(rng.choices(lines + ["menu", " menu ", "", "foot"], weights=[1] * 40 + [9, 9, 20, 5], k=rng.randrange(0, 12)))) for i in range(300)]
    distinct = {(s, tuple(x.strip() for x in t.split("\n"))) for _, s, t in rows}
    total = Counter(s for s, _ in distinct)
    on = Counter((s, line) for s, page in distinct for line in set(page) - {""})
    want = {}
    for i, s, t in rows:
        kept = [x for x in t.split("\n") if not (on[s, x.strip()] >= 5 and on[s, x.strip()] > 0.1 * total[s])]
        if len("".join(kept)) < 0.1 * len(t):
            kept = t.split("\n")
        want[i] = ("\n".join(kept), len(t.split("\n")), len(t.split("\n")) - len(kept))
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in drop_boilerplate_lines(pages(spark, rows), 0.1, 5).collect()}
    assert got == want and any(n for _, _, n in want.values())


def test_odd_rows(spark):
    rows = pages(spark, [(1, "a", None), (1, "a", None), (None, None, ""), (2, "b", "x\nx")])
    got = drop_boilerplate_lines(rows.selectExpr("*", "7 AS n_lines", "8 AS lines", "9 AS count"), 0.1, 2)
    assert got.columns == ["doc_id", "source", "text", "lines", "count", "n_lines", "n_removed"]
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_removed) for r in got.collect()) == {(1, None, 0, 0): 2, (None, "", 1, 0): 1, (2, "x\nx", 2, 0): 1}
    assert drop_boilerplate_lines(rows.limit(0)).count() == 0


def test_copies_keep_their_text(spark):
    others = [(i, "a", f"menu\nown line of page {i}") for i in range(60)]
    copies = [(100 + i, "a", "menu\nfirst line of the copied text\nand its second line") for i in range(20)]
    near = [(200 + i, "b", "\n".join(f"line {k} of a text with a new date on each page" for k in range(20)) + f"\n{i}") for i in range(20)]
    got = {r.doc_id: r.text for r in drop_boilerplate_lines(pages(spark, others + copies + near)).collect()}
    assert got == {i: t.removeprefix("menu\n") for i, _, t in others + copies + near}


def test_no_page_is_spared_where_no_share_must_stay(spark):
    rows = pages(spark, [(i, "a", "menu" if i < 3 else f"menu\nown {i}") for i in range(9)])
    kept = drop_boilerplate_lines(rows, 0.1, 2, least_kept=0).collect()
    assert {r.doc_id: r.text for r in kept} == {i: "" if i < 3 else f"own {i}" for i in range(9)}
