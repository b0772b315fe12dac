from collections import Counter

import corpus_pipeline
from tillstar.llm.blocks import keyed_texts
from tillstar.llm.simhash import drop_near_duplicates


def test_stages_keep_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] == counts[2] > counts[3] > counts[4] > 0.6 * counts[0]
    packed = corpus_pipeline.packing(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == counts[4]


def test_one_row_of_each_group_stays(docs):
    rows = [(3, "a b c d"), (3, "a b c d"), (3, "other"), (None, "x"), (None, "x"), (None, "y z"), (5, "A b c D"), (6, None), (7, "")]
    got = Counter((r.doc_id, r.text) for r in drop_near_duplicates(docs(rows)).collect())
    assert got == Counter([(3, "a b c d"), (3, "other"), (None, "x"), (None, "y z"), (6, None)])
    assert keyed_texts(docs(rows)).count() == 9 and drop_near_duplicates(docs([])).count() == 0
