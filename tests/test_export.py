"""Tab-separated export: header first, display order kept, NULL as null,
decimals with their scale; one file, or ordered part files."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import functions as F

from tillstar.sources.export import export_tsv, read_tsv_lines, single_file_lines


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def sample(spark, n=500):
    rows = [(i, f"name {i % 7}", Decimal(i) / 4, None if i % 5 == 0 else float(i) / 3) for i in range(n)]
    df = spark.createDataFrame(rows, "id bigint, name string, amount decimal(20,2), ratio double")
    return df.repartition(6).orderBy(F.col("name"), F.col("id").desc())


def expected_lines(df):
    out = ["id\tname\tamount\tratio"]
    for r in df.collect():
        out.append("\t".join("null" if v is None else (f"{v:.2f}" if isinstance(v, Decimal) else str(v))
                             for v in (r.id, r.name, r.amount, r.ratio)))
    return out


def test_single_file(spark, scratch):
    df = sample(spark)
    path = f"{scratch}/one"
    export_tsv(df, path)
    files = [f for f in os.listdir(local(path)) if not f.startswith(".")]
    assert len(files) == 1
    lines = [r.line for r in read_tsv_lines(spark, path).orderBy("line_no").collect()]
    want = expected_lines(df)
    assert lines[0] == want[0] and len(lines) == len(want)
    assert [ln.split("\t")[:3] for ln in lines[1:]] == [w.split("\t")[:3] for w in want[1:]]
    assert all(ln.endswith("\tnull") for ln, r in zip(lines[1:], df.collect()) if r.ratio is None)


def test_ordered_part_files(spark, scratch):
    df = sample(spark, 3000)
    path = f"{scratch}/many"
    export_tsv(df, path, single_file=False)
    parts = sorted(f for f in os.listdir(local(path)) if f.startswith("part-"))
    text = []
    for p in parts:
        with open(os.path.join(local(path), p)) as fh:
            text += fh.read().splitlines()
    want = expected_lines(df)
    assert text[0] == want[0]
    assert [ln.split("\t")[:3] for ln in text[1:]] == [w.split("\t")[:3] for w in want[1:]]


def test_existing_output_is_refused_unless_replaced(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    df = sample(spark, 10)
    path = f"{scratch}/again"
    export_tsv(df, path)
    with pytest.raises(AnalysisException):
        export_tsv(df, path)
    export_tsv(df.limit(3), path, replace=True)
    assert read_tsv_lines(spark, path).count() == 4


def test_the_task_that_writes_a_single_file_holds_no_rows(spark):
    df = sample(spark, 3000)
    lines = single_file_lines(df)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "Exchange" not in plan
    assert lines.rdd.getNumPartitions() == 1
    assert [r.line.split("\t")[:3] for r in lines.collect()] == [w.split("\t")[:3] for w in expected_lines(df)]


def test_an_empty_report_is_its_header(spark, scratch):
    export_tsv(sample(spark, 10).where("false"), f"{scratch}/empty")
    assert [r.line for r in read_tsv_lines(spark, f"{scratch}/empty").collect()] == ["id\tname\tamount\tratio"]
