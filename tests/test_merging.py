"""Merging load batches changes no row, whatever it meets on the way.
All rows are made up for the tests."""

from __future__ import annotations

import threading

import pytest

from tillstar.plans import merging
from tillstar.plans.merging import merge_batches, merge_warehouse
from tillstar.plans.warehouse import SCHEMAS, Warehouse


def add(wh, *batches):
    for batch in batches:
        frame = wh.spark.createDataFrame([(batch * 10 + i, 0, 0, 0) for i in range(3)], SCHEMAS["times"])
        wh.append_new("times", frame, batch, count=False)


def check(wh, *batches):
    want = sorted(batch * 10 + i for batch in batches for i in range(3))
    for warehouse in (wh, Warehouse(wh.spark, wh.root)):
        assert sorted(r.time_id for r in warehouse.table("times").collect()) == want
        assert warehouse.batches("times") == sorted(batches)
        assert sorted(r.time_id for r in warehouse.table("times", exclude_batch=batches[0]).collect()) == want[3:]
        assert warehouse.table("times", only_batch=batches[0]).count() == 3


def test_merges_keep_every_row_once(spark, scratch):
    wh = Warehouse(spark, scratch)
    add(wh, 0, 1, 2, 5)
    assert merge_warehouse(wh) == ["times"] and merge_warehouse(wh) == []
    check(wh, 0, 1, 2, 5)
    assert len(wh.table("times").inputFiles()) == 1
    add(wh, 1, 3, 4)     # batch 1 is a replay
    check(wh, 0, 1, 2, 3, 4, 5)
    merge_batches(wh, "times", full_bytes=0)   # the first chunk counts as full and stays
    check(wh, 0, 1, 2, 3, 4, 5)
    assert len(wh.table("times").inputFiles()) == 2 and wh.next_batch() == 6


def test_a_merge_stopped_halfway_changes_nothing(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    add(wh, 0, 1)

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "write_state", stop)
        with pytest.raises(RuntimeError):
            merge_batches(wh, "times")
    check(wh, 0, 1)
    # A state without its success mark is half-written.
    spark.createDataFrame([("gone", 0, 1)], merging.STATE).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(wh.path("times.merged/state-000000009-x"))
    check(wh, 0, 1)
    assert merge_batches(wh, "times")
    check(wh, 0, 1)


def test_a_half_written_batch_is_written_again(spark, scratch):
    wh = Warehouse(spark, scratch)
    add(wh, 0)
    spark.createDataFrame([(77, 0, 0, 0)], SCHEMAS["times"]).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(wh.path("times/load_batch=1/attempt=0"))
    check(wh, 0)
    add(wh, 1)
    check(wh, 0, 1)


def test_tables_are_merged_side_by_side(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    add(wh, 0, 1)
    wh.write_batch("baskets", spark.createDataFrame([(1, 2)], SCHEMAS["baskets"]), 0)
    both, merge = threading.Barrier(2), merging.merge_batches

    def meet(wh, name):
        both.wait(timeout=30)  # passes only while the other table is being merged too
        return merge(wh, name)

    monkeypatch.setattr(merging, "merge_batches", meet)
    assert merge_warehouse(wh) == ["baskets", "times"]
    check(wh, 0, 1)
    assert wh.table("baskets").count() == 1
