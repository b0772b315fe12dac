"""Merge the many small writes that a stream leaves behind.

Every load batch is a folder of its own, so a stream that runs for long would make
each read open thousands of small files.  :func:`merge_batches` rewrites the batches
written since the last merge as one *chunk* of well-filled files, together with chunks
that are still small.  Large chunks are left alone, so a row is rewritten a few times
at most, and the number of files follows the table's volume.

The chunks that make up a table, and the batches that each holds, are stored as a
*state* once the new chunk is complete.  Readers take the latest finished state and
the batches outside it.  A merge that stops halfway leaves no finished state and so
changes nothing.  Merged batches stay where they are; nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import functions as F

if TYPE_CHECKING:
    from tillstar.plans.warehouse import Warehouse

STATE = "chunk string, first_batch bigint, last_batch bigint"
FILE_BYTES = 128 << 20
#: Chunks of this size are not rewritten any more.
FULL_BYTES = 32 * FILE_BYTES
TABLES_AT_ONCE = 8


class Span(NamedTuple):
    """Consecutive load batches that a chunk holds."""

    chunk: str
    first: int
    last: int


def spans_of(chunk: str, batches: list[int]) -> list[Span]:
    """The batches as runs of consecutive numbers."""
    spans: list[Span] = []
    for batch in sorted(batches):
        if spans and spans[-1].last == batch - 1:
            spans[-1] = Span(chunk, spans[-1].first, batch)
        else:
            spans.append(Span(chunk, batch, batch))
    return spans


def merge_batches(wh: Warehouse, name: str, file_bytes: int = FILE_BYTES, full_bytes: int = FULL_BYTES) -> bool:
    """Merge the batches of a table that no chunk holds yet; returns whether there were any.

    Other loads and streams may go on writing meanwhile: their batches are left for the
    next merge.
    """
    from tillstar.plans.warehouse import BATCH, CLUSTER_BY

    merged, loose = wh.merged(name), wh.loose_batches(name)
    if not loose:
        return False
    sizes = {chunk: wh.bytes_of(f"{name}.merged/{chunk}") for chunk in {span.chunk for span in merged}}
    small = sorted(chunk for chunk, size in sizes.items() if size < full_bytes)
    files = sum(sizes[chunk] for chunk in small) + sum(wh.bytes_of(wh.committed(name, batch)) for batch in loose)
    files = files // file_bytes + 1
    rows = wh.read_parts(name, small, loose)
    # Rows are spread by the column that filters use, so that most files can be skipped.
    cluster = CLUSTER_BY.get(name)
    rows = rows.repartitionByRange(files, *cluster).sortWithinPartitions(*cluster) if cluster else rows.coalesce(files)
    chunk = f"chunk-{uuid.uuid4().hex[:12]}"
    rows.withColumn(BATCH, F.col(BATCH).cast("bigint")).write.parquet(wh.path(f"{name}.merged/{chunk}"))
    held = [Span(chunk, span.first, span.last) for span in merged if span.chunk in small] + spans_of(chunk, loose)
    state = [span for span in merged if span.chunk not in small] + held
    wh.write_state(name, wh.spark.createDataFrame(state, STATE).coalesce(1))
    return True


def merge_warehouse(wh: Warehouse) -> list[str]:
    """Merge every table of the warehouse; returns those that had new batches.

    The tables are merged side by side: one alone is written by a task per file, which
    leaves most of a cluster idle.
    """
    names = wh.tables()
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        return [name for name, new in zip(names, pool.map(lambda name: merge_batches(wh, name), names)) if new]
