"""Runs: stretches of words that repeat themselves with some period.

A dictionary of basic factors names, for 1, 2, 4, ... words, every sequence of that
length in a text, so that equal sequences share a name.  The name of twice the
length is the pair of the names of its halves.

Inside a run with smallest period q, a factor of at least q words comes back after
exactly q words.  So the next occurrences of factors of length f, where they lie
more than f / 2 and at most f words on, form progressions over neighbouring places,
and each progression that is long enough is one run with its whole extent.  Every
run of four periods or more is found this way, at one length only.

A factor that a text holds once cannot be part of a longer one that it holds twice.
Such places are dropped from length to length, so ordinary text costs little more
than naming its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.blocks import BLOCK_BYTES, Block, split_points, word_hashes, words

RUN = "struct<start: long, length: long, period: long>"


def _names(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A small number for each key, equal for equal keys, and the places in order of key and place."""
    order = np.argsort(keys, kind="stable")
    name = np.empty(len(keys), np.uint64)
    name[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0)
    return name, order


def find_runs(keys: np.ndarray, text: np.ndarray, least_length: int = 6, least_periods: int = 4) -> tuple[np.ndarray, ...]:
    """Start, length and period of every run in texts that lie one after another, by start and period.

    ``keys`` stands for the words and ``text`` tells which text each belongs to, in
    ascending order.  ``least_periods`` must be 4 or more: shorter repeats may not
    form a progression.
    """
    place, size, found = np.arange(len(keys)), 1, []
    while len(place):
        name, order = _names(keys)
        here, after = order[:-1], order[1:]
        again = (name[here] == name[after]) & (text[place[here]] == text[place[after]])
        here, after = here[again], after[again]
        step = np.zeros(len(place), np.int64)
        step[here] = place[after] - place[here]
        near = np.flatnonzero((2 * step > size) & (step <= size))
        breaks = np.flatnonzero((np.diff(place[near]) != 1) | (np.diff(step[near]) != 0)) + 1
        first = near[np.concatenate([[0], breaks]).astype(np.int64)] if len(near) else near
        count = np.diff(np.concatenate([[0], breaks, [len(near)]])) if len(near) else near
        length = count + size + step[first] - 1
        whole = length >= np.maximum(least_length, least_periods * step[first])
        found.append((place[first[whole]], length[whole], step[first[whole]]))
        # Only factors that their text holds twice can be halves of such factors.
        alive = np.zeros(len(place), bool)
        alive[here] = alive[after] = True
        place, name = place[alive], name[alive]
        half = np.searchsorted(place, place + size)
        half[half == len(place)] = 0
        pair = (place[half] == place + size) & (text[place[half]] == text[place]) if len(place) else alive[:0]
        keys = (name[pair] << np.uint64(32)) | name[half[pair]]
        place, size = place[pair], 2 * size
    start, length, period = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3))
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of about ``BLOCK_BYTES``, or one text where that is longer."""
    ends = np.cumsum(pc.binary_length(batch.column("body")).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < batch.num_rows:
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + BLOCK_BYTES, "right")))
        yield batch.slice(first, last - first)
        first = last


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in _slices(whole)):
        texts = batch.column("body").to_pylist()
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        rows = np.arange(len(texts))
        block = Block(rows, rows, np.frombuffer(b"".join(texts), np.uint8), offsets)
        starts, ends, counts = words(block) if offsets[-1] else (rows[:0], rows[:0], np.zeros(len(texts), np.int64))
        text = np.repeat(rows, counts)
        start, length, period = find_runs(word_hashes(block.data, starts, ends), text)
        # A word goes if a run holds it after the first period.
        change = np.zeros(len(text) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        keep = np.cumsum(change)[:-1] == 0
        first = np.concatenate([[0], np.cumsum(counts)])
        per_text = np.bincount(text[start], minlength=len(texts)) if len(start) else np.zeros(len(texts), np.int64)
        collapsed = []
        for i, body in enumerate(texts):
            own = body.split()
            if per_text[i]:
                own = [own[k] for k in np.flatnonzero(keep[first[i]:first[i + 1]])]
            collapsed.append(b" ".join(own).decode())
        runs = pa.StructArray.from_arrays([pa.array(start - first[text[start]], pa.int64()), pa.array(length, pa.int64()), pa.array(period, pa.int64())],
                                          ["start", "length", "period"])
        at = pa.array(np.concatenate([[0], np.cumsum(per_text)]).astype(np.int32))
        yield pa.record_batch([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(at, runs), pa.array(collapsed, pa.string())],
                              ["doc_id", "n_words", "runs", "collapsed_text"])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """The periodic runs of every text, and the text with one period left of each.

    A run is a stretch of at least 6 words that repeats its first q words at least
    four times, the last time perhaps in part, where q is its smallest period and no
    neighbouring word continues it.  Words are parted by space, tab, line feed,
    vertical tab, form feed and carriage return; they are compared by a 64-bit hash.

    Returns one row per input row: ``doc_id, n_words, runs`` (start and length in
    words, and period, by start and period) and ``collapsed_text``, which keeps the
    words that no run holds after its first q words, joined by one space.

    A null or empty text has no words and no runs.  Repeated rows get equal results,
    a null ``doc_id`` stays null, and other columns do not matter.  Each text is
    worked on whole, by the task that reads it.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    return rows.mapInArrow(_collapse, f"doc_id long, n_words long, runs array<{RUN}>, collapsed_text string")
