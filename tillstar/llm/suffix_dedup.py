"""Removal of byte strings that a document with a smaller id also holds.

The suffixes of the corpus are sorted blockwise.  Every string of ``width``
bytes belongs to the bucket of the rarest-looking short gram inside it, so equal
strings meet in one bucket, and neighbouring strings travel together as one
segment of text.  A task sorts one bucket at a time with a difference cover
(:mod:`tillstar.llm.suffix_order`); neighbours in that order that agree on
``width`` bytes are repeats.

Before the sort, segments leave whose gram with the bytes just before or after
it occurs in one document only: no other document can hold their strings.  A block of text sends
equal segments of several documents once, for the oldest of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.blocks import (
    HOME_BYTES, NULL_ID, RUNS, blocks, by_age, keyed_texts, loads, mix, pack, read_runs, rolling, run_rows, split_points, steps,
    total_bytes, unpack, unsqueeze, with_runs, word_hashes,
)
from tillstar.llm.suffix_order import suffix_order

GRAM = 12
BLOCK = 2 << 20
GROUP_BYTES = 8 << 20
BUCKET_SUFFIXES = 1 << 20


def _grams(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the ``GRAM`` bytes from each place on."""
    eight = loads(np.concatenate([data, np.zeros(GRAM, np.uint8)]))
    x = eight[:len(data)] * np.uint64(0x9E3779B97F4A7C15) + eight[GRAM - 8:GRAM - 8 + len(data)] * np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return (x >> np.uint64(32)).astype(np.uint32)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of stretches, one stretch after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _segments(width: int, groups: int, homes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, BLOCK):
            counts = np.maximum(np.diff(block.offsets) - width + 1, 0)
            if not counts.any():
                continue
            at = _ranges(block.offsets[:-1], counts)
            lowest = rolling(_grams(block.data), width - GRAM + 1, lambda a, b, n: np.minimum(a, b))[at]
            doc = np.repeat(np.arange(len(block)), counts)
            cuts = np.concatenate([[0], np.flatnonzero((lowest[1:] != lowest[:-1]) | (doc[1:] != doc[:-1])) + 1, [len(at)]])
            start, doc, gram = at[cuts[:-1]], doc[cuts[:-1]], lowest[cuts[:-1]]
            size = np.diff(cuts) + width - 1
            place = start - block.offsets[doc]

            content = word_hashes(block.data, start, start + size, 256)
            order = np.argsort(content, kind="stable")
            same = split_points(content[order])
            oldest = np.repeat(doc[order[same[:-1]]], np.diff(same))
            copy = np.zeros(len(start), bool)
            copy[order] = doc[order] != oldest
            found = run_rows(block.ids, block.versions, doc[copy], place[copy], size[copy], homes)
            if found.num_rows:
                yield from found.add_column(0, "group", pa.array([int(block.ids[0]) % groups] * found.num_rows, pa.int32())) \
                    .append_column("part", pa.nulls(found.num_rows, pa.binary())).to_batches()

            group = (mix(gram.astype(np.uint64)) % np.uint64(groups)).astype(np.int64)
            sent = np.flatnonzero(~copy)
            sent = sent[np.argsort(group[sent], kind="stable")]
            cuts = split_points(group[sent])
            parts = []
            for own in np.split(sent, cuts[1:-1]):
                by_doc = split_points(doc[own])
                docs = doc[own][by_doc[:-1]]
                parts.append(pack(block.data[_ranges(start[own], size[own])], size[own].astype(np.uint32),
                                  steps(place[own].astype(np.uint32)), np.diff(by_doc).astype(np.uint32),
                                  steps(block.ids[docs]), block.versions[docs]))
            n = len(parts)
            yield pa.record_batch([pa.array(group[sent][cuts[:-1]], pa.int32()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary()), pa.array(parts, pa.binary())],
                                  ["group", "home", "runs", "part"])
    return run


def _shared(text: np.ndarray, size: np.ndarray, doc: np.ndarray, gram: np.ndarray, width: int) -> np.ndarray:
    """The segments that may have a string in common with another document.

    Half of what a string holds besides the gram lies on one side of it.
    """
    more = min(8, (width - GRAM + 1) // 2)
    mask = np.uint64(2 ** (8 * more) - 1)
    end = np.cumsum(size)
    near = np.concatenate([np.zeros(8, np.uint8), text, np.zeros(GRAM + 8, np.uint8)])
    at = np.flatnonzero(_grams(text) == np.repeat(gram, size))
    segment = np.searchsorted(end, at, "right")
    eight = loads(near)
    sides = []
    for side, beside, whole in ((1, at + 8 - more, at - more >= end[segment] - size[segment]),
                                (2, at + 8 + GRAM, at + GRAM + more <= end[segment])):
        own = mix(gram[segment[whole]].astype(np.uint64) * np.uint64(4) + np.uint64(side))
        sides.append((mix((eight[beside[whole]] & mask) ^ own), segment[whole]))
    key, segment = (np.concatenate(x) for x in zip(*sides))
    order = np.argsort(key)
    cuts = split_points(key[order])
    if len(cuts) < 2:
        return order
    owner = doc[segment[order]]
    several = np.minimum.reduceat(owner, cuts[:-1]) != np.maximum.reduceat(owner, cuts[:-1])
    keep = np.zeros(len(size), bool)
    keep[segment[order[np.repeat(several, np.diff(cuts))]]] = True
    return np.flatnonzero(keep)


def _bucket(text: np.ndarray, size: np.ndarray, place: np.ndarray, doc: np.ndarray, gram: np.ndarray,
            width: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and place of every string of one bucket that an older document holds."""
    start = np.cumsum(size) - size
    counts = size - width + 1
    shared = _shared(text, size, doc, gram, width)
    if not len(shared):
        return doc[:0], place[:0]
    at = _ranges(start[shared], counts[shared])
    owner = np.repeat(doc[shared], counts[shared])
    where = _ranges(place[shared], counts[shared])
    order, new = suffix_order(text, at, width)
    cuts = np.append(np.flatnonzero(new), len(order))
    oldest = np.repeat(np.minimum.reduceat(owner[order], cuts[:-1]), np.diff(cuts))
    late = order[owner[order] > oldest]
    return owner[late], where[late]


def _repeats(width: int, homes: int):
    def run(table: pa.Table) -> pa.Table:
        known = table.filter(table["part"].is_null()).select(["home", "runs"])
        parts = [unpack(p.as_py()) for p in table["part"] if p.is_valid]
        if not parts:
            return known
        text, size = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]).astype(np.int64)
        place = np.concatenate([np.cumsum(p[2], dtype=np.uint32) for p in parts]).astype(np.int64)
        held = np.concatenate([p[3] for p in parts])
        ids, versions = np.concatenate([np.cumsum(p[4]) for p in parts]), np.concatenate([p[5] for p in parts])
        del parts
        rank, holder = by_age(ids, versions)
        doc, start = np.repeat(rank, held), np.cumsum(size) - size
        gram = np.empty(len(size), np.uint32)
        for i in range(0, len(size), 1 << 15):
            first = _ranges(start[i:i + (1 << 15)], np.full(len(start[i:i + (1 << 15)]), width))
            gram[i:i + (1 << 15)] = _grams(text[first]).reshape(-1, width)[:, :width - GRAM + 1].min(1)
        buckets = int((size - width + 1).sum() // BUCKET_SUFFIXES + 1)
        bucket = mix(gram.astype(np.uint64) + np.uint64(1)) % np.uint64(buckets)
        late = []
        for b in range(buckets):
            own = np.flatnonzero(bucket == b)
            if len(own):
                late.append(_bucket(text[_ranges(start[own], size[own])], size[own], place[own], doc[own], gram[own], width))
        at = np.sort(np.concatenate([(d << 32) | p for d, p in late]))
        return pa.concat_tables([known, run_rows(ids[holder], versions[holder], at >> 32, at & 0xFFFFFFFF, width, homes)])
    return run


def repeated_strings(documents: DataFrame, width: int = 50) -> DataFrame:
    """Byte intervals that strings of older documents cover: packed ``RUNS``."""
    if width < GRAM + 4:
        raise ValueError(f"width must be at least {GRAM + 4} bytes")
    size = total_bytes(documents)
    groups, homes = size // GROUP_BYTES + 1, size // HOME_BYTES + 1
    segments = keyed_texts(documents).mapInArrow(_segments(width, groups, homes), f"group int, {RUNS}, part binary")
    return segments.groupBy("group").applyInArrow(_repeats(width, homes), RUNS)


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals, removed, spans, kept = [], [], [], []
        for body, runs in zip(batch.column("body"), batch.column("runs").to_pylist()):
            text, at, left = unsqueeze(body.as_py()), 0, []
            gone = read_runs(runs)
            for start, end in gone:
                left.append(text[at:start])
                at = end
            left.append(text[at:])
            kept.append(b"".join(left))
            totals.append(len(text))
            removed.append(len(text) - len(kept[-1]))
            spans.append(len(gone))
        yield pa.record_batch([batch.column("id"), *(pa.array(x, pa.int64()) for x in (totals, removed, spans)),
                               pa.array(kept, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept_bytes"])


def drop_repeated_strings(documents: DataFrame, width: int = 50) -> DataFrame:
    """Each document without the bytes that strings of older documents cover.

    Takes ``doc_id`` and ``text``; other columns do not matter.  Returns one row
    per input row: ``doc_id, n_bytes, n_removed, n_spans, kept_bytes``.  A string
    counts when a document with a smaller ``doc_id`` holds the same ``width``
    bytes anywhere; repeats inside one document stay.  Removal goes by bytes, so
    it may cut a character: ``kept_bytes`` is binary.

    A null text is empty.  Exact repeats of a row count as one document; rows
    that share only the id are ordered by a hash of the text.  A null id comes
    after all others.
    """
    done = with_runs(documents, repeated_strings(documents, width), squeezed=True).select("id", "body", "runs") \
        .mapInArrow(_keep, "id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary")
    return done.select(F.nullif("id", F.lit(NULL_ID)).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_bytes")
