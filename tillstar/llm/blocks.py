"""Shared pieces of the text jobs: documents as byte blocks for numpy.

A task reads documents in Arrow batches and works on blocks of a few megabytes,
so its memory follows the block size (or the longest document), not the input.
Blocks send each other packed arrays through ordinary Spark shuffles.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
NULL_ID = 2**63 - 1
#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
BREAKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LONG_WORD = 64
_U = np.uint64


def keyed_texts(documents: DataFrame) -> DataFrame:
    """``id``, ``version`` and ``body`` (UTF-8) of every row.

    ``version`` is a hash of the text, so rows that share an id but not a text
    stay apart, and exact repeats of a row share both keys.  A null text is
    empty; a null id sorts after all others.
    """
    text = F.coalesce(documents["text"], F.lit(""))
    return documents.select(
        F.coalesce(documents["doc_id"], F.lit(NULL_ID)).cast("long").alias("id"),
        F.hash(text).alias("version"),
        text.cast("binary").alias("body"),
    )


def without(documents: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose keys (see :func:`keyed_texts`) are not in ``gone``."""
    keyed = documents.withColumns({"__id": F.coalesce("doc_id", F.lit(NULL_ID)).cast("long"), "__version": F.hash(F.coalesce("text", F.lit("")))})
    keys = gone.select(F.col("id").alias("__id"), F.col("version").alias("__version"))
    return keyed.join(keys, ["__id", "__version"], "left_anti").select(*documents.columns)


def total_bytes(documents: DataFrame) -> int:
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


@dataclass
class Block:
    ids: np.ndarray
    versions: np.ndarray
    data: np.ndarray      # the texts' bytes, one after another
    offsets: np.ndarray   # where each text starts, and the end

    def __len__(self) -> int:
        return len(self.ids)


def blocks(batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Distinct documents in blocks of about ``limit`` bytes, each in id order."""
    for batch in batches:
        order = pc.sort_indices(batch, sort_keys=[("id", "ascending"), ("version", "ascending")])
        batch = batch.take(order)
        ids, versions = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "version"))
        body = batch.column("body")
        raw, sizes = body.buffers()[2], pc.binary_length(body).to_numpy(zero_copy_only=False).astype(np.int64)
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        at = np.concatenate([[0], np.cumsum(sizes)])
        new = np.ones(len(ids), bool)
        new[1:] = (ids[1:] != ids[:-1]) | (versions[1:] != versions[:-1])
        first = 0
        while first < len(ids):
            last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
            keep = np.flatnonzero(new[first:last]) + first
            if len(keep) == last - first:
                yield Block(ids[keep], versions[keep], data[at[first]:at[last]], at[first:last + 1] - at[first])
            elif len(keep):
                yield Block(ids[keep], versions[keep], np.concatenate([data[at[i]:at[i + 1]] for i in keep]),
                            np.concatenate([[0], np.cumsum(sizes[keep])]))
            first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def loads(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one integer; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, 0, (1,))


def words(block: Block, breaks: np.ndarray = BREAKS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words of each document."""
    gap = breaks[block.data]
    start, end = ~gap, ~gap
    start[1:] &= gap[:-1]
    end[:-1] &= gap[1:]
    edges = block.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(gap))]
    start[edges] = ~gap[edges]
    end[edges - 1] = ~gap[edges - 1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return starts, ends, np.diff(np.searchsorted(starts, block.offsets))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, long: int = _LONG_WORD) -> np.ndarray:
    """A 64-bit hash of the bytes of each word; those over ``long`` bytes are hashed one by one."""
    out, size, eight = (ends - starts).astype(np.uint64), ends - starts, loads(data)
    out *= _U(0x9E3779B97F4A7C15)
    masks = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
    left = np.flatnonzero(size <= long)
    for at in range(0, long, 8):
        left = left[size[left] > at]
        if not len(left):
            break
        piece = eight[starts[left] + at] & masks[np.minimum(size[left] - at, 8)]
        out[left] = mix(out[left] ^ piece) + _U(at + 1)
    for i in np.flatnonzero(size > long):
        digest = hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


def rolling(values: np.ndarray, width: int, combine) -> np.ndarray:
    """``combine`` over every run of ``width`` values, from runs of half the width.

    ``combine(left, right, length of right)`` must be associative in that sense.
    """
    runs, done, out, size = values, 1, None, 0
    rest = width
    while rest:
        if rest & 1:
            if out is None:
                out, size = runs, done
            else:
                n = len(values) - size - done + 1
                out, size = combine(out[:max(n, 0)], runs[size:size + max(n, 0)], done), size + done
        rest >>= 1
        if rest:
            n = max(len(runs) - done, 0)
            runs, done = combine(runs[:n], runs[done:done + n], done), 2 * done
    return out


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as compressed bytes; equal-place bytes lie together, so small numbers cost little."""
    planes = [(a.dtype.str, np.ascontiguousarray(a).view(np.uint8).reshape(len(a), a.itemsize).T.tobytes()) for a in arrays]
    return squeeze(pickle.dumps(planes, protocol=5))


def unpack(packed: bytes) -> list[np.ndarray]:
    planes = pickle.loads(unsqueeze(packed))
    return [np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
            for kind, raw in planes]


def steps(values: np.ndarray) -> np.ndarray:
    """Differences, which pack better than the values; ``np.cumsum`` undoes it."""
    return np.diff(values, prepend=values.dtype.type(0))


def split_points(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal neighbours start, and the end."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


#: Runs are stretches of documents.  They travel packed by home, a hash of their document.
RUNS = "home int, runs binary"
HOME_BYTES = 64 << 20


def merge_runs(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches in order of document and start; those that touch or overlap become one."""
    if not len(doc):
        return doc, start, end
    base = doc.astype(np.int64) << 32
    reach = np.maximum.accumulate(base + end) - base
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > reach[:-1])
    first = np.flatnonzero(new)
    return doc[first], start[first], reach[np.append(first[1:], len(doc)) - 1]


def run_rows(ids: np.ndarray, versions: np.ndarray, doc: np.ndarray, start: np.ndarray, size: np.ndarray | int, homes: int) -> pa.Table:
    """The merged stretches as ``RUNS``.  ``doc`` points into ``ids`` and ``versions``."""
    doc, start, end = merge_runs(doc, start, start + size)
    home = (mix(ids[doc].astype(np.uint64) + versions[doc].astype(np.uint64)) % np.uint64(homes)).astype(np.int64)
    order = np.argsort(home, kind="stable")
    cuts = split_points(home[order])
    packed = [pack(steps(ids[doc[own]]), versions[doc[own]], steps(start[own].astype(np.uint32)), (end[own] - start[own]).astype(np.uint32))
              for own in np.split(order, cuts[1:-1]) if len(own)]
    return pa.table({"home": pa.array(home[order][cuts[:-1]] if packed else [], pa.int32()), "runs": pa.array(packed, pa.binary())})


def _by_document(table: pa.Table) -> pa.Table:
    parts = [unpack(packed.as_py()) for packed in table["runs"]]
    ids, start = (np.concatenate([np.cumsum(p[i], dtype=p[i].dtype) for p in parts]) for i in (0, 2))
    versions, size = (np.concatenate([p[i] for p in parts]) for i in (1, 3))
    doc, holder = by_age(ids, versions)
    start = start.astype(np.int64)
    order = np.lexsort((start, doc))
    doc, start, end = merge_runs(doc[order], start[order], start[order] + size[order])
    cuts = split_points(doc)
    runs = np.ascontiguousarray(np.stack([start, end], 1).astype(np.uint32))
    rows = holder[doc[cuts[:-1]]]
    return pa.table({"id": pa.array(ids[rows], pa.int64()), "version": pa.array(versions[rows], pa.int32()),
                     "runs": pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer((cuts * 8).astype(np.int32)), pa.py_buffer(runs)])})


def by_age(ids: np.ndarray, versions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each document in order of id and version, and for each place one that has it."""
    order = np.lexsort((versions, ids))
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.cumsum((np.diff(ids[order], prepend=ids[order[:1]]) != 0) | (np.diff(versions[order], prepend=versions[order[:1]]) != 0))
    holder = np.empty(rank.max() + 1, np.int64)
    holder[rank] = np.arange(len(ids))
    return rank, holder


def read_runs(runs: bytes | None) -> list[list[int]]:
    """Start and end of each stretch of one document."""
    return np.frombuffer(runs or b"", np.uint32).reshape(-1, 2).tolist()


def _squeeze(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bodies = [squeeze(body.as_py()) for body in batch.column("body")]
        yield pa.record_batch([batch.column("id"), batch.column("version"), pa.array(bodies, pa.binary())], batch.schema.names)


def squeeze(raw: bytes) -> bytes:
    return len(raw).to_bytes(8, "little") + pa.Codec("zstd", compression_level=3).compress(raw, asbytes=True)


def unsqueeze(packed: bytes) -> bytes:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)


def with_runs(documents: DataFrame, runs: DataFrame, squeezed: bool = False) -> DataFrame:
    """Every document's keys and text beside its merged runs (null: none).

    ``squeezed`` compresses each text before the shuffle, which costs some
    computing and saves a third of the shuffled bytes.
    """
    texts = keyed_texts(documents)
    if squeezed:
        texts = texts.mapInArrow(_squeeze, texts.schema)
    own = runs.groupBy("home").applyInArrow(_by_document, "id long, version int, runs binary")
    return texts.join(own, ["id", "version"], "left")
