"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints within ``distance`` bits must agree on whole segments, so
fingerprints meet by the segments they share.  The pigeonring filter then asks
for a chain: starting from some segment, the differences summed over the
segments that follow, around the ring, stay within their proportional share of
the distance.  Pairs that pass get the full comparison.

Equal fingerprints count once, and each meeting returns a star of links rather
than all pairs, so a large group of copies costs about as much as its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.blocks import NULL_ID, keyed_texts, mix, split_points, without
from tillstar.llm.components import components
from tillstar.session import checkpoint_root, materialize

GROUP_ROWS = 200_000


def fingerprint(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """SimHash of the lower-cased words; each bit is the majority over all shingles."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(line, seed)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes) - 1
    starts = (ends - sizes + 1)[:len(words) - shingle + 1].tolist()
    counts, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    ends = ends[shingle - 1:].tolist()
    for i in range(0, len(starts), 1 << 16):
        hashes = np.array([digest(line[a:b], seed) for a, b in zip(starts[i:i + (1 << 16)], ends[i:i + (1 << 16)])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts), bitorder="little").tobytes(), "little")


def _fingerprints(shingle: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(body.as_py(), shingle, seed) for body in batch.column("body")], np.uint64)
            yield pa.record_batch([batch.column("id"), batch.column("version"), pa.array(found.view(np.int64))], ["id", "version", "fingerprint"])
    return run


def segments(distance: int) -> list[tuple[int, int]]:
    """Lowest bit and width of each segment: two more than the bits that may differ."""
    edges = [64 * i // (distance + 2) for i in range(distance + 3)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def chained(differing: np.ndarray, distance: int) -> np.ndarray:
    """Which of the XORed pairs pass the pigeonring filter and the full check."""
    parts = [np.bitwise_count((differing >> np.uint64(low)) & np.uint64(2**width - 1)).astype(np.int16)
             for low, width in segments(distance)]
    found = np.zeros(len(differing), bool)
    for first in range(len(parts)):
        total, held = np.zeros(len(differing), np.int16), np.ones(len(differing), bool)
        for length in range(1, len(parts) + 1):
            total += parts[(first + length - 1) % len(parts)]
            held &= total * len(parts) <= length * distance
        found |= held
    near = np.flatnonzero(found)
    found[near] = np.bitwise_count(differing[near]) <= distance
    return found


def _meetings(distance: int, groups: int):
    """A row for each fingerprint and each pair of segments on which another one may agree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("fingerprint").to_numpy().view(np.uint64)
            for n, pair in enumerate(combinations(segments(distance), 2)):
                key = np.full(len(own), n + 1, np.uint64)
                for low, width in pair:
                    key = (key << np.uint64(width)) | ((own >> np.uint64(low)) & np.uint64(2**width - 1))
                group = (mix(key) % np.uint64(groups)).astype(np.int32)
                yield pa.record_batch([pa.array(group), pa.array(key.view(np.int64)), pa.array(own.view(np.int64))],
                                      ["group", "key", "fingerprint"])
    return run


def _stars(distance: int):
    """Links from each fingerprint to the smallest one it is connected to within its meetings."""
    def run(table: pa.Table) -> pa.Table:
        key, own = table["key"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
        order = np.lexsort((own, key))
        key, own = key[order], own[order]
        parent = np.arange(len(own))
        cuts = split_points(key)
        end = np.repeat(cuts[1:], np.diff(cuts))
        left, shift = np.arange(len(own)), 1
        while True:
            left = left[left + shift < end[left]]
            if not len(left):
                break
            apart = left[parent[left] != parent[left + shift]]
            for i in apart[chained(own[apart] ^ own[apart + shift], distance)].tolist():
                a, b = i, i + shift
                while parent[a] != a:
                    a = parent[a]
                while parent[b] != b:
                    b = parent[b]
                parent[max(a, b)] = min(a, b)
            while (parent[parent] != parent).any():
                parent = parent[parent]
            if shift & (shift - 1) == 0:  # meetings that are one component need no more pairs
                one = np.minimum.reduceat(parent, cuts[:-1]) == np.maximum.reduceat(parent, cuts[:-1])
                left = left[~np.repeat(one, np.diff(cuts))[left]]
            shift += 1
        linked = np.flatnonzero(parent != np.arange(len(own)))
        return pa.table({"a": own[linked].view(np.int64), "b": own[parent[linked]].view(np.int64)})
    return run


def _grouped(documents: DataFrame, shingle: int, distance: int, seed: int) -> DataFrame:
    """``id, version, fingerprint`` of every row with the ``root`` and smallest id of its component."""
    checkpoint_root(documents.sparkSession)
    own = materialize(keyed_texts(documents).mapInArrow(_fingerprints(shingle, seed), "id long, version int, fingerprint long"))
    distinct = materialize(own.groupBy("fingerprint").agg(F.min("id").alias("oldest")))
    groups = distinct.count() * len(list(combinations(segments(distance), 2))) // GROUP_ROWS + 1
    links = distinct.select("fingerprint").mapInArrow(_meetings(distance, groups), "group int, key long, fingerprint long") \
        .groupBy("group").applyInArrow(_stars(distance), "a long, b long")
    roots = components(links).withColumnRenamed("node", "fingerprint")
    oldest = roots.join(distinct, "fingerprint").groupBy("root").agg(F.min("oldest").alias("component"))
    linked = roots.join(oldest, "root").select("fingerprint", "root", "component")
    of = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), F.coalesce("component", "oldest").alias("component"))
    return own.join(of, "fingerprint")


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4, seed: int = 42) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    Words are parted by ASCII white space and lower-cased (A to Z); shingles of
    ``shingle`` words, repeats included, are hashed with XXH64.  Fingerprints
    link at ``distance`` or fewer differing bits; ``component_id`` is the
    smallest ``doc_id`` reachable over links, the document's own included.

    A text with fewer words than a shingle is one shingle; a null or empty text
    has fingerprint zero and links like any other.  Repeated rows each get their
    row.  A null id comes after all others.  Other columns do not matter.
    """
    missing = F.lit(NULL_ID)
    return _grouped(documents, shingle, distance, seed).select(
        F.nullif("id", missing).alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.nullif("component", missing).alias("component_id"))


def drop_near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4, seed: int = 42) -> DataFrame:
    """The rows of ``documents``, unchanged, with one document of each group of near-duplicates.

    The one with the smallest ``doc_id`` stays (then the one with the smallest
    hash of its text), once if its row repeats.
    """
    rows = _grouped(documents, shingle, distance, seed).groupBy("root", "id", "version").count()
    first = rows.groupBy("root").agg(F.min(F.struct("id", "version")).alias("first"))
    marked = materialize(rows.join(first, "root").select("id", "version", "count", (F.struct("id", "version") == F.col("first")).alias("stays"))
                         .where("NOT stays OR count > 1"))
    kept, repeated = without(documents, marked), marked.where("stays")
    if repeated.isEmpty():
        return kept
    return kept.union(without(documents, keyed_texts(documents).select("id", "version").join(repeated, ["id", "version"], "left_anti"))
                      .dropDuplicates(["doc_id", "text"]))
