"""Finding benchmark passages in documents, paraphrases included.

Passages of the corpus and benchmark items are compared in a latent semantic
space: a randomised singular value decomposition of their TF-IDF vectors, summed
over all tasks.  A passage near an item is a candidate.  The longest common
subsequence of words then tells whether most of the item is there, in order, and
the answer (the item's last sentence) must be there too.

A passage whose terms shared with the benchmark carry too little of its weight
cannot come near any item, whatever the space, and is left out before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.blocks import NULL_ID, Block, blocks, keyed_texts, mix, pack, split_points, unpack, without, word_hashes, words
from tillstar.session import checkpoint_root, materialize

HALF = 16          # a passage is two halves; the next one starts a half later
SLOTS = 1 << 16
FREQUENT = 2e-4    # words with a larger share of the corpus weigh less, by the square of the excess
SLIGHT = 1e-4      # words of a passage with less than this part of its squared weight, all together, are not looked at
SLICE = 2000       # passages projected at a time
CONTEXTS = 64      # one in so many contexts is looked at to tell how many a word has
RANK = 512
ITEMS = 2000       # items held at a time
TOGETHER = 400     # passages of items that share a space; over RANK of them would not fit
HITS = "id long, version int, item_id long, cosine double, covered double"
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Terms:
    known: np.ndarray     # sorted hashes of the benchmark's words
    weight: np.ndarray    # inverse frequency by the low bits of a hash
    near: float           # least cosine

    def passages(self, block: Block) -> "Passages":
        starts, ends, counts = words(block, GAPS)
        hashes = word_hashes(LOWER[block.data], starts, ends)
        term = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        term = np.where(self.known[term] == hashes, term, -1)
        weight = self.weight[(hashes & np.uint64(SLOTS - 1)).astype(np.int64)]
        halves = -(-counts // HALF)
        first = np.cumsum(counts) - counts
        doc = np.repeat(np.arange(len(counts)), halves)
        place = np.arange(len(doc)) - np.repeat(np.cumsum(halves) - halves, halves)
        start = first[doc] + place * HALF
        keep = (place == 0) | (place + 1 < halves[doc])  # the last half ends the passage before
        end = np.minimum(start + 2 * HALF, (first + counts)[doc])
        whole, shared = (np.concatenate([[0], np.cumsum(x)]) for x in (weight**2, np.where(term >= 0, weight**2, 0)))
        energy = whole[end] - whole[start]
        keep &= (energy > 0) & (shared[end] - shared[start] >= self.near**2 * energy)
        keep = np.flatnonzero(keep)
        return Passages(doc[keep], start[keep], end[keep], np.sqrt(energy[keep]), term, weight, hashes, first, counts)


@dataclass
class Passages:
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    norm: np.ndarray
    term: np.ndarray      # of every word of the block
    weight: np.ndarray
    hashes: np.ndarray
    first: np.ndarray     # first word of each document
    counts: np.ndarray

    def slices(self) -> Iterator["Passages"]:
        for at in range(0, len(self.doc), SLICE):
            own = slice(at, at + SLICE)
            yield replace(self, doc=self.doc[own], start=self.start[own], end=self.end[own], norm=self.norm[own])

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Passage and term of every shared word that tells in its passage."""
        size = self.end - self.start
        at = np.arange(size.sum()) + np.repeat(self.start - (np.cumsum(size) - size), size)
        passage = np.repeat(np.arange(len(size)), size)
        own = (self.term[at] >= 0) & (self.weight[at] >= (self.norm * np.sqrt(SLIGHT / (2 * HALF)))[passage])
        return passage[own], self.term[at[own]]

    def projected(self, basis: np.ndarray) -> np.ndarray:
        """Each passage in the space of ``basis``, whose rows hold the weight of their term."""
        passage, term = self.entries()
        out = np.zeros((len(self.doc), basis.shape[1]), np.float32)
        cuts = split_points(passage)
        if len(passage):
            out[passage[cuts[:-1]]] = np.add.reduceat(basis.take(term, 0), cuts[:-1])
        return out


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often words occur, and beside it (``context`` not null) a sample of the contexts they occur in."""
    schema = pa.schema({"slot": pa.int32(), "context": pa.int64(), "n": pa.int64()})
    counts = np.zeros(SLOTS, np.int64)
    for block in blocks(batches):
        starts, ends, sizes = words(block, GAPS)
        hashes = word_hashes(LOWER[block.data], starts, ends)
        slots = (hashes & np.uint64(SLOTS - 1)).astype(np.int32)
        counts += np.bincount(slots, minlength=SLOTS)
        before, after = np.roll(hashes, 1), np.roll(hashes, -1)
        edges = np.cumsum(sizes)[sizes > 0]
        before[edges - sizes[sizes > 0]] = after[edges - 1] = 0
        context = mix(mix(mix(before) + hashes) + after)
        at = np.flatnonzero(context % np.uint64(CONTEXTS) == 0)
        at = at[np.unique(context[at], return_index=True)[1]]
        yield pa.record_batch([pa.array(slots[at]), pa.array(context[at].view(np.int64)), pa.array(np.ones(len(at), np.int64))], schema=schema)
    yield pa.record_batch([pa.array(np.arange(SLOTS, dtype=np.int32)), pa.nulls(SLOTS, pa.int64()), pa.array(counts)], schema=schema)


def _weights(texts: DataFrame) -> np.ndarray:
    """The weight of words by the low bits of their hash.

    A word counts once for each pair of neighbours it has, so copies of a passage
    do not make its words frequent.
    """
    counts = texts.mapInArrow(_counts, "slot int, context long, n long").groupBy("slot", "context").agg(F.sum("n").alias("n"))
    frequency = np.ones(SLOTS)
    for slot, n, contexts in counts.groupBy("slot").agg(F.sum(F.when(F.col("context").isNull(), F.col("n"))), F.count("context")).collect():
        frequency[slot] += min(n, CONTEXTS * (contexts + 1))
    share = frequency / frequency.sum()
    return -np.log(share) * np.minimum(1, FREQUENT / share) ** 2


def _sketch(passages: Passages, probe: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of A'(A probe) for the normalised passages A, by term and short of its weight."""
    passage, term = passages.entries()
    seen = passages.projected(probe) / (passages.norm[:, None] ** 2).astype(np.float32)
    order = np.argsort(term, kind="stable")
    cuts = split_points(term[order])
    return term[order[cuts[:-1]]], np.add.reduceat(seen.take(passage[order], 0), cuts[:-1]) if len(term) else seen[:0]


def _sketches(terms, probe):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(probe.value.shape, np.float32)
        for block in blocks(batches):
            for passages in terms.value.passages(block).slices():
                term, rows = _sketch(passages, probe.value)
                total[term] += rows
        used = np.flatnonzero(total.any(1))
        yield pa.record_batch([pa.array(used, pa.int32()), pa.array([pack(row) for row in total[used]], pa.binary())], ["term", "row"])
    return run


def _row_sum(table: pa.Table) -> pa.Table:
    total = sum(unpack(row.as_py())[0].astype(np.float64) for row in table["row"])
    return pa.table({"term": table["term"][:1], "row": pa.array([pack(total.astype(np.float32))], pa.binary())})


def common_length(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, a word of ``text`` at a time."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    open_ = full
    for word in text.tolist():
        if match := open_ & places.get(word, 0):
            open_ = ((open_ + match) | (open_ - match)) & full
    return len(item) - open_.bit_count()


def _search(terms, basis, items, share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions, known = items.value
        for block in blocks(batches):
            found: dict[tuple[int, int], tuple[float, float]] = {}
            compared: dict[tuple[int, int, int], float] = {}
            for passages in terms.value.passages(block).slices():
                near = passages.projected(basis.value) @ directions.T / passages.norm[:, None].astype(np.float32)
                for p, i in zip(*np.nonzero(near >= terms.value.near)):
                    doc, (number, offset, item_id, item, answer) = int(passages.doc[p]), known[i]
                    first, last = passages.first[doc], passages.first[doc] + passages.counts[doc]
                    begin = passages.start[p] - offset  # of the whole item, if this is a copy
                    place = doc, number, int(begin - first) // HALF
                    if place not in compared:
                        slack = min(len(item), 4 * HALF + len(item) // 4)
                        around = passages.hashes[max(first, begin - slack):max(first, min(last, begin + max(len(item), 2 * HALF) + slack))]
                        covered = common_length(item, around) / len(item)
                        compared[place] = covered if covered >= share and common_length(answer, around) >= share * len(answer) else 0.0
                    if compared[place]:
                        best = found.get((doc, item_id), (0.0, 0.0))
                        found[doc, item_id] = (max(best[0], float(near[p, i])), max(best[1], compared[place]))
            rows = [(int(block.ids[d]), int(block.versions[d]), int(i), *x) for (d, i), x in found.items()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, (pa.int64(), pa.int32(), pa.int64(), pa.float64(), pa.float64()))],
                                  ["id", "version", "item_id", "cosine", "covered"])
    return run


def _items(rows: list) -> tuple[Block, list[np.ndarray]]:
    """The items as one block, and the word hashes of their answers."""
    def block(texts: list[bytes]) -> Block:
        ends = np.cumsum([0, *map(len, texts)])
        return Block(np.array([r.item_id for r in rows]), np.zeros(len(rows), np.int32), np.frombuffer(b"".join(texts), np.uint8), ends)

    def hashed(own: Block) -> list[np.ndarray]:
        starts, ends, counts = words(own, GAPS)
        return np.split(word_hashes(LOWER[own.data], starts, ends), np.cumsum(counts)[:-1])

    last = [re.split(r"(?<=[.!?])\s+|\n", r.text.strip())[-1] for r in rows]
    return hashed(block([r.text.encode() for r in rows])), hashed(block([t.encode() for t in last]))


def _passages(rows: list) -> list[tuple[np.ndarray, tuple]]:
    """The words of every passage of the items, with the item's number, the passage's place in it, and the item."""
    out = []
    for number, (row, item, answer) in enumerate(zip(rows, *_items(rows))):
        offset = 0
        for passage in np.array_split(item, -(-len(item) // (4 * HALF))):
            out.append((passage, (number, offset, row.item_id, item, answer)))
            offset += len(passage)
    return out


def _found(texts: DataFrame, passages: list[tuple[np.ndarray, tuple]], weight: np.ndarray, near: float, share: float) -> DataFrame:
    """Hits of items by way of these passages of theirs, which share a space."""
    spark = texts.sparkSession
    own, named = zip(*passages)
    vocabulary = np.unique(np.concatenate(own))
    terms = Terms(vocabulary, weight, near)
    item_rows = np.zeros((len(own), len(vocabulary)), np.float32)
    for i, hashes in enumerate(own):
        np.add.at(item_rows[i], np.searchsorted(vocabulary, hashes), weight[(hashes & np.uint64(SLOTS - 1)).astype(np.int64)])
    item_rows /= np.maximum(np.linalg.norm(item_rows, axis=1, keepdims=True), 1e-9)

    rank = min(RANK, len(vocabulary), len(own) + 32)
    probe = np.linalg.qr(np.random.default_rng(0).normal(size=(len(vocabulary), rank)))[0].astype(np.float32)
    own_weight = weight[(vocabulary & np.uint64(SLOTS - 1)).astype(np.int64)][:, None].astype(np.float32)
    shared = spark.sparkContext.broadcast(terms), spark.sparkContext.broadcast(probe * own_weight)
    total = np.zeros(probe.shape)
    sums = texts.mapInArrow(_sketches(*shared), "term int, row binary").groupBy("term").applyInArrow(_row_sum, "term int, row binary")
    for term, row in sums.collect():
        total[term] = unpack(bytes(row))[0] * own_weight[term]
    # Every item weighs far more than the strongest direction of the corpus, so that all of them are in the space whole.
    level = max(1.0, 100 * np.linalg.norm(total, 2))
    total += level * (item_rows.T @ (item_rows @ probe)) + 1e-6 * level * probe
    lower = np.linalg.cholesky((probe.T @ total + total.T @ probe) / 2 + 1e-6 * level * np.eye(rank))
    basis = np.linalg.svd(np.linalg.solve(lower, total.T).T, full_matrices=False)[0].astype(np.float32)
    task = _search(shared[0], spark.sparkContext.broadcast(basis * own_weight), spark.sparkContext.broadcast((item_rows @ basis, named)), share)
    return texts.mapInArrow(task, HITS)


def _hits(documents: DataFrame, benchmark: DataFrame, near: float, share: float) -> DataFrame:
    spark = documents.sparkSession
    checkpoint_root(spark)
    texts = keyed_texts(documents)
    known = benchmark.where("item_id IS NOT NULL AND text RLIKE '[A-Za-z0-9\\u0080-\\uffff]'").select("item_id", "text").distinct()
    parts = known.count() // ITEMS + 1
    weight = _weights(texts)
    found = spark.createDataFrame([], HITS)
    for part in range(parts):
        passages = _passages(known.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).orderBy("item_id", "text").collect())
        for first in range(0, len(passages), TOGETHER):
            found = found.union(_found(texts, passages[first:first + TOGETHER], weight, near, share))
    return found.groupBy("id", "version", "item_id").agg(F.max("cosine").alias("cosine"), F.max("covered").alias("covered"))


def contaminated(documents: DataFrame, benchmark: DataFrame, near: float = 0.4, share: float = 0.7) -> DataFrame:
    """``doc_id, item_id, cosine, covered`` for every benchmark item in every document.

    ``covered`` is the share of the item's words found in order in one place, at
    least ``share``; its last sentence must reach that share as well.  Words are
    lower-cased (A to Z) runs of letters, digits and non-ASCII characters.

    Null and empty texts and items match nothing.  Very frequent words weigh little
    (see ``FREQUENT``), so an item of nothing but such words is found only where
    few rarer words stand beside it.  Exact repeats of a row give one
    row; other columns do not matter.  Items are searched for by passages of up
    to twice the length of those of the documents, ``TOGETHER`` of them at a time, so items and the
    benchmark may be of any size.
    """
    found = _hits(documents, benchmark, near, share)
    return found.select(F.nullif("id", F.lit(NULL_ID)).alias("doc_id"), "item_id", "cosine", "covered")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, near: float = 0.4, share: float = 0.7) -> DataFrame:
    """The rows of ``documents``, unchanged, that hold no benchmark item."""
    return without(documents, materialize(_hits(documents, benchmark, near, share).select("id", "version").distinct()))
