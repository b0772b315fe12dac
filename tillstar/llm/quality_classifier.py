"""A quality classifier: a byte-level convolutional network in numpy.

A text is cut into overlapping chunks of bytes that cover it whole.  Learned
filters respond to each chunk, the strongest response of each filter over the
document stays (max-pooling), and a logistic unit combines them into one
probability.  A filter is a table with a weight for every byte value at every
place of a chunk, so applying it is a lookup.

The network is small and learns on the driver from a bounded sample of labelled
documents.  Scoring runs in the tasks that read the texts; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.blocks import NULL_ID

WIDTH, STRIDE, FILTERS = 16, 8, 16
SLICE_BYTES = 2 << 20
EPOCHS, BATCH, RATE = 12, 64, 0.01


def chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The chunks of all texts, one row each, and where those of each text start.

    Zeros fill up the last chunk; an empty text is one chunk of zeros.
    """
    counts = [max(1, -(-(len(t) - WIDTH + STRIDE) // STRIDE)) for t in texts]
    data = np.frombuffer(b"".join(t.ljust((n + 1) * STRIDE, b"\0") for t, n in zip(texts, counts)), np.uint8)
    starts = np.cumsum([0, *counts[:-1]])
    rows = np.arange(sum(counts)) + np.repeat(np.arange(len(texts)), counts)
    halves = data.reshape(-1, STRIDE)
    return np.concatenate([halves[rows], halves[rows + 1]], 1), starts


@dataclass
class Network:
    table: np.ndarray     # by place in the chunk and byte value: a weight for each filter
    weights: np.ndarray   # of the pooled responses; the last is the constant

    def responses(self, rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), FILTERS), np.float32)
        for place in range(WIDTH):
            out += self.table[place].take(rows[:, place], 0)
        return out

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability of label 1 for each text."""
        rows, starts = chunks(texts)
        pooled = np.maximum(np.maximum.reduceat(self.responses(rows), starts), 0)
        return 1 / (1 + np.exp(-np.clip(pooled @ self.weights[:-1] + self.weights[-1], -30, 30)))


def train(texts: list[bytes], labels: np.ndarray, seed: int = 0) -> Network:
    """Fit the network with Adam on the cross-entropy of the labels."""
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.append(rng.normal(0, 0.3, FILTERS), 0.0).astype(np.float32))
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (net.table, net.weights)]
    step = 0
    for _ in range(EPOCHS if len(texts) else 0):
        order = rng.permutation(len(texts))
        for own in np.split(order, range(BATCH, len(order), BATCH)):
            rows, starts = chunks([texts[i] for i in own])
            found = net.responses(rows)
            top = np.maximum.reduceat(found, starts)
            doc = np.searchsorted(starts, np.arange(len(rows)), "right") - 1
            at = np.zeros((len(own), FILTERS), np.int64)
            row, kind = np.nonzero(found == top[doc])
            at[doc[row], kind] = row  # the chunk that gave the strongest response
            pooled = np.maximum(top, 0)
            error = 1 / (1 + np.exp(-np.clip(pooled @ net.weights[:-1] + net.weights[-1], -30, 30))) - labels[own]
            error /= len(own)
            back = error[:, None] * net.weights[:-1] * (top > 0)
            slope = np.zeros_like(net.table)
            for place in range(WIDTH):
                np.add.at(slope[place], (rows[at, place], np.arange(FILTERS)), back)
            step += 1
            for value, change, (first, second) in zip((net.table, net.weights), (slope, np.append(pooled.T @ error, error.sum())), moments):
                first += 0.1 * (change - first)
                second += 0.001 * (change * change - second)
                value -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return net


def learn(documents: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 4000, longest: int = 50_000) -> Network:
    """Train on at most ``sample`` labelled documents of at most ``longest`` characters.

    ``labels`` has ``doc_id`` and 0 or 1 in the column ``label``; ids with both or
    neither are left out.  The sample goes by a hash of the id.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id") \
        .agg(F.min(label).alias("label"), F.max(label).alias("_most")).where("label = _most")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select(F.col("doc_id").alias("_id"), "label")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.char_length("text") <= longest)
    rows = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).dropDuplicates(["doc_id"]).select("doc_id", "text", "label").collect()
    rows.sort()
    return train([r.text.encode() for r in rows], np.array([r.label for r in rows], np.float32))


def _scores(network: Network, texts: list[bytes]) -> np.ndarray:
    scores, first, ends = [np.zeros(0)], 0, np.cumsum([len(t) for t in texts])
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + SLICE_BYTES)))
        scores.append(network.scores(texts[first:last]))
        first = last
    return np.concatenate(scores)


def _score(network):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _scores(network.value, batch.column("body").to_pylist())
            yield pa.record_batch([batch.column("id"), pa.array(scores, pa.float64())], ["id", "score"])
    return run


def keep_quality(documents: DataFrame, network: Network, least: float = 0.3) -> DataFrame:
    """The rows of ``documents``, unchanged, that score at least ``least``."""
    net = documents.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            yield batch.filter(pa.array(_scores(net.value, texts) >= least, pa.bool_()))

    return documents.mapInArrow(run, documents.schema)


def score_quality(documents: DataFrame, network: Network) -> DataFrame:
    """``doc_id, score`` for every row, from the whole text alone.

    A null text scores as an empty one; repeated rows get a row each; other
    columns do not matter.
    """
    net = documents.sparkSession.sparkContext.broadcast(network)
    rows = documents.select(F.coalesce("doc_id", F.lit(NULL_ID)).cast("long").alias("id"), F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    return rows.mapInArrow(_score(net), "id long, score double").select(F.nullif("id", F.lit(NULL_ID)).alias("doc_id"), "score")
