"""A probabilistic suffix tree over the bytes of normalised text.

The tree predicts each byte from the longest context that it kept.  A context of up
to ``DEPTH`` bytes is kept when it was seen ``LEAST`` times and what follows it
diverges enough from what follows the next shorter one.  Each distribution is
smoothed with that of the shorter context, down to a uniform one.

A text is read as its lower-cased words, a space after each, and one line feed at
the end, so the probabilities of all texts add up to one.

The tree grows with the corpus and is nowhere whole.  It is parted by the last
``SHORTEST`` bytes of a context: contexts that end alike lie together, and with them
all that the test and the smoothing of a context need.  Texts bring the distinct
strings of ``DEPTH`` + 1 bytes that they hold and get a probability for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillstar.llm.blocks import loads, mix, pack, split_points, steps, unpack

#: Bytes of the longest context; with the next byte they fill a 64-bit integer.
DEPTH = 7
SHORTEST = 3
HELD_GRAMS = 4_000_000
WORKED_GRAMS = 500_000
SLICE_BYTES = 8 << 20
LEAST = 2
#: Nats that a context must save over all its occurrences.
DIVERGENCE = 2.0
#: Weight of the shorter context's distribution, for each distinct byte that follows.
SMOOTHING = 4.0
#: Logarithms travel as whole multiples of this.
GRAIN = 1e-3


@dataclass
class Stream:
    """Texts of some rows as one byte array, each after ``DEPTH`` line feeds."""

    rows: slice
    data: np.ndarray
    starts: np.ndarray     # where each text's line feeds start
    words: np.ndarray      # words of each text


def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches large enough for a stream, since strings repeat within it."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= SLICE_BYTES:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def streams(batch: pa.RecordBatch) -> Iterator[Stream]:
    texts, sizes, words, first, total = [], [], [], 0, 0
    for i, body in enumerate(batch.column("body")):
        own = body.as_py().lower().split()
        texts.append(b" ".join([b"\n" * DEPTH + own[0], *own[1:], b"\n"]) if own else b"\n" * (DEPTH + 1))
        sizes.append(len(texts[-1]))
        words.append(len(own))
        total += sizes[-1]
        if total >= SLICE_BYTES or i + 1 == batch.num_rows:
            yield Stream(slice(first, i + 1), np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *sizes[:-1]]), np.array(words))
            texts, sizes, words, first, total = [], [], [], i + 1, 0


def _grams(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each byte of the texts, lowest, below the ``DEPTH`` bytes before it, of which the nearest is highest.

    In this order contexts with the same ending lie together.
    """
    own = np.ones(len(data), bool)
    own[(starts[:, None] + np.arange(DEPTH)).ravel()] = False
    grams = loads(data)[np.flatnonzero(own) - DEPTH]
    return (grams << np.uint64(8)) | (grams >> np.uint64(8 * DEPTH))


def _lengths(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.diff(starts, append=len(data)) - DEPTH


def _endings(grams: np.ndarray) -> np.ndarray:
    return grams >> np.uint64(64 - 8 * SHORTEST)


def _by_part(grams: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The part of the tree that each gram belongs to, in order: numbers, the grams' order and where parts start."""
    part = (mix(_endings(grams)) % np.uint64(parts)).astype(np.min_scalar_type(parts))
    order = np.argsort(part, kind="stable")
    cuts = split_points(part[order])
    return part[order[cuts[:-1]]], order, cuts


def ask(stream: Stream, learned: np.ndarray, parts: int) -> Iterator[tuple[int, bytes]]:
    """The distinct grams of a stream for each part of the tree, with their counts in the texts to be ``learned``."""
    grams = _grams(stream.data, stream.starts)
    train = np.sort(grams[np.repeat(learned, _lengths(stream.data, stream.starts))])
    grams.sort()
    grams = grams[split_points(grams)[:-1]]
    counts = np.diff(np.searchsorted(train, grams), append=len(train)).astype(np.uint32)
    numbers, order, cuts = _by_part(grams, parts)
    for number, a, b in zip(numbers.tolist(), cuts, cuts[1:]):
        yield number, pack(steps(grams[order[a:b]]), counts[order[a:b]])


def scores(data: np.ndarray, starts: np.ndarray, told: list[bytes], parts: int) -> np.ndarray:
    """log10 of the probability of each text, from the answers to :func:`ask` in order of their parts."""
    grams = _grams(data, starts)
    place = np.argsort(grams)
    grams = grams[place]
    cuts = split_points(grams)
    log10 = np.empty(len(cuts) - 1, np.int16)
    log10[_by_part(grams[cuts[:-1]], parts)[1]] = np.concatenate([unpack(own)[0] for own in told])
    each = np.empty(len(grams), np.int16)
    each[place] = np.repeat(log10, np.diff(cuts))
    lengths = _lengths(data, starts)
    return np.add.reduceat(each, np.cumsum(lengths) - lengths, dtype=np.int64) * GRAIN


def _summed(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, counts = (np.concatenate(x) for x in zip(*held))
    order = np.argsort(grams, kind="stable")
    cuts = split_points(grams[order])
    return grams[order[cuts[:-1]]], np.add.reduceat(counts[order], cuts[:-1], dtype=np.int64)


def answer(asked: list[bytes]) -> list[bytes]:
    """log10 of the probability of the last byte of every gram that was asked for in one part of the tree.

    Only the distinct grams of the part are held unpacked, not what each stream asks.
    """
    held, size, limit = [], 0, HELD_GRAMS
    for own in asked:
        gaps, counts = unpack(own)
        held.append((np.cumsum(gaps, dtype=np.uint64), counts))
        size += len(gaps)
        if size > limit:
            held = [_summed(held)]
            size = len(held[0][0])
            limit = max(HELD_GRAMS, 2 * size)
    grams, counts = _summed(held)
    log10 = np.empty(len(grams), np.int16)
    ends = split_points(_endings(grams))
    for first, last in pairwise(np.unique([*ends[np.searchsorted(ends, range(0, len(grams), WORKED_GRAMS))], len(grams)])):
        log10[first:last] = np.rint(np.log10(probabilities(grams[first:last], counts[first:last])) / GRAIN)
    return [pack(log10[np.searchsorted(grams, np.cumsum(unpack(own)[0], dtype=np.uint64))]) for own in asked]


@dataclass
class _Level:
    """Contexts of one length with the bytes after them."""

    n: np.ndarray          # of each context with its next byte
    cuts: np.ndarray       # where contexts start
    total: np.ndarray      # of each context, by gram
    distinct: np.ndarray   # bytes seen after each context, by gram
    shorter: np.ndarray    # place of each gram in the level of shorter contexts


def _level(grams: np.ndarray, n: np.ndarray) -> _Level:
    cuts = split_points(grams >> np.uint64(8))
    total, distinct = (np.repeat(np.add.reduceat(x, cuts[:-1], dtype=np.int64), np.diff(cuts)) for x in (n, n > 0))
    return _Level(n, cuts, total, distinct, np.zeros(0, np.int64))


def probabilities(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The probability of the last byte of each gram after the longest context kept.

    ``grams`` are in order and distinct; those that only other texts hold count 0.
    """
    levels = [_level(grams, counts)]
    for depth in range(DEPTH - 1, SHORTEST - 1, -1):
        grams = grams & np.uint64(2**64 - 2 ** (64 - 8 * depth) + 255)
        order = np.argsort(grams, kind="stable")
        cuts = split_points(grams[order])
        levels[-1].shorter = np.empty(len(grams), np.int64)
        levels[-1].shorter[order] = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
        grams = grams[order[cuts[:-1]]]
        levels.append(_level(grams, np.add.reduceat(levels[-1].n[order], cuts[:-1])))

    kept, below = [], None
    for own, above in zip(levels, levels[1:]):
        seen = np.maximum(own.n, 1)  # grams never seen save nothing
        save = own.n * np.log(seen / np.maximum(own.total, 1) * np.maximum(above.total[own.shorter], 1) / np.maximum(above.n[own.shorter], 1))
        keep = (np.add.reduceat(save, own.cuts[:-1]) >= DIVERGENCE) & (own.total[own.cuts[:-1]] >= LEAST)
        if below is not None:  # a kept context keeps the shorter ones it ends in
            keep |= np.logical_or.reduceat(below, own.cuts[:-1])
        kept.append(np.repeat(keep, np.diff(own.cuts)))
        below = np.zeros(len(above.n), bool)
        below[own.shorter[kept[-1]]] = True

    root = levels[-1]
    chance = np.full(len(root.n), 1 / 256)
    for own, keep in zip(levels[::-1], [root.total > 0, *kept[::-1]]):
        if own is not root:
            chance = chance[own.shorter]
        weight = SMOOTHING * own.distinct
        chance = np.where(keep, (own.n + weight * chance) / np.maximum(own.total + weight, 1e-9), chance)
    return chance
