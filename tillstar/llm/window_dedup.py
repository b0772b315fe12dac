"""Removal of word passages that already occur earlier in the corpus.

Every window of ``width`` consecutive words gets a Rabin-Karp hash.  Equal
hashes are counted together in Spark; all but the earliest window of a hash are
repeats, and overlapping repeats merge into maximal removal intervals.

Windows travel as packed arrays of hashes, grouped by the smallest hash of a
few words inside them, so neighbouring windows travel together and their places
cost almost nothing.  A block of text sends each hash once, so a passage that
fills a third of the corpus does not fill one task.

Two different windows with one 64-bit hash would count as equal: expect fewer
than ``n * n / 2**65`` such pairs among ``n`` windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.blocks import (
    HOME_BYTES, NULL_ID, RUNS, blocks, by_age, keyed_texts, mix, pack, read_runs, rolling, run_rows, split_points, steps, total_bytes, unpack,
    with_runs, word_hashes, words,
)

BASE = 0x5851F42D4C957F2D
GROUP_BYTES = 16 << 20


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The polynomial hash modulo 2**64 of every ``width`` consecutive values."""
    return rolling(values, width, lambda a, b, n: a * np.uint64(pow(BASE, n, 2**64)) + b)


def _windows(width: int, groups: int, homes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            starts, ends, counts = words(block)
            if len(starts) < width:
                continue
            hashes = word_hashes(block.data, starts, ends)
            doc = np.repeat(np.arange(len(block)), counts)
            place = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
            whole = np.flatnonzero(place + width <= np.repeat(counts, counts))
            window = mix(window_hashes(hashes, width)[whole])
            gram = min(4, width)
            anchor = rolling(mix(window_hashes(hashes, gram)), width - gram + 1, lambda a, b, n: np.minimum(a, b))
            group = (mix(anchor[whole]) % np.uint64(groups)).astype(np.int64)
            doc, place = doc[whole], place[whole]
            order = np.argsort(window, kind="stable")
            repeat = np.zeros(len(window), bool)
            repeat[order[1:]] = window[order[1:]] == window[order[:-1]]
            found = run_rows(block.ids, block.versions, doc[repeat], place[repeat], width, homes)
            if found.num_rows:
                yield from found.add_column(0, "group", pa.array([int(block.ids[0]) % groups] * found.num_rows, pa.int32())) \
                    .append_column("part", pa.nulls(found.num_rows, pa.binary())).to_batches()
            first = np.flatnonzero(~repeat)
            first = first[np.argsort(group[first], kind="stable")]
            cuts = split_points(group[first])
            parts = []
            for own in np.split(first, cuts[1:-1]) if len(first) else []:
                by_doc = split_points(doc[own])
                docs = doc[own][by_doc[:-1]]
                parts.append(pack(window[own], steps(place[own].astype(np.uint32)), np.diff(by_doc).astype(np.uint32),
                                  steps(block.ids[docs]), block.versions[docs]))
            n = len(parts)
            yield pa.record_batch([pa.array(group[first][cuts[:-1]] if n else [], pa.int32()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary()), pa.array(parts, pa.binary())],
                                  ["group", "home", "runs", "part"])
    return run


def _repeats(width: int, homes: int):
    def run(table: pa.Table) -> pa.Table:
        known = table.filter(table["part"].is_null()).select(["home", "runs"])
        parts = [unpack(p.as_py()) for p in table["part"] if p.is_valid]
        if not parts:
            return known
        window = np.concatenate([p[0] for p in parts])
        place = np.concatenate([np.cumsum(p[1], dtype=np.uint32) for p in parts])
        sizes = np.concatenate([p[2] for p in parts])
        ids, versions = np.concatenate([np.cumsum(p[3]) for p in parts]), np.concatenate([p[4] for p in parts])
        rank, named = by_age(ids, versions)
        at = (np.repeat(rank, sizes) << 32) | place
        order = np.argsort(window)
        equal = window[order[1:]] == window[order[:-1]]
        order = order[np.concatenate([[False], equal]) | np.concatenate([equal, [False]])]
        order = order[np.lexsort((at[order], window[order]))]
        cuts = split_points(window[order])
        at = at[order]
        late = np.sort(at[at > np.repeat(at[cuts[:-1]], np.diff(cuts))]) if len(at) else at
        return pa.concat_tables([known, run_rows(ids[named], versions[named], late >> 32, late & 0xFFFFFFFF, width, homes)])
    return run


def repeated_windows(documents: DataFrame, width: int = 20) -> DataFrame:
    """Word intervals covered by windows that also start earlier: packed ``RUNS``."""
    size = total_bytes(documents)
    groups, homes = size // GROUP_BYTES + 1, size // HOME_BYTES + 1
    windows = keyed_texts(documents).mapInArrow(_windows(width, groups, homes), f"group int, {RUNS}, part binary")
    return windows.groupBy("group").applyInArrow(_repeats(width, homes), RUNS)


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals, removed, kept = [], [], []
        for body, runs in zip(batch.column("body"), batch.column("runs").to_pylist()):
            own, at, left = body.as_py().split(), 0, []
            for start, end in read_runs(runs):
                left += own[at:start]
                at = end
            left += own[at:]
            totals.append(len(own))
            removed.append(len(own) - len(left))
            kept.append(b" ".join(left).decode())
        yield pa.record_batch([batch.column("id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                               pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "kept_text"])


def drop_repeated_windows(documents: DataFrame, width: int = 20) -> DataFrame:
    """Each document without the words that repeated windows cover.

    Takes ``doc_id`` and ``text``; other columns do not matter.  Returns one row
    per input row: ``doc_id, n_words, n_removed, kept_text`` (kept words joined
    by one space).  Earlier means a smaller ``doc_id``, then an earlier start.
    Windows are judged on the input, not on what is left of it.

    A null text has no words.  Texts shorter than a window stay whole.  Exact
    repeats of a row (same id and text) count as one document and get the same
    result; rows that share only the id are ordered by a hash of the text.  A
    null id comes after all others.
    """
    done = with_runs(documents, repeated_windows(documents, width)).select("id", "body", "runs") \
        .mapInArrow(_keep, "id long, n_words long, n_removed long, kept_text string")
    return done.select(F.nullif("id", F.lit(NULL_ID)).alias("doc_id"), "n_words", "n_removed", "kept_text")
