"""Language-model scores of documents, beside a word-frequency baseline.

The model is a probabilistic suffix tree (:mod:`tillstar.llm.suffix_tree`).  The
baseline needs the corpus count of every word of every document.  Blocks of text
ask for each of their words, and for each distinct string that the tree is to
score, once; the answers come back to the block in packed arrays, so neither
common words nor long documents weigh on one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm import suffix_tree
from tillstar.llm.blocks import NULL_ID, mix, pack, split_points, steps, total_bytes, unpack, word_hashes
from tillstar.session import checkpoint_root, materialize

GROUP_BYTES = 16 << 20
END = 1  # stands for the hash of the end token
ASKED = "group int, block long, words binary, documents binary"
TOLD = "group int, block long, words binary, documents binary, tokens long, vocabulary long"
SCORED = "id long, held_out boolean, n_tokens long, n_known long, base double, score double, tokens long, vocabulary long"


def _ask(groups: int):
    """What blocks ask: groups of words, then as many parts of the tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in suffix_tree.joined(batches):
            ids, held = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "held_out"))
            for stream in suffix_tree.streams(batch):
                ends = np.flatnonzero(stream.data == 32)
                starts = np.concatenate([[0], ends[:-1] + 1])[:len(ends)]
                first = (np.cumsum(stream.words) - stream.words)[stream.words > 0]
                starts[first] = stream.starts[stream.words > 0] + suffix_tree.DEPTH
                n = len(stream.words)
                hashes = np.concatenate([word_hashes(stream.data, starts, ends), np.full(n, END, np.uint64)])
                doc = np.concatenate([np.repeat(np.arange(n), stream.words), np.arange(n)])
                word, index = np.unique(hashes, return_inverse=True)
                group = (mix(word) % np.uint64(groups)).astype(np.int64)
                order = np.argsort(group, kind="stable")
                place = np.empty(len(word), np.int64)
                place[order] = np.arange(len(word))
                index = place[index]
                learned = np.bincount(index[~held[stream.rows][doc]], minlength=len(word)).astype(np.uint32)
                cuts = split_points(group[order])
                asked = [pack(word[order[a:b]], learned[a:b]) for a, b in zip(cuts, cuts[1:])]
                pairs = np.sort((doc << 32) | index)
                each = split_points(pairs)
                parts, strings = zip(*suffix_tree.ask(stream, ~held[stream.rows], groups))
                own = pack(ids[stream.rows], held[stream.rows].astype(np.uint8), stream.words + 1, stream.starts, stream.data), \
                    pack(steps(pairs[each[:-1]]), np.diff(each).astype(np.uint32))
                block += 1
                asked += strings
                rows = len(asked)
                yield pa.record_batch(
                    [pa.array([*group[order[cuts[:-1]]].tolist(), *[groups + part for part in parts], *[block % groups] * 2], pa.int32()), pa.array([block] * (rows + 2), pa.int64()),
                     pa.array([*asked, None, own[1]], pa.binary()), pa.array([*[None] * rows, own[0], b""], pa.binary())],
                    ["group", "block", "words", "documents"])
    return run


def _tell(groups: int):
    """Answer each block: the training counts of its words, or what the tree says of its strings."""
    def run(table: pa.Table) -> pa.Table:
        group = table["group"][0].as_py()
        if group >= groups:
            told = suffix_tree.answer(table["words"].to_pylist())
            return _told(table, told, pa.nulls(len(told), pa.int64()), pa.nulls(len(told), pa.int64()))
        passing = table.filter(table["documents"].is_valid())
        asked = table.filter(table["documents"].is_null())
        parts = [unpack(words.as_py()) for words in asked["words"]]
        words, learned = (np.concatenate([np.zeros(0, kind), *(p[i] for p in parts)]) for i, kind in enumerate((np.uint64, np.int64)))
        order = np.argsort(words)
        cuts = split_points(words[order])
        total = np.add.reduceat(learned[order], cuts[:-1]) if len(words) else learned
        of = np.empty(len(words), np.int64)
        of[order] = np.repeat(total, np.diff(cuts))
        told = [pack(own) for own in np.split(of, np.cumsum([len(p[0]) for p in parts])[:-1])] if parts else []
        sums = pa.table({"group": pa.array([group], pa.int32()), "block": pa.array([-1 - group], pa.int64()), "words": pa.nulls(1, pa.binary()),
                         "documents": pa.nulls(1, pa.binary()), "tokens": [int(total.sum())], "vocabulary": [int((total > 0).sum())]})
        empty = pa.nulls(len(told), pa.int64())
        return pa.concat_tables([_told(asked, told, empty, empty), passing, sums], promote_options="default").select(sums.schema.names)
    return run


def _told(asked: pa.Table, told: list[bytes], tokens: pa.Array, vocabulary: pa.Array) -> pa.Table:
    return pa.table({"group": asked["group"], "block": asked["block"], "words": pa.array(told, pa.binary()), "documents": asked["documents"],
                     "tokens": tokens, "vocabulary": vocabulary})


def _score(groups: int):
    """The scores of each document of one block; the sums of a group of words pass through."""
    def run(table: pa.Table) -> pa.Table:
        if table["block"][0].as_py() < 0:
            none = pa.nulls(table.num_rows)
            return pa.table({"id": none.cast(pa.int64()), "held_out": none.cast(pa.bool_()), "n_tokens": none.cast(pa.int64()),
                             "n_known": none.cast(pa.int64()), "base": none.cast(pa.float64()), "score": none.cast(pa.float64()),
                             "tokens": table["tokens"], "vocabulary": table["vocabulary"]})
        told, doc, index, repeats, kept = [], None, None, None, None
        for group, words, documents in zip(*(table[c].to_pylist() for c in ("group", "words", "documents"))):
            if documents is None:
                told.append((group, words))
            elif documents:
                kept = unpack(documents)
            else:
                pairs, repeats = unpack(words)
                pairs = np.cumsum(pairs)
                doc, index = pairs >> 32, pairs & 0xFFFFFFFF
        told.sort(key=lambda x: x[0])
        ids, held, tokens, starts, data = kept
        counts = np.concatenate([unpack(own)[0] for group, own in told if group < groups])[index]
        known = np.bincount(doc, repeats * (counts > 0), len(ids))
        base = np.bincount(doc, repeats * np.log10(counts + 0.5), len(ids))
        score = suffix_tree.scores(data, starts, [own for group, own in told if group >= groups], groups)
        none = pa.nulls(len(ids), pa.int64())
        return pa.table({"id": ids, "held_out": held.astype(bool), "n_tokens": tokens.astype(np.int64), "n_known": known.astype(np.int64),
                         "base": base, "score": score, "tokens": none, "vocabulary": none})
    return run


def score_documents(documents: DataFrame, held_out: str) -> DataFrame:
    """Scores of every row, learned from the rows where the SQL condition ``held_out`` is not true.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``.  Tokens are the lower-cased (A to Z) words and one end.  ``base_score``
    sums log10((c + 0.5) / (N + 0.5 * (V + 1))) over them: ``c`` is the token's
    count, ``N`` that of all and ``V`` that of the distinct ones, in training.
    ``score`` is the log10 probability of the text under the suffix tree.

    A null text is empty: one end token.  Repeated rows count and are returned
    each.  With no training rows the tree is uniform.  Other columns do not matter.
    """
    checkpoint_root(documents.sparkSession)
    held = F.coalesce(F.expr(held_out), F.lit(False))
    rows = documents.select(F.coalesce("doc_id", F.lit(NULL_ID)).cast("long").alias("id"), held.alias("held_out"),
                            F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    groups = total_bytes(documents) // GROUP_BYTES + 1
    told = rows.mapInArrow(_ask(groups), ASKED).groupBy("group").applyInArrow(_tell(groups), TOLD)
    scored = materialize(told.groupBy("block").applyInArrow(_score(groups), SCORED))
    tokens, vocabulary = (x or 0 for x in scored.agg(F.sum("tokens"), F.sum("vocabulary")).first())
    each = float(np.log10(tokens + 0.5 * (vocabulary + 1)))
    return scored.where("tokens IS NULL").select(F.nullif("id", F.lit(NULL_ID)).alias("doc_id"), "held_out", "n_tokens", "n_known",
                         F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") - F.col("n_tokens") * each).alias("base_score"), "score")
