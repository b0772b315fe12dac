"""Token ids of whole texts, and texts from token ids, for byte-level BPE vocabularies.

Most words of a corpus are repeats, so they are not tokenized where they stand.
Texts are split into words, every distinct word is encoded once, and its ids come
back to all the places that hold it:

* texts are grouped by a hash of their own, in groups of about ``GROUP_BYTES``;
* each group sends its distinct words, by a hash of the word, to the word table,
  so a word that fills a third of the corpus is one entry per group;
* the table answers every group with the ids of its words, in their order.

A word starts with the white space that follows something else.  No token crosses
such a place, whatever is left or right of it, so a word has the same ids everywhere.
Within a group words are told apart by 64-bit hashes: among ``n`` distinct words
expect fewer than ``n * n / 2**65`` pairs that are taken for one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.blocks import pack, split_points, squeeze, total_bytes, unpack, unsqueeze, word_hashes

GROUP_BYTES = 8 << 20
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LINE_BYTES = 1 << 17


def _solid(data: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether the characters that end at these bytes are surely not white space.

    True for printing ASCII characters, and by their first byte for those of two, three
    and four bytes.  Ranges that hold any Unicode white space are left out.
    """
    def first(size: int, low: int, high: int) -> np.ndarray:
        lead = data[np.maximum(last - size + 1, 0)]
        return (lead >= low) & (lead <= high)

    follows = (data[last] & 0xC0) == 0x80
    return first(1, 0x21, 0x7E) | (follows & (first(2, 0xC3, 0xDF) | first(3, 0xE4, 0xED) | first(4, 0xF0, 0xF4)))


def split_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the words of texts that lie one after another start, and the end.  Every byte is in one word."""
    space = np.flatnonzero(_SPACE[data])
    space = space[space > 0]
    start = np.zeros(len(data) + 1, bool)
    start[offsets] = start[space[_solid(data, space - 1)]] = True
    return np.flatnonzero(start)


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Stretches of ``values`` one after another."""
    kind = np.int32 if len(values) + sizes.sum() < 2**31 else np.int64
    places = np.repeat((starts - np.cumsum(sizes) + sizes).astype(kind), sizes)
    places += np.arange(len(places), dtype=kind)
    return values[places]


def byte_pieces(definition: str) -> list[bytes]:
    """The bytes of every id.  Vocabularies write bytes that do not print as characters from 256 on."""
    from tokenizers import Tokenizer

    vocabulary = Tokenizer.from_str(definition).get_vocab(with_added_tokens=True)
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)}.difference(shown)))}
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        pieces[i] = bytes(byte_of[c] for c in token) if byte_of.keys() >= set(token) else token.encode()
    return pieces


class WordEncoder:
    """Token ids of separate words."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.sizes = np.array([len(piece) for piece in byte_pieces(definition)], np.int64)

    def __call__(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order of the words, and how many each word has.

        Words that start with white space and end without follow each other as they
        would in a text, so they are encoded in lines and parted by their bytes.
        """
        joined = _SPACE[data[starts]] & _solid(data, starts + sizes - 1)
        counts, own = np.zeros(len(starts), np.int64), []
        order = np.concatenate([np.flatnonzero(joined), np.flatnonzero(~joined)])
        lines = order[:joined.sum()]
        for part in np.split(lines, np.flatnonzero(np.diff(np.cumsum(sizes[lines]) // _LINE_BYTES)) + 1) if len(lines) else []:
            line = gather(data, starts[part], sizes[part]).tobytes().decode()
            ids = np.array(self.tokenizer.encode(line, add_special_tokens=False).ids, np.uint32)
            ends, reached = np.cumsum(sizes[part]), np.cumsum(self.sizes[ids])
            cuts = np.searchsorted(reached, ends) + 1
            if cuts[-1] != len(ids) or (reached[cuts - 1] != ends).any():
                raise ValueError("the vocabulary does not keep every byte of a text")
            counts[part] = np.diff(cuts, prepend=0)
            own.append(ids)
        alone = order[len(lines):]
        texts = [data[a:a + n].tobytes().decode() for a, n in zip(starts[alone], sizes[alone])]
        for i, encoding in zip(alone, self.tokenizer.encode_batch(texts, add_special_tokens=False)):
            own.append(np.array(encoding.ids, np.uint32))
            counts[i] = len(own[-1])
        ids = np.concatenate([np.zeros(0, np.uint32), *own])
        first = np.empty(len(starts), np.int64)
        first[order] = np.cumsum(counts[order]) - counts[order]
        return gather(ids, first, counts), counts


@cache
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


class _Words:
    """The words of a group of texts: ``each`` points from every word to its entry among the distinct ones.

    Distinct words are in order of their part of the word table and of their hash, so
    the order depends on the texts alone.
    """

    def __init__(self, table: pa.Table, tables: int):
        bodies = [unsqueeze(body.as_py()) for body in table["body"]]
        self.offsets = np.concatenate([[0], np.cumsum([len(body) for body in bodies])]).astype(np.int64)
        self.data = np.frombuffer(b"".join(bodies), np.uint8)
        self.bounds = split_words(self.data, self.offsets)
        hashes, first, each = np.unique(word_hashes(self.data, self.bounds[:-1], self.bounds[1:]), return_index=True, return_inverse=True)
        part = (hashes % np.uint64(tables)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.each, self.part, self.first = place[each], part[order], first[order]


def _ask(tables: int):
    def run(group: pa.Table) -> pa.Table:
        words = _Words(group, tables)
        cuts, packed = split_points(words.part), []
        for own in np.split(words.first, cuts[1:-1]) if len(words.first) else []:
            sizes = words.bounds[own + 1] - words.bounds[own]
            packed.append(pack(sizes.astype(np.uint32), gather(words.data, words.bounds[own], sizes)))
        return pa.table({"part": pa.array(words.part[cuts[:-1]] if packed else [], pa.int32()),
                         "home": pa.array([group["home"][0].as_py()] * len(packed), pa.int32()), "words": pa.array(packed, pa.binary())})
    return run


def _answer(definition):
    def run(group: pa.Table) -> pa.Table:
        asked = [unpack(packed.as_py()) for packed in group["words"]]
        data, sizes = np.concatenate([raw for _, raw in asked]), np.concatenate([sizes for sizes, _ in asked]).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        _, first, each = np.unique(word_hashes(data, starts, starts + sizes), return_index=True, return_inverse=True)
        ids, counts = _encoder(definition.value)(data, starts[first], sizes[first])
        at, answers = np.cumsum(counts) - counts, []
        for own in np.split(each, np.cumsum([len(sizes) for sizes, _ in asked])[:-1]):
            answers.append(pack(counts[own].astype(np.uint32), gather(ids, at[own], counts[own])))
        return pa.table({"home": group["home"], "part": group["part"], "ids": pa.array(answers, pa.binary())})
    return run


def _place(tables: int):
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        words = _Words(texts, tables)
        answers = [unpack(packed.as_py()) for packed in answers.sort_by("part")["ids"]]
        counts = np.concatenate([np.zeros(0, np.int64), *[counts for counts, _ in answers]]).astype(np.int64)
        ids = np.concatenate([np.zeros(0, np.uint32), *[ids for _, ids in answers]])
        sizes = counts[words.each]
        found = gather(ids, (np.cumsum(counts) - counts)[words.each], sizes)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(words.bounds, words.offsets)]
        return pa.table({"doc_id": texts["doc_id"], "ids": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(found.view(np.int32)))})
    return run


def _squeezed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bodies = [squeeze(body.as_py()) for body in batch.column("body")]
        yield pa.record_batch([batch.column("home"), batch.column("doc_id"), pa.array(bodies, pa.binary())], batch.schema.names)


def _definition(tokenizer_file: str | None) -> str:
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_documents(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text, of every row.

    They are the ids that the tokenizers library gives without the tokens that it
    puts around a text.  Marks such as ``<|endoftext|>`` inside a text are one
    id, as there.

    A null or empty text has no ids.  Repeated rows are encoded like any others, a
    null ``doc_id`` stays null, and other columns do not matter.

    ``tokenizer_file`` must hold a byte-level BPE vocabulary; it defaults to
    ``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR
    names.  The driver reads it, and its size does not depend on the data.
    """
    groups = total_bytes(documents) // GROUP_BYTES + 1
    body = F.coalesce("text", F.lit(""))
    texts = documents.select(
        F.pmod(F.xxhash64("doc_id", body), F.lit(groups)).cast("int").alias("home"), F.col("doc_id").cast("long").alias("doc_id"),
        body.cast("binary").alias("body")).mapInArrow(_squeezed, "home int, doc_id long, body binary")
    definition = documents.sparkSession.sparkContext.broadcast(_definition(tokenizer_file))
    asked = texts.groupBy("home").applyInArrow(_ask(groups), "part int, home int, words binary")
    answers = asked.groupBy("part").applyInArrow(_answer(definition), "home int, part int, ids binary")
    return texts.groupBy("home").cogroup(answers.groupBy("home")).applyInArrow(_place(groups), "doc_id long, ids array<int>")


def _join_pieces(pieces):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = np.frombuffer(b"".join(pieces.value), np.uint8)
        sizes = np.array([*map(len, pieces.value), 0], np.int64)  # the last one is for ids that the vocabulary lacks
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            texts = []
            for own in batch.column("ids"):
                ids = own.values.to_numpy(zero_copy_only=False) if own.is_valid else np.zeros(0, np.int32)
                ids = np.where((ids >= 0) & (ids < len(sizes)), ids, len(sizes) - 1)
                texts.append(gather(data, starts[ids], sizes[ids]).tobytes().decode("utf-8", "replace"))
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])
    return run


def decode_documents(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the ids stand for, special tokens included.

    Ids meet their pieces in a broadcast join, since the vocabulary bounds the
    table of pieces.  Bytes that are no UTF-8 become replacement characters, ids
    that the vocabulary lacks are left out, and null ids are an empty text.
    """
    rows = encoded.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("ids").cast("array<int>").alias("ids"))
    pieces = encoded.sparkSession.sparkContext.broadcast(byte_pieces(_definition(tokenizer_file)))
    return rows.mapInArrow(_join_pieces(pieces), "doc_id long, ids array<int>, text string")
