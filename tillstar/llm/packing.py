"""Packing tokenized examples into training sequences.

A sequence has three limits at once: tokens, segments (pieces of examples) and
loss-bearing tokens.  Vector bin packing fills it: of the examples that still
fit, the one whose needs have the largest dot product with the room left goes in
next.  Where none fits, the largest one is cut to close the gap.

Every task packs what it reads, in pools of bounded size, so nothing is
shuffled.  What a task has left at its end goes into sequences whose lengths are
powers of two, which need no padding.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.blocks import NULL_ID, Block, split_points, word_hashes, words
from tillstar.llm.byte_bpe import gather

POOL = 2048
CACHED_WORDS = 1_500_000
LOOKUP_BYTES = 8 << 20
#: ASCII marks that no token joins with letters before them; an apostrophe may be.
MARKS = string.punctuation.replace("'", "").encode()
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


#: Lower-case letters of one character each in every normal form that composes.
LATIN = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+")


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


class WordTokenizer:
    """Token ids of whole texts, looked up word by word.

    For lower-case vocabularies that drop white space and never join across it.
    Words are tokenized once and kept, up to ``CACHED_WORDS``.  Texts that may hold a
    special token are tokenized whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, models, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        # Lower-case letters need no normalizing, only white space parts them, and new words are in no cache.
        model = json.loads(definition)["model"]
        merges = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in model["merges"]]
        self.plain, self.latin = (Tokenizer(models.BPE(
            vocab=model["vocab"], merges=merges, end_of_word_suffix=model["end_of_word_suffix"], cache_capacity=0)) for _ in range(2))
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.latin.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.known: dict[bytes, bytes] = {}
        self.marks: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that end a word
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        out, first = [], 0
        for last in [*split_points(np.cumsum([len(text) for text in texts]) // LOOKUP_BYTES)[1:]]:
            out += self._look_up(texts[first:last])
            first = last
        return out

    def _look_up(self, texts: list[bytes]) -> list[bytes]:
        """Every distinct word of the texts is looked up once; a 64-bit hash tells words apart."""
        lower = [text.lower() for text in texts]
        whole = {i for i, text in enumerate(lower) if any(token in text for token in self.special)}
        lower = [b"" if i in whole else text for i, text in enumerate(lower)]
        rows = np.arange(len(texts))
        block = Block(rows, rows, np.frombuffer(b"".join(lower), np.uint8), np.concatenate([[0], np.cumsum([len(text) for text in lower])]))
        if not len(block.data):
            return [self._encode(text.decode()) if i in whole else b"" for i, text in enumerate(texts)]
        starts, ends, counts = words(block)
        _, first, each = np.unique(word_hashes(block.data, starts, ends), return_index=True, return_inverse=True)
        raw = block.data.tobytes()
        distinct = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        found = list(map(self.known.get, distinct))
        new = [i for i, own in enumerate(found) if own is None]
        for i in range(0, len(new), 1 << 14):
            self._learn([distinct[k] for k in new[i:i + (1 << 14)]])
        for i in new:
            found[i] = self.known[distinct[i]]
        sizes = np.array([len(own) // 4 for own in found], np.int64)
        ids = gather(np.frombuffer(b"".join(found), np.uint32), (np.cumsum(sizes) - sizes)[each], sizes[each]).tobytes()
        cuts = (4 * np.concatenate([[0], np.cumsum(sizes[each])])[np.concatenate([[0], np.cumsum(counts)])]).tolist()
        return [self._encode(text.decode()) if i in whole else ids[cuts[i]:cuts[i + 1]] for i, text in enumerate(texts)]

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _line(self, tokenizer, words: list[bytes]) -> None:
        """Words of letters go in one line: each has one end token.  Where that fails, one by one."""
        line = tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)[0].ids
        ends = np.flatnonzero(self.ends[line]) + 1 if line else np.zeros(0, np.int64)
        if len(ends) == len(words):
            ids, ends = array("I", line).tobytes(), (4 * ends).tolist()
            self.known.update((word, ids[a:b]) for word, a, b in zip(words, [0, *ends], ends))
        else:
            self.known.update((word, self._encode(word.decode())) for word in words)

    def _learn(self, words: list[bytes]) -> None:
        """Keep the ids of new words.  Marks after letters are tokens of their own, so both are looked up apart."""
        plain, letters, marked = {word for word in words if word.isalpha()}, set(), []
        latin = set()
        for word in words:
            if word in plain:
                continue
            stem = word.rstrip(MARKS)
            if stem not in self.known:
                if stem.isalpha():
                    plain.add(stem)
                elif (text := stem.decode()).isalpha():
                    (latin if LATIN.fullmatch(text) else letters).add(stem)
                else:
                    self.known[word] = self._encode(word.decode())
                    continue
            if len(stem) < len(word):
                marked.append((word, stem))
        self._line(self.plain, list(plain))
        self._line(self.latin, list(latin))
        self._line(self.tokenizer, list(letters))
        for word, stem in marked:
            mark = word[len(stem):]
            if mark not in self.marks:
                self.marks[mark] = self._encode(mark.decode())
            self.known[word] = self.known[stem] + self.marks[mark]


@dataclass
class Packer:
    """Places examples into sequences; pieces come out as soon as a sequence is full."""

    limits: Limits
    sequence: int
    size: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    prompt: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    at: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    example: list = field(default_factory=list)

    def add(self, examples: list, sizes: np.ndarray, prompts: np.ndarray) -> None:
        """Examples to place; the first ``prompts`` tokens of each bear no loss."""
        self.example = self.example + examples
        self.size = np.concatenate([self.size, sizes])
        self.prompt = np.concatenate([self.prompt, np.minimum(prompts, sizes)])
        self.at = np.concatenate([self.at, np.zeros(len(sizes), np.int64)])

    def _take(self, i: int, length: int, offset: int) -> tuple:
        piece = (self.example[i], int(self.at[i]), length, self.sequence, offset)
        self.at[i] += length
        self.size[i] -= length
        self.prompt[i] = max(0, self.prompt[i] - length)
        return piece

    def _sequence(self, tokens: int) -> Iterator[tuple]:
        """One sequence of at most ``tokens`` tokens."""
        room = np.array([tokens, self.limits.segments, self.limits.loss_tokens], float)
        whole = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        offset = 0
        while room.min() >= 1 and self.size.any():
            loss = self.size - self.prompt
            fits = (self.size > 0) & (self.size <= room[0]) & (loss <= room[2])
            if fits.any():
                share = room / whole
                match = self.size * (share[0] / whole[0]) + loss * (share[2] / whole[2]) + share[1] / whole[1]
                i = int(np.argmax(np.where(fits, match, -1)))
                length = int(self.size[i])
            else:
                i = int(np.argmax(self.size))
                length = int(min(self.size[i], room[0], self.prompt[i] + room[2]))
            bears = max(0, length - int(self.prompt[i]))
            yield self._take(i, length, offset)
            offset += length
            room -= (length, 1, bears)
        self.sequence += 1

    def full(self) -> Iterator[tuple]:
        """Pieces of sequences for which there are tokens enough."""
        left = int(self.size.sum())
        while left >= self.limits.tokens:
            for piece in self._sequence(self.limits.tokens):
                left -= piece[2]
                yield piece
        keep = np.flatnonzero(self.size)
        self.size, self.prompt, self.at = self.size[keep], self.prompt[keep], self.at[keep]
        self.example = [self.example[i] for i in keep]

    def rest(self) -> Iterator[tuple]:
        """Everything left, in sequences of the largest power of two that it fills."""
        while left := int(self.size.sum()):
            yield from self._sequence(min(1 << (left.bit_length() - 1), self.limits.tokens))


_TOKENIZERS: dict[int, WordTokenizer] = {}


def _pack(definition, end_id: int, limits: Limits):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = definition.value
        if hash(text) not in _TOKENIZERS:
            _TOKENIZERS[hash(text)] = WordTokenizer(text)
        tokenizer, end = _TOKENIZERS[hash(text)], np.array([end_id], "<u4").tobytes()
        packer = Packer(limits, TaskContext.get().partitionId() << 40)

        def rows(pieces: Iterator[tuple]) -> pa.RecordBatch:
            found = list(pieces)
            ids = [example[1][4 * start:4 * (start + length)] for example, start, length, _, _ in found]
            columns = [[example[0] for example, *_ in found], [p[1] for p in found], [p[2] for p in found], ids,
                       [len(example[1]) // 4 for example, *_ in found], [p[3] for p in found], [p[4] for p in found]]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                   ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for first in range(0, batch.num_rows, POOL):
                some = batch.slice(first, POOL)
                ids = [own + end for own in tokenizer(some.column("body").to_pylist())]
                sizes = np.array([len(own) // 4 for own in ids], np.int64)
                packer.add(list(zip(some.column("id").to_pylist(), ids)), sizes, some.column("prompt").to_numpy(zero_copy_only=False))
                yield rows(packer.full())
        yield rows(packer.rest())
    return run


def pack_documents(documents: DataFrame, tokenizer_file: str | None = None, end_id: int = 2, limits: Limits = Limits()) -> DataFrame:
    """The pieces of every document in its sequences, with their token ids.

    Returns ``doc_id, start`` (the document's ids before the piece), ``length,
    ids`` (little-endian unsigned 32-bit integers), ``doc_tokens, sequence_id,
    offset`` (place in the sequence, without gaps from 0).  Each id lies in
    exactly one piece.  ``end_id`` follows each document's own ids.  A sequence
    that is not a power of two long is padded to ``limits.tokens``.

    An optional column ``prompt_tokens`` tells how many first tokens of a row
    bear no loss (null: none).  A null or empty text is the end id alone.
    Repeated rows are packed one by one.  Other columns do not matter.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names; the driver reads it.  The
    vocabulary must be lower-case and drop white space (see :class:`WordTokenizer`).
    """
    if limits.tokens & (limits.tokens - 1):
        raise ValueError("limits.tokens must be a power of two")
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())
    prompt = F.coalesce("prompt_tokens", F.lit(0)) if "prompt_tokens" in documents.columns else F.lit(0)
    rows = documents.select(F.coalesce("doc_id", F.lit(NULL_ID)).cast("long").alias("id"),
                            F.coalesce("text", F.lit("")).cast("binary").alias("body"), prompt.cast("long").alias("prompt"))
    return rows.mapInArrow(_pack(definition, end_id, limits), PIECES).withColumn("doc_id", F.nullif("doc_id", F.lit(NULL_ID)))
