"""Packing tokenised documents into fixed-size training sequences.

The sum-of-squares rule places each document into an open window so that the number of
windows at each fill level stays even: it picks the level that makes the sum of the
squared level counts smallest. Levels then rarely pile up, and most windows close
exactly full. The counts live in one array with a cell per level.

Each task packs the documents of its own partition, so no text is shuffled. Documents
longer than a window fill whole windows first, and only their rest is placed. Windows
still open at the end are emptied into each other, cutting documents as needed, and the
last remainder is cut at powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rentalens.llm.byte_bpe import byte_letters
from rentalens.llm.tables import read_table

WINDOW = 4096
END_OF_DOCUMENT = 2
#: Open windows a task holds before it empties them into each other (16 KB each).
OPEN_WINDOWS = 1024
#: Words whose ids a Python worker keeps, about.
CACHE_WORDS = 100_000
MARK = "<|endoftext|>"

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                    ("offset", pa.int64())])


class WordIds:
    """Ids of texts under a vocabulary whose tokens never cross white space.

    Most words are letters, perhaps with a comma or full stop, which the vocabulary reads
    as a token run of its own. Those skip the tokenizer's normalising and splitting. The
    other unknown words of a text go to the whole tokenizer in one call, with a special
    token between them that shows where each word's ids end.

    Known words are kept in two halves. When the newer half is full it becomes the older one,
    and words move back from there as they occur, so frequent words are never forgotten.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.mark = self.tokenizer.token_to_id(MARK)
        self.stop = {c: self._ids(c.decode()).tobytes() for c in (b",", b".")} | {b"": b""}
        self.letter_of = str.maketrans(dict(zip(
            map(chr, range(256)), sorted(byte_letters(), key=byte_letters().get))))
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _letter_word(self, word: bytes) -> bytes:
        """Ids of a word of small letters."""
        ids = self.known.get(word) or self.older.get(word)
        if ids is None:
            text = word.decode() if word.isascii() else word.decode("latin-1").translate(
                self.letter_of)
            ids = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(text)])
        self.known[word] = ids
        return ids

    def learn(self, words: set[bytes]) -> None:
        if len(self.known) > CACHE_WORDS // 2:
            self.known, self.older = {}, self.known
        rest = []
        for w in [w for w in words if w not in self.known]:
            if (ids := self.older.get(w)) is not None:
                self.known[w] = ids
                continue
            stop = w[-1:] if w.endswith((b",", b".")) else b""
            core = w.removesuffix(stop)
            if not (core.isalpha() and core.islower()):  # more than plain small letters
                word = core.decode()
                low = word.lower()
                if not low.isalpha() or "\u03a3" in word or not is_normalized("NFC", word):
                    rest.append(w)  # capital sigma has two small forms
                    continue
                core = low.encode()
            ids = self._letter_word(core)
            if core != w:
                self.known[w] = ids + self.stop[stop]
        for w in [w for w in rest if b"<|" in w]:
            rest.remove(w)
            self.known[w] = self._ids(w.decode()).tobytes()
        if rest:
            ids = self._ids(MARK.join([w.decode() for w in rest]))
            ends = np.flatnonzero(ids == self.mark)
            for w, a, b in zip(rest, chain([0], ends + 1), chain(ends, [len(ids)])):
                self.known[w] = ids[a:b].tobytes()

    def encode(self, text: str) -> bytes:
        # The vocabulary has small letters only. Capitals go first where that changes nothing else,
        # so that a word is learned once.
        if "<|" not in text and "\u03a3" not in text:
            low = text.lower()
            if text.isascii() or is_normalized("NFC", text) and is_normalized("NFC", low):
                text = low
        words = text.encode().split()
        distinct = set(words)
        if not distinct <= self.known.keys():
            self.learn(distinct)
        return b"".join(map(self.known.__getitem__, words))


@cache
def word_ids(path: str) -> WordIds:
    """The vocabulary in ``path``, read once by each Python worker."""
    return WordIds(path)


class Packer:
    """Sum-of-squares packing of one partition's documents.

    A piece is ``(doc_id, start, ids, doc_tokens)``; :attr:`done` collects sequences,
    each a list of pieces.
    """

    def __init__(self, size: int):
        self.size = size
        self.count = np.zeros(size, dtype=np.int64)
        self.windows: dict[int, list[list[tuple]]] = defaultdict(list)
        self.n_open = 0
        self.done: list[list[tuple]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total = len(ids) // 4
        whole = total - total % self.size
        for start in range(0, whole, self.size):
            self.done.append([(doc_id, start, ids[4 * start:4 * (start + self.size)], total)])
        if whole < total:
            self._place([(doc_id, whole, ids[4 * whole:], total)], total - whole)
        if self.n_open > OPEN_WINDOWS:
            self._refill()

    def _best_level(self, n: int) -> int:
        """The fill level that keeps the sum of squared counts smallest after adding ``n``."""
        here = self.count[:self.size - n + 1]
        there = np.zeros_like(here)  # full windows are no longer counted
        there[:-1] = 2 * self.count[n:] + 1
        change = np.where(here > 0, there - 2 * here + 1, np.iinfo(np.int64).max)
        change[0] = there[0]  # a new window leaves no level behind
        return int(change.argmin())

    def _place(self, pieces: list[tuple], n: int) -> None:
        level = self._best_level(n)
        window = []
        if level:
            window = self.windows[level].pop()
            self.count[level] -= 1
            self.n_open -= 1
        self._keep(window + pieces, level + n)

    def _keep(self, window: list[tuple], level: int) -> None:
        if level == self.size:
            self.done.append(window)
        else:
            self.windows[level].append(window)
            self.count[level] += 1
            self.n_open += 1

    def _refill(self) -> None:
        """Empty the open windows into each other; at most one stays open."""
        rest = [p for level in sorted(self.windows, reverse=True)
                for window in self.windows[level] for p in window]
        self.windows.clear()
        self.count[:] = 0
        self.n_open = 0
        window, level = self._fill(rest, self.size)
        if level:
            self._keep(window, level)

    def _fill(self, pieces: list[tuple], size: int) -> tuple[list[tuple], int]:
        """Cut ``pieces`` into sequences of ``size``; the unfilled rest and its length."""
        window, level = [], 0
        for doc_id, start, ids, total in pieces:
            while ids:
                part, ids = ids[:4 * (size - level)], ids[4 * (size - level):]
                window.append((doc_id, start, part, total))
                start += len(part) // 4
                level += len(part) // 4
                if level == size:
                    self.done.append(window)
                    window, level = [], 0
        return window, level

    def close(self) -> None:
        """End every open window, the last remainder in sequences of a power of two."""
        self._refill()
        rest = [p for windows in self.windows.values() for window in windows for p in window]
        left = sum(len(p[2]) // 4 for p in rest)
        while left:
            size = 1 << (left.bit_length() - 1)
            before = len(self.done)
            cut, _ = self._fill(rest, size)
            # Only the first sequence of this size stands; what follows is cut smaller.
            extra = self.done[before + 1:]
            del self.done[before + 1:]
            rest = [p for window in extra for p in window] + cut
            left -= size


def packed(docs: DataFrame, tokenizer: str, size: int = WINDOW,
           end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Pieces of every document and their place in a sequence of at most ``size`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null texts count as
    empty, and every document ends with ``end_id``, so an empty one has one piece. Repeated
    rows are packed once each. ``ids`` holds the piece's ids as little-endian unsigned
    32-bit integers.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = word_ids(tokenizer), Packer(size)
        end = end_id.to_bytes(4, "little")
        next_id = TaskContext.get().partitionId() << 40

        def finished() -> pa.RecordBatch:
            nonlocal next_id
            columns: list[list] = [[] for _ in PIECES]
            for window in packer.done:
                offset = 0
                for doc_id, start, ids, total in window:
                    for column, x in zip(columns, (doc_id, start, ids, total, next_id, offset)):
                        column.append(x)
                    offset += len(ids) // 4
                next_id += 1
            packer.done.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)

        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                packer.add(doc_id.as_py(), words.encode(text.as_py() or "") + end)
                if len(packer.done) >= 1000:
                    yield finished()
        packer.close()
        yield finished()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, "
              "offset long")


def word_vocabulary(tokenizer_dir: str | None = None) -> str:
    """Path of the vocabulary in ``tokenizer_dir``, by default the folder in ``TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of :func:`packed` with a checksum in place of their ids."""
    return packed(docs, word_vocabulary(tokenizer_dir)).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 4096 tokens."""
    return packed_pieces(read_table(spark, sf_dir, "documents"))
