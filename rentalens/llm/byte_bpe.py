"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pre-tokens, and each pre-token is merged on a contiguous rank
array: the part boundaries of the word, and beside each boundary the merge rank of
the two parts that meet there. The smallest rank is found by scanning, its boundary
is deleted, and the ranks of the two neighbours are refreshed. Scanning beats any
cleverer structure on short words. Pre-tokens over :data:`LONG_WORD` bytes go
through a heap of the same ranks, which gives the same parts without a scan per merge.

Work is per row, so a job never shuffles texts. Words repeat, so every Python worker
keeps the ids of up to :data:`CACHE_WORDS` words.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalens.llm.tables import read_table

LONG_WORD = 256
CACHE_WORDS = 800_000
NO_MERGE = 1 << 60

# The split pattern of byte-level BPE vocabularies, and Unicode white space as it uses it.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Pre-tokens never cross these chunks, which the faster standard module can find.
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, and its byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def merge_short(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Merge on the contiguous rank array; equal ranks merge from the left."""
    starts = list(range(len(word) + 1))
    rank_of = ranks.get
    meets = [rank_of(word[k:k + 2], NO_MERGE) for k in range(len(word) - 1)]
    while meets:
        low = min(meets)
        if low == NO_MERGE:
            break
        k = meets.index(low)
        del starts[k + 1], meets[k]
        if k < len(meets):
            meets[k] = rank_of(word[starts[k]:starts[k + 2]], NO_MERGE)
        if k:
            meets[k - 1] = rank_of(word[starts[k - 1]:starts[k + 1]], NO_MERGE)
    return [word[a:b] for a, b in zip(starts, starts[1:])]


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The same parts as :func:`merge_short`, from a heap of ranks and linked boundaries."""
    n = len(word)
    after, before = list(range(1, n + 2)), list(range(-1, n))
    heap = [(r, k, k + 2) for k in range(n - 1) if (r := ranks.get(word[k:k + 2])) is not None]
    heapq.heapify(heap)
    gone = bytearray(n + 1)

    def meet(a: int) -> None:
        mid = after[a]
        if mid < n and (r := ranks.get(word[a:after[mid]])) is not None:
            heapq.heappush(heap, (r, a, after[mid]))

    while heap:
        _, a, end = heapq.heappop(heap)
        if gone[a] or after[a] >= n or after[after[a]] != end:
            continue
        gone[after[a]] = 1
        after[a], before[end] = end, a
        if end < n:
            meet(a)
        if a:
            meet(before[a])
    parts, a = [], 0
    while a < n:
        parts.append(word[a:after[a]])
        a = after[a]
    return parts


class ByteBpe(dict):
    """Pre-tokens or chunks of text mapped to their ids (little-endian unsigned 32-bit)."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        plain = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items()
                 if t not in self.special}
        self.ids = {t: i.to_bytes(4, "little") for t, i in plain.items()}
        self.ranks = {bytes(letters[c] for pair in m for c in pair): r for r, m in enumerate(
            x.split(" ") if isinstance(x, str) else x for x in spec["model"]["merges"])}
        self.bytes_of = {i: t for t, i in plain.items()} | {
            i: t.encode() for t, i in self.special.items()}
        self.special_split = re.compile(f"({'|'.join(map(re.escape, self.special))})")

    def __missing__(self, chunk: str) -> bytes:
        # Most chunks are a word, perhaps with a mark behind it, and need no pattern.
        if chunk.removeprefix(" ").isalpha():
            pre_tokens = [chunk]
        elif chunk[-1] in ",." and chunk[:-1].removeprefix(" ").isalpha():
            pre_tokens = [chunk[:-1], chunk[-1]]
        else:
            pre_tokens = PRE_TOKEN.findall(chunk)
        if len(pre_tokens) > 1:
            ids = b"".join([self[p] for p in pre_tokens])
        else:
            word = chunk.encode()
            if word in self.ids:
                ids = self.ids[word]
            else:
                merge = merge_short if len(word) <= LONG_WORD else merge_long
                ids = b"".join([self.ids[p] for p in merge(word, self.ranks)])
        if len(chunk) <= LONG_WORD:
            if len(self) >= CACHE_WORDS:
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return b"".join([self.special[p].to_bytes(4, "little") if p in self.special
                             else self.encode(p) for p in self.special_split.split(text)])
        return b"".join(map(self.__getitem__, CHUNK.findall(text)))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes_of.__getitem__, memoryview(ids).cast("I").tolist())
                        ).decode(errors="replace")


@cache
def vocabulary(path: str) -> ByteBpe:
    """The vocabulary in ``path``, read once by each Python worker."""
    return ByteBpe(path)


def encode(text: Column, path: str) -> Column:
    """Ids of ``text`` as bytes, four per id (little-endian unsigned); null counts as empty."""
    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        bpe = vocabulary(path)
        return pa.array([bpe.encode(t.as_py()) for t in texts], pa.binary())
    return ids(F.coalesce(text, F.lit("")))


def decode(ids: Column, path: str) -> Column:
    """The text of ids made by :func:`encode`, special tokens included; null stays null."""
    @F.arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        bpe = vocabulary(path)
        return pa.array([None if (x := r.as_py()) is None else bpe.decode(x) for r in rows],
                        pa.string())
    return text(ids)


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
                      ) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document.

    ``decoded_sha256`` equals the digest of the text itself when the round trip is exact.
    Null texts count as empty, repeated rows are kept, other columns are ignored.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = read_table(spark, sf_dir, "documents").select(
        "doc_id", encode(F.col("text"), path).alias("ids"))
    return ids.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), path).cast("binary"), 256).alias("decoded_sha256"))
