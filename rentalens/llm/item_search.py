"""Ranked lexical search turned around: few items ask, every document of the corpus answers.

An index over a corpus pays off for many later searches. For a given set of items it is cheaper
to index the items instead: which items hold a term. That index is small and goes to every task.
Each task streams its documents through it, adds up their scores for all items they share a term
with, and keeps the best documents of each item in a bounded heap. The heaps of all tasks are
merged at the end, so no text and no score of a lesser document is ever shuffled.

Scores follow BM25 in whole numbers, so they do not depend on the order of additions.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalens.llm.tables import read_table
from rentalens.operators.topk import top_k_per_group

TOP = 10
#: Item terms that one pass over the documents looks for; more items take further passes.
TERMS_PER_PASS = 500_000

#: Every byte that ends a term becomes a space, and A-Z become lower case.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
                for b in range(256))
NO_ID = 1 << 63  # behind every id


def terms_of(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII, A-Z in lower case."""
    return text.encode().translate(LETTERS).split(b" ")


class ItemIndex(NamedTuple):
    """An inverted index: the items of term ``t`` are ``items[first[t]:first[t + 1]]``."""

    terms: dict[bytes, int]
    first: np.ndarray
    items: np.ndarray
    names: list[int | None]


def index_items(items: list[tuple[int | None, str | None]]) -> ItemIndex:
    """Index ``(item_id, text)`` rows; rows that share an id are one item with all their terms."""
    by_id: dict[int | None, set[bytes]] = defaultdict(set)
    for name, text in items:
        by_id[name].update(terms_of(text or ""))
    holders: dict[bytes, list[int]] = defaultdict(list)
    for k, terms in enumerate(by_id.values()):
        for term in terms - {b""}:
            holders[term].append(k)
    return ItemIndex(
        {term: t for t, term in enumerate(holders)},
        np.cumsum([0, *map(len, holders.values())]),
        np.array([k for found in holders.values() for k in found], dtype=np.int64), list(by_id))


def _counted_texts(batches: Iterator[pa.RecordBatch], terms: dict[bytes, int]
                   ) -> Iterator[tuple[int | None, int, np.ndarray, np.ndarray]]:
    """Each document's id, number of terms, and the indexed terms in it with their counts."""
    for batch in batches:
        for doc_id, text in zip(*batch.columns):
            if text.is_valid:
                counts = Counter(terms_of(text.as_py()))
                counts.pop(b"", None)
                if counts:
                    met = [(terms[t], counts[t]) for t in counts.keys() & terms.keys()]
                    at, tf = np.array(met, dtype=np.int64).reshape(-1, 2).T
                    yield doc_id.as_py(), counts.total(), at, tf


class CorpusCounts(NamedTuple):
    """Documents with a term, terms in all documents, and the documents of each indexed term."""

    documents: int
    terms: int
    holding: np.ndarray


def corpus_counts(docs: DataFrame, index: ItemIndex) -> CorpusCounts:
    """Count over every document in ``docs`` (``doc_id, text``)."""
    terms = docs.sparkSession.sparkContext.broadcast(index.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(terms.value) + 2, dtype=np.int64)
        for _, n, at, _ in _counted_texts(batches, terms.value):
            sums[at] += 1
            sums[-2:] += 1, n
        seen = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(sums[seen])], ["cell", "n"])

    total = np.zeros(len(index.terms) + 2, dtype=np.int64)
    sums = docs.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    for cell, n in sums.collect():  # one row for each indexed term
        total[cell] = n
    return CorpusCounts(int(total[-2]), int(total[-1]), total[:-2])


def term_weights(counts: CorpusCounts) -> np.ndarray:
    """How much each indexed term tells: the fewer documents hold it, the more."""
    return np.array([math.floor(1000 * math.log((2 * counts.documents + 2) / (2 * n + 1)))
                     for n in counts.holding.tolist()], dtype=np.int64)


def _best_documents(batches: Iterator[pa.RecordBatch], index: ItemIndex, counts: CorpusCounts,
                    weights: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of a partition for each item."""
    heaps: list[list[tuple[int, int]]] = [[] for _ in index.names]
    least = np.ones(len(heaps), dtype=np.int64)  # the score that a document needs for the heap
    for doc_id, n, at, tf in _counted_texts(batches, index.terms):
        length = 10 + 90 * n * counts.documents // counts.terms
        points = weights[at] * (1_000_000_000 * tf // (1000 * tf + 8 * length))
        first, sizes = index.first[at], index.first[at + 1] - index.first[at]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        scores = np.zeros(len(heaps), dtype=np.int64)
        np.add.at(scores, index.items[np.repeat(first, sizes) + within], np.repeat(points, sizes))
        order = -(NO_ID if doc_id is None else doc_id)
        for item in np.flatnonzero(scores >= least).tolist():
            heap, entry = heaps[item], (int(scores[item]), order)
            if len(heap) < k:
                heapq.heappush(heap, entry)
            else:
                heapq.heappushpop(heap, entry)
            if len(heap) == k:
                least[item] = max(heap[0][0], 1)
    rows = [(name, None if order == -NO_ID else -order, score)
            for name, heap in zip(index.names, heaps) for score, order in heap]
    columns = zip(*rows) if rows else ([], [], [])
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                     ["item_id", "doc_id", "score"])


def ranked_documents(items: DataFrame, docs: DataFrame, k: int = TOP,
                     terms_per_pass: int = TERMS_PER_PASS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for every item.

    ``items`` needs ``item_id`` and ``text``, ``docs`` needs ``doc_id`` and ``text``; other
    columns are ignored. Only documents that share a term with the item are ranked, so an item
    may have fewer than ``k``, and one without terms has none. Equal scores go by ascending
    ``doc_id``, a missing one last. A null text has no terms and counts nowhere. Repeated
    document rows are ranked one by one; item rows with the same id, null included, are one item.
    """
    spark = docs.sparkSession
    asked = items.select(F.col("item_id").cast("long"), "text")
    # A term takes two characters or more, its separator included.
    size = asked.agg(F.sum(F.length("text") + 1).alias("n")).first()["n"] or 0
    passes = -(-size // (2 * terms_per_pass)) or 1
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = []
    for p in range(passes):
        of_pass = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == p)
        index = index_items([tuple(row) for row in of_pass.collect()])  # bounded by the pass
        counts = corpus_counts(texts, index)
        sent = spark.sparkContext.broadcast((index, counts, term_weights(counts)))
        found.append(texts.mapInArrow(lambda batches, sent=sent: _best_documents(
            batches, *sent.value, k), "item_id long, doc_id long, score long"))
    best = top_k_per_group(reduce(DataFrame.unionByName, found), ["item_id"],
                           [F.desc("score"), F.asc_nulls_last("doc_id")], k, "rank")
    return best.select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_documents(read_table(spark, sf_dir, "benchmark"),
                            read_table(spark, sf_dir, "documents"))
