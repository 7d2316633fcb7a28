"""Near-duplicate texts by SimHash, found with the generalised pigeonhole principle.

The 64 bits of a fingerprint are divided into partitions, each with its own threshold. Two
fingerprints within ``d`` bits of each other must be within some partition's threshold
there, provided that the ``m`` thresholds add up to ``d - m + 1`` (a threshold of -1 leaves
the partition out). So looking up each fingerprint's neighbourhood in every partition finds
every link, and comparing all 64 bits removes the rest.

Which thresholds are cheapest depends on the data. Correlated bits go into the same
partition, so the partitions are close to independent of each other. From how often the bits
are set over the whole corpus follows how many candidates each threshold would bring, and
dynamic programming picks the thresholds with the least work in total.

Equal fingerprints are one node of the search, so thousands of copies cost a single row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalens.llm.tables import read_table
from rentalens.operators.components import connected_components

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
#: Work for comparing a candidate pair, as a share of that for shuffling a lookup row.
PAIR_COST = 0.02


def simhash(text: str, words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash over word shingles, each weighted by how often it occurs.

    Words are split at ASCII white space, and A-Z count as lower case. A text of fewer words
    than a shingle is one shingle, and a text without words has fingerprint zero.
    """
    split = text.encode().lower().split()
    if not split:
        return 0
    shingles = (map(b" ".join, zip(*[split[k:] for k in range(words)]))
                if len(split) >= words else [b" ".join(split)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(BITS, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(
            0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """:func:`simhash` of a text column; null counts as empty."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), words) for t in texts], pa.int64())
    return fingerprints(F.coalesce(text, F.lit("")))


def _bits(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(fingerprints.view(np.uint8), bitorder="little").reshape(-1, BITS)


def bit_statistics(nodes: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how many have bits ``i`` and ``j`` both set."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy(zero_copy_only=False)).astype(np.float64)
            both += bits.T @ bits
            n += len(bits)
        cells = np.append(both.ravel(), n).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(cells.size)), pa.array(cells)],
                                         names=["cell", "n"])

    cells = np.zeros(BITS * BITS + 1)
    counts = nodes.select("fp").mapInArrow(count, "cell long, n long")
    for row in counts.groupBy("cell").agg(F.sum("n").alias("n")).collect():  # 4097 cells
        cells[row["cell"]] = row["n"]
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def correlated_parts(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Divide the bits into ``parts`` groups of even size whose bits go together.

    Each group starts from the free bit with the strongest ties and takes in the bit most
    correlated with its own, one at a time.
    """
    mean = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    ties = np.abs((both / max(n, 1) - np.outer(mean, mean)) / np.outer(spread, spread))
    np.fill_diagonal(ties, 0)
    free, groups = set(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        left = sorted(free)
        group = [max(left, key=lambda b: ties[b, left].sum())]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(sorted(free), key=lambda b: ties[b, group].sum()))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def _close_share(differ: np.ndarray, most: int) -> np.ndarray:
    """Share of pairs that differ in at most 0, 1, ... ``most`` bits, from each bit's share."""
    share = np.zeros(most + 1)
    share[0] = 1.0
    for p in differ:
        share[1:] = share[1:] * (1 - p) + share[:-1] * p
        share[0] *= 1 - p
    return share.cumsum()


def allocate(n: int, mean: np.ndarray, groups: list[list[int]], distance: int
             ) -> tuple[float, list[int]]:
    """The thresholds with the least estimated work that add up to ``distance - m + 1``."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        pairs = n * n / 2 * _close_share(2 * mean[group] * (1 - mean[group]), distance)
        step: dict[int, tuple[float, list[int]]] = {}
        lookups = 0
        for t in range(-1, distance + 1):
            if t >= 0:
                lookups += comb(len(group), t)
            cost = n * (1 + lookups) + PAIR_COST * pairs[t] if t >= 0 else 0.0
            for total, (before, chosen) in best.items():
                if total + t not in step or before + cost < step[total + t][0]:
                    step[total + t] = (before + cost, [*chosen, t])
        best = step
    return best[distance - len(groups) + 1]


def plan_partitions(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The division into partitions, and their thresholds, with the least estimated work."""
    mean = np.diag(both) / max(n, 1)
    plans = []
    for parts in range(1, distance + 3):
        groups = correlated_parts(n, both, parts)
        cost, thresholds = allocate(max(n, 1), mean, groups, distance)
        plans.append((cost, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def _mask(bits: list[int] | tuple[int, ...]) -> int:
    """The signed 64-bit number with ``bits`` set."""
    return int(np.array([sum(1 << b for b in bits)], dtype=np.uint64).view(np.int64)[0])


def links(nodes: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``src, dst``: every pair of fingerprints in ``nodes`` (distinct ``fp``) within ``distance``.

    A pair that is close in several partitions appears once for each.
    """
    n, both = bit_statistics(nodes)
    parts = plan_partitions(n, both, distance)

    def keys(radius: bool) -> Column:
        return F.array(*[
            F.struct(F.lit(k).alias("part"),
                     F.col("fp").bitwiseAND(F.lit(_mask(group))).bitwiseXOR(F.lit(_mask(flip)))
                     .alias("bits"))
            for k, (group, t) in enumerate(parts)
            for r in range(t + 1 if radius else 1) for flip in combinations(group, r)])

    stored = nodes.select(F.col("fp").alias("src"), F.explode(keys(False)).alias("key"))
    probes = nodes.select(F.col("fp").alias("dst"), F.explode(keys(True)).alias("key"))
    return stored.select("src", "key.*").join(probes.select("dst", "key.*"), ["part", "bits"]).where(
        (F.col("src") < F.col("dst"))
        & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= distance)).select("src", "dst")


def simhash_groups(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
                   ) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs``, and ``text_hash``, the text's XXH64.

    Documents are linked if their fingerprints differ in at most ``distance`` bits, and
    ``component_id`` is the smallest ``doc_id`` that chains of links reach. Null texts count
    as empty, and texts without words are linked with each other. Repeated rows are kept,
    and other columns ignored.
    """
    prints = docs.select("doc_id", fingerprint(F.col("text"), words).alias("fp"),
                         F.xxhash64("text").alias("text_hash")).checkpoint()
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    found = connected_components(links(nodes, distance)).withColumnRenamed("node", "fp")
    labelled = nodes.join(found, "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(labelled.join(smallest, "component").select("fp", "component_id"), "fp")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of every group that :func:`simhash_groups` finds.

    Rows without an id cannot be told apart and are all kept. An id that stands for several texts
    loses only those that have a near copy elsewhere.
    """
    copies = simhash_groups(docs).where("doc_id != component_id").select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct()
    return docs.join(copies, (F.col("doc_id") == F.col("__id"))
                     & (F.xxhash64("text") == F.col("__hash")), "left_anti")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_table(spark, sf_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
