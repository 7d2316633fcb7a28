"""Compressing vectors to short codes with one small codebook for each part of the vector.

A vector is cut into parts, and each part is replaced by the number of the nearest entry in its
position's codebook. The codebooks come from rounds of assigning all parts and averaging those
of each entry, in whole numbers, so the result is the same on any cluster.

Comparing every part with every entry would dominate the cost. So the vectors are stored once in
chunks that hold, for each part position, the parts in the order of a Hilbert curve, cut into
flat blocks of neighbours with the block's bounding box and sum. In each round the distances
from box to entries leave a shortlist of entries that can be nearest to anything in the block. If
only one is left, its sum grows by the block's stored sum; otherwise only the shortlist is
compared with the block's parts. A round shuffles no vectors, just one sum for each entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructType

from rentalens.llm.tables import read_table
from rentalens.operators.skew import join_per_key_salted
from rentalens.session import run_dir

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: A component's whole-number steps per unit, and the largest number of steps that is kept apart.
SCALE = 256
LIMIT = 1 << 24
#: Vectors of a chunk, and neighbours of a block.
CHUNK = 16384
BLOCK = 32


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """The place of each row of whole numbers on a Hilbert curve through their bounding box.

    Of long rows only the first components count, as many as fit a 62-bit key with two bits each.
    """
    points = points[:, :31]
    n = points.shape[1]
    bits = min(62 // n, 10)
    low, span = points.min(0), np.maximum(np.ptp(points, axis=0), 1)
    axes = list(((points - low) * ((1 << bits) - 1) // span).T)
    for q in [1 << b for b in range(bits - 1, 0, -1)]:  # undo the turns of each finer level
        for i in range(n):
            set_here = (axes[i] & q) > 0
            swap = np.where(set_here, 0, (axes[0] ^ axes[i]) & (q - 1))
            axes[0] = axes[0] ^ np.where(set_here, q - 1, swap)
            axes[i] = axes[i] ^ swap if i else axes[0]
    for i in range(1, n):  # Gray code
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(points), dtype=np.int64)
    for q in [1 << b for b in range(bits - 1, 0, -1)]:
        turn ^= np.where((axes[-1] & q) > 0, q - 1, 0)
    key = np.zeros(len(points), dtype=np.int64)
    for b in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ turn) >> b & 1)
    return key


class Blocks(NamedTuple):
    """One part position of a chunk: parts in curve order, and each block's box and sum."""

    order: np.ndarray
    parts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray


def sorted_blocks(parts: np.ndarray) -> Blocks:
    order = np.argsort(hilbert_keys(parts), kind="stable")
    ordered = parts[order]
    starts = np.arange(0, len(parts), BLOCK)
    return Blocks(order, ordered, *[f.reduceat(ordered, starts, axis=0)
                                    for f in (np.minimum, np.maximum, np.add)])


def assign(blocks: Blocks, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part in curve order, and its squared distance or -1.

    Ties go to the lower entry. The distance is -1 where the box alone settled the entry.
    """
    below, above = blocks.low[:, None] - codebook, codebook - blocks.high[:, None]
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
    farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(2)
    # An entry is out if another is nearer to everything in the box.
    listed = nearest <= farthest.min(1, keepdims=True)
    entry = np.repeat(listed.argmax(1), BLOCK)[:len(blocks.parts)]
    distance = np.full(len(entry), -1, dtype=np.int64)
    for b in np.flatnonzero(listed.sum(1) > 1).tolist():
        rows, short = slice(b * BLOCK, (b + 1) * BLOCK), np.flatnonzero(listed[b])
        squared = ((blocks.parts[rows, None] - codebook[short]) ** 2).sum(2)
        best = squared.argmin(1)
        entry[rows] = short[best]
        distance[rows] = squared[np.arange(len(best)), best]
    return entry, distance


def entry_sums(blocks: Blocks, codebook: np.ndarray) -> np.ndarray:
    """For each entry the sum of its parts, and in a last column their number."""
    entry, distance = assign(blocks, codebook)
    sums = np.zeros((len(codebook), codebook.shape[1] + 1), dtype=np.int64)
    whole = distance[::BLOCK] < 0
    np.add.at(sums[:, :-1], entry[::BLOCK][whole], blocks.sums[whole])
    np.add.at(sums[:, :-1], entry[distance >= 0], blocks.parts[distance >= 0])
    sums[:, -1] = np.bincount(entry, minlength=len(codebook))
    return sums


def _whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """One row of ``width`` components for each vector, as whole steps within the limit."""
    steps = np.floor(np.asarray(vectors.flatten(), dtype=np.float64) * SCALE)
    return np.clip(steps, -LIMIT, LIMIT).astype(np.int64).reshape(-1, width)


def _stored_chunks(batches: Iterator[pa.RecordBatch], parts: int, width: int
                   ) -> Iterator[pa.RecordBatch]:
    """Chunks of vectors, sorted into blocks; the last column of a batch holds the vectors."""
    def chunk(rows: pa.Table) -> pa.RecordBatch:
        batch = rows.combine_chunks().to_batches()[0]
        vectors = _whole_numbers(batch.column(batch.num_columns - 1), width)
        positions = [sorted_blocks(p) for p in np.split(vectors, parts, axis=1)]
        others = pa.StructArray.from_arrays(batch.columns[:-1], names=batch.schema.names[:-1])
        flat = [pa.array([b"".join(np.ascontiguousarray(getattr(p, f), "<i4").tobytes()
                                   for p in positions)], pa.binary())
                for f in ("order", "parts", "low", "high")]
        # Sums of a block outgrow 32 bits only beyond the limit of a component.
        flat.append(pa.array([b"".join(p.sums.astype("<i8").tobytes() for p in positions)],
                             pa.binary()))
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays([0, len(others)], others), *flat],
            ["rows", *Blocks._fields])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK):
            held.append(batch.slice(start, CHUNK))
            if sum(b.num_rows for b in held) >= CHUNK:
                yield chunk(pa.Table.from_batches(held))
                held = []
    if sum(b.num_rows for b in held):
        yield chunk(pa.Table.from_batches(held))


def _read_chunks(batches: Iterator[pa.RecordBatch], parts: int
                 ) -> Iterator[tuple[pa.StructArray | None, list[Blocks]]]:
    """The other columns of each stored chunk, if they were read, and its part positions."""
    for batch in batches:
        for k in range(batch.num_rows):
            fields = {name: batch.column(name)[k].as_buffer() for name in Blocks._fields}
            order = np.frombuffer(fields["order"], "<i4").reshape(parts, -1)
            cut = lambda f, t: np.frombuffer(fields[f], t).astype(np.int64).reshape(
                parts, -(-order.shape[1] // BLOCK) if f != "parts" else order.shape[1], -1)
            columns = [cut("parts", "<i4"), cut("low", "<i4"), cut("high", "<i4"), cut("sums", "<i8")]
            rows = batch.column("rows")[k].values if "rows" in batch.schema.names else None
            yield rows, [Blocks(order[p], *[c[p] for c in columns]) for p in range(parts)]


def _next_codebooks(chunks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Replace every entry by the average of the parts nearest to it; unused entries stay."""
    parts, _, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*codebooks.shape[:2], width + 1), dtype=np.int64)
        for _, positions in _read_chunks(batches, parts):
            total += [entry_sums(p, c) for p, c in zip(positions, codebooks)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "n"])

    total = np.zeros(codebooks.shape[0] * codebooks.shape[1] * (width + 1), dtype=np.int64)
    found = chunks.select(*Blocks._fields).mapInArrow(sums, "cell long, n long")
    for cell, n in found.groupBy("cell").agg(F.sum("n").alias("n")).collect():  # as many as cells
        total[cell] = n
    total = total.reshape(*codebooks.shape[:2], width + 1)
    return np.where(total[..., -1:] > 0, total[..., :-1] // np.maximum(total[..., -1:], 1), codebooks)


class Coded(NamedTuple):
    """The coded rows, and the codebooks by part, entry and component."""

    rows: DataFrame
    codebooks: np.ndarray


def coded(vectors: DataFrame, column: str = "embedding", key: str = "vec_id", parts: int = PARTS,
          entries: int = ENTRIES, rounds: int = ROUNDS) -> Coded:
    """Codes for the vectors in ``column``: ``code``, and ``error``, the squared distance.

    The result keeps the other columns of ``vectors``, except any named like a new one, and
    leaves out rows whose vector is null or has a null or non-finite component. So it does with a
    vector whose length differs from that of the first by ``key``. That length must be a multiple of
    ``parts``. Codebooks start from the vectors with the smallest ``entries`` keys, fewer if there
    are not so many. Repeated rows are kept. Components beyond 65536 count as that. An empty table
    gives no rows.
    """
    spark = vectors.sparkSession
    others = [c for c in vectors.columns if c not in (column, "code", "error")]
    kept = vectors.select(*others, F.col(column).cast("array<double>").alias("__vector")).where(
        F.forall("__vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & (F.size("__vector") > 0))
    first = kept.select("__vector").orderBy(kept[key], "__vector").limit(entries).collect()
    width = len(first[0][0]) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    codebooks = np.stack(np.split(_whole_numbers(pa.array(
        [v for v, in first if len(v) == width], pa.list_(pa.float64())), width), parts, axis=1))

    folder = run_dir(spark, "vector-codes")
    row = StructType(kept.schema.fields[:-1])
    chunk = StructType().add("rows", ArrayType(row))
    for field in Blocks._fields:
        chunk.add(field, BinaryType())
    (kept.where(F.size("__vector") == width)
     .mapInArrow(lambda batches: _stored_chunks(batches, parts, width), chunk)
     .write.parquet(folder))
    chunks = spark.read.parquet(folder)
    for _ in range(rounds if first else 0):
        codebooks = _next_codebooks(chunks, codebooks)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, positions in _read_chunks(batches, parts):
            code = np.empty((len(rows), parts), dtype=np.uint8)
            error = np.zeros(len(rows), dtype=np.int64)
            for p, (blocks, codebook) in enumerate(zip(positions, codebooks)):
                entry, _ = assign(blocks, codebook)
                code[blocks.order, p] = entry
                error[blocks.order] += ((blocks.parts - codebook[entry]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays(
                [*rows.flatten(), pa.array([c.tobytes().hex() for c in code]), pa.array(error)],
                [*others, "code", "error"])

    result = StructType(row.fields).add("code", StringType()).add("error", LongType())
    return Coded(chunks.mapInArrow(codes, result), codebooks)


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as comma-separated decimals."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def coded_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The code of every embedding, its error, and the error summed over its label."""
    found = coded(read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding", "label"))
    folder = run_dir(spark, "coded-embeddings")
    found.rows.withColumn("of", F.coalesce(F.col("label").cast("string"), F.lit("none"))
                          ).write.parquet(folder)
    rows = spark.read.parquet(folder)
    by_label = rows.groupBy("of").agg(F.sum("error").alias("label_error"),
                                      F.count(F.lit(1)).alias("rows"))
    return join_per_key_salted(rows, by_label, "of", "rows", "vec_id").select(
        "vec_id", "code", "error", "label_error",
        F.lit(codebooks_digest(found.codebooks)).alias("codebooks_sha256"))
