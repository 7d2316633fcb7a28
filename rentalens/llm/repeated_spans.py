"""Removing long passages that occur more than once, anywhere in the corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts somewhere else.
This is what a suffix array shows between neighbours, but the suffixes of a large corpus
outweigh it many times. So only some are sorted:

1. Every window of ``length`` bytes names one suffix inside it by content alone (the smallest
   hash near its start), so equal windows name equal suffixes. One suffix stands for the
   windows around it, about an eighth of ``length``, and carries two tokens: its leading bytes,
   which all of those windows contain, and the whole span they cover.
2. Sampled splitters range-partition the suffixes by their tokens, and each bucket is sorted
   by multikey quicksort. Neighbours with equal spans settle all their windows at once. A
   suffix whose leading bytes are unique has no repeated window.
3. What is left lies at the edges of repeated passages, or at the ends of a bucket, where the
   neighbour is in another one. There every window is compared by its own hash, across all
   buckets.

Ties are split between buckets, and equal windows are combined before they are shuffled, so a
passage that a third of all documents share does not land in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalens.llm.tables import read_table
from rentalens.session import run_dir

LENGTH = 400
#: Window starts looked at in one go, which bounds the memory a long text takes.
SEGMENT = 1 << 22

_TOP = np.uint64(np.iinfo(np.uint64).max)
_POSITION = np.uint64((1 << 31) - 1)


def _hash(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data)


def _choice(length: int) -> int:
    """Window starts among which the named suffix is chosen."""
    return max(length // 4, 1)


def named_suffixes(data: bytes, length: int, choice: int
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes that windows of ``data`` name, and the first and last start of those windows."""
    starts = len(data) - length + 1
    grams = np.empty(len(data), dtype=np.uint64)  # the eight bytes at every position
    padded = data + bytes(16)
    for phase in range(min(8, len(data))):
        count = -(-(len(data) - phase) // 8)
        grams[phase::8] = np.frombuffer(padded, "<u8", count, phase)
    mixed = grams * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    ranked = (mixed & ~_POSITION) | np.arange(len(data), dtype=np.uint64)
    # Sliding minimum: of a block's end and the next block's beginning.
    used = starts + choice - 1
    blocks = np.full(-(-used // choice) * choice, _TOP)
    blocks[:used] = ranked[:used]
    blocks = blocks.reshape(-1, choice)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    least = np.minimum(to_end[:starts], from_start[choice - 1:choice - 1 + starts])
    suffix = (least & _POSITION).astype(np.int64)
    first = np.flatnonzero(np.append(True, suffix[1:] != suffix[:-1]))
    return suffix[first], first, np.append(first[1:], starts) - 1


def _suffixes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Token pairs of the named suffixes of each text, and the windows they stand for."""
    choice = _choice(length)
    for batch in batches:
        for key, text in zip(*batch.columns):
            data = text.as_py().encode()
            for at in range(0, len(data) - length + 1, SEGMENT):
                part = data[at:at + SEGMENT + length - 1]
                suffix, first, last = named_suffixes(part, length, choice)
                lead = [_hash(part[s:s + length - choice]) for s in suffix.tolist()]
                span = [_hash(part[a:b + length]) for a, b in zip(first.tolist(), last.tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.array(lead, np.uint64).view(np.int64)),
                    pa.array(np.array(span, np.uint64).view(np.int64)),
                    pa.array(np.full(len(first), key.as_py())), pa.array(first + at),
                    pa.array((last - first + 1).astype(np.int32))],
                    names=["lead", "span", "key", "start", "windows"])


def _columns(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """All rows of a partition as one array per column; no arrays if there are none."""
    table = list(batches)
    return [c.to_numpy() for c in pa.Table.from_batches(table).columns] if table else []


def multikey_order(tokens: list[np.ndarray]) -> np.ndarray:
    """Multikey quicksort: sort by the first token, then only ties by the next, and so on."""
    order = np.argsort(tokens[0], kind="quicksort")
    run = np.cumsum(np.append(False, np.diff(tokens[0][order]) != 0))
    for token in tokens[1:]:
        same = np.diff(run) == 0
        tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
        order[tied] = order[tied][np.lexsort((token[order[tied]], run[tied]))]
        run = np.cumsum(np.append(False, (np.diff(run) != 0) | (np.diff(token[order]) != 0)))
    return order


def _run_lengths(*tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted rows, the number of the run of equal tokens each is in, and its length."""
    run = np.cumsum(np.append(False, np.any([np.diff(t) != 0 for t in tokens], axis=0)))
    return run, np.bincount(run)[run]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort a bucket of suffixes and tell which of them have repeated windows.

    ``repeated`` rows are settled. ``open`` rows need their windows compared one by one. They
    include one of each repeated span that others may match in part.
    """
    if not (columns := _columns(batches)):
        return
    order = multikey_order(columns[:2])
    lead, span, key, start, windows = (c[order] for c in columns)
    run, alike = _run_lengths(lead)
    same, equal = _run_lengths(lead, span)
    at_end = (run == run[0]) | (run == run[-1])
    repeated = equal > 1
    unsettled = ~repeated & ((alike > 1) | at_end)
    partly = at_end | (np.bincount(run, weights=unsettled)[run] > 0)
    one_of_each = np.append(True, np.diff(same) != 0)
    opened = unsettled | (repeated & partly & one_of_each)
    keep = repeated | opened
    yield pa.RecordBatch.from_arrays(
        [pa.array(c[keep]) for c in (key, start, windows, repeated, opened)],
        names=["key", "start", "windows", "repeated", "open"])


def _open_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """A 128-bit hash for each open window; equal ones within a batch are combined.

    Of windows that are equal within the batch, one travels on to meet the rest of the corpus.
    The others are known to be repeated and are dealt out by their document.
    """
    for batch in batches:
        hashes, keys, starts = [], [], []
        for key, text, spans in zip(*batch.columns):
            data = text.as_py().encode()
            for start, windows in zip(*(f.to_pylist() for f in spans.values.flatten())):
                for k in range(start, start + windows):
                    hashes.append(xxhash.xxh3_128_digest(data[k:k + length]))
                starts.append(np.arange(start, start + windows))
                keys.append(np.full(windows, key.as_py()))
        if not hashes:
            continue
        high, low = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2).T
        key, start = np.concatenate(keys), np.concatenate(starts)
        order = multikey_order([high, low])
        high, low, key, start = high[order], low[order], key[order], start[order]
        run, equal = _run_lengths(high, low)
        travels = np.append(True, np.diff(run) != 0)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.where(travels, high, key)), pa.array(high), pa.array(low), pa.array(key),
            pa.array(start), pa.array(equal > 1), pa.array(travels)],
            names=["deal", "high", "low", "key", "start", "repeated", "travels"])


def _repeated_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of a partition that are known to be repeated or meet an equal one."""
    if not (columns := _columns(batches)):
        return
    _, high, low, key, start, repeated, travels = columns
    order = multikey_order([high, low])
    high, low, key, start, repeated, travels = (
        c[order] for c in (high, low, key, start, repeated, travels))
    run, _ = _run_lengths(high, low)
    keep = repeated | (travels & (np.bincount(run, weights=travels)[run] > 1))
    yield pa.RecordBatch.from_arrays(
        [pa.array(key[keep]), pa.array(start[keep]),
         pa.array(np.ones(keep.sum(), dtype=np.int32))], names=["key", "start", "windows"])


def _cut(text: Column, spans: Column, length: int) -> Column:
    """The bytes of ``text`` outside the windows in ``spans``, and the runs that were removed."""
    @F.arrow_udf("struct<kept:binary,starts:array<long>,ends:array<long>>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, span in zip(texts, spans):
            data = text.as_py().encode()
            if not span.is_valid or not len(span):
                rows.append((data, [], []))
                continue
            windows = np.asarray(span.values.field(0)), np.asarray(span.values.field(1))
            edge = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(edge, windows[0], 1)
            np.add.at(edge, windows[0] + windows[1] + length - 1, -1)
            removed = np.cumsum(edge) > 0
            turns = np.flatnonzero(np.diff(removed, prepend=False))
            rows.append((np.frombuffer(data, np.uint8)[~removed[:-1]].tobytes(),
                         turns[::2], turns[1::2]))
        kept, starts, ends = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), pa.array(starts, pa.list_(pa.int64())),
             pa.array(ends, pa.list_(pa.int64()))], names=["kept", "starts", "ends"])
    return cut(text, spans)


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with a struct column ``cut``: the bytes that stay, and the removed runs.

    The struct replaces a column of that name. ``cut.kept`` is the text in UTF-8 without the runs from ``cut.starts`` to ``cut.ends``.
    Every occurrence of a repeated passage goes, the first included. A null text counts as
    empty, and texts under ``length`` bytes stay whole. A row that repeats an id and its text is a
    copy of it, so both go. ``doc_id`` may be null but must not stand for two texts.
    """
    spark = docs.sparkSession
    docs = docs.drop("cut")
    text = F.coalesce("text", F.lit(""))
    keyed = docs.withColumn("__key", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text)))
    texts = keyed.select(F.col("__key").alias("key"), text.alias("text")).where(
        F.octet_length("text") >= length)

    folder = run_dir(spark, "repeated-spans")
    (texts.mapInArrow(lambda batches: _suffixes(batches, length),
                      "lead long, span long, key long, start long, windows int")
     .repartitionByRange("lead", "span", "key")
     .mapInArrow(_compare, "key long, start long, windows int, repeated boolean, open boolean")
     .write.parquet(folder))
    found = spark.read.parquet(folder)

    spans = F.collect_set(F.struct("start", "windows")).alias("spans")
    windows = (texts.join(found.where("open").groupBy("key").agg(spans), "key")
               .mapInArrow(lambda batches: _open_windows(batches, length),
                           "deal long, high long, low long, key long, start long, "
                           "repeated boolean, travels boolean")
               .repartition("deal")
               .mapInArrow(_repeated_windows, "key long, start long, windows int"))
    repeated = found.where("repeated").select("key", "start", "windows").unionByName(windows)
    by_text = repeated.groupBy(F.col("key").alias("__repeated")).agg(spans.alias("__spans"))
    return keyed.join(by_text, F.col("__key") == F.col("__repeated"), "left").select(
        *[keyed[c] for c in docs.columns], _cut(text, F.col("__spans"), length).alias("cut"))


def without_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages of ``length`` bytes or more cut from ``text``.

    The columns stay the same. A character of which a cut leaves only some bytes goes too.
    ``n_chars``, if there is such a column, follows the new text.
    """
    @F.arrow_udf("string")
    def whole_characters(kept: pa.Array) -> pa.Array:
        return pa.array([k.as_py().decode(errors="ignore") for k in kept], pa.string())

    own = "__own_cut"  # a column of that name may belong to the documents
    cut = without_repeats(docs.withColumnRenamed("cut", own), length).withColumn("text", whole_characters(F.col("cut.kept")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.drop("cut").withColumnRenamed(own, "cut").select(*docs.columns)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once repeated passages are removed."""
    kept = F.octet_length("cut.kept")
    return without_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text")).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        (F.octet_length(F.coalesce("text", F.lit(""))) - kept).cast("long").alias("n_removed"),
        F.size("cut.starts").cast("long").alias("n_spans"),
        F.sha2("cut.kept", 256).alias("kept_sha256"))
