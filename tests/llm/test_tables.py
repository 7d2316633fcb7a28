"""Operators over whole tables, against brute force on small rows that hold every odd case."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rentalens.llm.balanced_shards import balanced_shards
from rentalens.llm.exact_copies import exact_copies, without_exact_copies
from rentalens.llm.line_rules import cleaned
from rentalens.llm.packing import packed_pieces, word_vocabulary
from rentalens.llm.repeated_spans import without_repeated_passages, without_repeats
from rentalens.llm.simhash_groups import simhash, simhash_groups, without_near_copies
from rentalens.llm.toxicity import scored
from rentalens.llm.web_archive import archived_pages, read_archive, write_archive

# Columns beyond the two that operators read, under names that their results also use.
SCHEMA = "doc_id long, text string, kept string, fp long, score string, n_chars int"


def rows_with_odd_cases() -> list[tuple]:
    """Made-up texts: copies, near copies, shared passages, nulls, one long text, repeated rows."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n)) + "."
    passage, base = prose(100), prose(300)
    texts = [None, "", " \n\t", "x", "x", "é" * 300, prose(30000), "ab" * 400]
    texts += [prose(rng.randint(1, 200)) for _ in range(60)]
    texts += [f"{prose(20)} {passage} {prose(30)}" for _ in range(12)]
    texts += [base] * 9 + [base.replace(" ", "\n", 3)] * 2
    texts += [base.replace(" ", f" {w} ", 1) for w in words[:12]]
    rows = [(k, t, "k", 5, "s", 0) for k, t in enumerate(texts)]
    return rows + [rows[20], rows[20], (None, None, None, None, None, None),
                   (None, prose(80), None, None, None, None)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return rows_with_odd_cases()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).checkpoint()


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (exact_copies(none), simhash_groups(none), without_repeats(none),
                   balanced_shards(none), packed_pieces(none), scored(none, None), cleaned(none)):
        assert result.count() == 0


def test_exact_copies(docs, rows):
    text_of = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = Counter(text_of(r[1]) for r in rows)
    first = {}
    for r in rows:
        if r[0] is not None:
            first[text_of(r[1])] = min(r[0], first.get(text_of(r[1]), r[0]))
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    expect = {digest(t): (n, first.get(t)) for t, n in groups.items()}
    found = exact_copies(docs).collect()
    assert len(found) == len(rows)
    assert all(expect[r.text_sha256] == (r.group_size, r.keep_id) for r in found)
    kept = [r for r in found if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)
    left = without_exact_copies(docs)
    assert left.columns == docs.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter(r.doc_id for r in kept)


def test_simhash_groups(docs, rows):
    prints = [simhash(r[1] or "") for r in rows]
    label = list(range(len(rows)))
    near = [[j for j, q in enumerate(prints) if ((p ^ q) & (2 ** 64 - 1)).bit_count() <= 3]
            for p in prints]
    while (new := [min(label[j] for j in near[k]) for k in range(len(rows))]) != label:
        label = new
    smallest = {}
    for r, group in zip(rows, label):
        if r[0] is not None:
            smallest[group] = min(r[0], smallest.get(group, r[0]))
    expect = Counter((r[0], smallest.get(group)) for r, group in zip(rows, label))
    assert Counter((r.doc_id, r.component_id) for r in simhash_groups(docs).collect()) == expect
    left = without_near_copies(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} - {None} == set(smallest.values())


@pytest.mark.parametrize("length", [400, 250])
def test_repeated_passages(docs, rows, length):
    texts = [(r[1] or "").encode() for r in rows]
    windows = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    expect = []
    for r, text in zip(rows, texts):
        gone = np.zeros(len(text), dtype=bool)
        for k in range(len(text) - length + 1):
            if windows[text[k:k + length]] > 1:
                gone[k:k + length] = True
        expect.append((r[0], bytes(np.frombuffer(text, np.uint8)[~gone]),
                       sum(removed for removed, _ in groupby(gone))))
    found = without_repeats(docs, length).select(
        "doc_id", "cut.kept", F.size("cut.starts").alias("n"))
    assert Counter((r.doc_id, bytes(r["kept"]), r.n) for r in found.collect()) == Counter(expect)
    assert sum(n for _, _, n in expect) > 20
    assert without_repeated_passages(docs).columns == docs.columns


def test_pipeline_cuts_passages_of_over_50_words(spark):
    passage = " ".join(f"w{k:04d}" for k in range(51))
    texts = [f"One text opens here. {passage} It ends.", f"Another begins. {passage} And closes."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = [r.text for r in corpus_pipeline.passage_dedup(spark, docs, "").collect()]
    assert len(left) == 2 and not any("w0025" in t for t in left)
    assert any("One text opens here" in t for t in left)


def test_balanced_shards(docs, rows):
    found = balanced_shards(docs, shards=4).collect()
    size_of = lambda t: len((t or "").encode()) + 1
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(
        (r[0], size_of(r[1]), zlib.crc32((r[1] or "").encode())) for r in rows)
    for shard in range(4):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    shards_of = {}
    for r in found:
        shards_of.setdefault((r.size, r.text_crc32), set()).add(r.shard)
    assert all(len(s) == 1 for s in shards_of.values())
    # No cut of the same order gives a smaller largest shard: try every capacity below.
    order = {}
    for r in sorted(found, key=lambda r: (r.shard, r.slot)):
        order[r.size, r.text_crc32] = order.get((r.size, r.text_crc32), 0) + r.size
    largest = max(sum(r.size for r in found if r.shard == s) for s in range(4))
    opened, load = 1, 0
    for size in order.values():
        if load + size > largest - 1:
            opened, load = opened + 1, 0
        load += size
    assert opened > 4 or max(order.values()) > largest - 1


def test_packed_pieces(docs, rows):
    pieces = packed_pieces(docs.where("doc_id IS NOT NULL")).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    assert set(by_doc) == {r[0] for r in rows} - {None}
    repeats = Counter(r[0] for r in rows)
    for doc_id, own in by_doc.items():
        assert sum(p.length for p in own) == own[0].doc_tokens * repeats[doc_id]
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in own])
        assert [p.offset for p in own] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_web_archive_round_trip(spark, scratch):
    pages = [(1, "u1", "<p>a</p>"), (2, "u2", "<p>a</p>"), (3, None, None), (4, "u4", ""),
             (5, "u5", "<p>ü</p>" * 9000), (6, "u6", "\r\n\r\nWARC-Type: revisit\r\n")]
    df = spark.createDataFrame([(*p, "x") for p in pages],
                               "page_id long, url string, html string, payload string")
    write_archive(df, f"{scratch}/archive")
    found = {r.page_id: r for r in read_archive(spark, f"{scratch}/archive").collect()}
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == 4
    last = {p[2] or "": p[0] for p in pages}
    for page_id, url, html in pages:
        r, data = found[page_id], (html or "").encode()
        assert bytes(r.payload) == data and r.payload_bytes == len(data)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        response = last[html or ""] == page_id
        assert r.record_type == ("response" if response else "revisit")
        assert r.refers_to == (None if response else last[html or ""])
        head, _, block = bytes(r.warc).partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert block == (data if response else b"") + b"\r\n\r\n" and length == len(block) - 4


def test_archived_pages_rebuild_whole_records(spark, scratch):
    pages = spark.createDataFrame([(1, "u1", "<p>a</p>"), (2, "u2", "<p>a</p>")],
                                  "page_id long, url string, html string")
    pages.write.parquet(f"{scratch}/pages.parquet")
    write_archive(pages, f"{scratch}/archive")
    expect = {r.page_id: hashlib.sha256(r.warc).hexdigest()
              for r in read_archive(spark, f"{scratch}/archive").collect()}
    found = archived_pages(spark, scratch).collect()
    assert {r.page_id: r.warc_sha256 for r in found} == expect and len(expect) == 2


def test_other_shards_stay_even_beside_a_common_text(spark):
    """One text and its copies hold a third of all bytes."""
    rng = random.Random(5)
    rows = [(k, "".join(rng.choices("abcd ", k=90))) for k in range(4000)]
    rows += [(k, "x" * 99) for k in range(4000, 6000)]
    found = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"))
    sizes = sorted(r.n for r in found.groupBy("shard").agg(F.sum("size").alias("n")).collect())
    assert len(sizes) == 16 and sizes[-1] < 1.05 * 200_000 + 91 * 2
    assert sizes[-2] < 1.2 * sizes[0]


def test_address_with_line_breaks_adds_no_header_field(spark, scratch):
    url = "http://a.example/\r\nWARC-Refers-To: <urn:page:7>\r\nx"
    write_archive(spark.createDataFrame([(1, url, "<p>")], "page_id long, url string, html string"),
                  f"{scratch}/archive")
    row = read_archive(spark, f"{scratch}/archive").first()
    assert row.refers_to is None and row.record_type == "response"
    assert "http://a.example/%0D%0AWARC-Refers-To" in row.header


def test_id_of_two_texts_keeps_the_one_without_a_near_copy(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    common, single = (" ".join(word() for _ in range(80)) for _ in range(2))
    docs = spark.createDataFrame([(1, common), (2, common), (2, single)], "doc_id long, text string")
    assert sorted(r.text for r in without_near_copies(docs).collect()) == sorted([common, single])


def test_passages_go_from_rows_with_a_column_named_cut(spark):
    rng = random.Random(7)
    shared = " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(90))
    docs = spark.createDataFrame([(1, f"one {shared}", 5), (2, f"two {shared}", 6)],
                                 "doc_id long, text string, cut int")
    rows = without_repeated_passages(docs).collect()
    assert sorted((r.doc_id, r.text.strip(), r.cut) for r in rows) == [(1, "one", 5), (2, "two", 6)]


def test_packed_ids_decode_to_the_texts(spark):
    """The pipeline's last stage returns what a model trains on."""
    texts = {1: "a small text, in two lines.\nHere is the second.", 2: "another one " * 5000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    pieces = corpus_pipeline.pack(spark, docs, "").orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_file(word_vocabulary())
    for doc_id, text in texts.items():
        ids = np.frombuffer(b"".join(p.ids for p in pieces if p.doc_id == doc_id), "<u4")
        assert ids[-1] == 2
        assert tokenizer.decode(ids[:-1].tolist()).split() == tokenizer.decode(
            tokenizer.encode(text, add_special_tokens=False).ids).split()
    placed = Counter()
    for p in pieces:
        placed[p.sequence_id] += len(p.ids) // 4
    assert max(placed.values()) == 4096
