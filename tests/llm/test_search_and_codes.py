"""Item search, vector codes and language identification against brute force on small rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from rentalens.llm.item_search import ranked_documents
from rentalens.llm.language_id import UNKNOWN, described_sample, features, identified, train
from rentalens.llm.vector_codes import coded, codebooks_digest, hilbert_keys

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best_by_brute_force(items, docs, k):
    """Every item against every document, one score at a time."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    asked = {}
    for item_id, text in items:
        asked.setdefault(item_id, set()).update(terms(text))
    rows = []
    for item_id, words in asked.items():
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in words & c.keys())
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        rows += [(item_id, r, d, -s) for r, (s, _, d) in enumerate(sorted(
            scores, key=lambda x: x[:2] + (x[2] or 0,))[:k], 1)]
    return sorted(rows, key=str)


# Made-up texts, with columns beyond those that the search reads and names that its result uses.
@pytest.fixture(scope="module")
def library():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeéß7", k=rng.randint(1, 3))) for _ in range(150)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(150)]
    texts += [None, "", " ,;\n", "ABC abc-Abc", " ".join(words * 300)] + texts[:20]
    docs = [(k, t, 1, "r") for k, t in enumerate(texts)] + [(3, texts[3], 1, "r"), (None, texts[5], 1, "r")]
    items = [(k, " ".join(rng.choices(words, k=9)).upper()) for k in range(12)]
    return docs, items + [items[0], (2, "abc"), (None, words[3]), (50, None), (51, "?!"), (52, "nowhere")]


@pytest.mark.parametrize("terms_per_pass", [500_000, 60])
def test_search_equals_brute_force(spark, library, terms_per_pass):
    docs, items = library
    found = ranked_documents(spark.createDataFrame(items, "item_id long, text string"),
                             spark.createDataFrame(docs, "doc_id long, text string, score int, rank string")
                             .repartition(5), 10, terms_per_pass)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == best_by_brute_force(items, docs, 10)


def test_search_without_rows(spark):
    none = spark.createDataFrame([], "item_id long, doc_id long, text string")
    one = spark.createDataFrame([(1, 1, "word")], none.schema)
    assert ranked_documents(none, one).count() == ranked_documents(one, none).count() == 0


def coded_by_brute_force(rows, parts, entries, rounds):
    """Codes, errors and codebooks from plain loops over vectors."""
    kept = [(i, np.floor(np.array(v) * 256).astype(int)) for i, v, *_ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (r[0], r[1].tolist()))[:entries]
    result, books = {k: ["", 0] for k in range(len(kept))}, []
    for p in range(parts):
        cut = lambda v: v.reshape(parts, -1)[p]
        book = [cut(v).tolist() for _, v in start]
        near = lambda v: min((sum((int(x) - y) ** 2 for x, y in zip(cut(v), e)), k)
                             for k, e in enumerate(book))
        for _ in range(rounds):
            of = [near(v)[1] for _, v in kept]
            for e in set(of):
                members = [cut(v) for (_, v), k in zip(kept, of) if k == e]
                book[e] = [int(s) // len(members) for s in np.sum(members, axis=0)]
        for k, (_, v) in enumerate(kept):
            error, e = near(v)
            result[k] = [result[k][0] + f"{e:02x}", result[k][1] + error]
        books.append(book)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode())
    return sorted((i, code, error) for (i, _), (code, error) in zip(kept, result.values())), \
        digest.hexdigest()


@pytest.mark.parametrize("n, width", [(700, 8), (5, 4), (300, 16)])
def test_codes_equal_brute_force(spark, n, width):
    rng = np.random.default_rng(n)
    middle = rng.normal(size=(6, width))
    rows = [(k, (middle[k % 6] + rng.normal(size=width) / 9).tolist(), "c") for k in range(n)]
    rows += [(k, rows[2][1], "copy") for k in range(n, n + 40)] + [rows[1], rows[1]]
    rows += [(9001, None, "c"), (9002, [None] * width, None),
             (9003, [float("nan")] + [0.0] * (width - 1), "c"), (9004, [float("inf")] * width, "c")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string")
    found = coded(table.repartition(3), parts=4, entries=16)
    expected, digest = coded_by_brute_force(rows, 4, 16, 2)
    assert found.rows.columns == ["vec_id", "code", "error"]
    assert sorted(map(tuple, found.rows.collect())) == expected
    assert codebooks_digest(found.codebooks) == digest


def test_no_vectors_give_no_codes(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert coded(none).rows.count() == coded(none.limit(0)).rows.count() == 0


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(1024, step=1)] * 2, indexing="ij"), -1).reshape(-1, 2)
    walk = grid[np.argsort(hilbert_keys(grid))]
    assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()


# Made-up languages: each draws its words from syllables of its own, sisters share half of them.
SYLLABLES = {"es": "la que ción os ar ado", "pt": "la que ção os ar nho", "de": "sch ung der ein ich ge",
             "xx": "ka tu mo ri ze pa"}


def made_up_text(rng, lang, n):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n))


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    label = lambda k: list(SYLLABLES)[k % 4]
    docs = [(k, made_up_text(rng, label(k), rng.randint(20, 200)), label(k)) for k in range(240)]
    docs += [(900, None, "es"), (901, "", None), (902, "12 !", "de"), (None, docs[0][1], "es")]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    model = train(*described_sample(table))
    assert set(model.families) == {"germanic", "romance", "xx"}
    fresh = [(k, made_up_text(rng, label(k), 15), 5) for k in range(400)]
    fresh += [(1000, None, 1), (1001, "", 1), (1002, "12 !?", 1), (1003, "x", 1), (0, fresh[0][1], 1)]
    found = identified(spark.createDataFrame(fresh, "doc_id long, text string, score int"), model)
    assert found.columns == ["doc_id", "text", "lang_pred", "score"]
    rows = found.collect()
    assert len(rows) == len(fresh) and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.lang_pred == label(r.doc_id) for r in rows if r.doc_id < 400) >= 396
    assert {r.doc_id: r.lang_pred for r in rows if r.doc_id >= 1000 and r.doc_id != 1003} == {
        1000: UNKNOWN, 1001: UNKNOWN, 1002: UNKNOWN}


def test_nothing_learned_is_unknown(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert identified(docs, train(*described_sample(docs))).first().lang_pred == UNKNOWN


def test_long_texts_are_described_whole():
    text = "schön und gut, " * 200_000
    assert np.allclose(features(text), features(text[:15 * 2000]), atol=1e-2)
