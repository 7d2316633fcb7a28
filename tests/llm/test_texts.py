"""Operators that work on one text at a time, against the tokenizers library and brute force."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations
from unicodedata import normalize

import numpy as np
import pytest
from tokenizers import Tokenizer

from rentalens.llm.byte_bpe import ByteBpe, merge_long, merge_short
from rentalens.llm.line_rules import failed_rule, judge, repeated_words
from rentalens.llm.packing import Packer, WordIds
from rentalens.llm.repeated_spans import multikey_order
from rentalens.llm.simhash_groups import allocate, plan_partitions, simhash
from rentalens.llm.token_counts import CountedText
from rentalens.llm.toxicity import DECAY, SPAN, features, train, word_scores

# Made-up characters that tokenizers treat in different ways.
ALPHABET = " \n\t'sdabéAÉ1２̸́ͅ😀>\x1c\x85\xa0.,!?xyz中ǅ²ΣİKªﬀß"


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts(n: int) -> list[str]:
    rng = random.Random(1)
    texts = ["".join(rng.choices(ALPHABET, k=rng.randint(1, 40))) for _ in range(n)]
    return texts + ["", " ", " a  b\n\n c", "don't 'S", "x<|endoftext|> y<|endoftext|>", "ΑΣ Σ",
                    "a" * 3000, "é" * 500, "<| endoftext|>"]


@pytest.fixture(scope="module")
def bpe() -> ByteBpe:
    return ByteBpe(vocabulary_path("byte_bpe_50k.json"))


def test_byte_bpe_equals_the_library(bpe):
    library = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    for text in odd_texts(3000):
        ids = bpe.encode(text)
        expect = library.encode(text, add_special_tokens=False).ids
        assert list(memoryview(ids).cast("I")) == expect
        assert bpe.decode(ids) == library.decode(expect, skip_special_tokens=False) == text


def test_long_words_merge_like_short_ones(bpe):
    rng = random.Random(2)
    for _ in range(200):
        word = "".join(rng.choices("theranding ", k=rng.randint(1, 90))).encode()
        assert merge_long(word, bpe.ranks) == merge_short(word, bpe.ranks)


def test_a_worker_keeps_few_words():
    words = WordIds(vocabulary_path("word_bpe_49k.json"))
    letters = "abcdefghijklmnop"
    for start in range(0, 200_000, 5000):  # made-up words, every one different
        words.encode(" ".join("".join(letters[n >> s & 15] for s in (0, 4, 8, 12, 16))
                              for n in range(start, start + 5000)))
    assert len(words.known) + len(words.older) < 120_000


def test_word_ids_equal_the_library():
    words = WordIds(vocabulary_path("word_bpe_49k.json"))
    library = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    for text in odd_texts(5000):
        expect = library.encode(text, add_special_tokens=False).ids
        assert list(memoryview(words.encode(text)).cast("I")) == expect


@pytest.mark.parametrize("longest", [3, 60, 500])
def test_packer_places_every_id_once(longest):
    rng, packer = random.Random(longest), Packer(64)
    lengths = [rng.randint(1, longest) for _ in range(400)]
    docs = {k: np.arange(n, dtype="<u4").tobytes() for k, n in enumerate(lengths)}
    for k, ids in docs.items():
        packer.add(k, ids)
    packer.close()
    found = dict.fromkeys(docs, b"")
    for doc, start, ids, total in sorted(p for window in packer.done for p in window):
        assert start == len(found[doc]) // 4 and total == len(docs[doc]) // 4 and ids
        found[doc] += ids
    assert found == docs
    filled = [sum(len(p[2]) // 4 for p in window) for window in packer.done]
    assert all(n == 64 or n & (n - 1) == 0 for n in filled)
    assert sum(n < 64 for n in filled) <= 6


def test_token_trees_follow_edits(bpe):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices(" \nab'sé1.<", k=rng.randint(0, 6)))
    for size in [0, 1, 40, 900] * 12:
        doc = CountedText.build(" ".join(word() for _ in range(size)), bpe)
        text = doc.text
        for _ in range(10):
            at, removed = rng.randint(0, len(text) + 3), rng.choice([0, 1, 5, 900])
            new = rng.choice(["", " ", "x", " ".join(word() for _ in range(200))])
            doc.edit(at, removed, new)
            text = text[:at] + new + text[at + removed:]
            assert doc.text == text and doc.chars.total() == len(text)
            assert doc.tokens.total() == len(bpe.encode(text)) // 4


def test_repeated_words_brute_force():
    rng = random.Random(0)
    for _ in range(500):
        words = rng.choices([b"a", b"b", b"c", b"d"], k=rng.randint(0, 30))
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        inside = {p for k, w in enumerate(windows) if windows.count(w) > 1 for p in range(k, k + 3)}
        assert repeated_words(words) == len(inside)


def test_line_rules():
    prose = "The film opens in a small harbour town where nobody locks a door at night."
    assert failed_rule(prose) is None
    assert failed_rule("Home | Films | Stores | Contact.") == "navigation"
    assert failed_rule("read more about it here") == "punctuation"
    assert failed_rule("BUY!! NOW!! CHEAP!! FILMS!!") == "symbols"
    assert failed_rule("All rights reserved.") == "boilerplate"
    rng = random.Random(3)
    different = [" ".join("".join(rng.choices("abcdef", k=6)) for _ in range(14)) + "."
                 for _ in range(6)]
    good = judge("\n".join([*different, "All rights reserved."]))
    assert good.kept and not good.base_failed and good.clean_text == "\n".join(different)
    assert judge("\n".join([prose] * 9)).base_failed and judge("\n".join([prose] * 9)).n_dup_lines == 8
    assert judge("").base_failed and judge("").n_words == 0
    assert judge("\n".join(["Home | Films | Stores | Contact", *different])).kept
    assert not judge("\n".join(different[:4] + [f"{k} | a | b | c | d | e | f | g | h | i | j"
                                               for k in range(20)])).kept


def test_simhash_counts_every_shingle():
    assert simhash("") == simhash(" \n") == 0
    assert simhash("One  two THREE") == simhash("one two\nthree") != simhash("one two four")
    assert simhash("a b c " * 50 + "x y z") == simhash("a b c " * 60 + "x y z")


def test_thresholds_follow_the_pigeonhole_principle():
    for n in (10, 10 ** 6, 10 ** 9):
        both = np.full((64, 64), n / 4)
        np.fill_diagonal(both, n / 2)
        for distance in (0, 1, 3, 6):
            parts = plan_partitions(n, both, distance)
            assert sum(t + 1 for _, t in parts) == distance + 1
            bits = [b for group, _ in parts for b in group]
            assert len(bits) == len(set(bits))
    _, chosen = allocate(1000, np.full(64, .5), [list(range(40)), list(range(40, 64))], 3)
    assert sum(chosen) == 2


def test_multikey_order_sorts_by_all_tokens():
    rng = np.random.default_rng(0)
    tokens = [rng.integers(0, 6, 500) for _ in range(3)]
    order = multikey_order(tokens)
    rows = list(zip(*(t[order] for t in tokens)))
    assert rows == sorted(rows) and sorted(order) == list(range(500))


def test_toxicity_on_held_out_texts():
    """Made-up texts with made-up insults, some of them disguised."""
    rng = random.Random(4)
    plain = ["".join(rng.choices(["ta", "re", "mi", "so", "lu", "ne", "ka"], k=rng.randint(1, 4)))
             for _ in range(800)]
    insults = ["grobnik", "vashnutz"]

    def text(bad: bool) -> str:
        words = rng.choices(plain, k=40)
        if bad:
            words[rng.randrange(40)] = rng.choice(insults)
        return " ".join(words)

    toxic = np.arange(400) % 4 == 0
    model = train([text(b) for b in toxic], toxic, landmarks=64)
    score = word_scores(model).score
    assert all(score(text(True)) >= 0.7 for _ in range(50))
    assert sum(score(text(False)) >= 0.7 for _ in range(50)) <= 1
    for disguised in ("grob.nik", "g r o b n i k", "grobbnik", "VASHNUTZ!", "vash-nutz"):
        assert score(f"ta remi {disguised} solu") >= 0.7
    assert score("") == 0.0 and train(["a", "b"], np.array([True, False])) is None
    assert 0 <= score(normalize("NFD", "é" * 5000)) <= 1


def test_toxicity_of_insults_made_of_common_pieces():
    """Made-up insults whose every piece stands in clean words too."""
    rng = random.Random(6)
    stems, ends = ["vorlem", "dastik", "pumera"], ["lich", "keit", "ung", "heit", "tion", "ment"]
    compounds = [a + b + c for a in stems for b in ends for c in ends]
    rng.shuffle(compounds)
    insults, clean = compounds[:12], compounds[12:]

    def text(bad: bool) -> str:
        return " ".join(rng.choices(clean, k=25) + (rng.sample(insults, 3) if bad else []))

    toxic = np.arange(600) % 8 == 0
    score = word_scores(train([text(b) for b in toxic], toxic, landmarks=64)).score
    assert sum(score(text(True)) >= 0.7 for _ in range(50)) >= 48
    assert sum(score(text(False)) >= 0.7 for _ in range(50)) <= 1


def test_string_kernel_equals_brute_force():
    """Every subsequence of three characters, one by one, in words with gaps and accents."""
    words = ["idiot", "id.iot", "Été", "a", "i-d-i-o-t", "xxxxxxxxxxxxxxxxxxxxxxxx"]
    letter = lambda c: normalize("NFD", c.lower())[0] if c.isalpha() else ""

    def vector(word):
        found = Counter()
        chars = ["^", *map(letter, word), "^"]
        for i, j, k in combinations(range(len(chars)), 3):
            if k - i <= SPAN and chars[i] and chars[j] and chars[k]:
                found[chars[i], chars[j], chars[k]] += DECAY ** (k - i - 2)
        return found

    kernel = features(words) @ features(words).T
    plain = [[sum(n * b[t] for t, n in a.items()) for b in map(vector, words)]
             for a in map(vector, words)]
    norm = np.array([kernel[k, k] / plain[k][k] if plain[k][k] else 0 for k in range(len(words))])
    assert np.allclose(kernel, plain * np.sqrt(np.outer(norm, norm)), rtol=1e-4, atol=1e-6)
