"""Toxicity scores from a string-kernel support vector machine.

Two words are alike if they share subsequences of three characters in the same order. A
subsequence counts less the more characters lie inside it, so an insult is still recognised
with letters left out or others put in between (``id.iot``), or spelled out (``i d i o t``).
A text is as toxic as its two worst words. The second matters because a clean text may hold a
single word that is an insult elsewhere.

The kernel is approximated with Nyström landmarks: a word is described by its similarity to a
few hundred chosen words. A linear machine on that description is again a sum over
subsequences, so the trained model comes down to one weight for each, which is small enough
to send to every task. Scoring then needs no shuffle and no kernel evaluation.

Labels belong to whole documents, so training has to find the words that earned a label.
It starts from the whole words that are peculiar to toxic documents, since insults share their
pieces with clean words of their language. Then it alternates between fitting, against all words
of clean documents, and picking the worst word of each toxic document without a known insult.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from functools import cache
from typing import NamedTuple
from unicodedata import normalize
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalens.llm.tables import read_table

#: Labelled documents of each class used for training, about.
TRAINING_DOCS = 3000
LANDMARKS = 384
ROUNDS = 6
#: Characters that a subsequence may stretch over, and its weight per character inside.
SPAN = 5
DECAY = 0.7
TOXIC_FROM = 0.7

#: Longer words are read in overlapping pieces.
PIECE = 24
#: Words whose scores a Python worker keeps.
CACHE_WORDS = 300_000
SPELLED = re.compile(r"(?<!\S)(?:\w\s){3,}\w(?!\S)")
MARKS = re.compile(r"[\W_]+")
EDGES = ".,;:!?\"'()[]"

#: Digits that stand in for letters.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}

# Character classes: 0 nothing, 1 a word's edge, 2-27 letters without accents, 28 other digits,
# 29-31 other letters.
CLASSES = 32
_LATIN = np.zeros(0x250, dtype=np.int64)
for _c in range(0x250):
    _base = LOOKALIKES.get(chr(_c), normalize("NFD", chr(_c).lower())[0])
    _LATIN[_c] = (1 if _c == 1 else ord(_base) - 95 if "a" <= _base <= "z" else
                  28 if _base.isdigit() else 29 + _c % 3 if _base.isalpha() else 0)
_BETWEEN = "\1" + "\0" * SPAN + "\1"
_SHAPES = [(a, b, DECAY ** (a + b - 2)) for a in range(1, SPAN) for b in range(1, SPAN - a + 1)]
_NORM = np.sqrt([max(sum(w * w * max(n - a - b, 0) for a, b, w in _SHAPES), 1.0)
                 for n in range(PIECE + 3)])


def _subsequences(words: list[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, float]], np.ndarray]:
    """Where each word starts, the subsequences at each character by shape, and word norms.

    ``words`` have at most :data:`PIECE` characters.
    """
    points = np.frombuffer(("\1" + _BETWEEN.join(words) + "\1" + "\0" * SPAN).encode(
        "utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    codes = np.where(points < len(_LATIN), _LATIN[np.minimum(points, len(_LATIN) - 1)],
                     29 + points % 3)
    lengths = np.array([len(w) for w in words])
    starts = np.append(0, np.cumsum(lengths + len(_BETWEEN))[:-1])
    n = len(codes) - SPAN
    found = []
    for a, b, weight in _SHAPES:
        x, y, z = codes[:n], codes[a:a + n], codes[a + b:a + b + n]
        found.append((np.where((x > 0) & (y > 0) & (z > 0), (x * CLASSES + y) * CLASSES + z, 0),
                      weight))
    return starts, found, _NORM[lengths + 2]


def kernel_sums(words: list[str], weights: np.ndarray) -> np.ndarray:
    """For each word, the sum of ``weights`` over its subsequences, normalised by length.

    ``weights`` has a row for each subsequence; its first row, for none, must be zero.
    """
    starts, found, norms = _subsequences(words)
    total = sum(weights[codes] * weight for codes, weight in found)
    sums = np.add.reduceat(total, starts, axis=0)
    return (sums.T / norms).T


def features(words: list[str]) -> np.ndarray:
    """The kernel's feature vector of each word; the kernel is their inner product."""
    starts, found, norms = _subsequences(words)
    at = np.searchsorted(starts, np.arange(len(found[0][0])), side="right") - 1
    vectors = np.zeros((len(words), CLASSES ** 3), dtype=np.float32)
    for codes, weight in found:
        np.add.at(vectors, (at, codes), weight)
    vectors[:, 0] = 0
    return vectors / norms[:, None].astype(np.float32)


def words_of(text: str) -> set[str]:
    """The distinct words of ``text`` in lower case.

    Words spelled out in single letters, and words with marks inside, are there in one piece too.
    """
    low = text.lower()
    words = {w.strip(EDGES) for w in low.split()}
    words.update("".join(s.split()) for s in SPELLED.findall(low))
    words.update([MARKS.sub("", w) for w in words if not w.isalnum()])
    for w in [w for w in words if len(w) > PIECE]:
        words.remove(w)
        words.update(w[k:k + PIECE] for k in range(0, len(w) - PIECE // 3, PIECE * 2 // 3))
    words.discard("")
    return words


class Model(NamedTuple):
    """A weight for each subsequence, and the logistic curve from margins to scores."""

    weights: bytes
    bias: float
    insults: frozenset[str]
    slopes: tuple[float, float]
    shift: float


def _fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """Squared-hinge linear machine by Newton steps; both classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weight = cost * np.where(y > 0, len(y) / (2 * (y > 0).sum()), len(y) / (2 * (y < 0).sum()))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        a = x[inside] * weight[inside, None]
        new = np.linalg.solve(a.T @ x[inside] + np.eye(x.shape[1]), a.T @ y[inside])
        if np.abs(new - w).max() < 1e-6:
            break
        w = (w + new) / 2
    return w


def _two_worst(margins: Iterable[float]) -> list[float]:
    """The margins of a text's two worst words, within -1 and 1; a single word stands for both.

    Beyond 1 the machine is sure, and how far a word lies there says no more of its text.
    """
    ordered = sorted(margins)
    return [min(max(m, -1.0), 1.0) for m in (ordered[-1], ordered[-2:][0])]


def _fit_curve(worst: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic curve through the two worst margins of texts that were not used for fitting."""
    target = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    x = np.hstack([worst, np.ones((len(worst), 1))])
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ w)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(3),
                             x.T @ (p - target) + 1e-2 * w)
    return w


def word_margins(words: list[str], weights: np.ndarray, bias: float, insults: frozenset[str]
                 ) -> np.ndarray:
    """How far each word is on the side of insults; a known insult is always as far as 1."""
    margins = kernel_sums(words, weights) + bias
    known = [k for k, w in enumerate(words) if w in insults]
    margins[known] = np.maximum(margins[known], 1)
    return margins


def train(texts: list[str], toxic: np.ndarray, landmarks: int = LANDMARKS, seed: int = 7
          ) -> Model | None:
    """Fit a model to labelled texts; None unless both labels occur at least twice."""
    if toxic.sum() < 2 or (~toxic).sum() < 2:
        return None
    rng = np.random.default_rng(seed)
    # Copies would make the chance words of one text look like a pattern. The words with the
    # smallest hashes are nearly always the same in two copies, and rarely in other texts.
    one_of_each = {tuple(sorted(crc32(w.encode()) for w in bag)[:3]): (bag, bool(bad))
                   for bag, bad in zip((sorted(words_of(t)) for t in texts), toxic) if bag}
    bags = [bag for bag, _ in one_of_each.values()]
    toxic = np.array([bad for _, bad in one_of_each.values()], dtype=bool)
    fit = np.zeros(len(bags), dtype=bool)  # the rest sets the logistic curve
    for label in (True, False):
        of_label = rng.permutation(np.flatnonzero(toxic == label))
        fit[of_label[:-(-len(of_label) * 3 // 4)]] = True
    bad = [bags[k] for k in np.flatnonzero(fit & toxic)]
    clean = sorted(set().union(*[bags[k] for k in np.flatnonzero(fit & ~toxic)]))
    if not bad or not clean:
        return None

    in_bad = Counter(w for bag in bad for w in bag)
    in_clean = Counter(w for k in np.flatnonzero(fit & ~toxic) for w in bags[k])
    n_clean = (fit & ~toxic).sum()

    def peculiar(word: str) -> float:
        """Evidence that the word belongs to toxic texts.

        Toxic texts may be longer than others, so a word counts only as far as it is more
        than five times as common there.
        """
        return in_bad[word] * np.log(
            in_bad[word] / len(bad) / ((in_clean[word] + .5) / n_clean) / 5)

    # With so many words, some are peculiar by chance; they tell nothing of their text.
    chance = np.log(len(in_bad))
    known = {w for w in in_bad if peculiar(w) > chance} or {max(bag, key=peculiar) for bag in bad}
    # A few clean texts hold an insult too, which makes it no clean word.
    clean = [w for w in clean if w not in known]
    unseen = set(in_bad) - set(in_clean)
    variants = set()
    hard = list(rng.choice(clean, min(len(clean), 4000), replace=False))
    weights, bias = np.zeros(CLASSES ** 3), 0.0
    for _ in range(ROUNDS):
        insults = sorted(known | variants)
        negatives = sorted(set(hard) - set(insults))
        marks = list(rng.permutation(insults)[:landmarks // 2])
        marks += list(rng.permutation(negatives)[:landmarks - len(marks)])
        vectors = features(marks)
        values, axes = np.linalg.eigh((vectors @ vectors.T).astype(np.float64))
        whiten = axes / np.sqrt(np.maximum(values, 1e-4))
        sample = insults + negatives
        table = np.ascontiguousarray(vectors.T)
        similar = np.vstack([kernel_sums(sample[k:k + 500], table)
                             for k in range(0, len(sample), 500)])
        w = _fit_svm(similar @ whiten, np.where(np.arange(len(sample)) < len(insults), 1., -1.))
        weights, bias = vectors.T @ (whiten @ w[:-1]), float(w[-1])
        weights[0] = 0
        score = lambda words: kernel_sums(words, weights)
        # Texts without a known insult may hold a variant of one.
        best = [(margins := score(bag)).max() + bias > 0 and bag[int(margins.argmax())]
                for bag in bad if known.isdisjoint(bag)]
        variants = {w for w in best if w and w in unseen}
        scored = np.concatenate([score(clean[k:k + 20000]) for k in range(0, len(clean), 20000)])
        hard = sorted(set(hard) | {clean[k] for k in np.argsort(-scored)[:1000]})

    insults = frozenset(known)
    margins = np.array([_two_worst(word_margins(b, weights, bias, insults).tolist()) for b in bags])
    first, second, shift = (_fit_curve(margins[~fit], toxic[~fit]).tolist()
                            if len(set(toxic[~fit])) == 2 else (4., 0., 0.))
    return Model(weights.astype(np.float32).tobytes(), bias, insults, (first, second), shift)


class WordScores(dict):
    """Margins of the words met so far."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model
        self.weights = np.frombuffer(model.weights, np.float32)

    def score(self, text: str) -> float:
        """Toxicity of ``text`` from 0 to 1; 0 if it has no words."""
        words = words_of(text)
        if not words:
            return 0.0
        if new := [w for w in words if w not in self]:
            if len(self) + len(new) > CACHE_WORDS:
                self.clear()
                new = list(words)
            self.update(zip(new, word_margins(
                new, self.weights, self.model.bias, self.model.insults).tolist()))
        first, second = _two_worst(map(self.__getitem__, words))
        a, b = self.model.slopes
        return float(1 / (1 + np.exp(-(a * first + b * second + self.model.shift))))


@cache
def word_scores(model: Model) -> WordScores:
    """The scores under ``model``, kept by each Python worker."""
    return WordScores(model)


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_DOCS) -> DataFrame:
    """``text, toxic`` of about ``per_class`` labelled documents of either class, or all of them.

    Documents are drawn by a hash of their id, which is no input of the score.
    """
    known = labels.select("doc_id", "toxic").where("toxic IN (0, 1) AND doc_id IS NOT NULL")
    share = F.lit(0.0)
    for row in known.groupBy("toxic").count().collect():  # two rows
        share = F.when(F.col("toxic") == row["toxic"], per_class / row["count"]).otherwise(share)
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).distinct()
    # About two classes of per_class ids, so the texts stay where they are.
    return docs.where("text IS NOT NULL").join(F.broadcast(drawn), "doc_id").select("text", "toxic")


def scored(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1; null texts count as empty, which score 0.

    Without a model, for want of labels, every text scores 0.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.0))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        known = word_scores(model)
        return pa.array([known.score(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn("score", score(F.coalesce("text", F.lit(""))))


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw the ``held_out`` third."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    sample = labelled_sample(docs, read_table(spark, sf_dir, "labels").where(~held_out)).toPandas()
    model = train(sample["text"].tolist(), sample["toxic"].to_numpy() == 1)
    return scored(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
