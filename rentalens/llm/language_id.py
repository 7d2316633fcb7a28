"""Language identification in two steps: first the family, then the language within it.

Languages of one family share spellings, so what tells Spanish from German says little about
Spanish and Portuguese. A linear support vector machine for each family picks the family. Within it
every pair of languages has a machine of its own, which sees texts of these two only, and the
language that wins most of its pairs is predicted.

A text is described by how often runs of two and three characters occur in it, counted over the
whole text. Machines see the square roots of the shares, so that frequent runs don't drown the rest.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations
from math import exp
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalens.llm.tables import read_table

#: Texts that the machines are fitted to, shared evenly among the languages.
TRAINING_DOCS = 2000
UNKNOWN = "und"

#: Language families by two-letter language code. Any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps"),
    "semitic": ("ar", "he", "mt"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}

#: A text is described by two to the power of so many numbers.
FEATURE_BITS = 14
FEATURES = 1 << FEATURE_BITS
#: Characters looked at in one go, which bounds the memory a long text takes.
SEGMENT = 1 << 20


@cache
def letter_codes() -> np.ndarray:
    """For every character its small form's number if it is a letter, else zero."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(0x110000)],
                    dtype=np.uint32)


def features(text: str) -> np.ndarray | None:
    """The description of ``text``, a vector of length one; None if it has no letter."""
    counts = np.zeros(FEATURES, dtype=np.int64)
    for at in range(0, len(text), SEGMENT):
        points = np.frombuffer(f" {text[at:at + SEGMENT + 1]} ".encode("utf-32-le"), "<u4")
        codes = letter_codes()[points]
        letter = codes > 0
        codes = codes[letter | np.append(True, letter[:-1])]  # what separates words becomes one gap
        if len(codes) < 3:
            continue
        two = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
        three = (two[:-1] ^ two[:-1] >> np.uint32(15)) * np.uint32(0x85EBCA77) + codes[2:]
        for run in (two, three):
            counts += np.bincount((run * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - FEATURE_BITS),
                                  minlength=FEATURES)
    total = counts.sum()
    return np.sqrt(counts / total).astype(np.float32) if total else None


class Machine(NamedTuple):
    """A linear separator; positive margins speak for the first of two sides."""

    weights: np.ndarray
    bias: float

    def margin(self, x: np.ndarray) -> float:
        return float(self.weights @ x) + self.bias


def fit_machine(x: np.ndarray, rows: np.ndarray, first: np.ndarray, cost: float = 10.0,
                passes: int = 20) -> Machine:
    """Squared-hinge support vector machine for ``rows`` of ``x``, by coordinate ascent on the dual.

    ``first`` tells which of the rows are on the first side. Both sides weigh the same, however
    many texts they have.
    """
    side = np.where(first, 1.0, -1.0)
    slack = np.where(first, first.mean(), 1 - first.mean()) / cost
    alpha, w, bias = np.zeros(len(rows)), np.zeros(x.shape[1], dtype=np.float32), 0.0
    rng = np.random.default_rng(3)
    for _ in range(passes):
        for k in rng.permutation(len(rows)).tolist():
            text = x[rows[k]]
            slope = side[k] * (float(w @ text) + bias) - 1 + slack[k] * alpha[k]
            new = max(alpha[k] - slope / (2 + slack[k]), 0.0)  # texts and bias have length one
            if new != alpha[k]:
                step = (new - alpha[k]) * side[k]
                w += np.float32(step) * text
                bias += step
                alpha[k] = new
    return Machine(w, bias)


class Model(NamedTuple):
    """A machine for each family, and within each family one for each pair of languages."""

    families: dict[str, Machine | None]
    pairs: dict[str, dict[tuple[str, str], Machine]]
    languages: dict[str, list[str]]

    def predict(self, text: str) -> tuple[str, float]:
        """Language and confidence from 0 to 1; unknown with 0 if the text has no letter."""
        x = features(text)
        if x is None or not self.families:
            return UNKNOWN, 0.0
        margins = {f: m.margin(x) if m else 1.0 for f, m in self.families.items()}
        family = max(margins, key=margins.get)
        duels = {pair: m.margin(x) for pair, m in self.pairs[family].items()}

        def standing(language: str) -> tuple[int, float]:
            """Duels won, and the closest one."""
            own = [m if language == a else -m for (a, b), m in duels.items() if language in (a, b)]
            return sum(m > 0 for m in own), min(own, default=1.0)

        language = max(self.languages[family], key=standing)
        closest = min(margins[family], standing(language)[1])
        return language, 1 / (1 + exp(-3 * max(min(closest, 10.0), -10.0)))


def train(x: np.ndarray, languages: list[str]) -> Model:
    """Fit all machines to texts described by the rows of ``x``."""
    lang = np.array(languages, dtype=object)
    family = np.array([FAMILY_OF.get(code, code) for code in languages], dtype=object)
    members = {f: sorted(set(lang[family == f])) for f in sorted(set(family))}
    every = np.arange(len(lang))
    families = {f: fit_machine(x, every, family == f) if len(members) > 1 else None
                for f in members}
    pairs: dict[str, dict[tuple[str, str], Machine]] = {f: {} for f in members}
    for f in members:
        for a, b in combinations(members[f], 2):
            of_pair = np.flatnonzero((lang == a) | (lang == b))
            pairs[f][a, b] = fit_machine(x, of_pair, lang[of_pair] == a)
    return Model(families, pairs, members)


def described_sample(docs: DataFrame, n_docs: int = TRAINING_DOCS) -> tuple[np.ndarray, list[str]]:
    """Descriptions and languages of about ``n_docs`` labelled texts, evenly many per language.

    Texts are drawn by a hash of their id and described where they are stored, so the driver
    gets a bounded number of vectors of a bounded length, and no texts.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, n_docs / len(sizes) / n).otherwise(share)
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    @F.arrow_udf("struct<at:binary,x:binary>")
    def described(texts: pa.Array) -> pa.Array:
        found = [features(t.as_py()) for t in texts]
        used = [np.flatnonzero(x) if x is not None else np.zeros(0, np.int64) for x in found]
        return pa.StructArray.from_arrays(
            [pa.array([at.astype("<u2").tobytes() for at in used], pa.binary()),
             pa.array([x[at].tobytes() if len(at) else b"" for x, at in zip(found, used)],
                      pa.binary())], ["at", "x"])

    rows = [r for r in drawn.select("lang", described("text").alias("d")).collect() if r["d"]["at"]]
    x = np.zeros((len(rows), FEATURES), dtype=np.float32)
    for k, row in enumerate(rows):
        x[k, np.frombuffer(row["d"]["at"], "<u2")] = np.frombuffer(row["d"]["x"], "<f4")
    return x, [r["lang"] for r in rows]


def identified(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score``, which replace any of these names.

    A text that is null or has no letter is unknown, with score 0, and so is every text if no
    labelled one could be learned from. Repeated rows get equal results.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [sent.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([lang for lang, _ in found], pa.string()),
             pa.array([score for _, score in found], pa.float64())], ["lang", "score"])

    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*others, predicted(F.coalesce("text", F.lit(""))).alias("__found")).select(
        *others, F.col("__found.lang").alias("lang_pred"), "__found.score")


def identified_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, from a model that never saw the held-out quarter."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(*described_sample(docs.where(~held_out)))
    return identified(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
