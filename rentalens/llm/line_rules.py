"""Quality rules that judge lines first and documents second.

Every line faces rules on punctuation, symbols, capitals, navigation and boilerplate. Lines
that fail are removed. A document is then rejected if too much of its text is gone, or if it
is short or repetitive as a whole. Everything is decided row by row, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalens.llm.tables import read_table

MIN_WORDS = 50
#: Share of words in repeated three-word windows above which a document is repetitive.
MAX_REPEATED = 0.5
#: Share of a document's characters that its failing lines may hold.
MAX_LOST = 0.3

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"
SENTENCE_END = tuple(".!?…:;。！？\"'”’»)")
# A line cut off at its end is still prose if a sentence ended within it.
INNER_SENTENCE = re.compile(r"\w[.!?…] \w")
# What separates the entries of menus and link lists.
MENU_MARKS = re.compile(r"\s[|»›•·>/]+(?=\s|$)")
BOILERPLATE = re.compile(
    r"all rights reserved|licensed under|released under the|general public license"
    r"|terms of (use|service)|privacy policy|cookie (policy|settings)|accept cookies"
    r"|enable javascript|copyright \(c\)|©|subscribe to our newsletter|skip to content",
    re.IGNORECASE)
DOUBLED_MARKS = re.compile(r"([!?#*$%&|<>])\1")


class Verdict(NamedTuple):
    """Counts over the whole text, the verdicts, and the text without failing lines."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    base_failed: bool
    kept: bool
    clean_text: str


VERDICT_TYPE = pa.struct([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()),
    ("kept", pa.bool_()), ("clean_text", pa.string())])


def failed_rule(line: str) -> str | None:
    """The first rule that ``line`` fails, or None. The line has at least one word."""
    words = len(line.split())
    if not line.rstrip().endswith(SENTENCE_END) and not INNER_SENTENCE.search(line):
        return "punctuation"
    if len(MENU_MARKS.findall(line)) * 5 > words:
        return "navigation"
    if len(DOUBLED_MARKS.findall(line)) * 5 > words:
        return "symbols"
    if words > 2 and line.isupper():
        return "capitals"
    if BOILERPLATE.search(line):
        return "boilerplate"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice in ``words``."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    inside = bytearray(len(words))
    for k, window in enumerate(windows):
        if seen[window] > 1:
            inside[k:k + 3] = b"\1\1\1"
    return inside.count(1)


def judge(text: str) -> Verdict:
    """Apply all rules to one text."""
    words = text.encode().split()
    n_repeat = repeated_words(words)
    seen: set[str] = set()
    duplicates = lost = 0
    good = []
    for line in text.split("\n"):
        if line.strip(SPACES):
            duplicates += line in seen
            seen.add(line)
            if failed_rule(line):
                lost += len(line)
                continue
        good.append(line)
    failed = len(words) < MIN_WORDS or n_repeat > MAX_REPEATED * len(words)
    return Verdict(
        len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
        duplicates, n_repeat, failed, not failed and lost <= MAX_LOST * len(text),
        "\n".join(good))


def line_verdict(text: Column) -> Column:
    """:class:`Verdict` of a text column as a struct; null counts as empty, which fails."""
    fields = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
              "n_repeat_words long, base_failed boolean, kept boolean, clean_text string")

    @F.arrow_udf(f"struct<{fields.replace(' ', ':').replace(',:', ',')}>")
    def verdicts(texts: pa.Array) -> pa.Array:
        return pa.array([judge(t.as_py())._asdict() for t in texts], VERDICT_TYPE)
    # A filter on the verdict would otherwise judge every text a second time.
    return verdicts.asNondeterministic()(F.coalesce(text, F.lit("")))


def cleaned(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their failing lines, in the columns of ``docs``.

    ``n_chars``, if there is such a column, follows the new text. Repeated rows are judged
    alike and stay repeated.
    """
    judged = docs.withColumn("__verdict", line_verdict(F.col("text"))).where("__verdict.kept")
    changed = judged.withColumn("text", F.col("__verdict.clean_text"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.drop("__verdict")


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return read_table(spark, sf_dir, "documents").select(
        "doc_id", line_verdict(F.col("text")).alias("v")).select(
        "doc_id", "v.n_words", "v.word_chars", "v.n_symbols", "v.n_dup_lines",
        "v.n_repeat_words", "v.base_failed", "v.kept")
