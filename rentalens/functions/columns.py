"""Column expressions shared by the jobs: time bounds, tokens and JSON text.

All of these stay inside Spark's built-in functions, so they run in
whole-stage generated code with no Python per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words dropped from film descriptions before they are compared.
STOP_WORDS: tuple[str, ...] = ("a", "an", "and", "in", "the", "of", "who")


def ntz(value: str | _dt.date | _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal. A date means 00:00:00 of that day.

    Casting text keeps the value free of the session time zone.
    """
    if isinstance(value, _dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = value.isoformat()
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def within(col: Column | str, start, end) -> Column:
    """Inclusive range test, ``start <= col <= end``; dates mean midnight."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(ntz(start), ntz(end))


def month_start(ts: Column | str) -> Column:
    """First instant of the month of a ``timestamp_ntz`` value, as ``timestamp_ntz``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(c.cast("date"), "MM").cast("timestamp_ntz")


def description_words(description: Column | str,
                      stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """Distinct lower-case words of a description, without stop words.

    Splits on every single space, so adjacent, leading or trailing spaces
    give an empty word, and punctuation stays attached. A NULL or empty
    description gives an empty array.
    """
    d = F.col(description) if isinstance(description, str) else description
    words = F.split(F.lower(d), " ", -1)
    kept = F.array_except(words, F.array(*[F.lit(w) for w in stop_words]))
    return F.when(d.isNull() | (d == ""), F.array().cast("array<string>")).otherwise(kept)


def json_array(items: Column) -> Column:
    """Compact JSON text of an array of structs, keeping NULL fields as ``null``."""
    return F.to_json(items, {"ignoreNullFields": "false"})
