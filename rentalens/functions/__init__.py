"""Column-level helpers built from Spark's built-in functions."""

from rentalens.functions.columns import (
    STOP_WORDS,
    description_words,
    json_array,
    month_start,
    ntz,
    within,
)

__all__ = ["STOP_WORDS", "description_words", "json_array", "month_start", "ntz", "within"]
