"""Normalised words and word shingles as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normal_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; an empty array for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles(words: Column, size: int) -> Column:
    """A 64-bit hash for each run of `size` neighbouring words, in order; a shorter text is one run, no words are none.

    words must be a column of the input, not an expression: it is read once for every run.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(1)))
    return F.when(F.size(words) > 0, F.transform(starts, lambda k: F.xxhash64(F.slice(words, k, size)))).otherwise(
        F.array().cast("array<bigint>"))
