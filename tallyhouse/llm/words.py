"""Words and word shingles as column expressions.

A word is a run of characters other than the space and the control characters tab to carriage
return. A null text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """All words of a text, in order."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def shingle_hashes(word_list: Column, size: int) -> Column:
    """A 64-bit hash per run of ``size`` words; a shorter text gives one hash, one without words none."""
    last = F.greatest(F.size(word_list) - (size - 1), F.lit(1))
    return F.when(F.size(word_list) > 0, F.transform(
        F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(word_list, i, size)))
    ).otherwise(F.array().cast("array<bigint>"))
