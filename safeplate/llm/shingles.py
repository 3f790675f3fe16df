"""Words and word shingles as 64-bit hashes, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Digits, letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE = 5


def word_hashes(text: str) -> Column:
    """A hash for each word of the whole lower-cased text; none for a null text."""
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(WORD), F.lit(0))
    return F.transform(words, lambda word: F.xxhash64(word))


def shingle_hashes(hashes: str) -> Column:
    """A hash for each run of five words of an array column of word hashes; none for fewer words."""
    starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (SHINGLE - 1), F.lit(0)))
    return F.transform(starts, lambda first, i: F.xxhash64(first, *[F.get(hashes, i + k) for k in range(1, SHINGLE)]))
