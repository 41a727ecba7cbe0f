"""Words and word shingles as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words(text: Column) -> Column:
    """The words of a text in order; an empty array if it is null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def shingle_hashes(words_column: str, size: int) -> Column:
    """A hash of every run of ``size`` words, in order; of all words if there are fewer.

    ``words_column`` must name a column that holds the words, so that they are split once.
    """
    w = F.col(words_column)
    runs = F.greatest(F.size(w) - (size - 1), F.least(F.size(w), F.lit(1)))
    return F.transform(F.slice(w, F.lit(1), runs), lambda _, i: F.xxhash64(*[F.get(w, i + j) for j in range(size)]))
