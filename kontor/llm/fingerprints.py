"""SimHash document fingerprints and searches within a Hamming radius.

Every run of five lower-case words is a term, weighted by how often it occurs.
Each term's hash votes on every bit, for a one or against it, and the majority
decides. Texts that share most terms get fingerprints that differ in few bits.

Votes are counted as sums over the exploded terms. Two 32-bit counters share one
64-bit sum, so a text may have up to 2**31 terms. Equal texts have equal
fingerprints. Null texts, and texts without words, have no terms and get the
fingerprint of zeros.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor.llm.words import shingle_hashes, words

SHINGLE = 5
HASHES = 2  # of 64 bits each
BITS = 64 * HASHES
_PAIR = (1 << 32) | 1  # the lowest bit of both counters in a sum
_LOW = (1 << 32) - 1


def fingerprint_texts(df: DataFrame, key: list[str], text: str = "text", into: str = "fingerprint") -> DataFrame:
    """``key`` and ``into``: the hexadecimal fingerprint of the row's whole text.

    ``key`` must identify a row. A table already partitioned by some of its columns isn't shuffled.
    """
    split = df.select(*key, words(F.lower(text)).alias("_words"))
    terms = split.select(*key, F.explode_outer(shingle_hashes("_words", SHINGLE)).alias("_term"))
    hashes = {0: F.col("_term")} | {n: F.xxhash64("_term", F.lit(n)) for n in range(1, HASHES)}
    hashed = terms.select(*key, *[h.alias(f"_h{n}") for n, h in hashes.items()], F.col("_term").isNotNull().cast("long").alias("_one"))
    votes = {
        f"_v{n}_{i}": F.sum(F.when(F.col("_one") == 1, F.shiftrightunsigned(f"_h{n}", i).bitwiseAND(F.lit(_PAIR))).otherwise(F.lit(0)))
        for n in range(HASHES)
        for i in range(32)
    }
    counted = hashed.groupBy(*key).agg(F.sum("_one").alias("_terms"), *[v.alias(name) for name, v in votes.items()])

    def half(n: int, high: bool) -> Column:
        """32 bits of a fingerprint, the majority of each counter."""

        def bit(i: int) -> Column:
            votes_for = F.shiftrightunsigned(f"_v{n}_{i}", 32) if high else F.col(f"_v{n}_{i}").bitwiseAND(F.lit(_LOW))
            return F.when(votes_for * 2 > F.col("_terms"), F.lit(1 << i)).otherwise(F.lit(0))

        return F.lpad(F.hex(reduce(lambda a, b: a.bitwiseOR(b), [bit(i).cast("long") for i in range(32)])), 8, "0")

    return counted.select(*key, F.lower(F.concat(*[half(n, high) for n in range(HASHES) for high in (True, False)])).alias(into))


def _chunks(fingerprint: Column) -> list[Column]:
    """The fingerprint as numbers of 32 bits."""
    return [F.conv(F.substring(fingerprint, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(BITS // 32)]


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return reduce(lambda x, y: x + y, [F.bit_count(x.bitwiseXOR(y)) for x, y in zip(_chunks(a), _chunks(b))])


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, from 0 to 1."""
    return F.lit(1.0) - distance(a, b) / F.lit(float(BITS))


def within_radius(queries: DataFrame, table: DataFrame, radius: int = 3, blocks: int = 4) -> DataFrame:
    """All pairs of a query fingerprint and a table fingerprint that differ in at most ``radius`` bits.

    Both inputs have a ``fingerprint`` column; equal ones are searched once.
    Returns ``query``, ``fingerprint`` and ``distance``. The bits are cut into
    ``blocks`` blocks. At most ``radius`` blocks can hold a difference, so one
    table for each choice of ``blocks - radius`` blocks, moved to the front as
    the key, finds every pair. More blocks make longer keys and more tables.
    """
    if not radius < blocks <= BITS // 4:
        raise ValueError("blocks must exceed radius and have whole hexadecimal digits")
    digits = BITS // 4
    cuts = [digits * i // blocks for i in range(blocks + 1)]
    block = lambda i: F.substring("fingerprint", cuts[i] + 1, cuts[i + 1] - cuts[i])
    permutations = list(combinations(range(blocks), blocks - radius))
    keys = F.array(*[F.concat_ws(":", F.lit(str(n)), *[block(i) for i in chosen]) for n, chosen in enumerate(permutations)])
    permuted = lambda df: df.select("fingerprint").filter("fingerprint is not null").distinct().withColumn("key", F.explode(keys))
    pairs = permuted(queries).withColumnRenamed("fingerprint", "query").join(permuted(table), "key")
    near = pairs.withColumn("distance", distance(F.col("query"), F.col("fingerprint"))).filter(F.col("distance") <= radius)
    return near.select("query", "fingerprint", "distance").distinct()
