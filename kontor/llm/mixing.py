"""Mixing sources to target weights by repeating and dropping whole documents.

Sources share the total size by weight. A source's target stops at ``most`` times
its own size, and the excess is shared by weight among the others until no
target is above its limit. A document of a source with rate ``target / size`` is
emitted ``floor(rate)`` times, plus once more with a probability equal to the
fraction. The draw hashes the document's id with a seed, so reruns agree.

Size is the number of words; a null text has none. A null source is a source of
its own, after all others. Sources without words have target 0 and rate 0. Rows
with the same id get the same draw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.functions.ordering import row_positions
from kontor.llm.words import word_count

WEIGHTS = (1, 2, 3)
MOST = 3  # times a document may be taken


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """source, source_size, target of each source of ``sized`` (columns source, size).

    Weights are dealt to the sources by code point order, repeating.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = row_positions(sources, [F.asc_nulls_last("source")], "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = placed.select("source", "source_size", weight.alias("weight"))
    level = _shared_level(weighed, most)
    target = F.least(F.col("weight") * F.lit(level), F.lit(float(most)) * F.col("source_size"))
    return weighed.select("source", "source_size", target.alias("target"))


def _shared_level(weighed: DataFrame, most: int) -> float:
    """Size per unit of weight at which the targets add up to the total size.

    Every pass fixes the sources whose limit lies below the level and shares the
    rest anew. The level only rises, and the loop ends when no source is added.
    """
    limit = F.lit(float(most)) * F.col("source_size")
    total = float(weighed.agg(F.sum("source_size")).first()[0] or 0)
    level, fixed = 0.0, -1
    while True:
        full = limit <= F.lit(level) * F.col("weight")
        row = weighed.agg(
            F.count(F.when(full, 1)).alias("fixed"),
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)).alias("given"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("open"),
        ).first()
        if row["fixed"] == fixed or not row["open"]:
            return level
        fixed, level = row["fixed"], (total - row["given"]) / row["open"]


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST, seed: int = 17, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``: how often the mix takes the document.

    Columns of these names are replaced, others kept.
    """
    sized = docs.drop("source_size", "target", "copies").withColumn("size", word_count(F.col(text)))
    targets = source_targets(sized.select("source", "size"), weights, most).withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    joined = sized.join(targets, sized["source"].eqNullSafe(targets["_source"]), "left").drop(targets["_source"])
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return joined.withColumn("copies", copies.cast("long"))


def emit(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mixed corpus: every document as many times as it is taken."""
    return mixed.filter("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*columns)
