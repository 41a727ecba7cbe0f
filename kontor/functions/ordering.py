"""Gapless global numbering without a single-partition window.

A window ``row_number() OVER (ORDER BY ...)`` with no ``PARTITION BY`` moves
every row into one task. Here rows are range-partitioned on the order,
numbered inside each partition, and shifted by the row counts of the earlier
partitions. The offsets table has one row per partition, so its size is bounded
by the partition count and it is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id keeps the row index in the low 33 bits


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def row_positions(
    df: DataFrame, order: list[Column], name: str = "position", num_partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``, gapless and unique.

    The order must be total (end it with a unique key) for the result to be
    deterministic. The numbered rows are checkpointed before the offsets are
    computed, so a lost executor cannot renumber part of the data.
    """
    n = _partitions(df, num_partitions)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rp_mid", F.monotonically_increasing_id())
        .withColumn("_rp_pid", F.shiftright("_rp_mid", 33))
        .withColumn("_rp_idx", F.col("_rp_mid").bitwiseAND(F.lit(_LOW_BITS)))
        .drop("_rp_mid")
    )
    ranged = freeze(ranged)
    offsets = (
        ranged.groupBy("_rp_pid")
        .agg(F.count(F.lit(1)).alias("_rp_n"))
        .withColumn(
            "_rp_off",
            F.coalesce(
                F.sum("_rp_n").over(Window.orderBy("_rp_pid").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_rp_pid", "_rp_off")
    )
    return (
        ranged.join(F.broadcast(offsets), "_rp_pid")
        .withColumn(name, (F.col("_rp_off") + F.col("_rp_idx") + 1).cast("long"))
        .drop("_rp_pid", "_rp_idx", "_rp_off")
    )


def top_ranked(
    df: DataFrame, value: str, key: str, limit: int | None, name: str = "rank"
) -> DataFrame:
    """Rows ordered by ``value`` descending, then ``key``; ``name`` = 1 + rows with a higher value.

    With a ``limit`` the top rows are taken first (a distributed top-k), and the
    rank over them equals the global rank because every row with a higher value
    is among them. Without one, ranks come from :func:`row_positions`: the rank
    of a value is the first position it occupies.
    """
    order = [F.col(value).desc(), F.col(key).asc()]
    if limit is not None:
        if limit < 1:
            raise ValueError("limit must be at least 1")
        top = df.orderBy(*order).limit(limit)
        return top.withColumn(name, F.rank().over(Window.orderBy(F.col(value).desc())))
    numbered = row_positions(df, order, "_position")
    first = numbered.groupBy(F.col(value).alias("_value")).agg(F.min("_position").alias("_first"))
    return (
        numbered.join(first, numbered[value].eqNullSafe(first["_value"]))
        .withColumn(name, F.col("_first").cast("int"))
        .drop("_position", "_value", "_first")
        .orderBy(*order)
    )


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    ``totals`` must be a global aggregate (no grouping), which has exactly one
    row. It runs once as a scalar subquery and its values are attached to each
    row as constants: no join and no shuffle of ``df``.
    """
    packed = totals.select(F.struct(*totals.columns)).scalar()
    return df.withColumn("_totals", packed).select("*", *[F.col(f"_totals.{c}").alias(c) for c in totals.columns]).drop(
        "_totals"
    )


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint (in spark.checkpoint.dir) and cut its lineage.

    The frame is cached first so the checkpoint writes it without computing it
    a second time; the cache is dropped once the checkpoint files exist.
    """
    df.persist()
    frozen = df.checkpoint(eager=True)
    df.unpersist()
    return frozen
