"""Snapshots from the operational database over JDBC, split by id ranges.

Each table is read by ``numPartitions`` parallel queries, one per id range,
so no single connection carries a whole table. Columns are cast to the
lake schema on the way in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor import schema as S


def id_range_predicates(low: int, high: int, partitions: int) -> list[str]:
    """WHERE clauses covering [low, high] in ``partitions`` contiguous id ranges, plus NULL ids."""
    if high < low:
        return ["id IS NULL"]
    partitions = max(1, min(partitions, high - low + 1))
    step = (high - low + 1) / partitions
    bounds = [low + int(round(i * step)) for i in range(partitions)] + [high + 1]
    preds = [f"id >= {a} AND id < {b}" for a, b in zip(bounds, bounds[1:]) if b > a]
    preds[0] = f"({preds[0]}) OR id IS NULL"
    return preds


def snapshot_table(spark: SparkSession, url: str, table: str, name: str, partitions: int,
                   properties: dict[str, str] | None = None) -> DataFrame:
    """Read one database table in id-range slices and cast it to the schema of ``name``."""
    props = dict(properties or {})
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b", properties=props).first()
    )
    low, high = (bounds[0], bounds[1]) if bounds and bounds[0] is not None else (0, -1)
    df = spark.read.jdbc(url, table, predicates=id_range_predicates(int(low), int(high), partitions), properties=props)
    struct = S.SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in struct.fields])


def snapshot_from_database(spark: SparkSession, url: str, folder: str, partitions: int = 16,
                           tables: dict[str, str] | None = None, properties: dict[str, str] | None = None) -> None:
    """Copy the ERP tables into ``folder`` as a snapshot; ``tables`` maps lake names to database tables."""
    from kontor.plans.snapshots import write_table

    for name, source in (tables or {n: n for n in S.ERP_TABLES}).items():
        write_table(snapshot_table(spark, url, source, name, partitions, properties), folder, name)
