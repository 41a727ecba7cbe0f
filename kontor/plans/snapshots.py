"""Writing new table snapshots.

A snapshot is a folder of Parquet tables named ``<table>.parquet``, readable
again with :func:`kontor.sources.tables.load_tables`. Document headers are
partitioned by ``doc_type`` so that type filters prune whole folders, and
sorted by date within files so row-group statistics skip old dates. A
snapshot is always written to a new folder; the one being read is never
overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kontor.schema import SCHEMAS
from kontor.sources.tables import read_table

HEADER_TABLES = ("purchase_docs", "sales_docs")


def write_table(df: DataFrame, folder: str, name: str) -> None:
    """Write one table of a snapshot (fails if it already exists)."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    columns = SCHEMAS[name].fieldNames() if name in SCHEMAS else df.columns
    df = df.select(*columns)
    if name in HEADER_TABLES:
        df.sortWithinPartitions("doc_type", "doc_date").write.partitionBy("doc_type").mode("errorifexists").parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)


def write_snapshot(tables: dict[str, DataFrame], folder: str) -> None:
    """Write the tables of a snapshot, as concurrent jobs."""
    from kontor.plans.concurrent import run_all

    run_all([(lambda n=name, d=df: write_table(d, folder, n)) for name, df in tables.items()])


def read_snapshot(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in names}
