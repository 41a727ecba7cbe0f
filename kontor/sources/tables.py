"""Typed access to the ERP tables.

``load_tables(spark, root)`` returns a :class:`Tables` bundle. Each attribute is a
lazy DataFrame over ``<root>/<table>.parquet`` read with the explicit schema of
:mod:`kontor.schema`, so column pruning and filter pushdown reach the Parquet
scan. A table may be a single file or a folder of part files (as written by
the snapshot jobs, possibly partitioned by ``doc_type``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kontor import schema as S


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of one ERP table below ``root``, columns in schema order."""
    struct = S.SCHEMAS[name]
    df = spark.read.schema(struct).parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*struct.fieldNames())


class Tables:
    """The bundle of ERP tables under one root folder.

    Tables are read on first use; an attribute may also be replaced by any
    DataFrame with the same columns (tests and bulk changes do this).
    """

    def __init__(self, spark: SparkSession, root: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in S.SCHEMAS:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            if self.root is None:
                raise AttributeError(f"table {name} was not given and no root folder is set")
            frames[name] = read_table(self.spark, self.root, name)
        return frames[name]

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy of the bundle in which the given tables are replaced."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, **merged)

    def register_views(self) -> None:
        """Register the eleven ERP tables, and the five ERP views, as temporary SQL views."""
        from kontor.operators import documents, master_data

        for name in S.ERP_TABLES:
            getattr(self, name).createOrReplaceTempView(name)
        master_data.customers_view(self).createOrReplaceTempView("customers")
        master_data.suppliers_view(self).createOrReplaceTempView("suppliers")
        master_data.article_stock(self).createOrReplaceTempView("article_stock")
        documents.open_invoices(self).createOrReplaceTempView("open_invoices")
        documents.purchase_overview(self).createOrReplaceTempView("purchase_overview")


def load_tables(spark: SparkSession, root: str) -> Tables:
    """Typed, lazy scan of the ERP tables stored under ``root``."""
    return Tables(spark, root)


@dataclass(frozen=True)
class Side:
    """What differs between purchasing and sales documents.

    Both sides share code; this small description names their tables, the
    party column, the allowed statuses and the default type of a new document.
    """

    name: str  # 'purchase' or 'sales'
    side_code: str  # doc_types.side: 'einkauf' or 'verkauf'
    docs: str
    lines: str
    party_col: str
    statuses: tuple[str, ...]
    default_type: str
    entity: str  # change_requests.entity

    def docs_of(self, t: Tables) -> DataFrame:
        return getattr(t, self.docs)

    def lines_of(self, t: Tables) -> DataFrame:
        return getattr(t, self.lines)


purchase_side = Side(
    name="purchase",
    side_code="einkauf",
    docs="purchase_docs",
    lines="purchase_lines",
    party_col="supplier_id",
    statuses=tuple(S.PURCHASE_STATUSES),
    default_type="BES",
    entity="purchase_doc",
)

sales_side = Side(
    name="sales",
    side_code="verkauf",
    docs="sales_docs",
    lines="sales_lines",
    party_col="customer_id",
    statuses=tuple(S.SALES_STATUSES),
    default_type="ANG",
    entity="sales_doc",
)

SIDES = (purchase_side, sales_side)
