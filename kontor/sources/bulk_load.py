"""Multi-row inserts into an ERP table with the schema's column defaults.

A column the new rows do not carry takes its default (or NULL when it has
none); a column they carry keeps its values, NULL included. The result is
cast to the table's schema and written, together with the existing rows, as
the table of a new snapshot folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor import schema as S
from kontor.functions.ordering import row_positions
from kontor.functions.times import fixed_time
from kontor.plans.snapshots import write_table

DEFAULT_AS_OF = dt.datetime(2026, 7, 1)


def column_defaults(table: str, as_of: dt.datetime, user: str) -> dict[str, Column]:
    """The ERP schema's defaults for ``table``: literals, the load time or the loading user."""
    today = F.lit(as_of.date())
    now = fixed_time(as_of)
    zero = F.lit(0)
    header = {
        "doc_date": today, "status": F.lit("offen"), "net_amount": zero, "vat_amount": zero,
        "gross_amount": zero, "created_at": now, "created_by": F.lit(user),
    }
    line = {"unit": F.lit("Stk"), "discount_pct": zero, "vat_rate": F.lit(19)}
    defaults = {
        "payment_terms": {"net_days": F.lit(30)},
        "parties": {"credit_limit": F.lit(5000), "active": F.lit(True), "created_at": now},
        "addresses": {"is_default": F.lit(False)},
        "articles": {
            "unit": F.lit("Stk"), "sale_price": zero, "cost_price": zero, "vat_rate": F.lit(19),
            "stock": zero, "min_stock": zero, "active": F.lit(True),
        },
        "purchase_docs": header,
        "sales_docs": header,
        "purchase_lines": line,
        "sales_lines": line,
    }
    return defaults.get(table, {})


def with_defaults(rows: DataFrame, table: str, as_of: dt.datetime = DEFAULT_AS_OF, user: str = "erp_batch") -> DataFrame:
    """``rows`` in the full schema of ``table``: given columns cast, omitted ones defaulted."""
    defaults = column_defaults(table, as_of, user)
    given = set(rows.columns)
    unknown = given - set(S.SCHEMAS[table].fieldNames())
    if unknown:
        raise ValueError(f"columns not in {table}: {sorted(unknown)}")
    cols = []
    for f in S.SCHEMAS[table].fields:
        value = F.col(f.name) if f.name in given else defaults.get(f.name, F.lit(None))
        cols.append(value.cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def bulk_load(existing: DataFrame, rows: DataFrame, table: str, folder: str,
              as_of: dt.datetime = DEFAULT_AS_OF, user: str = "erp_batch") -> None:
    """Write ``existing`` plus the defaulted ``rows`` as ``table`` of the snapshot in ``folder``."""
    write_table(existing.unionByName(with_defaults(rows, table, as_of, user)), folder, table)


def catalogue_articles(parts: DataFrame, articles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A supplier's parts as new articles, and the rejected parts with their reason.

    ``invalid``: no name or price, a number or name too long for its column, or a
    price that does not fit. ``conflict``: the article number exists already. Ids
    follow the largest existing one in the order of the part keys.
    """
    price = F.col("p_retailprice").try_cast("decimal(38,10)")
    given = parts.select(
        "p_partkey",
        F.concat(F.lit("P-"), F.col("p_partkey").cast("string")).alias("article_no"),
        F.col("p_name").alias("name"),
        F.col("p_type").alias("description"),
        F.round(price, 4).try_cast("decimal(12,4)").alias("sale_price"),
    )
    valid = F.col("name").isNotNull() & F.col("sale_price").isNotNull()
    valid &= (F.length("article_no") <= 20) & (F.length("name") <= 120)
    known = articles.select("article_no").distinct().withColumn("_known", F.lit(True))
    judged = given.join(known, "article_no", "left").withColumn(
        "reason", F.when(~valid, "invalid").when(F.col("_known"), "conflict")
    )
    largest = articles.agg(F.coalesce(F.max("id"), F.lit(0)).alias("id")).first()["id"]
    placed = row_positions(judged.filter("reason is null").drop("reason", "_known"), [F.col("p_partkey")])
    rows = placed.withColumn("id", F.col("position") + largest).drop("position", "p_partkey")
    return with_defaults(rows, "articles"), judged.filter("reason is not null").drop("_known")
