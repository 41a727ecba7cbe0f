"""Value-added tax owed to the tax office."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor import schema as S
from kontor.operators.reports import SUM_MONEY, distinct_lines
from kontor.sources.tables import SIDES, Tables

TYPES = {"sales": (S.INVOICE, S.CREDIT_NOTE), "purchase": (S.SUPPLIER_INVOICE,)}


def vat_return(t: Tables) -> DataFrame:
    """Tax charged to customers less tax paid to suppliers, per month and rate.

    Tax is taken from the lines and rounded once per document and rate, as on the documents themselves. Credit notes
    count against invoices; drafts and cancelled documents don't count. ``vat_due`` is negative for a refund.
    """
    parts = []
    for side in SIDES:
        docs = side.docs_of(t).filter(F.col("doc_type").isin(*TYPES[side.name]) & ~F.col("status").isin(S.DRAFT, S.CANCELLED))
        docs = docs.select(F.col("id").alias("doc_id"), F.date_format("doc_date", "yyyy-MM").alias("month"), "doc_type")
        lines = distinct_lines(side.lines_of(t).select("id", "doc_id", "vat_rate", "net_amount").join(docs, "doc_id"))
        per_doc = lines.groupBy("doc_id", "month", "doc_type", "vat_rate").agg(F.sum("net_amount").alias("net"))
        sign = F.when(F.col("doc_type") == S.CREDIT_NOTE, -1).otherwise(1)
        amounts = {"net": F.col("net") * sign, "vat": F.round(F.col("net") * F.col("vat_rate") / F.lit(100), 2) * sign}
        parts.append(per_doc.select("month", "vat_rate", *[v.cast(SUM_MONEY).alias(f"{side.name}_{name}") for name, v in amounts.items()]))
    sums = {c: F.coalesce(F.sum(c), F.lit(0)).cast(SUM_MONEY) for c in ("sales_net", "sales_vat", "purchase_net", "purchase_vat")}
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).groupBy("month", "vat_rate").agg(*[v.alias(c) for c, v in sums.items()])
    return rows.withColumn("vat_due", (F.col("sales_vat") - F.col("purchase_vat")).cast(SUM_MONEY))


# Reference SQL (DuckDB dialect), over the tables as views of their own names.

VAT_RETURN_SQL = """
WITH docs AS (
  SELECT 's' AS side, id, doc_type, doc_date, status FROM sales_docs WHERE doc_type IN ('REC', 'GUT')
  UNION ALL SELECT 'p', id, doc_type, doc_date, status FROM purchase_docs WHERE doc_type = 'ERE'
), lines AS (
  SELECT DISTINCT 's' AS side, * FROM sales_lines UNION ALL SELECT DISTINCT 'p', * FROM purchase_lines
), rates AS (
  SELECT side, d.id, strftime(doc_date, '%Y-%m') AS month, vat_rate, CASE doc_type WHEN 'GUT' THEN -1 ELSE 1 END AS sign,
         sum(net_amount) AS net, round(sum(net_amount) * vat_rate * 0.01::DECIMAL(3,2), 2) AS vat
  FROM docs d JOIN lines l USING (side) WHERE l.doc_id = d.id AND status NOT IN ('entwurf', 'storniert') GROUP BY side, d.id, doc_date, doc_type, vat_rate
), sums AS (
  SELECT month, vat_rate,
         coalesce(sum(sign * net) FILTER (side = 's'), 0) AS sales_net, coalesce(sum(sign * vat) FILTER (side = 's'), 0) AS sales_vat,
         coalesce(sum(net) FILTER (side = 'p'), 0) AS purchase_net, coalesce(sum(vat) FILTER (side = 'p'), 0) AS purchase_vat
  FROM rates GROUP BY month, vat_rate
)
SELECT *, sales_vat - purchase_vat AS vat_due FROM sums
"""
