"""Checking supplier invoices before they are paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor import schema as S
from kontor.operators.chains import chain_roots
from kontor.operators.reports import SUM_MONEY
from kontor.sources.tables import Tables


def three_way_match(t: Tables) -> DataFrame:
    """What was ordered, received and invoiced, per purchase order and article.

    A goods receipt or supplier invoice belongs to the first order met on the way back through its
    predecessors; one that meets none is left out. So the chains are followed as if orders had no predecessor, which
    ends every walk at the first order. Lines without an article are compared together.
    """
    is_order = F.col("doc_type") == S.PURCHASE_ORDER
    links = t.purchase_docs.select("id", F.when(~is_order, F.col("predecessor_id")).alias("predecessor_id"))
    orders = t.purchase_docs.filter(is_order).select(F.col("id").alias("order_id"), F.col("status").alias("order_status"))
    compared = t.purchase_docs.filter(F.col("doc_type").isin(S.PURCHASE_ORDER, S.GOODS_RECEIPT, S.SUPPLIER_INVOICE))
    members = compared.select("id", "doc_type").join(chain_roots(links).select("id", F.col("root_id").alias("order_id")), "id")

    # Dealt out by document once, for the copies, the sums and the join; then by order, for the totals and the join.
    partitions = int(t.spark.conf.get("spark.sql.shuffle.partitions"))
    lines = t.purchase_lines.select("id", "doc_id", "article_id", "quantity", "net_amount")
    lines = lines.repartition(partitions, "doc_id").distinct()
    sums = lines.groupBy("doc_id", "article_id").agg(F.sum("quantity").alias("quantity"), F.sum("net_amount").alias("net"))

    def total(column: str, kind: str, to: str) -> Column:
        return F.sum(F.when(F.col("doc_type") == kind, F.col(column)).otherwise(0)).cast(to)

    quantity, money = "decimal(22,3)", SUM_MONEY
    found = sums.join(members.withColumnRenamed("id", "doc_id"), "doc_id").repartition(partitions, "order_id")
    totals = found.groupBy("order_id", "article_id").agg(
        total("quantity", S.PURCHASE_ORDER, quantity).alias("ordered_qty"),
        total("quantity", S.GOODS_RECEIPT, quantity).alias("received_qty"),
        total("quantity", S.SUPPLIER_INVOICE, quantity).alias("invoiced_qty"),
        total("net", S.PURCHASE_ORDER, money).alias("ordered_net"),
        total("net", S.SUPPLIER_INVOICE, money).alias("invoiced_net"),
    )
    same = (F.col("ordered_qty") == F.col("received_qty")) & (F.col("ordered_qty") == F.col("invoiced_qty"))
    return totals.join(orders, "order_id").select(
        "order_id", "article_id", "order_status", "ordered_qty", "received_qty", "invoiced_qty", "ordered_net",
        "invoiced_net", (same & (F.col("ordered_net") == F.col("invoiced_net"))).alias("matches"),
    )


# Reference SQL (DuckDB dialect), over the tables as views of their own names.

THREE_WAY_MATCH_SQL = """
WITH RECURSIVE walk AS (
  SELECT id AS doc_id, doc_type AS kind, id AS at FROM purchase_docs WHERE doc_type IN ('BES', 'WEI', 'ERE')
  UNION
  SELECT w.doc_id, w.kind, d.predecessor_id
  FROM walk w JOIN purchase_docs d ON d.id = w.at AND d.doc_type <> 'BES' WHERE d.predecessor_id IS NOT NULL
), found AS (
  SELECT w.doc_id, w.kind, o.id AS order_id, o.status FROM walk w JOIN purchase_docs o ON o.id = w.at AND o.doc_type = 'BES'
), lines AS (SELECT DISTINCT * FROM purchase_lines), sums AS (
  SELECT order_id, article_id, min(status) AS order_status,
         coalesce(sum(quantity) FILTER (kind = 'BES'), 0) AS ordered_qty,
         coalesce(sum(quantity) FILTER (kind = 'WEI'), 0) AS received_qty,
         coalesce(sum(quantity) FILTER (kind = 'ERE'), 0) AS invoiced_qty,
         coalesce(sum(net_amount) FILTER (kind = 'BES'), 0) AS ordered_net,
         coalesce(sum(net_amount) FILTER (kind = 'ERE'), 0) AS invoiced_net
  FROM found JOIN lines USING (doc_id) GROUP BY order_id, article_id
)
SELECT order_id, article_id, order_status, ordered_qty, received_qty, invoiced_qty, ordered_net, invoiced_net,
       ordered_qty = received_qty AND ordered_qty = invoiced_qty AND ordered_net = invoiced_net AS matches
FROM sums
"""
