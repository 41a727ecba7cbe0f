"""Document runs: orders for short articles, deliveries of ordered goods, and invoices for delivered ones.

A run finds what is due, creates numbered documents with their lines and returns the new tables. Run
again on these tables, it finds nothing left to do.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kontor import schema as S
from kontor.functions.ordering import freeze, row_positions, with_totals
from kontor.operators.changes import DEFAULT_AS_OF, max_id, new_docs, numbered_docs
from kontor.operators.documents import computed_net, line_totals
from kontor.operators.master_data import reorder_list
from kontor.operators.reports import SUM_MONEY, distinct_lines
from kontor.sources.tables import Side, Tables, purchase_side, sales_side


class Run(NamedTuple):
    """The new tables by name, the rows that describe what was created, and the rows that could not be served."""

    tables: dict[str, DataFrame]
    created: DataFrame
    left_over: DataFrame | None = None


def _numbered_lines(t: Tables, side: Side, lines: DataFrame, order: list[str]) -> DataFrame:
    """``lines`` with new consecutive ids in ``order``, whose first column is the document; ``_at`` counts within it."""
    placed = row_positions(lines.drop("id"), [F.col(c) for c in order], "_place")
    first = placed.groupBy(order[0]).agg(F.min("_place").alias("_first"))
    placed = with_totals(placed.join(first, order[0]), max_id(side.lines_of(t)))
    return placed.withColumns({
        "id": F.col("_max_id") + F.col("_place"), "_at": (F.col("_place") - F.col("_first") + 1).cast("int")
    }).drop("_place", "_first", "_max_id")


def _with_new(t: Tables, side: Side, docs: DataFrame, lines: DataFrame, as_of: dt.date, by: str, **values: Column) -> dict[str, DataFrame]:
    """Both tables with the numbered ``docs`` and their ``lines``; the headers get the lines' totals."""
    totals = docs.join(line_totals(lines).withColumnRenamed("doc_id", "_id"), "_id")
    amounts = {"net_amount": F.col("line_net"), "vat_amount": F.col("line_vat"), "gross_amount": F.col("line_net") + F.col("line_vat")}
    headers = new_docs(t, side, totals, as_of, created_by=F.lit(by), **amounts, **values)
    old = side.lines_of(t)
    typed = lines.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in old.schema.fields])
    return {side.docs: side.docs_of(t).unionByName(headers), side.lines: old.unionByName(typed)}


def reorder_run(t: Tables, as_of: dt.date = DEFAULT_AS_OF.date()) -> Run:
    """Order the shortfall of every short article that is not on an open order, one order per supplier.

    An article's supplier is that of the latest order for it whose supplier is known. Articles without
    one are left over.
    """
    orders = t.purchase_docs.filter(F.col("doc_type") == S.PURCHASE_ORDER)
    lines = t.purchase_lines.select("doc_id", "article_id").filter("article_id is not null").distinct()
    underway = lines.join(orders.filter(F.col("status") == S.OPEN).select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    short = reorder_list(t).filter("shortfall > 0").select(
        F.col("id").alias("article_id"), "name", "unit", "vat_rate", "cost_price", "shortfall"
    ).join(underway, "article_id", "left_anti")
    short = freeze(short)

    known = orders.join(t.parties.select(F.col("id").alias("supplier_id")), "supplier_id", "left_semi")
    suppliers = (
        lines.join(short.select("article_id"), "article_id", "left_semi")
        .join(known.select(F.col("id").alias("doc_id"), "supplier_id", "doc_date"), "doc_id")
        .groupBy("article_id")
        .agg(F.max_by("supplier_id", F.struct("doc_date", "doc_id")).alias("supplier_id"))
    )
    ordered = freeze(short.join(suppliers, "article_id"))
    wanted = ordered.select(F.col("supplier_id").alias("seq"), F.lit(S.PURCHASE_ORDER).alias("_type")).distinct()
    docs = freeze(numbered_docs(t, purchase_side, wanted.withColumn("_party", F.col("seq")), as_of))

    quantity = F.col("shortfall").cast(S.QUANTITY)
    placed = _numbered_lines(t, purchase_side, ordered, ["supplier_id", "article_id"])
    new = freeze(placed.join(docs.select(F.col("seq").alias("supplier_id"), "_id", "_doc_no"), "supplier_id").select(
        "id", F.col("_id").alias("doc_id"), F.col("_doc_no").alias("doc_no"), "supplier_id", F.col("_at").alias("line_no"), "article_id",
        F.col("name").alias("description"), quantity.alias("quantity"), "unit", F.col("cost_price").alias("unit_price"),
        F.lit(0).alias("discount_pct"), "vat_rate", F.round(quantity * F.col("cost_price"), 2).cast(SUM_MONEY).alias("net_amount"),
    ))
    created = new.select("doc_id", "doc_no", "supplier_id", "line_no", "article_id", "quantity", "unit_price", "net_amount")
    tables = _with_new(t, purchase_side, docs, new, as_of, by="reorder run")
    return Run(tables, created, short.join(suppliers, "article_id", "left_anti"))


def billing_run(t: Tables, as_of: dt.date = DEFAULT_AS_OF.date()) -> Run:
    """Invoice every completed delivery note of a known customer that has lines and no invoice yet.

    The invoice takes over the note's customer, address, payment term and lines; its totals follow from the lines.
    """
    billed = t.sales_docs.filter(F.col("doc_type") == S.INVOICE).select(F.col("predecessor_id").alias("id"))
    notes = t.sales_docs.filter((F.col("doc_type") == S.DELIVERY_NOTE) & (F.col("status") == S.CLOSED))
    notes = notes.join(t.parties.select(F.col("id").alias("customer_id")), "customer_id", "left_semi").join(billed, "id", "left_anti")
    notes = notes.join(t.sales_lines.select(F.col("doc_id").alias("id")), "id", "left_semi").select(
        F.col("id").alias("seq"), F.lit(S.INVOICE).alias("_type"), F.col("customer_id").alias("_party"), "delivery_address_id", "payment_term_id"
    )
    docs = freeze(numbered_docs(t, sales_side, freeze(notes), as_of))

    ids = docs.select(F.col("seq").alias("note_id"), "_id", "_doc_no")
    lines = t.sales_lines.distinct().withColumns({"old_id": F.col("id"), "note_id": F.col("doc_id")}).join(ids, "note_id")
    new = freeze(_numbered_lines(t, sales_side, lines, ["note_id", "line_no", "old_id"]).withColumn("doc_id", F.col("_id")))
    counts = new.groupBy("doc_id").agg(F.count(F.lit(1)).alias("line_count")).join(line_totals(new), "doc_id")
    created = docs.join(counts, docs["_id"] == counts["doc_id"]).select(
        F.col("_id").alias("id"), F.col("_doc_no").alias("doc_no"), F.col("_party").alias("customer_id"), F.col("seq").alias("predecessor_id"),
        "line_count", F.col("line_net").alias("net_amount"), F.col("line_vat").alias("vat_amount"),
        (F.col("line_net") + F.col("line_vat")).cast(SUM_MONEY).alias("gross_amount"),
    )
    kept = {c: F.col(c) for c in ("delivery_address_id", "payment_term_id")} | {"predecessor_id": F.col("seq")}
    return Run(_with_new(t, sales_side, docs, new, as_of, by="billing run", **kept), created)


SUM_QUANTITY = "decimal(22,3)"


def delivery_run(t: Tables, as_of: dt.date = DEFAULT_AS_OF.date()) -> Run:
    """Allot the stock on hand to open customer orders, oldest first, with one delivery note for each order served.

    An order is open for what its own delivery notes have not delivered. Goods on open notes are still in stock
    but no longer free. Where an order has an article on several lines, the note takes the price of the first.
    """
    ordered = t.sales_docs.filter((F.col("doc_type") == S.SALES_ORDER) & F.col("status").isin(S.OPEN, S.PARTLY_DELIVERED))
    ordered = ordered.join(t.parties.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    notes = t.sales_docs.filter((F.col("doc_type") == S.DELIVERY_NOTE) & (F.col("status") != S.CANCELLED))
    articles = t.articles.select(F.col("id").alias("article_id"), "stock")
    lines = distinct_lines(t.sales_lines).join(articles.select("article_id"), "article_id", "left_semi")

    on_notes = lines.join(notes.select(F.col("id").alias("doc_id"), "predecessor_id", "status"), "doc_id")
    delivered = on_notes.groupBy(F.col("predecessor_id").alias("order_id"), "article_id").agg(F.sum("quantity").alias("delivered"))
    reserved = on_notes.filter(F.col("status") == S.OPEN).groupBy("article_id").agg(F.sum("quantity").alias("reserved"))
    free = articles.join(reserved, "article_id", "left").select(
        "article_id", (F.col("stock") - F.coalesce("reserved", F.lit(0))).cast(SUM_QUANTITY).alias("free")
    ).filter("free > 0")

    terms = ["description", "unit", "unit_price", "discount_pct", "vat_rate"]
    wanted = (
        lines.join(ordered.select(F.col("id").alias("doc_id"), "doc_date"), "doc_id")
        .groupBy(F.col("doc_id").alias("order_id"), "doc_date", "article_id")
        .agg(F.sum("quantity").alias("quantity"), F.min_by(F.struct(*terms), F.struct("line_no", "id")).alias("terms"))
        .join(delivered, ["order_id", "article_id"], "left")
        .withColumn("open", (F.col("quantity") - F.coalesce("delivered", F.lit(0))).cast(SUM_QUANTITY))
        .filter("open > 0")
        .join(free, "article_id")
    )
    # What older orders take: first the sums of whole days, then the orders of a day, so that a best seller is split by day.
    wanted = freeze(wanted)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    days = wanted.groupBy("article_id", "doc_date").agg(F.sum("open").alias("_day"))
    earlier = F.coalesce(F.sum("_day").over(before.partitionBy("article_id").orderBy("doc_date")), F.lit(0))
    same_day = F.coalesce(F.sum("open").over(before.partitionBy("article_id", "doc_date").orderBy("order_id")), F.lit(0))
    left = F.col("free") - F.col("_earlier") - F.col("_same_day")
    taken = (
        wanted.withColumn("_same_day", same_day)
        .join(days.select("article_id", "doc_date", earlier.alias("_earlier")), ["article_id", "doc_date"])
        .withColumn("quantity", F.least(F.col("open"), left).cast(SUM_QUANTITY))
        .filter("quantity > 0")
    )
    taken = freeze(taken.select("order_id", "article_id", "quantity", "terms.*"))

    served = ordered.join(taken.select(F.col("order_id").alias("id")), "id", "left_semi").select(
        F.col("id").alias("seq"), F.lit(S.DELIVERY_NOTE).alias("_type"), F.col("customer_id").alias("_party"), "delivery_address_id", "payment_term_id"
    )
    docs = freeze(numbered_docs(t, sales_side, served, as_of))
    placed = _numbered_lines(t, sales_side, taken, ["order_id", "article_id"])
    ids = docs.select(F.col("seq").alias("order_id"), F.col("_id").alias("doc_id"), F.col("_doc_no").alias("doc_no"))
    new = freeze(placed.join(ids, "order_id").withColumns({"line_no": F.col("_at"), "net_amount": computed_net()}))
    kept = {c: F.col(c) for c in ("delivery_address_id", "payment_term_id")} | {"predecessor_id": F.col("seq")}
    created = new.select("doc_id", "doc_no", "order_id", "line_no", "article_id", "quantity")
    return Run(_with_new(t, sales_side, docs, new, as_of, by="delivery run", **kept), created)


# Reference SQL (DuckDB dialect) at default parameters, over the tables as views of their own names.

REORDER_RUN_SQL = """
WITH orders AS (SELECT * FROM purchase_docs WHERE doc_type = 'BES'), latest AS (
  SELECT l.article_id, arg_max(o.supplier_id, (o.doc_date, o.id)) AS supplier_id
  FROM orders o JOIN purchase_lines l ON l.doc_id = o.id WHERE o.supplier_id IN (SELECT id FROM parties) GROUP BY l.article_id
), short AS (
  SELECT a.id AS article_id, supplier_id, min_stock - stock AS shortfall, cost_price
  FROM articles a JOIN latest ON latest.article_id = a.id
  WHERE active AND min_stock > 0 AND stock < min_stock AND NOT EXISTS (
    SELECT 1 FROM orders o JOIN purchase_lines l ON l.doc_id = o.id WHERE o.status = 'offen' AND l.article_id = a.id)
), used AS (
  SELECT coalesce(max(try_cast(split_part(doc_no, '-', 3) AS BIGINT)), 0) AS n FROM orders WHERE regexp_full_match(doc_no, 'BES-[0-9]{4}-[0-9]+')
), docs AS (
  SELECT supplier_id, row_number() OVER (ORDER BY supplier_id) AS place FROM (SELECT DISTINCT supplier_id FROM short)
)
SELECT (SELECT max(id) FROM purchase_docs) + place AS doc_id, printf('BES-2026-%04d', n + place) AS doc_no,
       supplier_id, row_number() OVER (PARTITION BY supplier_id ORDER BY article_id) AS line_no, article_id,
       shortfall AS quantity, cost_price AS unit_price, round(shortfall * cost_price, 2) AS net_amount
FROM short JOIN docs USING (supplier_id), used
"""

BILLING_RUN_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sales_lines), rates AS (
  SELECT doc_id, count(*) AS n, sum(net_amount) AS net, round(sum(net_amount) * vat_rate * 0.01::DECIMAL(3,2), 2) AS vat FROM lines GROUP BY doc_id, vat_rate
), totals AS (
  SELECT doc_id, sum(n) AS line_count, sum(net) AS net_amount, sum(vat) AS vat_amount FROM rates GROUP BY doc_id
), used AS (
  SELECT coalesce(max(try_cast(split_part(doc_no, '-', 3) AS BIGINT)), 0) AS n
  FROM sales_docs WHERE doc_type = 'REC' AND regexp_full_match(doc_no, 'REC-[0-9]{4}-[0-9]+')
), due AS (
  SELECT *, row_number() OVER (ORDER BY id) AS place FROM sales_docs d
  WHERE doc_type = 'LIE' AND status = 'abgeschlossen' AND customer_id IN (SELECT id FROM parties) AND id IN (SELECT doc_id FROM lines)
    AND NOT EXISTS (SELECT 1 FROM sales_docs r WHERE r.doc_type = 'REC' AND r.predecessor_id = d.id)
)
SELECT (SELECT max(id) FROM sales_docs) + place AS id, printf('REC-2026-%04d', n + place) AS doc_no,
       customer_id, due.id AS predecessor_id, line_count, t.net_amount, t.vat_amount, t.net_amount + t.vat_amount AS gross_amount
FROM due JOIN totals t ON t.doc_id = due.id, used
"""

DELIVERY_RUN_SQL = """
WITH lines AS (SELECT DISTINCT * FROM sales_lines WHERE article_id IN (SELECT id FROM articles)), notes AS (
  SELECT predecessor_id, status, article_id, quantity FROM sales_docs d JOIN lines l ON l.doc_id = d.id WHERE doc_type = 'LIE' AND status <> 'storniert'
), orders AS (
  SELECT d.id AS order_id, doc_date, article_id, sum(quantity) AS ordered FROM sales_docs d JOIN lines l ON l.doc_id = d.id
  WHERE doc_type = 'AUF' AND status IN ('offen', 'teilgeliefert') AND customer_id IN (SELECT id FROM parties) GROUP BY ALL
), wanted AS (
  SELECT o.*, ordered - coalesce((SELECT sum(quantity) FROM notes n WHERE n.predecessor_id = o.order_id AND n.article_id = o.article_id), 0) AS open,
         stock - coalesce((SELECT sum(quantity) FROM notes n WHERE n.status = 'offen' AND n.article_id = o.article_id), 0) AS free
  FROM orders o JOIN articles a ON a.id = o.article_id
), shares AS (
  SELECT *, least(open, free - (sum(open) OVER (PARTITION BY article_id ORDER BY doc_date, order_id) - open)) AS quantity FROM wanted WHERE open > 0
), served AS (SELECT * FROM shares WHERE quantity > 0), docs AS (
  SELECT order_id, row_number() OVER (ORDER BY order_id) AS place FROM (SELECT DISTINCT order_id FROM served)
), used AS (
  SELECT coalesce(max(try_cast(split_part(doc_no, '-', 3) AS BIGINT)), 0) AS n
  FROM sales_docs WHERE doc_type = 'LIE' AND regexp_full_match(doc_no, 'LIE-[0-9]{4}-[0-9]+')
)
SELECT (SELECT max(id) FROM sales_docs) + place AS doc_id, printf('LIE-2026-%04d', n + place) AS doc_no, order_id,
       row_number() OVER (PARTITION BY order_id ORDER BY article_id) AS line_no, article_id, quantity
FROM served JOIN docs USING (order_id), used
"""
