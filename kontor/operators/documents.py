"""Purchasing and sales documents: lists, lookups, lines, open invoices, numbering and checks.

Both sides share the code; :class:`kontor.sources.tables.Side` names what differs.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor import schema as S
from kontor.operators.common import lookup, party_names, requested_ids
from kontor.operators.reports import DEFAULT_AS_OF, SUM_MONEY, distinct_lines
from kontor.sources.tables import SIDES, Side, Tables, purchase_side, sales_side

SIDE_BY_NAME = {side.name: side for side in SIDES}
HEADER_COLUMNS = ["id", "doc_no", "doc_type", "doc_date", "status", "net_amount", "vat_amount", "gross_amount", "paid_on"]


def _header_columns(side: Side) -> list[str]:
    cols = HEADER_COLUMNS[:3] + [side.party_col] + HEADER_COLUMNS[3:]
    if side is purchase_side:
        cols.append("supplier_doc_no")
    return cols


def _with_party(t: Tables, side: Side, docs: DataFrame, how: str, with_number: bool) -> DataFrame:
    name = "supplier" if side is purchase_side else "customer"
    extra = ["customer_no"] if with_number else []
    parties = party_names(t, "_party_id", name, *extra)
    return docs.join(parties, docs[side.party_col] == parties["_party_id"], how).drop("_party_id")


def _newest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("doc_date").desc(), F.col("id").desc())


def filtered(df: DataFrame, **filters) -> DataFrame:
    """Apply each filter that is given (not None) as an exact match; 0 and '' are real values."""
    for col, value in filters.items():
        if value is not None:
            df = df.filter(F.col(col) == F.lit(value))
    return df


def list_purchase_docs(
    t: Tables, doc_type: str | None = None, status: str | None = None, supplier_id: int | None = None
) -> DataFrame:
    """Purchase headers with the supplier's display name, optionally filtered, newest first."""
    docs = filtered(t.purchase_docs, doc_type=doc_type, status=status, supplier_id=supplier_id)
    out = _with_party(t, purchase_side, docs, "left", with_number=False)
    return _newest_first(out).select(*_header_columns(purchase_side), "supplier")


def list_sales_docs(
    t: Tables, doc_type: str | None = None, status: str | None = None, customer_id: int | None = None
) -> DataFrame:
    """Sales headers with the customer's display name and number, optionally filtered, newest first."""
    docs = filtered(t.sales_docs, doc_type=doc_type, status=status, customer_id=customer_id)
    out = _with_party(t, sales_side, docs, "left", with_number=True)
    return _newest_first(out).select(*_header_columns(sales_side), "customer", "customer_no")


def open_purchase_orders(t: Tables) -> DataFrame:
    """Purchase orders (BES) with status exactly 'offen'; part-delivered ones are excluded."""
    return list_purchase_docs(t, doc_type=S.PURCHASE_ORDER, status=S.OPEN)


def purchase_overview(t: Tables) -> DataFrame:
    """All purchase documents of known suppliers, every type, newest first."""
    out = _with_party(t, purchase_side, t.purchase_docs, "inner", with_number=False)
    return _newest_first(out).select(
        "id", "doc_no", "doc_type", "doc_date", "status", "supplier", "gross_amount", "paid_on", "supplier_doc_no"
    )


def get_purchase_docs(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Purchase headers by id with supplier name and ``found``; ids default to those requested."""
    ids = requested_ids(t, purchase_side.entity) if ids is None else ids
    docs = t.purchase_docs.join(ids.select("id"), "id", "left_semi")
    rows = _with_party(t, purchase_side, docs, "left", with_number=False)
    return lookup(ids, rows, _header_columns(purchase_side) + ["supplier"])


def get_sales_docs(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Sales headers by id with customer name and ``found``; ids default to those requested."""
    ids = requested_ids(t, sales_side.entity) if ids is None else ids
    docs = t.sales_docs.join(ids.select("id"), "id", "left_semi")
    rows = _with_party(t, sales_side, docs, "left", with_number=False)
    return lookup(ids, rows, _header_columns(sales_side) + ["customer"])


class DocLines(NamedTuple):
    """Lines of the requested documents, and the requested ids that name no document."""

    lines: DataFrame
    unknown_ids: DataFrame


def doc_lines(t: Tables, side: Side, ids: DataFrame | None = None) -> DocLines:
    """Distinct lines of the requested documents with article numbers, in line order.

    A requested document with no lines gives no rows; ids naming no document
    are returned apart as ``unknown_ids``.
    """
    ids = requested_ids(t, side.entity) if ids is None else ids
    docs = side.docs_of(t).select(F.col("id").alias("doc_id"))
    wanted = ids.select(F.col("id").alias("doc_id"))
    existing = wanted.join(docs, "doc_id", "left_semi")
    unknown = wanted.join(docs, "doc_id", "left_anti").withColumnRenamed("doc_id", "id")
    lines = distinct_lines(side.lines_of(t).join(existing, "doc_id", "left_semi"))
    articles = t.articles.select(F.col("id").alias("_aid"), "article_no")
    cols = ["doc_id", "id", "line_no", "article_id", "description", "quantity", "unit", "unit_price", "discount_pct"]
    if side is sales_side:
        cols.append("vat_rate")
    cols += ["net_amount", "article_no"]
    out = (
        lines.join(articles, lines["article_id"] == articles["_aid"], "left")
        .select(*cols)
        .orderBy("doc_id", "line_no", "id")
    )
    return DocLines(out, unknown)


def purchase_doc_lines(t: Tables, ids: DataFrame | None = None) -> DocLines:
    return doc_lines(t, purchase_side, ids)


def sales_doc_lines(t: Tables, ids: DataFrame | None = None) -> DocLines:
    return doc_lines(t, sales_side, ids)


def aged_invoices(t: Tables, as_of: dt.date | str) -> DataFrame:
    """Open invoices with due date, age and days overdue, unsorted."""
    day = F.to_date(F.lit(str(as_of)))
    docs = t.sales_docs.filter((F.col("doc_type") == S.INVOICE) & (F.col("status") == S.OPEN))
    terms = t.payment_terms.select(F.col("id").alias("_term_id"), "net_days")
    due = F.date_add(F.col("doc_date"), F.col("net_days"))
    return (
        docs.join(terms, docs["payment_term_id"] == terms["_term_id"], "left")
        .withColumn("due_date", due)
        .withColumn("age_days", F.datediff(day, F.col("doc_date")))
        .withColumn("days_overdue", F.coalesce(F.greatest(F.lit(0), F.datediff(day, due)), F.lit(0)))
    )


def open_invoice_rows(t: Tables, as_of: dt.date | str) -> DataFrame:
    """Open invoices of known customers with due date, age and days overdue, unsorted."""
    parties = party_names(t, "_party_id", "customer", "customer_no")
    return aged_invoices(t, as_of).join(parties, F.col("customer_id") == F.col("_party_id"), "inner")


def open_invoices(t: Tables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Open invoices (REC, status exactly 'offen') with age, due date and days overdue.

    The due date uses the invoice's own payment term; with no or an unknown
    term it is NULL and the invoice is never overdue. Open means the status
    only, whatever ``paid_on`` says.
    """
    return (
        open_invoice_rows(t, as_of)
        .orderBy(F.col("due_date").asc_nulls_last(), F.col("id"))
        .select(
            "id", "doc_no", "doc_date", "age_days", "customer_no", "customer", "net_days", "due_date",
            "days_overdue", "gross_amount", "notes",
        )
    )


def overdue_worklist(t: Tables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Dunning worklist: open invoices, most overdue first, including those not yet due."""
    return (
        open_invoice_rows(t, as_of)
        .orderBy(F.col("days_overdue").desc(), F.col("id"))
        .select(
            "id", "doc_no", "doc_date", "age_days", "customer_no", "customer", "due_date", "days_overdue",
            "gross_amount",
        )
    )


def overdue_by_customer(t: Tables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Receivables per customer for dunning: open invoices, their gross, overdue count, oldest overdue.

    Invoices are summed up before customers are joined, so of a customer holding
    many invoices only one row per partition is shuffled.
    """
    parties = party_names(t, "_party_id", "customer", "customer_no")
    totals = (
        aged_invoices(t, as_of)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("open_invoices"),
            F.sum("gross_amount").cast(SUM_MONEY).alias("open_gross"),
            F.count(F.when(F.col("days_overdue") > 0, F.lit(1))).alias("overdue_invoices"),
            F.max("days_overdue").alias("max_days_overdue"),
        )
    )
    return (
        totals.join(parties, F.col("customer_id") == F.col("_party_id"), "inner")
        .select(
            "customer_id", "customer", "customer_no", "open_invoices", "open_gross", "overdue_invoices",
            "max_days_overdue",
        )
        .orderBy(F.col("max_days_overdue").desc(), F.col("customer_id"))
    )


def invoice_labels(t: Tables) -> DataFrame:
    """Labels 'number | customer | 1,234.50 €' for every sales invoice, any status."""
    docs = t.sales_docs.filter(F.col("doc_type") == S.INVOICE)
    named = _with_party(t, sales_side, docs, "left", with_number=False)
    label = F.concat(
        F.col("doc_no"), F.lit(" | "), F.coalesce(F.col("customer"), F.lit("None")), F.lit(" | "),
        F.format_number(F.col("gross_amount"), 2), F.lit(" €"),
    )
    return named.select("id", label.alias("label"))


def counters(t: Tables, side: Side) -> DataFrame:
    """(doc_type, counter) for every number of the side shaped TYPE-dddd-digits with its own type.

    The shape must match to the end of the text, so a trailing space or
    newline disqualifies a number; other formats are ignored.
    """
    docs = side.docs_of(t)
    prefix = F.concat(F.col("doc_type"), F.lit("-"))
    rest = F.expr("substring(doc_no, length(doc_type) + 2)")
    shaped = F.col("doc_no").startswith(prefix) & rest.rlike(r"^[0-9]{4}-[0-9]+\z")
    return docs.filter(shaped).select(
        "doc_type", F.expr("try_cast(substring(doc_no, length(doc_type) + 7) AS BIGINT)").alias("counter")
    )


def next_doc_numbers(t: Tables) -> DataFrame:
    """Next free counter per document type, from the numbers already used on its side.

    Counters do not restart per year. Types with no qualifying number start at 1.
    """
    used = None
    for side in SIDES:
        part = counters(t, side).groupBy("doc_type").agg(F.max("counter").alias("_max"))
        part = part.withColumn("_side", F.lit(side.side_code))
        used = part if used is None else used.unionByName(part)
    types = t.doc_types.select("side", F.col("code").alias("doc_type"))
    joined = types.join(
        used, (types["doc_type"] == used["doc_type"]) & (types["side"] == used["_side"]), "left"
    )
    return joined.select(
        types["side"], types["doc_type"], (F.coalesce(F.col("_max"), F.lit(0)) + 1).cast("long").alias("next_counter")
    ).orderBy("side", "doc_type")


def computed_net() -> F.Column:
    """round(quantity * unit_price * (100 - discount_pct) / 100, 2), exact in decimals, half away from zero."""
    exact = F.col("quantity") * F.col("unit_price") * (F.lit(100) - F.col("discount_pct")) * F.lit(0.01).cast("decimal(3,2)")
    return F.round(exact, 2).cast(SUM_MONEY)


def price_lines(t: Tables) -> DataFrame:
    """Each distinct line of both sides with its net recomputed and the difference to the stored net."""
    parts = []
    for side in SIDES:
        lines = distinct_lines(side.lines_of(t).select("id", "doc_id", "quantity", "unit_price", "discount_pct", "net_amount"))
        parts.append(
            lines.select(
                F.lit(side.name).alias("side"), "id", "doc_id", F.col("net_amount").alias("stored_net"),
                computed_net().alias("computed_net"),
            ).withColumn("difference", (F.col("stored_net") - F.col("computed_net")).cast(SUM_MONEY))
        )
    return parts[0].unionByName(parts[1])


def line_totals(lines: DataFrame) -> DataFrame:
    """(doc_id, line_net, line_vat) of distinct lines; VAT is rounded once per document and rate."""
    per_rate = lines.groupBy("doc_id", "vat_rate").agg(F.sum("net_amount").alias("_net"))
    per_rate = per_rate.withColumn("_vat", F.round(F.col("_net") * F.col("vat_rate") / F.lit(100), 2))
    return per_rate.groupBy("doc_id").agg(
        F.sum("_net").cast(SUM_MONEY).alias("line_net"), F.sum("_vat").cast(SUM_MONEY).alias("line_vat")
    )


def reconcile_totals(t: Tables) -> DataFrame:
    """Stored header net, VAT and gross against totals rolled up from the document's distinct lines.

    VAT is rounded once per document and rate. Lines of unknown documents are
    ignored; a document without lines has zero line totals.
    """
    parts = []
    for side in SIDES:
        # One shuffle by document serves the distinct lines, both sums and the join to the headers.
        lines = distinct_lines(side.lines_of(t).select("id", "doc_id", "vat_rate", "net_amount").repartition("doc_id"))
        per_doc = line_totals(lines)
        docs = side.docs_of(t).select(
            "id", F.col("net_amount").alias("stored_net"), F.col("vat_amount").alias("stored_vat"),
            F.col("gross_amount").alias("stored_gross"),
        )
        zero = F.lit(0).cast(SUM_MONEY)
        out = (
            docs.join(per_doc, docs["id"] == per_doc["doc_id"], "left")
            .withColumn("line_net", F.coalesce("line_net", zero))
            .withColumn("line_vat", F.coalesce("line_vat", zero))
            .withColumn("line_gross", (F.col("line_net") + F.col("line_vat")).cast(SUM_MONEY))
            .withColumn("net_diff", (F.col("stored_net") - F.col("line_net")).cast(SUM_MONEY))
            .withColumn("vat_diff", (F.col("stored_vat") - F.col("line_vat")).cast(SUM_MONEY))
            .withColumn("gross_diff", (F.col("stored_gross") - F.col("line_gross")).cast(SUM_MONEY))
            .withColumn("matches", (F.col("net_diff") == 0) & (F.col("vat_diff") == 0) & (F.col("gross_diff") == 0))
            .select(
                F.lit(side.name).alias("side"), "id", "stored_net", "stored_vat", "stored_gross", "line_net",
                "line_vat", "line_gross", "net_diff", "vat_diff", "gross_diff", "matches",
            )
        )
        parts.append(out)
    return parts[0].unionByName(parts[1])





# Reference SQL (DuckDB dialect) at default parameters, over the tables as views of their own names.

_DISPLAY = "coalesce(p.company, p.first_name || ' ' || p.last_name)"
_PURCHASE_HEADER = """d.id, d.doc_no, d.doc_type, d.supplier_id, d.doc_date, d.status, d.net_amount, d.vat_amount,
       d.gross_amount, d.paid_on, d.supplier_doc_no"""
_SALES_HEADER = """d.id, d.doc_no, d.doc_type, d.customer_id, d.doc_date, d.status, d.net_amount, d.vat_amount,
       d.gross_amount, d.paid_on"""

LIST_PURCHASE_DOCS_SQL = f"""
SELECT {_PURCHASE_HEADER}, {_DISPLAY} AS supplier
FROM purchase_docs d LEFT JOIN parties p ON p.id = d.supplier_id
"""

LIST_SALES_DOCS_SQL = f"""
SELECT {_SALES_HEADER}, {_DISPLAY} AS customer, p.customer_no
FROM sales_docs d LEFT JOIN parties p ON p.id = d.customer_id
"""

OPEN_PURCHASE_ORDERS_SQL = f"""
SELECT {_PURCHASE_HEADER}, {_DISPLAY} AS supplier
FROM purchase_docs d LEFT JOIN parties p ON p.id = d.supplier_id
WHERE d.doc_type = 'BES' AND d.status = 'offen'
"""

PURCHASE_OVERVIEW_SQL = f"""
SELECT d.id, d.doc_no, d.doc_type, d.doc_date, d.status, {_DISPLAY} AS supplier, d.gross_amount, d.paid_on,
       d.supplier_doc_no
FROM purchase_docs d JOIN parties p ON p.id = d.supplier_id
"""

GET_PURCHASE_DOCS_SQL = f"""
WITH ids AS (SELECT DISTINCT target_id AS id FROM change_requests WHERE entity = 'purchase_doc' AND target_id IS NOT NULL)
SELECT ids.id, d.doc_no, d.doc_type, d.supplier_id, d.doc_date, d.status, d.net_amount, d.vat_amount,
       d.gross_amount, d.paid_on, d.supplier_doc_no, {_DISPLAY} AS supplier, d.id IS NOT NULL AS found
FROM ids LEFT JOIN purchase_docs d ON d.id = ids.id LEFT JOIN parties p ON p.id = d.supplier_id
"""

GET_SALES_DOCS_SQL = f"""
WITH ids AS (SELECT DISTINCT target_id AS id FROM change_requests WHERE entity = 'sales_doc' AND target_id IS NOT NULL)
SELECT ids.id, d.doc_no, d.doc_type, d.customer_id, d.doc_date, d.status, d.net_amount, d.vat_amount,
       d.gross_amount, d.paid_on, {_DISPLAY} AS customer, d.id IS NOT NULL AS found
FROM ids LEFT JOIN sales_docs d ON d.id = ids.id LEFT JOIN parties p ON p.id = d.customer_id
"""


def _lines_sql(entity: str, docs: str, lines: str, vat: bool) -> str:
    vat_col = " l.vat_rate," if vat else ""
    return f"""
WITH ids AS (SELECT DISTINCT target_id AS id FROM change_requests WHERE entity = '{entity}' AND target_id IS NOT NULL),
l AS (SELECT DISTINCT * FROM {lines} WHERE doc_id IN (SELECT id FROM ids) AND doc_id IN (SELECT id FROM {docs}))
SELECT l.doc_id, l.id, l.line_no, l.article_id, l.description, l.quantity, l.unit, l.unit_price, l.discount_pct,{vat_col}
       l.net_amount, a.article_no
FROM l LEFT JOIN articles a ON a.id = l.article_id
"""


PURCHASE_DOC_LINES_SQL = _lines_sql("purchase_doc", "purchase_docs", "purchase_lines", vat=False)
SALES_DOC_LINES_SQL = _lines_sql("sales_doc", "sales_docs", "sales_lines", vat=True)

OPEN_INVOICE_ROWS_SQL = f"""
SELECT d.id, d.doc_no, d.doc_date, DATE '2026-07-01' - d.doc_date AS age_days, p.customer_no,
       {_DISPLAY} AS customer, z.net_days, d.doc_date + z.net_days AS due_date,
       coalesce(greatest(0, DATE '2026-07-01' - (d.doc_date + z.net_days)), 0) AS days_overdue,
       d.gross_amount, d.notes
FROM sales_docs d JOIN parties p ON p.id = d.customer_id
LEFT JOIN payment_terms z ON z.id = d.payment_term_id
WHERE d.doc_type = 'REC' AND d.status = 'offen'
"""

OPEN_INVOICES_SQL = OPEN_INVOICE_ROWS_SQL

OVERDUE_WORKLIST_SQL = f"""
SELECT id, doc_no, doc_date, age_days, customer_no, customer, due_date, days_overdue, gross_amount
FROM ({OPEN_INVOICE_ROWS_SQL}) o
"""

INVOICE_LABELS_SQL = f"""
SELECT d.id, d.doc_no || ' | ' || coalesce({_DISPLAY}, 'None') || ' | '
       || format('{{:,.2f}}', CAST(d.gross_amount AS DOUBLE)) || ' €' AS label
FROM sales_docs d LEFT JOIN parties p ON p.id = d.customer_id
WHERE d.doc_type = 'REC'
"""

NEXT_DOC_NUMBERS_SQL = """
WITH used AS (
  SELECT 'einkauf' AS side, doc_type, doc_no FROM purchase_docs
  UNION ALL SELECT 'verkauf', doc_type, doc_no FROM sales_docs
), c AS (
  SELECT side, doc_type, max(TRY_CAST(substr(doc_no, length(doc_type) + 7) AS BIGINT)) AS m
  FROM used
  WHERE starts_with(doc_no, doc_type || '-')
    AND regexp_full_match(substr(doc_no, length(doc_type) + 2), '[0-9]{4}-[0-9]+')
  GROUP BY 1, 2
)
SELECT t.side, t.code AS doc_type, coalesce(c.m, 0) + 1 AS next_counter
FROM doc_types t LEFT JOIN c ON c.side = t.side AND c.doc_type = t.code
"""

PRICE_LINES_SQL = """
WITH l AS (
  SELECT DISTINCT 'purchase' AS side, id, doc_id, quantity, unit_price, discount_pct, net_amount FROM purchase_lines
  UNION ALL
  SELECT DISTINCT 'sales', id, doc_id, quantity, unit_price, discount_pct, net_amount FROM sales_lines
)
SELECT side, id, doc_id, net_amount AS stored_net,
       round(quantity * unit_price * (100 - discount_pct) * 0.01, 2) AS computed_net,
       net_amount - round(quantity * unit_price * (100 - discount_pct) * 0.01, 2) AS difference
FROM l
"""


def _reconcile_sql(side: str, docs: str, lines: str) -> str:
    return f"""
SELECT '{side}' AS side, d.id, d.net_amount AS stored_net, d.vat_amount AS stored_vat, d.gross_amount AS stored_gross,
       coalesce(t.n, 0) AS line_net, coalesce(t.v, 0) AS line_vat, coalesce(t.n, 0) + coalesce(t.v, 0) AS line_gross,
       d.net_amount - coalesce(t.n, 0) AS net_diff, d.vat_amount - coalesce(t.v, 0) AS vat_diff,
       d.gross_amount - coalesce(t.n, 0) - coalesce(t.v, 0) AS gross_diff,
       d.net_amount = coalesce(t.n, 0) AND d.vat_amount = coalesce(t.v, 0)
         AND d.gross_amount = coalesce(t.n, 0) + coalesce(t.v, 0) AS matches
FROM {docs} d LEFT JOIN (
  SELECT doc_id, sum(n) AS n, sum(round(n * vat_rate * 0.01, 2)) AS v
  FROM (SELECT doc_id, vat_rate, sum(net_amount) AS n
        FROM (SELECT DISTINCT id, doc_id, vat_rate, net_amount FROM {lines}) GROUP BY 1, 2)
  GROUP BY 1
) t ON t.doc_id = d.id
"""


RECONCILE_TOTALS_SQL = (
    _reconcile_sql("purchase", "purchase_docs", "purchase_lines")
    + " UNION ALL "
    + _reconcile_sql("sales", "sales_docs", "sales_lines")
)

OVERDUE_BY_CUSTOMER_SQL = f"""
SELECT d.customer_id, {_DISPLAY} AS customer, p.customer_no, count(*) AS open_invoices,
       sum(d.gross_amount) AS open_gross,
       count(*) FILTER (WHERE coalesce(greatest(0, DATE '2026-07-01' - (d.doc_date + z.net_days)), 0) > 0) AS overdue_invoices,
       max(coalesce(greatest(0, DATE '2026-07-01' - (d.doc_date + z.net_days)), 0)) AS max_days_overdue
FROM sales_docs d JOIN parties p ON p.id = d.customer_id
LEFT JOIN payment_terms z ON z.id = d.payment_term_id
WHERE d.doc_type = 'REC' AND d.status = 'offen'
GROUP BY 1, 2, 3
"""
