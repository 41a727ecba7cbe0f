"""Expected payments, and payments to suppliers."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kontor import schema as S
from kontor.functions.ordering import freeze, with_totals
from kontor.operators.documents import open_invoice_rows
from kontor.operators.reports import DEFAULT_AS_OF, SUM_MONEY
from kontor.sources.tables import Tables

NEXT_RUN = dt.date(2026, 7, 8)


def cash_forecast(t: Tables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Money expected in and out by calendar week, from the week of ``as_of`` to the last one with a payment.

    Open invoices are expected in full on the due date of their own payment term, and on
    ``as_of`` if that has passed or there is no known term. ``balance`` adds the weeks up.
    """
    day = F.to_date(F.lit(str(as_of)))
    terms = t.payment_terms.select(F.col("id").alias("payment_term_id"), "net_days")
    suppliers = t.parties.select(F.col("id").alias("supplier_id"))
    bills = t.purchase_docs.filter((F.col("doc_type") == S.SUPPLIER_INVOICE) & (F.col("status") == S.OPEN))
    bills = bills.join(suppliers, "supplier_id", "left_semi").join(terms, "payment_term_id", "left")
    zero = F.lit(0).cast(S.MONEY)
    payments = open_invoice_rows(t, as_of).select("due_date", F.col("gross_amount").alias("money_in"), zero.alias("money_out")).unionByName(
        bills.select(F.date_add("doc_date", F.col("net_days")).alias("due_date"), zero.alias("money_in"), F.col("gross_amount").alias("money_out"))
    )
    sums = payments.groupBy(F.trunc(F.greatest("due_date", day), "week").alias("week_start")).agg(
        F.sum("money_in").alias("money_in"), F.sum("money_out").alias("money_out")
    )
    start = F.trunc(day, "week")
    one = t.spark.range(1).select(start.alias("start"))
    weeks = with_totals(one, sums.agg(F.max("week_start").alias("last"))).select(
        F.explode(F.sequence("start", F.coalesce("last", "start"), F.expr("interval 7 days"))).alias("week_start")
    )
    in_order = Window.orderBy("week_start")  # one row for each week
    amounts = [F.coalesce(c, F.lit(0)).cast(SUM_MONEY).alias(c) for c in ("money_in", "money_out")]
    rows = weeks.join(sums, "week_start", "left").select("week_start", *amounts)
    balance = F.sum(F.col("money_in") - F.col("money_out")).over(in_order).cast(SUM_MONEY)
    return rows.withColumn("balance", balance).orderBy("week_start")


class Payments(NamedTuple):
    """The new tables by name, the invoices paid, and one payment for each supplier."""

    tables: dict[str, DataFrame]
    paid: DataFrame
    by_supplier: DataFrame


def payment_run(t: Tables, as_of: dt.date | str = DEFAULT_AS_OF, next_run: dt.date | str = NEXT_RUN) -> Payments:
    """Pay the open supplier invoices that are due, or whose discount ends, before the next run.

    Days count from the invoice's date by its own payment term. Without a known term it is due at once. The
    discount is taken if its last day has not passed. Paid invoices are closed, so a second run pays nothing.
    """
    today, later = (F.to_date(F.lit(str(day))) for day in (as_of, next_run))
    terms = t.payment_terms.select(F.col("id").alias("payment_term_id"), "net_days", "discount_days", "discount_pct")
    suppliers = t.parties.select(F.col("id").alias("supplier_id"))
    bills = t.purchase_docs.filter((F.col("doc_type") == S.SUPPLIER_INVOICE) & (F.col("status") == S.OPEN))
    bills = bills.join(suppliers, "supplier_id", "left_semi").join(terms, "payment_term_id", "left")
    last_day = F.when(F.col("discount_pct").isNotNull(), F.date_add("doc_date", F.col("discount_days")))
    bills = bills.withColumns({
        "due": F.coalesce(F.date_add("doc_date", F.col("net_days")), today), "discount_until": F.when(last_day >= today, last_day)
    })
    off = F.round(F.col("gross_amount") * F.col("discount_pct") / F.lit(100), 2)
    discount = F.when(F.col("discount_until").isNotNull(), off).otherwise(F.lit(0)).cast(S.MONEY)
    paid = freeze(
        bills.filter((F.col("due") < later) | F.coalesce(F.col("discount_until") < later, F.lit(False)))
        .select("id", "supplier_id", "gross_amount", discount.alias("discount"))
        .withColumn("amount", (F.col("gross_amount") - F.col("discount")).cast(S.MONEY))
    )
    docs = t.purchase_docs.join(paid.select("id", F.lit(True).alias("_paid")), "id", "left")
    changed = {"status": F.lit(S.CLOSED), "paid_on": today}
    docs = docs.select(*[
        F.when(F.col("_paid"), changed[c]).otherwise(F.col(c)).alias(c) if c in changed else F.col(c) for c in t.purchase_docs.columns
    ])
    totals = paid.groupBy("supplier_id").agg(F.sum("amount").cast(SUM_MONEY).alias("amount"), F.count(F.lit(1)).alias("invoices"))
    return Payments({"purchase_docs": docs}, paid, totals)


# Reference SQL (DuckDB dialect) at default parameters, over the tables as views of their own names.

CASH_FORECAST_SQL = """
WITH due AS (
  SELECT d.doc_date + t.net_days AS day, d.gross_amount AS money_in, 0 AS money_out
  FROM sales_docs d LEFT JOIN payment_terms t ON t.id = d.payment_term_id
  WHERE doc_type = 'REC' AND status = 'offen' AND customer_id IN (SELECT id FROM parties)
  UNION ALL
  SELECT d.doc_date + t.net_days, 0, d.gross_amount
  FROM purchase_docs d LEFT JOIN payment_terms t ON t.id = d.payment_term_id
  WHERE doc_type = 'ERE' AND status = 'offen' AND supplier_id IN (SELECT id FROM parties)
), sums AS (
  SELECT date_trunc('week', greatest(coalesce(day, DATE '2026-07-01'), DATE '2026-07-01'))::DATE AS week_start,
         sum(money_in) AS money_in, sum(money_out) AS money_out
  FROM due GROUP BY 1
), weeks AS (
  SELECT unnest(generate_series(DATE '2026-06-29', coalesce((SELECT max(week_start) FROM sums), DATE '2026-06-29'), INTERVAL 7 DAY))::DATE AS week_start
)
SELECT week_start, coalesce(money_in, 0) AS money_in, coalesce(money_out, 0) AS money_out,
       sum(coalesce(money_in, 0) - coalesce(money_out, 0)) OVER (ORDER BY week_start) AS balance
FROM weeks LEFT JOIN sums USING (week_start)
"""

PAYMENT_RUN_SQL = """
WITH bills AS (
  SELECT d.id, supplier_id, gross_amount, coalesce(doc_date + net_days, DATE '2026-07-01') AS due,
         CASE WHEN discount_pct IS NOT NULL AND doc_date + discount_days >= DATE '2026-07-01' THEN doc_date + discount_days END AS discount_until,
         round(gross_amount * discount_pct * 0.01::DECIMAL(3,2), 2) AS off
  FROM purchase_docs d LEFT JOIN payment_terms t ON t.id = d.payment_term_id
  WHERE doc_type = 'ERE' AND status = 'offen' AND supplier_id IN (SELECT id FROM parties)
), priced AS (SELECT *, CASE WHEN discount_until IS NULL THEN 0 ELSE off END AS discount FROM bills)
SELECT id, supplier_id, gross_amount, discount, gross_amount - discount AS amount
FROM priced WHERE due < DATE '2026-07-08' OR discount_until < DATE '2026-07-08'
"""
