"""The grouped reports: revenue by month, top customers and articles, supplier volume, stock warnings.

All revenue figures use the stored gross amounts of the document headers.
Aggregation happens before any join to a dimension, so a busy customer or
article only ever meets Spark's partial (map-side) aggregation, never a skewed
join partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kontor import schema as S
from kontor.functions.names import display_name, reorder_strict
from kontor.functions.numbers import round_ratio
from kontor.functions.ordering import top_ranked, with_totals
from kontor.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2026, 7, 1)
DEFAULT_THRESHOLDS = (10000, 3000, 500)
SUM_MONEY = "decimal(22,2)"


def _date(value: dt.date | str) -> F.Column:
    return F.to_date(F.lit(str(value)))


def invoices(t: Tables) -> DataFrame:
    """Sales documents of type exactly ``REC``, any status. Credit notes are not subtracted."""
    return t.sales_docs.filter(F.col("doc_type") == S.INVOICE)


def monthly_totals(invoice_rows: DataFrame, as_of: dt.date | str, months: int) -> DataFrame:
    """Gross revenue per 'YYYY-MM' of invoices dated on or after as_of minus ``months`` months."""
    if not 1 <= months <= 60:
        raise ValueError("months must be between 1 and 60")
    cut = F.add_months(_date(as_of), -months)
    return (
        invoice_rows.filter(F.col("doc_date") >= cut)
        .groupBy(F.date_format("doc_date", "yyyy-MM").alias("month"))
        .agg(F.sum("gross_amount").cast(SUM_MONEY).alias("revenue"))
    )


def revenue_report(totals: DataFrame) -> DataFrame:
    """Previous month, growth and running total over one row per month.

    The window has no partition key, which is safe here: its input is one row
    per calendar month, not per document.
    """
    w = Window.orderBy("month")
    return (
        totals.withColumn("prev_revenue", F.lag("revenue").over(w))
        .withColumn("growth_pct", round_ratio("revenue - prev_revenue", "prev_revenue", 100, 1))
        .withColumn(
            "cumulative",
            F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(SUM_MONEY),
        )
        .select("month", "revenue", "prev_revenue", "growth_pct", "cumulative")
        .orderBy("month")
    )


def monthly_revenue(t: Tables, as_of: dt.date | str = DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Monthly gross invoice revenue with previous month, growth in percent and running total.

    Invoices count from as_of minus ``months`` calendar months, with no upper
    date bound; months without invoices are absent, so "previous" is the
    nearest earlier month that has invoices.
    """
    return revenue_report(monthly_totals(invoices(t), as_of, months))


def _segment(thresholds: tuple[float, float, float]) -> F.Column:
    a, b, c = thresholds
    rev = F.col("revenue")
    return (
        F.when(rev >= F.lit(a), "A").when(rev >= F.lit(b), "B").when(rev >= F.lit(c), "C").otherwise("D")
    )


def top_customers(
    t: Tables, limit: int | None = 10, thresholds: tuple[float, float, float] = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Customers by all-time gross invoice revenue, with ABC segment and rank (ties share a rank)."""
    revenue = invoices(t).groupBy("customer_id").agg(F.sum("gross_amount").cast(SUM_MONEY).alias("revenue"))
    parties = t.parties.select(
        F.col("id").alias("customer_id"), display_name().alias("customer"), "customer_no"
    )
    per_customer = revenue.join(parties, "customer_id", "inner").withColumn("segment", _segment(thresholds))
    ranked = top_ranked(per_customer, "revenue", "customer_id", limit)
    return ranked.select("customer_id", "customer", "customer_no", "revenue", "segment", "rank")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line id. Repeated line rows are identical copies, so any copy serves.

    Deduplicating on (doc_id, id) rather than id alone lets a plan that is
    already partitioned by doc_id (after a join to the headers) skip a shuffle.
    """
    return lines.dropDuplicates(["doc_id", "id"])


def top_articles(
    t: Tables, limit: int | None = 10, doc_types: tuple[str, ...] = ("REC", "AUF")
) -> DataFrame:
    """Best-selling articles by stored line net over the given document types.

    An order and its invoice both count. Lines without a known article, and
    articles without a known group, are dropped.
    """
    docs = t.sales_docs.filter(F.col("doc_type").isin(*doc_types)).select(F.col("id").alias("doc_id"))
    lines = t.sales_lines.select("id", "doc_id", "article_id", "quantity", "net_amount").filter(
        F.col("article_id").isNotNull()
    )
    sold = distinct_lines(lines.join(docs, "doc_id", "left_semi"))
    per_article = sold.groupBy("article_id").agg(
        F.sum("quantity").cast("decimal(22,3)").alias("total_quantity"),
        F.sum("net_amount").cast(SUM_MONEY).alias("net_revenue"),
    )
    articles = t.articles.select(
        F.col("id").alias("article_id"), "article_no", F.col("name").alias("article"), "group_id"
    )
    groups = t.article_groups.select(F.col("id").alias("group_id"), F.col("name").alias("group_name"))
    enriched = per_article.join(articles, "article_id", "inner").join(groups, "group_id", "inner")
    ranked = top_ranked(enriched, "net_revenue", "article_id", limit)
    return ranked.select("article_id", "article_no", "article", "group_name", "total_quantity", "net_revenue", "rank")


def supplier_volume(t: Tables) -> DataFrame:
    """Purchase-order volume per known supplier, with order count and share of the grand total.

    The share is NULL when the grand total is 0.
    """
    orders = t.purchase_docs.filter(F.col("doc_type") == S.PURCHASE_ORDER)
    per_supplier = orders.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("gross_amount").cast(SUM_MONEY).alias("total_volume"),
    )
    parties = t.parties.select(F.col("id").alias("supplier_id"), display_name().alias("supplier"), "supplier_no")
    known = per_supplier.join(parties, "supplier_id", "inner")
    grand = known.agg(F.sum("total_volume").alias("_grand"))
    return (
        with_totals(known, grand)
        .withColumn("share_pct", round_ratio("total_volume", "_grand", 100, 1))
        .select("supplier_id", "supplier", "supplier_no", "order_count", "total_volume", "share_pct")
        .orderBy(F.col("total_volume").desc(), F.col("supplier_id"))
    )


def _stock_warning_rows(t: Tables) -> DataFrame:
    short = t.articles.filter(F.col("active") & reorder_strict())
    groups = t.article_groups.select(F.col("id").alias("group_id"), F.col("name").alias("group_name"))
    shortfall = (F.col("min_stock") - F.col("stock")).cast("int")
    urgency = (
        F.when(F.col("stock") == 0, "KRITISCH")
        .when(F.col("stock") < F.expr("min_stock div 2"), "HOCH")
        .otherwise("NORMAL")
    )
    return short.join(groups, "group_id", "inner").select(
        "article_no",
        "name",
        "group_name",
        "stock",
        "min_stock",
        shortfall.alias("shortfall"),
        F.round(shortfall * F.col("cost_price"), 2).cast(SUM_MONEY).alias("order_value"),
        urgency.alias("urgency"),
    )


def stock_warnings(t: Tables) -> DataFrame:
    """Short active articles (strict rule) in known groups, with reorder value and urgency.

    Urgency is KRITISCH at stock 0, HOCH below half the minimum (integer
    division, so stock 2 of 5 is NORMAL and negative stock is HOCH), else NORMAL.
    """
    return _stock_warning_rows(t).orderBy(F.col("shortfall").desc(), F.col("article_no"))


def stock_warnings_by_urgency(t: Tables) -> DataFrame:
    """Stock warnings with a numeric priority (KRITISCH 1, HOCH 2, NORMAL 3, other 99)."""
    priority = (
        F.when(F.col("urgency") == "KRITISCH", 1)
        .when(F.col("urgency") == "HOCH", 2)
        .when(F.col("urgency") == "NORMAL", 3)
        .otherwise(99)
    )
    return (
        _stock_warning_rows(t)
        .withColumn("priority", priority.cast("int"))
        .orderBy(F.col("priority"), F.col("shortfall").desc(), F.col("article_no"))
    )


def stock_value_by_group(t: Tables) -> DataFrame:
    """Inventory per article group: active articles, their stock value at cost, and how many are short.

    Articles without a known group form one row with NULL group. Stock value
    is sum(stock * cost_price) rounded to cents; negative stock lowers it.
    """
    groups = t.article_groups.select(F.col("id").alias("_gid"), F.col("name").alias("group_name"))
    arts = t.articles.filter(F.col("active"))
    joined = arts.join(groups, arts["group_id"] == groups["_gid"], "left")
    return (
        joined.groupBy(F.col("_gid").alias("group_id"), "group_name")
        .agg(
            F.count(F.lit(1)).alias("article_count"),
            F.round(F.sum(F.col("stock") * F.col("cost_price")), 2).cast(SUM_MONEY).alias("stock_value"),
            F.count(F.when(reorder_strict(), F.lit(1))).alias("short_count"),
        )
        .orderBy(F.col("stock_value").desc(), F.col("group_id").asc_nulls_last())
    )


def active_customers_by_month_approx(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Invoices per month and an estimate of their distinct customers (HyperLogLog++).

    The sketch is merged across partitions, so months of any size cost one
    small state per partition rather than a distinct set.
    """
    return (
        invoices(t)
        .groupBy(F.date_format("doc_date", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
        )
        .orderBy("month")
    )


def invoice_gross_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of gross amounts per sales document type.

    ``percentile_approx`` keeps a mergeable sketch whose rank error is at most
    1 / accuracy, well inside one percent.
    """
    q = F.percentile_approx(F.col("gross_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        t.sales_docs.groupBy("doc_type")
        .agg(F.count(F.lit(1)).alias("doc_count"), q.alias("_q"))
        .select(
            "doc_type",
            "doc_count",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
        .orderBy("doc_type")
    )


# Reference SQL (DuckDB dialect) for the reports at their default parameters,
# over the tables registered as views under their own names. Percentages are
# rounded half away from zero from integer cents, so they are exact as well.

MONTHLY_REVENUE_SQL = """
WITH m AS (
  SELECT strftime(doc_date, '%Y-%m') AS month, sum(gross_amount) AS revenue
  FROM sales_docs
  WHERE doc_type = 'REC' AND doc_date >= DATE '2026-07-01' - INTERVAL 12 MONTH
  GROUP BY 1
), w AS (
  SELECT month, revenue,
         lag(revenue) OVER (ORDER BY month) AS prev_revenue,
         sum(revenue) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
  FROM m
)
SELECT month, revenue, prev_revenue,
       CASE WHEN prev_revenue IS NULL OR prev_revenue = 0 THEN NULL
            ELSE sign(revenue - prev_revenue)
                 * ((2 * abs(CAST((revenue - prev_revenue) * 100 AS HUGEINT)) * 1000
                     + abs(CAST(prev_revenue * 100 AS HUGEINT)))
                    // (2 * abs(CAST(prev_revenue * 100 AS HUGEINT)))) / 10.0 END AS growth_pct,
       cumulative
FROM w
"""

TOP_CUSTOMERS_SQL = """
WITH r AS (
  SELECT customer_id, sum(gross_amount) AS revenue FROM sales_docs WHERE doc_type = 'REC' GROUP BY 1
), j AS (
  SELECT r.customer_id,
         coalesce(p.company, p.first_name || ' ' || p.last_name) AS customer,
         p.customer_no, r.revenue,
         CASE WHEN r.revenue >= 10000 THEN 'A' WHEN r.revenue >= 3000 THEN 'B'
              WHEN r.revenue >= 500 THEN 'C' ELSE 'D' END AS segment,
         rank() OVER (ORDER BY r.revenue DESC) AS rank
  FROM r JOIN parties p ON p.id = r.customer_id
)
SELECT * FROM j ORDER BY revenue DESC, customer_id LIMIT 10
"""

TOP_ARTICLES_SQL = """
WITH l AS (
  SELECT DISTINCT l.id, l.article_id, l.quantity, l.net_amount
  FROM sales_lines l
  WHERE l.article_id IS NOT NULL
    AND l.doc_id IN (SELECT id FROM sales_docs WHERE doc_type IN ('REC', 'AUF'))
), a AS (
  SELECT article_id, sum(quantity) AS total_quantity, sum(net_amount) AS net_revenue FROM l GROUP BY 1
), j AS (
  SELECT a.article_id, ar.article_no, ar.name AS article, g.name AS group_name,
         a.total_quantity, a.net_revenue, rank() OVER (ORDER BY a.net_revenue DESC) AS rank
  FROM a JOIN articles ar ON ar.id = a.article_id JOIN article_groups g ON g.id = ar.group_id
)
SELECT * FROM j ORDER BY net_revenue DESC, article_id LIMIT 10
"""

SUPPLIER_VOLUME_SQL = """
WITH s AS (
  SELECT d.supplier_id, count(*) AS order_count, sum(d.gross_amount) AS total_volume
  FROM purchase_docs d WHERE d.doc_type = 'BES' AND d.supplier_id IN (SELECT id FROM parties)
  GROUP BY 1
), g AS (SELECT sum(total_volume) AS grand FROM s)
SELECT s.supplier_id, coalesce(p.company, p.first_name || ' ' || p.last_name) AS supplier,
       p.supplier_no, s.order_count, s.total_volume,
       CASE WHEN g.grand = 0 THEN NULL
            ELSE sign(s.total_volume) * sign(g.grand)
                 * ((2 * abs(CAST(s.total_volume * 100 AS HUGEINT)) * 1000 + abs(CAST(g.grand * 100 AS HUGEINT)))
                    // (2 * abs(CAST(g.grand * 100 AS HUGEINT)))) / 10.0 END AS share_pct
FROM s JOIN parties p ON p.id = s.supplier_id, g
"""

STOCK_WARNINGS_SQL = """
SELECT a.article_no, a.name, g.name AS group_name, a.stock, a.min_stock,
       a.min_stock - a.stock AS shortfall,
       round((a.min_stock - a.stock) * a.cost_price, 2) AS order_value,
       CASE WHEN a.stock = 0 THEN 'KRITISCH' WHEN a.stock < a.min_stock // 2 THEN 'HOCH' ELSE 'NORMAL' END AS urgency
FROM articles a JOIN article_groups g ON g.id = a.group_id
WHERE a.active AND a.min_stock > 0 AND a.stock <= a.min_stock
"""

STOCK_WARNINGS_BY_URGENCY_SQL = f"""
SELECT *, CASE urgency WHEN 'KRITISCH' THEN 1 WHEN 'HOCH' THEN 2 WHEN 'NORMAL' THEN 3 ELSE 99 END AS priority
FROM ({STOCK_WARNINGS_SQL}) w
"""

STOCK_VALUE_BY_GROUP_SQL = """
SELECT g.id AS group_id, g.name AS group_name, count(*) AS article_count,
       round(sum(a.stock * a.cost_price), 2) AS stock_value,
       count(*) FILTER (WHERE a.min_stock > 0 AND a.stock <= a.min_stock) AS short_count
FROM articles a LEFT JOIN article_groups g ON g.id = a.group_id
WHERE a.active
GROUP BY 1, 2
"""
