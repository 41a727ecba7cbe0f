"""One-row KPI figures for the dashboards, and the table row counts.

Each figure is a global aggregate computed on the executors (partial, then
final aggregation). Several figures are combined as scalar subqueries of one
row, so no join is involved.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor import schema as S
from kontor.functions.names import is_customer, is_supplier, reorder_loose, reorder_strict
from kontor.operators import reports
from kontor.operators.documents import filtered, open_invoice_rows
from kontor.operators.reports import DEFAULT_AS_OF, SUM_MONEY
from kontor.sources.tables import Tables


def count_if(cond: F.Column) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def combine(*frames: DataFrame) -> DataFrame:
    """Put one-row aggregates side by side as one row; each runs once as a scalar subquery."""
    spark = frames[0].sparkSession
    packed = [f.select(F.struct(*f.columns)).scalar().alias(f"_f{i}") for i, f in enumerate(frames)]
    return spark.range(1).select(*packed).select(*[f"_f{i}.*" for i in range(len(frames))])


def _money_sum(col: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(SUM_MONEY)


def party_kpis(t: Tables) -> DataFrame:
    """Active parties in total, customers and suppliers; a party of type beide counts in both."""
    return t.parties.filter(F.col("active")).agg(
        F.count(F.lit(1)).alias("total"),
        count_if(is_customer()).alias("customers"),
        count_if(is_supplier()).alias("suppliers"),
    )


def article_kpis(t: Tables, active_only: bool = True) -> DataFrame:
    """Number of articles and how many meet the loose reorder rule."""
    df = t.articles.filter(F.col("active")) if active_only else t.articles
    return df.agg(F.count(F.lit(1)).alias("article_count"), count_if(reorder_loose()).alias("reorder_count"))


def _doc_kpis(docs: DataFrame) -> DataFrame:
    return docs.agg(
        F.count(F.lit(1)).alias("doc_count"),
        count_if(F.col("status") == S.OPEN).alias("open_count"),
        _money_sum("gross_amount").alias("gross_total"),
    )


def purchase_kpis(t: Tables, doc_type=None, status=None, supplier_id=None) -> DataFrame:
    """Count, open count and gross total over the filtered purchase documents."""
    return _doc_kpis(filtered(t.purchase_docs, doc_type=doc_type, status=status, supplier_id=supplier_id))


def sales_kpis(t: Tables, doc_type=None, status=None, customer_id=None) -> DataFrame:
    """Count, open count and gross total over the filtered sales documents."""
    return _doc_kpis(filtered(t.sales_docs, doc_type=doc_type, status=status, customer_id=customer_id))


def receivables_kpis(t: Tables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Open invoice count, their gross sum, and how many are overdue."""
    return open_invoice_rows(t, as_of).agg(
        F.count(F.lit(1)).alias("open_count"),
        _money_sum("gross_amount").alias("open_gross"),
        count_if(F.col("days_overdue") > 0).alias("overdue_count"),
    )


def home_kpis(t: Tables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Home dashboard counts: parties, open orders, open and overdue invoices, articles to reorder."""
    active = t.parties.filter(F.col("active"))
    parties = active.agg(
        count_if(is_customer()).alias("active_customers"), count_if(is_supplier()).alias("active_suppliers")
    )
    orders = t.purchase_docs.agg(
        count_if((F.col("doc_type") == S.PURCHASE_ORDER) & (F.col("status") == S.OPEN)).alias("open_purchase_orders")
    )
    invoices = open_invoice_rows(t, as_of).agg(
        F.count(F.lit(1)).alias("open_invoices"), count_if(F.col("days_overdue") > 0).alias("overdue_invoices")
    )
    reorder = t.articles.agg(count_if(F.col("active") & reorder_strict()).alias("reorder_articles"))
    return combine(parties, orders, invoices, reorder).select(
        "active_customers", "active_suppliers", "open_purchase_orders", "open_invoices", "overdue_invoices",
        "reorder_articles",
    )


def reporting_kpis(t: Tables, as_of: dt.date | str = DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Headline figures: revenue in the look-back, latest non-null growth, warnings, purchase volume."""
    revenue = reports.monthly_revenue(t, as_of, months).agg(
        _money_sum("revenue").alias("total_revenue"),
        F.max_by("growth_pct", F.when(F.col("growth_pct").isNotNull(), F.col("month"))).alias("latest_growth"),
    )
    warnings = reports.stock_warnings(t).agg(F.count(F.lit(1)).alias("warning_count"))
    volume = reports.supplier_volume(t).agg(_money_sum("total_volume").alias("purchase_volume"))
    return combine(revenue, warnings, volume).select("total_revenue", "latest_growth", "warning_count", "purchase_volume")


COUNTED_TABLES = [
    "countries", "payment_terms", "article_groups", "parties", "addresses", "articles",
    "purchase_docs", "purchase_lines", "sales_docs", "sales_lines",
]


def table_counts(t: Tables) -> DataFrame:
    """Row counts of ten ERP tables (repeated rows included) plus customers and suppliers."""
    parts = []
    for name in COUNTED_TABLES:
        df = getattr(t, name)
        if name == "parties":
            counted = df.agg(
                F.count(F.lit(1)).alias("parties"),
                count_if(is_customer()).alias("customers"),
                count_if(is_supplier()).alias("suppliers"),
            )
            parts.append(
                counted.select(
                    F.explode(
                        F.array(
                            *[F.struct(F.lit(c).alias("label"), F.col(c).alias("row_count")) for c in ("parties", "customers", "suppliers")]
                        )
                    ).alias("r")
                ).select("r.*")
            )
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("label"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB dialect) at default parameters, over the tables as views of their own names.

PARTY_KPIS_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE party_type IN ('kunde', 'beide')) AS customers,
       count(*) FILTER (WHERE party_type IN ('lieferant', 'beide')) AS suppliers
FROM parties WHERE active
"""

ARTICLE_KPIS_SQL = """
SELECT count(*) AS article_count, count(*) FILTER (WHERE stock <= min_stock) AS reorder_count
FROM articles WHERE active
"""

PURCHASE_KPIS_SQL = """
SELECT count(*) AS doc_count, count(*) FILTER (WHERE status = 'offen') AS open_count,
       coalesce(sum(gross_amount), 0) AS gross_total
FROM purchase_docs
"""

SALES_KPIS_SQL = PURCHASE_KPIS_SQL.replace("purchase_docs", "sales_docs")

_OPEN = """
SELECT d.gross_amount,
       coalesce(greatest(0, DATE '2026-07-01' - (d.doc_date + z.net_days)), 0) AS days_overdue
FROM sales_docs d JOIN parties p ON p.id = d.customer_id LEFT JOIN payment_terms z ON z.id = d.payment_term_id
WHERE d.doc_type = 'REC' AND d.status = 'offen'
"""

RECEIVABLES_KPIS_SQL = f"""
SELECT count(*) AS open_count, coalesce(sum(gross_amount), 0) AS open_gross,
       count(*) FILTER (WHERE days_overdue > 0) AS overdue_count
FROM ({_OPEN}) o
"""

HOME_KPIS_SQL = f"""
SELECT
  (SELECT count(*) FROM parties WHERE active AND party_type IN ('kunde', 'beide')) AS active_customers,
  (SELECT count(*) FROM parties WHERE active AND party_type IN ('lieferant', 'beide')) AS active_suppliers,
  (SELECT count(*) FROM purchase_docs WHERE doc_type = 'BES' AND status = 'offen') AS open_purchase_orders,
  (SELECT count(*) FROM ({_OPEN}) o) AS open_invoices,
  (SELECT count(*) FROM ({_OPEN}) o WHERE days_overdue > 0) AS overdue_invoices,
  (SELECT count(*) FROM articles WHERE active AND min_stock > 0 AND stock <= min_stock) AS reorder_articles
"""

REPORTING_KPIS_SQL = f"""
WITH m AS ({reports.MONTHLY_REVENUE_SQL}),
w AS ({reports.STOCK_WARNINGS_SQL}),
s AS ({reports.SUPPLIER_VOLUME_SQL})
SELECT (SELECT coalesce(sum(revenue), 0) FROM m) AS total_revenue,
       (SELECT growth_pct FROM m WHERE growth_pct IS NOT NULL ORDER BY month DESC LIMIT 1) AS latest_growth,
       (SELECT count(*) FROM w) AS warning_count,
       (SELECT coalesce(sum(total_volume), 0) FROM s) AS purchase_volume
"""

TABLE_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT '{name}' AS label, count(*) AS row_count FROM {name}" for name in COUNTED_TABLES]
    + [
        "SELECT 'customers', count(*) FROM parties WHERE party_type IN ('kunde', 'beide')",
        "SELECT 'suppliers', count(*) FROM parties WHERE party_type IN ('lieferant', 'beide')",
    ]
)
