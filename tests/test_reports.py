"""Reports: DuckDB comparisons on the sf0.01 tables and hand-made edge cases.

Names, emails and documents built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from kontor import schema as S
from kontor.operators import reports
from kontor.sources.tables import Tables

D = dt.date


def test_monthly_revenue_matches_sql(tables_mid, root_mid, oracle):
    oracle(reports.monthly_revenue(tables_mid), root_mid, reports.MONTHLY_REVENUE_SQL, ["sales_docs"])


def test_top_customers_matches_sql(tables_mid, root_mid, oracle):
    oracle(reports.top_customers(tables_mid), root_mid, reports.TOP_CUSTOMERS_SQL, ["sales_docs", "parties"])


def test_top_articles_matches_sql(tables_mid, root_mid, oracle):
    tabs = ["sales_docs", "sales_lines", "articles", "article_groups"]
    oracle(reports.top_articles(tables_mid), root_mid, reports.TOP_ARTICLES_SQL, tabs)


def test_supplier_volume_matches_sql(tables_mid, root_mid, oracle):
    oracle(reports.supplier_volume(tables_mid), root_mid, reports.SUPPLIER_VOLUME_SQL, ["purchase_docs", "parties"])


def test_stock_warnings_match_sql(tables_mid, root_mid, oracle):
    oracle(reports.stock_warnings(tables_mid), root_mid, reports.STOCK_WARNINGS_SQL, ["articles", "article_groups"])
    oracle(
        reports.stock_warnings_by_urgency(tables_mid),
        root_mid,
        reports.STOCK_WARNINGS_BY_URGENCY_SQL,
        ["articles", "article_groups"],
    )


def _docs(spark, rows):
    """Sales headers from (id, doc_type, customer_id, doc_date, gross) tuples."""
    full = []
    for i, typ, cust, day, gross in rows:
        full.append(
            (i, f"{typ}-{i}", typ, cust, None, day, None, None, "offen", Decimal(gross), Decimal(0),
             Decimal(gross), None, None, dt.datetime(2026, 1, 1), "test", None)
        )
    return spark.createDataFrame(full, S.SALES_DOCS)


def _party(i, company=None, first=None, last=None, ptype="kunde"):
    return (i, ptype, f"K-{i}", None, company, first, last, f"p{i}@x.test", None, None, None,
            Decimal("5000.00"), True, None, dt.datetime(2026, 1, 1))


def test_monthly_revenue_growth_edges(spark):
    # January 100, no February, March 0, April 50; a credit note and a cancelled invoice.
    docs = _docs(spark, [
        (1, "REC", 1, D(2026, 1, 5), "100.00"),
        (2, "REC", 1, D(2026, 3, 5), "0.00"),
        (3, "REC", 1, D(2026, 4, 5), "50.00"),
        (4, "GUT", 1, D(2026, 4, 6), "999.00"),
        (5, "REC", 1, D(2025, 6, 30), "7.00"),   # the day before the cut
        (6, "REC", 1, D(2025, 7, 1), "1.00"),    # on the cut
        (7, "REC", 1, D(2026, 9, 1), "2.00"),    # after as_of still counts
    ])
    t = Tables(spark, sales_docs=docs)
    rows = reports.monthly_revenue(t, as_of=D(2026, 7, 1), months=12).collect()
    assert [r.month for r in rows] == ["2025-07", "2026-01", "2026-03", "2026-04", "2026-09"]
    assert [r.growth_pct for r in rows] == [None, 9900.0, -100.0, None, -96.0]
    assert rows[-1].cumulative == Decimal("153.00")


def test_growth_rounds_half_away_from_zero(spark):
    # 2000 -> 2001 is +0.05 %, 2000 -> 1999 is -0.05 %: ties at one decimal round away from zero.
    docs = _docs(spark, [
        (1, "REC", 1, D(2026, 1, 5), "2000.00"),
        (2, "REC", 1, D(2026, 2, 5), "2001.00"),
        (3, "REC", 1, D(2026, 3, 5), "2000.00"),
        (4, "REC", 1, D(2026, 4, 5), "1999.00"),
    ])
    rows = reports.monthly_revenue(Tables(spark, sales_docs=docs), as_of=D(2026, 6, 1)).collect()
    assert [r.growth_pct for r in rows] == [None, 0.1, 0.0, -0.1]


def test_months_out_of_range(spark):
    with pytest.raises(ValueError):
        reports.monthly_revenue(Tables(spark, sales_docs=_docs(spark, [])), months=61)


def test_top_customers_segments_and_ties(spark):
    docs = _docs(spark, [
        (1, "REC", 1, D(2026, 1, 1), "10000.00"),
        (2, "REC", 2, D(2026, 1, 1), "9999.99"),
        (3, "REC", 3, D(2026, 1, 1), "3000.00"),
        (4, "REC", 4, D(2026, 1, 1), "500.00"),
        (5, "REC", 5, D(2026, 1, 1), "499.99"),
        (6, "REC", 6, D(2026, 1, 1), "500.00"),
        (7, "REC", 99, D(2026, 1, 1), "1.00"),  # unknown customer is dropped
    ])
    parties = spark.createDataFrame(
        [_party(1, "A GmbH"), _party(2, None, "Eva", "Berg"), _party(3, None, "Solo", None),
         _party(4, "D"), _party(5, "E"), _party(6, "F")],
        S.PARTIES,
    )
    t = Tables(spark, sales_docs=docs, parties=parties)
    rows = reports.top_customers(t, limit=None).collect()
    assert [(r.customer_id, r.segment, r.rank) for r in rows] == [
        (1, "A", 1), (2, "B", 2), (3, "B", 3), (4, "C", 4), (6, "C", 4), (5, "D", 6)
    ]
    assert rows[1].customer == "Eva Berg" and rows[2].customer is None
    limited = reports.top_customers(t, limit=4).collect()
    assert [(r.customer_id, r.rank) for r in limited] == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_supplier_share_null_when_total_zero(spark):
    from kontor.schema import PURCHASE_DOCS

    rows = [(1, "BES-1", "BES", 2, None, D(2026, 1, 1), None, None, "offen", Decimal(0), Decimal(0),
             Decimal(0), None, None, None, dt.datetime(2026, 1, 1), "t", None)]
    parties = spark.createDataFrame([_party(2, "L GmbH", ptype="lieferant")], S.PARTIES)
    t = Tables(spark, purchase_docs=spark.createDataFrame(rows, PURCHASE_DOCS), parties=parties)
    out = reports.supplier_volume(t).collect()
    assert len(out) == 1 and out[0].share_pct is None and out[0].order_count == 1


def test_stock_warning_urgency_rules(spark):
    arts = []
    for i, (stock, minimum) in enumerate([(0, 5), (1, 5), (2, 5), (5, 5), (-1, 5), (0, 0), (6, 5)], start=1):
        arts.append((i, f"A-{i}", f"n{i}", None, 1, "Stk", Decimal(1), Decimal("2.5"), Decimal(19),
                     stock, minimum, True))
    arts.append((8, "A-8", "nogroup", None, None, "Stk", Decimal(1), Decimal(1), Decimal(19), 0, 5, True))
    t = Tables(
        spark,
        articles=spark.createDataFrame(arts, S.ARTICLES),
        article_groups=spark.createDataFrame([(1, "G", None)], S.ARTICLE_GROUPS),
    )
    got = {r.article_no: r.urgency for r in reports.stock_warnings(t).collect()}
    assert got == {"A-1": "KRITISCH", "A-2": "HOCH", "A-3": "NORMAL", "A-4": "NORMAL", "A-5": "HOCH"}
    ordered = [r.article_no for r in reports.stock_warnings_by_urgency(t).collect()]
    assert ordered == ["A-1", "A-5", "A-2", "A-3", "A-4"]


def test_approx_distinct_within_tolerance(tables_mid):
    from pyspark.sql import functions as F

    approx = {r.month: r.approx_customers for r in reports.active_customers_by_month_approx(tables_mid).collect()}
    exact = {
        r.month: r.n
        for r in reports.invoices(tables_mid)
        .groupBy(F.date_format("doc_date", "yyyy-MM").alias("month"))
        .agg(F.countDistinct("customer_id").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.05 * n


def test_quantiles_rank_error(tables_mid):
    import pandas as pd

    got = {r.doc_type: r for r in reports.invoice_gross_quantiles(tables_mid).collect()}
    pdf = tables_mid.sales_docs.select("doc_type", "gross_amount").toPandas()
    pdf["g"] = pdf["gross_amount"].astype(float)
    for typ, grp in pdf.groupby("doc_type"):
        vals = grp["g"]
        n = len(vals)
        assert got[typ].doc_count == n
        for q, v in ((0.5, got[typ].p50), (0.9, got[typ].p90), (0.99, got[typ].p99)):
            assert (vals < v).sum() / n <= q + 0.01
            assert (vals <= v).sum() / n >= q - 0.01
    assert isinstance(pdf, pd.DataFrame)
