"""Each operator with a reference SQL statement agrees with DuckDB on the sf0.01 tables."""

from __future__ import annotations

import pytest

from kontor.operators import documents as D
from kontor.operators import kpis as K
from kontor.operators import master_data as M
from kontor.operators import reports as R
from kontor.schema import SCHEMAS

ALL = list(SCHEMAS)

CASES = [
    ("list_parties", M.list_parties, M.LIST_PARTIES_SQL),
    ("party_archive", M.party_archive, M.PARTY_ARCHIVE_SQL),
    ("get_parties", M.get_parties, M.GET_PARTIES_SQL),
    ("search_parties", M.search_parties, M.SEARCH_PARTIES_SQL),
    ("party_labels", M.party_labels, M.PARTY_LABELS_SQL),
    ("customers_view", M.customers_view, M.CUSTOMERS_VIEW_SQL),
    ("suppliers_view", M.suppliers_view, M.SUPPLIERS_VIEW_SQL),
    ("article_stock", M.article_stock, M.ARTICLE_STOCK_SQL),
    ("list_articles", M.list_articles, M.LIST_ARTICLES_SQL),
    ("get_articles", M.get_articles, M.GET_ARTICLES_SQL),
    ("reorder_list", M.reorder_list, M.REORDER_LIST_SQL),
    ("list_purchase_docs", D.list_purchase_docs, D.LIST_PURCHASE_DOCS_SQL),
    ("list_sales_docs", D.list_sales_docs, D.LIST_SALES_DOCS_SQL),
    ("open_purchase_orders", D.open_purchase_orders, D.OPEN_PURCHASE_ORDERS_SQL),
    ("purchase_overview", D.purchase_overview, D.PURCHASE_OVERVIEW_SQL),
    ("get_purchase_docs", D.get_purchase_docs, D.GET_PURCHASE_DOCS_SQL),
    ("get_sales_docs", D.get_sales_docs, D.GET_SALES_DOCS_SQL),
    ("purchase_doc_lines", lambda t: D.purchase_doc_lines(t).lines, D.PURCHASE_DOC_LINES_SQL),
    ("sales_doc_lines", lambda t: D.sales_doc_lines(t).lines, D.SALES_DOC_LINES_SQL),
    ("open_invoices", D.open_invoices, D.OPEN_INVOICES_SQL),
    ("overdue_worklist", D.overdue_worklist, D.OVERDUE_WORKLIST_SQL),
    ("invoice_labels", D.invoice_labels, D.INVOICE_LABELS_SQL),
    ("next_doc_numbers", D.next_doc_numbers, D.NEXT_DOC_NUMBERS_SQL),
    ("price_lines", D.price_lines, D.PRICE_LINES_SQL),
    ("reconcile_totals", D.reconcile_totals, D.RECONCILE_TOTALS_SQL),
    ("party_kpis", K.party_kpis, K.PARTY_KPIS_SQL),
    ("article_kpis", K.article_kpis, K.ARTICLE_KPIS_SQL),
    ("purchase_kpis", K.purchase_kpis, K.PURCHASE_KPIS_SQL),
    ("sales_kpis", K.sales_kpis, K.SALES_KPIS_SQL),
    ("receivables_kpis", K.receivables_kpis, K.RECEIVABLES_KPIS_SQL),
    ("home_kpis", K.home_kpis, K.HOME_KPIS_SQL),
    ("reporting_kpis", K.reporting_kpis, K.REPORTING_KPIS_SQL),
    ("table_counts", K.table_counts, K.TABLE_COUNTS_SQL),
    ("stock_value_by_group", R.stock_value_by_group, R.STOCK_VALUE_BY_GROUP_SQL),
    ("overdue_by_customer", D.overdue_by_customer, D.OVERDUE_BY_CUSTOMER_SQL),
]


@pytest.mark.parametrize("name,op,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(name, op, sql, tables_mid, root_mid, oracle):
    oracle(op(tables_mid), root_mid, sql, ALL)


@pytest.mark.parametrize("name,op,sql", CASES[:11] + CASES[20:25], ids=[c[0] for c in CASES[:11] + CASES[20:25]])
def test_matches_sql_on_odd_rows(name, op, sql, spark, oracle):
    import os

    from kontor.sources.tables import load_tables

    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    oracle(op(load_tables(spark, root)), root, sql, ALL)
