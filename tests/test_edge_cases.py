"""Hand-made rows for the semantics that the real tables rarely exercise.

Names, emails and documents built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from kontor import schema as S
from kontor.operators import documents as D
from kontor.operators import master_data as M
from kontor.operators import reports as R
from kontor.sources.tables import Tables


def party(i, company=None, first=None, last=None, ptype="kunde", active=True, email=None, term=None):
    return (i, ptype, f"K-{i}", None, company, first, last, email or f"p{i}@x.test", None, None, term,
            Decimal("5000.00"), active, None, dt.datetime(2026, 1, 1))


def sdoc(i, typ="REC", cust=1, day=dt.date(2026, 1, 1), status="offen", gross="10.00", term=None, no=None):
    return (i, no or f"{typ}-2026-{i:04d}", typ, cust, None, day, None, term, status, Decimal(gross), Decimal(0),
            Decimal(gross), None, None, dt.datetime(2026, 1, 1), "t", None)


def test_german_name_order_and_nulls_last(spark):
    parties = spark.createDataFrame(
        [party(1, "Zahn"), party(2, "Ärzte"), party(3, "apfel"), party(4, None, "Eva", None), party(5, None, "Uwe", "Berg")],
        S.PARTIES,
    )
    ids = [r.id for r in M.list_parties(Tables(spark, parties=parties)).collect()]
    assert ids == [3, 2, 5, 1, 4]  # apfel, Ärzte, "Berg Uwe", Zahn, then the party without a sort name


def test_type_filter_is_exact_and_archive_keeps_all(spark):
    parties = spark.createDataFrame(
        [party(1, "A", ptype="beide"), party(2, "B"), party(3, "C", active=False)], S.PARTIES
    )
    t = Tables(spark, parties=parties)
    assert [r.id for r in M.list_parties(t, party_type="kunde").collect()] == [2]
    assert sorted(r.id for r in M.party_archive(t).collect()) == [1, 2, 3]
    assert [r.id for r in M.party_archive(t, inactive_only=True).collect()] == [3]


@pytest.mark.parametrize(
    "q,expected",
    [("MÜL", [1]), ("m_l", [1, 3]), ("a\\b", [2]), ("  mül ", [1]), ("%", None)],
)
def test_search_terms(spark, q, expected):
    parties = spark.createDataFrame(
        [party(1, "Müller GmbH"), party(2, "Labor"), party(3, "Mxl", active=True)], S.PARTIES
    )
    if q == "%":  # one character: too short
        with pytest.raises(ValueError):
            M.search_parties(Tables(spark, parties=parties), q=q)
        return
    got = sorted(r.id for r in M.search_parties(Tables(spark, parties=parties), q=q).collect())
    assert got == expected


def test_search_term_too_short(spark):
    with pytest.raises(ValueError):
        M.search_parties(Tables(spark, parties=spark.createDataFrame([], S.PARTIES)), q=" x ")


def test_party_labels_fallbacks(spark):
    parties = spark.createDataFrame(
        [party(17, None, "Fenja", None, ptype="lieferant"), party(18, "", "A", "B", ptype="lieferant"),
         party(19, "Firma", ptype="lieferant"), party(20, "K")],
        S.PARTIES,
    )
    got = {r.id: r.label for r in M.party_labels(Tables(spark, parties=parties)).collect()}
    assert got == {17: "Fenja None #17", 18: "A B #18", 19: "Firma #19"}


def test_zero_and_empty_are_real_filter_values(spark):
    from kontor.schema import PURCHASE_DOCS

    row = (1, "BES-1", "BES", 5, None, dt.date(2026, 1, 1), None, None, "offen", Decimal(0), Decimal(0), Decimal(0),
           None, None, None, dt.datetime(2026, 1, 1), "t", None)
    t = Tables(spark, purchase_docs=spark.createDataFrame([row], PURCHASE_DOCS), parties=spark.createDataFrame([], S.PARTIES))
    assert D.list_purchase_docs(t, supplier_id=0).count() == 0
    assert D.list_purchase_docs(t, status="").count() == 0
    assert D.list_purchase_docs(t).count() == 1


def test_open_invoice_due_dates(spark):
    terms = spark.createDataFrame([(1, "30 Tage", 30, None, None, None)], S.PAYMENT_TERMS)
    as_of = dt.date(2026, 3, 31)
    docs = spark.createDataFrame(
        [
            sdoc(1, term=None, day=dt.date(2026, 1, 1)),  # no terms: never overdue, sorts last
            sdoc(2, term=1, day=as_of - dt.timedelta(days=30)),  # due on as_of
            sdoc(3, term=1, day=as_of - dt.timedelta(days=31)),  # due the day before
            sdoc(4, term=99, day=dt.date(2025, 1, 1)),  # unknown term
            sdoc(5, term=1, day=dt.date(2026, 1, 1), status="offen "),  # not exactly open
        ],
        S.SALES_DOCS,
    )
    t = Tables(spark, sales_docs=docs, payment_terms=terms, parties=spark.createDataFrame([party(1, "A")], S.PARTIES))
    rows = D.open_invoices(t, as_of).collect()
    assert [(r.id, r.days_overdue) for r in rows] == [(3, 1), (2, 0), (1, 0), (4, 0)]
    assert rows[0].age_days == 31 and rows[2].due_date is None
    assert [r.id for r in D.overdue_worklist(t, as_of).collect()] == [3, 1, 2, 4]


def test_next_numbers_continue_past_four_digits(spark):
    docs = spark.createDataFrame(
        [sdoc(1, no="REC-2025-9999"), sdoc(2, no="REC-X-1"), sdoc(3, no="REC-2024-0005\n"), sdoc(4, typ="AUF", no="AUF-2026-0042 ")],
        S.SALES_DOCS,
    )
    types = spark.createDataFrame(
        [(1, "Rechnung", "REC", "verkauf", "RE", None), (2, "Auftrag", "AUF", "verkauf", "AU", "REC"), (3, "Bestellung", "BES", "einkauf", "BE", None)],
        S.DOC_TYPES,
    )
    from kontor.schema import PURCHASE_DOCS

    t = Tables(spark, sales_docs=docs, doc_types=types, purchase_docs=spark.createDataFrame([], PURCHASE_DOCS))
    got = {r.doc_type: r.next_counter for r in D.next_doc_numbers(t).collect()}
    assert got == {"REC": 10000, "AUF": 1, "BES": 1}


def test_top_articles_counts_order_and_invoice(spark):
    docs = spark.createDataFrame([sdoc(1, typ="AUF"), sdoc(2, typ="REC"), sdoc(3, typ="LIE")], S.SALES_DOCS)

    def line(i, doc, art):
        return (i, doc, 1, art, "x", Decimal("2.000"), "Stk", Decimal(5), Decimal(0), Decimal(19), Decimal("10.00"))

    lines = spark.createDataFrame([line(1, 1, 7), line(2, 2, 7), line(2, 2, 7), line(3, 3, 7), line(4, 2, None)], S.LINES)
    arts = spark.createDataFrame(
        [(7, "A-7", "Teil", None, 1, "Stk", Decimal(1), Decimal(1), Decimal(19), 1, 1, True)], S.ARTICLES
    )
    groups = spark.createDataFrame([(1, "G", None)], S.ARTICLE_GROUPS)
    t = Tables(spark, sales_docs=docs, sales_lines=lines, articles=arts, article_groups=groups)
    [row] = R.top_articles(t).collect()
    assert (row.article_id, row.total_quantity, row.net_revenue, row.rank) == (7, Decimal("4.000"), Decimal("20.00"), 1)
    [only_invoices] = R.top_articles(t, doc_types=("REC",)).collect()
    assert only_invoices.net_revenue == Decimal("10.00")


def test_search_and_export_sort_by_company_else_last_name(spark):
    from kontor.operators import exports as X

    # Party 2 has a last name but no first name: the list's key is NULL, the search key is "Adler".
    parties = spark.createDataFrame(
        [party(1, "Zeta Berg"), party(2, None, None, "Adler", email="berg2@x.test"), party(3, "Mitte Berg")], S.PARTIES
    )
    t = Tables(spark, parties=parties, payment_terms=spark.createDataFrame([], S.PAYMENT_TERMS))
    assert [r.id for r in M.search_parties(t, q="berg").collect()] == [2, 3, 1]
    assert [r.id for r in X.export_parties(t).collect()] == [2, 3, 1]
    assert [r.id for r in M.list_parties(t).collect()] == [3, 1, 2]
