"""Purchase control, cash forecast, and the runs that merge parties and create documents."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kontor import schema as S
from kontor.operators import demand, duplicates, liquidity, purchase_control, runs, tax
from kontor.operators.documents import reconcile_totals
from kontor.plans.snapshots import write_snapshot
from kontor.sources.tables import Tables, load_tables

CASES = {
    "three_way_match": (purchase_control.three_way_match, purchase_control.THREE_WAY_MATCH_SQL),
    "cash_forecast": (liquidity.cash_forecast, liquidity.CASH_FORECAST_SQL),
    "merge_duplicate_parties": (lambda t: duplicates.merge_duplicate_parties(t).removed, duplicates.MERGE_DUPLICATE_PARTIES_SQL),
    "reorder_run": (lambda t: runs.reorder_run(t).created, runs.REORDER_RUN_SQL),
    "billing_run": (lambda t: runs.billing_run(t).created, runs.BILLING_RUN_SQL),
    "delivery_run": (lambda t: runs.delivery_run(t).created, runs.DELIVERY_RUN_SQL),
    "payment_run": (lambda t: liquidity.payment_run(t).paid, liquidity.PAYMENT_RUN_SQL),
    "vat_return": (tax.vat_return, tax.VAT_RETURN_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(name, folder, spark, oracle):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    operator, sql = CASES[name]
    oracle(operator(load_tables(spark, root)), root, sql, [*S.SCHEMAS])


def after(t: Tables, tables) -> Tables:
    """The tables as they are stored once a run has been written."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/snapshot"
    write_snapshot(tables, folder)
    stored = load_tables(t.spark, folder)
    return t.with_tables(**{name: getattr(stored, name) for name in tables})


@pytest.mark.parametrize("run, side", [(runs.reorder_run, "purchase"), (runs.billing_run, "sales")])
def test_a_second_run_creates_nothing(run, side, tables_mid):
    first = run(tables_mid)
    made = {r[0]: r for r in first.created.select("doc_id" if side == "purchase" else "id").distinct().collect()}
    then = after(tables_mid, first.tables)
    assert made and run(then).created.count() == 0
    strays = {r.doc_id for r in getattr(tables_mid, f"{side}_lines").select("doc_id").distinct().collect()}  # of unknown documents
    new = reconcile_totals(then).filter((F.col("side") == side) & F.col("id").isin([*(made.keys() - strays)]))
    assert new.count() == new.filter("matches").count() > 0
    for table in (f"{side}_docs", f"{side}_lines"):
        old, now = getattr(tables_mid, table), getattr(then, table)
        assert old.exceptAll(now).count() == 0
        assert now.select("id").distinct().count() - old.select("id").distinct().count() == now.count() - old.count()


def test_a_second_delivery_or_payment_run_finds_nothing(tables_mid):
    first = runs.delivery_run(tables_mid)
    notes = first.created.select("doc_id").distinct().count()
    then = after(tables_mid, first.tables)
    assert notes and runs.delivery_run(then).created.count() == 0
    assert then.sales_docs.count() == tables_mid.sales_docs.count() + notes
    paid = liquidity.payment_run(tables_mid)
    total = paid.paid.agg(F.sum("amount")).first()[0]
    assert total == paid.by_supplier.agg(F.sum("amount")).first()[0]
    then = after(tables_mid, paid.tables)
    assert liquidity.payment_run(then).paid.count() == 0 and then.purchase_docs.count() == tables_mid.purchase_docs.count()
    closed = then.purchase_docs.exceptAll(tables_mid.purchase_docs)
    assert closed.count() == paid.paid.count() == closed.filter("status = 'abgeschlossen' and paid_on = '2026-07-01'").count()


def test_merging_loses_no_reference_and_finds_nothing_twice(tables_mid):
    merged = duplicates.merge_duplicate_parties(tables_mid)
    then = after(tables_mid, merged.tables)
    gone = merged.removed.select("party_id")
    assert gone.count() and duplicates.merge_duplicate_parties(then).removed.count() == 0
    assert then.parties.count() == tables_mid.parties.count() - gone.count()
    for name, key in duplicates.REFERENCES.items():
        rows = getattr(then, name)
        assert rows.count() == getattr(tables_mid, name).count()
        assert rows.join(gone, rows[key] == gone["party_id"], "left_semi").count() == 0


def frame(spark, schema, rows):
    """Made-up rows; columns that a row leaves out are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def test_merged_party_takes_what_it_lacks(spark):
    rows = [
        {"id": 4, "party_type": "lieferant", "email": " A@x\n", "phone": "4", "vat_id": "v4", "active": True},
        {"id": 2, "party_type": "kunde", "email": "a@X", "active": False, "notes": "two"},
        {"id": 3, "party_type": "Beide", "email": "a@x", "phone": "3", "notes": "three", "active": False},
        {"id": 5, "party_type": "kunde", "email": "", "active": True},
        {"id": 6, "party_type": "kunde", "email": " ", "active": True},
    ]
    docs = [{"id": 1, "customer_id": 4}, {"id": 2, "customer_id": 2}, {"id": 3, "customer_id": 5}]
    t = Tables(
        spark, parties=frame(spark, S.PARTIES, rows), addresses=frame(spark, S.ADDRESSES, [{"id": 1, "party_id": 3}]),
        sales_docs=frame(spark, S.SALES_DOCS, docs), purchase_docs=frame(spark, S.PURCHASE_DOCS, []),
    )
    merged = duplicates.merge_duplicate_parties(t)
    assert sorted(map(tuple, merged.removed.collect())) == [(3, 2, "beide", 1, 0, 0), (4, 2, "beide", 0, 1, 0)]
    kept = {r.id: r for r in merged.tables["parties"].collect()}
    assert sorted(kept) == [2, 5, 6]
    assert (kept[2].email, kept[2].phone, kept[2].vat_id, kept[2].notes, kept[2].active) == ("a@X", "3", "v4", "two", True)
    assert sorted((r.id, r.customer_id) for r in merged.tables["sales_docs"].collect()) == [(1, 2), (2, 2), (3, 5)]


def test_receipts_belong_to_the_first_order_on_the_way_back(spark):
    links = [(1, "BES", None), (2, "BES", 1), (3, "ANF", 2), (4, "WEI", 3), (5, "ERE", 4), (6, "WEI", 7), (7, "WEI", 6), (8, "ERE", None)]
    docs = [{"id": i, "doc_type": kind, "predecessor_id": before, "status": "offen"} for i, kind, before in links]
    amounts = [(1, 1, 9, 5), (2, 2, 9, 5), (2, 2, 9, 5), (3, 4, 9, 5), (4, 5, 9, 5), (5, 5, None, 1), (6, 6, 9, 9), (7, 8, 9, 9)]
    lines = [{"id": i, "doc_id": d, "article_id": a, "quantity": Decimal(q), "net_amount": Decimal(2 * q)} for i, d, a, q in amounts]
    t = Tables(spark, purchase_docs=frame(spark, S.PURCHASE_DOCS, docs), purchase_lines=frame(spark, S.LINES, lines))
    found = sorted((tuple(map(lambda x: float(x) if isinstance(x, Decimal) else x, r)) for r in purchase_control.three_way_match(t).collect()), key=str)
    assert found == [
        (1, 9, "offen", 5, 0, 0, 10, 0, False),
        (2, 9, "offen", 5, 5, 5, 10, 10, True),
        (2, None, "offen", 0, 0, 1, 0, 2, False),
    ]


def test_forecast_without_payments_is_one_week_of_zeros(spark):
    empty = {name: frame(spark, S.SCHEMAS[name], []) for name in ("sales_docs", "purchase_docs", "parties", "payment_terms")}
    rows = liquidity.cash_forecast(Tables(spark, **empty), "2026-07-05").collect()
    assert [tuple(r) for r in rows] == [(dt.date(2026, 6, 29), 0, 0, 0)]


def test_oldest_orders_are_served_first(spark):
    day = [dt.date(2026, 6, n) for n in range(1, 4)]
    docs = [
        {"id": 1, "doc_type": "AUF", "status": "offen", "doc_date": day[2]},
        {"id": 2, "doc_type": "AUF", "status": "teilgeliefert", "doc_date": day[0]},
        {"id": 3, "doc_type": "AUF", "status": "offen", "doc_date": day[2]},
        {"id": 4, "doc_type": "LIE", "status": "offen", "doc_date": day[1], "predecessor_id": 2},
        {"id": 5, "doc_type": "LIE", "status": "storniert", "doc_date": day[1], "predecessor_id": 1},
        {"id": 6, "doc_type": "AUF", "status": "entwurf", "doc_date": day[0]},
    ]
    docs = [d | {"customer_id": 7, "doc_no": f"{d['doc_type']}-2026-{d['id']:04d}"} for d in docs]
    # article 9: 10 in stock, 2 on an open note; order 2 still wants 3, so orders 1 and 3 share 5
    amounts = [(1, 1, 9, 4), (2, 2, 9, 3), (3, 2, 9, 2), (4, 3, 9, 4), (5, 4, 9, 2), (6, 5, 9, 4), (7, 6, 9, 9), (8, 1, 8, 1), (8, 1, 8, 1)]
    lines = [
        {"id": i, "doc_id": d, "line_no": i, "article_id": a, "quantity": Decimal(q), "unit_price": Decimal(i), "discount_pct": Decimal(50), "vat_rate": Decimal(19)}
        for i, d, a, q in amounts
    ]
    t = Tables(
        spark, sales_docs=frame(spark, S.SALES_DOCS, docs), sales_lines=frame(spark, S.LINES, lines), parties=frame(spark, S.PARTIES, [{"id": 7}]),
        articles=frame(spark, S.ARTICLES, [{"id": 9, "stock": 10}, {"id": 8, "stock": 5}]),
        doc_types=frame(spark, S.DOC_TYPES, [{"id": 1, "code": "LIE", "side": "verkauf"}]),
    )
    run = runs.delivery_run(t)
    assert sorted((r.doc_id, r.order_id, r.line_no, r.article_id, int(r.quantity)) for r in run.created.collect()) == [
        (7, 1, 1, 8, 1), (7, 1, 2, 9, 4), (8, 2, 1, 9, 3), (9, 3, 1, 9, 1)
    ]
    nets = {r.id: (r.net_amount, r.predecessor_id) for r in run.tables["sales_docs"].filter("id > 6").collect()}
    assert nets == {7: (Decimal("6.00"), 1), 8: (Decimal("3.00"), 2), 9: (Decimal("2.00"), 3)}


def test_forecast_beats_the_mean_of_a_year_and_ignores_later_sales(tables_mid):
    forecast = demand.demand_forecast(tables_mid)
    units = demand.monthly_units(tables_mid).withColumn("month", F.date_format("month", "yyyy-MM"))
    plain = units.filter("month between '2025-04' and '2026-03'").groupBy("article_id").agg((F.sum("units") / 12).alias("plain"))
    actual = units.withColumnRenamed("units", "actual")
    rows = forecast.join(actual, ["article_id", "month"], "left").join(plain, "article_id", "left").na.fill(0.0)
    errors = rows.agg(F.sum(F.pow(F.col("units") - F.col("actual"), 2)), F.sum(F.pow(F.col("plain") - F.col("actual"), 2))).first()
    assert 0 < errors[0] < errors[1]
    assert forecast.count() == 3 * tables_mid.articles.count() and forecast.filter("units is null or units < 0").count() == 0
    past = tables_mid.with_tables(sales_docs=tables_mid.sales_docs.filter("doc_date < '2026-04-01'"))
    assert demand.demand_forecast(past).exceptAll(forecast).count() == 0
