"""Bulk changes equal applying their requests one at a time (see tests/sequential.py)."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from kontor import schema as S
from kontor.operators import changes as C
from kontor.sources.tables import Tables, load_tables, purchase_side, sales_side
from tests import sequential as seq


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    t = load_tables(spark, root)
    rows = {name: [r.asDict() for r in getattr(t, name).collect()] for name in S.SCHEMAS}
    return t, rows


def _outcomes(result):
    return {r.seq: r.outcome for r in result.outcomes.collect()}


def test_assign_ids_consecutive(data):
    t, rows = data
    got = sorted((r.seq, r.new_id) for r in C.assign_ids(t).collect())
    base = max(p["id"] for p in rows["parties"])
    seqs = sorted({r["seq"] for r in rows["change_requests"] if r["entity"] == "party" and r["action"] == "insert"})
    assert got == [(s, base + i + 1) for i, s in enumerate(seqs)]


def test_assign_ids_independent_of_partitioning(spark, data):
    t, _ = data
    shuffled = t.with_tables(change_requests=t.change_requests.repartition(7))
    a = sorted(C.assign_ids(t).collect())
    b = sorted(C.assign_ids(shuffled).collect())
    assert a == b


def test_insert_parties(data):
    t, rows = data
    terms = {r["id"] for r in rows["payment_terms"]}
    want = seq.insert_parties(rows["change_requests"], rows["parties"], terms)
    result = C.insert_parties(t)
    got = {r.seq: (r.target_id, r.outcome) for r in result.outcomes.collect()}
    assert got == want
    new = {r.id: r for r in result.tables["parties"].collect()}
    assert len(new) == len({p["id"] for p in rows["parties"]}) + sum(1 for v in want.values() if v[1] == "inserted")


def test_patch_parties(data):
    t, rows = data
    want, patched = seq.patch(
        rows["change_requests"], rows["parties"], "party",
        ("company", "first_name", "last_name", "email", "phone"), {"credit_limit": seq.is_number}, conflict_email=True,
    )
    result = C.patch_parties(t)
    assert _outcomes(result) == want
    got = {r.id: r.asDict() for r in result.tables["parties"].collect()}
    for pid, row in patched.items():
        for f in ("company", "first_name", "last_name", "email", "phone"):
            assert got[pid][f] == row[f]
        if row["credit_limit"] is None:
            assert got[pid]["credit_limit"] is None
        else:
            assert float(got[pid]["credit_limit"]) == pytest.approx(float(row["credit_limit"]))


@pytest.mark.parametrize("action,make_active", [("deactivate", False), ("reactivate", True)])
def test_toggle_active(data, action, make_active):
    t, rows = data
    want, active = seq.toggle(rows["change_requests"], rows["parties"], action, make_active)
    op = C.reactivate_parties if make_active else C.deactivate_parties
    result = op(t)
    assert _outcomes(result) == want
    assert {r.id: r.active for r in result.tables["parties"].collect()} == active


def test_patch_articles(data):
    t, rows = data

    def price(v):
        return seq.is_number(v) and abs(Decimal(str(v))) < Decimal("100000000")

    def count(v):
        return seq.is_integer(v) and -(2**31) <= int(v) < 2**31

    want, patched = seq.patch(
        rows["change_requests"], rows["articles"], "article", ("name",),
        {"sale_price": price, "cost_price": price, "stock": count, "min_stock": count},
    )
    result = C.patch_articles(t)
    assert _outcomes(result) == want
    got = {r.id: r for r in result.tables["articles"].collect()}
    for aid, row in patched.items():
        assert got[aid].name == row["name"]
        assert got[aid].stock == int(row["stock"]) and got[aid].min_stock == int(row["min_stock"])
        assert float(got[aid].sale_price) == pytest.approx(float(row["sale_price"]), abs=1e-4)


@pytest.mark.parametrize("side", [purchase_side, sales_side], ids=["purchase", "sales"])
def test_set_status(data, side):
    t, rows = data
    want, status = seq.set_status(rows["change_requests"], rows[side.docs], side.entity, set(side.statuses))
    result = C.set_status(t, side)
    assert _outcomes(result) == want
    assert {r.id: r.status for r in result.tables[side.docs].collect()} == status


def test_few_status_requests_do_not_move_the_documents(data):
    plan = C.set_status(data[0], sales_side).tables["sales_docs"]._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("side", [purchase_side, sales_side], ids=["purchase", "sales"])
def test_create_docs(data, side):
    t, rows = data
    want = seq.create_docs(
        rows["change_requests"], rows[side.docs], side.entity, side.party_col, side.default_type,
        {d["code"] for d in rows["doc_types"]}, {p["id"] for p in rows["parties"]},
        {p["id"] for p in rows["payment_terms"]}, 2026,
    )
    result = C.create_docs(t, side)
    got = {r.seq: (r.target_id, r.outcome, r.doc_no) for r in result.outcomes.collect()}
    assert got == want


def test_cascade_delete(data):
    t, rows = data
    sides = [
        ("purchase_doc", rows["purchase_docs"], rows["purchase_lines"], "supplier_id"),
        ("sales_doc", rows["sales_docs"], rows["sales_lines"], "customer_id"),
    ]
    want = seq.cascade_delete(rows["change_requests"], rows["parties"], rows["addresses"], sides)
    result = C.cascade_delete(t)
    got = {r.seq: (r.outcome, r.removed_children) for r in result.outcomes.collect()}
    assert got == want


def test_cascade_delete_chain_order(spark):
    import datetime as dt

    def doc(i, pred, party=1):
        return (i, f"AUF-{i}", "AUF", party, None, dt.date(2026, 1, 1), None, None, "offen", Decimal(0), Decimal(0),
                Decimal(0), None, None, dt.datetime(2026, 1, 1), "t", pred)

    ts = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    # Made-up requests: delete C, then B, then A (chain A <- B <- C), then A's party; also a loop X <-> Y.
    reqs = [(1, ts, "t", "sales_doc", "delete", 3, "{}"), (2, ts, "t", "sales_doc", "delete", 2, "{}"),
            (3, ts, "t", "sales_doc", "delete", 1, "{}"), (4, ts, "t", "party", "delete", 1, "{}"),
            (5, ts, "t", "sales_doc", "delete", 1, "{}"), (6, ts, "t", "sales_doc", "delete", 10, "{}"),
            (0, ts, "t", "sales_doc", "delete", 2, "{}")]
    docs = [doc(1, None), doc(2, 1), doc(3, 2), doc(10, 11, 7), doc(11, 10, 7)]
    party = (1, "kunde", None, None, "A", None, None, "a@x", None, None, None, Decimal(1), True, None, dt.datetime(2026, 1, 1))
    t = Tables(
        spark,
        change_requests=spark.createDataFrame(reqs, S.CHANGE_REQUESTS),
        sales_docs=spark.createDataFrame(docs, S.SALES_DOCS),
        purchase_docs=spark.createDataFrame([], S.PURCHASE_DOCS),
        sales_lines=spark.createDataFrame([], S.LINES),
        purchase_lines=spark.createDataFrame([], S.LINES),
        parties=spark.createDataFrame([party], S.PARTIES),
        addresses=spark.createDataFrame([], S.ADDRESSES),
    )
    got = {r.seq: r.outcome for r in C.cascade_delete(t).outcomes.collect()}
    assert got == {0: "conflict", 1: "deleted", 2: "deleted", 3: "deleted", 4: "deleted", 5: "not_found", 6: "conflict"}
