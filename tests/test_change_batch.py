"""The daily change batch against one-by-one application of all kinds of requests together."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile
from decimal import Decimal

import pytest

from kontor import schema as S
from kontor.plans import change_batch
from kontor.sources.tables import SIDES, Tables, load_tables
from tests import sequential

START = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
SCHEMAS = {name: S.SCHEMAS[name] for name in ("parties", "addresses", "articles", "purchase_docs", "purchase_lines", "sales_docs", "sales_lines")}
SIDE_RULES = [(s.entity, s.docs, s.lines, s.party_col, s.default_type, s.statuses) for s in SIDES]


def filled(schema, **values):
    """A made-up row: what ``values`` leaves out is a plain value of its type."""
    plain = {"string": "x", "timestamp_ntz": START.replace(tzinfo=None), "timestamp": START, "date": START.date(), "boolean": True}
    return {f.name: values[f.name] if f.name in values else plain.get(f.dataType.simpleString(), Decimal(1) if "decimal" in f.dataType.simpleString() else 1) for f in schema}


def small_world(draw):
    """Made-up tables of a few rows that refer to each other."""
    some = lambda n: draw.choice([None, *range(1, n + 1)])
    rows = {"parties": [filled(SCHEMAS["parties"], id=i, email=f"e{min(i, 5)}@x", active=draw.random() < 0.5) for i in range(1, 7)]}
    rows["addresses"] = [filled(SCHEMAS["addresses"], id=i, party_id=draw.randrange(1, 7)) for i in range(1, 5)]
    rows["articles"] = []
    for side in SIDES:
        kind = side.default_type
        rows[side.docs] = [
            filled(
                SCHEMAS[side.docs], id=i, doc_type=kind, doc_no=f"{kind}-2026-{i:04d}", status="offen", predecessor_id=some(6),
                delivery_address_id=some(9), **{side.party_col: draw.choice([1, 2, 99])},
            )
            for i in range(1, 7)
        ]
        rows[side.lines] = [filled(SCHEMAS[side.lines], id=i, doc_id=draw.randrange(1, 8)) for i in range(1, 9)]
    return rows


def made_up_requests(draw, count):
    """Requests about few rows, so that they meet each other's results, also about rows that are yet to be created."""
    requests = []
    for seq in range(1, count + 1):
        entity, action = draw.choice([k for k in change_batch.KINDS if k[0] != "article"])
        body = {
            "insert": {"party_type": "kunde", "company": f"c{seq}", "email": draw.choice(["e1@x", "n1@x", "n2@x", "n3@x", f"n{seq}@x", "bad"])},
            "patch": draw.choice([{"company": f"p{seq}"}, {"email": draw.choice(["e1@x", "e5@x", "n1@x", "n2@x", "n4@x"])}, {}]),
            "create": {"customer_id": draw.randrange(1, 12), "supplier_id": draw.randrange(1, 12)},
            "status": {"status": draw.choice(["offen", "storniert", "abgeschlossen", "?"])},
        }.get(action, {})
        target = None if action in ("insert", "create") else draw.randrange(1, 12)
        requests.append({"seq": seq, "received_at": START, "user_name": "u", "entity": entity, "action": action, "target_id": target, "body": json.dumps(body)})
    return requests + requests[:3]


@pytest.mark.parametrize("seed", range(3))
def test_equals_one_by_one(spark, seed):
    draw = random.Random(seed)
    rows, requests = small_world(draw), made_up_requests(draw, 120)
    t = Tables(
        spark,
        change_requests=spark.createDataFrame([tuple(r.values()) for r in draw.sample(requests, len(requests))], S.CHANGE_REQUESTS),
        payment_terms=spark.createDataFrame([], S.SCHEMAS["payment_terms"]),
        doc_types=spark.createDataFrame([tuple(filled(S.SCHEMAS["doc_types"], code=s.default_type).values()) for s in SIDES], S.SCHEMAS["doc_types"]),
        **{name: spark.createDataFrame([tuple(r.values()) for r in table], SCHEMAS[name]) for name, table in rows.items()},
    )
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/batch"
    found = {r.seq: r for r in change_batch.apply_change_batch(t, folder).collect()}
    wanted = sequential.apply_all(requests, rows, set(), {s.default_type for s in SIDES}, SIDE_RULES, 2026)
    assert {s: r.outcome for s, r in found.items()} == {s: outcome for s, (outcome, _) in wanted.items()}
    assert all(found[s].target_id == new for s, (_, new) in wanted.items() if new)

    after = load_tables(spark, f"{folder}/snapshot")
    columns = {"parties": ["id", "email", "active", "company"], "addresses": ["id"], "sales_lines": ["id"], "purchase_lines": ["id"]}
    columns |= {s.docs: ["id", "status", "doc_no", s.party_col] for s in SIDES}
    for name, kept in columns.items():
        assert sorted(map(tuple, getattr(after, name).select(*kept).collect())) == sorted(tuple(r[c] for c in kept) for r in rows[name]), name
    rejected = spark.read.parquet(f"{folder}/rejected")
    assert {r.seq: r.reason for r in rejected.collect()} == {s: o for s, (o, _) in wanted.items() if o in change_batch.REJECTED}


def test_a_deleted_document_gets_no_status(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = change_batch.decide(load_tables(spark, root)).filter("entity in ('purchase_doc', 'sales_doc')").collect()
    gone = {(r.entity, r.target_id): r.seq for r in rows if r.outcome == "deleted"}
    late = [r for r in rows if r.seq > gone.get((r.entity, r.target_id), r.seq)]
    assert gone and all(r.outcome in ("not_found", "invalid") for r in late)
