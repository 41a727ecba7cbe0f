"""Nightly ingest, change log and database snapshot slicing."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

from kontor import schema as S
from kontor.operators import audit, changes
from kontor.plans import ingest
from kontor.sources.jdbc import id_range_predicates
from kontor.sources.tables import Tables, load_tables


def test_ingest_counts_and_quarantine(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "ingest")
    counts = {r.table_name: r for r in ingest.ingest_erp_snapshot(spark, root, folder).collect()}
    assert set(counts) == set(S.ERP_TABLES)
    raw = load_tables(spark, root)
    for name, r in counts.items():
        assert r.rows_read == getattr(raw, name).count()
        assert r.rows_read == r.rows_written + r.rows_quarantined + r.repeats_dropped
        assert r.repeats_dropped == r.rows_read - getattr(raw, name).distinct().count()
    snap = ingest.register(spark, folder)
    # Every quarantined row carries the rules it breaks, and the snapshot passes the domain check.
    q = spark.read.parquet(f"{folder}/quarantine/parties.parquet")
    assert q.filter("size(rules) = 0").count() == 0
    from kontor.operators.quality import check_domains

    assert check_domains(snap).count() == 0
    assert spark.sql("SELECT count(*) FROM customers").first()[0] >= 0
    partitions = os.listdir(f"{folder}/snapshot/sales_docs.parquet")
    assert any(p.startswith("doc_type=") for p in partitions)


def test_change_log_images(spark):
    ts = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    party = (1, "kunde", None, None, "Alt", None, None, "a@x", None, None, None, Decimal("5.00"), True, None,
             dt.datetime(2026, 1, 1, 8, 30))
    other = (2, "kunde", None, None, "Same", None, None, "b@x", None, None, None, None, True, None, dt.datetime(2026, 1, 1))
    # Made-up requests: one insert and one patch of party 1.
    reqs = [
        (1, ts, "u", "party", "insert", None, '{"party_type":"kunde","company":"Neu","email":"N@X.de"}'),
        (2, ts, "u", "party", "patch", 1, '{"company":"Neu & Co"}'),
    ]
    t = Tables(
        spark,
        parties=spark.createDataFrame([party, other], S.PARTIES),
        payment_terms=spark.createDataFrame([], S.PAYMENT_TERMS),
        change_requests=spark.createDataFrame(reqs, S.CHANGE_REQUESTS),
    )
    rows = {r.record_id: r for r in audit.change_log(t).collect()}
    assert set(rows) == {1, 3}
    assert rows[1].action == "U" and rows[3].action == "I" and rows[3].old_values is None
    old, new = json.loads(rows[1].old_values), json.loads(rows[1].new_values)
    assert old["company"] == "Alt" and new["company"] == "Neu & Co"
    assert old["created_at"].startswith("2026-01-01T08:30:00") and old["notes"] is None
    assert json.loads(rows[3].new_values)["email"] == "n@x.de"
    assert rows[1].table_name == "parties" and rows[1].schema_name == "stammdaten"


def test_id_ranges_cover_everything_once():
    preds = id_range_predicates(5, 104, 7)
    assert len(preds) == 7 and "id IS NULL" in preds[0]
    ids = list(range(5, 105))
    hits = {i: 0 for i in ids}
    for p in preds:
        lo = int(p.split("id >= ")[1].split(" ")[0])
        hi = int(p.split("id < ")[1].split(")")[0].split(" ")[0])
        for i in range(lo, hi):
            hits[i] += 1
    assert set(hits.values()) == {1}
    assert id_range_predicates(3, 2, 4) == ["id IS NULL"]
    assert changes.DEFAULT_AS_OF.year == 2026


def test_ingest_counts_match_sql(spark, oracle):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "ingest")
    oracle(ingest.ingest_erp_snapshot(spark, root, folder), root, ingest.INGEST_ERP_SNAPSHOT_SQL, list(S.SCHEMAS))


def test_without_repeats_keeps_one_copy_of_identical_rows(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "d"), (None, "e")]
    df = spark.createDataFrame(rows, "id long, v string")
    got = sorted(ingest.without_repeats(df).collect(), key=lambda r: (r.id is None, r.id or 0, r.v))
    assert [(r.id, r.v) for r in got] == [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e")]
