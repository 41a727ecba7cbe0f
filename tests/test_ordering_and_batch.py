"""Distributed numbering and ranking against plain Python, and the combined activity step."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kontor import schema as S
from kontor.functions.ordering import row_positions, top_ranked
from kontor.plans import change_batch
from kontor.sources.tables import Tables, load_tables

values = st.lists(st.tuples(st.integers(0, 10**6), st.integers(-5, 5)), min_size=0, max_size=60, unique_by=lambda x: x[0])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=values, parts=st.integers(1, 7))
def test_row_positions_match_sorted_enumeration(spark, rows, parts):
    df = spark.createDataFrame(rows, "key long, v int").repartition(parts)
    got = sorted((r.key, r.position) for r in row_positions(df, [F.col("key")], "position", num_partitions=parts).collect())
    want = [(k, i + 1) for i, (k, _) in enumerate(sorted(rows))]
    assert got == want


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=values)
def test_rank_without_limit_matches_definition(spark, rows):
    df = spark.createDataFrame(rows, "key long, v int")
    got = {r.key: r.rank for r in top_ranked(df, "v", "key", None).collect()}
    want = {k: 1 + sum(1 for _, w in rows if w > v) for k, v in rows}
    assert got == want


def _sequential_toggles(requests, active):
    state = dict(active)
    out = {}
    seen = {}
    for r in requests:
        seen.setdefault(r[0], r)
    for seq in sorted(seen):
        _, action, target = seen[seq]
        want = action == "reactivate"
        if target in state and state[target] != want:
            state[target] = want
            out[seq] = "reactivated" if want else "deactivated"
        else:
            out[seq] = "not_found"
    return out, state


def test_activity_step_equals_one_by_one(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = load_tables(spark, root)
    reqs = [
        (r.seq, r.action, r.target_id)
        for r in t.change_requests.filter(F.col("action").isin("deactivate", "reactivate") & (F.col("entity") == "party")).collect()
    ]
    active = {r.id: r.active for r in t.parties.collect()}
    want, state = _sequential_toggles(reqs, active)
    t = t.with_tables(change_requests=t.change_requests.filter(F.col("action").isin("deactivate", "reactivate")))
    decided = change_batch.decide(t)
    assert {r.seq: r.outcome for r in decided.collect()} == want
    assert {r.id: r.active for r in change_batch.changed_tables(t, decided)["parties"].collect()} == state


def test_activity_step_flip_flop(spark):
    ts = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    # Made-up requests for one active party: D, D, R, R, D, and one for an unknown party.
    seqs = [(1, "deactivate", 1), (2, "deactivate", 1), (3, "reactivate", 1), (4, "reactivate", 1), (5, "deactivate", 1), (6, "reactivate", 9)]
    reqs = spark.createDataFrame([(s, ts, "u", "party", a, tid, "{}") for s, a, tid in seqs], S.CHANGE_REQUESTS)
    party = (1, "kunde", None, None, "A", None, None, "a@x", None, None, None, Decimal(1), True, None, dt.datetime(2026, 1, 1))
    others = {name: spark.createDataFrame([], S.SCHEMAS[name]) for name in S.ERP_TABLES if name != "parties"}
    t = Tables(spark, change_requests=reqs, parties=spark.createDataFrame([party], S.PARTIES), **others)
    decided = change_batch.decide(t)
    assert {r.seq: r.outcome for r in decided.collect()} == {
        1: "deactivated", 2: "not_found", 3: "reactivated", 4: "not_found", 5: "deactivated", 6: "not_found"
    }
    assert [r.active for r in change_batch.changed_tables(t, decided)["parties"].collect()] == [False]


def test_change_batch_writes_final_snapshot(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = load_tables(spark, root)
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "batch")
    out = change_batch.apply_change_batch(t, folder)
    seqs = {r.seq for r in out.collect()}
    assert seqs == {r.seq for r in t.change_requests.select("seq").distinct().collect()}
    snap = load_tables(spark, f"{folder}/snapshot")
    inserted = out.filter(F.col("outcome") == "inserted").count()
    deleted_parties = out.filter((F.col("outcome") == "deleted") & (F.col("entity") == "party")).count()
    assert snap.parties.count() == t.parties.count() + inserted - deleted_parties
