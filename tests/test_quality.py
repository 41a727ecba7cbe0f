"""Validation jobs: DuckDB comparisons and planted defects.

Names, emails and documents built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kontor import schema as S
from kontor.operators import quality as Q
from kontor.sources.tables import Tables, load_tables

ALL = list(S.SCHEMAS)
CASES = [
    ("validate_party_requests", Q.validate_party_requests, Q.VALIDATE_PARTY_REQUESTS_SQL),
    ("check_columns", Q.check_columns, Q.CHECK_COLUMNS_SQL),
    ("check_domains", Q.check_domains, Q.CHECK_DOMAINS_SQL),
    ("check_unique", Q.check_unique, Q.CHECK_UNIQUE_SQL),
    ("check_foreign_keys", Q.check_foreign_keys, Q.CHECK_FOREIGN_KEYS_SQL),
]


@pytest.mark.parametrize("name,op,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(name, op, sql, folder, spark, oracle):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    oracle(op(load_tables(spark, root)), root, sql, ALL)


def _requests(spark, rows):
    """Change requests from (seq, entity, action, target_id, body) tuples; all bodies are made up."""
    ts = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(s, ts, "tester", e, a, tid, b) for s, e, a, tid, b in rows], S.CHANGE_REQUESTS)


def test_party_request_rules(spark):
    reqs = _requests(spark, [
        (1, "party", "insert", None, '{"party_type":"kunde","company":"X","email":" A@B.de\\t"}'),
        (2, "party", "insert", None, '{"party_type":"Kunde","company":"","first_name":"a","email":"nope"}'),
        (3, "party", "insert", None, '{"party_type":"beide","first_name":"a","last_name":"b","email":"x@y","credit_limit":null}'),
        (4, "party", "insert", None, '[1,2]'),
        (5, "party", "insert", None, '{"party_type":"kunde","company":"X","email":"x@y","credit_limit":"12"'),
        (6, "party", "insert", None, None),
        (7, "party", "insert", None, '{"party_type":"lieferant","company":5,"first_name":"a","last_name":"b","email":7}'),
        (7, "party", "insert", None, '{"party_type":"lieferant","company":5,"first_name":"a","last_name":"b","email":7}'),
        (8, "party", "patch", 1, '{}'),
    ])
    got = {r.seq: (r.valid, r.errors, r.email) for r in Q.validate_party_requests(Tables(spark, change_requests=reqs)).collect()}
    assert got == {
        1: (True, [], "a@b.de"),
        2: (False, ["party_type", "email", "name"], None),
        3: (False, ["credit_limit"], "x@y"),
        4: (False, ["body"], None),
        5: (False, ["body"], None),
        6: (False, ["body"], None),
        7: (False, ["email"], None),
    }


def _party(i, ptype="kunde", company="C", first=None, last=None, email="", term=None):
    return (i, ptype, None, None, company, first, last, f"p{i}@x" if email == "" else email, None, None, term,
            Decimal("1.00"), True, None, dt.datetime(2026, 1, 1))


def test_planted_defects_are_found(spark):
    parties = spark.createDataFrame([
        _party(1), _party(1, email="other@x"), _party(2, ptype=" kunde", company=None, first="A"),
        _party(3, company="", email="p1@x"), _party(4, company="x" * 121, term=99), _party(5, email=None),
    ], S.PARTIES)
    terms = spark.createDataFrame([(1, "net", 30, None, None, None)], S.PAYMENT_TERMS)
    t = Tables(spark, parties=parties, payment_terms=terms)
    empty = {name: spark.createDataFrame([], S.SCHEMAS[name]) for name in S.ERP_TABLES if name not in ("parties", "payment_terms")}
    t = t.with_tables(**empty)
    cols = {(r.table_name, r.rule, r.record_id) for r in Q.check_columns(t).collect()}
    assert cols == {("parties", "company_width", 4), ("parties", "email_not_null", 5)}
    dom = {(r.rule, r.record_id) for r in Q.check_domains(t).collect()}
    assert dom == {("party_type", 2), ("company_or_name", 2)}  # the empty company of party 3 passes
    uniq = {(r.rule, r.record_id) for r in Q.check_unique(t).collect()}
    assert uniq == {("id", 1), ("email", 1), ("email", 3)}
    fks = {(r.rule, r.record_id) for r in Q.check_foreign_keys(t).collect()}
    assert fks == {("payment_term_id", 4)}


def test_unique_keys_are_counted_in_all_partitions(spark):
    """Few bytes are no reason to count all keys in one task."""
    setting = "spark.sql.adaptive.coalescePartitions.parallelismFirst"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "false")  # as with tables so large that all cores are busy anyway
        found = Q.duplicate_key_rows(spark.range(2000).selectExpr("id % 1000 AS id"), ("id",))
        rows = found.select("record_id", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(r.record_id for r in rows) == list(range(1000))
    assert len({r.task for r in rows}) == int(spark.conf.get("spark.sql.shuffle.partitions"))
