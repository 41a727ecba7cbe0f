"""Predecessor chains: DuckDB's recursive walk and hand-made chains, loops and broken links.

Names, emails and documents built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from kontor import schema as S
from kontor.operators import chains
from kontor.sources.tables import load_tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_recursive_sql(spark, oracle, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    oracle(chains.document_chains(load_tables(spark, root)), root, chains.DOCUMENT_CHAINS_SQL, list(S.SCHEMAS))


def test_long_chain_loop_and_broken_link(spark):
    def doc(i, pred):
        return (i, f"D-{i}", "AUF", 1, None, dt.date(2026, 1, 1), None, None, "offen", Decimal(0), Decimal(0),
                Decimal(0), None, None, dt.datetime(2026, 1, 1), "t", pred)

    rows = [doc(1, None)] + [doc(i, i - 1) for i in range(2, 41)]  # a chain of 40
    rows += [doc(100, 101), doc(101, 102), doc(102, 100), doc(103, 100)]  # a loop and a document behind it
    rows += [doc(200, 999), doc(201, 200), doc(300, 300)]  # a broken link, and a self-reference
    df = spark.createDataFrame(rows, S.SALES_DOCS)
    got = {r.id: (r.root_id, r.depth, r.broken, r.in_cycle) for r in chains.chain_roots(df).collect()}
    assert got[1] == (1, 0, False, False)
    assert got[40] == (1, 39, False, False)
    assert got[100] == (None, None, False, True) and got[103] == (None, None, False, True)
    assert got[200] == (200, 0, True, False) and got[201] == (200, 1, True, False)
    assert got[300] == (None, None, False, True)
