"""Bulk loads fill omitted columns with defaults and keep explicit NULLs.

Names, emails and documents built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from kontor import schema as S
from kontor.sources.bulk_load import bulk_load, with_defaults
from kontor.sources.tables import read_table


def test_omitted_columns_take_defaults(spark):
    rows = spark.createDataFrame(
        [(10, "A-10", "Neu", None), (11, "A-11", "Neu2", 7)], "id long, article_no string, name string, stock int"
    )
    [a, b] = sorted(with_defaults(rows, "articles").collect())
    assert a.unit == "Stk" and a.vat_rate == Decimal("19.00") and a.active is True and a.min_stock == 0
    assert a.stock is None and b.stock == 7  # an explicit NULL stays NULL
    assert a.group_id is None and a.sale_price == Decimal("0.0000")


def test_header_defaults_use_load_time_and_user(spark):
    rows = spark.createDataFrame([(1, "ANG-2026-0001", "ANG", 5)], "id long, doc_no string, doc_type string, customer_id long")
    [d] = with_defaults(rows, "sales_docs", dt.datetime(2026, 7, 3, 12, 0), "loader").collect()
    assert d.doc_date == dt.date(2026, 7, 3) and d.status == "offen" and d.created_by == "loader"
    assert d.gross_amount == Decimal("0.00") and d.created_at == dt.datetime(2026, 7, 3, 12, 0)


def test_unknown_column_is_an_error(spark):
    with pytest.raises(ValueError):
        with_defaults(spark.createDataFrame([(1, 2)], "id long, nope int"), "countries")


def test_bulk_load_writes_a_new_table(spark):
    existing = spark.createDataFrame([(1, "DE", "Deutschland")], S.COUNTRIES)
    rows = spark.createDataFrame([(2, "AT", "Österreich")], "id long, iso_code string, name string")
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "snap")
    bulk_load(existing, rows, "countries", folder)
    assert sorted(r.iso_code for r in read_table(spark, folder, "countries").collect()) == ["AT", "DE"]


def test_checkpoint_root_is_reused(spark):
    from kontor.session import checkpoint_root, new_run_folder

    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert new_run_folder(spark, "x").startswith(root + "/kontor/x/run-")
    assert new_run_folder(spark, "x") != new_run_folder(spark, "x")
