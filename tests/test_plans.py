"""Plan checks: no Python in the query plans, and windows only where their input is bounded."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

import pytest

from kontor.operators import documents as D
from kontor.operators import exports as X
from kontor.operators import kpis as K
from kontor.operators import master_data as M
from kontor.operators import quality as Q
from kontor.operators import reports as R
from kontor.operators.purchase_control import three_way_match
from kontor.plans.ingest import without_repeats
from kontor.sources.tables import load_tables, purchase_side, sales_side

# Operators whose plans contain a window: over one row per month, over the top-k rows,
# or (in the daily batch, not listed here) over one party's requests.
BOUNDED_WINDOWS = {"monthly_revenue", "top_customers", "top_articles", "reporting_kpis"}

OPERATORS = {
    "monthly_revenue": R.monthly_revenue,
    "top_customers": R.top_customers,
    "top_articles": R.top_articles,
    "supplier_volume": R.supplier_volume,
    "stock_warnings_by_urgency": R.stock_warnings_by_urgency,
    "stock_value_by_group": R.stock_value_by_group,
    "active_customers_by_month_approx": R.active_customers_by_month_approx,
    "invoice_gross_quantiles": R.invoice_gross_quantiles,
    "list_parties": M.list_parties,
    "search_parties": M.search_parties,
    "party_labels": M.party_labels,
    "get_articles": M.get_articles,
    "reorder_list": M.reorder_list,
    "list_sales_docs": D.list_sales_docs,
    "sales_doc_lines": lambda t: D.doc_lines(t, sales_side).lines,
    "purchase_doc_lines": lambda t: D.doc_lines(t, purchase_side).lines,
    "open_invoices": D.open_invoices,
    "overdue_by_customer": D.overdue_by_customer,
    "invoice_labels": D.invoice_labels,
    "next_doc_numbers": D.next_doc_numbers,
    "price_lines": D.price_lines,
    "reconcile_totals": D.reconcile_totals,
    "home_kpis": K.home_kpis,
    "reporting_kpis": K.reporting_kpis,
    "table_counts": K.table_counts,
    "validate_party_requests": Q.validate_party_requests,
    "check_columns": Q.check_columns,
    "check_unique": Q.check_unique,
    "check_foreign_keys": Q.check_foreign_keys,
    "export_parties": X.export_parties,
    "export_invoices": X.export_invoices,
    "export_open_orders": X.export_open_orders,
}


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_plan_has_no_python_and_bounded_windows(tables_mid, name):
    plan = physical_plan(OPERATORS[name](tables_mid))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, f"{name} runs Python: {node}"
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in BOUNDED_WINDOWS:
        assert "Window" not in plan.split("\n\n")[0], f"{name} has a window"


def test_scans_read_only_needed_columns(tables_mid):
    plan = physical_plan(R.monthly_revenue(tables_mid))
    assert "ReadSchema: struct<doc_type:string,doc_date:date,gross_amount:decimal(12,2)>" in plan
    assert "EqualTo(doc_type,REC)" in plan and "GreaterThanOrEqual(doc_date," in plan


def plan_without_broadcasts(spark, build) -> str:
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return build()._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_reconciling_totals_shuffles_each_table_once(spark, root_small):
    plan = plan_without_broadcasts(spark, lambda: D.reconcile_totals(load_tables(spark, root_small)))
    assert plan.count("Exchange hashpartitioning") == 4  # headers and lines of both sides


def test_three_way_match_shuffles_lines_once(spark, root_small):
    plan = plan_without_broadcasts(spark, lambda: three_way_match(load_tables(spark, root_small)))
    # lines, documents and chains to the join, then what was found and the orders
    assert plan.count("Exchange hashpartitioning") <= 6


def test_repeats_are_looked_for_in_all_partitions(spark, root_small):
    plan = plan_without_broadcasts(spark, lambda: without_repeats(load_tables(spark, root_small).sales_lines))
    assert "REPARTITION_BY_NUM" in plan


def test_known_repeats_are_removed_without_moving_the_table(spark, root_small):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "repeated")
    spark.range(5).write.parquet(path)
    plan = physical_plan(without_repeats(load_tables(spark, root_small).sales_lines, spark.read.parquet(path)))
    assert "SortMergeJoin" not in plan and "REPARTITION_BY_NUM" not in plan
    assert plan.count("Arguments: hashpartitioning") == 1  # of the rows with a repeated id
