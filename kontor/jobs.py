"""Runnable jobs: each takes a session and the folder holding the ERP tables.

Every job reads the whole tables under ``root`` with their explicit schemas,
runs one operator with its default parameters and returns the result as a
lazy DataFrame. Jobs that write (exports, bulk changes, streams) put their
files in a fresh folder under ``spark.checkpoint.dir`` and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kontor.operators import (
    changes, chains, demand, documents, duplicates, exports, kpis, liquidity, master_data, purchase_control, quality, reports, runs, tax,
)
from kontor.plans import change_batch, snapshots
from kontor.schema import EXPORT_OPEN_ORDERS, EXPORT_PARTIES
from kontor.session import new_run_folder
from kontor.sources.tables import load_tables, purchase_side, sales_side


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly gross invoice revenue, previous month, growth and running total (12 months to 2026-07-01)."""
    return reports.monthly_revenue(load_tables(spark, root))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """Ten best customers by all-time gross invoice revenue, with ABC segment and rank."""
    return reports.top_customers(load_tables(spark, root))


def top_articles(spark: SparkSession, root: str) -> DataFrame:
    """Ten best-selling articles by stored line net over orders and invoices."""
    return reports.top_articles(load_tables(spark, root))


def supplier_volume(spark: SparkSession, root: str) -> DataFrame:
    """Purchase-order volume per supplier with order count and share of the total."""
    return reports.supplier_volume(load_tables(spark, root))


def stock_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Short active articles in known groups with reorder value and urgency."""
    return reports.stock_warnings(load_tables(spark, root))


def stock_warnings_by_urgency(spark: SparkSession, root: str) -> DataFrame:
    """Stock warnings ranked by urgency, then shortfall, with a numeric priority."""
    return reports.stock_warnings_by_urgency(load_tables(spark, root))


def active_customers_by_month_approx(spark: SparkSession, root: str) -> DataFrame:
    """Invoices per month and an approximate count of distinct invoiced customers."""
    return reports.active_customers_by_month_approx(load_tables(spark, root))


def invoice_gross_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of gross amounts per sales document type."""
    return reports.invoice_gross_quantiles(load_tables(spark, root))


# ---- master data -----------------------------------------------------------------------

def list_parties(spark: SparkSession, root: str) -> DataFrame:
    """All active parties in German name order."""
    return master_data.list_parties(load_tables(spark, root))


def party_archive(spark: SparkSession, root: str) -> DataFrame:
    """All parties, active or not, in German name order."""
    return master_data.party_archive(load_tables(spark, root))


def get_parties(spark: SparkSession, root: str) -> DataFrame:
    """The parties the change requests name, with a found flag."""
    return master_data.get_parties(load_tables(spark, root))


def search_parties(spark: SparkSession, root: str) -> DataFrame:
    """The first 50 active parties matching the search term 'berg'."""
    return master_data.search_parties(load_tables(spark, root))


def party_labels(spark: SparkSession, root: str) -> DataFrame:
    """Pick-list labels of active suppliers."""
    return master_data.party_labels(load_tables(spark, root))


def customers_view(spark: SparkSession, root: str) -> DataFrame:
    """The customer view with payment-term names."""
    return master_data.customers_view(load_tables(spark, root))


def suppliers_view(spark: SparkSession, root: str) -> DataFrame:
    """The supplier view with payment-term names."""
    return master_data.suppliers_view(load_tables(spark, root))


def article_stock(spark: SparkSession, root: str) -> DataFrame:
    """Stock view of all articles with headroom and the loose reorder flag."""
    return master_data.article_stock(load_tables(spark, root))


def list_articles(spark: SparkSession, root: str) -> DataFrame:
    """Active articles with group and the strict reorder flag."""
    return master_data.list_articles(load_tables(spark, root))


def get_articles(spark: SparkSession, root: str) -> DataFrame:
    """The articles the change requests name, with a found flag."""
    return master_data.get_articles(load_tables(spark, root))


def reorder_list(spark: SparkSession, root: str) -> DataFrame:
    """Active articles to reorder with their shortfall, largest first."""
    return master_data.reorder_list(load_tables(spark, root))


# ---- documents -------------------------------------------------------------------------

def list_purchase_docs(spark: SparkSession, root: str) -> DataFrame:
    """All purchase headers with supplier names, newest first."""
    return documents.list_purchase_docs(load_tables(spark, root))


def list_sales_docs(spark: SparkSession, root: str) -> DataFrame:
    """All sales headers with customer names and numbers, newest first."""
    return documents.list_sales_docs(load_tables(spark, root))


def open_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    """Open purchase orders with supplier names, newest first."""
    return documents.open_purchase_orders(load_tables(spark, root))


def purchase_overview(spark: SparkSession, root: str) -> DataFrame:
    """All purchase documents of known suppliers, newest first."""
    return documents.purchase_overview(load_tables(spark, root))


def get_purchase_docs(spark: SparkSession, root: str) -> DataFrame:
    """The purchase documents the change requests name, with a found flag."""
    return documents.get_purchase_docs(load_tables(spark, root))


def get_sales_docs(spark: SparkSession, root: str) -> DataFrame:
    """The sales documents the change requests name, with a found flag."""
    return documents.get_sales_docs(load_tables(spark, root))


def _lines_job(spark: SparkSession, root: str, side: str) -> DataFrame:
    t = load_tables(spark, root)
    result = documents.doc_lines(t, documents.SIDE_BY_NAME[side])
    folder = new_run_folder(spark, f"{side}_doc_lines")
    result.unknown_ids.write.mode("errorifexists").parquet(f"{folder}/unknown_document_ids")
    return result.lines


def purchase_doc_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the purchase documents the change requests name; unknown ids are written apart."""
    return _lines_job(spark, root, "purchase")


def sales_doc_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the sales documents the change requests name; unknown ids are written apart."""
    return _lines_job(spark, root, "sales")


def open_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Open invoices with age, due date and days overdue as of 2026-07-01."""
    return documents.open_invoices(load_tables(spark, root))


def overdue_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Open invoices, most overdue first, as of 2026-07-01."""
    return documents.overdue_worklist(load_tables(spark, root))


def invoice_labels(spark: SparkSession, root: str) -> DataFrame:
    """Pick-list labels of every sales invoice."""
    return documents.invoice_labels(load_tables(spark, root))


def next_doc_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Next free counter per document type."""
    return documents.next_doc_numbers(load_tables(spark, root))


def price_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line's net recomputed from quantity, price and discount, with the difference."""
    return documents.price_lines(load_tables(spark, root))


def reconcile_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stored header totals against totals rolled up from the lines."""
    return documents.reconcile_totals(load_tables(spark, root))


def document_chains(spark: SparkSession, root: str) -> DataFrame:
    """Root, depth and flags of every document's predecessor chain."""
    return chains.document_chains(load_tables(spark, root))


# ---- KPIs ------------------------------------------------------------------------------

def party_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Active parties, customers and suppliers."""
    return kpis.party_kpis(load_tables(spark, root))


def article_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Active articles and how many meet the loose reorder rule."""
    return kpis.article_kpis(load_tables(spark, root))


def purchase_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Count, open count and gross total of all purchase documents."""
    return kpis.purchase_kpis(load_tables(spark, root))


def sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Count, open count and gross total of all sales documents."""
    return kpis.sales_kpis(load_tables(spark, root))


def receivables_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Open invoices, their gross sum and the overdue count as of 2026-07-01."""
    return kpis.receivables_kpis(load_tables(spark, root))


def home_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Home dashboard counts as of 2026-07-01."""
    return kpis.home_kpis(load_tables(spark, root))


def reporting_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Reporting headline figures as of 2026-07-01 over 12 months."""
    return kpis.reporting_kpis(load_tables(spark, root))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the ERP tables plus customers and suppliers."""
    return kpis.table_counts(load_tables(spark, root))


# ---- validation ------------------------------------------------------------------------

def validate_party_requests(spark: SparkSession, root: str) -> DataFrame:
    """Entry rules for every new-party request, with the normalised email."""
    return quality.validate_party_requests(load_tables(spark, root))


def check_columns(spark: SparkSession, root: str) -> DataFrame:
    """Not-null and text-width violations in the eleven ERP tables."""
    return quality.check_columns(load_tables(spark, root))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    """Code-value and company-or-name violations."""
    return quality.check_domains(load_tables(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Rows sharing a primary or unique business key value."""
    return quality.check_unique(load_tables(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose references point nowhere."""
    return quality.check_foreign_keys(load_tables(spark, root))


# ---- bulk changes ----------------------------------------------------------------------

def _write_change(spark: SparkSession, job: str, result: changes.ChangeResult) -> DataFrame:
    """Write outcomes, rejects and the changed tables to a new run folder; return the outcomes."""
    from kontor.plans.concurrent import run_all

    folder = new_run_folder(spark, job)
    result.outcomes.write.mode("errorifexists").parquet(f"{folder}/outcomes")
    outcomes = spark.read.parquet(f"{folder}/outcomes")
    written = result._replace(outcomes=outcomes)
    run_all(
        [lambda: written.rejected().write.mode("errorifexists").parquet(f"{folder}/rejected")]
        + [(lambda n=name, d=df: snapshots.write_table(d, f"{folder}/snapshot", n)) for name, df in result.tables.items()]
    )
    return outcomes


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive new party ids for the insert requests, in seq order."""
    return changes.assign_ids(load_tables(spark, root))


def insert_parties(spark: SparkSession, root: str) -> DataFrame:
    """Create parties from the insert requests; writes the new parties snapshot and rejects."""
    return _write_change(spark, "insert_parties", changes.insert_parties(load_tables(spark, root)))


def patch_parties(spark: SparkSession, root: str) -> DataFrame:
    """Apply party patches; writes the new parties snapshot and rejects."""
    return _write_change(spark, "patch_parties", changes.patch_parties(load_tables(spark, root)))


def deactivate_parties(spark: SparkSession, root: str) -> DataFrame:
    """Soft-delete parties; writes the new parties snapshot and rejects."""
    return _write_change(spark, "deactivate_parties", changes.deactivate_parties(load_tables(spark, root)))


def reactivate_parties(spark: SparkSession, root: str) -> DataFrame:
    """Restore soft-deleted parties; writes the new parties snapshot and rejects."""
    return _write_change(spark, "reactivate_parties", changes.reactivate_parties(load_tables(spark, root)))


def patch_articles(spark: SparkSession, root: str) -> DataFrame:
    """Apply article patches; writes the new articles snapshot and rejects."""
    return _write_change(spark, "patch_articles", changes.patch_articles(load_tables(spark, root)))


def create_purchase_docs(spark: SparkSession, root: str) -> DataFrame:
    """Create purchase headers with generated numbers; writes the snapshot and rejects."""
    t = load_tables(spark, root)
    return _write_change(spark, "create_purchase_docs", changes.create_docs(t, purchase_side))


def create_sales_docs(spark: SparkSession, root: str) -> DataFrame:
    """Create sales headers with generated numbers; writes the snapshot and rejects."""
    t = load_tables(spark, root)
    return _write_change(spark, "create_sales_docs", changes.create_docs(t, sales_side))


def set_purchase_status(spark: SparkSession, root: str) -> DataFrame:
    """Set purchase document statuses; writes the snapshot and rejects."""
    t = load_tables(spark, root)
    return _write_change(spark, "set_purchase_status", changes.set_status(t, purchase_side))


def set_sales_status(spark: SparkSession, root: str) -> DataFrame:
    """Set sales document statuses; writes the snapshot and rejects."""
    t = load_tables(spark, root)
    return _write_change(spark, "set_sales_status", changes.set_status(t, sales_side))


def cascade_delete(spark: SparkSession, root: str) -> DataFrame:
    """Delete parties and documents with their dependents; writes the snapshots and rejects."""
    return _write_change(spark, "cascade_delete", changes.cascade_delete(load_tables(spark, root)))


def apply_change_batch(spark: SparkSession, root: str) -> DataFrame:
    """Apply all of the day's change requests; writes step snapshots, rejects and the final snapshot."""
    folder = new_run_folder(spark, "apply_change_batch")
    return change_batch.apply_change_batch(load_tables(spark, root), folder)


# ---- exports ---------------------------------------------------------------------------

def _export_json(folder: str, name: str, rows: DataFrame, kind: StructType, file_prefix: str, version: str | None) -> tuple[DataFrame, DataFrame]:
    """Write ``rows`` as JSON Lines to ``folder/name`` and their manifest beside them; return both read back."""
    exports.write_json_lines(rows, f"{folder}/{name}")
    written = rows.sparkSession.read.schema(kind).json(f"{folder}/{name}")
    envelope = exports.manifest(written, name, file_prefix, version, exports.DEFAULT_EXPORTED_AT)
    exports.write_json_lines(envelope, f"{folder}/{name}_manifest")
    return written, rows.sparkSession.read.schema(envelope.schema).json(f"{folder}/{name}_manifest")


def _parties_json(spark: SparkSession, root: str, folder: str) -> tuple[DataFrame, DataFrame]:
    return _export_json(folder, "personen", exports.export_parties(load_tables(spark, root)), EXPORT_PARTIES, "personen", "1.0")


def _open_orders_json(spark: SparkSession, root: str, folder: str) -> tuple[DataFrame, DataFrame]:
    rows = exports.export_open_orders(load_tables(spark, root))
    return _export_json(folder, "offene_bestellungen", rows, EXPORT_OPEN_ORDERS, "bestellungen", None)


def export_parties_json(spark: SparkSession, root: str) -> DataFrame:
    """Write active parties as JSON Lines with a manifest; return the rows written, read back."""
    return _parties_json(spark, root, new_run_folder(spark, "export_parties_json"))[0]


def export_articles_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write active articles as one semicolon CSV; return the exported rows."""
    folder = new_run_folder(spark, "export_articles_csv")
    rows = exports.export_articles(load_tables(spark, root))
    exports.write_articles_csv(rows, f"{folder}/artikel")
    return rows


def export_invoices_xml(spark: SparkSession, root: str) -> DataFrame:
    """Write one XML file per invoice; return (id, file_name, xml) as written.

    The documents are rendered once into a Parquet table in the run folder,
    and the per-invoice files are written from it.
    """
    folder = new_run_folder(spark, "export_invoices_xml")
    exports.export_invoices(load_tables(spark, root)).write.mode("errorifexists").parquet(f"{folder}/rendered")
    rendered = spark.read.parquet(f"{folder}/rendered")
    exports.write_invoices_xml(rendered, f"{folder}/rechnungen").write.mode("errorifexists").parquet(f"{folder}/files")
    return rendered


def export_open_orders_json(spark: SparkSession, root: str) -> DataFrame:
    """Write open purchase orders with nested lines as JSON Lines plus manifest; return them read back."""
    return _open_orders_json(spark, root, new_run_folder(spark, "export_open_orders_json"))[0]


def export_manifest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write both JSON exports, each with its one-row manifest beside it; return the manifests read back."""
    folder = folder or new_run_folder(spark, "export_manifest")
    return _parties_json(spark, root, folder)[1].unionByName(_open_orders_json(spark, root, folder)[1])


# ---- streams ---------------------------------------------------------------------------
# With a ``folder`` that lasts, a job called again goes on where the last call stopped.

def apply_status_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stream the change requests under ``root`` into document statuses; return the statuses."""
    from kontor.streaming import status_stream
    from kontor.streaming.sources import stream_stored_table

    folder = folder or new_run_folder(spark, "apply_status_stream")
    t = load_tables(spark, root)
    requests = stream_stored_table(spark, root, "change_requests")
    status_stream.start_status_stream(requests, t, folder, f"{folder}/checkpoint")
    return status_stream.current_statuses(t, folder)


def monthly_revenue_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stream the sales documents under ``root`` into the monthly revenue report; return the report."""
    from kontor.streaming import revenue_stream
    from kontor.streaming.sources import stream_stored_table

    folder = folder or new_run_folder(spark, "monthly_revenue_stream")
    docs = stream_stored_table(spark, root, "sales_docs")
    revenue_stream.start_revenue_stream(docs, folder, f"{folder}/checkpoint")
    return revenue_stream.current_report(spark, folder)


def change_request_intake(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stream the raw change requests under ``root`` into the landed table; return it with copy counts."""
    from kontor.streaming import intake
    from kontor.streaming.sources import stream_stored_table

    folder = folder or new_run_folder(spark, "change_request_intake")
    requests = stream_stored_table(spark, root, "change_requests")
    intake.start_intake(requests, folder, f"{folder}/checkpoint")
    return intake.landed_requests(spark, folder)


# ---- ingest and audit ------------------------------------------------------------------

def ingest_erp_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw extract under ``root`` into a new snapshot with quarantine; return counts per table."""
    from kontor.plans import ingest

    folder = new_run_folder(spark, "ingest_erp_snapshot")
    counts = ingest.ingest_erp_snapshot(spark, root, folder)
    ingest.register(spark, folder)
    return counts


def change_log(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Audit entries for the parties changed by the day's inserts and patches, appended to the log."""
    from kontor.operators import audit

    folder = folder or new_run_folder(spark, "change_log")
    audit.change_log(load_tables(spark, root)).write.mode("append").parquet(f"{folder}/change_log.parquet")
    return spark.read.parquet(f"{folder}/change_log.parquet")


def bulk_load(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Load the part catalogue into the article master as a new snapshot; return the new articles."""
    from kontor.functions.ordering import freeze
    from kontor.plans.snapshots import write_table
    from kontor.sources.bulk_load import catalogue_articles

    folder = folder or new_run_folder(spark, "bulk_load")
    articles = load_tables(spark, root).articles
    loaded, rejected = catalogue_articles(spark.read.parquet(f"{root}/part.parquet"), articles)
    loaded = freeze(loaded)
    write_table(articles.unionByName(loaded), folder, "articles")
    rejected.write.mode("errorifexists").parquet(f"{folder}/rejected")
    return loaded


# ---- further reports -------------------------------------------------------------------

def stock_value_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Active articles, stock value at cost and short articles per article group."""
    return reports.stock_value_by_group(load_tables(spark, root))


def overdue_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Open invoices, open gross and overdue figures per customer as of 2026-07-01."""
    return documents.overdue_by_customer(load_tables(spark, root))


def three_way_match(spark: SparkSession, root: str) -> DataFrame:
    """Ordered, received and invoiced quantities and amounts per purchase order and article."""
    return purchase_control.three_way_match(load_tables(spark, root))


def cash_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Money expected in and out by week, from 2026-07-01 on."""
    return liquidity.cash_forecast(load_tables(spark, root))


def vat_return(spark: SparkSession, root: str) -> DataFrame:
    """Tax charged to customers less tax paid to suppliers, per month and rate."""
    return tax.vat_return(load_tables(spark, root))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units of every article that customers will buy in April, May and June 2026."""
    return demand.demand_forecast(load_tables(spark, root))


# ---- runs that create documents or merge parties ------------------------------------------

def merge_duplicate_parties(spark: SparkSession, root: str) -> DataFrame:
    """Merge parties with the same email; writes the new tables and returns the removed parties."""
    merged = duplicates.merge_duplicate_parties(load_tables(spark, root))
    return _write_run(spark, "merge_duplicate_parties", merged.tables, merged.removed)


def reorder_run(spark: SparkSession, root: str) -> DataFrame:
    """Order short articles from their suppliers; writes the new tables and the articles without a supplier."""
    run = runs.reorder_run(load_tables(spark, root))
    return _write_run(spark, "reorder_run", run.tables, run.created, without_supplier=run.left_over)


def billing_run(spark: SparkSession, root: str) -> DataFrame:
    """Invoice completed delivery notes; writes the new tables and returns the invoices."""
    run = runs.billing_run(load_tables(spark, root))
    return _write_run(spark, "billing_run", run.tables, run.created)


def delivery_run(spark: SparkSession, root: str) -> DataFrame:
    """Allot stock to open orders; writes the new tables and returns what the new delivery notes hold."""
    run = runs.delivery_run(load_tables(spark, root))
    return _write_run(spark, "delivery_run", run.tables, run.created)


def payment_run(spark: SparkSession, root: str) -> DataFrame:
    """Pay supplier invoices due before 2026-07-08; writes the new table and a payment per supplier, returns the invoices."""
    run = liquidity.payment_run(load_tables(spark, root))
    return _write_run(spark, "payment_run", run.tables, run.paid, payments=run.by_supplier)


def _write_run(spark: SparkSession, job: str, tables: dict[str, DataFrame], result: DataFrame, **more: DataFrame) -> DataFrame:
    """Write the new tables as a snapshot and the result beside it, to a new run folder; return the result."""
    folder = new_run_folder(spark, job)
    snapshots.write_snapshot(tables, f"{folder}/snapshot")
    for name, rows in {"result": result, **more}.items():
        rows.write.mode("errorifexists").parquet(f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/result")
