"""Exports for other systems: parties and open orders as JSON Lines, articles as CSV, invoices as XML.

Each export has a DataFrame function that builds its rows and a writer that
puts them on storage in parallel. JSON exports are JSON Lines plus a one-row
manifest beside them (an enclosing array cannot be written in parallel).
Field names and code values are German, as the receiving systems expect.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor import schema as S
from kontor.sources.paths import rename_parts
from kontor.functions.times import fixed_time
from kontor.functions.names import company_or_last_name, display_name, german, reorder_loose
from kontor.operators.reports import distinct_lines
from kontor.sources.tables import Tables

DEFAULT_EXPORTED_AT = dt.datetime(2026, 7, 1)
DEFAULT_NAMESPACE = "urn:kontor:rechnung:1.0"


# ---- parties JSON ----------------------------------------------------------------------

def export_parties(t: Tables) -> DataFrame:
    """Active parties with their payment-term name, values unchanged.

    Ordered by company, else last name (German collation, NULLs last), then id.
    """
    terms = t.payment_terms.select(F.col("id").alias("_term"), F.col("name").alias("zahlungsbedingung"))
    parties = t.parties.filter(F.col("active"))
    return (
        parties.join(terms, parties["payment_term_id"] == terms["_term"], "left")
        .orderBy(german(company_or_last_name()).asc_nulls_last(), F.col("id"))
        .select(
            "id",
            F.col("party_type").alias("typ"),
            F.col("customer_no").alias("kundennummer"),
            F.col("supplier_no").alias("lieferantennummer"),
            F.col("company").alias("firma"),
            F.col("first_name").alias("vorname"),
            F.col("last_name").alias("nachname"),
            "email",
            F.col("phone").alias("telefon"),
            "zahlungsbedingung",
        )
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """JSON Lines keeping null fields, ISO dates, non-ASCII text unescaped; row order kept across parts."""
    (
        df.write.mode("errorifexists")
        .option("ignoreNullFields", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("encoding", "UTF-8")
        .json(path)
    )


# ---- articles CSV ----------------------------------------------------------------------

CSV_COLUMNS = [
    "artikelnummer", "bezeichnung", "gruppe", "einheit", "vk_preis", "ek_preis", "mwst_satz",
    "lagerbestand", "mindestbestand", "nachbestellung",
]


def export_articles(t: Tables) -> DataFrame:
    """Active articles with group name and the loose reorder flag, by article number (binary order)."""
    groups = t.article_groups.select(F.col("id").alias("_gid"), F.col("name").alias("gruppe"))
    arts = t.articles.filter(F.col("active"))
    return (
        arts.join(groups, arts["group_id"] == groups["_gid"], "left")
        .orderBy(F.col("article_no"), F.col("id"))
        .select(
            F.col("article_no").alias("artikelnummer"),
            F.col("name").alias("bezeichnung"),
            "gruppe",
            F.col("unit").alias("einheit"),
            F.col("sale_price").alias("vk_preis"),
            F.col("cost_price").alias("ek_preis"),
            F.col("vat_rate").alias("mwst_satz"),
            F.col("stock").alias("lagerbestand"),
            F.col("min_stock").alias("mindestbestand"),
            reorder_loose().alias("nachbestellung"),
        )
    )


def write_articles_csv(df: DataFrame, path: str) -> None:
    """One semicolon CSV for spreadsheets: UTF-8 BOM, header, CRLF, minimal quoting, True/False.

    The file is a single part because spreadsheet tools open one file, so one
    task sorts and writes it. Line feeds inside a value stay as they are. An
    empty export is an error and writes nothing.
    """
    if df.isEmpty():
        raise ValueError("no active articles to export")
    text = df.withColumn("nachbestellung", F.when(F.col("nachbestellung"), "True").otherwise("False"))

    def field(name: str):
        value = F.coalesce(F.col(name).cast("string"), F.lit(""))
        quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(value.rlike('[;"\r\n]'), quoted).otherwise(value)

    header = df.sparkSession.createDataFrame([(-1, "\ufeff" + ";".join(df.columns))], "place long, value string")
    line = F.concat_ws(";", *[field(c) for c in df.columns])
    lines = text.select(F.monotonically_increasing_id().alias("place"), line.alias("value"))  # the rows come in order
    header.union(lines).repartition(1).sortWithinPartitions("place").select("value").write.mode("errorifexists").option("lineSep", "\r\n").text(path)
    rename_parts(df.sparkSession, path, ".txt", ".csv")


# ---- invoice XML -----------------------------------------------------------------------

def xml_text(col: Column) -> Column:
    """Escape text for XML element content and attributes; NULL becomes empty."""
    escaped = col
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        escaped = F.replace(escaped, F.lit(raw), F.lit(entity))
    return F.coalesce(escaped, F.lit(""))


def _element(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"<{name}>"), xml_text(value), F.lit(f"</{name}>"))


def shortest_decimal_text(col: Column) -> Column:
    """A decimal as the shortest float text: 2.000 -> '2.0', 1.500 -> '1.5'."""
    stripped = F.regexp_replace(col.cast("string"), "0+$", "")
    return F.when(stripped.endswith("."), F.concat(stripped, F.lit("0"))).otherwise(stripped)


def export_invoices(t: Tables, namespace: str = DEFAULT_NAMESPACE, ids: DataFrame | None = None) -> DataFrame:
    """(id, file_name, xml) for every invoice (REC, any status) of a known customer, or for ``ids`` only.

    Lines are grouped per document (a bounded list) and ordered by line number.
    """
    docs = t.sales_docs.filter(F.col("doc_type") == S.INVOICE)
    if ids is not None:
        docs = docs.join(ids.select("id"), "id", "left_semi")
    customers = t.parties.select(F.col("id").alias("_cid"), display_name().alias("_name"), F.col("email").alias("_email"))
    lines = distinct_lines(
        t.sales_lines.join(docs.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    )
    position = F.concat(
        F.lit('<Position nr="'), F.col("line_no").cast("string"), F.lit('">'),
        _element("bezeichnung", F.col("description")),
        _element("menge", shortest_decimal_text(F.col("quantity"))),
        _element("einzelpreis", F.col("unit_price").cast("decimal(12,4)").cast("string")),
        _element("nettobetrag", F.col("net_amount").cast("decimal(12,2)").cast("string")),
        F.lit("</Position>"),
    )
    per_doc = lines.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "id", position.alias("xml")))).alias("_lines")
    )
    body = F.concat(
        F.lit(f'<?xml version="1.0" encoding="utf-8"?><Rechnung xmlns="{namespace}" version="1.0">'),
        _element("belegnummer", F.col("doc_no")),
        _element("belegart", F.col("doc_type")),
        _element("beleg_datum", F.date_format("doc_date", "yyyy-MM-dd")),
        _element("status", F.col("status")),
        F.lit('<Betraege waehrung="EUR">'),
        _element("netto", F.col("net_amount").cast("string")),
        _element("mwst", F.col("vat_amount").cast("string")),
        _element("brutto", F.col("gross_amount").cast("string")),
        F.lit("</Betraege><Kunde>"),
        _element("name", F.col("_name")),
        _element("email", F.col("_email")),
        F.lit("</Kunde><Positionen>"),
        F.array_join(F.transform(F.coalesce(F.col("_lines"), F.array()), lambda x: x["xml"]), ""),
        F.lit("</Positionen></Rechnung>"),
    )
    return (
        docs.join(customers, docs["customer_id"] == customers["_cid"], "inner")
        .join(per_doc, docs["id"] == per_doc["doc_id"], "left")
        .select("id", F.concat(F.col("doc_no"), F.lit(".xml")).alias("file_name"), body.alias("xml"))
    )


def safe_file_names(df: DataFrame) -> DataFrame:
    """Add ``path_name``: the file name made safe for storage, unique per invoice.

    Slashes and control characters become ``_``; when two invoices share a
    number, each file gets its id before the extension so neither is lost.
    """
    clean = F.regexp_replace(F.col("file_name"), r"[/\\\x00-\x1f]", "_")
    df = df.withColumn("_clean", clean)
    shared = df.groupBy("_clean").agg(F.count(F.lit(1)).alias("_same"))
    clean = F.col("_clean")
    return df.join(shared, "_clean").withColumn(
        "path_name",
        F.when(F.col("_same") > 1, F.regexp_replace(clean, r"\.xml$", F.concat(F.lit("."), F.col("id").cast("string"), F.lit(".xml"))))
        .otherwise(clean),
    ).drop("_same", "_clean")


def arrow_uri(folder: str) -> str:
    """A folder as a URI Arrow's file systems accept.

    Spark and Hadoop write local folders as ``file:/path`` and S3 as ``s3a://``;
    Arrow wants ``file:///path`` and ``s3://``. A bare path is made absolute.
    """
    import os
    from urllib.parse import urlparse

    parsed = urlparse(folder)
    if parsed.scheme in ("", "file"):
        path = parsed.path if parsed.scheme else folder
        return "file://" + os.path.abspath(path)
    if parsed.scheme in ("s3a", "s3n"):
        return "s3://" + folder.split("://", 1)[1]
    return folder


def _file_writer(folder: str):
    """A mapInPandas function writing each row's xml to ``folder/<path_name>`` and reporting the bytes."""

    def write(batches):
        import pandas as pd
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(folder)
        filesystem.create_dir(base, recursive=True)
        for batch in batches:
            sizes = []
            for name, text in zip(batch["path_name"], batch["xml"]):
                data = text.encode("utf-8")
                with filesystem.open_output_stream(f"{base}/{name}") as out:
                    out.write(data)
                sizes.append(len(data))
            yield pd.DataFrame({"id": batch["id"], "path_name": batch["path_name"], "bytes": sizes})

    return write


def write_invoices_xml(df: DataFrame, folder: str) -> DataFrame:
    """Write one file per invoice, ``folder/<doc_no>.xml``, from the executors in parallel.

    The DataFrame writers produce part files, not files named by a column, so
    each task writes its own invoices through Arrow's file system layer (local,
    HDFS or S3 paths alike). Names are deterministic, so a retried task simply
    rewrites the same files. Returns (id, path_name, bytes) per file written.
    """
    named = safe_file_names(df.select("id", "file_name", "xml"))
    folder = arrow_uri(folder)
    written = named.mapInPandas(_file_writer(folder), "id long, path_name string, bytes long")
    return written


# ---- open orders JSON ------------------------------------------------------------------

def export_open_orders(t: Tables) -> DataFrame:
    """Open purchase orders of known suppliers with their lines nested, oldest first."""
    orders = t.purchase_docs.filter((F.col("doc_type") == S.PURCHASE_ORDER) & (F.col("status") == S.OPEN))
    suppliers = t.parties.select(F.col("id").alias("_sid"), display_name().alias("lieferant"))
    lines = distinct_lines(
        t.purchase_lines.join(orders.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    )
    item = F.struct(
        F.col("line_no").alias("position"),
        F.col("description").alias("bezeichnung"),
        F.col("quantity").alias("menge"),
        F.col("unit").alias("einheit"),
        F.col("unit_price").alias("einzelpreis"),
        F.col("net_amount").alias("nettobetrag"),
    )
    per_doc = lines.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("line_no"), F.col("id"), item.alias("item")))).alias("_lines")
    )
    item_type = "array<struct<position:int,bezeichnung:string,menge:decimal(12,3),einheit:string,einzelpreis:decimal(12,4),nettobetrag:decimal(12,2)>>"
    return (
        orders.join(suppliers, orders["supplier_id"] == suppliers["_sid"], "inner")
        .join(per_doc, orders["id"] == per_doc["doc_id"], "left")
        .orderBy(F.col("doc_date"), F.col("id"))
        .select(
            "id",
            F.col("doc_no").alias("belegnummer"),
            F.col("doc_date").alias("beleg_datum"),
            "status",
            F.col("net_amount").alias("nettobetrag"),
            F.col("gross_amount").alias("bruttobetrag"),
            "lieferant",
            F.coalesce(F.transform("_lines", lambda x: x["item"]), F.array().cast(item_type)).alias("positionen"),
        )
    )


# ---- manifests -------------------------------------------------------------------------

def manifest(rows: DataFrame, export_name: str, file_prefix: str, version: str | None, exported_at: dt.datetime) -> DataFrame:
    """The one-row envelope of a JSON export: time, version, row count and dated file name."""
    return rows.agg(F.count(F.lit(1)).alias("anzahl")).select(
        F.lit(export_name).alias("export_name"),
        fixed_time(exported_at, "timestamp").alias("exportiert_am"),
        F.lit(version).cast("string").alias("version"),
        "anzahl",
        F.lit(f"{file_prefix}_{exported_at:%Y-%m-%d}.json").alias("file_name"),
    )


def export_manifest(t: Tables, exported_at: dt.datetime = DEFAULT_EXPORTED_AT) -> DataFrame:
    """Both JSON exports' envelopes: 'personen' (version 1.0) and 'offene_bestellungen'."""
    parties = manifest(export_parties(t), "personen", "personen", "1.0", exported_at)
    orders = manifest(export_open_orders(t), "offene_bestellungen", "bestellungen", None, exported_at)
    return parties.unionByName(orders)


# Reference SQL (DuckDB dialect) at default parameters, over the tables as views of their own names.

EXPORT_PARTIES_JSON_SQL = """
SELECT p.id, p.party_type AS typ, p.customer_no AS kundennummer, p.supplier_no AS lieferantennummer,
       p.company AS firma, p.first_name AS vorname, p.last_name AS nachname, p.email, p.phone AS telefon,
       z.name AS zahlungsbedingung
FROM parties p LEFT JOIN payment_terms z ON z.id = p.payment_term_id
WHERE p.active
"""

EXPORT_ARTICLES_CSV_SQL = """
SELECT a.article_no AS artikelnummer, a.name AS bezeichnung, g.name AS gruppe, a.unit AS einheit,
       a.sale_price AS vk_preis, a.cost_price AS ek_preis, a.vat_rate AS mwst_satz, a.stock AS lagerbestand,
       a.min_stock AS mindestbestand, a.stock <= a.min_stock AS nachbestellung
FROM articles a LEFT JOIN article_groups g ON g.id = a.group_id
WHERE a.active
"""

EXPORT_MANIFEST_SQL = """
SELECT 'personen' AS export_name, TIMESTAMP '2026-07-01 00:00:00' AS exportiert_am, '1.0' AS version,
       (SELECT count(*) FROM parties WHERE active) AS anzahl, 'personen_2026-07-01.json' AS file_name
UNION ALL
SELECT 'offene_bestellungen', TIMESTAMP '2026-07-01 00:00:00', NULL,
       (SELECT count(*) FROM purchase_docs d WHERE d.doc_type = 'BES' AND d.status = 'offen'
          AND d.supplier_id IN (SELECT id FROM parties)),
       'bestellungen_2026-07-01.json'
"""
