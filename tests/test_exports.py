"""Exports: DuckDB comparisons, bytes of the CSV, parsed XML trees and JSON round trips.

Names, emails and documents built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tempfile
import xml.etree.ElementTree as ET
from decimal import Decimal

import pytest

from kontor import schema as S
from kontor.operators import exports as X
from kontor.sources.tables import Tables

ALL = list(S.SCHEMAS)
NS = "{" + X.DEFAULT_NAMESPACE + "}"


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_parties_and_articles_match_sql(tables_mid, root_mid, oracle):
    oracle(X.export_parties(tables_mid), root_mid, X.EXPORT_PARTIES_JSON_SQL, ALL)
    oracle(X.export_articles(tables_mid), root_mid, X.EXPORT_ARTICLES_CSV_SQL, ALL)
    oracle(X.export_manifest(tables_mid), root_mid, X.EXPORT_MANIFEST_SQL, ALL)


def _article(i, no, name, group, stock=1, minimum=0, active=True):
    return (i, no, name, None, group, "Stk", Decimal("1.5000"), Decimal("0.9750"), Decimal("19.00"), stock, minimum, active)


def test_csv_bytes(spark):
    # Made-up articles: a quote, a semicolon and an umlaut in one name; a missing group.
    arts = spark.createDataFrame(
        [_article(1, "A-2", 'Rohr "XL"; Ø Müller', None), _article(2, "A-1", "Plain", 1, 0, 0), _article(3, "A-3", "Off", 1, active=False)],
        S.ARTICLES,
    )
    groups = spark.createDataFrame([(1, "Werkzeug", None)], S.ARTICLE_GROUPS)
    path = os.path.join(_fresh(), "artikel")
    X.write_articles_csv(X.export_articles(Tables(spark, articles=arts, article_groups=groups)), path)
    files = glob.glob(f"{path}/*.csv")
    assert len(files) == 1
    data = open(files[0], "rb").read()
    assert data.startswith("﻿artikelnummer;bezeichnung;gruppe;".encode("utf-8"))
    lines = data.decode("utf-8").split("\r\n")
    assert lines[1] == "A-1;Plain;Werkzeug;Stk;1.5000;0.9750;19.00;0;0;True"
    assert lines[2] == 'A-2;"Rohr ""XL""; Ø Müller";;Stk;1.5000;0.9750;19.00;1;0;False'
    assert lines[3] == ""


def test_csv_refuses_empty_export(spark):
    arts = spark.createDataFrame([_article(1, "A-1", "Off", 1, active=False)], S.ARTICLES)
    path = os.path.join(_fresh(), "artikel")
    with pytest.raises(ValueError):
        X.write_articles_csv(X.export_articles(Tables(spark, articles=arts, article_groups=spark.createDataFrame([], S.ARTICLE_GROUPS))), path)
    assert not os.path.exists(path)


def _doc(i, typ, party, status="offen"):
    return (i, f"{typ}-2026-{i:04d}", typ, party, None, dt.date(2026, 2, i), None, None, status, Decimal("10.00"),
            Decimal("1.90"), Decimal("11.90"), None, None, dt.datetime(2026, 1, 1), "t", None)


def _line(i, doc, no, qty, desc="Teil"):
    return (i, doc, no, None, desc, Decimal(qty), "Stk", Decimal("2.5000"), Decimal(0), Decimal(19), Decimal("3.75"))


def _party(i, company):
    return (i, "kunde", None, None, company, None, None, f"p{i}@x", None, None, None, Decimal(1), True, None, dt.datetime(2026, 1, 1))


def test_invoice_xml_tree(spark):
    docs = spark.createDataFrame([_doc(1, "REC", 1), _doc(2, "REC", 1), _doc(3, "AUF", 1), _doc(4, "REC", 99)], S.SALES_DOCS)
    lines = [_line(100 + n, 1, n, "1.500" if n == 1 else "2.000") for n in range(10, 0, -1)]
    lines.append(_line(101, 1, 1, "1.500"))  # an identical repeated row
    t = Tables(
        spark,
        sales_docs=docs,
        sales_lines=spark.createDataFrame(lines, S.LINES),
        parties=spark.createDataFrame([_party(1, "Müller & Söhne <GmbH>")], S.PARTIES),
    )
    rows = {r.id: r for r in X.export_invoices(t).collect()}
    assert set(rows) == {1, 2}
    root = ET.fromstring(rows[1].xml.encode("utf-8"))
    assert root.tag == NS + "Rechnung" and root.attrib["version"] == "1.0"
    assert root.find(NS + "Kunde/" + NS + "name").text == "Müller & Söhne <GmbH>"
    positions = root.findall(NS + "Positionen/" + NS + "Position")
    assert [p.attrib["nr"] for p in positions] == [str(n) for n in range(1, 11)]
    assert positions[0].find(NS + "menge").text == "1.5" and positions[1].find(NS + "menge").text == "2.0"
    assert positions[0].find(NS + "einzelpreis").text == "2.5000"
    assert root.find(NS + "Betraege").attrib["waehrung"] == "EUR"
    assert root.find(NS + "Betraege/" + NS + "brutto").text == "11.90"
    empty = ET.fromstring(rows[2].xml.encode("utf-8"))
    assert list(empty.find(NS + "Positionen")) == []
    assert rows[1].file_name == "REC-2026-0001.xml"
    path = os.path.join(_fresh(), "xml")
    report = X.write_invoices_xml(X.export_invoices(t), path).collect()
    assert sorted(r.path_name for r in report) == ["REC-2026-0001.xml", "REC-2026-0002.xml"]
    tree = ET.parse(os.path.join(path, "REC-2026-0001.xml")).getroot()
    assert len(tree.findall(NS + "Positionen/" + NS + "Position")) == 10


def test_open_orders_json_round_trip(spark):
    from kontor.schema import PURCHASE_DOCS

    def pdoc(i, status):
        return (i, f"BES-{i}", "BES", 1, None, dt.date(2026, 1, 10 - i), None, None, status, Decimal("5.00"),
                Decimal("0.95"), Decimal("5.95"), None, None, None, dt.datetime(2026, 1, 1), "t", None)

    docs = spark.createDataFrame([pdoc(1, "offen"), pdoc(2, "offen"), pdoc(3, "Offen")], PURCHASE_DOCS)
    lines = spark.createDataFrame([_line(10, 1, 2, "1.000"), _line(11, 1, 1, "3.000"), _line(11, 1, 1, "3.000")], S.LINES)
    t = Tables(spark, purchase_docs=docs, purchase_lines=lines, parties=spark.createDataFrame([_party(1, None)], S.PARTIES))
    path = os.path.join(_fresh(), "orders")
    X.write_json_lines(X.export_open_orders(t), path)
    records = [json.loads(line) for f in sorted(glob.glob(f"{path}/part-*")) for line in open(f, encoding="utf-8")]
    assert [r["id"] for r in records] == [2, 1]  # oldest first
    assert records[0]["positionen"] == [] and records[0]["lieferant"] is None
    assert [p["position"] for p in records[1]["positionen"]] == [1, 2]
    assert records[1]["beleg_datum"] == "2026-01-09"


def test_invoice_file_names_stay_apart(spark):
    df = spark.createDataFrame(
        [(1, "REC-1.xml", "<a/>"), (2, "REC-1.xml", "<b/>"), (3, "A/B.xml", "<c/>")], "id long, file_name string, xml string"
    )
    path = os.path.join(_fresh(), "xml")
    names = sorted(r.path_name for r in X.write_invoices_xml(df, path).collect())
    assert names == ["A_B.xml", "REC-1.1.xml", "REC-1.2.xml"]
    assert open(os.path.join(path, "REC-1.2.xml")).read() == "<b/>"


def test_invoice_export_for_chosen_ids(spark):
    docs = spark.createDataFrame([_doc(1, "REC", 1), _doc(2, "REC", 1)], S.SALES_DOCS)
    t = Tables(
        spark,
        sales_docs=docs,
        sales_lines=spark.createDataFrame([], S.LINES),
        parties=spark.createDataFrame([_party(1, "A")], S.PARTIES),
    )
    ids = spark.createDataFrame([(2,)], "id long")
    assert [r.id for r in X.export_invoices(t, ids=ids).collect()] == [2]


def test_arrow_uri_forms():
    assert X.arrow_uri("file:/tmp/a/b") == "file:///tmp/a/b"
    assert X.arrow_uri("file:///tmp/a") == "file:///tmp/a"
    assert X.arrow_uri("/tmp/a") == "file:///tmp/a"
    assert X.arrow_uri("s3a://bucket/x") == "s3://bucket/x"
    assert X.arrow_uri("hdfs://nn:8020/x") == "hdfs://nn:8020/x"


def test_each_manifest_lies_beside_its_export(spark, root_mid, oracle):
    import json
    import os
    import tempfile

    from kontor import jobs

    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "exports")
    oracle(jobs.export_manifest(spark, root_mid, folder), root_mid, X.EXPORT_MANIFEST_SQL, ALL)
    for name in ("personen", "offene_bestellungen"):
        envelope, = spark.read.text(f"{folder}/{name}_manifest").collect()
        assert json.loads(envelope.value)["anzahl"] == spark.read.text(f"{folder}/{name}").count()
