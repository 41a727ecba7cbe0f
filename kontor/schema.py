"""Explicit schemas and code values of the ERP tables.

Every table is read with one of these StructTypes; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(12, 2)
UNIT_PRICE = DecimalType(12, 4)
QUANTITY = DecimalType(12, 3)
PERCENT = DecimalType(5, 2)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


COUNTRIES = _struct(("id", LongType()), ("iso_code", StringType()), ("name", StringType()))

PAYMENT_TERMS = _struct(
    ("id", LongType()),
    ("name", StringType()),
    ("net_days", IntegerType()),
    ("discount_days", IntegerType()),
    ("discount_pct", PERCENT),
    ("description", StringType()),
)

ARTICLE_GROUPS = _struct(("id", LongType()), ("name", StringType()), ("description", StringType()))

DOC_TYPES = _struct(
    ("id", LongType()),
    ("name", StringType()),
    ("code", StringType()),
    ("side", StringType()),
    ("number_prefix", StringType()),
    ("next_code", StringType()),
)

PARTIES = _struct(
    ("id", LongType()),
    ("party_type", StringType()),
    ("customer_no", StringType()),
    ("supplier_no", StringType()),
    ("company", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("vat_id", StringType()),
    ("payment_term_id", LongType()),
    ("credit_limit", MONEY),
    ("active", BooleanType()),
    ("notes", StringType()),
    ("created_at", TimestampNTZType()),
)

ADDRESSES = _struct(
    ("id", LongType()),
    ("party_id", LongType()),
    ("address_type", StringType()),
    ("street", StringType()),
    ("house_no", StringType()),
    ("postcode", StringType()),
    ("city", StringType()),
    ("country_id", LongType()),
    ("is_default", BooleanType()),
)

ARTICLES = _struct(
    ("id", LongType()),
    ("article_no", StringType()),
    ("name", StringType()),
    ("description", StringType()),
    ("group_id", LongType()),
    ("unit", StringType()),
    ("sale_price", UNIT_PRICE),
    ("cost_price", UNIT_PRICE),
    ("vat_rate", PERCENT),
    ("stock", IntegerType()),
    ("min_stock", IntegerType()),
    ("active", BooleanType()),
)


def _header(party_col: str, purchasing: bool) -> StructType:
    cols = [
        ("id", LongType()),
        ("doc_no", StringType()),
        ("doc_type", StringType()),
        (party_col, LongType()),
        ("delivery_address_id", LongType()),
        ("doc_date", DateType()),
        ("delivery_date", DateType()),
        ("payment_term_id", LongType()),
        ("status", StringType()),
        ("net_amount", MONEY),
        ("vat_amount", MONEY),
        ("gross_amount", MONEY),
        ("paid_on", DateType()),
    ]
    if purchasing:
        cols.append(("supplier_doc_no", StringType()))
    cols += [
        ("notes", StringType()),
        ("created_at", TimestampNTZType()),
        ("created_by", StringType()),
        ("predecessor_id", LongType()),
    ]
    return _struct(*cols)


SALES_DOCS = _header("customer_id", purchasing=False)
PURCHASE_DOCS = _header("supplier_id", purchasing=True)

LINES = _struct(
    ("id", LongType()),
    ("doc_id", LongType()),
    ("line_no", IntegerType()),
    ("article_id", LongType()),
    ("description", StringType()),
    ("quantity", QUANTITY),
    ("unit", StringType()),
    ("unit_price", UNIT_PRICE),
    ("discount_pct", PERCENT),
    ("vat_rate", PERCENT),
    ("net_amount", MONEY),
)

CHANGE_REQUESTS = _struct(
    ("seq", LongType()),
    ("received_at", TimestampType()),
    ("user_name", StringType()),
    ("entity", StringType()),
    ("action", StringType()),
    ("target_id", LongType()),
    ("body", StringType()),
)

CHANGE_LOG = _struct(
    ("logged_at", TimestampType()),
    ("user_name", StringType()),
    ("schema_name", StringType()),
    ("table_name", StringType()),
    ("record_id", LongType()),
    ("action", StringType()),
    ("old_values", StringType()),
    ("new_values", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "countries": COUNTRIES,
    "payment_terms": PAYMENT_TERMS,
    "article_groups": ARTICLE_GROUPS,
    "doc_types": DOC_TYPES,
    "parties": PARTIES,
    "addresses": ADDRESSES,
    "articles": ARTICLES,
    "purchase_docs": PURCHASE_DOCS,
    "purchase_lines": LINES,
    "sales_docs": SALES_DOCS,
    "sales_lines": LINES,
    "change_requests": CHANGE_REQUESTS,
}

# The eleven tables of the ERP schema proper (the change-request feed is not one of them).
ERP_TABLES = [
    "countries",
    "payment_terms",
    "article_groups",
    "doc_types",
    "parties",
    "addresses",
    "articles",
    "purchase_docs",
    "purchase_lines",
    "sales_docs",
    "sales_lines",
]

# Code values are German data and are compared exactly (case and spaces count).
PARTY_TYPES = ["kunde", "lieferant", "beide"]
CUSTOMER_TYPES = ["kunde", "beide"]
SUPPLIER_TYPES = ["lieferant", "beide"]
ADDRESS_TYPES = ["rechnung", "lieferung", "beide"]
SIDES = ["einkauf", "verkauf"]
PURCHASE_STATUSES = ["entwurf", "offen", "teilgeliefert", "abgeschlossen", "storniert"]
SALES_STATUSES = ["entwurf", "offen", "angenommen", "abgelehnt", "teilgeliefert", "abgeschlossen", "storniert"]
DRAFT = "entwurf"
OPEN = "offen"
PARTLY_DELIVERED = "teilgeliefert"
CANCELLED = "storniert"
SALES_ORDER = "AUF"
INVOICE = "REC"
CREDIT_NOTE = "GUT"
PURCHASE_ORDER = "BES"
GOODS_RECEIPT = "WEI"
SUPPLIER_INVOICE = "ERE"
DELIVERY_NOTE = "LIE"
CLOSED = "abgeschlossen"

# Shapes of the JSON exports, used to read written files back with exact types.
EXPORT_PARTIES = _struct(
    ("id", LongType()),
    ("typ", StringType()),
    ("kundennummer", StringType()),
    ("lieferantennummer", StringType()),
    ("firma", StringType()),
    ("vorname", StringType()),
    ("nachname", StringType()),
    ("email", StringType()),
    ("telefon", StringType()),
    ("zahlungsbedingung", StringType()),
)

EXPORT_OPEN_ORDERS = StructType(
    [
        StructField("id", LongType()),
        StructField("belegnummer", StringType()),
        StructField("beleg_datum", DateType()),
        StructField("status", StringType()),
        StructField("nettobetrag", MONEY),
        StructField("bruttobetrag", MONEY),
        StructField("lieferant", StringType()),
        StructField(
            "positionen",
            ArrayType(
                _struct(
                    ("position", IntegerType()),
                    ("bezeichnung", StringType()),
                    ("menge", QUANTITY),
                    ("einheit", StringType()),
                    ("einzelpreis", UNIT_PRICE),
                    ("nettobetrag", MONEY),
                )
            ),
        ),
    ]
)
