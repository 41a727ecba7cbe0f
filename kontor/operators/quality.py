"""Validation: the entry rules for new parties and the ERP schema's constraints as jobs.

Parquet enforces no constraints, so each database rule becomes a check that
returns the rows breaking it as (table_name, rule, record_id). Each check
reads a table once and evaluates all its rules in that pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor import schema as S
from kontor.functions import json_body as J
from kontor.sources.tables import Tables

_STRIP = r"^\s+|\s+$"


def requests_of(t: Tables, entity: str, action: str) -> DataFrame:
    """Change requests of one entity and action; rows repeating a seq are one request."""
    return (
        t.change_requests.filter((F.col("entity") == entity) & (F.col("action") == action))
        .dropDuplicates(["seq"])
    )


def normalise_email(col: F.Column) -> F.Column:
    """Lower-case, then strip leading and trailing white space (tabs and newlines too)."""
    return F.regexp_replace(F.lower(col), _STRIP, "")


PARTY_INSERT_KEYS = (
    "party_type", "company", "first_name", "last_name", "email", "phone", "credit_limit", "payment_term_id",
)


def party_request_checks(requests: DataFrame) -> DataFrame:
    """Add ``errors`` (broken entry rules, in order), ``valid`` and the normalised ``email``.

    Expects the parsed body in ``_v`` (see :func:`kontor.functions.json_body.with_parsed_body`).
    """
    obj = J.is_object()

    def nonempty(k: str) -> F.Column:
        return J.is_text(k) & (F.length(J.text(k)) > 0)

    email_ok = J.is_text("email") & J.text("email").contains("@")
    checks = [
        ("party_type", J.is_text("party_type") & J.text("party_type").isin(*S.PARTY_TYPES)),
        ("email", email_ok),
        ("name", nonempty("company") | (nonempty("first_name") & nonempty("last_name"))),
        ("credit_limit", ~J.present("credit_limit") | J.is_number("credit_limit")),
    ]
    errors = F.when(~obj, F.array(F.lit("body"))).otherwise(
        F.filter(
            F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks]),
            lambda x: x.isNotNull(),
        )
    )
    return (
        requests.withColumn("errors", errors)
        .withColumn("valid", F.size("errors") == 0)
        .withColumn("email", F.when(obj & email_ok, normalise_email(J.text("email"))))
    )


def validate_party_requests(t: Tables) -> DataFrame:
    """Entry rules for every new-party request: which rules break, and the normalised email."""
    checked = party_request_checks(J.with_parsed_body(requests_of(t, "party", "insert"), PARTY_INSERT_KEYS))
    return checked.select("seq", "valid", "errors", "email")


# Columns that may be NULL; every other column of the eleven tables is required.
NULLABLE = {
    "customer_no", "supplier_no", "company", "first_name", "last_name", "phone", "vat_id",
    "payment_term_id", "credit_limit", "notes", "discount_days", "next_code", "group_id",
    "delivery_address_id", "delivery_date", "paid_on", "supplier_doc_no", "predecessor_id", "article_id",
}
NULLABLE_IN = {("payment_terms", "discount_pct")} | {
    (t, "description") for t in ("payment_terms", "article_groups", "articles")
}

# Maximum text width in characters, by column name, and by (table, column) where it differs.
WIDTH = {
    "iso_code": 2,
    "code": 3, "doc_type": 3, "next_code": 3,
    "house_no": 10, "postcode": 10, "side": 10, "number_prefix": 10,
    "party_type": 12, "address_type": 12,
    "customer_no": 20, "supplier_no": 20, "vat_id": 20, "article_no": 20, "doc_no": 20, "unit": 20, "status": 20,
    "phone": 40, "supplier_doc_no": 40,
    "first_name": 80, "last_name": 80, "city": 80,
    "company": 120, "street": 120,
    "email": 200,
}
WIDTH_IN = {
    ("countries", "name"): 80, ("payment_terms", "name"): 80, ("article_groups", "name"): 80,
    ("doc_types", "name"): 80, ("articles", "name"): 120,
    ("purchase_lines", "description"): 120, ("sales_lines", "description"): 120,
}


def _violations(df: DataFrame, table: str, rules: list[tuple[str, F.Column]]) -> DataFrame:
    """Rows of ``df`` breaking any rule, one output row per (rule, id), from a single pass.

    The rules are named for the few rows only that break one.
    """
    if not rules:
        return None
    df = df.filter(reduce(lambda a, b: a | b, [bad for _, bad in rules]))
    broken = F.filter(F.array(*[F.when(bad, F.lit(name)) for name, bad in rules]), lambda x: x.isNotNull())
    return (
        df.select(F.col("id").alias("record_id"), broken.alias("_rules"))
        .filter(F.size("_rules") > 0)
        .select(F.lit(table).alias("table_name"), F.explode("_rules").alias("rule"), "record_id")
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [p for p in parts if p is not None])


def width_limit(table: str, col: str) -> int | None:
    """Maximum width of a text column, or None when it has none."""
    if (table, col) in WIDTH_IN:
        return WIDTH_IN[(table, col)]
    if col in ("name", "description"):
        return None
    return WIDTH.get(col)


def required(table: str, col: str) -> bool:
    return col not in NULLABLE and (table, col) not in NULLABLE_IN


def column_rules(table: str) -> list[tuple[str, F.Column]]:
    """The not-null and width rules of one table, as (rule name, breaking condition)."""
    rules = []
    for field in S.SCHEMAS[table].fields:
        if required(table, field.name):
            rules.append((f"{field.name}_not_null", F.col(field.name).isNull()))
    for field in S.SCHEMAS[table].fields:
        width = width_limit(table, field.name)
        if width is not None:
            rules.append((f"{field.name}_width", F.coalesce(F.length(field.name) > width, F.lit(False))))
    return rules


def check_columns(t: Tables) -> DataFrame:
    """Values breaking a column's not-null or text-width rule."""
    return _union([_violations(getattr(t, name), name, column_rules(name)) for name in S.ERP_TABLES]).distinct()


def domain_rules(table: str) -> list[tuple[str, F.Column]]:
    """The value rules of one table; a NULL value passes, as in SQL CHECK constraints."""
    def outside(col: str, allowed: list[str]) -> F.Column:
        return F.coalesce(~F.col(col).isin(*allowed), F.lit(False))

    if table == "parties":
        no_name = F.col("company").isNull() & (F.col("first_name").isNull() | F.col("last_name").isNull())
        return [("party_type", outside("party_type", S.PARTY_TYPES)), ("company_or_name", no_name)]
    if table == "addresses":
        return [("address_type", outside("address_type", S.ADDRESS_TYPES))]
    if table == "doc_types":
        return [("side", outside("side", S.SIDES))]
    if table == "purchase_docs":
        return [("status", outside("status", S.PURCHASE_STATUSES))]
    if table == "sales_docs":
        return [("status", outside("status", S.SALES_STATUSES))]
    return []


DOMAIN_TABLES = ["parties", "addresses", "doc_types", "purchase_docs", "sales_docs"]


def check_domains(t: Tables) -> DataFrame:
    """Rows breaking the allowed codes or the company-or-name rule."""
    return _union([_violations(getattr(t, name), name, domain_rules(name)) for name in DOMAIN_TABLES]).distinct()


UNIQUE_KEYS: list[tuple[str, tuple[str, ...]]] = [(name, ("id",)) for name in S.ERP_TABLES] + [
    ("countries", ("iso_code",)),
    ("parties", ("customer_no",)),
    ("parties", ("supplier_no",)),
    ("parties", ("email",)),
    ("articles", ("article_no",)),
    ("doc_types", ("code",)),
    ("purchase_docs", ("doc_no",)),
    ("sales_docs", ("doc_no",)),
    ("purchase_lines", ("doc_id", "line_no")),
    ("sales_lines", ("doc_id", "line_no")),
]


def repeated_keys(df: DataFrame, *key: str) -> DataFrame:
    """The values of ``key`` that two or more rows of ``df`` hold.

    Nearly all values are unique, so a task holds about as many as it gets rows. Numbers that follow each other
    shrink to few bytes in a shuffle, and Spark would join partitions of them by those bytes until one task holds most
    of a table. A named number of partitions keeps them apart.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = df.select(*key).repartition(partitions, *key).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    return counted.filter(F.col("_n") > 1).drop("_n")


def duplicate_key_rows(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Ids of the rows whose (non-NULL) key value is held by two or more rows; an id may be named once or more.

    The few repeated values are matched back with a semi-join.
    """
    keyed = df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key]))
    repeated = repeated_keys(keyed, *key)
    if key == ("id",):  # the repeated values are the answer
        return repeated.select(F.col("id").alias("record_id"))
    return keyed.join(repeated, list(key), "left_semi").select(F.col("id").alias("record_id"))


def check_unique(t: Tables) -> DataFrame:
    """Rows whose primary key or unique business key value occurs more than once."""
    parts = [
        duplicate_key_rows(getattr(t, table), key).select(
            F.lit(table).alias("table_name"), F.lit("+".join(key)).alias("rule"), "record_id"
        )
        for table, key in UNIQUE_KEYS
    ]
    return _union(parts).distinct()


# (table, column, target table, target column) for the schema's nineteen foreign keys.
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("parties", "payment_term_id", "payment_terms", "id"),
    ("addresses", "party_id", "parties", "id"),
    ("addresses", "country_id", "countries", "id"),
    ("articles", "group_id", "article_groups", "id"),
    ("doc_types", "next_code", "doc_types", "code"),
] + [
    fk
    for docs, party, lines in (("purchase_docs", "supplier_id", "purchase_lines"), ("sales_docs", "customer_id", "sales_lines"))
    for fk in (
        (docs, "doc_type", "doc_types", "code"),
        (docs, party, "parties", "id"),
        (docs, "delivery_address_id", "addresses", "id"),
        (docs, "payment_term_id", "payment_terms", "id"),
        (docs, "predecessor_id", docs, "id"),
        (lines, "doc_id", docs, "id"),
        (lines, "article_id", "articles", "id"),
    )
]


def orphans(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Ids of child rows whose non-NULL ``col`` matches no ``parent_col`` value."""
    keys = parent.select(F.col(parent_col).alias("_key")).filter(F.col("_key").isNotNull())
    refs = child.filter(F.col(col).isNotNull()).select("id", F.col(col).alias("_ref"))
    return refs.join(keys, refs["_ref"] == keys["_key"], "left_anti").select(F.col("id").alias("record_id"))


def check_foreign_keys(t: Tables) -> DataFrame:
    """Rows whose reference points nowhere, under the nineteen foreign keys (NULL passes)."""
    parts = [
        orphans(getattr(t, table), col, getattr(t, target), target_col).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("rule"), "record_id"
        )
        for table, col, target, target_col in FOREIGN_KEYS
    ]
    return _union(parts).distinct()


# Reference SQL (DuckDB dialect), built from the same rule tables and evaluated by DuckDB.

def _check_columns_sql() -> str:
    parts = []
    for table in S.ERP_TABLES:
        for field in S.SCHEMAS[table].fields:
            c = field.name
            if required(table, c):
                parts.append(f"SELECT '{table}' AS table_name, '{c}_not_null' AS rule, id AS record_id FROM {table} WHERE {c} IS NULL")
            width = width_limit(table, c)
            if width is not None:
                parts.append(f"SELECT '{table}', '{c}_width', id FROM {table} WHERE length({c}) > {width}")
    return " UNION ".join(parts)


CHECK_COLUMNS_SQL = _check_columns_sql()

CHECK_DOMAINS_SQL = """
SELECT 'parties' AS table_name, 'party_type' AS rule, id AS record_id FROM parties WHERE party_type NOT IN ('kunde', 'lieferant', 'beide')
UNION SELECT 'parties', 'company_or_name', id FROM parties WHERE company IS NULL AND (first_name IS NULL OR last_name IS NULL)
UNION SELECT 'addresses', 'address_type', id FROM addresses WHERE address_type NOT IN ('rechnung', 'lieferung', 'beide')
UNION SELECT 'doc_types', 'side', id FROM doc_types WHERE side NOT IN ('einkauf', 'verkauf')
UNION SELECT 'purchase_docs', 'status', id FROM purchase_docs
  WHERE status NOT IN ('entwurf', 'offen', 'teilgeliefert', 'abgeschlossen', 'storniert')
UNION SELECT 'sales_docs', 'status', id FROM sales_docs
  WHERE status NOT IN ('entwurf', 'offen', 'angenommen', 'abgelehnt', 'teilgeliefert', 'abgeschlossen', 'storniert')
"""


def _check_unique_sql() -> str:
    parts = []
    for table, key in UNIQUE_KEYS:
        cols = ", ".join(key)
        not_null = " AND ".join(f"{c} IS NOT NULL" for c in key)
        parts.append(
            f"SELECT '{table}' AS table_name, '{'+'.join(key)}' AS rule, id AS record_id FROM {table} "
            f"WHERE {not_null} AND ({cols}) IN (SELECT ({cols}) FROM {table} WHERE {not_null} "
            f"GROUP BY {cols} HAVING count(*) > 1)"
        )
    return " UNION ".join(parts)


CHECK_UNIQUE_SQL = _check_unique_sql()

CHECK_FOREIGN_KEYS_SQL = " UNION ".join(
    f"SELECT '{table}' AS table_name, '{col}' AS rule, id AS record_id FROM {table} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {tcol} FROM {target} WHERE {tcol} IS NOT NULL)"
    for table, col, target, tcol in FOREIGN_KEYS
)

VALIDATE_PARTY_REQUESTS_SQL = r"""
WITH r AS (
  SELECT DISTINCT ON (seq) seq, body,
         coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS obj
  FROM change_requests WHERE entity = 'party' AND action = 'insert'
), f AS (
  SELECT seq, obj,
    CASE WHEN obj THEN json_type(body, '$.party_type') END AS t_type,
    CASE WHEN obj THEN json_extract_string(body, '$.party_type') END AS v_type,
    CASE WHEN obj THEN json_type(body, '$.email') END AS t_email,
    CASE WHEN obj THEN json_extract_string(body, '$.email') END AS v_email,
    CASE WHEN obj THEN json_type(body, '$.company') END AS t_company,
    CASE WHEN obj THEN json_extract_string(body, '$.company') END AS v_company,
    CASE WHEN obj THEN json_type(body, '$.first_name') END AS t_first,
    CASE WHEN obj THEN json_extract_string(body, '$.first_name') END AS v_first,
    CASE WHEN obj THEN json_type(body, '$.last_name') END AS t_last,
    CASE WHEN obj THEN json_extract_string(body, '$.last_name') END AS v_last,
    CASE WHEN obj THEN json_type(body, '$.credit_limit') END AS t_credit
  FROM r
), e AS (
  SELECT seq, obj,
    coalesce(t_email = 'VARCHAR' AND contains(v_email, '@'), false) AS email_ok,
    v_email,
    CASE WHEN NOT obj THEN ['body']
    ELSE list_filter([
      CASE WHEN NOT coalesce(t_type = 'VARCHAR' AND v_type IN ('kunde', 'lieferant', 'beide'), false) THEN 'party_type' END,
      CASE WHEN NOT coalesce(t_email = 'VARCHAR' AND contains(v_email, '@'), false) THEN 'email' END,
      CASE WHEN NOT (coalesce(t_company = 'VARCHAR' AND length(v_company) > 0, false)
                     OR coalesce(t_first = 'VARCHAR' AND length(v_first) > 0 AND t_last = 'VARCHAR' AND length(v_last) > 0, false))
           THEN 'name' END,
      CASE WHEN t_credit IS NOT NULL AND t_credit NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'credit_limit' END
    ], lambda x: x IS NOT NULL) END AS errors
  FROM f
)
SELECT seq, len(errors) = 0 AS valid, errors,
       CASE WHEN obj AND email_ok THEN regexp_replace(lower(v_email), '^\s+|\s+$', '', 'g') END AS email
FROM e
"""
