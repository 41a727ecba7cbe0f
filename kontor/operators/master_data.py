"""Master data: parties and articles, their lists, lookups, views and pick-list labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.functions.names import (
    company_or_last_name,
    is_customer,
    is_supplier,
    name_order,
    reorder_loose,
    reorder_strict,
)
from kontor.operators.common import lookup, requested_ids
from kontor.sources.tables import Tables

PARTY_COLUMNS = [
    "id", "party_type", "customer_no", "supplier_no", "company", "first_name", "last_name",
    "email", "phone", "active", "credit_limit",
]
ARTICLE_COLUMNS = [
    "id", "article_no", "name", "group_name", "unit", "sale_price", "cost_price", "vat_rate",
    "stock", "min_stock", "active",
]


def list_parties(t: Tables, party_type: str | None = None, active_only: bool = True) -> DataFrame:
    """Parties, optionally of one exact type and only active ones, in German name order.

    The type filter is exact, so 'kunde' excludes parties of type 'beide'.
    """
    df = t.parties
    if active_only:
        df = df.filter(F.col("active"))
    if party_type is not None:
        df = df.filter(F.col("party_type") == party_type)
    return df.orderBy(*name_order("id")).select(*PARTY_COLUMNS)


def party_archive(t: Tables, inactive_only: bool = False) -> DataFrame:
    """All parties, active or not; with ``inactive_only`` only the soft-deleted ones."""
    df = t.parties
    if inactive_only:
        df = df.filter(~F.col("active"))
    return df.orderBy(*name_order("id")).select(*PARTY_COLUMNS)


def get_parties(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Parties by id, active or not, with ``found``; ids default to those the change requests name."""
    ids = requested_ids(t, "party") if ids is None else ids
    return lookup(ids, t.parties, PARTY_COLUMNS + ["payment_term_id"])


_WS = r"^\s+|\s+$"


def like_pattern(q: str) -> str:
    """Search term to a LIKE pattern: ``%`` and ``_`` stay wildcards, ``\\x`` for an ordinary x is x."""
    out = []
    i = 0
    while i < len(q):
        ch = q[i]
        if ch == "\\":
            nxt = q[i + 1] if i + 1 < len(q) else None
            if nxt in ("%", "_", "\\"):
                out.append("\\" + nxt)
                i += 2
                continue
            if nxt is None:
                out.append("\\\\")
                i += 1
                continue
            i += 1
            continue
        out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def search_parties(t: Tables, q: str = "berg", limit: int = 50) -> DataFrame:
    """Active parties whose company, names or email contain ``q``, ignoring case; the first ``limit``.

    ``q`` is stripped and must keep at least two characters. Results are ordered
    by company, else last name (German collation, NULLs last), then id.
    """
    import re

    term = re.sub(r"^\s+|\s+$", "", q or "")
    if len(term) < 2:
        raise ValueError("search term needs at least 2 characters")
    pattern = F.lower(F.lit(like_pattern(term)))
    hit = None
    for c in ("company", "first_name", "last_name", "email"):
        cond = F.coalesce(F.like(F.lower(F.col(c)), pattern), F.lit(False))
        hit = cond if hit is None else hit | cond
    return (
        t.parties.filter(F.col("active") & hit)
        .orderBy(*name_order("id", key=company_or_last_name()))
        .limit(limit)
        .select("id", "party_type", "company", "first_name", "last_name", "email", "active")
    )


def party_labels(t: Tables, party_type: str = "lieferant") -> DataFrame:
    """Pick-list labels 'name #id' for active parties of one exact type.

    The name is the company unless it is NULL or empty, else first and last
    name joined by a space with a missing part shown as 'None', stripped.
    """
    person = F.regexp_replace(
        F.concat(F.coalesce("first_name", F.lit("None")), F.lit(" "), F.coalesce("last_name", F.lit("None"))),
        _WS,
        "",
    )
    name = F.when(F.col("company").isNotNull() & (F.col("company") != ""), F.col("company")).otherwise(person)
    return t.parties.filter(F.col("active") & (F.col("party_type") == party_type)).select(
        "id", F.concat(name, F.lit(" #"), F.col("id").cast("string")).alias("label")
    )


def _with_term_name(t: Tables, parties: DataFrame) -> DataFrame:
    terms = t.payment_terms.select(F.col("id").alias("_term_id"), F.col("name").alias("payment_term"))
    return parties.join(terms, parties["payment_term_id"] == terms["_term_id"], "left")


def customers_view(t: Tables) -> DataFrame:
    """Customers (types kunde and beide), active or not, with the payment-term name."""
    df = _with_term_name(t, t.parties.filter(is_customer()))
    return df.select(
        "id", "customer_no", "company", "first_name", "last_name", "email", "phone", "vat_id",
        "active", "credit_limit", "payment_term",
    )


def suppliers_view(t: Tables) -> DataFrame:
    """Suppliers (types lieferant and beide), active or not, with the payment-term name."""
    df = _with_term_name(t, t.parties.filter(is_supplier()))
    return df.select(
        "id", "supplier_no", "company", "first_name", "last_name", "email", "phone", "vat_id",
        "active", "payment_term",
    )


def articles_with_group(t: Tables, articles: DataFrame | None = None) -> DataFrame:
    """Articles left-joined to their group name (NULL for no or an unknown group)."""
    articles = t.articles if articles is None else articles
    groups = t.article_groups.select(F.col("id").alias("_gid"), F.col("name").alias("group_name"))
    return articles.join(groups, articles["group_id"] == groups["_gid"], "left").drop("_gid")


def article_stock(t: Tables) -> DataFrame:
    """Stock view of all articles: group, headroom = stock - min_stock and the loose reorder flag."""
    return articles_with_group(t).select(
        "id", "article_no", "name", "group_name", "unit", "sale_price", "cost_price", "stock", "min_stock",
        "active", (F.col("stock") - F.col("min_stock")).cast("int").alias("headroom"),
        reorder_loose().alias("reorder"),
    )


def list_articles(t: Tables, active_only: bool = True) -> DataFrame:
    """Articles with group and the strict reorder flag, by article number (binary order), then id."""
    df = t.articles.filter(F.col("active")) if active_only else t.articles
    return (
        articles_with_group(t, df)
        .select(*ARTICLE_COLUMNS, reorder_strict().alias("reorder"))
        .orderBy("article_no", "id")
    )


def get_articles(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Articles by id, active or not, with group name and ``found``; ids default to those requested."""
    ids = requested_ids(t, "article") if ids is None else ids
    return lookup(ids, articles_with_group(t), ARTICLE_COLUMNS)


def reorder_list(t: Tables) -> DataFrame:
    """Active articles under the strict reorder rule with their shortfall, largest first.

    Articles without a known group stay in, with a NULL group name.
    """
    short = t.articles.filter(F.col("active") & reorder_strict())
    return (
        articles_with_group(t, short)
        .select(
            "id", "article_no", "name", "group_name", "unit", "sale_price", "cost_price", "vat_rate",
            "stock", "min_stock", "active", F.lit(True).alias("reorder"),
            (F.col("min_stock") - F.col("stock")).cast("int").alias("shortfall"),
        )
        .orderBy(F.col("shortfall").desc(), F.col("id"))
    )




# Reference SQL (DuckDB dialect) at default parameters, over the tables as views of their own names.

_PARTY_SELECT = """id, party_type, customer_no, supplier_no, company, first_name, last_name, email, phone,
       active, credit_limit"""

LIST_PARTIES_SQL = f"SELECT {_PARTY_SELECT} FROM parties WHERE active"

PARTY_ARCHIVE_SQL = f"SELECT {_PARTY_SELECT} FROM parties"

GET_PARTIES_SQL = f"""
WITH ids AS (SELECT DISTINCT target_id AS id FROM change_requests WHERE entity = 'party' AND target_id IS NOT NULL)
SELECT ids.id, p.party_type, p.customer_no, p.supplier_no, p.company, p.first_name, p.last_name, p.email,
       p.phone, p.active, p.credit_limit, p.payment_term_id, p.id IS NOT NULL AS found
FROM ids LEFT JOIN parties p ON p.id = ids.id
"""

SEARCH_PARTIES_SQL = """
SELECT id, party_type, company, first_name, last_name, email, active
FROM parties
WHERE active AND (lower(company) LIKE '%berg%' OR lower(first_name) LIKE '%berg%'
                  OR lower(last_name) LIKE '%berg%' OR lower(email) LIKE '%berg%')
ORDER BY coalesce(company, last_name) COLLATE de NULLS LAST, id
LIMIT 50
"""

PARTY_LABELS_SQL = """
SELECT id,
       CASE WHEN company IS NOT NULL AND company <> '' THEN company
            ELSE regexp_replace(coalesce(first_name, 'None') || ' ' || coalesce(last_name, 'None'), '^\\s+|\\s+$', '', 'g')
       END || ' #' || CAST(id AS VARCHAR) AS label
FROM parties WHERE active AND party_type = 'lieferant'
"""

CUSTOMERS_VIEW_SQL = """
SELECT p.id, p.customer_no, p.company, p.first_name, p.last_name, p.email, p.phone, p.vat_id, p.active,
       p.credit_limit, z.name AS payment_term
FROM parties p LEFT JOIN payment_terms z ON z.id = p.payment_term_id
WHERE p.party_type IN ('kunde', 'beide')
"""

SUPPLIERS_VIEW_SQL = """
SELECT p.id, p.supplier_no, p.company, p.first_name, p.last_name, p.email, p.phone, p.vat_id, p.active,
       z.name AS payment_term
FROM parties p LEFT JOIN payment_terms z ON z.id = p.payment_term_id
WHERE p.party_type IN ('lieferant', 'beide')
"""

ARTICLE_STOCK_SQL = """
SELECT a.id, a.article_no, a.name, g.name AS group_name, a.unit, a.sale_price, a.cost_price, a.stock,
       a.min_stock, a.active, a.stock - a.min_stock AS headroom, a.stock <= a.min_stock AS reorder
FROM articles a LEFT JOIN article_groups g ON g.id = a.group_id
"""

LIST_ARTICLES_SQL = """
SELECT a.id, a.article_no, a.name, g.name AS group_name, a.unit, a.sale_price, a.cost_price, a.vat_rate,
       a.stock, a.min_stock, a.active, a.stock <= a.min_stock AND a.min_stock > 0 AS reorder
FROM articles a LEFT JOIN article_groups g ON g.id = a.group_id
WHERE a.active
"""

GET_ARTICLES_SQL = """
WITH ids AS (SELECT DISTINCT target_id AS id FROM change_requests WHERE entity = 'article' AND target_id IS NOT NULL)
SELECT ids.id, a.article_no, a.name, g.name AS group_name, a.unit, a.sale_price, a.cost_price, a.vat_rate,
       a.stock, a.min_stock, a.active, a.id IS NOT NULL AS found
FROM ids LEFT JOIN articles a ON a.id = ids.id LEFT JOIN article_groups g ON g.id = a.group_id
"""

REORDER_LIST_SQL = """
SELECT a.id, a.article_no, a.name, g.name AS group_name, a.unit, a.sale_price, a.cost_price, a.vat_rate,
       a.stock, a.min_stock, a.active, TRUE AS reorder, a.min_stock - a.stock AS shortfall
FROM articles a LEFT JOIN article_groups g ON g.id = a.group_id
WHERE a.active AND a.min_stock > 0 AND a.stock <= a.min_stock
"""
