"""Names, labels and sort keys of parties and articles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kontor import schema as S


def display_name(prefix: str = "") -> Column:
    """Company, or else first name, a space and last name (NULL if either is NULL)."""
    company, first, last = (F.col(f"{prefix}{n}") for n in ("company", "first_name", "last_name"))
    return F.coalesce(company, F.concat(first, F.lit(" "), last))


def sort_name() -> Column:
    """Company, or else last name, a space and first name (NULL if either is NULL)."""
    return F.coalesce(F.col("company"), F.concat(F.col("last_name"), F.lit(" "), F.col("first_name")))


def company_or_last_name() -> Column:
    """The shorter sort key of search results and the parties export: company, else last name."""
    return F.coalesce(F.col("company"), F.col("last_name"))


def german(col: Column) -> Column:
    """The column under German collation, for name sorting (umlauts sort with their base letter)."""
    return F.collate(col, "de")


def name_order(*tie_breakers: str, key: Column | None = None) -> list[Column]:
    """Sort order of party lists: sort name (or ``key``) in German collation, NULLs last, then the tie breakers."""
    key = sort_name() if key is None else key
    return [german(key).asc_nulls_last(), *[F.col(c).asc() for c in tie_breakers]]


def is_customer(col: str = "party_type") -> Column:
    return F.col(col).isin(*S.CUSTOMER_TYPES)


def is_supplier(col: str = "party_type") -> Column:
    return F.col(col).isin(*S.SUPPLIER_TYPES)


def reorder_loose() -> Column:
    """Loose reorder rule: stock at or below the minimum, also when both are 0."""
    return F.col("stock") <= F.col("min_stock")


def reorder_strict() -> Column:
    """Strict reorder rule: stock at or below a positive minimum."""
    return (F.col("stock") <= F.col("min_stock")) & (F.col("min_stock") > 0)
