"""Exact decimal arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(num: str, den: str, factor: int, digits: int) -> Column:
    """round(num / den * factor, digits), half away from zero, computed exactly, as a double.

    ``num`` and ``den`` are SQL expressions over decimal columns. Decimal
    division in Spark keeps a bounded number of digits, which can move a value
    onto a rounding tie; here the quotient is split into an integral part
    (``div``) and an exact remainder, so the rounding decision is exact.
    NULL when ``den`` is NULL or 0.
    """
    scale = factor * 10**digits
    a = f"(abs({num}) * {scale})"
    b = f"abs({den})"
    whole = f"({a} div {b})"
    rest = f"({a} - {whole} * {b})"
    units = f"({whole} + CASE WHEN {rest} * 2 >= {b} THEN 1 ELSE 0 END)"
    signed = f"(CASE WHEN ({num} < 0) <> ({den} < 0) THEN -{units} ELSE {units} END)"
    return F.expr(
        f"CASE WHEN {den} IS NULL OR {den} = 0 OR {num} IS NULL THEN NULL "
        f"ELSE CAST({signed} AS DOUBLE) / {10**digits} END"
    )

