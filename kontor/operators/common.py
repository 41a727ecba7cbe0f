"""Pieces shared by the list and lookup operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.functions.names import display_name
from kontor.sources.tables import Tables


def requested_ids(t: Tables, entity: str) -> DataFrame:
    """Distinct non-null target ids of the change requests for ``entity``: the ids callers look up."""
    return (
        t.change_requests.filter((F.col("entity") == entity) & F.col("target_id").isNotNull())
        .select(F.col("target_id").alias("id"))
        .distinct()
    )


def party_names(t: Tables, key: str, name: str, *extra: str) -> DataFrame:
    """Party id renamed to ``key`` with its display name as ``name`` and any extra party columns."""
    return t.parties.select(F.col("id").alias(key), display_name().alias(name), *extra)


def lookup(ids: DataFrame, rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per requested id with ``found`` and the row's columns (NULL when not found).

    The left join keeps unknown ids; ``found`` tests the joined key, which is
    never NULL in a matched row.
    """
    matched = rows.select(F.col("id").alias("_hit"), *[F.col(c) for c in columns if c != "id"])
    joined = ids.join(matched, ids["id"] == matched["_hit"], "left")
    return joined.select("id", *[c for c in columns if c != "id"], F.col("_hit").isNotNull().alias("found"))
