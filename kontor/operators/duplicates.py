"""Merging parties that were entered more than once."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.functions.ordering import freeze
from kontor.operators.quality import normalise_email
from kontor.sources.tables import Tables

REFERENCES = {"addresses": "party_id", "sales_docs": "customer_id", "purchase_docs": "supplier_id"}


class Merged(NamedTuple):
    """The new tables by name, and one row for each party that was removed."""

    tables: dict[str, DataFrame]
    removed: DataFrame


def merge_duplicate_parties(t: Tables) -> Merged:
    """Merge parties with the same email into the one with the lowest id.

    Emails are compared in lower case without white space around them; null and empty ones match nothing. The party
    that stays is active if any of the group was, has both roles if the group had, and takes the
    first value of the group wherever it has none. Addresses and documents of the removed parties name it instead.
    """
    keyed = t.parties.withColumn("_key", normalise_email(F.col("email"))).filter(F.col("_key") != "")
    holds = {kind: F.max(F.coalesce(F.col("party_type") == kind, F.lit(False))) for kind in ("kunde", "lieferant", "beide")}
    first = lambda c: F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("id")))
    plain = [c for c in t.parties.columns if c not in ("id", "party_type", "active")]
    groups = freeze(
        keyed.groupBy("_key")
        .agg(
            F.min("id").alias("survivor_id"),
            F.count(F.lit(1)).alias("_size"),
            F.when(holds["beide"] | (holds["kunde"] & holds["lieferant"]), "beide").otherwise(F.min_by("party_type", "id")).alias("_party_type"),
            F.max("active").alias("_active"),
            *[first(c).alias(f"_{c}") for c in plain],
        )
        .filter("_size > 1")
    )
    removed = freeze(
        keyed.select("_key", F.col("id").alias("party_id"))
        .join(groups.select("_key", "survivor_id", F.col("_party_type").alias("survivor_type")), "_key")
        .filter("party_id <> survivor_id")
        .drop("_key")
    )
    merged = t.parties.join(removed, t.parties["id"] == removed["party_id"], "left_anti").join(
        groups.withColumn("_merged", F.lit(True)), F.col("id") == F.col("survivor_id"), "left"
    )
    tables = {"parties": merged.select(
        *[c if c == "id" else F.when(F.col("_merged"), F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in t.parties.columns]
    )}
    report = removed
    for name, key in REFERENCES.items():
        rows = getattr(t, name)
        moved = removed.select(F.col("party_id").alias("_old"), F.col("survivor_id").alias("_new"))
        tables[name] = rows.join(moved, rows[key] == moved["_old"], "left").select(
            *[F.coalesce("_new", key).alias(c) if c == key else F.col(c) for c in rows.columns]
        )
        counts = rows.groupBy(F.col(key).alias("party_id")).agg(F.count(F.lit(1)).alias(f"{name}_moved"))
        report = report.join(counts, "party_id", "left")
    moved = [f"{name}_moved" for name in REFERENCES]
    return Merged(tables, report.fillna(0, moved).select("party_id", "survivor_id", "survivor_type", *moved))


# Reference SQL (DuckDB dialect), over the tables as views of their own names.

MERGE_DUPLICATE_PARTIES_SQL = r"""
WITH keyed AS (
  SELECT id, party_type, regexp_replace(lower(email), '^\s+|\s+$', '', 'g') AS k FROM parties
), groups AS (
  SELECT k, min(id) AS survivor_id,
         CASE WHEN bool_or(party_type = 'beide') OR (bool_or(party_type = 'kunde') AND bool_or(party_type = 'lieferant'))
              THEN 'beide' ELSE arg_min(party_type, id) END AS survivor_type
  FROM keyed WHERE k <> '' GROUP BY k
)
SELECT p.id AS party_id, survivor_id, survivor_type,
       (SELECT count(*) FROM addresses a WHERE a.party_id = p.id) AS addresses_moved,
       (SELECT count(*) FROM sales_docs d WHERE d.customer_id = p.id) AS sales_docs_moved,
       (SELECT count(*) FROM purchase_docs d WHERE d.supplier_id = p.id) AS purchase_docs_moved
FROM keyed p JOIN groups USING (k) WHERE p.id <> survivor_id
"""
