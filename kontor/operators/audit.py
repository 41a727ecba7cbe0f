"""The change log: one audit entry per party changed by the day's inserts and patches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor import schema as S
from kontor.operators import changes
from kontor.sources.tables import Tables

DEFAULT_LOGGED_AT = dt.datetime(2026, 7, 2, tzinfo=dt.timezone.utc)
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


def diff_log(before: DataFrame, after: DataFrame, schema_name: str, table_name: str,
             logged_at: dt.datetime, user_name: str) -> DataFrame:
    """I, U or D entries for ids whose rows differ (NULLs compare equal), with JSON row images.

    A full outer join on the key pairs the images; nothing is collected.
    """
    cols = before.columns
    old = before.select(F.col("id").alias("_id"), F.struct(*cols).alias("_old"))
    new = after.select(F.col("id").alias("_nid"), F.struct(*cols).alias("_new"))
    paired = old.join(new, old["_id"] == new["_nid"], "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}"))
    action = F.when(F.col("_old").isNull(), "I").when(F.col("_new").isNull(), "D").otherwise("U")
    changed = paired.filter(F.col("_old").isNull() | F.col("_new").isNull() | ~same)
    return changed.select(
        F.lit(logged_at).cast("timestamp").alias("logged_at"),
        F.lit(user_name).alias("user_name"),
        F.lit(schema_name).alias("schema_name"),
        F.lit(table_name).alias("table_name"),
        F.coalesce("_id", "_nid").alias("record_id"),
        action.alias("action"),
        F.when(F.col("_old").isNotNull(), F.to_json("_old", JSON_OPTIONS)).alias("old_values"),
        F.when(F.col("_new").isNotNull(), F.to_json("_new", JSON_OPTIONS)).alias("new_values"),
    )


def change_log(t: Tables, logged_at: dt.datetime = DEFAULT_LOGGED_AT, user_name: str = "erp_batch") -> DataFrame:
    """Audit entries for the parties changed by applying the inserts and then the patches."""
    inserted = changes.insert_parties(t).tables["parties"]
    patched = changes.patch_parties(t.with_tables(parties=inserted)).tables["parties"]
    return diff_log(t.parties, patched.select(*S.PARTIES.fieldNames()), "stammdaten", "parties", logged_at, user_name)
