"""The nightly ingest of a raw ERP extract into typed lake tables.

Steps, each writing to the run folder so later steps read materialised data:

1. typed read of every ERP table with its explicit schema;
2. rows identical in every column are reduced to one (staged tables); only
   rows whose id repeats are compared in full;
3. the column, domain, uniqueness and foreign-key checks run on the staged
   tables; their findings are written once as a violations table;
4. rows whose id a check reports for their table go to a quarantine with the
   names of the rules they break; all other rows form the new snapshot
   (document headers partitioned by doc_type).

A line whose header is quarantined is not bad for that reason: there is no
cascade. The snapshot being read is never written to.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kontor import schema as S
from kontor.operators import quality
from kontor.plans.concurrent import run_all
from kontor.plans.snapshots import write_table
from kontor.sources.tables import Tables, read_table


CHECKS = {
    "columns": quality.check_columns,
    "domains": quality.check_domains,
    "unique": quality.check_unique,
    "foreign_keys": quality.check_foreign_keys,
}


def without_repeats(df: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """``df`` with rows identical in every column reduced to one.

    Identical rows share their id, so only rows whose id occurs more than once
    can be repeats. Counting ids shuffles one column; rows with a unique id
    pass through untouched, and only the (few) rows with a repeated id are
    compared in full. ``repeated`` are these ids, if they are known already.
    """
    if repeated is None:
        repeated = quality.repeated_keys(df, "id")
    repeated = repeated.select(F.col("id").alias("_rid"))
    key = df["id"].eqNullSafe(repeated["_rid"])
    unique = df.join(repeated, key, "left_anti")
    suspects = df.join(repeated, key, "left_semi")
    return unique.unionByName(suspects.dropDuplicates())


def violations(t: Tables, folder: str) -> DataFrame:
    """(table_name, record_id, rules) over all four checks, one row per reported id.

    The checks run one after the other and write what they find below ``folder``. Each reads many tables at once
    anyway, and a plan of all of them would have well over a hundred stages for Spark's driver to hold.
    """

    def check(name: str) -> DataFrame:
        found = CHECKS[name](t)
        found.write.mode("errorifexists").parquet(f"{folder}/{name}")
        return t.spark.read.schema(found.schema).parquet(f"{folder}/{name}")

    found = reduce(DataFrame.unionByName, [check(name) for name in CHECKS])
    return found.groupBy("table_name", "record_id").agg(F.array_sort(F.collect_set("rule")).alias("rules"))


def ingest_erp_snapshot(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Load the extract under ``source`` into ``folder``; return counts per table.

    Columns: table_name, rows_read, rows_written, rows_quarantined,
    repeats_dropped, with rows_read = rows_written + rows_quarantined + repeats_dropped.
    """
    staged_dir = f"{folder}/staged"

    def stage(name: str) -> int:
        raw = read_table(spark, source, name)
        # Written first, so that Spark knows how few they are and need not move the table to join them.
        repeated = quality.repeated_keys(raw, "id")
        repeated.write.mode("errorifexists").parquet(f"{folder}/repeated_ids/{name}.parquet")
        repeated = spark.read.schema(repeated.schema).parquet(f"{folder}/repeated_ids/{name}.parquet")
        without_repeats(raw, repeated).write.mode("errorifexists").parquet(f"{staged_dir}/{name}.parquet")
        return raw.count()

    raw_counts = dict(zip(S.ERP_TABLES, run_all([(lambda n=name: stage(n)) for name in S.ERP_TABLES])))
    staged = Tables(spark, staged_dir)

    violations(staged, f"{folder}/found").write.mode("errorifexists").parquet(f"{folder}/violations")
    found = spark.read.parquet(f"{folder}/violations")

    def split(name: str) -> tuple:
        df = getattr(staged, name)
        bad_ids = found.filter(F.col("table_name") == name).select(F.col("record_id").alias("_rid"), "rules")
        marked = df.join(bad_ids, df["id"].eqNullSafe(bad_ids["_rid"]), "left").drop("_rid")
        good, bad = Observation(), Observation()
        rows = F.count(F.lit(1)).alias("rows")
        write_table(marked.filter(F.col("rules").isNull()).drop("rules").observe(good, rows), f"{folder}/snapshot", name)
        quarantine = marked.filter(F.col("rules").isNotNull()).observe(bad, rows)
        quarantine.write.mode("errorifexists").parquet(f"{folder}/quarantine/{name}.parquet")
        kept, quarantined = good.get["rows"], bad.get["rows"]
        return (name, raw_counts[name], kept, quarantined, raw_counts[name] - kept - quarantined)

    rows = run_all([(lambda n=name: split(n)) for name in S.ERP_TABLES])
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint, repeats_dropped bigint"
    )


def register(spark: SparkSession, folder: str) -> Tables:
    """Register the ingested snapshot's tables and the five ERP views for SQL."""
    t = Tables(spark, f"{folder}/snapshot")
    t.register_views()
    return t


def _ingest_sql() -> str:
    dedup = ",\n  ".join(f"{name} AS (SELECT DISTINCT * FROM {name})" for name in S.ERP_TABLES)
    checks = " UNION ".join(
        f"({sql})"
        for sql in (
            quality.CHECK_COLUMNS_SQL, quality.CHECK_DOMAINS_SQL, quality.CHECK_UNIQUE_SQL, quality.CHECK_FOREIGN_KEYS_SQL,
        )
    )
    per_table = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS deduped, "
        f"(SELECT count(*) FROM {name} x WHERE EXISTS (SELECT 1 FROM bad b WHERE b.table_name = '{name}' "
        f"AND b.record_id IS NOT DISTINCT FROM x.id)) AS quarantined"
        for name in S.ERP_TABLES
    )
    raw = " UNION ALL ".join(f"SELECT '{name}' AS table_name, count(*) AS rows_read FROM {name}" for name in S.ERP_TABLES)
    return f"""
SELECT r.table_name, r.rows_read, d.deduped - d.quarantined AS rows_written, d.quarantined AS rows_quarantined,
       r.rows_read - d.deduped AS repeats_dropped
FROM ({raw}) r
JOIN (
  WITH {dedup},
  bad AS (SELECT DISTINCT table_name, record_id FROM ({checks}) v)
  {per_table}
) d USING (table_name)
"""


# Reference SQL (DuckDB dialect): the counts per table, with the checks run over de-duplicated rows.
INGEST_ERP_SNAPSHOT_SQL = _ingest_sql()
