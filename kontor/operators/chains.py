"""Document chains: follow predecessor references back to the start of each chain.

The walk uses pointer jumping. Every unresolved document keeps a pointer to
an ancestor and the number of steps to it; each round replaces the pointer by
the ancestor's own pointer, so the covered distance doubles and a chain of
length L resolves in about log2(L) rounds, each one distributed join.
Documents whose walk never ends (it enters a loop) are what remains when a
round resolves nothing. Each round's state is checkpointed to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.functions.ordering import freeze
from kontor.sources.tables import SIDES, Tables



def chain_roots(docs: DataFrame, group: str | None = None) -> DataFrame:
    """(id, root_id, depth, broken, in_cycle) for documents given as (id, predecessor_id).

    With ``group``, chains are followed within each value of that column
    (e.g. the side), and the column is kept in the result.
    """
    keys = [group] if group else []
    nodes = docs.select(*keys, "id", "predecessor_id")
    known = nodes.select(*[F.col(k).alias(f"_k{k}") for k in keys], F.col("id").alias("_known"))
    start = nodes.join(
        known,
        [nodes["predecessor_id"] == known["_known"]] + [nodes[k] == known[f"_k{k}"] for k in keys],
        "left",
    ).select(*keys, "id", "predecessor_id", "_known")
    resolved_now = F.col("predecessor_id").isNull() | F.col("_known").isNull()
    state = freeze(
        start.select(
            *keys,
            "id",
            resolved_now.alias("done"),
            F.when(resolved_now, F.col("id")).otherwise(F.col("predecessor_id")).alias("ptr"),
            F.when(resolved_now, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
            (F.col("predecessor_id").isNotNull() & F.col("_known").isNull()).alias("broken"),
        )
    )

    # What is resolved is written once; only the others are joined and written again.
    # A join by broadcast keeps the partitions of all that is known, so without a limit their number doubles every round.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    settled, pending = state.filter("done"), state.filter("not done")
    active = pending.count()
    while active:
        ahead = settled.unionByName(pending).select(
            *[F.col(k).alias(f"_a{k}") for k in keys],
            F.col("id").alias("_aid"), F.col("done").alias("_adone"), F.col("ptr").alias("_aptr"),
            F.col("dist").alias("_adist"), F.col("broken").alias("_abroken"),
        )
        cond = [pending["ptr"] == ahead["_aid"]] + [pending[k] == ahead[f"_a{k}"] for k in keys]
        stepped = freeze(
            pending.join(ahead, cond, "inner").select(
                *[pending[k] for k in keys],
                "id",
                F.col("_adone").alias("done"),
                F.col("_aptr").alias("ptr"),
                (F.col("dist") + F.col("_adist")).alias("dist"),
                F.col("_abroken").alias("broken"),
            ).coalesce(partitions)
        )
        settled, pending = settled.unionByName(stepped.filter("done")), stepped.filter("not done")
        still = pending.count()
        if still == active:
            break
        active = still
    state = settled.unionByName(pending)

    cyc = ~F.col("done")
    return state.select(
        *keys,
        "id",
        F.when(cyc, F.lit(None)).otherwise(F.col("ptr")).cast("long").alias("root_id"),
        F.when(cyc, F.lit(None)).otherwise(F.col("dist")).cast("int").alias("depth"),
        F.when(cyc, F.lit(False)).otherwise(F.col("broken")).alias("broken"),
        cyc.alias("in_cycle"),
    )


def document_chains(t: Tables) -> DataFrame:
    """Root, depth, broken and in-cycle flags for every document of both header tables.

    Both tables are walked together, keyed by side, so the rounds run once.
    """
    both = [side.docs_of(t).select(F.lit(side.name).alias("side"), "id", "predecessor_id") for side in SIDES]
    return chain_roots(both[0].unionByName(both[1]), group="side")


def _chains_sql(side: str, docs: str) -> str:
    return f"""
SELECT '{side}' AS side, l.id,
       CASE WHEN cyc THEN NULL ELSE l.cur END AS root_id,
       CASE WHEN cyc THEN NULL ELSE l.depth END AS depth,
       NOT cyc AND d.predecessor_id IS NOT NULL AND p.id IS NULL AS broken,
       cyc AS in_cycle
FROM (
  SELECT w.id, arg_max(w.cur, w.depth) AS cur, max(w.depth) AS depth
  FROM (
    WITH RECURSIVE w(id, cur, depth, path) AS (
      SELECT id, id, 0, [id] FROM {docs}
      UNION ALL
      SELECT w.id, d.predecessor_id, w.depth + 1, list_append(w.path, d.predecessor_id)
      FROM w JOIN {docs} d ON d.id = w.cur JOIN {docs} p ON p.id = d.predecessor_id
      WHERE NOT list_contains(w.path, d.predecessor_id)
    )
    SELECT * FROM w
  ) w
  GROUP BY w.id
) l
JOIN {docs} d ON d.id = l.cur
LEFT JOIN {docs} p ON p.id = d.predecessor_id,
LATERAL (SELECT d.predecessor_id IS NOT NULL AND p.id IS NOT NULL AS cyc)
"""


# Reference SQL (DuckDB dialect): walk each chain with a visited list; stopping on a known
# predecessor means the walk entered a loop.
DOCUMENT_CHAINS_SQL = _chains_sql("purchase", "purchase_docs") + " UNION ALL " + _chains_sql("sales", "sales_docs")
