"""Apply status-change requests continuously to purchase and sales documents.

Per document, the valid request with the highest seq wins, whatever order
requests arrive in. After each micro-batch there is a snapshot of both document tables, named
by batch id. It is made of parts, one for each range of ``PART_IDS`` document ids. A batch writes only the
parts in which a status changed, and a small table that says for every part which batch wrote it last. So a batch costs in
proportion to the parts that it touches, and earlier snapshots stay readable.

Rejected requests go to a folder of the same batch id. A batch reads only what the one
before it left, so a replayed batch overwrites its own output with the same rows, and a restart neither loses nor
re-applies requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.functions import json_body as J
from kontor.sources.tables import SIDES, Side, Tables
from kontor.sources.paths import exists
from kontor.streaming.sources import run_available

PART_IDS = 1 << 17
VERSIONS = "side string, part bigint, version bigint"


def classify(batch: DataFrame, t: Tables) -> DataFrame:
    """(side, seq, target_id, status, outcome) for the status requests of a batch."""
    parts = []
    for side in SIDES:
        reqs = J.with_parsed_body(
            batch.filter((F.col("entity") == side.entity) & (F.col("action") == "status")).dropDuplicates(["seq"]),
            ("status",),
        )
        status = J.text("status")
        invalid = ~J.is_object() | ~F.coalesce(status.isin(*side.statuses), F.lit(False))
        docs = side.docs_of(t).select(F.col("id").alias("_doc"))
        joined = reqs.join(docs, reqs["target_id"] == docs["_doc"], "left")
        parts.append(
            joined.select(
                F.lit(side.name).alias("side"),
                "seq",
                "target_id",
                status.alias("status"),
                F.when(invalid, "invalid").when(F.col("_doc").isNull(), "not_found").otherwise("applied").alias("outcome"),
            )
        )
    return parts[0].unionByName(parts[1])


def winners(decided: DataFrame) -> DataFrame:
    """(side, id, won, won_seq): the applied request with the highest seq of each document."""
    return decided.filter(F.col("outcome") == "applied").groupBy("side", F.col("target_id").alias("id")).agg(
        F.max_by("status", "seq").alias("won"), F.max("seq").alias("won_seq")
    )


def with_winners(docs: DataFrame, won: DataFrame) -> DataFrame:
    """``docs`` (with status_seq, NULL where no request set the status) after the requests in ``won``."""
    newer = F.col("won_seq") > F.coalesce("status_seq", F.lit(-1))
    new = {"status": F.when(newer, F.col("won")), "status_seq": F.when(newer, F.col("won_seq"))}
    return docs.join(won.select("id", "won", "won_seq"), "id", "left").select(
        *[F.coalesce(new[c], c).alias(c) if c in new else F.col(c) for c in docs.columns]
    )


def _stored(t: Tables, side: Side) -> DataFrame:
    """The documents before any request."""
    return side.docs_of(t).withColumn("status_seq", F.lit(None).cast("long"))


def _versions(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    return spark.read.schema(VERSIONS).parquet(f"{folder}/snapshots/batch_id={batch_id}")


def read_documents(t: Tables, folder: str, side: Side, versions: DataFrame) -> DataFrame:
    """The documents of one side in the given parts, with status_seq."""
    parts = versions.filter(F.col("side") == side.name).collect()  # one row for each part
    empty = _stored(t, side).limit(0)
    if not parts:
        return empty
    paths = [f"{folder}/{side.docs}/version={r.version}/part={r.part}" for r in parts]
    return t.spark.read.schema(empty.schema).parquet(*paths)


def process_batch(t: Tables, folder: str, batch: DataFrame, batch_id: int) -> None:
    """Write the snapshot and the rejected requests of one micro-batch."""
    spark = batch.sparkSession
    decided = classify(batch, t).persist()
    won = winners(decided).withColumn("part", F.floor(F.col("id") / PART_IDS)).persist()
    if batch_id:
        before = _versions(spark, folder, batch_id - 1)
        touched = before.join(won.select("side", "part").distinct(), ["side", "part"], "left_semi")
    written = []
    for side in SIDES:
        docs = read_documents(t, folder, side, touched) if batch_id else _stored(t, side)
        part = F.floor(F.col("id") / PART_IDS)
        new = with_winners(docs, won.filter(F.col("side") == side.name)).withColumn("part", part)
        new.repartition("part").write.partitionBy("part").mode("overwrite").parquet(f"{folder}/{side.docs}/version={batch_id}")
        written.append(docs.select(F.lit(side.name).alias("side"), part.alias("part")).distinct())
    versions = (touched if batch_id else written[0].unionByName(written[1])).select("side", "part", F.lit(batch_id).cast("long").alias("version"))
    if batch_id:
        versions = versions.unionByName(before.join(touched, ["side", "part"], "left_anti"))
    versions.coalesce(1).write.mode("overwrite").parquet(f"{folder}/snapshots/batch_id={batch_id}")
    decided.filter(F.col("outcome") != "applied").withColumnRenamed("outcome", "reason").write.mode(
        "overwrite"
    ).parquet(f"{folder}/rejected/batch_id={batch_id}")
    won.unpersist()
    decided.unpersist()


def start_status_stream(requests: DataFrame, t: Tables, folder: str, checkpoint: str) -> None:
    """Run the stream over everything available and stop; call again to resume from the checkpoint."""
    writer = requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: process_batch(t, folder, batch, batch_id)
    )
    run_available(writer)


def snapshot(t: Tables, folder: str, batch_id: int | None = None) -> dict[str, DataFrame]:
    """Both document tables, with status_seq, as batch ``batch_id`` left them, by default the latest."""
    if batch_id is None:
        if not exists(t.spark, f"{folder}/snapshots"):  # no batch has run yet
            return {side.docs: _stored(t, side) for side in SIDES}
        batch_id = t.spark.read.parquet(f"{folder}/snapshots").agg(F.max("batch_id")).first()[0]
    versions = _versions(t.spark, folder, batch_id)
    return {side.docs: read_documents(t, folder, side, versions) for side in SIDES}


def _statuses(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [tables[side.docs].select(F.lit(side.name).alias("side"), "id", "status", "status_seq") for side in SIDES]
    return parts[0].unionByName(parts[1])


def current_statuses(t: Tables, folder: str) -> DataFrame:
    """Every document of both sides in the latest snapshot: side, id, status, status_seq."""
    return _statuses(snapshot(t, folder))


def batch_statuses(t: Tables) -> DataFrame:
    """The same result computed in one batch over the whole request table."""
    won = winners(classify(t.change_requests, t))
    return _statuses({s.docs: with_winners(_stored(t, s), won.filter(F.col("side") == s.name)) for s in SIDES})


def _winners_sql(side: str, entity: str, docs: str, statuses: list[str]) -> str:
    allowed = ", ".join(f"'{s}'" for s in statuses)
    return f"""
SELECT '{side}' AS side, d.id, coalesce(w.status, d.status) AS status, w.status_seq
FROM {docs} d LEFT JOIN (
  SELECT target_id, arg_max(json_extract_string(body, '$.status'), seq) AS status, max(seq) AS status_seq
  FROM (SELECT DISTINCT seq, target_id, CASE WHEN json_valid(body) THEN body END AS body
        FROM change_requests WHERE entity = '{entity}' AND action = 'status')
  WHERE coalesce(json_type(body) = 'OBJECT'
                 AND json_type(body, '$.status') = 'VARCHAR'
                 AND json_extract_string(body, '$.status') IN ({allowed}), false)
    AND target_id IN (SELECT id FROM {docs})
  GROUP BY target_id
) w ON w.target_id = d.id
"""


# Reference SQL (DuckDB dialect): the statuses after the whole feed has streamed through.
APPLY_STATUS_STREAM_SQL = (
    _winners_sql("purchase", "purchase_doc", "purchase_docs", ["entwurf", "offen", "teilgeliefert", "abgeschlossen", "storniert"])
    + " UNION ALL "
    + _winners_sql(
        "sales", "sales_doc", "sales_docs",
        ["entwurf", "offen", "angenommen", "abgelehnt", "teilgeliefert", "abgeschlossen", "storniert"],
    )
)
