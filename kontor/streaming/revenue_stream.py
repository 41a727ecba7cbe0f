"""Keep the monthly revenue report current while sales documents arrive as a stream.

A streaming aggregation keeps one running sum per month in the state store
(bounded: one entry per calendar month). After each micro-batch the complete
set of month totals is turned into the report (previous month, growth,
running total) and written as the report of that batch id. The state and
the source progress live in the checkpoint, so a restart continues without
counting a document twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.operators.reports import DEFAULT_AS_OF, monthly_totals, revenue_report
from kontor.streaming.sources import run_available


def start_revenue_stream(sales_docs: DataFrame, folder: str, checkpoint: str,
                         as_of: dt.date | str = DEFAULT_AS_OF, months: int = 12) -> None:
    totals = monthly_totals(sales_docs.filter(F.col("doc_type") == "REC"), as_of, months)

    def write_report(batch: DataFrame, batch_id: int) -> None:
        revenue_report(batch).write.mode("overwrite").parquet(f"{folder}/report/batch_id={batch_id}")

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write_report)
    run_available(writer)


def current_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report written by the latest micro-batch."""
    reports = spark.read.parquet(f"{folder}/report")
    latest = reports.agg(F.max("batch_id")).first()[0]
    return reports.filter(F.col("batch_id") == latest).drop("batch_id").select(
        "month", "revenue", "prev_revenue", "growth_pct", "cumulative"
    )
