"""Expected sales of articles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor import schema as S
from kontor.operators.reports import distinct_lines
from kontor.sources.tables import Tables

FIRST_MONTH = dt.date(2026, 4, 1)
HISTORY_MONTHS = 24
DECAY = 0.95  # weight of a month relative to the month after it


def monthly_units(t: Tables) -> DataFrame:
    """(article_id, month, units): invoiced quantity per article and calendar month, by the month's first day."""
    docs = t.sales_docs.filter(F.col("doc_type") == S.INVOICE).select(F.col("id").alias("doc_id"), F.trunc("doc_date", "month").alias("month"))
    lines = t.sales_lines.select("id", "doc_id", "article_id", "quantity").filter("article_id is not null")
    return distinct_lines(lines.join(docs, "doc_id")).groupBy("article_id", "month").agg(F.sum("quantity").cast("double").alias("units"))


def demand_forecast(
    t: Tables, as_of: dt.date | str = FIRST_MONTH, months: int = 3, history: int = HISTORY_MONTHS, decay: float = DECAY
) -> DataFrame:
    """Units of every article that customers will buy in each of the ``months`` months from ``as_of`` on.

    The forecast is a weighted mean of the ``history`` months before ``as_of``, in which older months count less and
    months without sales count as zero. It is the same for all coming months, and never below zero.
    """
    start = F.trunc(F.to_date(F.lit(str(as_of))), "month")
    age = F.months_between(start, F.col("month")).cast("int")  # 1 for the month before as_of
    weight = F.pow(F.lit(decay), age - 1)
    past = monthly_units(t).filter((F.col("month") < start) & (F.col("month") >= F.add_months(start, -history)))
    total = sum(decay**n for n in range(history))
    means = past.groupBy("article_id").agg((F.sum(F.col("units") * weight) / total).alias("units"))
    coming = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda n: F.date_format(F.add_months(start, n), "yyyy-MM")))
    return (
        t.articles.select(F.col("id").alias("article_id"))
        .join(means, "article_id", "left")
        .select("article_id", coming.alias("month"), F.greatest(F.coalesce("units", F.lit(0.0)), F.lit(0.0)).alias("units"))
    )
