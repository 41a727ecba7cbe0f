"""Jobs that write: tables stored as folders, lasting output folders, exact times and file contents."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from kontor import jobs
from kontor import schema as S
from kontor.operators import exports as X
from kontor.sources.bulk_load import catalogue_articles
from kontor.sources.tables import Tables

CATALOGUE = "p_partkey long, p_name string, p_type string, p_retailprice double"


def test_stream_jobs_read_tables_stored_as_folders_and_resume(spark, root_small):
    stored = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for path in glob.glob(f"{root_small}/*.parquet"):
        name = os.path.basename(path)
        if name in ("change_requests.parquet", "sales_docs.parquet"):
            spark.read.parquet(path).repartition(3).write.parquet(f"{stored}/{name}")
        else:
            os.symlink(path, f"{stored}/{name}")
    for job in (jobs.apply_status_stream, jobs.monthly_revenue_stream, jobs.change_request_intake):
        one_file = sorted(map(str, job(spark, root_small).collect()))
        folder = f"{stored}-out/{job.__name__}"
        assert one_file == sorted(map(str, job(spark, stored, folder).collect()))
        assert one_file == sorted(map(str, job(spark, stored, folder).collect()))


def test_change_log_keeps_earlier_entries(spark, root_small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    once = jobs.change_log(spark, root_small, folder).count()
    assert once and jobs.change_log(spark, root_small, folder).count() == 2 * once


def test_invoices_whose_clean_names_agree_get_two_files(spark):
    names = spark.createDataFrame([(1, "A/B.xml"), (2, "A_B.xml"), (3, "C.xml")], "id long, file_name string")
    got = {r["id"]: r["path_name"] for r in X.safe_file_names(names).collect()}
    assert got == {1: "A_B.1.xml", 2: "A_B.2.xml", 3: "C.xml"}


def test_line_feed_in_an_article_name_survives(spark):
    row = dict.fromkeys(S.ARTICLES.fieldNames()) | {"id": 1, "article_no": "A-1", "name": 'a\n"b"', "stock": 1, "min_stock": 0, "active": True}
    articles = spark.createDataFrame([tuple(row.values())], S.ARTICLES)
    groups = spark.createDataFrame([], S.ARTICLE_GROUPS)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    X.write_articles_csv(X.export_articles(Tables(spark, articles=articles, article_groups=groups)), path)
    (file,) = glob.glob(f"{path}/*.csv")
    assert b'"a\n""b"""' in open(file, "rb").read()


def test_part_catalogue_becomes_articles(spark):
    existing = spark.createDataFrame([], S.ARTICLES).union(
        spark.range(1).select(*[F.lit({"id": 7, "article_no": "P-2"}.get(f.name)).cast(f.dataType) for f in S.ARTICLES])
    )
    parts = [(1, "nail", None, 1.5), (2, "known", "x", 1.0), (3, None, "x", 1.0), (4, "free", "x", None), (5, "screw", "x", 2.00005)]
    loaded, rejected = catalogue_articles(spark.createDataFrame(parts, CATALOGUE), existing)
    got = sorted((r["id"], r["article_no"], r["description"], float(r["sale_price"]), r["unit"], r["vat_rate"], r["group_id"], r["active"]) for r in loaded.collect())
    assert got == [(8, "P-1", None, 1.5, "Stk", 19, None, True), (9, "P-5", "x", 2.0001, "Stk", 19, None, True)]
    assert sorted((r["p_partkey"], r["reason"]) for r in rejected.collect()) == [(2, "conflict"), (3, "invalid"), (4, "invalid")]
