"""Streams equal their batch results, however rows are split into micro-batches or restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from kontor.sources.tables import load_tables
from kontor.streaming import status_stream


def _split(df, parts: int, order: str):
    """Write ``df`` as ``parts`` files into a fresh folder, each file one slice of ``order``; return paths."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = os.path.join(base, "staged")
    df.repartitionByRange(parts, order).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    return base, staged, files


def _feed(base, staged, files, name):
    """Move the given staged files into the stream's input folder (a new file appears)."""
    src = os.path.join(base, "input")
    os.makedirs(src, exist_ok=True)
    for f in files:
        os.link(os.path.join(staged, f), os.path.join(src, f))
    return src


@pytest.fixture(scope="module")
def tables(spark):
    return load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_each_batch_leaves_a_snapshot_and_rewrites_changed_parts_only(spark, tables, monkeypatch):
    monkeypatch.setattr(status_stream, "PART_IDS", 100)
    docs = tables.sales_docs.filter("id <= 1000")
    t = tables.with_tables(sales_docs=docs, purchase_docs=tables.purchase_docs.limit(0))
    asked = [(9, 150, "storniert"), (7, 150, "offen"), (8, 420, "offen")]  # made-up requests, the first batch has the latest
    requests = [spark.createDataFrame([(s, "sales_doc", "status", i, f'{{"status": "{v}"}}')], "seq long, entity string, action string, target_id long, body string") for s, i, v in asked]
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
    for batch_id, batch in enumerate([*requests, requests[2]]):
        status_stream.process_batch(t, folder, batch, min(batch_id, 2))  # the last batch is replayed
    stored = {r.id: r.status for r in docs.collect()}
    for batch_id, changed in enumerate([{150: "storniert"}, {150: "storniert"}, {150: "storniert", 420: "offen"}]):
        kept = status_stream.snapshot(t, folder, batch_id)["sales_docs"]
        assert {r.id: r.status for r in kept.collect()} == stored | changed
        assert kept.columns == [*docs.columns, "status_seq"]
    parts = [sorted(p for p in os.listdir(f"{folder}/sales_docs/version={v}") if "=" in p) for v in range(3)]
    assert len(parts[0]) == 11 and parts[1:] == [["part=1"], ["part=4"]]
