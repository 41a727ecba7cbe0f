"""The corpus pipeline over a small folder of made-up documents."""

from __future__ import annotations

import tempfile

from corpus_pipeline import STAGES, run
from kontor.llm import repeated_lines
from tests.llm.test_text_operators import random_texts


def test_stages_keep_clean_documents_and_columns(spark):
    texts = random_texts(40, 50)
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate([*texts, texts[0], None, "", "123"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs.write.parquet(f"{root}/documents.parquet")
    kept = docs
    for _, stage in STAGES[:3]:
        kept = stage(spark, kept, root)
        assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(40))
    tokens = run(spark, root).collect()
    assert tokens and all(r["n_tokens"] == len(r["token_ids"]) > 0 for r in tokens)
    assert repeated_lines.remove_repeated_lines(docs.limit(0)).count() == 0
