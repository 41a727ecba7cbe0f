"""Piece encoding against the library that trained the vocabulary."""

import os
import random

import pytest

from kontor.llm import piece_encoding

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def coder():
    with open(MODEL, "rb") as file:
        return piece_encoding.PieceCoder(file.read())


def test_ids_equal_the_library(coder, library):
    draw = random.Random(5)
    characters = " ▁\t\n  abetinroe.,<s>0x\0äé漢字😀ക"
    texts = ["", " ", " " * 300, "a" * 3000, "<s> </s> <0x0A>", "x " * 50]
    texts += ["".join(draw.choices(characters, k=draw.randrange(40))) for _ in range(2000)]
    texts += ["".join(draw.choices(coder.strings[259:], k=draw.randrange(9))) for _ in range(500)]
    for text, ids in zip(texts, library.encode(texts, num_threads=1)):
        assert list(coder.encode(text)) == ids, text
        assert coder.decode(ids) == library.decode(ids), text


def test_any_ids_decode_like_the_library(coder, library):
    draw = random.Random(6)
    for _ in range(2000):
        ids = [draw.choice([0, 1, 2, 259, draw.randrange(3, 259), draw.randrange(32_000)]) for _ in range(draw.randrange(9))]
        assert coder.decode(ids) == library.decode(ids), ids


def test_other_models_are_refused():
    with pytest.raises(ValueError):
        piece_encoding.PieceCoder(b"")


def test_tables_keep_rows_and_columns(spark, library):
    rows = [(1, "one two", "x"), (1, "one two", "x"), (2, None, "y"), (3, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    both = piece_encoding.decode(piece_encoding.encode(docs, MODEL), MODEL)
    found = sorted((r.doc_id, r.text, r.token_ids, r.decoded) for r in both.collect() if r.text)
    assert found == [(1, "one two", library.encode("one two"), "one two")] * 2
    assert sorted((r.doc_id, r.token_ids, r.decoded) for r in both.collect() if not r.text) == [(2, [], ""), (3, [], "")]
    assert both.columns == ["doc_id", "text", "token_ids", "decoded"]
    assert piece_encoding.encode(docs.limit(0), MODEL).count() == 0
