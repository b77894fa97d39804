"""SentencePiece BPE against the sentencepiece library."""

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from mailsift.llm import queries, sentence_pieces

ODD = [
    None,
    "",
    " ",
    "   a",
    "▁x ▁",
    "a  b \n c▁d <s> </s> <0x0A> é日\U0001f600\x00x",
    *(" " * n for n in range(14, 36)),
    " " * 1000 + "日",
    " " * 50 + "a" * 5000,
    "hahaha" * 500 + "abc" * 500 + "=-" * 500,
    "word " * 60000,
]


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_file("piece_bpe_32k.model")


def test_equals_the_library(spark, path):
    random.seed(5)
    alphabet = " \n\t.,aeiouthnsr▁é日本語\U0001f600\x00<s>0ABba=-"
    made_up = ["".join(random.choice(alphabet) for _ in range(random.randint(1, 80))) for _ in range(1000)]
    made_up += ["".join(random.choice("themonrsiagd") for _ in range(random.randint(1, 30))) for _ in range(1000)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD + made_up)], "doc_id long, text string, decoded_text string")
    library = SentencePieceProcessor(model_file=path)
    for r in sentence_pieces.encode_documents(docs, path).collect():
        assert r.token_ids == library.encode(r.text or "", add_eos=True)
        assert r.decoded_text == library.decode(r.token_ids)


def test_long_texts_are_parted_between_words(path, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "STRETCH", 20)
    monkeypatch.setattr(sentence_pieces, "MEMORY_WORDS", 5)
    texts = ["", "some words  and   spaces " * 20, "x" * 100, " " * 100, "end"]
    library = SentencePieceProcessor(model_file=path)
    got = sentence_pieces.PieceModel(open(path, "rb").read()).encode(texts)
    assert [ids.tolist() for ids in got] == [library.encode(t, add_eos=True) for t in texts]


def test_empty_table(spark, path):
    assert sentence_pieces.encode_documents(spark.createDataFrame([], "text string"), path).count() == 0


def test_stored_documents_round_trip(spark, tables, path):
    folder = tables("sf0.01")
    texts = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("own"))
    rows = queries.piece_round_trip(spark, folder).join(texts, "doc_id").collect()
    assert len(rows) == texts.count() and all(r.decoded_sha256 == r.own for r in rows)
