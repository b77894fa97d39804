"""Byte-level BPE against whole-text encoding by the tokenizers library."""

import os
import random

import pytest
from pyspark.sql import functions as F

from mailsift.llm import bpe, queries
from mailsift.llm.fragments import load_tokenizer

ODD = [
    None,
    "",
    " ",
    "  \n \t  x",
    "it's  we'll  go   on \n\n  now ",
    "a<|endoftext|>b <|endoftext|>  c<|endoftext|>",
    "naïve 日本語 テスト \U0001f600 \U0001f600 é",
    "x\x00y \x7f \r\n   z",
    "word " * 30000,
    "a" * 50000,
]


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_file("byte_bpe_50k.json")


def expected(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_equals_whole_text_encoding(spark, path):
    random.seed(5)
    alphabet = " \n\t.,'s é日0a<|" + "endoftext>"
    made_up = ["".join(random.choice(alphabet) for _ in range(60)) for _ in range(400)]
    rows = [(i, t, "kept") for i, t in enumerate(ODD + made_up)]
    got = bpe.encode_documents(spark.createDataFrame(rows, "doc_id long, text string, decoded_text string"), path)
    tokenizer = load_tokenizer(open(path, encoding="utf-8").read())
    for r in got.collect():
        assert (r.token_ids, r.decoded_text) == expected(tokenizer, r.text)


def test_empty_table_and_cut_off_characters(spark, path):
    assert bpe.encode_documents(spark.createDataFrame([], "text string"), path).count() == 0
    codec = bpe.codec(open(path, encoding="utf-8").read())
    assert codec.decode(codec.encode("é".encode())[:0]) == ""
    assert codec.decode(codec.encode("\U0001f600".encode())[:1]) == "\ufffd"


def test_stored_documents_round_trip(spark, tables, path):
    folder = tables("sf0.01")
    texts = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("own"))
    rows = queries.bpe_round_trip(spark, folder).join(texts, "doc_id").collect()
    assert len(rows) == texts.count() and all(r.decoded_sha256 == r.own for r in rows)
