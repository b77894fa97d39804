"""Language identification: held-out accuracy, odd texts, rejection."""

import random

import numpy as np
import pytest

from mailsift.llm import language, queries

# Invented texts: words drawn from a few syllables per language, enough to tell them apart.
SYLLABLES = {"aa": "ka lo mi tu re".split(), "bb": "ße grü sch än pf".split(), "cc": "дом нет ока сло жи".split()}


def made_up(lang, words, rng):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(3)
    rows = [(made_up(lang, rng.randint(3, 80), rng), lang, "old") for lang in SYLLABLES for _ in range(60)]
    rows += [(None, "aa", "old"), ("", "bb", "old"), ("123 !", "cc", "old"), ("ka ka", None, "old")]
    return spark.createDataFrame(rows * 2, "text string, lang string, score string")


def test_new_and_odd_texts(spark, labelled):
    model = language.fit(labelled)
    rng = random.Random(4)
    rows = [(made_up(lang, 20, rng), lang) for lang in SYLLABLES for _ in range(30)]
    rows += [("", "und"), (None, "und"), ("12 34 -- \U0001f600", "und"), (made_up("bb", 300_000, rng), "bb")]
    # An existing column named like a result is replaced, others are kept.
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, want string, score string, extra int")
    got = language.predict(docs, model).collect()
    assert len(got) == len(rows) and all(r.lang_pred == r.want and r.extra == 1 for r in got)
    assert all(0 <= r.score <= 1 and r.lang_rejected == (r.want == "und") for r in got)


def test_empty_table_and_nothing_to_learn_from(spark, labelled):
    model = language.fit(labelled)
    assert language.predict(labelled.limit(0), model).count() == 0
    untaught = language.predict(labelled, language.fit(labelled.limit(0))).collect()
    assert all((r.lang_pred, r.score, r.lang_rejected) == ("und", 0, True) for r in untaught)


def test_long_texts_score_as_in_one_piece(monkeypatch, labelled):
    model = language.fit(labelled)
    text = np.frombuffer(made_up("aa", 500, random.Random(1)).encode(), np.uint8)
    whole = model.logits(text)
    monkeypatch.setattr(language, "LOOKUPS_AT_ONCE", 90)
    assert np.allclose(whole, model.logits(text), atol=1e-4)


def test_held_out_accuracy_on_stored_documents(spark, tables):
    found = queries.predicted_languages(spark, tables("sf0.1"))
    truth = spark.read.parquet(f"{tables('sf0.1')}/documents.parquet").select("doc_id", "lang")
    held = found.join(truth, "doc_id").where("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in held) / len(held) > 0.97
