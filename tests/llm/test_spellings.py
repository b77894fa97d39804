"""Spelling variants against trying out every single edit."""

import random

import pytest

from mailsift.llm import spellings


def edited(word, alphabet):
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in alphabet)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + c + word[i + 1 :] for c in alphabet)


def expected(words, ratio=5):
    alphabet, forms, near = sorted(set("".join(words))), {}, {}
    for word, n in words.items():
        near[word] = {w for w in edited(word, alphabet) if w in words and w != word}
        best = min(near[word], key=lambda w: (-words[w], w), default=None)
        if best and words[best] >= ratio * n:
            forms[word] = best
    rows = set()
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        rows.add((word, forms.get(word), root, n, len(near[word]), words.get(forms.get(word))))
    return rows


@pytest.mark.parametrize("crowd, block", [(20_000, 8_192), (5, 3)])
def test_equals_brute_force(spark, monkeypatch, crowd, block):
    monkeypatch.setattr(spellings, "CROWD", crowd)
    monkeypatch.setattr(spellings, "BLOCK", block)
    random.seed(3)
    words = {"".join(random.choice("abé") for _ in range(random.randint(1, 7))): random.choice([1, 5, 26, 130, 700]) for _ in range(600)}
    # A third of the words begin alike and differ in a few letters only.
    words |= {"prefix" * 4 + a + b: 1 for a in "abcdefghij" for b in "klmnopqrst"}
    words[""] = 1
    got = spellings.variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert set(map(tuple, got.collect())) == expected(words)


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Été ÉTÉ İx été"), (1, "ABC abc-Abc"), (None, "abc"), (2, None), (3, "")], "doc_id long, text string")
    words = spellings.tokens(docs, "[A-Za-zÀ-ÿ]+")
    assert sorted(r.word for r in words.collect()) == sorted(["Été", "ÉtÉ", "x", "été", "abc", "abc", "abc", "abc"])
    counted = spellings.vocabulary(words, min_length=3, min_count=2)
    assert [tuple(r) for r in counted.collect()] == [("abc", 4)]


def test_no_words(spark):
    assert spellings.variants(spark.createDataFrame([(None, 3)], "word string, n long")).collect() == []
