"""The word index, and phrases found through it."""

import glob
import itertools
import random
import re

import pyarrow.parquet as pq
import pytest

from mailsift.operators.phrases import _word_rows, search_phrases, write_word_index


def expected(texts, phrases):
    rows = set()
    for (uuid, *fields), (phrase, gap) in itertools.product(texts, phrases):
        wanted = re.findall(r"\w+", phrase.lower(), re.A)
        for field, text in zip(("subject", "body"), fields):
            words = re.findall(r"\w+", (text or "").lower(), re.A)
            starts = [i for i in range(len(words)) if wanted and words[i] == wanted[0]]
            reached = {s: {s} for s in starts}
            for w in wanted[1:]:
                reached = {s: {j for i in at for j in range(i + 1, min(i + gap + 2, len(words))) if words[j] == w} for s, at in reached.items()}
            starts = [s for s, at in reached.items() if at]
            if starts:
                rows.add((phrase, uuid, field, len(starts), min(starts)))
    return rows


def test_equals_a_plain_scan(spark, tmp_path):
    random.seed(4)
    text = lambda: " ".join(random.choice(["a", "B", "b,", "c", "the", "\n"]) for _ in range(random.randint(0, 40)))
    texts = [(f"u{i}", text(), text()) for i in range(60)] + [("v", None, ""), ("w", "a", "b"), ("x", "A-b-C", "the " * 3000)]
    phrases = [("a b", 0), ("B, a", 3), ("a a", 0), ("the the the", 1), ("c", 0), ("a b c a", 2), ("--", 0), ("missing", 0), ("a missing", 5)]
    write_word_index(spark.createDataFrame(texts, "uuid string, subject string, body string"), str(tmp_path / "index"))
    got = search_phrases(spark, str(tmp_path / "index"), phrases + phrases[:2]).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == expected(texts, phrases)


def test_index_is_sorted_and_stores_differences(spark, tmp_path):
    texts = [(f"u{i}", f"word{i % 50}", "common words " * 20) for i in range(500)]
    write_word_index(spark.createDataFrame(texts, "uuid string, subject string, body string"), str(tmp_path / "index"))
    for name in glob.glob(str(tmp_path / "index" / "*.parquet")):
        words = pq.read_table(name, columns=["word"])["word"].to_pylist()
        assert words == sorted(words)
        group = pq.ParquetFile(name).metadata.row_group(0)
        columns = {group.column(i).path_in_schema.split(".")[0]: group.column(i) for i in range(group.num_columns)}
        assert "DELTA_BINARY_PACKED" in columns["positions"].encodings
    plan = search_phrases(spark, str(tmp_path / "index"), [("word7", 0)])._jdf.queryExecution().toString()
    assert re.search(r"PushedFilters: \[[^\]]*word7", plan)


def test_a_negative_gap_is_refused(spark, tmp_path):
    with pytest.raises(ValueError):
        search_phrases(spark, str(tmp_path), [("a b", -1)])


def test_positions_are_gathered_without_moving_rows(spark):
    rows = _word_rows(spark.createDataFrame([("u", "B a b", None), ("v", "", "a")], "uuid string, subject string, body string"))
    assert sorted(map(tuple, rows.collect())) == [("a", "u", "subject", [1]), ("a", "v", "body", [0]), ("b", "u", "subject", [0, 2])]
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
