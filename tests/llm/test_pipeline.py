"""The pipeline over small made-up documents and over stored ones."""

import corpus_pipeline
from mailsift.llm import decontamination

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(i, words=60):
    return " ".join(f"{'kalomitu'[(i * 7 + k * k) % 7:]}{(i * 31 + k * 17) % 97 * 'a'[:1]}{chr(97 + (i * k) % 26)}" for k in range(words))


def test_decisions_take_effect(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(i, made_up(i), "aa", "s", 1) for i in range(40)]
    rows += [(100, made_up(3), "aa", "s", 1), (101, "12345 !!", "aa", "s", 1), (102, None, None, None, None), (103, f"{made_up(50)} {passage} {made_up(51)}", None, "s", 1)]
    rows += [(104, f"{made_up(60)} write to ada@host.example now", "aa", None, None), (None, made_up(70), "aa", "s", 1)]
    # Equal texts under one id, and without an id: one row of each stays.
    rows += [(105, made_up(80), "aa", "s", 1)] * 2 + [(None, made_up(70), "aa", "s", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    got = {r.doc_id: r for r in kept}
    assert len(kept) == len(got) == 43 and {*range(40), 104, 105, None} - {3, 100} == set(got) - {3, 100}
    assert "ada@host.example" not in got[104].text and "@" in got[104].text
    assert all(r.decoded_text == r.text and r.token_ids for r in got.values())


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_stored_documents(spark, tables):
    folder = tables("sf0.01")
    before = spark.read.parquet(f"{folder}/documents.parquet")
    after = corpus_pipeline.run(spark, folder)
    assert after.columns == [*before.columns, "token_ids", "decoded_text"]
    assert 0.7 * before.count() < after.count() < before.count()
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    assert decontamination.overlap(after, benchmark).where("n_hit > 0").isEmpty()
