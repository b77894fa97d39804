"""Benchmark overlap against a plain search for every window in every document."""

import hashlib
import random
import re

import pytest

from mailsift.llm import decontamination, queries


def plain_words(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def plain_overlap(text, items, size=10):
    w, hit, found = plain_words(text), set(), set()
    places = {}
    for n in {min(size, len(plain_words(t))) for t in items.values()} - {0}:
        for i in range(len(w) - n + 1):
            places.setdefault(tuple(w[i : i + n]), []).append(i)
    for item, t in items.items():
        v = plain_words(t)
        n = min(size, len(v))
        for i in range(len(v) - n + 1) if n else ():
            for at in places.get(tuple(v[i : i + n]), ()):
                hit.update(range(at, at + n))
                found.add(item)
    return len(w), len(hit), sorted(found)


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 0])
def test_equals_plain_search(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choices(["the", "Of", "É", "é", "x1", "to-day", "rare%d" % rng.randrange(40)], k=n))
    items = {i: text(rng.randint(4, 40)) for i in range(30)} | {30: None, 31: "!?", 32: "the the", 33: text(10)}
    items[34] = items[0]
    docs = [None, "", "...", "the THE the", text(20000)] + [" ".join([text(9), items[rng.randrange(30)].upper(), text(9)]) for _ in range(60)] + [text(50) for _ in range(60)]
    rows = [(i if i % 9 else None, t, "x") for i, t in enumerate(docs + docs[:20])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, items string")
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = sorted(((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in decontamination.overlap(frame, bench).collect()))
    assert got == sorted((i or 0, *plain_overlap(t, items)) for i, t, _ in rows)
    clean = decontamination.without_benchmark_passages(frame, bench)
    assert clean.columns == frame.columns
    assert sorted(r.text or "" for r in clean.collect()) == sorted(t or "" for _, t, _ in rows if not plain_overlap(t, items)[1])


def test_large_benchmarks_meet_single_words(spark, monkeypatch, capsys):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 0)
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k"), (2, "a b c")], "doc_id long, text string")
    got = decontamination.overlap(docs, docs.toDF("item_id", "text")).collect()
    assert sorted((r.doc_id, r.n_hit, r["items"]) for r in got) == [(1, 11, [1, 2]), (2, 3, [2])]
    decontamination.occurrences(docs, docs.toDF("item_id", "text"), 10).explain("formatted")
    plan = capsys.readouterr().out.split("\n\n")
    moved = [part for part in plan if part.lstrip().startswith("(") and ") Exchange" in part.splitlines()[0]]
    # No word list is shuffled; a text is, once.
    assert moved and not any(re.search(r"\bw#", part) for part in moved)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = docs.limit(0)
    assert decontamination.overlap(none, docs.toDF("item_id", "text")).count() == 0
    assert [r.n_hit for r in decontamination.overlap(docs, none.toDF("item_id", "text")).collect()] == [0]


def test_stored_documents(spark, tables):
    folder = tables("sf0.01")
    items = {r.item_id: r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = {r.doc_id: r for r in queries.benchmark_overlap(spark, folder).collect()}
    assert set(got) == set(texts) and any(r.contaminated for r in got.values())
    for i, t in texts.items():
        n, hit, found = plain_overlap(t, items)
        r = got[i]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, hit, len(found), hit > 0)
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()


def test_items_without_an_id_count_but_have_no_name(spark):
    passage = "a passage of just ten words that one document repeats"
    docs = spark.createDataFrame([(1, f"before {passage} after")], "doc_id long, text string")
    items = spark.createDataFrame([(None, passage)], "item_id long, text string")
    row = decontamination.overlap(docs, items, size=10).first()
    assert (row.n_words, row.n_hit, row["items"]) == (12, 10, [])
