"""Shards: even counts, gapless slots, equal texts together."""

import zlib
from collections import Counter, defaultdict

import pytest

from mailsift.llm import queries, sharding


def check_even(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    counts = [len(slots[s]) for s in range(shards)]
    assert set(slots) <= set(range(shards)) and max(counts) - min(counts) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())


def shards_of_texts(rows):
    where = defaultdict(Counter)
    for r in rows:
        where[r.text_crc32][r.shard] += 1
    return where


@pytest.mark.parametrize("at_once", [100_000, 20])
def test_copies_meet_and_counts_stay_even(spark, monkeypatch, at_once):
    monkeypatch.setattr(sharding, "ROWS_AT_ONCE", at_once)
    texts = [f"twice {i // 2}" for i in range(400)] + [f"often {i % 10}" for i in range(200)] + ["hot"] * 500 + [f"single {i}" for i in range(397)] + [None, "", "é" * 9]
    rows = [(i if i % 7 else None, t, i) for i, t in enumerate(texts)]
    got = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, text string, slot int"), 10).collect()
    assert len(got) == len(texts)
    check_even(got, 10)
    assert Counter((r.size, r.text_crc32) for r in got) == Counter((len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for t in texts)
    where = shards_of_texts(got)
    together = sum(len(where[zlib.crc32(f"twice {i}".encode())]) == 1 for i in range(200))
    # Copies dropped anywhere would meet in one case of ten.
    assert together > 150
    assert len([n for n in where[zlib.crc32(b"hot")].values() if n > 20]) <= 7


def test_a_very_frequent_text_does_not_keep_others_apart(spark):
    texts = ["hot"] * 7000 + [f"group {i // 3}" for i in range(9000)] + [f"single {i}" for i in range(4000)]
    got = sharding.balanced_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 40).collect()
    check_even(got, 40)
    where = shards_of_texts(got)
    apart = sum(len(where[zlib.crc32(f"group {i}".encode())]) > 1 for i in range(3000))
    assert apart < 0.03 * 3000, apart


def test_few_rows_equal_rows_and_empty_table(spark):
    same = spark.createDataFrame([(1, "a")] * 25, "doc_id long, text string")
    got = sharding.balanced_shards(same, 4).collect()
    assert len(got) == 25
    check_even(got, 4)
    check_even(sharding.balanced_shards(same.limit(3), 4).collect(), 4)
    assert sharding.balanced_shards(same.limit(0), 4).count() == 0


def test_stored_documents(spark, tables):
    got = queries.balanced_shards(spark, tables("sf0.1")).collect()
    check_even(got, 40)
    where = [c for c in shards_of_texts(got).values() if sum(c.values()) > 1]
    assert sum(len(c) == 1 for c in where) > 0.8 * len(where)
