"""SimHash groups against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from mailsift.llm import queries, simhash


def plain_fingerprint(text, k=3):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def plain_groups(prints, radius):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5, 7])
def test_close_pairs_equal_brute_force(radius):
    rng = np.random.default_rng(radius)
    base = rng.integers(-(2**63), 2**63, 9, dtype=np.int64)
    prints = np.unique([b ^ np.int64(sum(1 << int(k) for k in rng.choice(62, rng.integers(0, 6), False))) for b in base for _ in range(25)])
    got = {tuple(p) for p in simhash.links(prints, radius).tolist()}
    want = {(a, b) for a in prints.tolist() for b in prints.tolist() if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= radius}
    assert got == want and len(want) > 0 or radius == 0 and not got


def test_groups_equal_brute_force(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdeé", k=3))
    texts = [None, "", "\t\n", "One", "one", "a b", "a\x0bB ", "x " * 50000]
    for _ in range(25):
        long = [word() for _ in range(rng.randint(3, 300))]
        for _ in range(6):
            copy = list(long)
            copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    rows = [(i, t, "kept out") for i, t in enumerate(texts)]
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"), 3, 2).collect()
    prints = [plain_fingerprint(t) for t in texts]
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == dict(enumerate(prints))
    groups = plain_groups(prints, 2)
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(groups))
    assert len(set(groups)) < len(groups) - 30


def test_repeated_rows_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(5, "a b c"), (5, "a b c"), (None, "a b c"), (None, "q r s t")], "doc_id long, text string")
    got = simhash.near_duplicate_groups(docs, 3, 2).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 5), (5, 5), (5, 5)]
    assert simhash.near_duplicate_groups(docs.limit(0), 3, 2).count() == 0


def test_one_key_with_many_fingerprints():
    prints = np.unique(np.random.default_rng(2).integers(0, 1 << 16, 5000))
    import pyarrow as pa

    batch = pa.RecordBatch.from_arrays([pa.array(np.zeros(len(prints), np.int64)), pa.array(np.zeros(len(prints), np.int64)), pa.array(prints)], ["choice", "key", "fingerprint"])
    got = sum(b.num_rows for b in simhash._meeting(iter([batch.slice(0, 3000), batch.slice(3000)]), 2))
    distance = np.bitwise_count(prints[:, None] ^ prints[None])
    assert got == (np.triu(distance <= 2, 1)).sum()


def test_stored_documents(spark, tables):
    got = queries.simhash_groups(spark, tables("sf0.01"))
    assert got.columns == ["doc_id", "fingerprint", "component_id"]
    rows = got.collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    ids = sorted(prints)
    assert {r.doc_id: ids.index(r.component_id) for r in rows} == dict(zip(ids, plain_groups([prints[i] for i in ids], 2)))
