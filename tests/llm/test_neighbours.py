"""Nearest neighbours against brute force: exact with factor one, recall with larger ones."""

import numpy as np
import pytest

from mailsift.llm import neighbours, queries


def brute_force(vectors, queries_, k):
    out = {}
    for q, v in queries_:
        scored = sorted((-float(np.dot(v, w)), i) for i, w in vectors if i != q)
        out[q] = [(i, round(-s, 9)) for s, i in scored[:k]]
    return out


def collected(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
        assert r.rank == len(out[r.query_id])
    return out


def test_exact_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 300)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 40)
    monkeypatch.setattr(neighbours, "LEAF", 20)
    rng = np.random.default_rng(3)
    # Whole numbers give many ties; a fifth of the vectors are equal; lengths differ widely.
    data = [(i, rng.integers(-3, 4, 3).astype(float) * (1 + i % 4)) if i % 5 else (i, np.array([1.0, 2.0, 3.0])) for i in range(1000)]
    good = [(i, v) for i, v in data if v.any()]
    odd = [(2000, None), (2001, [0.0, 0.0, 0.0]), (2002, [float("nan"), 1.0, 1.0]), (2003, [float("inf"), 1.0, 1.0]), (2004, [None, 1.0, 1.0]), (2005, []), (None, [9.0, 9.0, 9.0])]
    rows = [(i, v.tolist(), 1) for i, v in data] + [(*r, 1) for r in odd] + [(1, data[1][1].tolist(), 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    got = collected(neighbours.nearest(table, table.where("vec_id % 10 = 0 or vec_id > 1990"), 7))
    assert got == brute_force(good, [(i, v) for i, v in good if i % 10 == 0], 7)


def test_few_vectors_other_lengths_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [1.0]), (4, [2.0])], "vec_id long, embedding array<float>")
    assert collected(neighbours.nearest(table, table, 5)) == {1: [(2, 0.5)], 2: [(1, 0.5)], 3: [(4, 2.0)], 4: [(3, 2.0)]}
    assert neighbours.nearest(table.limit(0), table, 5).count() == neighbours.nearest(table, table.limit(0), 5).count() == 0


def test_recall_on_stored_vectors(spark, tables):
    rows = spark.read.parquet(f"{tables('sf0.1')}/embeddings.parquet").collect()
    data = [(r.vec_id, np.array(r.embedding, float)) for r in rows]
    want = brute_force(data, [(i, v) for i, v in data if i % 20 == 0], 20)
    got = collected(queries.nearest_vectors(spark, tables("sf0.1")))
    hits = sum(len({i for i, _ in want[q]} & {i for i, _ in got[q]}) for q in want)
    assert set(got) == set(want) and hits >= 0.97 * 20 * len(want)


def test_recall_on_vectors_of_mixed_length(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(6000, 32))
    vectors *= (rng.lognormal(sigma=0.3, size=6000) / np.linalg.norm(vectors, axis=1))[:, None]
    vectors[7] *= 5 / np.linalg.norm(vectors[7])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    scores = vectors[::20] @ vectors.T
    scores[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    want = {20 * i: set(best) for i, best in enumerate(np.argsort(-scores, axis=1)[:, :20].tolist())}
    got = collected(queries.nearest_vectors(spark, str(tmp_path)))
    assert {q: {i for i, _ in found} for q, found in got.items()} == want
