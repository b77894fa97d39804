"""Core numbers against peeling a graph from its fringe."""

import random

from mailsift.operators.cores import core_correspondents


def peeled(pairs):
    near = {}
    for a, b in pairs:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    sizes, core, k = {v: len(n) for v, n in near.items()}, {}, 0
    left = {v: set(n) for v, n in near.items()}
    while left:
        v = min(left, key=lambda v: len(left[v]))
        k = max(k, len(left[v]))
        core[v] = k
        for n in left.pop(v):
            left[n].discard(v)
    return {(v, sizes[v], core[v]) for v in near}


def test_equals_peeling(spark):
    random.seed(2)
    pairs = [(f"a{random.randint(0, 60)}", f"a{random.randint(0, 60)}") for _ in range(300)]
    # A sender of mass mailings, a chain of people, and a tight group.
    pairs += [("hub", f"reader{i}") for i in range(300)] + [(f"c{i}", f"c{i + 1}") for i in range(12)] + [(f"g{i}", f"g{j}") for i in range(8) for j in range(8)]
    edges = spark.createDataFrame([*pairs, *pairs[:20], (None, "a1"), ("a1", None)], "sender string, recipient string")
    assert set(map(tuple, core_correspondents(edges).collect())) == peeled(pairs)
    assert core_correspondents(edges.limit(0)).collect() == []
