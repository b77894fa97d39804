"""The conversation trie against plain dictionaries of prefixes."""

import hashlib
import random
from collections import defaultdict

import pytest

from mailsift.llm import conversation_trie as trie


def path_of(turns):
    return b"".join(hashlib.md5(repr(turns[:i]).encode()).digest() for i in range(1, len(turns) + 1))


def test_batches_are_located_and_inserted():
    random.seed(1)
    for _ in range(100):
        lengths = [0, 1, 2, 3, 5, 9, 17, 30]
        sequences = [[random.choice("ab") for _ in range(random.choice(lengths))] for _ in range(random.randint(1, 60))]
        sequences += [s[: random.randint(0, len(s))] + [random.choice("abc")] * random.randint(0, 4) for s in sequences]
        built, done = trie.Trie(), []
        while len(done) < len(sequences):
            batch = sequences[len(done) : len(done) + random.randint(1, 30)]
            done += batch
            built.insert([(path_of(s), k) for k, s in enumerate(batch)])
            known = {tuple(s[:k]) for s in done for k in range(len(s) + 1)}
            for s in [*random.choices(sequences, k=5), [random.choice("abc") for _ in range(12)]]:
                node, depth = built.locate(path_of(s))
                assert depth == max(k for k in range(len(s) + 1) if tuple(s[:k]) in known)
                assert built.above[node] <= depth <= built.extent[node]
        assert sum(e - a for e, a in zip(built.extent, built.above)) == len(known) - 1
        assert sum(map(len, built.ends)) == len(sequences)


def expected(conversations):
    """Every node of the trie by brute force, from {id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for id, turns in conversations.items():
        ends[tuple(turns)].append(id)
        for k in range(len(turns) + 1):
            members[tuple(turns[:k])].append(id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = []
    for node, ids in members.items():
        below, leaves, saved = [node], 0, 0
        while below:
            n = below.pop()
            below += children[n]
            leaves += not children[n]
            saved += (len(members[n]) - 1) * len(n[-1][1]) if n else 0
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(ids), len(node), parent, len(ids), len(children[node]), leaves, saved, digest))
    return sorted(rows, key=str)


COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def made_up(seed, count, choices="ab"):
    """Conversations made up for the test, many of them with common openings."""
    random.seed(seed)
    turn = lambda: (random.choice(["user", "assistant"]), random.choice(choices) * random.randint(0, 2))
    return {3 * k: [turn() for _ in range(random.choice([0, 1, 2, 4, 9]))] for k in range(count)}


@pytest.mark.parametrize("sample, crowd, together, ids", [(2000, 20000, 2000, 10000), (9, 12, 2, 2)])
def test_equals_brute_force(spark, monkeypatch, sample, crowd, together, ids):
    for name, value in [("SAMPLE", sample), ("SAMPLE_TURNS", 3 if crowd < 99 else 32), ("CROWD", crowd), ("TOGETHER", together), ("IDS_TOGETHER", ids)]:
        monkeypatch.setattr(trie, name, value)
    conversations = made_up(7, 120)
    # A third of all conversations are one and the same, and one is much longer than the rest.
    conversations |= {1000 + k: [("user", "hello"), ("assistant", "é\U0001f600")] for k in range(60)}
    conversations[5000] = [("user", "hello")] * 700
    rows = [(id, k, role, text) for id, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(id,) for id in conversations], "conv_id long")
    got = trie.conversation_trie(turns, ids).select(COLUMNS).collect()
    assert sorted(map(tuple, got), key=str) == expected(conversations)


def test_odd_rows_and_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string, depth string"
    rows = [(1, None, None, None, "x"), (1, 0, "user", "a", "x"), (1, 0, "user", "a", "x"), (2, 5, "", "", None), (2, 9, "user", "a", None), (None, 0, "user", "a", None)]
    got = trie.conversation_trie(spark.createDataFrame(rows, schema)).select(COLUMNS).collect()
    meant = {1: [("", ""), ("user", "a"), ("user", "a")], 2: [("", ""), ("user", "a")]}
    assert sorted(map(tuple, got), key=str) == expected(meant)
    assert trie.conversation_trie(spark.createDataFrame([], schema)).collect() == []
