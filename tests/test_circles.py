"""Circles: every address once, never across separate parts, and a high modularity."""

from collections import Counter, defaultdict

from mailsift import jobs
from mailsift.operators import circles, graph


def modularity(edges, circle):
    w, inside, ends = 0, Counter(), Counter()
    for a, b, n in edges:
        if a != b:
            w += n
            ends[circle[a]] += n
            ends[circle[b]] += n
            inside[circle[a]] += n * (circle[a] == circle[b])
    return sum(inside[c] / w - (ends[c] / (2 * w)) ** 2 for c in ends)


def check(rows, edges):
    found = {r.address: r.circle for r in rows}
    members = defaultdict(list)
    for a, c in found.items():
        members[c].append(a)
    assert len(found) == len(rows) and set(found) == {x for a, b, _ in edges if a != b for x in (a, b)}
    assert all(c == min(m) for c, m in members.items()) and all(r.members == len(members[r.circle]) for r in rows)
    return found


def test_cliques_joined_by_single_letters(spark):
    edges = [(f"c{c}-{i}", f"c{c}-{j}", 5) for c in range(6) for i in range(5) for j in range(5) if i < j]
    edges += [(f"c{c}-0", f"c{c + 1}-1", 1) for c in range(4)] + [("alone", "alone", 9)]
    frame = spark.createDataFrame(edges, "sender string, recipient string, messages long")
    found = check(circles.correspondent_circles(frame).collect(), edges)
    assert all(found[f"c{c}-{i}"] == f"c{c}-0" for c in range(6) for i in range(5))
    assert circles.correspondent_circles(frame.limit(0)).count() == 0


def test_stored_mail(spark, tables):
    folder = tables("sf0.01")
    mail = spark.read.parquet(f"{folder}/mail_threads.parquet")
    edges = [tuple(r) for r in graph.communication_edges(mail).collect()]
    found = check(jobs.correspondent_circles(spark, folder).collect(), edges)
    assert len(found) < 100 or modularity(edges, found) >= 0.6
