"""Prefix trie of conversations: which openings are shared, and what sharing them saves.

The trie is a z-fast trie. Paths without a fork are one node. A node is hashed once, at its handle:
the depth on its edge that is divisible by the highest power of two. A search over such depths
finds where a conversation leaves the trie with about log2(turns) look-ups.

Conversations go in by batches. The first is a sample, whose trie every task gets. What leaves that
trie at one place with one next turn makes a subtree of its own, which no other conversation
reaches: tasks build these from whole groups. Openings that very many conversations share are in the
sample's trie, and for these only counts are added up, so that none gathers in one task.
"""

import hashlib
import itertools
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.session import stored

#: Bytes of the digest that stands for a sequence of turns.
WIDTH = 16
ROOT = bytes(WIDTH)
#: Conversations in a sample, and how many turns of each; later samples take in twice as many turns.
SAMPLE, SAMPLE_TURNS = 2_000, 32
#: Conversations that may leave the trie at one place with one next turn before the trie grows there.
CROWD = 20_000
#: Conversations whose subtrees a task builds together.
TOGETHER = 2_000
#: Conversation ids put together in one row before they are digested.
IDS_TOGETHER = 10_000
NO_ENDS = hashlib.sha256().hexdigest()
OPENING = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def two_fattest(low: int, high: int) -> int:
    """The number above ``low``, up to ``high``, that is divisible by the highest power of two."""
    return high >> (shift := (low ^ high).bit_length() - 1) << shift


class Trie:
    """A z-fast trie of paths; a path holds a digest of WIDTH bytes for the turns up to each depth.

    Node k covers the depths from ``above[k]``, exclusive, to ``extent[k]`` of ``path[k]``.
    """

    def __init__(self):
        self.above, self.extent, self.path = [0], [0], [b""]
        self.parent, self.children = [0], [{}]
        self.ends: list[list[int]] = [[]]
        self.handles: dict[bytes, int] = {}

    def _handle(self, node: int) -> bytes:
        return prefix(self.path[node], two_fattest(self.above[node], self.extent[node]))

    def locate(self, path: bytes) -> tuple[int, int]:
        """The node where ``path`` leaves the trie (or ends), and after how many turns it does."""
        node, low, high = 0, 0, len(path) // WIDTH
        turns = high
        while low < high:
            middle = two_fattest(low, high)
            found = self.handles.get(prefix(path, middle))
            if found is None:
                high = middle - 1
            else:
                node, low = found, self.extent[found]
        if self.extent[node] < turns and prefix(path, self.extent[node]) == prefix(self.path[node], self.extent[node]):
            node = self.children[node].get(prefix(path, self.extent[node] + 1), node)
        low, high = self.above[node], min(self.extent[node], turns)
        while low < high:
            middle = (low + high + 1) // 2
            if prefix(path, middle) == prefix(self.path[node], middle):
                low = middle
            else:
                high = middle - 1
        return node, low

    def _add(self, parent: int, above: int, extent: int, path: bytes) -> int:
        node = len(self.extent)
        for values, value in zip((self.above, self.extent, self.path, self.parent, self.children, self.ends), (above, extent, path, parent, {}, [])):
            values.append(value)
        self.children[parent][prefix(path, above + 1)] = node
        self.handles[self._handle(node)] = node
        return node

    def _fork(self, node: int, depth: int) -> int:
        """The node that ends at ``depth`` on the edge of ``node``, which is parted there if need be."""
        if depth == self.extent[node]:
            return node
        del self.handles[self._handle(node)]
        upper = self._add(self.parent[node], self.above[node], depth, self.path[node])
        self.above[node], self.parent[node] = depth, upper
        self.children[upper][prefix(self.path[node], depth + 1)] = node
        self.handles[self._handle(node)] = node
        return upper

    def insert(self, paths: list[tuple[bytes, int]]) -> None:
        """Add a batch of paths, each with the id of its conversation.

        All paths are located first. Of those that leave at one place with one turn, the longest
        becomes a node; the others are located again, and by then mostly lie on its edge.
        """
        waiting = sorted(paths, key=lambda p: -len(p[0]))
        while waiting:
            leaving = defaultdict(list)
            for path, conversation in waiting:
                node, depth = self.locate(path)
                leaving[node, depth].append((path, conversation))
            waiting, lower = [], {}
            # From the deepest place up, since parting an edge leaves its lower part with the node.
            for node, depth in sorted(leaving, key=lambda place: -place[1]):
                fork = lower[node] = self._fork(lower.get(node, node), depth)
                for path, conversation in leaving[node, depth]:
                    if len(path) == depth * WIDTH:
                        self.ends[fork].append(conversation)
                    elif prefix(path, depth + 1) in self.children[fork]:
                        waiting.append((path, conversation))
                    else:
                        self.ends[self._add(fork, depth, len(path) // WIDTH, path)].append(conversation)

    def downwards(self) -> list[int]:
        return sorted(range(len(self.extent)), key=self.extent.__getitem__)


def prefix(path: bytes, depth: int) -> bytes:
    """The digest of a path's first turns."""
    return path[(depth - 1) * WIDTH : depth * WIDTH] if depth else ROOT


def digest_of(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest() if ids else NO_ENDS


def subtrees(rows: list[tuple]) -> Iterator[tuple]:
    """Nodes below the sample's trie, from all conversations (id, path, lengths, depth) of some groups.

    ``depth`` is where a conversation left the sample's trie; its nodes up to there are not returned.
    A node right below that place names it in its first column, which is null for the others.
    """
    trie = Trie()
    trie.insert([(path, id) for id, path, _, _ in rows])
    of = {path: (lengths, left) for _, path, lengths, left in rows}
    order = trie.downwards()
    smallest, members, leaves, saved = ([0] * len(order) for _ in range(4))
    nodes = []
    for k in reversed(order[1:]):
        lengths, left = of[trie.path[k]]
        children, ends = list(trie.children[k].values()), trie.ends[k]
        smallest[k] = min(itertools.chain(ends, (smallest[c] for c in children)))
        members[k] = len(ends) + sum(members[c] for c in children)
        leaves[k] = sum(leaves[c] for c in children) or 1
        saved[k] = sum(saved[c] for c in children)
        top = max(trie.above[k], left)
        for depth in range(trie.extent[k], top, -1):
            saved[k] += (members[k] - 1) * lengths[depth - 1]
            at_end = depth == trie.extent[k]
            nodes.append((k, depth, left, saved[k], len(children) if at_end else 1, digest_of(ends) if at_end else NO_ENDS))
    for k, depth, left, below, children, ends in nodes:
        hangs = prefix(trie.path[k], left) if depth == left + 1 else None
        parent = k if depth - 1 > trie.above[k] else trie.parent[k]
        yield hangs, smallest[k], depth, smallest[parent] if hangs is None else None, members[k], children, leaves[k], below, ends


def _paths(turns: DataFrame, ids: DataFrame | None, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """(id, path, lengths): the digests of each conversation's openings, and its texts' lengths."""
    spoken = [F.coalesce(c, F.lit("")) for c in (role, text)]
    said = F.unhex(F.md5(F.concat(F.length(spoken[0]).cast("string"), F.lit(" "), *spoken)))
    row = F.struct(F.col(turn).alias("turn"), said.alias("said"), F.length(spoken[1]).cast("long").alias("length"))
    rows = turns.select(F.col(conversation).cast("long").alias("id"), row.alias("row"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col(conversation).cast("long").alias("id")), allowMissingColumns=True)
    # Nulls are not collected, so a conversation without turns gets an empty list.
    listed = rows.where("id is not null").groupBy("id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    @F.arrow_udf("binary")
    def openings(said: pa.Array) -> pa.Array:
        def path(digests: list[bytes]) -> bytes:
            steps = itertools.accumulate(digests, lambda before, turn: hashlib.md5(before + turn).digest(), initial=ROOT)
            return b"".join(itertools.islice(steps, 1, None))

        return pa.array([path(s.as_py()) for s in said], pa.binary())

    return listed.select("id", openings(F.col("rows.said")).alias("path"), F.col("rows.length").alias("lengths"))


def _exits(path: Column, trie: Trie) -> Column:
    """Where each path leaves the trie: ``place`` and ``depth``, and as ``group`` the opening one turn longer.

    The group is null for conversations that end within the trie.
    """

    @F.arrow_udf("struct<place:binary,depth:int,group:binary>")
    def exits(paths: pa.Array) -> pa.Array:
        rows = []
        for path in paths.to_pylist():
            depth = trie.locate(path)[1]
            rows.append((prefix(path, depth), depth, prefix(path, depth + 1) or None))
        columns = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 3, (pa.binary(), pa.int32(), pa.binary()))]
        return pa.StructArray.from_arrays(columns, ["place", "depth", "group"])

    return exits(path)


def _shared_openings(paths: DataFrame) -> tuple[Trie, dict[bytes, list[int]], DataFrame]:
    """A trie of sampled openings, their texts' lengths, and all conversations with where they leave it.

    Where more than CROWD conversations leave it with one turn, these are sampled in turn and
    the trie grows there, deeper each time. Samples only decide where conversations part: each of
    them is counted in full.
    """
    trie, lengths, turns, waiting, settled = Trie(), {}, SAMPLE_TURNS, paths, None
    while True:
        openings = waiting.select("id", F.substring("path", 1, turns * WIDTH).alias("path"), F.slice("lengths", 1, turns).alias("lengths"))
        sample = {bytes(r.path): r.lengths for r in openings.orderBy(F.xxhash64("id")).limit(SAMPLE).collect()}
        trie.insert([(path, 0) for path in sample])
        lengths |= sample
        left = stored(waiting.select("*", _exits(F.col("path"), trie).alias("exit")).select("id", "path", "lengths", "exit.*"), "conversation-exits")
        groups = left.where("group is not null").groupBy("group").agg(F.count(F.lit(1)).alias("n"))
        groups = stored(groups.where(F.col("n") > CROWD).select("group"), "crowded-openings")
        if groups.isEmpty():
            return trie, lengths, left if settled is None else settled.union(left)
        ready = left.join(groups, "group", "left_anti").select(left.columns)
        settled = ready if settled is None else settled.union(ready)
        waiting = left.join(groups, "group", "left_semi").select("id", "path", "lengths")
        turns *= 2


def _ends(ending: DataFrame) -> DataFrame:
    """(node, ends_sha256): digest of the sorted ids of all conversations that end at a node.

    The ids of a node may fill many tasks: these put them together piece by piece, and the
    pieces, far fewer, go through the digest one after another.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        for node, of_node in itertools.groupby(rows, key=lambda row: row[0]):
            while ids := [id for _, id in itertools.islice(of_node, IDS_TOGETHER)]:
                yield pa.RecordBatch.from_pydict({"node": [node], "first": [ids[0]], "ids": [",".join(map(str, ids))]})

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()))
        for node, pieces in itertools.groupby(rows, key=lambda row: row[0]):
            digest = hashlib.sha256(next(pieces)[1].encode())
            for _, ids in pieces:
                digest.update(f",{ids}".encode())
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})

    pieces = ending.select("node", "id").repartitionByRange("node", "id").sortWithinPartitions("node", "id").mapInArrow(joined, "node binary, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digested, "node binary, ends_sha256 string")


def _lower_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the subtrees, from conversations sorted by group."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    names, held = ["hangs_from", *(c.split()[0] for c in OPENING.split(", "))], []
    for _, group in itertools.chain(itertools.groupby(rows, key=lambda row: row[0]), [(None, None)]):
        if held and (group is None or len(held) >= TOGETHER):
            nodes = subtrees(held)
            while part := list(itertools.islice(nodes, 10_000)):
                types = [pa.binary(), *[pa.int64()] * 7, pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)
            held = []
        held += [row[1:] for row in group or ()]


def _upper_nodes(trie: Trie, lengths: dict[bytes, list[int]], left: DataFrame, lower: DataFrame) -> list[tuple]:
    """Nodes of the sample's trie, from counts of what ends in it and what hangs from it.

    What comes to the driver is bounded by the size of the samples.
    """
    ended = left.where("group is null").select(F.col("place").alias("node"), "id")
    counts = ended.groupBy("node").agg(F.min("id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).join(_ends(ended), "node")
    ends = {bytes(r.node): r for r in counts.collect()}
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_leaves", "saved_tokens")]
    hanging = lower.where("hangs_from is not null").groupBy("hangs_from").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_children"), *sums)
    hanging = {bytes(r.hangs_from): r for r in hanging.collect()}
    nodes: dict[bytes, tuple] = {}
    for k in reversed(trie.downwards()):
        below = [nodes[first] for first in trie.children[k]]
        path = trie.path[k]
        for depth in range(trie.extent[k], trie.above[k] if k else -1, -1):
            node = prefix(path, depth)
            end, hangs = ends.get(node), hanging.get(node)
            conversation = min([n[1] for n in below] + [r.conv_id for r in (end, hangs) if r])
            members = sum(n[3] for n in below) + sum(r.n_convs for r in (end, hangs) if r)
            leaves = sum(n[5] for n in below) + (hangs.n_leaves if hangs else 0)
            saved = sum(n[6] for n in below) + (hangs.saved_tokens if hangs else 0)
            saved += (members - 1) * lengths[path][depth - 1] if depth else 0
            parent = prefix(path, depth - 1) if depth else None
            nodes[node] = (parent, conversation, depth, members, len(below) + (hangs.n_children if hangs else 0), leaves or 1, saved, end.ends_sha256 if end else NO_ENDS)
            below = [nodes[node]]
    return [(node, conversation, depth, nodes[parent][1] if parent else None, *rest) for node, (parent, conversation, depth, *rest) in nodes.items()]


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for every distinct opening (first turns, none at all included) of the conversations.

    ``conv_id`` is the smallest id of the conversations that begin so, ``n_convs`` their number, and
    ``ends_sha256`` a digest of the ids of those that end there. ``parent_conv_id`` is the parent's
    ``conv_id``; ``n_children`` counts the openings that are one turn longer, ``n_leaves`` the
    longest ones below, and ``saved_tokens`` the characters that storing each opening once saves
    from there on.

    Turns are ordered by number, those without one first and equal ones by a digest. A null role
    or text is empty, repeated rows are repeated turns, and rows without a conversation are left
    out. ``ids`` may name conversations that have no turns. Without conversations there are no rows.
    A conversation's texts never meet: its turns are held together as digests.
    """
    paths = stored(_paths(turns, ids, conversation, turn, role, text), "conversation-openings")
    if paths.isEmpty():
        return paths.sparkSession.createDataFrame([], OPENING)
    trie, lengths, left = _shared_openings(paths)
    grouped = left.where("group is not null").select("group", "id", "path", "lengths", "depth")
    schema = f"hangs_from binary, {OPENING}"
    lower = stored(grouped.repartition("group").sortWithinPartitions("group").mapInArrow(_lower_nodes, schema), "conversation-nodes")
    upper = paths.sparkSession.createDataFrame(_upper_nodes(trie, lengths, left, lower), f"node binary, {OPENING}")
    above = F.broadcast(upper.select(F.col("node").alias("hangs_from"), F.col("conv_id").alias("above")))
    hung = lower.join(above, "hangs_from", "left").withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id"))
    return upper.drop("node").unionByName(hung.drop("hangs_from", "above"))
