"""Near-duplicate groups by SimHash fingerprints, compared with bit-sliced counters.

Two fingerprints that differ in at most ``radius`` of their 64 bits agree in at least
``8 - radius`` of their 8 bytes. Every distinct fingerprint is filed under each choice of that
many bytes, so every close pair meets under some key, and a key that fixes all but two bytes can
never hold more than 65,536 fingerprints. What meets is compared in blocks: one bit plane per
fingerprint bit, 64 fingerprints to a machine word, differences added up by carry-save counters.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.operators.graph import component_roots
from mailsift.session import small_arrow_batches, stored

BITS = 64
#: Fingerprints compared with one another at once.
BLOCK = 1024
#: Shingles whose bits are counted at once.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text: each bit is 1 if it is set in over half of the shingles' hashes.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else iter([b" ".join(words)])
    n, ones = 0, np.zeros(BITS, np.int64)
    while len(part := np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in itertools.islice(shingles, SHINGLES_AT_ONCE)), "<u8")):
        n += len(part)
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """Fingerprint (long) of each text; a null text counts as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in texts.cast(pa.binary())], pa.int64())

    return of(text)


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Plane k holds bit k of every fingerprint, 64 fingerprints to a word."""
    bits = np.zeros((-(-len(prints) // 64) * 64, BITS), np.uint8)
    bits[: len(prints)] = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def over_radius(counter: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose binary counter (lowest digit first) is above ``radius``."""
    above, equal = np.zeros_like(counter[0]), ~np.zeros_like(counter[0])
    for k in reversed(range(len(counter))):
        if radius >> k & 1:
            equal &= counter[k]
        else:
            above |= equal & counter[k]
            equal &= ~counter[k]
    return above


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in left, in right) of all fingerprints at most ``radius`` bits apart.

    Planes are added two at a time: each lane's carry-save counter takes in two difference bits
    and passes one carry up. Lanes that have gone past the radius stay marked; rows of the
    block are abandoned as soon as all their lanes are, and the block with its last row.
    """
    planes = bit_planes(right)
    spare = np.full(planes.shape[1], 0, np.uint64)
    if len(right) % 64:
        spare[-1] = ~np.uint64(0) << np.uint64(len(right) % 64)
    rows, own = np.arange(len(left)), bit_planes(left)
    lanes = np.unpackbits(own.view(np.uint8), axis=1, bitorder="little")[:, : len(left)]
    masks = np.where(lanes.astype(bool), ~np.uint64(0), np.uint64(0))
    past = np.repeat(spare[None], len(left), axis=0)
    counter = [np.zeros_like(past) for _ in range(radius.bit_length() + 1)]
    for k in range(0, BITS, 2):
        a, b = planes[k] ^ masks[k, rows, None], planes[k + 1] ^ masks[k + 1, rows, None]
        half = a ^ b
        carry = a & b | half & counter[0]
        counter[0] = half ^ counter[0]
        for i in range(1, len(counter)):
            counter[i], carry = counter[i] ^ carry, counter[i] & carry
        past |= carry
        if k % 8 == 6:
            past |= over_radius(counter, radius)
            alive = (past != ~np.uint64(0)).any(axis=1)
            if not alive.all():
                rows, past, counter = rows[alive], past[alive], [c[alive] for c in counter]
                if not len(rows):
                    break
    i, j = np.nonzero(np.unpackbits((~past).view(np.uint8), axis=1, bitorder="little"))
    return rows[i], j


def links(prints: np.ndarray, radius: int) -> np.ndarray:
    """Close pairs among fingerprints, as rows (smaller, larger), without a print's pair with itself."""
    found = [np.empty((0, 2), np.int64)]
    for start in range(0, len(prints), BLOCK):
        left = prints[start : start + BLOCK]
        for other in range(start, len(prints), BLOCK):
            right = prints[other : other + BLOCK]
            i, j = close_pairs(left, right, radius)
            pair = np.stack([left[i], right[j]], axis=1)
            found.append(pair[pair[:, 0] < pair[:, 1]] if other == start else np.sort(pair[pair[:, 0] != pair[:, 1]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def _meeting(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links among rows (choice, key, fingerprint) sorted by choice and key.

    Fingerprints of several keys share a block: a close pair is a link wherever it is found.
    What is held back between batches is the last key's fingerprints and less than a block.
    """
    held = np.empty((0, 3), np.int64)
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            held = np.concatenate([held, np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)])
        if not len(held) or batch is not None and len(held) < 8 * BLOCK:
            continue
        new = np.flatnonzero(np.concatenate([[True], (held[1:, :2] != held[:-1, :2]).any(axis=1)]))
        end = len(held) if batch is None else int(new[-1])
        sizes = np.diff([*new, len(held)])
        met = np.repeat(sizes > 1, sizes)[:end]
        starts = np.repeat(new, sizes)[:end][met]
        prints = held[:end, 2][met]
        held = held[end:]
        first = 0
        while first < len(prints):
            # The block ends with a key, so that no key's fingerprints are parted.
            last = first + BLOCK
            last = len(prints) if last >= len(prints) else int(np.searchsorted(starts, starts[last - 1], "right"))
            pairs = links(np.unique(prints[first:last]), radius)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
            first = last


def linked_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints at most ``radius`` bits apart, from a column ``fingerprint``.

    Every close pair is returned; each fingerprint has a bounded number of them (2,080 for two
    bits). Filing multiplies the distinct fingerprints, 8 bytes each, by 28 for two bits.
    """
    if not 0 <= radius < 8:
        raise ValueError("the radius must lie between 0 and 7 bits")
    kept = [sum(0xFF << 8 * b for b in choice) for choice in itertools.combinations(range(8), 8 - radius)]
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(int(np.uint64(m).view(np.int64)))) for m in kept])
    filed = prints.select("fingerprint").distinct().select(F.posexplode(keys).alias("choice", "key"), "fingerprint")
    filed = filed.select(F.col("choice").cast("long").alias("choice"), "key", "fingerprint")
    met = filed.repartition("choice", "key").sortWithinPartitions("choice", "key")
    return met.mapInArrow(lambda batches: _meeting(batches, radius), "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int, radius: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, fingerprint, component_id): each document's group, named by its smallest id.

    Documents are linked when their fingerprints differ in at most ``radius`` bits, and a group
    is everything reachable over links. Repeated rows stay repeated. A row without an id has a
    fingerprint and links others, but names no group; a group of such rows alone has none.
    Only ids and fingerprints are shuffled. Equal fingerprints are one node of the graph.
    """
    small_arrow_batches(docs.sparkSession)
    prints = stored(docs.select(F.col(id).alias("id"), fingerprints(F.col(text), shingle).alias("fingerprint")), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    first = stored(first, "distinct-fingerprints")
    roots = component_roots(linked_fingerprints(first, radius)).withColumnsRenamed({"node": "fingerprint"})
    rooted = stored(first.join(roots, "fingerprint", "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "rooted")
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(rooted.join(named, "root").select("fingerprint", "component_id"), "named-fingerprints")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id), "fingerprint", "component_id")
