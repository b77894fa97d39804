"""Groups of messages with nearly the same body, by MinHash signatures and exact comparison."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.operators.graph import component_roots
from mailsift.operators.text import word_array
from mailsift.session import small_arrow_batches, stored

#: Words in a row that are compared as one, and how alike two bodies of a link are at least.
SHINGLE, ALIKE = 5, 0.7
#: Two bodies meet if all minima of a band agree: nearly always at a similarity of 0.9.
BANDS, ROWS = 10, 6


def _bands(shingles: Column) -> Column:
    """One hash per band, of the band and the smallest values of its hash functions over all shingles."""
    factors = np.random.default_rng(1).integers(1 << 62, size=BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    @F.arrow_udf("array<long>")
    def of(sets: pa.Array) -> pa.Array:
        found = np.empty((len(sets), BANDS), np.int64)
        for k, hashes in enumerate(sets):
            h = hashes.values.to_numpy(zero_copy_only=False).view(np.uint64)
            lowest = np.array([((h * f) >> np.uint64(11)).min() for f in factors]).reshape(BANDS, ROWS)
            mixed = np.arange(BANDS, dtype=np.uint64)
            for column in lowest.T:
                mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
            found[k] = mixed.view(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(0, found.size + 1, BANDS), pa.int32()), pa.array(found.ravel()))

    return of(shingles)


def _linked(waiting: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b, similarity) between texts at least ALIKE, from their bands (uuid, key) and (uuid, shingles); a < b.

    Texts of one key are compared with the smallest uuid among them. Those unlike it are
    compared with the smallest among themselves, and so on. So each text has few comparisons,
    however many copies there are. Each round goes on with the shingles of what it compares only.
    """
    found = None
    while True:
        first = waiting.groupBy("key").agg(F.min("uuid").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
        met = stored(waiting.join(first, "key").where("uuid <> first").select("uuid", "key", "first"), "near-copies-met")
        if met.isEmpty():
            return found if found is not None else met.select(F.col("first").alias("a"), F.col("uuid").alias("b"), F.lit(0.0).alias("similarity"))
        pairs = stored(met.select("uuid", "first").distinct(), "near-copies-pairs")
        if found is not None:
            texts = stored(texts.join(pairs.select(F.explode(F.array("uuid", "first")).alias("uuid")), "uuid", "left_semi"), "body-shingles")
        both = pairs.join(texts, "uuid").join(texts.select(F.col("uuid").alias("first"), F.col("shingles").alias("other")), "first")
        common = F.size(F.array_intersect("shingles", "other"))
        similarity = common / (F.size("shingles") + F.size("other") - common)
        links = stored(both.select(F.col("first").alias("a"), F.col("uuid").alias("b"), similarity.alias("similarity")).where(F.col("similarity") >= ALIKE), "near-copies")
        found = links if found is None else stored(found.union(links).distinct(), "near-copies")
        waiting = met.join(links.select(F.col("a").alias("first"), F.col("b").alias("uuid")), ["uuid", "first"], "left_anti").select("uuid", "key")


def _split(mail: DataFrame) -> DataFrame:
    """(uuid, w): the lower-cased words of every body that has enough of them."""
    words = F.transform(word_array(F.coalesce("body", F.lit(""))), lambda w: F.lower(w))
    return mail.select("uuid", words.alias("w")).where(F.size("w") >= SHINGLE)


def _candidates(texts: DataFrame) -> DataFrame:
    """(uuid, key) for the bands that a text shares with another; the keys alone tell which these are."""
    keys = texts.select(F.col("own").alias("uuid"), F.explode("bands").alias("key"))
    shared = stored(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"), "bands-shared")
    return stored(keys.join(shared, "key", "left_semi"), "bands")


def near_duplicate_messages(mail: DataFrame) -> DataFrame:
    """(uuid, representative, members, match, similarity) for every message in a group of near copies.

    Bodies are compared as sets of five consecutive words, without case and punctuation; shorter
    ones are left out. A group is named by its smallest uuid. ``match`` is a member at least 0.7 alike,
    and leads step by step to the representative, which has none itself. Equal texts always share a
    group; texts that are 0.9 alike do but for one pair in hundreds.
    """
    small_arrow_batches(mail.sparkSession)
    places = F.sequence(F.lit(1), F.size("w") - SHINGLE + 1)
    shingles = F.array_distinct(F.transform(places, lambda i: F.xxhash64(F.array_join(F.slice("w", i, SHINGLE), " "))))
    digest = F.unhex(F.sha2(F.array_join("w", " "), 256))
    named = stored(_split(mail).select("uuid", digest.alias("text"), _bands(shingles).alias("bands")), "body-digests")
    texts = stored(named.groupBy("text").agg(F.min("uuid").alias("own"), F.first("bands").alias("bands")), "body-texts")
    waiting = _candidates(texts)
    chosen = mail.select("uuid", "body").join(stored(waiting.select("uuid").distinct(), "bodies-compared"), "uuid", "left_semi")
    links = _linked(waiting, stored(_split(chosen).select("uuid", shingles.alias("shingles")), "body-shingles"))
    links = stored(links, "near-copies")
    roots = stored(component_roots(links.select("a", "b")), "near-copy-groups")
    ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "similarity"))
    # From each group's representative outwards: what is reached next matches what reached it.
    reached = edge = roots.where("node = root").select(F.col("node").alias("own"), F.lit(None).cast("string").alias("match"), F.lit(None).cast("double").alias("similarity"))
    while not edge.isEmpty():
        steps = ways.join(edge.select(F.col("own").alias("a")), "a").join(reached.select(F.col("own").alias("b")), "b", "left_anti")
        best = F.max_by(F.struct(F.col("a").alias("match"), "similarity"), F.struct("similarity", "a")).alias("m")
        edge = stored(steps.groupBy(F.col("b").alias("own")).agg(best).select("own", "m.*"), "near-copy-matches")
        reached = reached.union(edge)
    grouped = texts.drop("bands").join(reached, "own", "left").join(roots.withColumnsRenamed({"node": "own"}), "own", "left")
    every = named.drop("bands").join(grouped, "text").withColumn("representative", F.coalesce("root", "own"))
    sizes = every.groupBy("representative").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    copy = F.col("uuid") != F.col("own")
    match, similarity = F.when(copy, F.col("own")).otherwise(F.col("match")), F.when(copy, 1.0).otherwise(F.col("similarity"))
    return every.join(sizes, "representative").select("uuid", "representative", "members", match.alias("match"), similarity.alias("similarity"))
