"""Circles of people who write mostly to one another, by distributed modularity optimisation.

Every address starts as a circle of its own. In each round half of the addresses, chosen anew by a
hash, join the neighbouring circle that raises modularity most; half at a time, because addresses
that swap places at once would never settle. When rounds stop helping, circles become the nodes of a
smaller graph and the same is done with them, until that does not help either (Blondel et al., 2008).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.session import checkpoint_root, stored

#: Gain in modularity below which a level, or the whole search, ends.
SETTLED = 1e-4


def _modularity(links: DataFrame, circles: DataFrame, total: float) -> float:
    """Modularity of ``circles`` (node, circle) over ``links`` (u, v, w), each link both ways."""
    own, other = circles.toDF("u", "a"), circles.toDF("v", "b")
    ends = links.join(own, "u").join(other, "v").groupBy("a").agg(F.sum("w").alias("d"), F.sum(F.when(F.col("a") == F.col("b"), F.col("w")).otherwise(0)).alias("i"))
    return ends.agg(F.sum(F.col("i") / (2 * total) - (F.col("d") / (2 * total)) ** 2)).first()[0]


def _moved(links: DataFrame, degree: DataFrame, circles: DataFrame, total: float, turn: int) -> DataFrame:
    """``circles`` after half of the nodes took the neighbouring circle that suits them best."""
    size = stored(circles.join(degree, "node").groupBy("circle").agg(F.sum("k").alias("d")), "circle-sizes")
    mine = F.pmod(F.xxhash64("u", F.lit(turn)), F.lit(2)) == 0
    near = links.where(mine & (F.col("u") != F.col("v"))).join(circles.toDF("v", "circle"), "v").groupBy("u", "circle").agg(F.sum("w").alias("w"))
    # Staying is always a choice, also for a node without links into its own circle.
    stay = circles.select(F.col("node").alias("u"), "circle", F.lit(0.0).alias("w")).where(mine)
    choice = near.unionAll(stay).groupBy("u", "circle").agg(F.sum("w").alias("w")).join(size, "circle")
    choice = choice.join(degree.withColumnRenamed("node", "u"), "u").join(circles.toDF("u", "own"), "u")
    same = F.col("circle") == F.col("own")
    gain = F.col("w") - F.col("k") * (F.col("d") - F.when(same, F.col("k")).otherwise(0)) / (2 * total)
    best = choice.groupBy("u").agg(F.max_by("circle", F.struct(gain, same, "circle")).alias("best"))
    return circles.join(best, circles["node"] == best["u"], "left").select("node", F.coalesce("best", "circle").alias("circle"))


def _one_level(links: DataFrame, total: float) -> tuple[DataFrame, float]:
    degree = stored(links.groupBy(F.col("u").alias("node")).agg(F.sum("w").alias("k")), "circle-degrees")
    circles = stored(degree.select("node", F.col("node").alias("circle")), "circles")
    best, reached, idle, turn = circles, _modularity(links, circles, total), 0, 0
    while idle < 2:
        turn += 1
        circles = stored(_moved(links, degree, circles, total, turn), "circles")
        quality = _modularity(links, circles, total)
        idle = 0 if quality > reached + SETTLED else idle + 1
        if quality > reached:
            best, reached = circles, quality
    return best, reached


def correspondent_circles(edges: DataFrame) -> DataFrame:
    """(address, circle, members) from messages per (sender, recipient).

    Direction does not matter, and mail to oneself does not count. A circle is named by its
    smallest address. Addresses that no chain of messages connects never share a circle.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.where("sender <> recipient").select(F.col("sender").alias("u"), F.col("recipient").alias("v"), F.col("messages").cast("double").alias("w"))
    links = stored(pairs.unionAll(pairs.select("v", "u", "w")).groupBy("u", "v").agg(F.sum("w").alias("w")), "circle-links")
    total = (links.agg(F.sum("w")).first()[0] or 0.0) / 2
    found = stored(links.select(F.col("u").alias("address"), F.col("u").alias("circle")).distinct(), "found-circles")
    reached = -1.0
    while total:
        level, quality = _one_level(links, total)
        if quality <= reached + SETTLED:
            break
        reached = quality
        found = stored(found.join(level.toDF("circle", "next"), "circle").select("address", F.col("next").alias("circle")), "found-circles")
        joined = links.join(level.toDF("u", "a"), "u").join(level.toDF("v", "b"), "v")
        links = stored(joined.groupBy(F.col("a").alias("u"), F.col("b").alias("v")).agg(F.sum("w").alias("w")), "circle-links")
    names = stored(found.groupBy("circle").agg(F.min("address").alias("name"), F.count(F.lit(1)).alias("members")), "circle-names")
    return found.join(names, "circle").select("address", F.col("name").alias("circle"), "members")
