"""The core and the fringe of the mail network, by k-core numbers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.session import stored


def core_correspondents(edges: DataFrame) -> DataFrame:
    """(address, correspondents, core) for every address linked to another, from (sender, recipient).

    ``core`` is the largest k for which the address belongs to a set in which each is linked to at
    least k others. It starts as the number of correspondents. Each round lowers it to the largest
    k for which k correspondents have at least k, until nothing changes; this ends at the exact
    numbers. A correspondent counts by its number alone, so a hub's links are summed up before they
    move, and few rows per address are left.
    """
    pairs = edges.where("sender is not null and recipient is not null and sender <> recipient")
    pairs = pairs.select(F.explode(F.array(F.struct(F.col("sender").alias("a"), F.col("recipient").alias("b")), F.struct(F.col("recipient").alias("a"), F.col("sender").alias("b")))).alias("p"))
    links = stored(pairs.select("p.*").distinct(), "correspondents")
    cores = stored(links.groupBy(F.col("a").alias("address")).agg(F.count(F.lit(1)).alias("correspondents")).withColumn("core", F.col("correspondents")), "cores")
    moving = True
    while moving:
        near = links.join(cores.select(F.col("address").alias("b"), F.col("core").alias("near")), "b")
        own = cores.select(F.col("address").alias("a"), F.col("core").alias("own"))
        counts = near.groupBy("a", "near").agg(F.count(F.lit(1)).alias("n")).join(own, "a").groupBy("a", F.least("near", "own").alias("near")).agg(F.sum("n").alias("n"))
        at_least = F.sum("n").over(Window.partitionBy("a").orderBy(F.col("near").desc()))
        lowered = counts.withColumn("at_least", at_least).groupBy(F.col("a").alias("address")).agg(F.max(F.least("near", "at_least")).alias("new"))
        judged = stored(cores.join(lowered, "address").select("address", "correspondents", F.col("new").alias("core"), (F.col("new") < F.col("core")).alias("moved")), "cores")
        moving = not judged.where("moved").isEmpty()
        cores = judged.drop("moved")
    return cores.select("address", "correspondents", F.col("core").cast("int").alias("core"))
