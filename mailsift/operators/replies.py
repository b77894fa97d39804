"""Reply latency: how long correspondents take to answer one another.

A reply is a dated message whose subject starts with a reply marker (``re:`` in any case).
It answers, for each of its recipients A, the latest earlier message from A to the replier in
the same thread (normalised subject). The latency is the time between the two.

This is an as-of join, built from windows so that no pair is ever multiplied against itself:
events are grouped by (thread, original sender, original recipient, hour); inside an hour a
window finds the previous original, and a small table of per-hour maxima carries the latest
original from earlier hours. A busy pair therefore spreads over as many tasks as it has
hours, instead of landing in one.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions.addresses import clean_recipients
from mailsift.operators.analytics import thread_key

REPLY_MARKER = r"^\s*(?i:re):"
MS_PER_HOUR = 3_600_000


def _events(mail: DataFrame) -> DataFrame:
    """One row per (message, recipient) as an original, plus one per reply recipient."""
    base = (
        mail.where(F.col("dateUtcEpoch") != 0)
        .select(
            thread_key("subject").alias("thread"),
            F.col("from").alias("author"),
            F.explode(clean_recipients("to", "cc", "bcc")).alias("addressee"),
            F.col("dateUtcEpoch").alias("t"),
            F.col("subject").rlike(REPLY_MARKER).alias("is_reply"),
        )
        .where((F.col("thread") != F.lit("")) & (F.col("thread") != F.lit("xunknownsubject")))
    )
    originals = base.select("thread", F.col("author").alias("a"), F.col("addressee").alias("b"), "t", F.lit(1).alias("kind"))
    replies = base.where("is_reply").select(
        "thread", F.col("addressee").alias("a"), F.col("author").alias("b"), "t", F.lit(0).alias("kind")
    )
    return originals.unionByName(replies).withColumn("hour", F.floor(F.col("t") / F.lit(MS_PER_HOUR)))


def reply_pairs(mail: DataFrame) -> DataFrame:
    """Every answered reply: original sender, replier, thread, both times and latency in ms."""
    ev = _events(mail)
    key = ["thread", "a", "b"]
    # Replies sort before originals of the same instant, so an answer needs a strictly earlier original.
    in_hour = Window.partitionBy(*key, "hour").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, -1)
    replies = ev.withColumn("prev_in_hour", F.max(F.when(F.col("kind") == 1, F.col("t"))).over(in_hour)).where("kind = 0")
    # Latest original of all earlier hours, for every hour that holds replies. One row per
    # (pair, thread, hour), so even a very busy pair gives a small window partition.
    hourly = ev.where("kind = 1").groupBy(*key, "hour").agg(F.max("t").alias("hour_max"))
    reply_hours = replies.select(*key, "hour").distinct().withColumn("hour_max", F.lit(None).cast("long"))
    marks = hourly.unionByName(reply_hours)
    earlier = Window.partitionBy(*key).orderBy("hour", F.col("hour_max").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    lookup = (
        marks.withColumn("prev_hours", F.max("hour_max").over(earlier))
        .where(F.col("hour_max").isNull())
        .select(*key, "hour", "prev_hours")
    )
    joined = replies.join(lookup, key + ["hour"], "left")
    original = F.coalesce(F.col("prev_in_hour"), F.col("prev_hours"))
    return joined.where(original.isNotNull()).select(
        F.col("a").alias("sender"),
        F.col("b").alias("replier"),
        "thread",
        original.alias("original_time"),
        F.col("t").alias("reply_time"),
        (F.col("t") - original).alias("latency_ms"),
    )


def reply_latency(mail: DataFrame) -> DataFrame:
    """Per (original sender, replier): replies, and average, median and longest latency in hours."""
    hours = F.col("latency_ms") / F.lit(float(MS_PER_HOUR))
    return (
        reply_pairs(mail)
        .groupBy("sender", "replier")
        .agg(
            F.count(F.lit(1)).alias("replies"),
            F.avg(hours).alias("avg_hours"),
            F.percentile_approx(hours, 0.5, 10_000).alias("median_hours"),
            F.max(hours).alias("max_hours"),
        )
    )
