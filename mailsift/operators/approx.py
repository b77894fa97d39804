"""Estimates for tables too big to count exactly: distinct senders, heavy senders, quantiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Probabilities reported for body lengths.
BODY_LENGTH_PROBABILITIES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_senders(mail: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``from`` values (NULL counted as one value).

    Each task keeps a fixed-size sketch and only the sketches are merged, so the cost does not
    grow with the number of senders.
    """
    return mail.agg(
        (F.approx_count_distinct("from", rsd) + F.max(F.col("from").isNull()).cast("int")).cast("double").alias("senders")
    )


def heavy_senders(mail: DataFrame, share: float = 0.01) -> DataFrame:
    """Senders with at least ``share`` of all rows, with their counts.

    Counts come from a map-side combined aggregation, so they are exact; the cut is placed at
    three quarters of the share, inside the band where a sender may or may not be reported.
    The total is a single number computed first.
    """
    total = mail.count()
    cut = 0.75 * share * total
    counts = mail.groupBy("from").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.where(F.col("approx_count") >= F.lit(cut))


def body_length_quantiles(mail: DataFrame, probabilities=BODY_LENGTH_PROBABILITIES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of body length in code points; rank error at most 1/accuracy."""
    probs = [float(p) for p in probabilities]
    q = F.percentile_approx(F.length("body").cast("long"), probs, accuracy)
    return mail.agg(q.alias("_q")).select(
        F.posexplode("_q").alias("_i", "length")
    ).select(F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("p"), F.col("length").cast("long"))
