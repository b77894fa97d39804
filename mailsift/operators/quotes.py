"""Where copied text comes from: passages that messages repeat, and the message that had them first."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.operators.text import word_array
from mailsift.plans.production import CONTENT
from mailsift.session import stored


def distinct_messages(mail: DataFrame) -> DataFrame:
    """Each message once, under the smallest uuid of its copies: uuid, dateUtcEpoch and body."""
    same = F.sha2(F.to_json(F.struct(*CONTENT)), 256)
    # Only digests move; the bodies are fetched for the messages that stay.
    kept = mail.select("uuid", same.alias("same")).groupBy("same").agg(F.min("uuid").alias("uuid"))
    return mail.select("uuid", "dateUtcEpoch", "body").join(kept.select("uuid"), "uuid", "left_semi")


def quoted_passages(mail: DataFrame, size: int = 20) -> DataFrame:
    """(uuid, start, words, source): every passage of ``size`` words or more that had been written before.

    A window is ``size`` consecutive words of a body, without case and punctuation. Its source is
    the first message that has it, by date (unknown dates last), then uuid. A passage is a run of
    windows with one source, which is not the message itself; ``start`` counts words from 0.

    Windows move as pairs of hashes, a row each. A window that very many messages share is
    summed up before it moves and again where it arrives, so no task gathers its messages.
    """
    words = F.transform(word_array(F.coalesce("body", F.lit(""))), lambda w: F.lower(w))
    split = distinct_messages(mail).select("uuid", "dateUtcEpoch", words.alias("w")).where(F.size("w") >= size)
    starts = F.sequence(F.lit(0), F.size("w") - size)
    window = F.transform(starts, lambda i: F.array_join(F.slice("w", i + 1, size), " "))
    prints = F.transform(window, lambda t: F.struct(F.xxhash64(t).alias("a"), F.xxhash64(t, F.lit(size)).alias("b")))
    when = F.struct((F.col("dateUtcEpoch") == 0).alias("unknown"), "dateUtcEpoch", "uuid")
    each = stored(split.select(when.alias("message"), F.posexplode(prints).alias("start", "print")).select("message", "start", "print.*"), "body-windows")
    first = each.groupBy("a", "b").agg(F.min("message").alias("source"), F.max("message").alias("last")).where("source <> last")
    repeated = each.join(first.select("a", "b", "source"), ["a", "b"]).where("message <> source")
    repeated = repeated.select(F.col("message.uuid").alias("uuid"), "start", F.col("source.uuid").alias("source"))
    # Within a run, position and row number grow together.
    run = F.col("start") - F.row_number().over(Window.partitionBy("uuid", "source").orderBy("start"))
    passages = repeated.withColumn("run", run).groupBy("uuid", "source", "run").agg(F.min("start").alias("start"), F.count(F.lit(1)).alias("n"))
    return passages.select("uuid", "start", (F.col("n") + size - 1).cast("int").alias("words"), "source")


# ---- SQL statement of the result (DuckDB, over the stored tables as views) ------------------

QUOTED_PASSAGES_SQL = """
WITH once AS (
  SELECT min(uuid) AS uuid, dateUtcEpoch AS d, any_value(list_filter(string_split_regex(lower(body), '[^a-z0-9_]+'), lambda w: w <> '')) AS w
  FROM mail_threads GROUP BY "from", "to", cc, bcc, dateUtcEpoch, subject, body, attachments),
places AS (SELECT uuid, d, w, unnest(range(len(w) - 19)) AS start FROM once WHERE len(w) >= 20),
windows AS (SELECT uuid, d, start, array_to_string(w[start + 1:start + 20], ' ') AS t FROM places),
sourced AS (SELECT uuid, start, first_value(uuid) OVER (PARTITION BY t ORDER BY d = 0, d, uuid) AS source FROM windows),
runs AS (SELECT *, start - row_number() OVER (PARTITION BY uuid, source ORDER BY start) AS run FROM sourced WHERE source <> uuid)
SELECT uuid, min(start)::INTEGER AS start, (count(*) + 19)::INTEGER AS words, source FROM runs GROUP BY uuid, source, run
"""
