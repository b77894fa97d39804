"""Keyword search over the whole archive, ranked by how telling the words found are (BM25)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.operators.text import word_array

#: How fast repeats of a word stop adding to the score, and how much long messages are held back.
REPEATS, LENGTH = 1.2, 0.75


def message_words():
    """Words of subject and body, lower-cased."""
    both = F.concat(word_array(F.coalesce("subject", F.lit(""))), word_array(F.coalesce("body", F.lit(""))))
    return F.transform(both, lambda w: F.lower(w))


def mail_search(mail: DataFrame, searches: list[str], k: int = 20) -> DataFrame:
    """(search, rank, uuid, score): the ``k`` best messages for each search.

    Case and repeats in a search do not matter. Ties go to the smaller uuid; messages with none
    of a search's words do not appear. Only occurrences of searched words leave their task, one
    row per message and word.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    asked = mail.sparkSession.createDataFrame([(s,) for s in searches], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(F.transform(word_array("search"), lambda w: F.lower(w)))).alias("word")).distinct()
    terms = sorted(r[0] for r in asked.select("word").distinct().collect())
    words = mail.select("uuid", message_words().alias("words"))
    size = words.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("words")).alias("length")).first()
    found = words.select("uuid", F.size("words").alias("length"), F.explode(F.filter("words", lambda w: w.isin(terms))).alias("word"))
    found = found.groupBy("uuid", "length", "word").agg(F.count(F.lit(1)).alias("f"))
    rare = found.groupBy("word").agg(F.count(F.lit(1)).alias("in"))
    weight = F.ln(1 + (size["n"] - F.col("in") + 0.5) / (F.col("in") + 0.5))
    held = REPEATS * (1 - LENGTH + LENGTH * F.col("length") / (size["length"] or 1.0))
    score = F.round(F.sum(weight * (REPEATS + 1) * F.col("f") / (F.col("f") + held)), 6)
    scored = found.join(rare, "word").join(asked, "word").groupBy("search", "uuid").agg(score.alias("score"))
    best = Window.partitionBy("search").orderBy(F.col("score").desc(), "uuid")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("search", "rank", "uuid", "score")


# ---- SQL statement of the result (DuckDB, over the stored tables as views) ------------------

MAIL_SEARCH_SQL = """
WITH words AS (
  SELECT uuid, list_filter(string_split_regex(lower(subject), '[^a-z0-9_]+') || string_split_regex(lower(body), '[^a-z0-9_]+'), lambda w: w <> '') AS w
  FROM mail_archive),
size AS (SELECT count(*) AS n, avg(len(w)) AS length FROM words),
asked AS (SELECT DISTINCT search, unnest(string_split(search, ' ')) AS word
          FROM (VALUES ('pipeline capacity outage'), ('credit limit exposure'), ('hotel')) s(search)),
found AS (SELECT uuid, length, word, count(*) AS f FROM (SELECT uuid, len(w) AS length, unnest(w) AS word FROM words)
          WHERE word IN (SELECT word FROM asked) GROUP BY ALL),
scored AS (
  SELECT search, uuid, round(sum(ln(1 + (size.n - n.n + 0.5) / (n.n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * found.length / size.length)), 6) AS score
  FROM found JOIN (SELECT word, count(*) AS n FROM found GROUP BY 1) n USING (word) JOIN asked USING (word), size GROUP BY 1, 2)
SELECT search, rank, uuid, score FROM (
  SELECT *, row_number() OVER (PARTITION BY search ORDER BY score DESC, uuid) AS rank FROM scored) WHERE rank <= 20
"""
