"""Phrase search through a stored index of words and their positions.

The index has one row per word, message and field with the word's positions. It is sorted by word, so
a search reads only the parts of its files that hold the searched words. Parquet stores the
positions as differences, which are small.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators.text import word_array
from mailsift.session import small_arrow_batches

FIELDS = ("subject", "body")


def _lowered(text) -> Column:
    return F.transform(word_array(text), lambda w: F.lower(w))


def _places(lists: Column) -> Column:
    """Each different word of a list with its positions, ascending."""

    @F.arrow_udf("array<struct<word:string,positions:array<int>>>")
    def of(lists: pa.Array) -> pa.Array:
        words, sizes = lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(lists)), sizes)
        position = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        key = row * (len(words) + 1) + words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.diff(key[order], prepend=-1))
        ends = lambda x: pa.array(x, pa.int32())
        positions = pa.ListArray.from_arrays(ends(np.append(first, len(words))), ends(position[order]))
        found = pa.StructArray.from_arrays([words.take(pa.array(order[first])), positions], ["word", "positions"])
        return pa.ListArray.from_arrays(ends(np.append(0, np.cumsum(np.bincount(row[order[first]], minlength=len(lists))))), found)

    return of(lists)


def _word_rows(mail: DataFrame) -> DataFrame:
    """(word, uuid, field, positions) of subject and body, gathered where a message is read."""
    fields = F.array(*[F.struct(F.lit(f).alias("field"), _lowered(F.coalesce(f, F.lit(""))).alias("words")) for f in FIELDS])
    each = mail.select("uuid", F.explode(fields).alias("f")).select("uuid", "f.field", F.explode(_places(F.col("f.words"))).alias("w"))
    return each.select("w.word", "uuid", "field", "w.positions")


def write_word_index(mail: DataFrame, path: str) -> None:
    """Write (word, uuid, field, positions) for subject and body; positions count words from 0.

    Rows are dealt by ranges of word and message, so a word that is in every message fills
    several files. Null texts have no words; the next write needs a new ``path``.
    """
    small_arrow_batches(mail.sparkSession)
    ordered = _word_rows(mail).repartitionByRange("word", "uuid").sortWithinPartitions("word", "uuid", "field")
    differences = {"parquet.writer.version": "v2", "parquet.enable.dictionary#positions.list.element": "false"}
    ordered.write.options(**differences, **{"parquet.block.size": 16 << 20}).parquet(path)


def _starts(lists: Column, gap: Column) -> Column:
    """Positions where the words, given as each one's positions, can start one after another.

    From the last word backwards: a position stays if the next word stands at most ``gap`` words behind it.
    """
    back = F.reverse(lists)
    before = lambda places: F.flatten(F.transform(F.sequence(F.lit(1), gap + 1), lambda d: F.transform(places, lambda p: p - d)))
    return F.aggregate(F.slice(back, 2, F.size(back)), back[0], lambda later, here: F.array_intersect(here, before(later)))


def search_phrases(spark: SparkSession, index: str, phrases: list[tuple[str, int]]) -> DataFrame:
    """(phrase, uuid, field, matches, first_position) for every field with a match.

    A phrase comes with the number of other words that may stand between each of its words and
    the next. ``matches`` counts the positions where a match can start. Case, punctuation and
    repeats in the list do not matter; a phrase without words matches nothing.
    """
    if any(gap < 0 for _, gap in phrases):
        raise ValueError("a gap must not be negative")
    asked = spark.createDataFrame(sorted(set(phrases)), "phrase string, gap int").withColumn("words", _lowered("phrase"))
    asked = asked.select("phrase", "gap", F.size("words").alias("size"), F.posexplode("words").alias("place", "word"))
    wanted = sorted({r.word for r in asked.select("word").distinct().collect()})
    found = spark.read.parquet(index).where(F.col("word").isin(wanted)).join(F.broadcast(asked), "word")
    held = found.groupBy("phrase", "gap", "size", "uuid", "field").agg(F.collect_list(F.struct("place", "positions")).alias("held"))
    # A message that is stored twice has two rows for a word.
    of_place = lambda k: F.flatten(F.transform(F.filter("held", lambda x: x["place"] == k), lambda x: x["positions"]))
    lists = held.select("phrase", "gap", "uuid", "field", F.transform(F.sequence(F.lit(0), F.col("size") - 1), of_place).alias("lists"))
    starts = lists.select("phrase", "uuid", "field", F.array_distinct(_starts(F.col("lists"), F.col("gap"))).alias("starts")).where(F.size("starts") > 0)
    return starts.select("phrase", "uuid", "field", F.size("starts").cast("long").alias("matches"), F.array_min("starts").alias("first_position"))


# ---- SQL statement of the result (DuckDB, over the stored tables as views) ------------------

MAIL_PHRASE_SEARCH_SQL = """
WITH RECURSIVE texts AS (
  SELECT uuid, field, list_filter(string_split_regex(lower(text), '[^a-z0-9_]+'), lambda w: w <> '') AS w
  FROM (SELECT uuid, 'subject' AS field, subject AS text FROM mail_archive UNION ALL SELECT uuid, 'body', body FROM mail_archive)),
asked AS (SELECT phrase, gap, string_split(phrase, ' ') AS p
          FROM (VALUES ('original message from', 0), ('credit limit', 0), ('credit exposure', 5), ('credit limit exposure', 10)) a(phrase, gap)),
words AS (SELECT uuid, field, unnest(w) AS word, generate_subscripts(w, 1) - 1 AS position FROM texts),
held AS (SELECT * FROM words WHERE word IN (SELECT unnest(p) FROM asked)),
chain AS (
  SELECT phrase, gap, p, 1 AS k, uuid, field, position AS start, position AS last FROM asked JOIN held ON word = p[1]
  UNION
  SELECT phrase, gap, p, k + 1, c.uuid, c.field, start, position FROM chain c
  JOIN held h ON c.uuid = h.uuid AND c.field = h.field AND h.word = c.p[k + 1] AND position > last AND position <= last + gap + 1)
SELECT phrase, uuid, field, count(DISTINCT start) AS matches, min(start)::INTEGER AS first_position
FROM chain WHERE k = len(p) GROUP BY 1, 2, 3
"""
