"""Benchmark decontamination: find where documents repeat passages of test items.

An item's passages are its windows of ``size`` consecutive words. A document holds a window only
if it holds the window's rarest word, so that word alone joins documents to windows (the
necessary prefix once a window's words are ordered by rarity in the corpus). The word's place in
the window says where the window would start; it has to fit into the document, and only then are
the words compared, all of them. Everything is DataFrame code.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.session import stored

#: Everything but digits, lower-case ASCII letters and non-ASCII characters parts words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Largest table of windows, in bytes, that every executor gets a copy of.
BROADCAST_BYTES = 64 << 20


def words(text: Column) -> Column:
    """Words of a text with A-Z (and no other letters) lower-cased; null has none."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    low = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(low, F.lit("")), BETWEEN_WORDS), "")


def item_windows(items: DataFrame, size: int, id: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows (``window`` as an array of words) with the ids of the items that hold them.

    An item with fewer words than ``size``, but not none, is one window.
    """
    w = items.select(F.col(id).alias("item_id"), words(F.col(text)).alias("w")).where(F.size("w") > 0)
    start = w.select("item_id", "w", F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))).alias("start"))
    return start.select("item_id", F.slice("w", F.col("start"), size).alias("window")).groupBy("window").agg(F.sort_array(F.collect_set("item_id")).alias("items"))


def _small(table: DataFrame) -> bool:
    """Whether the measured size of ``table`` allows every executor a copy."""
    size = table.select(F.sum(F.length(F.to_json(F.struct(*table.columns))))).first()[0] or 0
    return size <= BROADCAST_BYTES


def rarest_words(docs: DataFrame, windows: DataFrame, text: str = "text") -> DataFrame:
    """Windows with the ``anchor`` found least often in all documents and its place (from 0).

    Ties go to the smaller word, a repeated word to its first place.
    """
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    vocabulary = F.broadcast(vocabulary) if _small(vocabulary) else vocabulary
    seen = docs.select(F.explode(words(F.col(text))).alias("word")).join(vocabulary, "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    seen = stored(seen, "benchmark-word-counts")
    each = windows.select("window", "items", F.posexplode("window").alias("place", "word")).join(seen, "word")
    first = F.min(F.struct("n", "word", "place")).alias("rarest")
    # A window with a word that no document has cannot occur; all its words must be found.
    found = each.groupBy("window").agg(first, F.first("items").alias("items"), F.count(F.lit(1)).alias("present"))
    return found.where(F.col("present") == F.size("window")).select(
        F.col("rarest.word").alias("anchor"), F.col("rarest.place").alias("place"), F.size("window").alias("length"), F.array_join("window", " ").alias("window"), "items"
    )


def occurrences(docs: DataFrame, items: DataFrame, size: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every place where a window of an item occurs: (doc, print, start, end, items).

    ``print`` is a hash of the text that tells rows of equal or missing id apart; ``start`` and
    ``end`` count words from 0, the end excluded. A small benchmark goes to every executor, and
    the documents' words stay in their task. For a larger one, single words with their two
    neighbours meet the windows; each text then moves once, to the places where a window may be.
    """
    windows = stored(rarest_words(docs, stored(item_windows(items, size), "benchmark-windows"), text), "benchmark-anchors")
    w = docs.select(F.col(id).alias("doc"), F.xxhash64(text).alias("print"), words(F.col(text)).alias("w"))
    each = w.select("doc", "print", "w", F.size("w").alias("n"), F.posexplode("w").alias("at", "word"))
    start = F.col("at") - F.col("place")
    fits = (F.col("word") == F.col("anchor")) & (start >= 0) & (start + F.col("length") <= F.col("n"))
    holds = lambda start: F.array_join(F.slice("w", F.greatest(start, F.lit(0)) + 1, F.col("length")), " ") == F.col("window")
    if _small(windows):
        found = each.join(F.broadcast(windows), fits & holds(start)).withColumn("start", start)
    else:
        near = lambda at: F.get(F.split("window", " "), at)
        windows = windows.withColumn("left", near(F.col("place") - 1)).withColumn("right", near(F.col("place") + 1))
        each = each.select("doc", "print", "n", "at", "word", F.get("w", F.col("at") - 1).alias("before"), F.get("w", F.col("at") + 1).alias("after"))
        beside = F.coalesce(F.col("left") == F.col("before"), F.lit(True)) & F.coalesce(F.col("right") == F.col("after"), F.lit(True))
        # Structs of equal fields are equal even where an id is missing.
        row = F.struct("doc", "print")
        places = each.join(windows, fits & beside).select(row.alias("place_in"), start.alias("start"), "length", "window", "items").distinct()
        texts = docs.select(F.struct(F.col(id).alias("doc"), F.xxhash64(text).alias("print")).alias("row"), F.col(text).alias("text")).dropDuplicates(["row"])
        texts = texts.select("row", "row.*", words(F.col("text")).alias("w"))
        found = texts.join(places, (F.col("row") == F.col("place_in")) & holds(F.col("start")))
    return found.select("doc", "print", "start", (F.col("start") + F.col("length")).alias("end"), "items")


def overlap(docs: DataFrame, items: DataFrame, size: int = 10, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, a text hash ``print``, ``n_words``, ``n_hit`` and the sorted ``items`` found.

    ``n_hit`` counts the words that lie in any occurrence of a window. Rows without text have no
    words. Items without an id count among the hits but are not named. Equal rows get equal results, and a missing id changes nothing. An empty table on
    either side gives no hits.
    """
    found = stored(occurrences(docs, items, size, id, text), "benchmark-occurrences")
    by_text = Window.partitionBy("doc", "print")
    before = F.max("end").over(by_text.orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0))
    hit = found.select("doc", "print", "start", "end").distinct().withColumn("new", new).groupBy("doc", "print").agg(F.sum("new").alias("n_hit"))
    named = found.select("doc", "print", F.explode("items").alias("item")).distinct().groupBy("doc", "print").agg(F.sort_array(F.collect_set("item")).alias("items"))
    result = stored(hit.join(named, hit["doc"].eqNullSafe(named["doc"]) & (hit["print"] == named["print"]), "left").select(hit["doc"], hit["print"], "n_hit", "items"), "benchmark-overlap")
    rows = docs.select(F.col(id).alias("_id"), F.xxhash64(text).alias("_print"), F.size(words(F.col(text))).cast("long").alias("n_words"))
    both = rows.join(result, F.col("_id").eqNullSafe(F.col("doc")) & (F.col("_print") == F.col("print")), "left")
    return both.select(F.col("_id").alias(id), F.col("_print").alias("print"), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array()).alias("items"))


def without_benchmark_passages(docs: DataFrame, items: DataFrame, size: int = 10, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``docs`` in which no window of an item occurs, with all their columns."""
    hit = stored(occurrences(docs, items, size, id, text).select("doc", "print").distinct(), "benchmark-documents")
    return docs.join(hit, docs[id].eqNullSafe(hit["doc"]) & (F.xxhash64(docs[text]) == hit["print"]), "left_anti")
