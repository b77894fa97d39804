"""Find whole licence texts and notices in documents by canonical digests.

Licences are copied with other line breaks, capitals, punctuation, spellings and copyright lines.
A canonical form drops those differences, and its digest is looked up in a table of known ones.
What is looked up are a document's lines, its paragraphs and the whole of it; a licence is found
when its whole text is one of these, or all its paragraphs are. Everything is DataFrame code.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm.license_texts import EQUIVALENT, LICENSE_TEXTS
from mailsift.session import stored

_YEAR = r"\b(?:19|20)\d\d\b"
#: First words of licences and notices that may follow a copyright statement on its line.
_OPENING = r"permission (?:is hereby|to use)|redistribution and use|(?:licensed|released) under|this program is free"
#: Copyright statements, which have a year, a sign or a blank to fill in, after a licence's name or not.
COPYRIGHT_STATEMENT = (
    r"(?im)^[^\p{L}\p{N}\r\n]*(?:(?:the )?(?:mit|isc|bsd)\b[^\r\n]{0,40}?)?"
    rf"(?:copyright\b(?:(?=\h*(?:\(c\)|[©<\[{{]))|(?=[^\r\n]*{_YEAR}))|(?:\(c\)|©)\h*(?:copyright\b|{_YEAR})|all rights reserved(?=[^\p{{L}}\p{{N}}\r\n]*$))"
    rf"[^\r\n]*?(?=$|\b(?:{_OPENING})\b)"
)
#: A line without words, such as an empty one in a comment block, ends a paragraph.
PARAGRAPH_END = r"\R[^\p{L}\p{N}\r\n]*\R"
#: Largest table of known digests, in rows, that every executor gets a copy of.
BROADCAST_ROWS = 100_000
#: Equivalent spellings change a text's length by less than this factor.
SLACK = 1.3


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, text) of the licences that come with the library."""
    return spark.createDataFrame(LICENSE_TEXTS, "license string, text string")


def _plain(text: Column) -> Column:
    """Lower-cased words of a text with one space between them."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _digest(plain: Column) -> Column:
    """Digest of a plain text with equivalent spellings made equal."""
    return F.md5(reduce(lambda text, pair: F.replace(text, F.lit(pair[0]), F.lit(pair[1])), EQUIVALENT, F.concat(plain, F.lit(" "))))


def _unclaimed(text: Column) -> Column:
    """A text with blank lines in place of copyright statements."""
    return F.regexp_replace(text, COPYRIGHT_STATEMENT, "\n")


def telling_words(licenses: DataFrame) -> str:
    """Pattern of lower-case words of which every licence text holds at least one, however spelled.

    Each text gives its word that most texts hold, a long one if it has any. Words that other
    words may stand for are passed over.
    """
    both_ways = [*EQUIVALENT, *((b, a) for a, b in EQUIVALENT)]
    phrases = [pair for pair in both_ways if any(" " in side.strip() for side in pair)]
    parted = {word for one, other in phrases for word in one.split() if word not in other}
    texts = licenses.select(F.md5("text").alias("of"), _plain(_unclaimed(F.col("text"))).alias("plain"))
    each = texts.select("of", F.explode(F.array_distinct(F.split("plain", " "))).alias("word")).where(~F.col("word").isin("", *parted))
    counts = each.groupBy("word").agg(F.countDistinct("of").alias("texts"))
    best = F.max(F.struct(F.length("word") >= 6, "texts", "word")).alias("best")
    chosen = [r[0] for r in each.join(counts, "word").groupBy("of").agg(best).select("best.word").distinct().orderBy("word").collect()]
    spelled = {word.replace(one.strip(), other.strip()) for word in chosen for one, other in [("", ""), *both_ways]}
    return "|".join(sorted(spelled))


def license_digests(licenses: DataFrame) -> DataFrame:
    """(license, of, digest, length, parts): digests of each text's paragraphs, and of the whole text as one part."""
    cleaned = licenses.select("license", F.md5("text").alias("of"), _unclaimed(F.col("text")).alias("text"))
    paragraphs = cleaned.select("license", "of", F.explode(F.split("text", PARAGRAPH_END)).alias("part"))
    whole = cleaned.select("license", F.concat("of", F.lit(" whole")).alias("of"), F.col("text").alias("part"))
    texts = paragraphs.union(whole).select("license", "of", _plain(F.col("part")).alias("plain"))
    parts = texts.where("plain <> ''").select("license", "of", _digest(F.col("plain")).alias("digest"), F.length("plain").alias("length")).distinct()
    counts = parts.groupBy("license", "of").agg(F.count(F.lit(1)).alias("parts"))
    return parts.join(counts, ["license", "of"])


def scan(docs: DataFrame, licenses: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, licenses) for every row of ``docs``: the licences found in its text, in order.

    The list is empty if there are none, as for null and empty texts. Repeated rows get equal
    results, and a missing id changes nothing. Only digests that match leave their task.
    """
    known = stored(license_digests(licenses), "license-digests")
    low, high, parts = known.agg(F.min("length"), F.max("length"), F.count(F.lit(1))).first()
    key = [F.col(id).alias("doc"), F.xxhash64(text).alias("print")]
    units = F.concat(F.split("cleaned", r"\R"), F.split("cleaned", PARAGRAPH_END), F.array("cleaned"))
    # Most texts hold no word of any licence, and need no closer look.
    worth = docs.where(F.lower(text).rlike(telling_words(licenses)))
    units = worth.select(*key, _unclaimed(F.col(text)).alias("cleaned")).select("doc", "print", F.explode(units).alias("unit")).select("doc", "print", _plain(F.col("unit")).alias("plain"))
    # No other text can be as long as a known one; the spellings are settled for the rest only.
    near = units.where(F.length("plain").between(int((low or 0) / SLACK), int((high or 0) * SLACK))).where("plain <> ''")
    digests = known.select("digest", "license", "of", "parts")
    digests = F.broadcast(digests) if parts <= BROADCAST_ROWS else digests
    hits = near.select("doc", "print", _digest(F.col("plain")).alias("digest")).join(digests, "digest").distinct()
    whole = hits.groupBy("doc", "print", "license", "of", "parts").agg(F.count(F.lit(1)).alias("n")).where("n = parts")
    found = stored(whole.groupBy("doc", "print").agg(F.array_sort(F.collect_set("license")).alias("licenses")), "licenses-found")
    rows = docs.select(*key).alias("d")
    both = rows.join(found.alias("f"), F.col("d.doc").eqNullSafe(F.col("f.doc")) & (F.col("d.print") == F.col("f.print")), "left")
    return both.select(F.col("d.doc").alias(id), F.coalesce("licenses", F.array()).alias("licenses"))
