"""The messages to hand over for a legal request: each relevant one once, numbered, in full."""

import logging
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.operators.search import message_words
from mailsift.schema import MAIL_COLUMNS, USER_NAME
from mailsift.session import stored

log = logging.getLogger(__name__)

#: Columns in which copies of a message agree, wherever they are filed.
CONTENT = [c for c in MAIL_COLUMNS if c not in ("uuid", "mailFields")]


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with a ``number`` from 1 without gaps in the given order, from many tasks at once.

    Rows are dealt to tasks by ranges of the order; each task's numbers start behind the counts
    of the tasks before it.
    """
    placed = stored(rows.repartitionByRange(*order).withColumn("_task", F.spark_partition_id()), "ranges")
    sizes = placed.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_task", (F.sum("_n").over(Window.orderBy("_task")) - F.col("_n")).alias("_start"))
    own = F.row_number().over(Window.partitionBy("_task").orderBy(*order))
    return placed.withColumn("_own", own).join(starts, "_task").select((F.col("_start") + F.col("_own")).alias("number"), *rows.columns)


def _ms(day: date) -> int:
    return int(datetime(day.year, day.month, day.day, tzinfo=timezone.utc).timestamp() * 1000)


def relevant_messages(mail: DataFrame, terms: list[str]) -> DataFrame:
    """Each message with one of the terms as a whole word, once: its columns under the smallest
    uuid, with ``copies``, the ``mailboxes`` that hold it and the ``terms`` found."""
    wanted = F.array(*[F.lit(t) for t in sorted({t.lower() for t in terms})]).cast("array<string>")
    found = mail.withColumn("terms", F.array_intersect(wanted, message_words())).where(F.size("terms") > 0)
    # Copies agree in every column of the digest, so the smallest uuid's row stands for all.
    keyed = found.withColumn("_digest", F.sha2(F.to_json(F.struct(*CONTENT)), 256))
    box = F.try_element_at(F.col("mailFields"), F.lit(USER_NAME))
    first = F.min_by(F.struct("uuid", *CONTENT, "terms"), "uuid").alias("_first")
    grouped = keyed.groupBy("_digest").agg(first, F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_set(box)).alias("mailboxes"))
    return grouped.select("_first.*", "copies", "mailboxes")


def write_production_set(mail: DataFrame, terms: list[str], start: date, end: date, output: str) -> DataFrame:
    """Write the numbered messages to ``output``, and to ``output-review`` those without a known date.

    Messages count from ``start`` to before ``end`` (UTC). Returns the index of what was
    written: number, uuid, copies, mailboxes and terms.
    """
    spark, date_ = mail.sparkSession, F.col("dateUtcEpoch")
    inside = relevant_messages(mail.where((date_ >= _ms(start)) & (date_ < _ms(end)) & (date_ != 0)), terms)
    numbered(inside, "dateUtcEpoch", "uuid").write.parquet(output)
    relevant_messages(mail.where(date_ == 0), terms).write.parquet(f"{output}-review")
    log.info("%d messages to review for their date", spark.read.parquet(f"{output}-review").count())
    return spark.read.parquet(output).select("number", "uuid", "copies", "mailboxes", "terms")


# ---- SQL statement of the result (DuckDB, over the stored tables as views) ------------------

LEGAL_PRODUCTION_SET_SQL = """
WITH found AS (
  SELECT *, list_sort(list_filter(['audit', 'credit', 'settlement'], lambda t: list_contains(
    string_split_regex(lower(subject), '[^a-z0-9_]+') || string_split_regex(lower(body), '[^a-z0-9_]+'), t))) AS terms
  FROM mail_threads WHERE dateUtcEpoch >= 978307200000 AND dateUtcEpoch < 993945600000),
once AS (
  SELECT min(uuid) AS uuid, count(*) AS copies, dateUtcEpoch, any_value(terms) AS terms,
         coalesce(list_sort(list(DISTINCT mailFields['UserName']) FILTER (mailFields['UserName'] IS NOT NULL)), []) AS mailboxes
  FROM found WHERE len(terms) > 0 GROUP BY "from", "to", cc, bcc, dateUtcEpoch, subject, body, attachments)
SELECT row_number() OVER (ORDER BY dateUtcEpoch, uuid) AS number, uuid, copies, mailboxes, terms FROM once
"""
