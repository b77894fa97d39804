"""Counts, histograms, filters and projections of the mail table.

Aggregations group on the key directly: Spark's partial (map-side) aggregation turns a hot
sender or mailbox into one partial row per task before the shuffle, so skew costs nothing.
Top-k results use ``orderBy().limit()``, which plans as a per-task top-k and a final merge
instead of a full sort.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions import addresses as A
from mailsift.functions import dates as D
from mailsift.schema import FOLDER_NAME, PLAUSIBLE_DATE_CUTOFF_MS, USER_NAME
from mailsift.sources.mail_tables import read_parquet


def mailbox() -> Column:
    """The mailbox of a row: ``mailFields['UserName']``, NULL when the map or key is absent."""
    return F.try_element_at(F.col("mailFields"), F.lit(USER_NAME))


def folder() -> Column:
    return F.try_element_at(F.col("mailFields"), F.lit(FOLDER_NAME))


def _count():
    return F.count(F.lit(1))


def year_bounds_ms(year: int):
    """[start, end) of a UTC calendar year in epoch milliseconds, as constants the Parquet scan
    can use to skip row groups."""
    start = datetime(year, 1, 1, tzinfo=timezone.utc)
    end = datetime(year + 1, 1, 1, tzinfo=timezone.utc) if year < 9999 else None
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)

    def ms(d):
        delta = d - epoch
        return (delta.days * 86_400 + delta.seconds) * 1000

    return ms(start), (ms(end) if end else None)


def in_year(year: int) -> Column:
    start, end = year_bounds_ms(year)
    cond = F.col("dateUtcEpoch") >= F.lit(start)
    if end is not None:
        cond = cond & (F.col("dateUtcEpoch") < F.lit(end))
    return cond


# ---- whole-table counts -------------------------------------------------------------------


def mail_count(mail: DataFrame) -> DataFrame:
    """Number of rows, copies included."""
    return mail.agg(_count().alias("count"))


def distinct_sender_count(mail: DataFrame) -> DataFrame:
    """Exact number of distinct ``from`` values; the empty string and NULL each count once."""
    return mail.select("from").distinct().agg(_count().alias("count"))


def total_attachments(mail: DataFrame) -> DataFrame:
    """Sum of attachment list sizes as a long; NULL lists count 0 and an empty table gives 0."""
    return mail.agg(
        F.coalesce(F.sum(F.array_size("attachments")).cast("long"), F.lit(0).cast("long")).alias("total")
    )


def even_recipient_count() -> Column:
    """Example condition: ``to`` is present and has an even number of items."""
    return F.col("to").isNotNull() & (F.array_size("to") % 2 == 0)


def conditional_count(mail: DataFrame, condition: Column = None) -> DataFrame:
    """Rows for which the condition is true; NULL counts as false."""
    cond = even_recipient_count() if condition is None else condition
    return mail.agg(F.count_if(F.coalesce(cond, F.lit(False))).cast("long").alias("count"))


# ---- filters and projections --------------------------------------------------------------


def mail_from_sender(mail: DataFrame, address) -> DataFrame:
    """Rows whose sender equals the address exactly (case-sensitive, no trimming).

    ``address`` is a string or a one-column DataFrame of addresses (for example a top-1
    result), joined without bringing it to the driver.
    """
    if isinstance(address, DataFrame):
        wanted = address.select(F.col(address.columns[0]).alias("_addr")).distinct()
        return mail.join(F.broadcast(wanted), F.col("from") == F.col("_addr"), "left_semi")
    return mail.where(F.col("from") == F.lit(address))


def mail_from_domain(mail: DataFrame, domain: str) -> DataFrame:
    """Rows whose sender ends in ``@domain`` exactly; other cases and subdomains fail."""
    return mail.where(A.ends_with_domain("from", domain))


def mail_before_cutoff(mail: DataFrame, cutoff_ms=PLAUSIBLE_DATE_CUTOFF_MS) -> DataFrame:
    """Rows strictly before the cutoff, oldest first, with a UTC ``yyyy-MM-dd HH:mm:ss`` date."""
    return (
        mail.where(F.col("dateUtcEpoch") < F.lit(cutoff_ms))
        .select("uuid", "dateUtcEpoch", D.utc_date_string("dateUtcEpoch").alias("dateString"))
        .orderBy("dateUtcEpoch", "uuid")
    )


def sender_local_part(mail: DataFrame) -> DataFrame:
    return mail.select("uuid", "from", A.local_part("from").alias("fromEmailPrefix"))


def mail_timestamps(mail: DataFrame) -> DataFrame:
    return mail.select(
        "uuid",
        "dateUtcEpoch",
        D.utc_timestamp("dateUtcEpoch").alias("dateUtc"),
        D.utc_date_string("dateUtcEpoch").alias("dateString"),
    )


def date_partition_keys(mail: DataFrame) -> DataFrame:
    return mail.select("uuid", *D.date_partition_keys("dateUtcEpoch"))


def header_value(mail: DataFrame, key: str) -> DataFrame:
    """One ``mailFields`` entry as a column, matched exactly; NULL when absent."""
    return mail.select("uuid", F.try_element_at(F.col("mailFields"), F.lit(key)).alias("value"))


def explode_headers(mail: DataFrame, key: str = None) -> DataFrame:
    """One row per map entry; with ``key`` only entries of that exact key."""
    out = mail.select("uuid", F.explode("mailFields").alias("key", "value"))
    if key is not None:
        out = out.where(F.col("key") == F.lit(key))
    return out


def recipients_and_attachments(mail: DataFrame) -> DataFrame:
    """Recipient lists as stored, their sizes, and attachment counts and names; absent lists
    give NULL counts, unlike empty ones."""
    return mail.select(
        "uuid",
        "to",
        "cc",
        "bcc",
        F.array_size("to").alias("to_count"),
        F.array_size("cc").alias("cc_count"),
        F.array_size("bcc").alias("bcc_count"),
        F.array_size("attachments").alias("attachment_count"),
        F.transform("attachments", lambda a: a["fileName"]).alias("attachment_names"),
    )


def message_fingerprints(mail: DataFrame) -> DataFrame:
    """Hex MD5 of each body's UTF-8 bytes."""
    return mail.select("uuid", F.md5(F.col("body")).alias("fingerprint"))


# ---- grouped counts -----------------------------------------------------------------------


def mail_per_mailbox(mail: DataFrame) -> DataFrame:
    """Rows per mailbox, largest first; rows without a mailbox are skipped."""
    return (
        mail.select(mailbox().alias("user"))
        .where(F.col("user").isNotNull())
        .groupBy("user")
        .agg(_count().alias("count"))
        .orderBy(F.col("count").desc(), F.col("user").asc())
    )


def top_mailboxes(mail: DataFrame, n: int = 10) -> DataFrame:
    if n < 1:
        raise ValueError("n must be at least 1")
    return mail_per_mailbox(mail).limit(n)


def sender_counts(mail: DataFrame) -> DataFrame:
    return mail.groupBy("from").agg(_count().alias("count"))


def top_senders(mail: DataFrame, n: int = 10) -> DataFrame:
    """The n senders with most rows; ties broken by sender in binary order."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return sender_counts(mail).orderBy(F.col("count").desc(), F.col("from").asc()).limit(n)


def top_senders_from_paths(spark, paths, n: int = 10) -> DataFrame:
    """Top senders over one or several Parquet locations; an empty list or n < 1 is an error."""
    if not paths:
        raise ValueError("at least one Parquet path is required")
    if n < 1:
        raise ValueError("n must be at least 1")
    return top_senders(read_parquet(spark, paths).select("from"), n)


def mail_per_year(mail: DataFrame) -> DataFrame:
    """Rows per UTC calendar year, ascending; the 0 default falls in 1970."""
    return (
        mail.select(D.utc_year("dateUtcEpoch").alias("year"))
        .groupBy("year")
        .agg(_count().alias("count"))
        .orderBy("year")
    )


def header_count_stats(mail: DataFrame, year: int = 2000) -> DataFrame:
    """Count, mean, population deviation, max and min of ``mailFields`` sizes in one year.

    The year becomes a millisecond range, so the Parquet scan can skip row groups.
    """
    n = F.size("mailFields")
    return (
        mail.where(in_year(year) & F.col("mailFields").isNotNull())
        .select(n.alias("n"))
        .agg(
            _count().alias("count"),
            F.avg("n").alias("mean"),
            F.stddev_pop("n").alias("stdev"),
            F.max("n").alias("max"),
            F.min("n").alias("min"),
        )
    )


def mail_per_weekday_hour(mail: DataFrame) -> DataFrame:
    """Rows per ISO weekday and UTC hour; rows without a date are left out."""
    ms = F.col("dateUtcEpoch")
    return (
        mail.where(ms != 0)
        .select(D.utc_iso_weekday(ms).alias("weekday"), D.utc_hour(ms).alias("hour"))
        .groupBy("weekday", "hour")
        .agg(_count().alias("count"))
    )


def internal_share_by_year(mail: DataFrame, domain: str) -> DataFrame:
    """Per UTC year, rows sent from inside the domain and from outside, and the inside share."""
    internal = A.ends_with_domain("from", domain)
    return (
        mail.select(D.utc_year("dateUtcEpoch").alias("year"), internal.alias("_in"))
        .groupBy("year")
        .agg(F.count_if("_in").cast("long").alias("internal"), F.count_if(~F.col("_in")).cast("long").alias("external"))
        .withColumn("internal_share", F.col("internal") / (F.col("internal") + F.col("external")))
    )


def sender_activity_by_year(mail: DataFrame) -> DataFrame:
    return (
        mail.select("from", D.utc_year("dateUtcEpoch").alias("year"))
        .groupBy("from", "year")
        .agg(_count().alias("count"))
    )


def new_senders_by_month(mail: DataFrame) -> DataFrame:
    """Senders counted by the UTC month of their first dated message."""
    first = mail.where(F.col("dateUtcEpoch") != 0).groupBy("from").agg(F.min("dateUtcEpoch").alias("_first"))
    return (
        first.select(D.utc_month_string("_first").alias("month"))
        .groupBy("month")
        .agg(_count().alias("senders"))
    )


def mailbox_activity_span(mail: DataFrame) -> DataFrame:
    """Per mailbox: rows, dated rows, and first and last non-zero date as UTC timestamps."""
    ms = F.col("dateUtcEpoch")
    dated = F.when(ms != 0, ms)
    return (
        mail.select(mailbox().alias("user"), dated.alias("_d"))
        .where(F.col("user").isNotNull())
        .groupBy("user")
        .agg(_count().alias("messages"), F.count("_d").alias("dated"), F.min("_d").alias("_f"), F.max("_d").alias("_l"))
        .select("user", "messages", "dated", D.utc_timestamp("_f").alias("first_date"), D.utc_timestamp("_l").alias("last_date"))
    )


def mailbox_folder_sizes(mail: DataFrame) -> DataFrame:
    return (
        mail.select(mailbox().alias("user"), folder().alias("folder"))
        .where(F.col("user").isNotNull())
        .groupBy("user", "folder")
        .agg(_count().alias("count"))
    )


def bad_date_report(mail: DataFrame, cutoff_ms=PLAUSIBLE_DATE_CUTOFF_MS) -> DataFrame:
    """Per mailbox (NULL a group of its own), rows with no date or one before the cutoff;
    only mailboxes with at least one are listed."""
    ms = F.col("dateUtcEpoch")
    return (
        mail.select(mailbox().alias("user"), (ms == 0).alias("_z"), ((ms != 0) & (ms < F.lit(cutoff_ms))).alias("_e"))
        .groupBy("user")
        .agg(_count().alias("messages"), F.count_if("_z").cast("long").alias("zero_dates"), F.count_if("_e").cast("long").alias("early_dates"))
        .where((F.col("zero_dates") + F.col("early_dates")) > 0)
    )


def recipient_fanout_stats(mail: DataFrame) -> DataFrame:
    """Per sender: rows, total and average recipients over to, cc and bcc, and the largest."""
    n = A.recipient_count("to", "cc", "bcc")
    return (
        mail.select("from", n.alias("_n"))
        .groupBy("from")
        .agg(
            _count().alias("messages"),
            F.sum("_n").cast("long").alias("total_recipients"),
            F.max("_n").cast("int").alias("max_recipients"),
        )
        .select("from", "messages", "total_recipients", (F.col("total_recipients") / F.col("messages")).alias("avg_recipients"), "max_recipients")
    )


def top_recipients(mail: DataFrame, n: int = 10) -> DataFrame:
    """Addresses named in ``to`` of the most rows (trimmed, empty items dropped, case kept)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return (
        mail.select(F.explode(A.clean_recipients("to")).alias("recipient"))
        .groupBy("recipient")
        .agg(_count().alias("messages"))
        .orderBy(F.col("messages").desc(), F.col("recipient").asc())
        .limit(n)
    )


def header_key_inventory(mail: DataFrame) -> DataFrame:
    """Each distinct ``mailFields`` key with the rows carrying it and how many hold ''."""
    return (
        mail.select(F.explode("mailFields").alias("key", "value"))
        .groupBy("key")
        .agg(_count().alias("messages"), F.count_if(F.col("value") == F.lit("")).cast("long").alias("empty_values"))
    )


def attachment_type_summary(mail: DataFrame) -> DataFrame:
    """Per MIME type (NULL its own group): attachments, rows with one, total size, data bytes."""
    items = mail.select("uuid", F.explode("attachments").alias("a")).select(
        "uuid", F.col("a.mimeType").alias("mimeType"), F.col("a.size").alias("size"), F.coalesce(F.length("a.data"), F.lit(0)).alias("_bytes")
    )
    return items.groupBy("mimeType").agg(
        _count().alias("attachments"),
        F.count_distinct("uuid").alias("messages"),
        F.sum("size").cast("long").alias("total_size"),
        F.sum("_bytes").cast("long").alias("data_bytes"),
    )


def duplicate_messages(mail: DataFrame) -> DataFrame:
    """Message-IDs carried by two or more rows, with their rows, mailboxes and distinct bodies.

    Bodies are told apart by digest, so no body leaves its task."""
    mid = F.try_element_at(F.col("mailFields"), F.lit("Message-ID"))
    return (
        mail.select(mid.alias("message_id"), mailbox().alias("_user"), F.sha2("body", 256).alias("_body"))
        .where(F.col("message_id").isNotNull())
        .groupBy("message_id")
        .agg(_count().alias("copies"), F.count_distinct("_user").alias("mailboxes"), F.count_distinct("_body").alias("bodies"))
        .where(F.col("copies") >= 2)
    )


# Reply and forward markers removed from the start of a subject, repeatedly.
THREAD_PREFIX_PATTERN = r"^(?:\s*(?i:re|fw|fwd):)+"


def thread_key(subject) -> Column:
    """Normalised subject: leading markers removed, trimmed, spaces collapsed, lower-cased."""
    s = F.regexp_replace(F.col(subject) if isinstance(subject, str) else subject, THREAD_PREFIX_PATTERN, "")
    return F.lower(F.btrim(F.regexp_replace(s, r"\s+", " "), F.lit(" ")))


def thread_summary(mail: DataFrame) -> DataFrame:
    """Per normalised subject: rows, distinct senders and first and last dated message."""
    ms = F.col("dateUtcEpoch")
    return (
        mail.select(thread_key("subject").alias("thread"), "from", F.when(ms != 0, ms).alias("_d"))
        .where((F.col("thread") != F.lit("")) & (F.col("thread") != F.lit("xunknownsubject")))
        .groupBy("thread")
        .agg(_count().alias("messages"), F.count_distinct("from").alias("senders"), F.min("_d").alias("first_date"), F.max("_d").alias("last_date"))
    )


# ---- SQL statements of the results (DuckDB, over the stored tables as views) ----------------
# Each constant states what the query of the same name returns, for checking it.

_YEAR = "CAST(year(epoch_ms(dateUtcEpoch)) AS INTEGER)"
_BOX = "mailFields['UserName']"

TOP_SENDERS_SQL = """
SELECT "from", count(*) AS count FROM mail_archive
GROUP BY "from" ORDER BY count DESC, "from" ASC LIMIT 10
"""

TOP_MAILBOXES_SQL = f"""
SELECT {_BOX} AS "user", count(*) AS count FROM mail_archive
WHERE {_BOX} IS NOT NULL GROUP BY 1 ORDER BY count DESC, "user" ASC LIMIT 10
"""

MAIL_PER_MAILBOX_SQL = f"""
SELECT {_BOX} AS "user", count(*) AS count FROM mail_archive
WHERE {_BOX} IS NOT NULL GROUP BY 1 ORDER BY count DESC, "user" ASC
"""

MAIL_COUNT_SQL = "SELECT count(*) AS count FROM mail_archive"

DISTINCT_SENDER_COUNT_SQL = 'SELECT count(*) AS count FROM (SELECT DISTINCT "from" FROM mail_archive)'

MAIL_PER_YEAR_SQL = f"SELECT {_YEAR} AS year, count(*) AS count FROM mail_archive GROUP BY 1 ORDER BY 1"

HEADER_COUNT_STATS_SQL = f"""
SELECT count(*) AS count, avg(cardinality(mailFields)) AS mean, stddev_pop(cardinality(mailFields)) AS stdev,
       CAST(max(cardinality(mailFields)) AS INTEGER) AS max, CAST(min(cardinality(mailFields)) AS INTEGER) AS min
FROM mail_archive WHERE {_YEAR} = 2000 AND mailFields IS NOT NULL
"""

TOTAL_ATTACHMENTS_SQL = "SELECT CAST(coalesce(sum(len(attachments)), 0) AS BIGINT) AS total FROM mail_archive"

CONDITIONAL_COUNT_SQL = """
SELECT count(*) FILTER (WHERE "to" IS NOT NULL AND len("to") % 2 = 0) AS count FROM mail_archive
"""

MAIL_FROM_SENDER_SQL = """
WITH top AS (SELECT "from" FROM mail_archive GROUP BY 1 ORDER BY count(*) DESC, "from" LIMIT 1)
SELECT * FROM mail_archive WHERE "from" IN (SELECT "from" FROM top)
"""

MAIL_BEFORE_CUTOFF_SQL = """
SELECT uuid, dateUtcEpoch, strftime(epoch_ms(dateUtcEpoch), '%Y-%m-%d %H:%M:%S') AS dateString
FROM mail_archive WHERE dateUtcEpoch < 315532800000 ORDER BY dateUtcEpoch, uuid
"""

MAIL_FROM_DOMAIN_SQL = """SELECT * FROM mail_archive WHERE suffix("from", '@borealpower.example')"""

SENDER_LOCAL_PART_SQL = """SELECT uuid, "from", split_part("from", '@', 1) AS fromEmailPrefix FROM mail_archive"""

MAIL_TIMESTAMPS_SQL = """
SELECT uuid, dateUtcEpoch, epoch_ms(dateUtcEpoch) AS dateUtc,
       strftime(epoch_ms(dateUtcEpoch), '%Y-%m-%d %H:%M:%S') AS dateString
FROM mail_archive
"""

DATE_PARTITION_KEYS_SQL = """
SELECT uuid, strftime(epoch_ms(dateUtcEpoch), '%Y') AS year, strftime(epoch_ms(dateUtcEpoch), '%m') AS month,
       strftime(epoch_ms(dateUtcEpoch), '%d') AS day
FROM mail_archive
"""

HEADER_VALUE_SQL = f"SELECT uuid, {_BOX} AS value FROM mail_archive"

EXPLODE_HEADERS_SQL = """
SELECT uuid, unnest(map_keys(mailFields)) AS key, unnest(map_values(mailFields)) AS value FROM mail_archive
"""

RECIPIENTS_AND_ATTACHMENTS_SQL = """
SELECT uuid, "to", cc, bcc, CAST(len("to") AS INTEGER) AS to_count, CAST(len(cc) AS INTEGER) AS cc_count,
       CAST(len(bcc) AS INTEGER) AS bcc_count, CAST(len(attachments) AS INTEGER) AS attachment_count,
       list_transform(attachments, lambda a: a.fileName) AS attachment_names
FROM mail_archive
"""

MESSAGE_FINGERPRINTS_SQL = "SELECT uuid, md5(body) AS fingerprint FROM mail_archive"

MAIL_PER_WEEKDAY_HOUR_SQL = """
SELECT CAST(isodow(epoch_ms(dateUtcEpoch)) AS INTEGER) AS weekday, CAST(hour(epoch_ms(dateUtcEpoch)) AS INTEGER) AS hour,
       count(*) AS count
FROM mail_archive WHERE dateUtcEpoch <> 0 GROUP BY 1, 2
"""

INTERNAL_SHARE_BY_YEAR_SQL = f"""
SELECT year, internal, external, internal / (internal + external) AS internal_share FROM (
  SELECT {_YEAR} AS year, count(*) FILTER (WHERE suffix("from", '@borealpower.example')) AS internal,
         count(*) FILTER (WHERE NOT suffix("from", '@borealpower.example')) AS external
  FROM mail_archive GROUP BY 1)
"""

SENDER_ACTIVITY_BY_YEAR_SQL = f'SELECT "from", {_YEAR} AS year, count(*) AS count FROM mail_archive GROUP BY 1, 2'

NEW_SENDERS_BY_MONTH_SQL = """
SELECT strftime(epoch_ms(first), '%Y-%m') AS month, count(*) AS senders FROM (
  SELECT "from", min(dateUtcEpoch) AS first FROM mail_archive WHERE dateUtcEpoch <> 0 GROUP BY 1)
GROUP BY 1
"""

MAILBOX_ACTIVITY_SPAN_SQL = f"""
SELECT {_BOX} AS "user", count(*) AS messages, count(*) FILTER (WHERE dateUtcEpoch <> 0) AS dated,
       epoch_ms(min(nullif(dateUtcEpoch, 0))) AS first_date, epoch_ms(max(nullif(dateUtcEpoch, 0))) AS last_date
FROM mail_archive WHERE {_BOX} IS NOT NULL GROUP BY 1
"""

MAILBOX_FOLDER_SIZES_SQL = f"""
SELECT {_BOX} AS "user", mailFields['FolderName'] AS folder, count(*) AS count
FROM mail_archive WHERE {_BOX} IS NOT NULL GROUP BY 1, 2
"""

BAD_DATE_REPORT_SQL = f"""
SELECT * FROM (
  SELECT {_BOX} AS "user", count(*) AS messages, count(*) FILTER (WHERE dateUtcEpoch = 0) AS zero_dates,
         count(*) FILTER (WHERE dateUtcEpoch <> 0 AND dateUtcEpoch < 315532800000) AS early_dates
  FROM mail_archive GROUP BY 1)
WHERE zero_dates + early_dates > 0
"""

RECIPIENT_FANOUT_STATS_SQL = """
SELECT "from", count(*) AS messages, CAST(sum(n) AS BIGINT) AS total_recipients,
       sum(n) / count(*) AS avg_recipients, CAST(max(n) AS INTEGER) AS max_recipients
FROM (SELECT "from", coalesce(len("to"), 0) + coalesce(len(cc), 0) + coalesce(len(bcc), 0) AS n FROM mail_archive)
GROUP BY 1
"""

_TRIM = "regexp_replace(x, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')"

TOP_RECIPIENTS_SQL = f"""
SELECT recipient, count(*) AS messages FROM (
  SELECT unnest(list_distinct(list_filter(list_transform("to", lambda x: {_TRIM}), lambda x: x <> ''))) AS recipient
  FROM mail_archive)
GROUP BY 1 ORDER BY messages DESC, recipient ASC LIMIT 10
"""

HEADER_KEY_INVENTORY_SQL = """
SELECT key, count(*) AS messages, count(*) FILTER (WHERE value = '') AS empty_values FROM (
  SELECT unnest(map_keys(mailFields)) AS key, unnest(map_values(mailFields)) AS value FROM mail_archive)
GROUP BY 1
"""

ATTACHMENT_TYPE_SUMMARY_SQL = """
SELECT a.mimeType AS mimeType, count(*) AS attachments, count(DISTINCT uuid) AS messages,
       CAST(sum(a.size) AS BIGINT) AS total_size, CAST(sum(coalesce(octet_length(a.data), 0)) AS BIGINT) AS data_bytes
FROM (SELECT uuid, unnest(attachments) AS a FROM mail_archive)
GROUP BY 1
"""

DUPLICATE_MESSAGES_SQL = """
SELECT * FROM (
  SELECT mailFields['Message-ID'] AS message_id, count(*) AS copies,
         count(DISTINCT mailFields['UserName']) AS mailboxes, count(DISTINCT body) AS bodies
  FROM mail_archive WHERE mailFields['Message-ID'] IS NOT NULL GROUP BY 1)
WHERE copies >= 2
"""

THREAD_SUMMARY_SQL = """
SELECT thread, count(*) AS messages, count(DISTINCT "from") AS senders,
       min(nullif(dateUtcEpoch, 0)) AS first_date, max(nullif(dateUtcEpoch, 0)) AS last_date
FROM (
  SELECT lower(trim(regexp_replace(regexp_replace(subject, '^(\\s*(re|fw|fwd):)+', '', 'i'), '\\s+', ' ', 'g'))) AS thread,
         "from", dateUtcEpoch
  FROM mail_archive)
WHERE thread <> '' AND thread <> 'xunknownsubject'
GROUP BY 1
"""
