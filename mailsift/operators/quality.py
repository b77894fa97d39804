"""Data quality of a stored mail table: copies and known defects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.schema import DEFAULT_FROM, MAIL_COLUMNS, PLAUSIBLE_DATE_CUTOFF_MS, USER_NAME
from mailsift.session import stored

DEFECTS = (
    "unknown_date",
    "early_date",
    "no_mailbox",
    "default_sender",
    "empty_sender",
    "duplicate_uuid",
    "null_required",
)


def _content():
    """All columns but uuid; the map's entries are sorted, so their order does not matter."""
    return [F.array_sort(F.map_entries(c)).alias(c) if c == "mailFields" else F.col(c) for c in MAIL_COLUMNS if c != "uuid"]


def content_digest():
    return F.sha2(F.to_json(F.struct(*_content())), 256)


def dedupe_mail(mail: DataFrame) -> DataFrame:
    """One row per group of copies (equal in every column but uuid): the smallest uuid.

    Short hashes that occur more than once are found first, from narrow rows. Only messages with
    such a hash get a full digest and are grouped by it, and an even smaller part travels: one
    candidate per task and group.
    """
    keyed = mail.withColumn("_hash", F.xxhash64(*_content()))
    again = stored(keyed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash"), "copied-mail")
    first = F.min_by(F.struct(*MAIL_COLUMNS), "uuid").alias("_first")
    kept = keyed.join(again, "_hash", "left_semi").groupBy(content_digest().alias("_digest")).agg(first).select("_first.*")
    return keyed.join(again, "_hash", "left_anti").select(*MAIL_COLUMNS).unionAll(kept)


def validate_mail_table(mail: DataFrame) -> DataFrame:
    """One row per distinct (uuid, defect) found, from one pass grouped by uuid."""
    ms = F.col("dateUtcEpoch")
    has_box = F.coalesce(F.array_contains(F.map_keys("mailFields"), F.lit(USER_NAME)), F.lit(False))
    found = {
        "unknown_date": ms == 0,
        "early_date": (ms != 0) & (ms < F.lit(PLAUSIBLE_DATE_CUTOFF_MS)),
        "no_mailbox": ~has_box,
        "default_sender": F.col("from") == F.lit(DEFAULT_FROM),
        "empty_sender": F.col("from") == F.lit(""),
        "null_required": F.col("uuid").isNull() | F.col("from").isNull() | ms.isNull() | F.col("subject").isNull() | F.col("body").isNull(),
    }
    rows = mail.select("uuid", *[c.alias(name) for name, c in found.items()])
    per_uuid = rows.groupBy("uuid").agg(F.count("uuid").alias("_n"), *[F.bool_or(name).alias(name) for name in found])
    found = {name: F.col(name) for name in found} | {"duplicate_uuid": F.col("_n") > 1}
    return per_uuid.select("uuid", F.explode(F.array_compact(F.array(*[F.when(found[d], F.lit(d)) for d in DEFECTS]))).alias("defect"))


def defect_counts(defects: DataFrame) -> DataFrame:
    return defects.groupBy("defect").agg(F.count(F.lit(1)).alias("records"))


# ---- SQL statements of the results (DuckDB, over the stored tables as views) ----------------

VALIDATE_MAIL_TABLE_SQL = """
SELECT DISTINCT uuid, defect FROM (
  SELECT uuid, 'unknown_date' AS defect FROM mail_archive WHERE dateUtcEpoch = 0
  UNION ALL SELECT uuid, 'early_date' FROM mail_archive WHERE dateUtcEpoch <> 0 AND dateUtcEpoch < 315532800000
  UNION ALL SELECT uuid, 'no_mailbox' FROM mail_archive
    WHERE mailFields IS NULL OR NOT list_contains(map_keys(mailFields), 'UserName')
  UNION ALL SELECT uuid, 'default_sender' FROM mail_archive WHERE "from" = 'XUnknownFrom@unknown.com'
  UNION ALL SELECT uuid, 'empty_sender' FROM mail_archive WHERE "from" = ''
  UNION ALL SELECT uuid, 'duplicate_uuid' FROM mail_archive
    WHERE uuid IN (SELECT uuid FROM mail_archive WHERE uuid IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT uuid, 'null_required' FROM mail_archive
    WHERE uuid IS NULL OR "from" IS NULL OR dateUtcEpoch IS NULL OR subject IS NULL OR body IS NULL)
"""

DEDUPE_MAIL_ARCHIVE_SQL = """
SELECT m.* FROM mail_archive m JOIN (
  SELECT min(uuid) AS uuid FROM mail_archive
  GROUP BY "from", "to", cc, bcc, dateUtcEpoch, subject, list_sort(map_entries(mailFields)), body, attachments
) k USING (uuid)
"""
