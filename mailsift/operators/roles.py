"""Attaching staff roles to mail by the sender's local part.

The join has no hint: Spark broadcasts the roles while their measured size allows it, and
shuffles beyond that.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.addresses import local_part
from mailsift.schema import ROLE_COLUMNS
from mailsift.sources.roles import ROLES_CSV_SCAN_SQL


def mail_with_roles(mail: DataFrame, roles: DataFrame) -> DataFrame:
    """Inner join of each message's ``fromEmailPrefix`` (text before the first ``@``) to the
    roles' ``emailPrefix``, exact. Unmatched mail drops out; a prefix listed n times gives n
    rows per message."""
    keyed = mail.withColumn("fromEmailPrefix", local_part("from"))
    return keyed.join(roles.select(*ROLE_COLUMNS), F.col("fromEmailPrefix") == F.col("emailPrefix"), "inner")


def mail_per_role(mail: DataFrame, roles: DataFrame) -> DataFrame:
    """Joined rows per (Position, Location), largest first, then Position and Location
    ascending with NULLs first."""
    joined = mail_with_roles(mail.select("from"), roles)
    return (
        joined.groupBy("Position", "Location")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("Position").asc_nulls_first(), F.col("Location").asc_nulls_first())
    )


def sender_role_lookup(mail: DataFrame, roles: DataFrame, prefix: str) -> DataFrame:
    """Sender, Position and Location of every joined row whose sender starts with the prefix
    (case-sensitive); one row per joined row, so a sender matched twice gives two rows.

    The prefix test is applied to the mail before the join and reaches the Parquet scan."""
    senders = mail.select("from").where(F.col("from").startswith(prefix))
    return mail_with_roles(senders, roles).select("from", "Position", "Location")


def most_frequent_role_sender_prefix(mail: DataFrame, roles: DataFrame, length: int = 6) -> DataFrame:
    """One row: the first ``length`` characters of the most frequent sender that has a role
    (ties by sender ascending)."""
    joined = mail_with_roles(mail.select("from"), roles).select("from").distinct()
    counts = mail.groupBy("from").agg(F.count(F.lit(1)).alias("n")).join(joined, "from", "left_semi")
    top = counts.orderBy(F.col("n").desc(), F.col("from").asc()).limit(1)
    return top.select(F.substring("from", 1, length).alias("prefix"))


# ---- SQL statements of the results (DuckDB, over the stored tables as views) ----------------

MAIL_WITH_ROLES_SQL = f"""
WITH roles AS ({ROLES_CSV_SCAN_SQL})
SELECT m.*, split_part(m."from", '@', 1) AS fromEmailPrefix, r.emailPrefix, r.Name, r.Position, r.Location
FROM mail_archive m JOIN roles r ON split_part(m."from", '@', 1) = r.emailPrefix
"""

MAIL_PER_ROLE_SQL = f"""
SELECT Position, Location, count(*) AS count FROM ({MAIL_WITH_ROLES_SQL})
GROUP BY 1, 2 ORDER BY count DESC, Position ASC NULLS FIRST, Location ASC NULLS FIRST
"""

SENDER_ROLE_LOOKUP_SQL = f"""
WITH joined AS ({MAIL_WITH_ROLES_SQL}),
top AS (
  SELECT substr(m."from", 1, 6) AS prefix FROM mail_archive m
  WHERE m."from" IN (SELECT "from" FROM joined)
  GROUP BY m."from" ORDER BY count(*) DESC, m."from" LIMIT 1)
SELECT "from", Position, Location FROM joined WHERE starts_with("from", (SELECT prefix FROM top))
"""
