"""Mail tree to typed mail table: decode, parse, assemble and store, as one lazy plan.

Every step is a projection over the message files, in built-in expressions; only files that a
listing names more than once are shuffled, to keep their latest version.
"""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from mailsift.functions import messages as M
from mailsift.functions.dates import parse_date_header
from mailsift.schema import (
    ATTACHMENT_SCHEMA,
    COLUMN_HEADER_KEYS,
    DEFAULT_BODY,
    DEFAULT_FROM,
    DEFAULT_SUBJECT,
    FILE_NAME,
    FOLDER_NAME,
    MAIL_COLUMNS,
    PROVENANCE_KEYS,
    USER_NAME,
)
from mailsift.sinks import mail_tables as sinks
from mailsift.sources import maildir

log = logging.getLogger(__name__)


def decode_messages(files: DataFrame) -> DataFrame:
    """Add ``text``: content decoded as UTF-8, each malformed sequence replaced by U+FFFD."""
    return files.withColumn("text", F.make_valid_utf8(F.col("content").cast("string")))


def parse_messages(decoded: DataFrame) -> DataFrame:
    """Add ``headers`` (NULL when rejected), ``rejected`` and ``body`` (NULL when absent)."""
    staged = (
        decoded.withColumn("_lines", M.split_lines("text"))
        .withColumn("_trimmed", M.trim_lines("_lines"))
        .withColumn("_end", M.header_end("_trimmed"))
        .withColumn("_hlines", M.header_lines("_trimmed", "_end"))
        .withColumn("rejected", M.is_rejected("text"))
    )
    entries = staged.withColumn("_entries", M.header_entries(M.unfolded_headers("_hlines")))
    return (
        entries.withColumn("headers", F.when(~F.col("rejected"), M.header_map("_entries")))
        .withColumn("body", F.when(~F.col("rejected"), M.body_from_lines("_lines", "_end")))
        .drop("_lines", "_trimmed", "_end", "_hlines", "_entries")
    )


def header(name: str):
    """Value of one header of the parsed map; NULL when absent."""
    return F.try_element_at(F.col("headers"), F.lit(name))


def mail_fields(headers="headers"):
    """Headers without a column of their own, plus the file's mailbox, folder and file name,
    which replace headers of those names."""
    dropped = list(COLUMN_HEADER_KEYS) + list(PROVENANCE_KEYS)
    kept = F.map_filter(F.col(headers), lambda k, v: ~k.isin(dropped))
    provenance = F.create_map(
        F.lit(USER_NAME), F.col("userName"),
        F.lit(FOLDER_NAME), F.col("folderName"),
        F.lit(FILE_NAME), F.col("fileName"),
    )
    return F.map_concat(kept, provenance)


def record_uuid(key):
    """Stable 8-4-4-4-12 id from the MD5 of a key, so reruns and task retries agree."""
    h = F.md5(key)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )


def build_mail_records(parsed: DataFrame, keep=("path",)) -> DataFrame:
    """Assemble typed mail records from parsed, non-rejected messages.

    Defaults apply to absent headers only; an empty header value stays empty. The id is the
    MD5 of ``mailbox/folder/file``.
    """
    ok = parsed.where(~F.col("rejected"))
    date_header = header("Date")
    record = [
        record_uuid(F.concat_ws("/", "userName", "folderName", "fileName")).alias("uuid"),
        F.coalesce(header("From"), F.lit(DEFAULT_FROM)).alias("from"),
        M.split_recipient_header(header("To")).alias("to"),
        M.split_recipient_header(header("Cc")).alias("cc"),
        M.split_recipient_header(header("Bcc")).alias("bcc"),
        parse_date_header(date_header).alias("dateUtcEpoch"),
        F.coalesce(header("Subject"), F.lit(DEFAULT_SUBJECT)).alias("subject"),
        mail_fields().alias("mailFields"),
        F.coalesce(F.col("body"), F.lit(DEFAULT_BODY)).alias("body"),
        F.lit(None).cast(ArrayType(ATTACHMENT_SCHEMA)).alias("attachments"),
    ]
    return ok.select(*keep, *record)


def mail_records(files: DataFrame, root: str, users=None, check_root=True) -> DataFrame:
    """Message files of a listing turned into mail records, with ``path`` kept beside them."""
    msgs = maildir.message_files(files, root, users, check_root=check_root)
    return build_mail_records(parse_messages(decode_messages(msgs)))


def _ingest_plan(files, root, users, condition, versions):
    msgs = maildir.message_files(files, root, users, check_root=versions, versions=versions)
    parsed = parse_messages(decode_messages(msgs))
    observation = Observation("ingest")
    observed = parsed.observe(
        observation,
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("rejected")).alias("rejected"),
        F.count_if(~F.col("rejected") & (parse_date_header(header("Date")) == 0)).alias("bad_dates"),
    )
    records = build_mail_records(observed, keep=())
    if condition is not None:
        records = records.where(condition)
    return records.select(*MAIL_COLUMNS), observation


def _report(observation):
    m = observation.get
    report = {
        "files": m.get("files", 0),
        "processed": m.get("files", 0) - m.get("rejected", 0),
        "rejected": m.get("rejected", 0),
        "bad_dates": m.get("bad_dates", 0),
    }
    log.info("ingest report: %s", report)
    return report


def etl_maildir_to_parquet(files, root, output, users=None, overwrite=False, condition=None, num_files=None, versions=True):
    """Ingest a mail tree listing into Snappy Parquet at ``output``.

    ``condition`` (a Column over the mail record) keeps only matching records before the
    write. ``versions`` is false for files that each occur once, as those of a tree read from
    storage do. Returns the counts of files found, processed, rejected and with bad dates.
    """
    if not output:
        raise ValueError("an output location is required")
    records, observation = _ingest_plan(files, root, users, condition, versions)
    sinks.write_parquet(records, output, overwrite=overwrite, num_files=num_files)
    return _report(observation)


def etl_maildir_to_avro(files, root, output, users=None, overwrite=False, condition=None, num_files=None, versions=True):
    """Ingest a mail tree listing into Snappy Avro with the mail record schema."""
    if not output:
        raise ValueError("an output location is required")
    records, observation = _ingest_plan(files, root, users, condition, versions)
    sinks.write_avro(records, output, overwrite=overwrite, num_files=num_files)
    return _report(observation)


def ingest_mail_tree(spark, root: str, output: str, users=None, file_format="parquet", **options) -> dict:
    """Ingest a mail tree from storage into ``output``, as Parquet or Avro.

    The tree's files are also listed independently of the parse. Returns the report of the
    ingest with their number as ``listed``; files directly in a mailbox are listed, but are no
    messages. Further options are those of :func:`etl_maildir_to_parquet`.
    """
    write = {"parquet": etl_maildir_to_parquet, "avro": etl_maildir_to_avro}[file_format]
    qualified = maildir.qualified_root(spark, root)
    report = write(maildir.read_mail_tree(spark, root, users), qualified, output, users=users, versions=False, **options)
    report["listed"] = maildir.list_tree_files(spark, root, maildir.mailboxes(spark, root, users)).count()
    log.info("mail tree ingest report: %s", report)
    return report


def ingest_audit_details(files: DataFrame, root: str, versions=True) -> DataFrame:
    """Status of every distinct path under the root, in its latest version: ``ignored`` (a file
    directly in a mailbox), ``rejected`` (unparsable), ``bad_date`` (no readable Date) or ``ok``.

    The listing is taken independently of the parse, so every file is accounted for.
    """
    prefix = root.rstrip("/") + "/"
    listed = files.where(F.col("path").startswith(prefix)).select("path", "modificationTime", "content")
    listed = maildir.latest_versions(listed) if versions else listed
    parts = maildir.relative_parts(root)
    parsed = parse_messages(decode_messages(listed.withColumn("_depth", F.size(parts))))
    status = (
        F.when(F.col("_depth") < 3, F.lit("ignored"))
        .when(F.col("rejected"), F.lit("rejected"))
        .when(parse_date_header(header("Date")) == 0, F.lit("bad_date"))
        .otherwise(F.lit("ok"))
    )
    return parsed.select("path", status.alias("status"))


def ingest_audit(files: DataFrame, root: str) -> DataFrame:
    """Number of paths per audit status; the counts add up to the distinct paths."""
    return ingest_audit_details(files, root).groupBy("status").agg(F.count(F.lit(1)).alias("files"))


def write_ingest_audit(files: DataFrame, root: str, output: str, overwrite=False) -> DataFrame:
    """Write the status of every listed path to ``output`` (the audit log: rejected paths and
    bad dates can be looked up there) and return the count per status read back from it."""
    details = ingest_audit_details(files, root)
    details.write.mode("overwrite" if overwrite else "errorifexists").parquet(output)
    written = files.sparkSession.read.parquet(output)
    summary = written.groupBy("status").agg(F.count(F.lit(1)).alias("files"))
    log.info("ingest audit written to %s", output)
    return summary


def ingest_audit_tree(spark, root: str) -> DataFrame:
    """Status of every file of a mail tree in storage.

    Files are listed independently of the read; one that vanished in between is ``missing``.
    """
    listed = maildir.list_tree_files(spark, root).select("path")
    read = ingest_audit_details(maildir.read_mail_tree(spark, root), maildir.qualified_root(spark, root), versions=False)
    return listed.join(read, "path", "left").select("path", F.coalesce("status", F.lit("missing")).alias("status"))
