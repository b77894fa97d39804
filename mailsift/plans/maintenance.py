"""Maintenance jobs on a stored mail table: compaction, copies, defects, merges and upserts.

Each job writes what changed with :mod:`mailsift.plans.tables` and commits it only after the write
finished, so readers switch from one whole version to the next.
"""

import logging
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from mailsift.operators import quality
from mailsift.plans import tables
from mailsift.plans.ingest import mail_records
from mailsift.schema import FILE_NAME, FOLDER_NAME, MAIL_COLUMNS, USER_NAME
from mailsift.session import stored
from mailsift.sinks.mail_tables import write_parquet
from mailsift.sources import mail_tables as src

log = logging.getLogger(__name__)


def _count():
    return F.count(F.lit(1))


# Size aimed at by compaction when no file count is given.
COMPACT_FILE_BYTES = 512 * 1024 * 1024


def stored_bytes(spark, location) -> int:
    """Total size of the files under a location, from storage metadata alone."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength())


def compact_table(spark, table_root, num_files: int = None, file_bytes: int = COMPACT_FILE_BYTES) -> str:
    """Rewrite the current version into evenly sized Snappy Parquet files.

    ``num_files`` fixes the count; by default it follows the stored size, one file per
    ``file_bytes``, so the rewrite spreads over as many tasks as the table needs.
    """
    base, locations = tables.snapshot(spark, table_root)
    if num_files is None:
        num_files = max(1, -(-sum(stored_bytes(spark, x) for x in locations) // file_bytes))
    if num_files < 1:
        raise ValueError("num_files must be at least 1")
    return tables.publish(spark, tables.read_locations(spark, locations), table_root, base, num_files=num_files, merge=True)


def dedupe_table(spark, table_root) -> dict:
    """Keep one row per group of copies in a new version; report the copies removed."""
    base, locations = tables.snapshot(spark, table_root)
    current = tables.read_locations(spark, locations)
    tables.publish(spark, quality.dedupe_mail(current), table_root, base)
    report = {"rows": current.count(), "kept": tables.read_current(spark, table_root).count()}
    report["copies_removed"] = report["rows"] - report["kept"]
    log.info("dedupe report: %s", report)
    return report


def write_defects(mail: DataFrame, output, overwrite=False) -> dict:
    """Write the (uuid, defect) list as Parquet and return the number of records per defect."""
    defects = quality.validate_mail_table(mail)
    write_parquet(defects, output, overwrite=overwrite)
    written = mail.sparkSession.read.parquet(output)
    counts = {r["defect"]: r["records"] for r in quality.defect_counts(written).collect()}
    log.info("defects per kind: %s", counts)
    return counts


def merge_json_exports(spark, table_root, json_lines: DataFrame) -> dict:
    """Add exported mail to the table without duplicate records, keyed by uuid.

    The table's files stay as they are and get one folder beside them. A JSON row whose uuid is new is inserted once (one of
    its repeats); rows whose uuid exists change nothing; rows without a uuid are skipped.
    """
    base, locations = tables.snapshot(spark, table_root)
    good = stored(src.read_json_lines(json_lines), "json-rows")
    known = tables.read_locations(spark, locations).select("uuid")
    fresh = good.where(F.col("uuid").isNotNull()).join(known, "uuid", "left_anti").dropDuplicates(["uuid"]).select(*MAIL_COLUMNS)
    added = tables.publish(spark, fresh, table_root, base, keep=locations)
    report = {
        "json_rows": good.count(),
        "inserted": spark.read.parquet(added).count(),
        "skipped_null_uuid": good.where(F.col("uuid").isNull()).count(),
    }
    report["skipped_existing"] = report["json_rows"] - report["inserted"] - report["skipped_null_uuid"]
    log.info("merge report: %s", report)
    return report


def _file_key():
    f = F.col("mailFields")
    return F.concat_ws(
        "\u0000", F.try_element_at(f, F.lit(USER_NAME)), F.try_element_at(f, F.lit(FOLDER_NAME)), F.try_element_at(f, F.lit(FILE_NAME))
    )


def upsert_message_files(spark, table_root, files: DataFrame, root: str) -> dict:
    """Merge new or rewritten message files into the table, keyed by mailbox, folder and file.

    The latest version of each updated key replaces the stored record or is inserted; stored
    records whose key is not updated stay as they are, uuid included; a rejected update
    leaves the stored record alone. Only data files that hold replaced records are rewritten;
    the driver holds the names of the table's files.
    """
    base, locations = tables.snapshot(spark, table_root)
    current = tables.read_locations(spark, locations)
    updates = stored(mail_records(files, root).drop("path").withColumn("_key", _file_key()), "mail-updates")
    keys = current.select(_file_key().alias("_key"), F.input_file_name().alias("_file"))
    hit = stored(keys.join(updates.select("_key"), "_key", "left_semi").groupBy("_file").agg(_count().alias("n")), "files-to-rewrite")
    replaced = {unquote(r["_file"]): r["n"] for r in hit.collect()}
    untouched = [x for x in map(unquote, current.inputFiles()) if x not in replaced]
    merged = updates
    if replaced:
        rewritten = tables.read_locations(spark, list(replaced)).withColumn("_key", _file_key())
        merged = rewritten.join(updates.select("_key"), "_key", "left_anti").unionByName(updates)
    tables.publish(spark, merged.select(*MAIL_COLUMNS), table_root, base, keep=untouched)
    found = sum(replaced.values())
    report = {"inserted": updates.count() - found, "replaced": found, "unchanged": current.count() - found}
    log.info("upsert report: %s", report)
    return report


def json_exports_to_parquet(json_lines: DataFrame, output, quarantine, overwrite=False) -> dict:
    """Write the good lines of JSON exports as Snappy Parquet mail and the bad lines, with
    their text, to a quarantine folder. Returns good and bad line counts."""
    parsed = src.parse_json_lines(json_lines)
    good_obs, bad_obs = Observation("good"), Observation("bad")
    good = parsed.where("good").select(*MAIL_COLUMNS).observe(good_obs, _count().alias("rows"))
    write_parquet(good, output, overwrite=overwrite)
    bad = parsed.where(~F.col("good")).select("line").observe(bad_obs, _count().alias("rows"))
    bad.write.mode("overwrite" if overwrite else "errorifexists").parquet(quarantine)
    report = {"good": good_obs.get["rows"], "bad": bad_obs.get["rows"]}
    log.info("json conversion report: %s", report)
    return report
