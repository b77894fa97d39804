"""The raw mail tree: ``root/mailbox/folder[/more folders]/file``, one message per file.

A tree is read as a binary file listing (``path``, ``modificationTime``, ``length``,
``content``), either straight from storage with :func:`read_mail_tree` or from a stored
listing. A listing may name a path more than once (re-listed or rewritten files); a message
file is the latest version of its path.
"""

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.schema import RAW_FILE_SCHEMA
from mailsift.session import stored

#: Bytes of file content handed on at once while a tree is read.
CONTENT_AT_ONCE = 16 << 20


def _prefix(root):
    return root.rstrip("/") + "/"


def relative_parts(root, path="path"):
    """Parts of a path below the root, as an array of strings."""
    rel = F.substr(F.col(path), F.lit(len(_prefix(root)) + 1))
    return F.split(rel, "/", -1)


def check_mail_root(files: DataFrame, root: str) -> None:
    """Fail when a listing has files but none below the root (it is not a directory of the
    listing), or when a plain file lies directly in it. Reads only the ``path`` column."""
    prefix = _prefix(root)
    parts = relative_parts(root)
    row = files.select(
        F.count(F.lit(1)).alias("all"),
        F.count_if(F.col("path").startswith(prefix)).alias("under"),
        F.count_if(F.col("path").startswith(prefix) & (F.size(parts) == 1)).alias("in_root"),
    ).first()
    if row["all"] and not row["under"]:
        raise ValueError(f"mail root is not a directory with content: {root}")
    if row["in_root"]:
        raise ValueError(f"{row['in_root']} plain file(s) lie directly in the mail root {root}")


def _mailbox_filter(root, users):
    prefix = _prefix(root)
    cond = F.lit(False)
    for user in users:
        cond = cond | F.col("path").startswith(prefix + user + "/")
    return cond


def qualified_root(spark, root: str) -> str:
    """The root as Spark's file scans write it in ``path`` (for example ``file:/data/mail``)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def mailboxes(spark, root: str, users=None) -> list[str]:
    """Mailbox folders of a tree in storage, limited to ``users`` if there are any.

    Raises when the root is no directory or holds a plain file.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        raise ValueError(f"mail root is not a directory: {root}")
    boxes = []
    for status in fs.listStatus(hpath):
        if status.isFile():
            raise ValueError(f"a plain file lies directly in the mail root: {status.getPath()}")
        boxes.append(status.getPath().getName())
    return [b for b in boxes if not users or b in users]


def read_mail_tree(spark, root: str, users=None) -> DataFrame:
    """List and read a mail tree from storage as a binary file listing.

    Every regular file is read, whatever its name or size. Only the listed mailboxes are
    looked at when ``users`` is given; those that do not exist give no rows. Listing and reading run on
    executors, and files are dealt out one by one, so a large mailbox spreads over tasks.
    """
    found = list_tree_files(spark, root, mailboxes(spark, root, users))
    prefix = qualified_root(spark, root)

    def contents(batches):
        filesystem, base = pafs.FileSystem.from_uri(root)
        for batch in batches:
            rows, size = [], 0
            for path, modified in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.timestamp("us", "UTC"))):
                with filesystem.open_input_stream(base.rstrip("/") + path[len(prefix) :]) as f:
                    content = f.read()
                rows.append((path, modified, len(content), content))
                size += len(content)
                if size > CONTENT_AT_ONCE:
                    yield _listing_batch(rows)
                    rows, size = [], 0
            yield _listing_batch(rows)

    return found.select("path", "modificationTime").repartition("path").mapInArrow(contents, RAW_FILE_SCHEMA)


def _listing_batch(rows):
    types = (pa.string(), pa.timestamp("us", "UTC"), pa.int64(), pa.binary())
    columns = zip(*rows) if rows else ((),) * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], RAW_FILE_SCHEMA.names)


def list_tree_files(spark, root: str, only=None) -> DataFrame:
    """Every regular file under a mail tree in storage, listed on executors.

    ``only`` limits it to these mailbox folders. The driver knows only the mailboxes. Executors list each mailbox's own entries, and the
    folders found there are spread over tasks again and walked recursively, so one very large
    mailbox does not become one long task. Columns: ``path`` (written as Spark's file scans
    write it), ``modificationTime``, ``length``.
    """
    prefix = qualified_root(spark, root)
    schema = "path string, modificationTime timestamp, length long, is_dir boolean"
    kinds = (pafs.FileType.File, pafs.FileType.Directory)

    def lister(recursive):
        def run(batches):
            filesystem, base = pafs.FileSystem.from_uri(root)
            base = base.rstrip("/")
            for batch in batches:
                for folder in batch.column(0).to_pylist():
                    found = filesystem.get_file_info(pafs.FileSelector(base + folder[len(prefix) :], recursive=recursive))
                    found = [x for x in found if x.type in kinds]
                    columns = [
                        pa.array([prefix + x.path[len(base) :] for x in found], pa.string()),
                        pa.array([x.mtime for x in found], pa.timestamp("us", "UTC")),
                        pa.array([x.size for x in found], pa.int64()),
                        pa.array([x.type == pafs.FileType.Directory for x in found], pa.bool_()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["path", "modificationTime", "length", "is_dir"])

        return run

    boxes = mailboxes(spark, root) if only is None else only
    width = max(1, spark.sparkContext.defaultParallelism * 4)
    folders = spark.createDataFrame([(f"{prefix}/{m}",) for m in boxes], "dir string").repartition(max(1, min(len(boxes), width)))
    first = folders.mapInArrow(lister(False), schema)
    deeper = first.where("is_dir").select("path").repartition(width).mapInArrow(lister(True), schema)
    return first.unionAll(deeper).where("not is_dir").drop("is_dir")


def latest_versions(files: DataFrame) -> DataFrame:
    """One row per path: the version with the greatest ``modificationTime``.

    Paths are nearly unique. The few that are listed more than once are found from the path
    column alone and stored; only their rows go through the window, so the content of all
    other files stays where it was read.
    """
    again = stored(files.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("path"), "repeated-paths")
    w = Window.partitionBy("path").orderBy(F.col("modificationTime").desc())
    latest = files.join(again, "path", "left_semi").withColumn("_version", F.row_number().over(w)).where(F.col("_version") == 1).drop("_version")
    return files.join(again, "path", "left_anti").unionAll(latest)


def locate_message_files(files: DataFrame, root: str, users=None) -> DataFrame:
    """Listing rows at least three parts below the root, with ``userName``, ``folderName``
    (middle parts joined by ``/``) and ``fileName``; every listed version is kept.

    Files lying directly in a mailbox give no row; no file is skipped for its name or size.
    ``users`` limits the rows to those mailboxes (an empty list or None means all); the
    mailbox test is a path prefix, so it reaches the scan as a pushed filter.
    """
    prefix = _prefix(root)
    scoped = files.where(F.col("path").startswith(prefix))
    if users:
        scoped = scoped.where(_mailbox_filter(root, users))
    parts = relative_parts(root)
    n = F.size(parts)
    return scoped.where(n >= 3).select(
        "path",
        "modificationTime",
        "length",
        "content",
        F.get(parts, 0).alias("userName"),
        F.array_join(F.slice(parts, 2, n - 2), "/").alias("folderName"),
        F.get(parts, n - 1).alias("fileName"),
    )


def message_files(files: DataFrame, root: str, users=None, check_root=True, versions=True) -> DataFrame:
    """Message files of a listing (see :func:`locate_message_files`) in their latest version.

    ``versions`` says that the listing may name a path more than once; a tree read from
    storage does not, and then nothing is shuffled.
    """
    if check_root:
        check_mail_root(files, root)
    located = locate_message_files(files, root, users)
    return (latest_versions(located) if versions else located).select(
        "path", "userName", "folderName", "fileName", "length", "content", "modificationTime"
    )


def count_files(files: DataFrame, root: str) -> DataFrame:
    """Number of distinct paths under the root, whatever their depth, name or size."""
    return (
        files.where(F.col("path").startswith(_prefix(root)))
        .select("path")
        .agg(F.count_distinct("path").cast("long").alias("files"))
    )


# ---- SQL statements of the results (DuckDB, over the stored listing as the view mail_files) --

MAILDIR_SCAN_SQL = """
SELECT path, parts[1] AS userName, array_to_string(parts[2:len(parts) - 1], '/') AS folderName,
       parts[len(parts)] AS fileName, length, content
FROM (
  SELECT *, string_split(substr(path, length('file:/srv/mailroot/maildir/') + 1), '/') AS parts,
         row_number() OVER (PARTITION BY path ORDER BY modificationTime DESC) AS rn
  FROM mail_files WHERE starts_with(path, 'file:/srv/mailroot/maildir/'))
WHERE rn = 1 AND len(parts) >= 3
"""

MAILDIR_FILE_COUNT_SQL = """
SELECT count(DISTINCT path) AS files FROM mail_files WHERE starts_with(path, 'file:/srv/mailroot/maildir/')
"""


MAILDIR_SCAN_USERS_SQL = f"""
WITH files AS ({MAILDIR_SCAN_SQL}),
top AS (SELECT userName FROM files GROUP BY 1 ORDER BY count(*) DESC, userName LIMIT 3)
SELECT * FROM files WHERE userName IN (SELECT userName FROM top UNION ALL SELECT 'no-such-mailbox')
"""
