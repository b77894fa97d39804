"""Maintained mail tables: a folder of data files plus numbered commits that name the current ones.

A change writes new files next to the old ones and then adds a commit that lists which files and
folders now make up the table, so readers always see one whole version. Nothing is deleted; files
that no commit names any more can be expired by the operator. Commits are numbered: of two
changes that started from the same version, the second fails instead of undoing the first.
"""

import logging
import time
import uuid as _uuid

from pyspark.sql import DataFrame

from mailsift.schema import MAIL_COLUMNS
from mailsift.sinks.mail_tables import write_parquet

log = logging.getLogger(__name__)

COMMITS = "_commits"
#: Last line of a commit; one without it is still being written.
COMPLETE = "complete"


class ConcurrentChange(RuntimeError):
    """The table changed, or is changing, since this change started."""


def _fs(spark, path):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def snapshot(spark, table_root) -> tuple[int, list[str]]:
    """Number of the current version (0 if there is none) and the locations that make it up."""
    jvm, fs = _fs(spark, table_root)
    commits = jvm.org.apache.hadoop.fs.Path(f"{table_root}/{COMMITS}")
    names = [st.getPath().getName() for st in fs.listStatus(commits)] if fs.exists(commits) else []
    number = max((int(n) for n in names if n.isdigit()), default=0)
    if not number:
        return 0, []
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{table_root}/{COMMITS}/{number:020d}"))
    try:
        lines = bytes(stream.readAllBytes()).decode().split("\n")
    finally:
        stream.close()
    if lines[-1] != COMPLETE:
        raise ConcurrentChange(f"commit {number} of {table_root} is not complete; if its writer died, remove it")
    return number, [x if "/" in x or ":" in x else f"{table_root}/{x}" for x in lines[:-1]]


def read_locations(spark, locations) -> DataFrame:
    return spark.read.parquet(*locations).select(*MAIL_COLUMNS)


def read_current(spark, table_root) -> DataFrame:
    _, locations = snapshot(spark, table_root)
    if not locations:
        raise ValueError(f"no table at {table_root}")
    return read_locations(spark, locations)


def _commit(spark, table_root, base, locations):
    jvm, fs = _fs(spark, table_root)
    try:
        out = fs.create(jvm.org.apache.hadoop.fs.Path(f"{table_root}/{COMMITS}/{base + 1:020d}"), False)
    except Exception as error:
        if "AlreadyExists" in str(error) or "already exists" in str(error):
            raise ConcurrentChange(f"{table_root} has changed since version {base}") from None
        raise
    try:
        out.write(bytearray("\n".join([*locations, COMPLETE]).encode()))
    finally:
        out.close()
    log.info("table %s now at version %d", table_root, base + 1)


def adopt(spark, table_root, location) -> None:
    """Start a maintained table whose first version is an existing Parquet location."""
    if snapshot(spark, table_root)[0]:
        raise ValueError(f"a table already exists at {table_root}")
    _commit(spark, table_root, 0, [location])


def publish(spark, df: DataFrame, table_root, base: int, keep=(), num_files=None, merge=False) -> str:
    """Write ``df`` to a new folder and commit it, with the locations to ``keep``, as the version
    after ``base``. Returns the folder."""
    name = f"v-{time.time_ns():020d}-{_uuid.uuid4().hex[:8]}"
    location = f"{table_root}/{name}"
    write_parquet(df, location, overwrite=False, num_files=num_files, merge=merge)
    _commit(spark, table_root, base, [*keep, name])
    return location
