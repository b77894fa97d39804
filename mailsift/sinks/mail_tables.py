"""Writing the mail table: Parquet, Avro, JSON lines, and year- or sender-partitioned layouts.

Every writer refuses an existing target unless ``overwrite`` is set, so a rerun never mixes
old and new part files by accident.
"""

from pyspark.sql import DataFrame

from mailsift.functions.addresses import ends_with_domain
from mailsift.functions.dates import year_key

# Avro data source class; it ships with Spark SQL and needs no extra package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Upper bound on rows per output file, so a hot partition value splits into several files.
MAX_RECORDS_PER_FILE = 1_000_000


def _mode(overwrite):
    return "overwrite" if overwrite else "errorifexists"


def _sized(df: DataFrame, num_files):
    return df.repartition(num_files) if num_files else df


def _merged(df: DataFrame, num_files) -> DataFrame:
    """``df`` in that many partitions, each made of whole ones next to one another if there are enough for an even size."""
    return df.coalesce(num_files) if df.rdd.getNumPartitions() >= 2 * num_files else df.repartition(num_files)


def write_parquet(df: DataFrame, path: str, overwrite=False, num_files=None, merge=False) -> None:
    """Snappy Parquet; ``num_files`` writes exactly that many evenly sized files (at most, if
    some would be empty), however many rows each holds. ``merge`` suits stored rows that are
    only copied: each file's task reads its part of them itself, still compressed."""
    (
        (_merged(df, num_files) if merge and num_files else _sized(df, num_files))
        .write.mode(_mode(overwrite))
        .option("compression", "snappy")
        .option("maxRecordsPerFile", 0 if num_files else MAX_RECORDS_PER_FILE)
        .parquet(path)
    )


def write_avro(df: DataFrame, path: str, overwrite=False, num_files=None) -> None:
    """Snappy Avro container files with the mail record schema (nullable arrays, map, records)."""
    (
        _sized(df, num_files)
        .write.mode(_mode(overwrite))
        .format(AVRO_FORMAT)
        .option("compression", "snappy")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .save(path)
    )


def write_json_lines(df: DataFrame, path: str, single_file=False, overwrite=False) -> None:
    """UTF-8 JSON lines, one object per row, binary as base64, NULL fields written as null.

    ``single_file`` asks for exactly one data file; the plan stays parallel up to the final
    write, which one task performs, so it suits exports of modest size.
    """
    out = df.repartition(1) if single_file else df
    (
        out.write.mode(_mode(overwrite))
        .option("encoding", "UTF-8")
        .option("ignoreNullFields", "false")
        .json(path)
    )


def write_year_partitioned(df: DataFrame, path: str, overwrite=False) -> None:
    """Parquet under ``year=YYYY`` folders, the four-digit UTC year of ``dateUtcEpoch``.

    Range partitioning on (year, date, uuid) spreads a busy year, even a single busy date such
    as the 0 default, over several tasks and gives each task a contiguous slice, so every task
    writes to one or two year folders.
    """
    keyed = df.withColumn("year", year_key("dateUtcEpoch"))
    (
        keyed.repartitionByRange("year", "dateUtcEpoch", "uuid")
        .write.mode(_mode(overwrite))
        .option("compression", "snappy")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("year")
        .parquet(path)
    )


def write_sender_partitioned(df: DataFrame, path: str, domain: str, overwrite=False) -> None:
    """One domain's mail as Parquet under ``from=address`` folders.

    Range partitioning on (from, uuid) keeps each sender in as few tasks as its size needs: a
    small sender lands in one file, a very busy one in a few, never all in one task.
    Characters such as ``/`` and ``=`` are escaped in folder names and restored on read.
    """
    kept = df.where(ends_with_domain("from", domain))
    (
        kept.repartitionByRange("from", "uuid")
        .write.mode(_mode(overwrite))
        .option("compression", "snappy")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("from")
        .parquet(path)
    )
