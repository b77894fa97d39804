"""Streaming jobs over arriving message files.

* :func:`start_incremental_ingest` parses every arriving file version on executors and
  appends it to a version log through Spark's exactly-once file sink; the mail table is the
  latest version of each path, resolved when it is read (:func:`read_ingested_mail`).
* :func:`start_mailbox_file_counts` keeps running file counts per mailbox, each path counted
  at its first arrival, and publishes the updated counts after every batch.
* :func:`start_sender_daily_arrivals` counts first arrivals per sender and arrival day.
* :func:`start_hourly_volume` counts messages per UTC hour of their Date header with a
  24-hour event-time allowance and emits each hour once it is final.

Per-path state lives in the state store, partitioned by path across tasks; use the RocksDB
provider (``spark.sql.streaming.stateStore.providerClass``) when it outgrows memory.
"""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions.dates import parse_date_header, utc_timestamp
from mailsift.plans import ingest
from mailsift.schema import DEFAULT_FROM, MAIL_COLUMNS
from mailsift.sources import maildir
from mailsift.streaming import batches


def _parsed(files: DataFrame, root: str) -> DataFrame:
    return ingest.parse_messages(ingest.decode_messages(maildir.locate_message_files(files, root)))


def _start(writer, checkpoint, available_now):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---- incremental ingest ------------------------------------------------------------------


def start_incremental_ingest(stream: DataFrame, root: str, log_path: str, checkpoint: str, available_now=True):
    """Append every arriving file version, parsed, to the version log at ``log_path``.

    Rejected versions are logged too (with ``rejected`` set), so a rejected rewrite hides
    the path's older record when the table is read.
    """
    parsed = _parsed(stream, root)
    every_version = parsed.withColumn("_rejected", F.col("rejected")).withColumn("rejected", F.lit(False))
    versions = ingest.build_mail_records(every_version, keep=("path", "modificationTime", "_rejected"))
    log_rows = versions.withColumnRenamed("_rejected", "rejected")
    writer = log_rows.writeStream.format("parquet").option("path", log_path).outputMode("append")
    return _start(writer, checkpoint, available_now)


def ingested_versions(spark, log_path) -> DataFrame:
    """The latest logged version of every path, rejected ones included."""
    logged = spark.read.parquet(log_path)
    w = Window.partitionBy("path").orderBy(F.col("modificationTime").desc())
    return logged.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def read_ingested_mail(spark, log_path) -> DataFrame:
    """The mail table: one record per path in its latest version, unless that is rejected."""
    latest = ingested_versions(spark, log_path)
    return latest.where(~F.col("rejected")).select(*MAIL_COLUMNS)


def ingest_counts(spark, log_path) -> DataFrame:
    """Paths ingested and rejected in their latest version."""
    latest = ingested_versions(spark, log_path)
    return latest.agg(F.count_if(~F.col("rejected")).alias("records"), F.count_if("rejected").alias("rejected"))


# ---- running counts ----------------------------------------------------------------------


def start_mailbox_file_counts(stream: DataFrame, root: str, out: str, checkpoint: str, available_now=True):
    """Running distinct-path counts per mailbox; each batch publishes the changed counts."""
    located = maildir.locate_message_files(stream, root)
    firsts = located.select("path", F.col("userName").alias("user")).dropDuplicates(["path"])
    counts = firsts.groupBy("user").agg(F.count(F.lit(1)).alias("files"))
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, i: batches.write_batch(df, out, i))
    return _start(writer, checkpoint, available_now)


def read_mailbox_file_counts(spark, out) -> DataFrame:
    return batches.latest_per_key(batches.read_batches(spark, out, "user string, files long"), ["user"])


def start_sender_daily_arrivals(stream: DataFrame, root: str, out: str, checkpoint: str, available_now=True):
    """First arrival of each path, with its sender and UTC arrival day; the earliest version
    of a path wins even when several versions arrive in one batch."""
    parsed = _parsed(stream, root)
    sender = F.coalesce(ingest.header("From"), F.lit(DEFAULT_FROM))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("modificationTime") / F.lit(86400)).cast("int"))
    info = parsed.select("path", "modificationTime", F.struct(F.col("rejected"), sender.alias("sender"), day.alias("day")).alias("i"))
    firsts = info.groupBy("path").agg(F.min_by("i", "modificationTime").alias("i"))
    flat = firsts.select("path", F.col("i.rejected").alias("rejected"), F.col("i.sender").alias("sender"), F.col("i.day").alias("day"))
    writer = flat.writeStream.outputMode("update").foreachBatch(lambda df, i: batches.write_batch(df, out, i))
    return _start(writer, checkpoint, available_now)


def read_sender_daily_arrivals(spark, out) -> DataFrame:
    firsts = batches.latest_per_key(
        batches.read_batches(spark, out, "path string, rejected boolean, sender string, day date"), ["path"]
    )
    return firsts.where(~F.col("rejected")).groupBy("sender", "day").agg(F.count(F.lit(1)).alias("files"))


# ---- event-time windows ------------------------------------------------------------------


HOUR_MS = 3_600_000
HOUR_SCHEMA = "hour long, messages long"


def _count_hour(key, batches, state):
    """Add up one hour's messages, and hand on the sum once the watermark has passed its end."""
    end = int(key[0]) + HOUR_MS
    if state.hasTimedOut:
        messages = state.get[0]
        state.remove()
        yield pd.DataFrame({"hour": [key[0]], "messages": [messages]})
        return
    arrived = sum(len(batch) for batch in batches)
    # An hour that is already final takes no more messages.
    if not state.getCurrentWatermarkMs() or end > state.getCurrentWatermarkMs():
        state.update(((state.get[0] if state.exists else 0) + arrived,))
        state.setTimeoutTimestamp(max(end, 1))


def start_hourly_volume(stream: DataFrame, root: str, out: str, checkpoint: str, lateness="24 hours", available_now=True):
    """Messages per UTC hour of the Date header, each path counted at its first arrival.

    The watermark trails the largest event time seen by ``lateness``. Messages dated after their own
    arrival count in their hour, but do not move it, so one wrong date never makes all others late.
    Each hour is written once, when the watermark passes its end; what comes later is dropped.
    """
    parsed = _parsed(stream, root)
    ms = parse_date_header(ingest.header("Date"))
    dated = parsed.select("path", "rejected", ms.alias("ms"), (ms <= F.unix_millis("modificationTime")).alias("possible"))
    events = (
        dated.withColumn("progress", F.when(F.col("possible") & ~F.col("rejected") & (F.col("ms") != 0), F.timestamp_millis("ms")))
        .withWatermark("progress", lateness)
        .dropDuplicates(["path"])
        .where(~F.col("rejected") & (F.col("ms") != 0))
    )
    hour = F.col("ms") - F.pmod(F.col("ms"), F.lit(HOUR_MS))
    hours = events.select(hour.alias("hour"), "progress").groupBy("hour").applyInPandasWithState(_count_hour, HOUR_SCHEMA, "messages long", "append", "EventTimeTimeout")
    final = hours.select(utc_timestamp("hour").alias("window_start"), "messages")
    writer = final.writeStream.format("parquet").option("path", out).outputMode("append")
    return _start(writer, checkpoint, available_now)


def open_hours(spark, checkpoint) -> DataFrame:
    """Hours still held in the query's state: not yet final when the stream stopped.

    Read with Spark's state data source from the checkpoint, after the query has stopped.
    """
    meta = spark.read.format("state-metadata").load(checkpoint)
    ops = [r["operatorId"] for r in meta.where(F.col("operatorName") == "applyInPandasWithState").collect()]
    if not ops:
        return spark.createDataFrame([], "window_start timestamp_ntz, messages long")
    state = spark.read.format("statestore").option("operatorId", ops[0]).load(checkpoint).where("value.groupState is not null")
    return state.select(utc_timestamp("key.hour").alias("window_start"), F.col("value.groupState.messages").alias("messages"))


def read_hourly_volume(spark, out, checkpoint=None) -> DataFrame:
    """Final hour counts; with the stopped query's checkpoint, hours not yet final are added,
    giving the result for the whole stream so far."""
    emitted = spark.read.schema("window_start timestamp_ntz, messages long").parquet(out)
    if checkpoint is None:
        return emitted
    return emitted.unionByName(open_hours(spark, checkpoint))
