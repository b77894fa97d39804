"""Session settings and shared storage locations."""

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name="mailsift", master=None, shuffle_partitions=None, extra=None):
    """Create or get a session with the settings the jobs are tuned for.

    Adaptive execution stays on so shuffle partitions coalesce and skewed joins split at run
    time. ``master`` and ``shuffle_partitions`` are left to the cluster when not given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark):
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session without one gets a fresh local folder, so ``DataFrame.checkpoint`` and the
    jobs' scratch output have somewhere to go; a cluster session must name a shared folder,
    since a folder on one machine is not visible to executors elsewhere.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
            current = tempfile.mkdtemp(prefix="mailsift-checkpoints-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def scratch_path(spark, name):
    """A new, unused location under the shared checkpoint folder, for one job's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df, name):
    """``df`` written once under the shared checkpoint folder and read back.

    This cuts the lineage, so a lost executor never repeats the work before it, and gives
    adaptive execution a plain scan whose joins it can size and split.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BYTES_DEFAULT = 64 << 20


def small_arrow_batches(spark):
    """Let record batches for Python end at 8 MB, unless the session has its own limit.

    A Python task holds a batch of texts and what it makes of them at once, twice over with the
    copies on their way; at Spark's 64 MB that can be more than an executor leaves for Python.
    """
    if spark.conf.get(ARROW_BYTES).rstrip("b") == str(ARROW_BYTES_DEFAULT):
        spark.conf.set(ARROW_BYTES, str(8 << 20))


def table_path(tables_dir, name):
    """Location of a stored table inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
