"""Idempotent per-batch output for ``foreachBatch`` sinks.

A micro-batch that is run again after a failure writes a new attempt folder; readers take
one committed attempt per batch, so no output is lost, doubled or deleted.
"""

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _fs(spark, path):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_attempts(spark, out):
    """Location of one committed attempt per batch, in batch order."""
    jvm, fs = _fs(spark, out)
    Path = jvm.org.apache.hadoop.fs.Path
    root = Path(out)
    if not fs.exists(root):
        return []
    found = []
    for batch in sorted(st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()):
        if not batch.startswith("batch="):
            continue
        attempts = sorted(st.getPath().getName() for st in fs.listStatus(Path(f"{out}/{batch}")) if st.isDirectory())
        for a in attempts:
            if fs.exists(Path(f"{out}/{batch}/{a}/_SUCCESS")):
                found.append(f"{out}/{batch}/{a}")
                break
    return found


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    """Write one micro-batch's rows unless an earlier attempt of it already committed."""
    spark = df.sparkSession
    jvm, fs = _fs(spark, out)
    Path = jvm.org.apache.hadoop.fs.Path
    batch_dir = f"{out}/batch={batch_id:012d}"
    if fs.exists(Path(batch_dir)):
        for st in fs.listStatus(Path(batch_dir)):
            if fs.exists(Path(f"{st.getPath().toString()}/_SUCCESS")):
                return
    df.write.mode("errorifexists").parquet(f"{batch_dir}/attempt={uuid.uuid4().hex}")


def read_batches(spark, out, schema) -> DataFrame:
    """Rows of all committed batches with their ``batch`` number."""
    paths = committed_attempts(spark, out)
    if not paths:
        return spark.createDataFrame([], f"{schema}, batch long")
    df = spark.read.schema(schema).parquet(*paths)
    return df.withColumn("batch", F.regexp_extract(F.input_file_name(), r"batch=([0-9]+)", 1).cast("long"))


def latest_per_key(df: DataFrame, keys) -> DataFrame:
    """The row of the highest batch for each key."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch")
