"""Incremental ingest straight from a mail tree in storage, stopped and restarted."""

import os

from mailsift.streaming import jobs as stream_jobs
from mailsift.streaming.sources import mail_tree_stream


def write(base, rel, content):
    p = os.path.join(base, rel)
    os.makedirs(os.path.dirname(p), exist_ok=True)
    with open(p, "wb") as fh:
        fh.write(content)


def test_tree_stream_ingest(spark, tmp_path):
    base = str(tmp_path / "maildir")
    root = "file:" + base
    out, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    # Made-up message files for the test.
    write(base, "a-a/inbox/1.", b"From: a@x\nSubject: one\n\nbody\n")
    write(base, "a-a/_sent/2.", b"From: a@x\nSubject: two\n\nbody\n")
    stream_jobs.start_incremental_ingest(mail_tree_stream(spark, root), root, out, ckpt).awaitTermination()
    first = {r["subject"] for r in stream_jobs.read_ingested_mail(spark, out).collect()}
    assert first == {"one", "two"}
    write(base, "b-b/projects/q1/3.", b"From: b@x\nSubject: three\n\nbody\n")
    write(base, "b-b/inbox/4.", b"oops\n")
    stream_jobs.start_incremental_ingest(mail_tree_stream(spark, root), root, out, ckpt).awaitTermination()
    rows = stream_jobs.read_ingested_mail(spark, out).collect()
    assert sorted(r["subject"] for r in rows) == ["one", "three", "two"]
    counts = stream_jobs.ingest_counts(spark, out).first()
    assert (counts["records"], counts["rejected"]) == (3, 1)


def test_batch_output_is_written_once(spark, tmp_path):
    from mailsift.streaming import batches

    out = str(tmp_path / "counts")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "user string, files long")
    again = spark.createDataFrame([("a", 5)], "user string, files long")
    later = spark.createDataFrame([("a", 3)], "user string, files long")
    batches.write_batch(first, out, 0)
    batches.write_batch(again, out, 0)
    batches.write_batch(later, out, 1)
    rows = batches.read_batches(spark, out, "user string, files long")
    assert sorted((r.user, r.files, r.batch) for r in rows.collect()) == [("a", 1, 0), ("a", 3, 1), ("b", 2, 0)]
    latest = {r.user: r.files for r in batches.latest_per_key(rows, ["user"]).collect()}
    assert latest == {"a": 3, "b": 2}
