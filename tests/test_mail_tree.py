"""Reading a real mail tree from storage: layout rules, mailbox lists, listing and ingest."""

import os

import pytest
from pyspark.sql import functions as F

from mailsift.plans import ingest
from mailsift.sources import maildir


def make_tree(base):
    # Made-up message files for the test.
    files = {
        "alpha-a/inbox/1.": b"From: a@x\r\nDate: Wed, 2 Jan 2002 09:26:29 -0800 (PST)\r\n\r\nhello\n",
        "alpha-a/_sent/2.": b"From: a@x\n\nsent\n",
        "alpha-a/projects/q1 2001/3.": b"From: a@x\nSubject: nested\n\nbody\n",
        "alpha-a/stray": b"From: ignored@x\n\n",
        "beta-b/inbox/4.": b"oops\nFrom: b@x\n\n",
        "beta-b/inbox/5.": b"",
        "beta-b/inbox/_6": b"From: hidden@x\n\n",
        "beta-b/.kept/.7": b"From: hidden@x\n\n",
    }
    for rel, content in files.items():
        p = os.path.join(base, rel)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "wb") as fh:
            fh.write(content)
    return files


def test_read_and_ingest_tree(spark, tmp_path):
    base = str(tmp_path / "maildir")
    files = make_tree(base)
    root = "file://" + base
    listing = maildir.read_mail_tree(spark, root)
    msgs = {r["path"].split("/maildir/", 1)[1]: r for r in maildir.message_files(listing, "file:" + base).collect()}
    assert "alpha-a/_sent/2." in msgs and "alpha-a/projects/q1 2001/3." in msgs and "alpha-a/stray" not in msgs
    assert msgs["alpha-a/projects/q1 2001/3."]["folderName"] == "projects/q1 2001"
    recs = {r["path"].split("/maildir/", 1)[1]: r for r in ingest.mail_records(listing, "file:" + base).collect()}
    assert recs["alpha-a/inbox/1."]["dateUtcEpoch"] == 1009992389000
    assert "beta-b/inbox/4." not in recs
    only_beta = maildir.read_mail_tree(spark, root, ["beta-b", "gamma-c"])
    assert only_beta.where(~F.col("path").contains("/beta-b/")).count() == 0

    listed = maildir.list_tree_files(spark, root)
    assert listed.count() == len(files)
    assert set(r["path"].split("/maildir/", 1)[1] for r in listed.collect()) == set(files)


def test_tree_audit_accounts_for_every_file(spark, tmp_path):
    base = str(tmp_path / "maildir")
    files = make_tree(base)
    audit = {r["path"].split("/maildir/", 1)[1]: r["status"] for r in ingest.ingest_audit_tree(spark, "file://" + base).collect()}
    assert set(audit) == set(files)
    assert audit["alpha-a/stray"] == "ignored"
    assert audit["beta-b/inbox/4."] == "rejected"
    assert audit["alpha-a/inbox/1."] == "ok" and audit["alpha-a/_sent/2."] == "bad_date"
    assert audit["beta-b/inbox/_6"] == audit["beta-b/inbox/5."] == audit["beta-b/.kept/.7"] == "bad_date"


def test_every_file_is_ingested_without_a_shuffle_of_content(spark, tmp_path):
    base = str(tmp_path / "maildir")
    files = make_tree(base)
    out = str(tmp_path / "out")
    report = ingest.ingest_mail_tree(spark, "file://" + base, out)
    assert report == {"files": len(files) - 1, "processed": len(files) - 2, "rejected": 1, "bad_dates": len(files) - 3, "listed": len(files)}
    places = {tuple(r.mailFields[k] for k in ("UserName", "FolderName", "FileName")) for r in spark.read.parquet(out).collect()}
    assert {("beta-b", ".kept", ".7"), ("beta-b", "inbox", "_6"), ("beta-b", "inbox", "5.")} < places and len(places) == len(files) - 2
    report = ingest.ingest_mail_tree(spark, "file://" + base, str(tmp_path / "none"), users=["no-such-box"])
    assert report["files"] == report["listed"] == spark.read.parquet(str(tmp_path / "none")).count() == 0
    messages = maildir.message_files(maildir.read_mail_tree(spark, "file://" + base), "file:" + base, check_root=False, versions=False)
    plan = messages._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("MapInArrow") and "Exchange" not in plan[: plan.index("MapInArrow")]


def test_root_must_be_a_clean_directory(spark, tmp_path):
    with pytest.raises(ValueError):
        maildir.read_mail_tree(spark, "file://" + str(tmp_path / "missing"))
    base = tmp_path / "maildir"
    (base / "u" / "inbox").mkdir(parents=True)
    (base / "u" / "inbox" / "1.").write_bytes(b"A: 1\n\n")
    (base / "loose").write_bytes(b"x")
    with pytest.raises(ValueError):
        maildir.read_mail_tree(spark, "file://" + str(base))
