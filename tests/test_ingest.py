"""Mail tree ingest: the Spark plan against a row-at-a-time statement of the rules, over every
message file of the stored listings, and on small made-up messages with odd shapes."""

import os
import re
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mailsift.functions.dates import parse_date_header
from mailsift.functions.messages import split_recipient_header
from mailsift.plans import ingest
from mailsift.schema import RAW_FILE_SCHEMA
from mailsift.sources import maildir
from rules_parser import parse, record

ROOT = "file:/srv/mailroot/maildir"


def latest_files(folder):
    table = pq.read_table(os.path.join(folder, "mail_files.parquet")).to_pylist()
    best = {}
    for r in table:
        if not r["path"].startswith(ROOT + "/"):
            continue
        cur = best.get(r["path"])
        if cur is None or r["modificationTime"] > cur["modificationTime"]:
            best[r["path"]] = r
    return best


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_records_match_rules(spark, tables, scale):
    folder = tables(scale)
    files = spark.read.parquet(os.path.join(folder, "mail_files.parquet"))
    got = {r["path"]: r for r in ingest.mail_records(files, ROOT).collect()}
    expected = {}
    for path, r in latest_files(folder).items():
        parts = path[len(ROOT) + 1 :].split("/")
        if len(parts) < 3:
            continue
        rec = record(path, parts[0], "/".join(parts[1:-1]), parts[-1], r["content"])
        if rec is not None:
            expected[path] = rec
    assert set(got) == set(expected)
    for path, want in expected.items():
        row = got[path]
        for col, value in want.items():
            assert row[col] == value, (path, col, row[col], value)
    uuids = [r["uuid"] for r in got.values()]
    assert len(set(uuids)) == len(uuids)
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", u) for u in uuids)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_accounts_for_every_path(spark, tables, scale):
    folder = tables(scale)
    files = spark.read.parquet(os.path.join(folder, "mail_files.parquet"))
    audit = {r["status"]: r["files"] for r in ingest.ingest_audit(files, ROOT).collect()}
    latest = latest_files(folder)
    want = {}
    for path, r in latest.items():
        parts = path[len(ROOT) + 1 :].split("/")
        if len(parts) < 3:
            status = "ignored"
        else:
            rec = record(path, parts[0], "/".join(parts[1:-1]), parts[-1], r["content"])
            status = "rejected" if rec is None else ("bad_date" if rec["dateUtcEpoch"] == 0 else "ok")
        want[status] = want.get(status, 0) + 1
    assert audit == want
    assert sum(audit.values()) == len(latest)


def _raw(spark, items):
    # Made-up message files for the test.
    t = datetime(2001, 1, 1, tzinfo=timezone.utc)
    rows = [(ROOT + "/" + p, t, len(c), c) for p, c in items]
    return spark.createDataFrame(rows, RAW_FILE_SCHEMA)


EDGE_TEXTS = [
    ("Subject: a\r\n b\r\n\r\nx\n\ny\n", {"Subject": "a b"}, "x  y"),
    ("To: \n\ta, \n\tb\n\n", {"To": " a, b"}, ""),
    ("Subject: a\n RE: b\n\nx", {"Subject": "a", "RE": "b"}, "x"),
    ("A: 1\nA: 2\n z", {"A": "2 z"}, None),
    ("A: 1\nB:2", {"A": "1 B:2"}, None),
    ("X-cc:", {"X-cc": ""}, None),
    ("A: 1\n \t\nB: 2", {"A": "1"}, "B: 2"),
    ("", {}, None),
    ("\n", {}, ""),
    ("A: 1\rB: 2\r\rbody\r", {"A": "1", "B": "2"}, "body"),
]


@pytest.mark.parametrize("text,headers,body", EDGE_TEXTS)
def test_header_and_body_rules(spark, text, headers, body):
    files = _raw(spark, [("u/inbox/1.", text.encode("utf-8"))])
    row = ingest.parse_messages(ingest.decode_messages(maildir.message_files(files, ROOT))).first()
    assert row["rejected"] is False
    assert row["headers"] == headers
    assert row["body"] == body
    assert parse(text) == (headers, body)


def test_rejected_message(spark):
    files = _raw(spark, [("u/inbox/1.", b"oops\nA: 1")])
    row = ingest.parse_messages(ingest.decode_messages(maildir.message_files(files, ROOT))).first()
    assert row["rejected"] is True and row["headers"] is None


def test_malformed_utf8_is_replaced(spark):
    files = _raw(spark, [("u/inbox/1.", bytes([0x61, 0xFF, 0x62])), ("u/inbox/2.", b"caf\xe9")])
    got = {r["path"]: r["text"] for r in ingest.decode_messages(maildir.message_files(files, ROOT)).collect()}
    assert got[ROOT + "/u/inbox/1."] == "a�b"
    assert got[ROOT + "/u/inbox/2."] == "caf�"


@pytest.mark.parametrize(
    "value,expected",
    [
        ("Wed, 2 Jan 2002 09:26:29 -0800 (PST)", 1009992389000),
        ("Tue, 02 Jan 0001 09:26:29 -0800 (PST)", -62135447611000),
        ("Mon, 31 Dec 1979 16:00:00 -0800 (PST)", 315532800000),
        ("Thu, 31 Feb 2001 10:00:00 -0800 (PST)", 0),
        ("sometime last week", 0),
        ("Wed, 2 Jan 2002 09:26:29 -0800", 0),
        ("Wed, 2 Jan 2002 09:26:29 +1900 (X)", 1009895189000),
        ("Wed, 2 Jan 2002 09:26:29 -2400 (X)", 1010049989000),
        ("Wed, 2 Jan 2002 09:26:29 +0099 (X)", 1009957649000),
        ("Sat, 1 Jan 0000 00:00:00 +0000 (UTC)", 0),
        (None, 0),
    ],
)
def test_dates(spark, value, expected):
    df = spark.createDataFrame([(value,)], "d string")
    assert df.select(parse_date_header("d")).first()[0] == expected


@pytest.mark.parametrize(
    "value,expected",
    [("a, b", ["a", " b"]), ("", [""]), (",", []), ("a,,b,,", ["a", "", "b"]), (None, None), ("a, ", ["a", " "])],
)
def test_recipient_split(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(split_recipient_header("v")).first()[0] == expected


def test_tree_layout_and_provenance(spark):
    files = _raw(
        spark,
        [
            ("u/_sent/1.", b"From: a@x\n\nhi"),
            ("u/a b/c/2.", b"From: b@x\nUserName: other\nUuid: 7\n\nhi"),
            ("u/stray", b"From: c@x\n\nhi"),
        ],
    )
    rows = {r["path"]: r for r in maildir.message_files(files, ROOT).collect()}
    assert set(rows) == {ROOT + "/u/_sent/1.", ROOT + "/u/a b/c/2."}
    assert rows[ROOT + "/u/a b/c/2."]["folderName"] == "a b/c"
    recs = {r["path"]: r for r in ingest.mail_records(files, ROOT).collect()}
    fields = recs[ROOT + "/u/a b/c/2."]["mailFields"]
    assert fields == {"UserName": "u", "FolderName": "a b/c", "FileName": "2."}
    empty = ingest.mail_records(_raw(spark, [("u/f/3.", b"")]), ROOT).first()
    assert (empty["from"], empty["subject"], empty["body"], empty["dateUtcEpoch"]) == (
        "XUnknownFrom@unknown.com", "XUnknownSubject", "XUnknownBody", 0)


def test_root_checks(spark):
    with pytest.raises(ValueError):
        maildir.message_files(_raw(spark, [("loose-file", b"x")]), ROOT)
    with pytest.raises(ValueError):
        maildir.message_files(_raw(spark, [("u/f/1.", b"x")]), "file:/elsewhere")


def test_latest_version_wins(spark):
    old, new = datetime(2001, 1, 1, tzinfo=timezone.utc), datetime(2001, 2, 1, tzinfo=timezone.utc)
    rows = [(ROOT + "/u/f/1.", old, 1, b"Subject: old\n\n"), (ROOT + "/u/f/1.", new, 1, b"Subject: new\n\n"),
            (ROOT + "/u/f/1.", old, 1, b"Subject: old\n\n")]
    files = spark.createDataFrame(rows, RAW_FILE_SCHEMA)
    recs = ingest.mail_records(files, ROOT).collect()
    assert [r["subject"] for r in recs] == ["new"]


def test_mailbox_list(spark, tables):
    files = spark.read.parquet(os.path.join(tables("sf0.01"), "mail_files.parquet"))
    all_rows = maildir.message_files(files, ROOT)
    some = maildir.message_files(files, ROOT, ["no-such-box"])
    assert some.count() == 0
    first = all_rows.select("userName").first()[0]
    picked = maildir.message_files(files, ROOT, [first, "no-such-box"])
    assert picked.count() == all_rows.where(F.col("userName") == first).count()
    assert maildir.message_files(files, ROOT, []).count() == all_rows.count()
