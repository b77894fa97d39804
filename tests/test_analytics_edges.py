"""Analytics on small made-up mail rows with odd values: defaults, empty strings, NULL maps,
keys differing only by case, odd years, ties and bad arguments."""

from datetime import datetime

import pytest

from mailsift.operators import analytics as A
from mailsift.operators import quality
from mailsift.schema import MAIL_SCHEMA


def row(uuid, frm, date=1, to=None, cc=None, bcc=None, subject="s", fields=None, body="b", att=None):
    return (uuid, frm, to, cc, bcc, date, subject, fields, body, att)


@pytest.fixture
def mail(spark):
    # Made-up records for the test.
    rows = [
        row("u1", "a@corp.example", 986092200000, to=["x@y", " z@y"], fields={"UserName": "box1", "RE": "hi", "re": "lo"}, body="a:b:c"),
        row("u2", "a@corp.example", 0, to=[""], fields={"UserName": "box1", "FolderName": "inbox/archive/2000"}),
        row("u3", "XUnknownFrom@unknown.com", -62135447611000, to=[], fields={"UserName": "box2"}, body=""),
        row("u4", "", 315532800000, fields=None),
        row("u5", "A@corp.example", 315532799999, fields={}, att=[("f.txt", None, None, None), (None, 3, "text/plain", b"abc")]),
        row("u6", "b@mail.corp.example", 2000000000000, to=["a", "b", "a", ""], fields={"UserName": "box2", "X-cc": ""}),
    ]
    return spark.createDataFrame(rows, MAIL_SCHEMA)


def test_exact_sender_and_domain(mail):
    assert [r.uuid for r in A.mail_from_sender(mail, "XUnknownFrom@unknown.com").collect()] == ["u3"]
    assert sorted(r.uuid for r in A.mail_from_sender(mail, "a@corp.example").collect()) == ["u1", "u2"]
    assert sorted(r.uuid for r in A.mail_from_domain(mail, "corp.example").collect()) == ["u1", "u2", "u5"]


def test_local_part(mail):
    got = {r.uuid: r.fromEmailPrefix for r in A.sender_local_part(mail).collect()}
    assert got["u4"] == "" and got["u1"] == "a" and got["u3"] == "XUnknownFrom"


def test_timestamps_ignore_session_zone(mail):
    got = {r.uuid: r for r in A.mail_timestamps(mail).collect()}
    assert got["u1"].dateString == "2001-04-01 02:30:00"
    assert got["u1"].dateUtc == datetime(2001, 4, 1, 2, 30)
    assert got["u2"].dateString == "1970-01-01 00:00:00"
    assert got["u3"].dateString.startswith("0001-01-02")
    keys = {r.uuid: (r.year, r.month, r.day) for r in A.date_partition_keys(mail).collect()}
    assert keys["u2"] == ("1970", "01", "01") and keys["u3"] == ("0001", "01", "02")


def test_cutoff_order(mail):
    got = [(r.uuid, r.dateString) for r in A.mail_before_cutoff(mail).collect()]
    assert got == [("u3", "0001-01-02 17:26:29"), ("u2", "1970-01-01 00:00:00"), ("u5", "1979-12-31 23:59:59")]


def test_header_values_are_case_sensitive(mail):
    got = {r.uuid: r.value for r in A.header_value(mail, "RE").collect()}
    assert got["u1"] == "hi" and got["u2"] is None and got["u4"] is None
    assert all(r.value is None for r in A.header_value(mail, "X-Nothing").collect())
    empty = {r.uuid: r.value for r in A.header_value(mail, "X-cc").collect()}
    assert empty["u6"] == ""
    keyed = A.explode_headers(mail, "UserName").collect()
    assert sorted((r.uuid, r.value) for r in keyed) == [("u1", "box1"), ("u2", "box1"), ("u3", "box2"), ("u6", "box2")]
    assert A.explode_headers(mail).where("uuid = 'u1'").count() == 3


def test_mailbox_counts_and_ties(mail):
    assert [tuple(r) for r in A.mail_per_mailbox(mail).collect()] == [("box1", 2), ("box2", 2)]
    assert [tuple(r) for r in A.top_mailboxes(mail, 1).collect()] == [("box1", 2)]
    assert [tuple(r) for r in A.top_senders(mail, 2).collect()] == [("a@corp.example", 2), ("", 1)]
    with pytest.raises(ValueError):
        A.top_senders(mail, 0)


def test_top_senders_argument_checks(spark):
    with pytest.raises(ValueError):
        A.top_senders_from_paths(spark, [], 10)
    with pytest.raises(ValueError):
        A.top_senders_from_paths(spark, ["x"], 0)


def test_counts(mail):
    assert A.total_attachments(mail).first().total == 2
    assert A.total_attachments(mail.where("false")).first().total == 0
    assert A.conditional_count(mail).first()["count"] == 3
    assert A.distinct_sender_count(mail).first()["count"] == 5
    per_year = [tuple(r) for r in A.mail_per_year(mail).collect()]
    assert per_year[0] == (1, 1) and (1970, 1) in per_year and (2033, 1) in per_year


def test_recipient_projection(mail):
    got = {r.uuid: r for r in A.recipients_and_attachments(mail).collect()}
    assert got["u2"].to_count == 1 and got["u3"].to_count == 0 and got["u4"].to_count is None
    assert got["u5"].attachment_names == ["f.txt", None] and got["u1"].attachment_names is None


def test_defects(mail, spark):
    dup = mail.unionByName(mail.where("uuid = 'u1'"))
    got = {(r.uuid, r.defect) for r in quality.validate_mail_table(dup).collect()}
    assert ("u1", "duplicate_uuid") in got and ("u2", "unknown_date") in got
    assert ("u3", "default_sender") in got and ("u3", "early_date") in got
    assert ("u4", "empty_sender") in got and ("u4", "no_mailbox") in got and ("u5", "no_mailbox") in got
    assert ("u4", "early_date") not in got and ("u5", "early_date") in got


def test_dedupe_ignores_map_order(spark):
    rows = [
        row("b", "x@y", fields={"A": "1", "B": "2"}),
        row("a", "x@y", fields={"B": "2", "A": "1"}),
        row("c", "x@y", fields={"B": "2", "A": "1"}, to=[]),
        row("d", "x@y", fields={"B": "2", "A": "1"}, to=None),
    ]
    got = sorted(r.uuid for r in quality.dedupe_mail(spark.createDataFrame(rows, MAIL_SCHEMA)).collect())
    assert got == ["a", "c"]


def test_thread_key(spark):
    df = spark.createDataFrame([(" Re: FW:re:  Budget   Plan ",), ("RE:",), ("Fwd: x",)], "subject string")
    assert [r[0] for r in df.select(A.thread_key("subject")).collect()] == ["budget plan", "", "x"]
