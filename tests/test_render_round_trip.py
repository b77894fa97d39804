"""Property: a mail record rendered as a message file parses back to the same record."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mailsift.plans import ingest
from mailsift.schema import RAW_FILE_SCHEMA

ROOT = "file:/srv/mailroot/maildir"
PST = timezone(timedelta(hours=-8))
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Made-up addresses, subjects and bodies drawn for the test.
address = st.from_regex(r"[a-z][a-z0-9._-]{0,10}@[a-z]{1,8}\.example", fullmatch=True)
word = st.from_regex(r"[A-Za-z0-9'!?.,-]{1,8}", fullmatch=True)
subject = st.lists(word, min_size=1, max_size=6).map(" ".join)
body_line = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\r\n\x85  "), max_size=30)
record = st.fixed_dictionaries(
    {
        "from": address,
        "to": st.none() | st.lists(address, min_size=1, max_size=5),
        "cc": st.none() | st.lists(address, min_size=1, max_size=3),
        "subject": subject,
        "seconds": st.integers(min_value=-62135596800 + 86400, max_value=253402214400 - 86400),
        "body": st.lists(body_line, min_size=0, max_size=5),
    }
)


def render(rec):
    local = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=rec["seconds"])
    local = local.astimezone(PST)
    date = f"{WEEKDAYS[local.weekday()]}, {local.day} {MONTHS[local.month - 1]} {local.year:04d} {local:%H:%M:%S} -0800 (PST)"
    lines = [f"From: {rec['from']}", f"Date: {date}", f"Subject: {rec['subject']}"]
    for key in ("to", "cc"):
        if rec[key] is not None:
            items = rec[key]
            lines.append(f"{key.capitalize()}: " + ",\r\n\t".join(items))
    lines.append("X-Mailer: test")
    text = "\r\n".join(lines) + "\r\n\r\n" + "\n".join(rec["body"]) + "\n"
    return text.encode("utf-8")


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=8))
def test_rendered_mail_parses_back(spark, recs):
    t = datetime(2001, 1, 1, tzinfo=timezone.utc)
    rows = [(f"{ROOT}/box/inbox/{i}.", t, 0, render(r)) for i, r in enumerate(recs)]
    got = {r["path"]: r for r in ingest.mail_records(spark.createDataFrame(rows, RAW_FILE_SCHEMA), ROOT).collect()}
    for i, rec in enumerate(recs):
        row = got[f"{ROOT}/box/inbox/{i}."]
        assert row["from"] == rec["from"]
        assert row["subject"] == rec["subject"]
        assert row["dateUtcEpoch"] == rec["seconds"] * 1000
        for key in ("to", "cc"):
            want = None if rec[key] is None else [rec[key][0]] + [" " + x for x in rec[key][1:]]
            assert row[key] == want
        assert row["bcc"] is None
        assert row["body"] == " ".join(rec["body"])
        assert row["mailFields"] == {"X-Mailer": "test", "UserName": "box", "FolderName": "inbox", "FileName": f"{i}."}
