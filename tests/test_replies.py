"""Reply latency against a brute-force search over all earlier messages of each pair."""

import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from mailsift.operators import replies
from mailsift.schema import MAIL_SCHEMA

WS = " \t\n\x0b\x0c\r"


def thread(subject):
    s = re.sub(r"^(?:\s*(?i:re|fw|fwd):)+", "", subject)
    return re.sub(r"\s+", " ", s).strip(" ").lower()


def brute(rows):
    msgs = []
    for r in rows:
        if r["dateUtcEpoch"] == 0:
            continue
        t = thread(r["subject"])
        if t in ("", "xunknownsubject"):
            continue
        rec = []
        for lst in (r["to"], r["cc"], r["bcc"]):
            for x in lst or []:
                x = x.strip(WS) if x is not None else None
                if x and x not in rec:
                    rec.append(x)
        msgs.append((t, r["from"], rec, r["dateUtcEpoch"], re.match(r"^\s*(?i:re):", r["subject"]) is not None))
    sent = defaultdict(list)
    for t, a, rec, ts, _ in msgs:
        for b in rec:
            sent[(t, a, b)].append(ts)
    out = []
    for t, b, rec, ts, is_reply in msgs:
        if not is_reply:
            continue
        for a in rec:
            earlier = [x for x in sent.get((t, a, b), []) if x < ts]
            if earlier:
                out.append((a, b, t, max(earlier), ts))
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reply_pairs_match_brute_force(spark, tables, scale):
    folder = tables(scale)
    rows = pq.read_table(os.path.join(folder, "mail_archive.parquet")).to_pylist()
    mail = spark.read.parquet(os.path.join(folder, "mail_archive.parquet"))
    got = sorted(tuple(r)[:5] for r in replies.reply_pairs(mail).collect())
    assert got == brute(rows)


def test_reply_across_hours_and_ties(spark):
    h = 3_600_000
    # Made-up conversation for the test.
    rows = [
        ("m1", "a@x", ["b@x"], None, None, 10 * h, "Plan", None, "", None),
        ("m2", "a@x", ["b@x"], None, None, 10 * h + 5, "plan", None, "", None),
        ("m3", "b@x", ["a@x"], None, None, 40 * h, "RE: plan", None, "", None),
        ("m4", "b@x", ["a@x"], None, None, 10 * h + 5, "Re: Plan", None, "", None),
        ("m5", "c@x", ["a@x"], None, None, 50 * h, "re: plan", None, "", None),
    ]
    df = spark.createDataFrame(rows, MAIL_SCHEMA)
    got = sorted(tuple(r)[:5] for r in replies.reply_pairs(df).collect())
    assert got == [("a@x", "b@x", "plan", 10 * h, 10 * h + 5), ("a@x", "b@x", "plan", 10 * h + 5, 40 * h)]
    summary = {(r.sender, r.replier): r.replies for r in replies.reply_latency(df).collect()}
    assert summary == {("a@x", "b@x"): 2}
