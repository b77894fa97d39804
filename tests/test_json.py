"""JSON-lines exports: the fixed-schema scan against Python's json module over whole tables."""

import base64
import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from mailsift.plans import maintenance
from mailsift.sources import mail_tables as src

FIELDS = ["uuid", "from", "to", "cc", "bcc", "dateUtcEpoch", "subject", "mailFields", "body", "attachments"]
STRINGS = {"uuid", "from", "subject", "body"}


def _ok_string_list(v):
    return v is None or (isinstance(v, list) and all(x is None or isinstance(x, str) for x in v))


def good_record(line):
    """The mail row of a good line, or None for a bad one; blank lines are not passed in."""
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    rec = {}
    for f in FIELDS:
        v = obj.get(f)
        if v is None:
            rec[f] = None
        elif f in STRINGS:
            if not isinstance(v, str):
                return None
            rec[f] = v
        elif f in ("to", "cc", "bcc"):
            if not _ok_string_list(v):
                return None
            rec[f] = tuple(v)
        elif f == "dateUtcEpoch":
            if isinstance(v, bool) or not isinstance(v, int):
                return None
            rec[f] = v
        elif f == "mailFields":
            if not isinstance(v, dict) or not all(x is None or isinstance(x, str) for x in v.values()):
                return None
            rec[f] = tuple(sorted(v.items()))
        else:
            if not isinstance(v, list):
                return None
            items = []
            for a in v:
                if a is None:
                    items.append(None)
                    continue
                if not isinstance(a, dict):
                    return None
                data = a.get("data")
                items.append((a.get("fileName"), a.get("size"), a.get("mimeType"), None if data is None else base64.b64decode(data)))
            rec[f] = tuple(items)
    return tuple(rec[f] for f in FIELDS)


def spark_key(r):
    d = r.asDict()
    out = []
    for f in FIELDS:
        v = d[f]
        if v is None:
            out.append(None)
        elif f in ("to", "cc", "bcc"):
            out.append(tuple(v))
        elif f == "mailFields":
            out.append(tuple(sorted(v.items())))
        elif f == "attachments":
            out.append(tuple(None if a is None else (a["fileName"], a["size"], a["mimeType"], None if a["data"] is None else bytes(a["data"])) for a in v))
        else:
            out.append(v)
    return tuple(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_json_scan_matches_python(spark, tables, scale):
    folder = tables(scale)
    values = [r["value"] for r in pq.read_table(os.path.join(folder, "mail_json.parquet")).to_pylist()]
    lines = [v.strip(" \t\n\x0b\x0c\r") for v in values]
    lines = [v for v in lines if v]
    want = Counter(r for r in (good_record(v) for v in lines) if r is not None)
    bad = sum(1 for v in lines if good_record(v) is None)
    df = src.read_json_lines(spark.read.parquet(os.path.join(folder, "mail_json.parquet")))
    assert Counter(spark_key(r) for r in df.collect()) == want
    assert src.bad_json_lines(spark.read.parquet(os.path.join(folder, "mail_json.parquet"))).count() == bad


def test_json_line_shapes(spark):
    # Made-up export lines for the test.
    lines = [
        '{"uuid":"a","dateUtcEpoch":5,"mailFields":{"RE":"x","re":"y"}}',
        '  {"uuid":"b","subject":"caf\\u00e9"}\r',
        '{"uuid":"c","subject":"café"}',
        '{"uuid":"d","dateUtcEpoch":"5"}',
        '{"uuid":"e","from":',
        "",
        "   ",
        '{"uuid":"f","attachments":[{"fileName":"n","size":1,"mimeType":null,"data":"AAE="}]}',
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = {r["uuid"]: r for r in src.read_json_lines(df).collect()}
    assert set(got) == {"a", "b", "c", "f"}
    assert got["a"]["mailFields"] == {"RE": "x", "re": "y"}
    assert got["b"]["subject"] == got["c"]["subject"] == "café"
    assert bytes(got["f"]["attachments"][0]["data"]) == b"\x00\x01"
    assert src.bad_json_lines(df).count() == 2


def test_json_to_parquet_quarantines(spark, tables, tmp_path):
    folder = tables("odd")
    lines = spark.read.parquet(os.path.join(folder, "mail_json.parquet"))
    out, bad = str(tmp_path / "mail"), str(tmp_path / "bad")
    report = maintenance.json_exports_to_parquet(lines, out, bad)
    assert report["good"] == spark.read.parquet(out).count() == src.read_json_lines(lines).count()
    assert report["bad"] == spark.read.parquet(bad).count() == src.bad_json_lines(lines).count()


def test_text_fields_must_be_json_strings(spark):
    # Made-up export lines for the test.
    lines = [
        '{"uuid":"a","subject":123}',
        '{"uuid":"b","body":["x"]}',
        '{"uuid":"c","from":null,"subject":"ok","to":["x", null],"cc":[]}',
        '{"uuid":"d","to":["x", 1]}',
        '{"uuid":"e","bcc":"x"}',
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = {r["uuid"]: r for r in src.read_json_lines(df).collect()}
    assert set(got) == {"c"} and got["c"]["from"] is None and got["c"]["subject"] == "ok"
    assert got["c"]["to"] == ["x", None] and got["c"]["cc"] == [] and got["c"]["bcc"] is None
    assert src.bad_json_lines(df).count() == 4


@pytest.mark.parametrize(
    "line,good",
    [
        ('{"uuid":"a"}', True),
        ('{"uuid":"a"} trailing', False),
        ('{"uuid":"a"}{"uuid":"b"}', False),
        ('{"uuid":"a"},{"uuid":"b"}', False),
        ('{"uuid":"a"}}', False),
        ('{"uuid":"a"}]', False),
        ("{'uuid':'a'}", False),
        ('{"uuid":"a"', False),
        ('["a"]', False),
        ('{"mailFields":{"RE":5}}', False),
        ('{"mailFields":{"RE":null,"re":"x"}}', True),
        ('{"attachments":[{"fileName":7}]}', False),
        ('{"attachments":[null,{"fileName":"f","size":1,"mimeType":null,"data":"QQ=="}]}', True),
    ],
)
def test_a_good_line_is_one_well_typed_object(spark, line, good):
    assert src.parse_json_lines(spark.createDataFrame([(line,)], "value string")).first()["good"] is good


def test_long_bodies_survive(spark):
    line = '{"uuid":"a","body":"' + "x" * 25_000_000 + '"}'
    rows = src.read_json_lines(spark.createDataFrame([(line,)], "value string"))
    assert rows.selectExpr("length(body)").first()[0] == 25_000_000
