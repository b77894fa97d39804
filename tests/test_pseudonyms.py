"""The shareable archive: consistent pseudonyms, nothing else changed. Addresses are made up."""

import re

from mailsift import jobs
from mailsift.plans import pseudonyms

KEY = b"made-up secret"


def test_addresses_in_texts():
    one = pseudonyms.pseudonym("ada@host.example", KEY) + "@masked.invalid"
    cases = {
        "": "",
        "no address @ all, a@": "no address @ all, a@",
        "<Ada@Host.example>, ada@host.example.": f"<{one}>, {one}.",
        "ADA@HOST.EXAMPLE-": f"{one}-",
        "x" * 500_000: "x" * 500_000,
    }
    for text, want in cases.items():
        assert pseudonyms.mask_addresses(text, KEY) == want
    assert len(re.findall("masked", pseudonyms.mask_addresses("a@b-%c@d", KEY))) == 2


def test_archive_keeps_everything_else(spark, tables):
    spark.conf.set("spark.mailsift.secret", "made-up secret")
    for scale in ("sf0.001", "odd"):
        mail = spark.read.parquet(f"{tables(scale)}/mail_archive.parquet").collect()
        got = jobs.pseudonymised_archive(spark, tables(scale)).collect()
        mask = lambda t: None if t is None else re.sub(pseudonyms.ADDRESS, lambda m: pseudonyms.pseudonym(m[0].lower(), KEY) + "@masked.invalid", t)
        masks = lambda x: None if x is None else [mask(t) for t in x]
        want = [(r.uuid, mask(r["from"]), masks(r.to), masks(r.cc), masks(r.bcc), r.dateUtcEpoch, mask(r.subject), mask(r.body), (r.mailFields or {}).get("FolderName")) for r in mail]
        assert sorted(map(repr, want)) == sorted(repr((*r[:8], r.folder)) for r in got)
        boxes = {((r.mailFields or {}).get("UserName")) for r in mail}
        assert len({r.mailbox for r in got}) == len(boxes)
    spark.conf.unset("spark.mailsift.secret")


def test_secret_stays_out_of_plans(spark, tables):
    mail = spark.read.parquet(f"{tables('sf0.001')}/mail_archive.parquet")
    assert "made-up secret" not in pseudonyms.pseudonymised(mail, "made-up secret")._jdf.queryExecution().toString()
