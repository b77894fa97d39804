"""WARC archives: round trip, copies as revisits, and refusal of damaged records."""

import base64
import hashlib
import random

import pytest

from mailsift.llm import frames, queries, warc


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize("copies", [1, 40])
def test_round_trip(spark, tmp_path, copies):
    html = [None, "", "<p>é</p>\r\n\r\nWARC/1.1", "x" * 300_000, "same", "same", "same"] + [f"<html>{i % 50} text {i % 7}" for i in range(50 * copies)]
    rows = [(i, f"http://host.example/{i} é\r\n" if i % 3 else None, h, "extra") for i, h in enumerate(html)]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest string"), path)
    got = {int(r.id): r for r in warc.read_archives(spark, path).collect()}
    assert set(got) == set(range(len(html)))
    last = {h or "": i for i, h in enumerate(html)}
    for i, h in enumerate(html):
        r, response = got[i], last[h or ""]
        assert (r.payload_digest, r.payload_bytes) == (digest(h), len((h or "").encode()))
        assert (r.record_type, r.refers_to) == (("response", None) if i == response else ("revisit", str(response)))
        assert r.payload == ((h or "").encode() if i == response else None)


def test_archives_end_before_the_limit(spark, tmp_path):
    noise = random.Random(3)
    html = [noise.randbytes(1500).hex() for _ in range(60)] + [noise.randbytes(40_000).hex()]
    pages = spark.createDataFrame(list(enumerate(html)), "page_id long, html string").selectExpr("*", "'u' as url").coalesce(1)
    warc.write_archives(pages, str(tmp_path / "a"), file_bytes=80_000)
    sizes = sorted(len(p.read_bytes()) for p in (tmp_path / "a").glob("part-*"))
    assert len(sizes) > 2 and sizes[-2] < 81_000 < sizes[-1]
    assert {int(r.id): r.payload.decode() for r in warc.read_archives(spark, str(tmp_path / "a")).collect()} == dict(enumerate(html))


def test_missing_ids_and_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([(None, "u", "a"), (None, "u", "b"), (4, "u", "b"), (4, "u", "b")], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"))
    got = sorted((r.id, r.record_type, r.refers_to or "") for r in warc.read_archives(spark, str(tmp_path / "a")).collect())
    assert got == [("", "response", ""), ("", "revisit", "4"), ("4", "response", ""), ("4", "response", "")]
    warc.write_archives(pages.limit(0), str(tmp_path / "b"))
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0


def test_damaged_records_are_refused():
    good = warc.record("1", None, "http://host.example", b"payload", "2020-01-01T00:00:00Z")
    assert warc.parse(good)[-1] == b"payload"
    damaged = [good.replace(b"WARC/1.1", b"WARC/9"), good[:-1], good + b"x", good.replace(b"payload", b"Payload"), good.replace(b"WARC-Date", b"Date"), b""]
    for data in damaged:
        with pytest.raises(ValueError):
            warc.parse(data)
    for data in (b"", b"no frame at all", frames.skippable(frames.DICTIONARY_MAGIC, b"abc")[:-1]):
        with pytest.raises(ValueError):
            frames.dictionary_of(memoryview(data))


def test_stored_pages(spark, tables):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{tables('sf0.01')}/pages.parquet").collect()}
    got = queries.archived_pages(spark, tables("sf0.01")).collect()
    assert {r.page_id: r.payload_digest for r in got} == {i: digest(h) for i, h in pages.items()}


def test_page_without_an_id(spark, tmp_path):
    spark.createDataFrame([(None, "u", "a"), (7, "u", "a")], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    rows = queries.archived_pages(spark, str(tmp_path)).collect()
    assert {(r.page_id, r.record_type, r.refers_to) for r in rows} == {(None, "revisit", 7), (7, "response", None)}
