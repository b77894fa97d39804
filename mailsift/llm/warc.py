"""Web pages in WARC archives, compressed with a dictionary, and a reader that checks them.

Each archive starts with a skippable frame that holds its zstandard dictionary; every record is a
frame of its own. Of the pages with equal content one is stored as a response, the others as
revisits that refer to it.
"""

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm import frames
from mailsift.session import stored

DICTIONARY_BYTES = 64 << 10
#: Pages the dictionary is learned from, and how much of each.
SAMPLE_PAGES, SAMPLE_BYTES = 1000, 16 << 10
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:record:{}>"
RECORD_SCHEMA = "id string, record_type string, refers_to string, target_uri string, payload_bytes long, payload_digest string, payload binary"
#: Payload bytes of records handed on at once.
PAYLOAD_AT_ONCE = 8 << 20


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(id: str, refers_to: str | None, url: str, payload: bytes, date: str) -> bytes:
    """One WARC record; with ``refers_to``, a revisit that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": RECORD_ID.format(id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": RECORD_ID.format(refers_to)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple:
    """(id, type, refers_to, url, payload length, digest, payload or None) of one record.

    Raises ValueError if the version, a needed header, a length or the payload's digest is wrong.
    """
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {k.lower(): v for k, _, v in (x.partition(": ") for x in lines)}
    if not found or not re.fullmatch(r"WARC/1\.[01]", version):
        raise ValueError(f"no WARC record: {version[:40]!r}")
    try:
        kind, own, length, digest = (fields[k] for k in ("warc-type", "warc-record-id", "content-length", "warc-payload-digest"))
        url, _ = fields["warc-target-uri"], fields["warc-date"]
    except KeyError as missing:
        raise ValueError(f"a WARC record lacks {missing}") from None
    block, end = rest[: int(length)], rest[int(length) :]
    if len(block) != int(length) or end != b"\r\n\r\n":
        raise ValueError(f"{own}: its length is not {length} bytes")
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)\r\ncontent-length: (\d+)", http)[1])
    id_in = lambda x: re.fullmatch(RECORD_ID.format("(.*)"), x)[1] if x else None
    if kind == "response" and (len(payload) != size or f"sha1:{payload_digest(payload)}" != digest):
        raise ValueError(f"{own}: its payload does not match length and digest")
    return id_in(own), kind, id_in(fields.get("warc-refers-to")), url, size, digest.removeprefix("sha1:"), payload if kind == "response" else None


def write_archives(pages: DataFrame, path: str, id: str = "page_id", url: str = "url", html: str = "html", file_bytes: int = frames.FILE_BYTES) -> None:
    """Write every row of ``pages`` as a record under ``path``, in archives of at most ``file_bytes``.

    Null content counts as empty, a null address as an empty one. Of rows with equal content
    the one with the largest id is the response (of several such rows, all are); rows without an id refer to it, or
    are responses if no row with that content has one. Content moves once, to meet the id it
    may refer to; content shared by very many pages is split over tasks.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id).alias("id"), F.coalesce(url, F.lit("")).alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    last = stored(rows.groupBy("digest").agg(F.max("id").alias("last")), "latest-pages")
    linked = rows.join(last, "digest").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), F.when(~F.col("id").eqNullSafe(F.col("last")), F.col("last")).cast("string").alias("refers_to"), "url", "html"
    )
    share = min(1.0, 2 * SAMPLE_PAGES / max(1, last.count()))
    sample = rows.where(F.conv(F.substring("digest", 1, 8), 16, 10).cast("long") < share * 2**32).select(F.substring("html", 1, SAMPLE_BYTES)).limit(SAMPLE_PAGES).collect()
    dictionary = frames.train(sorted(r[0].encode() for r in sample), DICTIONARY_BYTES)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None, write_checksum=True)
        pages = (page for batch in batches for page in zip(*batch.columns))
        records = (record(i.as_py(), r.as_py(), u.as_py(), h.as_buffer().to_pybytes(), date) for i, r, u, h in pages)
        yield from frames.pack(((compressor.compress(r), ()) for r in records), dictionary, file_bytes)

    frames.write_frames(linked.mapInArrow(archive, "frame binary"), path, file_bytes)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives under ``path``, checked; without ``payloads`` that column is null."""

    def records(name: str, data: memoryview) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(dict_data=frames.dictionary_of(data))
        at, rows, held = frames.frame_end(data, 0), [], 0
        while at < len(data):
            start, at = at, frames.frame_end(data, at)
            if int.from_bytes(data[start : start + 4], "little") not in frames.SKIPPABLE:
                row = parse(decompressor.decompressobj().decompress(data[start:at]))
                rows.append(row if payloads else (*row[:-1], None))
                held += len(row[-1] or b"") * payloads + 200
            if rows and (held > PAYLOAD_AT_ONCE or at == len(data)):
                types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [c.split()[0] for c in RECORD_SCHEMA.split(", ")])
                rows, held = [], 0

    return frames.read_files(spark, path, records, RECORD_SCHEMA)
