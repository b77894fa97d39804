"""Token ids in binary shard files: one compressed frame per document, under a shared dictionary.

A shard file holds, as zstandard frames: the dictionary; one frame per document with its ids as
little-endian unsigned 32-bit integers; and an index that names the dictionary by its SHA-256
and gives each document's id, number of token ids, checksum, and the place of its frame. With
the index, a short document is read without its neighbours.
"""

import functools
import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsift.llm import frames
from mailsift.llm.word_bpe import WordEncoder
from mailsift.session import small_arrow_batches, stored

ENTRY = np.dtype([("doc", "<i8"), ("n_tokens", "<i8"), ("crc32", "<i8"), ("offset", "<i8"), ("length", "<i8")])
NO_ID = -(2**63)
DICTIONARY_BYTES = 32 << 10
#: Documents the dictionary is learned from, and how many ids of each.
SAMPLE_DOCUMENTS, SAMPLE_IDS = 1000, 4096


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _index(entries: list[tuple], dictionary: bytes) -> bytes:
    content = hashlib.sha256(dictionary).digest() + np.array(entries, ENTRY).tobytes()
    return frames.skippable(frames.INDEX_MAGIC, content + (len(content) + 12).to_bytes(4, "little"))


def read_index(data: memoryview) -> np.ndarray:
    """The index of a shard file; raises ValueError if it does not fit the file's dictionary."""
    end = len(data) - len(frames.BETWEEN)
    content = data[end - int.from_bytes(data[end - 4 : end], "little") + 8 : end - 4]
    if bytes(content[:32]) != hashlib.sha256(data[8 : frames.frame_end(data, 0)]).digest():
        raise ValueError("the index belongs to another dictionary")
    return np.frombuffer(content[32:], ENTRY)


def document_ids(data: memoryview, entry: np.void, decompressor: zstandard.ZstdDecompressor) -> np.ndarray:
    """One document's token ids, by its index entry; raises ValueError if they do not match it."""
    frame = data[entry["offset"] : entry["offset"] + entry["length"]]
    raw = decompressor.decompress(frame) if entry["n_tokens"] else b""
    if len(raw) != 4 * entry["n_tokens"] or zlib.crc32(raw) != entry["crc32"]:
        raise ValueError(f"document {entry['doc']} does not match its index entry")
    return np.frombuffer(raw, "<u4")


def write_shards(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id: str = "doc_id", text: str = "text", file_bytes: int = frames.FILE_BYTES) -> None:
    """Encode every text, append ``end_id``, and write the shards under ``path`` in ascending id order.

    A null text is empty and has the end id alone. Rows without an id come first. Repeated
    rows are written each time; rows with one id are ordered by a hash of their text, which
    also spreads an id that many rows share. Texts move once, into order; ids go straight from
    the encoder into the files, which end before ``file_bytes``.
    """
    small_arrow_batches(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    rows = docs.select(F.col(id).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    share = min(1.0, 2 * SAMPLE_DOCUMENTS / max(1, rows.count()))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003).select(F.substring("text", 1, 4 * SAMPLE_IDS)).limit(SAMPLE_DOCUMENTS).collect()
    learn = encoder(definition)
    dictionary = frames.train(sorted(learn.encode(r[0])[:SAMPLE_IDS].astype("<u4").tobytes() for r in sample), DICTIONARY_BYTES)

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        encode, end = encoder(definition).encode, np.array([end_id], "<u4").tobytes()

        def documents() -> Iterator[tuple[bytes, tuple]]:
            for batch in batches:
                for doc, content in zip(*batch.columns):
                    raw = encode(content.as_py()).astype("<u4").tobytes() + end
                    yield compressor.compress(raw), (doc.as_py() if doc.is_valid else NO_ID, len(raw) // 4, zlib.crc32(raw))

        yield from frames.pack(documents(), dictionary, file_bytes, lambda entries: _index(entries, dictionary))

    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    frames.write_frames(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(shard, "frame binary"), path, file_bytes)


def read_shards(spark: SparkSession, path: str, ids: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of every document in the shards under ``path``.

    ``start`` counts the ids of all documents before it in the corpus. Every frame is read and
    checked; without ``ids`` that column is null.
    """

    def documents(name: str, data: memoryview) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(dict_data=frames.dictionary_of(data))
        index = read_index(data)
        before = np.cumsum(index["n_tokens"]) - index["n_tokens"]
        for first in range(0, len(index), 1000):
            part = index[first : first + 1000]
            lists = [document_ids(data, e, decompressor).astype(np.int32) for e in part]
            lists = pa.array(lists, pa.list_(pa.int32())) if ids else pa.nulls(len(part), pa.list_(pa.int32()))
            doc = pa.array(part["doc"], mask=part["doc"] == NO_ID)
            columns = [pa.array([name] * len(part)), doc, pa.array(before[first : first + 1000]), pa.array(part["n_tokens"]), pa.array(part["crc32"]), lists]
            yield pa.RecordBatch.from_arrays(columns, ["file", "doc_id", "before", "n_tokens", "ids_crc32", "ids"])

    read = frames.read_files(spark, path, documents, "file string, doc_id long, before long, n_tokens long, ids_crc32 long, ids array<int>")
    number = lambda group: F.regexp_extract("file", r"part-(\d+)-.*-c(\d+)", group).cast("long")
    read = read.withColumn("file", F.struct(number(1).alias("task"), number(2).alias("file")))
    read = read if ids else stored(read, "shard-documents")
    # One row per file: its place among all files follows from the numbers Spark gave it.
    files = read.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    starts = files.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("first"))
    return read.join(F.broadcast(starts), "file").select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "ids")
