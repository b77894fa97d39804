"""Files of zstandard frames, written and read by Spark in any storage it reaches.

Spark's text format writes each row's bytes and a line end. With an empty skippable frame as the
line end, rows that are frames make a file that any zstandard reader opens. Spark commits the
files, so a lost task leaves nothing half-written.
"""

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Magic numbers of skippable frames: empty ones between frames, a dictionary, an index.
BETWEEN_MAGIC, DICTIONARY_MAGIC, INDEX_MAGIC = 0x184D2A50, 0x184D2A5D, 0x184D2A5E
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
#: Bytes of a file, which one task reads at once, and of frames handed to the writer at once.
FILE_BYTES, ROW_BYTES = 128 << 20, 4 << 20


def skippable(magic: int, content: bytes) -> bytes:
    return magic.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content


BETWEEN = skippable(BETWEEN_MAGIC, b"")


def frame_end(data: memoryview, at: int) -> int:
    """Where the frame that starts at ``at`` ends; raises ValueError if it is cut off or no frame."""
    magic = int.from_bytes(data[at : at + 4], "little")
    if magic in SKIPPABLE:
        end = at + 8 + int.from_bytes(data[at + 4 : at + 8], "little")
    else:
        if magic != 0xFD2FB528:
            raise ValueError(f"no zstandard frame at byte {at}")
        end, last = at + zstandard.frame_header_size(data[at : at + 18]), False
        while not last and end < len(data):
            block = int.from_bytes(data[end : end + 3], "little")
            last = bool(block & 1)
            end += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
        end += 4 * zstandard.get_frame_parameters(data[at : at + 18]).has_checksum
        if not last:
            raise ValueError("a frame is cut off")
    if end > len(data):
        raise ValueError("a frame is cut off")
    return end


def dictionary_of(data: memoryview) -> zstandard.ZstdCompressionDict | None:
    """The dictionary in a file's leading skippable frame; None for an empty dictionary."""
    if int.from_bytes(data[:4], "little") != DICTIONARY_MAGIC:
        raise ValueError("the file does not start with its dictionary")
    content = bytes(data[8 : frame_end(data, 0)])
    return zstandard.ZstdCompressionDict(content) if content else None


def train(samples: list[bytes], size: int) -> bytes:
    """A dictionary learned from samples; empty if they are too few or too short for one."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes() if samples else b""
    except zstandard.ZstdError:
        return b""


def _rows_per_file(file_bytes: int) -> int:
    return file_bytes // ROW_BYTES + 3


def pack(frames: Iterator[tuple[bytes, tuple]], dictionary: bytes, file_bytes: int, index=None) -> Iterator[pa.RecordBatch]:
    """Rows for ``write_frames`` from (frame, what an index says of it).

    Every file starts with the dictionary, and its frames end before ``file_bytes``; only a frame
    that is larger has a longer file, alone. ``index`` makes a file's last frame from its entries, to
    which each frame's place and length are added. Spark begins a file after a fixed number of
    rows, so empty rows fill up a file that ends earlier.
    """
    row = lambda *rows: pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["frame"])
    last = lambda: index(entries) if index else b""
    head = skippable(DICTIONARY_MAGIC, dictionary)
    held, size, at, rows, entries = [], 0, 0, 0, []
    for frame, entry in frames:
        if entries and at + len(frame) > file_bytes:
            yield row(b"".join(held), *[b""] * (_rows_per_file(file_bytes) - rows - 2), last())
            held, size, at, rows, entries = [], 0, 0, 0, []
        if not entries:
            held, at = [head], len(head)
        entries.append((*entry, at, len(frame)))
        held.append(frame)
        size, at = size + len(frame), at + len(frame)
        if size > ROW_BYTES:
            yield row(b"".join(held))
            held, size, at, rows = [], 0, at + len(BETWEEN), rows + 1
    if entries:
        yield row(b"".join(held) + last())


def write_frames(rows: DataFrame, path: str, file_bytes: int) -> None:
    """Write the rows that ``pack`` made for files of ``file_bytes``, in order."""
    rows = rows.select(F.col(rows.columns[0]).cast("string"))
    rows.write.option("lineSep", BETWEEN.decode()).option("compression", "none").option("maxRecordsPerFile", _rows_per_file(file_bytes)).text(path)


def read_files(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    """Rows that ``parse`` (file path, bytes) yields as record batches, for every file under ``path``.

    A file is held in memory by one task; ``write_frames`` bounds its size.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                if len(content.as_buffer()):
                    yield from parse(name.as_py(), memoryview(content.as_buffer()))

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(of, schema)
