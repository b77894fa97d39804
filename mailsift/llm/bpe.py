"""Byte-level BPE encoding by forced-boundary splitting, and decoding.

Merging can only ever build tokens of the vocabulary. Two neighbouring bytes that stand next to
each other inside no token are therefore never merged across: between them lies a certain cut.
Texts are cut there in front of a space, full stop or comma, each fragment is encoded on its own,
and the ids are put together again. In front of a space, and between an ASCII letter and a full
stop or comma, the splitting pattern of byte-level tokenizers starts a new piece as well, so the
ids equal those of the whole text, also where the text spells out a special token.
"""

import functools
import json
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.fragments import FragmentIds, load_tokenizer
from mailsift.session import small_arrow_batches

SPACE, STOPS = 0x20, b".,"


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100 in byte order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def token_bytes(definition: str) -> list[bytes]:
    """Bytes of every token id, special tokens included; ids without a token are empty."""
    spec = json.loads(definition)
    alphabet = byte_alphabet()
    by_id = {i: bytes(alphabet[c] for c in token) for token, i in spec["model"]["vocab"].items()}
    by_id |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
    return [by_id.get(i, b"") for i in range(max(by_id) + 1)]


def certain_cuts(tokens: list[bytes]) -> np.ndarray:
    """Table over byte pairs (first * 256 + second): True where no token holds the pair."""
    free = np.ones(65536, bool)
    for token in tokens:
        b = np.frombuffer(token, np.uint8).astype(np.int32)
        free[b[:-1] * 256 + b[1:]] = False
    return free


class PieceIds(FragmentIds):
    """Fragment ids that hand a plain word straight to the merges: it is one piece already."""

    def __init__(self, tokenizer):
        super().__init__(tokenizer)
        self.model = tokenizer.model
        self.characters = {b: c for c, b in byte_alphabet().items()}

    def ids_of_new(self, fragment: bytes) -> list[int]:
        if not fragment.decode().removeprefix(" ").isalpha():
            return super().ids_of_new(fragment)
        return [t.id for t in self.model.tokenize(fragment.decode("latin-1").translate(self.characters))]


class ForcedBoundaryCodec:
    """Encodes and decodes single texts for one byte-level tokenizer definition."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        if spec["normalizer"] is not None or spec["pre_tokenizer"] is None or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("forced-boundary splitting needs a byte-level tokenizer without a normalizer")
        if any(c in t["content"] for t in spec["added_tokens"] for c in " .,"):
            raise ValueError("a special token holds a character that texts are cut at")
        self.tokens = token_bytes(definition)
        free = certain_cuts(self.tokens).reshape(256, 256)
        after = np.zeros_like(free)
        after[:, SPACE] = True
        letters = np.frombuffer(string.ascii_letters.encode(), np.uint8)
        after[np.ix_(letters, np.frombuffer(STOPS, np.uint8))] = True
        self.cut = (free & after).ravel()
        self.ids = PieceIds(load_tokenizer(definition))

    def fragments(self, text: bytes) -> list[bytes]:
        b = np.frombuffer(text, np.uint8)
        cuts = (np.flatnonzero(self.cut[b[:-1].astype(np.uint16) << 8 | b[1:]]) + 1).tolist()
        return [text[i:j] for i, j in zip([0, *cuts], [*cuts, len(text)])]

    def encode(self, text: bytes) -> np.ndarray:
        return self.ids.ids_of(self.fragments(text)) if text else np.empty(0, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def codec(definition: str) -> ForcedBoundaryCodec:
    """The codec of a definition, kept by a Python worker from task to task."""
    return ForcedBoundaryCodec(definition)


def encode_and_decode(text: Column, definition: str) -> Column:
    """Struct of each text's token ``ids`` and the text ``decoded`` from them; a null text is empty.

    Decoding keeps special tokens; bytes that are not valid UTF-8 become U+FFFD.
    """

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def coded(texts: pa.Array) -> pa.Array:
        c = codec(definition)
        ids = [c.encode(t.as_buffer().to_pybytes()) if t.is_valid else c.encode(b"") for t in texts.cast(pa.binary())]
        offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
        lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([c.encode(b""), *ids])))
        return pa.StructArray.from_arrays([lists, pa.array(map(c.decode, ids), pa.string())], ["ids", "decoded"])

    return coded(text)


def encode_documents(docs: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "token_ids", decoded: str = "decoded_text") -> DataFrame:
    """``docs`` with each text's token ids and the text decoded from them.

    Every row and column is kept; an existing column named like a new one is replaced. The
    tokenizer file is read here, where the job starts, and travels with the tasks. Rows are
    independent, so no data moves between tasks and a lost task only repeats its own rows.
    """
    small_arrow_batches(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    kept = [F.col(f"docs.`{c}`") for c in docs.columns if c not in (ids, decoded)]
    coded = docs.alias("docs").select(*kept, encode_and_decode(F.col(f"docs.`{text}`"), definition).alias("_coded"))
    return coded.select(*coded.columns[:-1], F.col("_coded.ids").alias(ids), F.col("_coded.decoded").alias(decoded))
