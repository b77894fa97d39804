"""SentencePiece BPE encoding by vectorised merge rounds, and decoding.

Many words are encoded at once, in flat arrays of symbols. Each round finds the best pair of
neighbouring symbols in every word and merges it, leftmost first; then the arrays are compacted.
Words without a pair left drop out, and the rounds end with the last of them. A word's ids are
remembered, so a text costs little more than looking up its words.
"""

import functools
import itertools
import re
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from mailsift.session import small_arrow_batches

SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max
WORD_END = re.compile(f"[^{SPACE}](?={SPACE})")
#: A Python worker remembers this many words, about 200 bytes each, and as many from before.
MEMORY_WORDS = 200_000
#: Characters worked on at once; a longer word is never parted.
STRETCH = 1 << 18


class PieceModel:
    """Encodes and decodes single texts for one SentencePiece BPE model (its file's bytes)."""

    def __init__(self, model: bytes):
        p = SentencePieceProcessor(model_proto=model)
        if p.normalize(" ﬁ  é ") != f"{SPACE}{SPACE}ﬁ{SPACE}{SPACE}é{SPACE}" or not all(p.is_byte(p.piece_to_id(f"<0x{b:02X}>")) for b in range(256)):
            raise ValueError("the model changes characters or has no pieces for bytes")
        size = p.vocab_size()
        special = [p.is_control(i) or p.is_unknown(i) or p.is_byte(i) for i in range(size)]
        pieces = {p.id_to_piece(i): i for i in range(size) if not special[i]}
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("a piece goes on after a word's end")
        self.end = p.eos_id()
        self.bytes = np.array([p.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        texts = [b"" if special[i] else p.id_to_piece(i).replace(SPACE, " ").encode() for i in range(size)]
        for b, i in enumerate(self.bytes):
            texts[i] = bytes([b])
        self.texts = texts
        # Symbols are pieces, and characters that are only ever part of pieces.
        self.symbols = pieces | {c: size + k for k, c in enumerate(sorted(set("".join(pieces)) - set(pieces)))}
        self.size, self.count = size, size + len(self.symbols)
        self.only_parts = {i: c for c, i in self.symbols.items() if i >= size}
        self.characters = -1 - np.arange(sys.maxunicode + 1, dtype=np.int32)
        for symbol, i in self.symbols.items():
            if len(symbol) == 1:
                self.characters[ord(symbol)] = i
        self._learn_pairs(p, pieces)
        self.words: dict[str, bytes] = {}
        self.earlier_words: dict[str, bytes] = {}
        self.word = self._word_pattern(p, pieces)

    def _learn_pairs(self, p: SentencePieceProcessor, pieces: dict[str, int]) -> None:
        """The pairs of symbols that merge, with what they become and how early (0 is first)."""
        scores = {i: -p.get_score(i) for i in pieces.values()}
        order = {s: k for k, s in enumerate(sorted(set(scores.values())))}
        pairs = {}
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                left, right = self.symbols.get(piece[:cut]), self.symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self.count + right] = (order[scores[i]], i)
        self.keys = np.array(sorted(pairs), np.int64)
        ranks, merged = np.array([pairs[k] for k in self.keys.tolist()], np.int32).reshape(-1, 2).T
        # One more entry for pairs that sort after all known ones.
        self.keys, self.ranks, self.merged = np.append(self.keys, -1), np.append(ranks, 0), np.append(merged, 0)
        self.neighbours = np.array(sorted({ord(a) << 32 | ord(b) for piece in pieces for a, b in zip(piece, piece[1:])}), np.int64)

    def _word_pattern(self, p: SentencePieceProcessor, pieces: dict[str, int]) -> re.Pattern:
        """Words with the spaces before them.

        Where runs of spaces merge last, a long run fills up its longest piece again and again
        from the left. Whole ones can then be parted from it.
        """
        runs = [piece for piece in pieces if not piece.strip(SPACE)]
        longest = max(map(len, runs))
        last = {p.get_score(pieces[r]) for r in runs} == {min(map(p.get_score, pieces.values()))}
        ids = [np.frombuffer(i, np.int32).tolist() for i in self.merge([SPACE * k for k in range(1, 3 * longest + 1)])]
        if last and all(ids[k + longest] == [pieces[SPACE * longest], *ids[k]] for k in range(2 * longest)):
            return re.compile(f"{SPACE}{{{longest}}}(?={SPACE}{{{longest + 1}}})|{SPACE}*[^{SPACE}]+|{SPACE}+")
        return re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging neighbouring symbols; the rank is NO_PAIR if they don't merge."""
        wanted = left.astype(np.int64) * self.count + right
        at = np.searchsorted(self.keys[:-1], wanted)
        known = self.keys[at] == wanted
        return np.where(known, self.ranks[at], NO_PAIR), self.merged[at]

    def merge(self, words: list[str]) -> list[bytes]:
        """Ids of every word as 32-bit integers, all words worked on together."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.int32)
        symbols = self.characters[codes]
        # Part words also between characters that stand next to each other in no piece.
        ends = np.zeros(len(symbols), bool)
        word_ends = np.cumsum([len(w) for w in words])
        ends[word_ends - 1] = True
        both = codes[:-1].astype(np.int64) << 32 | codes[1:]
        at = np.minimum(np.searchsorted(self.neighbours, both), len(self.neighbours) - 1)
        ends[:-1] |= self.neighbours[at] != both
        final, places = self._rounds(symbols, ends)
        ids, cuts = self._ids(final, np.searchsorted(places, word_ends))
        ids, cuts = ids.tobytes(), (4 * cuts).tolist()
        return [ids[i:j] for i, j in zip([0, *cuts], cuts)]

    def _rounds(self, symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no pair remains: the symbols left, and where each began."""
        place = np.arange(len(symbols))
        ranks, results = np.full(len(symbols), NO_PAIR, np.int32), np.zeros(len(symbols), np.int32)
        inner = np.flatnonzero(~ends)
        ranks[inner], results[inner] = self._pairs(symbols[inner], symbols[inner + 1])
        done_symbols, done_places = [], []
        while len(symbols):
            last = np.flatnonzero(ends)
            starts = np.concatenate([[0], last[:-1] + 1])
            lengths = last - starts + 1
            best = np.minimum.reduceat(ranks, starts)
            if (best == NO_PAIR).any():
                kept = np.repeat(best != NO_PAIR, lengths)
                done_symbols.append(symbols[~kept])
                done_places.append(place[~kept])
                symbols, place, ends, ranks, results = (x[kept] for x in (symbols, place, ends, ranks, results))
                lengths, best = lengths[best != NO_PAIR], best[best != NO_PAIR]
                if not len(symbols):
                    break
            word = np.repeat(np.arange(len(best)), lengths)
            at = self._leftmost(np.flatnonzero(ranks == best[word]), symbols, ends, ranks, results, word)
            symbols[at], ends[at] = results[at], ends[at + 1]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            at = at - np.arange(len(at))
            symbols, place, ends, ranks, results = (x[kept] for x in (symbols, place, ends, ranks, results))
            # Only pairs with a new symbol have changed.
            new = np.zeros(len(symbols), bool)
            new[at] = new[at[at > 0] - 1] = True
            ranks[new] = NO_PAIR
            changed = np.flatnonzero(new & ~ends)
            ranks[changed], results[changed] = self._pairs(symbols[changed], symbols[changed + 1])
        if not done_symbols:
            return symbols, place
        places = np.concatenate(done_places)
        order = np.argsort(places)
        return np.concatenate(done_symbols)[order], places[order]

    def _leftmost(self, at: np.ndarray, symbols: np.ndarray, ends: np.ndarray, ranks: np.ndarray, results: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Which of the best pairs merge in this round.

        Of overlapping pairs that is every other one, from the left. A merge can make a new pair
        at least as good as the ones to its right; these then wait for the next round.
        """
        run = np.concatenate([[True], np.diff(at) > 1])
        first = np.flatnonzero(run)
        at = at[(np.arange(len(at)) - np.repeat(first, np.diff([*first, len(at)]))) % 2 == 0]
        best, new = ranks[at], results[at]
        urgent = np.zeros(len(at), bool)
        right = np.flatnonzero(~ends[at + 1])
        urgent[right] = self._pairs(new[right], symbols[at[right] + 2])[0] <= best[right]
        left = np.flatnonzero((at > 0) & ~ends[at - 1])
        before = symbols[at[left] - 1]
        # The neighbour may have been merged just before.
        joined = (left > 0) & (at[left - 1] + 2 == at[left])
        before[joined] = new[left[joined] - 1]
        urgent[left] |= self._pairs(before, new[left])[0] <= best[left]
        if not urgent.any():
            return at
        of = word[at]
        begins = np.searchsorted(of, of)
        earlier = np.cumsum(urgent) - urgent
        return at[earlier == earlier[begins]]

    def _ids(self, symbols: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols as ids, and where ``cuts`` lie then; characters without a piece become their UTF-8 bytes."""
        unknown = (symbols < 0) | (symbols >= self.size)
        if not unknown.any():
            return symbols, cuts
        spelled = [self.only_parts[s] if s >= 0 else chr(-1 - s) for s in symbols[unknown].tolist()]
        spelled = [self.bytes[np.frombuffer(c.encode(), np.uint8)] for c in spelled]
        counts = np.ones(len(symbols), np.int64)
        counts[unknown] = [len(s) for s in spelled]
        ids = np.repeat(symbols, counts)
        ids[np.repeat(unknown, counts)] = np.concatenate(spelled)
        return ids, np.concatenate([[0], np.cumsum(counts)])[cuts]

    def stretches(self, texts: Iterable[str]) -> Iterator[tuple[int, str]]:
        """Numbered texts in parts that end with a word, so that long texts need no more memory at once."""
        for k, text in enumerate(texts):
            text, start = (SPACE + text.replace(" ", SPACE) if text else ""), 0
            while len(text) - start > STRETCH and (cut := WORD_END.search(text, start + STRETCH)):
                yield k, text[start : cut.end()]
                start = cut.end()
            yield k, text[start:]

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Ids of every text, and the end id after each."""
        found: list[bytearray] = []
        parts, held = [], 0
        for k, part in itertools.chain(self.stretches(texts), [(-1, "")]):
            parts.append((k, self.word.findall(part)))
            held += len(part)
            if k < 0 or held > STRETCH:
                self._learn({w for _, words in parts for w in words if w not in self.words})
                for k, words in parts:
                    found += [bytearray() for _ in range(len(found), k + 1)]
                    if words:
                        found[k] += b"".join(map(self.words.__getitem__, words))
                parts, held = [], 0
                if len(self.words) > MEMORY_WORDS:
                    self.words, self.earlier_words = {}, self.words
        end = np.array([self.end], np.int32).tobytes()
        return [np.frombuffer(ids + end, np.int32) for ids in found]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words; those met lately are not merged again."""
        known = {w: self.earlier_words[w] for w in words if w in self.earlier_words}
        new = [w for w in words if w not in known]
        self.words |= known | (dict(zip(new, self.merge(new))) if new else {})

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids; the space before the first word goes, and ids without text are passed over."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).removeprefix(b" ").decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    """The model of a file's bytes, kept by a Python worker from task to task."""
    return PieceModel(model)


def encode_and_decode(text: Column, model: bytes) -> Column:
    """Struct of each text's ``ids``, the end id last, and the text ``decoded`` from them; a null text is empty."""

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def coded(texts: pa.Array) -> pa.Array:
        m = piece_model(model)
        ids = m.encode(t.as_py() or "" for t in texts)
        offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
        lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
        return pa.StructArray.from_arrays([lists, pa.array(map(m.decode, ids), pa.string())], ["ids", "decoded"])

    return coded(text)


def encode_documents(docs: DataFrame, model_path: str, text: str = "text", ids: str = "token_ids", decoded: str = "decoded_text") -> DataFrame:
    """``docs`` with each text's token ids, the end id last, and the text decoded from them.

    Every row and column is kept; an existing column named like a new one is replaced. Null and
    empty texts have the end id alone. The model file is read here, where the job starts, and
    travels with the tasks. Rows are independent, so a lost task only repeats its own rows. A
    word is encoded as a whole: one of very many characters without a space takes longer than
    its length alone would say.
    """
    small_arrow_batches(docs.sparkSession)
    with open(model_path, "rb") as f:
        model = f.read()
    kept = [F.col(f"docs.`{c}`") for c in docs.columns if c not in (ids, decoded)]
    coded = docs.alias("docs").select(*kept, encode_and_decode(F.col(f"docs.`{text}`"), model).alias("_coded"))
    return coded.select(*coded.columns[:-1], F.col("_coded.ids").alias(ids), F.col("_coded.decoded").alias(decoded))
