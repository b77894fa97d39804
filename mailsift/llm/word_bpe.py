"""Fast encoding for tokenizers that lower-case texts, drop white space and mark word ends.

Such tokenizers split a normalised text into words, digits and runs of signs, and encode each on
its own. For the characters of Western European texts the normalised form is just lower case, so
those pieces are found with one regular expression and remembered with their ids. Anything
else, such as combining marks, other scripts or spelled-out special tokens, goes through the
tokenizer, one stretch without white space at a time.
"""

import json
import re

import numpy as np
from tokenizers import Tokenizer

from mailsift.llm.bpe import byte_alphabet
from mailsift.llm.fragments import FragmentIds, load_tokenizer

#: Splits of a normalised text, as the tokenizer definition names them.
SPLITS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")
#: A character outside those whose normal form and class are certain, or a special token's start.
UNCERTAIN = re.compile(r"[^\t\n\r -~À-ÖØ-öø-ÿ]|<\|")
WHITE = re.compile(r"[\t\n\r ]+")


class Pieces(FragmentIds):
    """Normalised piece to its ids, straight from the merges."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self.model, self.characters = tokenizer.model, {b: c for c, b in byte_alphabet().items()}

    def ids_of_new(self, fragment: str) -> list[int]:
        spelled = fragment if fragment.isascii() else fragment.encode().decode("latin-1").translate(self.characters)
        return [t.id for t in self.model.tokenize(spelled)]


class WordEncoder:
    """Encodes single texts exactly as the tokenizers library does."""

    def __init__(self, definition: str):
        steps = json.loads(definition)
        kinds = [n["type"] for n in (steps["normalizer"] or {}).get("normalizers", [])]
        splits = (steps["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0].get("pattern", {}).get("Regex")
        self.known = kinds == ["NFC", "Replace", "Lowercase"] and splits == SPLITS and all(t["content"].startswith("<|") for t in steps["added_tokens"])
        tokenizer = load_tokenizer(definition)
        self.pieces, self.stretches = Pieces(tokenizer), FragmentIds(tokenizer)
        self.tokenizer = tokenizer

    def encode(self, text: str) -> np.ndarray:
        if not self.known:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32)
        if not UNCERTAIN.search(text):
            return self.pieces.ids_of(PIECE.findall(text.lower()))
        parts, certain = [np.empty(0, np.int32)], []
        for stretch in WHITE.split(text):
            if UNCERTAIN.search(stretch):
                parts += [self.pieces.ids_of(certain), self.stretches.ids_of([stretch.encode()])]
                certain = []
            else:
                certain += PIECE.findall(stretch.lower())
        return np.concatenate([*parts, self.pieces.ids_of(certain)])
