"""Word-sized fragments of a text and a bounded memory of how each one is encoded.

Tokenizers spend nearly all their time on words they have met before. A text is cut where no
token can cross, every fragment is encoded once by the tokenizers library, and the ids of a
text are its fragments' ids one after another.
"""

from array import array

import numpy as np
from tokenizers import Tokenizer

#: A Python worker remembers this many fragments, about 200 bytes each, and as many from before.
MEMORY_FRAGMENTS = 200_000
#: Fragments longer than this many bytes are encoded each time instead of remembered.
LONGEST_REMEMBERED = 64


def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a definition (JSON text), without truncation or padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class FragmentIds(dict):
    """Fragment (UTF-8 bytes) to its ids (32-bit integers), filled on demand."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.earlier: dict[bytes, bytes] = {}

    def ids_of_new(self, fragment: bytes) -> list[int]:
        return self.tokenizer.encode(fragment.decode(), add_special_tokens=False).ids

    def __missing__(self, fragment: bytes) -> bytes:
        ids = self.earlier.get(fragment)
        if ids is None:
            ids = array("i", self.ids_of_new(fragment)).tobytes()
        if len(fragment) <= LONGEST_REMEMBERED:
            self[fragment] = ids
        return ids

    def ids_of(self, fragments: list[bytes]) -> np.ndarray:
        """Ids of a text given as its fragments in order."""
        if len(self) > MEMORY_FRAGMENTS:
            # Those in use come back from there; the others are forgotten next time.
            self.earlier = dict(self)
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, fragments)), np.int32)
