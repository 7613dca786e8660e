"""Byte-level BPE ids of whole texts, with every distinct word encoded once per worker."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Characters whose classes are the same in every Unicode version in use: Latin,
# Greek, Cyrillic, common punctuation and currency signs.  Texts with others go
# through the tokenizers library, which brings its own tables.
STABLE = [chr(c) for span in ((0, 0x530), (0x2010, 0x2028), (0x20A0, 0x20C0)) for c in range(*span)]


def _class(member: Callable[[str], bool]) -> str:
    return "".join(re.escape(c) for c in STABLE if member(c))


LETTERS = _class(lambda c: unicodedata.category(c)[0] == "L")
NUMBERS = _class(lambda c: unicodedata.category(c)[0] == "N")
SPACES = _class(lambda c: c.isspace() and not "\x1c" <= c <= "\x1f")
#: How byte-level BPE vocabularies split text into words, for the characters above.
WORDS = re.compile(
    f"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+"
    f"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
ONLY_STABLE = re.compile(f"[{_class(lambda c: True)}]*")
LONG_TEXT = 1 << 20
MOST_WORDS = 400_000


def _bytes_of_characters() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character:
    itself where it is printable, else the next free one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteEncoder(dict):
    """Encodes texts with a ``tokenizers`` file of a byte-level BPE vocabulary.

    The mapping itself holds the ids (little-endian unsigned 32-bit) of words
    met first, up to ``MOST_WORDS`` of them, which are the frequent ones.
    """

    def __init__(self, file: bytes):
        super().__init__()
        spec = json.loads(file)
        byte = _bytes_of_characters()
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in added}
        self.library = Tokenizer.from_str(file.decode())
        self.bpe = tiktoken.Encoding("byte_pairs", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.added = added

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.bpe.encode_ordinary(word), dtype="<u4").tobytes()
        if len(self) < MOST_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids that ``Tokenizer.encode(text, add_special_tokens=False)`` gives."""
        if not ONLY_STABLE.fullmatch(text) or any(token in text for token in self.added):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        found = WORDS.findall(text) if len(text) < LONG_TEXT else (m[0] for m in WORDS.finditer(text))
        return b"".join(map(self.__getitem__, found))


@lru_cache(maxsize=2)
def encoder(file: bytes) -> ByteEncoder:
    """One encoder per worker process and vocabulary."""
    return ByteEncoder(file)
