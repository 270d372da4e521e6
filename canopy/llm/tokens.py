"""Token ids of whole texts, with each distinct word encoded once per task."""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import cache
from operator import attrgetter

from tokenizers import Tokenizer

from canopy.llm.common import CACHED_WORDS, WordTable

_SPACE = "\t-\r \x85\xa0  -     　"
_SPACE_RUN = re.compile(f"[{_SPACE}][{_SPACE}]")
_CHUNK = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the 50k byte-level vocabulary in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


#: Byte-level vocabularies write each byte as one visible character.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = [b for b in range(256) if b not in _VISIBLE]
_BYTE_CHARS = {b: 256 + n for n, b in enumerate(_HIDDEN)}
_BYTE_SPACE = chr(_BYTE_CHARS[32])
_ID = attrgetter("id")
#: Ends a run of letters and is encoded apart from it; an apostrophe may start a part of its own.
_PUNCTUATION = string.punctuation.replace("'", "")


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer.

    Such a tokenizer never merges across the start of a run of white space, nor
    between letters and punctuation, so a text's ids are the ids of its parts one
    after the other.  Words repeat, and looking one up is far cheaper than
    encoding it again.  Special tokens written out in a text are ordinary text.
    """

    def __init__(self, path: str, limit: int = CACHED_WORDS):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.limit = limit
        self.known: dict[str, bytes] = {}  # by word; a space before it is understood unless it starts with a line feed
        self.ends = WordTable(self._plain)

    def _plain(self, part: str) -> bytes:
        return array("I", self.tokenizer.encode(part, add_special_tokens=False).ids).tobytes()

    def _letters(self, word: str, space: str) -> bytes:
        """Ids of a word of letters only: the merges alone, without looking for parts."""
        visible = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_CHARS)
        return array("I", list(map(_ID, self.model.tokenize(space + visible)))).tobytes()

    def word(self, word: str) -> bytes:
        """Ids of a word with a space before it, or with none if it starts with a line feed."""
        stem = word.rstrip(_PUNCTUATION)
        end = self.ends[word[len(stem) :]] if stem != word else b""
        if stem.isalpha():
            ids = (end and self.known.get(stem)) or self._letters(stem, _BYTE_SPACE)
        elif stem[:1] == "\n" and stem[1:].isalpha():
            ids = self.ends["\n"] + self._letters(stem[1:], "")
        else:
            ids, end = self._plain(word if word[:1] == "\n" else " " + word), b""
        return ids + end

    def _new(self, word: str) -> bytes:
        ids = self.known[word] = self.word(word)
        return ids

    def _encode(self, text: str) -> bytes:
        if _SPACE_RUN.search(text):
            return b"".join(
                (self.known.get(c[1:]) or self._new(c[1:])) if c[0] == " " and c[1:2] > " " else self._plain(c)
                for c in _CHUNK.findall(text)
            )
        first, *words = text.replace("\n", " \n").split(" ")
        ids = list(map(self.known.get, words))
        if None in ids:
            ids = [(self.known.get(w) or self._new(w)) if i is None else i for w, i in zip(words, ids)]
        return self._plain(first) + b"".join(ids)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; empty for null."""
        found = []
        for text in texts:
            if len(self.known) > self.limit:
                self.known.clear()
            found.append(self._encode(text) if text else b"")
        return found


@cache
def encoder(path: str) -> Encoder:
    """This Python process's encoder for the tokenizer file at ``path``."""
    return Encoder(path)
