"""Token ids of whole texts, fast enough for a corpus.

Tokenizers cut a text into words before they look for tokens, and never join characters from
both sides of certain blanks.  A text can therefore be cut at those blanks and its pieces
encoded apart.  Most pieces occur again and again, so each Python worker remembers the ids of
the pieces it has met, and only new ones reach the tokenizer.  ``cuts`` says where a tokenizer
allows this.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow.fs as pafs

#: Pieces remembered by a worker, some 120 MB; later ones are encoded each time they occur.
REMEMBERED = 600_000

#: White space between pieces is dropped by the tokenizer, so any single blank may go.
DROPPED_BLANKS = re.compile(r"[ \n]+")
#: A blank belongs to the word that follows it; it is safe to cut before a lone blank that
#: stands between two characters that are not white space in any tokenizer's eyes.
LEADING_BLANKS = re.compile(r"(?<=[^\s\x1c-\x1f\x85]) (?=[^\s\x1c-\x1f\x85])")


def read_file(path: str) -> bytes:
    """A file's content, local or in any store that its URI names."""
    if "://" not in path:
        path = os.path.abspath(path)
    store, name = pafs.FileSystem.from_uri(path)
    with store.open_input_stream(name) as file:
        return file.read()


def digest(content: bytes) -> str:
    """The version of a tokenizer: SHA-256 of its file."""
    return hashlib.sha256(content).hexdigest()


#: A word of plain Latin letters, with signs after it: each part is cut off by every word pattern.
_PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@[-`{-~]*)")
_LETTERS = "".join(chr(c) for c in range(0x41, 0x100) if chr(c).isalpha() and chr(c) not in "ªµº")


class _Memory(dict):
    """The ids of the pieces of text met so far; the tokenizer is asked for a missing one."""

    def __init__(self, content: bytes, spaced: bool):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(content.decode())
        # What the vocabulary calls each letter once the tokenizer has normalised it.
        self.spelling = str.maketrans({c: self._spell(c) for c in _LETTERS})
        if spaced:
            self.spelling[ord(" ")] = self._spell(" a")[:-1]

    def _spell(self, letters: str) -> str:
        if self.tokenizer.normalizer:
            letters = self.tokenizer.normalizer.normalize_str(letters)
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(letters))

    def __missing__(self, piece: str) -> bytes:
        plain = _PLAIN.fullmatch(piece)
        if plain and plain[2]:
            found = self[plain[1]] + self[plain[2]]
        elif plain:
            # A plain word needs no search for words inside it.
            tokens = self.tokenizer.model.tokenize(piece.translate(self.spelling))
            found = np.array([t.id for t in tokens], "<u4").tobytes()
        else:
            found = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) < REMEMBERED and len(piece) < 64:
            self[piece] = found
        return found


@functools.lru_cache(maxsize=2)
def _memory(content: bytes, spaced: bool) -> _Memory:
    return _Memory(content, spaced)


def encoder(content: bytes, blanks: re.Pattern) -> Callable[[str], bytes]:
    """A function from a text to its ids as little-endian unsigned 32-bit numbers.

    ``content`` is the tokenizer's JSON file.  Ids are those of the whole text without added
    special tokens; the strings of special tokens inside a text are read as these tokens.
    """
    spaced = blanks == LEADING_BLANKS
    memory = _memory(content, spaced)

    def encode(text: str) -> bytes:
        pieces = blanks.split(text)
        if spaced:
            pieces[1:] = [" " + piece for piece in pieces[1:]]
        return b"".join(map(memory.__getitem__, pieces))

    return encode
