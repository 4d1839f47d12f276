"""Hashes of word shingles and character n-grams, computed for many texts at once.

Texts arrive in Arrow batches.  Each function works on the batch's characters as one
numpy array, so the cost per character is a few vector operations and no Python loop
runs over words or characters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_CHARS = 1 << 18
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: pa.Array | pa.ChunkedArray, most: int = 1 << 30) -> Iterator[tuple[int, list[str]]]:
    """The texts in order, in chunks of about ``CHUNK_CHARS`` characters, with each chunk's start.

    A chunk holds at most ``most`` texts.  Null texts come back empty.  One longer text is a
    chunk of its own, so memory is bounded by the longest text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + CHUNK_CHARS, side="right")))
        stop = min(stop, start + most)
        yield start, [t or "" for t in texts.slice(start, stop - start).to_pylist()]
        start = stop


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts joined by line breaks, and the text each one belongs to."""
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    return codes, np.repeat(np.arange(len(texts), dtype=np.int32), lengths)


def word_shingles(texts: list[str], words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(text number, shingle hash) of every run of ``words`` words, in text order.

    Words are lower-cased and split at white space.  A text with fewer words is one
    shingle; a text without words has none.
    """
    codes, owner = _codes([t.lower() for t in texts])
    gap = codes <= 32
    gap |= (codes == 0x85) | (codes == 0xA0) | (codes == 0x3000) | ((codes >= 0x2000) & (codes <= 0x200A))
    inside = ~gap
    first = inside.copy()
    first[1:] &= gap[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.int32), np.empty(0, np.uint64)
    # A word's hash is the sum over its characters of a hash of character and place.
    index = np.arange(len(codes))
    place = index - np.maximum.accumulate(np.where(first, index, 0))
    letters = mix(codes.astype(np.uint64) + place.astype(np.uint64) * _GOLDEN)
    letters[gap] = 0
    word = mix(np.add.reduceat(letters, starts))
    text = owner[starts]
    shingle = np.zeros(len(word), np.uint64)
    padded = np.append(word, np.zeros(words, np.uint64))
    same = np.append(text, np.full(words, -1, text.dtype))
    for k in range(words):
        full = same[k: k + len(word)] == text
        shingle = mix(shingle + np.where(full, padded[k: k + len(word)], np.uint64(0)) + _GOLDEN)
    # Keep shingles that are full, and the first one of a text with fewer words.
    opening = np.ones(len(word), bool)
    opening[1:] = text[1:] != text[:-1]
    kept = full | opening
    return text[kept], shingle[kept]


def char_ngrams(texts: list[str], lengths: Sequence[int],
                buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length in turn, (text number, bucket) of every run of that many characters, in text order.

    Runs are hashed into ``buckets``, a power of two.  Letters are lower-cased.  Runs do not
    cross from one text into the next.
    """
    codes, owner = _codes([t.lower() for t in texts])
    hashed = np.zeros(len(codes), np.uint32)
    for length in range(1, max(lengths) + 1):
        size = max(len(codes) - length + 1, 0)
        hashed = (hashed[:size] ^ codes[len(codes) - size:]) * np.uint32(0x9E3779B1)
        hashed ^= hashed >> np.uint32(15)
        if length in lengths:
            kept = owner[:size] == owner[len(owner) - size:]
            bucket = (hashed * np.uint32(0x85EBCA6B)) >> np.uint32(33 - buckets.bit_length())
            yield owner[:size][kept], bucket[kept].astype(np.int64)
