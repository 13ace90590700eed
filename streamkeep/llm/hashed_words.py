"""Sparse word features of whole texts, built a batch at a time on Spark workers."""

from __future__ import annotations

import re
import string
from zlib import crc32

import numpy as np

from streamkeep.llm.vocabulary import WordCache

NOT_A_LETTER = re.compile(r"[\W_]+")
MARKS = string.punctuation.encode()


def pieces(batch, text: int, most_bytes: int = 8 << 20):
    """Slices of an Arrow batch whose texts (column ``text``) have about ``most_bytes`` at most, or one row."""
    ends = np.cumsum([len(t) if t else 0 for t in batch.column(text).to_pylist()], dtype=np.int64)
    at = 0
    while at < len(ends):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + most_bytes, "right")))
        yield batch.slice(at, to - at)
        at = to


def word_hasher(buckets: int) -> WordCache:
    """Cache from a word's bytes to its bucket, letter case aside."""
    return WordCache(lambda word: crc32(word.decode("utf-8", "replace").lower().encode()) % buckets)


def letters_bucket(word: bytes, buckets: int) -> int:
    """Bucket of a word's letters and digits, letter case aside; -1 if it has none."""
    inner = word.strip(MARKS)
    if inner.isalnum():  # only ASCII letters and digits, which need no decoding
        return crc32(inner.lower()) % buckets
    letters = NOT_A_LETTER.sub("", word.decode("utf-8", "replace").lower())
    return crc32(letters.encode()) % buckets if letters else -1


#: What each byte counts as: a letter or digit in lower case, a space for white space, or nothing (zero) for marks.
PLAIN = np.zeros(256, np.uint8)
PLAIN[list(b"\t\n\v\f\r ")] = 32
PLAIN[list((string.digits + string.ascii_lowercase).encode())] = list((string.digits + string.ascii_lowercase).encode())
PLAIN[list(string.ascii_uppercase.encode())] = list(string.ascii_lowercase.encode())
PLAIN[128:] = np.arange(128, 256)
#: Masks for the first 0 to 8 bytes of eight.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Longer words are hashed one by one.
LONG_WORD = 512


def _plain(data: np.ndarray) -> np.ndarray:
    """``data`` with each byte as in ``PLAIN``, and accented Latin letters in lower case and quotes and dashes gone."""
    out = PLAIN[data]
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    upper = accented[(data[accented] < 0x9F) & (data[accented] != 0x97)]
    out[upper] += 0x20
    for lead, size in ((0xC2, 2), (0xE2, 3)):
        marks = np.flatnonzero(data[:len(data) - size + 1] == lead)
        if lead == 0xE2:
            marks = marks[data[marks + 1] == 0x80]
        for i in range(size):
            out[marks + i] = 0
    return out


def hashed_words(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words of ``texts`` in turn, and the position at which each text begins (and the end).

    A word counts by its letters and digits, case aside, and words without any are left out. All words are hashed together,
    eight bytes of each at a time, so the cost does not depend on how many different words there are.
    """
    if not texts:
        return np.empty(0, np.int64), np.zeros(1, np.int64)
    plain = _plain(np.frombuffer(b" ".join([*texts, b""]), np.uint8))
    ends = np.cumsum([len(t) + 1 for t in texts])
    kept = plain != 0
    ends = np.cumsum(np.add.reduceat(kept, np.r_[0, ends[:-1]], dtype=np.int64))
    plain = np.r_[plain[kept], np.zeros(8, np.uint8)]
    inside = np.r_[False, plain[:-8] != 32]
    begin = np.flatnonzero(inside[1:] > inside[:-1])
    size = np.flatnonzero(inside[1:] < inside[:-1]) - begin
    eight = np.ndarray(len(plain) - 7, "<u8", plain, strides=(1,))
    hashes, left, done = np.zeros(len(begin), np.uint64), np.flatnonzero(size <= LONG_WORD), 0
    while len(left):
        part = eight[begin[left] + done] & FIRST_BYTES[np.minimum(size[left] - done, 8)]
        mixed = (hashes[left] ^ part) * np.uint64(0x9E3779B97F4A7C15)
        hashes[left] = mixed ^ mixed >> np.uint64(29)
        done += 8
        left = left[size[left] > done]
    for i in np.flatnonzero(size > LONG_WORD):
        hashes[i] = crc32(plain[begin[i]:begin[i] + size[i]]) << 32
    return (hashes >> np.uint64(32)).astype(np.int64) % buckets, np.r_[0, np.searchsorted(begin, ends)]


def flat_words(texts: list[bytes], lookup) -> tuple[np.ndarray, np.ndarray]:
    """Values of all words of ``texts`` in turn, and the position at which each text begins (and the end)."""
    parts = [np.fromiter(map(lookup, words), np.int64, len(words)) for words in (t.split() for t in texts)]
    starts = np.r_[0, np.cumsum([len(p) for p in parts], dtype=np.int64)]
    return (np.concatenate(parts) if parts else np.empty(0, np.int64)), starts


def counted(words: np.ndarray, starts: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, bucket) pairs in order, with how often each occurs."""
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    pairs = np.sort(text * buckets + words)
    first = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]]) if len(pairs) else np.empty(0, np.int64)
    return pairs[first] // buckets, pairs[first] % buckets, np.diff(np.r_[first, len(pairs)])
