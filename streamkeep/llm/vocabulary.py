"""Tokenizer access on Spark workers, one white-space separated word at a time.

A byte-pair tokenizer whose pattern never crosses white space gives a text the tokens of its
words in turn, so a word's tokens can be looked up instead of being encoded again. Words that are
not known yet are encoded together, which takes much less time than one by one.
"""

from __future__ import annotations

import os
import re
import string
from codecs import charmap_decode
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import compress

import numpy as np

#: Longer words are encoded each time and never kept.
LONGEST_KEPT_WORD = 64


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of the tokenizer file ``name``; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer stored at ``path``, loaded once per process, without truncation or padding."""
    # Spark's tasks already keep all cores busy.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordCache(dict):
    """Maps a word (UTF-8 bytes) to a value, computing and keeping values that are missing.

    A new generation starts after each ``most`` words; words used again move to it, and the generation before the last is
    dropped. That bounds a worker's memory.
    """

    def __init__(self, compute: Callable[[bytes], object], most: int = 250_000):
        super().__init__()
        self.compute, self.most, self.frequent, self.older = compute, most, {}, {}

    def keep(self, frequent: dict) -> WordCache:
        """This cache with the entries of ``frequent``, which always stay."""
        if self.frequent is not frequent:
            self.frequent = frequent
            self.update(frequent)
        return self

    def _make_room(self) -> None:
        if len(self) >= self.most + len(self.frequent):
            self.older = dict(self)
            self.clear()
            self.update(self.frequent)

    def __missing__(self, word: bytes):
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        if len(word) <= LONGEST_KEPT_WORD:
            self._make_room()
            self[word] = value
        return value


#: Marks other than the apostrophe, which can start a suffix.
MARKS = string.punctuation.replace("'", "").encode()
#: Latin letters in UTF-8. Normalisation treats them one by one.
LATIN_LETTERS = re.compile(b"(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")


class TextCache(WordCache):
    """A :class:`WordCache` that computes the missing values of a text's words together.

    With ``by_parts``, the value of Latin letters followed by marks is the sum of the values of both, whatever the letters' case.
    Most new words are known ones in other case or with other marks, so this leaves few to compute.
    """

    def __init__(self, compute_all: Callable[[list[bytes]], list], most: int = 250_000, by_parts: bool = False):
        super().__init__(lambda word: compute_all([word])[0], most)
        self.compute_all, self.by_parts = compute_all, by_parts

    def _new(self, words: Iterable[bytes]) -> list[bytes]:
        """Those of ``words`` that are to be kept and are not known yet."""
        return [w for w in set(words) if w not in self and w not in self.older and len(w) <= LONGEST_KEPT_WORD]

    def values_of(self, words: list[bytes]) -> list:
        """The values of ``words`` in turn."""
        values = list(map(self.get, words))
        missing = [i for i, value in enumerate(values) if value is None]
        new = self._new(words[i] for i in missing)
        if new:
            self._make_room()
            whole, sums = _parts(new) if self.by_parts else (new, [])
            whole = list({*whole, *self._new(part for _, *parts in sums for part in parts)})
            self.update(zip(whole, self.compute_all(whole)))
            self.update([(word, self[letters] + self[marks]) for word, letters, marks in sums])
        for i in missing:
            values[i] = self[words[i]]
        return values


def _parts(words: list[bytes]) -> tuple[list[bytes], list[tuple[bytes, bytes, bytes]]]:
    """The ``words`` without parts, and the others with their letters in lower case and their marks."""
    whole, parted = [], []
    for word in words:
        letters = word.rstrip(MARKS)
        lower = letters.lower()
        if lower != word and (letters.isalpha() or LATIN_LETTERS.fullmatch(letters)):
            parted.append((word, lower, word[len(letters):]))
        else:
            whole.append(word)
    return whole, parted


@lru_cache(maxsize=4)
def word_encoder(path: str) -> Callable[[list[bytes]], list[bytes]]:
    """Function from a list of words to the token ids of each, as bytes of unsigned 32-bit integers.

    Words of Latin letters only or marks only are encoded as one text, in lower case and with bytes as the model spells them, by the
    tokenizer without the steps that do this. This works if it lower-cases, takes letters and marks as separate pieces, and has
    tokens of their own for the ends of pieces, which then tell the words apart. Whether it does is tried on a few words first.
    All other words are encoded one by one.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = load_tokenizer(path)
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    plain = Tokenizer(tokenizer.model)
    plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    spell, spelling = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False), list(map(chr, range(256)))
    for letter in map(chr, range(0xC0, 0x100)):
        for byte, character in zip(letter.encode(), spell.pre_tokenize_str(letter)[0][0]):
            spelling[byte] = character
    spelling = "".join(spelling)
    ends = np.zeros(tokenizer.get_vocab_size(with_added_tokens=True), bool)
    if suffix:
        ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def encode_one(word: bytes) -> bytes:
        return np.array(tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids, np.uint32).tobytes()

    def encode(words: list[bytes]) -> list[bytes]:
        simple = [w.isalpha() or not w.strip(MARKS) or bool(LATIN_LETTERS.fullmatch(w)) for w in words]
        text = b" ".join(compress(words, simple)).decode().lower().encode()
        ids = np.array(plain.encode_batch_fast([charmap_decode(text, "strict", spelling)[0]])[0].ids, np.uint32)
        stops, data = [0, *(4 * np.flatnonzero(ends[ids]) + 4).tolist()], ids.tobytes()
        if len(stops) != sum(map(bool, compress(words, simple))) + 1:
            return encode_each(words)
        found = map(data.__getitem__, map(slice, stops, stops[1:]))
        return [(next(found) if w else b"") if s else encode_one(w) for s, w in zip(simple, words)]

    def encode_each(words: list[bytes]) -> list[bytes]:
        return list(map(encode_one, words))

    tried = [w.encode() for w in ("Word", "naïve", "Straße", "ÉTÉ", "!?", "à", "42", "<|", "", "ÿ", "í", ".", "It's", "a.")]
    return encode if suffix and encode(tried) == encode_each(tried) else encode_each


@lru_cache(maxsize=4)
def takes_parts(path: str) -> bool:
    """Whether the tokenizer lower-cases words and never joins letters and marks, tried on a few words."""
    encode = word_encoder(path)
    whole, parted = _parts([w.encode() for w in ("Word", "naïve.", "Straße,", "ÉTÉ!?", "Öfter<|", "the.", "A-", "x_")])
    return not whole and all(encode([word])[0] == b"".join(encode(parts)) for word, *parts in parted)


@lru_cache(maxsize=4)
def token_counts(path: str) -> TextCache:
    """Numbers of tokens by word, kept as long as the worker process lives."""
    encode = word_encoder(path)
    return TextCache(lambda words: [len(ids) // 4 for ids in encode(words)], by_parts=takes_parts(path))


@lru_cache(maxsize=4)
def token_ids(path: str) -> TextCache:
    """Token ids by word, as bytes of unsigned 32-bit integers, kept as long as the worker process lives."""
    return TextCache(word_encoder(path), by_parts=takes_parts(path))
