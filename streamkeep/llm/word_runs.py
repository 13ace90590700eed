"""Repeated stretches ("runs") in the word sequence of whole texts.

A run is a longest stretch of words in which every word equals the one a fixed number of words, the period, before it.
Each run contains a Lyndon word as long as its period, and that word is the longest Lyndon word starting at its place, in
the order of words or in the reverse order. So the runs follow from the lengths of these words in both
orders: each is extended to both sides for as long as its period holds.

The lengths come from the first phase of Baier's suffix sorter. It keeps suffixes in groups by a common prefix and
visits the groups from the greatest to the least. Each visited suffix lengthens the prefix of the nearest suffix
before it in a lesser group. What a group's prefix is when its turn comes is the longest Lyndon word there.

Texts are independent, so each is handled within the task that reads it, without a shuffle. A run of ``min_length`` words or
more that holds its period twice repeats at least half of ``min_length`` words in a row. Only stretches
covered by word sequences of that length that occur more than once in the text are searched.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkeep.llm.hashed_words import flat_words, pieces

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each position of ``symbols``.

    Zeros separate sequences, and the first symbol must be one; their own lengths mean nothing.
    """
    order = np.argsort(symbols, kind="stable")
    ranked = symbols[order]
    first = np.searchsorted(ranked, ranked)
    place, group = np.empty_like(order), np.empty_like(order)
    place[order], group[order] = np.arange(len(order)), first
    suffixes, place, group = order.tolist(), place.tolist(), group.tolist()
    size = np.bincount(first, minlength=len(first)).tolist()
    length, before = [1] * len(group), [0] * len(group)
    separators, end = size[0], len(group)
    while end > separators:
        g = group[suffixes[end - 1]]
        members = suffixes[g:end]
        members.sort()
        end, width = g, length[members[0]]
        followed = {}
        for i in members:
            j = i - 1
            while group[j] >= g:
                j = before[j]
            before[i] = j
            followed[j] = followed.get(j, 0) + 1
        moves = {}
        for j, times in followed.items():
            if group[j]:
                moves.setdefault((times, group[j]), []).append(j)
        # Of the suffixes in one group, those that this prefix follows more often are greater.
        for times, h in sorted(moves, reverse=True) if len(moves) > 1 else moves:
            longer = moves[times, h]
            size[h] -= len(longer)
            new = h + size[h]
            size[new] = len(longer)
            for at, j in enumerate(longer, new):
                # Those still to be moved can stand anywhere in the group, so each trades places with what is there.
                other, here = suffixes[at], place[j]
                suffixes[at], suffixes[here] = j, other
                place[j], place[other] = at, here
                group[j] = new
                length[j] += times * width
    return np.array(length, np.int64)


class CommonWords:
    """How far two places of a sequence agree, forwards or backwards.

    Every block of 1, 2, 4, ... symbols has a number, the same for equal blocks only.
    """

    def __init__(self, symbols: np.ndarray, longest: int):
        self.names = [np.unique(symbols, return_inverse=True)[1].astype(np.int32)]
        while 2 << len(self.names) - 1 <= longest:
            last, half = self.names[-1].astype(np.int64), 1 << len(self.names) - 1
            pairs = last[:-half] * len(symbols) + last[half:]
            self.names.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))

    def _agree(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        found = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            shift = 0 if step > 0 else (1 << k) - 1
            x, y = a + step * found - shift, b + step * found - shift
            inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(self.names[k]))
            same = np.zeros(len(a), bool)
            same[inside] = self.names[k][x[inside]] == self.names[k][y[inside]]
            found += same.astype(np.int64) << k
        return found

    def forwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self._agree(a, b, 1)

    def backwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self._agree(a, b, -1)


def runs_of(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Start, length and period of all runs of ``min_length`` or more, by start and period.

    ``symbols`` are positive; zeros separate sequences, and the first and last symbols must be zeros.
    """
    words, n = np.flatnonzero(symbols), len(symbols)
    reverse = np.where(symbols > 0, symbols.max() + 1 - symbols, 0)
    start, period = np.divmod(np.unique([words * n + lyndon_lengths(s)[words] for s in (symbols, reverse)]), n)
    apart = symbols.copy()  # separators agree with nothing
    apart[symbols == 0] = -1 - np.arange(np.count_nonzero(symbols == 0))
    common = CommonWords(apart, int(np.diff(np.flatnonzero(symbols == 0)).max()))
    left = common.backwards(start - 1, start + period - 1)
    length = left + period + common.forwards(start, start + period)
    counted = length >= np.maximum(min_length, 2 * period)
    _, first = np.unique(((start - left) * n + period)[counted], return_index=True)
    return np.c_[start - left, length, period][counted][first]


def _repeating(words: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Which words lie in a sequence of ``n`` words that occurs more than once in their text."""
    if len(words) < n:
        return np.zeros(len(words), bool)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    grams = text[: len(words) - n + 1].astype(np.uint64)
    for i in range(n):  # an equal number for different sequences only costs time
        grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[i:len(words) - n + 1 + i].astype(np.uint64)
    grams = np.where(text[n - 1:] == text[: len(grams)], grams | np.uint64(1), np.uint64(0))
    order = np.argsort(grams)
    same = (grams[order[1:]] == grams[order[:-1]]) & (grams[order[1:]] != 0)
    change = np.zeros(len(words) + 1, np.int64)
    twins = np.unique(np.r_[order[1:][same], order[:-1][same]])
    change[twins] += 1
    change[twins + n] -= 1
    return np.cumsum(change[:-1]) > 0


def text_runs(words: np.ndarray, starts: np.ndarray, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """All runs of several texts, with positions counted over all of them, and which words repeat an earlier period.

    ``words`` numbers the words of all texts in turn, from 1, and text i begins at ``starts[i]``.
    """
    covered = _repeating(words, starts, max(1, min_length // 2))
    dropped = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(covered)
    if not len(at):
        return np.empty((0, 3), np.int64), dropped[:-1] > 0
    begins = np.zeros(len(words) + 1, bool)
    begins[starts] = True
    breaks = (np.diff(at) > 1) | begins[at[1:]]
    # Stretches stand one after another with a zero before, between and after them.
    place = np.arange(len(at)) + 1 + np.r_[0, np.cumsum(breaks)]
    symbols, origin = np.zeros(place[-1] + 2, np.int64), np.zeros(place[-1] + 2, np.int64)
    symbols[place], origin[place] = words[at], at
    runs = runs_of(symbols, min_length)
    runs[:, 0] = origin[runs[:, 0]]
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    return runs, np.cumsum(dropped[:-1]) > 0


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_length: int = 12) -> DataFrame:
    """``key``, ``n_words``, ``runs`` and ``collapsed`` of every row of ``docs``.

    Words lie between ASCII white space and count from 0. ``runs`` holds the ``start``, ``length`` and least ``period``, in words,
    of every run that has ``min_length`` words or more and its period at least twice, by start and period. ``collapsed`` is
    the text without the words that only repeat a run's first period, joined by single spaces.

    A null text counts as empty: no runs, and ``collapsed`` is empty. Repeated rows and null keys are returned as
    they are; other columns are ignored; an empty table gives no rows.
    """
    kind = docs.schema[key].dataType

    def search(batches):
        for batch in batches:
            for piece in pieces(batch, 1):
                texts = piece.column(1).to_pylist()
                number = defaultdict(count(1).__next__)
                words, starts = flat_words(texts, number.__getitem__)
                runs, dropped = text_runs(words, starts, min_length)
                ends = np.searchsorted(runs[:, 0], starts)
                runs[:, 0] -= np.repeat(starts[:-1], np.diff(ends))
                gone = np.add.reduceat(np.r_[dropped, False], starts[:-1]) * (np.diff(starts) > 0)
                collapsed = [
                    b" ".join(w for w, d in zip(t.split(), dropped[a:b]) if not d) if some else b" ".join(t.split())
                    for t, a, b, some in zip(texts, starts, starts[1:], gone)]
                found = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(RUNS.value_type))
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array(np.diff(starts)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found),
                     pa.array(collapsed, pa.binary())], ["key", "n_words", "runs", "collapsed"])

    run = "struct<start: bigint, length: bigint, period: bigint>"
    return (docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
            .mapInArrow(search, f"key {kind.simpleString()}, n_words long, runs array<{run}>, collapsed binary")
            .select(F.col("key").alias(key), "n_words", "runs", F.col("collapsed").cast("string").alias("collapsed")))
