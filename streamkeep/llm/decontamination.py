"""Benchmark items that leaked into a corpus, found by latent semantic retrieval.

Documents and items are word vectors weighted by how rare a word is in the whole corpus (TF-IDF). A randomised singular value
decomposition of all passages of the benchmark, computed over partitions, maps them to a few latent dimensions, in which rephrased
passages stay close. Windows about as long as an item are compared with it by cosine, unless hardly any of their
weight lies on words of the benchmark. Each close pair is then checked on the words themselves: most of the item's words must
follow in the same order, and so must its end, where an answer stands.

An item of few and common words, such as "the answer is no", turns up in texts by chance. Items whose words are so common that a corpus
of this size must be expected to hold them anyway are no evidence of a leak and match nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkeep.llm.hashed_words import counted, hashed_words, pieces
from streamkeep.llm.tables import store

BUCKETS = 1 << 18
#: Latent dimensions, and how many more random directions the decomposition starts with.
RANK, SPARE = 64, 8
#: Dimensions with a smaller share of the greatest squared singular value hold rounding errors or next to nothing.
LEAST_SQUARE = 1e-3
#: Words per passage that the decomposition is fitted to.
PASSAGE = 40
#: Part of an item, at its end, that holds the answer.
ANSWER = 0.2
#: Passages of a text that are multiplied at once.
PASSAGES = 64
#: Least share of a window's squared weight on words of the benchmark.
COVERED = 0.15
#: Windows times words, and pairs of a window and an item, that are compared at once.
GATHERED, COMPARED = 1 << 15, 1 << 22
#: Chance finds in the whole corpus that an item may lead one to expect.
CHANCE = 0.01
#: Longest stretch of a text that is searched at once, in words.
STRETCH = 50_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9)


def _sums(values: np.ndarray) -> np.ndarray:
    return np.r_[0.0, np.cumsum(values, dtype=np.float64)]


@dataclass(frozen=True)
class Frequencies:
    """How common the words of each bucket are in a corpus of ``words`` words.

    ``weights`` is the logarithm of how many texts there are for each one with such a word, ``surprise`` that of how many words
    there are for each such word.
    """

    words: int
    weights: np.ndarray
    surprise: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame, text: str) -> Frequencies:
        """Frequencies over all of ``docs``."""
        def count(batches):
            seen, times, texts = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64), 0
            for batch in batches:
                for part in pieces(batch, 0, 1 << 20):
                    words, starts = hashed_words(part.column(0).to_pylist(), BUCKETS)
                    seen += np.bincount(counted(words, starts, BUCKETS)[1], minlength=BUCKETS)
                    times += np.bincount(words, minlength=BUCKETS)
                    texts += len(part)
            used = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.r_[-1, used]), pa.array(np.r_[texts, seen[used]]), pa.array(np.r_[0, times[used]])], ["bucket", "texts", "words"])

        rows = docs.select(F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")).mapInArrow(
            count, "bucket long, texts long, words long").groupBy("bucket").agg(
                F.sum("texts").alias("texts"), F.sum("words").alias("words")).toArrow()
        bucket, texts, words = (rows[c].to_numpy() for c in ("bucket", "texts", "words"))
        holding, times = np.ones(BUCKETS), np.ones(BUCKETS)
        holding[bucket[bucket >= 0]] += texts[bucket >= 0]
        times[bucket[bucket >= 0]] = words[bucket >= 0]
        total = max(1, int(words.sum()))
        return cls(total, np.log1p(texts[bucket < 0].sum() / holding).astype(np.float32), np.log(total / times).astype(np.float32))

    def telling(self, words: np.ndarray, overlap: float) -> bool:
        """Whether ``overlap`` of ``words``, in a row, are too rare to be expected anywhere in the corpus by chance."""
        return overlap * self.surprise[words].sum() >= np.log(self.words / CHANCE)


def vocabulary(texts: DataFrame) -> np.ndarray:
    """Buckets of all words of ``texts``, in order."""
    def distinct(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(hashed_words(batch.column(0).to_pylist(), BUCKETS)[0]))], ["bucket"])

    return np.sort(texts.mapInArrow(distinct, "bucket long").distinct().toArrow()["bucket"].to_numpy())


def _times_gram(texts: DataFrame, known: np.ndarray, weights: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The product of A'A and ``directions``, where A has the TF-IDF vectors of the passages of ``texts`` as rows.

    Columns of A are the buckets in ``known``, which have all words of ``texts``.
    """
    width = directions.shape[1]
    shared = texts.sparkSession.sparkContext.broadcast((known, weights[known], directions.astype(np.float32)))

    def multiply(batches):
        known, weights, directions = shared.value
        out = np.zeros((len(known), width), np.float32)
        for batch in batches:
            for text in batch.column(0):
                words = np.searchsorted(known, hashed_words([text.as_py()], BUCKETS)[0])
                for at in range(0, len(words), PASSAGE * PASSAGES):
                    used, column = np.unique(words[at:at + PASSAGE * PASSAGES], return_inverse=True)
                    rows = np.arange(len(column)) // PASSAGE
                    times = np.bincount(rows * len(used) + column, minlength=(rows[-1] + 1) * len(used)).astype(np.float32)
                    passages = _unit(times.reshape(-1, len(used)) * weights[used])
                    out[used] += passages.T @ (passages @ directions[used])
        used = np.flatnonzero(out.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, out[used].T)],
                                         ["row", *(f"d{i}" for i in range(width))])

    columns = [f"d{i}" for i in range(width)]
    rows = texts.mapInArrow(multiply, f"row long, {', '.join(f'{c} float' for c in columns)}")
    total = rows.groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
    out = np.zeros((len(known), width))
    if len(total):
        out[total["row"].to_numpy()] = np.stack([total[c].to_numpy() for c in columns], axis=1)
    return out


@dataclass(frozen=True)
class Space:
    """Latent coordinates of the words of a benchmark: ``row`` has each bucket's row in ``coordinates``, whose last is zero."""

    row: np.ndarray
    coordinates: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame, weights: np.ndarray, seed: int = 11) -> Space:
        """The space of the passages of ``texts``, by randomised singular value decomposition.

        Two passes: one finds the space that random directions are mapped to, one the singular vectors in it.
        """
        known = vocabulary(texts)
        row = np.full(BUCKETS, len(known), np.int32)
        row[known] = np.arange(len(known))
        if not len(known):
            return cls(row, np.zeros((1, 1), np.float32))
        start = np.random.default_rng(seed).normal(size=(len(known), min(len(known), RANK + SPARE)))
        basis, _ = np.linalg.qr(_times_gram(texts, known, weights, start))
        squares, turn = np.linalg.eigh(basis.T @ _times_gram(texts, known, weights, basis))
        order = [i for i in np.argsort(-squares)[:RANK] if squares[i] > LEAST_SQUARE * squares.max()]
        coordinates = basis @ turn[:, order] / np.sqrt(squares[order]) * weights[known, None]
        return cls(row, np.r_[coordinates, np.zeros((1, len(order)))].astype(np.float32))


@dataclass(frozen=True)
class Items:
    """Benchmark items of one length class: ids, words, and unit vectors in the latent space."""

    window: int
    ids: list
    words: list[np.ndarray]
    vectors: np.ndarray

    @cached_property
    def distinct(self) -> list[frozenset]:
        return [frozenset(w.tolist()) for w in self.words]

    @cached_property
    def repeats(self) -> list[int]:
        """How many words of each item repeat an earlier one."""
        return [len(w) - len(d) for w, d in zip(self.words, self.distinct)]


def group_items(ids: list, texts: list[bytes], space: Space, known: Frequencies, overlap: float) -> list[Items]:
    """Items by window length, which grows by half from one word. Items that tell nothing are left out."""
    words, starts = hashed_words(texts, BUCKETS)
    classes: dict[int, list] = {}
    for item, a, b in zip(ids, starts, starts[1:]):
        window = 1
        while window < b - a:
            window += max(1, window // 2)
        if b > a and known.telling(words[a:b], overlap):
            classes.setdefault(window, []).append((item, words[a:b]))
    return [Items(window, [i for i, _ in found], [w for _, w in found],
                  _unit(np.stack([space.coordinates[space.row[w]].sum(axis=0) for _, w in found]))) for window, found in classes.items()]


def common_words(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, a bit per word of ``item``."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(item)) - 1
    left = every
    for word in text.tolist():
        if word in places:
            found = left & places[word]
            left = (left + found | left - found) & every
    return len(item) - left.bit_count()


def _confirmed(item: np.ndarray, text: np.ndarray, overlap: float) -> bool:
    """Whether enough words of ``item``, and of its answer, follow in ``text`` in the same order."""
    answer = item[-max(1, round(len(item) * ANSWER)):]
    return (common_words(item, text) >= overlap * len(item)
            and common_words(answer, text) >= overlap * len(answer))


def _search(words, starts, space, weights, groups, cosine, overlap):
    """Pairs (position of the stretch, item id) that are close and confirmed."""
    found, rows = set(), np.append(space.row[words], len(space.coordinates) - 1)
    squares = np.square(weights[words])
    whole, covered = _sums(squares), _sums(squares * (rows[:-1] < len(space.coordinates) - 1))
    for items in groups:
        step = max(1, items.window // 4)
        each = np.maximum(0, -(-(np.diff(starts) - items.window) // step)) + 1
        row = np.repeat(np.arange(len(each)), each)
        begin = starts[row] + step * (np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each))
        end = np.minimum(begin + items.window, starts[row + 1])
        some = np.flatnonzero(covered[end] - covered[begin] > COVERED * (whole[end] - whole[begin]))
        row, begin, end = row[some], begin[some], end[some]
        low, high = np.maximum(begin - 2 * step, starts[row]), np.minimum(end + 2 * step, starts[row + 1])
        most = max(1, min(GATHERED // items.window, COMPARED // len(items.ids)))
        for first in range(0, len(row), most):
            places = begin[first:first + most, None] + np.arange(items.window)
            places[places >= end[first:first + most, None]] = len(words)
            windows = space.coordinates[rows[places]].sum(axis=1)
            lengths = np.sqrt(np.einsum("ij,ij->i", windows, windows)) + 1e-9
            close = windows @ items.vectors.T >= cosine * lengths[:, None]
            last = -1
            for at, item in zip(*(x.tolist() for x in np.nonzero(close))):
                if at != last:
                    last, text = at, int(row[first + at])
                    around = words[low[first + at]:high[first + at]]
                    near = set(around.tolist())
                pair = (text, items.ids[item])
                # Words in the same order are at least in common, which is quick to see.
                if (items.repeats[item] + len(items.distinct[item] & near) >= overlap * len(items.words[item])
                        and pair not in found and _confirmed(items.words[item], around, overlap)):
                    found.add(pair)
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
               item_text: str = "text", cosine: float = 0.4, overlap: float = 0.7, block: int = 20_000) -> DataFrame:
    """Pairs of ``key`` and ``item`` where a document holds a benchmark item, each once.

    Word frequencies come from all documents, the latent space from all items, and whole texts are searched. Items are searched
    for in blocks of about ``block``, so that what is broadcast stays bounded. Null texts count as empty; texts and items without
    words match nothing, and neither do items whose words are too common to tell; repeated rows give one pair; other columns are
    ignored; an empty table gives no pairs.
    """
    kind, item_kind = docs.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    inputs = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    items = benchmark.select(F.col(item).alias("item"), F.coalesce(F.col(item_text), F.lit("")).cast("binary").alias("text"))
    known = Frequencies.of(docs, text)
    blocks = -(-items.count() // block) or 1
    space = Space.of(items.select("text").repartition(12), known.weights)

    def pairs(number: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == number).collect()
        shared = docs.sparkSession.sparkContext.broadcast(
            (space, known.weights, group_items([r["item"] for r in rows], [bytes(r["text"]) for r in rows], space, known, overlap)))

        def search(batches):
            space, weights, groups = shared.value
            reach = 2 * max([g.window for g in groups], default=0)
            for batch in batches:
                keys, found = batch.column(0), set()
                for part in pieces(batch.append_column("row", pa.array(range(len(batch)))), 1, 1 << 19):
                    words, starts = hashed_words(part.column(1).to_pylist(), BUCKETS)
                    rows = part.column(2).to_pylist()
                    if len(part) > 1 or len(words) <= STRETCH * 4:
                        found |= {(rows[r], i) for r, i in _search(words, starts, space, weights, groups, cosine, overlap)}
                        continue
                    for at in range(0, len(words), STRETCH):  # a single long text; stretches overlap
                        some = words[at:at + STRETCH + reach]
                        found |= {(rows[0], i) for _, i in _search(some, np.array([0, len(some)]), space, weights, groups, cosine, overlap)}
                if found:
                    row, ids = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [keys.take(pa.array(row)), pa.array(ids, items_type)], ["key", "item"])

        items_type = pa.int64() if item_kind == "bigint" else pa.int32() if item_kind == "int" else pa.string()
        return inputs.mapInArrow(search, f"key {kind}, item {item_kind}")

    found = pairs(0)
    for number in range(1, blocks):
        found = found.unionByName(pairs(number))
    return store(found.distinct().select(F.col("key").alias(key), F.col("item").alias(item)), "leaks")
