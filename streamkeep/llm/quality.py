"""Document quality by a factorisation machine.

The features of a text are its hashed words (term frequencies of length 1), statistics of its structure, and
numeric metadata; the last two are cut into ranges. A factorisation machine adds to a linear model
the interaction of every pair of features, as the product of their factor vectors. All pairs together take
time linear in the number of features: they are half of the squared sum less the sum of squares, per factor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkeep.llm.hashed_words import counted, flat_words, pieces, word_hasher

WORD_BUCKETS = 1 << 15
#: Ranges that each statistic and each metadata column is cut into.
RANGES = 24
STATISTICS = 9

UPPER = bytes(range(ord("A"), ord("Z") + 1))
LOWER = bytes(range(ord("a"), ord("z") + 1))
DIGITS = b"0123456789"
MARKS = b"!#$%&*+/<=>@[\\]^_`{|}~"


@dataclass(frozen=True)
class FactorisationMachine:
    """Bias, linear weights and factors (features x rank)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: np.ndarray, features: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
        """Log-odds of ``n`` texts from their features as parallel arrays (row, feature, value)."""
        def add(x):
            return np.bincount(rows, x, n)

        out = self.bias + add(self.weights[features] * values)
        for factor in self.factors.T:
            parts = factor[features] * values
            out += (add(parts) ** 2 - add(parts * parts)) / 2
        return out


def _share(text: bytes, of: bytes) -> float:
    return (len(text) - len(text.translate(None, of))) / max(1, len(text))


def _statistics(text: bytes, words: int, distinct: int) -> tuple[int, ...]:
    """Range of each structure statistic, from 0 to ``RANGES`` - 1."""
    lines = text.split(b"\n")
    upper, lower = _share(text, UPPER), _share(text, LOWER)
    shares = (upper / max(upper + lower, 1e-9), _share(text, MARKS), _share(text, DIGITS),
              distinct / max(1, words), len(set(lines)) / len(lines))
    sizes = (len(text), len(text) / max(1, words), words / len(lines), len(lines))
    return (*(round((RANGES - 1) * s ** 0.5) for s in shares),
            *(min(RANGES - 1, round(2 * np.log2(1 + s)) if s < 64 else 6 + round(np.log2(1 + s))) for s in sizes))


def featurise(texts: list[bytes], metadata: list[list], lookup) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parallel arrays (text, feature, value) of ``texts``; ``metadata`` has a list of numbers or nulls per column."""
    words, starts = flat_words(texts, lookup)
    rows, features, counts = counted(words, starts, WORD_BUCKETS)
    n = len(texts)
    length = np.sqrt(np.bincount(rows, counts.astype(float) ** 2, n))
    ranges = [_statistics(t, w, d) for t, w, d in zip(texts, np.diff(starts), np.bincount(rows, minlength=n))]
    known = [[0 if v is None else 1 + min(RANGES - 2, int(np.log2(1 + max(0, v)))) for v in column] for column in metadata]
    dense = np.array([*zip(*ranges), *known], np.int64).reshape(-1, n)
    dense += WORD_BUCKETS + RANGES * np.arange(len(dense))[:, None]
    return (np.r_[rows, np.tile(np.arange(n), len(dense))], np.r_[features, dense.ravel()],
            np.r_[counts / length[rows], np.full(dense.size, 0.5)])


def fit(rows: np.ndarray, features: np.ndarray, values: np.ndarray, labels: np.ndarray, size: int, rank: int = 4,
        steps: int = 400, rate: float = 0.1, decay: float = 1e-5, batch: int = 128, seed: int = 7) -> FactorisationMachine:
    """Fit a machine to labels of 0 and 1 by logistic loss, in at least ``steps`` steps of sizes set per weight."""
    random = np.random.default_rng(seed)
    share = np.clip(labels.mean(), 0.01, 0.99)
    bias, table = np.log(share / (1 - share)), np.zeros((size, rank + 1))
    table[:, 1:] = random.normal(0, 0.02, (size, rank))
    seen, seen_bias = np.full(table.shape, 1e-3), 1e-3
    order = np.argsort(rows, kind="stable")
    rows, features, values = rows[order], features[order], values[order]
    starts = np.searchsorted(rows, np.arange(len(labels) + 1))
    batches = max(1, len(labels) // batch)
    for _ in range(-(-steps // batches)):
        for chosen in np.array_split(random.permutation(len(labels)), batches):
            at = np.concatenate([np.arange(starts[i], starts[i + 1]) for i in chosen])
            row = np.repeat(np.arange(len(chosen)), starts[chosen + 1] - starts[chosen])
            used, where = np.unique(features[at], return_inverse=True)
            x, own = values[at], table[used]
            parts = own[where] * x[:, None]
            sums = np.stack([np.bincount(row, p, len(chosen)) for p in parts.T], axis=1)
            squares = np.stack([np.bincount(row, p * p, len(chosen)) for p in parts[:, 1:].T], axis=1)
            margin = bias + sums[:, 0] + ((sums[:, 1:] ** 2 - squares) / 2).sum(axis=1)
            error = 1 / (1 + np.exp(-margin)) - labels[chosen]
            slope = np.c_[np.ones(len(at)), sums[row, 1:] - parts[:, 1:]] * (error[row] * x)[:, None]
            slope = np.stack([np.bincount(where, s, len(used)) for s in slope.T], axis=1) / len(chosen) + decay * own
            seen[used] += slope ** 2
            table[used] = own - rate * slope / np.sqrt(seen[used])
            seen_bias += error.mean() ** 2
            bias -= rate * error.mean() / np.sqrt(seen_bias)
    return FactorisationMachine(float(bias), table[:, 0].astype(np.float32), table[:, 1:].astype(np.float32))


def _inputs(docs: DataFrame, key: str, text: str, metadata: tuple[str, ...]) -> DataFrame:
    return docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
                       *[F.col(m).cast("double").alias(f"metadata_{i}") for i, m in enumerate(metadata)])


def train(docs: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text",
          metadata: tuple[str, ...] = ("n_chars",), most: int = 10_000) -> FactorisationMachine:
    """Fit a machine to the texts of ``docs`` that ``labelled`` (``key``, ``label`` of 0 or 1) marks.

    At most ``most`` labelled keys are used, chosen by their hash. Null labels and keys are passed
    over; a key with several labels counts as 1 if any is. Without labelled texts every score is 0.5.
    """
    sample = (labelled.select(F.col(key).alias("key"), F.col("label").cast("double").alias("label")).dropna()
              .groupBy("key").agg(F.max("label").alias("label")).orderBy(F.xxhash64("key"), "key").limit(most))

    def extract(batches):
        lookup = word_hasher(WORD_BUCKETS).__getitem__
        for batch in batches:
            for part in pieces(batch, 1):
                rows, features, values = featurise(
                    part.column(1).to_pylist(), [c.to_pylist() for c in part.columns[3:]], lookup)
                order = np.argsort(rows, kind="stable")
                ends = np.r_[0, np.cumsum(np.bincount(rows, minlength=len(part)))].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(2), pa.ListArray.from_arrays(ends, pa.array(features[order].astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(values[order].astype(np.float32)))],
                    ["label", "features", "values"])

    # ``sample`` has ``most`` rows at most, so its broadcast and the features below are bounded.
    inputs = _inputs(docs, key, text, metadata).join(F.broadcast(sample), "key")
    columns = ["key", "text", "label", *[f"metadata_{i}" for i in range(len(metadata))]]
    found = inputs.select(*columns).mapInArrow(extract, "label double, features array<int>, values array<float>").toArrow()
    labels = found["label"].to_numpy()
    sizes = np.array([len(f) for f in found["features"]], np.int64)
    join = lambda name: found[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    size = WORD_BUCKETS + RANGES * (STATISTICS + len(metadata))
    if not len(labels):
        return FactorisationMachine(0.0, np.zeros(size, np.float32), np.zeros((size, 1), np.float32))
    return fit(np.repeat(np.arange(len(labels)), sizes), join("features"), join("values").astype(float), labels, size)


def quality_score(machine: FactorisationMachine, text: str = "text", metadata: tuple[str, ...] = ("n_chars",)) -> Column:
    """Column with the probability of label 1 for the row's ``text`` and ``metadata``.

    A null text counts as empty, and empty texts get a score from their statistics and metadata. Null metadata are a
    range of their own.
    """
    shared = SparkSession.active().sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def predict(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        lookup = word_hasher(WORD_BUCKETS).__getitem__
        for columns in batches:
            scores = []
            for part in pieces(pa.RecordBatch.from_pandas(pd.concat(columns, axis=1, keys=map(str, range(len(columns)))),
                                                          preserve_index=False), 0):
                found = featurise(part.column(0).to_pylist(), [c.to_pylist() for c in part.columns[1:]], lookup)
                scores.append(1 / (1 + np.exp(-np.clip(shared.value.margins(*found, len(part)), -30, 30))))
            yield pd.Series(np.concatenate(scores) if scores else [], dtype=float)

    return predict(F.coalesce(F.col(text), F.lit("")).cast("binary"), *[F.col(m).cast("double") for m in metadata])
