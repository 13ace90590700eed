"""Mixing of documents to target weights per domain, with soft membership.

A classifier trained on a labelled table gives every document a probability for each domain. A document's
rate says how often it is drawn. Nonnegative rates are fitted by least squares so that the expected number of
tokens of each domain, summed over all documents, meets its target. The fit starts from a rate of 1 for all and takes
projected gradient steps: Spark sums tokens and curvature over the documents, the step is solved for the few domains, and
each document's rate follows from its probabilities, cut off at 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkeep.llm.hashed_words import counted, flat_words, letters_bucket, pieces
from streamkeep.llm.tables import store
from streamkeep.llm.vocabulary import WordCache

BUCKETS = 1 << 15


@dataclass(frozen=True)
class DomainClassifier:
    """Domains, their biases, and a weight per word bucket and domain. Words count by presence."""

    domains: list[str]
    biases: np.ndarray
    weights: np.ndarray

    def probabilities(self, rows: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
        """Probability of each domain for ``n`` texts, from parallel arrays of texts and their distinct words."""
        margins = self.biases + np.stack([np.bincount(rows, w[words], n) for w in self.weights.T], axis=1)
        odds = np.exp(margins - margins.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def _word_cache() -> WordCache:
    """Buckets of words by their letters; all words without letters share the last one."""
    return WordCache(lambda word: letters_bucket(word, BUCKETS - 1) % BUCKETS)


def _inputs(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))


def train(docs: DataFrame, labelled: DataFrame, domains: list[str], key: str = "doc_id", text: str = "text",
          most: int = 10_000, steps: int = 600, batch: int = 128, rate: float = 0.3, seed: int = 5) -> DomainClassifier:
    """Fit a classifier to the texts of ``docs`` that ``labelled`` (``key``, ``domain``) assigns to one of ``domains``.

    At most ``most`` labelled keys are used, chosen by their hash. Nulls and other domains are passed over; of several domains
    of a key the first by name counts. Domains without labelled texts are left out; without any labelled texts all are equally likely.
    """
    sample = (labelled.select(F.col(key).alias("key"), "domain").where(F.col("domain").isin(domains)).dropna()
              .groupBy("key").agg(F.min("domain").alias("domain")).orderBy(F.xxhash64("key"), "key").limit(most))

    def extract(batches):
        lookup = _word_cache().__getitem__
        for each in batches:
            for part in pieces(each, 0):
                rows, words, _ = counted(*flat_words(part.column(0).to_pylist(), lookup), BUCKETS)
                ends = np.r_[0, np.cumsum(np.bincount(rows, minlength=len(part)))].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(1), pa.ListArray.from_arrays(ends, pa.array(words.astype(np.int32)))], ["domain", "words"])

    # ``sample`` has ``most`` rows at most, so its broadcast and what returns are bounded.
    found = _inputs(docs, key, text).join(F.broadcast(sample), "key").select("text", "domain").mapInArrow(
        extract, "domain string, words array<int>").toArrow()
    random, count = np.random.default_rng(seed), len(found)
    domains = sorted(set(found["domain"].to_pylist())) or domains
    biases, weights = np.zeros(len(domains)), np.zeros((BUCKETS, len(domains)))
    if not count:
        return DomainClassifier(domains, biases, weights)
    truth = np.eye(len(domains))[[domains.index(d) for d in found["domain"].to_pylist()]]
    texts = [w.values.to_numpy() for w in found["words"]]
    seen = np.full(weights.shape, 1e-2)
    for _ in range(steps):
        chosen = random.integers(0, count, batch)
        words = np.concatenate([texts[i] for i in chosen])
        rows = np.repeat(np.arange(batch), [len(texts[i]) for i in chosen])
        error = DomainClassifier(domains, biases, weights).probabilities(rows, words, batch) - truth[chosen]
        slope = np.stack([np.bincount(words, e[rows], BUCKETS) for e in error.T], axis=1) / batch
        seen += slope ** 2
        weights = weights - rate * slope / np.sqrt(seen)
        biases = biases - rate * error.mean(axis=0)
    return DomainClassifier(domains, biases, weights)


def memberships(docs: DataFrame, classifier: DomainClassifier, key: str, text: str) -> DataFrame:
    """``key``, ``n_tokens`` (words between white space) and the domain probabilities ``p0``, ``p1``, ... of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)
    names = [f"p{i}" for i in range(len(classifier.domains))]

    def classify(batches):
        lookup = _word_cache().__getitem__
        for batch in batches:
            for part in pieces(batch, 1):
                flat, starts = flat_words(part.column(1).to_pylist(), lookup)
                rows, words, _ = counted(flat, starts, BUCKETS)
                found = shared.value.probabilities(rows, words, len(part))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(starts)), *map(pa.array, found.T)], ["key", "n_tokens", *names])

    kind = docs.schema[key].dataType.simpleString()
    return _inputs(docs, key, text).mapInArrow(classify, f"key {kind}, n_tokens long, {', '.join(f'{n} double' for n in names)}")


def fit_rates(members: DataFrame, targets: list[float], total: float | None = None, steps: int = 25,
              tolerance: float = 1e-4) -> Column:
    """Expression for each row's rate, so that the expected tokens of domain i come to ``targets[i]`` of the total.

    ``total`` is the number of tokens wanted, by default as many as there are. ``members`` has the columns of :func:`memberships` and is read once per step.
    """
    size = len(targets)
    share, p = np.array(targets) / sum(targets), [F.col(f"p{i}") for i in range(size)]
    rate: Column = F.lit(1.0)
    best, least = rate, np.inf
    for _ in range(steps + 1):
        drawn = rate * F.col("n_tokens")
        moves = F.when(rate > 0, F.col("n_tokens")).otherwise(0)
        sums = members.agg(*[F.sum(drawn * x).alias(f"s{i}") for i, x in enumerate(p)],
                           *[F.sum(moves * p[i] * p[j]).alias(f"h{i}_{j}") for i in range(size) for j in range(size)]).first()
        have = np.array([sums[f"s{i}"] or 0.0 for i in range(size)])
        if total is None:
            total = have.sum()
        error = have - share * total
        if (error ** 2).sum() >= least:  # the targets are out of reach from here
            break
        best, least = rate, (error ** 2).sum()
        if np.abs(error).max() <= tolerance * max(total, 1.0):
            break
        curvature = np.array([[sums[f"h{i}_{j}"] or 0.0 for j in range(size)] for i in range(size)])
        # Domains that the documents hardly tell apart cannot be steered on their own, so such directions stay as they are.
        scale = np.sqrt(np.diag(curvature)) + 1e-9
        move = np.linalg.pinv(curvature / np.outer(scale, scale), 0.2, hermitian=True) @ (error / scale) / scale
        if np.abs(move).max() < 1e-6:
            break
        rate = F.greatest(F.lit(0.0), rate - sum(float(m) * x for m, x in zip(move, p)))
    return best


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], key: str = "doc_id", text: str = "text",
        spread: float = 1.0) -> DataFrame:
    """Every row of ``docs`` with how often it is to be drawn.

    ``labelled`` assigns some keys to a ``domain``; ``targets`` has the wanted share of tokens of each domain. Returns
    ``key``, ``n_tokens``, ``domains`` (probability by name), ``rate`` and ``copies``. ``copies`` is the rate
    rounded up or down by chance, fixed by the key, in proportion to its fraction; with a ``spread`` of 0 it is rounded to the nearest number.
    A null text counts as empty; texts without words get the domains' general probabilities; repeated rows get the same rate; other columns are ignored;
    an empty table gives no rows.
    """
    classifier = train(docs, labelled, sorted(targets), key, text)
    domains = classifier.domains
    members = store(memberships(docs, classifier, key, text), "memberships")
    rate = fit_rates(members, [targets[d] for d in domains])
    chance = F.shiftrightunsigned(F.xxhash64("key", F.lit("draw")), 11) * F.lit(2.0 ** -53)
    named = F.create_map(*[x for i, d in enumerate(domains) for x in (F.lit(d), F.col(f"p{i}"))])
    return members.withColumn("rate", rate).select(
        F.col("key").alias(key), "n_tokens", named.alias("domains"), "rate",
        F.floor(F.col("rate") + 0.5 + spread * (chance - 0.5)).cast("int").alias("copies"))


def limit_share(docs: DataFrame, labelled: DataFrame, domains: list[str], limited: str, most: float, key: str = "doc_id",
                text: str = "text", slack: float = 0.4) -> DataFrame:
    """Every row of ``docs`` with whether it stays, so that the domain ``limited`` has about ``most`` of the kept tokens at most.

    ``labelled`` assigns some keys to one of ``domains``. If the limited domain has more than its share, rates are fitted for a total in which
    all other domains keep the tokens that they have. So their rows get rates of about 1, and rows whose rate is within
    ``slack`` of 1 or above stay, once. Others stay by chance, fixed by the key. Returns ``key``, ``n_tokens``, ``rate`` and
    ``kept``. If the labels do not tell ``limited`` from another domain, all rows stay. A null text counts as empty; other
    columns are ignored; an empty table gives no rows.
    """
    classifier = train(docs, labelled, sorted(domains), key, text)
    members = store(memberships(docs, classifier, key, text), "memberships")
    rate: Column = F.lit(1.0)
    if limited in classifier.domains and len(classifier.domains) > 1:
        size, at = len(classifier.domains), classifier.domains.index(limited)
        have = [n or 0.0 for n in members.agg(*[F.sum(F.col("n_tokens") * F.col(f"p{i}")) for i in range(size)]).first()]
        others = sum(have) - have[at]
        if have[at] > most * sum(have):
            have[at] = others * most / (1 - most)
            rate = fit_rates(members, have, sum(have))
    chance = F.shiftrightunsigned(F.xxhash64("key", F.lit("draw")), 11) * F.lit(2.0 ** -53)
    kept = (F.col("rate") >= 1 - slack) | (chance < F.col("rate"))
    return members.withColumn("rate", rate).select(F.col("key").alias(key), "n_tokens", "rate", kept.alias("kept"))
