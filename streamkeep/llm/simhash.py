"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join.

Fingerprints are the leaves of a binary trie, one level per bit. The join walks pairs of nodes of the same
depth down together, adds up the bits in which they differ, and drops a pair once these exceed
the allowed distance.

To spread the walk over tasks, the bits are cut into ``distance + 2`` blocks. Two fingerprints within
the distance agree in at least two whole blocks, so for every choice of two blocks there is a
trie that starts with their bits, and pairs have to be sought only below its shared prefixes. Prefixes
with very many fingerprints are cut further into pairs of deeper nodes.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkeep.llm.components import least_member
from streamkeep.llm.tables import store

BITS = 64
#: Node pairs with this many pairs of leaves at most are compared leaf by leaf.
LEAVES = 16
#: Node pairs, and rows of a sorted partition, that are worked on at a time.
CHUNK = 500_000
#: Bits by which prefixes with many fingerprints are cut further.
CUT_BITS = 6


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the ``shingle``-word sequences of ``text``: a bit is set if over half their hashes have it."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined, lengths = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, take = ends - lengths, min(shingle, len(words))
    hash_of = xxhash.xxh64_intdigest
    hashes = np.fromiter((hash_of(joined[a:b], 42) for a, b in zip(
        starts[:len(words) - take + 1].tolist(), ends[take - 1:].tolist())), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), CHUNK):
        part = hashes[at:at + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``key`` and the signed 64-bit ``fingerprint`` of every row; a null text counts as empty."""
    kind = docs.schema[key].dataType.simpleString()

    def hashed(batches):
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["key", "fingerprint"])

    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return docs.select(F.col(key).alias("key"), content.alias("text")).mapInArrow(
        hashed, f"key {kind}, fingerprint long")


def tries(distance: int) -> list[tuple[list[tuple[int, int]], int]]:
    """For each choice of two blocks: the blocks as (lowest bit, width), those two first, and their width together."""
    edges = np.linspace(0, BITS, distance + 3).astype(int).tolist()
    blocks = [(a, b - a) for a, b in zip(edges, edges[1:])]
    return [([x, y, *(b for b in blocks if b not in (x, y))], x[1] + y[1]) for x, y in combinations(blocks, 2)]


def _reordered(values: np.ndarray, blocks: list[tuple[int, int]]) -> np.ndarray:
    """``values`` with their bit blocks in the order of ``blocks``, the first in the highest bits."""
    out = np.zeros_like(values)
    for low, width in blocks:
        out = (out << np.uint64(width)) | ((values >> np.uint64(low)) & np.uint64((1 << width) - 1))
    return out


def _in_tries(prints: DataFrame, distance: int) -> DataFrame:
    """A row for each fingerprint and trie: ``trie``, ``prefix`` and the reordered bits as ``path``."""
    orders = tries(distance)

    def place(batches):
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for number, (blocks, width) in enumerate(orders):
                path = _reordered(values, blocks)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(path), number, np.int32)),
                     pa.array((path >> np.uint64(BITS - width)).astype(np.int64)),
                     pa.array(path.view(np.int64)), batch.column(0)], ["trie", "prefix", "path", "fingerprint"])

    return prints.mapInArrow(place, "trie int, prefix long, path long, fingerprint long")


def _cut(rows: DataFrame, distance: int, most: int) -> DataFrame:
    """``rows`` with the node pair (``x``, ``y``) below their prefix in which they are compared.

    Prefixes of up to ``most`` rows are one node, (0, 0). Others are cut by their next bits, and each row goes to every pair
    of its own node with a node that differs in ``distance`` bits at most.
    """
    widths = F.array(*[F.lit(width) for _, width in tries(distance)])
    heavy = rows.groupBy("trie", "prefix").count().where(F.col("count") > most).select(
        "trie", "prefix", F.lit(True).alias("heavy"))
    nodes = 1 << CUT_BITS
    near = F.array(*[F.array(*[F.lit(y) for y in range(nodes) if (x ^ y).bit_count() <= distance]) for x in range(nodes)])
    after = F.shiftrightunsigned(F.expr("shiftleft(path, width)"), BITS - CUT_BITS).cast("int")
    other = F.explode(F.when(F.col("heavy"), F.element_at(near, F.col("node") + 1)).otherwise(F.array(F.col("node"))))
    return (rows.join(heavy, ["trie", "prefix"], "left").withColumn("width", F.element_at(widths, F.col("trie") + 1))
            .withColumn("node", F.when(F.col("heavy"), after).otherwise(0))
            .withColumn("other", other)
            .select("trie", "prefix", F.least("node", "other").alias("x"), F.greatest("node", "other").alias("y"),
                    "path", "fingerprint"))


def _leaf_pairs(path, a0, a1, b0, b1, distance):
    """Positions (i < j) of the leaves below each node pair that differ in ``distance`` bits at most."""
    wide = b1 - b0
    each = (a1 - a0) * wide
    pair = np.repeat(np.arange(len(each)), each)
    within = np.arange(len(pair)) - np.repeat(np.cumsum(each) - each, each)
    i, j = a0[pair] + within // wide[pair], b0[pair] + within % wide[pair]
    close = (i < j) & (np.bitwise_count(path[i] ^ path[j]) <= distance)
    return i[close], j[close]


def linked_leaves(path: np.ndarray, roots: tuple[np.ndarray, ...], distance: int):
    """Walk node pairs of the trie over the sorted ``path`` and yield positions of linked leaves.

    ``roots`` has the node pairs to start from: the ranges [a0, a1) and [b0, b1) of their leaves, the bits
    in which they differ, and their depth.
    """
    waiting = [roots]
    while waiting:
        a0, a1, b0, b1, differ, depth = waiting.pop()
        small = (a1 - a0) * (b1 - b0) <= LEAVES
        small |= depth >= BITS
        if small.any():
            yield _leaf_pairs(path, a0[small], a1[small], b0[small], b1[small], distance)
        a0, a1, b0, b1, differ, depth = (v[~small] for v in (a0, a1, b0, b1, differ, depth))
        if not len(a0):
            continue

        def middle(low, high):
            """First leaf of each range whose next bit is set, by bisection."""
            low, high = low.copy(), high.copy()
            while (open_ := low < high).any():
                mid = (low + high) // 2
                bit = (path[np.minimum(mid, len(path) - 1)] >> (BITS - 1 - depth).astype(np.uint64)) & np.uint64(1)
                low, high = np.where(open_ & (bit == 0), mid + 1, low), np.where(open_ & (bit == 1), mid, high)
            return low

        am, bm, same = middle(a0, a1), middle(b0, b1), a0 == b0
        below = [(a0, am, b0, bm, differ, None), (am, a1, bm, b1, differ, None),
                 (a0, am, bm, b1, differ + 1, None), (am, a1, b0, bm, differ + 1, ~same)]
        parts = []
        for p0, p1, q0, q1, d, also in below:
            keep = (p0 < p1) & (q0 < q1) & (d <= distance)
            if also is not None:
                keep &= also
            parts.append(tuple(v[keep] for v in (p0, p1, q0, q1, d, depth + 1)))
        merged = tuple(np.concatenate(v) for v in zip(*parts))
        for at in range(0, len(merged[0]), CHUNK):
            waiting.append(tuple(v[at:at + CHUNK] for v in merged))


def _spanning(path, roots, distance):
    """Links that connect what the walk links: at most one fewer than there are leaves."""
    label = np.arange(len(path))
    first, second = [], []

    def root(i):
        while label[i] != i:
            label[i] = label[label[i]]
            i = label[i]
        return i

    for i, j in linked_leaves(path, roots, distance):
        while not np.array_equal(label[label], label):
            label[:] = label[label]
        apart = label[i] != label[j]
        for a, b in np.unique(np.stack([label[i[apart]], label[j[apart]]], axis=1), axis=0).tolist():
            x, y = root(a), root(b)
            if x != y:
                label[max(x, y)] = min(x, y)
                first.append(a)
                second.append(b)
    return np.array(first, np.int64), np.array(second, np.int64)


def _links(rows: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) of fingerprints that connect all pairs within ``distance`` below each node pair."""
    widths = np.array([width for _, width in tries(distance)])

    def walk(trie, prefix, x, y, path, prints):
        start = np.flatnonzero(np.r_[True, (trie[1:] != trie[:-1]) | (prefix[1:] != prefix[:-1])
                                     | (x[1:] != x[:-1]) | (y[1:] != y[:-1])])
        end = np.r_[start[1:], len(trie)]
        depth = widths[trie[start]]
        crossed = x[start] != y[start]
        # Leaves are sorted, so those below node x come before those below node y.
        node = (path << widths[trie].astype(np.uint64)) >> np.uint64(BITS - CUT_BITS)
        upper = np.r_[0, np.cumsum((node == y.astype(np.uint64)) & (x != y))]
        split = np.where(crossed, end - (upper[end] - upper[start]), start)
        depth = np.where(crossed, depth + CUT_BITS, depth)
        roots = (start, np.where(crossed, split, end), split, end,
                 np.bitwise_count(x[start] ^ y[start]).astype(np.int64), depth.astype(np.int64))
        use = (roots[0] < roots[1]) & (roots[2] < roots[3]) & (end - start > 1)
        a, b = _spanning(path, tuple(v[use] for v in roots), distance)
        return pa.RecordBatch.from_arrays([pa.array(prints[a]), pa.array(prints[b])], ["a", "b"])

    def walks(batches):
        kept = None
        for batch in batches:
            part = [c.to_numpy() for c in batch.columns]
            kept = part if kept is None else [np.concatenate(p) for p in zip(kept, part)]
            if len(kept[0]) < CHUNK:
                continue
            last = np.flatnonzero(np.any([c[1:] != c[:-1] for c in kept[:4]], axis=0))
            if len(last):
                done, kept = [c[:last[-1] + 1] for c in kept], [c[last[-1] + 1:] for c in kept]
                yield walk(*done[:4], done[4].view(np.uint64), done[5])
        if kept is not None and len(kept[0]):
            yield walk(*kept[:4], kept[4].view(np.uint64), kept[5])

    by = ["trie", "prefix", "x", "y"]
    # Below a prefix the highest bit is the same, so signed order is the order of the bits.
    return rows.repartition(*by).sortWithinPartitions(*by, "path").mapInArrow(walks, "a long, b long")


def find_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                     distance: int = 4, most: int = 20_000) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Rows are linked if their fingerprints differ in ``distance`` bits at most; ``component_id`` is
    the least key that a row can reach over links, its own included. Null keys are passed over in
    that choice, so it is null only if all keys reached are. Texts without words, null ones
    included, have the fingerprint 0 and are linked like others. Repeated rows are returned as
    they are. Other columns are ignored. An empty table gives no rows. Prefixes with more than
    ``most`` fingerprints are cut up; that changes the spread of the work, not the result.
    """
    prints = store(fingerprints(docs, key, text, shingle), "fingerprints")
    distinct = store(prints.groupBy("fingerprint").agg(F.min("key").alias("least")), "distinct-fingerprints")
    placed = store(_in_tries(distinct.select("fingerprint"), distance), "tries")
    roots = least_member(_links(_cut(placed, distance, most), distance))
    joined = store(distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")), "rooted")
    # Groups are stored before rows are joined with them, so that Spark can split the rows of a large one.
    least = store(joined.groupBy("root").agg(F.min("least").alias("component_id")), "groups")
    components = store(joined.join(least, "root").select("fingerprint", "component_id"), "components")
    return prints.join(components, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
