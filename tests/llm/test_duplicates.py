"""Deduplication against brute force."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamkeep.llm.components import least_member
from streamkeep.llm.exact_dedup import find_copies
from streamkeep.llm.line_dedup import drop_repeated_lines
from streamkeep.llm.simhash import find_near_copies, fingerprint


@pytest.mark.parametrize("hash_of", [F.xxhash64, lambda b: (F.octet_length(b) % 3).cast("long")])
def test_exact_copies(spark, hash_of):
    """The second hash gives many different blocks the same value, which must not matter."""
    random.seed(3)
    rows = [(i, "".join(random.choices("ab \n", k=random.randint(0, 9)))) for i in range(300)]
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"\s", "", text)].append((-len(text), i))
    expected = {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest())
                for t, g in groups.items() for _, i in g}
    found = find_copies(spark.createDataFrame(rows, "doc_id long, text string"), block_bytes=2, hash_of=hash_of)
    assert {tuple(r) for r in found.collect()} == expected


def _runs_removed(rows, words):
    """Texts without lines of runs of ``words`` words that start in an earlier place."""
    seen, out = set(), []
    for key, text in sorted(rows):
        lines, gone = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, min(len(lines), start + words) + 1):
                run = tuple(lines[start:end])
                if sum(max(1, len(x.split())) for x in run) >= words:
                    if run in seen:
                        gone |= set(range(start, end))
                    seen.add(run)
        out.append((key, "\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone)))
    return out


@pytest.mark.parametrize("words", [1, 5, 10])
def test_repeated_lines(spark, words):
    random.seed(words)
    kinds = ["a b c", "d", "", "e f g h i j", "k l m n o p q r s t u", "v w x y", "z z"]
    rows = [(i, "\n".join(random.choices(kinds, k=random.randint(1, 8)))) for i in range(120)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_words=words)
    assert sorted(tuple(r) for r in found.collect()) == _runs_removed(rows, words)


@pytest.mark.parametrize("most", [20_000, 3])
def test_near_copies(spark, most):
    """Small variations of a few texts; with ``most`` at 3 nearly all prefixes are cut up."""
    random.seed(5)
    base = [[f"w{random.randint(0, 400)}" for _ in range(150)] for _ in range(12)]
    rows = []
    for i in range(400):
        words = list(random.choice(base))
        for _ in range(random.randint(0, 6)):
            words[random.randrange(len(words))] = f"v{random.randint(0, 400)}"
        rows.append((i, " ".join(words)))
    prints = np.array([fingerprint(t.encode(), 4) for _, t in rows], np.uint64)
    root = list(range(len(rows)))
    for _ in rows:  # spread the least member until nothing changes
        new = [min(root[j] for j in np.flatnonzero(np.bitwise_count(prints ^ p) <= 4)) for p in prints]
        if new == root:
            break
        root = new
    found = find_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), most=most).collect()
    assert [(r["doc_id"], r["component_id"]) for r in sorted(found)] == list(enumerate(root))
    assert len(set(root)) < 300


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)]
    found = least_member(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 140)}
