"""Tokens, personal data, shards, quality, leaks and mixing on rows built here."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamkeep.llm import decontamination, mixing, quality, sharding, token_counts, token_files
from streamkeep.llm.id_coder import decode, encode
from streamkeep.llm.personal_data import estimate_truth, find_personal_data
from streamkeep.llm.vocabulary import TextCache, load_tokenizer, takes_parts, tokenizer_file, word_encoder

TEXTS = ["Hello, WORLD! it's <|endoftext|> 42\x0b\x0cÉtude", "", "naïve.  straße x\x1cy é ΣΑΣ.", "a'll 'll don't.. ,x"]


def _tokens(texts):
    return [e.ids for e in load_tokenizer(tokenizer_file()).encode_batch(texts, add_special_tokens=False)]


def _documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))


def test_token_counts_and_files(spark, run_dir):
    docs = _documents(spark, TEXTS)
    counts = token_counts.count_tokens(docs, tokenizer_file(), limit=5).orderBy("doc_id").collect()
    ids = _tokens(TEXTS)
    assert [(r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in counts] == [
        (len(t.encode()), len(i), len(i) > 5) for t, i in zip(TEXTS, ids)]
    token_files.write_tokens(docs, f"{run_dir}/tokens", tokenizer_file(), end_id=2)
    rows = token_files.read_tokens(spark, f"{run_dir}/tokens").orderBy("doc_id").collect()
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in rows] == [i + [2] for i in ids]
    assert [r["start"] for r in rows] == np.r_[0, np.cumsum([len(i) + 1 for i in ids])][:-1].tolist()


@pytest.mark.parametrize("n", [0, 1, 3, 5000])
@pytest.mark.parametrize("most", [2, 900, 65536])
def test_coder_round_trip(n, most):
    ids = np.random.default_rng(n).integers(0, most, n).astype(np.uint16)
    assert (decode(encode(ids), n) == ids).all()


def test_coder_finds_damage():
    code = encode(np.arange(5000, dtype=np.uint16))
    code[1] = code[1][:-1] + bytes([code[1][-1] ^ 1])
    with pytest.raises(ValueError):
        decode(code, 5000)


def test_blocks_decode_alone():
    """Damage to one block and to one copy of the frequencies loses that block only."""
    ids = np.random.default_rng(1).integers(0, 300, 5000).astype(np.uint16)
    code = encode(ids)
    code[0] = code[2] = b"damaged"
    assert np.concatenate([decode(code, 5000, only=[0]), decode(code, 5000, only=[2])]).tolist() == [*ids[:1667], *ids[3334:]]


def test_words_encoded_together():
    """Known words, new ones, and words that leave the cache give the tokens of the library."""
    random.seed(8)
    words = ["".join(random.choices("abÉßeœ1'.,!<|é\u0301中", k=random.randint(1, 9))) for _ in range(3000)]
    cache = TextCache(word_encoder(tokenizer_file()), most=500)
    for part in (words[:1000], words[500:], words[:10]):
        found = [np.frombuffer(ids, np.uint32).tolist() for ids in cache.values_of([w.encode() for w in part])]
        assert found == _tokens(part)


def test_known_letters_are_not_encoded_again():
    """A known word in other case or with other marks costs no call of the library for its letters."""
    encoder, asked = word_encoder(tokenizer_file()), []

    def encode_and_note(words):
        asked.extend(words)
        return encoder(words)

    cache = TextCache(encode_and_note, by_parts=takes_parts(tokenizer_file()))
    words = ["straße", "house", "House,", "HOUSE!!", "Straße!!", "house's,", "Éa", "J\u030c.", "j\u030c", "a<|endoftext|>", "<|endoftext|>"]
    found = [np.frombuffer(ids, np.uint32).tolist() for part in (words[:2], words[2:]) for ids in cache.values_of([w.encode() for w in part])]
    assert found == _tokens(words)
    assert asked.count(b"house") == asked.count("straße".encode()) == asked.count(b"!!") == 1
    assert not {b"House,", b"HOUSE!!", "Straße!!".encode()} & set(asked)


BASE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_personal_data_spans(spark):
    """Random text, and made-up contact data and a made-up token."""
    random.seed(1)
    texts = ["".join(random.choices("ab190.@+- ()%é\U0001F600\n", k=random.randint(0, 60))) for _ in range(2000)]
    valid = {"email": lambda m: True, "ip": lambda m: all(int(x) <= 255 for x in m.split(".")),
             "phone": lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15}
    for row in find_personal_data(_documents(spark, texts)).collect():
        for kind, pattern in BASE.items():
            spans = [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, texts[row["doc_id"]]) if valid[kind](m[0])]
            assert [s for s in row["spans"].split(",") if s.startswith(kind)] == spans
    known = "é a.b@c.example, 4111 1111 1111 1111 or 4111111111111112"
    secret = [f'set token = "{random.getrandbits(160):040x}" now' for _ in range(30)]
    plain = [f"page{i}-of-the-2024-report about things" for i in range(60)]
    rows = find_personal_data(_documents(spark, [known, *secret, *plain])).orderBy("doc_id").collect()
    assert rows[0]["spans"] == "email:2:15,card:17:36"
    assert [r["n_secret"] for r in rows[1:]] == [1] * 30 + [0] * 60


def test_announced_passwords(spark):
    """Made-up passwords of usual length or without digits, among made-up tokens and harmless strings."""
    random.seed(3)
    tokens = [f'set token = "{random.getrandbits(160):040x}" now' for _ in range(30)]
    plain = [f"page{i}-of-the-2024-report about things" for i in range(60)]
    passwords = ["login password=hunter2 works", "pwd: correct-horse.", 'use passwd = "Tr0ub4dor&3" here', "PASSWORD=swordfish, then"]
    rows = find_personal_data(_documents(spark, [*passwords, *tokens, *plain])).orderBy("doc_id").collect()
    assert [r["spans"] for r in rows[:4]] == ["secret:15:22", "secret:5:18", "secret:14:25", "secret:9:18"]
    assert [r["n_secret"] for r in rows[4:]] == [1] * 30 + [0] * 60


def test_reliable_labellers_win():
    truth = estimate_truth({(2, 2, 1): 50, (0, 0, 1): 200, (0, 0, 2): 20})
    assert truth[2, 2, 1] > 0.9 and truth[0, 0, 2] < 0.1


def test_shards(spark):
    tree = sharding.even_tree(4, 2, 5)
    rows = sharding.shard_rows(_documents(spark, [str(i) for i in range(8000)]), tree, 40).toPandas()
    moved = rows[rows.shard != rows.grown_shard]
    assert set(moved.grown_shard) == {40} and 120 < len(moved) < 280
    sizes = rows.groupby("shard").slot.agg(["size", "min", "max", "nunique"])
    assert len(sizes) == 40 and sizes["size"].between(130, 270).all()
    assert (sizes["min"] == 0).all() and (sizes["max"] == sizes["size"] - 1).all() and (sizes["nunique"] == sizes["size"]).all()


def test_heavier_nodes_get_more(spark):
    tree = sharding.parent("all", [sharding.Node("0", 1.0), sharding.Node("1", 3.0)])
    shares = sharding.assign_shard(spark.range(8000), "id", tree, "shard").agg(F.avg("shard")).first()[0]
    assert 0.72 < shares < 0.78


def _prose(rng, words, n=80):
    return " ".join(rng.choice(words, n))


def test_quality_on_held_out_texts(spark):
    rng = np.random.default_rng(0)
    words = np.array([f"word{c}" for c in "abcdefghijklmnop"])
    good = [_prose(rng, words) for _ in range(200)]
    bad = [re.sub("word", "W#!", _prose(rng, words)).upper() for _ in range(200)]
    docs = _documents(spark, good + bad)
    labels = docs.where("doc_id % 2 = 0").select("doc_id", (F.col("doc_id") < 200).cast("int").alias("label"))
    scores = docs.where("doc_id % 2 = 1").select("doc_id", quality.quality_score(quality.train(docs, labels)).alias("s")).collect()
    assert all((r["s"] > 0.5) == (r["doc_id"] < 200) for r in scores)


def test_pairwise_identity():
    """Scores equal the sum over all pairs of features."""
    rng = np.random.default_rng(2)
    machine = quality.FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 3)))
    features, x = np.array([1, 4, 7]), np.array([0.5, 2.0, -1.0])
    pairs = sum(machine.factors[i] @ machine.factors[j] * a * b
                for n, (i, a) in enumerate(zip(features, x)) for j, b in list(zip(features, x))[n + 1:])
    found = machine.margins(np.zeros(3, int), features, x, 1)[0]
    assert found == pytest.approx(0.3 + machine.weights[features] @ x + pairs)


def test_leaked_items(spark):
    """Items whole, with a few words changed, and without their answer."""
    rng = np.random.default_rng(4)
    words = np.array([f"w{i}" for i in range(900)])
    items = [_prose(rng, words, n) for n in (15, 30, 50) for _ in range(5)]
    changed = [re.sub(r"^(\S+ \S+) \S+", r"\1 other", t).upper() for t in items]
    cut = [" ".join(t.split()[:len(t.split()) // 2]) for t in items]
    texts = [f"{_prose(rng, words, 200)} {t}, {_prose(rng, words, 150)}" for t in items + changed + cut]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {tuple(r) for r in decontamination.find_leaks(_documents(spark, texts), benchmark, block=6).collect()}
    assert found == {(i, i % 15) for i in range(30)}


def test_short_and_rephrased_leaks(spark):
    """Items of a few words, and longer ones with a quarter of their words replaced before the answer."""
    rng = np.random.default_rng(7)
    words = np.array([f"w{i}" for i in range(900)])
    items = [_prose(rng, words, n) for n in (4, 5, 6, 7) for _ in range(10)] + [_prose(rng, words, 24) for _ in range(40)]
    planted = list(items[:40])
    for item in items[40:]:
        changed = np.array(item.split())
        changed[rng.permutation(19)[:6]] = rng.choice(words, 6)
        planted.append(" ".join(changed))
    texts = [f"{_prose(rng, words, 200)} {t} {_prose(rng, words, 150)}" for t in planted]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {tuple(r) for r in decontamination.find_leaks(_documents(spark, texts), benchmark).collect()}
    assert found == {(i, i) for i in range(80)}


def test_items_that_occur_by_chance(spark):
    """Items of common words are in most texts without having leaked; one of rare words has."""
    rng = np.random.default_rng(12)
    rare, common = np.array([f"w{i}" for i in range(900)]), ["the", "of", "and"]
    texts = [" ".join(w if rng.random() < 0.6 else common[rng.integers(3)] for w in rng.choice(rare, 200)) for _ in range(60)]
    item = _prose(rng, rare, 5)
    texts[7] += f" {item}"
    benchmark = spark.createDataFrame([(1, "the"), (2, "The of and."), (3, "of the"), (4, item)], "item_id long, text string")
    assert [tuple(r) for r in decontamination.find_leaks(_documents(spark, texts), benchmark).collect()] == [(7, 4)]


def test_leak_beside_texts_of_single_characters(spark):
    """A leak belongs to its own text, also where many short words stand in the texts read with it."""
    rng = np.random.default_rng(9)
    item = _prose(rng, np.array([f"w{i}" for i in range(900)]), 20)
    letters = [_prose(rng, np.array(list("abcdefgh")), 110_000) for _ in range(2)]
    docs = _documents(spark, [letters[0], f"{letters[1]} {item}"]).coalesce(1)
    found = decontamination.find_leaks(docs, spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(1, 5)]


def test_mixture_meets_targets(spark):
    rng = np.random.default_rng(6)
    kinds = [np.array([f"{c}{i}" for i in range(40)]) for c in "ab"]
    docs = _documents(spark, [_prose(rng, kinds[i % 4 == 0], 20 + i % 30) for i in range(600)])
    labels = docs.where("doc_id < 300").select("doc_id", F.when(F.col("doc_id") % 4 == 0, "b").otherwise("a").alias("domain"))
    rows = mixing.mix(docs, labels, {"a": 0.5, "b": 0.5}).collect()
    tokens = {d: sum(r["rate"] * r["n_tokens"] * r["domains"][d] for r in rows) for d in "ab"}
    assert tokens["a"] == pytest.approx(tokens["b"], rel=1e-3) and min(r["rate"] for r in rows) >= 0
    drawn = {d: sum(r["copies"] * r["n_tokens"] for r in rows if (r["doc_id"] % 4 == 0) == (d == "b")) for d in "ab"}
    assert drawn["a"] == pytest.approx(drawn["b"], rel=0.2)
