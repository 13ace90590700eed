"""The corpus pipeline over small tables built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean texts, exact copies, a leaked item, junk, and odd rows."""
    rng, folder = np.random.default_rng(8), str(tmp_path_factory.mktemp("corpus"))
    words = np.array([f"word{i}" for i in range(500)])
    prose = [" ".join(rng.choice(words, 120)) for _ in range(300)]
    item = " ".join(rng.choice(words, 40))
    junk = [" ".join(rng.choice(words, 120)).upper().replace(" ", "### ") for _ in range(100)]
    texts = [*prose, prose[0], prose[1], f"{prose[2]} {item} {prose[3]}", *junk]
    docs = spark.createDataFrame([(i, t, "en", "src", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs.where("doc_id % 2 = 0").select("doc_id", (F.col("doc_id") < 303).cast("int").alias("quality"), F.lit(0).alias("toxic")).write.parquet(
        f"{folder}/labels.parquet")
    return folder


def test_keeps_clean_documents_once(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(300))


def test_stages_take_odd_and_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = docs.limit(3).union(docs.limit(1)).union(spark.createDataFrame(
        [(None, None, None, None, None), (None, "", None, None, 0), (900, " ", "en", None, 1)], docs.schema))
    for name, stage in corpus_pipeline.STAGES:
        for table in (odd, docs.limit(0)):
            found = stage(spark, table, folder)
            assert found.count() <= table.count()
            if name != "token files":
                assert found.columns == table.columns


@pytest.mark.parametrize("toxic", [10, 60, 800])
def test_toxic_share_is_an_upper_bound(spark, tmp_path, toxic):
    """Clean documents stay once; toxic ones stay up to a hundredth of the tokens, and never twice."""
    rng, count = np.random.default_rng(toxic), 2000
    kinds = [np.array([f"{c}{i}" for i in range(40)]) for c in "ab"]
    docs = spark.createDataFrame([(i, " ".join(rng.choice(kinds[i < toxic], 50))) for i in range(count)], "doc_id long, text string")
    docs.select("doc_id", (F.col("doc_id") < toxic).cast("int").alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    kept = [r["doc_id"] for r in corpus_pipeline.mix_domains(spark, docs, str(tmp_path)).collect()]
    assert sorted(i for i in kept if i >= toxic) == list(range(toxic, count))
    bad = [i for i in kept if i < toxic]
    assert len(set(bad)) == len(bad) and (len(bad) == toxic if toxic == 10 else 0 < len(bad) < 0.02 * count)
