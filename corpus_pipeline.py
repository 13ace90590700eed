"""The corpus pipeline: from raw documents to files of compressed token ids.

``STAGES`` lists the stages in order. Each is a function of ``(spark, docs, folder)``: it takes the documents that
the stage before it kept and returns those that go on, with the columns they came with; ``folder`` holds the label and
benchmark tables. What a stage returns is written as Parquet and read again for the next. A null ``doc_id``
is a key like any other, and empty tables pass through all stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamkeep.llm import mixing, quality, queries, simhash
from streamkeep.llm.tables import store
from streamkeep.sources.tables import read_table

#: Greatest share of tokens in toxic text. Every text has a small probability of being toxic, so the limit is not zero.
TOXIC_SHARE = 0.01


def _keys(found: DataFrame) -> DataFrame:
    return found.select(F.col("doc_id").alias("found_id")).distinct()


def _found() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("found_id"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score is high enough."""
    score = quality.quality_score(queries.quality_machine(spark, folder, docs))
    return docs.where(score >= queries.GOOD_QUALITY)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest ``doc_id``.

    Of rows that repeat ``doc_id`` and text one stays. Rows that repeat it with other texts stay if one of them does.
    """
    copies = simhash.find_near_copies(docs, shingle=4, distance=4)
    first = _keys(copies.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))
    repeats = Window.partitionBy("doc_id", "text").orderBy("doc_id")
    kept = docs.join(first, _found(), "left_semi")
    return kept.withColumn("repeat of doc_id", F.row_number().over(repeats)).where("`repeat of doc_id` = 1").select(
        *[F.col(f"`{c}`") for c in docs.columns])


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return docs.join(_keys(queries.benchmark_leaks(spark, folder, docs)), _found(), "left_anti")


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without most of the toxic text, where there is more than its share. All others stay, each once."""
    drawn = mixing.limit_share(docs, queries.toxicity_labels(spark, folder), ["civil", "toxic"], "toxic", TOXIC_SHARE)
    return docs.join(_keys(drawn.where("kept")), _found(), "left_semi")


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place and checksum of every document in files of compressed token ids."""
    return queries.token_digests(spark, docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("domain mixing", mix_domains),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the result of the last."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
