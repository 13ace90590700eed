"""Corpus jobs over the tables of a folder, each with its production parameters.

Every function takes ``(spark, folder)`` and covers all rows and whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkeep.llm import (
    decontamination, exact_dedup, line_dedup, main_text, mixing, personal_data, quality, sharding, simhash, token_counts,
    token_files)
from streamkeep.llm.vocabulary import tokenizer_file
from streamkeep.session import new_run_folder
from streamkeep.sources.tables import read_table

REGIONS, RACKS, SHARDS_PER_RACK = 4, 2, 5
#: Documents with a lower quality score are rejected.
GOOD_QUALITY = 0.3
#: Token id that ends a document.
END_ID = 2
#: Wanted shares of tokens.
LANGUAGE_MIX = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.15, "toxic": 0.01}


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file())


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place among 40 shards, and its shard if one more is added."""
    tree = sharding.even_tree(REGIONS, RACKS, SHARDS_PER_RACK)
    return sharding.shard_rows(read_table(spark, folder, "documents"), tree, REGIONS * RACKS * SHARDS_PER_RACK)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text, white space aside."""
    return exact_dedup.find_copies(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near duplicates."""
    return simhash.find_near_copies(read_table(spark, folder, "documents"), shingle=4, distance=4)


def _for_training() -> Column:
    """True for the four fifths of documents whose labels may be learned from; the rest is held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0


def quality_machine(spark: SparkSession, folder: str, documents: DataFrame) -> quality.FactorisationMachine:
    """The quality classifier, fitted to ``documents`` and the labels of the folder that are not held out."""
    labelled = read_table(spark, folder, "labels").where(_for_training())
    return quality.train(documents, labelled.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, and whether it is good enough to keep."""
    documents = read_table(spark, folder, "documents")
    score = quality.quality_score(quality_machine(spark, folder, documents))
    return documents.select("doc_id", F.coalesce(~_for_training(), F.lit(False)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and secrets in every document."""
    return personal_data.find_personal_data(read_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that repeat runs of ten words or more from an earlier place."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Write ``documents`` as compressed token ids, read them back, and return each document's place and checksum."""
    path = new_run_folder(spark, "tokens")
    token_files.write_tokens(documents, path, tokenizer_file(), END_ID)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place and checksum of every document in files of compressed token ids."""
    return token_digests(spark, read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str, documents: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds."""
    return decontamination.find_leaks(documents, read_table(spark, folder, "benchmark"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark items that it holds, if any."""
    documents = read_table(spark, folder, "documents")
    leaks = benchmark_leaks(spark, folder, documents).groupBy(F.col("doc_id").alias("leaked_id")).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    found = documents.select("doc_id").join(leaks, F.col("doc_id").eqNullSafe(F.col("leaked_id")), "left")
    return found.select("doc_id", F.col("item_ids").isNotNull().alias("contaminated"),
                        F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids"))


def toxicity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Domain of each labelled document that is not held out: ``toxic`` or ``civil``."""
    labels = read_table(spark, folder, "labels").where(_for_training() & F.col("toxic").isNotNull())
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").otherwise("civil").alias("domain"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often to draw every document for set shares of languages and hardly any toxic text."""
    documents = read_table(spark, folder, "documents")
    labelled = toxicity_labels(spark, folder).join(documents.select("doc_id", "lang"), "doc_id").select(
        "doc_id", F.when(F.col("domain") == "toxic", "toxic").otherwise(F.col("lang")).alias("domain"))
    return mixing.mix(documents, labelled, LANGUAGE_MIX)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, and its length in code points."""
    found = main_text.extract_main_text(read_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
