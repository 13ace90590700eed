"""Live counters: per-partition topic statistics and call outcomes, kept up to date by a stream.

Redelivered input never counts twice, in the same batch or a later one. Topic statistics are a stateful aggregate
that marks offsets in bitmaps, one of 4 KB for 32,768 offsets. Every micro-batch appends the bitmaps that it updated to a
changelog, tagged with the batch id. Call outcomes need the outcome that a call had before; :class:`CallLog` holds it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkeep.contract import RESPONSE_SCHEMA
from streamkeep.operators.responses import REASONS, annotate, standing
from streamkeep.operators.topic import finish_stats
from streamkeep.sources.tables import path_exists, stream_glob
from streamkeep.sources.topic import FILES_PER_BATCH, stream_topic
from streamkeep.streaming.runner import run

#: Call ids in one block of a call log.
BLOCK = 1 << 20


class CallLog:
    """What earlier batches noted about each call.

    Call ids rise over time, so the log is laid out by blocks of them, and a batch reads only the blocks between its least
    and greatest id. Notes of a batch that is repeated stay out of its own sight.
    """

    def __init__(self, path: str, columns: str = ""):
        self.path = path
        self.schema = f"request_id long, {columns}batch_id long, block long"

    def add(self, notes: DataFrame, batch_id: int) -> None:
        """Append ``notes``, one row per call."""
        rows = notes.withColumns({"batch_id": F.lit(batch_id).cast("long"), "block": F.expr(f"request_id div {BLOCK}")})
        rows.repartition("block").write.mode("append").partitionBy("block").parquet(self.path)

    def before(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Notes of earlier batches, in the blocks that ``batch`` touches."""
        spark = batch.sparkSession
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], self.schema)
        first, last = batch.select(F.expr(f"request_id div {BLOCK}").alias("block")).agg(F.min("block"), F.max("block")).first()
        log = spark.read.schema(self.schema).parquet(self.path)
        return log.where(F.col("block").between(first, last) & (F.col("batch_id") < batch_id))


class Changelog:
    """A ``foreachBatch`` writer that appends updated aggregate rows with their batch id."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(self.path)


def latest_rows(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """Current rows of a changelog: per key, the row of the greatest batch id."""
    log = spark.read.parquet(path)
    rest = [c for c in log.columns if c not in key and c != "batch_id"]
    best = log.groupBy(*key).agg(F.max_by(F.struct(*rest), F.col("batch_id")).alias("_r"))
    return best.select(*key, *[F.col("_r")[c].alias(c) for c in rest])


def topic_counter(records: DataFrame) -> DataFrame:
    """Streaming aggregate of topic records per partition and block of offsets, whose bitmap counts each offset once."""
    return records.groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("offsets"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def run_topic_stats(spark: SparkSession, topic_path: str, root: str, max_files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Update the per-partition statistics at ``root`` with everything that has arrived."""
    agg = topic_counter(stream_topic(spark, topic_path, topic=None, max_files_per_trigger=max_files_per_trigger))
    writer = agg.writeStream.outputMode("update").foreachBatch(Changelog(os.path.join(root, "changes")))
    run(writer, os.path.join(root, "checkpoint"))


def topic_stats_table(spark: SparkSession, root: str) -> DataFrame:
    """Current per-partition statistics from the changelog at ``root``."""
    blocks = latest_rows(spark, os.path.join(root, "changes"), ["topic", "partition", "block"])
    return finish_stats(blocks.groupBy("topic", "partition").agg(
        F.sum(F.bitmap_count("offsets")).alias("messages"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ))


def stream_topic_stats(spark: SparkSession, topic_path: str, root: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Run the topic statistics stream and return the current statistics."""
    run_topic_stats(spark, topic_path, root, max_files_per_trigger)
    return topic_stats_table(spark, root)


def stream_responses(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Landed calls as a stream with the declared schema, in the order their files arrive."""
    reader = spark.readStream.schema(RESPONSE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(path, spark))


class OutcomeSink:
    """A ``foreachBatch`` writer of the number of calls by reason after each batch.

    A call counts by its earliest landing so far. If an earlier one arrives in a later batch, the call changes over to its reason.
    """

    def __init__(self, root: str):
        self.counts = os.path.join(root, "counts")
        self.changed = os.path.join(root, "changed")
        self.log = CallLog(os.path.join(root, "calls"), "landed_at timestamp, reason string, ")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = standing(self.log.before(batch, batch_id).select("request_id", "landed_at", "reason"))
        calls = standing(annotate(batch).select("request_id", "landed_at", "reason"))
        known = known.select("request_id", F.col("landed_at").alias("known_at"), F.col("reason").alias("known_reason"))
        changed = calls.join(known, "request_id", "left").where("known_at IS NULL OR landed_at < known_at")
        staged = os.path.join(self.changed, f"batch_id={batch_id}")
        changed.write.mode("overwrite").parquet(staged)
        changed = spark.read.parquet(staged)
        self.log.add(changed.select("request_id", "landed_at", "reason"), batch_id)
        moves = changed.select(F.explode(F.array(
            F.struct("reason", F.lit(1).alias("n")), F.struct(F.col("known_reason").alias("reason"), F.lit(-1).alias("n")))).alias("m"))
        totals = moves.select("m.*").where("reason IS NOT NULL").unionByName(self.latest(spark, batch_id))
        totals = totals.groupBy("reason").agg(F.sum("n").alias("n"))
        totals.coalesce(1).write.mode("overwrite").parquet(os.path.join(self.counts, f"batch_id={batch_id}"))

    def latest(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """``reason, n`` after the last batch, or after the last one before batch ``before``."""
        if not path_exists(spark, self.counts):
            return spark.createDataFrame([], "reason string, n long")
        totals = spark.read.schema("reason string, n long, batch_id long").parquet(self.counts)
        if before is not None:
            totals = totals.where(F.col("batch_id") < before)
        last = totals.agg(F.max("batch_id")).first()[0]
        return totals.where(F.col("batch_id") == last).select("reason", "n")


def run_reject_counts(spark: SparkSession, responses_path: str, root: str, max_files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Update the call counters at ``root`` with every landed call that has arrived."""
    writer = stream_responses(spark, responses_path, max_files_per_trigger).writeStream.foreachBatch(OutcomeSink(root))
    run(writer, os.path.join(root, "checkpoint"))


def reject_counts_table(spark: SparkSession, root: str) -> DataFrame:
    """Current call counters, all four reasons present."""
    reasons = spark.createDataFrame([(r,) for r in REASONS], "reason string")
    return reasons.join(OutcomeSink(root).latest(spark), "reason", "left").select("reason", F.coalesce("n", F.lit(0)).alias("n"))


def stream_reject_counts(spark: SparkSession, responses_path: str, root: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Run the call counter stream and return the current counts."""
    run_reject_counts(spark, responses_path, root, max_files_per_trigger)
    return reject_counts_table(spark, root)
