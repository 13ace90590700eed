"""The producer as a stream over landed calls.

Landed calls arrive as files; each micro-batch keeps its accepted calls that
lie inside their attempt's 120 s window, encodes them and appends them to the
topic. A call counts with the batch that
first brings it, accepted or not; later landings are passed over. A batch
replayed after a restart replaces its own output and may reach the topic twice.

Layout under ``root``: ``published/`` and ``outcomes/`` (what each batch published, and its calls by reason, a folder per
batch), ``seen/`` (the log of calls that batches brought) and ``checkpoint/``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkeep.plans.ingest import stage_messages
from streamkeep.sources.topic import FILES_PER_BATCH, append_to_topic, publish_kafka
from streamkeep.streaming.counters import CallLog, stream_responses
from streamkeep.streaming.runner import run


def to_folder(path: str) -> Callable[[DataFrame], None]:
    """Publish messages to a topic folder, each with the time of its call."""
    return lambda messages: append_to_topic(messages, path, created=F.col("fetched_at"))


def to_kafka(servers: str) -> Callable[[DataFrame], None]:
    """Publish messages to a Kafka topic, each with the time of its call."""
    return lambda messages: publish_kafka(messages, servers, created=F.col("fetched_at"))


class PublishSink:
    """A ``foreachBatch`` writer: record what the batch publishes, then ``publish`` it.

    ``attempts`` reads the producer attempts, for each batch anew.
    """

    def __init__(self, attempts: Callable[[SparkSession], DataFrame], publish: Callable[[DataFrame], None], root: str):
        self.attempts = attempts
        self.publish = publish
        self.root = root
        self.seen = CallLog(os.path.join(root, "seen"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        own = f"batch_id={batch_id}"
        new = batch.join(self.seen.before(batch, batch_id).select("request_id"), "request_id", "left_anti")
        messages = stage_messages(new, self.attempts(batch.sparkSession), os.path.join(self.root, "published", own),
                                  os.path.join(self.root, "outcomes", own))
        self.seen.add(new.select("request_id").distinct(), batch_id)
        self.publish(messages)


def start_publisher(landed: DataFrame, attempts: Callable[[SparkSession], DataFrame], publish: Callable[[DataFrame], None],
                    root: str, available_now: bool = True, processing_time: str | None = None):
    """Publish a stream of landed calls; returns the query."""
    writer = landed.writeStream.foreachBatch(PublishSink(attempts, publish, root))
    return run(writer, os.path.join(root, "checkpoint"), available_now, processing_time)


def run_publisher(spark: SparkSession, responses_path: str, runs: DataFrame, topic_path: str, root: str,
                  max_files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Publish every landed call that has arrived, resuming from ``root``'s checkpoint."""
    start_publisher(stream_responses(spark, responses_path, max_files_per_trigger), lambda _: runs, to_folder(topic_path), root)


def published_rows(spark: SparkSession, root: str) -> DataFrame:
    """The distinct ``request_id, run_id, message`` published so far."""
    return spark.read.parquet(os.path.join(root, "published")).select("request_id", "run_id", "message").distinct()


def outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """``reason, n``: the calls inside their attempt's window so far, by outcome."""
    return spark.read.parquet(os.path.join(root, "outcomes")).groupBy("reason").agg(F.sum("n").alias("n"))


def stream_publish_profiles(spark: SparkSession, responses_path: str, runs: DataFrame, topic_path: str, root: str,
                            max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Run the publisher over what has landed and return the distinct published rows."""
    run_publisher(spark, responses_path, runs, topic_path, root, max_files_per_trigger)
    return published_rows(spark, root)
