"""Streaming jobs of ``(spark, folder)``: each runs over the folder's tables as streams and returns its table.

Output and checkpoints go to a new folder under the shared root named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamkeep.session import new_run_folder, table_path
from streamkeep.sources.tables import read_table
from streamkeep.streaming import archive, consumer, counters, live, producer, scan


def topic_stream_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the topic, read as a stream from the earliest offset."""
    return scan.stream_topic_scan(spark, table_path(folder, "topic_records"), new_run_folder(spark, "topic-scan"))


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The streaming consumer over the topic; the resulting user table."""
    return consumer.stream_ingest(spark, table_path(folder, "topic_records"), new_run_folder(spark, "consumer"))


def keyed_stream_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Micro-batches of decoded, key-checked records written to the keyed table; the table read back."""
    return consumer.stream_ingest(spark, table_path(folder, "topic_records"), new_run_folder(spark, "keyed-sink"))


def stream_topic_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-partition topic statistics kept by a stream."""
    return counters.stream_topic_stats(spark, table_path(folder, "topic_records"), new_run_folder(spark, "topic-stats"))


def stream_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Call outcome counts kept by a stream over landed calls."""
    return counters.stream_reject_counts(spark, table_path(folder, "api_responses"), new_run_folder(spark, "reject-counts"))


def stream_publish_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The producer as a stream over landed calls; the distinct published rows."""
    root = new_run_folder(spark, "publisher")
    return producer.stream_publish_profiles(
        spark, table_path(folder, "api_responses"), read_table(spark, folder, "ingest_runs"),
        f"{root}/topic", root)


def live_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Producer and consumer side by side until every landed call is dealt with; the resulting user table."""
    root = new_run_folder(spark, "live")
    live.start(spark, folder, root, every="1 second").drain()
    return live.current_users(spark, root)


def archive_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the topic by day; what the archive holds per day and partition."""
    path = archive.run_archive(spark, table_path(folder, "topic_records"), new_run_folder(spark, "archive"))
    return archive.archived_days(archive.read_archive(spark, path))
