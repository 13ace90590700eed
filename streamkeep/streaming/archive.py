"""An archive of the topic that outlives the topic's retention.

Each record is kept once, unchanged, in a folder for the day of its timestamp. Copies of a record share its timestamp, so a
batch only has to look for them in the days that it touches. This also makes it safe to repeat a batch or to read
the whole topic again. The archive has the columns of a topic folder: the consumer can read it in place of the topic.

Layout under ``root``: ``records/`` and ``checkpoint/``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamkeep.contract import TOPIC_SCHEMA
from streamkeep.functions.time import utc_day
from streamkeep.operators.messages import RECORD_KEY
from streamkeep.sources.tables import path_exists
from streamkeep.sources.topic import FILES_PER_BATCH, stream_topic
from streamkeep.streaming.runner import run

ARCHIVE_SCHEMA = T.StructType([*TOPIC_SCHEMA.fields, T.StructField("day", T.DateType())])


class ArchiveSink:
    """A ``foreachBatch`` writer that adds the records which the archive does not hold yet."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates(RECORD_KEY).withColumn("day", utc_day(F.col("timestamp")))
        if path_exists(spark, self.path):
            first, last = batch.agg(F.min(utc_day(F.col("timestamp"))), F.max(utc_day(F.col("timestamp")))).first()
            held = read_archive(spark, self.path).where(F.col("day").between(F.lit(first), F.lit(last)))
            rows = rows.join(held.select(*RECORD_KEY), RECORD_KEY, "left_anti")
        rows.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(self.path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All archived records with their ``day``."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def run_archive(spark: SparkSession, topic_path: str, root: str, max_files_per_trigger: int = FILES_PER_BATCH) -> str:
    """Archive everything that has arrived in the topic folder; returns the archive's path."""
    path = os.path.join(root, "records")
    records = stream_topic(spark, topic_path, max_files_per_trigger=max_files_per_trigger)
    run(records.writeStream.foreachBatch(ArchiveSink(path)), os.path.join(root, "checkpoint"))
    return path


def archived_days(archive: DataFrame) -> DataFrame:
    """Per day and partition: number of records, values that are NULL, bytes of the others, and the range of offsets."""
    return archive.groupBy("day", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.coalesce(F.sum(F.octet_length("value").cast("long")), F.lit(0)).alias("value_bytes"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
