"""Subscribe to the topic and land its records unchanged."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from streamkeep.contract import TOPIC
from streamkeep.sources.topic import stream_topic
from streamkeep.streaming.runner import run


def stream_topic_scan(spark: SparkSession, topic_path: str, root: str, topic: str = TOPIC) -> DataFrame:
    """Read ``topic`` from its earliest records into ``root/records`` and return them.

    The file sink commits each batch exactly once, so a restart neither loses
    nor repeats records; nothing is filtered or changed by content.
    """
    records = stream_topic(spark, topic_path, topic)
    writer = records.writeStream.format("parquet").option("path", os.path.join(root, "records"))
    run(writer, os.path.join(root, "checkpoint"))
    return spark.read.parquet(os.path.join(root, "records"))
