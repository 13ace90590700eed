"""The whole system, live: a producer and a consumer that run side by side until they are stopped.

The producer reads landed API calls as a stream and publishes accepted profiles to the topic. The consumer reads the topic from its
earliest offset and keeps the user table current. Each has its own checkpoint under ``root``, so either can stop and go on
alone. If the consumer loses its checkpoint, it reads the topic again and ends with the same table.

Messages carry the time of their API call, and the latest call of a user wins, however late it lands.

    python -m streamkeep live /data/pipeline /data/live
    python -m streamkeep live /data/pipeline /data/live --kafka broker:9092 \\
        --store org.apache.spark.sql.cassandra keyspace=spark_streams table=created_users writetime=version_micros
"""

from __future__ import annotations

import argparse
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from streamkeep.session import table_path
from streamkeep.sources.tables import read_table
from streamkeep.sources.topic import FILES_PER_BATCH, ensure_topic, stream_kafka, stream_topic
from streamkeep.streaming import consumer, producer
from streamkeep.streaming.counters import stream_responses
from streamkeep.streaming.stores import StoreWriter


@dataclass(frozen=True)
class Live:
    """The two running queries."""

    publisher: StreamingQuery
    consumer: StreamingQuery

    def wait(self) -> None:
        """Wait until either side stops, then stop the other. A failure is raised."""
        try:
            self.publisher.sparkSession.streams.awaitAnyTermination()
        finally:
            self.stop()

    def drain(self) -> None:
        """Wait until all calls that have landed are in the user table, then stop both sides."""
        try:
            self.publisher.processAllAvailable()
            self.consumer.processAllAvailable()
        finally:
            self.stop()

    def stop(self) -> None:
        self.publisher.stop()
        self.consumer.stop()


def start(spark: SparkSession, folder: str, root: str, kafka: str | None = None, store: StoreWriter | None = None,
          every: str = "10 seconds", max_files_per_trigger: int = FILES_PER_BATCH) -> Live:
    """Start both sides over the calls that land in ``folder`` and return them.

    The topic is on the broker ``kafka``, or else in the folder ``root/topic``. ``store`` also writes the users to a keyed store.
    """
    topic = os.path.join(root, "topic")
    if kafka is None:
        ensure_topic(spark, topic)
    landed = stream_responses(spark, table_path(folder, "api_responses"), max_files_per_trigger)
    publish = producer.to_folder(topic) if kafka is None else producer.to_kafka(kafka)
    publisher = producer.start_publisher(landed, lambda session: read_table(session, folder, "ingest_runs"), publish,
                                         os.path.join(root, "producer"), available_now=False, processing_time=every)
    users = os.path.join(root, "consumer")
    try:
        records = stream_topic(spark, topic) if kafka is None else stream_kafka(spark, kafka)
        reader = consumer.start_consumer(records, users, consumer.ConsumerSink(users, store), available_now=False, processing_time=every)
    except BaseException:
        publisher.stop()
        raise
    return Live(publisher, reader)


def current_users(spark: SparkSession, root: str) -> DataFrame:
    """The user table that the consumer keeps under ``root``."""
    return consumer.current_users(spark, os.path.join(root, "consumer"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="streamkeep live", description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="folder with api_responses.parquet, in which calls land, and ingest_runs.parquet")
    parser.add_argument("root", help="folder for the topic, the user table and the checkpoints")
    parser.add_argument("--kafka", metavar="SERVERS", help="publish to this Kafka broker instead of a topic folder")
    parser.add_argument("--store", nargs="+", metavar=("SOURCE", "NAME=VALUE"), help="also write users through this data source")
    parser.add_argument("--every", default="10 seconds", help="time between micro-batches")
    parser.add_argument("--until-done", action="store_true", help="stop once everything that has landed is in the user table")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("streamkeep-live").getOrCreate()
    store = StoreWriter(args.store[0], dict(o.split("=", 1) for o in args.store[1:])) if args.store else None
    live = start(spark, args.folder, args.root, args.kafka, store, args.every)
    if args.until_done:
        live.drain()
    else:
        live.wait()
