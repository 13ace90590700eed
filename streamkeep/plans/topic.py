"""Consumer-side batch jobs over the topic and the user table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamkeep.contract import USER_COLUMNS, VALUE_FIELDS
from streamkeep.operators import keys, messages, reconcile, topic, versions
from streamkeep.session import new_run_folder
from streamkeep.sources.tables import for_lookup, read_table


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_records")


def _users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "created_users")


def value_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's message bytes as text."""
    return messages.value_as_text(messages.distinct_records(messages.topic_records(_records(spark, folder))))


def decode_message(spark: SparkSession, folder: str) -> DataFrame:
    """Each record decoded against the message schema, with a malformed flag."""
    return messages.decode_message(_records(spark, folder))


def flatten_message(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded fields of every topic row, without topic metadata."""
    return messages.flatten_message(_records(spark, folder))


def address_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's decoded address as compact JSON text."""
    return messages.address_json(_records(spark, folder))


def stamp_ingested_at(spark: SparkSession, folder: str) -> DataFrame:
    """Each record stamped with the processing time."""
    return messages.stamp_ingested_at(_records(spark, folder))


def validate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Records with a well-formed UUID id, the id lower-cased."""
    return keys.validate_key(_records(spark, folder))


def quarantine(rows: DataFrame, name: str) -> DataFrame:
    """Write set-aside rows to a new quarantine folder and return them as read back."""
    spark = rows.sparkSession
    path = new_run_folder(spark, f"quarantine-{name}")
    rows.write.parquet(path)
    return spark.read.parquet(path)


def invalid_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose id cannot be a key, with the reason, written to a quarantine table."""
    return quarantine(keys.invalid_key_rows(_records(spark, folder)), "invalid-keys")


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid id: its latest decoded record with the ordering that chose it."""
    return keys.latest_messages(_records(spark, folder))


def user_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every user on the topic, with the fields that changed."""
    return versions.user_version_changes(_records(spark, folder))


def reconcile_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users that were lost or fell behind between the API, the topic and the user table."""
    return reconcile.reconcile_users(read_table(spark, folder, "api_responses"), _records(spark, folder), _users(spark, folder))


def topic_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: records, offsets, gaps, time range and rate."""
    return topic.topic_stats(_records(spark, folder))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: how far the stored versions are behind the topic."""
    return topic.consumer_lag(_records(spark, folder), read_table(spark, folder, "stored_versions"))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that reached the topic more than once."""
    return topic.duplicate_deliveries(_records(spark, folder))


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records that are not one UTF-8 JSON object with an object address, written to a quarantine folder."""
    return quarantine(topic.quarantine_reasons(_records(spark, folder)), "bad-messages")


def contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every contract problem of each well-formed message."""
    return topic.contract_violations(_records(spark, folder))


def approx_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per day on the topic."""
    return topic.approx_distinct_users(_records(spark, folder))


def daily_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: producer call outcomes and consumer key-check outcomes, with counts."""
    from streamkeep.operators.responses import call_reasons

    calls = call_reasons(read_table(spark, folder, "api_responses"))
    return topic.daily_outcomes(calls, _records(spark, folder))


def lookup_by_id(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """The stored row of the user ``key``, or no row."""
    return keys.lookup_by_id(_users(spark, folder), key)


def merge_messages(stored: DataFrame, records: DataFrame, table_root: str) -> DataFrame:
    """Upsert the topic's per-id winners into the stored user table and write the new version.

    Records with invalid ids are set aside in ``<table_root>/rejected``; the new
    version, with ``action``, is written to ``<table_root>/version``. Stored
    rows without an incoming id are carried over unchanged.
    """
    spark = stored.sparkSession
    incoming = keys.latest_messages(records).select("id", *VALUE_FIELDS, "address")
    merged = keys.merge_users(stored, incoming)
    rejected = keys.invalid_key_rows(records)
    rejected.write.parquet(f"{table_root}/rejected")
    for_lookup(merged.write).parquet(f"{table_root}/version")
    return spark.read.parquet(f"{table_root}/version").select(*USER_COLUMNS, "action")


def user_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored user with an incoming version on the topic: each field the upsert would change."""
    incoming = keys.latest_messages(_records(spark, folder)).select("id", *VALUE_FIELDS, "address")
    return keys.field_changes(_users(spark, folder), incoming)


def merge_messages_into_users(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the topic's current messages into the user table; one row per id with its action."""
    root = new_run_folder(spark, "created_users")
    return merge_messages(_users(spark, folder), _records(spark, folder), root)




# Reference SQL (DuckDB) over the table topic_records.

TOPIC_STATS_SQL = """
WITH r AS (SELECT topic, "partition", "offset", min("timestamp") AS ts FROM topic_records GROUP BY ALL)
SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS offset_gaps, min(ts) AS first_ts, max(ts) AS last_ts,
       CASE WHEN max(ts) <> min(ts)
            THEN count(*) / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000.0) END AS rate_per_s
FROM r GROUP BY topic, "partition"
"""

CONSUMER_LAG_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset" FROM topic_records WHERE topic = 'users_created'),
h AS (SELECT "partition", max("offset") AS stored FROM stored_versions GROUP BY ALL)
SELECT "partition", max("offset") AS last_offset, stored AS stored_offset,
       CASE WHEN stored IS NULL THEN max("offset") - min("offset") + 1 ELSE greatest(0, max("offset") - stored) END AS lag,
       count(*) FILTER (stored IS NULL OR "offset" > stored) AS waiting
FROM r LEFT JOIN h USING ("partition") GROUP BY "partition", stored
"""

DUPLICATE_DELIVERIES_SQL = """
WITH r AS (SELECT value, "partition", "offset", count(*) AS copies FROM topic_records
           WHERE topic = 'users_created' AND value IS NOT NULL AND octet_length(value) > 0 GROUP BY ALL),
v AS (SELECT value, min(struct_pack(p := "partition", o := "offset")) AS first,
             sum(copies) AS rows, count(*) AS records FROM r GROUP BY value)
SELECT first.p AS first_partition, first.o AS first_offset, CAST(rows AS BIGINT) AS rows, records,
       CAST(rows - records AS BIGINT) AS redelivered, records - 1 AS resent
FROM v WHERE rows > 1
"""
