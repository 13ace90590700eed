"""Compare the users that the API returned, those on the topic and those in the user table.

All three sides are stacked into one table and grouped by id once. Each task keeps one candidate per id and side before the
shuffle, so neither a busy user nor a large side needs a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkeep.contract import MESSAGE_FIELDS
from streamkeep.operators.keys import ORDER_COLUMNS, keyed
from streamkeep.operators.messages import address_text, decode, topic_records, utf8_records
from streamkeep.operators.profiles import message_struct, normalized_columns
from streamkeep.operators.responses import accepted_calls

FIELDS = [f for f in MESSAGE_FIELDS if f != "id"]


def _content() -> Column:
    return F.struct(*[address_text(F.col(f)).alias(f) if f == "address" else F.col(f) for f in FIELDS]).alias("content")


def api_versions(landed: DataFrame) -> DataFrame:
    """``id``, ``fetched_at``, ``request_id`` and ``content`` of every accepted call with a valid id."""
    flat = accepted_calls(landed, **normalized_columns())
    messages = flat.select("request_id", "fetched_at", message_struct().alias("_m")).select("request_id", "fetched_at", "_m.*")
    return keyed(messages).select("id", "fetched_at", "request_id", _content())


def topic_versions(records: DataFrame) -> DataFrame:
    """``id``, the order columns and ``content`` of every record of the topic with a valid id."""
    return keyed(decode(topic_records(records), keep=ORDER_COLUMNS)).select("id", *ORDER_COLUMNS, _content())


def _latest(side: str, *order: str) -> Column:
    """The side's row with the greatest ``order``; other sides have NULL there and never win."""
    return F.max(F.when(F.col("side") == side, F.struct(*order, "content"))).alias(side)


def same_content(a: str, b: str) -> Column:
    """Whether two content structs are equal in every field, NULL if one of them is missing."""
    equal = reduce(Column.__and__, [F.col(f"{a}.content.{f}").eqNullSafe(F.col(f"{b}.content.{f}")) for f in FIELDS])
    return F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), equal)


def reconcile_users(landed: DataFrame, records: DataFrame, users: DataFrame) -> DataFrame:
    """One row per id of any side: when each side last saw it, and whether neighbouring sides agree.

    ``topic_matches`` compares the API with the topic, ``stored_matches`` the topic with the user table. Ids of the user
    table are taken as they are.
    """
    stored = users.select("id", F.col("ingested_at").alias("stored_at"), F.struct(*FIELDS).alias("content"))
    sides = {"api": api_versions(landed), "topic": topic_versions(records), "stored": stored}
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                     [rows.withColumn("side", F.lit(side)) for side, rows in sides.items()])
    latest = stacked.groupBy("id").agg(
        _latest("api", "fetched_at", "request_id"), _latest("topic", *ORDER_COLUMNS), _latest("stored", "stored_at"))
    return latest.select(
        "id", F.col("api.fetched_at").alias("fetched_at"), F.col("topic.timestamp").alias("published_at"),
        F.col("stored.stored_at").alias("stored_at"), same_content("api", "topic").alias("topic_matches"),
        same_content("topic", "stored").alias("stored_matches"))


def lost_profiles(published: DataFrame, records: DataFrame) -> DataFrame:
    """Users whose newest profile never reached the topic, with the message to send again.

    ``published`` holds ``request_id, fetched_at, message`` of what the producer should have published. A user's newest call is lost
    if the topic holds nothing of the user, or only an older record with other content. ``published_at`` is the time of that record.
    """
    sent = published.withColumn("value", F.col("message").cast("binary"))
    due = keyed(decode(sent, keep=["fetched_at", "request_id", "message"])).select("id", "fetched_at", "request_id", "message", _content())
    sides = due.withColumn("side", F.lit("due")).unionByName(
        topic_versions(utf8_records(records)).withColumn("side", F.lit("topic")), allowMissingColumns=True)
    latest = sides.groupBy("id").agg(_latest("due", "fetched_at", "request_id", "message"), _latest("topic", *ORDER_COLUMNS))
    behind = (F.col("topic.timestamp") < F.col("due.fetched_at")) & ~same_content("due", "topic")
    return latest.where(F.col("due").isNotNull() & (F.col("topic").isNull() | behind)).select(
        "id", "due.request_id", "due.fetched_at", "due.message", F.col("topic.timestamp").alias("published_at"))
