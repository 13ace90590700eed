"""Keys and the keyed user table: key check, rejects, latest version, lookup, upsert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkeep.contract import MESSAGE_FIELDS, VALUE_FIELDS
from streamkeep.functions.text import UUID_PATTERN, is_uuid, user_key
from streamkeep.operators.messages import RECORD_KEY, address_text, decode, topic_records

ORDER_COLUMNS = ["timestamp", "partition", "offset"]


def keyed(decoded: DataFrame) -> DataFrame:
    """Decoded rows whose ``id`` is a UUID, with the id in key form (lower case)."""
    return decoded.where(is_uuid(F.col("id"))).withColumn("id", user_key(F.col("id")))


def validate_key(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, id`` for each record of the topic with a valid id.

    Copies of a record are equal, so rows are decoded where they are read and
    only the small ``(record, id)`` rows are shuffled to drop copies.
    """
    valid = keyed(decode(topic_records(records), keep=RECORD_KEY)).select(*RECORD_KEY, "id")
    return valid.dropDuplicates(RECORD_KEY)


def key_problem() -> Column:
    """Why a decoded row without a valid id has none.

    'undecodable' when the text is NULL or empty, or the record gave no field
    and is malformed; otherwise 'missing' for a NULL id and 'malformed' for any
    other id that is not a UUID.
    """
    no_field = F.lit(True)
    for f in MESSAGE_FIELDS:
        no_field = no_field & F.col(f).isNull()
    undecodable = (F.col("_text").isNull() | (F.col("_text") == "")) | (no_field & F.col("malformed"))
    return F.when(undecodable, "undecodable").when(F.col("id").isNull(), "missing").otherwise("malformed")


def invalid_keys(decoded: DataFrame) -> DataFrame:
    """Decoded rows whose id cannot be a key, with ``raw_id`` and ``reason``."""
    return (
        decoded.where(~is_uuid(F.col("id")))
        .withColumn("reason", key_problem())
        .withColumnRenamed("id", "raw_id")
    )


def invalid_key_rows(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, raw_id, reason`` for each record of the topic that has no valid key."""
    rows = topic_records(records).withColumn("_text", F.col("value").cast("string"))
    decoded = decode(rows, keep=RECORD_KEY + ["_text"])
    return invalid_keys(decoded).select(*RECORD_KEY, "raw_id", "reason").dropDuplicates(RECORD_KEY)


def latest_per_key(rows: DataFrame, order: list[str] | None = None, payload: list[str] | None = None) -> DataFrame:
    """One row per ``id``: the whole row with the greatest ``order`` tuple.

    The winner is taken as one struct led by the ordering columns, so a newer
    row with NULLs replaces an older one in every field and ties resolve
    deterministically. An aggregate with partial aggregation: each task keeps
    one candidate per id before the shuffle, so a hot id costs one row per
    task.
    """
    order = ORDER_COLUMNS if order is None else order
    payload = [c for c in rows.columns if c != "id"] if payload is None else payload
    leading = [F.col(c).alias(f"_order{i}") for i, c in enumerate(order)]
    best = rows.groupBy("id").agg(F.max(F.struct(*leading, *payload)).alias("_row"))
    return best.select("id", *[F.col("_row")[c].alias(c) for c in payload])


def latest_messages(records: DataFrame) -> DataFrame:
    """Per valid id of the topic: its latest decoded message, address as JSON text, and the ordering that chose it."""
    decoded = keyed(decode(topic_records(records), keep=ORDER_COLUMNS))
    latest = latest_per_key(decoded, payload=VALUE_FIELDS + ["address"] + ORDER_COLUMNS)
    return latest.select(
        "id", *[F.col(c) for c in VALUE_FIELDS[:3]], address_text(F.col("address")).alias("address"),
        *[F.col(c) for c in VALUE_FIELDS[3:]], *ORDER_COLUMNS,
    )


def lookup_by_id(users: DataFrame, key: str | None) -> DataFrame:
    """The stored row of one user, or no row; the key's case does not matter.

    The key is checked on the driver, so the scan gets a plain equality filter
    that Parquet can use to skip row groups.
    """
    import re

    if key is None or re.match(UUID_PATTERN.replace(r"\A", "^").replace(r"\z", r"\Z"), key) is None:
        return users.where(F.lit(False))
    return users.where(F.col("id") == key.lower())


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def merge_users(stored: DataFrame, incoming: DataFrame, merged_at: Column | None = None) -> DataFrame:
    """Upsert ``incoming`` rows into ``stored`` rows by ``id`` and say what happened to each id.

    ``incoming`` has the user columns other than ``ingested_at``. Each incoming
    row replaces the stored row with its id in every field, NULLs included.
    ``action``: 'inserted', 'updated' (a field or the address differs),
    'unchanged', or 'kept' (no incoming row; the stored row stays as it is).
    One full outer join on the key, so both sides shuffle once by id.
    """
    merged_at = F.current_timestamp() if merged_at is None else merged_at
    fields = VALUE_FIELDS + ["address"]
    s = stored.select("id", *[F.col(c).alias("s_" + c) for c in fields + ["ingested_at"]], F.lit(True).alias("_s"))
    i = incoming.select("id", *[F.col(c).alias("i_" + c) for c in fields], F.lit(True).alias("_i"))
    j = s.join(i, "id", "full_outer")
    same = F.lit(True)
    for c in fields:
        same = same & _same(F.col("s_" + c), F.col("i_" + c))
    action = (
        F.when(F.col("_i").isNull(), "kept")
        .when(F.col("_s").isNull(), "inserted")
        .when(same, "unchanged")
        .otherwise("updated")
    )
    j = j.withColumn("action", action)
    from_incoming = F.col("action") != "kept"
    out = [F.col("id")]
    for c in [f for f in MESSAGE_FIELDS if f != "id"]:
        out.append(F.when(from_incoming, F.col("i_" + c)).otherwise(F.col("s_" + c)).alias(c))
    out.append(F.when(from_incoming, merged_at).otherwise(F.col("s_ingested_at")).alias("ingested_at"))
    out.append(F.col("action"))
    return j.select(*out)



def field_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per id present on both sides, one row per field whose value an upsert would change.

    ``id, field, stored_value, incoming_value``; NULL equals only NULL. Fields
    are the twelve text fields and the address text. One join on the key; the
    changed fields are unpivoted with ``explode`` inside each row.
    """
    fields = VALUE_FIELDS + ["address"]
    s = stored.select("id", *[F.col(c).alias("s_" + c) for c in fields])
    i = incoming.select("id", *[F.col(c).alias("i_" + c) for c in fields])
    pairs = F.array(*[
        F.struct(F.lit(c).alias("field"), F.col("s_" + c).alias("stored_value"), F.col("i_" + c).alias("incoming_value"))
        for c in fields
    ])
    changed = F.filter(pairs, lambda p: ~p["stored_value"].eqNullSafe(p["incoming_value"]))
    return s.join(i, "id").select("id", F.explode(changed).alias("_c")).select(
        "id", "_c.field", "_c.stored_value", "_c.incoming_value")
