"""Topic messages: encode, bytes to text, decode, flatten, address text, lineage stamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamkeep.contract import MESSAGE_FIELDS, MESSAGE_SCHEMA, TOPIC
from streamkeep.functions.json import ANY_LENGTH, json_string_sql

RECORD_KEY = ["topic", "partition", "offset"]

_DECODE_SCHEMA = T.StructType(list(MESSAGE_SCHEMA.fields) + [T.StructField("_corrupt_record", T.StringType())])


def encode_message_text() -> Column:
    """The message text of a normalized row, nulls kept, in escaped ASCII.

    Members are separated by ``", "`` and names followed by ``": "``; every
    value is a JSON string or ``null``. Built as one SQL expression over the
    normalized columns.
    """
    def obj(members: list[tuple[str, str]]) -> str:
        parts = []
        for i, (name, value) in enumerate(members):
            sep = "" if i == 0 else ", "
            parts.append("'" + sep + '"' + name + '": ' + "'")
            parts.append(value)
        return "concat('{', " + ", ".join(parts) + ", '}')"

    s = json_string_sql
    address = obj([
        ("street", s("street")), ("city", s("city")), ("state", s("state")),
        ("country", s("country")), ("postcode", s("postcode")),
        ("coordinates", obj([("latitude", s("latitude")), ("longitude", s("longitude"))])),
        ("timezone", obj([("offset", s("tz_offset")), ("description", s("tz_description"))])),
    ])
    return F.expr(obj([(name, address if name == "address" else s(name)) for name in MESSAGE_FIELDS]))


def encode_messages(normalized: DataFrame) -> DataFrame:
    """``request_id, message`` for each normalized row."""
    return normalized.select("request_id", encode_message_text().alias("message"))


def topic_records(records: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Rows of one topic."""
    return records.where(F.col("topic") == topic)


def utf8_records(records: DataFrame) -> DataFrame:
    """Records of the topic whose value is valid UTF-8."""
    return topic_records(records).where(F.is_valid_utf8(F.col("value").cast("string")))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record ``(topic, partition, offset)``; redelivered copies are dropped."""
    return records.dropDuplicates(RECORD_KEY)


def value_text(value: Column) -> Column:
    """Message bytes as text; never fails on bytes that are not UTF-8."""
    return value.cast("string")


def value_as_text(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, text`` per record."""
    return records.select(*RECORD_KEY, value_text(F.col("value")).alias("text"))


def decoded_struct(text: Column) -> Column:
    """Permissive parse of message text against the message schema, with ``_corrupt_record``."""
    return F.from_json(text, _DECODE_SCHEMA, ANY_LENGTH)


def decode(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode each row's ``value``: the 13 message fields and ``malformed``.

    ``keep`` names input columns to carry along (default: the record key and
    ``timestamp``). NULL or empty text gives all NULL and ``malformed`` false;
    malformed or truncated JSON, literal null or a non-object root give all
    NULL and ``malformed`` true; a non-object address gives a NULL address,
    the other fields kept, and ``malformed`` true. Extra members and text after
    the root are ignored. Spark's permissive parser keeps the fields read
    before a syntax error, so rows it flags are checked again for a complete
    leading JSON object, and all fields are cleared when there is none.
    """
    keep = RECORD_KEY + ["timestamp"] if keep is None else keep
    parsed = records.select(*keep, value_text(F.col("value")).alias("_t")).withColumn("_m", decoded_struct(F.col("_t")))
    corrupt = F.col("_m")["_corrupt_record"].isNotNull()
    broken = corrupt & F.json_object_keys(F.col("_t")).isNull()
    return parsed.select(
        *keep,
        *[F.when(~broken, F.col("_m")[f]).alias(f) for f in MESSAGE_FIELDS],
        F.coalesce(corrupt, F.lit(False)).alias("malformed"),
    )


def decode_message(records: DataFrame) -> DataFrame:
    """One row per record of the topic, decoded.

    Copies of a record are equal, so rows are decoded where they are read and
    the decoded rows are deduplicated by record.
    """
    return distinct_records(decode(topic_records(records), keep=RECORD_KEY))


def flatten_message(records: DataFrame) -> DataFrame:
    """The 13 decoded fields of every row of the topic, copies included, without topic metadata."""
    return decode(topic_records(records), keep=[]).select(*MESSAGE_FIELDS)


def address_text(address: Column) -> Column:
    """Address struct as compact JSON text, NULL members left out; NULL stays NULL."""
    return F.to_json(address)


def address_json(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, address`` with the address as JSON text."""
    return decode_message(records).select(*RECORD_KEY, address_text(F.col("address")).alias("address"))


def stamp(df: DataFrame, at: Column | None = None) -> DataFrame:
    """Add ``ingested_at``, the processing time of the batch (or ``at`` when given)."""
    return df.withColumn("ingested_at", F.current_timestamp() if at is None else at)


def stamp_ingested_at(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, ingested_at`` per record."""
    return stamp(distinct_records(topic_records(records)).select(*RECORD_KEY))
