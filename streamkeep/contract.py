"""The data contract of the pipeline, each part defined once.

* A landed API call has ``request_id, run_id, fetched_at, status, body,
  elapsed_ms, landed_at``.
* A profile inside a response body must hold the 22 paths of
  ``REQUIRED_PROFILE_PATHS``.
* A topic message holds 13 text fields, one of them the nested ``address``.
* The user table stores the 13 fields with ``address`` as JSON text, plus
  ``ingested_at``, one row per lower-case UUID ``id``.
"""

from __future__ import annotations

from pyspark.sql import types as T

TOPIC = "users_created"

S = T.StringType()

COORDINATES_SCHEMA = T.StructType([
    T.StructField("latitude", S),
    T.StructField("longitude", S),
])

TIMEZONE_SCHEMA = T.StructType([
    T.StructField("offset", S),
    T.StructField("description", S),
])

ADDRESS_SCHEMA = T.StructType([
    T.StructField("street", S),
    T.StructField("city", S),
    T.StructField("state", S),
    T.StructField("country", S),
    T.StructField("postcode", S),
    T.StructField("coordinates", COORDINATES_SCHEMA),
    T.StructField("timezone", TIMEZONE_SCHEMA),
])

# Message fields in wire order; every leaf is text.
MESSAGE_FIELDS = [
    "id", "first_name", "last_name", "gender", "address", "email", "username",
    "password", "dob", "registered_date", "phone", "picture", "nationality",
]
TEXT_FIELDS = [f for f in MESSAGE_FIELDS if f != "address"]
# The twelve text fields other than the key.
VALUE_FIELDS = [f for f in TEXT_FIELDS if f != "id"]

MESSAGE_SCHEMA = T.StructType([
    T.StructField(f, ADDRESS_SCHEMA if f == "address" else S) for f in MESSAGE_FIELDS
])

# Leaves of a message below ``address`` as (dotted path, struct path).
ADDRESS_LEAVES = [
    ("street", ["street"]), ("city", ["city"]), ("state", ["state"]),
    ("country", ["country"]), ("postcode", ["postcode"]),
    ("coordinates.latitude", ["coordinates", "latitude"]),
    ("coordinates.longitude", ["coordinates", "longitude"]),
    ("timezone.offset", ["timezone", "offset"]),
    ("timezone.description", ["timezone", "description"]),
]

# The 22 paths a raw profile must hold, every step an object.
REQUIRED_PROFILE_PATHS = [
    "login.uuid", "login.username", "login.sha256", "name.first", "name.last",
    "gender", "location.street.number", "location.street.name", "location.city",
    "location.state", "location.country", "location.postcode",
    "location.coordinates.latitude", "location.coordinates.longitude",
    "location.timezone.offset", "location.timezone.description", "email",
    "dob.date", "registered.date", "phone", "picture.large", "nat",
]
# Paths that must hold JSON strings, not just exist.
TEXT_DATE_PATHS = ["dob.date", "registered.date"]

# Output column -> raw profile path for the fields copied as they are.
COPIED_LEAVES = {
    "id": "login.uuid",
    "first_name": "name.first",
    "last_name": "name.last",
    "gender": "gender",
    "city": "location.city",
    "state": "location.state",
    "country": "location.country",
    "latitude": "location.coordinates.latitude",
    "longitude": "location.coordinates.longitude",
    "tz_offset": "location.timezone.offset",
    "tz_description": "location.timezone.description",
    "email": "email",
    "username": "login.username",
    "password": "login.sha256",
    "phone": "phone",
    "picture": "picture.large",
    "nationality": "nat",
}

# Flat columns of a normalized profile, in output order.
NORMALIZED_COLUMNS = [
    "id", "first_name", "last_name", "gender", "street", "city", "state",
    "country", "postcode", "latitude", "longitude", "tz_offset",
    "tz_description", "email", "username", "password", "dob",
    "registered_date", "phone", "picture", "nationality",
]

# Columns of the stored user table.
USER_COLUMNS = MESSAGE_FIELDS + ["ingested_at"]

USER_SCHEMA = T.StructType(
    [T.StructField(f, S) for f in MESSAGE_FIELDS]
    + [T.StructField("ingested_at", T.TimestampType())]
)

# Columns a topic source delivers.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", S),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

RESPONSE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", S),
    T.StructField("elapsed_ms", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
])

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("dag_id", S),
    T.StructField("logical_date", T.DateType()),
    T.StructField("try_number", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("state", S),
    T.StructField("updated_at", T.TimestampType()),
])

SAMPLE_SCHEMA = T.StructType([
    T.StructField("metric", S),
    T.StructField("job", S),
    T.StructField("instance", S),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

# Producer settings: each attempt publishes the calls of its first 120 s.
WINDOW_SECONDS = 120
# Dashboard settings: 30 minutes of 15 s steps, 300 s lookback.
RANGE_SECONDS = 30 * 60
STEP_SECONDS = 15
LOOKBACK_SECONDS = 300
