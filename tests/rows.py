"""Builders of small input rows for tests. All people, ids and texts here are made up for the tests."""

from __future__ import annotations

import copy
import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from streamkeep.contract import RESPONSE_SCHEMA, RUN_SCHEMA, SAMPLE_SCHEMA, TOPIC_SCHEMA

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)

PROFILE = {
    "gender": "female",
    "name": {"title": "Ms", "first": "Ada", "last": "Quill"},
    "location": {
        "street": {"number": 7, "name": "Harbour Lane"},
        "city": "Norwick", "state": "Fenshire", "country": "Ruritania", "postcode": 48105,
        "coordinates": {"latitude": "12.3456", "longitude": "-45.6789"},
        "timezone": {"offset": "+3:30", "description": "Inland Time"},
    },
    "email": "ada.quill@example.com",
    "login": {"uuid": "3f1c2d4e-5a6b-4c7d-8e9f-0a1b2c3d4e5f", "username": "quillwright", "password": "pw",
              "salt": "s", "md5": "m", "sha1": "x", "sha256": "5eaf00d"},
    "dob": {"date": "1971-11-02T03:04:05.678Z", "age": 54},
    "registered": {"date": "2009-08-21T17:18:19.200Z", "age": 16},
    "phone": "555-0100", "cell": "555-0101",
    "id": {"name": "SSN", "value": None},
    "picture": {"large": "https://example.org/l.jpg", "medium": "m", "thumbnail": "t"},
    "nat": "RT",
}


def profile(**changes):
    """A copy of the sample profile with dotted paths set (value ``...`` deletes the path)."""
    p = copy.deepcopy(PROFILE)
    for dotted, value in changes.items():
        parts = dotted.split("__")
        cur = p
        for part in parts[:-1]:
            cur = cur[part]
        if value is ...:
            del cur[parts[-1]]
        else:
            cur[parts[-1]] = value
    return p


def body(*profiles, **extra):
    return json.dumps({"results": list(profiles), "info": {"seed": "x"}, **extra})


def responses(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (request_id, status, body[, run_id, fetched_at, landed_at, elapsed_ms])."""
    full = []
    for i, r in enumerate(rows):
        rid, status, text = r[:3]
        run_id = r[3] if len(r) > 3 else 1
        fetched = r[4] if len(r) > 4 else T0 + dt.timedelta(seconds=rid)
        landed = r[5] if len(r) > 5 else fetched + dt.timedelta(seconds=1)
        elapsed = r[6] if len(r) > 6 else 100
        full.append((rid, run_id, fetched, status, text, elapsed, landed))
    return spark.createDataFrame(full, RESPONSE_SCHEMA)


def as_dicts(rows_df: DataFrame) -> list[dict]:
    return [r.asDict() for r in rows_df.collect()]


def records(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Topic rows of (partition, offset, value[, timestamp]); value is str, bytes or None."""
    full = []
    for r in rows:
        part, off, value = r[:3]
        ts = r[3] if len(r) > 3 else T0 + dt.timedelta(seconds=off)
        if isinstance(value, str):
            value = value.encode("utf-8")
        full.append((None, bytearray(value) if value is not None else None, "users_created", part, off, ts, 0))
    return spark.createDataFrame(full, TOPIC_SCHEMA)


def runs(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RUN_SCHEMA)


def samples(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SAMPLE_SCHEMA)
