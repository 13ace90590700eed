"""JSON values beyond the parser's usual limits."""

import json

import pytest
from pyspark.sql import functions as F

from rows import body, profile, records, responses
from streamkeep.operators import messages
from streamkeep.operators import responses as calls

LONG = "x" * 21_000_000


def test_long_string_in_a_body_and_a_message(spark):
    df = responses(spark, [(1, 200, body(profile(email=LONG)))])
    assert {r.reason: r.n for r in calls.reject_counts(df).collect() if r.n} == {"accepted": 1}
    row = messages.decode_message(records(spark, [(0, 1, json.dumps({"id": "a", "email": LONG}))])).first()
    assert row.id == "a" and len(row.email) == len(LONG)


def test_body_too_large_to_parse_is_not_a_reject(spark):
    """A body of 140 MiB either counts by its content or stops the job; it never passes for invalid."""
    df = responses(spark, [(1, 200, "@")]).withColumn("body", F.concat(
        F.lit(body(profile())[:-1] + ', "more": ["'), F.repeat(F.lit("y" * (1 << 20) + '", "'), 140), F.lit('"]}')))
    with pytest.raises(Exception, match="larger than"):
        calls.reject_counts(df).collect()
