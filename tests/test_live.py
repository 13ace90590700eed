"""Producer and consumer side by side, with restarts, a lost checkpoint and a second store. All calls are made up."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from streamkeep.contract import USER_COLUMNS
from streamkeep.operators.keys import latest_per_key
from streamkeep.plans import ingest
from streamkeep.streaming import live, producer

from rows import T0, body, profile, responses, runs

IDS = [f"{i:08x}-0000-4000-8000-{i:012x}" for i in range(1, 4)]
LATE = dt.timedelta(days=2)


def land(spark, folder, rows):
    responses(spark, rows).coalesce(1).write.mode("append").parquet(os.path.join(folder, "api_responses.parquet"))


def call(number, user, second, **changes):
    """An accepted call of ``user`` in second ``second`` of the attempt."""
    return (number, 200, body(profile(login__uuid=IDS[user], **changes)), 1, T0 + dt.timedelta(seconds=second))


def emails(spark, root):
    return {r.id: r.email for r in live.current_users(spark, root).collect()}


@pytest.fixture()
def folder(spark, run_dir):
    attempt = runs(spark, [(1, "producer", dt.date(2026, 3, 1), 1, T0, None, "running", T0)])
    attempt.write.parquet(os.path.join(run_dir, "ingest_runs.parquet"))
    return run_dir


def test_users_in_a_second_store(spark, folder):
    """A stock format stands in for a store; the latest write of an id is the one with the greatest version."""
    root, store = os.path.join(folder, "live"), os.path.join(folder, "store")
    land(spark, folder, [call(1, 0, 50, email="new"), call(2, 1, 10)])
    live.main([folder, root, "--until-done", "--every", "0 seconds", "--store", "json", f"path={store}"])
    land(spark, folder, [call(3, 0, 20, email="older")])
    live.main([folder, root, "--until-done", "--every", "0 seconds", "--store", "json", f"path={store}"])
    written = spark.read.schema(", ".join(f"{c} string" for c in USER_COLUMNS) + ", version_micros long").json(store)
    kept = latest_per_key(written, order=["version_micros"])
    assert written.count() == 3 and {r.id: r.email for r in kept.collect()} == emails(spark, root)


def test_outcomes_are_counted_while_messages_are_written(spark, data_dir, run_dir):
    tables = os.path.join(data_dir, "sf0.01")
    landed, attempts = (spark.read.parquet(os.path.join(tables, f"{n}.parquet")) for n in ("api_responses", "ingest_runs"))
    ingest.produce(landed, attempts, run_dir)
    counted = {r.reason: r.n for r in spark.read.parquet(os.path.join(run_dir, "outcomes")).collect()}
    summary = ingest.run_ingest_summary(spark, tables).agg(*[F.sum(r).alias(r) for r in counted]).first()
    assert counted == summary.asDict() and counted["accepted"] == spark.read.parquet(os.path.join(run_dir, "topic")).count()


def test_live_equals_the_producers_latest_profiles(spark, data_dir):
    from streamkeep.plans import streams

    tables = os.path.join(data_dir, "odd")
    landed = spark.read.parquet(os.path.join(tables, "api_responses.parquet"))
    calls = landed.join(ingest.produce_profiles(spark, tables), "request_id", "left_semi")
    expected = {json.dumps(r[:13]) for r in ingest.current_profiles(calls).collect()}
    assert {json.dumps(r[:13]) for r in streams.live_ingest(spark, tables).collect()} == expected
