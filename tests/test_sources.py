"""Sources: calls through a made-up in-process transport, and appends to a folder topic."""

import datetime as dt
import os
import threading
import time

from pyspark.sql import functions as F

from streamkeep.sources.api import fetch_responses
from streamkeep.sources.tables import for_lookup, stream_glob


def test_fetch_lands_every_call_and_survives_failures(spark):
    def transport(url, timeout_s, row):
        # made-up responses for the test
        if row.request_id % 4 == 1:
            return 200, '{"results": [{"ok": true}]}'
        if row.request_id % 4 == 2:
            return 500, "{}"
        if row.request_id % 4 == 3:
            raise TimeoutError("no answer")
        raise ConnectionError("refused")

    requests = spark.createDataFrame([(i, 7) for i in range(1, 41)], "request_id long, run_id long").repartition(4)
    got = {r.request_id: r for r in fetch_responses(requests, transport=transport, url="http://api.invalid/").collect()}
    assert set(got) == set(range(1, 41))
    for i, r in got.items():
        kind = i % 4
        assert r.run_id == 7 and r.fetched_at is not None and r.landed_at >= r.fetched_at
        if kind == 1:
            assert (r.status, r.body) == (200, '{"results": [{"ok": true}]}')
        elif kind == 2:
            assert r.status == 500
        elif kind == 3:
            assert (r.status, r.body, r.elapsed_ms) == (None, None, 10000)
        else:
            assert (r.status, r.body, r.elapsed_ms) == (None, None, None)


def test_calls_of_a_task_overlap(spark):
    """Slow made-up calls in one task: no more than four are open at once, and together they take less time than in turn."""
    def transport(url, timeout_s, row, lock=threading.Lock, state={}):
        guard = state.setdefault("lock", lock())
        with guard:
            state["open"] = state.get("open", 0) + 1
            most = state["most"] = max(state.get("most", 0), state["open"])
        time.sleep(0.05)
        with guard:
            state["open"] -= 1
        return 200, str(most)

    requests = spark.createDataFrame([(i, 7) for i in range(40)], "request_id long, run_id long").coalesce(1)
    got = fetch_responses(requests, transport=transport, url="http://api.invalid/", at_once=4).collect()
    assert [r.request_id for r in got] == list(range(40)) and max(int(r.body) for r in got) == 4
    assert (max(r.landed_at for r in got) - min(r.fetched_at for r in got)).total_seconds() < 40 * 0.05


def test_lookup_skips_rows_by_bloom_filter(spark, run_dir):
    """A made-up id that is not in the table, but between its least and greatest."""
    users = spark.range(5000).select(F.sha2(F.col("id").cast("string"), 256).alias("id"), F.col("id").alias("n")).coalesce(1)

    def rows_read(path, key):
        found = spark.read.parquet(path).where(F.col("id") == key)
        count = len(found.collect())
        return count, found._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()

    users.write.parquet(os.path.join(run_dir, "plain"))
    for_lookup(users.write).parquet(os.path.join(run_dir, "filtered"))
    assert rows_read(os.path.join(run_dir, "plain"), "7" * 64) == (0, 5000)
    assert rows_read(os.path.join(run_dir, "filtered"), "7" * 64) == (0, 0)
    assert rows_read(os.path.join(run_dir, "filtered"), users.first().id) == (1, 5000)


def test_stream_glob_matches_one_file(spark, run_dir):
    path = os.path.join(run_dir, "t.parquet")
    spark.range(3).write.parquet(path)
    assert stream_glob(path) == path
    spark.range(3).coalesce(1).write.parquet(os.path.join(run_dir, "dir"))
    file = [f for f in os.listdir(os.path.join(run_dir, "dir")) if f.endswith(".parquet")][0]
    glob = stream_glob(os.path.join(run_dir, "dir", file))
    assert glob.endswith("]") and spark.read.parquet(glob).count() == 3
    assert stream_glob("file://" + os.path.join(run_dir, "dir", file), spark).endswith("]")
    assert stream_glob(os.path.join(run_dir, "dir"), spark) == os.path.join(run_dir, "dir")
