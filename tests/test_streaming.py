"""Streaming jobs over made-up input that lands in several files: each must end equal to its batch form."""

import datetime as dt
import json
import os

from streamkeep.contract import RUN_SCHEMA
from streamkeep.operators import keys, responses as R
from streamkeep.plans.ingest import publishable
from streamkeep.streaming import counters, producer, scan

from rows import T0, body, profile, records, responses, runs

IDS = [f"{i:08x}-0000-4000-8000-{i:012x}" for i in range(1, 6)]


def message(i, n):
    return json.dumps({"id": IDS[i % 5].upper() if n % 3 == 0 else IDS[i % 5], "first_name": f"v{n}",
                       "email": None if n % 4 == 0 else f"u{n}@example.org",
                       "address": {"street": f"{n} Elm", "coordinates": {"latitude": "1"}}})


def topic_parts(spark):
    parts = []
    n = 0
    for part in range(3):
        rows = []
        for k in range(12):
            n += 1
            rows.append((n % 3, 100 * part + k, message(k, n), T0 + dt.timedelta(seconds=(n * 7919) % 500)))
        rows.append((0, 100 * part, rows[0][2], rows[0][3]) if part == 0 else (0, 0, message(0, 1), T0 + dt.timedelta(seconds=(1 * 7919) % 500)))
        rows.append((1, 900 + part, "{broken", T0))
        rows.append((2, 950 + part, json.dumps({"id": "nope"}), T0))
        parts.append(records(spark, rows))
    return parts


def land(df, folder):
    df.write.mode("append").parquet(folder)


def batch_latest(spark, parts):
    allrows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return {r.id: r for r in keys.latest_messages(allrows).collect()}


def test_topic_scan_keeps_every_row(spark, run_dir):
    parts = topic_parts(spark)
    landing = os.path.join(run_dir, "landing")
    for p in parts:
        land(p, landing)
    got = scan.stream_topic_scan(spark, landing, os.path.join(run_dir, "scan"))
    assert got.count() == sum(p.count() for p in parts)


def landed_parts(spark):
    w = dt.timedelta
    first = responses(spark, [
        (1, 200, body(profile()), 1, T0), (2, 500, "{}", 1, T0 + w(seconds=2)),
        (3, 200, '{"results": []}', 1, T0 + w(seconds=3)), (4, None, None, 1, T0 + w(seconds=4)),
    ])
    second = responses(spark, [
        (5, 200, body(profile(email=...)), 1, T0 + w(seconds=5)),
        (1, 200, body(profile()), 1, T0, T0 + w(days=1)),   # call 1 landed again, later
        (6, 200, body(profile(login__uuid=IDS[1])), 1, T0 + w(seconds=200)),  # after the window
        (7, 200, body(profile(login__uuid=IDS[2])), 1, T0 + w(seconds=100)),
    ])
    return first, second


def test_reject_counts_stream_equals_batch(spark, run_dir):
    first, second = landed_parts(spark)
    landing, root = os.path.join(run_dir, "landing"), os.path.join(run_dir, "counts")
    land(first, landing)
    counters.run_reject_counts(spark, landing, root, max_files_per_trigger=1)
    land(second, landing)
    counters.run_reject_counts(spark, landing, root, max_files_per_trigger=1)
    got = {tuple(r) for r in counters.reject_counts_table(spark, root).collect()}
    assert got == {tuple(r) for r in R.reject_counts(first.unionByName(second)).collect()}


def test_publisher_stream_equals_batch(spark, run_dir):
    first, second = landed_parts(spark)
    attempt = runs(spark, [(1, "user_automation", dt.date(2026, 3, 1), 1, T0, None, "running", T0)])
    landing, root = os.path.join(run_dir, "landing"), os.path.join(run_dir, "publisher")
    topic_path = os.path.join(run_dir, "topic")
    land(first, landing)
    producer.run_publisher(spark, landing, attempt, topic_path, root, max_files_per_trigger=1)
    land(second, landing)
    producer.run_publisher(spark, landing, attempt, topic_path, root, max_files_per_trigger=1)
    producer.run_publisher(spark, landing, attempt, topic_path, root, max_files_per_trigger=1)
    got = {tuple(r) for r in producer.published_rows(spark, root).collect()}
    exp = {tuple(r) for r in publishable(first.unionByName(second), attempt).collect()}
    assert got == exp and {r[0] for r in got} == {1, 7}
    topic_values = [bytes(r.value).decode() for r in spark.read.parquet(topic_path).collect()]
    assert sorted(set(topic_values)) == sorted({r[2] for r in got})


def _land_calls(spark, folder, *batches):
    """Write each batch of made-up calls as a file of its own, in order."""
    for rows in batches:
        responses(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_calls_landed_again_with_other_content(spark, run_dir):
    """Call 1 comes again changed, call 2 was rejected first, and call 3's earlier landing comes last."""
    late, early = T0 + dt.timedelta(hours=2), T0 + dt.timedelta(hours=1)
    start = T0 + dt.timedelta(seconds=5)
    folder, runs_ = os.path.join(run_dir, "calls"), spark.createDataFrame(
        [(1, "producer", T0.date(), 1, T0, T0 + dt.timedelta(seconds=120), "success", late)], RUN_SCHEMA)
    _land_calls(
        spark, folder,
        [(1, 200, body(profile()), 1, start, early), (2, 500, "{}", 1, start, early), (3, 500, "{}", 1, start, late)],
        [(1, 200, body(profile(email="new@example.com")), 1, start, late), (2, 200, body(profile()), 1, start, late),
         (3, 200, body(profile()), 1, start, early)])
    counts = counters.stream_reject_counts(spark, folder, os.path.join(run_dir, "counts"), max_files_per_trigger=1)
    assert {r.reason: r.n for r in counts.collect() if r.n} == {"accepted": 2, "fetch_error": 1}
    out = producer.stream_publish_profiles(spark, folder, runs_, os.path.join(run_dir, "topic"), os.path.join(run_dir, "out"),
                                           max_files_per_trigger=1).collect()
    assert [r.request_id for r in out] == [1] and "new@example.com" not in out[0].message
