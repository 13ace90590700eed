"""Jobs over the given tables: equal to their reference SQL (DuckDB) and to the Python model."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from streamkeep.plans import health, ingest, topic

import model as M

SQL_JOBS = {
    "filter_http_ok": (ingest.filter_http_ok, ingest.FILTER_HTTP_OK_SQL),
    "bounded_ingest": (ingest.bounded_ingest, ingest.BOUNDED_INGEST_SQL),
    "ingest_run_attempts": (ingest.ingest_run_attempts, ingest.INGEST_RUN_ATTEMPTS_SQL),
    "topic_stats": (topic.topic_stats, topic.TOPIC_STATS_SQL),
    "consumer_lag": (topic.consumer_lag, topic.CONSUMER_LAG_SQL),
    "duplicate_deliveries": (topic.duplicate_deliveries, topic.DUPLICATE_DELIVERIES_SQL),
    "metric_range_select": (health.metric_range_select, health.METRIC_RANGE_SELECT_UP_SQL),
    "target_health_series": (health.target_health_series, health.TARGET_HEALTH_SERIES_SQL),
    "scrape_duration_series": (health.scrape_duration_series, health.SCRAPE_DURATION_SERIES_SQL),
    "targets_up": (health.targets_up, health.TARGETS_UP_SQL),
    "last_not_null": (health.last_not_null, health.LAST_NOT_NULL_SQL),
    "health_status": (health.health_status, health.HEALTH_STATUS_SQL),
    "series_label": (health.series_label, health.SERIES_LABEL_SQL),
    "target_outages": (health.target_outages, health.TARGET_OUTAGES_SQL),
    "dashboard_refresh": (health.dashboard_refresh, health.DASHBOARD_REFRESH_SQL),
}
TABLES = ["api_responses", "ingest_runs", "topic_records", "created_users", "metric_samples", "stored_versions"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(SQL_JOBS))
def test_job_equals_reference_sql(spark, folder, duck, name):
    job, sql = SQL_JOBS[name]
    assert rows_of(job(spark, folder).collect()) == rows_of(duck.execute(sql).fetchall())


@pytest.fixture(scope="module")
def landed(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/api_responses.parquet").collect()]


def test_ingest_jobs_equal_model(spark, folder, landed):
    calls = M.standing(landed)
    got = {tuple(r) for r in ingest.parse_envelope(spark, folder).collect()}
    assert got == {(r["request_id"],) + M.envelope(r["body"])[:3] for r in calls if M.http_ok(r["status"])}
    c = Counter(M.reason(r) for r in calls)
    assert dict(tuple(r) for r in ingest.reject_counts(spark, folder).collect()) == {
        k: c.get(k, 0) for k in ["accepted", "fetch_error", "empty_results", "format_error"]}
    acc = M.accepted(landed)
    got = {r.request_id: r for r in ingest.encode_message(spark, folder).collect()}
    assert {k: v.message for k, v in got.items()} == {rid: M.encode(n) for rid, (_, n) in acc.items()}


def test_current_user_profiles_equal_model(spark, folder, landed):
    exp = M.current_profiles(landed)
    got = {r.id: r.asDict() for r in ingest.current_user_profiles(spark, folder).collect()}
    assert set(got) == set(exp)
    for k, row in exp.items():
        assert {f: got[k][f] for f in row} == row
        assert got[k]["ingested_at"] is not None


def test_topic_jobs_equal_model(spark, folder):
    rows = [r.asDict() for r in spark.read.parquet(f"{folder}/topic_records.parquet").collect()
            if r.topic == "users_created"]
    recs = {(r["topic"], r["partition"], r["offset"]): r for r in rows}
    exp_q = {k + (M.quarantine_reason(r["value"]),) for k, r in recs.items() if M.quarantine_reason(r["value"])}
    assert {tuple(r) for r in topic.quarantine_bad_messages(spark, folder).collect()} == exp_q
    exp_v = []
    for k, r in recs.items():
        text, ok = M.utf8(r["value"])
        doc = M.strict_loads(text) if ok else M._MISSING
        if isinstance(doc, dict):
            exp_v += [k + v for v in M.violations(doc)]
    assert sorted(tuple(r) for r in topic.contract_violations(spark, folder).collect()) == sorted(exp_v)
    best = {}
    for r in rows:
        text, ok = M.utf8(r["value"])
        if not ok:
            continue
        d, _ = M.decode_text(text)
        if M.is_uuid(d["id"]):
            key, order = d["id"].lower(), (r["timestamp"], r["partition"], r["offset"])
            if key not in best or order > best[key][0]:
                best[key] = (order, d)
    got = {r.id: r for r in topic.latest_per_key(spark, folder).collect()}
    assert set(got) == set(best)
    for k, (order, d) in best.items():
        assert got[k].address == M.address_json(d["address"]) and got[k].email == d["email"]
        assert (got[k].partition, got[k].offset) == order[1:]


@pytest.fixture(scope="module")
def attempts(spark, folder):
    latest = {}
    for r in spark.read.parquet(f"{folder}/ingest_runs.parquet").collect():
        if r.run_id not in latest or r.updated_at > latest[r.run_id].updated_at:
            latest[r.run_id] = r
    return latest


def _position(call, attempt):
    d = call["fetched_at"] - attempt.started_at
    if d < dt.timedelta(0):
        return "before"
    return "in" if d <= dt.timedelta(seconds=120) else "after"


def test_run_summary_equals_brute_force(spark, folder, landed, attempts):
    calls = [c for c in M.standing(landed) if c["run_id"] is not None and c["run_id"] in attempts]
    got = {r.run_id: r for r in ingest.run_ingest_summary(spark, folder).collect()}
    assert set(got) == set(attempts)
    for run_id, a in attempts.items():
        mine = [c for c in calls if c["run_id"] == run_id]
        inside = [c for c in mine if _position(c, a) == "in"]
        reasons = Counter(M.reason(c) for c in inside)
        r = got[run_id]
        assert (r.calls, r.in_window, r.late_calls) == (
            len(mine), len(inside), sum(1 for c in mine if _position(c, a) == "after"))
        assert (r.accepted, r.fetch_error, r.empty_results, r.format_error) == tuple(
            reasons.get(k, 0) for k in ["accepted", "fetch_error", "empty_results", "format_error"])
        assert r.state == a.state and r.try_number == a.try_number


def test_produce_profiles_equals_brute_force(spark, folder, landed, attempts):
    exp = set()
    for rid, (c, n) in M.accepted(landed).items():
        if c["run_id"] in attempts and _position(c, attempts[c["run_id"]]) == "in":
            exp.add((rid, c["run_id"], M.encode(n)))
    got = [tuple(r) for r in ingest.produce_profiles(spark, folder).collect()]
    assert len(got) == len(exp) and set(got) == exp


def test_topic_publish_appends_one_record_per_message(spark, folder, landed):
    got = ingest.topic_publish(spark, folder).collect()
    exp = Counter(M.encode(n) for _, n in M.accepted(landed).values())
    assert Counter(bytes(r.value).decode() for r in got) == exp
    assert len({(r.partition, r.offset) for r in got}) == len(got)
    assert all(r.key is None and r.topic == "users_created" and r.timestampType == 0 for r in got)


def test_fetch_latency_within_rank_band(spark, folder, landed):
    per_run = {}
    for c in M.standing(landed):
        if c["run_id"] is not None and c["elapsed_ms"] is not None:
            per_run.setdefault(c["run_id"], []).append(c["elapsed_ms"])
    got = {r.run_id: r for r in ingest.fetch_latency_quantiles(spark, folder).collect()}
    assert set(got) == set(per_run)
    for run_id, vals in per_run.items():
        vals.sort()
        n = len(vals)
        r = got[run_id]
        assert r.calls == n and r.max_ms == vals[-1]
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms)):
            assert vals[max(1, math.floor((q - 0.01) * n)) - 1] <= v <= vals[min(n, math.ceil((q + 0.01) * n)) - 1]


def test_approx_distinct_users_within_five_percent(spark, folder):
    per_day = {}
    for r in spark.read.parquet(f"{folder}/topic_records.parquet").collect():
        if r.topic != "users_created":
            continue
        text, ok = M.utf8(r.value)
        if not ok:
            continue
        d, _ = M.decode_text(text)
        if M.is_uuid(d["id"]):
            day = r.timestamp.replace(tzinfo=None).date()
            per_day.setdefault(day, set()).add(d["id"].lower())
    got = {r.day: r.users_approx for r in topic.approx_distinct_users(spark, folder).collect()}
    assert set(got) == set(per_day)
    for day, ids in per_day.items():
        assert abs(got[day] - len(ids)) <= 0.05 * len(ids)


def test_streams_equal_batch(spark, folder):
    from streamkeep.plans import streams
    from streamkeep.contract import MESSAGE_FIELDS
    batch = {tuple(r[f] for f in MESSAGE_FIELDS) for r in topic.latest_per_key(spark, folder).collect()}
    streamed = {tuple(r[f] for f in MESSAGE_FIELDS) for r in streams.stream_ingest(spark, folder).collect()}
    assert streamed == batch
    assert {tuple(r) for r in streams.stream_topic_stats(spark, folder).collect()} == {
        tuple(r) for r in topic.topic_stats(spark, folder).collect()}
    assert {tuple(r) for r in streams.stream_reject_counts(spark, folder).collect()} == {
        tuple(r) for r in ingest.reject_counts(spark, folder).collect()}
    assert {tuple(r) for r in streams.stream_publish_profiles(spark, folder).collect()} == {
        tuple(r) for r in ingest.produce_profiles(spark, folder).collect()}
    assert streams.topic_stream_scan(spark, folder).count() == spark.read.parquet(
        f"{folder}/topic_records.parquet").where("topic = 'users_created'").count()


def test_merge_equals_brute_force(spark, folder):
    from streamkeep.contract import VALUE_FIELDS
    stored = {r.id: r.asDict() for r in spark.read.parquet(f"{folder}/created_users.parquet").collect()}
    incoming = {r.id: r.asDict() for r in topic.latest_per_key(spark, folder).collect()}
    got = {r.id: r.asDict() for r in topic.merge_messages_into_users(spark, folder).collect()}
    assert set(got) == set(stored) | set(incoming)
    fields = VALUE_FIELDS + ["address"]
    for k, row in got.items():
        if k not in incoming:
            assert row["action"] == "kept" and row == {**stored[k], "action": "kept"}
            continue
        assert {f: row[f] for f in fields} == {f: incoming[k][f] for f in fields}
        if k not in stored:
            assert row["action"] == "inserted"
        else:
            same = all(stored[k][f] == incoming[k][f] for f in fields)
            assert row["action"] == ("unchanged" if same else "updated")


def test_daily_outcomes_equal_brute_force(spark, folder, landed):
    exp = Counter()
    for c in M.standing(landed):
        exp[(c["fetched_at"].replace(tzinfo=None).date(), "producer", M.reason(c))] += 1
    recs = {}
    for r in spark.read.parquet(f"{folder}/topic_records.parquet").collect():
        if r.topic == "users_created":
            recs[(r.partition, r.offset)] = r
    got_keys = {(r.partition, r.offset): r.reason for r in topic.invalid_key_rows(spark, folder).collect()}
    for k, r in recs.items():
        exp[(r.timestamp.replace(tzinfo=None).date(), "consumer", got_keys.get(k, "stored"))] += 1
    got = {(r.day, r.side, r.reason): r.n for r in topic.daily_outcomes(spark, folder).collect()}
    assert got == dict(exp)


@pytest.mark.parametrize("metric", ["scrape_duration_seconds", "scrape_samples_scraped", "no_such_metric"])
def test_metric_range_select_other_metrics(spark, folder, duck, metric):
    got = health.metric_range_select(spark, folder, metric).collect()
    assert rows_of(got) == rows_of(duck.execute(health.metric_range_select_sql(metric)).fetchall())
