"""User versions, reconciliation, lost profiles, the table by country and the archive, against plain Python."""

import datetime as dt
import json
import os
import random

import pytest

import model as M
from rows import T0, records
from streamkeep.contract import MESSAGE_FIELDS
from streamkeep.operators import versions
from streamkeep.plans import ingest, streams, topic
from streamkeep.streaming import archive

FIELDS = [f for f in MESSAGE_FIELDS if f != "id"]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def contents(rows):
    """{id: [((timestamp, partition, offset), fields)]} of topic rows with a valid id, in order, each record once."""
    found = {}
    for r in rows:
        text, valid = M.utf8(r.value)
        fields = M.decode_text(text)[0] if valid else {"id": None}
        if r.topic == "users_created" and M.is_uuid(fields["id"]):
            fields["address"] = M.address_json(fields["address"])
            found.setdefault(fields["id"].lower(), {})[r.timestamp, r.partition, r.offset] = [fields[f] for f in FIELDS]
    return {k: sorted(v.items()) for k, v in found.items()}


def expected_versions(rows):
    out = []
    for user, history in contents(rows).items():
        distinct, number, before = len({json.dumps(c) for _, c in history}), 0, None
        for order, now in history:
            if now != before:
                number += 1
                changed = [] if before is None else [f for f, a, b in zip(FIELDS, before, now) if a != b]
                out.append((user, number, *order, changed, distinct))
            before = now
    return sorted(out)


def test_versions_equal_brute_force(spark, folder):
    found = topic.user_version_changes(spark, folder).collect()
    assert sorted(map(tuple, found)) == expected_versions(table(spark, folder, "topic_records").collect())


def test_versions_of_a_busy_user_across_stretches(spark):
    """One made-up user has nearly all records, so that each stretch of the order starts inside that user's history."""
    random.seed(3)
    ids = [f"{i:08x}-0000-4000-8000-{i:012x}" for i in range(3)]
    rows = []
    for n in range(600):
        message = {"id": ids[0] if n % 50 else ids[1 + n % 2], "email": random.choice([None, "a", "b"]), "phone": "x" * random.choice([3, 3, 90])}
        rows.append((n % 3, n, json.dumps(message), T0 + dt.timedelta(seconds=n // 2)))
    made = records(spark, rows + rows[:40])
    found = versions.user_version_changes(made)
    assert sorted(map(tuple, found.collect())) == expected_versions(made.collect())


def test_reconciliation_equals_brute_force(spark, folder):
    api = {r.id: r for r in ingest.current_user_profiles(spark, folder).collect()}
    landed = [r.asDict() for r in table(spark, folder, "api_responses").collect()]
    fetched = {}
    for number, (call, n) in M.accepted(landed).items():
        if M.is_uuid(n["id"]):
            fetched[n["id"].lower()] = max(fetched.get(n["id"].lower(), (call["fetched_at"], number)), (call["fetched_at"], number))
    sent = {r.id: r for r in topic.latest_per_key(spark, folder).collect()}
    stored = {r.id: r for r in table(spark, folder, "created_users").collect()}

    def same(a, b):
        return None if a is None or b is None else all(a[f] == b[f] for f in FIELDS)

    expected = {(k, fetched[k][0] if k in api else None, sent[k].timestamp if k in sent else None,
                 stored[k].ingested_at if k in stored else None, same(api.get(k), sent.get(k)), same(sent.get(k), stored.get(k)))
                for k in {*api, *sent, *stored}}
    assert {tuple(r) for r in topic.reconcile_users(spark, folder).collect()} == expected


def test_lost_profiles_are_sent_once(spark, folder, run_dir):
    landed, attempts, before = (table(spark, folder, n) for n in ("api_responses", "ingest_runs", "topic_records"))
    due = {}
    for r in ingest.timed_messages(landed, attempts).collect():
        user = json.loads(r.message)["id"]
        if M.is_uuid(user):
            due[user.lower()] = max(due.get(user.lower(), ()), (r.fetched_at, r.request_id, r.message))
    known, expected = contents(before.collect()), set()
    for user, (at, number, message) in due.items():
        order, now = known[user][-1] if user in known else ((None,), None)
        fields = M.decode_text(message)[0] | {"address": M.address_json(json.loads(message)["address"])}
        if now is None or order[0] < at and now != [fields[f] for f in FIELDS]:
            expected.add((user, number, at, message, order[0]))
    path = os.path.join(run_dir, "topic")
    lost = ingest.resend_lost(landed, attempts, before, path)
    assert {tuple(r) for r in lost.collect()} == expected and expected
    sent = spark.read.parquet(path)
    assert sorted(bytes(r.value).decode() for r in sent.collect()) == sorted(e[3] for e in expected)
    assert ingest.resend_lost(landed, attempts, before.unionByName(sent), os.path.join(run_dir, "again")).count() == 0
