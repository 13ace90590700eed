"""Topic messages and keys: text, decode, address text, key check, latest version, lookup, upsert.

Records are made up for the tests; expected values come from ``model.py``.
"""

import datetime as dt
import json

import pytest

from streamkeep.contract import USER_SCHEMA
from streamkeep.operators import keys, messages

import model as M
from rows import T0, records

ID = "3f1c2d4e-5a6b-4c7d-8e9f-0a1b2c3d4e5f"


def msg(**fields):
    base = {"id": ID, "first_name": "Ada", "last_name": "Quill", "gender": "female",
            "address": {"street": "7 Harbour Lane", "city": "Norwick", "state": "FS", "country": "RU",
                        "postcode": "48105", "coordinates": {"latitude": "1.5", "longitude": "2.5"},
                        "timezone": {"offset": "+3:30", "description": "Inland"}},
            "email": "a@example.com", "username": "u", "password": "p", "dob": "1971-11-02",
            "registered_date": "2009-08-21", "phone": "555", "picture": "pic", "nationality": "RT"}
    for k, v in fields.items():
        if v is ...:
            base.pop(k)
        else:
            base[k] = v
    return json.dumps(base)


DECODE_CASES = [
    None, "", "{not json", '{"id": "x"', "null", "[1, 2]", "{}", msg(), msg(email=...), '{"Email": "x"}',
    msg(first_name=1.50), msg(first_name=True), msg(first_name={"a": [1, 2]}), msg(address="flat text"),
    msg(address={}), msg(address=None), msg().replace('"gender": "female"', '"gender": "a", "gender": "b"'),
    msg(extra="x"), msg() + " junk", msg(first_name="Zoë 宁"), msg(id=None), msg(id=...),
    msg(id=ID.upper()), msg(id=ID + "\n"), msg(id="{" + ID + "}"), msg(id=ID.replace("-", "")),
    msg(address={"street": None, "city": None, "state": None, "country": None, "postcode": None,
                 "coordinates": None, "timezone": None}),
    msg()[: msg().index('"city"') + 3],  # truncated inside the address
    msg()[: msg().index('"email"') - 2],  # truncated after the address
]


@pytest.fixture(scope="module")
def topic(spark):
    rows = [(i % 3, 100 + i, v) for i, v in enumerate(DECODE_CASES)]
    rows.append((0, 500, b"\xff\xfe not utf-8"))
    rows.append((1, 101, DECODE_CASES[1]))  # a redelivered copy of record (1, 101)
    return records(spark, rows), rows


def test_value_as_text_never_fails(topic):
    df, rows = topic
    got = {(r.partition, r.offset): r.text for r in messages.value_as_text(messages.distinct_records(df)).collect()}
    assert len(got) == len({(p, o) for p, o, _ in rows})
    assert got[(0, 100)] is None and got[(1, 101)] == "" and got[(0, 500)] is not None


def test_decode_matches_model(topic):
    df, rows = topic
    got = {(r.partition, r.offset): r.asDict(recursive=True) for r in messages.decode_message(df).collect()}
    for part, off, value in rows:
        if off == 500:
            continue
        fields, malformed = M.decode_text(value)
        row = got[(part, off)]
        assert row["malformed"] == malformed, value
        for f in M.FIELDS:
            assert row[f] == fields[f], (value, f)


def test_flatten_keeps_copies_and_drops_metadata(topic):
    df, rows = topic
    flat = messages.flatten_message(df)
    assert flat.columns == M.FIELDS and flat.count() == len(rows)


def test_address_json_omits_nulls(spark, topic):
    df, rows = topic
    got = {(r.partition, r.offset): r.address for r in messages.address_json(df).collect()}
    for part, off, value in rows:
        if off == 500:
            continue
        fields, _ = M.decode_text(value)
        assert got[(part, off)] == M.address_json(fields["address"])
    assert '"coordinates":{}' not in (got[(2, 114)] or "")


def test_stamp_is_one_value_per_batch(topic):
    df, _ = topic
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamps = {r.ingested_at for r in messages.stamp_ingested_at(df).collect()}
    assert len(stamps) == 1 and None not in stamps


def test_validate_key_and_rejects_partition_the_records(topic):
    df, rows = topic
    valid = {(r.partition, r.offset): r.id for r in keys.validate_key(df).collect()}
    rejected = {(r.partition, r.offset): (r.raw_id, r.reason) for r in keys.invalid_key_rows(df).collect()}
    assert not set(valid) & set(rejected)
    assert set(valid) | set(rejected) == {(p, o) for p, o, _ in rows}
    assert all(v == ID for v in valid.values())
    by_value = {v: (p, o) for p, o, v in rows if isinstance(v, str) or v is None}
    assert rejected[by_value[None]][1] == "undecodable" and rejected[by_value["{not json"]][1] == "undecodable"
    assert rejected[by_value[msg(id=None)]][1] == "missing" and rejected[by_value[msg(id=...)]][1] == "missing"
    assert rejected[by_value[msg(id=ID + "\n")]][1] == "malformed"
    assert by_value[msg(id=ID.upper())] in valid


def test_latest_per_key_takes_whole_newest_row(spark):
    later = T0 + dt.timedelta(hours=1)
    rows = [
        (0, 1, msg(email="old@example.com"), T0),
        (1, 1, msg(email=None, phone="999"), later),           # newest: its NULL email wins
        (2, 7, msg(id=ID.upper(), email="tie@example.com"), later - dt.timedelta(seconds=1)),
        (0, 2, msg(id="bad"), later + dt.timedelta(hours=1)),
    ]
    out = keys.latest_messages(records(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.id, r.email, r.phone, r.partition, r.offset) == (ID, None, "999", 1, 1)


def test_latest_per_key_orders_by_partition_and_offset_on_equal_time(spark):
    rows = [(0, 9, msg(email="a"), T0), (1, 3, msg(email="b"), T0), (1, 2, msg(email="c"), T0)]
    r = keys.latest_messages(records(spark, rows)).collect()[0]
    assert (r.email, r.partition, r.offset) == ("b", 1, 3)


def users(spark, rows):
    full = [r + (None,) * (13 - len(r)) + (T0,) for r in rows]
    return spark.createDataFrame(full, USER_SCHEMA)


def test_lookup_by_id_any_case(spark):
    u = users(spark, [(ID, "Ada"), ("0" * 8 + "-0000-0000-0000-" + "0" * 12, "Bo")])
    assert [r.first_name for r in keys.lookup_by_id(u, ID.upper()).collect()] == ["Ada"]
    assert [r.first_name for r in keys.lookup_by_id(u, ID).collect()] == ["Ada"]
    assert keys.lookup_by_id(u, ID + "\n").count() == 0
    assert keys.lookup_by_id(u, None).count() == 0
    assert keys.lookup_by_id(u, "ffffffff-0000-0000-0000-000000000000").count() == 0


def test_merge_users_actions(spark):
    other = "11111111-2222-3333-4444-555555555555"
    new = "99999999-2222-3333-4444-555555555555"
    stored = users(spark, [(ID, "Ada", "Quill"), (other, "Bo", None)])
    incoming = spark.createDataFrame(
        [(ID, "Ada", None) + (None,) * 10, (other, "Bo", None) + (None,) * 10, (new, "Cy", "Z") + (None,) * 10],
        "id string, first_name string, last_name string, gender string, email string, username string, "
        "password string, dob string, registered_date string, phone string, picture string, nationality string, "
        "address string")
    stored = stored.union(users(spark, [("22222222-2222-3333-4444-555555555555", "Keep")]))
    out = {r.id: r for r in keys.merge_users(stored, incoming).collect()}
    assert out[ID].action == "updated" and out[ID].last_name is None
    assert out[other].action == "unchanged"
    assert out[new].action == "inserted" and out[new].first_name == "Cy"
    kept = out["22222222-2222-3333-4444-555555555555"]
    assert kept.action == "kept" and kept.ingested_at == T0
    assert out[ID].ingested_at != T0


def test_field_changes_lists_each_changed_field(spark):
    other = "11111111-2222-3333-4444-555555555555"
    stored = users(spark, [(ID, "Ada", "Quill", "f"), (other, "Bo"), ("22222222-2222-3333-4444-555555555555", "Keep")])
    cols = ("id string, first_name string, last_name string, gender string, email string, username string, "
            "password string, dob string, registered_date string, phone string, picture string, nationality string, "
            "address string")
    incoming = spark.createDataFrame(
        [(ID, "Ada", None, "f") + (None,) * 8 + ('{"city":"X"}',), (other, "Bo") + (None,) * 11,
         ("99999999-2222-3333-4444-555555555555", "New") + (None,) * 11], cols)
    got = sorted(tuple(r) for r in keys.field_changes(stored, incoming).collect())
    assert got == [(ID, "address", None, '{"city":"X"}'), (ID, "last_name", "Quill", None)]
