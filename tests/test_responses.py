"""Landed calls: HTTP filter, envelope, first result, completeness, reshaping and encoding.

Each case is a made-up call; the expected answer comes from the plain-Python
model in ``model.py``, which parses and serializes as the producer does.
"""

import json

import pytest

from streamkeep.operators import responses

import model as M
from rows import as_dicts, body, profile, responses as landed


def cases():
    two = body(profile(), profile(login__uuid="00000000-0000-0000-0000-000000000000"))
    rows = [
        (1, 200, body(profile())),                        # success
        (2, 200, '{"results": []}'),                       # empty results
        (3, 500, "{}"),                                    # HTTP error
        (4, None, None),                                   # no response
        (5, 399, body(profile())),                         # 399 passes the HTTP filter
        (6, 400, body(profile())),
        (7, 599, body(profile())),
        (8, 204, ""),                                      # no body
        (9, 200, "<html>busy</html>"),
        (10, 200, '{"info": {}}'),                         # results absent
        (11, 200, '{"results": null}'),
        (12, 200, '{"results": [null]}'),
        (13, 200, two),                                    # two profiles: first only
        (14, 200, '{"results": {"a": 1}}'),
        (15, 200, "[1, 2]"),
        (16, 200, body(profile())[:-5]),                   # truncated
        (17, 200, body(profile()) + " trailing"),
        (18, 200, body(profile(email=...))),               # a required leaf absent
        (19, 200, body(profile(location__coordinates=None))),  # a parent null
        (20, 200, body(profile(email=None))),              # copied leaf null: kept as NULL
        (21, 200, body(profile(dob__date=19900515))),      # date numeric
        (22, 200, body(profile(dob__date=None))),          # date null
        (23, 200, body(profile(dob__date="1990"))),        # date short
        (24, 200, body(profile(registered__date="1990-13-45T00:00:00Z"))),
        (25, 200, body(profile(location__street__number=None))),  # street number null -> 'None'
        (26, 200, body(profile(location__postcode="EC1A 1BB"))),
        (27, 200, body(profile(location__postcode="00501"))),
        (28, 200, body(profile(location__postcode=None))),
        (29, 200, body(profile(location__street__name=None))),
        (30, 200, body(profile(name__first="Zoë 宁 \"q\" \\ /"))),
        (31, 200, body(profile(location=["not", "an", "object"]))),
        (32, 200, body(profile(gender=1.5, phone=True, nat={"code": "US"}))),
        (33, 200, '{"results": [{"gender": "x"}], "results": [' + json.dumps(profile()) + "]}"),  # repeated name
        (34, 200, json.dumps({"results": [profile()]}, indent=2, ensure_ascii=True)),  # pretty, escaped
        (35, 301, body(profile())),
        (36, 200, body(profile(login__uuid="3F1C2D4E-5A6B-4C7D-8E9F-0A1B2C3D4E5F"))),
        (37, 200, body(profile(location__street="12 High St"))),  # street not an object
    ]
    # made-up repeated landing: the earliest landing (an error) stands for call 38
    import datetime as dt
    from rows import T0
    rows.append((38, 500, "{}", 1, T0, T0 + dt.timedelta(seconds=1)))
    rows.append((38, 200, body(profile()), 1, T0, T0 + dt.timedelta(seconds=5)))
    return rows


@pytest.fixture(scope="module")
def calls(spark):
    df = landed(spark, cases())
    return df, as_dicts(df)


def test_filter_http_ok(calls):
    df, rows = calls
    got = sorted(r.request_id for r in responses.filter_http_ok(df).collect())
    assert got == sorted(r["request_id"] for r in M.standing(rows) if M.http_ok(r["status"]))
    assert 5 in got and 8 in got and 35 in got and 6 not in got and 7 not in got and 4 not in got and 38 not in got


def test_parse_envelope(calls):
    df, rows = calls
    got = {tuple(r) for r in responses.parse_envelope(df).collect()}
    exp = {(r["request_id"],) + M.envelope(r["body"])[:3] for r in M.standing(rows) if M.http_ok(r["status"])}
    assert got == exp


def test_first_result_takes_element_zero(calls):
    df, rows = calls
    got = {r.request_id: json.loads(r.profile) for r in responses.first_result(df).collect()}
    assert got[13] == profile()
    assert 12 not in got and 2 not in got and 11 not in got


def test_reject_counts_account_for_every_call(calls):
    df, rows = calls
    got = dict(tuple(r) for r in responses.reject_counts(df).collect())
    from collections import Counter
    exp = Counter(M.reason(r) for r in M.standing(rows))
    assert got == {k: exp.get(k, 0) for k in responses.REASONS}
    assert sum(got.values()) == len({r["request_id"] for r in rows})


def test_filter_complete_profile(calls):
    df, rows = calls
    got = sorted(r.request_id for r in responses.filter_complete_profile(df).collect())
    assert got == sorted(M.accepted(rows))
    for rejected in (18, 19, 21, 22, 31, 37):
        assert rejected not in got
    for kept in (1, 13, 20, 23, 24, 25, 28, 32, 33, 34):
        assert kept in got


def test_each_required_path_absent_or_null(spark):
    """Every one of the 22 paths removed, set to null, and its parent set to null."""
    rows, rid = [], 100
    for path in M.REQUIRED:
        key = path.replace(".", "__")
        rows.append((rid, 200, body(profile(**{key: ...}))))
        rows.append((rid + 1, 200, body(profile(**{key: None}))))
        if "." in path:
            parent = path.rsplit(".", 1)[0].replace(".", "__")
            rows.append((rid + 2, 200, body(profile(**{parent: None}))))
        rid += 3
    df = landed(spark, rows)
    got = {r.request_id: r.reason for r in responses.annotate(df).collect()}
    for r in as_dicts(df):
        assert got[r["request_id"]] == M.reason(r), r["body"][:200]
    dates = {"dob.date", "registered.date"}
    for i, path in enumerate(M.REQUIRED):
        assert got[100 + 3 * i] == "format_error"
        assert got[101 + 3 * i] == ("format_error" if path in dates else "accepted")
