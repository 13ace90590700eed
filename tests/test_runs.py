"""Producer attempts: windows, summaries, attempts per day and latency quantiles on made-up runs."""

import datetime as dt
import math
from streamkeep.plans.ingest import publishable

import model as M
from rows import T0, body, profile, responses, runs as run_rows

D = dt.date(2026, 3, 1)


def attempts(spark):
    return run_rows(spark, [
        (1, "user_automation", D, 1, T0, None, "running", T0 + dt.timedelta(seconds=5)),
        (1, "user_automation", D, 1, T0, T0 + dt.timedelta(seconds=130), "failed", T0 + dt.timedelta(seconds=131)),
        (1, "user_automation", D, 1, T0, T0 + dt.timedelta(seconds=130), "failed", T0 + dt.timedelta(seconds=131)),
        (2, "user_automation", D, 2, T0 + dt.timedelta(minutes=4), None, "running", T0 + dt.timedelta(minutes=5)),
        (3, "user_automation", D + dt.timedelta(days=1), 1, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=1, minutes=2), "success", T0 + dt.timedelta(days=1, minutes=2)),
    ])


def calls(spark):
    w = dt.timedelta
    return responses(spark, [
        (1, 200, body(profile()), 1, T0),                       # window start
        (2, 200, body(profile()), 1, T0 + w(seconds=120)),      # exactly 120 s: inside
        (3, 200, body(profile()), 1, T0 + w(seconds=120, microseconds=1)),  # late
        (4, 500, "{}", 1, T0 + w(seconds=10)),
        (5, 200, '{"results": []}', 1, T0 + w(seconds=11)),
        (6, 200, body(profile(email=...)), 1, T0 + w(seconds=12)),
        (7, 200, body(profile()), 1, T0 - w(seconds=1)),        # before the start
        (8, 200, body(profile()), None, T0 + w(seconds=3)),     # no attempt
        (9, 200, body(profile()), 99, T0 + w(seconds=3)),       # unknown attempt
        (10, 200, body(profile()), 2, T0 + w(minutes=4, seconds=30)),
        (10, 200, body(profile()), 2, T0 + w(minutes=4, seconds=30), T0 + w(days=2)),  # landed again later
    ])


def test_publishable_rows(spark):
    out = {r.request_id: r for r in publishable(calls(spark), attempts(spark)).collect()}
    assert set(out) == {1, 2, 10}
    n = M.normalize(profile())
    assert out[1].message == M.encode(n) and out[1].run_id == 1
