"""Dashboard series against a brute-force answer computed step by step."""

import datetime as dt
import math

import pytest

from streamkeep.operators import health

from rows import samples

NOW = dt.datetime(2026, 3, 31, 0, 0, 0)


def brute_series(rows, metric):
    now_us = int(max(r[3] for r in rows).replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) // 15_000_000 * 15_000_000
    start = now_us - 1_800_000_000
    per = {}
    for m, job, inst, ts, v in set(rows):
        if m == metric:
            per.setdefault((job, inst), []).append((int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000), v))
    out = set()
    for key, pts in per.items():
        for t in range(start, now_us + 1, 15_000_000):
            cands = [p for p in pts if t - 300_000_000 < p[0] <= t]
            if cands:
                last = max(cands)
                if not math.isnan(last[1]):
                    out.add(key + (dt.datetime.fromtimestamp(t / 1e6, dt.timezone.utc).replace(tzinfo=None), last[1]))
    return out


def make_rows():
    rows = []
    base = NOW - dt.timedelta(minutes=40)
    for k in range(0, 40 * 4):
        t = base + dt.timedelta(seconds=15 * k, milliseconds=7)
        rows.append(("up", "prometheus", "prom:9090", t, 1.0))
        rows.append(("scrape_duration_seconds", "prometheus", "prom:9090", t, 0.01 * k))
        if not 60 <= k <= 100:  # absent for ten minutes, then a staleness marker
            rows.append(("up", "kafka", "kexp:9308", t + dt.timedelta(seconds=3), 0.0 if k % 7 == 0 else 1.0))
        elif k == 60:
            rows.append(("up", "kafka", "kexp:9308", t + dt.timedelta(seconds=3), float("nan")))
        if k % 20 == 0:  # sparse target: samples 300 s apart, one exactly 300 s before a step
            rows.append(("up", "grafana", "dash:3000", base + dt.timedelta(seconds=15 * k), 1.0))
    rows.append(rows[5])  # an exact repeat
    rows.append(("up", "prometheus", "prom:9090", NOW - dt.timedelta(seconds=1), 1.0))
    return rows


@pytest.fixture(scope="module")
def metric_rows():
    return make_rows()


def test_target_health_series(spark, metric_rows):
    got = {tuple(r) for r in health.target_health_series(samples(spark, metric_rows)).collect()}
    assert got == brute_series(metric_rows, "up")


def test_scrape_duration_series(spark, metric_rows):
    got = {tuple(r) for r in health.scrape_duration_series(samples(spark, metric_rows)).collect()}
    exp = brute_series(metric_rows, "scrape_duration_seconds")
    assert {g[:3] for g in got} == {e[:3] for e in exp}
    assert all(abs(dict(((g[:3]), g[3]) for g in got)[e[:3]] - e[3]) < 1e-12 for e in exp)


def test_targets_up_and_stat(spark, metric_rows):
    df = samples(spark, metric_rows)
    series = brute_series(metric_rows, "up")
    exp = {}
    for job, inst, step, v in series:
        exp[step] = exp.get(step, 0.0) + v
    got = {r.step: r.targets_up for r in health.targets_up(df).collect()}
    assert got == exp
    last = health.last_not_null(df).collect()[0]
    assert last.step == max(exp) and last.value == exp[max(exp)]
    status = health.health_status(df).collect()[0]
    assert status.status == ("green" if last.value >= 1 else "red")


def test_stat_without_data_and_all_down(spark):
    down = [("up", "j", "i", NOW - dt.timedelta(seconds=15 * k), 0.0) for k in range(5)]
    s = health.health_status(samples(spark, down)).collect()[0]
    assert (s.value, s.status) == (0.0, "red")
    only_other = [("scrape_duration_seconds", "j", "i", NOW, 0.5)]
    s = health.health_status(samples(spark, only_other)).collect()[0]
    assert (s.value, s.status) == (None, "no_data")
    assert health.targets_up(samples(spark, only_other)).count() == 0


def test_metric_range_select_and_labels(spark, metric_rows):
    df = samples(spark, metric_rows)
    got = health.metric_range_select(df, "up").collect()
    now_us = int(max(r[3] for r in metric_rows).replace(tzinfo=dt.timezone.utc).timestamp() * 1e6) // 15_000_000 * 15_000_000
    lo = now_us - 2_100_000_000
    exp = {r for r in set(metric_rows) if r[0] == "up" and lo < r[3].replace(tzinfo=dt.timezone.utc).timestamp() * 1e6 <= now_us}
    assert len(got) == len(exp)
    labels = {r.label for r in health.series_labels(df).collect()}
    assert labels == {"prometheus (prom:9090)", "kafka (kexp:9308)", "grafana (dash:3000)"}


def test_dashboard_refresh_panels(spark, metric_rows):
    df = samples(spark, metric_rows)
    rows = health.dashboard_refresh(df).collect()
    stat = [r for r in rows if r.panel == "targets_up"]
    assert len(stat) == 1 and stat[0].series is None
    health_rows = {(r.series, r.step, r.value) for r in rows if r.panel == "target_health"}
    exp = {(f"{j} ({i})", s, v) for j, i, s, v in brute_series(metric_rows, "up")}
    assert health_rows == exp
    assert all(r.status is None for r in rows if r.panel != "targets_up")


def test_target_outages(spark):
    def at(seconds):
        return NOW + dt.timedelta(seconds=seconds)

    rows = [("up", "a", "always", at(300 * k), 1.0) for k in range(6)]
    rows += [("up", "a", "flaps", at(s), v) for s, v in [(0, 1.0), (15, 0.0), (30, 0.0), (45, 1.0), (1400, 1.0)]]
    rows += [("up", "a", "stale", at(s), v) for s, v in [(0, 0.0), (60, float("nan")), (1200, 0.0)]]
    rows += [rows[7], ("other", "b", "no up samples", at(1500), 0.0)]
    assert {tuple(r) for r in health.target_outages(samples(spark, rows)).collect()} == {
        ("a", "flaps", "down", at(15), at(45), 30.0), ("a", "flaps", "no_data", at(345), at(1400), 1055.0),
        ("a", "stale", "down", at(0), at(60), 60.0), ("a", "stale", "no_data", at(60), at(1200), 1140.0),
        ("a", "stale", "down", at(1200), at(1500), 300.0), ("a", "stale", "no_data", at(1500), None, 0.0)}
    assert health.target_outages(samples(spark, rows[:0])).count() == 0
