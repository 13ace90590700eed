"""Physical-plan properties the jobs rely on at scale, checked on the optimized plans."""

import os
import re

import pytest

from streamkeep.plans import health, ingest, topic


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(autouse=True)
def full_scan_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString().replace("\x00", "")


def scans(plan):
    return re.findall(r"FileScan parquet [^\n]*", plan)


def test_latest_per_key_aggregates_before_the_shuffle(spark, folder):
    plan = physical(topic.latest_per_key(spark, folder))
    assert re.search(r"partial_max\(", plan), plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_standing_call_aggregates_before_the_shuffle(spark, folder):
    plan = physical(ingest.normalize_profile(spark, folder))
    assert re.search(r"partial_min\(", plan)
    assert plan.count("Exchange hashpartitioning") == 1


def test_body_parsed_once(spark, folder):
    plan = physical(ingest.normalize_profile(spark, folder))
    assert plan.count("from_json") == 1


def test_topic_stats_reads_no_values(spark, folder):
    (scan,) = scans(physical(topic.topic_stats(spark, folder)))
    assert "value:" not in scan.split("ReadSchema:")[1]


def test_duplicate_deliveries_shuffles_digests_not_values(spark, folder):
    plan = physical(topic.duplicate_deliveries(spark, folder))
    assert re.findall(r"Exchange hashpartitioning\((\w+)#", plan) == ["digest", "digest"]


def test_dashboard_range_reaches_the_scan(spark, folder):
    for scan in scans(physical(health.target_health_series(spark, folder))):
        assert "GreaterThan(ts," in scan and "LessThanOrEqual(ts," in scan


def test_lookup_pushes_the_key(spark, folder):
    stored = spark.read.parquet(os.path.join(folder, "created_users.parquet"))
    key = stored.first().id.upper()
    (scan,) = scans(physical(topic.lookup_by_id(spark, folder, key)))
    assert f"EqualTo(id,{key.lower()})" in scan


def test_attempts_are_broadcast_after_a_size_check(spark, folder):
    plan = physical(ingest.bounded_ingest(spark, folder))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_queries_before_the_completeness_step_skip_it(spark, folder):
    for job in (ingest.first_result, ingest.filter_has_results, ingest.parse_envelope):
        assert "login.uuid" not in physical(job(spark, folder))
    assert "login.uuid" in physical(ingest.reject_counts(spark, folder))
