"""The command-line runner: job discovery and one run into a new folder."""

import os

from streamkeep.__main__ import jobs, main


def test_jobs_cover_the_plan_modules():
    names = set(jobs())
    assert {"current_user_profiles", "reject_counts", "dashboard_refresh", "stream_ingest", "daily_outcomes"} <= names
    assert "lookup_by_id" not in names  # needs a key argument


def test_main_writes_the_result(spark, data_dir, run_dir):
    out = os.path.join(run_dir, "rejects")
    main(["reject_counts", os.path.join(data_dir, "sf0.001"), out])
    rows = {r.reason: r.n for r in spark.read.parquet(out).collect()}
    assert set(rows) == {"accepted", "fetch_error", "empty_results", "format_error"}
