"""Dashboard jobs over scraped health samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamkeep.operators import health
from streamkeep.sources.tables import read_table


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "metric_samples")


def metric_range_select(spark: SparkSession, folder: str, metric: str = "up") -> DataFrame:
    """Samples of one metric for the dashboard range, widened by the lookback."""
    return health.metric_range_select(_samples(spark, folder), metric)


def target_health_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each target's up value at every step with a point."""
    return health.target_health_series(_samples(spark, folder))


def scrape_duration_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each target's scrape duration at every step with a point."""
    return health.scrape_duration_series(_samples(spark, folder))


def targets_up(spark: SparkSession, folder: str) -> DataFrame:
    """Reachable targets at each step."""
    return health.targets_up(_samples(spark, folder))


def last_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """The latest targets-up value."""
    return health.last_not_null(_samples(spark, folder))


def health_status(spark: SparkSession, folder: str) -> DataFrame:
    """The targets-up stat and its colour."""
    return health.health_status(_samples(spark, folder))


def series_label(spark: SparkSession, folder: str) -> DataFrame:
    """Legend label of every scraped target."""
    return health.series_labels(_samples(spark, folder))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The three dashboard panels as rows."""
    return health.dashboard_refresh(_samples(spark, folder))


def target_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch in which a target was down or gave no data."""
    return health.target_outages(_samples(spark, folder))


# Reference SQL (DuckDB) for the dashboard jobs, over the table metric_samples.
# The latest sample at or before each step is found with an as-of join.

_RANGE_CTE = """
bounds AS (SELECT (epoch_us(max(ts)) // 15000000) * 15000000 AS now_us FROM metric_samples),
steps AS (SELECT unnest(range(now_us - 1800000000, now_us + 1, 15000000)) AS step_us FROM bounds)
"""


def _aligned_sql(metric: str) -> str:
    return f"""
WITH {_RANGE_CTE},
s AS (SELECT DISTINCT job, instance, epoch_us(ts) AS t, value FROM metric_samples, bounds
      WHERE metric = '{metric}' AND epoch_us(ts) > now_us - 2100000000 AND epoch_us(ts) <= now_us),
grid AS (SELECT job, instance, step_us FROM (SELECT DISTINCT job, instance FROM s) CROSS JOIN steps)
SELECT g.job, g.instance, to_timestamp(g.step_us // 1000000) AS step, s.value
FROM grid g ASOF JOIN s ON g.job = s.job AND g.instance = s.instance AND s.t <= g.step_us
WHERE s.t > g.step_us - 300000000 AND CAST(s.value AS VARCHAR) <> 'nan'
"""


TARGET_HEALTH_SERIES_SQL = _aligned_sql("up")
SCRAPE_DURATION_SERIES_SQL = _aligned_sql("scrape_duration_seconds")
TARGETS_UP_SQL = f"SELECT step, sum(value) AS targets_up FROM ({TARGET_HEALTH_SERIES_SQL}) GROUP BY step"
LAST_NOT_NULL_SQL = f"SELECT max(step) AS step, arg_max(targets_up, step) AS value FROM ({TARGETS_UP_SQL})"
HEALTH_STATUS_SQL = f"""
SELECT value, CASE WHEN value IS NULL THEN 'no_data' WHEN value >= 1 THEN 'green' ELSE 'red' END AS status
FROM ({LAST_NOT_NULL_SQL})
"""
SERIES_LABEL_SQL = "SELECT DISTINCT job, instance, job || ' (' || instance || ')' AS label FROM metric_samples"
def metric_range_select_sql(metric: str) -> str:
    """Reference SQL of :func:`metric_range_select` for one metric."""
    return f"""
WITH {_RANGE_CTE}
SELECT DISTINCT metric, job, instance, ts, value FROM metric_samples, bounds
WHERE metric = '{metric}' AND epoch_us(ts) > now_us - 2100000000 AND epoch_us(ts) <= now_us
"""


METRIC_RANGE_SELECT_UP_SQL = metric_range_select_sql("up")
DASHBOARD_REFRESH_SQL = f"""
SELECT 'targets_up' AS panel, CAST(NULL AS VARCHAR) AS series, step, value, status
FROM ({LAST_NOT_NULL_SQL}) l,
     LATERAL (SELECT CASE WHEN l.value IS NULL THEN 'no_data' WHEN l.value >= 1 THEN 'green' ELSE 'red' END AS status)
UNION ALL
SELECT 'target_health', job || ' (' || instance || ')', step, value, CAST(NULL AS VARCHAR) FROM ({TARGET_HEALTH_SERIES_SQL})
UNION ALL
SELECT 'scrape_duration', job || ' (' || instance || ')', step, value, CAST(NULL AS VARCHAR) FROM ({SCRAPE_DURATION_SERIES_SQL})
"""
TARGET_OUTAGES_SQL = """
WITH latest AS (SELECT max(ts) AS now FROM metric_samples),
s AS (SELECT DISTINCT job, instance, ts AS t, CASE WHEN CAST(value AS VARCHAR) = 'nan' THEN 'no_data' WHEN value >= 1 THEN 'up' ELSE 'down' END AS state
      FROM metric_samples WHERE metric = 'up'),
n AS (SELECT *, lead(t) OVER (PARTITION BY job, instance ORDER BY t) AS next FROM s),
p AS (SELECT job, instance, t, state FROM n
      UNION ALL
      SELECT job, instance, t + INTERVAL 300 SECOND, 'no_data' FROM n, latest
      WHERE t + INTERVAL 300 SECOND < next OR (next IS NULL AND t + INTERVAL 300 SECOND <= now)),
c AS (SELECT *, lag(state) OVER (PARTITION BY job, instance ORDER BY t) AS before FROM p),
d AS (SELECT *, lead(t) OVER (PARTITION BY job, instance ORDER BY t) AS ended FROM c WHERE state IS DISTINCT FROM before)
SELECT job, instance, state, t AS started_at, ended AS ended_at,
       (epoch_us(coalesce(ended, now)) - epoch_us(t)) / 1000000.0 AS seconds
FROM d, latest WHERE state <> 'up'
"""
