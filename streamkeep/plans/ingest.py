"""Producer-side jobs: from landed API calls to accepted, reshaped and encoded profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from streamkeep.contract import VALUE_FIELDS
from streamkeep.operators import profiles, responses, runs
from streamkeep.operators.keys import keyed, latest_per_key
from streamkeep.operators.messages import address_text, encode_messages, encode_message_text, stamp
from streamkeep.operators.profiles import message_struct, normalized_columns
from streamkeep.operators.reconcile import lost_profiles
from streamkeep.session import new_run_folder
from streamkeep.sources.tables import read_table, staged
from streamkeep.sources.topic import append_to_topic


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_responses")


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ingest_runs")


def filter_http_ok(spark: SparkSession, folder: str) -> DataFrame:
    """Calls that got a response with a status outside 400..599."""
    return responses.filter_http_ok(_responses(spark, folder))


def parse_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Per passing call: body validity, kind of ``results`` and its length."""
    return responses.parse_envelope(_responses(spark, folder))


def filter_has_results(spark: SparkSession, folder: str) -> DataFrame:
    """Calls whose results array is non-empty and starts with a non-null element."""
    return responses.filter_has_results(_responses(spark, folder))


def first_result(spark: SparkSession, folder: str) -> DataFrame:
    """The first profile of each call with results, as JSON text."""
    return responses.first_result(_responses(spark, folder))


def filter_complete_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted calls: complete first profiles with text dates."""
    return responses.filter_complete_profile(_responses(spark, folder))


def reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Calls by outcome: accepted, fetch error, empty results, format error."""
    return responses.reject_counts(_responses(spark, folder))


def normalize_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted profiles reshaped to the flat message columns."""
    return profiles.normalize_profile(_responses(spark, folder))


def nest_address(spark: SparkSession, folder: str) -> DataFrame:
    """Nested address of each accepted profile."""
    return profiles.nest_address(_responses(spark, folder))


def street_line(spark: SparkSession, folder: str) -> DataFrame:
    """Street line of each accepted profile."""
    return profiles.street_lines(_responses(spark, folder))


def postcode_text(spark: SparkSession, folder: str) -> DataFrame:
    """Postcode text of each accepted profile."""
    return profiles.postcode_texts(_responses(spark, folder))


def date_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Date prefixes of each accepted profile."""
    return profiles.date_prefixes(_responses(spark, folder))


def encode_message(spark: SparkSession, folder: str) -> DataFrame:
    """Message text of each accepted profile."""
    return encode_messages(profiles.normalize_profile(_responses(spark, folder)))


def current_profiles(landed: DataFrame, ingested_at=None) -> DataFrame:
    """The current profile of every user from landed calls, as user-table rows.

    Accepted calls are reshaped to messages, their ids checked and lower-cased,
    and each id keeps its call with the greatest ``(fetched_at, request_id)``.
    The message struct goes straight to the key check: decoding the encoded
    text gives back the same struct, so the text round trip is skipped.
    """
    flat = responses.accepted_calls(landed, **normalized_columns())
    msgs = flat.select("request_id", "fetched_at", message_struct().alias("_m")).select("request_id", "fetched_at", "_m.*")
    latest = latest_per_key(keyed(msgs), order=["fetched_at", "request_id"], payload=VALUE_FIELDS + ["address"])
    rows = latest.select("id", *VALUE_FIELDS[:3], address_text(F.col("address")).alias("address"), *VALUE_FIELDS[3:])
    return stamp(rows, ingested_at)


def current_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """From landed API calls to the current profile of every user."""
    return current_profiles(_responses(spark, folder))


def fetch_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 95th percentile and maximum call duration per attempt."""
    return runs.fetch_latency_quantiles(_responses(spark, folder))


def bounded_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Calls inside their attempt's 120 s window."""
    return runs.bounded_calls(_responses(spark, folder), _runs(spark, folder))


def run_ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per attempt: calls, window, rejects by reason and publish rate."""
    return runs.run_ingest_summary(_responses(spark, folder), _runs(spark, folder))


def ingest_run_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Per producer and logical date: attempts, retries, final state."""
    return runs.ingest_run_attempts(_runs(spark, folder))


def timed_messages(landed: DataFrame, attempts: DataFrame, outcomes: Observation | None = None) -> DataFrame:
    """``request_id, run_id, fetched_at, message`` of the accepted calls inside their attempt's window.

    ``outcomes`` counts all calls inside a window by reason while the result is written.
    """
    flat = responses.judged_calls(landed, **normalized_columns())
    placed = runs.with_attempt(flat.where(F.col("run_id").isNotNull()), attempts)
    inside = placed.where(F.col("position") == "in")
    if outcomes is not None:
        inside = inside.observe(outcomes, *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in responses.REASONS])
    return inside.where("reason = 'accepted'").select("request_id", "run_id", "fetched_at", encode_message_text().alias("message"))


def publishable(landed: DataFrame, attempts: DataFrame) -> DataFrame:
    """``request_id, run_id, message`` of the accepted calls inside their attempt's window."""
    return timed_messages(landed, attempts).drop("fetched_at")


def stage_messages(landed: DataFrame, attempts: DataFrame, messages_path: str, outcomes_path: str) -> DataFrame:
    """Write the messages to publish, and how many calls had which outcome, to two folders; the messages read back.

    Calls are parsed once for both. What the folders held before is replaced, so a step that is repeated counts once.
    """
    spark = landed.sparkSession
    outcomes = Observation()
    timed_messages(landed, attempts, outcomes).write.mode("overwrite").parquet(messages_path)
    counts = spark.createDataFrame([(r, outcomes.get[r]) for r in responses.REASONS], "reason string, n long")
    counts.coalesce(1).write.mode("overwrite").parquet(outcomes_path)
    return spark.read.parquet(messages_path)


def produce(landed: DataFrame, attempts: DataFrame, root: str) -> DataFrame:
    """The scheduled producer: publish each accepted in-window call to the topic folder ``root/topic``.

    Returns ``request_id, run_id, message`` of what was published. ``root/outcomes`` holds the number of in-window
    calls by reason.
    """
    published = stage_messages(landed, attempts, f"{root}/published", f"{root}/outcomes")
    append_to_topic(published, f"{root}/topic")
    return published.select("request_id", "run_id", "message")


def produce_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled producer over the landed calls and attempts; publishes to a new topic folder."""
    return produce(_responses(spark, folder), _runs(spark, folder), new_run_folder(spark, "producer"))


def resend_lost(landed: DataFrame, attempts: DataFrame, records: DataFrame, topic_path: str) -> DataFrame:
    """Append the newest profile of every user who is missing or behind in ``records`` to the topic folder; what was sent."""
    due = staged(timed_messages(landed, attempts), "due-profiles")
    lost = staged(lost_profiles(due, records), "lost-profiles")
    append_to_topic(lost, topic_path)
    return lost


def resend_lost_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose newest profile never reached the topic; each is published again, to a new topic folder."""
    records = read_table(spark, folder, "topic_records")
    return resend_lost(_responses(spark, folder), _runs(spark, folder), records, new_run_folder(spark, "topic"))


def topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Append one keyless record per encoded accepted profile to a topic folder; the appended records."""
    msgs = encode_messages(profiles.normalize_profile(_responses(spark, folder)))
    return append_to_topic(msgs, new_run_folder(spark, "topic"))


# Reference SQL (DuckDB) over the tables api_responses and ingest_runs.

_STANDING_CALLS = """
calls AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY landed_at) AS rn
                         FROM api_responses) WHERE rn = 1)
"""
_LATEST_ATTEMPTS = """
attempts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY updated_at DESC) AS rn
                            FROM ingest_runs) WHERE rn = 1)
"""

FILTER_HTTP_OK_SQL = f"""
WITH {_STANDING_CALLS}
SELECT request_id, run_id, fetched_at, status, body, elapsed_ms, landed_at FROM calls
WHERE status IS NOT NULL AND NOT (status BETWEEN 400 AND 599)
"""

BOUNDED_INGEST_SQL = f"""
WITH {_STANDING_CALLS}, {_LATEST_ATTEMPTS}
SELECT c.request_id, c.run_id, c.fetched_at,
       (epoch_us(c.fetched_at) - epoch_us(a.started_at)) / 1000000.0 AS offset_s
FROM calls c JOIN attempts a ON c.run_id = a.run_id
WHERE epoch_us(c.fetched_at) - epoch_us(a.started_at) BETWEEN 0 AND 120000000
"""

INGEST_RUN_ATTEMPTS_SQL = f"""
WITH {_LATEST_ATTEMPTS},
ranked AS (SELECT *, row_number() OVER (PARTITION BY dag_id, logical_date
                                        ORDER BY try_number DESC, started_at DESC, run_id DESC) AS k
           FROM attempts)
SELECT dag_id, logical_date, count(*) AS attempts, max(try_number) AS last_try,
       max(CASE WHEN k = 1 THEN state END) AS final_state, min(started_at) AS first_started_at,
       max(CASE WHEN k = 1 THEN ended_at END) AS last_ended_at, count(*) > 1 AS retried
FROM ranked GROUP BY dag_id, logical_date
"""


def landing_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Per attempt: calls, landings, calls landed twice or late, and landing delay."""
    return runs.landing_delays(_responses(spark, folder))
