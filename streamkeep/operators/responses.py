"""Landed API calls: HTTP filter, body envelope, first result, completeness, rejects.

A call is one ``request_id``. It may be landed more than once; its row with the
least ``landed_at`` stands for it. Each step below is a column expression over
the landed rows, so the body is parsed once per row and the per-call choice is
made on small columns after the expensive work is done.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkeep.contract import REQUIRED_PROFILE_PATHS, TEXT_DATE_PATHS
from streamkeep.functions.json import whole_value_sql, wrapped_json
from streamkeep.session import prepare

REASONS = ["accepted", "fetch_error", "empty_results", "format_error"]

RESPONSE_COLUMNS = ["request_id", "run_id", "fetched_at", "status", "body", "elapsed_ms", "landed_at"]


def http_ok(status: Column) -> Column:
    """A response came and its status lies outside 400..599."""
    return status.isNotNull() & ~status.between(400, 599)


def standing(df: DataFrame, order: str = "landed_at", key: str = "request_id") -> DataFrame:
    """One row per ``key``: the row with the least ``order``.

    ``min`` over a struct that leads with ``order``: an aggregate rather than
    a window, so each task keeps one row per key before the shuffle and a key
    landed many times costs one row. Ties on ``order`` (copies) resolve to the
    least whole row, so the choice is deterministic.
    """
    rest = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.min(F.struct(F.col(order).alias("_order"), *rest)).alias("_row"))
    return picked.select(key, *[F.col("_row")[c].alias(c) for c in rest])


# Path of the first result inside the wrapped parse of a body (see wrapped_json).
FIRST = "$[0].results[0]"


def _complete_sql(source: str, prefix: str) -> str:
    """SQL: the object at ``prefix`` of variant ``source`` holds every required path, both dates as JSON strings."""
    checks = [f"try_variant_get({source}, '{prefix}', 'struct<>') IS NOT NULL"]
    checks += [f"try_variant_get({source}, '{prefix}.{p}', 'variant') IS NOT NULL" for p in REQUIRED_PROFILE_PATHS]
    checks += [f"coalesce(schema_of_variant(try_variant_get({source}, '{prefix}.{p}', 'variant')) = 'STRING', false)"
               for p in TEXT_DATE_PATHS]
    return " AND ".join(checks)


def annotate(responses: DataFrame) -> DataFrame:
    """Add per-row verdict columns to landed calls.

    ``status_ok``, ``body_ok`` (the body is exactly one JSON value), ``_w``
    (the parse of the body, in which the first result sits at path
    :data:`FIRST`), ``has_first`` (results is an array whose first element
    is not JSON null) and ``reason``, the first failing step: 'fetch_error',
    'empty_results', 'format_error' or 'accepted'. The body is parsed once and
    every later check navigates that one parse by path, so no part of a
    document is copied.
    """
    prepare(responses.sparkSession)
    df = responses.withColumn("status_ok", http_ok(F.col("status")))
    df = df.withColumn("_w", F.when(F.col("status_ok"), wrapped_json(F.col("body"))))
    df = df.withColumn("body_ok", F.expr(f"CASE WHEN status_ok THEN coalesce({whole_value_sql('_w')}, false) END"))
    first_object = f"try_variant_get(_w, '{FIRST}', 'struct<>') IS NOT NULL"
    has_first = (
        f"CASE WHEN {first_object} THEN true "
        f"ELSE coalesce(try_variant_get(_w, '{FIRST}', 'variant') IS NOT NULL "
        f"AND NOT is_variant_null(try_variant_get(_w, '{FIRST}', 'variant')), false) END"
    )
    df = df.withColumn("has_first", F.expr(f"coalesce(body_ok, false) AND {has_first}"))
    reason = (
        "CASE WHEN NOT status_ok OR NOT body_ok THEN 'fetch_error' "
        "WHEN NOT has_first THEN 'empty_results' "
        f"WHEN NOT coalesce({_complete_sql('_w', FIRST)}, false) THEN 'format_error' "
        "ELSE 'accepted' END"
    )
    return df.withColumn("reason", F.expr(reason))


def envelope(annotated: DataFrame) -> DataFrame:
    """Add ``results_kind`` and ``n_results`` to annotated rows.

    'array' when the body is an object whose ``results`` is an array, 'absent'
    without ``results``, 'null' for JSON null, 'other' for any other value or
    a root that is not an object; NULL when the body is not one JSON value.
    """
    df = annotated.withColumns({
        "_root_object": F.expr("try_variant_get(_w, '$[0]', 'struct<>') IS NOT NULL"),
        "_results": F.expr("try_variant_get(_w, '$[0].results', 'variant')"),
    })
    df = df.withColumn("_arr", F.expr("try_variant_get(_results, '$', 'array<variant>')"))
    df = df.withColumns({
        "results_kind": F.expr(
            "CASE WHEN NOT body_ok OR body_ok IS NULL THEN NULL WHEN NOT _root_object THEN 'other' "
            "WHEN _results IS NULL THEN 'absent' WHEN is_variant_null(_results) THEN 'null' "
            "WHEN _arr IS NOT NULL THEN 'array' ELSE 'other' END"),
        "n_results": F.expr("CASE WHEN body_ok AND _root_object AND _arr IS NOT NULL THEN size(_arr) END"),
    })
    return df.drop("_root_object", "_results", "_arr")


def filter_http_ok(responses: DataFrame) -> DataFrame:
    """Calls that got a response with a status outside 400..599, landed columns unchanged."""
    calls = standing(responses.select(*RESPONSE_COLUMNS))
    return calls.where(http_ok(F.col("status")))


def parse_envelope(responses: DataFrame) -> DataFrame:
    """Per passing call: whether the body is one JSON value, the kind of ``results`` and its length."""
    calls = standing(envelope(annotate(responses)).select(
        "request_id", "landed_at", "status_ok", "body_ok", "results_kind", "n_results"))
    return calls.where("status_ok").select("request_id", "body_ok", "results_kind", "n_results")


def filter_has_results(responses: DataFrame) -> DataFrame:
    """Parsed calls whose ``results`` is a non-empty array starting with a non-null element."""
    calls = standing(envelope(annotate(responses)).select(
        "request_id", "landed_at", "n_results", F.col("has_first").alias("_has")))
    return calls.where("_has").select("request_id", "n_results")


def first_result(responses: DataFrame) -> DataFrame:
    """The first profile of each call with results, as JSON text."""
    first = F.expr(f"CASE WHEN has_first THEN to_json(try_variant_get(_w, '{FIRST}', 'variant')) END")
    calls = standing(annotate(responses).select("request_id", "landed_at", first.alias("profile")))
    return calls.where(F.col("profile").isNotNull()).select("request_id", "profile")


def judged_calls(responses: DataFrame, **columns: Column) -> DataFrame:
    """Standing rows of all calls with their ``reason``, and ``columns`` computed on each accepted one.

    The columns may navigate ``_w``, the parsed body, whose first result sits
    at path :data:`FIRST`. A call's standing row is chosen among all of its landed rows, whatever their verdict.
    """
    accepted = F.col("reason") == "accepted"
    keep = annotate(responses).select(
        "request_id", "landed_at", "run_id", "fetched_at", "reason",
        *[F.when(accepted, c).alias(name) for name, c in columns.items()],
    )
    return standing(keep).drop("landed_at")


def accepted_calls(responses: DataFrame, **columns: Column) -> DataFrame:
    """Standing rows of the accepted calls, with ``columns`` as in :func:`judged_calls`."""
    return judged_calls(responses, **columns).where("reason = 'accepted'").drop("reason")


def filter_complete_profile(responses: DataFrame) -> DataFrame:
    """Accepted calls: a complete first profile with text dates."""
    return accepted_calls(responses).select("request_id", "run_id", "fetched_at")


def call_reasons(responses: DataFrame) -> DataFrame:
    """``request_id, run_id, fetched_at, reason`` of every call, from its standing row."""
    return standing(annotate(responses).select("request_id", "landed_at", "run_id", "fetched_at", "reason")).drop("landed_at")


def count_by_reason(reasons: DataFrame) -> DataFrame:
    """``reason, n`` with all four reasons present, from a frame with a ``reason`` column."""
    sums = reasons.agg(*[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REASONS])
    pairs = ", ".join(f"'{r}', `{r}`" for r in REASONS)
    return sums.selectExpr(f"stack({len(REASONS)}, {pairs}) as (reason, n)")


def reject_counts(responses: DataFrame) -> DataFrame:
    """Every call counted once under the first reason that applies to it."""
    reasons = standing(annotate(responses).select("request_id", "landed_at", "reason"))
    return count_by_reason(reasons)
