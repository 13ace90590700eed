"""Calls to the profile API, run on executors, landed as rows.

``fetch_responses`` takes a table of requests and calls a transport once per
row inside ``mapInPandas``, so calls spread over tasks, each with a bounded number of open calls. A failed call (timeout, refused
connection) gives a row with NULL ``status`` and ``body``; the run never stops
on it. The responses are not replayable, so land them (write them out) before
anything reads them twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame

TIMEOUT_S = 10
#: Calls that one task keeps open, and results that it holds before it passes them on.
CALLS_AT_ONCE = 8
RESULTS_AT_ONCE = 256

LANDED_SCHEMA = (
    "request_id long, run_id long, fetched_at timestamp, status int, body string, "
    "elapsed_ms int, landed_at timestamp"
)


def http_transport(url: str, timeout_s: float) -> tuple[int, str]:
    """GET ``url``; returns status and body text. HTTP errors are responses, not failures."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as r:
            return r.status, r.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace")
    except urllib.error.URLError as e:
        if isinstance(e.reason, TimeoutError):
            raise TimeoutError(str(e)) from e
        raise


def _fetch_batches(transport: Callable, timeout_s: float, url: str | None, at_once: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def fetch(row) -> tuple:
        started = pd.Timestamp.now(tz="UTC")
        t0 = time.monotonic()
        try:
            status, body = transport(getattr(row, "url", url) or url, timeout_s, row)
            elapsed = int(round((time.monotonic() - t0) * 1000))
        except TimeoutError:
            status, body, elapsed = None, None, int(timeout_s * 1000)
        except Exception:
            status, body, elapsed = None, None, None
        return row.request_id, row.run_id, started, status, body, elapsed, pd.Timestamp.now(tz="UTC")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(at_once) as pool:
            requests = (row for batch in batches for row in batch.itertuples(index=False))
            while part := list(islice(requests, RESULTS_AT_ONCE)):
                frame = pd.DataFrame(list(pool.map(fetch, part)), columns=[
                    "request_id", "run_id", "fetched_at", "status", "body", "elapsed_ms", "landed_at"])
                frame["status"] = frame["status"].astype("Int32")
                frame["elapsed_ms"] = frame["elapsed_ms"].astype("Int32")
                yield frame
    return run


def fetch_responses(requests: DataFrame, transport: Callable | None = None, timeout_s: float = TIMEOUT_S,
                    url: str | None = None, at_once: int = CALLS_AT_ONCE) -> DataFrame:
    """One landed row per request row (``request_id``, ``run_id`` and optionally ``url``).

    ``url`` is the profile API's address for requests without their own.

    ``transport(url, timeout_s, request_row)`` returns ``(status, body)``,
    raises ``TimeoutError`` on a timeout and any other exception on a failed
    connection. The default transport is a plain HTTP GET. The batch function
    shipped to executors is a closure over the transport, so executors need
    only the transport's own imports. Each task keeps up to ``at_once`` calls open, in threads of
    its own, so the transport must allow that.
    """
    if transport is None:
        def transport(u, t, _row):
            return http_transport(u, t)
    return requests.mapInPandas(_fetch_batches(transport, timeout_s, url, at_once), LANDED_SCHEMA)
