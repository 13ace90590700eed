"""Scrape-target health for the dashboard: range, aligned series, targets up, stat and labels.

A series is one ``(job, instance)`` of a metric. Its value at step ``t`` is its
latest sample with ``ts`` in ``(t - lookback, t]``; without one, or when that
sample is NaN (a staleness marker), there is no point. Steps are every 15 s
from ``now - 30 min`` to ``now``, ``now`` being the greatest sample time rounded
down to a whole step.

Alignment needs no join: after one window over each series gives every sample
the time of the next one, a sample is the latest for exactly the steps in
``[ts, min(next_ts, ts + lookback))``, which ``sequence`` enumerates (at most
``lookback / step`` of them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamkeep.contract import LOOKBACK_SECONDS, RANGE_SECONDS, STEP_SECONDS
from streamkeep.functions.text import health_status as status_of
from streamkeep.functions.text import series_label
from streamkeep.functions.time import MICROS, micros

SERIES = ["job", "instance"]
SAMPLE_KEY = ["metric", "job", "instance", "ts"]


class Range:
    """Dashboard range ``[start, now]`` in microseconds since 1970-01-01 UTC.

    ``now`` comes from one small aggregate over the sample times; the bounds
    then enter every later filter as timestamp literals, so the Parquet scan
    skips row groups outside the range.
    """

    def __init__(self, samples: DataFrame, range_s: int = RANGE_SECONDS, step_s: int = STEP_SECONDS,
                 lookback_s: int = LOOKBACK_SECONDS):
        self.step = step_s * MICROS
        self.lookback = lookback_s * MICROS
        latest = samples.agg(F.max(micros(F.col("ts")))).first()[0]
        self.empty = latest is None
        now = 0 if latest is None else latest // self.step * self.step
        self.now = F.lit(now)
        self.start = F.lit(now - range_s * MICROS)
        self._lo = now - range_s * MICROS - self.lookback
        self._hi = now

    def select(self, samples: DataFrame, metrics: list[str]) -> DataFrame:
        """Distinct samples of ``metrics`` with ``ts`` in ``(start - lookback, now]``."""
        rows = samples.where(F.col("metric").isin(metrics))
        if self.empty:
            return rows.where(F.lit(False))
        rows = rows.where((F.col("ts") > F.timestamp_micros(F.lit(self._lo)))
                          & (F.col("ts") <= F.timestamp_micros(F.lit(self._hi))))
        return rows.dropDuplicates(SAMPLE_KEY)


def metric_range_select(samples: DataFrame, metric: str) -> DataFrame:
    """Distinct samples of ``metric`` in the dashboard range widened by the lookback, columns unchanged."""
    return Range(samples).select(samples, [metric]).select("metric", "job", "instance", "ts", "value")


def aligned_series(samples: DataFrame, metrics: list[str], rng: Range | None = None) -> DataFrame:
    """``metric, job, instance, step, value`` for every step at which a series of ``metrics`` has a point."""
    rng = Range(samples) if rng is None else rng
    rows = rng.select(samples, metrics).select("metric", "job", "instance", micros(F.col("ts")).alias("t"), "value")
    w = Window.partitionBy("metric", *SERIES).orderBy("t")
    rows = rows.withColumn("next_t", F.lead("t").over(w))
    step = F.lit(rng.step)
    lo = F.greatest(rng.start, F.ceil(F.col("t") / step) * step)
    end = F.least(rng.now, F.col("t") + F.lit(rng.lookback - 1), F.coalesce(F.col("next_t") - 1, rng.now))
    hi = F.floor(end / step) * step
    rows = rows.withColumn("lo", lo).withColumn("hi", hi).where((F.col("lo") <= F.col("hi")) & ~F.isnan("value"))
    steps = rows.select("metric", *SERIES, F.explode(F.sequence("lo", "hi", step)).alias("s"), "value")
    return steps.select("metric", *SERIES, F.timestamp_micros("s").alias("step"), "value")


def target_health_series(samples: DataFrame) -> DataFrame:
    """``job, instance, step, value`` of metric 'up'."""
    return aligned_series(samples, ["up"]).drop("metric")


def scrape_duration_series(samples: DataFrame) -> DataFrame:
    """``job, instance, step, value`` of metric 'scrape_duration_seconds'."""
    return aligned_series(samples, ["scrape_duration_seconds"]).drop("metric")


def sum_up(up_series: DataFrame) -> DataFrame:
    """``step, targets_up``: the sum of aligned 'up' values at each step with a point."""
    return up_series.groupBy("step").agg(F.sum("value").alias("targets_up"))


def targets_up(samples: DataFrame) -> DataFrame:
    """Reachable targets at each step, from aligned values, never raw samples."""
    return sum_up(target_health_series(samples))


def latest_value(series: DataFrame) -> DataFrame:
    """One row: the greatest ``step`` and its ``targets_up``; both NULL when the series is empty."""
    return series.agg(F.max("step").alias("step"), F.max_by("targets_up", "step").alias("value"))


def last_not_null(samples: DataFrame) -> DataFrame:
    """The stat panel's value: the latest targets-up value."""
    return latest_value(targets_up(samples))


def health_status(samples: DataFrame) -> DataFrame:
    """One row: the stat value and its colour."""
    return last_not_null(samples).select("value", status_of(F.col("value")).alias("status"))


def series_labels(samples: DataFrame) -> DataFrame:
    """``job, instance, label`` per distinct scraped target."""
    return samples.select(*SERIES).distinct().select(*SERIES, series_label(F.col("job"), F.col("instance")).alias("label"))


def dashboard_refresh(samples: DataFrame) -> DataFrame:
    """The three panels as rows ``panel, series, step, value, status``.

    Both series metrics are aligned in one pass; the targets-up stat is reduced
    from the aligned 'up' points.
    """
    rng = Range(samples)
    aligned = aligned_series(samples, ["up", "scrape_duration_seconds"], rng)
    label = series_label(F.col("job"), F.col("instance"))
    panel = F.when(F.col("metric") == "up", "target_health").otherwise("scrape_duration")
    series_rows = aligned.select(
        panel.alias("panel"), label.alias("series"), "step", "value", F.lit(None).cast("string").alias("status"))
    stat = latest_value(sum_up(aligned.where(F.col("metric") == "up")))
    stat_row = stat.select(
        F.lit("targets_up").alias("panel"), F.lit(None).cast("string").alias("series"), "step", "value",
        status_of(F.col("value")).alias("status"))
    return stat_row.unionByName(series_rows)


def target_outages(samples: DataFrame, lookback_s: int = LOOKBACK_SECONDS) -> DataFrame:
    """Every stretch in which a target was down or gave no data: ``job, instance, state, started_at, ended_at, seconds``.

    A target is up or down as its latest 'up' sample of the last ``lookback_s`` seconds says, and without data if there is
    none or it is NaN. It is judged from its first sample to the latest sample of any metric; a
    stretch that lasts until then has no ``ended_at``.

    Samples are first reduced to runs in one state within each day, so a target's whole history is only
    ordered by its runs.
    """
    latest = samples.agg(F.max(micros(F.col("ts")))).first()[0]
    now, lookback = F.lit(latest).cast("long"), F.lit(lookback_s * MICROS)
    state = F.when(F.isnan("value"), "no_data").when(F.col("value") >= 1, "up").otherwise("down")
    points = samples.where(F.col("metric") == "up").select(*SERIES, micros(F.col("ts")).alias("t"), state.alias("state"))
    points = points.dropDuplicates([*SERIES, "t"]).withColumn("day", F.floor(F.col("t") / F.lit(86_400 * MICROS)))

    within = Window.partitionBy(*SERIES, "day")
    in_order = within.orderBy("t")
    points = (points.withColumn("before", F.lag("t").over(in_order)).withColumn("state_before", F.lag("state").over(in_order))
              .withColumn("last", F.max("t").over(within)))
    runs = points.where(F.col("before").isNull() | (F.col("state") != F.col("state_before"))
                        | (F.col("t") - F.col("before") > lookback))
    runs = runs.withColumn("last", F.coalesce(F.lead("before").over(in_order), "last"))

    history = Window.partitionBy(*SERIES).orderBy("t")
    silent_from = F.col("last") + lookback
    run = F.struct("t", "state")
    silence = F.struct(silent_from.alias("t"), F.lit("no_data").alias("state"))
    stretches = runs.withColumn("next", F.lead("t").over(history)).select(*SERIES, F.inline(
        F.when(silent_from < F.coalesce(F.col("next"), now + 1), F.array(run, silence)).otherwise(F.array(run))))
    changes = stretches.withColumn("state_before", F.lag("state").over(history)).where(
        ~F.col("state").eqNullSafe(F.col("state_before"))).withColumn("end", F.lead("t").over(history))
    return changes.where(F.col("state") != "up").select(
        *SERIES, "state", F.timestamp_micros("t").alias("started_at"), F.timestamp_micros("end").alias("ended_at"),
        ((F.coalesce("end", now) - F.col("t")) / F.lit(float(MICROS))).alias("seconds"))
