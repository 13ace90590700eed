"""Run one job over a folder of tables and write its result as Parquet.

    spark-submit --py-files streamkeep.zip streamkeep/__main__.py current_user_profiles /data/pipeline /data/out/current
    python -m streamkeep reject_counts /data/pipeline /data/out/rejects --show
    python -m streamkeep live /data/pipeline /data/live

``live`` runs the producer and the consumer until stopped (see :mod:`streamkeep.streaming.live`). The other job names are the functions of ``streamkeep.plans`` that take ``(spark, folder)``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from streamkeep.plans import health, ingest, streams, topic, users
from streamkeep.streaming import live


def jobs() -> dict:
    """Every ``(spark, folder)`` job of the plan modules, by name."""
    found = {}
    for module in (ingest, topic, health, streams, users):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "folder"] and len(required) == 2:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["live"]:
        return live.main(argv[1:])
    available = jobs()
    parser = argparse.ArgumentParser(prog="streamkeep", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding the tables as <name>.parquet")
    parser.add_argument("output", help="folder to write the result to (must not exist)")
    parser.add_argument("--show", action="store_true", help="also print the first rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"streamkeep-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    result.write.parquet(args.output)
    if args.show:
        spark.read.parquet(args.output).show(20, truncate=80)


if __name__ == "__main__":
    main()
