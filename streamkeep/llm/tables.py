"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from streamkeep.session import new_run_folder


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and return that table.

    The table cuts the lineage: later jobs read it instead of repeating the work, numbers
    drawn while writing stay fixed, and a lost executor costs no more than its tasks.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
