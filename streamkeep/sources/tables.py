"""Parquet tables of the pipeline, read from a folder holding ``<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from streamkeep.session import new_run_folder, table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def for_lookup(writer: DataFrameWriter, key: str = "id") -> DataFrameWriter:
    """``writer`` for Parquet files in which a single ``key`` can be found without reading all rows.

    Keys like UUIDs come in no order, so the least and greatest key of a row group rule nothing out. A Bloom filter does.
    """
    return writer.option(f"parquet.bloom.filter.enabled#{key}", "true")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and return it as read back, so that later steps do not repeat its work."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _file_status(spark: SparkSession, path: str):
    """Hadoop file status of ``path`` on its own file system (local, HDFS, object store), or None."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path`` on its file system; empty when it is absent."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    return _file_status(spark, path) is not None


def stream_glob(path: str, spark: SparkSession | None = None) -> str:
    """A path a file stream source accepts for ``path``.

    A streaming file source needs a folder or a glob; a single file becomes a
    glob that matches only itself. With a session, the path is looked up on
    its own file system; without one, on the local one.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    if spark is not None:
        status = _file_status(spark, path)
        is_file = status is not None and status.isFile()
    else:
        is_file = os.path.isfile(path)
    if not is_file:
        return path
    head, tail = path.rstrip("/").rsplit("/", 1)
    return f"{head}/{tail[:-1]}[{tail[-1]}]"
