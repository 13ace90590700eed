"""Session settings and shared folders.

JSON objects that repeat a member name keep its last value, as common JSON
parsers do. Spark's variant parser does so only when
``spark.sql.variant.allowDuplicateKeys`` is true at execution time, so every
operator that parses JSON calls :func:`prepare` on the session it runs in.

Jobs that write (stream sinks, quarantine tables, new table versions) put their
output under the folder the cluster names in ``spark.checkpoint.dir``; it must
be a shared file system on a cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def prepare(spark: SparkSession) -> SparkSession:
    """Set the session options the JSON operators rely on and return the session."""
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a fresh folder under the system temporary folder is made and registered as
    the checkpoint folder. On a cluster an absent setting is an error.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="streamkeep-"))
        root = spark.sparkContext.getCheckpointDir()
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the shared root.

    Only the path is made here; writers create the folder.
    """
    root = shared_root(spark)
    return os.path.join(root, "streamkeep", f"{name}-{uuid.uuid4().hex}")


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet in ``folder``."""
    return os.path.join(folder, f"{name}.parquet")
