"""History of every user on the topic: which fields changed from one version to the next.

Comparing each record with the one before it needs the records of a user in order, and a single user can hold a tenth of the
topic. So the records are dealt out in ranges of ``(id, timestamp, partition, offset)``, which cut a busy user into
several stretches. Each stretch is compared within itself and keeps only the records that start a version. One small row per
stretch then settles what happened across its border and how many versions came before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamkeep.contract import MESSAGE_FIELDS
from streamkeep.operators.keys import ORDER_COLUMNS, keyed
from streamkeep.operators.messages import address_text, decode, utf8_records
from streamkeep.sources.tables import staged

FIELDS = [f for f in MESSAGE_FIELDS if f != "id"]


def _comparable(name: str) -> Column:
    """The field, or a digest of it if that is shorter. Only equal texts have equal results."""
    return F.when(F.length(name) > 32, F.sha2(F.col(name).cast("binary"), 256)).otherwise(F.col(name)).alias(name)


def _changed(before: str, now: str) -> Column:
    """Names of the fields that differ, in message order."""
    return F.filter(F.array(*[F.when(~F.col(f"{before}.{f}").eqNullSafe(F.col(f"{now}.{f}")), F.lit(f)) for f in FIELDS]),
                    lambda name: name.isNotNull())


def version_starts(contents: DataFrame) -> DataFrame:
    """The records that start a version or a stretch, from ``id``, the order columns, ``content`` and ``stretch``.

    ``place`` counts them within their stretch; ``changed_fields`` is NULL for the first.
    """
    ordered = Window.partitionBy("id", "stretch").orderBy(*ORDER_COLUMNS)
    compared = contents.withColumn("before", F.lag("content").over(ordered))
    compared = compared.withColumn("changed_fields", F.when(F.col("before").isNotNull(), _changed("before", "content")))
    starts = compared.where(F.coalesce(F.size("changed_fields") > 0, F.lit(True)) | F.col("before").isNull())
    return starts.withColumn("place", F.row_number().over(ordered).cast("long")).drop("before")


def borders(starts: DataFrame) -> DataFrame:
    """Per ``id`` and ``stretch``: the fields changed at its start, the versions before it and the distinct ones of the id."""
    stretches = starts.groupBy("id", "stretch").agg(
        F.count(F.lit(1)).alias("starts"), F.min_by("content", "place").alias("first"), F.max_by("content", "place").alias("last"))
    in_turn = Window.partitionBy("id").orderBy("stretch")
    met = stretches.withColumn("before", F.lag("last").over(in_turn))
    met = met.withColumn("border_fields", F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(_changed("before", "first")))
    met = met.withColumn("continued", (F.col("before").isNotNull() & (F.size("border_fields") == 0)).cast("long"))
    earlier = F.sum(F.col("starts") - F.col("continued")).over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    distinct = starts.select("id", "content").distinct().groupBy("id").agg(F.count(F.lit(1)).alias("distinct_versions"))
    return met.select("id", "stretch", "border_fields", "continued", F.coalesce(earlier, F.lit(0)).alias("earlier")).join(distinct, "id")


def user_version_changes(records: DataFrame) -> DataFrame:
    """One row per version of each user: where it starts and which fields differ from the version before.

    A version is a longest run of a user's records, by ``(timestamp, partition, offset)``, with equal fields.
    ``distinct_versions`` counts the different contents that the user ever had.
    """
    decoded = keyed(decode(utf8_records(records), keep=ORDER_COLUMNS)).withColumn("address", address_text(F.col("address")))
    contents = staged(decoded.select("id", *ORDER_COLUMNS, F.struct(*[_comparable(f) for f in FIELDS]).alias("content")), "contents")
    # Ranges are drawn from a sample, so they are written down before anything relies on them.
    dealt = staged(contents.repartitionByRange("id", *ORDER_COLUMNS).withColumn("stretch", F.spark_partition_id()), "stretches")
    starts = staged(version_starts(dealt), "version-starts")
    placed = starts.drop("content").join(staged(borders(starts), "borders"), ["id", "stretch"])
    return placed.where((F.col("place") > 1) | (F.col("continued") == 0)).select(
        "id", (F.col("earlier") + F.col("place") - F.col("continued")).alias("version"), *ORDER_COLUMNS,
        F.coalesce("changed_fields", "border_fields").alias("changed_fields"), "distinct_versions")
