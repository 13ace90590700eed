"""Assignment of rows to shards by a hierarchical weighted hash tree.

The tree has regions, racks and shards, each with a weight. A row descends from the root: at each
node every child draws a number from the hash of row and child, scaled by the child's weight, and
the lowest draw wins. A child is chosen in proportion to its weight, and a changed weight moves rows only
into or out of that child's subtree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamkeep.llm.tables import store


@dataclass(frozen=True)
class Node:
    """A region, rack or shard. A shard has no children and its number as ``name``."""

    name: str
    weight: float
    children: tuple[Node, ...] = ()


def parent(name: str, children: list[Node]) -> Node:
    """A node that weighs as much as its children together."""
    return Node(name, sum(c.weight for c in children), tuple(children))


def even_tree(regions: int, racks: int, shards: int) -> Node:
    """A tree of equal shards, numbered from 0: ``shards`` in each of ``racks`` racks in each of ``regions`` regions."""
    number = iter(range(regions * racks * shards))
    return parent("all", [
        parent(f"region-{r}", [
            parent(f"region-{r}/rack-{k}", [Node(str(next(number)), 1.0) for _ in range(shards)])
            for k in range(racks)])
        for r in range(regions)])


def with_new_shard(tree: Node, number: int, weight: float = 1.0) -> Node:
    """``tree`` and one more shard, in a region of its own, so that all rows that move go to it."""
    shard = Node(str(number), weight)
    return parent(tree.name, [*tree.children, parent(f"region-of-{number}", [parent(f"rack-of-{number}", [shard])])])


def _draw(key: Column, child: Node) -> Column:
    """An exponential random number of rate ``child.weight``, fixed by ``key`` and the child's name."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(child.name)), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
    return -F.log(uniform) / F.lit(child.weight)


def assign_shard(rows: DataFrame, key: str, tree: Node, name: str) -> DataFrame:
    """``rows`` with a column ``name``: the number of the shard that ``key`` reaches in ``tree``.

    A null key is a key like any other. The column ``name`` holds the node reached so far on the
    way down, so that each level is drawn once.
    """
    rows, level = rows.withColumn(name, F.lit(tree.name)), [tree]
    while level := [node for node in level if node.children]:
        chosen = F
        for node in level:
            draws = [F.struct(_draw(F.col(key), c).alias("draw"), F.lit(c.name).alias("name")) for c in node.children]
            chosen = chosen.when(F.col(name) == node.name, (F.least(*draws) if len(draws) > 1 else draws[0])["name"])
        rows = rows.withColumn(name, chosen)
        level = [c for node in level for c in node.children]
    return rows.withColumn(name, F.col(name).cast("int"))


def number_rows(rows: DataFrame, group: str, order: list[str], name: str, buckets: int = 256) -> DataFrame:
    """``rows`` with a column ``name``: numbers from 0 without gaps within each ``group``.

    Each group is split by the hash of ``order`` into buckets, numbered one after the other, so no
    task gets a whole group. ``rows`` is read twice and should be a stored table.
    """
    split = rows.withColumn("bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = split.groupBy(group, "bucket").count().select(
        group, "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy(group, "bucket").orderBy(*order)
    # At most one row per group and bucket, so the broadcast is bounded by the two numbers.
    return (split.withColumn(name, F.row_number().over(within) - 1)
            .join(F.broadcast(starts), [group, "bucket"])
            .withColumn(name, F.col("start") + F.col(name)).drop("bucket", "start"))


def shard_rows(docs: DataFrame, tree: Node, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` with its shard in ``tree``, which has the shards 0 to ``shards`` - 1.

    Only the key and the tree decide, so rows that repeat a key share a shard. ``grown_shard`` is the shard once one more
    has been added by :func:`with_new_shard`. A null text has no bytes and the checksum of an
    empty one. Other columns are ignored. An empty table gives no rows.

    Returns ``key``, ``size`` (UTF-8 bytes and 16 for the row), ``text_crc32``, ``law``
    (``key``), ``shard``, ``slot`` (position in the shard) and ``grown_shard``.
    """
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(F.col(key).alias("key"), (F.octet_length(content) + 16).cast("long").alias("size"),
                       F.crc32(content).alias("text_crc32"), F.lit("key").alias("law"))
    rows = assign_shard(rows, "key", tree, "shard")
    rows = store(assign_shard(rows, "key", with_new_shard(tree, shards), "grown_shard"), "shards")
    return number_rows(rows, "shard", ["key", "text_crc32", "size"], "slot").select(
        F.col("key").alias(key), "size", "text_crc32", "law", "shard", "slot", "grown_shard")
