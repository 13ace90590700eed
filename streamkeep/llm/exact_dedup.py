"""Exact deduplication by naming fixed-size blocks.

Texts are cut into blocks. Sorting the distinct blocks gives each an integer name, and adjacent
names are then named in pairs until one name is left per document. Two documents share that name
exactly if their texts are equal, whatever any hash function does.

Only the distinct blocks are shuffled with their bytes, after copies have been combined where
they are read. A hash leads a document's block back to its name. Hashes that stand for more than
one block are found, and those blocks are looked up by their bytes instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkeep.llm.tables import store

#: Characters that play no part in equality: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def _blocks(content: str, size: int) -> Column:
    """Array of the ``size``-byte blocks of the binary column ``content``; one empty block if it is empty."""
    last = F.greatest(F.octet_length(content) - 1, F.lit(0))
    starts = F.sequence(F.lit(0), (last / size).cast("int"))
    return F.transform(starts, lambda i: F.substring(F.col(content), i * size + 1, F.lit(size)))


def _numbered(distinct: DataFrame, *by: str) -> DataFrame:
    """``distinct`` with an integer ``name`` per row: the task's number and the rank in its sorted rows."""
    return distinct.sortWithinPartitions(*by).withColumn("name", F.monotonically_increasing_id())


def _block_names(content: DataFrame, size: int, hash_of: Callable[[Column], Column]) -> tuple[DataFrame, list[int]]:
    """Names of all distinct blocks as (hash, bytes, name), and the hashes that several blocks share.

    ``bytes`` is null except for blocks with a shared hash.
    """
    distinct = content.select(F.explode(_blocks("content", size)).alias("block")).distinct()
    names = store(_numbered(distinct, "block").select(
        hash_of(F.col("block")).alias("hash"), F.lit(None).cast("binary").alias("bytes"), "name"), "block-names")
    shared = [r["hash"] for r in names.groupBy("hash").count().where("count > 1").select("hash").collect()]
    if shared:
        hashed = distinct.withColumn("hash", hash_of(F.col("block"))).where(F.col("hash").isin(shared))
        exact = _numbered(hashed, "block").select("hash", F.col("block").alias("bytes"), (-1 - F.col("name")).alias("name"))
        names = store(names.where(~F.col("hash").isin(shared)).unionByName(exact), "block-names")
    return names, shared


def _name_pairs(units: DataFrame, blocks: int) -> DataFrame:
    """One name per row from the names of its blocks, naming adjacent pairs until a single one is left."""
    while blocks > 1:
        pairs = store(units.groupBy("row", F.expr("position div 2").alias("position")).agg(
            F.max(F.when(F.col("position") % 2 == 0, F.col("name"))).alias("left"),
            F.max(F.when(F.col("position") % 2 == 1, F.col("name"))).alias("right")), "pairs")
        names = store(_numbered(pairs.select("left", "right").distinct(), "left", "right"), "pair-names")
        same = (pairs["left"] == names["left"]) & pairs["right"].eqNullSafe(names["right"])
        units = pairs.join(names, same).select("row", "position", "name")
        blocks = (blocks + 1) // 2
    return units.select("row", "name")


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", block_bytes: int = 32_768,
                hash_of: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Every row of ``docs`` with the row that stays for its text.

    Texts are equal if they are identical without white space. Of equal texts, the one with the
    most code points stays, then the smallest ``key`` (a null key last); if such rows repeat a
    key too, one of them stays. A null text counts as empty, and all empty texts are equal. Other
    columns are ignored. An empty table gives no rows. Keys are numbers.

    Returns ``key``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the text without
    white space).
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    content = docs.select(F.col(key).alias("key"), F.char_length(whole).alias("chars"),
                          F.translate(whole, WHITE_SPACE, "").cast("binary").alias("content"))
    names, shared = _block_names(content.select("content"), block_bytes, hash_of)

    def reference(block: Column) -> Column:
        hashed = hash_of(block)
        known = F.when(hashed.isin(shared), block) if shared else F.lit(None).cast("binary")
        return F.struct(hashed.alias("hash"), known.alias("bytes"))

    rows = store(content.select(
        F.monotonically_increasing_id().alias("row"), "key", "chars", F.sha2("content", 256).alias("text_sha256"),
        F.transform(_blocks("content", block_bytes), reference).alias("blocks")), "rows")
    units = rows.select("row", F.size("blocks").alias("n"), F.posexplode("blocks").alias("position", "block"))
    same = (units["block.hash"] == names["hash"]) & units["block.bytes"].eqNullSafe(names["bytes"])
    units = units.join(names, same).select("row", "n", "position", "name")

    longest = rows.agg(F.max(F.size("blocks"))).first()[0] or 1
    named = units.where("n = 1").select("row", F.lit(0).alias("level"), "name")
    if longest > 1:
        paired = _name_pairs(units.where("n > 1").drop("n"), longest)
        named = named.unionByName(paired.select("row", F.lit(1).alias("level"), "name"))
    identified = store(rows.drop("blocks").join(named, "row"), "identities")

    # Groups are stored before rows are joined with them, so that Spark can split the rows of a large one.
    groups = store(identified.groupBy("level", "name").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.max(F.struct("chars", (-F.col("key")).alias("order"), (-F.col("row")).alias("row"), "key")).alias("best")), "groups")
    return identified.join(groups, ["level", "name"]).select(
        F.col("key").alias(key), F.col("best.key").alias("keep_id"), "group_size",
        (F.col("row") == -F.col("best.row")).alias("kept"), "text_sha256")
