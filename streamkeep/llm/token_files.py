"""Corpora as files of compressed token ids, in the order of the documents' keys.

A file's rows are segments of whole documents, about ``SEGMENT`` ids each. A segment holds its documents'
keys and lengths and their ids as blocks of :mod:`streamkeep.llm.id_coder`, which carry checksums and decode
alone. Spark writes the files and commits them whole, so they work on any storage that the cluster shares.
"""

from __future__ import annotations

from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamkeep.llm.hashed_words import pieces
from streamkeep.llm.id_coder import decode, encode
from streamkeep.llm.vocabulary import load_tokenizer, token_ids

#: Ids per segment. A segment ends with the document that reaches it.
SEGMENT = 6_000_000
#: Bytes of text, or one text, whose words are looked up together.
TOGETHER = 32 << 10


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id",
                 text: str = "text") -> None:
    """Write the token ids of every row of ``docs``, each followed by ``end_id``, to new files in ``path``.

    Rows are in ascending order of ``key``, null keys first, and rows that repeat a key in the order of their texts. A null
    text counts as empty and has the end id only. Other columns are ignored; an empty table gives files without segments.
    """
    if load_tokenizer(tokenizer).get_vocab_size(with_added_tokens=True) > 1 << 16:
        raise ValueError("token ids need more than 16 bits")
    kind = docs.schema[key].dataType.simpleString()
    stop = np.uint32(end_id).tobytes()

    def segments(batches):
        known, part, first = token_ids(tokenizer), TaskContext.get().partitionId(), 0
        keys, texts, waiting = [], [], 0

        def segment():
            ids = np.frombuffer(b"".join(texts), np.uint32).astype(np.uint16)
            return pa.RecordBatch.from_pylist([{
                "part": part, "first": first, "keys": keys, "lengths": [len(t) // 4 for t in texts], "blocks": encode(ids)}],
                schema=pa.schema([("part", pa.int32()), ("first", pa.int64()), ("keys", pa.list_(key_type)),
                                  ("lengths", pa.list_(pa.int64())), ("blocks", pa.list_(pa.binary()))]))

        for batch in batches:
            key_type = batch.schema.field(0).type
            for group in pieces(batch, 1, TOGETHER):
                words = [t.split() for t in group.column(1).to_pylist()]
                found = iter(known.values_of(list(chain.from_iterable(words))))
                for k, n in zip(group.column(0).to_pylist(), map(len, words)):
                    ids = b"".join(islice(found, n)) + stop
                    keys.append(k)
                    texts.append(ids)
                    waiting += len(ids) // 4
                    if waiting >= SEGMENT:
                        yield segment()
                        first, keys, texts, waiting = first + waiting, [], [], 0
        if keys:
            yield segment()

    ordered = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    (ordered.repartitionByRange("key").sortWithinPartitions("key", "text")
     .mapInArrow(segments, f"part int, first long, keys array<{kind}>, lengths array<long>, blocks array<binary>")
     .write.parquet(path))


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Documents of the files in ``path``: ``key``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before this one; ``ids`` are little-endian unsigned 32-bit integers. A
    damaged block raises an error.
    """
    files = spark.read.parquet(path)
    kind = files.schema["keys"].dataType.elementType.simpleString()

    def documents(batches):
        for batch in batches:
            for row in range(len(batch)):
                part, first, keys, lengths, blocks = (c[row] for c in batch.columns)
                lengths = lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                ids = decode(blocks.as_py(), int(ends[-1])).astype("<u4")
                for at in range(0, len(lengths), 2_000):
                    end, size = ends[at:at + 2_000], lengths[at:at + 2_000]
                    begin = end - size
                    offsets = np.r_[0, np.cumsum(size * 4)]
                    data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(end), [
                        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids[begin[0]:end[-1]])])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(end), part.as_py(), np.int32)), keys.values.slice(at, len(end)),
                         pa.array(begin + first.as_py()), pa.array(size), data.cast(pa.binary())],
                        ["part", "key", "start", "n_tokens", "ids"])

    # One row per file part, so the window and the broadcast stay small.
    totals = files.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    read = files.select("part", "first", "keys", "lengths", "blocks").mapInArrow(
        documents, f"part int, key {kind}, start long, n_tokens long, ids binary")
    return read.join(F.broadcast(offsets), "part").select(
        F.col("key").alias(key), (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids")
