"""Token counts of whole texts by a two-tier lookup, without a shuffle of words.

The first tier is a table of the token counts of frequent words, broadcast to every worker: the words in the tokenizer's own
vocabulary. The second is each worker's own cache, filled by encoding the words that the table lacks. The
table only saves time: every word of every text is counted, whichever tier knows it.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkeep.llm.vocabulary import LONGEST_KEPT_WORD, load_tokenizer, word_encoder
from streamkeep.llm.vocabulary import token_counts as known_counts


def frequent_word_counts(tokenizer: str) -> dict[bytes, int]:
    """Token counts of the words that the vocabulary of ``tokenizer`` holds, being frequent where it was trained."""
    loaded = load_tokenizer(tokenizer)
    end = getattr(loaded.model, "end_of_word_suffix", None) or ""
    texts = loaded.decode_batch([[i] for i in range(loaded.get_vocab_size())])
    words = {t.removesuffix(end).strip().encode() for t in texts if len(t.split()) == 1 and t.endswith(end) and "\ufffd" not in t}
    words = [w for w in words if len(w) <= LONGEST_KEPT_WORD]
    return {w: len(ids) // 4 for w, ids in zip(words, word_encoder(tokenizer)(words))}


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                 limit: int = 2048) -> DataFrame:
    """``key``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every row of ``docs``.

    ``tokenizer`` is the path of a tokenizer file, readable on every worker, whose tokens never
    cross white space. Counts are those of the tokenizer on the whole text, without begin, end
    or padding tokens. A null text counts as empty, with 0 bytes and tokens; repeated rows and
    null keys are returned as they are; other columns are ignored; an empty table gives no rows.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_word_counts(tokenizer))
    kind = docs.schema[key].dataType

    def count(batches):
        known = known_counts(tokenizer).keep(frequent.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()),
                 pa.array((sum(known.values_of(t.split())) for t in texts), pa.int64())],
                ["key", "n_bytes", "n_tokens"])

    return (docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
            .mapInArrow(count, f"key {kind.simpleString()}, n_bytes long, n_tokens long")
            .select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
