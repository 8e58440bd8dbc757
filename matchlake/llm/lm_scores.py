"""Document likelihood scoring with a context-mixing model and a unigram baseline."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from matchlake.llm.context_mixing import (
    ContextModel,
    ContextConfig,
    train_context_model,
)
from matchlake.llm.ragged import lengths_to_offsets, segment_sums
from matchlake.llm.tasks import split_batches, broadcast_model, select_texts
from matchlake.llm.words import split_words
from matchlake.session import materialize, staged

# Number of words a task buffers before emitting partial counts.
_WORDS_PER_COUNT = 4_000_000

_BATCH_BYTES = 4 << 20

_PARTIAL_SCORES_SCHEMA = """
    doc_id bigint, held_out boolean, n_words bigint, n_common bigint, common_sum double,
    rare array<bigint>, bits double, n_bytes bigint
"""


def score_documents(
    docs: DataFrame,
    held_out: Column,
    context_config: ContextConfig = ContextConfig(),
    max_broadcast_words: int = 1_000_000,
) -> DataFrame:
    """Train both models on all rows that are not ``held_out``, then score every text in full.

    Texts are tokenized into ASCII-lowercased words plus an end-of-text token. Each output row has:

    - ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training) and
      ``train_tokens`` (total tokens in the training set).
    - ``base_score``: the log10 probability under a unigram model with add-one smoothing.
    - ``score`` and ``bits_per_byte``: the log10 probability under the context-mixing model, and the
      code length per byte, counting the words, their trailing spaces and the end-of-text token.

    Counts for the ``max_broadcast_words`` most frequent words are broadcast. All other words are
    looked up with a join, which therefore has no hot keys. This setting does not affect the scores.

    A null or empty text has only the end-of-text token. A null ``held_out`` is treated as false.
    Rows are scored independently, and training rows are not deduplicated. With no training rows,
    every baseline probability is 1 and every byte costs 8 bits. Empty input produces an empty
    result.
    """
    texts = select_texts(docs, coalesce(held_out, lit(False)).alias("held_out"))
    train_df = texts.where("NOT held_out")
    n_train_docs = train_df.count()
    with staged(_count_words(train_df)) as word_counts:
        histogram = sorted(word_counts.groupBy("count").count().collect(), reverse=True)
        train_tokens = (
            sum(count * n_words for count, n_words in histogram) + n_train_docs
        )
        vocab_size = sum(n_words for _, n_words in histogram) + (n_train_docs > 0)
        is_common = col("count") >= _find_common_word_threshold(
            histogram, max_broadcast_words
        )
        model = train_context_model(train_df, context_config)
        partial_scores = _compute_partial_scores(
            texts, word_counts.where(is_common).toArrow(), model
        )
        with staged(
            partial_scores.withColumn("row", monotonically_increasing_id())
        ) as partial_scores:
            rare_scores = (
                partial_scores.select("row", explode("rare").alias("word"))
                .join(word_counts.where(~is_common), "word")
                .groupBy("row")
                .agg(
                    F.count("*").alias("n_rare"),
                    expr("sum(log10(count + 1)) AS rare_sum"),
                )
            )
            log_count_sum = expr("common_sum + nvl(rare_sum, 0)") + math.log10(
                n_train_docs + 1
            )
            n_tokens = col("n_words") + 1
            base_score = log_count_sum - n_tokens * math.log10(
                train_tokens + vocab_size + 1
            )
            return materialize(
                partial_scores.join(rare_scores, "row", "left").select(
                    "doc_id",
                    "held_out",
                    n_tokens.alias("n_tokens"),
                    (expr("n_common + nvl(n_rare, 0)") + int(n_train_docs > 0)).alias(
                        "n_known"
                    ),
                    lit(train_tokens).cast("bigint").alias("train_tokens"),
                    base_score.alias("base_score"),
                    (-col("bits") * math.log10(2)).alias("score"),
                    (col("bits") / col("n_bytes")).alias("bits_per_byte"),
                )
            )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_hashes(hashes: list[np.ndarray]) -> pa.RecordBatch:
        words, counts = np.unique(
            np.concatenate(hashes).view(np.int64), return_counts=True
        )
        return pa.record_batch({"word": words, "count": counts})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in split_batches(batches):
            buffer.append(split_words(batch["text"]).hashes())
            if sum(map(len, buffer)) >= _WORDS_PER_COUNT:
                yield count_hashes(buffer)
                buffer = []
        if buffer:
            yield count_hashes(buffer)

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word bigint, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _find_common_word_threshold(histogram: list[tuple[int, int]], limit: int) -> int:
    """Return the lowest count reached by at most ``limit`` words, given descending (count, n_words)."""
    for count, n_words in histogram:
        limit -= n_words
        if limit < 0:
            return count + 1
    return 0


def _compute_partial_scores(
    texts: DataFrame, common_counts: pa.Table, model: ContextModel
) -> DataFrame:
    """Compute map-side scores for each text and list the ``rare`` words whose counts need a join."""
    models_bc = broadcast_model(
        texts.sparkSession,
        (
            pd.Index(common_counts["word"].to_numpy()),
            np.append(np.log10(common_counts["count"].to_numpy() + 1), 0),
            model,
        ),
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, log_counts, context_model = models_bc.value
        for batch in split_batches(batches, _BATCH_BYTES):
            words = split_words(batch["text"])
            hashes = words.hashes().view(np.int64)
            word_ids = vocabulary.get_indexer(hashes)
            n_rare = segment_sums(word_ids < 0, words.offsets)
            bits, n_bytes = context_model.code_lengths(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_words": words.per_text(),
                    "n_common": words.per_text() - n_rare,
                    "common_sum": segment_sums(log_counts[word_ids], words.offsets),
                    "rare": pa.ListArray.from_arrays(
                        lengths_to_offsets(n_rare), hashes[word_ids < 0]
                    ),
                    "bits": bits,
                    "n_bytes": n_bytes,
                }
            )

    return texts.mapInArrow(score_partition, _PARTIAL_SCORES_SCHEMA)
