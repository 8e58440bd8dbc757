"""Benchmark decontamination using candidate retrieval followed by n-gram overlap verification.

Benchmark items are indexed with BM25 over word bigrams, and every passage of every document is run
as a query. For each retrieved item, the words around the passage are compared with the item's
question and answer. Matching ignores case and punctuation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from matchlake.llm.bm25 import Bm25Index
from matchlake.llm.placement import broadcast_if_small
from matchlake.llm.ragged import segment_ids, concat_ranges
from matchlake.llm.tasks import split_batches, broadcast_model, select_texts, whole_text
from matchlake.llm.words import alphabet, split_alphabet_words, hash_ngrams
from matchlake.session import materialize

_TERM_WORDS = 2

_LEAKS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds that determine whether a document leaks a benchmark item.

    Passages are sliding windows of ``2 * stride`` words with a step of ``stride``. Long items are
    indexed in chunks of at most ``stride`` words, so a copied chunk always fits within a passage.
    The passage must reach ``min_score`` times the chunk's BM25 score against itself.

    The *overlap* of a question or answer is the fraction of its words covered by n-grams of
    ``run_words`` words found near the passage; a shorter field must match in full. Fields with at
    least ``min_overlap`` must have ``min_words`` covered words in total, since smaller matches often
    occur by chance. A short answer alone is therefore not a leak, nor is an item shorter than
    ``min_words``. A match of ``quoted_words`` consecutive words is a leak regardless of the
    fraction of the item it covers.
    """

    stride: int = 64
    min_score: float = 0.15
    run_words: int = 5
    min_overlap: float = 0.5
    min_words: int = 8
    quoted_words: int = 13


class _BenchmarkIndex:
    """Tokenized benchmark items and their BM25 index."""

    def __init__(self, items: pa.Table, rule: LeakRule, word_characters: np.ndarray):
        self._rule = rule
        self._word_characters = word_characters
        items = items.sort_by([(name, "ascending") for name in items.column_names])
        self._ids = items["item_id"].to_pylist()
        self._items = list(
            zip(*(self._words(items[name]) for name in items.column_names[1:]))
        )
        if items.num_columns == 2:
            self._items = [
                np.split(words, [len(words) * 2 // 3]) for words, in self._items
            ]
        entries, self._item_of_entry = [], []
        for item_idx, item in enumerate(self._items):
            words = np.concatenate(item)
            if len(words) >= rule.min_words:
                chunks = np.array_split(words, -(-len(words) // rule.stride))
                entries += [hash_ngrams(chunk, _TERM_WORDS) for chunk in chunks]
                self._item_of_entry += [item_idx] * len(chunks)
        self._index = Bm25Index.build(
            np.concatenate([np.zeros(0, np.uint64), *entries]),
            np.array([len(terms) for terms in entries], np.int64),
        )

    def _words(self, texts: pa.ChunkedArray) -> list[np.ndarray]:
        words = split_alphabet_words(texts, self._word_characters)
        return np.split(words.hashes(), words.offsets[1:])[:-1]

    def leaks_in(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the metrics of the best passage for each leaking (document, item) pair."""
        stride = self._rule.stride
        words = split_alphabet_words(batch["text"], self._word_characters)
        hashes = words.hashes()
        passage_counts = np.maximum(-(-words.per_text() // stride) - 1, 1)
        passage_rows = segment_ids(passage_counts)
        starts = words.offsets[passage_rows] + stride * concat_ranges(0, passage_counts)
        ends = np.minimum(starts + 2 * stride, words.offsets[passage_rows + 1])
        term_ends = np.maximum(ends - _TERM_WORDS + 1, starts)
        terms = hash_ngrams(hashes, _TERM_WORDS)

        best = {}
        for hit, entry, score in self._index.search(
            terms, starts, term_ends, self._rule.min_score
        ):
            row, item = int(passage_rows[hit]), self._item_of_entry[entry]
            item_length = sum(map(len, self._items[item]))
            start = max(starts[hit] - item_length, words.offsets[row])
            end = min(ends[hit] + item_length, words.offsets[row + 1])
            if overlaps := self._verify(item, hashes[start:end]):
                best[row, item] = max(
                    best.get((row, item), ()), (min(score, 1.0), *overlaps)
                )
        doc_ids = batch["doc_id"].to_pylist()
        rows = [
            (doc_ids[row], self._ids[item], *metrics)
            for (row, item), metrics in best.items()
        ]
        return pa.RecordBatch.from_pylist(
            [dict(zip(_LEAKS_SCHEMA.names, row)) for row in rows], _LEAKS_SCHEMA
        )

    def _verify(self, item: int, context: np.ndarray) -> list[float] | None:
        """Return the question and answer overlaps if the match is a leak, otherwise None."""
        rule, overlaps, total_covered = self._rule, [], 0
        for field in self._items[item]:
            covered = _count_covered_words(
                field, context, max(min(rule.run_words, len(field)), 1)
            )
            overlaps.append(covered / max(len(field), 1))
            total_covered += covered * (overlaps[-1] >= rule.min_overlap)
        if total_covered >= rule.min_words:
            return overlaps
        item_words = np.concatenate(self._items[item])
        is_quoted = any(overlaps) and _count_covered_words(
            item_words, context, rule.quoted_words
        )
        return overlaps if is_quoted else None


def _count_covered_words(words: np.ndarray, context: np.ndarray, n: int) -> int:
    """Count the ``words`` covered by an n-gram that also occurs in ``context``."""
    is_match = np.isin(hash_ngrams(words, n), hash_ngrams(context, n), kind="sort")
    return int(np.minimum(np.diff(np.flatnonzero(is_match), prepend=-n), n).sum())


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = 16 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``score``, ``question_overlap`` and ``answer_overlap`` per leak.

    ``items`` has an integer ``item_id``, and either ``question`` and ``answer`` or a single ``text``
    column. A text is treated as a completion task whose answer is the last third of its words.

    Each index covers about ``index_bytes`` of items and is about 15 times that size when broadcast.
    Larger benchmarks are hash-partitioned into several indexes, each with its own term statistics
    and its own scan of the documents. Document text is never shuffled or truncated.

    Null or empty documents and items never match. Rows are processed independently: null ids and
    duplicate rows, in either documents or items, produce output like any other row.
    """
    text_cols = (
        ["question", "answer"]
        if {"question", "answer"} <= set(items.columns)
        else ["text"]
    )
    items = items.select(
        col("item_id").cast("bigint"), *map(whole_text, text_cols)
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length(concat(*text_cols)) + 8)).first()[0] or 0
    num_shards = total_bytes // index_bytes + 1
    shard_id = pmod(xxhash64(*items.columns), lit(num_shards))
    shard_leaks = [
        _search_for_leaks(docs, items.where(shard_id == i), rule)
        for i in range(num_shards)
    ]
    return reduce(DataFrame.union, shard_leaks)


def _search_for_leaks(docs: DataFrame, items: DataFrame, rule: LeakRule) -> DataFrame:
    index_bc = broadcast_model(
        docs.sparkSession, _BenchmarkIndex(items.toArrow(), rule, alphabet("LMN"))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(index_bc.value.leaks_in, split_batches(batches))

    return select_texts(docs).mapInArrow(
        search_partition, from_arrow_schema(_LEAKS_SCHEMA)
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and a ``find_leaks`` summary for every row.

    ``n_items`` counts the leaked items. ``score``, ``question_overlap`` and ``answer_overlap`` come
    from the best match, and are 0 for a clean document. Rows with the same id, including null, are
    evaluated together. If ``items`` is empty, every document is clean. Empty ``docs`` produces an
    empty result.
    """
    metric_cols = _LEAKS_SCHEMA.names[2:]
    leak_summary = (
        find_leaks(docs, items, rule)
        .groupBy(col("doc_id").alias("leaking_id"))
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            F.max(struct(*metric_cols)).alias("best"),
        )
    )
    doc_ids = docs.select(col("doc_id").cast("bigint"))
    return doc_ids.join(leak_summary, expr("doc_id <=> leaking_id"), "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        *(f"nvl(best.{name}, 0) AS {name}" for name in metric_cols),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    contaminated_ids = materialize(
        find_leaks(docs, items, rule).select("doc_id").distinct()
    )
    return docs.alias("doc").join(
        broadcast_if_small(contaminated_ids).alias("leak"),
        expr("doc.doc_id <=> leak.doc_id"),
        "left_anti",
    )
