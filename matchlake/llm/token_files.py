"""Tokenised corpus storage: Stream VByte-encoded frequency ranks, in shards sorted by document id.

The most frequent token has rank 0, so the top 256 tokens take one data byte each. Folder layout:

- ``shards/shard=N``: ``doc_id``, ``offset`` (token offset within the shard), ``n_tokens``, and the
  ``control`` and ``data`` bytes of the ranks. Parquet is only a container for the two byte streams,
  providing atomic task commits on any storage backend and letting readers seek to a document.
- ``ranks``: ``rank``, ``token_id`` and ``count`` for every token id in the corpus.
- ``index``: ``shard``, ``start`` (its global token offset), ``n_tokens`` and ``n_docs``. The index
  is written last, so a folder without one is incomplete.
"""

from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from tokenizers import Tokenizer

from matchlake.functions.json_values import json_literal
from matchlake.llm import stream_vbyte
from matchlake.llm.encoder import Encoder
from matchlake.llm.placement import (
    SAMPLES_PER_RANGE,
    choose_range_bounds,
    find_range_index,
)
from matchlake.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    batch_slices,
    to_binary,
)
from matchlake.llm.tasks import split_batches, init_per_worker, select_texts
from matchlake.session import create_local_df, staged

_SHARDS_SCHEMA = "doc_id bigint, offset bigint, n_tokens bigint, control binary, data binary, shard int"
_RANKS_SCHEMA = "rank int, token_id bigint, count bigint"
_INDEX_SCHEMA = "shard int, start bigint, n_tokens bigint, n_docs bigint"

_BATCH_TOKENS = 1 << 18


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int = 1 << 27,
) -> None:
    """Tokenise each full text, append ``eos_id``, and write a new ``folder`` in ``doc_id`` order.

    Texts are tokenised once, and only the compressed tokens are shuffled. Shards hold about
    ``shard_tokens`` tokens, or fewer if needed to produce one shard per shuffle partition.

    A null or empty text is encoded as just ``eos_id``. Every row is written: null ids sort first,
    and rows with duplicate ids are adjacent, ordered by content. Empty input gives an empty index.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = (
        max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    id_type = np.min_scalar_type(vocab_size - 1)
    tokens = _tokenize(docs, tokenizer_json, eos_id, id_type)
    with staged(tokens, compression="zstd") as tokens:
        ranked = _rank_tokens_by_frequency(tokens, vocab_size, id_type)
        _write_small_table(spark, ranked, _RANKS_SCHEMA, f"{folder}/ranks")
        id_to_rank = np.zeros(vocab_size, np.uint32)
        id_to_rank[[token_id for _, token_id, _ in ranked]] = np.arange(len(ranked))

        total_tokens = sum(count for _, _, count in ranked)
        n_shards = max(
            -(-total_tokens // shard_tokens),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        shard_col = _assign_shard(tokens, total_tokens, n_shards)
        offset_window = (
            Window.partitionBy("shard")
            .orderBy("doc_id", "data", "control")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        (
            _compress_tokens(tokens, id_to_rank, id_type)
            .withColumn("shard", shard_col)
            .repartitionById(n_shards, "shard")
            .withColumn(
                "offset", coalesce(F.sum("n_tokens").over(offset_window), lit(0))
            )
            .sortWithinPartitions("shard", "doc_id", "data", "control")
            .write.partitionBy("shard")
            .option("parquet.enable.dictionary", "false")
            .parquet(f"{folder}/shards", compression="none")
        )
        sizes = tokens.groupBy(shard_col.alias("shard")).agg(
            F.sum("n_tokens"), F.count("*")
        )
        sizes = sorted(sizes.collect())
    starts = accumulate((n_tokens for _, n_tokens, _ in sizes), initial=0)
    index = [
        (shard_id, start, *size) for (shard_id, *size), start in zip(sizes, starts)
    ]
    _write_small_table(spark, index, _INDEX_SCHEMA, f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for every document in ``folder``.

    ``start`` is the document's global token offset. ``ids`` holds the original token ids as
    little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``.
    """
    index = dict(
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{folder}/index")["shard", "start"]
        .collect()
    )
    starts = [index.get(shard_id) for shard_id in range(max(index, default=0) + 1)]
    ranks = (
        spark.read.schema(_RANKS_SCHEMA)
        .parquet(f"{folder}/ranks")
        .toArrow()
        .sort_by("rank")
    )
    rank_to_id = ranks["token_id"].to_numpy().astype("<u4")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, lengths in _split_batches_by_tokens(batches):
            ids = rank_to_id.take(
                stream_vbyte.decode(batch["control"], batch["data"], lengths)
            )
            metadata = batch.select(["doc_id", "start", "n_tokens"])
            yield metadata.append_column(
                "ids", to_binary(ids, lengths_to_offsets(lengths))
            )

    start = json_literal(starts, "array<bigint>")[col("shard")] + col("offset")
    return (
        spark.read.schema(_SHARDS_SCHEMA)
        .parquet(f"{folder}/shards")
        .select("doc_id", start.alias("start"), "n_tokens", "control", "data")
        .mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
    )


def _tokenize(
    docs: DataFrame, tokenizer_json: str, eos_id: int, id_type: np.dtype
) -> DataFrame:
    encoder = init_per_worker(docs.sparkSession, Encoder, tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids, lengths = encoder.value.encode(batch["text"])
            ids = np.insert(ids.astype(id_type), np.cumsum(lengths), eos_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": lengths + 1,
                    "ids": to_binary(ids, lengths_to_offsets(lengths + 1)),
                }
            )

    return select_texts(docs).mapInArrow(
        tokenize, "doc_id bigint, n_tokens bigint, ids binary"
    )


def _split_batches_by_tokens(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        lengths = batch["n_tokens"].to_numpy()
        for rows in batch_slices(lengths, _BATCH_TOKENS):
            yield batch[rows], lengths[rows]


def _rank_tokens_by_frequency(
    tokens: DataFrame, vocab_size: int, id_type: np.dtype
) -> list[tuple]:
    """Return (rank, token id, count) for each token that occurs, breaking ties by token id."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch, _ in _split_batches_by_tokens(batches):
            counts += np.bincount(
                from_binary(batch["ids"])[0].view(id_type), minlength=vocab_size
            )
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"token_id": seen_ids, "count": counts[seen_ids]})

    counts = tokens.mapInArrow(count_ids, "token_id bigint, count bigint")
    counts = counts.groupBy("token_id").sum("count").collect()
    return [
        (rank, *row)
        for rank, row in enumerate(sorted(counts, key=lambda r: (-r[1], r[0])))
    ]


def _assign_shard(tokens: DataFrame, total_tokens: int, n_shards: int) -> Column:
    """Range-partition ``doc_id`` into token-balanced shards, using a size-weighted sample."""
    tokens_per_sample = max(total_tokens // (SAMPLES_PER_RANGE * n_shards), 1)
    is_sampled = pmod(xxhash64("doc_id"), lit(tokens_per_sample)) < col("n_tokens")
    sample = (
        tokens.filter(is_sampled)
        .select("doc_id")
        .dropna()
        .distinct()
        .toArrow()["doc_id"]
    )
    bounds = choose_range_bounds(np.sort(sample.to_numpy()).tolist(), n_shards)
    return find_range_index(
        col("doc_id"), json_literal(bounds, "array<bigint>"), len(bounds)
    )


def _compress_tokens(
    tokens: DataFrame, id_to_rank: np.ndarray, id_type: np.dtype
) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, lengths in _split_batches_by_tokens(batches):
            ranks = id_to_rank.take(from_binary(batch["ids"])[0].view(id_type))
            control, data = stream_vbyte.encode(ranks, lengths)
            metadata = batch.select(["doc_id", "n_tokens"])
            yield metadata.append_column("control", control).append_column("data", data)

    return tokens.mapInArrow(
        encode, "doc_id bigint, n_tokens bigint, control binary, data binary"
    )


def _write_small_table(
    spark: SparkSession, rows: list[tuple], schema: str, path: str
) -> None:
    create_local_df(spark, rows, schema).coalesce(1).write.parquet(path)
