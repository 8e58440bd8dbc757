"""A bitwise context-mixing language model based on the PAQ compressors (Mahoney, 2005).

For each context order, the preceding bytes are hashed to a slot that counts the nibbles following
that context in the training data, so each slot predicts four bits. A logistic mixer sums the
predicted log-odds using weights gated by the number of contexts seen in training, and an adaptive
probability map (APM) refines the result. The weights and APM are reset for each text and updated
online: each chunk is predicted before it is learned from. A text's cost is therefore a true code
length, and depends only on that text and the training data.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from matchlake.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    segment_ids,
    batch_slices,
    concat_ranges,
    segment_sums,
    to_binary,
)
from matchlake.llm.tasks import split_batches, select_texts
from matchlake.llm.words import (
    ASCII_FOLD,
    GOLDEN_GAMMA,
    SPACE,
    eight_byte_windows,
    translate_bytes,
)

# A byte that never occurs in UTF-8. It terminates a text and pads the context before its start.
_END_MARKER = b"\xff"
_MAX_CONTEXT_BYTES = 7

# Log-odds are quantized to one byte in steps of 1/12. The prior smooths both counts of each bit.
_ODDS_UNIT = 1 / 12
_PRIOR_COUNT = 0.4

# Counts are aggregated per stripe of slots in two stages: within groups of tasks, then globally.
_STRIPE_SLOTS = 1 << 13
_TASKS_PER_SUM = 1024

# The interval between online updates starts at 32 bytes and grows to at most 1,024 bytes.
_FIRST_STEP, _LAST_STEP = 32, 1024
_MIXER_RATE = 0.3
_MAP_RATE = 2.0
_LARGEST_CHANGE = 0.15
_MAP_LEVELS = 16

# Bytes per prediction batch, small enough to fit in the CPU cache.
_BATCH_BYTES = 6144

_COUNTS_SCHEMA = "stripe int, cells binary, counts binary"


@dataclass(frozen=True)
class ContextConfig:
    """Context orders (lengths in bytes), each with a hash table of ``2 ** slot_bits`` slots.

    The model uses 65 bytes per slot regardless of corpus size, or 34 MB with the defaults.
    """

    orders: tuple[int, ...] = (1, 2, 3, 4)
    slot_bits: int = 17

    def __post_init__(self):
        if not all(1 <= order <= _MAX_CONTEXT_BYTES for order in self.orders):
            raise ValueError(f"A context has 1 to {_MAX_CONTEXT_BYTES} bytes.")
        if not _STRIPE_SLOTS <= 1 << self.slot_bits <= 1 << 22:
            raise ValueError("slot_bits must be from 13 to 22.")

    @property
    def slots(self) -> int:
        return len(self.orders) << self.slot_bits

    def cells(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the cell index (16 * slot + observed nibble) for each order, nibble and n-gram."""
        orders = np.array(self.orders, np.uint64)[:, None]
        byte = (ngrams >> 56).view(np.int64)
        high, low = byte >> 4, byte & 15
        slot = (
            (ngrams << 8 >> 64 - 8 * orders) * GOLDEN_GAMMA >> 64 - self.slot_bits
        ).view(np.int64)
        # The low nibble uses one of the next 16 slots, selected by the high nibble.
        cells = (slot << 4)[:, None] + np.stack([high, (high + 1 << 4) + low])
        cells &= (16 << self.slot_bits) - 1
        cells += (np.arange(len(self.orders)) << self.slot_bits + 4)[:, None, None]
        return cells.reshape(len(self.orders), -1)


def _extract_byte_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return packed 8-byte n-grams, with the target as the high byte, and their count per text.

    Texts are normalized to ASCII-lowercased words, each followed by one space, plus an end marker.
    """
    data, _ = translate_bytes(
        texts, ASCII_FOLD, _END_MARKER * _MAX_CONTEXT_BYTES, b" " + _END_MARKER
    )
    is_separator = (data == SPACE) | (data == _END_MARKER[0])
    data = np.delete(data, np.flatnonzero((data[1:] == SPACE) & is_separator[:-1]) + 1)
    marker_positions = np.flatnonzero(data == _END_MARKER[0]).reshape(
        -1, _MAX_CONTEXT_BYTES + 1
    )
    lengths = marker_positions[:, -1] - marker_positions[:, -2]
    windows = eight_byte_windows(data)
    spans = zip(marker_positions[:, 0].tolist(), lengths.tolist())
    return (
        np.concatenate([windows[start : start + length] for start, length in spans]),
        lengths,
    )


@dataclass(frozen=True)
class ContextModel:
    """Trained predictors for each context order.

    ``odds`` has one cell per slot and nibble, packing the log-odds of the nibble's four bits as
    four signed bytes. ``seen`` flags the slots observed in training.
    """

    contexts: ContextConfig
    odds: np.ndarray
    seen: np.ndarray

    def code_lengths(
        self, texts: pa.Array, learn: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits and its number of predicted bytes."""
        ngrams, lengths = _extract_byte_ngrams(texts)
        starts = lengths_to_offsets(lengths)
        bits = np.zeros(len(lengths))
        weights = np.repeat(self._first_weights()[:, None], len(lengths), axis=1)
        apms = np.zeros((len(lengths), _MAP_LEVELS), np.float32)
        offset = 0
        while (active_rows := np.flatnonzero(lengths > offset)).size:
            step = min(max(offset // 4, _FIRST_STEP), _LAST_STEP)
            chunk_lengths = np.minimum(lengths[active_rows] - offset, step)
            for batch in batch_slices(chunk_lengths, _BATCH_BYTES):
                rows = active_rows[batch]
                counts = chunk_lengths[batch]
                chunk_bits, weight_grads, apm_grads = self._predict(
                    ngrams.take(concat_ranges(starts[rows] + offset, counts)),
                    counts,
                    weights[:, rows],
                    apms[rows],
                )
                bits[rows] += chunk_bits
                if learn:
                    weights[:, rows] += _clip_updates(
                        weight_grads * (_MIXER_RATE / (8 * step))
                    )
                    apms[rows] += _clip_updates(apm_grads * (_MAP_RATE / (8 * step)))
            offset += step
        return bits, lengths

    def _first_weights(self) -> np.ndarray:
        """Return initial weights per predictor and gate, favoring the longest observed context."""
        n_orders = len(self.contexts.orders)
        order_gap = np.arange(n_orders + 1) - 1 - np.arange(n_orders)[:, None]
        return np.where(order_gap >= 0, 0.75 * 0.25 ** np.abs(order_gap), 0).astype(
            np.float32
        )

    def _predict(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        weights: np.ndarray,
        apms: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text cost in bits and log-likelihood gradients for the weights and APM."""
        n_predictors, _, n_gates = weights.shape
        cells = self.contexts.cells(ngrams)
        text_ids = np.tile(segment_ids(counts), 2)
        gate_ids = text_ids * n_gates + self.seen.take(cells >> 4).sum(
            axis=0, dtype=np.uint8
        )
        unpacked = (
            self.odds.take(cells)[:, None] << np.int32([24, 16, 8, 0])[:, None] >> 24
        )
        inputs = unpacked.astype(np.float32)
        gated_weights = (
            (weights * np.float32(_ODDS_UNIT))
            .reshape(n_predictors, -1)
            .take(gate_ids, axis=1)
        )
        logits = np.einsum("pbn,pn->bn", inputs, gated_weights)

        # The APM calibrates predictions with a learned adjustment for each confidence level.
        sign = np.sign(logits)
        level = np.minimum(2 * np.abs(logits), _MAP_LEVELS - 1).astype(np.int64)
        level += text_ids * _MAP_LEVELS
        odds_against = np.exp(np.minimum(-logits - sign * apms.take(level), 30))
        inverse_probability = odds_against + 1
        error = odds_against / inverse_probability

        nats = np.log(inverse_probability).reshape(8, -1).sum(axis=0, dtype=np.float64)
        weight_grads = [
            np.bincount(gate_ids, grads, weights[0].size)
            for grads in np.einsum("pbn,bn->pn", inputs, error)
        ]
        apm_grads = np.bincount(level.ravel(), (error * sign).ravel(), apms.size)
        return (
            segment_sums(nats, lengths_to_offsets(counts)) / math.log(2),
            np.reshape(weight_grads, weights.shape),
            apm_grads.reshape(apms.shape),
        )


def _clip_updates(updates: np.ndarray) -> np.ndarray:
    return np.clip(updates, -_LARGEST_CHANGE, _LARGEST_CHANGE)


def train_context_model(docs: DataFrame, config: ContextConfig) -> ContextModel:
    """Train by counting nibbles in each context. Only the log-odds are collected to the driver."""

    def count_nibbles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(16 * config.slots, np.int64)
        unused_bits = 8 * (_MAX_CONTEXT_BYTES - max(config.orders))
        for batch in split_batches(batches):
            ngrams, freqs = np.unique(
                _extract_byte_ngrams(batch["text"])[0] >> unused_bits,
                return_counts=True,
            )
            cells = config.cells(ngrams << unused_bits).ravel()
            np.add.at(counts, cells, np.tile(freqs, 2 * len(config.orders)))
        yield _as_stripes(counts, 0)

    def merge_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _as_stripes(_sum_stripe_counts(batches), key[0].as_py())

    def compute_log_odds(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = _sum_stripe_counts(batches).reshape(-1, 16)
        yield pa.record_batch(
            {
                "stripe": pa.array(key, pa.int32()),
                "odds": [_log_odds(counts).tobytes()],
                "seen": [counts.any(axis=1).tobytes()],
            }
        )

    stripes = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_nibbles, _COUNTS_SCHEMA)
        .withColumn("tasks", expr(f"spark_partition_id() DIV {_TASKS_PER_SUM}"))
        .groupBy("stripe", "tasks")
        .applyInArrow(merge_counts, _COUNTS_SCHEMA)
        .groupBy("stripe")
        .applyInArrow(compute_log_odds, "stripe int, odds binary, seen binary")
    )
    odds = np.zeros(16 * config.slots, "<i4")
    seen = np.zeros(config.slots, np.uint8)
    for row in stripes.collect():
        odds.reshape(-1, 16 * _STRIPE_SLOTS)[row.stripe] = np.frombuffer(
            row.odds, odds.dtype
        )
        seen.reshape(-1, _STRIPE_SLOTS)[row.stripe] = np.frombuffer(
            row.seen, seen.dtype
        )
    return ContextModel(config, odds, seen)


def _as_stripes(counts: np.ndarray, first_stripe: int) -> pa.RecordBatch:
    """Encode the nonzero counts sparsely, with one row per non-empty stripe."""
    nonzero = np.flatnonzero(counts)
    stripe, cells = np.divmod(nonzero, 16 * _STRIPE_SLOTS)
    stripes, sizes = np.unique(stripe, return_counts=True)
    return pa.record_batch(
        {
            "stripe": (first_stripe + stripes).astype(np.int32),
            "cells": to_binary(cells.astype(np.int32), lengths_to_offsets(sizes)),
            "counts": to_binary(counts[nonzero], lengths_to_offsets(sizes)),
        }
    )


def _sum_stripe_counts(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    total = np.zeros(16 * _STRIPE_SLOTS, np.int64)
    for batch in batches:
        cells = from_binary(batch["cells"])[0]
        counts = from_binary(batch["counts"])[0]
        np.add.at(total, cells.view(np.int32), counts.view(np.int64))
    return total


def _log_odds(counts: np.ndarray) -> np.ndarray:
    """Compute the quantized log-odds of each bit versus its complement, per slot and nibble."""
    odds = np.zeros((*counts.shape, 4))
    for bit in range(4):
        log_prefix_counts = np.log(
            counts.reshape(len(counts), 2 << bit, -1).sum(axis=2) + _PRIOR_COUNT
        )
        prefix = np.arange(16) >> 3 - bit
        odds[:, :, bit] = (
            log_prefix_counts[:, prefix] - log_prefix_counts[:, prefix ^ 1]
        )
    return np.clip(np.rint(odds / _ODDS_UNIT), -127, 127).astype(np.int8)
