"""A BM25 inverted index that finds all entries above a score threshold using block-max WAND.

As in Ding and Suel (2011), each term has an upper bound on its score, and a tighter one for each
block of its postings. The threshold is fixed and blocks are ranges of entry IDs, so pruning needs
no cursors: each bound check is vectorized over a batch of queries.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from matchlake.llm.ragged import (
    lengths_to_offsets,
    segment_ids,
    batch_slices,
    concat_ranges,
    segment_sums,
)

_K1, _B = 1.2, 0.75

# Limit on the number of postings processed per batch.
_WORK_BUDGET = 1 << 20

# Tolerance for rounding errors that could push an upper bound below the actual score.
_EPSILON = 1e-9


@dataclass(frozen=True)
class Bm25Index:
    """An inverted index that maps terms to blocks and blocks to postings.

    A posting's ``impact`` is its BM25 weight normalized by the entry's total weight. A query
    containing all of an entry's terms scores 1, so one threshold works for long and short entries.
    """

    entry_count: int
    terms: pd.Index
    term_max: np.ndarray
    term_blocks: np.ndarray
    block_number: np.ndarray
    block_max: np.ndarray
    block_postings: np.ndarray
    entry: np.ndarray
    impact: np.ndarray

    @classmethod
    def build(
        cls, terms: np.ndarray, lengths: np.ndarray, block_size: int = 16
    ) -> "Bm25Index":
        """Build an index from ``terms``, the concatenated term hashes of all entries."""
        entry_count = max(len(lengths), 1)
        term_ids, vocabulary = pd.factorize(terms)
        postings, tf = np.unique(
            term_ids * entry_count + segment_ids(lengths), return_counts=True
        )
        term, entry = np.divmod(postings, entry_count)
        doc_freq = np.bincount(term)[term]
        idf = np.log1p((entry_count - doc_freq + 0.5) / (doc_freq + 0.5))
        relative_length = lengths[entry] * entry_count / max(len(terms), 1)
        weight = idf * tf * (_K1 + 1) / (tf + _K1 * (1 - _B + _B * relative_length))
        impact = weight / np.bincount(entry, weight)[entry]

        blocks, block_sizes = np.unique(
            term * entry_count + entry // block_size, return_counts=True
        )
        block_term, block_number = np.divmod(blocks, entry_count)
        block_postings = lengths_to_offsets(block_sizes)
        term_blocks = lengths_to_offsets(np.bincount(block_term))
        block_max = np.maximum.reduceat(impact, block_postings[:-1])
        term_max = np.maximum.reduceat(block_max, term_blocks[:-1])
        return cls(
            entry_count,
            pd.Index(vocabulary),
            term_max,
            term_blocks,
            block_number,
            block_max,
            block_postings,
            entry,
            impact,
        )

    def search(
        self, terms: np.ndarray, starts: np.ndarray, ends: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return (query, entry, score) hits scoring >= ``threshold``. Queries are spans of ``terms``."""
        term_ids = self.terms.get_indexer(terms)
        known_positions = np.flatnonzero(term_ids >= 0)
        known_starts = np.searchsorted(known_positions, starts)
        counts = np.searchsorted(known_positions, ends) - known_starts
        pairs = pd.unique(
            segment_ids(counts) << 32
            | term_ids[known_positions[concat_ranges(known_starts, counts)]]
        )
        query, term = pairs >> 32, pairs & 0xFFFFFFFF

        has_pivot = np.bincount(query, self.term_max[term]) >= threshold - _EPSILON
        query, term = query[has_pivot[query]], term[has_pivot[query]]
        offsets = lengths_to_offsets(np.bincount(query))
        posting_counts = np.diff(
            self.block_postings[self.term_blocks[[term, term + 1]]], axis=0
        )[0]
        hits = []
        for batch in batch_slices(segment_sums(posting_counts, offsets), _WORK_BUDGET):
            rows = slice(offsets[batch.start], offsets[batch.stop])
            hits += self._score(
                *self._live_blocks(query[rows], term[rows], threshold), threshold
            )
        return hits

    def _live_blocks(
        self, query: np.ndarray, term: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, block) pairs in entry ranges whose summed maxima reach the threshold."""
        query, block = _expand(query, term, self.term_blocks)
        group_ids = pd.factorize(query * self.entry_count + self.block_number[block])[0]
        is_candidate = (
            np.bincount(group_ids, self.block_max[block])[group_ids]
            >= threshold - _EPSILON
        )
        return query[is_candidate], block[is_candidate]

    def _score(
        self, query: np.ndarray, block: np.ndarray, threshold: float
    ) -> list[tuple]:
        query, posting = _expand(query, block, self.block_postings)
        pair_ids, pairs = pd.factorize(query * self.entry_count + self.entry[posting])
        scores = np.bincount(pair_ids, self.impact[posting])
        is_hit = scores >= threshold - _EPSILON
        queries, entries = np.divmod(pairs[is_hit], self.entry_count)
        return list(zip(queries.tolist(), entries.tolist(), scores[is_hit].tolist()))


def _expand(
    query: np.ndarray, parent: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sizes = offsets[parent + 1] - offsets[parent]
    return np.repeat(query, sizes), concat_ranges(offsets[parent], sizes)
