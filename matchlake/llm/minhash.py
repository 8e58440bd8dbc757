"""b-bit MinHash (Li and König, 2010) over word shingles, with exact Jaccard verification."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from matchlake.llm.ragged import from_binary, lengths_to_offsets, segment_ids, to_binary
from matchlake.llm.words import GOLDEN_GAMMA, hash_ngrams, mix64, split_words

# Maximum number of shingle columns per matrix multiplication in the exact comparison.
_PRODUCT_COLUMNS = 8192


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and similarity checks for near-duplicate detection.

    Two texts are linked if the Jaccard similarity of their sets of ``shingle_words``-word shingles
    is at least ``threshold``. For a pair exactly at the threshold, LSH banding and the signature
    estimate each have a false negative rate of at most ``miss``. The rate is much lower for more
    similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bits: int = 2
    band_rows: int = 6
    miss: float = 1e-6

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")

    @cached_property
    def bands(self) -> int:
        band_miss_prob = max(1 - self.threshold**self.band_rows, self.miss)
        return math.ceil(math.log(self.miss) / math.log(band_miss_prob))

    @cached_property
    def hash_count(self) -> int:
        """Number of hash functions needed for all bands, rounded up to a multiple of 64."""
        return 64 * math.ceil(self.bands * self.band_rows / 64)

    @cached_property
    def least_estimate(self) -> float:
        """Estimate cutoff that rejects a pair at the threshold with probability <= ``miss``."""
        num_hashes = self.hash_count
        p_diff = (1 - self.threshold) * (1 - 2**-self.bits)
        tail_prob = 0.0
        for mismatches in range(num_hashes, -1, -1):
            matches = num_hashes - mismatches
            tail_prob += (
                math.comb(num_hashes, matches)
                * p_diff**mismatches
                * (1 - p_diff) ** matches
            )
            if tail_prob > self.miss:
                break
        return self._corrected(mismatches)

    def _corrected(self, mismatches):
        """Estimate similarity from a mismatch count, correcting for random b-bit collisions."""
        return 1 - mismatches / self.hash_count / (1 - 2**-self.bits)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text.

        A text with at least one but fewer than ``shingle_words`` words yields one shorter shingle.
        """
        words = split_words(texts)
        hashes = words.hashes()
        shingles = hash_ngrams(hashes, self.shingle_words)
        return [
            (
                _deduplicate_sorted(shingles[start : end - self.shingle_words + 1])
                if end - start >= self.shingle_words
                else hash_ngrams(hashes[start:end], max(end - start, 1))
            )
            for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist())
        ]

    def sketch(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute each text's shingle count, set digest, packed signature and LSH band keys."""
        shingle_sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        minima = self._minima(np.concatenate(shingle_sets), sizes)
        planes = np.stack(
            [minima.astype(np.uint8) >> bit & 1 for bit in range(self.bits)], axis=1
        )
        signatures = np.packbits(planes.reshape(len(shingle_sets), -1), axis=1)
        bands = (
            minima[:, : self.bands * self.band_rows]
            .reshape(-1, self.band_rows)
            .sum(axis=1)
        )
        row_offsets = np.arange(len(shingle_sets) + 1)
        return {
            "n_shingles": pa.array(sizes),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
            ),
            "signature": to_binary(
                signatures.ravel(), row_offsets * signatures.shape[1]
            ),
            "bands": pa.ListArray.from_arrays(
                row_offsets * self.bands, bands.view(np.int64)
            ),
        }

    def _minima(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute the minimum per set and permutation, rehashed so its low bits are uniform."""
        seeds = mix64(np.arange(1, self.hash_count + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        values = shingles.astype(np.uint32)
        permuted = np.empty_like(values)
        non_empty = np.flatnonzero(sizes)
        starts = lengths_to_offsets(sizes)[non_empty]
        minima = np.zeros((len(sizes), self.hash_count), np.uint64)
        for hash_index, (xor_mask, multiplier) in enumerate(
            seeds.view(np.uint32).reshape(-1, 2)
        ):
            np.bitwise_xor(values, xor_mask, out=permuted)
            permuted *= multiplier | 1
            minima[non_empty, hash_index] = np.minimum.reduceat(permuted, starts)
        return mix64(minima + seeds)

    def estimates(self, signatures: pa.Array) -> np.ndarray:
        """Estimate pairwise Jaccard similarities from the bits that differ between signatures."""
        num_docs = len(signatures)
        planes = (
            from_binary(signatures)[0].view(np.uint64).reshape(num_docs, self.bits, -1)
        )
        mismatch_bits = 0
        for plane in planes.transpose(1, 2, 0):
            mismatch_bits = mismatch_bits | (plane[:, :, None] ^ plane[:, None, :])
        return self._corrected(np.bitwise_count(mismatch_bits).sum(axis=0))

    def may_be_linked(self, signatures: pa.Array) -> np.ndarray:
        return self.estimates(signatures) >= self.least_estimate

    def are_linked(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of the text pairs whose exact Jaccard similarity meets the threshold."""
        shingle_sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        overlap = _intersection_sizes(np.concatenate(shingle_sets), sizes)
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        union = sizes[:, None] + sizes - overlap
        return (overlap > 0) & (
            overlap * threshold.denominator >= union * threshold.numerator
        )


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix of shared shingles.

    Shingles unique to one set are skipped, so only off-diagonal entries are valid.
    """
    order = np.argsort(shingles)
    counts = np.unique(shingles[order], return_counts=True)[1]
    shared_counts = counts[counts > 1]
    rows = segment_ids(sizes)[order[np.repeat(counts > 1, counts)]]
    cols = segment_ids(shared_counts)
    overlap = np.zeros((len(sizes), len(sizes)), np.int64)
    num_cols = len(shared_counts)
    for start in range(0, num_cols, _PRODUCT_COLUMNS):
        block = slice(*np.searchsorted(cols, [start, start + _PRODUCT_COLUMNS]))
        incidence = np.zeros(
            (len(sizes), min(_PRODUCT_COLUMNS, num_cols - start)), np.float32
        )
        incidence[rows[block], cols[block] - start] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap
