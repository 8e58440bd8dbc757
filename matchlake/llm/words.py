"""Split batches of texts into words, each identified by a 64-bit hash."""

import string
import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchlake.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

SPACE = ord(" ")

# Translation table that lowercases A-Z and maps all ASCII whitespace to spaces.
ASCII_FOLD = bytes.maketrans(
    f"{string.ascii_uppercase}\t\n\v\f\r".encode(),
    f"{string.ascii_lowercase}     ".encode(),
)

# Fibonacci hashing multiplier (2**64 / golden ratio), which spreads consecutive integers evenly.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian 64-bit integer starting at each byte offset of ``data``."""
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    return np.ndarray((data.nbytes,), "<u8", padded, strides=(1,))


def hash_spans(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash the full contents of each non-empty span of ``symbols``."""
    windows = eight_byte_windows(symbols)
    starts = starts * symbols.itemsize
    lengths = lengths * symbols.itemsize
    hashes = windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes += lengths.astype(np.uint64) * GOLDEN_GAMMA

    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) >> 3
    offsets = concat_ranges(1, n_extra_blocks) << 3
    blocks = windows[np.repeat(starts[long_spans], n_extra_blocks) + offsets]
    blocks &= _LOW_BYTE_MASKS.take(
        np.repeat(lengths[long_spans], n_extra_blocks) - offsets, mode="clip"
    )
    hashes[long_spans] += segment_sums(
        mix64(blocks + offsets.view(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(n_extra_blocks),
    )
    return mix64(hashes)


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return an order-sensitive hash of each window of ``n`` consecutive word hashes."""
    ngram_count = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:ngram_count]
    for position in range(1, n):
        hashes = hashes * GOLDEN_GAMMA + word_hashes[position : position + ngram_count]
    return mix64(hashes)


class WordSpans(NamedTuple):
    """Word spans in ``symbols``. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.symbols, self.starts, self.lengths)

    def per_text(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_on_spaces(symbols: np.ndarray, text_offsets: np.ndarray) -> WordSpans:
    """Return the spans of consecutive non-space symbols. Each text must end with a space."""
    edges = np.flatnonzero(np.diff(symbols != SPACE, prepend=False))
    starts = edges[0::2].copy()
    return WordSpans(
        symbols, starts, edges[1::2] - starts, np.searchsorted(starts, text_offsets)
    )


def translate_bytes(
    texts: pa.Array, table: bytes, prefix: bytes = b"", suffix: bytes = b" "
) -> tuple[np.ndarray, np.ndarray]:
    """Add a prefix and suffix to each text, apply ``table``, and return the bytes and offsets."""
    data, offsets = from_binary(
        pc.binary_join_element_wise(prefix, texts.cast(pa.binary()), suffix, b"")
    )
    return np.frombuffer(data.tobytes().translate(table), np.uint8), offsets


def split_words(texts: pa.Array) -> WordSpans:
    """Lowercase A-Z and split the texts on ASCII whitespace."""
    return split_on_spaces(*translate_bytes(texts, ASCII_FOLD))


@cache
def alphabet(categories: str) -> np.ndarray:
    """Return a mask of the code points in the major Unicode ``categories``, such as ``"LN"``."""
    chars = map(chr, range(sys.maxunicode + 1))
    return np.array([unicodedata.category(char)[0] in categories for char in chars])


def split_alphabet_words(texts: pa.Array, alphabet_mask: np.ndarray) -> WordSpans:
    """Normalise (NFC) and lowercase the texts, then split into runs of ``alphabet`` code points.

    All other code points are replaced with spaces, and every word has a space on both sides.
    """
    normalized = [
        f" {unicodedata.normalize('NFC', text).lower()} " for text in texts.to_pylist()
    ]
    code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")
    code_points = np.where(
        alphabet_mask.take(code_points), code_points, np.uint32(SPACE)
    )
    return split_on_spaces(
        code_points,
        lengths_to_offsets(np.array([len(text) for text in normalized], np.int64)),
    )
