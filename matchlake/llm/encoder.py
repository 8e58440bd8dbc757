"""Token ids from the ``tokenizers`` library, which is asked only once for each distinct word."""

import json
import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from matchlake.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    to_binary,
)

# The bytes in which the UTF-8 form of a white space character can end.
_WHITESPACE_FINAL_BYTES = {
    chr(point).encode()[-1] for point in range(0x3001) if chr(point).isspace()
}

# The library spends more on a call than on a word, so this many new pieces share one text.
_PIECES_PER_TEXT = 64
_TEXTS_PER_CALL = 64

# Pieces of more bytes seldom come again.
_MAX_CACHED_PIECE_LENGTH = 64


def _build_split_table(spec: dict) -> np.ndarray | None:
    """For each byte and the byte before it, whether the tokenizer always splits between them.

    A plain byte-level BPE splits where white space begins, and between a letter and
    punctuation. Nothing is known about other tokenizers.
    """
    model = spec["model"]
    splitter = spec["pre_tokenizer"] or {}
    flags = ("single_word", "lstrip", "rstrip")
    if (
        spec["normalizer"]
        or model["type"] != "BPE"
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or not model["vocab"].keys() >= set(ByteLevel.alphabet())
        or splitter.get("type") != "ByteLevel"
        or splitter["add_prefix_space"]
        or not splitter.get("use_regex", True)
        or any(token[flag] for token in spec["added_tokens"] for flag in flags)
    ):
        return None
    cuts = np.zeros((256, 256), bool)
    cuts[
        np.ix_(
            list(string.whitespace.encode()),
            sorted(set(range(256)) - _WHITESPACE_FINAL_BYTES),
        )
    ] = True
    cuts[
        np.ix_(list(string.punctuation.encode()), list(string.ascii_letters.encode()))
    ] = True
    for token in spec["added_tokens"]:
        content = list(token["content"].encode())
        cuts[content[1:], content[:-1]] = False
    return cuts


class Encoder:
    """Encodes whole texts as the library does, with no token added or cut off.

    Texts are cut where the tokenizer would split them anyway, and the ids of up to ``max_pieces``
    distinct pieces are remembered. For a tokenizer with unknown splits, texts are encoded uncut.
    """

    def __init__(self, definition: str, max_pieces: int = 600_000):
        # A task has one core, and each thread of the library would hold memory of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts = _build_split_table(json.loads(definition))
        self._max_pieces = max_pieces
        self._known: dict[bytes, bytes] = {}
        # A token of the model is spelled with one character for each of its bytes.
        widths = {
            number: len(token) for token, number in self._tokenizer.get_vocab().items()
        }
        for number, token in self._tokenizer.get_added_tokens_decoder().items():
            widths[number] = len(token.content.encode())
        self._token_bytes = np.bincount(list(widths), list(widths.values())).astype(
            np.int64
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and how many belong to each."""
        if self._cuts is None:
            return self._ask_library(texts)
        pieces, piece_offsets = self._cut(texts)
        numbered = pieces.dictionary_encode()
        id_bytes, byte_offsets = from_binary(self._look_up(numbered.dictionary))
        numbers = numbered.indices.to_numpy()
        offsets = byte_offsets // 4
        lengths = np.diff(offsets).take(numbers)
        ids = id_bytes.view(np.uint32).take(
            concat_ranges(offsets.take(numbers), lengths)
        )
        return ids, segment_sums(lengths, piece_offsets)

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """The ids of each of the distinct ``pieces``, as bytes."""
        if len(self._known) > self._max_pieces:
            # The pieces that took longest to turn up are the rarest.
            for _ in range(len(self._known) - self._max_pieces * 3 // 4):
                self._known.popitem()
        found = pa.array(map(self._known.get, _as_list(pieces)), pa.binary())
        new = pieces.filter(found.is_null())
        encoded = self._encode_pieces(new)
        is_short = pc.less_equal(pc.binary_length(new), _MAX_CACHED_PIECE_LENGTH)
        self._known.update(
            zip(_as_list(new.filter(is_short)), _as_list(encoded.filter(is_short)))
        )
        return pc.replace_with_mask(found, found.is_null(), encoded)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Neighbours share a text wherever it would be cut between them anyway."""
        data, offsets = from_binary(pieces)
        joints = offsets[1:-1]
        is_boundary = np.ones(len(offsets), bool)
        is_boundary[1:-1] = ~self._cuts[data[joints], data[joints - 1]]
        is_boundary[::_PIECES_PER_TEXT] = True
        ids, _ = self._ask_library(
            to_binary(data, offsets[is_boundary]).cast(pa.string())
        )
        return to_binary(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, text_offsets = from_binary(texts)
        begins = np.zeros(len(data) + 1, bool)
        begins[1 : len(data)] = self._cuts.take(
            data[1:].astype(np.uint16) << 8 | data[:-1]
        )
        begins[text_offsets] = True
        starts = np.flatnonzero(begins)
        return to_binary(data, starts), np.searchsorted(starts, text_offsets)

    def _ask_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for first in range(0, len(texts), _TEXTS_PER_CALL):
            batch = _as_list(texts[first : first + _TEXTS_PER_CALL])
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                lengths.append(len(encoding))
        return np.array(ids, np.uint32), np.array(lengths, np.int64)


def _as_list(values: pa.Array) -> list:
    """Like ``to_pylist``, several times faster."""
    return values.to_numpy(zero_copy_only=False).tolist()
