"""Stream VByte (Lemire, Kurz and Rupp, 2018): 1- to 4-byte integers with a separate length stream.

Each control byte stores the byte lengths of four integers as 2-bit codes (length minus one), least
significant bits first. The data bytes store the integers in little-endian order. Each sequence is
zero-padded to a multiple of four integers, so sequences can be decoded separately or concatenated.
"""

import numpy as np
import pyarrow as pa

from matchlake.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)

# Lookup tables by control byte: the four integer lengths, and which of their 16 bytes are stored.
_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_STORED_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)
_DATA_BYTES = _LENGTHS.sum(axis=1)


def encode(values: np.ndarray, lengths: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode unsigned 32-bit ``values``, returning the control and data bytes of each sequence."""
    control_offsets = lengths_to_offsets((lengths + 3) >> 2)
    padded = np.zeros(4 * control_offsets[-1], "<u4")
    padded[concat_ranges(4 * control_offsets[:-1], lengths)] = values
    codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = padded.view(np.uint8).compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel()
    )
    data_offsets = lengths_to_offsets(_DATA_BYTES.take(control))[control_offsets]
    return to_binary(control, control_offsets), to_binary(data, data_offsets)


def decode(control: pa.Array, data: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Decode all sequences into one flat array of values."""
    control, control_offsets = from_binary(control)
    padded = np.zeros(16 * len(control), np.uint8)
    padded[np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))] = from_binary(
        data
    )[0]
    return padded.view("<u4").take(concat_ranges(4 * control_offsets[:-1], lengths))
