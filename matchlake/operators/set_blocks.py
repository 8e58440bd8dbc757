"""Task-local helpers that encode a block of ``items`` arrays as a binary membership matrix.

Spark sorts and partitions the sets. Comparing or counting the sets in a block then takes a single
matrix multiplication, without materializing a row for each pair.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

Batches = Iterator[pa.RecordBatch]
Sets = pa.RecordBatch | pa.Table


def split_into_blocks(sets: pa.RecordBatch, max_rows: int) -> Batches:
    """Split ``sets`` into evenly sized blocks of at most ``max_rows`` rows."""
    boundaries = np.linspace(0, len(sets), math.ceil(len(sets) / max_rows) + 1).astype(
        int
    )
    return (sets[start:stop] for start, stop in zip(boundaries, boundaries[1:]))


def distinct_items(sets: Sets) -> pa.Array:
    return pc.unique(pc.list_flatten(sets["items"]))


def build_membership_matrix(sets: Sets, items: pa.Array) -> np.ndarray:
    """Build a binary matrix with a row per set and a column per item, where 1 marks membership."""
    col_indices = pc.index_in(pc.list_flatten(sets["items"]), items).fill_null(
        len(items)
    )
    matrix = np.zeros((len(sets), len(items) + 1), np.float32)
    matrix[pc.list_parent_indices(sets["items"]).to_numpy(), col_indices.to_numpy()] = 1
    return matrix[:, :-1]
