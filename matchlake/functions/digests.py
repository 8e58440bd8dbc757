"""Compact hashes for comparing rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import sha2, struct, substring, to_json, unhex

_FULL_PRECISION_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def row_digest(columns: Sequence[str]) -> Column:
    """Return a 16-byte hash of ``columns`` for null-safe row equality checks."""
    return substring(
        unhex(sha2(to_json(struct(*columns), _FULL_PRECISION_OPTIONS), 256)), 1, 16
    )
