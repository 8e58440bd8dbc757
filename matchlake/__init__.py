"""A Spark warehouse for esports matches: from raw JSON snapshots to a star schema and reports."""

from matchlake.session import build_session
from matchlake.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
