"""Helpers to union multiple DataFrames by column name, keeping duplicate rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union ``dfs`` like ``union_all``, prepending ``label_col`` with each row's source name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
