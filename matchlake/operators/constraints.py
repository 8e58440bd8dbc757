"""Report violations of database-style constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from matchlake.operators.merge import find_duplicate_keys
from matchlake.operators.unions import union_all


def count_constraint_violations(
    df: DataFrame,
    required: Sequence[str] = (),
    max_lengths: Mapping[str, int] | None = None,
    unique: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Return one row per constraint with its ``rule``, ``columns`` and number of ``violations``.

    The rules are 'not_null', 'max_length' and 'unique'. Keys containing a null are never treated as
    duplicates, and n rows with the same key count as n - 1 violations.
    """
    row_rules = [("not_null", name, f"`{name}` IS NULL") for name in required] + [
        ("max_length", name, f"length(`{name}`) > {limit}")
        for name, limit in (max_lengths or {}).items()
    ]
    reports = [
        find_duplicate_keys(df, key).selectExpr(
            "'unique' AS rule",
            f"'{','.join(key)}' AS columns",
            "nvl(sum(copies - 1), 0) AS violations",
        )
        for key in unique
    ]
    if row_rules:
        counts_sql = ", ".join(
            f"struct('{rule}' AS rule, '{name}' AS columns, count_if({predicate}) AS violations)"
            for rule, name, predicate in row_rules
        )
        reports.append(
            df.selectExpr(f"array({counts_sql}) AS counts").selectExpr("inline(counts)")
        )
    return union_all(reports)
