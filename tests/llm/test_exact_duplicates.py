import hashlib
from collections import defaultdict

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from matchlake.llm.exact_duplicates import (
    drop_exact_duplicates,
    exact_duplicates,
    ignoring_case_and_spacing,
)
from matchlake.llm.queries import (
    EXACT_DUPLICATE_DOCUMENTS_SQL,
    exact_duplicate_documents,
)
from tests.llm.texts import create_documents_df, make_edge_case_rows
from tests.support import assert_rows, collect_sorted_tuples


def brute_force_duplicates(rows, select_id) -> list[dict]:
    groups, expected = defaultdict(list), []
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    for text, ids in groups.items():
        keep_id = select_id(set(ids) - {None}, default=None)
        expected += [
            {
                "doc_id": doc_id,
                "keep_id": keep_id,
                "group_size": len(ids),
                "kept": index == ids.index(keep_id),
                "text_sha256": hashlib.sha256(text.encode()).hexdigest(),
            }
            for index, doc_id in enumerate(ids)
        ]
    return expected


@pytest.mark.parametrize(
    ("keep", "best", "ranges"), [("smallest", min, 1), ("largest", max, 23)]
)
def test_handles_edge_cases_and_groups_spanning_partitions(spark, keep, best, ranges):
    shared_prefix_rows = [
        (100 + n, "the same beginning " * 50 + str(n % 40 * (n % 3)))
        for n in range(300)
    ]
    rows = [
        *make_edge_case_rows(),
        *shared_prefix_rows,
        (None, "a"),
        (-7, "A"),
        (-8, "a "),
    ]
    result = exact_duplicates(
        create_documents_df(spark, rows), keep=keep, ranges=ranges
    )
    assert_rows(result, brute_force_duplicates(rows, best))


def test_skewed_key_is_spread_across_range_partitions(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "string(id * (id % 2)) AS text"
    )
    partition_sizes = (
        exact_duplicates(docs, ranges=10)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_sizes) == 10 and max(size for _, size in partition_sizes) < 4000
    )


def test_deduplicates_normalised_text_and_preserves_columns(spark):
    docs = create_documents_df(
        spark, [(2, " Ab\n C"), (1, "ab c"), (1, "ab c"), (3, "abc")]
    )
    deduplicated_df = drop_exact_duplicates(docs, ignoring_case_and_spacing)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (1, "ab c"),
        (3, "abc"),
    ]


def test_empty_input(spark):
    assert exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_sample_corpus(spark, corpus_dir, corpus):
    connection = duckdb.connect().register("documents", pa.Table.from_pylist(corpus))
    expected = connection.sql(EXACT_DUPLICATE_DOCUMENTS_SQL).df().to_dict("records")
    assert_rows(exact_duplicate_documents(spark, corpus_dir), expected)
