"""Near-duplicate detection using b-bit MinHash, verified against full shingle sets.

1. Sketch all texts in a single pass. Documents with identical shingle sets are represented by the
   one with the smallest id, so exact duplicates add no further work.
2. Treat documents that share an LSH bucket as candidates. Compare their packed signatures and
   cluster those whose estimated similarity passes the cutoff.
3. Shuffle only the texts in those clusters and compute their exact similarity.

Neither comparison materializes a list of pairs, and both split large groups (see ``group_links``).
Oversized groups that only share boilerplate are split up first (see ``prefix_filter``).
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, greatest, lit

from matchlake.llm.group_links import components_within_groups
from matchlake.llm.minhash import MinHash
from matchlake.llm.placement import broadcast_if_small, filter_documents
from matchlake.llm.prefix_filter import group_by_rare_shingles
from matchlake.llm.tasks import split_batches, select_texts
from matchlake.operators.joins import join_summary
from matchlake.session import materialize, staged

# Shingle limit per block of texts. Applies even if the block is below its document limit.
_BLOCK_SHINGLES = 500_000


def near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_docs: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated.
    ``component_id`` is the smallest id in a connected component of near duplicates, and the
    document with that id is kept. Each tile compares up to two blocks of about ``block_docs``
    documents; the block size does not affect the result.

    Null or blank texts have no shingles and match nothing. Rows with a null id have no component
    and are kept. Duplicate rows get the same result. Each id should identify one text; an id with
    several texts may match through any of them. Empty input produces empty output.
    """
    with staged(_compute_sketches(docs, minhash)) as sketches:
        valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        with staged(_find_identical_shingle_sets(valid_sketches)) as duplicates:
            duplicates = broadcast_if_small(duplicates)
            representatives = valid_sketches.join(
                duplicates, ["doc_id", "digest"], "left_anti"
            )
            components = _find_duplicate_components(
                docs, representatives, minhash, block_docs
            )
            assignments = (
                sketches.join(duplicates, ["doc_id", "digest"], "left")
                .selectExpr("doc_id", "n_shingles", "nvl(original, doc_id) AS node")
                .transform(join_summary, components, "node", "left")
                .selectExpr(
                    "doc_id", "n_shingles", "nvl(component, node) AS component_id"
                )
            )
            return materialize(assignments).withColumn(
                "kept", expr("doc_id <=> component_id")
            )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one document per ``near_duplicates`` component, preserving all columns."""
    return filter_documents(docs, near_duplicates(docs, minhash))


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **minhash.sketch(batch["text"])}
            )

    return select_texts(docs).mapInArrow(
        sketch_batches,
        "doc_id bigint, n_shingles bigint, digest binary, signature binary, bands array<bigint>",
    )


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return documents with the same shingle set as an ``original`` that has a smaller id."""
    digests = sketches.select("doc_id", "digest").distinct()
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("n")
    )
    duplicates = join_summary(digests, groups.filter("n > 1"), "digest").filter(
        "doc_id != original"
    )
    return duplicates.select("doc_id", "digest", "original")


def _find_duplicate_components(
    docs: DataFrame, sketches: DataFrame, minhash: MinHash, block_docs: int
) -> DataFrame:
    def with_signature(df: DataFrame) -> DataFrame:
        return df.join(sketches.selectExpr("doc_id", "signature AS content"), "doc_id")

    def with_text(df: DataFrame) -> DataFrame:
        return (
            select_texts(docs)
            .toDF("doc_id", "content")
            .join(broadcast_if_small(df), "doc_id")
        )

    def regroup(ids: DataFrame) -> DataFrame:
        return group_by_rare_shingles(
            with_text(ids).selectExpr("doc_id", "content text"), minhash
        )

    min_weight = lit(1 / block_docs)
    buckets = sketches.select(
        explode("bands").alias("group"), "doc_id", min_weight.alias("weight")
    )
    clusters = components_within_groups(
        buckets, with_signature, minhash.may_be_linked, regroup
    )
    candidates = clusters.toDF("doc_id", "group").join(
        sketches["doc_id", "n_shingles"], "doc_id"
    )
    weight = greatest(min_weight, col("n_shingles") / _BLOCK_SHINGLES)
    candidates = candidates.select("group", "doc_id", weight.alias("weight")).distinct()
    return components_within_groups(candidates, with_text, minhash.are_linked, regroup)
