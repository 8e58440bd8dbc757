"""Prefix filtering to split large groups of mostly non-matching texts without losing matches.

Shared boilerplate fills a MinHash bucket with such texts, and an all-pairs comparison would take
quadratic time. Prefix filtering (Xiao et al., 2008) orders shingles by ascending frequency. For two
texts to match, their first shared shingle must be followed by enough shingles in both to reach the
minimum overlap for their sizes. Boilerplate sorts last, so it generates no candidates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, row_number, struct

from matchlake.llm.minhash import MinHash
from matchlake.llm.ragged import segment_ids
from matchlake.llm.tasks import split_batches
from matchlake.operators.graph import connected_components
from matchlake.operators.joins import join_summary
from matchlake.session import materialize, staged

# Prevents floating-point rounding from excluding a pair that is exactly at the threshold.
_EPSILON = 1e-6


def group_by_rare_shingles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign a ``group`` to each candidate ``doc_id``. Near duplicates always share a group.

    The group id is the id of the member most likely to match the others.
    """
    threshold = minhash.threshold - _EPSILON
    # Minimum overlap of two matching sets, as a fraction of the sum of their sizes.
    overlap_ratio = threshold / (1 + threshold)
    size = col("size")
    remaining = col("remaining")
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    with staged(_explode_shingles(texts, minhash)) as shingles:
        shared_shingles = shingles.groupBy("shingle").count().filter("count > 1")
        ranked = join_summary(shingles, shared_shingles, "shingle").withColumn(
            "remaining", row_number().over(frequency_window)
        )
        with staged(ranked.filter(remaining >= threshold * size)) as prefixes:
            hubs = prefixes.groupBy("shingle").agg(
                F.min("size").alias("least_size"),
                max_by(
                    "doc_id", struct(remaining - overlap_ratio * size, "doc_id")
                ).alias("hub"),
            )
            candidates = join_summary(prefixes, hubs, "shingle").filter(
                remaining >= overlap_ratio * (size + col("least_size"))
            )
            edges = materialize(
                candidates.selectExpr("doc_id AS source", "hub AS target").distinct()
            )

    components = connected_components(edges.filter("source != target"))
    degrees = (
        edges.groupBy(col("target").alias("node")).count().join(components, "node")
    )
    top_hub = max_by("node", struct("count", "node")).alias("group")
    assignments = join_summary(
        components, degrees.groupBy("component").agg(top_hub), "component"
    )
    return assignments.selectExpr("node AS doc_id", "group")


def _explode_shingles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = minhash.shingle_sets(batch["text"])
            sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(segment_ids(sizes)),
                    "size": np.repeat(sizes, sizes),
                    "shingle": np.concatenate(shingle_sets).view(np.int64),
                }
            )

    return texts.mapInArrow(
        explode_batches, "doc_id bigint, size bigint, shingle bigint"
    )
