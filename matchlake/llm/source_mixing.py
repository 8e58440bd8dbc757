"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

A document's sampling *rate* is its expected number of copies in the mix. Among all capped rates
that meet each source's target word count, those closest in relative entropy to sampling each
document once are ``min(limit, exp(multiplier * size))``, with one Lagrange multiplier per source.
The multipliers minimise a convex dual, solved by Newton's method with one Spark aggregation per
iteration. The rates are then rounded to integer copy counts.
"""

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    expr,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from matchlake.errors import MatchlakeError
from matchlake.functions.json_values import json_literal
from matchlake.llm.placement import broadcast_if_small
from matchlake.llm.tasks import per_text
from matchlake.llm.words import split_words
from matchlake.operators.ordered import with_sequence
from matchlake.session import materialize, create_local_df, staged

# Maps source names, sorted by code point with null last, to their weights.
WeightFunction = Callable[[Sequence[str | None]], Sequence[float]]

# Limited because each source's weight, target and multiplier are held in driver memory.
MAX_SOURCES = 1_000_000

_MAX_ITERATIONS = 100
_RELATIVE_TOLERANCE = 1e-6

# At this magnitude, even a one-word text gets the maximum rate or an effectively zero rate.
_MULTIPLIER_BOUND = 50.0

_CELLS_PER_TASK = 1_000_000


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up sources in ``weights``, or uses ``default``."""
    return lambda sources: [weights.get(source, default) for source in sources]


def cycling_weights(*weights: float) -> WeightFunction:
    """Return a weight function that assigns ``weights`` to sources in round-robin order."""
    return lambda sources: [weights[i % len(weights)] for i in range(len(sources))]


def allocate_capped_targets(
    weights: np.ndarray, limits: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over a limit to uncapped entries."""
    capped = np.zeros(len(weights), bool)
    while True:
        uncapped_weight = weights[~capped].sum()
        scale = (
            (total - limits[capped].sum()) / uncapped_weight if uncapped_weight else 0.0
        )
        targets = np.where(capped, limits, scale * weights)
        if (targets <= limits).all():
            return targets
        capped |= targets > limits


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_copies: int = 3,
    length_tilt: float = 1.0,
) -> DataFrame:
    """Compute each document's copy count for a mix of ``share`` times the corpus word count.

    The result has ``doc_id``, ``source``, ``size`` (word count), ``source_size``, the source's
    ``target``, and the document's ``rate``, ``copies`` and ``taken`` (sampled words). Targets are
    capped at ``max_copies`` times the source size. The result is deterministic.

    A ``length_tilt`` of 1 weights each document's entropy equally, which changes the rates of long
    documents most. A value of 0 weights each word equally, giving a uniform rate within a source.

    Null is treated as a separate source. A null or empty text has size 0 and gets one copy, unless
    its source has zero weight. Rows with the same id and source, including nulls, are planned as
    one document with their sizes summed. Empty input produces empty output.
    """
    if share < 0 or max_copies < 1:
        raise ValueError(
            "The share must not be negative, and max_copies must be at least 1."
        )
    word_count = per_text(
        lambda texts: pa.array(split_words(texts).per_text()), "bigint"
    )
    doc_sizes = docs.select(*_document_key(), word_count.alias("size"))
    with staged(
        doc_sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    ) as doc_sizes:
        sources = _compute_source_targets(doc_sizes, weight_fn, share, max_copies)
        source_lookup = create_local_df(
            docs.sparkSession,
            list(sources.itertuples()),
            "number int, name string, source_size bigint, weight double, target double",
        )
        rows = doc_sizes.join(broadcast(source_lookup), expr("source <=> name"))
        # Documents with the same source and size share a rate and form a cell of consecutive rows.
        rows = with_sequence(
            rows, ["number", "size", xxhash64("doc_id"), "doc_id"], "row"
        )
    cells = rows.groupBy("number", "size").agg(
        F.count("*").alias("n"), F.min("row").alias("first")
    )
    cells = cells.withColumn("tilt", when(col("size") > 0, F.pow("size", length_tilt)))
    cells = materialize(cells.fillna(0, "tilt"))
    cells = materialize(cells.coalesce(cells.count() // _CELLS_PER_TASK + 1))

    multipliers = _solve_dual(cells, sources, max_copies)
    cell_rates = cells.withColumn("rate", _sampling_rate(multipliers, max_copies))
    cell_copies = materialize(
        cell_rates.groupBy("number").applyInPandas(
            lambda source_cells: _round_copy_counts(source_cells, max_copies),
            "number int, size bigint, n bigint, first bigint, rate double, cell_copies bigint",
        )
    )
    copies_expr = (
        "if(weight = 0, 0, cell_copies DIV n + int(row - first < cell_copies % n))"
    )
    return rows.join(broadcast_if_small(cell_copies), ["number", "size"]).selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "if(weight = 0, 0, rate) AS rate",
        f"int({copies_expr}) AS copies",
        f"{copies_expr} * size AS taken",
    )


def mix_sources(
    docs: DataFrame, weight_fn: WeightFunction, **options: float
) -> DataFrame:
    """Replicate or drop rows according to ``plan_mix``. Copies keep their id and all columns."""
    join_key = struct("doc_id", xxhash64("source").alias("source"))
    changes = plan_mix(docs, weight_fn, **options).where("copies != 1")
    changes = broadcast_if_small(
        materialize(changes.select(join_key.alias("key"), "copies"))
    )
    return (
        docs.select(*_document_key(), struct("*").alias("document"))
        .select(join_key.alias("key"), "document")
        .join(changes, "key", "left")
        .selectExpr("inline(array_repeat(document, nvl(copies, 1)))")
    )


def _document_key() -> list[Column]:
    return [col("doc_id").cast("bigint"), col("source").cast("string")]


def _compute_source_targets(
    doc_sizes: DataFrame, weight_fn: WeightFunction, share: float, max_copies: int
) -> pd.DataFrame:
    totals = doc_sizes.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise MatchlakeError(f"A mix can weigh at most {MAX_SOURCES:,} sources.")
    totals.sort(key=lambda row: (row[0] is None, row[0]))
    names = [name for name, _ in totals]
    sizes = np.array([size for _, size in totals], np.int64)
    weights = np.array(weight_fn(names), float)
    if not (np.isfinite(weights) & (weights >= 0)).all():
        raise ValueError("Weights must be finite and not negative.")
    targets = allocate_capped_targets(
        weights, float(max_copies) * sizes, share * sizes.sum()
    )
    names = pd.Series(names, dtype=object)
    return pd.DataFrame(
        {"name": names, "size": sizes, "weight": weights, "target": targets}
    )


def _sampling_rate(multipliers: np.ndarray, max_copies: int) -> Column:
    multiplier = json_literal(multipliers.tolist(), "array<double>")[col("number")]
    return least(exp(multiplier * col("tilt")), lit(float(max_copies)))


def _solve_dual(cells: DataFrame, sources: pd.DataFrame, max_copies: int) -> np.ndarray:
    """Solve for the Lagrange multiplier of each source.

    The dual's gradient is the expected word count minus the target, and its Hessian is diagonal.
    Falls back to bisection when a Newton step would leave the interval bracketing the solution.
    """
    targets = sources["target"].to_numpy()
    limits = max_copies * sources["size"].to_numpy()
    multipliers = np.select(
        [targets <= 0, targets >= limits], [-_MULTIPLIER_BOUND, _MULTIPLIER_BOUND], 0.0
    )
    low = np.full(len(targets), -_MULTIPLIER_BOUND)
    high = np.full(len(targets), _MULTIPLIER_BOUND)
    for _ in range(_MAX_ITERATIONS):
        sums = (
            cells.withColumn("rate", _sampling_rate(multipliers, max_copies))
            .groupBy("number")
            .agg(
                expr("sum(n * size * rate) AS words"),
                expr(
                    f"sum(if(rate < {max_copies}, n * size * rate * tilt, 0)) AS hessian"
                ),
            )
        )
        sums = sums.toArrow().sort_by("number")
        gradient = sums["words"].to_numpy() - targets
        hessian = sums["hessian"].to_numpy()
        unconverged = np.abs(gradient) > np.maximum(_RELATIVE_TOLERANCE * targets, 0.01)
        if not unconverged.any():
            return multipliers
        low = np.where(gradient < 0, multipliers, low)
        high = np.where(gradient > 0, multipliers, high)
        newton = multipliers - gradient / np.maximum(hessian, 1e-30)
        next_multipliers = np.where(
            (low < newton) & (newton < high), newton, (low + high) / 2
        )
        multipliers = np.where(unconverged, next_multipliers, multipliers)
    raise MatchlakeError(
        f"The mix was not balanced after {_MAX_ITERATIONS} iterations."
    )


def _round_copy_counts(cells: pd.DataFrame, max_copies: int) -> pd.DataFrame:
    """Round one source's per-cell copy counts by error diffusion, from longest to shortest texts.

    Each rounding error carries over to the next cell, so the residual falls on the shortest texts,
    where it is smallest. A source with w words has at most sqrt(2w) distinct sizes, which bounds
    the number of cells.
    """
    cells = cells.sort_values("size", ascending=False)
    n, size, rate = (cells[name].to_numpy() for name in ("n", "size", "rate"))
    # Copies per cell at four rates: floor, unrounded, ceiling and maximum.
    max_rate = np.full(len(n), max_copies)
    counts = n[:, None] * np.column_stack(
        [np.floor(rate), rate, np.ceil(rate), max_rate]
    )
    word_counts = counts * size[:, None]
    suffix_sums = word_counts.sum(axis=0) - word_counts.cumsum(axis=0)
    budget, copies = word_counts[:, 1].sum(), []
    for length, cell_counts, tail_words in zip(
        size.tolist(), counts.tolist(), suffix_sums.tolist()
    ):
        copies.append(
            _choose_cell_copies(budget, length, cell_counts, tail_words)
            if length
            else int(cell_counts[1])
        )
        budget -= copies[-1] * length
    return cells.drop(columns="tilt").assign(cell_copies=copies)


def _choose_cell_copies(
    budget: float, size: int, cell_counts: list[float], tail_words: list[float]
) -> int:
    """Choose a cell's copy count given the remaining word ``budget``.

    Prefer counts that keep the target feasible, then counts that keep this cell and the remaining
    cells between the floor and ceiling of their rates.
    """
    (low, _, high, max_count), (tail_low, tail_expected, tail_high, tail_max) = (
        cell_counts,
        tail_words,
    )
    ideal = min(max((budget - tail_expected) / size, 0), max_count)

    def compute_cost(count: int) -> tuple[float, float, float]:
        remaining = budget - count * size
        violation = max(tail_low - remaining, remaining - tail_high, 0) + size * max(
            low - count, count - high, 0
        )
        return max(-remaining, remaining - tail_max, 0), violation, abs(count - ideal)

    nearest = [math.floor(ideal), math.ceil(ideal)]
    return min(
        [*nearest, *(int(min(max(count, low), high)) for count in nearest)],
        key=compute_cost,
    )
