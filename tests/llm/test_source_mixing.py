import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from matchlake.llm.queries import source_mix
from matchlake.llm.source_mixing import (
    allocate_capped_targets,
    cycling_weights,
    fixed_weights,
    mix_sources,
    plan_mix,
)
from tests.llm.texts import create_documents_df, make_edge_case_rows, tokenize_words
from tests.support import collect_dicts, collect_sorted_tuples


def create_source_documents_df(spark, rows, partitions=3):
    return create_documents_df(spark, rows, ", source string", partitions)


def make_corpus_rows() -> list[tuple]:
    rng = random.Random(4)
    sources = ["big"] * 600 + ["Medium"] * 200 + ["tiny"] * 5 + [None] * 100
    return [(n, "w " * rng.randint(1, 80), source) for n, source in enumerate(sources)]


def group_by_source(plan_df) -> dict[str, list[dict]]:
    sources = defaultdict(list)
    for doc in collect_dicts(plan_df):
        sources[doc["source"]].append(doc)
    return sources


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    targets = allocate_capped_targets(
        np.array([1.0, 2, 3]), np.array([1000.0, 250, 30]), 600
    )
    assert targets.tolist() == [320, 250, 30]


def test_sampling_rates_are_exponential_in_length_and_meet_targets(spark):
    sources = group_by_source(
        plan_mix(
            create_source_documents_df(spark, make_corpus_rows()),
            cycling_weights(1, 2, 3),
        )
    )
    targets = {name: docs[0]["target"] for name, docs in sources.items()}
    assert targets["tiny"] == 3 * sources["tiny"][0]["source_size"]
    assert targets["big"] == pytest.approx(2 * targets["Medium"]) == 2 * targets[None]
    assert sum(targets.values()) == pytest.approx(
        sum(len(tokenize_words(r[1])) for r in make_corpus_rows())
    )
    for name, docs in sources.items():
        assert sum(d["rate"] * d["size"] for d in docs) == pytest.approx(
            targets[name], rel=1e-5
        )
        assert sum(d["taken"] for d in docs) == pytest.approx(targets[name], abs=3)
        assert all(
            d["taken"] == d["copies"] * d["size"] and 0 <= d["copies"] <= 3
            for d in docs
        )
        assert np.mean([abs(d["copies"] - d["rate"]) < 1 for d in docs]) > 0.95
        slopes = [math.log(d["rate"]) / d["size"] for d in docs if d["rate"] < 3]
        assert slopes == pytest.approx(slopes[:1] * len(slopes))


def test_zero_length_tilt_gives_uniform_rate_per_source(spark):
    weight_fn = fixed_weights({"big": 1, "Medium": 1})
    sources = group_by_source(
        plan_mix(
            create_source_documents_df(spark, make_corpus_rows()),
            weight_fn,
            0.5,
            length_tilt=0,
        )
    )
    for docs in sources.values():
        rate = docs[0]["target"] / docs[0]["source_size"]
        assert [doc["rate"] for doc in docs] == pytest.approx(
            [rate] * len(docs), rel=1e-4
        )
    assert {doc["copies"] for doc in sources["tiny"] + sources[None]} == {0}


def test_edge_case_mix_matches_plan_regardless_of_partitioning(spark):
    rows = [
        (doc_id, text, [None, "a", "b"][(doc_id or 0) % 3])
        for doc_id, text in make_edge_case_rows()
    ]
    rows += [(100, None, "only empty texts")]
    weight_fn = cycling_weights(1, 2, 3)
    docs = create_source_documents_df(spark, rows, partitions=5)
    plan = {
        doc["doc_id"]: doc
        for doc in collect_dicts(
            plan_mix(create_source_documents_df(spark, rows, 1), weight_fn)
        )
    }
    assert (plan[5]["size"], plan[100]["copies"], plan[100]["target"]) == (4, 1, 0)

    mixed_df = mix_sources(docs, weight_fn)
    assert mixed_df.columns == docs.columns
    expected = Counter(row for row in rows for _ in range(plan[row[0]]["copies"]))
    assert (
        Counter(collect_sorted_tuples(mixed_df, "doc_id", "text", "source")) == expected
    )


def test_empty_input(spark):
    assert (
        mix_sources(create_source_documents_df(spark, []), cycling_weights(1)).collect()
        == []
    )


def test_sample_corpus(spark, corpus_dir, corpus):
    plan = {doc["doc_id"]: doc for doc in collect_dicts(source_mix(spark, corpus_dir))}
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc in corpus:
        assert plan[doc["doc_id"]]["size"] == len(tokenize_words(doc["text"]))
        source_sizes[doc["source"]] += plan[doc["doc_id"]]["size"]
        sampled_sizes[doc["source"]] += plan[doc["doc_id"]]["taken"]
    weights = {
        source: 1 + index % 3 for index, source in enumerate(sorted(source_sizes))
    }
    for doc in corpus:
        target = source_sizes.total() * weights[doc["source"]] / sum(weights.values())
        assert plan[doc["doc_id"]]["target"] == pytest.approx(target)
        assert sampled_sizes[doc["source"]] == pytest.approx(target, rel=0.01)
