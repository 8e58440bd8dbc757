import random
from itertools import combinations

import duckdb
import pyarrow as pa
import pytest

from matchlake.llm.minhash import MinHash
from matchlake.llm.near_duplicates import drop_near_duplicates, near_duplicates
from matchlake.llm.prefix_filter import group_by_rare_shingles
from matchlake.llm.queries import NEAR_DUPLICATE_DOCUMENTS_SQL, near_duplicate_documents
from tests.brute_force import group_by
from tests.llm.texts import (
    replace_words,
    create_documents_df,
    make_edge_case_rows,
    generate_words,
    tokenize_words,
)
from tests.support import assert_rows, collect_sorted_tuples


def brute_force_near_duplicates(rows, shingle_size, threshold_pct) -> list[dict]:
    def get_shingles(words):
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingles = {doc_id: get_shingles(tokenize_words(text)) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles.keys() - {None}, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": min(components[doc_id]),
            "kept": doc_id == min(components[doc_id]),
        }
        for doc_id, _ in rows
    ]


def assign_doc_ids(texts, first_id=100) -> list[tuple]:
    ids = random.Random(1).sample(range(first_id, first_id + len(texts)), len(texts))
    return [(doc_id, " ".join(words)) for doc_id, words in zip(ids, texts)]


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_similarity_estimates_are_corrected_for_hash_collisions(bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    words = [f"w{n}" for n in range(4000)]
    texts = pa.array(
        [" ".join(words[start : start + 300]) for start in range(0, 3700, 100)]
    )
    estimates = minhash.estimates(minhash.sketch(texts)["signature"])
    for offset, similarity in [(0, 1), (1, 1 / 2), (2, 1 / 5), (3, 0)]:
        assert estimates.diagonal(offset).mean() == pytest.approx(similarity, abs=0.03)


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    boundary = generate_words("edge", 22)
    chain = generate_words("chain", 200)
    long = generate_words("long", 40_000)
    rows = make_edge_case_rows() + assign_doc_ids(
        [
            boundary,
            boundary[:19],
            boundary[4:],
            [word.upper() + "\n" for word in boundary],
            ["TWO", "words"],
            *(chain[start : start + 100] for start in range(0, 60, 6)),
            long[:36_000],
            long[:20_000] + generate_words("other ending", 20_000),
        ]
    )
    result = near_duplicates(
        create_documents_df(spark, rows), MinHash(shingle_words=3, threshold=0.85)
    )
    assert_rows(result, brute_force_near_duplicates(rows, 3, 85))


def test_finds_all_duplicates_in_groups_spanning_many_blocks(spark):
    original = generate_words("hot", 150)
    rng = random.Random(2)
    texts = [original] * 40
    for i in range(90):
        variant = replace_words(
            original, *rng.sample(range(150), 1 + i % 5), mark=f"c{i}-"
        )
        texts += [variant, replace_words(variant, i)] if i % 10 == 4 else [variant]
    rows = assign_doc_ids(texts)
    expected = brute_force_near_duplicates(rows, 5, 80)
    assert 10 < sum(doc["kept"] for doc in expected) < 60
    assert_rows(
        near_duplicates(create_documents_df(spark, rows), block_docs=16), expected
    )


def make_boilerplate_rows() -> list[tuple]:
    """Build rows sharing a 100-word prefix. Only edited copies and texts with short suffixes are near duplicates."""
    boilerplate = generate_words("boilerplate", 100)
    texts = [boilerplate + generate_words(n, 25 + n % 10) for n in range(150)]
    texts += [replace_words(words, 110) for words in texts[:10]]
    return assign_doc_ids(
        texts
        + [
            boilerplate + generate_words(-n, suffix_len)
            for n, suffix_len in enumerate([0, 20, 24, 24], 1)
        ]
    )


def test_rare_shingles_group_only_near_duplicates_despite_boilerplate(spark):
    rows = make_boilerplate_rows()
    members = collect_sorted_tuples(
        group_by_rare_shingles(create_documents_df(spark, rows), MinHash())
    )
    groups = group_by(members, lambda member: member[1]).values()
    expected = group_by(
        brute_force_near_duplicates(rows, 5, 80), lambda doc: doc["component_id"]
    ).values()
    assert sorted([doc_id for doc_id, _ in group] for group in groups) == sorted(
        sorted(doc["doc_id"] for doc in group) for group in expected if len(group) > 1
    )


def test_finds_all_duplicates_among_texts_with_shared_boilerplate(spark):
    rows = make_boilerplate_rows()
    assert_rows(
        near_duplicates(create_documents_df(spark, rows), block_docs=4),
        brute_force_near_duplicates(rows, 5, 80),
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    words = generate_words("drop", 100)
    docs = create_documents_df(
        spark, [*[(3, words)] * 2, (4, replace_words(words, 0)), (5, None), (None, "b")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "kept") == [
        (None, "extra"),
        (3, "extra"),
        (5, "extra"),
    ]


def test_empty_input(spark):
    assert near_duplicates(create_documents_df(spark, [])).collect() == []


def test_sample_corpus(spark, corpus_dir, corpus):
    connection = duckdb.connect().register("documents", pa.Table.from_pylist(corpus))
    expected = connection.sql(NEAR_DUPLICATE_DOCUMENTS_SQL).df().to_dict("records")
    assert_rows(near_duplicate_documents(spark, corpus_dir), expected)
