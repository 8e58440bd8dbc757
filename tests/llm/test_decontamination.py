"""Tests for benchmark decontamination. The questions and answers in this file are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from matchlake.llm.bm25 import Bm25Index
from matchlake.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from matchlake.llm.queries import contaminated_documents
from matchlake.session import create_local_df
from tests.llm.texts import (
    collect_by_id,
    replace_words,
    create_documents_df,
    make_edge_case_rows,
    generate_words,
)
from tests.support import read_table, collect_sorted_tuples


def create_items_df(spark, rows, columns_ddl="text string"):
    rows = [
        [" ".join(cell) if isinstance(cell, list) else cell for cell in row]
        for row in rows
    ]
    return create_local_df(spark, rows, f"item_id bigint, {columns_ddl}")


@pytest.mark.parametrize("threshold", [0.1, 0.35, 1.0])
@pytest.mark.parametrize("block_size", [1, 16])
def test_pruned_bm25_search_matches_exhaustive_scoring(threshold, block_size):
    rng = np.random.default_rng(5)
    entries = [
        rng.zipf(1.3, size).astype(np.uint64) for size in rng.integers(3, 30, 70)
    ]
    query_terms = np.concatenate([rng.zipf(1.3, 600).astype(np.uint64), *entries[:9]])
    starts = np.arange(0, len(query_terms), 20)
    ends = np.minimum(starts + 40, len(query_terms))

    doc_freqs = Counter(term for entry in entries for term in set(entry.tolist()))
    mean_length = np.mean(list(map(len, entries)))
    expected = {}
    for entry_id, entry in enumerate(entries):
        weights = {
            term: math.log(1 + (70 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            * term_freq
            / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / mean_length))
            for term, term_freq in Counter(entry.tolist()).items()
        }
        for query_id, (start, end) in enumerate(zip(starts, ends)):
            matched_terms = weights.keys() & set(query_terms[start:end].tolist())
            score = sum(weights[term] for term in matched_terms) / sum(weights.values())
            if score >= threshold - 1e-9:
                expected[query_id, entry_id] = score

    index = Bm25Index.build(
        np.concatenate(entries), np.array(list(map(len, entries))), block_size
    )
    hits = index.search(query_terms, starts, ends, threshold)
    assert expected and {hit[:2]: hit[2] for hit in hits} == pytest.approx(expected)


def test_question_and_answer_overlap_are_scored_separately(spark):
    question = generate_words("question", 30)
    answer = generate_words("answer", 20)
    filler = generate_words("filler", 500)
    short_question = generate_words("short", 12)
    items = [
        (1, question, answer),
        (2, short_question, "42"),
        (3, "what is it", "yes"),
        (4, None, None),
    ]
    pairs_out_of_order = [
        word for n in range(28, -1, -2) for word in question[n : n + 2]
    ]
    docs_df = create_documents_df(
        spark,
        [
            (1, filler[:120] + question + ["Answer:"] + answer + filler),
            (2, filler + [f"{word.upper()}," for word in question]),
            (3, answer + filler),
            (4, replace_words(question, 15) + answer),
            (5, short_question + ["so", "42"]),
            (6, pairs_out_of_order),
            (7, filler + question[:12] + ["42", "what is it yes"]),
            (8, filler + question[-8:] + answer[:5]),
        ],
    )
    leaks_df = find_leaks(
        docs_df, create_items_df(spark, items, "question string, answer string")
    )
    assert collect_sorted_tuples(
        leaks_df, "doc_id", "item_id", "question_overlap", "answer_overlap"
    ) == [
        (1, 1, 1, 1),
        (2, 1, 1, 0),
        (3, 1, 0, 1),
        (4, 1, 29 / 30, 1),
        (5, 2, 1, 1),
        (8, 1, 8 / 30, 5 / 20),
    ]


def test_finds_leaks_at_any_offset_across_index_shards(spark):
    items = [
        (n, generate_words(n, length)) for n, length in enumerate([8, 40, 64, 65, 700])
    ]
    filler = generate_words("filler", 140)
    rows = [
        (offset, filler[:offset] + items[offset % 5][1] + filler[offset:])
        for offset in range(141)
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, rows),
        create_items_df(spark, items),
        index_bytes=3000,
    )
    assert collect_sorted_tuples(leaks_df, "doc_id", "item_id") == [
        (offset, offset % 5) for offset in range(141)
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    leaked_suffix = generate_words("long", 40_000)[-20:]
    rows = make_edge_case_rows()
    long_id = max(rows, key=lambda row: len(row[1] or ""))[0]
    items_df = create_items_df(
        spark,
        [
            (1, leaked_suffix),
            (1, leaked_suffix),
            (None, leaked_suffix),
            (2, None),
            (3, ""),
        ],
    )
    docs_df = create_documents_df(spark, rows)
    flags = collect_sorted_tuples(
        flag_contaminated(docs_df, items_df), "doc_id", "contaminated", "n_items"
    )
    assert Counter(flags) == Counter(
        (doc_id, doc_id == long_id, 2 * (doc_id == long_id)) for doc_id, _ in rows
    )

    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and clean_df.count() == len(rows) - 1


def test_empty_benchmark_and_empty_corpus(spark):
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, "a b c")]), create_items_df(spark, [])
        ).count()
        == 1
    )
    items_df = create_items_df(spark, [(1, generate_words(1, 20))])
    assert flag_contaminated(create_documents_df(spark, []), items_df).collect() == []


def test_sample_corpus_flags_match_ngram_overlap(spark, corpus_dir, corpus):
    def extract_ngrams(text, n=10):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(n))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(item["text"]) for item in read_table(corpus_dir, "benchmark"))
    )
    contaminated_ids = {
        doc["doc_id"]
        for doc in corpus
        if extract_ngrams(doc["text"]) & benchmark_ngrams
    }
    flags = collect_by_id(contaminated_documents(spark, corpus_dir))
    assert contaminated_ids and len(flags) == len(corpus)
    assert {
        doc_id for doc_id, flag in flags.items() if flag["contaminated"]
    } == contaminated_ids
