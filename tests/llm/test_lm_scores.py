import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from matchlake.llm.context_mixing import ContextConfig, train_context_model
from matchlake.llm.lm_scores import score_documents
from matchlake.llm.queries import document_probabilities
from tests.llm.texts import (
    create_documents_df,
    make_edge_case_rows,
    generate_words,
    tokenize_words,
)
from tests.support import assert_rows, collect_dicts

SMALL_CONTEXTS = ContextConfig(slot_bits=13)
MODEL_COLUMNS = ["score", "bits_per_byte"]


def expected_unigram_scores(rows, is_held_out) -> list[dict]:
    tokens = [[*tokenize_words(text), None] for _, text in rows]
    counts = Counter(
        t for (i, _), doc in zip(rows, tokens) if not is_held_out(i) for t in doc
    )
    total = counts.total()
    return [
        {
            "doc_id": doc_id,
            "held_out": is_held_out(doc_id),
            "n_tokens": len(doc),
            "n_known": sum(token in counts for token in doc),
            "train_tokens": total,
            "base_score": sum(
                math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in doc
            ),
        }
        for (doc_id, _), doc in zip(rows, tokens)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    training_df = create_documents_df(
        spark, [(doc["doc_id"], doc["text"]) for doc in corpus[100:]]
    )
    return train_context_model(training_df, ContextConfig())


def bits_per_byte(model, texts, **options) -> float:
    bits, n_bytes = model.code_lengths(pa.array(texts), **options)
    return bits.sum() / n_bytes.sum()


def test_next_byte_probabilities_sum_to_one(model):
    weights = np.random.default_rng(0).random((4, 1, 5), np.float32).repeat(256, axis=1)
    maps = np.linspace(-1, 1, 16, dtype=np.float32)[None].repeat(256, axis=0)
    for context in (b" of the", b"zq#\x01zq#"):
        ngrams = np.frombuffer(
            b"".join(context + bytes([byte]) for byte in range(256)), "<u8"
        )
        bits, *_ = model._predict(ngrams, np.ones(256, np.int64), weights, maps)
        assert (2.0**-bits).sum() == pytest.approx(1, abs=1e-4)


def test_unseen_prose_has_lower_bits_per_byte_than_noise(model, corpus):
    assert bits_per_byte(model, [doc["text"] for doc in corpus[:100]]) < 2.7
    assert bits_per_byte(model, [" ".join(generate_words("noise", 300))]) > 5


def test_online_learning_reduces_code_length(model, corpus):
    for texts in (
        [doc["text"] for doc in corpus[:100]],
        [" ".join(generate_words("noise", 300))],
    ):
        assert bits_per_byte(model, texts) < bits_per_byte(model, texts, learn=False)


def test_code_length_is_independent_of_case_whitespace_and_batch(model, corpus):
    text = corpus[0]["text"]
    single_bits, _ = model.code_lengths(pa.array([" ".join(tokenize_words(text))]))
    other_texts = [doc["text"] for doc in corpus[1:50]]
    batch_bits, _ = model.code_lengths(pa.array([*other_texts, f"\n {text}\t"]))
    assert batch_bits[-1] == pytest.approx(single_bits[0], rel=1e-7)


def test_handles_edge_cases_when_vocabulary_exceeds_broadcast_limit(spark):
    rows = make_edge_case_rows() + [
        (100 + n, " ".join(generate_words(n % 7, 30 + n))) for n in range(20)
    ]
    result = score_documents(
        create_documents_df(spark, rows), expr("doc_id % 3 = 1"), SMALL_CONTEXTS, 40
    )
    assert_rows(
        result,
        expected_unigram_scores(rows, lambda i: (i or 0) % 3 == 1),
        ignore=MODEL_COLUMNS,
    )
    assert all(
        -math.inf < row["score"] < 0 < row["bits_per_byte"]
        for row in collect_dicts(result)
    )


def test_held_out_texts_are_excluded_from_training(spark):
    result = score_documents(
        create_documents_df(spark, [(1, "Ab  c"), (2, "ab c")]),
        lit(True),
        SMALL_CONTEXTS,
    )
    for row in collect_dicts(result):
        assert row["n_tokens"] == 3
        assert row["n_known"] == row["train_tokens"] == row["base_score"] == 0
        assert row["bits_per_byte"] == pytest.approx(8)
        assert row["score"] == pytest.approx(6 * math.log10(1 / 256))


def test_empty_input(spark):
    assert (
        score_documents(
            create_documents_df(spark, []), lit(False), SMALL_CONTEXTS
        ).collect()
        == []
    )


def test_sample_corpus(spark, corpus_dir, corpus):
    rows = [(doc["doc_id"], doc["text"]) for doc in corpus]
    expected = expected_unigram_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    assert_rows(
        document_probabilities(spark, corpus_dir), expected, ignore=MODEL_COLUMNS
    )
