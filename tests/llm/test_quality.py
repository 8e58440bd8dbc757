import numpy as np
import pyarrow as pa
import pytest

from matchlake.llm.quality import fit_quality_model, score_quality
from matchlake.llm.queries import document_quality
from matchlake.session import create_local_df
from tests.llm.texts import (
    collect_by_id,
    create_documents_df,
    make_edge_case_rows,
    generate_words,
)
from tests.support import read_table, collect_dicts


def make_junk_text(seed) -> str:
    """Generate synthetic low-quality text."""
    return " ".join(f"{word.upper()}!!" for word in generate_words(seed, 40))


def create_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, quality int")


TEXTS = [
    " ".join(generate_words(n, 40)) if n % 3 else make_junk_text(n) for n in range(90)
]


@pytest.fixture(scope="module")
def model(spark):
    docs = create_documents_df(
        spark, [*enumerate(TEXTS), (1, TEXTS[1]), (90, None), (None, "no id")]
    )
    labels = [(n, int(n % 3 > 0)) for n in range(91)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    return fit_quality_model(docs, create_labels_df(spark, labels), dimensions=16)


def test_one_training_example_per_labelled_document(model):
    assert model.examples.shape == (91, 16)


def test_training_example_count_is_capped(spark):
    labels = create_labels_df(spark, [(n, 1) for n in range(90)])
    assert (
        len(
            fit_quality_model(
                create_documents_df(spark, enumerate(TEXTS)), labels, 10
            ).labels
        )
        == 10
    )


def test_knn_votes_match_brute_force(model):
    scores = model.vote(pa.array(TEXTS), neighbours=45)
    for vector, score in zip(model.examples, scores):
        similarities = model.examples.astype(float) @ vector
        weights = similarities * (similarities >= max(sorted(similarities)[-45], 0))
        assert score == pytest.approx(weights @ model.labels / weights.sum())


def test_handles_edge_cases(spark, model):
    rows = [
        *make_edge_case_rows(),
        (100, make_junk_text("new")),
        (101, generate_words("new", 40)),
    ]
    result = score_quality(create_documents_df(spark, rows), model)
    assert [0 <= row["score"] <= 1 for row in collect_dicts(result)] == [True] * len(
        rows
    )
    scores = collect_by_id(result)
    assert [scores[doc_id]["score"] for doc_id in (0, 1, 2, 100, 101)] == [
        0,
        0,
        0,
        0,
        1,
    ]


def test_detects_repetition_of_unseen_words(spark):
    texts = [
        generate_words(n, 40) if n % 2 else generate_words(n, 2) * 20 for n in range(62)
    ]
    docs = create_documents_df(spark, enumerate(texts))
    trained_model = fit_quality_model(
        docs, create_labels_df(spark, [(n, n % 2) for n in range(60)])
    )
    scores = collect_by_id(score_quality(docs, trained_model))
    assert (scores[60]["score"], scores[61]["score"]) == (0, 1)


def test_empty_labels_and_empty_input(spark):
    docs = create_documents_df(spark, [(1, "some text")])
    untrained_model = fit_quality_model(docs, create_labels_df(spark, []))
    assert collect_dicts(score_quality(docs, untrained_model)) == [
        {"doc_id": 1, "score": 0}
    ]
    assert (
        score_quality(create_documents_df(spark, []), untrained_model).collect() == []
    )


def test_held_out_accuracy_on_sample_corpus(spark, corpus_dir):
    predictions = collect_by_id(document_quality(spark, corpus_dir))
    is_correct = [
        predictions[label["doc_id"]]["predicted"] == label["quality"]
        for label in read_table(corpus_dir, "labels")
        if predictions[label["doc_id"]]["held_out"]
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) > 0.95
