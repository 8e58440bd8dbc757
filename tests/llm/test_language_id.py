import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from matchlake.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from matchlake.llm.queries import document_languages
from tests.llm.texts import (
    collect_by_id,
    create_documents_df,
    make_edge_case_rows,
    generate_words,
)
from tests.support import collect_sorted_tuples

# Alphabets of three synthetic test languages.
LETTERS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "абвгд"}
TRAINING_SAMPLES = [
    (" ".join(generate_words(f"{lang}{n}", 50, letters)), lang)
    for lang, letters in LETTERS.items()
    for n in range(8)
]


def create_labelled_df(spark, rows):
    return create_documents_df(spark, rows, ", lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, *row) for doc_id, row in enumerate(TRAINING_SAMPLES)]
    invalid_rows = [rows[0], (100, "xyz", None), (101, None, "aa"), (None, "xyz", "bb")]
    return fit_language_model(create_labelled_df(spark, rows + invalid_rows))


def features(word, level) -> list[str]:
    padded = f" {word} " if level > 1 else word
    return (
        [padded[i : i + level] for i in range(len(padded) - level + 1)]
        if level
        else [word]
    )


def brute_force_language(text) -> tuple[str, float]:
    counts = defaultdict(Counter)
    for example, lang in TRAINING_SAMPLES:
        for level in range(6):
            counts[lang, level].update(
                f for word in example.split() for f in features(word, level)
            )
    words = re.findall(r"[^\W\d_]+", text.lower())
    scores = []
    for word in words:
        for level in (0, 5, 4, 3, 2, 1):
            tables = [counts[lang, level] for lang in LETTERS]
            if known_features := [
                f for f in features(word, level) if any(f in table for table in tables)
            ]:
                scores.append(
                    [
                        np.mean(
                            [
                                math.log(table[f] / table.total() or 1e-7)
                                for f in known_features
                            ]
                        )
                        for table in tables
                    ]
                )
                break
    best_index = np.sum(scores, axis=0).argmax()
    likelihoods = np.exp(scores)
    return list(LETTERS)[best_index], (
        likelihoods[:, best_index] / likelihoods.sum(axis=1)
    ).sum() / len(words)


def test_known_words_and_backoff_match_brute_force(model):
    texts = [
        TRAINING_SAMPLES[0][0].upper(),
        " ".join(generate_words(1, 9, LETTERS["bb"])),
        "zaz, zzb 12 qq",
        "вгдабвгд ab",
        " ".join(generate_words(2, 6, "efgh") + TRAINING_SAMPLES[9][0].split()[:2]),
    ]
    for text, prediction in zip(texts, model.identify(pa.array(texts)).to_pylist()):
        lang, score = brute_force_language(text)
        assert prediction == {
            "lang_pred": lang,
            "score": pytest.approx(score, rel=1e-4),
        }


def test_handles_edge_cases(spark, model):
    rows = [*make_edge_case_rows(), (100, "12 + 3 = 15 ́"), (101, "ελληνικά")]
    result = identify_languages(create_documents_df(spark, rows), model)
    predictions = collect_by_id(result)
    assert result.count() == len(rows)
    for doc_id, text in rows:
        has_letter = any(map(str.isalpha, text or ""))
        assert predictions[doc_id]["lang_pred"] in (LETTERS if has_letter else ["und"])
        assert 0 <= predictions[doc_id]["score"] <= has_letter
    assert (predictions[101]["lang_pred"], predictions[101]["score"]) == ("aa", 0)


def test_filter_keeps_only_identified_documents(spark, model):
    docs = create_documents_df(
        spark,
        [
            (1, generate_words(3, 20, LETTERS["cc"])),
            (2, "123"),
            (3, None),
            (4, "ελλάς"),
        ],
    )
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns and collect_sorted_tuples(
        filtered_df, "doc_id", "score"
    ) == [(1, "extra")]


def test_training_sample_includes_rare_language(spark):
    rows = [(n, f"common {'x' * (n + 1)}", "aa") for n in range(200)] + [
        (200, "rare", "bb")
    ]
    small_model = fit_language_model(create_labelled_df(spark, rows), max_examples=6)
    assert (
        len(small_model.levels[0].features) == 1 + 6
    ), "the common word, and one from each example"
    assert small_model.identify(pa.array(["rare"]))[0]["lang_pred"].as_py() == "bb"


def test_empty_labels_and_empty_input(spark):
    untrained_model = fit_language_model(create_labelled_df(spark, []))
    assert collect_sorted_tuples(
        identify_languages(create_documents_df(spark, [(1, "a")]), untrained_model)
    ) == [(1, "und", 0)]
    assert (
        identify_languages(create_documents_df(spark, []), untrained_model).collect()
        == []
    )


def test_held_out_accuracy_on_sample_corpus(spark, corpus_dir, corpus):
    predictions = collect_by_id(document_languages(spark, corpus_dir))
    held_out = [doc for doc in corpus if predictions[doc["doc_id"]]["held_out"]]
    is_correct = [
        predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.97


def test_untrained_model_rejects_only_texts_without_letters(spark):
    docs = create_labelled_df(
        spark, [(1, "ελλάς", None), (2, "12 !", None), (3, None, None)]
    )
    assert collect_sorted_tuples(
        filter_by_language_score(docs, fit_language_model(docs)), "doc_id"
    ) == [(1,)]
