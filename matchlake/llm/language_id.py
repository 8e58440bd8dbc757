"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean log frequency of its longest n-grams seen in any
language. Words and n-grams unseen in a given language get a fixed low frequency for that language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, xxhash64

from matchlake.errors import MatchlakeError
from matchlake.llm.ragged import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from matchlake.llm.tasks import split_batches, per_text, broadcast_model, select_texts
from matchlake.llm.words import WordSpans, alphabet, split_alphabet_words, hash_spans
from matchlake.session import materialize, create_local_df

UNDETERMINED = "und"

_LETTER = r"\pL"
_MAX_NGRAM_LENGTH = 5

# Level 0 holds whole words; level n holds character n-grams.
_WORD_LEVEL = 0

# Natural log probability assigned to features unseen in a language.
_UNSEEN_LOG_PROB = np.log(1e-7)

# Maximum number of feature counts in a model. Each takes about 50 bytes, including hash tables.
_MAX_MODEL_ENTRIES = 10_000_000


def _deduplicate_words(words: WordSpans) -> tuple[WordSpans, np.ndarray, np.ndarray]:
    """Return the unique words, their hashes, and the unique-word index of every occurrence."""
    codes, hashes = pd.factorize(words.hashes())
    positions = np.zeros(len(hashes), np.int64)
    positions[codes] = np.arange(len(codes))
    unique_words = words._replace(
        starts=words.starts[positions], lengths=words.lengths[positions]
    )
    return unique_words, hashes, codes


def _hash_ngrams(
    words: WordSpans, word_ids: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected words' n-gram hashes and word indices. Words are space-padded for n > 1."""
    padding = int(n > 1)
    counts = np.maximum(words.lengths[word_ids] + 2 * padding - n + 1, 0)
    starts = concat_ranges(words.starts[word_ids] - padding, counts)
    return hash_spans(words.symbols, starts, np.full(len(starts), n)), np.repeat(
        word_ids, counts
    )


@dataclass(frozen=True)
class _Level:
    """Sparse feature-by-language table of gains: log frequencies relative to the unseen baseline."""

    features: pd.Index
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, counts: pa.Table) -> "_Level":
        counts = counts.sort_by([("feature", "ascending"), ("language", "ascending")])
        features, sizes = np.unique(counts["feature"].to_numpy(), return_counts=True)
        languages = counts["language"].to_numpy()
        count = counts["count"].to_numpy()
        gains = (
            np.log(count / np.bincount(languages, count)[languages]) - _UNSEEN_LOG_PROB
        )
        return cls(
            pd.Index(features),
            lengths_to_offsets(sizes),
            languages,
            gains.clip(1).astype("f4"),
        )

    def add_to(
        self, scores: np.ndarray, hashes: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Add each word's mean gain over known features to ``scores``; return a mask of matched words."""
        feature_ids = self.features.get_indexer(hashes.view(np.int64))
        feature_ids, word_ids = (
            feature_ids[feature_ids >= 0],
            word_ids[feature_ids >= 0],
        )
        match_counts = np.bincount(word_ids, minlength=len(scores))
        sizes = self.offsets[feature_ids + 1] - self.offsets[feature_ids]
        entries = concat_ranges(self.offsets[feature_ids], sizes)
        word_ids = np.repeat(word_ids, sizes)
        flat_indices = word_ids * scores.shape[1] + self.languages[entries]
        np.add.at(
            scores.ravel(), flat_indices, self.gains[entries] / match_counts[word_ids]
        )
        return match_counts > 0


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and their feature frequencies at each backoff level."""

    languages: list[str]
    levels: list[_Level]
    word_characters: np.ndarray

    def identify(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        confidence = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        if self.languages:
            words = split_alphabet_words(
                texts.filter(has_letters), self.word_characters
            )
            unique_words, hashes, codes = _deduplicate_words(words)
            scores, is_known = self._word_scores(unique_words, hashes)
            best_lang = segment_sums(scores.take(codes, axis=0), words.offsets).argmax(
                axis=1
            )
            odds = np.exp(scores)
            posterior = odds * (is_known / odds.sum(axis=1))[:, None]
            prob_sums = segment_sums(
                posterior[codes, best_lang[segment_ids(words.per_text())]],
                words.offsets,
            )
            labels[has_letters] = np.array(self.languages, object)[best_lang]
            confidence[has_letters] = np.minimum(
                prob_sums / np.maximum(words.per_text(), 1), 1
            )
        columns = [pa.array(labels, pa.string()), pa.array(confidence)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    def _word_scores(
        self, words: WordSpans, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = np.zeros((len(hashes), len(self.languages)))
        is_known = self.levels[_WORD_LEVEL].add_to(
            scores, hashes, np.arange(len(hashes))
        )
        for n in range(_MAX_NGRAM_LENGTH, 0, -1):
            is_known |= self.levels[n].add_to(
                scores, *_hash_ngrams(words, np.flatnonzero(~is_known), n)
            )
        return scores, is_known


def fit_language_model(docs: DataFrame, max_examples: int = 10_000) -> LanguageModel:
    """Fit a model on the full ``text`` and ``lang`` label of at most ``max_examples`` documents.

    The sample is stratified about equally across languages, so rare languages are learned as well
    as dominant ones. Within each language, the documents with the lowest id hashes are selected. No
    words or n-grams are pruned. Rows with a null language or id are ignored, and duplicates count
    once.
    """
    labelled = select_texts(docs, col("lang").cast("string")).dropna(
        subset=["doc_id", "lang"]
    )
    lang_counts = sorted(
        labelled.groupBy("lang").count().limit(max_examples + 1).collect()
    )
    if len(lang_counts) > max_examples:
        raise MatchlakeError(
            f"There are more languages than the {max_examples} examples allowed."
        )
    word_characters = alphabet("LM")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for language in batch["language"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                yield from _count_features(
                    split_alphabet_words(texts, word_characters), language
                )

    counts = materialize(
        _sample_examples(labelled, lang_counts, max_examples)
        .mapInArrow(
            count_partition,
            "level tinyint, feature bigint, language smallint, count bigint",
        )
        .groupBy("level", "feature", "language")
        .agg(F.sum("count").alias("count"))
    )
    if counts.count() > _MAX_MODEL_ENTRIES:
        raise MatchlakeError(
            "The language model is too large to broadcast; lower max_examples."
        )
    counts = counts.toArrow()
    levels = [
        _Level.of(counts.filter(pc.field("level") == level))
        for level in range(_MAX_NGRAM_LENGTH + 1)
    ]
    return LanguageModel([name for name, _ in lang_counts], levels, word_characters)


def _sample_examples(
    labelled: DataFrame, lang_counts: list[tuple[str, int]], max_examples: int
) -> DataFrame:
    """Return a stratified sample with ``text`` and ``language`` index, ranking only the ids."""
    languages = create_local_df(
        labelled.sparkSession,
        [(index, *lang_count) for index, lang_count in enumerate(lang_counts)],
        "language smallint, lang string, size bigint",
    )
    # Proportional to the document's expected rank within its language.
    expected_rank = shiftrightunsigned(xxhash64("doc_id"), 1) * col("size").cast(
        "double"
    )
    sampled_ids = (
        labelled.select("lang", "doc_id")
        .join(broadcast(languages), "lang")
        .orderBy(expected_rank, "doc_id", "lang")
        .limit(max_examples)
    )
    examples = labelled.join(broadcast(sampled_ids), ["lang", "doc_id"])
    return (
        examples.select("doc_id", "language", "text")
        .distinct()
        .sortWithinPartitions("language")
    )


def _count_features(words: WordSpans, language: int) -> Iterator[pa.RecordBatch]:
    unique_words, word_hashes, codes = _deduplicate_words(words)
    word_counts = np.bincount(codes)
    all_ids = np.arange(len(word_hashes))
    for level in range(_MAX_NGRAM_LENGTH + 1):
        is_word = level == _WORD_LEVEL
        hashes, word_ids = (
            (word_hashes, all_ids)
            if is_word
            else _hash_ngrams(unique_words, all_ids, level)
        )
        codes, features = pd.factorize(hashes)
        yield pa.record_batch(
            {
                "level": np.full(len(features), level, np.int8),
                "feature": features.view(np.int64),
                "language": np.full(len(features), language, np.int16),
                "count": np.bincount(codes, word_counts[word_ids]).astype(np.int64),
            }
        )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    model_bc = broadcast_model(docs.sparkSession, model)
    return per_text(
        lambda texts: model_bc.value.identify(texts), "lang_pred string, score double"
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, based only on its full text.

    Predicts the language with the highest total word score, breaking ties by name. ``score`` is the
    mean per-word probability of that language: near 1 for monolingual text, lower for mixed text,
    and 0 for an unknown script.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Rows are processed independently, so null ids and duplicate rows are preserved.
    Empty input produces an empty result. No shuffle is required.
    """
    predictions = docs.select(
        col("doc_id").cast("bigint"), _predict_language(docs, model).alias("found")
    )
    return predictions.select("doc_id", "found.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Keep documents whose predicted language scores at least ``min_score``, preserving all columns.

    Null texts and texts without letters are always dropped. A model with no languages cannot score
    the remaining documents, so they are all kept.
    """
    if not model.languages:
        return docs.where(col("text").rlike(_LETTER))
    prediction = _predict_language(docs, model)
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
