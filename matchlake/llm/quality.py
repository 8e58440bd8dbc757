"""Document quality scoring using k-nearest neighbours over labelled examples.

Each word produces three terms: the word itself, its shape (such as ``Aa,`` for a capitalised word
before a comma), and the distance to its previous occurrence. These capture topic, style and
repetitiveness. Latent semantic analysis (Deerwester et al., 1990), fitted on the labelled examples,
projects the weighted terms to a low-dimensional embedding. The example embeddings are broadcast,
and every document is compared with all of them.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from matchlake.llm.ragged import from_binary, segment_ids, to_binary
from matchlake.llm.tasks import per_text, broadcast_model, select_texts
from matchlake.llm.words import (
    SPACE,
    WordSpans,
    split_on_spaces,
    split_words,
    translate_bytes,
)

# Number of feature buckets for words, word shapes and repeat distances.
_TERMS_PER_KIND = (1024, 992, 32)
_NUM_TERMS = sum(_TERMS_PER_KIND)

# Unit vectors are scaled by this factor and rounded. Their dot products are then exact in float32,
# so the nearest neighbours do not depend on the hardware or on the other texts in a block.
_QUANTIZATION_SCALE = 2048

_BLOCK_ROWS = 128
_FITTING_ROWS = 1024
_POWER_ITERATIONS = 4

_BYTES_BY_SHAPE = {
    b"A": string.ascii_uppercase.encode(),
    b"a": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    b"0": string.digits.encode(),
    b" ": string.whitespace.encode(),
}
_SHAPE_TABLE = bytes.maketrans(
    b"".join(_BYTES_BY_SHAPE.values()),
    b"".join(shape * len(chars) for shape, chars in _BYTES_BY_SHAPE.items()),
)


def _extract_word_shapes(texts: pa.Array) -> WordSpans:
    """Collapse each run of uppercase, lowercase, digit or identical characters to one symbol."""
    symbols, offsets = translate_bytes(texts, _SHAPE_TABLE)
    indices = np.flatnonzero(
        (np.diff(symbols, prepend=np.uint8(SPACE)) != 0) | (symbols == SPACE)
    )
    return split_on_spaces(symbols.take(indices), np.searchsorted(indices, offsets))


def _compute_repeat_distances(
    word_hashes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return the bit length of each word's distance to its previous use in the text, or 0."""
    keys = word_hashes + text_indices.view(np.uint64)
    order = np.argsort(keys, kind="stable")
    distances = np.zeros(len(word_hashes), np.uint64)
    distances[order[1:]] = np.frexp(np.diff(order) * (np.diff(keys[order]) == 0))[1]
    return distances


def _term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square root of the relative term frequency for each text and term."""
    words = split_words(texts)
    hashes = words.hashes()
    text_indices = segment_ids(words.per_text())
    counts = []
    term_groups = (
        hashes,
        _extract_word_shapes(texts).hashes(),
        _compute_repeat_distances(hashes, text_indices),
    )
    for terms, width in zip(term_groups, _TERMS_PER_KIND):
        flat_indices = text_indices * width + (terms % width).view(np.int64)
        counts.append(
            np.bincount(flat_indices, minlength=len(texts) * width).reshape(-1, width)
        )
    return np.sqrt(np.hstack(counts) / np.maximum(words.per_text(), 1)[:, None]).astype(
        np.float16
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def _apply_idf_weights(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Apply IDF weights, then L2-normalize each term group so all groups contribute equally."""
    term_groups = np.hsplit(terms * idf, np.cumsum(_TERMS_PER_KIND[:-1]))
    return np.hstack([_l2_normalize(group) for group in term_groups])


@dataclass(frozen=True)
class QualityModel:
    """Fitted LSA projection, with the embeddings and labels of the training examples."""

    idf: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def vote(self, texts: pa.Array, neighbours: int) -> np.ndarray:
        scores = np.zeros(len(texts))
        if not len(self.labels):
            return scores
        vectors = _embed(_term_weights(texts), self.idf, self.basis)
        kth = max(len(self.labels) - neighbours, 0)
        for start in range(0, len(texts), _BLOCK_ROWS):
            similarity = vectors[start : start + _BLOCK_ROWS] @ self.examples.T
            min_similarity = np.maximum(
                np.partition(similarity, kth, axis=1)[:, kth], 1
            )
            neighbour_indices = np.flatnonzero(similarity >= min_similarity[:, None])
            rows, cols = np.divmod(neighbour_indices, len(self.labels))
            weights = similarity.take(neighbour_indices)
            weighted_sum = np.bincount(
                rows, weights * self.labels[cols], len(similarity)
            )
            total_weight = np.bincount(rows, weights, len(similarity))
            scores[start : start + _BLOCK_ROWS] = weighted_sum / np.maximum(
                total_weight, 1
            )
        return scores


def _embed(terms: np.ndarray, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    blocks = np.array_split(terms, len(terms) // _BLOCK_ROWS + 1)
    vectors = np.concatenate(
        [_apply_idf_weights(block, idf) @ basis for block in blocks]
    )
    return np.rint(_QUANTIZATION_SCALE * _l2_normalize(vectors)).astype(np.float32)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8192, dimensions: int = 64
) -> QualityModel:
    """Fit a model on up to ``max_examples`` documents with a 0 or 1 ``quality`` in ``labels``.

    Examples are sampled by smallest id hash. The limit bounds both the data collected to the driver
    (4 KB per example) and the model size (``4 * dimensions`` bytes per example). Null labels and
    labels with no matching document are ignored. For duplicate ids, labels are averaged and the
    lexicographically largest text is used.
    """
    sampled_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy(col("doc_id").cast("bigint").alias("doc_id"))
        .agg(avg(col("quality").cast("double")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    def encode_terms(texts: pa.Array) -> pa.Array:
        return to_binary(
            _term_weights(texts).ravel(), np.arange(len(texts) + 1) * _NUM_TERMS
        )

    sample = (
        select_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("doc_id", "label", per_text(encode_terms, "binary").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    terms = (
        from_binary(sample["terms"].combine_chunks())[0]
        .view(np.float16)
        .reshape(-1, _NUM_TERMS)
    )
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    basis = _fit_latent_basis(terms, idf, dimensions)
    return QualityModel(
        idf, basis, _embed(terms, idf, basis), sample["label"].to_numpy()
    )


def _fit_latent_basis(
    terms: np.ndarray, idf: np.ndarray, dimensions: int
) -> np.ndarray:
    """Approximate the span of the examples' top right singular vectors by subspace iteration."""
    gram_matrix = np.zeros((_NUM_TERMS, _NUM_TERMS), np.float32)
    for block in np.array_split(terms, len(terms) // _FITTING_ROWS + 1):
        tfidf = _apply_idf_weights(block, idf).astype(np.float32)
        gram_matrix += tfidf.T @ tfidf
    basis = np.random.default_rng(0).standard_normal(
        (_NUM_TERMS, dimensions), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(gram_matrix @ basis)[0]
    return basis.astype(np.float64)


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15
) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, based only on its full text.

    The score is the mean label of the nearest ``neighbours`` examples, including ties, weighted by
    cosine similarity. A text with no similar example scores 0, which covers null or empty texts and
    models with no examples. Rows are scored independently and without a shuffle, so null ids and
    duplicate rows are preserved. Empty input produces empty output.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    score = per_text(
        lambda texts: pa.array(model_bc.value.vote(texts, neighbours)), "double"
    )
    return docs.select(col("doc_id").cast("bigint"), score.alias("score"))
