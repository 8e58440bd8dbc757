"""Predefined jobs that each run one operator over the full input tables and report the results.

The input directory contains ``documents``, ``labels``, ``benchmark`` or ``conversations`` as
``<table>.parquet``. Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the
``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    crc32,
    format_string,
    length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from matchlake.llm.chat_windows import format_conversations, parse_turns, target_texts
from matchlake.llm.decontamination import flag_contaminated
from matchlake.llm.exact_duplicates import exact_duplicates
from matchlake.llm.language_id import fit_language_model, identify_languages
from matchlake.llm.lm_scores import score_documents
from matchlake.llm.minhash import MinHash
from matchlake.llm.near_duplicates import near_duplicates
from matchlake.llm.quality import fit_quality_model, score_quality
from matchlake.llm.source_mixing import cycling_weights, plan_mix
from matchlake.llm.token_counts import count_tokens
from matchlake.llm.token_files import read_token_files, write_token_files
from matchlake.session import new_scratch_dir, configure_session

COUNTING_TOKENIZER = "word_bpe_49k.json"
ENCODING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
CONTEXT_TOKENS = 2048
GOOD_QUALITY = 0.3
SOURCE_WEIGHTS = cycling_weights(1, 2, 3)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{input_dir}/{name}.parquet")


def _tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership using the CRC32 of the id, so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def document_token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    docs = read_table(spark, input_dir, "documents")
    counts = count_tokens(docs, _tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def encode_and_list_documents(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read them back and return each document's offset and checksum.

    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    token_dir = output_dir or new_scratch_dir(docs.sparkSession)
    write_token_files(
        docs, token_dir, _tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir), END_ID
    )
    encoded_docs = read_token_files(docs.sparkSession, token_dir)
    return encoded_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_token_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files and read them back for verification."""
    return encode_and_list_documents(
        read_table(spark, input_dir, "documents"), output_dir, tokenizer_dir
    )


def near_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near duplicates using three-word shingles and a Jaccard threshold of 0.85."""
    docs = read_table(spark, input_dir, "documents")
    return near_duplicates(docs, MinHash(shingle_words=3, threshold=0.85))


# Equivalent query in DuckDB SQL.
NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM numbered WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON one = a.doc_id JOIN sizes b ON other = b.doc_id
    WHERE 100 * common >= 85 * (a.n + b.n - common)
), reached AS (
    SELECT doc_id, doc_id AS found FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON found = one
)
SELECT doc_id, n AS n_shingles, min(found) AS component_id, doc_id = min(found) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def conversation_windows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format conversations as training windows that fit the context length, with loss masks."""
    return format_conversations(
        read_table(spark, input_dir, "conversations"), CONTEXT_TOKENS
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, then hash the turns and targets parsed back from its windows.

    The digests match those of the input if no turn was dropped, modified, injected or used as a
    target twice. SHA-256 needs the full text at once, so unlike formatting, this check collects a
    conversation's windows into one row. Single-window conversations are hashed directly, without
    collecting their text.
    """
    new_turns = F.slice(parse_turns(col("text")), col("n_repeated") + 1, length("text"))
    windows = format_conversations(turns, CONTEXT_TOKENS).withColumn("turns", new_turns)
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    targets = target_texts(col("text"), col("loss_spans"))
    parsed_windows = windows.withColumns(
        {
            "lines": array_join(lines, ""),
            "targets": array_join(targets, ""),
        }
    )
    is_only_window = (col("position") == 0) & col("is_last")

    def compute_digest(col_name: str) -> Column:
        chunks = sort_array(
            collect_list(when(~is_only_window, struct("position", col_name)))
        )
        single_window_digest = F.max(when(is_only_window, sha2(col_name, 256)))
        return coalesce(
            single_window_digest, sha2(array_join(chunks[col_name], ""), 256)
        )

    return parsed_windows.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        compute_digest("lines").alias("turns_sha256"),
        F.sum(length("targets")).alias("loss_chars"),
        compute_digest("targets").alias("loss_sha256"),
        F.sum(length("text")).alias("formatted_chars"),
    )


def exact_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents with identical text and mark the latest (largest id) in each as kept."""
    return exact_duplicates(read_table(spark, input_dir, "documents"), keep="largest")


# Equivalent query in DuckDB SQL.
EXACT_DUPLICATE_DOCUMENTS_SQL = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""


def document_probabilities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute document log probabilities under models fitted on the corpus, holding out 1/7."""
    return score_documents(
        read_table(spark, input_dir, "documents"), held_out=_in_fold(2, 7)
    )


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on ``labels``, holding out 1/5."""
    docs = read_table(spark, input_dir, "documents")
    held_out = _in_fold(0, 5)
    model = fit_quality_model(
        docs, read_table(spark, input_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= GOOD_QUALITY).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plan per-document sampling for a corpus-sized mix, with source weights cycling 1, 2, 3."""
    plan = plan_mix(read_table(spark, input_dir, "documents"), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "rate"
    )


def contaminated_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag whether each document is contaminated with an item from ``benchmark``."""
    docs = read_table(spark, input_dir, "documents")
    return flag_contaminated(docs, read_table(spark, input_dir, "benchmark"))


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on ``lang``, holding out 1/4."""
    docs = read_table(spark, input_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
