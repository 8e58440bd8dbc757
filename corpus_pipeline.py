"""Corpus pipeline: language filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes the session, the previous stage's output and the input table directory. All but
the last return documents with their columns unchanged, including extra columns of any name.
Every stage processes texts of any length without truncation and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from matchlake.llm.decontamination import drop_contaminated
from matchlake.llm.language_id import fit_language_model, filter_by_language_score
from matchlake.llm.near_duplicates import drop_near_duplicates
from matchlake.llm.queries import SOURCE_WEIGHTS, encode_and_list_documents, read_table
from matchlake.llm.source_mixing import mix_sources
from matchlake.session import successive_tables


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop texts in no known language.

    Texts without letters, including null and empty ones, are dropped. Duplicate rows and rows with
    a null ``lang`` or id do not contribute to training but are still scored. If no row has a
    label, every text containing a letter is kept.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near-duplicates, linked by 80% five-word shingle overlap.

    The smallest id is kept, and exact duplicate rows are reduced to one. Null and empty texts, and
    rows with a null id, never match another row.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item in the ``benchmark`` table.

    Null and empty texts or items never match, and an empty benchmark drops nothing. Rows with the
    same id, including null, are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so each source has its target share of the word count.

    A null source is treated as a separate source. A null or empty text has no words and is kept
    once. Rows with the same id and source, including nulls, get the same number of copies. A hash
    of the id breaks ties between documents of equal size.
    """
    return mix_sources(docs, SOURCE_WEIGHTS)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every document copy as token ids and return a manifest of their locations.

    A null or empty text encodes to just the end token. Null ids sort first, and copies of a
    document are stored contiguously.
    """
    return encode_and_list_documents(docs, output_dir)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the token file manifest.

    Each stage's output is written to the shared checkpoint directory and read back, so executor
    loss never recomputes an earlier stage. A checkpoint is deleted once the next one is written.
    Token files are retained in ``output_dir``, which defaults to a new checkpoint subdirectory.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with successive_tables() as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir, output_dir)
