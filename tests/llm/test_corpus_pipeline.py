from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from matchlake.llm.queries import ENCODING_TOKENIZER
from matchlake.llm.token_files import read_token_files
from tests.llm.texts import replace_words, create_documents_df, generate_words
from tests.support import collect_dicts, collect_sorted_tuples

STAGES = dict(corpus_pipeline.STAGES)
EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars bigint"

# Synthetic data: a null in every column, empty and very long texts, and duplicate texts and rows.
ITEM = generate_words("item", 30)
LONG = generate_words("long", 30_000)
EDGE_CASE_ROWS = [
    (1, None, "en", "a", 0),
    (2, "", "en", "a", 0),
    (3, generate_words(3, 40), None, "a", None),
    (4, generate_words(4, 40), "en", None, 0),
    (None, generate_words("no id", 40), "en", "b", 0),
    *[(5, generate_words(5, 40), "en", "b", 0)] * 2,
    (6, generate_words(5, 40), "en", "b", 0),
    (7, LONG, "en", "a", 0),
    (8, LONG + ITEM, "en", "b", 0),
]


@pytest.fixture(scope="module")
def odd_benchmark_dir(tmp_path_factory):
    benchmark_dir = tmp_path_factory.mktemp("odd")
    item = " ".join(ITEM)
    items = pa.table(
        {"item_id": [None, 1, 1, 2, 3], "text": [item, item, item, None, ""]}
    )
    pq.write_table(items, benchmark_dir / "benchmark.parquet")
    return str(benchmark_dir)


def count_doc_ids(df) -> Counter:
    return Counter(doc_id for doc_id, in collect_sorted_tuples(df, "doc_id"))


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", [1, 2]),
        ("near_duplicates", [5, 6, 8]),
        ("decontamination", [8]),
    ],
)
def test_filter_stage_drops_only_expected_edge_case_rows(
    spark, odd_benchmark_dir, name, dropped
):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS, EXTRA_COLUMNS_DDL)
    filtered_df = STAGES[name](spark, docs_df, odd_benchmark_dir)
    assert filtered_df.dtypes == docs_df.dtypes
    assert count_doc_ids(filtered_df) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    ) - Counter(dropped)


def test_mix_handles_edge_case_rows(spark, odd_benchmark_dir):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS, EXTRA_COLUMNS_DDL)
    mixed_df = corpus_pipeline.mix(spark, docs_df, odd_benchmark_dir)
    copy_counts = count_doc_ids(mixed_df)
    assert mixed_df.dtypes == docs_df.dtypes
    assert (copy_counts[1], copy_counts[2], copy_counts[4]) == (1, 1, 3)
    assert copy_counts[5] in (2, 4, 6) and copy_counts[None] in (1, 2, 3)


def test_encode_handles_edge_case_rows(spark, odd_benchmark_dir):
    manifest_df = corpus_pipeline.encode(
        spark,
        create_documents_df(spark, EDGE_CASE_ROWS, EXTRA_COLUMNS_DDL),
        odd_benchmark_dir,
    )
    offsets, ids, token_counts = zip(
        *collect_sorted_tuples(manifest_df, "start", "doc_id", "n_tokens")
    )
    assert ids == (None, 1, 2, 3, 4, 5, 5, 6, 7, 8)
    assert offsets == (0, *accumulate(token_counts[:-1]))
    assert token_counts[1] == token_counts[2] == 1 and token_counts[-2] > len(LONG)


@pytest.mark.parametrize("name", STAGES)
def test_empty_input(spark, odd_benchmark_dir, name):
    assert (
        STAGES[name](
            spark, create_documents_df(spark, [], EXTRA_COLUMNS_DDL), odd_benchmark_dir
        ).collect()
        == []
    )


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer_dir):
    # Synthetic corpus: 30 clean documents of 100 words, then five that must be filtered out.
    item = generate_words("item", 30)
    clean_docs = [generate_words(n, 100) for n in range(30)]
    texts = [
        " ".join(words)
        for words in (
            *clean_docs,
            clean_docs[0],
            replace_words(clean_docs[1], 0),
            clean_docs[2] + item,
        )
    ]
    texts += ["12 34 56", None]
    pq.write_table(
        pa.table(
            {
                "doc_id": range(35),
                "text": texts,
                "lang": ["en"] * 35,
                "source": ["a", "b"] * 17 + ["a"],
                "n_chars": [len(text or "") for text in texts],
            }
        ),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [" ".join(item)]}),
        tmp_path / "benchmark.parquet",
    )

    manifest = collect_dicts(
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").orderBy("start")
    )

    ids = [doc["doc_id"] for doc in manifest]
    assert ids == sorted(ids) and max(ids) < 30
    assert Counter(doc_id % 2 for doc_id in ids) == {0: 10, 1: 20}
    assert [d["start"] for d in manifest] == [
        0,
        *accumulate(d["n_tokens"] for d in manifest[:-1]),
    ]
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / ENCODING_TOKENIZER))
    for doc in collect_dicts(read_token_files(spark, f"{tmp_path}/out")):
        *token_ids, eos_id = np.frombuffer(doc["ids"], "<u4").tolist()
        assert (tokenizer.decode(token_ids), eos_id) == (texts[doc["doc_id"]], 2)
    assert not list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("matchlake-staged-*")
    )
