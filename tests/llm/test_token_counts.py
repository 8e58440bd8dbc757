from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from matchlake.llm.queries import (
    COUNTING_TOKENIZER,
    ENCODING_TOKENIZER,
    document_token_counts,
)
from matchlake.llm.token_counts import count_tokens, scan_counts
from matchlake.llm.transducer import Transducer
from tests.llm.texts import EDGE_CASE_TEXTS, create_documents_df, make_edge_case_rows
from tests.support import assert_rows

FRAGMENTS = [
    *"'stremvld1!? \n\t\u3000é日Ġ",
    "ing",
    "the",
    "́",
    "<|endoftext|>",
    "aaaaaaaaa",
    ".....",
    "2023",
    "  ",
    "\n\n",
]


@pytest.fixture(scope="module", params=[COUNTING_TOKENIZER, ENCODING_TOKENIZER])
def path(tokenizer_dir, request):
    return tokenizer_dir / request.param


@pytest.fixture(scope="module")
def library_count(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def transducer(path):
    return Transducer(path.read_text(encoding="utf-8"))


@settings(deadline=None, database=None, max_examples=150)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
    ),
    width=st.sampled_from([1, 2, 5, 32]),
)
def test_counts_match_reference_tokenizer_for_any_chunk_width(
    transducer, library_count, texts, width
):
    assert scan_counts(transducer, texts, width).tolist() == list(
        map(library_count, texts)
    )


def test_small_table_and_state_limit_do_not_affect_counts(path, library_count):
    small_transducer = Transducer(
        path.read_text(encoding="utf-8"), max_states=5, table_bits=3
    )
    for text in EDGE_CASE_TEXTS[1:]:
        assert scan_counts(small_transducer, [text], 64).tolist() == [
            library_count(text)
        ]


@pytest.mark.parametrize("unit", ["a", "-", "ha", "abc", " ", "7", "🙂"])
def test_long_repetition_requires_few_passes(transducer, library_count, unit):
    texts = [f"{prefix} {unit * 30_000} end" for prefix in ("b", "bb")]
    spy = Mock(wraps=transducer)
    assert scan_counts(spy, texts).tolist() == list(map(library_count, texts))
    assert spy.run.call_count < 30


def test_handles_edge_cases(spark, path, library_count):
    assert_rows(
        count_tokens(create_documents_df(spark, make_edge_case_rows()), path),
        [
            {
                "doc_id": doc_id,
                "n_bytes": len((text or "").encode()),
                "n_tokens": library_count(text),
            }
            for doc_id, text in make_edge_case_rows()
        ],
    )


def test_empty_input(spark, path):
    assert count_tokens(create_documents_df(spark, []), path).collect() == []


def test_rejects_unsupported_tokenizer(spark, path, tmp_path):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.normalizer = normalizers.NFKD()
    tokenizer.save(str(tmp_path / "other.json"))
    with pytest.raises(ValueError):
        count_tokens(create_documents_df(spark, []), tmp_path / "other.json")


def test_sample_corpus(spark, corpus_dir, corpus, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / COUNTING_TOKENIZER))
    counts = [
        len(tokenizer.encode(doc["text"], add_special_tokens=False)) for doc in corpus
    ]
    assert_rows(
        document_token_counts(spark, corpus_dir),
        [
            {
                **doc,
                "n_bytes": len(doc["text"].encode()),
                "n_tokens": n,
                "over_limit": n > 2048,
            }
            for doc, n in zip(corpus, counts)
        ],
    )
