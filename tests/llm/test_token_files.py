import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from matchlake.llm import stream_vbyte
from matchlake.llm.encoder import Encoder
from matchlake.llm.queries import (
    COUNTING_TOKENIZER,
    ENCODING_TOKENIZER,
    document_token_files,
)
from matchlake.llm.token_files import read_token_files, write_token_files
from tests.llm.texts import EDGE_CASE_TEXTS, create_documents_df, make_edge_case_rows
from tests.support import assert_rows, collect_dicts

FRAGMENTS = [*"'stl1!. \n\té  \u0085\u001cà", "  ", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return tokenizer_dir / ENCODING_TOKENIZER


@pytest.fixture(scope="module")
def library_ids(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path):
    return Encoder(path.read_text(encoding="utf-8"), max_pieces=200)


def test_stream_vbyte_byte_layout():
    control, data = stream_vbyte.encode(
        np.array([1, 0x302, 0x60504, 0xA090807, 11]), np.array([5])
    )
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0])]
    assert data.to_pylist() == [bytes([*range(1, 12), 0, 0, 0])]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=9), min_size=1))
def test_stream_vbyte_round_trip(sequences):
    values = sum(sequences, [])
    lengths = np.array(list(map(len, sequences)))
    control, data = stream_vbyte.encode(np.array(values, np.uint32), lengths)
    assert stream_vbyte.decode(control, data, lengths).tolist() == values
    assert (
        stream_vbyte.decode(control[-1:], data[-1:], lengths[-1:]).tolist()
        == sequences[-1]
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
    )
)
def test_piecewise_encoding_matches_reference_tokenizer(encoder, library_ids, texts):
    ids, lengths = encoder.encode(pa.array(texts))
    expected = list(map(library_ids, texts))
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_other_tokenizer_type_falls_back_to_whole_text_encoding(tokenizer_dir):
    tokenizer_json = (tokenizer_dir / COUNTING_TOKENIZER).read_text(encoding="utf-8")
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        EDGE_CASE_TEXTS[1:], add_special_tokens=False
    )
    ids, _ = Encoder(tokenizer_json).encode(pa.array(EDGE_CASE_TEXTS[1:]))
    assert ids.tolist() == [token for encoding in expected for token in encoding.ids]


def test_edge_cases_round_trip_in_order_through_rank_encoded_shards(
    spark, path, library_ids, tmp_path
):
    eos_id = 70_000
    rows = sorted(
        make_edge_case_rows(), key=lambda row: -1 if row[0] is None else row[0]
    )
    write_token_files(
        create_documents_df(spark, rows),
        f"{tmp_path}/out",
        path,
        eos_id,
        shard_tokens=500,
    )
    expected = [[*library_ids(text), eos_id] for _, text in rows]

    actual = collect_dicts(read_token_files(spark, f"{tmp_path}/out").orderBy("start"))
    assert [np.frombuffer(doc["ids"], "<u4").tolist() for doc in actual] == expected
    assert [doc["start"] for doc in actual] == [0, *accumulate(map(len, expected[:-1]))]

    counts = Counter(token for ids in expected for token in ids)
    ranks = pq.read_table(tmp_path / "out/ranks").sort_by("rank")
    assert ranks["token_id"].to_pylist() == sorted(
        counts, key=lambda t: (-counts[t], t)
    )

    files = sorted(
        tmp_path.glob("out/shards/*/*.parquet"), key=lambda f: int(f.parent.name[6:])
    )
    stored_doc_ids = [
        doc_id
        for f in files
        for doc_id in pq.ParquetFile(f).read()["doc_id"].to_pylist()
    ]
    assert len(files) > 1 and stored_doc_ids == [doc_id for doc_id, _ in rows]


def test_writes_empty_input_and_rejects_overwrite(spark, path, tmp_path):
    write_token_files(create_documents_df(spark, []), f"{tmp_path}/out", path, 2)
    assert read_token_files(spark, f"{tmp_path}/out").collect() == []
    with pytest.raises(AnalysisException):
        write_token_files(create_documents_df(spark, []), f"{tmp_path}/out", path, 2)


def test_sample_corpus(spark, corpus_dir, corpus, library_ids):
    expected, start = [], 0
    for doc in sorted(corpus, key=lambda doc: doc["doc_id"]):
        ids = np.array([*library_ids(doc["text"]), 2], "<u4")
        expected.append(
            {**doc, "start": start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids)}
        )
        start += len(ids)
    assert_rows(document_token_files(spark, corpus_dir), expected)
