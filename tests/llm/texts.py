"""Synthetic test documents and a reference word tokenizer."""

import random
import re
import string

from pyspark.sql.functions import lit

from matchlake.session import create_local_df
from tests.support import collect_dicts

# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = [
    "score",
    "kept",
    "size",
    "key",
    "content",
    "group",
    "n_tokens",
    "start",
    "copies",
    "document",
    "row",
    "range",
    "lang_pred",
    "found",
    "held_out",
    "n",
    "label",
    "quality",
    "item_id",
    "block",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "a",
    "two words",
    "\x00 nul\x00",
    "no break    　x",
    "It's they're we'LL 'r 'l 'v' ''s !'s 'sx don't o'clock '",
    "3.14 1,000,000 ½ ٣٤ x2y",
    "<|endoftext|>",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> e<|endoftext|>́ <|endoftext",
    "école ÉCOLE ΟΔΟΣ İstanbul ẞ K 각",
    "日本語のテキスト、한국어 текст",
    "👩‍👩‍👧 🙂🙂 \u0085\u001c​﻿",
    "</w> a</w>",
    "trailing  ",
    "à  \n\n  b\n",
    "a" * 3000,
    "=" * 2001 + "ab" * 900,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def generate_words(seed, n_words, letters="abcdefghiklmnoprstu") -> list[str]:
    """Generate seeded random words, nearly all of them distinct."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(3, 11))) for _ in range(n_words)]


def replace_words(words, *indices, mark="x") -> list[str]:
    return [
        f"{mark}{index}" if index in indices else word
        for index, word in enumerate(words)
    ]


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows: the edge-case texts, a very long text, a duplicate and a null ID."""
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words("long", 40_000))]
    return [*enumerate(texts), (5, texts[5]), (None, "a text without an id")]


def create_documents_df(spark, rows, extra_schema="", partitions=3):
    """Create a DataFrame from (doc_id, text, ...) rows and add all ``CONFLICTING_COLUMNS``."""
    rows = [
        [" ".join(value) if isinstance(value, list) else value for value in row]
        for row in rows
    ]
    df = create_local_df(spark, rows, f"doc_id bigint, text string{extra_schema}")
    return df.repartition(partitions).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def collect_by_id(df, key="doc_id") -> dict:
    return {row[key]: row for row in collect_dicts(df)}
