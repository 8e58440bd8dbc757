"""Tests comparing strict JSON parsing and canonicalization with Python's JSON parser."""

import json
import random

from pyspark.sql.functions import col, map_keys, transform, transform_values

from matchlake.functions.canonical_json import canonical_json
from matchlake.functions.json_values import (
    count_objects,
    is_valid_json,
    json_type,
    parse_object_array,
    parse_object,
    parse_records,
    parse_value,
)
from matchlake.sources.payloads import record_count
from tests.awkward_tables import MALFORMED_PAYLOADS
from tests.brute_force import INVALID, canonical, parse_json, records_of
from tests.support import collect_dicts

LONG_NAME = "k😀" * 30_000


def evaluate_expressions(spark, texts, *expressions):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [
        tuple(row.values()) for row in collect_dicts(df.select("text", *expressions))
    ]


def generate_corrupted_documents():
    """Yield fuzzed JSON documents with up to three characters deleted, replaced or inserted."""
    rng = random.Random(6)
    originals = [
        '[{"a": 1, "b": {"c": [true, null, "x"]}}, {}]',
        '{"a": -1.5e3, "a": "\\n", "b": [{}]}',
    ]
    for _ in range(6000):
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *"[]{},:\"\\ 01e'\f"])
            text = text[:position] + inserted + text[position + rng.randint(0, 1) :]
        yield text


def test_only_well_formed_json_is_accepted(spark):
    text_col = col("text")
    long_key_texts = [f'{{"{LONG_NAME}" : 1, "{LONG_NAME}": 2}}', f'["{LONG_NAME}": 1]']
    texts = [
        *MALFORMED_PAYLOADS,
        *generate_corrupted_documents(),
        *long_key_texts,
        "{1e5: 1}",
        "[01e5]",
        None,
    ]
    for text, is_valid, record_keys in evaluate_expressions(
        spark,
        texts,
        is_valid_json(text_col),
        transform(parse_records(text_col), map_keys),
    ):
        records = records_of(text)
        assert is_valid == (parse_json(text) is not INVALID), text
        assert (record_keys is None) == (records is None), text
        assert list(map(sorted, record_keys or [])) == list(
            map(sorted, records or [])
        ), text


def test_record_count_skips_value_parsing_unless_tokens_are_oversized(spark):
    oversized_texts = [f'{{"{LONG_NAME}": 1}}', f'[{{"a": {"7" * 1500}}}, {{}}]']
    texts = [
        *MALFORMED_PAYLOADS,
        *generate_corrupted_documents(),
        *oversized_texts,
        "[]",
        "[null]",
        "{},{}",
        None,
    ]
    count_exprs = count_objects(col("text")), record_count("text")
    for text, fast_count, count in evaluate_expressions(spark, texts, *count_exprs):
        records = records_of(text)
        assert count == (None if records is None else len(records)), text
        assert fast_count == count or text in oversized_texts, text


def test_canonical_json(spark):
    texts = [
        '{"z": 1, "a": null, "z": {"b": [], "B": {}}}',
        json.dumps(
            {
                "😀": 1,
                "Ａ": {"\ud7ff": "\ud7ff\uffff", "\U00010000": 0, "\ue000": 0},
                "a": 3,
            }
        ),
        '["\\u0041\\/\\"\\\\\\b\\f\\n\\r\\t\\u0001\\u007f\\u2028", "1.0E5, 2.0]", 1e0]',
        "[1.50, 100, 1e2, 1.0E+21, -2.5e-7, 0e0, 120.0, 12345678901234567890123, 0.1, 1234567.5e1]",
        f'{{"a": [9007199254740993e0, {"7" * 43}, 1e400, -0e0, 0.{"1" * 1500} ], "b": "1e5, 2"}}',
        json.dumps({"z": 1, LONG_NAME: {LONG_NAME + '"\\': [1e-7]}, "a": LONG_NAME}),
    ]
    for text, actual in evaluate_expressions(
        spark, texts, canonical_json(parse_value(col("text")))
    ):
        assert actual == canonical(parse_json(text))


def test_parse_object_array_returns_null_on_type_mismatch(spark):
    expected = {
        '[{"n": 1, "text": 5}, null]': [{"n": 1, "text": "5"}, None],
        '[{"n": "2", "N": 3}, {"n": 2.0}, 7, "{}"]': [
            {"n": 2, "text": None},
            {"n": None, "text": None},
            None,
            None,
        ],
        '[{"n": 1, "text": {"b": 1.0, "a": 2}}]': [{"n": 1, "text": '{"a":2,"b":1}'}],
        '[{"n": "1", "text": {"b": 1.0, "a": 2}}]': [{"n": 1, "text": '{"a":2,"b":1}'}],
        '[{"n": 1, "text": 1e2}, {"text": null}]': [
            {"n": 1, "text": "1e2"},
            {"n": None, "text": None},
        ],
        '[{"n": 1e2, "text": 1e2}]': [{"n": None, "text": "1e2"}],
        f'[{{"n": 1, "{LONG_NAME}": 2}}]': [{"n": 1, "text": None}],
        '{"n": 1}': None,
        '"[]"': None,
        "[]": [],
    }
    elements = parse_object_array(col("text"), {"n": "int", "text": "string"})
    assert dict(evaluate_expressions(spark, expected, elements)) == expected


def test_parse_object_preserves_keys_and_types(spark):
    types = transform_values(
        parse_object(col("text")), lambda _, value: json_type(value)
    )
    [(_, actual)] = evaluate_expressions(
        spark, [json.dumps({LONG_NAME: 1e-7, "a": "1e-7", "b": None})], types
    )
    assert dict(actual) == {LONG_NAME: "number", "a": "string", "b": "null"}
