"""Canonical JSON serialization, so that equal values produce identical strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    instr,
    length,
    lit,
    overlay,
    parse_json,
    regexp_extract,
    regexp_replace,
    repeat,
    rtrim,
    split,
    substr,
    substring_index,
    to_json,
    transform,
    when,
)

from matchlake.functions.binding import let
from matchlake.functions.shielding import NUMBER_MARKER, unshield

# Numbers that would need more zero padding than this stay in scientific notation.
_MAX_PADDING_ZEROS = 100_000


def canonical_json(value: Column) -> Column:
    """Serialize a parsed value as compact JSON, with keys in code point order and plain decimals.

    Spark's ``to_json`` output is nearly canonical, so key sorting and number normalization run
    only on strings that need them.
    """
    return let(
        let(let(to_json(value), _sort_keys_by_code_point), _normalize_numbers), unshield
    )


def _sort_keys_by_code_point(text: Column) -> Column:
    """Sort object keys by Unicode code point.

    Spark sorts keys as UTF-16, which puts emoji before the characters U+E000 to U+FFFF. Prefixing
    those characters with U+D7FF and parsing again gives the correct order.
    """
    prefixed = regexp_replace(text, r"[\x{D7FF}\x{E000}-\x{FFFF}]", chr(0xD7FF) + "$0")
    sorted_json = regexp_replace(to_json(parse_json(prefixed)), r"\x{D7FF}(.)", "$1")
    return when(text.rlike(r"[\x{E000}-\x{FFFF}]"), sorted_json).otherwise(text)


def _normalize_numbers(text: Column) -> Column:
    """Rewrite escaped numbers as plain decimals. All other numbers are already normalized."""

    def normalize_segment(segment: Column, index: Column) -> Column:
        number = substring_index(segment, '"', 1)
        suffix = substr(segment, instr(segment, '"') + 1)
        return when(
            index > 0, concat(let(number, _to_plain_decimal), suffix)
        ).otherwise(segment)

    normalized = array_join(
        transform(split(text, f'"{NUMBER_MARKER}'), normalize_segment), ""
    )
    return when(text.contains(NUMBER_MARKER), normalized).otherwise(text)


def _to_plain_decimal(number: Column) -> Column:
    digits = regexp_replace(number, r"[eE].*|[-.]", "")
    exponent = regexp_extract(concat(number, lit("e0")), "[eE]([^e]+)", 1).try_cast(
        "int"
    )
    zeros = repeat(lit("0"), F.abs(exponent) + 1)
    decimal_pos = (
        length(zeros) + length(regexp_extract(number, "[0-9]+", 0)) + exponent + 1
    )
    shifted = overlay(concat(zeros, digits, zeros), lit("."), decimal_pos, lit(0))
    trimmed = regexp_replace(rtrim(shifted, lit("0")), r"\A0+(?=[0-9])|\.\z", "")
    sign = when(number.startswith("-") & digits.rlike("[1-9]"), "-").otherwise("")
    is_in_range = exponent.between(-_MAX_PADDING_ZEROS, _MAX_PADDING_ZEROS)
    return when(is_in_range, concat(sign, trimmed)).otherwise(number)
