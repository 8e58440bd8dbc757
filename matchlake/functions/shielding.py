"""Escape numbers and field names that Spark's JSON parser would round or reject.

The parser converts numbers with an exponent or more than 38 digits to doubles, and rejects field
names over 50,000 bytes. Both are valid JSON, so they are escaped as marker-tagged strings before
parsing and restored whenever a parsed value is serialized. A long field name becomes two entries
with short keys: the first holds the original name and the second holds the value.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    from_json,
    length,
    lit,
    map_filter,
    map_keys,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    sha2,
    substring,
    to_json,
    transform,
    transform_keys,
    when,
)

from matchlake.functions.binding import let

_ESCAPE_MARKER = "shielded_8c41f7a09d25b6f3"
NUMBER_MARKER = f"{_ESCAPE_MARKER}_digits"
_NAME_MARK = f"{_ESCAPE_MARKER}_name"
_VALUE_MARK = f"{_ESCAPE_MARKER}_value"

_STRING_START = r'"(?:[^"\\]++|\\.)*+'
_WHITESPACE = r"[ \t\r\n]*+"

_MAY_LOSE_PRECISION = r"[0-9](?:[eE][-+]?[0-9]++[\s,\]}]|[0-9.]{37})"
_LOSSY_NUMBER = (
    r"(?=-?[0-9.]{38}|[-0-9.]++[eE])"
    rf"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?(?={_WHITESPACE}[,\]}}])"
)
_UP_TO_LOSSY_NUMBER = rf'\G((?:{_STRING_START}"|[^-"0-9]++|(?!{_LOSSY_NUMBER})[-+.0-9eE]++)*+)({_LOSSY_NUMBER})'

# A field name of this many characters takes at most 40,000 bytes.
_MAX_NAME_LENGTH = 10_000


def escape_numbers(text: Column) -> Column:
    """Replace JSON numbers that the parser would round with marker-tagged strings."""
    escaped = regexp_replace(text, _UP_TO_LOSSY_NUMBER, f'$1"{NUMBER_MARKER}$2"')
    return when(text.rlike(_MAY_LOSE_PRECISION), escaped).otherwise(text)


def _escape_field_names(text: Column) -> Column:
    def split_into_entries(quoted_name: Column) -> Column:
        name = from_json(concat(lit("["), quoted_name, lit("]")), "array<string>")[0]
        key_json = to_json(
            array(concat(substring(name, 1, _MAX_NAME_LENGTH), sha2(name, 256)))
        )
        key_prefix = substring(key_json, 2, length(key_json) - 3)
        return concat(
            key_prefix,
            lit(f'{_NAME_MARK}":'),
            quoted_name,
            lit(","),
            key_prefix,
            lit(f'{_VALUE_MARK}":'),
        )

    def escape_token(token: Column) -> Column:
        is_long_name = (length(token) > _MAX_NAME_LENGTH) & token.like('"%:')
        quoted_name = rtrim(token, lit(" \t\r\n:"))
        return coalesce(when(is_long_name, let(quoted_name, split_into_entries)), token)

    tokens = regexp_extract_all(
        text, lit(f'{_STRING_START}"(?:{_WHITESPACE}:)?|[^"]++|"'), 0
    )
    return array_join(transform(tokens, escape_token), "")


def parse_with_escaping(text: Column, parse: Callable[[Column], Column]) -> Column:
    """Parse ``text`` with numbers escaped; on a null result, retry with field names escaped too."""

    def parse_with_fallback(escaped_text: Column) -> Column:
        retry_text = when(octet_length(escaped_text) > _MAX_NAME_LENGTH, escaped_text)
        return coalesce(parse(escaped_text), parse(_escape_field_names(retry_text)))

    return let(escape_numbers(text), parse_with_fallback)


def unshield(text: Column) -> Column:
    """Restore escaped numbers and field names in the string or JSON form of a parsed value."""
    restored = regexp_replace(text, f'"?{NUMBER_MARKER}([^"]++)"?', "$1")
    name_pattern = (
        f'{_STRING_START}(?<={_NAME_MARK})":({_STRING_START}"),{_STRING_START}"'
    )
    return when(
        text.contains(_ESCAPE_MARKER), regexp_replace(restored, name_pattern, "$1")
    ).otherwise(text)


def unshield_names(record: Column) -> Column:
    """Restore the escaped top-level field names of a JSON object parsed as a map."""

    def restore_name(name: Column, _: Column) -> Column:
        original_name = record[replace(name, lit(_VALUE_MARK), lit(_NAME_MARK))].cast(
            "string"
        )
        return when(name.endswith(_VALUE_MARK), original_name).otherwise(name)

    values = map_filter(record, lambda name, _: ~name.endswith(_NAME_MARK))
    has_long_name = array_join(map_keys(record), "").contains(_NAME_MARK)
    return when(has_long_name, transform_keys(values, restore_name)).otherwise(record)
