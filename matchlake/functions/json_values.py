"""Strict JSON parsing and type compatibility rules for JSON values.

A *record* is a JSON object stored as ``map<string,variant>``. Unlike a typed ``from_json``, this
distinguishes a missing field from a null one and ``7`` from ``"7"``, as schema validation requires.
Its values may be escaped (see ``shielding``); ``to_text`` and ``convert_struct_fields`` unescape
them.
"""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    concat,
    create_map,
    flatten,
    forall,
    from_json,
    get,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    ltrim,
    map_concat,
    map_contains_key,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    octet_length,
    reverse,
    schema_of_variant,
    size,
    substring,
    transform,
    transform_keys,
    try_parse_json,
    try_variant_get,
    when,
)

from matchlake.functions.arrays import deduplicate_by_field
from matchlake.functions.binding import let
from matchlake.functions.shielding import (
    NUMBER_MARKER,
    parse_with_escaping,
    escape_numbers,
    unshield,
    unshield_names,
)
from matchlake.schemas import Fields, to_ddl

RECORD = "map<string,variant>"

# Patterns for JSON integer and number literals.
_INTEGER = r"\A-?(0|[1-9][0-9]*)\z"
_NUMBER = rf"\A({NUMBER_MARKER})?-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's parsers ignore trailing content after the first value. To detect it, the input is wrapped
# in an array with this sentinel: it was exactly one value if the sentinel is the second element.
_END_SENTINEL = "end_of_text_6f1d0c52a9b347e8"

# Inputs up to this size cannot contain a value that exceeds the string or variant size limits.
_MAX_DIRECT_BYTES = 16 << 20

# Converters for types that can hold escaped values, applied after the cast to
# ``intermediate_struct_type``.
_TYPE_CONVERTERS = {
    "string": unshield,
    "double": lambda text: unshield(text).try_cast("double"),
    "array<string>": lambda strings: transform(strings, unshield),
}


def json_literal(value: Any, sql_type: str) -> Column:
    """Convert a nested Python value to a literal column of the given type."""
    return from_json(lit(json.dumps(value)), sql_type)


def opening_character(text: Column) -> Column:
    """Return the first non-whitespace character of a JSON string."""
    return substring(ltrim(text, lit(" \t\r\n")), 1, 1)


def parse_value(text: Column) -> Column:
    """Parse the leading JSON value of ``text`` as a variant, or return null if there is none."""
    wrapped = concat(lit("["), text, lit("]"))
    return try_variant_get(
        parse_with_escaping(wrapped, try_parse_json), "$[0]", "variant"
    )


def is_valid_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value. Null input returns false."""
    wrapped = concat(lit("["), text, lit(f',"{_END_SENTINEL}"]'))
    parsed = parse_with_escaping(wrapped, try_parse_json)
    return try_variant_get(parsed, "$[1]", "string").eqNullSafe(_END_SENTINEL)


def _parse_or_null(text: Column, sql_type: str) -> Column:
    """Like ``from_json``, but return null instead of a partial result on any type mismatch."""
    return let(
        from_json(
            concat(lit('{"value":'), text, lit("}")),
            f"value {sql_type}, misfit string",
            {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"},
        ),
        lambda parsed: when(isnull(parsed["misfit"]), parsed["value"]),
    )


def parse_records(text: Column) -> Column:
    """Parse one JSON object or an array of objects into records. Other input returns null."""
    is_object = opening_character(text) == "{"
    array_json = when(is_object, concat(lit("["), text, lit("]"))).otherwise(text)

    def parse(array: Column) -> Column:
        wrapped = concat(lit("["), array, lit(f',[{{"{_END_SENTINEL}":true}}]]'))
        return _parse_or_null(wrapped, f"array<array<{RECORD}>>")

    def extract_records(parsed: Column) -> Column:
        return when(
            _is_valid_record_payload(parsed, is_object),
            transform(get(parsed, 0), _as_record),
        )

    return let(
        let(array_json, lambda array: parse_with_escaping(array, parse)),
        extract_records,
    )


def parse_structs(text: Column, columns: Fields) -> Column:
    """Parse JSON objects directly into structs of ``columns``, skipping all other fields.

    This is several times faster than ``parse_records`` and rejects every input that it rejects.
    It also returns null if a value's JSON type does not match its column or the input is too large.
    """
    parsed = _parse_directly(text, f"struct<{to_ddl(columns)}, {_END_SENTINEL} string>")
    return transform(parsed, lambda struct: struct.dropFields(_END_SENTINEL))


def count_objects(text: Column) -> Column:
    """Count the objects in ``text``, skipping their values. May be null like ``parse_structs``."""
    return array_size(_parse_directly(text, f"struct<{_END_SENTINEL} string>"))


def field_names(text: Column) -> Column:
    """Return the keys of all objects, including duplicates. May be null like ``parse_structs``."""
    return flatten(transform(_parse_directly(text, RECORD), map_keys))


def _parse_directly(text: Column, object_type: str) -> Column:
    is_object = opening_character(text) == "{"
    array_json = when(is_object, concat(lit("["), text, lit("]"))).otherwise(text)
    wrapped = concat(lit("["), array_json, lit(f',[{{"{_END_SENTINEL}":"end"}}]]'))

    def extract_objects(parsed: Column) -> Column:
        return when(_is_valid_record_payload(parsed, is_object), get(parsed, 0))

    objects = let(
        _parse_or_null(wrapped, f"array<array<{object_type}>>"), extract_objects
    )
    return when(octet_length(text) <= _MAX_DIRECT_BYTES, objects)


def _is_valid_record_payload(parsed: Column, is_object: Column) -> Column:
    """Check whether a payload parsed with the end sentinel is one object or an array of objects."""
    objects = get(parsed, 0)
    return (
        isnotnull(get(get(parsed, 1), 0)[_END_SENTINEL])
        & forall(objects, isnotnull)
        & ((size(objects) == 1) | ~is_object)
    )


def parse_object(text: Column) -> Column:
    """Parse a stored JSON object into a record. Any other JSON type returns null."""
    return let(
        parse_with_escaping(text, lambda escaped: _parse_or_null(escaped, RECORD)),
        _as_record,
    )


def _as_record(entries: Column) -> Column:
    """Deduplicate and unescape a parsed object's keys, keeping the last value for each."""
    has_duplicate_keys = size(array_distinct(map_keys(entries))) < size(entries)
    last_entries = deduplicate_by_field(reverse(map_entries(entries)), "key")
    record = when(has_duplicate_keys, map_from_entries(last_entries)).otherwise(entries)
    return let(record, unshield_names)


def to_text(value: Column) -> Column:
    """Convert a value to text: the original content for strings, compact JSON otherwise."""
    return let(value.cast("string"), unshield)


def intermediate_struct_type(fields: Fields) -> str:
    """Return the struct type that an object is cast to before ``convert_struct_fields``."""
    overrides = {"json": "variant", "double": "string"}
    return f"struct<{to_ddl({name: overrides.get(dtype, dtype) for name, dtype in fields.items()})}>"


def convert_struct_fields(struct: Column, fields: Fields) -> Column:
    """Convert the fields of an ``intermediate_struct_type`` struct to their declared types.

    ``json`` fields remain variants.
    """
    result = struct
    for name, dtype in fields.items():
        if dtype in _TYPE_CONVERTERS:
            result = result.withField(
                f"`{name}`", _TYPE_CONVERTERS[dtype](struct[name])
            )
    return result


def json_type(value: Column) -> Column:
    """Map a variant's SQL type to 'null', 'boolean', 'number', 'string', 'array' or 'object'."""
    type_by_prefix = {
        "VO": "null",
        "BO": "boolean",
        "ST": "string",
        "AR": "array",
        "OB": "object",
    }
    prefix = substring(schema_of_variant(value), 1, 2)
    type_name = json_literal(type_by_prefix, "map<string,string>")[prefix]
    is_escaped_number = (prefix == "ST") & value.cast("string").startswith(
        NUMBER_MARKER
    )
    return coalesce(when(~is_escaped_number, type_name), lit("number"))


def is_nested(value: Column) -> Column:
    """Check whether a value is an object or an array."""
    return (
        value.try_cast("array<variant>").isNotNull()
        | value.try_cast(RECORD).isNotNull()
    )


def is_null(value: Column) -> Column:
    """Check whether a field is missing or JSON null."""
    return value.isNull() | is_variant_null(value)


def is_blank(value: Column, dtype: Column) -> Column:
    """Check for an empty string in a numeric or boolean field, which is treated as null."""
    return dtype.isin("int", "bigint", "double", "boolean") & (
        value.cast("string") == ""
    )


def fits(value: Column, dtype: Column) -> Column:
    """Check whether a non-null value can be converted losslessly to ``dtype``.

    Numbers and booleans must be valid JSON literals, optionally quoted. An integer must be in range
    and have no fraction or exponent. ``string`` and ``json`` accept any value.
    """
    text = value.cast("string")
    variant_type = schema_of_variant(value)
    is_integer = (variant_type == "BIGINT") | (
        (variant_type == "STRING") & text.rlike(_INTEGER)
    )
    return (
        when(dtype == "int", is_integer & value.try_cast("int").isNotNull())
        .when(dtype == "bigint", is_integer & value.try_cast("bigint").isNotNull())
        .when(dtype == "boolean", text.isin("true", "false"))
        .when(dtype == "double", text.rlike(_NUMBER))
        .when(dtype == "array<string>", value.try_cast("array<string>").isNotNull())
        .otherwise(True)
    )


def as_type_or_null(value: Column, dtype: str) -> Column:
    """Cast a value to the scalar type ``dtype``, or return null if it is incompatible."""
    source = to_text(value) if dtype in _TYPE_CONVERTERS else value
    return when(fits(value, lit(dtype)), source.try_cast(dtype))


def parse_scalar_array(text: Column, dtype: str) -> Column:
    """Parse a stored JSON array of scalars. Elements incompatible with ``dtype`` become null.

    Falls back to element-wise conversion only if the direct typed parse fails.
    """
    values = parse_with_escaping(text, try_parse_json).try_cast("array<variant>")
    fallback = transform(values, lambda value: as_type_or_null(value, dtype))
    return coalesce(_parse_or_null(text, f"array<{dtype}>"), fallback)


def parse_object_array(text: Column, fields: Fields) -> Column:
    """Parse a stored JSON array of objects. Non-objects and incompatible fields become null.

    Like ``parse_scalar_array``, this tries a direct typed parse first. Both paths parse string
    fields as variants, so that non-string values in those fields are serialized consistently.
    """
    field_types = json_literal(dict(fields), "map<string,string>")
    parse_schema = {
        name: "variant" if dtype in _TYPE_CONVERTERS else dtype
        for name, dtype in fields.items()
    }

    def to_struct(record: Column) -> Column:
        return F.struct(
            *(record[n].try_cast(dtype).alias(n) for n, dtype in parse_schema.items())
        )

    def convert(record: Column) -> Column:
        valid_fields = map_filter(
            record, lambda name, value: fits(value, field_types[name])
        )
        return when(record.isNotNull(), let(valid_fields, to_struct))

    records = parse_with_escaping(text, try_parse_json).try_cast(f"array<{RECORD}>")
    direct_parse = _parse_or_null(
        escape_numbers(text), f"array<struct<{to_ddl(parse_schema)}>>"
    )
    elements = coalesce(direct_parse, transform(records, convert)).cast(
        f"array<{intermediate_struct_type(fields)}>"
    )
    return transform(elements, lambda element: convert_struct_fields(element, fields))


def flatten_field(record: Column, name: str) -> Column:
    """Flatten a nested object into its parent. Outer fields take precedence on name collisions."""
    outer = map_filter(record, lambda field, _: field != name)
    inner = map_filter(
        record[name].try_cast(RECORD), lambda field, _: ~map_contains_key(record, field)
    )
    return coalesce(map_concat(inner, outer), outer)


def unwrap_field(record: Column, name: str, inner_name: str) -> Column:
    """Replace a nested object with one of its fields, or with null if that field is missing."""
    other_fields = map_filter(record, lambda field, _: field != name)
    return map_concat(
        other_fields, create_map(lit(name), record[name].try_cast(RECORD)[inner_name])
    )


def resolve_alias(record: Column, alias: str, name: str) -> Column:
    """Rename the field ``alias`` to ``name``. If both are present, ``name`` takes precedence."""
    return when(
        map_contains_key(record, name),
        map_filter(record, lambda field, _: field != alias),
    ).otherwise(
        transform_keys(
            record, lambda field, _: when(field == alias, name).otherwise(field)
        )
    )
