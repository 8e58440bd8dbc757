"""Validate a file's JSON records against a declared schema and cast them to their types.

All expressions operate on a single row per file, so accepting or rejecting a whole file needs no
shuffle, and the same code works for batch and streaming.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_size,
    array_sort,
    coalesce,
    concat_ws,
    exists,
    flatten,
    forall,
    isnull,
    length,
    lit,
    map_entries,
    map_zip_with,
    nullif,
    struct,
    to_json,
    to_variant_object,
    transform,
    when,
)

from matchlake.functions.binding import let
from matchlake.functions.json_values import (
    RECORD,
    intermediate_struct_type,
    field_names,
    convert_struct_fields,
    fits,
    is_blank,
    is_null,
    json_literal,
    parse_structs,
)
from matchlake.functions.shielding import escape_numbers, unshield
from matchlake.schemas import Fields, to_ddl

VIOLATIONS_TYPE = "array<struct<position: int, field: string, rule: string>>"

_RULES_TYPE = """struct<
    fields: map<string,string>, required: array<string>, max_lengths: map<string,int>,
    strict: boolean, children: map<string,map<string,string>>
>"""

# For these types the parser enforces the native JSON syntax and range, just as ``fits`` does.
_DIRECTLY_PARSED_TYPES = ("int", "bigint", "boolean")


@dataclass(frozen=True)
class RecordSchema:
    """Field types and constraints for the records in a file.

    ``fields`` maps known fields to their types; those listed in ``required`` must not be null.
    A ``strict`` schema rejects unknown fields, even null ones; otherwise they are ignored.
    ``children`` are nested fields that must be null or an array of objects with the given fields.
    """

    fields: Fields
    required: Sequence[str] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    strict: bool = False
    children: Mapping[str, Fields] = field(default_factory=dict)

    @property
    def known(self) -> Fields:
        return {**self.fields, **dict.fromkeys(self.children, "json")}


def faults(
    records: Column, schemas: Mapping[str, RecordSchema], schema_name: Column
) -> Column:
    """Validate a file's ``records`` against the schema selected by ``schema_name``.

    Returns an array of (position, field, rule) violations, empty for a valid file. The rules are
    'unreadable' (``records`` is null), 'unknown_field', 'bad_value', 'required' and 'too_long'.
    """
    rules_by_schema = {
        name: {**vars(schema), "fields": schema.known}
        for name, schema in schemas.items()
    }
    rules = json_literal(rules_by_schema, f"map<string,{_RULES_TYPE}>")[schema_name]

    def get_violated_rule(name: Column, value: Column, dtype: Column) -> Column:
        null_violation = when(array_contains(rules["required"], name), "required")
        value_violation = when(
            rules["max_lengths"][name] < _max_text_length(value, dtype), "too_long"
        )
        if any(schema.children for schema in schemas.values()):
            has_invalid_child = _has_invalid_child(value, rules["children"][name])
            value_violation = value_violation.when(has_invalid_child, "bad_value")
        return (
            when(dtype.isNull(), when(rules["strict"], "unknown_field"))
            .when(is_null(value), null_violation)
            .when(fits(value, dtype), value_violation)
            .when(is_blank(value, dtype), null_violation)
            .otherwise("bad_value")
        )

    def get_record_violations(record: Column, position: Column) -> Column:
        field_results = map_entries(
            map_zip_with(record, rules["fields"], get_violated_rule)
        )
        return transform(
            F.filter(field_results, lambda entry: entry["value"].isNotNull()),
            lambda entry: struct(position, entry["key"], entry["value"]),
        )

    violations = flatten(transform(records, get_record_violations)).cast(
        VIOLATIONS_TYPE
    )
    return coalesce(violations, json_literal([{"rule": "unreadable"}], VIOLATIONS_TYPE))


def _max_text_length(value: Column, dtype: Column) -> Column:
    texts = when(dtype == "array<string>", value.try_cast("array<string>"))
    texts = texts.otherwise(array(value.cast("string")))
    return array_max(transform(texts, lambda text: length(unshield(text))))


def _has_invalid_child(value: Column, field_types: Column) -> Column:
    def is_invalid_field(entry: Column) -> Column:
        field_value = entry["value"]
        dtype = field_types[entry["key"]]
        return ~(
            is_null(field_value)
            | fits(field_value, dtype)
            | is_blank(field_value, dtype)
        )

    any_invalid = exists(
        value.try_cast(f"array<{RECORD}>"),
        lambda child: child.isNull() | exists(map_entries(child), is_invalid_field),
    )
    return field_types.isNotNull() & coalesce(any_invalid, lit(True))


def summarize_violations(violations: Column) -> Column:
    """Format distinct violations as one line, e.g. ``required leagueid; unknown_field x``."""
    messages = transform(violations, lambda v: concat_ws(" ", v["rule"], v["field"]))
    return array_join(array_sort(array_distinct(messages)), "; ")


def convert_records(records: Column, schema: RecordSchema) -> Column:
    """Cast validated ``records`` to the schema's types. Values may be quoted or blank."""
    record_type = _record_type(schema)
    structs = transform(
        records, lambda record: to_variant_object(record).try_cast(record_type)
    )
    return _convert_record_fields(structs, schema)


def parse_records_fast_path(text: Column, schema: RecordSchema) -> Column:
    """Return the ``convert_records`` result at much lower cost, or null if ``text`` is ineligible.

    A text is eligible if it is valid and has no quoted or blank integers or booleans, so the parser
    can validate and convert those directly. Any other text must be validated with ``faults``.
    """
    child_types = {
        n: f"array<struct<{to_ddl(_get_parser_types(f))}>>"
        for n, f in schema.children.items()
    }
    columns = {**_get_parser_types(schema.fields), **child_types}

    def convert(records: Column) -> Column:
        is_eligible = forall(records, partial(_satisfies_constraints, schema))
        if schema.strict:
            known_fields = json_literal(list(schema.known), "array<string>")
            is_eligible &= (
                array_size(array_except(field_names(text), known_fields)) == 0
            )
        converted = _convert_record_fields(
            records.try_cast(f"array<{_record_type(schema)}>"), schema
        )
        return when(records.isNotNull() & is_eligible, converted)

    return let(
        let(escape_numbers(text), lambda escaped: parse_structs(escaped, columns)),
        convert,
    )


def _get_parser_types(fields: Fields) -> Fields:
    return {
        name: dtype if dtype in _DIRECTLY_PARSED_TYPES else "variant"
        for name, dtype in fields.items()
    }


def _satisfies_constraints(schema: RecordSchema, record: Column) -> Column:
    """Check constraints the parser does not enforce, on a struct typed by ``_get_parser_types``."""
    conditions = [record.isNotNull()]
    for name, dtype in schema.fields.items():
        if name in schema.required:
            conditions.append(
                ~(isnull if dtype in _DIRECTLY_PARSED_TYPES else is_null)(record[name])
            )
        if dtype not in (*_DIRECTLY_PARSED_TYPES, "string", "json"):
            conditions.append(is_null(record[name]) | fits(record[name], lit(dtype)))
        if name in schema.max_lengths:
            longest = coalesce(_max_text_length(record[name], lit(dtype)), lit(0))
            conditions.append(longest <= schema.max_lengths[name])
    for name, fields in schema.children.items():
        is_valid_child = partial(_satisfies_constraints, RecordSchema(fields))
        conditions.append(record[name].isNull() | forall(record[name], is_valid_child))
    return reduce(operator.and_, conditions)


def _record_type(schema: RecordSchema) -> str:
    child_types = {
        name: f"array<{intermediate_struct_type(fields)}>"
        for name, fields in schema.children.items()
    }
    return intermediate_struct_type({**schema.fields, **child_types})


def _convert_record_fields(records: Column, schema: RecordSchema) -> Column:
    def convert_record(record: Column) -> Column:
        result = convert_struct_fields(record, schema.fields)
        for name, fields in schema.children.items():
            result = result.withField(
                name, _convert_element_fields(record[name], fields)
            )
        return result

    return transform(records, convert_record)


def _convert_element_fields(elements: Column, fields: Fields) -> Column:
    return transform(elements, lambda element: convert_struct_fields(element, fields))


def record_columns(
    record: Column, schema: RecordSchema, empty_as_null: bool
) -> list[Column]:
    """Return a typed record's fields as columns in their table storage format."""

    def to_storage_format(value: Column, dtype: str | None) -> Column:
        if dtype == "json":
            null_values = ["null", '""'] if empty_as_null else ["null"]
            return let(
                to_json(value),
                lambda text: when(~text.isin(null_values), unshield(text)),
            )
        return nullif(value, lit("")) if dtype == "string" and empty_as_null else value

    return [
        to_storage_format(record[name], schema.fields.get(name)).alias(name)
        for name in schema.known
    ]
