"""From snapshot files, as rows with a ``folder`` and a ``payload``, to checked, typed records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    transform,
    when,
)

from matchlake.folders import FOLDERS, SnapshotFolder
from matchlake.functions.binding import built_once, let, with_computed_column
from matchlake.functions.json_values import count_objects, json_literal, parse_records
from matchlake.functions.records import (
    convert_records,
    faults,
    parse_records_fast_path,
    record_columns,
)


@built_once
def records_in(column: str) -> Column:
    """Parse a JSON string column into records, returning null if it cannot be parsed."""
    return parse_records(col(column))


@built_once
def record_count(column: str) -> Column:
    """Count the records in a JSON column, parsing their values only if the fast count fails."""
    return coalesce(count_objects(col(column)), array_size(records_in(column)))


def by_folder(
    exprs_by_folder: dict[SnapshotFolder, Column], otherwise: Column | None = None
) -> Column:
    """Build a CASE expression that selects from ``exprs_by_folder`` by each file's folder."""
    case_expr = otherwise
    for folder, expr in exprs_by_folder.items():
        case_expr = when(col("folder") == folder.name, expr).otherwise(case_expr)
    return case_expr


@built_once
def _reshape_records(*folders: SnapshotFolder) -> Column:
    def reshape(records: Column) -> Column:
        reshape_exprs = {f: transform(records, f.reshape) for f in folders if f.reshape}
        return by_folder(reshape_exprs, otherwise=records)

    return let(records_in("payload"), reshape)


def parse_payloads(files: DataFrame) -> DataFrame:
    """Add a ``records`` column in the service's raw format, null for unparseable payloads."""
    return with_computed_column(files, "records", records_in("payload"))


def parse_and_reshape(
    files: DataFrame, folders: Sequence[SnapshotFolder] = FOLDERS
) -> DataFrame:
    """Like ``parse_payloads``, but also reshape the records to match their folder's schema."""
    return with_computed_column(files, "records", _reshape_records(*folders))


@built_once
def _validation_errors(*folders: SnapshotFolder) -> Column:
    return faults(col("records"), {f.name: f.schema for f in folders}, col("folder"))


def validate_files(
    files: DataFrame, folders: Sequence[SnapshotFolder] = FOLDERS
) -> DataFrame:
    """Parse each file once and add any violations of its folder's schema as ``faults``."""
    return with_computed_column(
        parse_and_reshape(files, folders), "faults", _validation_errors(*folders)
    )


def is_valid_file() -> Column:
    """Return whether a file from ``validate_files`` has no validation errors."""
    return F.expr("size(faults) = 0")


def filter_valid_files(
    files: DataFrame, folders: Sequence[SnapshotFolder] = FOLDERS
) -> DataFrame:
    """Validate ``files`` and return those without errors."""
    return validate_files(files, folders).filter(is_valid_file())


@built_once
def typed_records(folder: SnapshotFolder) -> Column:
    """Convert a valid file's records to an array of structs with the schema of ``folder``."""
    return convert_records(col("records"), folder.schema)


@built_once
def _plain_records(folder: SnapshotFolder) -> Column:
    return (
        lit(None)
        if folder.reshape
        else parse_records_fast_path(col("payload"), folder.schema)
    )


def with_typed_records(files: DataFrame, folder: SnapshotFolder) -> DataFrame:
    """Add each file's ``faults`` and, if it is valid, its ``typed_records`` as ``typed``.

    Files on the fast path are parsed directly into their types, and their ``payload`` is replaced
    with an empty array to skip per-value validation. Only the remaining files, including invalid
    ones, keep their original ``payload``.
    """
    fast_parsed = with_computed_column(files, "typed", _plain_records(folder))
    fallback_payload = when(isnull("typed"), col("payload")).otherwise("[]")
    typed = coalesce("typed", when(is_valid_file(), typed_records(folder)))
    return validate_files(
        fast_parsed.withColumn("payload", fallback_payload), [folder]
    ).withColumn("typed", typed)


@built_once
def stored_fields(folder: SnapshotFolder) -> Sequence[Column]:
    """Return the table columns for the ``record`` column, an element of ``typed_records``."""
    return record_columns(col("record"), folder.schema, folder.empty_text_is_null)


def build_expressions(folder: SnapshotFolder) -> None:
    """Warm the cache of validation and conversion expressions for ``folder``."""
    for builder in (
        _plain_records,
        _reshape_records,
        _validation_errors,
        typed_records,
        stored_fields,
    ):
        builder(folder)


def explode_valid_records(
    files: DataFrame,
    folder: SnapshotFolder,
    passthrough_cols: Sequence[str] = (),
    keep_empty_files: bool = False,
) -> DataFrame:
    """Explode valid files to one row per record: ``passthrough_cols``, ``position`` and fields.

    With ``keep_empty_files``, a valid file without records produces one row with a null position.
    """
    explode = posexplode_outer if keep_empty_files else posexplode
    records = explode(typed_records(folder)).alias("position", "record")
    exploded = filter_valid_files(files, [folder]).select(*passthrough_cols, records)
    return exploded.select(*passthrough_cols, "position", *stored_fields(folder))


def extract_discovered_ids(
    files: DataFrame, folders: Sequence[SnapshotFolder]
) -> DataFrame:
    """Return the distinct ids referenced by each valid file, with that file's ``entity_id``."""
    kinds_by_folder = {folder.name: vars(folder.reveals) for folder in folders}
    kind = json_literal(
        kinds_by_folder, "map<string,struct<object:string,column:string>>"
    )[col("folder")]
    ids = by_folder(
        {folder: typed_records(folder)[folder.reveals.column] for folder in folders}
    )
    return filter_valid_files(files, folders).select(
        "entity_id",
        kind["object"].alias("object"),
        kind["column"].alias("id_column_name"),
        F.explode(array_distinct(ids)).alias("id_column_value"),
    )
