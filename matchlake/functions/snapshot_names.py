"""Helpers for snapshot paths (``<folder>/<folder>[-<id>]-<time>.json``) and their source URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    isnotnull,
    lit,
    regexp_replace,
    replace,
    substring,
    substring_index,
    translate,
    when,
)

_TIME_FORMAT = "yyyy_MM_dd_HH_mm_ss"
_PATH_PATTERN = r"\A([^/]+)/\1(-[0-9]{1,18})?-(?!0000)[0-9]{4}(_[0-9]{2}){5}\.json\z"


def snapshot_path(folder: Column, entity_id: Column, fetched_at: Column) -> Column:
    """Build the landing path for an API response. A null ID is omitted."""
    name = concat_ws(
        "-", folder, entity_id.cast("string"), _format_without_zone(fetched_at)
    )
    return concat(folder, lit("/"), name, lit(".json"))


def _format_without_zone(ts: Column) -> Column:
    """Format without ``date_format``, which shifts times in the session time zone's DST gaps."""
    return translate(substring(ts.cast("string"), 1, len(_TIME_FORMAT)), "- :", "___")


def is_snapshot_path(path: Column) -> Column:
    """Check the snapshot path format. The three ``path_*`` functions below assume it matches."""
    return path.rlike(_PATH_PATTERN)


def path_folder(path: Column) -> Column:
    return substring_index(path, "/", 1)


def path_entity_id(path: Column) -> Column:
    """Extract the entity ID as a string, preserving leading zeros; null if the path has none."""
    id_segment = substring_index(substring_index(path, "-", -2), "-", 1)
    return when(isnotnull(id_segment.try_cast("bigint")), id_segment)


def path_time(path: Column) -> Column:
    """Extract the fetch time from a snapshot path; null if it is not a valid timestamp."""
    ts_segment = substring_index(path, "-", -1)
    date_str = replace(substring(ts_segment, 1, 10), lit("_"), lit("-"))
    time_str = replace(substring(ts_segment, 12, 8), lit("_"), lit(":"))
    return concat_ws(" ", date_str, time_str).try_cast("timestamp_ntz")


def request_url(template: Column, entity_id: Column) -> Column:
    """Substitute the ID for ``{}`` or ``{0}`` in a URL template. A null ID leaves it unchanged."""
    return coalesce(
        regexp_replace(template, r"\{0?\}", entity_id.cast("string")), template
    )
