"""Column expressions for arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_position,
    array_size,
    call_function,
    element_at,
    get,
    greatest,
    lit,
    log2,
    sequence,
    transform,
    when,
)

from matchlake.functions.binding import let


def deduplicate_by_field(elements: Column, field: str) -> Column:
    """Keep the first element for each distinct value of ``field``, which must not be null."""

    def keep_first(array: Column, keys: Column) -> Column:
        return transform(
            array_distinct(keys),
            lambda key: element_at(array, array_position(keys, key).cast("int")),
        )

    return let(
        elements, lambda array: let(array[field], lambda keys: keep_first(array, keys))
    )


def count_below(sorted_array: Column, limit: Column) -> Column:
    """Count the elements below ``limit`` in an ascending, null-free array using binary search."""
    highest_bit = log2(greatest(array_size(sorted_array), lit(1))).cast("int")

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) < limit, candidate).otherwise(
            count
        )

    return aggregate(sequence(highest_bit, lit(0)), lit(0), advance)
