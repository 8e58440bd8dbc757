"""Helpers to evaluate or build an expensive expression only once.

Spark inlines an expression into every lambda and pushed-down filter that references it. When the
expression parses a large JSON document, each copy parses it again.
"""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, transform

T = TypeVar("T")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def with_computed_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but downstream filters read the column instead of recomputing it."""
    return df.withColumn(name, explode(array(value)))


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize ``build`` per SparkContext, since each expression node requires a JVM call."""
    cached_build = lru_cache(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args) -> T:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
