"""Helpers that avoid rebuilding and re-evaluating expensive column expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it.

    Spark inlines an expression at every use and does not apply common subexpression elimination in
    filters or lambdas. This matters for expensive expressions such as regex matches.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def filter_here(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown, for conditions on newly parsed columns.

    Spark would push a regular ``where`` below the projection, repeating the parsing inside the filter.
    """
    return rows.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def reusable(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder. The cache is bypassed if any argument is a ``Column``.

    Each expression node takes several JVM calls to build. For the page parsing rules this adds up to
    about a second, which a streaming job would otherwise spend on every micro-batch.
    """
    cached_build = cache(build)

    @wraps(build)
    def wrapper(*args: object, **kwargs: object) -> Column:
        has_column_args = any(
            isinstance(arg, Column) for arg in (*args, *kwargs.values())
        )
        return (build if has_column_args else cached_build)(*args, **kwargs)

    return wrapper
