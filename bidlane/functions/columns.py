"""General-purpose column expressions."""

import json
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    greatest,
    isnull,
    least,
    lit,
    struct,
)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(*col_names: str) -> Column:
    """Check that no given column is null. Unlike `dropna`, this allows predicate pushdown through joins to the scan."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names))


def null_as_false(condition: Column) -> Column:
    """Return the condition with null replaced by false."""
    return coalesce(condition, lit(False))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return null_as_false(condition).cast("int")


def sort_key(*col_names: str) -> Column:
    """Build a struct that sorts by the given columns, nulls last, and exposes each as a field of the same name.

    Its `min` selects a group's first row with partial aggregation, which avoids shuffling a whole group to one task.
    """
    return struct(
        *(
            field
            for name in col_names
            for field in (isnull(name).alias(f"no_{name}"), col(name))
        )
    )


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call instead of one call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def without_codegen(constant: float) -> Column:
    """Wrap a literal in a higher-order function to exclude the operator using it from whole-stage codegen.

    Fusing a wide operator with adjacent ones generates a method too large for the JVM to JIT-compile, which runs many
    times slower. Without fusion, Spark splits the generated code into small methods.
    """
    return aggregate(array(), lit(constant), lambda acc, _: acc)


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap the value in a generator so that Spark does not inline its expression into every filter on it."""
    return explode(array(value))


def clamp(value: Column, lower_bound: int, upper_bound: int) -> Column:
    """Clamp the value to the given bounds. Null maps to the lower bound."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))
