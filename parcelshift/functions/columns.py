"""Helpers for building column expressions.

Strings passed as an ``Expression`` are parsed as Spark SQL, which includes plain column names. A SQL string is sent
to the JVM in a single call, which makes wide projections several times faster to build.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    create_map,
    expr,
    inline,
    lit,
    struct,
    try_element_at,
    when,
)

Expression = Column | str


def as_column(expression: Expression) -> Column:
    return expr(expression) if isinstance(expression, str) else expression


def alias_columns(**expressions: Expression) -> list[Column]:
    """Alias each expression to its keyword, for use in ``select``, ``agg`` and ``struct``."""
    return [
        expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def indicator(condition: Expression) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return when(as_column(condition), 1).otherwise(0)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def map_values(key: Expression, mapping: Mapping[object, object]) -> Column:
    """Look up the key in a small mapping, returning null if it is not found."""
    if not mapping:
        return lit(None)
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)),
        as_column(key),
    )


def classify(value: Expression, groups: Mapping[str, Iterable[str]]) -> Column:
    """Return the name of the group containing the value, or null if there is no match."""
    return map_values(
        value, {member: name for name, members in groups.items() for member in members}
    )


def clip(expression: Expression, lower: float, upper: float) -> Column:
    """Clip the value to ``[lower, upper]``, preserving nulls."""
    value = as_column(expression)
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def unpivot_rows(
    label_col: str, rows: Mapping[str, Mapping[str, Expression]]
) -> Column:
    """Build a generator that explodes each input row into one row per entry, with the entry's key in ``label_col``."""
    return inline(
        array(
            *(
                struct(lit(key).alias(label_col), *alias_columns(**values))
                for key, values in rows.items()
            )
        )
    )
