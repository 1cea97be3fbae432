"""General helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in `select`, `agg` or `struct`."""
    return [column.alias(name) for name, column in columns.items()]


def typed_null(data_type: str) -> Column:
    """Return a null literal cast to `data_type`."""
    return F.lit(None).cast(data_type)


def holds(condition: Column | str) -> Column:
    """Coalesce a null `condition` to false, so that it is safe to negate."""
    return F.coalesce(condition, F.lit(False))


def zero_if_null(column: Column | str) -> Column:
    """Replace nulls in `column` with 0."""
    return F.coalesce(column, F.lit(0))


def is_in(column: Column | str, values: Iterable[int | str]) -> Column:
    """Build an IN predicate, with fast paths that avoid the several JVM calls `isin` makes per value."""
    values = list(values)
    if isinstance(column, str):
        if values and all(isinstance(value, int) for value in values):
            return F.expr(f"`{column}` IN ({', '.join(map(str, values))})")
        column = F.col(column)
    return column == values[0] if len(values) == 1 else column.isin(values)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND; true if there are none."""
    return reduce(and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR; false if there are none."""
    return reduce(or_, list(conditions) or [F.lit(False)])


def first_match(branches: Iterable[tuple[Column, Column | int]]) -> Column:
    """Build a CASE WHEN expression from (condition, value) branches; null if none matches."""
    first, *rest = branches
    return reduce(lambda acc, branch: acc.when(*branch), rest, F.when(*first))


def nth(index: Column, choices: Sequence[Column], start: int = 0) -> Column:
    """Select the item of `choices` at `index`, numbered from `start`. The others are not evaluated."""
    if len(choices) == 1:
        return choices[0]
    mid = len(choices) // 2
    lower = nth(index, choices[:mid], start)
    upper = nth(index, choices[mid:], start + mid)
    return F.when(index < start + mid, lower).otherwise(upper)


def let(value: Column, build_expr: Callable[[Column], Column]) -> Column:
    """Apply `build_expr` to `value`, which is planned and evaluated once however often it is referenced."""
    return F.aggregate(
        F.array(), value, lambda acc, _: acc, lambda acc: build_expr(acc)
    )


def unprunable_array(aggregates: Sequence[Column]) -> Column:
    """Wrap `aggregates` in an array from which the optimizer cannot prune unused elements.

    Consumers of different elements then share the same aggregation, so Spark reuses one scan and shuffle.
    """
    return F.flatten(F.array(F.array(*aggregates)))


def constant_array(values: Iterable[int | str | None], element_type: str) -> Column:
    """Build an array literal. Unlike `lit`, this passes all values to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def translate(
    key: Column, mapping: Mapping[int, int | str | None], value_type: str
) -> Column:
    """Look up an integer `key` in a small `mapping`; null if the key is missing."""
    lookup_map = F.map_from_arrays(
        constant_array(mapping, "bigint"), constant_array(mapping.values(), value_type)
    )
    return F.try_element_at(lookup_map, key)
