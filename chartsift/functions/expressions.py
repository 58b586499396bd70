"""General-purpose helpers for building column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Hashable, Iterable
from functools import lru_cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 64


def nested_literal(value: object, data_type: str) -> Column:
    """Encode a nested Python value as a single literal, so the query plan does not grow with the value."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


@lru_cache(maxsize=32)
def of_column(
    function: Callable[..., Column],
    column: str,
    *arguments: Hashable,
    **options: Hashable,
) -> Column:
    """Build ``function(col(column), ...)``, memoized on the arguments.

    Building a cleaning or search expression takes about a thousand JVM calls, and jobs reuse the
    same one for both extracts and for every batch. Only the expression is cached, never any data.
    """
    return function(F.col(column), *arguments, **options)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` with ``value`` evaluated once per row.

    Spark's subexpression elimination does not apply to lambda functions, so an expensive expression
    referenced inside one would otherwise be re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    """Return whether the text contains any of the phrases (case-sensitive)."""
    return reduce(operator.or_, map(text.contains, phrases), F.lit(False))


def exclusive_prefix_sums(numbers: Column) -> Column:
    """Return the sum of the preceding elements for each element of an integer array.

    Appending to an array copies it, so only block totals are accumulated that way; this keeps
    the cost low for very large arrays.
    """

    def sum_slice(values: Column, start: Column, length: Column | int) -> Column:
        return F.aggregate(
            F.slice(values, start + 1, length), F.lit(0), lambda acc, x: acc + x
        )

    def scan_blocks(values: Column) -> Column:
        block_sums = F.aggregate(
            F.sequence(F.lit(0), F.size(values), F.lit(_BLOCK_SIZE)),
            F.array(F.lit(0)),
            lambda acc, start: F.concat(
                acc,
                F.array(F.element_at(acc, -1) + sum_slice(values, start, _BLOCK_SIZE)),
            ),
        )
        return let(
            block_sums,
            lambda sums: F.transform(
                values,
                lambda _, i: sums[(i / _BLOCK_SIZE).cast("int")]
                + sum_slice(values, i - i % _BLOCK_SIZE, i % _BLOCK_SIZE),
            ),
        )

    return let(numbers, scan_blocks)
