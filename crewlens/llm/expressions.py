"""Building blocks for operators that work on arrays within a row, with SQL functions only."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    lit,
    sequence,
    size,
    struct,
    transform,
)

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with the value computed once however often the body uses it."""
    return transform(array(value), body)[0]


def make_struct(**fields: Column) -> Column:
    """A struct with the given fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """For an array of integers: 0, then the total after each element.

    Appending copies an array, so the totals are built block by block to keep long arrays cheap.
    """

    def append(totals: Column, value: Column) -> Column:
        return concat(totals, array(combine(element_at(totals, -1), value)))

    def of(items: Column) -> Column:
        def extend(totals: Column, first: Column) -> Column:
            block = aggregate(
                F.slice(items, first, _BLOCK_SIZE), F.slice(totals, -1, 1), append
            )
            return concat(totals, F.slice(block, 2, _BLOCK_SIZE))

        firsts = sequence(lit(1), size(items) + 1, lit(_BLOCK_SIZE))
        return aggregate(firsts, array(lit(0)), extend)

    return let(values, of)
