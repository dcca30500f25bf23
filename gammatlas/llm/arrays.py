"""Loops over the array in one row, as built-in expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)

_SCAN_BLOCK_SIZE = 256


def bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once although lambdas refer to it for every element."""
    return transform(array(value), lambda bound: use(bound))[0]


def lower_bound(ascending: Column, limit: Column) -> Column:
    """The number of elements less than `limit`, by binary search. Both should be cheap to read."""

    def advance(found: Column, bit: Column) -> Column:
        ahead = found + call_function("shiftleft", lit(1), bit)
        return when(get(ascending, ahead - 1) < limit, ahead).otherwise(found)

    bits = sequence(log2(size(ascending) + 1).cast("int"), lit(0), lit(-1))
    return aggregate(bits, lit(0), advance)


def prefix_scan(
    values: Column, start: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """`start`, followed by the running fold of `values` onto it.

    Appending copies an array, so the result is built in blocks to keep long arrays affordable.
    """

    def extend(block: Column, value: Column) -> Column:
        return concat(block, array(combine(element_at(block, -1), value)))

    def fold(values: Column) -> Column:
        def add_block(blocks: Column, first: Column) -> Column:
            carried = array(element_at(element_at(blocks, -1), -1))
            block = aggregate(F.slice(values, first, _SCAN_BLOCK_SIZE), carried, extend)
            return concat(blocks, array(F.slice(block, 2, _SCAN_BLOCK_SIZE)))

        firsts = sequence(lit(1), greatest(size(values), lit(1)), lit(_SCAN_BLOCK_SIZE))
        return flatten(aggregate(firsts, array(array(start)), add_block))

    return bind_once(values, fold)
