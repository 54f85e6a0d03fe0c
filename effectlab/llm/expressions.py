"""Column expressions and names shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def running_sums(numbers: Column) -> Column:
    """The sum up to each element of an array of integers.

    Adding to an array copies it, so the array is summed in blocks of about the square
    root of its size, and the totals of earlier blocks are added afterwards.
    """

    def plain(x: Column) -> Column:
        add = lambda sums, n: F.concat(sums, F.array(F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0)) + n))
        return F.aggregate(x, F.expr("CAST(array() AS array<int>)"), add)

    def summed(x: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(x))).cast("int")
        starts = F.sequence(F.lit(1), F.size(x), width)
        return let(F.transform(starts, lambda i: plain(F.slice(x, i, width))), joined)

    def joined(blocks: Column) -> Column:
        totals = plain(F.transform(blocks, lambda b: F.element_at(b, -1)))
        before = F.concat(F.array(F.lit(0)), totals)
        shifted = F.zip_with(blocks, before, lambda b, n: F.transform(F.coalesce(b, F.expr("CAST(array() AS array<int>)")), lambda v: v + n))
        return F.flatten(shifted)

    return let(numbers, lambda x: F.when(F.size(x) > 0, summed(x)).otherwise(x))
