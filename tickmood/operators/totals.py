"""Aggregates whose partial results can be merged, so their input can be partitioned."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, when

from tickmood.functions.columns import ColumnOrName, column


@dataclass(frozen=True)
class MergeableAggregate:
    """``aggregate`` reduces values or partial results; ``merge`` combines two. Both skip nulls."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    reverse: bool = False

    def where(self, condition: Column) -> Self:
        """Return a copy that aggregates only the rows matching ``condition``."""
        return replace(self, value=when(condition, self.value))

    def from_the_end(self) -> Self:
        """Return a copy that accumulates in reverse, from the last row of a series to the first."""
        return replace(self, reverse=True)


def sum_of(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable sum."""
    return MergeableAggregate(
        column(value), F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def count_of(condition: Column | bool = True) -> MergeableAggregate:
    """Return a mergeable count of rows matching ``condition``. Empty input yields null."""
    return sum_of(when(lit(condition), 1).otherwise(0))


def max_of(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable maximum. Structs compare field by field."""
    return MergeableAggregate(column(value), F.max, greatest)


def min_of(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable minimum. Structs compare field by field."""
    return MergeableAggregate(column(value), F.min, least)
