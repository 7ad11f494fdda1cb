"""Row-level validation rules. A contract is a list of rules evaluated in a single pass.

NaN is treated as null, and nulls fail only not-null rules.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnan,
    length,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

FAILED_RULES = "failed_rules"


@dataclass(frozen=True)
class Rule:
    """A check on ``column``. A row fails if the ``holds`` predicate is false; a null result passes.

    With a single-column ``lookup`` table, ``holds`` receives whether the value is in that table.
    """

    name: str
    column: str
    holds: Callable[[Column], Column]
    lookup: DataFrame | None = None


def expect_not_null(name: str, column: str) -> Rule:
    """Require the column to be non-null."""
    return Rule(name, column, lambda value: value.isNotNull())


def expect_in_set(name: str, column: str, allowed: DataFrame | Collection) -> Rule:
    """Require an exact match in a small set of literals or a single-column table of any size."""
    if isinstance(allowed, DataFrame):
        return Rule(name, column, lambda is_allowed: is_allowed, allowed)
    return Rule(name, column, lambda value: value.isin(list(allowed)))


def expect_between(
    name: str,
    column: str,
    low: float | None = None,
    high: float | None = None,
    *,
    strict_low: bool = False,
) -> Rule:
    """Require a value within the inclusive bounds. ``strict_low`` makes ``low`` exclusive."""

    def predicate(value: Column) -> Column:
        in_range = lit(True)
        if low is not None:
            in_range &= value > low if strict_low else value >= low
        if high is not None:
            in_range &= value <= high
        return in_range

    return Rule(name, column, predicate)


def expect_length(name: str, column: str, minimum: int) -> Rule:
    """Require a string length of at least ``minimum`` code points."""
    return Rule(name, column, lambda value: length(value) >= minimum)


def expect_unique(name: str, column: str, among: DataFrame) -> Rule:
    """Require the value to be unique within ``among``, usually the DataFrame being validated."""
    duplicates = duplicate_grain(among, [column]).select(column)
    return Rule(name, column, lambda is_duplicate: ~is_duplicate, duplicates)


def duplicate_grain(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count in ``copies``. Null keys compare as equal."""
    return df.groupBy(*keys).agg(count("*").alias("copies")).where("copies > 1")


def with_failed_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a ``failed_rules`` column with the sorted names of the rules each row violates."""
    joined, violations = _evaluate_rules(df, rules)
    failed_names = array(*[when(violations[name], name) for name in sorted(violations)])
    return joined.select(*df.columns, array_compact(failed_names).alias(FAILED_RULES))


def passing_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule."""
    joined, violations = _evaluate_rules(df, rules)
    for is_violated in violations.values():
        joined = joined.where(~is_violated)
    return joined.select(*df.columns)


def failing_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that fail at least one rule, with a ``failed_rules`` column."""
    return with_failed_rules(df, rules).where(size(FAILED_RULES) > 0)


def count_failures(df: DataFrame, rules: Sequence[Rule], *keys: str) -> DataFrame:
    """Return each group's ``row_count``, per-rule ``failures`` and number of rules ``passed``."""
    joined, violations = _evaluate_rules(df, rules)
    failure_counts = [
        struct(lit(name).alias("rule"), count_if(is_violated).alias("failing_rows"))
        for name, is_violated in violations.items()
    ]
    return (
        joined.groupBy(*keys)
        .agg(count("*").alias("row_count"), array(*failure_counts).alias("failures"))
        .withColumn(
            "passed", size(F.filter("failures", lambda x: x["failing_rows"] == 0))
        )
    )


def run_contract(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule. Any violation fails its rule and the suite; empty input passes."""
    suite_passed = (col("passed") == len(rules)).alias("suite_passed")
    return (
        count_failures(df, rules)
        .select(inline("failures"), "row_count", suite_passed)
        .withColumn("passed", col("failing_rows") == 0)
        .select("rule", "row_count", "failing_rows", "passed", "suite_passed")
    )


def _evaluate_rules(
    df: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return ``df`` joined to the lookup tables, and each rule's violation condition by name."""
    violations = {}
    for index, rule in enumerate(rules):
        if rule.name in violations:
            raise ValueError(f"two rules are named {rule.name}")
        value = col(rule.column)
        if isinstance(df.schema[rule.column].dataType, DoubleType | FloatType):
            value = when(~isnan(value), value)
        if rule.lookup is not None:
            lookup_key = f"_listed{index}"
            df = df.join(
                rule.lookup.toDF(lookup_key).distinct(),
                value == col(lookup_key),
                "left",
            )
            value = when(value.isNotNull(), col(lookup_key).isNotNull())
        violations[rule.name] = ~coalesce(rule.holds(value), lit(True))
    return df, violations
