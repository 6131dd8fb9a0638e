"""Spreadsheet-style column filters for the report.

List and substring matches are case-insensitive and whitespace-sensitive, with no wildcards. Nulls
match only ``Blank``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, lower

from shelfspark.functions.text import true_condition_names, empty_if_null


@dataclass(frozen=True)
class OneOf:
    """Match values in a list."""

    column: str
    values: Sequence[Any]

    def condition(self) -> Column:
        """Return the criterion as a Spark predicate."""
        if all(isinstance(value, str) for value in self.values):
            return _lower_text(self.column).isin(
                [lower(lit(value)) for value in self.values]
            )
        return col(self.column).isin(list(self.values))


@dataclass(frozen=True)
class Between:
    """Match values in an inclusive range. Either bound may be omitted."""

    column: str
    low: Any = None
    high: Any = None

    def condition(self) -> Column:
        """Return the criterion as a Spark predicate."""
        value = col(self.column)
        low, high = (
            value if bound is None else bound for bound in (self.low, self.high)
        )
        return value.between(low, high)


@dataclass(frozen=True)
class Contains:
    """Match values that contain a substring."""

    column: str
    text: str

    def condition(self) -> Column:
        """Return the criterion as a Spark predicate."""
        return _lower_text(self.column).contains(lower(lit(self.text)))


@dataclass(frozen=True)
class Blank:
    """Match nulls and empty strings."""

    column: str

    def condition(self) -> Column:
        """Return the criterion as a Spark predicate."""
        return empty_if_null(col(self.column).cast("string")) == ""


Criterion = OneOf | Between | Contains | Blank


def filter_report(report: DataFrame, criteria: Sequence[Criterion]) -> DataFrame:
    """Return the rows that match all criteria."""
    return report.filter(_meets_all(criteria))


def apply_named_filters(
    report: DataFrame, filters: Mapping[str, Sequence[Criterion]]
) -> DataFrame:
    """Return one row per report row and matching ``filter_name``, in a single scan."""
    matched_filters = true_condition_names(
        {name: _meets_all(criteria) for name, criteria in filters.items()}
    )
    return report.select(explode(matched_filters).alias("filter_name"), "*")


def _lower_text(column: str) -> Column:
    return lower(col(column).cast("string"))


def _meets_all(criteria: Sequence[Criterion]) -> Column:
    return reduce(and_, (criterion.condition() for criterion in criteria), lit(True))
