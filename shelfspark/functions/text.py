"""String column expressions. Only U+0020 counts as a space; other whitespace is ordinary text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    sort_array,
    trim,
    upper,
    when,
)

ColumnOrName = Column | str

WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def empty_if_null(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is null, empty or all spaces."""
    return empty_if_null(trim(text)) == ""


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and uppercase text for matching. Blank text becomes null so that it never matches."""
    return when(trim(text) != "", upper(trim(text)))


def words(text: ColumnOrName) -> Column:
    """Extract distinct lowercase alphanumeric tokens in order of first appearance."""
    return array_distinct(
        regexp_extract_all(lower(empty_if_null(text)), lit(WORD_PATTERN), 0)
    )


def format_id_list(ids: ColumnOrName) -> Column:
    """Format an array of numeric IDs as a comma-separated string in ascending order."""
    return array_join(sort_array(ids).cast("array<string>"), ",")


def true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    # Filtering an array with a lambda would disable whole-stage code generation.
    empty = array().cast("array<string>")
    names = [
        when(cond, lit([name])).otherwise(empty) for name, cond in conditions.items()
    ]
    return concat(empty, *names)
