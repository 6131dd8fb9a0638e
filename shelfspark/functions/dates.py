"""Sale dates and the zero-mover rule. Timestamps are NTZ, so the session time zone has no effect."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when

from shelfspark.functions.text import ColumnOrName, as_column, is_blank

ZERO_MOVER_MONTHS = 12


def months_before(day: date, months: int) -> date:
    """Subtract ``months`` from a date, clamping to the last day of the resulting month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 - months, 12)
    month = month_index + 1
    return date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def day_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def parse_time(text: ColumnOrName) -> Column:
    """Parse 'YYYY-MM-DD' with an optional time. Return null if blank and raise on invalid input."""
    text = as_column(text)
    # A plain cast would parse '2024' as January 1, and only raises in ANSI mode.
    parsed = when(
        text.rlike(r"\A *[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("timestamp_ntz")
    )
    parse_error = raise_error(concat(lit("Not a date: "), text))
    return when(~is_blank(text), coalesce(parsed, parse_error))


def sold_recently(
    last_sold: ColumnOrName, as_of: date, months: int = ZERO_MOVER_MONTHS
) -> Column:
    """Return whether the last sale date is after ``as_of`` minus ``months``. Never null."""
    return coalesce(day_of(last_sold) > lit(months_before(as_of, months)), lit(False))


def zero_mover(
    last_sold: ColumnOrName, as_of: date, months: int = ZERO_MOVER_MONTHS
) -> Column:
    """Return the zero-mover flag: 'No' if the item sold recently, otherwise 'Yes'."""
    return when(sold_recently(last_sold, as_of, months), "No").otherwise("Yes")
