"""Parse free-text pack sizes such as '500 g', '6x355ml' and '4 x 0.946 L'."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

from shelfspark.functions.text import ColumnOrName, as_column

# Maps each unit to its base unit and conversion factor.
UNITS = {
    "g": ("g", 1.0),
    "kg": ("g", 1000.0),
    "oz": ("g", 28.35),
    "lb": ("g", 453.6),
    "ml": ("ml", 1.0),
    "l": ("ml", 1000.0),
    "ct": ("ct", 1.0),
}

_SIZE_PATTERN = (
    rf"(?i)\A *(?:([0-9]+) *x *)?([0-9]+(?:\.[0-9]+)?) *({'|'.join(UNITS)}) *\z"
)


def parse_size(text: ColumnOrName) -> Column:
    """Parse a size into a struct of total ``amount`` and base ``unit``; null if invalid or zero."""
    text = as_column(text)
    base_units = map_from_arrays(
        lit(list(UNITS)), lit([base for base, _ in UNITS.values()])
    )
    factors = map_from_arrays(
        lit(list(UNITS)), lit([factor for _, factor in UNITS.values()])
    )

    def build_size(parts: Column) -> Column:
        multiplier = parts[0]
        quantity = parts[1]
        unit = lower(parts[2])
        count = when(multiplier == "", 1.0).otherwise(multiplier.cast("double"))
        amount = count * quantity.cast("double") * factors[unit]
        return when(
            amount > 0, struct(amount.alias("amount"), base_units[unit].alias("unit"))
        )

    # Wrap the parts in a one-element array so the regex is evaluated once, not once per reference.
    parts = array(split(regexp_replace(text, _SIZE_PATTERN, "$1,$2,$3"), ","))
    return when(text.rlike(_SIZE_PATTERN), transform(parts, build_size)[0])
