"""Column expressions for margins, price changes and percentage formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    repeat,
    replace,
    rpad,
    substring_index,
    try_divide,
    try_mod,
    when,
)

from shelfspark.functions.text import ColumnOrName, as_column

MONEY_PLACES = 4


def margin(cost: ColumnOrName, retail: ColumnOrName) -> Column:
    """Return gross margin as a fraction of retail; null if an input is null or retail is zero."""
    return try_divide(as_column(retail) - as_column(cost), retail)


def relative_change(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Return the change as a fraction of ``old``, or null if ``old`` is zero."""
    return try_divide(as_column(new) - as_column(old), old)


def percent_text(fraction: ColumnOrName) -> Column:
    """Format a fraction like '25.60%', rounding half away from zero. Never returns '-0.00%'."""
    percent = as_column(fraction) * 100
    overflow_fallback = when(percent.isNotNull(), format_string("%.2f", percent))
    digits = coalesce(
        percent.try_cast("decimal(38,2)").cast("string"), overflow_fallback
    )
    return concat(digits, lit("%"))


def margin_preserving_price(
    cost: ColumnOrName, retail: ColumnOrName, new_cost: ColumnOrName
) -> Column:
    """Return the lowest whole-cent price that earns at least the current margin at ``new_cost``.

    Amounts must be positive and are taken to four decimal places. Integer division is used at every
    magnitude, because floating-point error can push an exact whole-cent price up by a cent. The
    integers overflow only for prices so large that all nearby doubles are whole numbers.
    """
    old, price, new = (
        _digits_and_exponent(as_column(x)) for x in (cost, retail, new_cost)
    )
    product = new[0] * price[0]
    shift = new[1] + price[1] - old[1] + 2
    dividend = _append_zeros(product, shift)
    divisor = _append_zeros(old[0], -shift)
    remainder = try_mod(dividend, divisor)
    ceiling = try_divide(dividend - remainder, divisor) + (remainder > 0).cast("int")
    cents = when(
        divisor.isNull() & product.isNotNull() & old[0].isNotNull(), 1
    ).otherwise(ceiling)
    overflow_fallback = try_divide(product.cast("double"), old[0]) * F.pow(
        10, shift - 2
    )
    return coalesce((cents / 100).cast("double"), overflow_fallback)


def _digits_and_exponent(amount: Column) -> tuple[Column, Column]:
    """Split an amount into an integer significand of at most 18 digits and a base-10 exponent."""
    units = amount.try_cast(f"decimal(18,{MONEY_PLACES})") * 10**MONEY_PLACES
    mantissa, power = (
        substring_index(amount.cast("string"), "E", side) for side in (1, -1)
    )
    digits = rpad(replace(mantissa, lit(".")), 18, "0")
    exponent = when(units.isNull(), power.try_cast("int") - 17).otherwise(-MONEY_PLACES)
    return (
        coalesce(units.cast("decimal(18,0)"), digits.try_cast("decimal(18,0)")),
        exponent,
    )


def _append_zeros(digits: Column, n_zeros: Column) -> Column:
    """Append ``n_zeros`` zeros (none if negative). Return null if the result exceeds 38 digits."""
    return concat(digits.cast("string"), repeat(lit("0"), n_zeros)).try_cast(
        "decimal(38,0)"
    )
