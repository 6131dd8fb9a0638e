"""Barcode normalization, validation and formatting.

* The **raw** code is the value as entered. The report has one row per raw code.
* The **canonical** code is shown in the report: numeric codes have leading zeros stripped.
* The **lookup key** is the join key for audits: the canonical code in upper case.
* The **display** code is a numeric code grouped as on a printed barcode.

Patterns end in ``\\z`` because ``$`` would also match before a trailing line break.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    greatest,
    left,
    length,
    lit,
    lpad,
    ltrim,
    nullif,
    pmod,
    regexp_replace,
    reverse,
    right,
    split,
    transform,
    translate,
    trim,
    upper,
    when,
)

from shelfspark.functions.text import (
    ColumnOrName,
    as_column,
    normalize_text,
    is_blank,
    null_if_empty,
)

PLACEHOLDER_KEY = "0"

_DIGITS_PATTERN = r"\A[0-9]+\z"
_UPC_DIGITS = 12
_MIN_GTIN_DIGITS = 8
_MAX_GTIN_DIGITS = 14


def canonical_code(code: ColumnOrName) -> Column:
    """Strip surrounding spaces and leading zeros from numeric codes; leave others unchanged."""
    # The lookahead rejects non-numeric text early to avoid backtracking on long runs of zeros.
    return regexp_replace(code, r"\A *+(?=[0-9]++ *+\z)0*([0-9]+) *\z", "$1")


def lookup_key(code: ColumnOrName) -> Column:
    """Return the code's join key, or null for a blank code so that it never matches."""
    return when(trim(code) != "", upper(canonical_code(code)))


def product_key(code: ColumnOrName) -> Column:
    """Return the lookup key, or null if the code is blank or the all-zero placeholder."""
    return nullif(lookup_key(code), lit(PLACEHOLDER_KEY))


def display_code(code: ColumnOrName) -> Column:
    """Zero-pad a numeric code to 12 digits and group it 1-5-5-1. Longer codes are not truncated."""
    code = as_column(code)
    padded = lpad(code, greatest(length(code), lit(_UPC_DIGITS)), "0")
    grouped = regexp_replace(padded, r"([0-9]{5})([0-9]{5})([0-9])\z", " $1 $2 $3")
    return when(code.rlike(_DIGITS_PATTERN), grouped).otherwise(code)


def order_code_key(code: ColumnOrName) -> Column:
    """Normalize a supplier order code for matching; null for placeholders such as 'N/A' and '0'."""
    return when(as_column(code).rlike("[1-9]"), normalize_text(code))


def _significant_digits(code: ColumnOrName) -> Column:
    trimmed = trim(code)
    return when(trimmed.rlike(_DIGITS_PATTERN), ltrim(trimmed, lit("0")))


def check_digit(code: ColumnOrName) -> Column:
    """Compute the expected GS1 check digit; null unless the code has 8 to 14 significant digits."""
    digits = _significant_digits(code)
    payload = reverse(left(digits, length(digits) - 1))
    weighted = transform(
        split(payload, ""),
        lambda digit, index: digit.cast("int") * (3 - 2 * (index % 2)),
    )
    total = aggregate(weighted, lit(0), lambda acc, term: acc + term)
    return when(
        length(digits).between(_MIN_GTIN_DIGITS, _MAX_GTIN_DIGITS), pmod(-total, 10)
    )


def normalize_numeric_code(code: ColumnOrName) -> Column:
    """Convert full-width digits to ASCII and strip hyphens, whitespace and leading zeros.

    Returns null for non-numeric codes and the all-zero placeholder.
    """
    half_width = translate(code, "０１２３４５６７８９", "0123456789")
    return null_if_empty(
        _significant_digits(regexp_replace(half_width, r"[- \t\r\n]", ""))
    )


def append_check_digit(payload: ColumnOrName) -> Column:
    """Append the GS1 check digit; null if the payload is too short or too long for a barcode."""
    return concat(payload, check_digit(concat(payload, lit("0"))).cast("string"))


def code_kind(code: ColumnOrName) -> Column:
    """Classify a code as blank, text, placeholder, short, too_long, valid or invalid."""
    digits = _significant_digits(code)
    return (
        when(is_blank(code), "blank")
        .when(digits.isNull(), "text")
        .when(digits == "", "placeholder")
        .when(length(digits) < _MIN_GTIN_DIGITS, "short")
        .when(length(digits) > _MAX_GTIN_DIGITS, "too_long")
        .when(right(digits, lit(1)) == check_digit(code).cast("string"), "valid")
        .otherwise("invalid")
    )
