"""Source table schemas, with helpers for schema validation and enforcement."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shelfspark.functions.dates import parse_time

ITEM_KEY = ("item_pk", "item_cpk")
LISTING_KEY = (*ITEM_KEY, "store_id")
FAMILY_KEY = ("family_pk", "family_cpk")

_ID = LongType()
_COUNT = IntegerType()
_MONEY = DoubleType()
_TEXT = StringType()
_FLAG = BooleanType()
_TIME = TimestampNTZType()


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_LISTING_FIELDS = dict(item_pk=_ID, item_cpk=_ID, store_id=_ID)
_DESCRIPTION_FIELDS = dict(
    upc=_TEXT,
    brand=_TEXT,
    name=_TEXT,
    size=_TEXT,
    department=_TEXT,
    sub_dept=_TEXT,
    sub_dept_name=_TEXT,
    family_pk=_ID,
    family_cpk=_ID,
    linked_item=_TEXT,
    discontinued=_FLAG,
    last_sold_at=_TIME,
)
_TERM_FIELDS = dict(
    cost=_MONEY, retail=_MONEY, supplier=_TEXT, supplier_code=_TEXT, case_pack=_COUNT
)
_QUOTED_FIELDS = dict(
    upc=_TEXT,
    description=_TEXT,
    size_uom=_TEXT,
    new_case_pack=_COUNT,
    new_cost=_MONEY,
    new_retail=_MONEY,
    srp=_MONEY,
    new_supplier=_TEXT,
    new_supplier_code=_TEXT,
    new_sub_dept=_TEXT,
    new_sub_dept_name=_TEXT,
    new_tax=_TEXT,
)

# Inventory columns: the item's attributes, and the store's pricing and supplier terms.
DESCRIPTION_COLUMNS = tuple(_DESCRIPTION_FIELDS)
TERM_COLUMNS = tuple(_TERM_FIELDS)
# Product fields supplied by the vendor, in price sheet column order.
QUOTED_COLUMNS = tuple(_QUOTED_FIELDS)

INVENTORY = _schema(**_LISTING_FIELDS, **_DESCRIPTION_FIELDS, **_TERM_FIELDS)
TAX_LINKS = _schema(**_LISTING_FIELDS, tax_code=_ID)
FAMILY_LINES = _schema(family_pk=_ID, family_cpk=_ID, family_line=_TEXT)
STORES = _schema(store_id=_ID, prefix=_TEXT, title=_TEXT)
TAX_LABELS = _schema(store_id=_ID, tax_code=_ID, label=_TEXT)
VENDOR_QUOTES = _schema(line_id=_ID, vendor=_TEXT, **_QUOTED_FIELDS, quoted_at=_TIME)
PRICE_SHEETS = _schema(sheet_id=_ID, received_at=_TIME, body=_TEXT)
INVENTORY_CHANGES = _schema(
    change_id=_ID,
    changed_at=_TIME,
    deleted=_FLAG,
    **_LISTING_FIELDS,
    **_DESCRIPTION_FIELDS,
    **_TERM_FIELDS,
)
INVOICE_LINES = _schema(
    invoice_line_id=_ID,
    invoice_id=_ID,
    invoiced_at=_TIME,
    supplier=_TEXT,
    upc=_TEXT,
    units=_COUNT,
    cost=_MONEY,
)

# These columns are non-nullable in every table that contains them.
NON_NULLABLE_COLUMNS = frozenset(
    (*LISTING_KEY, "change_id", "changed_at", "deleted")
    + ("line_id", "quoted_at", "sheet_id", "received_at")
)
OPTIONAL_QUOTE_COLUMNS = frozenset(VENDOR_QUOTES.names) - {"line_id", "upc"}


class SchemaError(ValueError):
    """Raised when a source's columns or types do not match its declared schema."""


def conform_to_schema(
    df: DataFrame, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Select and cast the columns in ``schema``, matching source names case-insensitively.

    Missing ``optional`` columns are filled with nulls; other missing columns raise ``SchemaError``.
    A value that cannot be cast to its declared type fails the job at execution time.
    """
    actual_fields = {field.name.lower(): field for field in df.schema}
    missing = [
        name
        for name in schema.names
        if name not in actual_fields and name not in optional
    ]
    if missing:
        raise SchemaError(f"Missing columns: {', '.join(missing)}")
    return df.select(
        [_cast_column(actual_fields.get(field.name), field) for field in schema]
    )


def _cast_column(actual: StructField | None, expected: StructField) -> Column | str:
    if actual is None:
        return lit(None).cast(expected.dataType).alias(expected.name)
    if actual == expected:
        return expected.name
    value = col(actual.name)
    if (actual.dataType, expected.dataType) == (_TEXT, _TIME):
        value = parse_time(value)
    elif actual.dataType != expected.dataType:
        cast_error = raise_error(
            concat(lit(f"Bad {expected.name}: "), value.cast("string"))
        )
        value = when(
            value.isNotNull(), coalesce(value.try_cast(expected.dataType), cast_error)
        )
    return value.alias(expected.name, metadata={})


def find_schema_mismatches(
    actual: StructType, expected: StructType, optional: Collection[str] = ()
) -> list[str]:
    """Return a message for each missing required column and each incompatible column type.

    Integer types of any width are compatible, and money columns accept any numeric type.
    """
    actual_types = {field.name.lower(): field.dataType for field in actual}
    mismatches = []
    for field in expected:
        actual_type = actual_types.get(field.name)
        if actual_type is None and field.name not in optional:
            mismatches.append(f"{field.name} is missing")
        elif actual_type is not None and not _is_compatible_type(
            actual_type, field.dataType
        ):
            expected_type = field.dataType.simpleString()
            mismatches.append(
                f"{field.name} is {actual_type.simpleString()}, not {expected_type}"
            )
    return mismatches


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(expected, IntegralType):
        return isinstance(actual, IntegralType)
    if expected == _MONEY:
        return isinstance(actual, NumericType)
    return actual == expected
