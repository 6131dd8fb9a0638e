"""Parse manually entered vendor price sheets into quote lines.

A sheet is tab-separated text without quoting. Line 1 is ``Vendor:`` and a name, line 2 is a header,
and each remaining line contains the twelve cells of a quote.
"""

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    lit,
    posexplode,
    regexp_extract,
    size,
    split,
    trim,
    when,
)
from pyspark.sql.types import DoubleType, IntegerType

from shelfspark.functions.text import is_blank, null_if_empty
from shelfspark.operators.joins import without_keys_in
from shelfspark.sources.schemas import QUOTED_COLUMNS, VENDOR_QUOTES
from shelfspark.sources.storage import staged
from shelfspark.sources.stored_tables import AppendTable

LINE_KEY = ("sheet_id", "line_no")

_HEADER_LINES = 2
_NUMBER_FORMATS = {
    IntegerType(): r"[0-9]{1,9}",
    DoubleType(): r"\$?-?[0-9]{1,9}(?:\.[0-9]+)?",
}
_CELL_TYPES = {name: VENDOR_QUOTES[name].dataType for name in QUOTED_COLUMNS}


def split_sheets(sheets: DataFrame) -> DataFrame:
    """Split each sheet into ``lines`` and extract ``vendor`` from the first line, if present."""
    # Spark may re-evaluate this for each exploded line, so it must not scan the whole body.
    vendor_name = regexp_extract(get("lines", 0), r"\AVendor:\t([^\t]*)", 1)
    sheet_lines = sheets.select("sheet_id", split("body", r"\r?\n").alias("lines"))
    return sheet_lines.withColumn("vendor", null_if_empty(trim(vendor_name)))


def parse_sheets(sheets: DataFrame) -> DataFrame:
    """Parse each non-blank line after the header into a row with a validation ``status``.

    Lines with status 'ok' have typed cells. Invalid lines keep their ``raw_line`` and report the
    first error that applies: 'bad_cell_count', 'bad_number' or 'no_upc'.
    """
    lines = (
        split_sheets(sheets)
        .select("sheet_id", "vendor", posexplode("lines").alias("index", "line"))
        .filter((col("index") >= _HEADER_LINES) & col("line").rlike(r"[^ \t]"))
        # Sheet lengths vary by 1000x, so repartition by line to avoid skew.
        .repartition("sheet_id", "index")
        .withColumn("cells", split("line", "\t"))
        .withColumn("status", _parse_status())
    )
    return lines.select(
        "sheet_id",
        (col("index") + 1).alias("line_no"),
        "vendor",
        "status",
        *(when(_is_ok(), _typed_cell(name)).alias(name) for name in QUOTED_COLUMNS),
        when(~_is_ok(), col("line")).alias("raw_line"),
    )


def filter_accepted_lines(lines: DataFrame) -> DataFrame:
    """Return the valid parsed lines as typed quotes, ready to audit."""
    return lines.filter(_is_ok()).select(*LINE_KEY, "vendor", *QUOTED_COLUMNS)


def filter_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their error status and raw text for manual review."""
    return lines.filter(~_is_ok()).select(*LINE_KEY, "vendor", "status", "raw_line")


def _is_ok() -> Column:
    return col("status") == "ok"


def _cell(name: str) -> Column:
    return get("cells", QUOTED_COLUMNS.index(name))


def _typed_cell(name: str) -> Column:
    if _CELL_TYPES[name] in _NUMBER_FORMATS:
        return trim(_cell(name), lit(" $")).try_cast(_CELL_TYPES[name])
    return null_if_empty(_cell(name))


def _parse_status() -> Column:
    number_checks = [
        _cell(name).rlike(rf"\A *(?:{_NUMBER_FORMATS[cell_type]} *)?\z")
        for name, cell_type in _CELL_TYPES.items()
        if cell_type in _NUMBER_FORMATS
    ]
    return (
        when(size("cells") != len(QUOTED_COLUMNS), "bad_cell_count")
        .when(~reduce(and_, number_checks), "bad_number")
        .when(is_blank(_cell("upc")), "no_upc")
        .otherwise("ok")
    )


class PriceSheetLoader:
    """Loads price sheets into a typed quote table and a quarantine table for invalid lines."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.quotes = AppendTable(spark, f"{base_dir}/quotes")
        self.quarantine = AppendTable(spark, f"{base_dir}/quarantine")

    def load(self, sheets: DataFrame) -> None:
        """Append the lines of sheets that have not been loaded yet.

        Each table skips sheets it already contains, so reloading the same sheets recovers from a
        failure between the two writes.
        """
        label = uuid.uuid4().hex
        with staged(sheets.sparkSession, parse_sheets(sheets)) as lines:
            rows_by_table = {
                self.quotes: filter_accepted_lines(lines),
                self.quarantine: filter_rejected_lines(lines),
            }
            for table, rows in rows_by_table.items():
                new_rows = (
                    without_keys_in(rows, table.read(), ["sheet_id"])
                    if table.labels()
                    else rows
                )
                table.append(new_rows, label)

    def read(self) -> DataFrame:
        """Return the union of both tables in the ``parse_sheets`` output schema."""
        accepted = self.quotes.read().withColumn("status", lit("ok"))
        lines = accepted.unionByName(self.quarantine.read(), allowMissingColumns=True)
        return lines.select(*LINE_KEY, "vendor", "status", *QUOTED_COLUMNS, "raw_line")
