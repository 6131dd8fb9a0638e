"""Read and write spreadsheet-compatible CSV that round-trips losslessly.

Quotes are escaped by doubling, as in RFC 4180. Nulls are written as empty fields, and empty strings
as a pair of quotes.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as CSV to a new directory. Filename order preserves any sort order."""
    df.write.options(**_CSV_OPTIONS).partitionBy(*partition_by).csv(path)


def csv_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """Return a reader for ``write_csv`` output that fails on a header mismatch or malformed row."""
    return (
        spark.read.schema(schema)
        .format("csv")
        .options(
            **_CSV_OPTIONS,
            multiLine=True,
            mode="FAILFAST",
            enforceSchema=False,
            # Use a random sentinel, since the default also reads quoted empty strings as null.
            # Unquoted empty fields are null regardless of this option.
            nullValue=uuid.uuid4().hex,
        )
    )
