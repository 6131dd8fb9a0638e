"""Document row keys, and helpers that join findings back to documents while shuffling little text."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from shelfspark.operators.groups import first_per_group
from shelfspark.operators.joins import lookup
from shelfspark.sources.storage import staged

# ``version`` is a hash of the text. It distinguishes rows with the same id but different text.
ROW_KEY = ("doc_id", "version")
MAX_DOC_ID = 2**63 - 1

_SIEVE_WORDS = 1 << 19

Materializer = Callable[[DataFrame], DataFrame]


def doc_id() -> Column:
    """Cast ``doc_id`` from any integer type to long."""
    return col("doc_id").cast("long").alias("doc_id")


def seniority() -> Column:
    """Return the sort key that decides which document keeps shared content: ``doc_id``, nulls last."""
    return coalesce("doc_id", lit(MAX_DOC_ID))


def select_with_row_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``ROW_KEY`` and the given columns, dropping the rest to avoid later name collisions."""
    return docs.select(doc_id(), xxhash64("text").alias("version"), *columns)


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct. Select ``row.*`` to unpack it."""
    return struct("*").alias("row")


@contextmanager
def scratch_tables() -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in shared storage until the context exits."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(staged(df.sparkSession, df))


def split_by_key_bitmap(
    df: DataFrame, wanted: DataFrame, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``wanted`` and rows whose key definitely is not.

    Keys are hashed into a broadcast bitmap of at most ``_SIEVE_WORDS`` 64-bit words. The bitmap
    saturates at roughly 30 million keys, after which nearly all rows land in the first DataFrame.
    """
    bit_index = pmod(xxhash64(key), lit(64 * _SIEVE_WORDS))
    word_index = shiftright(bit_index, 6)
    mask = call_function("shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int"))
    bitmap = wanted.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    joined = df.withColumn("_word", word_index).join(broadcast(bitmap), "_word", "left")
    is_set = coalesce("_bits", lit(0)).bitwiseAND(mask) != 0
    return joined.filter(is_set).select(df.columns), joined.filter(~is_set).select(
        df.columns
    )


def deduplicate_by_row_key(df: DataFrame, materialize: Materializer) -> DataFrame:
    """Return one row per ``ROW_KEY``. Most rows without duplicates are not shuffled."""
    duplicate_keys = materialize(df.groupBy(*ROW_KEY).count().filter(col("count") > 1))
    if duplicate_keys.isEmpty():
        return df
    candidates, unmatched = split_by_key_bitmap(df, duplicate_keys)
    return first_per_group(candidates, ROW_KEY, ROW_KEY).unionByName(unmatched)


def join_findings(df: DataFrame, findings: DataFrame) -> DataFrame:
    """Left-join ``findings``, which must be unique by ``ROW_KEY``. Most unmatched rows are not shuffled."""
    candidates, unmatched = split_by_key_bitmap(df, findings)
    joined = lookup(candidates, findings, ROW_KEY, match_nulls=True)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def exclude_rows(df: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``df`` with ``rejected`` on all of the latter's columns, which must include ``doc_id``."""
    candidates, unmatched = split_by_key_bitmap(df, rejected)
    retained = lookup(
        candidates, rejected.distinct(), rejected.columns, "left_anti", match_nulls=True
    )
    return retained.unionByName(unmatched)
