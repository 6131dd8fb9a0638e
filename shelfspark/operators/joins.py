"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

TILE_ROWS = 1000

_JOIN_KEY = "_key"


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with one row per key.

    Spark broadcasts the table if its measured size is small. Otherwise adaptive query execution
    (AQE) splits skewed partitions across tasks, but only if both sides come directly from a shuffle
    and nothing downstream depends on the join's partitioning. A table aggregated on the join keys,
    the usual case here, would prevent that. Packing the keys into a struct forces dedicated
    shuffles, so skew join optimisation applies wherever the join appears in the plan.
    """
    key_struct = struct(*keys)
    if not match_nulls:
        table = table.dropna(subset=list(keys))
    lookup_values = table.withColumn(_JOIN_KEY, key_struct).drop(*keys)
    return (
        rows.withColumn(_JOIN_KEY, key_struct)
        .join(lookup_values, _JOIN_KEY, how)
        .drop(_JOIN_KEY)
    )


def with_keys_in(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose keys occur in ``other`` (semi join). Both sides may have duplicate keys."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_semi")


def without_keys_in(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose keys do not occur in ``other`` (anti join)."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_anti")


def flag_keys_in(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's keys occur in ``other``."""
    flagged_keys = other.select(*keys).distinct().withColumn(flag_col, lit(True))
    return lookup(rows, flagged_keys, keys).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def copartitioned_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames that were just grouped by ``keys`` and so need no shuffle.

    Forces a sort-merge join. Spark estimates an exploded table at the size of its input, and could
    otherwise broadcast one that is many times larger.
    """
    return left.join(right.hint("merge"), list(keys))


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a salted many-to-many inner join.

    AQE detects skew from a task's input size, not its output size. Each key's rows are salted into
    buckets of about ``tile_rows`` on both sides, and each pair of buckets is joined as a separate
    tile, which spreads a hot key's output across the cluster. As in ``copartitioned_join``,
    neither side is ever broadcast.
    """

    def count_buckets(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(*keys).agg(ceil(count("*") / tile_rows).alias(output_col))

    def assign_salt(df: DataFrame, n_buckets_col: str) -> Column:
        return pmod(xxhash64(*df.columns), col(n_buckets_col))

    def explode_salts(n_buckets_col: str) -> Column:
        return explode(sequence(lit(0), col(n_buckets_col) - 1))

    bucket_counts = copartitioned_join(
        count_buckets(left, "_down"), count_buckets(right, "_across"), keys
    ).hint("merge")
    salted_keys = [*keys, "_down", "_across"]
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(df: DataFrame, salt_col: str, other: str) -> DataFrame:
        salted = lookup(df, bucket_counts, keys, "inner").withColumn(
            salt_col, assign_salt(df, salt_col)
        )
        return salted.withColumn(other, explode_salts(other)).repartition(
            n_partitions, *salted_keys
        )

    salted_right = salt_and_replicate(right, "_across", "_down").hint("merge")
    return (
        salt_and_replicate(left, "_down", "_across")
        .join(salted_right, salted_keys)
        .drop("_down", "_across")
    )
