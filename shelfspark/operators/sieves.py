"""Bloom filters that avoid shuffling rows with no join match.

One side's keys are added to a Bloom filter of at most 16 MB, which is applied while scanning the
other side. There are no false negatives. The false positive rate is about 1% and rises beyond
eight million keys, which affects performance but not results.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    flatten,
    floor,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from shelfspark.operators.joins import without_keys_in
from shelfspark.sources.storage import checkpoint

_KEYS_PER_WORD = 4
_MAX_WORDS = 1 << 21
_PAGE_WORDS = 1 << 12


def might_be_in(
    other: DataFrame, keys: Sequence[str], n_keys: int | None = None
) -> Column:
    """Build a Bloom filter predicate that matches all keys in ``other``, with few false positives.

    The predicate depends only on the keys and is never null. Key types must match ``other``.
    Pass the approximate distinct key count as ``n_keys`` to save a scan of ``other``.
    """
    key_hash = xxhash64(*keys)
    if n_keys is None:
        n_keys = other.agg(approx_count_distinct(key_hash)).first()[0]
    n_words = min(n_keys // _KEYS_PER_WORD + 1, _MAX_WORDS)

    def bit_mask(shift: int) -> Column:
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_index)

    def collect_bits_by(order_col: str) -> Column:
        return sort_array(collect_list(struct(order_col, "bits")))["bits"]

    word_index = (shiftrightunsigned(key_hash, 18) % n_words).cast("int")
    mask = reduce(lambda a, b: a.bitwiseOR(b), map(bit_mask, (0, 6, 12)))
    bloom_filter = (
        other.select(word_index.alias("word"), mask.alias("bits"))
        .union(other.sparkSession.range(0, n_words, 1, 1).select("id", lit(0)))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(floor(col("word") / _PAGE_WORDS).alias("page"))
        .agg(collect_bits_by("word").alias("bits"))
        .agg(flatten(collect_bits_by("page")).alias("bits"))
    )
    return (
        bitwise_not(get(checkpoint(bloom_filter).scalar(), word_index))
        .bitwiseAND(mask)
        .eqNullSafe(0)
    )


def split_by_candidate_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], n_keys: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling, into those whose keys may occur in ``other`` and the rest."""
    cast_keys = other.select(
        *(col(k).try_cast(rows.schema[k].dataType).alias(k) for k in keys)
    )
    is_candidate = might_be_in(cast_keys, keys, n_keys)
    return rows.filter(is_candidate), rows.filter(~is_candidate)


def without_rare_keys_in(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``without_keys_in``, for rare matches. Scans rows twice and shuffles only candidates."""
    candidates, unmatched = split_by_candidate_keys(rows, other, keys)
    return unmatched.unionByName(without_keys_in(candidates, other, keys))
