"""Column expressions for words, arrays and spans.

A *span* is a 0-based, half-open interval stored as a struct of ``start`` and ``end``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    element_at,
    flatten,
    get,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from shelfspark.functions.text import ColumnOrName, as_column, empty_if_null

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_TOTALS_PER_BLOCK = 256


def bind(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark may otherwise inline the expression into a lambda and re-evaluate it for every element.
    """
    return transform(array(value), lambda x: func(x))[0]


def words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace. Returns an empty array for null."""
    return regexp_extract_all(empty_if_null(text), lit(WORD_PATTERN), 0)


def word_count(text: ColumnOrName) -> Column:
    """Count the words in the text, as split by ``words``."""
    return F.size(words(text)).cast("long")


def utf8_bytes(text: ColumnOrName) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return empty_if_null(text).cast("binary")


def index_range(count: Column) -> Column:
    """Return the indices 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def array_sum(numbers: Column) -> Column:
    """Sum the elements of an array."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def running_totals(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Appending to an array copies it, so the sums are computed in small blocks, and each block is
    then offset by the total of the preceding blocks.
    """

    def prefix_sums(values: Column) -> Column:
        initial = array(lit(0)).cast("array<bigint>")
        return aggregate(
            values, initial, lambda acc, x: array_append(acc, _last_element(acc) + x)
        )

    def block_prefix_sums(values: Column) -> Column:
        block_starts = sequence(lit(1), F.size(values) + 1, lit(_TOTALS_PER_BLOCK))
        return transform(
            block_starts,
            lambda start: prefix_sums(F.slice(values, start, _TOTALS_PER_BLOCK)),
        )

    def add_offset(block: Column, offset: Column) -> Column:
        return transform(
            F.slice(block, 2, _TOTALS_PER_BLOCK), lambda value: value + offset
        )

    def combine_blocks(blocks: Column) -> Column:
        offsets = F.slice(
            prefix_sums(transform(blocks, _last_element)), 1, F.size(blocks)
        )
        return flatten(zip_with(blocks, offsets, add_offset))

    return bind(bind(numbers, block_prefix_sums), combine_blocks)


def _last_element(values: Column) -> Column:
    return element_at(values, -1)


def span(start: Column, end: Column) -> Column:
    """Build a span from ``start`` (inclusive) to ``end`` (exclusive)."""
    return struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def spans_or_empty(spans: ColumnOrName) -> Column:
    """Return the spans, or an empty array if the column is null."""
    return coalesce(spans, array().cast(SPANS_TYPE))


def merge_spans(spans: ColumnOrName) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge_endpoints(endpoints: Column) -> Column:
        # With starts and ends sorted independently, a start beyond the previous end marks a gap.
        starts = endpoints["starts"]
        ends = endpoints["ends"]
        at_edge = lit(True)
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), at_edge)
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), at_edge)
        )
        return zip_with(merged_starts, merged_ends, span)

    def sort_endpoints(input_spans: Column) -> Column:
        return struct(
            *(
                sort_array(input_spans[field]).alias(f"{field}s")
                for field in ("start", "end")
            )
        )

    return bind(bind(spans, sort_endpoints), merge_endpoints)


def covered_length(merged_spans: ColumnOrName) -> Column:
    """Return the total length of spans produced by ``merge_spans``."""
    return array_sum(transform(merged_spans, lambda s: s["end"] - s["start"]))


def span_gaps(merged_spans: ColumnOrName, length: Column) -> Column:
    """Return the n + 1 gaps before, between and after n spans produced by ``merge_spans``."""
    merged_spans = as_column(merged_spans)
    starts = concat(array(lit(0).cast("long")), merged_spans["end"])
    return zip_with(
        starts, concat(merged_spans["start"], array(length.cast("long"))), span
    )


def remove_byte_spans(data: ColumnOrName, merged_spans: ColumnOrName) -> Column:
    """Remove byte spans produced by ``merge_spans`` and concatenate the remaining bytes."""

    def concat_gaps(content: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            size = (gap["end"] - gap["start"]).cast("int")
            return substring(content, gap["start"].cast("int") + 1, size).cast("string")

        return array_join(
            transform(span_gaps(merged_spans, F.length(content)), extract_gap), ""
        ).cast("binary")

    return bind(data, concat_gaps)
