"""Order-dependent operations that scale to groups of any size.

A window function sends a whole group to one task. Here rows are instead range-partitioned into
sorted *slices* of similar size, so a large group spans many partitions. The window runs per group
and slice, and one summary row per slice propagates the group's state across partition boundaries.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    from_json,
    get,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shelfspark.functions.text import ColumnOrName, as_column
from shelfspark.operators.joins import lookup
from shelfspark.sources.storage import checkpoint

_SLICE, _ROW = "_slice", "_row"


def range_partition_and_sort(df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Range-partition and sort rows for ``add_row_numbers`` and ``apply_window_scans``.

    ``order_by`` must start with the grouping columns and define a total order. Spark samples the
    partition boundaries, so the result is checkpointed to keep them stable across reads.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {_SLICE: spark_partition_id(), _ROW: monotonically_increasing_id()}
    return checkpoint(sorted_df.withColumns(position_cols))


def add_row_numbers(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add global 1-based row numbers to range-partitioned rows without reshuffling them."""
    slice_stats = sorted(
        sorted_df.groupBy(_SLICE).agg(F.min(_ROW), count("*")).collect()
    )
    offsets = [0] * (slice_stats[-1][_SLICE] + 1 if slice_stats else 0)
    next_number = 1
    for slice_id, first_row_id, n_rows in slice_stats:
        offsets[slice_id] = next_number - first_row_id
        next_number += n_rows
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), col(_SLICE))
    return sorted_df.withColumn(output_col, col(_ROW) + offset)


@dataclass(frozen=True)
class WindowScan:
    """A window computation over the other rows in each row's group.

    ``draw`` is the window function. It is applied twice: over the rows of a slice, and over the
    slices of a group, each aggregated by ``summarize``. ``combine`` merges the two results, of
    which the second may be null.
    """

    value: Column
    summarize: Callable[[str], Column]
    draw: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def previous_non_null(value: ColumnOrName) -> WindowScan:
    """Build a scan for the nearest preceding non-null value."""
    return _nearest_non_null(value, "lag", max_by)


def next_non_null(value: ColumnOrName) -> WindowScan:
    """Build a scan for the nearest following non-null value."""
    return _nearest_non_null(value, "lead", min_by)


def sum_preceding_rows(value: ColumnOrName) -> WindowScan:
    """Build a scan that sums a non-null column over the preceding rows."""
    return _sum_excluding_current(value, Window.currentRow)


def sum_other_rows(value: ColumnOrName) -> WindowScan:
    """Build a scan that sums a non-null column over all other rows in the group."""
    return _sum_excluding_current(value, Window.unboundedFollowing)


def _nearest_non_null(
    value: ColumnOrName, offset_function: str, boundary_agg: Callable[..., Column]
) -> WindowScan:
    return WindowScan(
        as_column(value),
        summarize=lambda name: boundary_agg(
            name, when(col(name).isNotNull(), col(_ROW))
        ),
        draw=lambda name, window: expr(f"{offset_function}({name}) IGNORE NULLS").over(
            window
        ),
        combine=coalesce,
    )


def _sum_excluding_current(value: ColumnOrName, frame_end: int) -> WindowScan:
    def sum_over_window(name: str, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return F.sum(name).over(frame) - col(name)

    return WindowScan(
        as_column(value),
        F.sum,
        sum_over_window,
        lambda local_sum, carry: local_sum + coalesce(carry, lit(0)),
    )


def apply_window_scans(
    sorted_df: DataFrame, group_cols: Sequence[str], **scans: WindowScan
) -> DataFrame:
    """Add one column per scan to the (optionally filtered) ``range_partition_and_sort`` output."""
    input_cols = {name: f"_{name}_input" for name in scans}
    df = sorted_df.withColumns(
        {input_cols[name]: scan.value for name, scan in scans.items()}
    )

    boundary_rows = _filter_boundary_groups(df, group_cols) if group_cols else df
    summaries = boundary_rows.groupBy(*group_cols, _SLICE).agg(
        *(scan.summarize(input_cols[name]).alias(name) for name, scan in scans.items())
    )
    group_window = Window.partitionBy(*group_cols)
    carry_values = summaries.withColumns(
        {
            name: scan.draw(name, group_window.orderBy(_SLICE))
            for name, scan in scans.items()
        }
        | {"_n_slices": count("*").over(group_window)}
    )
    # Only a slice's first and last groups can span slices: at most two broadcast rows per slice.
    cross_slice_values = broadcast(
        carry_values.filter(col("_n_slices") > 1).drop("_n_slices")
    )

    slice_window = Window.partitionBy(*group_cols, _SLICE).orderBy(_ROW)
    results = {
        name: scan.combine(scan.draw(input_cols[name], slice_window), col(name))
        for name, scan in scans.items()
    }
    joined = lookup(df, cross_slice_values, [*group_cols, _SLICE], match_nulls=True)
    return joined.withColumns(results).drop(*input_cols.values())


def _filter_boundary_groups(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Keep the rows of each slice's first and last groups, plus any hash collisions with them."""
    group_hash = xxhash64(*group_cols)
    boundary_hashes = array(min_by(group_hash, _ROW), max_by(group_hash, _ROW)).alias(
        "_edges"
    )
    slice_boundaries = broadcast(df.groupBy(_SLICE).agg(boundary_hashes))
    return df.join(slice_boundaries, _SLICE).filter(
        array_contains("_edges", group_hash)
    )


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_order: tuple[str, str],
    event_order: tuple[str, str],
    forward: bool = False,
) -> DataFrame:
    """Add an ``event`` struct: the latest event with matching keys at or before each row's time.

    With ``forward``, use the earliest event at or after that time. ``event`` is null if there is no
    match. Each order names a time column and a numeric tiebreaker. Both sides are unioned into one
    timeline, so the cost scales with the sum of their sizes rather than the product.
    """

    def to_timeline(
        input_df: DataFrame,
        order_by: tuple[str, str],
        last_on_tie: bool,
        struct_col: str,
    ) -> DataFrame:
        time_col, tiebreaker_col = order_by
        return input_df.select(
            *keys,
            col(time_col).alias("_time"),
            lit(last_on_tie).alias("_late"),
            col(tiebreaker_col).alias("_number"),
            struct(*input_df.drop(*keys).columns).alias(struct_col),
        )

    timeline = to_timeline(df, row_order, not forward, "_asking").unionByName(
        to_timeline(events.dropna(subset=list(keys)), event_order, forward, "_event"),
        allowMissingColumns=True,
    )
    sorted_df = range_partition_and_sort(timeline, *keys, "_time", "_late", "_number")
    nearest_event = next_non_null("_event") if forward else previous_non_null("_event")
    joined = apply_window_scans(sorted_df, keys, event=nearest_event).filter(
        col("_asking").isNotNull()
    )
    return joined.select(*keys, "_asking.*", "event")
