"""Helpers for running NumPy code over Arrow batches on the executors."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Columnar data: maps each column name to a list, NumPy array or Arrow array.
Columns = Mapping[str, object]

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each partition's Arrow batches, producing rows with ``schema``."""
    build_table = _make_table_builder(df, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield from build_table(columns).to_batches()

    return df.mapInArrow(run, schema)


def map_groups(
    df: DataFrame, key: str, function: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``function`` to each group, producing rows with ``schema``. A group must fit in memory."""
    build_table = _make_table_builder(df, schema)

    def run(group: pa.Table) -> pa.Table:
        return build_table(function(group))

    return df.groupBy(key).applyInArrow(run, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    function: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but for two DataFrames cogrouped by ``key``. Either group may be empty."""
    build_table = _make_table_builder(left, schema)

    def run(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return build_table(function(left_group, right_group))

    return left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(run, schema)


def _make_table_builder(df: DataFrame, schema: str) -> Callable[[Columns], pa.Table]:
    _add_package_to_worker_path(df)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.Table.from_pydict(dict(columns), schema=arrow_schema)


def _add_package_to_worker_path(df: DataFrame) -> None:
    """Add the package to the workers' ``PYTHONPATH`` in local mode.

    On a cluster, install the package or ship it with ``--py-files`` instead.
    """
    sc = df.sparkSession.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Passing it to ``repartition`` stops AQE from coalescing small but expensive partitions.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def iter_rows(batches: Iterable[pa.RecordBatch], at_once: int = 500) -> Iterator[tuple]:
    """Yield rows as tuples of Python values, materializing at most ``at_once`` rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, at_once):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, at_once).columns)
            )


def pack_binary(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary column that has no nulls."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unpack_binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column from concatenated bytes and offsets. Inverse of ``pack_binary``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values, using ``bounds`` as offsets."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_span_lists(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array of (start, end) structs, using ``bounds`` as offsets."""
    return to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), bounds
    )


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to offsets: the start of each value, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_chunk_slices(bounds: np.ndarray, size: int) -> Iterator[slice]:
    """Yield slices of values with total length at most ``size``. A larger value gets its own slice."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column, using ``iter_chunk_slices``."""
    for batch in batches:
        for row_slice in iter_chunk_slices(pack_binary(batch["text"])[1], size):
            yield batch[row_slice]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` 64-bit hashes.

    Hashes are compared by their upper 32 bits, so the lower 32 can store the index. Ties resolve to
    the lowest index.
    """
    minima = hashes.astype("<u8")
    minima.view("<u4")[::2] = np.arange(len(minima), dtype=np.uint32)
    for step in doubling_steps(width):
        minima = np.minimum(minima[:-step], minima[step:])
    return minima.astype(np.uint32)


def doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to ``width`` by merging it with a shifted copy."""
    window_size = 1
    while window_size < width:
        yield min(window_size, width - window_size)
        window_size *= 2


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = (values ^ (values >> 32)) * HASH_MULTIPLIER
    return values ^ (values >> 29)
