"""Build a sorted index over many web archives with an external merge sort.

Each task sorts its captures into runs. All runs are split at the same sampled range boundaries,
and the segments of each range are shuffled to one task, which merges them with a loser tree.
Boundaries are full sort keys, so a heavily skewed URL is spread across many tasks.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    reverse,
    sort_array,
    split,
    when,
    xxhash64,
)

from shelfspark.functions.text import ColumnOrName, empty_if_null
from shelfspark.llm import batches
from shelfspark.llm.loser_tree import merge_runs
from shelfspark.llm.rows import scratch_tables
from shelfspark.operators.joins import lookup
from shelfspark.operators.ordering import (
    add_row_numbers,
    apply_window_scans,
    range_partition_and_sort,
    sum_preceding_rows,
)
from shelfspark.sources.storage import checkpoint

MERGE_ROWS = 50_000

_SAMPLES_PER_MERGE = 20
# Captures host, port, path and query. Ignores the scheme, user info, leading "www." and fragment.
_URL_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?"
    r"([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
)
_CAPTURE_COLUMNS = (
    "page_id",
    "url",
    "fetched_at",
    "record_type",
    "refers_to",
    "payload_bytes",
    "payload_digest",
    "file",
    "offset",
    "length",
)


def url_key(url: ColumnOrName) -> Column:
    """Canonicalize a URL to SURT form, e.g. ``com,example,shop)/path?a=1&b=2``.

    The URL is lowercased and its query parameters are sorted. Equivalent URLs therefore share a
    key, and hosts in the same domain sort together. Returns '' for null.
    """
    host, port, path, query = (
        regexp_extract(lower(url), _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    return empty_if_null(
        concat(
            array_join(reverse(split(host, r"\.")), ","),
            when(port.isin(":80", ":443"), "").otherwise(port),
            lit(")"),
            when(path == "", "/").otherwise(path),
            when(query == "", "").otherwise(concat(lit("?"), sorted_query)),
        )
    )


def build_capture_index(captures: DataFrame, merge_rows: int = MERGE_ROWS) -> DataFrame:
    """Index the records from ``warc.read_records`` by ``url_key``, fetch time and ``page_id``.

    ``position`` is the 0-based global row number, and ``capture_number`` is the 1-based row number
    within a URL key. Null URLs and IDs sort first, and ties are broken by file and offset. Payloads
    and extra columns are dropped. Empty input returns an empty result. Each sorted run and merge
    partition holds about ``merge_rows`` rows.
    """
    entries = captures.select(url_key("url").alias("url_key"), *_CAPTURE_COLUMNS)
    with scratch_tables() as materialize:
        entries = materialize(entries.withColumn("sort_key", _sort_key()))
        entry_type = entries.schema.simpleString()
        partition_runs = partial(
            _partition_sorted_runs,
            _sample_range_boundaries(entries, merge_rows),
            merge_rows,
        )
        segments = batches.map_batches(
            entries, partition_runs, f"part int, segment array<{entry_type}>"
        )
        merged = batches.map_groups(
            segments,
            "part",
            _merge_partition,
            f"part int, rank long, entry {entry_type}",
        )
        return checkpoint(_add_capture_numbers(materialize(merged)).drop("sort_key"))


def _sort_key() -> Column:
    """Build an order-preserving binary key. NUL is a safe delimiter because URLs are escaped."""

    def to_sortable_hex(value: Column) -> Column:
        return empty_if_null(lpad(F.hex(value.bitwiseXOR(lit(-(2**63)))), 16, "0"))

    timestamp = col("fetched_at").cast("string")
    key_parts = [
        "url_key",
        timestamp,
        to_sortable_hex(col("page_id")),
        "file",
        to_sortable_hex(col("offset")),
    ]
    return concat_ws("\x00", *key_parts).cast("binary")


def _sample_range_boundaries(entries: DataFrame, merge_rows: int) -> list[bytes]:
    """Sort a sample of keys in Spark and return every twentieth as a partition boundary."""
    stride = math.ceil(merge_rows / _SAMPLES_PER_MERGE)
    sampled_keys = entries.select("sort_key").filter(
        pmod(xxhash64("sort_key"), lit(stride)) == 0
    )
    numbered_keys = add_row_numbers(
        range_partition_and_sort(sampled_keys, "sort_key"), "number"
    )
    boundary_keys = numbered_keys.filter(
        col("number") % _SAMPLES_PER_MERGE == 0
    ).select("sort_key")
    return sorted(bytes(key) for (key,) in boundary_keys.collect())


def _partition_sorted_runs(
    boundary_keys: list[bytes], rows_per_run: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[batches.Columns]:
    def sort_and_split(buffer: list[pa.RecordBatch]) -> batches.Columns:
        run = pa.concat_batches(buffer).sort_by("sort_key")
        keys = run["sort_key"].to_pylist()
        partition_ids, bounds = [], [0]
        while bounds[-1] < len(keys):
            partition_ids.append(bisect_right(boundary_keys, keys[bounds[-1]]))
            is_last = partition_ids[-1] == len(boundary_keys)
            bounds.append(
                len(keys)
                if is_last
                else bisect_left(keys, boundary_keys[partition_ids[-1]])
            )
        return {
            "part": partition_ids,
            "segment": batches.to_list_array(run.to_struct_array(), np.array(bounds)),
        }

    buffer = []
    for batch in rows:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows_per_run:
            yield sort_and_split(buffer)
            buffer = []
    if buffer:
        yield sort_and_split(buffer)


def _merge_partition(group: pa.Table) -> batches.Columns:
    segments = group["segment"].combine_chunks()
    entries = segments.flatten()
    keys = entries.field("sort_key").to_pylist()
    bounds = batches.lengths_to_bounds(segments.value_lengths().to_numpy())
    runs = [zip(keys[start:end], range(start, end)) for start, end in pairwise(bounds)]
    return {
        "part": pa.repeat(group["part"][0], len(keys)),
        "rank": np.arange(len(keys)),
        "entry": entries.take([row_index for _, row_index in merge_runs(runs)]),
    }


def _add_capture_numbers(merged: DataFrame) -> DataFrame:
    partition_sizes = range_partition_and_sort(merged.groupBy("part").count(), "part")
    partition_offsets = apply_window_scans(
        partition_sizes, [], before=sum_preceding_rows("count")
    ).select("part", "before")
    position = (col("before") + col("rank")).alias("position")
    indexed = lookup(merged, partition_offsets, ["part"]).select(position, "entry.*")
    first_positions = indexed.groupBy("url_key").agg(F.min("position").alias("first"))
    capture_number = col("position") - col("first") + 1
    return (
        lookup(indexed, first_positions, ["url_key"])
        .withColumn("capture_number", capture_number)
        .drop("first")
    )
