"""Incrementally loaded Parquet tables for merges and streaming jobs.

Each load is written to its own directory and then committed by creating an empty marker file.
Readers see only committed loads, so an interrupted write never exposes partial data. Writes are
idempotent: each load has a label, and a label that is already committed is skipped. Committed data
is never overwritten or deleted. Concurrent writers are not supported.

When a table has more than ``rewrite_after`` active loads, the latest ones are compacted into one,
going back as far as they are of similar size. This size-tiered compaction rewrites each row only a
logarithmic number of times.
"""

import logging
import uuid
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, desc, lit, pmod, xxhash64

from shelfspark.operators.groups import first_per_group
from shelfspark.operators.joins import with_keys_in, without_keys_in
from shelfspark.operators.sieves import split_by_candidate_keys, without_rare_keys_in
from shelfspark.sources import storage

_log = logging.getLogger(__name__)

BUCKET_ROWS = 50_000

_MARKERS, _MARKERS_PER_FOLDER = "_published", 100
_LOAD = "_load"
_REMOVED = "_removed"
_BUCKET = "key_bucket"
_MAX_BUCKETS = 1 << 16
# Spark broadcasts key sets this small. Above it, stored rows are pre-filtered before the shuffle.
_FEW_KEYS = 10_000


class _Load(NamedTuple):
    """Metadata for a load. A compacted load supersedes the earlier loads from ``first`` onward."""

    number: int
    first: int
    n_rows: int
    n_buckets: int
    folder: str
    label: str

    @property
    def marker(self) -> str:
        fields = (
            f"{self.number:010d}",
            *map(str, self[1:-1]),
            quote(self.label, safe=""),
        )
        return f"{self.number // _MARKERS_PER_FOLDER}/{'_'.join(fields)}"

    @classmethod
    def from_marker(cls, name: str) -> "_Load":
        *numeric_fields, load_dir, label = name.split("_", len(cls._fields) - 1)
        return cls(*map(int, numeric_fields), load_dir, unquote(label))


class _BaseStoredTable:
    def __init__(self, spark: SparkSession, path: str, rewrite_after: int = 8):
        self.spark = spark
        self.path = path
        self.rewrite_after = rewrite_after
        self._schema = None
        self._known: list[_Load] = []

    def labels(self) -> list[str]:
        """Return the labels of committed loads, oldest first, excluding compactions."""
        return [load.label for load in self._loads() if load.first == load.number]

    def _loads(self) -> list[_Load]:
        """Return all committed loads. Listings of full marker directories are cached."""
        for page in count(len(self._known) // _MARKERS_PER_FOLDER):
            names = storage.list_names(self.spark, f"{self.path}/{_MARKERS}/{page}")
            loads = [_Load.from_marker(name) for name in names if name[0].isdigit()]
            self._known[page * _MARKERS_PER_FOLDER :] = loads
            if len(loads) < _MARKERS_PER_FOLDER:
                return self._known

    def _live(self) -> list[_Load]:
        """Return the active loads (those not superseded by compaction), oldest first."""
        loads = self._loads()
        if not loads:
            raise FileNotFoundError(f"Nothing has been loaded into {self.path}")
        active_loads = [loads[-1]]
        while active_loads[0].first:
            active_loads.insert(0, loads[active_loads[0].first - 1])
        return active_loads

    def _add(self, df: DataFrame, label: str, n_rows: int | None = None) -> _Load:
        for load in self._loads():
            if load.label == label and load.first == load.number:
                return load
        if self._known and len(active_loads := self._live()) > max(
            self.rewrite_after, 1
        ):
            to_compact = [active_loads.pop(-2), active_loads.pop()]
            while active_loads and active_loads[-1].n_rows <= 2 * sum(
                load.n_rows for load in to_compact
            ):
                to_compact.insert(0, active_loads.pop())
            self._publish(
                self._compacted(to_compact), "compaction", to_compact[0].first
            )
        return self._publish(df, label, len(self._loads()), n_rows)

    def _publish(
        self, df: DataFrame, label: str, first: int, n_rows: int | None = None
    ) -> _Load:
        number = len(self._loads())
        load_dir = f"{number:010d}-{uuid.uuid4().hex}"
        n_rows, n_buckets = self._write(df, f"{self.path}/{load_dir}", number, n_rows)
        load = _Load(number, first, n_rows, n_buckets, load_dir, label)
        storage.create_marker(self.spark, f"{self.path}/{_MARKERS}/{load.marker}")
        _log.info("Published %s in %s", label, self.path)
        return load

    def _write(
        self, df: DataFrame, load_dir: str, number: int, n_rows: int | None
    ) -> tuple[int, int]:
        """Write a load and return its row and bucket counts. ``n_rows`` is an optional estimate."""
        df.write.parquet(load_dir)
        self._schema = self._schema or df.schema
        return self._read_folders([load_dir]).count(), 1

    def _compacted(self, loads: list[_Load]) -> DataFrame:
        return self._scan(loads).hint("rebalance")

    def _scan(self, loads: Sequence[_Load]) -> DataFrame:
        return self._read_folders([f"{self.path}/{load.folder}" for load in loads])

    def _read_folders(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.option("recursiveFileLookup", True)
        if self._schema is None:
            sample_path = paths[0] if paths else f"{self.path}/{self._known[-1].folder}"
            self._schema = reader.parquet(sample_path).schema
        return reader.schema(self._schema).parquet(*paths)


class AppendTable(_BaseStoredTable):
    """An append-only table."""

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append the rows unless ``label`` is already committed, and return the stored load."""
        return self._scan([self._add(df, label)])

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._scan(self._live())


class KeyedTable(_BaseStoredTable):
    """A merge-on-read table with a unique, non-null key.

    A merge writes only the changed rows, which readers apply on top of earlier loads. A load larger
    than ``bucket_rows`` is hash-bucketed on ``bucket_by``: the key, or the subset of its columns
    used for lookups. Lookups then prune the buckets they don't need.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        bucket_by: Sequence[str] | None = None,
        bucket_rows: int = BUCKET_ROWS,
        rewrite_after: int = 8,
    ):
        super().__init__(spark, path, rewrite_after)
        self.key = list(key)
        self.bucket_by = list(bucket_by or key)
        self.bucket_rows = bucket_rows

    def start(
        self, df: DataFrame, label: str = "start", n_rows: int | None = None
    ) -> None:
        """Write the initial load, unless the table is already initialized."""
        if not self._loads():
            self.merge(df, label, n_rows=n_rows)

    def merge(
        self,
        df: DataFrame,
        label: str,
        remove_if: str | None = None,
        n_rows: int | None = None,
    ) -> None:
        """Upsert rows by key, unless ``label`` is already committed.

        Keys must be unique in ``df``. Where the boolean column ``remove_if`` is true, the key is
        deleted instead. Passing an approximate row count as ``n_rows`` avoids staging a copy just
        to count it.
        """
        is_deleted = col(remove_if).eqNullSafe(True) if remove_if else lit(False)
        data_columns = (name for name in df.columns if name != remove_if)
        self._add(df.select(*data_columns, is_deleted.alias(_REMOVED)), label, n_rows)

    def read(self) -> DataFrame:
        """Read the latest row for each key, excluding deleted keys."""
        return _drop_tombstones(self._newest(self._live()))

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the current rows whose ``bucket_by`` values occur in ``keys``."""
        versions = with_keys_in(self._versions_near(keys), keys, self.bucket_by)
        return _drop_tombstones(
            self._latest_versions(versions) if len(self._live()) > 1 else versions
        )

    def read_beside(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Union ``df`` with the current rows matching its ``bucket_by`` values, in one shuffle.

        ``keys`` must contain at least those values, and is scanned several times. The result is
        partitioned by ``bucket_by``, so this suits tables without skew on those columns.
        """
        versions = self._versions_near(keys).unionByName(df, allowMissingColumns=True)
        is_incoming = col(_LOAD).isNull()
        is_latest = col(_LOAD) == F.max(_LOAD).over(Window.partitionBy(*self.key))
        return (
            versions.repartition(*self.bucket_by)
            .withColumn("_current", is_latest & ~col(_REMOVED))
            .filter(is_incoming | col("_current"))
            .withColumn(
                "_asked", F.max(is_incoming).over(Window.partitionBy(*self.bucket_by))
            )
            .filter("_asked")
            .drop(_LOAD, _REMOVED, "_current", "_asked")
        )

    def _versions_near(self, keys: DataFrame) -> DataFrame:
        """Return all row versions matching ``keys`` on ``bucket_by``, plus any false positives."""
        active_loads = self._live()
        bucket_key_counts = {}
        # Bucket counts are powers of two, so a bucket ID computed with the largest count determines
        # the bucket in every load.
        if (n_buckets := max(load.n_buckets for load in active_loads)) > 1:
            distinct_count = approx_count_distinct(xxhash64(*self.bucket_by))
            bucket_key_counts = dict(
                keys.groupBy(self._bucket(n_buckets)).agg(distinct_count).collect()
            )
        bucket_ids = set(bucket_key_counts)
        n_keys = sum(bucket_key_counts.values())
        paths = [
            path
            for load in active_loads
            for path in self._folders_with(bucket_ids, load)
        ]
        stored_df = self._read_folders(paths)
        return (
            split_by_candidate_keys(stored_df, keys, self.bucket_by, n_keys)[0]
            if n_keys > _FEW_KEYS
            else stored_df
        )

    def _bucket(self, n_buckets: int) -> Column:
        # Cast to string before hashing, so lookup keys need not match the stored types exactly.
        key_columns = (col(name).cast("string") for name in self.bucket_by)
        return pmod(xxhash64(*key_columns), lit(n_buckets))

    def _folders_with(self, bucket_ids: set[int], load: _Load) -> list[str]:
        load_dir = f"{self.path}/{load.folder}"
        if load.n_buckets == 1:
            return [load_dir]
        bucket_dirs = {
            f"{load_dir}/{_BUCKET}={bucket_id % load.n_buckets}"
            for bucket_id in bucket_ids
        }
        if len(bucket_dirs) == load.n_buckets:
            return [load_dir]
        return [
            path for path in sorted(bucket_dirs) if storage.exists(self.spark, path)
        ]

    def _write(
        self, df: DataFrame, load_dir: str, number: int, n_rows: int | None
    ) -> tuple[int, int]:
        if n_rows is None:
            with storage.staged(self.spark, df) as staged_df:
                return self._write(staged_df, load_dir, number, staged_df.count())
        load_df = df.withColumn(_LOAD, lit(number))
        n_buckets = 1
        while n_buckets * self.bucket_rows < n_rows and n_buckets < _MAX_BUCKETS:
            n_buckets *= 2
        if n_buckets == 1:
            load_df.coalesce(1).write.parquet(load_dir)
        else:
            bucketed_df = load_df.withColumn(_BUCKET, self._bucket(n_buckets)).hint(
                "rebalance", _BUCKET
            )
            bucketed_df.write.partitionBy(_BUCKET).parquet(load_dir)
        self._schema = self._schema or load_df.schema
        return n_rows, n_buckets

    def _compacted(self, loads: list[_Load]) -> DataFrame:
        latest_df = self._newest(loads)
        return latest_df if loads[0].first else latest_df.filter(~col(_REMOVED))

    def _newest(self, loads: list[_Load]) -> DataFrame:
        """Return each key's latest version. The base load, the largest, is only filtered."""
        base_df = self._scan(loads[:1])
        delta_loads = loads[1:]
        if not delta_loads:
            return base_df
        changes_df = self._scan(delta_loads)
        has_small_side = (
            loads[0].n_buckets == 1
            or sum(load.n_rows for load in delta_loads) <= _FEW_KEYS
        )
        anti_join = without_keys_in if has_small_side else without_rare_keys_in
        unchanged_df = anti_join(base_df, changes_df, self.key)
        return unchanged_df.unionByName(self._latest_versions(changes_df))

    def _latest_versions(self, versions: DataFrame) -> DataFrame:
        return first_per_group(versions, self.key, [desc(_LOAD)])


def _drop_tombstones(versions: DataFrame) -> DataFrame:
    return versions.filter(~col(_REMOVED)).drop(_LOAD, _REMOVED)
