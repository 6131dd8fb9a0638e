"""Shared storage helpers for intermediate results that must survive executor loss."""

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_NARROW_ROWS_PER_FILE = 100_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor reaches"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfspark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/shelfspark/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the checkpoint directory and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def staged(spark: SparkSession, df: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary copy of the DataFrame, staged as Parquet in shared storage.

    Unlike a checkpoint, files have size statistics. Spark can therefore broadcast a small input
    before shuffling the large side of a join, and still uses a shuffle join for a large input. The
    staging directory is unique, and only that directory is deleted on exit.
    """
    with scratch_folder(spark, "staged") as staging_dir:
        df.write.parquet(staging_dir)
        yield spark.read.schema(df.schema).parquet(staging_dir)


@contextmanager
def staged_and_counted(
    spark: SparkSession, df: DataFrame, condition: Column | None = None
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the ``staged`` DataFrame and a row count observed during the write.

    If ``condition`` is given, only matching rows are counted, but all rows are still staged.
    """
    observation = Observation()
    count_expr = count("*") if condition is None else count_if(condition)
    with staged(
        spark, df.observe(observation, count_expr.alias("n_rows"))
    ) as staged_df:
        yield staged_df, observation.get["n_rows"]


def limit_partitions(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce a DataFrame of narrow rows based on ``n_rows``, its approximate maximum row count.

    A session tuned for its largest table would otherwise write a small one as many tiny files.
    """
    return df.coalesce(max(1, math.ceil(n_rows / _NARROW_ROWS_PER_FILE)))


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a temporary path from ``new_work_dir`` and delete it on exit."""
    temp_dir = new_work_dir(spark, prefix)
    try:
        yield temp_dir
    finally:
        file_system, path = _get_fs_and_path(spark, temp_dir)
        file_system.delete(path, True)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI, for tools that don't know Spark's default file system."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the file or directory exists."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, directory)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, which appears atomically even on an object store."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.createNewFile(path)


def write_if_absent(spark: SparkSession, location: str, text: str) -> str:
    """Atomically write a small text file if it does not exist, then return the stored contents."""
    file_system, path = _get_fs_and_path(spark, location)
    if not file_system.exists(path):
        temp_path = path.suffix(f".{uuid.uuid4().hex}")
        with closing(file_system.create(temp_path)) as file:
            file.write(bytearray(text.encode()))
        file_system.rename(temp_path, path)
    with closing(file_system.open(path)) as file:
        return bytes(file.readAllBytes()).decode()


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
