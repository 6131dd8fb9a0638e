"""Helpers for streaming from a landing directory and processing micro-batches."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, raise_error
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shelfspark.sources.schemas import NON_NULLABLE_COLUMNS
from shelfspark.sources.storage import list_names, staged


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files from a landing directory using the declared schema.

    Columns missing from a file are read as null, so a null in a required column fails the stream.
    """

    def require_not_null(name: str) -> Column:
        return coalesce(
            name, raise_error(f"A file in {landing_dir} has rows without {name}")
        )

    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    null_checks = {
        name: require_not_null(name)
        for name in schema.names
        if name in NON_NULLABLE_COLUMNS
    }
    return reader.parquet(landing_dir).withColumns(null_checks)


def replay_as_stream(df: DataFrame, landing_dir: str, n_batches: int) -> DataFrame:
    """Replay a stored table as a stream of about ``n_batches`` batches, to backfill a new job.

    The table is copied to a new directory, with at most one batch's worth of rows per file.
    """
    spark = df.sparkSession
    rows_per_batch = max(1, math.ceil(df.count() / n_batches))
    df.write.option("maxRecordsPerFile", rows_per_batch).parquet(landing_dir)
    n_files = sum(name.endswith(".parquet") for name in list_names(spark, landing_dir))
    return read_landing_stream(
        spark, landing_dir, df.schema, max(1, round(n_files / n_batches))
    )


def foreach_batch(
    stream: DataFrame, job_dir: str, handler: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Build a writer that calls ``handler(df, label)`` per batch and checkpoints under ``job_dir``.

    A batch retried after a restart gets the same label, so writes to stored tables are idempotent.
    Each batch is staged first, so the handler's joins can use adaptive query execution and accurate
    size statistics, as they would in a batch job.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(spark, batch_df) as staged_df:
            handler(staged_df, f"batch-{batch_id}")

    writer = stream.writeStream.option("checkpointLocation", f"{job_dir}/progress")
    return writer.foreachBatch(process_batch)


def span(batch_df: DataFrame, column: str) -> tuple[Column, Column]:
    """Return a column's minimum and maximum as literals.

    Literal filter bounds allow predicate pushdown, so the scan can skip a log's older files.
    """
    min_value, max_value = batch_df.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    data_type = batch_df.schema[column].dataType
    return lit(min_value).cast(data_type), lit(max_value).cast(data_type)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
