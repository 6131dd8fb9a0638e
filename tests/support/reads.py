"""Helpers for tracking a job's Parquet input files and stage metrics."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrameReader, SparkSession


@contextmanager
def files_read_under(base_dir: Path) -> Iterator[set[str]]:
    """Yield a set that tracks the files under ``base_dir`` in Parquet reads planned in the block."""
    original_read_parquet = DataFrameReader.parquet
    input_files = set()

    def read_and_track_files(reader, *paths, **options):
        df = original_read_parquet(reader, *paths, **options)
        input_files.update(file for file in df.inputFiles() if str(base_dir) in file)
        return df

    with patch.object(DataFrameReader, "parquet", read_and_track_files):
        yield input_files


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the total number of rows read by its scans."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, job))


def count_stages(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the number of stages it executed."""
    return sum(
        stage.numCompleteTasks() > 0 for stage in _collect_stage_metrics(spark, job)
    )


def _collect_stage_metrics(spark: SparkSession, job: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {
        stage_id
        for info in job_infos
        for stage_id in info.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]
