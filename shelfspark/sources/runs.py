"""Atomic dataset replacement using commit markers.

Each run writes to a new subdirectory of the dataset, such as ``run=000002-5f3a...``, and is
published by creating an empty marker file. Readers use the latest published run, so after a failure
at any point they see either the complete old result or the complete new one. Earlier runs are
retained until explicitly expired.
"""

import logging
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from shelfspark.sources import storage

_log = logging.getLogger(__name__)

_MARKER_FOLDER = "_published"
_DEPENDENCY_SEPARATOR = "_with_"


@contextmanager
def new_run(spark: SparkSession, *datasets: str) -> Iterator[list[str]]:
    """Yield a new run directory per dataset, and publish them atomically if the block succeeds.

    The first dataset is the primary, and its marker is written last to commit the run. The other
    datasets' markers reference the primary and are valid only once its marker exists.
    """
    run_numbers = [
        int(name.partition("-")[0])
        for path in datasets
        for name in _list_markers(spark, path)
    ]
    run_id = f"{max(run_numbers, default=0) + 1:06d}-{uuid.uuid4().hex[:12]}"
    yield [f"{path}/run={run_id}" for path in datasets]

    primary, *dependents = datasets
    for path in dependents:
        primary_ref = quote(posixpath.relpath(primary, path), safe="")
        storage.create_marker(
            spark,
            f"{path}/{_MARKER_FOLDER}/{run_id}{_DEPENDENCY_SEPARATOR}{primary_ref}",
        )
    storage.create_marker(spark, f"{primary}/{_MARKER_FOLDER}/{run_id}")
    _log.info("Published run %s of %s", run_id, ", ".join(datasets))


def find_latest_run(spark: SparkSession, dataset: str) -> str | None:
    """Return the directory of the dataset's latest published run, or None if there isn't one."""
    for marker in reversed(_list_markers(spark, dataset)):
        run_id, _, primary_ref = marker.partition(_DEPENDENCY_SEPARATOR)
        if not primary_ref or storage.exists(
            spark, f"{dataset}/{unquote(primary_ref)}/{_MARKER_FOLDER}/{run_id}"
        ):
            return f"{dataset}/run={run_id}"
    return None


def _list_markers(spark: SparkSession, dataset: str) -> list[str]:
    names = storage.list_names(spark, f"{dataset}/{_MARKER_FOLDER}")
    return [name for name in names if name[0].isdigit()]
